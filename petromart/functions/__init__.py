"""Column expressions shared by the loaders, KPI jobs and reports."""

from petromart.functions.expressions import (
    concat_text,
    date_key,
    duration_hours,
    format_timestamp,
    name_key,
    parse_timestamp,
    parse_volume,
    planned_flag,
    run_timestamp,
    uptime_pct,
)
