"""Scalar column expressions.

All are native Catalyst expressions, so they run inside whole-stage code
generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text of a timestamp: yyyy-MM-dd, optionally followed by a space or
# 'T' and HH:mm with optional :ss; hour 00-23.  \z anchors at the very end so
# a trailing newline or tab is not accepted.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?\z"

# Accepted text of a volume: optional sign, digits with an optional decimal
# point, or a leading decimal point.  No exponent, separators or underscores.
VOLUME_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)\z"

# Planned-downtime flags read as 'Y' after trimming and upper-casing.
PLANNED_YES = ("Y", "YES", "TRUE", "1")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_key(c: Column | str) -> Column:
    """Asset name as the loaders match it: spaces (not tabs) trimmed, upper-cased."""
    return F.upper(F.trim(_col(c)))


def parse_timestamp(c: Column | str) -> Column:
    """Zoneless timestamp from staged text, or NULL when the text is not a valid one.

    The text is trimmed of spaces and must match :data:`TIMESTAMP_PATTERN`; the
    cast then rejects impossible calendar dates such as February 30.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_volume(c: Column | str) -> Column:
    """decimal(12,2) from staged text, rounded half away from zero; NULL if invalid or too large."""
    text = F.trim(_col(c))
    return F.when(text.rlike(VOLUME_PATTERN), text.try_cast("decimal(12,2)"))


def date_key(c: Column | str) -> Column:
    """yyyyMMdd integer of a date or timestamp."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def duration_hours(start: Column | str, end: Column | str) -> Column:
    """Elapsed hours as decimal(8,2), rounded half up (17 s -> 0.00, 18 s -> 0.01)."""
    seconds = F.timestamp_diff("SECOND", _col(start), _col(end)).cast("decimal(20,0)")
    return (seconds / F.lit(3600).cast("decimal(4,0)")).cast("decimal(8,2)")


def uptime_pct(downtime_hours: Column | str) -> Column:
    """(24 - downtime) / 24 * 100 as decimal(6,2), half away from zero, not clamped.

    Missing downtime counts as zero.  Decimal arithmetic keeps the value exact
    before the final rounding; an out-of-range value raises under ANSI mode.
    """
    down = F.coalesce(_col(downtime_hours), F.lit(0).cast("decimal(10,2)"))
    return ((F.lit(24).cast("decimal(4,0)") - down) * F.lit(100).cast("decimal(4,0)")
            / F.lit(24).cast("decimal(4,0)")).cast("decimal(6,2)")


def planned_flag(c: Column | str) -> Column:
    """'Y' when the trimmed, upper-cased text is Y, YES, TRUE or 1; otherwise 'N' (NULL included)."""
    return F.when(F.upper(F.trim(F.coalesce(_col(c), F.lit("")))).isin(*PLANNED_YES), F.lit("Y")).otherwise(F.lit("N"))


def concat_text(*parts: Column | str) -> Column:
    """Concatenate values as text with NULL printing as empty.

    Plain strings are literals; wrap column names in ``F.col``.
    """
    cols = [F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts]
    return F.concat_ws("", *cols)


def format_timestamp(c: Column | str) -> Column:
    """yyyy-MM-dd HH:mm:ss text of a whole-second zoneless timestamp.

    A plain cast is used rather than a pattern format, so no session time zone
    (and no daylight-saving shift) can touch the value.
    """
    return _col(c).cast("timestamp_ntz").cast("string")


def run_timestamp(value: str | datetime | None = None) -> Column:
    """The audit time of a run as a zoneless timestamp literal (whole seconds)."""
    if value is None:
        value = datetime.now()
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(value).cast("timestamp_ntz")


def run_time_text(value: str | datetime | None = None) -> str:
    """Normalise a run time to its yyyy-MM-dd HH:mm:ss text."""
    if value is None:
        value = datetime.now()
    if isinstance(value, datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S")
    return value
