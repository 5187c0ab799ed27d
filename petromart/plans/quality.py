"""Data-quality reports over the warehouse tables and the loading of the master data."""

from __future__ import annotations

from functools import reduce

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petromart import schemas
from petromart.functions.expressions import concat_text, name_key
from petromart.operators.kpi import KPI_FROM_FACTS_SQL

from petromart.operators.quality import domain_violations, duplicate_keys, length_violations, orphans

# (table, key name, key columns) of every declared unique key.
UNIQUE_KEYS = [
    ("dim_field", "field_id", ["field_id"]),
    ("dim_asset", "asset_id", ["asset_id"]),
    ("dim_asset", "asset_name", ["asset_name"]),
    ("dim_asset", "name_key", [name_key]),
    ("dim_date", "date_key", ["date_key"]),
    ("fact_production_hourly", "asset_id,prod_dt", ["asset_id", "prod_dt"]),
    ("fact_downtime_events", "event_id", ["event_id"]),
    ("kpi_daily_asset", "date_key,asset_id", ["date_key", "asset_id"]),
    ("stg_production_hourly", "load_id", ["load_id"]),
    ("stg_downtime_events", "load_id", ["load_id"]),
]


def duplicate_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by two or more rows, over every declared unique key.

    A key column given as a function (the normalised asset name) is applied
    to ``asset_name``.
    """
    def resolve(cols):
        return [c("asset_name") if callable(c) else c for c in cols]

    parts = [duplicate_keys(tables[t], t, name, resolve(cols)) for t, name, cols in UNIQUE_KEYS]
    return reduce(DataFrame.unionByName, parts)


DUPLICATE_KEY_REPORT_SQL = """
SELECT 'dim_field' AS table_name, 'field_id' AS key_columns, coalesce(CAST(field_id AS VARCHAR), '') AS key_value,
       COUNT(*) AS n_rows FROM dim_field GROUP BY field_id HAVING COUNT(*) > 1
UNION ALL SELECT 'dim_asset', 'asset_id', coalesce(CAST(asset_id AS VARCHAR), ''), COUNT(*)
  FROM dim_asset GROUP BY asset_id HAVING COUNT(*) > 1
UNION ALL SELECT 'dim_asset', 'asset_name', coalesce(asset_name, ''), COUNT(*)
  FROM dim_asset GROUP BY asset_name HAVING COUNT(*) > 1
UNION ALL SELECT 'dim_asset', 'name_key', coalesce(upper(trim(asset_name)), ''), COUNT(*)
  FROM dim_asset GROUP BY upper(trim(asset_name)) HAVING COUNT(*) > 1
UNION ALL SELECT 'dim_date', 'date_key', coalesce(CAST(date_key AS VARCHAR), ''), COUNT(*)
  FROM dim_date GROUP BY date_key HAVING COUNT(*) > 1
UNION ALL SELECT 'fact_production_hourly', 'asset_id,prod_dt',
  concat(coalesce(CAST(asset_id AS VARCHAR), ''), '|', coalesce(strftime(prod_dt, '%Y-%m-%d %H:%M:%S'), '')),
  COUNT(*) FROM fact_production_hourly GROUP BY asset_id, prod_dt HAVING COUNT(*) > 1
UNION ALL SELECT 'fact_downtime_events', 'event_id', coalesce(CAST(event_id AS VARCHAR), ''), COUNT(*)
  FROM fact_downtime_events GROUP BY event_id HAVING COUNT(*) > 1
UNION ALL SELECT 'kpi_daily_asset', 'date_key,asset_id',
  concat(coalesce(CAST(date_key AS VARCHAR), ''), '|', coalesce(CAST(asset_id AS VARCHAR), '')), COUNT(*)
  FROM kpi_daily_asset GROUP BY date_key, asset_id HAVING COUNT(*) > 1
UNION ALL SELECT 'stg_production_hourly', 'load_id', coalesce(CAST(load_id AS VARCHAR), ''), COUNT(*)
  FROM stg_production_hourly GROUP BY load_id HAVING COUNT(*) > 1
UNION ALL SELECT 'stg_downtime_events', 'load_id', coalesce(CAST(load_id AS VARCHAR), ''), COUNT(*)
  FROM stg_downtime_events GROUP BY load_id HAVING COUNT(*) > 1
"""

# (relation, child table, child column, parent table, parent column) of every foreign key.
FOREIGN_KEYS = [
    ("asset_field", "dim_asset", "field_id", "dim_field", "field_id"),
    ("production_asset", "fact_production_hourly", "asset_id", "dim_asset", "asset_id"),
    ("production_date", "fact_production_hourly", "date_key", "dim_date", "date_key"),
    ("downtime_asset", "fact_downtime_events", "asset_id", "dim_asset", "asset_id"),
    ("kpi_date", "kpi_daily_asset", "date_key", "dim_date", "date_key"),
    ("kpi_asset", "kpi_daily_asset", "asset_id", "dim_asset", "asset_id"),
]


def orphan_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [orphans(tables[c], cc, tables[p], pc, rel) for rel, c, cc, p, pc in FOREIGN_KEYS]
    return reduce(DataFrame.unionByName, parts)


ORPHAN_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{rel}' AS relation, CAST(c.{cc} AS BIGINT) AS orphan_value, COUNT(*) AS n_rows FROM {c} c "
    f"WHERE c.{cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} p WHERE p.{pc} = c.{cc}) GROUP BY 2"
    for rel, c, cc, p, pc in FOREIGN_KEYS)


def domain_violation_report(dim_asset: DataFrame, fact_downtime: DataFrame) -> DataFrame:
    return (domain_violations(dim_asset, "dim_asset", "asset_type", "asset_id", schemas.ASSET_TYPES)
            .unionByName(domain_violations(dim_asset, "dim_asset", "status", "asset_id", schemas.ASSET_STATUSES))
            .unionByName(domain_violations(fact_downtime, "fact_downtime_events", "is_planned", "event_id",
                                           schemas.PLANNED_FLAGS)))


DOMAIN_VIOLATION_REPORT_SQL = """
SELECT 'dim_asset' AS table_name, 'asset_type' AS column_name, CAST(asset_id AS BIGINT) AS row_id,
       asset_type AS bad_value
FROM dim_asset WHERE asset_type IS NULL OR asset_type NOT IN ('WELL', 'COMPRESSOR', 'FACILITY')
UNION ALL SELECT 'dim_asset', 'status', asset_id, status FROM dim_asset
WHERE status IS NULL OR status NOT IN ('ACTIVE', 'INACTIVE')
UNION ALL SELECT 'fact_downtime_events', 'is_planned', event_id, is_planned FROM fact_downtime_events
WHERE is_planned IS NULL OR is_planned NOT IN ('Y', 'N')
"""


def length_violation_report(stg_production: DataFrame, stg_downtime: DataFrame) -> DataFrame:
    return (length_violations(stg_production, "stg_production_hourly",
                              schemas.STAGED_TEXT_LIMITS["stg_production_hourly"])
            .unionByName(length_violations(stg_downtime, "stg_downtime_events",
                                           schemas.STAGED_TEXT_LIMITS["stg_downtime_events"])))


LENGTH_VIOLATION_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, load_id, '{c}' AS column_name, CAST(length({c}) AS INTEGER) AS length, "
    f"{n} AS limit_chars FROM {t} WHERE length({c}) > {n}"
    for t, limits in schemas.STAGED_TEXT_LIMITS.items() for c, n in limits)

LENGTH_CHECK_PROCESS = "check_lengths"


def length_violation_log(violations: DataFrame, run_ts: str | None = None) -> DataFrame:
    """Error-log rows (without ids) for length violations."""
    return violations.select(
        F.lit(LENGTH_CHECK_PROCESS).alias("process_name"),
        concat_text(F.col("table_name"), "|", F.col("load_id")).alias("record_key"),
        concat_text("Too long: ", F.col("column_name"), " has ", F.col("length"), " characters, limit ",
                    F.col("limit_chars")).alias("err_msg"),
        F.lit(None).cast("string").alias("row_payload"))


# Reasons a master asset fails to load, in the order they are checked.
ASSET_CHECKS = ("BAD_ASSET_TYPE", "BAD_STATUS", "UNKNOWN_FIELD", "NAME_TOO_LONG", "AMBIGUOUS_NAME")
ASSET_NAME_LIMIT = 100


def check_assets(dim_field: DataFrame, dim_asset: DataFrame) -> DataFrame:
    """Every master asset with ``field_name`` and ``reject_reason`` (NULL when it passes)."""
    from petromart.operators.joins import sized_broadcast

    shared = (dim_asset.groupBy(name_key("asset_name").alias("_nk")).agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1).select("_nk", F.lit(True).alias("_ambiguous")))
    fields = sized_broadcast(dim_field.groupBy("field_id").agg(F.min("field_name").alias("field_name"),
                                                               F.lit(True).alias("_has_field")))
    rows = (dim_asset.withColumn("_nk", name_key("asset_name"))
            .join(shared, "_nk", "left").join(fields, "field_id", "left"))
    reason = (F.when(F.col("asset_type").isNull() | ~F.col("asset_type").isin(*schemas.ASSET_TYPES), ASSET_CHECKS[0])
              .when(F.col("status").isNull() | ~F.col("status").isin(*schemas.ASSET_STATUSES), ASSET_CHECKS[1])
              .when(F.col("_has_field").isNull(), ASSET_CHECKS[2])
              .when(F.length("asset_name") > ASSET_NAME_LIMIT, ASSET_CHECKS[3])
              .when(F.col("_ambiguous").isNotNull(), ASSET_CHECKS[4]))
    return rows.withColumn("reject_reason", reason).select(
        *schemas.columns("dim_asset"), "field_name", "reject_reason")


LOADED_ASSETS_SQL = """
WITH nk AS (SELECT upper(trim(asset_name)) AS k, COUNT(*) AS n FROM dim_asset GROUP BY 1)
SELECT a.asset_id, a.asset_name, a.asset_type, a.field_id, a.status, a.start_date, f.field_name
FROM dim_asset a JOIN dim_field f ON f.field_id = a.field_id
JOIN nk ON nk.k = upper(trim(a.asset_name))
WHERE a.asset_type IN ('WELL', 'COMPRESSOR', 'FACILITY') AND a.status IN ('ACTIVE', 'INACTIVE')
  AND length(a.asset_name) <= 100 AND nk.n = 1
"""


def kpi_drift_audit(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Rows where the stored KPI table differs from a recomputation: missing, extra or stale."""
    measures = [("oil", "oil_bbl_day"), ("gas", "gas_mcf_day"), ("water", "water_bbl_day"),
                ("downtime", "downtime_hours"), ("uptime", "uptime_pct")]
    s = stored.select("date_key", "asset_id", *[F.col(c).alias(f"stored_{m}") for m, c in measures]).distinct()
    c = computed.select("date_key", "asset_id", *[F.col(c).alias(f"computed_{m}") for m, c in measures])
    j = s.withColumn("_s", F.lit(True)).join(c.withColumn("_c", F.lit(True)), ["date_key", "asset_id"], "full")
    same = reduce(lambda a, b: a & b, [F.col(f"stored_{m}").eqNullSafe(F.col(f"computed_{m}")) for m, _ in measures])
    status = (F.when(F.col("_s").isNull(), "missing").when(F.col("_c").isNull(), "extra")
              .when(~same, "stale"))
    out = j.withColumn("status", status).where(F.col("status").isNotNull())
    cols = ["date_key", "asset_id", "status"]
    for m, _ in measures:
        cols += [f"stored_{m}", f"computed_{m}"]
    return out.select(*cols)




KPI_DRIFT_AUDIT_SQL = f"""
WITH s AS (
  SELECT DISTINCT date_key, asset_id, oil_bbl_day AS so, gas_mcf_day AS sg, water_bbl_day AS sw,
         downtime_hours AS sd, uptime_pct AS su
  FROM kpi_daily_asset
), c AS (
  SELECT date_key, asset_id, oil_bbl_day AS co, gas_mcf_day AS cg, water_bbl_day AS cw,
         downtime_hours AS cd, CAST(uptime_pct AS DECIMAL(6,2)) AS cu
  FROM ({KPI_FROM_FACTS_SQL})
)
SELECT coalesce(s.date_key, c.date_key) AS date_key, coalesce(s.asset_id, c.asset_id) AS asset_id,
       CASE WHEN s.date_key IS NULL THEN 'missing' WHEN c.date_key IS NULL THEN 'extra' ELSE 'stale' END AS status,
       s.so AS stored_oil, c.co AS computed_oil, s.sg AS stored_gas, c.cg AS computed_gas,
       s.sw AS stored_water, c.cw AS computed_water, s.sd AS stored_downtime, c.cd AS computed_downtime,
       s.su AS stored_uptime, c.cu AS computed_uptime
FROM s FULL JOIN c ON s.date_key = c.date_key AND s.asset_id = c.asset_id
WHERE s.date_key IS NULL OR c.date_key IS NULL
   OR NOT (s.so IS NOT DISTINCT FROM c.co AND s.sg IS NOT DISTINCT FROM c.cg AND s.sw IS NOT DISTINCT FROM c.cw
           AND s.sd IS NOT DISTINCT FROM c.cd AND s.su IS NOT DISTINCT FROM c.cu)
"""


def column_constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, NULLs, NULLs where a value is required, and texts over their limit.

    One pass and one small aggregate for each table.
    """
    found = []
    for name, df in tables.items():
        limits = schemas.TEXT_LIMITS[name]
        counts = []
        for field in schemas.SCHEMAS[name].fields:
            n_null = F.count_if(F.col(field.name).isNull())
            counts.append(F.struct(
                F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("n_rows"), n_null.alias("n_null"),
                (F.lit(0).cast("long") if field.nullable else n_null).alias("n_missing"),
                (F.count_if(F.length(field.name) > limits[field.name]) if field.name in limits
                 else F.lit(0).cast("long")).alias("n_too_long")))
        found.append(df.agg(F.array(*counts).alias("counts")).select(F.lit(name).alias("table_name"), F.inline("counts")))
    return reduce(DataFrame.unionByName, found)


def impossible_uptimes(kpi: DataFrame) -> DataFrame:
    """KPI rows with an uptime below 0 or above 100, as errors for the log."""
    return kpi.where(~F.col("uptime_pct").between(0, 100)).select(
        F.lit("check_kpi").alias("process_name"), F.concat_ws("|", "date_key", "asset_id").alias("record_key"),
        F.concat(F.lit("Impossible uptime: "), F.col("uptime_pct").cast("decimal(6,2)").cast("string")).alias("err_msg"))
