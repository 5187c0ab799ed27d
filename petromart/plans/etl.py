"""The two loaders: staged readings into the hourly fact, staged incidents into the downtime fact.

Both validate every staged row, write one error-log row per rejected row
(after the name match), and then write the valid rows:

* readings are upserted: for each (asset_id, prod_dt) the valid reading
  with the highest ``load_id`` replaces the stored row or is inserted; no
  stored row is deleted.  Only the days the load touches are rewritten.
* incidents are appended with new event ids continuing after the largest
  one stored, numbered in (load_id, asset_id) order.

Reruns are safe.  The error-log rows and the incidents of a load belong to its
batch, so running the same batch again replaces those rows rather than adding
them twice, and the upsert gives the same fact however often it runs.  A load's
rejects and rows appear together when it ends; one stopped before that has
changed nothing and can simply be run again.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petromart import schemas
from petromart.functions.expressions import run_time_text, run_timestamp
from petromart.operators.keys import assign_ids, freeze
from petromart.operators.quality import apply_defaults
from petromart.session import described
from petromart.operators.validation import (
    LATEST_VALID_READINGS_SQL,
    REJECT_LOG_TEXT_SQL,
    VALID_INCIDENTS_SQL,
    VOLUMES,
    classify_incidents,
    classify_readings,
    downtime_reject_log,
    latest_per_key,
    production_reject_log,
    valid_incidents,
    valid_readings,
)
from petromart.plans.downtime import shut_in_hours
from petromart.sources.warehouse import Warehouse, layout_of

PRODUCTION_KEY = ["asset_id", "prod_dt"]
FACT_COLUMNS = schemas.columns("fact_production_hourly")
# Load id a stored fact row came from (kept on disk only; NULL for rows
# loaded before it was recorded, which rank below every staged row).
SOURCE_LOAD = "src_load_id"
NO_LOAD = -(2 ** 63)
LOG_COLUMNS = ["process_name", "record_key", "err_msg", "row_payload"]


@dataclass
class LoadResult:
    """What a load did: its batch name, the days it touched and its written rows."""

    batch: str
    touched_days: list[int] = field(default_factory=list)
    rows: DataFrame | None = None
    # Every staged row as the load judged it, stored; valid ones without their raw text.
    classified: DataFrame | None = None


def batch_name(prefix: str, rows: DataFrame, by: tuple[str, ...] = ("load_id",)) -> str:
    """A name that is the same whenever the same rows are written again, and differs for any others.

    Rows are told apart by the columns ``by`` (``load_id`` is unique in
    staging).  Their hashes are added up, so order and partitions don't matter.
    """
    mark = F.xxhash64(*by).cast("decimal(20,0)")
    row = rows.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(mark), F.lit(0)).alias("marks"),
                   F.coalesce(F.bit_xor(F.xxhash64(F.lit(1), *by)), F.lit(0)).alias("mixed")).collect()[0]
    return f"{prefix}-{row['n']}-{int(row['marks']) % 2**64:016x}{row['mixed'] % 2**64:016x}"


def write_batch(wh: Warehouse, table: str, rows: DataFrame, batch: str, id_col: str,
                order_by: list[str] | None = None) -> DataFrame:
    """Number ``rows`` after the ids taken so far and write them as one batch.

    The batch replaces the rows an earlier run of the same batch wrote and
    keeps its id range, so a rerun leaves the table as one run, whatever was
    loaded since.  Returns the numbered rows, which match what was written.
    """
    numbered = assign_ids(rows, id_col, order_by=order_by)
    n = numbered.count()
    before = wh.ids_before(table, id_col, batch, n)
    numbered = numbered.withColumn(id_col, F.col(id_col) + F.lit(before))
    extra = [c for c, _ in layout_of(table).extra if c in rows.columns]
    out = numbered.select(*schemas.columns(table), *extra, F.lit(batch).alias("batch"))
    wh.replace_batch(table, out, batch, [before, n])
    return numbered


def write_rejects(wh: Warehouse, rejects: DataFrame, batch: str, run_ts: str | None) -> None:
    """Write the error-log rows of one batch (ids continue after other batches')."""
    rows = rejects.select(*LOG_COLUMNS).withColumn("err_dtm", run_timestamp(run_time_text(run_ts)))
    write_batch(wh, "etl_error_log", rows, batch, "err_id")


def store_judged(classified: DataFrame) -> DataFrame:
    """Store what a load made of its staged readings.

    Only rejected ones keep their raw text and arrival time, for the error log
    and a later replay: those of valid ones stay in staging.
    """
    rejected = F.col("err_code").isNotNull()
    return freeze(classified.withColumns({c: F.when(rejected, F.col(c)) for c in ("asset_name", "prod_ts", *VOLUMES, "load_dtm")}))


def upsert_production(wh: Warehouse, valid: DataFrame,
                      latest_load_wins: bool = False) -> tuple[list[int], DataFrame]:
    """Upsert valid readings (latest ``load_id`` per key wins) into the hourly fact.

    By default a staged reading replaces the stored one whatever load wrote
    that.  With ``latest_load_wins`` the stored row keeps its place unless
    the staged reading comes from a higher ``load_id`` (the fact remembers
    the load each row came from), so batches may arrive in any order.
    ``valid`` is read more than once, so it should be stored rows.
    Returns the touched ``date_key`` values and the rows staged for them.
    """
    # Days are bounded by the calendar, so this list is small.
    touched = sorted(r["date_key"] for r in valid.select("date_key").distinct().collect())
    if not touched:
        return [], latest_per_key(valid, PRODUCTION_KEY).drop("load_id")
    stored = wh.read_storage("fact_production_hourly")
    stored = stored.where(F.col("date_key").isin(touched)).select(*FACT_COLUMNS, SOURCE_LOAD)
    staged = valid.withColumnRenamed("load_id", SOURCE_LOAD).select(*FACT_COLUMNS, SOURCE_LOAD)
    # One aggregate keeps the latest staged row of each key, puts it in the
    # place of the stored one, and keeps the stored rows that nothing matches.
    # Ranges of time bring both the rows of a key and those of a day together,
    # so the rows move between tasks once, for the aggregate and the write.
    first = F.lit(0) if latest_load_wins else F.lit(1)
    candidates = (staged.withColumn("_staged", first).unionByName(stored.withColumn("_staged", F.lit(0)))
                  .repartitionByRange("prod_dt", "asset_id"))
    rank = F.struct(F.col("_staged").alias("staged"), F.coalesce(F.col(SOURCE_LOAD), F.lit(NO_LOAD)).alias("load"))
    merged = latest_per_key(candidates.withColumn("_rank", rank).drop("_staged"), PRODUCTION_KEY, "_rank")
    wh.replace_days("fact_production_hourly", merged.select(*FACT_COLUMNS, SOURCE_LOAD), touched, placed=True)
    return touched, latest_per_key(valid, PRODUCTION_KEY).drop("load_id")


def load_production(wh: Warehouse, staged: DataFrame | None = None, run_ts: str | None = None,
                    batch: str | None = None) -> LoadResult:
    """Validate staged readings, log rejects, upsert the valid ones."""
    run_ts = run_time_text(run_ts)
    staged = wh.read("stg_production_hourly") if staged is None else staged
    with described(wh.spark, "production load: batch name"):
        batch = batch or batch_name("production", staged)
    with described(wh.spark, f"production load {batch}"), wh.together():
        classified = store_judged(classify_readings(staged, wh.read("dim_asset"), wh.read("dim_date")))
        write_rejects(wh, production_reject_log(classified), batch, run_ts)
        touched, rows = upsert_production(wh, valid_readings(classified))
    return LoadResult(batch, touched, rows, classified)


def production_restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Asset-days of ``before`` whose oil, gas or water total differs in ``after``, with both totals.

    ``n_changed`` counts readings whose volumes changed and ``n_added`` new ones.
    """
    volumes = {"oil": "oil_bbl", "gas": "gas_mcf", "water": "water_bbl"}
    old = before.select("asset_id", "date_key", "prod_dt", *(F.col(c).alias(f"{v}_before") for v, c in volumes.items()))
    new = after.select("asset_id", "date_key", "prod_dt", *(F.col(c).alias(f"{v}_after") for v, c in volumes.items()))
    same = F.lit(True)
    for v in volumes:
        same &= F.col(f"{v}_before") == F.col(f"{v}_after")
    stored = F.col("oil_before").isNotNull()
    days = (new.join(old, ["asset_id", "date_key", "prod_dt"], "left").groupBy("date_key", "asset_id").agg(
        *(F.coalesce(F.sum(f"{v}_{when}"), F.lit(0)).cast("decimal(22,2)").alias(f"{v}_{when}") for v in volumes for when in ("before", "after")),
        F.count_if(stored & ~same).alias("n_changed"), F.count_if(~stored).alias("n_added"), F.count_if(stored).alias("_stored")))
    return days.where((F.col("_stored") > 0) & ~same).drop("_stored")


def fill_shut_in_hours(wh: Warehouse) -> DataFrame:
    """Add a reading of zero volumes for every hour an asset was down throughout and silent; returns the added readings.

    Stored readings stay as they are, and running it again adds nothing.
    """
    hours = shut_in_hours(*(wh.read(t) for t in ("fact_production_hourly", "fact_downtime_events", "dim_asset", "dim_date")))
    added = freeze(apply_defaults(hours, schemas.SCHEMAS["fact_production_hourly"], schemas.DEFAULTS["fact_production_hourly"]))
    days = sorted(r["date_key"] for r in added.select("date_key").distinct().collect())  # bounded by the calendar
    if days:
        stored = wh.read_storage("fact_production_hourly").where(F.col("date_key").isin(days)).select(*FACT_COLUMNS, SOURCE_LOAD)
        wh.replace_days("fact_production_hourly", stored.unionByName(added, allowMissingColumns=True), days)
    return added


REMOVED_INCIDENTS = "removed_incidents"


def of_batches(batches: list[str | None]) -> Column:
    """Whether a stored row belongs to one of ``batches`` (None: to no batch)."""
    return F.when(F.col("batch").isNull(), F.lit(None in batches)).otherwise(F.col("batch").isin([b for b in batches if b is not None]))


def batches_named(stored: DataFrame, named: DataFrame, key: str) -> dict[str | None, bool]:
    """The batches that ``named`` (stored rows with ``key`` and ``batch``) has rows of, and whether it has all of them."""
    n_named = {r["batch"]: r["n"] for r in named.groupBy("batch").agg(F.count(key).alias("n")).collect()}  # one for each load
    n_stored = {r["batch"]: r["count"] for r in stored.groupBy("batch").count().collect()}
    return {b: n == n_stored.get(b) for b, n in n_named.items()}


def take_out(wh: Warehouse, table: str, removed: DataFrame, key: str) -> None:
    """Take the rows named by ``removed`` (stored rows with ``key`` and ``batch``) out of a table kept by load batch.

    Only the batches that lose some of their rows are written anew, so later reruns of a batch still replace its own rows.
    """
    stored = wh.read_storage(table)
    with wh.together():
        for batch, whole in batches_named(stored, removed, key).items():
            of_batch = of_batches([batch])
            left = stored.where(of_batch).join(removed.where(of_batch).select(key), key, "left_anti").select(*stored.columns)
            wh.keep_of_batch(table, batch, None if whole else left)


def remove_repeated_incidents(wh: Warehouse) -> DataFrame:
    """Keep one of the stored incidents that differ in ``event_id`` only, the one with the lowest; returns the others.

    They are what an accidental second load leaves.  The removed rows move to
    the table ``removed_incidents``.
    """
    stored = wh.read_storage("fact_downtime_events")
    columns = schemas.columns("fact_downtime_events")
    first = stored.groupBy(*(c for c in columns if c != "event_id")).agg(F.min("event_id").alias("event_id")).select("event_id")
    removed = freeze(stored.join(first, "event_id", "left_anti").select(*stored.columns))
    if not removed.isEmpty():
        with wh.together():
            take_out(wh, "fact_downtime_events", removed, "event_id")
            wh.replace_batch(REMOVED_INCIDENTS, removed.select(*columns), batch_name("removed", removed, ("event_id",)))
    return removed.select(*columns)


def append_incidents(wh: Warehouse, valid: DataFrame, batch: str) -> tuple[list[int], DataFrame]:
    """Number valid incidents after the stored maximum, in (load_id, asset_id) order, and append them.

    The staged ``load_id`` of each incident is kept on disk beside it.
    """
    rows = valid.withColumn(SOURCE_LOAD, F.col("load_id"))
    numbered = write_batch(wh, "fact_downtime_events", rows, batch, "event_id", order_by=["load_id", "asset_id"])
    start_keys = numbered.select(
        (F.year("start_dt") * 10000 + F.month("start_dt") * 100 + F.dayofmonth("start_dt")).alias("k")
    ).distinct().collect()
    return sorted(r["k"] for r in start_keys), numbered


def load_downtime(wh: Warehouse, staged: DataFrame | None = None, run_ts: str | None = None,
                  batch: str | None = None) -> LoadResult:
    """Validate staged incidents, log rejects, append the valid ones with new event ids."""
    run_ts = run_time_text(run_ts)
    staged = wh.read("stg_downtime_events") if staged is None else staged
    with described(wh.spark, "downtime load: batch name"):
        batch = batch or batch_name("downtime", staged)
    with described(wh.spark, f"downtime load {batch}"), wh.together():
        classified = freeze(classify_incidents(staged, wh.read("dim_asset")))
        write_rejects(wh, downtime_reject_log(classified), batch, run_ts)
        touched, rows = append_incidents(wh, valid_incidents(classified), batch)
    return LoadResult(batch, touched, rows, classified)


@dataclass
class EtlResult:
    production: LoadResult
    downtime: LoadResult

    @property
    def touched_days(self) -> list[int]:
        return sorted(set(self.production.touched_days) | set(self.downtime.touched_days))


def run_etl(wh: Warehouse, run_ts: str | None = None) -> EtlResult:
    """The production load, then the downtime load (KPIs are not refreshed)."""
    run_ts = run_time_text(run_ts)
    production = load_production(wh, run_ts=run_ts)
    downtime = load_downtime(wh, run_ts=run_ts)
    return EtlResult(production, downtime)


def log_rejects(wh: Warehouse, run_ts: str | None = None) -> None:
    """Log what both loads would reject of all staged rows, without loading anything."""
    run_ts, readings, incidents = run_time_text(run_ts), wh.read("stg_production_hourly"), wh.read("stg_downtime_events")
    assets = wh.read("dim_asset")
    write_rejects(wh, production_reject_log(classify_readings(readings, assets, wh.read("dim_date"))),
                  batch_name("production", readings), run_ts)
    write_rejects(wh, downtime_reject_log(classify_incidents(incidents, assets)), batch_name("downtime", incidents), run_ts)


ETL_TABLES = ("stg_production_hourly", "stg_downtime_events", "fact_production_hourly",
              "fact_downtime_events", "etl_error_log")


def row_counts(wh: Warehouse, tables: tuple[str, ...]) -> DataFrame:
    """(table_name, row_count) for the given tables, as one DataFrame."""
    from petromart.plans.reports import table_counts

    return table_counts({t: wh.read(t) for t in tables})


# ----------------------------------------------------------------- oracles
# The loads in DuckDB SQL over the given tables, for checking the Spark plans.

LOADED_PRODUCTION_FACT_SQL = f"""
WITH latest AS ({LATEST_VALID_READINGS_SQL})
SELECT asset_id, date_key, prod_dt, oil_bbl, gas_mcf, water_bbl, source_system FROM latest
UNION ALL
SELECT f.asset_id, f.date_key, f.prod_dt, f.oil_bbl, f.gas_mcf, f.water_bbl, f.source_system
FROM fact_production_hourly f
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.asset_id = f.asset_id AND l.prod_dt = f.prod_dt)
"""

LOADED_DOWNTIME_FACT_SQL = f"""
WITH valid AS ({VALID_INCIDENTS_SQL})
SELECT event_id, asset_id, start_dt, end_dt, duration_hours, reason_code, reason_desc, is_planned
FROM fact_downtime_events
UNION ALL
SELECT (SELECT coalesce(max(event_id), 0) FROM fact_downtime_events)
         + row_number() OVER (ORDER BY load_id, asset_id) AS event_id,
       asset_id, start_dt, end_dt, CAST(duration_hours AS DECIMAL(8,2)), reason_code, reason_desc, is_planned
FROM valid
"""

RUN_ETL_COUNTS_SQL = f"""
SELECT 'stg_production_hourly' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM stg_production_hourly
UNION ALL SELECT 'stg_downtime_events', COUNT(*) FROM stg_downtime_events
UNION ALL SELECT 'fact_production_hourly', COUNT(*) FROM ({LOADED_PRODUCTION_FACT_SQL})
UNION ALL SELECT 'fact_downtime_events', COUNT(*) FROM ({LOADED_DOWNTIME_FACT_SQL})
UNION ALL SELECT 'etl_error_log', COUNT(*) FROM ({REJECT_LOG_TEXT_SQL})
"""


def log_errors(wh: Warehouse, errors: DataFrame, batch: str | None = None, run_ts: str | None = None) -> str:
    """Append caller-supplied errors (process_name, record_key, err_msg, row_payload) to the error log; returns their batch.

    ``record_key`` and ``row_payload`` may be absent and are then NULL.  The
    batch is named after the errors themselves, so that other errors never take
    their place and the same ones, logged again after a stop, stand there once.
    A ``batch`` given by the caller replaces its own earlier rows.
    """
    rows = errors
    for c in ("record_key", "row_payload"):
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(None).cast("string"))
    batch = batch or batch_name("errors", rows, tuple(LOG_COLUMNS))
    write_rejects(wh, rows, batch, run_ts)
    return batch
