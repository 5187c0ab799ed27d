"""Continuous loading of staged rows with Structured Streaming.

Staged rows are read as a file stream (new Parquet files as they land).
Each micro-batch runs the batch loader's steps through ``foreachBatch``
under a batch name made from the query name and the epoch id.  Spark
replays an unfinished epoch with the same id and the same files after a
restart, and every write of a batch replaces that batch's own rows, so each
reject is logged once and each incident appended once however often the
stream stops.  Progress lives in the query's checkpoint folder.

Readings are upserted with "highest load_id wins" across batches: the fact
keeps the load id each row came from, so a reading arriving late with a
lower load id never overwrites a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from petromart import schemas
from petromart.functions.expressions import run_time_text
from petromart.operators.keys import freeze
from petromart.operators.validation import (
    CLASSIFIED_READINGS_SQL,
    classify_incidents,
    classify_readings,
    downtime_reject_log,
    production_reject_log,
    valid_incidents,
    valid_readings,
)
from petromart.plans import etl
from petromart.sources.warehouse import Warehouse


# Files in one micro-batch, so that a backlog is worked off in steps of bounded size.
MAX_FILES = 64


def stream_path(path: str) -> str:
    """A path a file stream can watch: a folder as is, a single file as a one-file glob."""
    stripped = path.rstrip("/")
    name = stripped.rsplit("/", 1)[-1]
    if "." in name and not any(ch in name for ch in "*?["):
        return f"{stripped[:-1]}[{stripped[-1]}]"
    return stripped


def staged_stream(wh: Warehouse, source: str, schema, max_files: int | None = MAX_FILES) -> DataFrame:
    """Staged rows as they land, at most ``max_files`` files at a time (None: all that have landed)."""
    reader = wh.spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(source))


def start_stream(df: DataFrame, wh: Warehouse, name: str, each, checkpoint: str | None) -> StreamingQuery:
    """Run ``each`` on every micro-batch until all that has landed is consumed."""
    location = checkpoint or f"{wh.root}/_streams/{name}"
    return (df.writeStream.queryName(f"{name}-{abs(hash(wh.root)) % 10**8}")
            .foreachBatch(each).option("checkpointLocation", location)
            .trigger(availableNow=True).start())


def batch_label(name: str, epoch: int) -> str:
    return f"stream-{name}-{epoch:010d}"


def start_production_load(wh: Warehouse, source: str, max_files: int | None = None,
                          checkpoint: str | None = None, name: str = "production",
                          run_ts: str | None = None) -> StreamingQuery:
    """Validate staged readings as they land, log rejects, upsert valid readings.

    An upsert writes the days it touches anew, so a backlog is worked off in
    one batch: in many small ones, each would write most of the fact again.
    """
    run_ts = run_time_text(run_ts)

    def each(batch: DataFrame, epoch: int) -> None:
        classified = etl.store_judged(classify_readings(batch, wh.read("dim_asset"), wh.read("dim_date")))
        with wh.together():
            etl.write_rejects(wh, production_reject_log(classified), batch_label(name, epoch), run_ts)
            etl.upsert_production(wh, valid_readings(classified), latest_load_wins=True)

    return start_stream(staged_stream(wh, source, schemas.STG_PRODUCTION, max_files), wh, name, each, checkpoint)


def start_downtime_load(wh: Warehouse, source: str, max_files: int = MAX_FILES,
                        checkpoint: str | None = None, name: str = "downtime",
                        run_ts: str | None = None) -> StreamingQuery:
    """Validate staged incidents as they land, log rejects, append each valid incident once."""
    run_ts = run_time_text(run_ts)

    def each(batch: DataFrame, epoch: int) -> None:
        label = batch_label(name, epoch)
        classified = freeze(classify_incidents(batch, wh.read("dim_asset")))
        with wh.together():
            etl.write_rejects(wh, downtime_reject_log(classified), label, run_ts)
            etl.append_incidents(wh, valid_incidents(classified), label)

    return start_stream(staged_stream(wh, source, schemas.STG_DOWNTIME, max_files), wh, name, each, checkpoint)


def appended_incidents(wh: Warehouse, name: str = "downtime") -> DataFrame:
    """Incidents appended by a downtime stream, with the staged load id of each."""
    stored = wh.read_storage("fact_downtime_events")
    return (stored.where(F.col("batch").startswith(f"stream-{name}-"))
            .select(F.col(etl.SOURCE_LOAD).alias("load_id"), *schemas.columns("fact_downtime_events")))


REJECT_COUNTS = "stream_reject_counts"


def start_reject_counts(wh: Warehouse, source: str, max_files: int = MAX_FILES,
                        checkpoint: str | None = None, name: str = "reject_counts") -> StreamingQuery:
    """Running count of rejected readings per arrival hour and reason.

    A stateful streaming aggregation: Spark keeps the counts in its state
    store (one row per hour and reason), updates them as rows arrive and
    restores them from the checkpoint after a restart.  Each epoch's complete
    result replaces the stored table as a new version.
    """
    staged = staged_stream(wh, source, schemas.STG_PRODUCTION, max_files)
    classified = classify_readings(staged, wh.read("dim_asset"), wh.read("dim_date"))
    hour = F.make_timestamp_ntz(F.year("load_dtm"), F.month("load_dtm"), F.dayofmonth("load_dtm"),
                                F.hour("load_dtm"), F.lit(0), F.lit(0))
    counts = (classified.where(F.col("err_code").isNotNull())
              .groupBy(hour.alias("arrival_hour"), F.col("err_code"))
              .agg(F.count(F.lit(1)).alias("n_rows")))
    location = checkpoint or f"{wh.root}/_streams/{name}"

    def each(batch: DataFrame, epoch: int) -> None:
        wh.replace(REJECT_COUNTS, batch)

    return (counts.writeStream.outputMode("complete").foreachBatch(each)
            .option("checkpointLocation", location).trigger(availableNow=True).start())


# Rejected readings per arrival hour and reason, in DuckDB SQL.
REJECT_COUNTS_SQL = f"""
SELECT date_trunc('hour', load_dtm) AS arrival_hour, err_code, COUNT(*) AS n_rows
FROM ({CLASSIFIED_READINGS_SQL}) c WHERE err_code IS NOT NULL GROUP BY 1, 2
"""
