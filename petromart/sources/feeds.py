"""Landed CSV files, one physical line per row, parsed into staged text rows.

Landed files arrive as rows of ``feed_lines`` (file path, line number, line
text, landing time).  Parsing is done with built-in string expressions so it
runs inside code generation on the executors:

* a leading byte-order mark (U+FEFF) and one trailing carriage return are
  dropped; line 1 of every file (the header) and empty lines are skipped;
* fields are split at commas outside double quotes; a quoted field loses
  its enclosing quotes and a doubled quote inside becomes one quote; there
  is no trimming or case change; an empty field (quoted or not) is NULL;
* a line with the wrong number of fields is quarantined with its path,
  line number, text and field count;
* a file delivered twice (every line repeated exactly) counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petromart.functions.expressions import run_timestamp
from petromart.operators.joins import sized_broadcast
from petromart.operators.keys import freeze

PRODUCTION_PREFIX = "landing/production/"
DOWNTIME_PREFIX = "landing/downtime/"

PRODUCTION_FIELDS = ["asset_name", "prod_ts", "oil_bbl", "gas_mcf", "water_bbl", "source_system"]
DOWNTIME_FIELDS = ["asset_name", "start_ts", "end_ts", "reason_code", "reason_desc", "is_planned"]

# One field after its comma: plain text and quoted runs, from left to right.
# A quote that is never closed runs to the end of the line, commas included.
FIELD = r',((?:[^,"]++|"[^"]*+(?:"|\z))*+)'


def csv_folder_lines(spark: SparkSession, folder: str, run_ts: str | None = None) -> DataFrame:
    """The lines of all CSV files below ``folder``, as rows of ``feed_lines``.

    Every line is a record of its own, also after an unclosed quote, so large
    files are split over tasks.  The lines are stored once, as text files keep
    no line numbers: the first line of a file gets ``line_no`` 1, and the others
    numbers that only tell them apart.  ``landed_at`` is the run time, as files do not carry one.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath().rstrip("/")
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = freeze(spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").option("lineSep", "\n").text(folder).select(
        F.regexp_replace(path, rf"^.*?\Q{root}\E/", "").alias("file_path"), (F.col("_metadata.file_block_start") == 0).alias("starts_file"),
        (F.monotonically_increasing_id() + 2).alias("line_no"), F.col("value").alias("line")))
    headers = lines.where("starts_file").groupBy("file_path").agg(F.min("line_no").alias("header"))
    return lines.join(sized_broadcast(headers), "file_path").select(
        "file_path", F.when(F.col("line_no") == F.col("header"), 1).otherwise(F.col("line_no")).alias("line_no"),
        "line", run_timestamp(run_ts).alias("landed_at"))


def clean_lines(lines: DataFrame, prefix: str) -> DataFrame:
    """The data lines of files under ``prefix``: duplicates dropped, BOM and CR stripped, headers skipped."""
    rows = lines.where(F.col("file_path").startswith(prefix)).dropDuplicates(["file_path", "line_no"])
    text = F.regexp_replace(F.regexp_replace(F.col("line"), "^\ufeff", ""), "\r\\z", "")
    return (rows.withColumn("text", text)
            .where((F.col("line_no") != 1) & (F.col("text") != "")))


def parse_lines(lines: DataFrame, prefix: str, fields: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split landed lines into (parsed rows, quarantined lines).

    Parsed rows carry ``fields`` plus ``load_dtm`` (the landing time),
    ``file_path`` and ``line_no``.
    """
    data = clean_lines(lines, prefix).withColumn("_parts", F.regexp_extract_all(F.concat(F.lit(","), "text"), F.lit(FIELD), F.lit(1)))
    n = len(fields)
    ok = F.size("_parts") == n
    parsed = data.where(ok).select(
        *[_unquote_at(i).alias(name) for i, name in enumerate(fields)],
        F.col("landed_at").alias("load_dtm"), "file_path", "line_no")
    quarantined = data.where(~ok).select(
        "file_path", "line_no", F.col("line"), F.size("_parts").alias("n_fields"),
        F.lit(n).alias("expected_fields"), F.col("landed_at"))
    return parsed, quarantined


def _unquote_at(i: int) -> F.Column:
    """The i-th split field, unquoted, with an empty field as NULL."""
    field = F.col("_parts")[i]
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.expr(f"substring(_parts[{i}], 2, length(_parts[{i}]) - 2)")
    value = F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)
