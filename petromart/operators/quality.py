"""Checks of the declared constraints, which Parquet tables do not enforce.

Each check returns the violating rows; nothing is dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petromart.functions.expressions import format_timestamp


def key_text(df: DataFrame, cols: list[Column | str]) -> Column:
    """Key values as text joined by '|' (timestamps as yyyy-MM-dd HH:mm:ss, NULL as empty)."""
    parts = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        dtype = df.select(col).schema.fields[0].dataType.simpleString()
        text = format_timestamp(col) if dtype.startswith("timestamp") else col.cast("string")
        parts.append(F.coalesce(text, F.lit("")))
    out = parts[0]
    for p in parts[1:]:
        out = F.concat(out, F.lit("|"), p)
    return out


def duplicate_keys(df: DataFrame, table: str, key_name: str, cols: list[Column | str]) -> DataFrame:
    """Key values held by two or more rows (a NULL key counts as a value)."""
    keyed = df.select(*[(F.col(c) if isinstance(c, str) else c).alias(f"_k{i}") for i, c in enumerate(cols)])
    grouped = keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") >= 2)
    return grouped.select(F.lit(table).alias("table_name"), F.lit(key_name).alias("key_columns"),
                          key_text(grouped, keyed.columns).alias("key_value"), "n_rows")


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, relation: str) -> DataFrame:
    """Distinct non-NULL child values with no parent row, and the child rows holding each."""
    counts = (child.where(F.col(child_col).isNotNull())
              .groupBy(F.col(child_col).cast("long").alias("orphan_value"))
              .agg(F.count(F.lit(1)).alias("n_rows")))
    parents = parent.select(F.col(parent_col).cast("long").alias("orphan_value")).distinct()
    return counts.join(parents, "orphan_value", "left_anti").select(
        F.lit(relation).alias("relation"), "orphan_value", "n_rows")


def domain_violations(df: DataFrame, table: str, column: str, id_col: str, allowed: tuple[str, ...]) -> DataFrame:
    """Rows whose value is NULL or not exactly one of ``allowed``."""
    bad = df.where(F.col(column).isNull() | ~F.col(column).isin(*allowed))
    return bad.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                      F.col(id_col).cast("long").alias("row_id"), F.col(column).cast("string").alias("bad_value"))


def length_violations(df: DataFrame, table: str, limits: list[tuple[str, int]]) -> DataFrame:
    """One row per row and column whose text is longer than its limit (NULL never violates).

    One pass over the table: each row's over-long columns are gathered into
    an array and exploded, so only violations leave the scan.
    """
    checks = F.array(*[F.struct(F.lit(c).alias("column_name"), F.length(c).cast("int").alias("length"),
                                F.lit(n).cast("int").alias("limit_chars")) for c, n in limits])
    over = F.filter(checks, lambda x: x["length"] > x["limit_chars"])
    return (df.select("load_id", F.explode(over).alias("_v"))
            .select(F.lit(table).alias("table_name"), "load_id", "_v.column_name", "_v.length", "_v.limit_chars"))


def null_violations(df: DataFrame, table: str, schema, id_col: str | None = None) -> DataFrame:
    """One row per row and required (non-nullable) column holding NULL, found in one pass."""
    required = [f.name for f in schema.fields if not f.nullable and f.name in df.columns]
    row_id = F.col(id_col).cast("string") if id_col else F.lit(None).cast("string")
    if not required:
        return df.sparkSession.createDataFrame([], "table_name string, row_id string, column_name string")
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]), lambda x: x.isNotNull())
    return df.select(F.lit(table).alias("table_name"), row_id.alias("row_id"),
                     F.explode(missing).alias("column_name"))


def apply_defaults(df: DataFrame, schema, defaults: dict, run_ts: str | None = None) -> DataFrame:
    """Add declared columns the rows omit, filled with their default; an explicit NULL stays NULL.

    ``defaults`` maps a column to a literal value or to ``"now"`` for the
    run time.  Columns still missing after that are added as NULL.  The
    result has the schema's columns, in order.
    """
    from petromart.functions.expressions import run_timestamp

    out = df
    for field in schema.fields:
        if field.name in out.columns:
            continue
        value = defaults.get(field.name)
        col = run_timestamp(run_ts) if value == "now" else F.lit(value)
        out = out.withColumn(field.name, col.cast(field.dataType))
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
