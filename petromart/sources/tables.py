"""Read tables by name from a folder of Parquet tables.

A folder holds one entry per table, either ``<name>.parquet`` (a file or a
folder of part files) or ``<name>/``.  Tables with a declared schema are
returned with exactly the declared columns, in declared order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petromart import schemas
from petromart.sources import fs


class TableFolder:
    """Read-only access to the tables in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str | None:
        for candidate in (f"{self.folder}/{name}.parquet", f"{self.folder}/{name}"):
            if fs.exists(self.spark, candidate):
                return candidate
        return None

    def has(self, name: str) -> bool:
        return self.path(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} not found in {self.folder}")
        return conform(self.spark.read.parquet(path), name)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` in order, cast to the declared types."""
    schema = schemas.SCHEMAS.get(name)
    if schema is None:
        return df
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name not in present:
            raise ValueError(f"table {name!r} lacks column {field.name!r}")
        cols.append(df[field.name].cast(field.dataType).alias(field.name))
    return df.select(*cols)
