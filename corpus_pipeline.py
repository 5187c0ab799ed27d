"""From raw documents to packed training sequences, one stored step after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petromart.llm import line_dedup, near_dups, quality_model, quality_rules
from petromart.llm.jobs import pack_for_training
from petromart.llm.storage import read_table, store


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the co-trained quality model keeps."""
    return quality_model.keep_good_pages(docs, quality_model.train_quality_model(docs, read_table(spark, folder, "labels")))


def drop_outliers(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents within the limits of their language and source."""
    return quality_rules.keep_good_documents(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many sites share."""
    return line_dedup.remove_boilerplate(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dups.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of the remaining documents in training sequences."""
    return pack_for_training(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("quality rules", drop_outliers),
    ("line dedup", drop_boilerplate),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each stored as Parquet and read again by the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
