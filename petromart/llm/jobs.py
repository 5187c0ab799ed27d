"""The corpus operators applied to a folder of tables: each job takes (spark, folder) and returns a DataFrame.

Jobs that need a vocabulary read it from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petromart.llm import (bpe, licenses, line_dedup, mixing, near_dups, neighbours, packing, quality_model, quality_rules, ranked_search,
                           url_filter)
from petromart.llm.storage import read_table

# Which URLs a crawl may use, written by hand: the longest rule that fits decides.
URL_POLICY = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]


def vocabulary(name: str, folder: str | None = None) -> dict[bytes, int]:
    """Token bytes and ids of a rank file in ``folder`` (default: TOKENIZER_DIR)."""
    return packing.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def pack_for_training(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """``documents`` in training sequences of 2048 tokens of the vocabulary in ``folder`` (default: TOKENIZER_DIR)."""
    special = packing.read_special_tokens(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.pack_documents(documents, vocabulary("byte_bpe_50k.tiktoken", folder), special=special)


def remove_boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that many sites share."""
    return line_dedup.boilerplate_report(read_table(spark, folder, "documents"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names or holds."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score by a model co-trained on the labelled ones."""
    documents = read_table(spark, folder, "documents")
    return quality_model.score_documents(documents, quality_model.train_quality_model(documents, read_table(spark, folder, "labels")))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document goes in training sequences of 2048 tokens."""
    return pack_for_training(read_table(spark, folder, "documents"))


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return quality_rules.judge_documents(read_table(spark, folder, "documents"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL; rules are mined from pages that show documents judged toxic or of bad quality."""
    pages = read_table(spark, folder, "pages")
    judged = url_filter.page_labels(pages, read_table(spark, folder, "labels"))
    bad = judged.select("page_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return url_filter.judge_urls(pages, bad, URL_POLICY).drop("confidence")


def page_verdict_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels that judge web pages, by the documents that the pages show."""
    return url_filter.page_labels(read_table(spark, folder, "pages"), read_table(spark, folder, "labels"))


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.token_digests(read_table(spark, folder, "documents"), vocabulary("byte_bpe_multi_50k.tiktoken"))


def search_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 percent of their 4-word shingles."""
    return near_dups.near_duplicates(read_table(spark, folder, "documents"), near_dups.NearDupParams(words=4))


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find items that leaked into the corpus."""
    return ranked_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a training mix takes of every document when sources weigh 5, 2 and 1 in turn."""
    return mixing.words_taken(mixing.mix_documents(read_table(spark, folder, "documents")))
