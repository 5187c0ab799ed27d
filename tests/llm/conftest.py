"""Small tables for the corpus operators, made up for these tests."""

from __future__ import annotations

import os

import pytest

from petromart.llm.jobs import vocabulary

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, kept string, _gone long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build documents from (doc_id, text) or (doc_id, text, lang, source); two more columns clash with results."""

    def build(rows):
        full = [(*r, "en", "a")[:4] if len(r) == 2 else r for r in rows]
        return spark.createDataFrame([(*r, len(r[1] or ""), "x", 7) for r in full], DOCUMENT)

    return build


@pytest.fixture(scope="session")
def ranks():
    return vocabulary("byte_bpe_multi_50k.tiktoken", os.environ["TOKENIZER_DIR"])
