"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from petromart.llm.ranked_search import SearchParams, rank_documents

LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return Counter(t.translate(LOWER) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or ""))


def expected(rows, items, k=10):
    docs = [(i, terms(t)) for i, t in rows]
    n, length, df = sum(1 for _, c in docs if c), sum(c.total() for _, c in docs), Counter(t for _, c in docs for t in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, own in docs:
            pace = 25 + 75 * own.total() * n // max(1, length)
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * own[t] // (1000 * own[t] + 8 * pace))
                        for t, times in terms(text).items() if t in own)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


ODD = [(9000, None), (9001, ""), (9002, " .\n!"), (9003, "É w1 é W1 w2²"), (9004, "w3 " * 500_000), (None, "w1 w2"), (9005, "w5 w6"), (9005, "w5 w6")]


@pytest.mark.parametrize("params", [SearchParams(), SearchParams(k=3, block_docs=4, group_terms=10, index_cells=3000)], ids=["usual", "small blocks and groups"])
def test_ranking_equals_scoring_everything(spark, documents, params):
    rng = random.Random(7)
    topics = [[f"w{rng.randrange(400)}" for _ in range(40)] for _ in range(12)]
    rows = [(i, " ".join(rng.choice(topics[i % 12]) if rng.random() < 0.7 else f"w{rng.randrange(400)}" for _ in range(rng.randrange(60)))) for i in range(600)]
    rows += [(700 + i, rows[3][1]) for i in range(40)] + ODD  # many copies, so that scores are equal
    items = [(i, " ".join(rng.choice(topics[i % 12]) for _ in range(15)) + " W1, w1") for i in range(25)] + [(70, rows[3][1]), (80, None), (81, "?"), (82, "unheardof")]
    table = spark.createDataFrame([(*r, 1) for r in items] + [(*items[0], 1)], "item_id long, text string, rank int")
    assert sorted(map(tuple, rank_documents(documents(rows), table, params).collect())) == expected(rows, items, params.k)


def test_no_documents_or_items(spark, documents):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert rank_documents(documents([]), items).count() == 0
    assert rank_documents(documents([(1, "a")]), items.limit(0)).count() == 0
