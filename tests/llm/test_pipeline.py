"""The corpus pipeline from documents to training sequences, on rows made up for this test."""

from __future__ import annotations

import random

import corpus_pipeline
from petromart.llm.storage import store

FOOTER = "Subscribe to our letter and never miss a thing"


def prose(rng, n):
    return " ".join(f"{rng.choice(('the', 'plain', 'story', 'goes', 'along', 'small', 'roads'))}{rng.randrange(90)}" for _ in range(n))


def test_stories_survive_once_and_junk_and_footers_go(spark, documents, tmp_path):
    rng = random.Random(1)
    good = [(i, f"{prose(rng, 120)}\n{FOOTER}", "en", f"s{i % 15}") for i in range(150)]
    story = prose(rng, 120)
    copies = [(200 + i, f"The paper of town {i}\n{story}", "en", f"s{i}") for i in range(12)]
    junk = [(300 + i, " ### ".join(prose(rng, 1).upper() for _ in range(90)), "en", f"s{i % 15}") for i in range(60)]
    odd = [(400, None, None, None), (401, "", "en", "s1")]
    folder = str(tmp_path)
    documents(good + copies + junk + odd).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1) for i in range(0, 150, 2)] + [(300 + i, 0) for i in range(0, 60, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, folder), "stage")
        assert docs.columns == spark.read.parquet(f"{folder}/documents.parquet").columns, name
    left = {r.doc_id: r.text for r in docs.collect()}
    assert [i for i in left if 200 <= i < 300] == [200] and story in left[200]
    assert not any(i >= 300 for i in left) and not any(FOOTER in text for text in left.values())
    assert sum(i < 150 for i in left) >= 0.9 * len(good)

    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == set(left)
    used = {}
    for r in packed:
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in used.values():
        ends = [0]
        for offset, length in sorted(pieces):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 2048
