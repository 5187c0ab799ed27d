"""Source mixing: exact shares, whole words, equal shards."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from petromart.llm.mixing import MixParams, SplittingTree, mix_documents, mixed_texts, share_out, words_taken


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("sizes, weights, want", [
    ([100, 100, 100], [5, 2, 1], [187.5, 75, 37.5]),
    ([10, 100, 100], [5, 2, 1], [30, 120, 60]),       # the first stops at three times its size
    ([10, 10, 400], [5, 2, 1], [30, 30, 360]),        # and what it leaves takes the second to its limit
    ([0, 50], [5, 2], [0, 50]),
    ([], [], [])])
def test_shares(sizes, weights, want):
    assert share_out(sizes, weights, 3) == pytest.approx(want)


def test_tree_deals_every_block_once():
    quotas = np.array([1000, 0, 37, 400_000])
    tree = SplittingTree(quotas, 13, 5)
    shards = Counter()
    for source, n in enumerate(quotas):
        dealt = list(tree.shards_of(source, 0, int(n)))
        assert [a for _, a, _ in dealt] == [0, *(b for _, _, b in dealt)][:len(dealt)] and (not dealt or dealt[-1][2] == n)
        for shard, start, end in dealt:
            shards[shard] += end - start
            assert list(SplittingTree(quotas, 13, 5).shards_of(source, start, end)) == [(shard, start, end)]  # any task finds the same
    assert sorted(shards) == list(range(13)) and max(shards.values()) - min(shards.values()) <= 1


def test_mix(spark, documents):
    rng = random.Random(9)
    sizes = [(i, rng.choice(["a", "b", "c", "Z", None]), rng.choice([1, 20, 60, 900])) for i in range(150)]
    rows = [(i, " " * (i % 2) + "\n ".join(f"w{i}-{n}" for n in range(size)) + "\t" * (i % 3), "en", source) for i, source, size in sizes]
    rows += [(500, None, "en", "a"), (501, " ", None, "a"), (502, "twice", "en", "b"), (502, "twice", "en", "b"), (503, "lonely", "en", "few")]
    df, params = documents(rows), MixParams(shard_words=4000)
    mix = mix_documents(df, params)
    taken = words_taken(mix).collect()
    assert sorted(map(tuple, taken)) == sorted(map(tuple, words_taken(mix_documents(df.repartition(7), params)).collect()))
    assert sorted((r.doc_id, r["size"]) for r in taken) == sorted((i, len(words(t))) for i, t, *_ in rows)
    names = sorted({r[3] for r in rows}, key=lambda s: (s is None, s or ""))
    have = [sum(len(words(t)) for _, t, _, s in rows if s == name) for name in names]
    targets = dict(zip(names, share_out(have, [[5, 2, 1][i % 3] for i in range(len(names))], 3)))
    source = {r[0]: r[3] for r in rows}
    given = Counter()
    for r in taken:
        assert r.taken <= 3 * r["size"] and r.target == pytest.approx(targets[source[r.doc_id]]) and r.source_size == have[names.index(source[r.doc_id])]
        given[source[r.doc_id]] += r.taken
    assert all(abs(given[name] - target) <= 1 for name, target in targets.items())

    own, shards, out = {r[0]: words(r[1]) for r in rows}, Counter(), Counter()
    for r in mixed_texts(df, mix).collect():
        part = words(r.text)
        at = own[r.doc_id].index(part[0])
        assert part == own[r.doc_id][at:at + len(part)]
        shards[r.shard] += len(part)
        out[r.doc_id] += len(part)
    assert out == Counter({i: n for i in source if (n := sum(r.taken for r in taken if r.doc_id == i))})
    assert len(shards) == -(-sum(have) // 4000) and max(shards.values()) - min(shards.values()) <= 3


def test_no_documents(documents):
    assert words_taken(mix_documents(documents([]))).count() == 0
    assert [(r.doc_id, r.taken) for r in words_taken(mix_documents(documents([(1, None)]))).collect()] == [(1, 0)]
