"""Near-duplicates against all pairs of full shingle sets."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from petromart.llm.components import star_components
from petromart.llm.near_dups import NearDupParams, drop_near_duplicates, near_duplicates


def shingles(text, k):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def expected(rows, k):
    sets = {i: shingles(t, k) for i, t in rows}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def variants(seed):
    """Families of texts in which single words were changed, so that similarities lie around the threshold."""
    rng = random.Random(seed)
    rows = []
    for family in range(6):
        words = [f"w{rng.randrange(900)}" for _ in range(rng.choice([12, 80, 150]))]
        for _ in range(12):
            own = list(words)
            for _ in range(rng.randrange(5)):
                own[rng.randrange(len(own))] = f"x{rng.randrange(99)}"
            rows.append((len(rows), " ".join(own)))
    return rows


ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "Same words"), (904, "same\nWORDS"), (905, "É a b c"), (906, "é a b c"),
       (907, "long " * 30_000), (908, "LONG " * 29_000)]


@pytest.mark.parametrize("params", [NearDupParams(words=4), NearDupParams(), NearDupParams(words=4, block_bytes=4000)],
                         ids=["four words", "five words", "families in several blocks"])
def test_groups_equal_all_pairs(documents, params):
    rows = variants(3) + ODD
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents(rows), params).collect()}
    assert got == expected(rows, params.words)


def test_many_exact_copies_keep_the_least_id(documents):
    rows = [(i, "one text copied over and over by everyone") for i in range(50, 350)] + [(7, "another text that stands alone here")]
    assert sorted(r.doc_id for r in drop_near_duplicates(documents(rows)).collect()) == [7, 50]


def test_repeated_rows_missing_ids_and_no_rows(documents):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f")]
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates(documents(rows)).collect()), key=str)
    assert got == [(1, 1, True), (1, 1, True), (2, 1, False), (None, None, True)]
    assert drop_near_duplicates(documents(rows)).count() == 3
    assert near_duplicates(documents([])).count() == 0


def test_components_of_a_chain_a_star_and_self_links(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(5, 5), (3, 2), (None, 1), (200, 200)]
    got = {r.node: r.component for r in star_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}
