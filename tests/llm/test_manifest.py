"""The manifest against trees built level by level in plain Python."""

from __future__ import annotations

import hashlib

import pytest

from petromart.llm.manifest import OpenTree, build_manifest, check_manifest, fold, joint_digest, levels_above


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def whole_tree(nodes):
    """(root, siblings of each leaf from the bottom up)."""
    below, proofs = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [range(a, min(a + 8, len(nodes))) for a in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    proofs[leaf] += [nodes[j] for j in run if j != i]
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        nodes = [digest(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def expected(rows):
    groups = sorted({r[2] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for group in groups:
        own = sorted(((r[0] if r[0] is not None else -1, leaf(r), r[0]) for r in rows if r[2] == group))
        trees.append((own, *whole_tree([digest_ for _, digest_, _ in own])))
    root, last = whole_tree([top for _, top, _ in trees])
    return root, sorted(((doc_id, own_leaf, top, root, digest(*proof, *last[g])) for g, (own, top, proofs) in enumerate(trees)
                         for (_, own_leaf, doc_id), proof in zip(own, proofs)), key=str)


# Numbers of leaves around a full run and a full block.
@pytest.mark.parametrize("size", [1, 8, 9, 4096, 4097])
def test_manifest_equals_whole_trees(spark, size):
    rows = [(i * 7 % size, f"s{i % 3}", "en", i, f"Text Ä {i}") for i in range(size)]
    rows += [(5, None, None, None, None), (6, "", None, 0, ""), (6, "", None, 0, ""), (None, "s", "É", 1, "long " * 50_000), (3, "s", "de", 1, "One")]
    schema = "doc_id long, source string, lang string, n_chars long, text string, later string, place int, witness string"
    df = spark.createDataFrame([(*r, (r[4] or "").lower() if r[0] == 3 else r[4], 1, "x") for r in rows], schema)
    root, want = expected(rows)
    got = check_manifest(build_manifest(df, later={"text": "later"})).collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in got), key=str) == want
    assert {r.doc_id for r in got if not r.verified} == {3}
    assert all((r.folded_root == root) == r.verified for r in got)
    assert check_manifest(build_manifest(df)).where("not verified").count() == 0


def test_no_rows_no_manifest(documents):
    assert check_manifest(build_manifest(documents([]))).count() == 0


@pytest.mark.parametrize("size", [1, 2, 8, 9, 64, 65, 700])
def test_appended_leaves_prove_themselves(size):
    leaves = [joint_digest(bytes([i % 256, i // 256])) for i in range(size)]
    tree = OpenTree(levels_above(size))
    for node in leaves:
        tree.append(node)
    root = tree.close()
    for place, (node, witness) in enumerate(zip(leaves, tree.witnesses)):
        assert fold(node, b"".join(witness), [(place, size)]) == root
        assert size == 1 or fold(joint_digest(node), b"".join(witness), [(place, size)]) != root
