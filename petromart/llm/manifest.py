"""A Merkle manifest: one root digest for a dataset, and for every row the proof that it belongs to it.

The rows of a group are the leaves of a tree in which every eight neighbours
have one parent; the groups' roots are the leaves of a last tree.  Leaves are
appended from the left.  Each keeps a witness, the siblings met on its way up,
which starts in the open subtree it is appended to and is extended whenever
that subtree is completed.  Aligned blocks of leaves grow side by side in
different tasks; their roots are then appended to the next tree up, and what
these gain as witnesses is handed down to their leaves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petromart.llm.running import running_totals
from petromart.llm.storage import store

RUN = 8
BLOCK_LEVELS = 4
BLOCK = RUN ** BLOCK_LEVELS
DIGEST = 32
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def joint_digest(digests: bytes) -> bytes:
    """SHA-256 of digests written one after another in lowercase hex."""
    return hashlib.sha256(digests.hex().encode()).digest()


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row: each value as its length in UTF-8 bytes, a colon and the value, or as ``-`` for NULL."""
    texts = [c.cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256))


class OpenTree:
    """The right edge of a growing tree of ``levels`` levels, with the witnesses of all its leaves."""

    def __init__(self, levels: int):
        self.levels = levels
        self.witnesses: list[list[bytes]] = []
        # For each level the nodes that wait for their siblings, each with the leaves below it.
        self.waiting: list[list[tuple[bytes, range]]] = [[] for _ in range(levels + 1)]

    def append(self, leaf: bytes) -> None:
        self.witnesses.append([])
        self._add(0, leaf, range(len(self.witnesses) - 1, len(self.witnesses)))

    def _add(self, level: int, node: bytes, below: range) -> None:
        self.waiting[level].append((node, below))
        if len(self.waiting[level]) == RUN and level < self.levels:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.waiting[level] = self.waiting[level], []
        nodes = b"".join(node for node, _ in run)
        for i, (_, below) in enumerate(run):
            siblings = nodes[:i * DIGEST] + nodes[(i + 1) * DIGEST:]
            for leaf in below:
                self.witnesses[leaf].append(siblings)
        self._add(level + 1, joint_digest(nodes), range(run[0][1].start, run[-1][1].stop))

    def close(self) -> bytes:
        """Complete the last run of every level, however short; the root."""
        for level in range(self.levels):
            if self.waiting[level]:
                self._complete(level)
        return self.waiting[self.levels][0][0]


def levels_above(leaves: int) -> int:
    """Levels of a tree over so many leaves; none above a single one."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // RUN), levels + 1
    return levels


def _grow_blocks(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, place, size, node) with ``witness`` and ``top`` within their aligned block of leaves."""
    names = [*nodes.columns, "witness", "top"]
    tree, place, size, node = (nodes.columns.index(c) for c in ("tree", "place", "size", "node"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        growing, key, rows, ready, witnesses, tops = None, None, [], [], [], []

        def finish() -> None:
            if growing:
                root = growing.close()
                ready.extend(rows)
                witnesses.extend(b"".join(w) for w in growing.witnesses)
                tops.extend([root] * len(rows))

        def batch_of() -> pa.RecordBatch:
            columns = [pa.array([r[i] for r in ready], types.field(i).type) for i in range(len(types))]
            return pa.RecordBatch.from_arrays([*columns, pa.array(witnesses, pa.binary()), pa.array(tops, pa.binary())], names)

        types = None
        for batch in batches:
            types = batch.schema
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if growing is None or key != (row[tree], row[place] // BLOCK):
                    finish()
                    if len(ready) >= BLOCK:
                        yield batch_of()
                        ready, witnesses, tops = [], [], []
                    key, rows = (row[tree], row[place] // BLOCK), []
                    growing = OpenTree(min(BLOCK_LEVELS, levels_above(row[size])))
                growing.append(row[node])
                rows.append(row)
        finish()
        if ready:
            yield batch_of()

    block = F.expr(f"place div {BLOCK}")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema.fields)
    return (nodes.repartition("tree", block).sortWithinPartitions("tree", "place")
            .mapInArrow(run, f"{kinds}, witness binary, top binary"))


def _grow(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(leaves with the witness and root of their block; for each block (tree, block, witness, top) up to the root of its tree)."""
    leaves = store(_grow_blocks(nodes), "witnesses")
    roots = leaves.where(F.col("place") % BLOCK == 0).select(
        "tree", F.expr(f"place div {BLOCK}").alias("place"), F.expr(f"(size - 1) div {BLOCK} + 1").alias("size"), F.col("top").alias("node"))
    if (roots.agg(F.max("size")).first()[0] or 0) <= 1:
        return leaves, roots.select("tree", F.col("place").alias("block"), F.lit(b"").alias("witness"), F.col("node").alias("top"))
    return leaves, _with_upper(*_grow(roots)).select("tree", F.col("place").alias("block"), "witness", "top")


def _with_upper(leaves: DataFrame, blocks: DataFrame) -> DataFrame:
    """Leaves whose witness and root reach as far as those of their block."""
    upper = blocks.select(*(F.col(c).alias(f"_{c}") for c in blocks.columns))
    here = F.col("tree").eqNullSafe(F.col("_tree")) & (F.expr(f"place div {BLOCK}") == F.col("_block"))
    passed = [c for c in upper.columns if c not in ("_tree", "_block", "_witness", "_top")]
    return leaves.join(upper, here).select(
        *(c for c in leaves.columns if c not in ("witness", "top")), F.concat("witness", "_witness").alias("witness"), F.col("_top").alias("top"),
        *(F.col(c).alias(c[1:]) for c in passed))


def build_manifest(documents: DataFrame, later: dict[str, str] | None = None, columns: tuple[str, ...] = LEAF_COLUMNS,
                   group: str = "lang", order: str = "doc_id") -> DataFrame:
    """One row per document: doc_id, leaf, witness, subroot, root, its place in the trees, and ``later_leaf``.

    ``columns`` make up the leaf.  Trees are built for each ``group`` in
    ascending ``order``; NULL is a group, and a NULL in ``order`` comes first.
    Repeated rows are leaves of their own.  ``later`` names, for some columns,
    others that hold the values of a later copy; ``later_leaf`` is the digest
    of that copy.  No rows give no manifest.  Further columns are ignored.
    """
    later = later or {}
    leaves = documents.select(
        F.col(group).cast("string").alias("tree"), F.col(order).alias("doc_id"), row_digest([F.col(c) for c in columns]).alias("node"),
        row_digest([F.col(later.get(c, c)) for c in columns]).alias("later_leaf") if later else F.lit(None).cast("binary").alias("later_leaf"))
    placed = running_totals(leaves, "tree", ["doc_id", "node"], F.lit(1)).withColumnsRenamed({"before": "place", "total": "size"})
    leaves, blocks = _grow(placed)

    subroots = blocks.where("block = 0").select(F.lit("").alias("all"), F.col("tree").alias("group"), F.col("top").alias("node"))
    groups = running_totals(subroots, "all", ["group"], F.lit(1)).withColumnsRenamed({"all": "tree", "before": "place", "total": "size"})
    tops = _with_upper(*_grow(groups)).select(
        F.col("group").alias("_group"), F.col("witness").alias("_last"), F.col("top").alias("root"), F.col("place").alias("group_place"),
        F.col("size").alias("n_groups"))
    blocks = blocks.join(tops, F.col("tree").eqNullSafe(F.col("_group"))).select(
        "tree", "block", F.concat("witness", "_last").alias("witness"), "top", "root", "group_place", "n_groups")
    return _with_upper(leaves, blocks).withColumnsRenamed({"tree": "group", "node": "leaf", "top": "subroot"})


def fold(leaf: bytes, witness: bytes, places: list[tuple[int, int]]) -> bytes:
    """The root that ``leaf`` leads to with the siblings in ``witness``; ``places`` are (place, leaves) in each tree passed."""
    node, at = leaf, 0
    for place, size in places:
        while size > 1:
            others = witness[at:at + DIGEST * (min(RUN, size - place // RUN * RUN) - 1)]
            at, own = at + len(others), DIGEST * (place % RUN)
            node = joint_digest(others[:own] + node + others[own:])
            place, size = place // RUN, -(-size // RUN)
    return node


def check_manifest(manifest: DataFrame) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified): every proof followed up to the root.

    ``proof_sha256`` is the joint digest of the witness.  ``folded_root`` is
    where the later copy's digest leads, or the document's own if there is no
    later copy; ``verified`` says whether that is the root.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, witnesses, place, size, group, groups = (c.to_pylist() for c in batch.columns[4:])
            folded = [fold(leaf, w, [(p, n), (g, m)]) for leaf, w, p, n, g, m in zip(start, witnesses, place, size, group, groups)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array([joint_digest(w) for w in witnesses], pa.binary()), pa.array(folded, pa.binary())],
                ["doc_id", "leaf", "subroot", "root", "proof", "folded"])

    followed = manifest.select("doc_id", "leaf", "subroot", "root", F.coalesce("later_leaf", "leaf").alias("start"), "witness",
                               "place", "size", "group_place", "n_groups").mapInArrow(
        run, f"doc_id {manifest.schema['doc_id'].dataType.simpleString()}, leaf binary, subroot binary, root binary, proof binary, folded binary")
    text = lambda c: F.lower(F.hex(c))
    return followed.select("doc_id", *(text(c).alias(c) for c in ("leaf", "subroot", "root")), text("proof").alias("proof_sha256"),
                           text("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))
