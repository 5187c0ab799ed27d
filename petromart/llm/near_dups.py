"""Near-duplicate documents by MinHash.

Documents are sets of word shingles.  Each set gets many minima of universal
hash functions; documents whose minima agree on all rows of a band are
candidates.  Exact copies are folded first, so a text repeated a million
times is compared once.  Candidates that hang together form a family; inside
a family signatures rule out distant pairs and the full shingle sets confirm
the rest, and only a spanning set of confirmed links leaves the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petromart.llm.components import star_components
from petromart.llm.storage import store


@dataclass(frozen=True)
class NearDupParams:
    """Word shingles of ``words`` words; linked when 100 * intersection >= percent * union.

    With 26 bands of 5 minima a pair at 0.8 is missed with a chance of 3 in 100,000.
    Families whose shingle sets exceed ``block_bytes`` are compared block against block.
    """

    words: int = 5
    percent: int = 80
    bands: int = 26
    rows: int = 5
    block_bytes: int = 32_000_000

    @property
    def minima(self) -> int:
        return self.bands * self.rows

    @property
    def least_match(self) -> float:
        """Signature similarity below which a pair at the threshold falls with a chance under one in a million."""
        p = self.percent / 100
        return p - 5 * (p * (1 - p) / self.minima) ** 0.5


class _WordHashes(dict):
    """64-bit hashes of words, kept between batches up to a bounded number."""

    LIMIT = 400_000

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def trim(self) -> None:
        if len(self) > self.LIMIT:
            self.clear()


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: bytes | None, words: int, hashes: dict) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles.

    A-Z are lower-cased and words split at ASCII white space.  Fewer words
    than a shingle make one shingle of them all; no word makes none.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens))
    k = min(words, len(h))
    n = len(h) - k + 1
    out = np.full(n, k, np.uint64)
    for i in range(k):
        out = out * np.uint64(0xD6E8FEB86659FD93) + h[i:i + n]
    return np.unique(_mix(out))


def _signatures(sets: list[np.ndarray], p: NearDupParams) -> np.ndarray:
    """Minima of ``p.minima`` universal hash functions for non-empty sets, a row for each set."""
    rng = np.random.default_rng(20_011)
    a = rng.integers(0, 2**31, p.minima, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    b = rng.integers(0, 2**32, p.minima, dtype=np.uint32)
    out = np.empty((len(sets), p.minima), np.uint32)
    at = 0
    while at < len(sets):
        end, size = at, 0
        while end < len(sets) and (end == at or size + len(sets[end]) <= 65_536):
            size += len(sets[end])
            end += 1
        x = (np.concatenate(sets[at:end]) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0] + [len(s) for s in sets[at:end - 1]])
        for k in range(p.minima):
            out[at:end, k] = np.minimum.reduceat(x * a[k] + b[k], starts)
        at = end
    return out


def _buckets(minima: np.ndarray, p: NearDupParams) -> np.ndarray:
    """One 64-bit key for each band of each row of minima."""
    keys = np.tile(np.arange(1, p.bands + 1, dtype=np.uint64), (len(minima), 1))
    cells = minima.astype(np.uint64).reshape(len(minima), p.bands, p.rows)
    for r in range(p.rows):
        keys = _mix(keys * np.uint64(0xD6E8FEB86659FD93) + cells[:, :, r])
    return keys.view(np.int64)


PRINT_SCHEMA = "doc_id long, n_shingles long, digest binary, signature binary, buckets array<long>"


def fingerprints(documents: DataFrame, p: NearDupParams) -> DataFrame:
    """Per document: number of shingles, digest of the set, signature (a byte of each minimum), band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            hashes.trim()
            sets = [shingle_set(t, p.words, hashes) for t in batch.column(1).to_pylist()]
            full = [i for i, s in enumerate(sets) if len(s)]
            signature, buckets = [None] * len(sets), [None] * len(sets)
            if full:
                minima = _signatures([sets[i] for i in full], p)
                for i, m, keys in zip(full, minima.astype(np.uint8), _buckets(minima, p)):
                    signature[i], buckets[i] = m.tobytes(), keys
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array(signature, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "signature", "buckets"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, PRINT_SCHEMA)


def _intersection(a: np.ndarray, b: np.ndarray) -> int:
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int((b[at] == a).sum())


def _links(nodes: list, sides: np.ndarray, sets: list[np.ndarray], signatures: np.ndarray,
           p: NearDupParams) -> list[tuple[int, int]]:
    """A spanning set of the confirmed links among the sets of one cell.

    Sets that links connect already are not compared again, so copies of one text cost little more than one pass each.

    ``sides`` tells the block of each set; where there are two blocks, only pairs across them are compared.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    nodes, sides, signatures, sizes = [nodes[i] for i in order], sides[order], signatures[order], sizes[order]
    across = len(set(sides.tolist())) > 1
    group = np.arange(len(nodes))
    members = {i: [i] for i in range(len(nodes))}
    found = []
    for i in range(len(nodes) - 1):
        # Sets of up to the size that can still be similar, and not linked to this one so far.
        end = np.searchsorted(sizes, 100 * sizes[i] // p.percent, "right")
        others = np.flatnonzero(group[i + 1:end] != group[i]) + i + 1
        if across:
            others = others[sides[others] != sides[i]]
        match = (signatures[others] == signatures[i]).mean(axis=1)
        near = (match - 1 / 256) / (1 - 1 / 256) >= p.least_match
        for j in others[near][np.argsort(-match[near], kind="stable")].tolist():
            if group[i] == group[j]:
                continue
            common = _intersection(sets[order[i]], sets[order[j]])
            if 100 * common >= p.percent * (sizes[i] + sizes[j] - common):
                small, large = sorted((int(group[i]), int(group[j])), key=lambda g: len(members[g]))
                group[members[small]] = large
                members[large] += members.pop(small)
                found.append((nodes[i], nodes[j]))
    return found


def _confirmed_links(documents: DataFrame, members: DataFrame, p: NearDupParams) -> DataFrame:
    """Links between the members (node, family, blocks) of the same family, checked on full sets."""

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            hashes.trim()
            sets = [shingle_set(t, p.words, hashes) for t in batch.column(3).to_pylist()]
            full = [i for i, s in enumerate(sets) if len(s)]
            if full:
                signatures = _signatures([sets[i] for i in full], p).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([
                    *(c.take(pa.array(full)) for c in batch.columns[:3]),
                    pa.array([s.tobytes() for s in signatures], pa.binary()),
                    pa.array([sets[i].tobytes() for i in full], pa.binary())],
                    ["node", "family", "blocks", "signature", "shingles"])

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, []

        def flush() -> pa.RecordBatch:
            found = []
            if len(rows) > 1:
                nodes, sides, signatures, sets = zip(*rows)
                found = _links(list(nodes), np.array(sides), [np.frombuffer(s, np.uint64) for s in sets],
                               np.stack([np.frombuffer(s, np.uint8) for s in signatures]), p)
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            for family, low, high, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if (family, low, high) != key:
                    yield flush()
                    key, rows = (family, low, high), []
                rows.append(row)
        yield flush()

    sets = (documents.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("binary").alias("text"))
            .join(members, "node").select("node", "family", "blocks", "text")
            .mapInArrow(sets_of, "node long, family long, blocks long, signature binary, shingles binary"))
    # Block i of n meets every block k in the cell (min(i, k), max(i, k)).
    cells = (sets.withColumn("side", F.pmod(F.xxhash64("node"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("family", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"),
                     "node", "side", "signature", "shingles"))
    return (cells.repartition("family", "low", "high").sortWithinPartitions("family", "low", "high", "node")
            .mapInArrow(confirm, "a long, b long"))


def near_duplicates(documents: DataFrame, params: NearDupParams = NearDupParams()) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``documents`` (doc_id, text).

    Documents are linked when their shingle sets reach the similarity, and a
    component holds all that links connect; ``component_id`` is its least
    doc_id and ``kept`` marks that document.  A NULL or blank text has no
    shingles and stays alone.  Rows that repeat a doc_id belong to one
    component; a row without doc_id is linked with nothing, gets no
    component and is kept.  Other columns are ignored.
    """
    prints = store(fingerprints(documents, params), "fingerprints")
    named = prints.where("doc_id is not null and n_shingles > 0")
    classes = store(named.groupBy("digest").agg(F.min("doc_id").alias("node")), "classes")
    firsts = (named.join(classes.withColumnRenamed("digest", "_digest"),
                         (F.col("digest") == F.col("_digest")) & (F.col("doc_id") == F.col("node")), "inner")
              .select("node", "n_shingles", "buckets"))

    in_bucket = firsts.select("node", F.explode("buckets").alias("bucket"))
    pivots = in_bucket.groupBy("bucket").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).where("pivot < last")
    families = star_components(in_bucket.join(pivots, "bucket").select("node", "pivot"))

    members = (firsts.groupBy("node").agg(F.sum("n_shingles").alias("n_shingles"))
               .join(families.withColumnRenamed("component", "family"), "node"))
    blocks = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") * 8 / params.block_bytes).alias("blocks"))
    links = _confirmed_links(documents, members.join(blocks, "family").select("node", "family", "blocks"), params)

    labels = star_components(links)
    labelled = (classes.join(labels, "node", "left")
                .select(F.col("digest").alias("_digest"), F.coalesce("component", "node").alias("component")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (prints.join(labelled, F.col("digest") == F.col("_digest"), "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def drop_near_duplicates(documents: DataFrame, params: NearDupParams = NearDupParams()) -> DataFrame:
    """``documents`` with one document of each group of near-duplicates: the one with the least doc_id.

    Exact repeats of a whole row with one doc_id all stay, as they are the same document.
    """
    gone = near_duplicates(documents, params).where("not kept").select(F.col("doc_id").alias("_gone")).distinct()
    return documents.join(gone, documents["doc_id"] == gone["_gone"], "left_anti")
