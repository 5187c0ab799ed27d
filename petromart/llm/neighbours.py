"""Approximate nearest neighbours by counting hash collisions.

Every vector is projected on a few random lines and each line keeps its
vectors sorted.  A query opens a window around its own projection on every
line; a vector seen in enough windows is verified with its exact distance.
Windows start narrow and grow by a constant factor (which re-hashes every
vector without storing it again) until enough near vectors are verified.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SearchParams:
    """``lines`` projections; verified after ``collisions`` of them; windows grow by ``growth``.

    A search ends when its k-th distance lies well within the windows, or after verifying ``verified_share`` of a block and k more.  Vectors are
    searched in blocks of about ``block_rows``, queries in groups of about
    ``group_rows``; every block answers for every query.
    """

    k: int = 10
    lines: int = 80
    collisions: int = 48
    growth: float = 1.15
    verified_share: float = 0.25
    block_rows: int = 8192
    group_rows: int = 1024


class ProjectionIndex:
    """Sorted projections of one block of vectors, all lines in one ascending array."""

    def __init__(self, vectors: np.ndarray, names: np.ndarray, p: SearchParams):
        self.p, self.vectors = p, vectors
        ids, self.ids = np.unique(names, return_inverse=True)
        self.n_ids = len(ids)
        self.lines = np.random.default_rng(31).standard_normal((vectors.shape[1], p.lines))
        at = vectors @ self.lines
        spread = float(np.median(at.std(axis=0)))
        self.first_width = spread / 2 if spread > 0 else 1.0
        # Lines stand so far apart that no window reaches into the next one.
        self.gap = 4 * float(np.abs(at).max()) + 1
        self.starts = np.arange(p.lines) * len(vectors)
        self.rows = np.argsort(at, axis=0, kind="stable").T.ravel()
        self.sorted = (np.sort(at, axis=0) + np.arange(p.lines) * self.gap).T.ravel()

    def _window(self, centre: np.ndarray, half: float) -> tuple[np.ndarray, np.ndarray]:
        middle = centre + np.arange(self.p.lines) * self.gap
        ends = self.starts + len(self.vectors)
        low, high = np.searchsorted(self.sorted, np.stack([middle - half, middle + half]))
        return np.clip(low, self.starts, ends), np.clip(high, self.starts, ends)

    def _by_id(self, rows: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """The least of ``distances`` for each id among ``rows``."""
        if self.n_ids == len(self.vectors):
            return distances
        nearest = np.full(self.n_ids, np.inf)
        np.minimum.at(nearest, self.ids[rows], distances)
        return nearest[nearest < np.inf]

    def search(self, query: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and distances of the rows verified for ``query``; ``own`` marks rows that take no part."""
        p, n = self.p, len(self.vectors)
        centre = query @ self.lines
        low, high = self._window(centre, 0.0)
        seen = np.zeros(n, np.int64)
        done = own.copy()
        rows, distances = [np.empty(0, np.int64)], [np.empty(0)]
        found, others, half = 0, n - int(own.sum()), self.first_width
        wanted = min(p.k, self.n_ids - int(own.any()))
        while found < others:
            below, above = self._window(centre, half)
            # Only what the wider windows add is counted.
            seen += np.bincount(np.concatenate([self.rows[a:b] for a, b in zip(
                np.append(below, high).tolist(), np.append(low, above).tolist())]), minlength=n)
            low, high = below, above
            new = np.flatnonzero((seen >= p.collisions) & ~done)
            done[new] = True
            found += len(new)
            rows.append(new)
            apart = self.vectors[new] - query
            distances.append(np.sqrt(np.einsum("ij,ij->i", apart, apart)))
            if found >= wanted:
                # Rows that repeat an id are one result, so ids are what has to suffice.
                nearest = self._by_id(np.concatenate(rows), np.concatenate(distances))
                # A vector at 0.9 times the half window is expected in 73 of 100 windows.
                if len(nearest) >= wanted and (np.partition(nearest, wanted - 1)[wanted - 1] <= 0.9 * half
                                               or len(nearest) >= p.k + p.verified_share * self.n_ids):
                    break
            half *= p.growth
        return np.concatenate(rows), np.concatenate(distances)


def usable(embedding: Column) -> Column:
    """Whether a vector can be searched: not NULL or zero, every component present and finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, params: SearchParams = SearchParams()) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest rows found for each query, by Euclidean distance.

    Both frames hold vec_id and embedding.  Ties go to the smaller vec_id; a
    query never finds rows with its own id, and rows that repeat an id count
    once, by the nearest of them.  Rows without id or a usable vector take no part, and vectors of
    different lengths never meet.  With k candidates or fewer all are returned.
    """
    p = params

    def clean(df: DataFrame) -> DataFrame:
        return (df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
                .where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).distinct())

    vectors, queries = clean(vectors), clean(queries)
    blocks = max(1, -(-vectors.count() // p.block_rows))
    groups = max(1, -(-queries.count() // p.group_rows))
    shape = F.size("embedding").alias("size")

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int, is_query: bool) -> DataFrame:
        return (df.select(shape, F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n_own)).cast("int").alias(own),
                          F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other),
                          F.lit(is_query).alias("is_query"), "vec_id", "embedding")
                .select("size", "block", "group", "is_query", "vec_id", "embedding"))

    cells = dealt(vectors, "block", blocks, "group", groups, False).union(
        dealt(queries, "group", groups, "block", blocks, True))

    def search(table: pa.Table) -> pa.Table:
        size = table.column("size")[0].as_py()
        flat = table.column("embedding").combine_chunks()
        flat = flat.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
        ids, asks = table.column("vec_id").to_numpy(), table.column("is_query").to_numpy()
        out: list[tuple[int, int, float]] = []
        names, points = ids[~asks], flat[~asks]
        if len(points):
            index = ProjectionIndex(points, names, p)
            for query_id, query in zip(ids[asks], flat[asks]):
                rows, distances = index.search(query, names == query_id)
                best = np.lexsort((names[rows], distances))
                taken: dict[int, float] = {}
                for r in best:
                    taken.setdefault(int(names[rows[r]]), float(distances[r]))
                    if len(taken) == p.k:
                        break
                out.extend((int(query_id), vec_id, score) for vec_id, score in taken.items())
        query_ids, vec_ids, scores = zip(*out) if out else ((), (), ())
        return pa.table({"query_id": pa.array(query_ids, pa.int64()), "vec_id": pa.array(vec_ids, pa.int64()),
                         "score": pa.array(scores, pa.float64())})

    found = cells.groupBy("size", "block", "group").applyInArrow(search, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= p.k)
            .select("query_id", "rank", "vec_id", "score"))
