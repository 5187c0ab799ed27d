"""Mixing sources to target weights, dealt to training shards.

The documents of a source stand on one line, in an order drawn by hash, and
the line is cut into blocks of words.  A source gives an exact number of
blocks; one that is to give more than it has starts over at the beginning of
its line.  A splitting tree deals the blocks out: half of the shards get a
random half of all blocks, drawn from the sources without replacement (a
multivariate hypergeometric draw), and so on down to single shards.  Every
draw depends on a seed and its place in the tree alone, so any task can follow
the branches it needs and all tasks agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petromart.llm.running import running_totals

WORD = r"[^\x20\x09-\x0D]+"
# Places in a text where a word ends.
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"

# The corpus is this many blocks at most, and a block one word at least.
MAX_BLOCKS = 1 << 29


@dataclass(frozen=True)
class MixParams:
    """``weights`` go to the sources in order of their names, NULL last, over and over.

    No source gives more than ``max_epochs`` times its size.  The mix goes to
    shards of equal size, ``shard_words`` words at most; ``seed`` fixes all draws.
    """

    weights: tuple[float, ...] = (5, 2, 1)
    max_epochs: int = 3
    shard_words: int = 16_000_000
    seed: int = 17


def share_out(sizes: list[int], weights: list[float], max_epochs: int) -> list[float]:
    """Words each source is to give: all sizes together, by weight, none above ``max_epochs`` times its own size.

    What a limit leaves over goes to the other sources by weight, until no source is above its limit.
    """
    limits = [float(max_epochs * n) for n in sizes]
    targets = [0.0] * len(sizes)
    free, rest = {i for i, w in enumerate(weights) if w > 0}, float(sum(sizes))
    while free:
        total = sum(weights[i] for i in free)
        for i in free:
            targets[i] = rest * weights[i] / total
        above = {i for i in free if targets[i] >= limits[i]}
        if not above:
            break
        for i in above:
            targets[i] = limits[i]
            rest -= limits[i]
        free -= above
    return targets


@dataclass
class SplittingTree:
    """Deals ``quotas`` (blocks of each source) out to ``shards`` shards."""

    quotas: np.ndarray
    shards: int
    seed: int
    _left: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def _before(self, shard: int) -> int:
        """Blocks of all sources in earlier shards; every shard has the same number, give or take one."""
        return int(self.quotas.sum()) * shard // self.shards

    def _split(self, first: int, after: int, blocks: np.ndarray) -> np.ndarray:
        """How many of a branch's ``blocks`` of each source go to its left half."""
        if (first, after) not in self._left:
            draw = np.random.default_rng((self.seed, first, after))
            n = self._before((first + after) // 2) - self._before(first)
            self._left[first, after] = draw.multivariate_hypergeometric(blocks, n, method="marginals")
        return self._left[first, after]

    def shards_of(self, source: int, start: int, end: int) -> Iterator[tuple[int, int, int]]:
        """(shard, start, end) for the blocks of ``source`` from ``start`` up to ``end``."""

        def follow(first: int, after: int, blocks: np.ndarray, passed: int) -> Iterator[tuple[int, int, int]]:
            own = passed + int(blocks[source])
            if own == passed or own <= start or passed >= end:
                return
            if after - first == 1:
                yield first, max(start, passed), min(end, own)
                return
            left, middle = self._split(first, after, blocks), (first + after) // 2
            yield from follow(first, middle, left, passed)
            yield from follow(middle, after, blocks - left, passed + int(left[source]))

        return follow(0, self.shards, self.quotas, 0)


def count_words(text: Column) -> Column:
    """Runs of anything but ASCII white space in the whole text; none for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


PIECES = "array<struct<shard: int, epoch: int, first_word: long, n_words: long, place: long>>"
_PIECES = pa.list_(pa.struct([("shard", pa.int32()), ("epoch", pa.int32()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("place", pa.int64())]))


def mix_documents(documents: DataFrame, params: MixParams = MixParams()) -> DataFrame:
    """(doc_id, source, text_hash, size, source_size, target, pieces): what the mix takes of every document.

    ``documents`` has doc_id, source and text; other columns are ignored.
    ``pieces`` holds, for each time the document is taken, its shard, the words
    taken and its ``place``, the random order within the shard; only documents
    at the end of a shard or of the mix are taken in part.  A document without
    words is never taken.  Repeated rows are documents of their own; a NULL
    source is a source.  The same rows and parameters give the same mix.
    """
    p = params
    narrow = documents.select("doc_id", F.col("source").cast("string").alias("source"), F.xxhash64("text").alias("text_hash"), count_words(F.col("text")).alias("size"))
    placed = running_totals(narrow.withColumn("_order", F.xxhash64(F.lit(p.seed), "doc_id", "text_hash")), "source", ["_order", "doc_id", "text_hash"], F.col("size"))
    # One row for each source, as for the weights that a caller gives them.
    sources = sorted(((r.source, r.total) for r in placed.groupBy("source").agg(F.first("total").alias("total")).collect()),
                     key=lambda s: (s[0] is None, s[0] or ""))
    sizes = [total for _, total in sources]
    targets = share_out(sizes, [p.weights[i % len(p.weights)] for i in range(len(sources))], p.max_epochs)
    block = max(1, -(-sum(sizes) // MAX_BLOCKS))
    quotas = np.array([round(t / block) for t in targets], np.int64)
    shards = max(1, -(-sum(sizes) // p.shard_words))
    numbers = {name: i for i, (name, _) in enumerate(sources)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = SplittingTree(quotas, shards, p.seed)

        def pieces(source: str | None, before: int, size: int, mark: int) -> list[dict]:
            at, taken = numbers[source], []
            line, given = sizes[at], min(int(quotas[at]) * block, p.max_epochs * sizes[at])
            for epoch in range(p.max_epochs if size else 0):
                start, end = epoch * line + before, min(epoch * line + before + size, given)
                if start >= end:
                    break
                for shard, low, high in tree.shards_of(at, start // block, -(-end // block)):
                    low, high = max(start, low * block), min(end, high * block)
                    place = (mark ^ (epoch * 0x9E3779B97F4A7C15)) * 0xD1342543DE82EF95 & (1 << 63) - 1
                    taken.append({"shard": shard, "epoch": epoch, "first_word": low - start, "n_words": high - low, "place": place})
            return taken

        for batch in batches:
            source, before, size, mark = (batch.column(c).to_pylist() for c in ("source", "before", "size", "_order"))
            at = [numbers[s] for s in source]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array([targets[i] for i in at], pa.float64()),
                 pa.array(list(map(pieces, source, before, size, mark)), _PIECES)],
                ["doc_id", "source", "text_hash", "size", "source_size", "target", "pieces"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return placed.select("doc_id", "source", "text_hash", "size", F.col("total").alias("source_size"), "before", "_order").mapInArrow(
        run, f"doc_id {kind}, source string, text_hash long, size long, source_size long, target double, pieces {PIECES}")


def words_taken(mix: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, taken): how many words of every document the mix takes, repeats counted."""
    return mix.select("doc_id", "size", "source_size", "target",
                      F.aggregate("pieces", F.lit(0).cast("long"), lambda total, piece: total + piece["n_words"]).alias("taken"))


def mixed_texts(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """(shard, place, doc_id, source, epoch, text): the texts of a mix, each shard in one task and shuffled."""
    texts = (documents.select(F.col("doc_id").alias("_doc_id"), F.xxhash64("text").alias("_text_hash"), "text").where("text is not null")
             .dropDuplicates(["_doc_id", "_text_hash"]))
    pieces = mix.select("doc_id", "source", "text_hash", "size", F.explode("pieces").alias("piece")).select("doc_id", "source", "text_hash", "size", "piece.*")
    whole = (F.col("first_word") == 0) & (F.col("n_words") == F.col("size"))
    part = F.array_join(F.slice(F.split("text", WORD_END), (F.col("first_word") + 1).cast("int"), F.col("n_words").cast("int")), "")
    return (pieces.join(texts, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash")))
            .select("shard", "place", "doc_id", "source", "epoch", F.when(whole, F.col("text")).otherwise(part).alias("text"))
            .repartition("shard").sortWithinPartitions("shard", "place"))
