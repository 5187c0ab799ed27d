"""Packing tokenised documents into training sequences of a fixed length.

What fits together depends on lengths alone, and there are only as many
lengths as tokens in a sequence.  So Spark counts the pieces of each length,
bin completion plans sequences over those counts (a table of bounded size,
however large the corpus), and Spark deals the pieces out to the plan.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petromart.llm.storage import store

# How rank-file vocabularies split a text before merging (published with them).
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The library's pattern matcher gives up on white space of around a million characters; such runs are cut out from this length on.
_LONG_SPACE = regex.compile(r"\s{100000,}")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file (base64 token and id on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


def read_special_tokens(path: str) -> dict[str, int]:
    """Tokens that stand for a whole control string such as an end mark, with their ids, from a tokenizer's JSON file."""
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


@dataclass(frozen=True)
class Filling:
    """``times`` sequences that each hold ``parts``: (length, how many) pairs, longest first."""

    parts: tuple[tuple[int, int], ...]
    times: int


def _completion(room: int, counts: dict[int, int], lengths: list[int]) -> list[tuple[int, int]]:
    """The filling of ``room`` with the least waste, from the available lengths (longest first).

    Fillings are enumerated with longer pieces first, so one that another
    dominates (a piece swapped for shorter ones) comes later and must waste
    less to count.  The first descent is the best-fit filling; branches whose
    waste cannot fall below the incumbent's are cut.  What a branch can still
    fill is known exactly, so every branch that is followed improves on the
    incumbent.
    """
    # Bit n of fills[i] says whether pieces of lengths[i:] can fill exactly n.
    fills, whole = [1], (1 << room + 1) - 1
    for n in reversed(lengths):
        sums, pieces, some = fills[-1], min(counts[n], room // n), 1
        while pieces:  # 1, 2, 4, ... pieces at once, then what is left over
            some = min(some, pieces)
            sums |= sums << some * n & whole
            pieces, some = pieces - some, 2 * some
        fills.append(sums)
    fills.reverse()
    best: list[tuple[int, int]] = []
    best_waste = room
    stack = [(0, room, ())]
    while stack and best_waste:
        at, left, taken = stack.pop()
        if left < best_waste:
            best, best_waste = list(taken), left
        while at < len(lengths) and lengths[at] > left:
            at += 1
        if left - (fills[at] & (1 << left + 1) - 1).bit_length() + 1 >= best_waste:
            continue
        n = lengths[at]
        most = min(counts[n], left // n)
        stack.append((at + 1, left, taken))
        stack.extend((at + 1, left - k * n, (*taken, (n, k))) for k in range(1, most + 1))
    return best


def plan_fillings(counts: dict[int, int], size: int) -> list[Filling]:
    """Fillings that use up ``counts`` (pieces of each length) in as few sequences as bin completion finds."""
    left = {n: c for n, c in counts.items() if c > 0}
    lengths = sorted(left, reverse=True)
    plan = []
    while lengths:
        first = lengths[0]
        left[first] -= 1
        rest = _completion(size - first, left, [n for n in lengths if left[n] and n <= size - first])
        left[first] += 1
        parts = dict(rest)
        parts[first] = parts.get(first, 0) + 1
        times = min(left[n] // k for n, k in parts.items())
        for n, k in parts.items():
            left[n] -= k * times
        plan.append(Filling(tuple(sorted(parts.items(), reverse=True)), times))
        lengths = [n for n in lengths if left[n]]
    return plan


class TextEncoder:
    """Token ids of texts by the tokenizer library, also of those its pattern matcher cannot take."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]):
        import tiktoken

        self.usual = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.unsplit = tiktoken.Encoding("unsplit", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

    def encode(self, text: str) -> list[int]:
        try:
            return self.usual.encode(text, allowed_special="all")
        except ValueError:
            return [i for part in (self.special.split(text) if self.special else [text]) for i in self._encode_long(part)]

    def _encode_long(self, text: str) -> list[int]:
        """White space is one word, except that its last character belongs to what follows."""
        ids, at = [], 0
        for run in _LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += self.usual.encode(text[at:run.start()], allowed_special="all") + self.unsplit.encode_ordinary(text[run.start():end])
            at = end
        return ids + self.usual.encode(text[at:], allowed_special="all")


PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, own long"


def tokenised_pieces(documents: DataFrame, ranks: dict[bytes, int], size: int, end_id: int = 0,
                     special: dict[str, int] | None = None) -> DataFrame:
    """Pieces of at most ``size`` tokens of every document, numbered by length within the writing task (part, own).

    A document is its tokens and then ``end_id``.  Longer ones are cut from the end, so that the first piece may be shorter.
    A string of ``special`` inside a text is that one token.
    """
    held = documents.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary file, whatever the corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = TextEncoder(held.value, special or {})
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*encoder.encode(text.as_py() or ""), end_id], "<u4")
                head = len(ids) % size or size
                for piece, start in enumerate([0, *range(head, len(ids), size)]):
                    own = ids[start:start + size if piece else head]
                    rows.append((doc_id, piece, start, len(own), zlib.crc32(own.tobytes()), part, seen[len(own)]))
                    seen[len(own)] += 1
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            columns = list(zip(*rows)) or [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             [c.split()[0] for c in PIECES.split(", ")])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def _slots(plan: list[Filling]) -> list[tuple[int, int, int, int, int, int]]:
    """(length, first rank, after the last, how many in a sequence, first sequence, offset) of each part of the plan."""
    used: dict[int, int] = {}
    slots, sequence = [], 0
    for filling in plan:
        offset = 0
        for n, k in filling.parts:
            start = used.get(n, 0)
            used[n] = start + k * filling.times
            slots.append((n, start, used[n], k, sequence, offset))
            offset += n * k
        sequence += filling.times
    return slots


def pack_documents(documents: DataFrame, ranks: dict[bytes, int], size: int = 2048, end_id: int = 0,
                   special: dict[str, int] | None = None) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset): where each piece of each document goes.

    ``documents`` needs doc_id and text; a NULL text is empty and still takes
    its end token.  Every row is packed, repeated ones too; no row gives no
    sequence.  Control strings in ``special`` are single tokens wherever they
    stand.  Other columns are ignored.
    """
    pieces = store(tokenised_pieces(documents, ranks, size, end_id, special), "pieces")
    by_part = store(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "lengths")
    counts = {r.length: r.n for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most ``size`` rows
    slots = np.array(sorted(_slots(plan_fillings(counts, size))) or np.empty((0, 6)), np.int64).reshape(-1, 6)

    # Rank of a piece among all of its length: those of earlier tasks, then those before it in its own.
    before = by_part.select("length", "part", (F.sum("n").over(
        Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))).alias("before"))
    ranked = pieces.join(before, ["length", "part"]).withColumn("rank", F.coalesce("before", F.lit(0)) + F.col("own"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = slots[:, 0] << 44 | slots[:, 1]
        for batch in batches:
            length, rank = (np.asarray(batch.column(i)) for i in (3, 5))
            _, first, _, each, sequence, offset = slots[np.searchsorted(keys, length << 44 | rank, "right") - 1].T
            turn, nth = np.divmod(rank - first, each)
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence + turn), pa.array(offset + nth * length)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(
        deal, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
