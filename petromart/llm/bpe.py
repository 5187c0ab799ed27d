"""Byte-level BPE encoding of a corpus by replaying the merges in rank order.

A task takes the distinct words of its documents together.  An inverted
index leads from each mergeable pair, named by the token it makes, to the
places where it stands; the lowest rank comes first, is applied at all its
places at once, and only the neighbours of merged places are looked up again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petromart.llm.packing import SPLIT_PATTERN

_NONE = np.int32(2**30)  # no token: above every rank


class MergeTable:
    """The pairs of tokens that merge, derived from the tokens' bytes and ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {}
        # Tokens after whose merge a pair of lower rank can appear: such merges go one by one.
        early = set()
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
                    early.update(x for x in (left, right) if x > rank)
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int32)
        self.early = early

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges to, or _NONE."""
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, keys)
        at[at == len(self.pairs)] = 0
        return np.where(self.pairs[at] == keys, self.merged[at], _NONE)


def replay_merges(words: list[bytes], table: MergeTable) -> list[bytes]:
    """The token ids of each non-empty word, as little-endian unsigned 32-bit integers."""
    flat = table.of_byte[np.frombuffer(b"".join(words), np.uint8)]
    lengths = np.array([len(w) for w in words])
    ends = np.cumsum(lengths)
    word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
    n = len(flat)
    after, before = np.arange(1, n + 1, dtype=np.int32), np.arange(-1, n - 1, dtype=np.int32)
    after[ends - 1] = -1
    before[ends - lengths] = -1
    alive = np.ones(n, bool)
    want = np.full(n, _NONE, np.int32)  # what the pair that starts here merges to
    starts = np.flatnonzero(after >= 0)
    want[starts] = table.lookup(flat[starts], flat[starts + 1])

    index: dict[int, list[np.ndarray]] = {}
    heap: list[int] = []

    def add(places: np.ndarray) -> None:
        ranks = want[places]
        places, ranks = places[ranks < _NONE], ranks[ranks < _NONE]
        if not len(places):
            return
        order = np.argsort(ranks, kind="stable")
        places, ranks = places[order], ranks[order]
        cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        for rank, a, b in zip(ranks[cuts[:-1]].tolist(), cuts, cuts[1:]):
            if rank in index:
                index[rank].append(places[a:b])
            else:
                index[rank] = [places[a:b]]
                heappush(heap, rank)

    add(starts)
    heapify(heap)
    while heap:
        rank = heappop(heap)
        found = index.pop(rank)
        places = found[0] if len(found) == 1 else np.concatenate(found)
        places = places[want[places] == rank]
        if not len(places):
            continue
        if len(places) > 1:
            places = np.sort(places)
            places = places[np.append(True, places[1:] != places[:-1])]
            if rank in table.early:
                first = np.append(True, word[places[1:]] != word[places[:-1]])
                if not first.all():
                    index[rank] = [places[~first]]
                    heappush(heap, rank)
                    places = places[first]
            else:
                # In a run such as "aaaa" every other pair merges, from the left.
                follows = np.append(False, after[places[:-1]] == places[1:])
                if follows.any():
                    at = np.arange(len(places))
                    places = places[(at - np.maximum.accumulate(np.where(follows, 0, at))) % 2 == 0]
        gone = after[places]
        flat[places] = rank
        alive[gone] = False
        want[gone] = _NONE
        want[places] = _NONE
        beyond = after[gone]
        after[places] = beyond
        inner = beyond >= 0
        before[beyond[inner]] = places[inner]
        touched = np.concatenate([places[inner], before[places][before[places] >= 0]])
        want[touched] = table.lookup(flat[touched], flat[after[touched]])
        add(touched)
    tokens = flat[alive].astype("<u4").tobytes()
    stops = (4 * np.cumsum(np.add.reduceat(alive, ends - lengths, dtype=np.int64))).tolist()
    return [tokens[a:b] for a, b in zip([0, *stops], stops)]


class Encoder:
    """Encodes batches of texts; remembers words between batches up to a bounded number."""

    LIMIT = 250_000
    GROUP_CHARS = 6_000_000

    def __init__(self, ranks: dict[bytes, int]):
        self.table = MergeTable(ranks)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text, as little-endian unsigned 32-bit integers."""
        group, size = [], 0
        for text in texts:
            group.append(self.split(text))
            size += len(text)
            if size > self.GROUP_CHARS:
                yield from self._encode(group)
                group, size = [], 0
        yield from self._encode(group)

    def _encode(self, group: list[list[str]]) -> Iterator[bytes]:
        if len(self.known) > self.LIMIT:
            self.known.clear()
        new = []
        for word in set().union(*group) - self.known.keys():
            whole = self.table.ranks.get(word.encode())
            if whole is None:
                new.append(word)
            else:
                self.known[word] = whole.to_bytes(4, "little")
        if new:
            self.known.update(zip(new, replay_merges([w.encode() for w in new], self.table)))
        for words in group:
            yield b"".join(map(self.known.__getitem__, words))


def encode_documents(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, ids): the token ids of every text, packed as little-endian unsigned 32-bit integers.

    Ids equal those of the usual greedy encoder for rank files.  A NULL text
    is empty and has no ids.  Every row gives one row; other columns are ignored.
    """
    held = documents.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary file, whatever the corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(held.value)
        for batch in batches:
            ids = encoder.encode(t.as_py() or "" for t in batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, ids, text_utf8): the rows of ``encode_documents`` with the bytes that their ids stand for."""
    held = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_of = {rank: token for token, rank in held.value.items()}.__getitem__
        for batch in batches:
            texts = (b"".join(map(bytes_of, np.frombuffer(i.as_py(), "<u4").tolist())) for i in batch.column(1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "text_utf8"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text_utf8 binary")


def token_digests(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every document, to compare with another encoder's output."""
    decoded = decode_documents(encode_documents(documents, ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text_utf8", 256).alias("decoded_sha256"))
