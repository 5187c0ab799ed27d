"""Ranked lexical search: the documents that match each of many items best, without scoring most of them.

Documents are counted once, which leaves short vectors of term frequencies.
An index is then built over some thousand documents at a time: every term's
posting list is cut into blocks of similar documents, and a block keeps, for
each term, the most that any of its documents gets for it.  An item visits
the lists of its terms, the most telling first, and skips every block, and at
last whole lists, whose summary shows that no document in it can still enter
the item's best.  The bounds are exact, so skipping loses nothing.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petromart.llm.storage import store
from petromart.operators.ranking import top_k_per_group

# Terms are runs of ASCII letters, digits and everything beyond ASCII; only A-Z is lower-cased.
_TERM_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
# A text is split this many bytes at a time.
_STRETCH = 1 << 20


@dataclass(frozen=True)
class SearchParams:
    """The ``k`` best documents for each item.

    Blocks hold about ``block_docs`` documents.  Items are searched in groups
    of about ``group_terms`` terms, and an index holds ``index_cells`` numbers
    at once; both bound memory and change no result.
    """

    k: int = 10
    block_docs: int = 16
    group_terms: int = 20_000
    index_cells: int = 40_000_000


def split_terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a whole text, in order, some at a time."""
    data = (text or "").encode().translate(_TERM_BYTES)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + _STRETCH)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


@dataclass(frozen=True)
class Item:
    item_id: int | None
    terms: np.ndarray  # numbers of its distinct terms, ascending
    times: np.ndarray  # how often it holds each


def item_groups(items: DataFrame, group_terms: int) -> Iterator[tuple[dict[bytes, int], list[Item]]]:
    """(number of each term, items) for groups of items; rows that share an item_id are one item."""
    numbers: dict[bytes, int] = {}
    found: list[Item] = []
    counts: Counter = Counter()
    rows = items.select(F.col("item_id").cast("long"), "text").distinct().orderBy("item_id", "text").toLocalIterator()
    row = next(rows, None)
    while row:
        for terms in split_terms(row.text):
            counts.update(terms)
        following = next(rows, None)
        if not following or following.item_id != row.item_id:
            own = sorted((numbers.setdefault(term, len(numbers)), n) for term, n in counts.items())
            found.append(Item(row.item_id, np.array([t for t, _ in own], np.int64), np.array([n for _, n in own], np.int64)))
            counts = Counter()
            if len(numbers) >= group_terms or not following:
                yield numbers, found
                numbers, found = {}, []
        row = following


def count_terms(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_terms, terms, times) for every document: how many terms it has, and how often it holds each numbered one."""
    held = documents.sparkSession.sparkContext.broadcast(numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = held.value.get
        for batch in batches:
            lengths, ends, terms, times = [], [0], [], []
            for text in batch.column(1):
                n, counts = 0, Counter()
                for some in split_terms(text.as_py()):
                    n += len(some)
                    counts.update(map(number, some))
                counts.pop(None, None)
                terms.extend(counts.keys())
                times.extend(counts.values())
                lengths.append(n)
                ends.append(len(terms))
            lists = (pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32())) for values in (terms, times))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *lists], ["doc_id", "n_terms", "terms", "times"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_terms long, terms array<int>, times array<int>")


class BlockedLists:
    """Posting lists over the rows of ``counts`` (what each document gets for each term, before weights), blocked by similarity.

    ``mates`` lists, for each term, the terms it shares an item with; no others are asked for beside it.
    """

    def __init__(self, counts: np.ndarray, weights: np.ndarray, mates: list[np.ndarray], block_docs: int):
        self.counts, self.weights, self.mates, self.block_docs = counts, weights, mates, block_docs
        self.most = counts.max(axis=0) * weights
        lines = np.random.default_rng(5).standard_normal((counts.shape[1], 16)) * weights[:, None]
        sketches = counts.astype(np.float32) @ lines.astype(np.float32)
        self.sketches = sketches / np.maximum(np.linalg.norm(sketches, axis=1, keepdims=True), 1e-9)
        self.made: dict[int, tuple[list[np.ndarray], np.ndarray]] = {}

    def blocks(self, term: int) -> tuple[list[np.ndarray], np.ndarray]:
        """(documents of each block, the most that any of them gets for each mate of ``term``)."""
        if term not in self.made:
            docs = np.flatnonzero(self.counts[:, term])
            centres = docs[::self.block_docs]
            nearest = np.argmax(self.sketches[docs] @ self.sketches[centres].T, axis=1)
            order = np.argsort(nearest, kind="stable")
            docs, starts = docs[order], np.flatnonzero(np.diff(nearest[order], prepend=-1))
            summary = np.maximum.reduceat(self.counts[docs[:, None], self.mates[term]], starts, axis=0)
            self.made[term] = np.split(docs, starts[1:]), summary
        return self.made[term]


class Best:
    """The best documents found for an item so far: highest score, then lowest id."""

    def __init__(self, k: int):
        self.k = k
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """The score that a further document needs at least."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        use = scores >= self.least
        scores, ids = np.concatenate([self.scores, scores[use]]), np.concatenate([self.ids, ids[use]])
        first = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[first], ids[first]


def search_lists(lists: BlockedLists, ids: np.ndarray, item: Item, best: Best) -> None:
    """Add to ``best`` what the documents behind ``lists`` hold for ``item``."""
    most, weights = lists.most[item.terms] * item.times, lists.weights[item.terms] * item.times
    order = np.argsort(-most, kind="stable")
    # What a document can score at most if it is in none of the lists before.
    left = most[order][::-1].cumsum()[::-1]
    seen = np.zeros(len(ids), bool)
    for at, reach in zip(order, left):
        if reach < best.least:
            return
        term = item.terms[at]
        blocks, summary = lists.blocks(term)
        bounds = summary[:, np.searchsorted(lists.mates[term], item.terms)] @ weights
        promising, some = np.argsort(-bounds, kind="stable"), 1
        while len(promising) and bounds[promising[0]] >= best.least:
            docs = np.concatenate([blocks[b] for b in promising[:some] if bounds[b] >= best.least])
            docs = docs[~seen[docs]]
            seen[docs] = True
            best.add(lists.counts[docs[:, None], item.terms] @ weights, ids[docs])
            promising, some = promising[some:], 2 * some


def _search_group(documents: DataFrame, numbers: dict[bytes, int], items: list[Item], p: SearchParams) -> DataFrame:
    """(item_id, doc_id, score): each task's best documents for each item."""
    counted = store(count_terms(documents, numbers), "term-counts")
    n_docs, n_terms = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    # One row for each term of the group.
    holding = {r.term: r["count"] for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weights = np.zeros(len(numbers), np.int64)
    for term, n in holding.items():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
    held = documents.sparkSession.sparkContext.broadcast((weights, [(i.item_id, i.terms, i.times) for i in items]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, items = held.value[0], [Item(*i) for i in held.value[1]]
        mates: list = [[] for _ in weights]
        for item in items:
            for term in item.terms:
                mates[term].append(item.terms)
        mates = [np.unique(np.concatenate(m)) if m else np.empty(0, np.int64) for m in mates]
        best = [Best(p.k) for _ in items]
        most_docs = max(1, p.index_cells // max(1, len(weights)))
        for batch in batches:
            step = -(-len(batch) // -(-len(batch) // most_docs)) if len(batch) else 1  # equal parts
            for start in range(0, len(batch), step):
                ids, lengths, terms, times = batch.slice(start, step).columns
                size = np.diff(terms.offsets)
                row, term, tf = np.repeat(np.arange(len(size)), size), terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
                pace = 25 + 75 * lengths.to_numpy() * n_docs // max(1, n_terms)
                counts = np.zeros((len(size), len(weights)), np.int32)  # all below a million
                counts[row, term] = 1_000_000_000 * tf // (1000 * tf + 8 * pace[row])
                lists, ids = BlockedLists(counts, weights, mates, p.block_docs), ids.to_numpy()
                for item, found in zip(items, best):
                    if len(item.terms):
                        search_lists(lists, ids, item, found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([i.item_id for i, b in zip(items, best) for _ in b.ids], pa.int64()),
             pa.array(np.concatenate([b.ids for b in best])), pa.array(np.concatenate([b.scores for b in best]))],
            ["item_id", "doc_id", "score"])

    return counted.where("doc_id is not null and size(terms) > 0").select("doc_id", "n_terms", "terms", "times").mapInArrow(
        run, "item_id long, doc_id long, score long")


def rank_documents(documents: DataFrame, items: DataFrame, params: SearchParams = SearchParams()) -> DataFrame:
    """(item_id, rank, doc_id, score): the documents (doc_id, text) that score highest for each item (item_id, text).

    A term counts for more the fewer documents hold it, and the more often the
    document does for its length.  Only scores above 0 are ranked, equal ones by
    ascending doc_id.  Items without terms have no rows, nor do items in an
    empty corpus; a NULL text has no terms.  Documents without doc_id cannot be
    named, but count in the statistics.  Repeated documents rank one by one.
    """
    groups = [_search_group(documents, numbers, found, params) for numbers, found in item_groups(items, params.group_terms)]
    if not groups:
        return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    found = reduce(DataFrame.union, groups)
    return top_k_per_group(found, ["item_id"], [F.desc("score"), F.asc("doc_id")], params.k, spread_by="doc_id").select(
        "item_id", "rank", "doc_id", "score")
