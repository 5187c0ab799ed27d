"""A quality classifier trained by co-training.

Two classifiers look at a page from different sides: one at its text, one at
its metadata (language, source, size and layout).  In each round every one
labels the pages it is sure of for the other to learn from; all documents take
part, since only sums over them leave the tasks.  In the end both are
calibrated and weighed against each other on labelled pages that neither
learnt from, and every document gets a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CoTrainingParams:
    """Starts from at most ``max_labelled`` labelled documents, chosen by hashed id; the others are labelled by the views.

    In each of ``rounds`` a view passes on the labels it gives with a
    probability of ``sure`` or more.  Such labels weigh no more than the given
    ones and are good and bad in the same proportion; a view that they make
    worse on held-back labels stays as it was.  Documents scored under ``keep_from`` go.
    """

    max_labelled: int = 12_000
    rounds: int = 2
    sure: float = 0.95
    keep_from: float = 0.5


_LANGS, _SOURCES, _SEQUENCES, _CHUNK = 16, 64, 128, 1 << 20


def letter_sequences(text: bytes) -> np.ndarray:
    """How often sequences of three bytes fall into each of some hashed groups."""
    counts = np.zeros(_SEQUENCES)
    for at in range(0, max(0, len(text) - 2), _CHUNK):
        b = np.frombuffer(text[at:at + _CHUNK + 2], np.uint8).astype(np.uint32)
        mixed = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)
        counts += np.bincount(mixed >> np.uint32(25), minlength=_SEQUENCES)
    return counts


def text_view(text: bytes) -> np.ndarray:
    """Shares of the 256 byte values and of short letter sequences, and how long, varied and capitalised the words are."""
    raw = np.frombuffer(text, np.uint8)
    words = text.split()
    shares = np.sqrt(np.bincount(raw, minlength=256) / max(1, len(raw)))
    sequences = np.sqrt(letter_sequences(text.lower()) / max(1, len(raw)))
    variety = np.log1p(len(set(words))) / np.log1p(len(words)) if words else 0.0
    capitals = shares[65:91] ** 2
    return np.concatenate([shares, sequences, [variety, len(raw) / (1 + len(words)), capitals.sum()]]).astype(np.float32)


def metadata_view(text: bytes, lang: str | None, source: str | None, chars: int) -> np.ndarray:
    """Language and source as hashed flags, and the page's size and layout: how many, long, even and repeated its lines are."""
    flags = np.zeros(_LANGS + _SOURCES)
    flags[xxhash.xxh3_64_intdigest(lang or "") % _LANGS] = 1
    flags[_LANGS + xxhash.xxh3_64_intdigest(source or "") % _SOURCES] = 1
    lines = text.split(b"\n")
    sizes = np.fromiter(map(len, lines), np.float64, len(lines))
    logs = np.log1p([chars, len(lines), sizes.mean(), sizes.max(), text.count(b" ")])
    layout = [sizes.std() / (1 + sizes.mean()), len(set(lines)) / len(lines), (sizes == 0).mean(), chars / (1 + text.count(b" "))]
    return np.concatenate([flags, logs, logs ** 2, layout]).astype(np.float32)


def _views(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Both views of the rows of a batch with text, lang and source."""
    texts, langs, sources = (batch.column(c).to_pylist() for c in ("text", "lang", "source"))
    raw = [(t or "").encode() for t in texts]
    return (np.stack([text_view(t) for t in raw]),
            np.stack([metadata_view(r, la, s, len(t or "")) for r, t, la, s in zip(raw, texts, langs, sources)]))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Logistic:
    """Logistic regression on standardised features, fitted by Newton steps."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> Logistic:
        x = x.astype(np.float64)
        mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
        penalty = np.full(z.shape[1], ridge)
        penalty[-1] = 1e-6
        w = np.zeros(z.shape[1])
        for _ in range(12):
            p = _sigmoid(z @ w)
            slope = z.T @ (y - p) - penalty * w
            w += np.linalg.solve((z * (p * (1 - p) + 1e-6)[:, None]).T @ z + np.diag(penalty), slope)
        return cls(mean, scale, w)

    @classmethod
    def from_sums(cls, sums: np.ndarray, ridge: float = 1.0) -> Logistic:
        """The least-squares separation of the rows summed up by ``cross_sums``; its margins need calibrating."""
        n = sums[-2, -2]
        mean, target = sums[:-2, -2] / n, sums[-1, -2] / n
        spread = sums[:-2, :-2] / n - np.outer(mean, mean)
        scale = np.sqrt(np.maximum(np.diag(spread), 0)) + 1e-6
        toward = (sums[:-2, -1] / n - mean * target) / scale
        weights = np.linalg.solve(spread / np.outer(scale, scale) + np.eye(len(mean)) * (1e-3 + ridge / n), toward)
        return cls(mean, scale, np.append(weights, target))

    def margin(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1], -30, 30)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.margin(x))


def cross_sums(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Sums of the products of all pairs of columns of ``x``, 1 and ``y``: all that a least-squares fit needs to know."""
    z = np.column_stack([x.astype(np.float64), np.ones(len(x)), y])
    return z.T @ z


@dataclass
class CoTrained:
    """Both views' classifiers, their calibration, and the classifier that weighs their margins.

    ``lent`` has for each round how many labels the text view and the metadata view were given by the other.
    """

    views: list[Logistic]
    calibrations: list[Logistic]
    combined: Logistic
    lent: list[tuple[int, int]] = field(default_factory=list)

    def scores(self, features: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Probabilities of good quality: by text, by metadata, by both."""
        margins = np.column_stack([v.margin(f) for v, f in zip(self.views, features)])
        single = [c.probability(margins[:, [i]]) for i, c in enumerate(self.calibrations)]
        return np.column_stack([*single, self.combined.probability(margins)])


def _calibrated(views: list[Logistic], features: list[np.ndarray], labels: np.ndarray) -> CoTrained:
    margins = np.column_stack([v.margin(x) for v, x in zip(views, features)])
    return CoTrained(views, [Logistic.fit(margins[:, [i]], labels) for i in (0, 1)], Logistic.fit(margins, labels))


def lend_labels(documents: DataFrame, model: CoTrained, taken: pa.Array, params: CoTrainingParams) -> list[list[np.ndarray]]:
    """For each view, the sums over all documents that the other view is sure are bad, and sure are good, but for the ids ``taken``.

    Tasks add up their own rows; the tables of sums are then added row by row in
    further tasks, so the driver gets four tables, whatever the number of documents.
    """
    widths = [len(v.mean) + 2 for v in model.views for _ in (0, 1)]
    schema = pa.schema([("part", pa.int32()), ("row", pa.int32()), ("sums", pa.binary())])

    def batch_of(sums: dict[tuple[int, int], np.ndarray]) -> pa.RecordBatch:
        columns = [[part for part, _ in sums], [row for _, row in sums], [s.tobytes() for s in sums.values()]]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def add_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((w, w)) for w in widths]
        for batch in batches:
            batch = batch.filter(pc.invert(pc.is_in(batch.column("doc_id"), value_set=taken)))
            if batch.num_rows:
                features = _views(batch)
                good = model.scores(features)
                for view, x in enumerate(features):
                    p = good[:, 1 - view]
                    for value, sure in enumerate((p <= 1 - params.sure, p >= params.sure)):
                        sums[2 * view + value] += cross_sums(x[sure], np.full(sure.sum(), value))
        yield batch_of({(part, row): s for part, table in enumerate(sums) if table[-2, -2] for row, s in enumerate(table)})

    def add_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for part, row, s in zip(*(c.to_pylist() for c in batch.columns)):
                sums[part, row] = sums.get((part, row), 0) + np.frombuffer(s)
        yield batch_of(sums)

    columns = "part int, row int, sums binary"
    added = (documents.select(F.col("doc_id").cast("long"), "text", "lang", "source").mapInArrow(add_documents, columns)
             .repartition("part", "row").mapInArrow(add_tables, columns).toArrow())
    out = [np.zeros((w, w)) for w in widths]
    for part, row, s in zip(*(c.to_pylist() for c in added.columns)):
        out[part][row] = np.frombuffer(s)
    return [out[:2], out[2:]]


def _loss(view: Logistic, x: np.ndarray, y: np.ndarray) -> float:
    """Mean surprise at the labels ``y`` after calibrating."""
    margins = view.margin(x)[:, None]
    p = Logistic.fit(margins, y).probability(margins)
    return float(-np.log(np.where(y == 1, p, 1 - p)).mean())


def _in_proportion(lent: list[np.ndarray], given: np.ndarray) -> np.ndarray:
    """The sums over lent bad and good labels, weighed down to the proportion of the ``given`` (bad, good) and at most to their number."""
    sizes = np.array([s[-2, -2] for s in lent])
    if not sizes.all():
        return np.zeros_like(lent[0])
    weights = min(1, (sizes / given).min()) * given / sizes
    return weights[0] * lent[0] + weights[1] * lent[1]


def train_quality_model(documents: DataFrame, labels: DataFrame, params: CoTrainingParams = CoTrainingParams()) -> CoTrained | None:
    """Co-train on ``documents`` and ``labels`` (doc_id, quality: 1 good, 0 bad); None if a class has under ten documents.

    Labels that are NULL or neither 0 nor 1 do not count; of several for one id the lower counts.
    """
    known = (labels.where("doc_id is not null and quality in (0, 1)").groupBy(F.col("doc_id").alias("id"))
             .agg(F.min("quality").cast("int").alias("label")).orderBy(F.xxhash64("id"), "id").limit(params.max_labelled))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                by_text, by_metadata = _views(batch)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("label"), *(pa.array([r.tobytes() for r in f], pa.binary()) for f in (by_text, by_metadata))],
                    ["id", "label", "by_text", "by_metadata"])

    rows = (documents.join(F.broadcast(known), documents["doc_id"] == known["id"])
            .select(known["id"].cast("long"), known["label"], *(documents[c] for c in ("text", "lang", "source")))
            .mapInArrow(run, "id long, label int, by_text binary, by_metadata binary").toArrow().sort_by("id"))
    given = rows.column("label").to_numpy()
    if min((given == 0).sum(), (given == 1).sum()) < 10:
        return None
    features = [np.stack([np.frombuffer(r, np.float32) for r in rows.column(c).to_pylist()]) for c in ("by_text", "by_metadata")]
    held = np.zeros(len(given), bool)
    for value in (0, 1):  # every fourth row of either class calibrates
        held[np.flatnonzero(given == value)[::4]] = True
    own = [cross_sums(x[~held], given[~held]) for x in features]
    check = [x[held] for x in features]
    views, lent = [Logistic.from_sums(s) for s in own], []
    for _ in range(params.rounds):
        passed = lend_labels(documents, _calibrated(views, check, given[held]), rows.column("id").combine_chunks(), params)
        lent.append(tuple(int(bad[-2, -2] + good[-2, -2]) for bad, good in passed))
        taught = [Logistic.from_sums(o + _in_proportion(p, np.bincount(given[~held]))) for o, p in zip(own, passed)]
        views = [min(pair, key=lambda view: _loss(view, x, given[held])) for *pair, x in zip(views, taught, check)]
    model = _calibrated(views, check, given[held])
    model.lent = lent
    return model


def score_documents(documents: DataFrame, model: CoTrained | None, params: CoTrainingParams = CoTrainingParams()) -> DataFrame:
    """(doc_id, text_score, metadata_score, score, kept) for every row of ``documents``.

    Needs doc_id, text, lang and source, any of which may be NULL (as if empty);
    other columns are ignored.  Without a model (too few labels) scores are NULL and all is kept.
    """
    names = ["doc_id", "text_score", "metadata_score", "score", "kept"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                p = model.scores(_views(batch)) if model else None
                scores = [pa.array(p[:, i]) if model else pa.nulls(batch.num_rows, pa.float64()) for i in range(3)]
                kept = pa.array(p[:, 2] >= params.keep_from if model else [True] * batch.num_rows)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *scores, kept], names)

    return documents.select(F.col("doc_id").cast("long"), "text", "lang", "source").mapInArrow(
        run, "doc_id long, text_score double, metadata_score double, score double, kept boolean")


def keep_good_pages(documents: DataFrame, model: CoTrained | None, params: CoTrainingParams = CoTrainingParams()) -> DataFrame:
    """The rows of ``documents`` that the model does not reject, with all their columns."""
    if model is None:
        return documents

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(model.scores(_views(batch))[:, 2] >= params.keep_from))

    return documents.mapInArrow(run, documents.schema)
