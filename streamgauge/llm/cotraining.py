"""Quality classifier trained on few labels by co-training.

Two logistic models see a document from different sides: one its content (which characters follow each
other, how much is repeated), one its page data (source, language tag, length, layout). In each round both
label all documents of the table, and each learns from those that the other is sure about. Tasks add up what
these documents teach, so only sums of fixed size reach the driver. Both models are then calibrated on
labelled documents that neither has learned from, and a document's score is the probability from their
joint log-odds.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamgauge.llm.samples import bounded_sample

PAIRS = 256
SOURCES = 32
_COLUMNS = ["doc_id", "text", "lang", "source"]


def _one_hot(value: str | None, size: int) -> np.ndarray:
    row = np.zeros(size)
    if value is not None:
        row[zlib.crc32(value.encode("utf-8", "replace")) % size] = 1
    return row


def content_view(text: str) -> np.ndarray:
    """Frequencies of hashed byte pairs of the whole text, with the shares of words that repeat the one
    before and of distinct words."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    # Bytes wrap around at 256, the number of pairs told apart.
    pairs = np.bincount(raw[:-1] * np.uint8(131) + raw[1:] * np.uint8(31), minlength=PAIRS) if len(raw) > 1 else np.zeros(PAIRS)
    shares, words = pairs / max(pairs.sum(), 1), text.split()
    again = sum(map(eq, words, islice(words, 1, None)))
    return np.concatenate((np.sqrt(shares), [np.sqrt(again / max(len(words), 1)) * 3, len(set(words)) / max(len(words), 1)]))


def page_view(text: str, lang: str | None, source: str | None) -> np.ndarray:
    """What is known of a page without reading it: language tag, source, length, layout, and how far it
    can be compressed, beside what is usual for its length."""
    raw = text.encode("utf-8", "replace")
    size = np.log1p(len(raw)) / 10
    kinds = np.bincount(_KINDS, np.bincount(np.frombuffer(raw, np.uint8), minlength=256), minlength=5)[1:] / max(len(raw), 1)
    packed = len(zlib.compress(raw, 1)) / (len(raw) + 20)
    figures = [size, size**2, packed * 3, packed * size * 3, *(np.sqrt(kinds) * 5)]
    return np.concatenate((_one_hot(lang, 16), _one_hot(source, SOURCES), figures))


#: Kind of each byte for the layout: 1 line end, 2 blank, 3 capital, 4 mark or digit, 0 other.
_KINDS = np.array([1 if b == 10 else 2 if b in b" \t\r" else 3 if 65 <= b <= 90 else 4 if 33 <= b < 127 and not chr(b).isalpha() else 0
                   for b in range(256)])


@dataclass(frozen=True)
class Logistic:
    """Log-odds ``x @ weights[1:] + weights[0]``."""

    weights: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights[1:] + self.weights[0]


def _probability(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _slopes(x: np.ndarray, y: np.ndarray | int, weights: np.ndarray) -> np.ndarray:
    """What a Newton step needs to know of rows ``x`` with labels ``y``: the curvature of their likelihood, with
    its gradient as the last column."""
    x = np.hstack((np.ones((len(x), 1)), x))
    p = _probability(x @ weights)
    return np.column_stack(((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p)))


def _step(slopes: np.ndarray, weights: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """A Newton step with a quadratic penalty on all weights but the constant."""
    penalty = np.full(len(weights), ridge)
    penalty[0] = 1e-3
    return np.linalg.solve(slopes[:, :-1] + np.diag(penalty + 1e-9), slopes[:, -1] - penalty * weights)


def fit(x: np.ndarray, y: np.ndarray) -> Logistic:
    """Logistic regression by Newton steps."""
    w = np.zeros(x.shape[1] + 1)
    for _ in range(12):
        step = _step(_slopes(x, y, w), w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return Logistic(w)


@dataclass(frozen=True)
class QualityModel:
    """The calibrated views; without labels of both kinds ``views`` is empty and all scores are 1."""

    views: tuple[tuple[Logistic, Logistic], ...]

    def score(self, tables: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
        """Probability of good quality, jointly and by each view."""
        odds = [calibrate(view(x)[:, None]) for (view, calibrate), x in zip(self.views, tables)]
        if not odds:
            return (np.ones(len(tables[0])),) * 3
        return _probability(sum(odds) / len(odds)), *map(_probability, odds)


#: For each view and label: the number of documents, and the sum of their slopes.
Lessons = dict[tuple[int, int], tuple[float, np.ndarray]]


def lessons(views: list[Logistic], tables: tuple[np.ndarray, ...], sure: float = 0.95) -> Lessons:
    """What each view learns from rows that the other is at least ``sure`` about."""
    taught = {}
    for k, x in enumerate(tables):
        p = _probability(views[1 - k](tables[1 - k]))
        for label in (0, 1):
            chosen = x[(p if label else 1 - p) >= sure]
            taught[k, label] = float(len(chosen)), _slopes(chosen, label, views[k].weights)
    return taught


def co_train(tables: tuple[np.ndarray, ...], good: np.ndarray, rounds: int = 4, most: int = 2_000,
             teach: Callable[[list[Logistic]], Lessons] | None = None) -> QualityModel:
    """Train on rows seen in two views; ``good`` is 1, 0, or -1 for unknown. Each round, both views take one
    Newton step on the labelled rows and on what ``teach`` finds in the unlabelled ones, by default those
    given as unknown. However many these are, they weigh as much as ``most`` labelled rows, good and bad ones
    in the proportion of the labels. Every fourth labelled row is kept for calibration."""
    known = np.flatnonzero(good >= 0)
    calibration, known = known[3::4], np.delete(known, np.s_[3::4])
    y = good[known]
    if len(set(y)) < 2:
        return QualityModel(())
    teach = teach or (lambda views: lessons(views, tuple(x[good < 0] for x in tables)))
    views = [fit(x[known], y) for x in tables]
    for _ in range(rounds):
        taught, better = teach(views), []
        for k, (view, x) in enumerate(zip(views, tables)):
            slopes = _slopes(x[known], y, view.weights)
            for label in (0, 1):
                n, own = taught.get((k, label), (0, 0))
                slopes += own * min(1, most * (y == label).mean() / max(n, 1))
            better.append(Logistic(view.weights + _step(slopes, view.weights)))
        views = better
    return QualityModel(tuple((v, fit(v(x[calibration])[:, None], good[calibration])) for v, x in zip(views, tables)))


def _views(b: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    texts = [t.as_py() or "" for t in b.column(1)]
    rows = zip(texts, b.column(2).to_pylist(), b.column(3).to_pylist())
    return np.stack([content_view(t) for t in texts]), np.stack([page_view(*r) for r in rows])


def _seen(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", *[F.col(c).cast("string").alias(c) for c in _COLUMNS[1:]])


def table_lessons(docs: DataFrame, views: list[Logistic]) -> Lessons:
    """``lessons`` of all documents. Each task sends one sum for each row of the slopes; these are added up
    in Spark, so that the driver gets the same amount from a table of any size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        for batch in batches:
            for b in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                for key, (n, slopes) in lessons(views, _views(b)).items():
                    before = total.get(key, (0, 0))
                    total[key] = before[0] + n, before[1] + slopes
        for (view, label), (n, slopes) in total.items():
            size = len(slopes)
            yield pa.RecordBatch.from_arrays(
                [pa.array([view] * size, pa.int32()), pa.array([label] * size, pa.int32()), pa.array(range(size), pa.int32()),
                 pa.array(list(np.column_stack((np.full(size, n), slopes))), pa.list_(pa.float64()))], ["view", "label", "place", "sums"])

    def add(rows: pa.Table) -> pa.Table:
        sums = np.array(rows["sums"].combine_chunks().flatten()).reshape(rows.num_rows, -1)
        # Sorted, so that the result does not depend on the order in which tasks finish.
        return rows.slice(0, 1).set_column(3, "sums", pa.array([np.sort(sums, axis=0).sum(axis=0)], pa.list_(pa.float64())))

    schema = "view int, label int, place int, sums array<double>"
    rows = docs.select(*_COLUMNS).mapInArrow(run, schema).groupBy("view", "label", "place").applyInArrow(add, schema).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.view, r.label, r.place)):
        found.setdefault((r.view, r.label), []).append(r.sums)
    return {key: (sums[0][0], np.array(sums)[:, 1:]) for key, sums in found.items()}


def train(docs: DataFrame, labels: DataFrame, at_most: int = 4_000, rounds: int = 4) -> QualityModel:
    """Co-train on about ``at_most`` labelled documents and all others (columns ``doc_id, text, lang, source``;
    ``labels``: ``doc_id`` and ``quality`` 1, 0 or null). An id labelled twice counts as good if any of its
    labels does. The table is read once in each round."""
    quality = (labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id")
               .agg(F.max("quality").cast("int").alias("good")))
    docs, sample = _seen(docs), F.broadcast(bounded_sample(quality, "doc_id", at_most))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                views = [pa.array(list(v.astype(np.float32)), pa.list_(pa.float32())) for v in _views(b)]
                yield pa.RecordBatch.from_arrays([b.column(0), b.column(4), *views], ["doc_id", "good", "content", "page"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = (docs.join(sample, "doc_id").select(*_COLUMNS, "good")
             .mapInArrow(run, f"doc_id {kind}, good int, content array<float>, page array<float>").toArrow())
    if not found.num_rows:
        return QualityModel(())
    tables = [np.array(found[c].combine_chunks().flatten(), float).reshape(found.num_rows, -1) for c in ("content", "page")]
    order = np.lexsort((tables[0][:, 0], [zlib.crc32(str(i).encode()) for i in found["doc_id"].to_pylist()]))
    others = docs.join(sample, "doc_id", "left_anti")
    return co_train(tuple(t[order] for t in tables), found["good"].to_numpy()[order], rounds, teach=lambda views: table_lessons(others, views))


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score, content_score, page_score)`` of every row from its whole text. Null texts
    count as empty, null languages and sources as unknown; repeated rows and null ids stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                yield pa.RecordBatch.from_arrays([b.column(0), *map(pa.array, model.score(_views(b)))],
                                                 ["doc_id", "score", "content_score", "page_score"])

    seen = _seen(docs)
    kind = seen.schema["doc_id"].dataType.simpleString()
    return seen.mapInArrow(run, f"doc_id {kind}, score double, content_score double, page_score double")


def is_good(threshold: float = 0.5) -> Column:
    """Documents to keep: those more likely good than not."""
    return F.col("score") >= threshold
