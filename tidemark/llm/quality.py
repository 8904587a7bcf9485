"""A quality score for documents: a linear support vector machine on Naive Bayes features.

Features are indicators of hashed three-byte n-grams.  Each is scaled by its log-count
ratio, the log of how much more often it occurs in good than in poor documents, and each
document's vector is brought to unit length.  A linear hinge-loss model on these is fitted by
dual coordinate descent, and a logistic curve turns its margin into a score from 0 to 1.

The model is fitted on the driver from at most ``max_labelled`` labelled documents, whose
features take a few kilobytes each.  Scoring is one pass over all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.wordarrays import Words, slices

FEATURES = 1 << 15
MAX_LABELLED = 12_000
SLICE_TEXTS = 1000  # a text takes a byte per feature while its n-grams are marked
THRESHOLD = 0.7


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text and feature of every distinct n-gram, in order of text."""
    words = Words(texts)
    data = words.data.astype(np.uint32)
    n = len(words.offsets) - 1
    text = np.repeat(np.arange(n), np.diff(words.offsets))
    grams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(32 - 15)
    inside = text[2:] == text[:-2]
    present = np.zeros(n * FEATURES, dtype=bool)
    present[text[2:][inside] * FEATURES + grams[inside]] = True
    return np.divmod(np.flatnonzero(present), FEATURES)


@dataclass(frozen=True)
class Model:
    """``ratio`` scales the features, ``weight`` is the linear model, ``slope`` and ``intercept`` the curve."""

    ratio: np.ndarray
    weight: np.ndarray
    slope: float
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        text, feature = features(texts)
        n = len(texts)
        norm = np.sqrt(np.bincount(text, self.ratio[feature] ** 2, n)) + 1e-9
        margin = np.bincount(text, (self.ratio * self.weight[:-1])[feature], n) / norm + self.weight[-1]
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.intercept, -30, 30)))


def fit(documents: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, epochs: int = 12, seed: int = 11) -> Model:
    """A model from each document's features and its label, 1 for good and 0 for poor.

    Every fifth document is kept for the logistic curve.  With one class only, the score is its share.
    """
    held = np.arange(len(documents)) % 5 == 4
    share = (labels.sum() + 1) / (len(labels) + 2)
    good, poor = np.ones(FEATURES), np.ones(FEATURES)
    for found, label in zip(documents, labels):
        (good if label else poor)[found] += 1
    ratio = np.log((good / good.sum()) / (poor / poor.sum()))
    weight = np.zeros(FEATURES + 1)  # the last one is the bias
    if 0 < labels[~held].sum() < (~held).sum():
        sign = np.where(labels == 1, 1.0, -1.0)
        # Classes weigh the same, whatever their sizes.
        most = cost * np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
        values = [ratio[x] / (np.sqrt((ratio[x] ** 2).sum()) + 1e-9) for x in documents]
        dual, order = np.zeros(len(documents)), np.flatnonzero(~held)
        random = np.random.default_rng(seed)
        for _ in range(epochs):
            random.shuffle(order)
            for i in order:
                x, v, y = documents[i], values[i], sign[i]
                gradient = y * (weight[x] @ v + weight[-1]) - 1
                new = min(max(dual[i] - gradient / 2, 0.0), most[i])  # unit vectors with a bias of 1: squared norm 2
                if new != dual[i]:
                    step = (new - dual[i]) * y
                    weight[x] += step * v
                    weight[-1] += step
                    dual[i] = new
        margins = np.array([weight[documents[i]] @ values[i] + weight[-1] for i in np.flatnonzero(held)])
        slope, intercept = logistic_curve(margins, labels[held])
    else:
        slope, intercept = 0.0, float(np.log(share / (1 - share)))
    return Model(ratio, weight, slope, intercept)


def logistic_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that give the labels the highest likelihood, lightly regularized (Newton's method)."""
    x = np.column_stack((margins, np.ones(len(margins))))
    at = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        gradient = x.T @ (p - labels) + 0.01 * (at - [1.0, 0.0])
        at = at - np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.01 * np.eye(2), gradient)
    return float(at[0]), float(at[1])


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "quality") -> Model:
    """A model from the labelled documents, or from ``max_labelled`` of them chosen by a hash of their id.

    Rows of ``labels`` without an id or label are left out.
    """
    known = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("label")).dropna()
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", rows=SLICE_TEXTS):
            text, feature = features(batch.column("text"))
            ends = np.searchsorted(text, np.arange(len(batch) + 1)).astype(np.int32) * 2
            rows = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(ends), pa.py_buffer(feature.astype(np.uint16))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), rows], names=["doc_id", "label", "features"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    # At most max_labelled rows of two numbers.
    rows = texts.join(F.broadcast(known), "doc_id").mapInArrow(found, "doc_id long, label int, features binary")
    table = rows.toArrow().sort_by("doc_id")
    return fit([np.frombuffer(x, dtype=np.uint16) for x in table["features"].to_pylist()], np.asarray(table["label"]))


def score(docs: DataFrame, model: Model, threshold: float = THRESHOLD, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` and ``predicted``, 1 from ``threshold`` up.

    Null and empty texts have no features and get the score of the bias alone.  Columns of
    ``docs`` named ``score`` or ``predicted`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts):
        out = []
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])
        for part in slices(iter([batch]), "text", rows=SLICE_TEXTS):
            out.append(shared.value.score(part.column("text")))
        return type(texts)(np.concatenate(out) if out else [], dtype="float64")

    return docs.withColumn("score", scored(F.col(text_col).cast("string"))).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
