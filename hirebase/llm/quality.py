"""Document quality from its lines: a conditional random field labels each line, seeing its neighbours.

Each line is described by its shape (length, share of capitals, digits, signs,
repeated words) and by the shape of the lines around it.  The field gives every
line a probability of being good; their mean, weighted by line length, is the
document's share of good text, which a one-variable logistic fit turns into the
probability that a reader marks the document as good.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirebase.llm.common import whole_text
from hirebase.llm.line_crf import LineCrf, fit

# Labelled documents used for fitting: enough for some thirty weights, and bounded on any corpus.
TRAINING_DOCUMENTS = 3000

CAPITALS = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
SIGNS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"-()?")
STOPS = b".,;:?"


def line_shape(line: str) -> tuple[float, ...]:
    """Size and composition of one line."""
    data = line.encode()
    size = len(data) or 1
    words = line.split()
    n = len(words) or 1
    repeats = sum(map(str.__eq__, words, words[1:]))
    return (
        math.log1p(len(data)),
        (len(data) - len(data.translate(None, CAPITALS))) / size,
        (len(data) - len(data.translate(None, DIGITS))) / size,
        (len(data) - len(data.translate(None, SIGNS))) / size,
        (len(data) - len(data.translate(None, STOPS))) / size,
        min(len(data) / n, 50.0),
        (n - len(set(words))) / n,
        repeats / n,
        repeats / (n ** 0.5),
    )


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of every line with those of its neighbours, and the lines' lengths."""
    lines = text.split("\n")
    own = np.array([line_shape(line) for line in lines])
    return (np.hstack([own, np.vstack([own[:1], own[:-1]]), np.vstack([own[1:], own[-1:]])]),
            np.array([len(line) + 1.0 for line in lines]))


@dataclass(frozen=True)
class QualityModel:
    """The lines' field, and the logistic curve from the share of good text to the document's score."""

    field: LineCrf | None
    slope: float = 0.0
    intercept: float = 0.0

    def good_share(self, features: np.ndarray, lengths: np.ndarray) -> float:
        return float(np.dot(self.field.marginals(features), lengths) / lengths.sum())

    def score(self, text: str) -> float:
        if self.field is None:
            return 0.5
        share = self.good_share(*line_features(text))
        return 1 / (1 + math.exp(-(self.slope * share + self.intercept)))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a slightly damped one-variable logistic fit (Newton steps)."""
    design, w = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.05 * np.eye(2)
        w = w + np.linalg.solve(hessian, design.T @ (y - p) - 0.05 * w)
    return float(w[0]), float(w[1])


def fit_quality(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Fit on at most ``max_documents`` documents that ``labels`` (``doc_id, quality`` of 0 or 1) marks.

    The documents are chosen by a hash of their id.  Executors turn their texts
    into line features; only those reach the driver.  Labels that are NULL are
    ignored; without any label of either kind every score is 0.5.
    """
    chosen = (labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
              .agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [line_features(text) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "quality": batch["quality"],
                "features": [x.astype("f4").tobytes() for x, _ in rows],
                "lengths": [n.astype("f4").tobytes() for _, n in rows]})

    rows = (docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(chosen), "doc_id")
            .select("doc_id", F.col("quality").cast("int").alias("quality"), "text")
            .mapInPandas(features, "doc_id long, quality int, features binary, lengths binary")
            .limit(2 * max_documents).toPandas().sort_values("doc_id", kind="stable"))
    if rows["quality"].nunique() < 2:
        return QualityModel(None)
    lengths = [np.frombuffer(b, "f4").astype("f8") for b in rows["lengths"]]
    x = [np.frombuffer(b, "f4").astype("f8").reshape(len(n), -1)
         for b, n in zip(rows["features"], lengths, strict=True)]
    y = rows["quality"].to_numpy("f8")
    field = fit(x, [np.full(len(n), label) for n, label in zip(lengths, y, strict=True)])
    unscaled = QualityModel(field)
    shares = np.array([unscaled.good_share(*document) for document in zip(x, lengths, strict=True)])
    return QualityModel(field, *_logistic(shares, y))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score of each text from 0 to 1; higher is better."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([model.score(value.as_py()) for value in batch], pa.float64())

    return score(text)


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs`` (columns ``doc_id, text``).

    A NULL text is scored as the empty text; repeated rows get a row each;
    further columns are ignored.  ``predicted`` is 1 from a score of 0.5.
    """
    scored = docs.select("doc_id", quality_score(whole_text(), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
