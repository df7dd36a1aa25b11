"""Quality classifier: regularised quadratic discriminant over text statistics.

Both classes are Gaussians over the same statistics of a text.  Each class
covariance is shrunk towards the pooled one and its diagonal, and scores come
from the difference of the two log-densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATISTICS = (
    "log words", "word length", "upper case", "digits", "symbols", "exclamation", "other punctuation",
    "line breaks", "beyond ASCII", "repeated words", "lower case", "top word",
)
_GROUPS = ("upper case", "digits", "symbols", "exclamation", "other punctuation", "line breaks", "beyond ASCII", "lower case")
_KIND = np.full(256, len(_GROUPS))
for _byte in range(256):
    _char = chr(_byte)
    _KIND[_byte] = (
        6 if _byte > 127 else 0 if _char.isupper() else 7 if _char.islower() else 1 if _char.isdigit() else 2 if _char in "#*$%&|<>"
        else 3 if _char == "!" else 5 if _char == "\n" else 4 if _char.isprintable() and _char != " " else len(_GROUPS)
    )


def text_statistics(text: str) -> np.ndarray:
    """The statistics of one text, on scales where they are roughly normal; an empty text has defined ones too."""
    data = text.encode()
    by_kind = np.bincount(_KIND, np.bincount(np.frombuffer(data, np.uint8), minlength=256), len(_GROUPS) + 1)
    shares = dict(zip(_GROUPS, np.log((by_kind[:-1] + 0.5) / (len(data) + 20)), strict=True))
    words = data.split()
    different = len(set(words))
    pairs = sum(a == b for a, b in zip(words, words[1:], strict=False))
    shares |= {
        "log words": np.log1p(len(words)),
        "word length": np.log((len(data) - len(words) + 5) / (len(words) + 1)),
        "repeated words": np.log((len(words) - different + 0.5) / (len(words) + 20)),
        "top word": np.log((pairs + 0.5) / (len(words) + 20)),
    }
    return np.array([shares[s] for s in STATISTICS])


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Means, inverse Cholesky factors and log-determinants of classes 0 and 1,
    their log-odds, and the scale that calibrates scores."""

    means: np.ndarray
    factors: np.ndarray
    log_dets: np.ndarray
    log_odds: float
    scale: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for rows of statistics."""
        distance = [(((x - m) @ f.T) ** 2).sum(axis=1) for m, f in zip(self.means, self.factors, strict=True)]
        margin = (distance[0] - distance[1] + self.log_dets[0] - self.log_dets[1]) / 2
        return 1 / (1 + np.exp(-np.clip(self.scale * margin + self.log_odds, -30, 30)))


def statistics(text: Column) -> Column:
    """Array of ``STATISTICS`` of each whole text; null counts as empty."""

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        rows = [text_statistics(t or "") for t in texts.to_pylist()]
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * len(STATISTICS)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0), *rows])))

    return measure(text)


def fit_quality_model(rows: DataFrame, shrinkage: float = 0.1, ridge: float = 0.02) -> QuadraticDiscriminant | None:
    """Fit on all rows with ``stats`` and a ``label`` of 0 or 1.

    Spark sums counts, sums and products of each class; the driver receives
    one number for each.  With fewer than two rows of either class there is
    no model.  The scale allows for statistics that depend on each other: it
    is one over the square root of their number.
    """
    d = len(STATISTICS)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 1 + d + d * d))
        for batch in batches:
            x = batch.column("stats").flatten().to_numpy().reshape(-1, d)
            label = batch.column("label").to_numpy()
            for k in (0, 1):
                own = x[label == k]
                sums[k] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["k", "v"])

    labelled = rows.where("label in (0, 1)").select("stats", F.col("label").cast("int").alias("label"))
    found = {r.k: r.v for r in labelled.mapInArrow(moments, "k long, v double").groupBy("k").agg(F.sum("v").alias("v")).collect()}
    sums = np.array([found.get(k, 0.0) for k in range(2 * (1 + d + d * d))]).reshape(2, -1)
    n = sums[:, 0]
    if n.min() < 2:
        return None
    means = sums[:, 1 : d + 1] / n[:, None]
    spreads = sums[:, d + 1 :].reshape(2, d, d) / n[:, None, None] - means[:, :, None] * means[:, None, :]
    pooled = (spreads * n[:, None, None]).sum(axis=0) / n.sum()
    toward = 0.5 * pooled + 0.5 * np.diag(np.diag(pooled))
    weight = np.maximum(shrinkage, d / (n + d))[:, None, None]
    shrunk = (1 - weight) * spreads + weight * toward + ridge * np.eye(d)
    roots = np.linalg.cholesky(shrunk)
    log_dets = 2 * np.log(np.diagonal(roots, axis1=1, axis2=2)).sum(axis=1)
    return QuadraticDiscriminant(means, np.linalg.inv(roots), log_dets, float(np.log(n[1] / n[0])), 1 / np.sqrt(d))


def quality_score(stats: Column, model: QuadraticDiscriminant | None) -> Column:
    """Probability of good quality; 0.5 for all without a model."""

    @F.arrow_udf("double")
    def score(rows: pa.Array) -> pa.Array:
        if model is None:
            return pa.array(np.full(len(rows), 0.5))
        return pa.array(model.score(rows.flatten().to_numpy().reshape(-1, len(STATISTICS))))

    return score(stats)
