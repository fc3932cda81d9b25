"""Bounded samples of labelled texts, and logistic calibration, for the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Longer texts are scored like any other but don't enter the training sample.
LONGEST_SAMPLE = 32_768
#: Candidates for each place in the sample, so that few of them leave it short.
CANDIDATES = 8


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, key: str = "doc_id", text: str = "text") -> tuple[list[tuple[str, int]], dict[int, int]]:
    """Up to ``per_class`` texts with label 1 and as many with label 0, in a fixed random order, and how many rows have each label.

    The rows are chosen by a hash of their keys. Only keys and hashes are
    shuffled; texts are read for the chosen rows alone, which are broadcast,
    at most ``2 * per_class``. So at most ``2 * per_class * LONGEST_SAMPLE``
    characters reach the driver, however large the tables are. Null labels,
    keys and texts take no part.
    """
    marks = labels.select(key, F.col(label).cast("int").alias("_label")).filter("_label in (0, 1)")
    counts = {r[0]: r[1] for r in marks.join(docs.select(key), key, "left_semi").groupBy("_label").count().collect()}
    mixed = F.xxhash64(F.col(key), F.lit(7)).alias("_mixed")
    usable = docs.select(key, mixed, F.xxhash64(text).alias("_own"), F.col(text).alias("_text")).filter(F.length("_text").between(1, LONGEST_SAMPLE))
    chosen = []
    for value, n in counts.items():
        some = F.pmod("_mixed", F.lit(1 << 20)) <= (CANDIDATES * per_class << 20) // n
        own = usable.filter(some).select(key, "_mixed", "_own").join(marks.filter(F.col("_label") == value), key)
        chosen += own.orderBy("_mixed", "_own").limit(per_class).select("_mixed", "_own", "_label").collect()
    if not chosen:
        return [], counts
    wanted = docs.sparkSession.createDataFrame(chosen, "_mixed long, _own long, _label int").distinct()
    texts = usable.join(F.broadcast(wanted), ["_mixed", "_own"]).groupBy("_mixed", "_own", "_label").agg(F.first("_text").alias("_text")).collect()
    return [(r["_text"], r["_label"]) for r in sorted(texts, key=lambda r: r[:3])], counts


class Calibration:
    """Logistic regression with a Gaussian prior, fitted by Newton's method.

    ``share`` is the share of label 1 in the population, for samples that hold
    the classes in other proportions.
    """

    def __init__(self, features: np.ndarray, labels: np.ndarray, prior_mean: np.ndarray | None = None, strength: float = 1.0, share: float | None = None):
        x, y = np.asarray(features, float), np.asarray(labels, float)
        self.scale = np.maximum(np.abs(x).max(0), 1e-9) if len(x) else np.ones(x.shape[1])
        design = np.c_[x / self.scale, np.ones(len(x))]
        mean = np.zeros(design.shape[1])
        if prior_mean is not None:
            mean[:-1] = prior_mean * self.scale
        ones = y.mean() if len(y) else 0.5
        share = min(max(ones if share is None else share, 1e-3), 1 - 1e-3)
        weight = np.where(y == 1, share / max(ones, 1e-9), (1 - share) / max(1 - ones, 1e-9))
        prior = np.append(np.full(x.shape[1], strength), 1e-2)
        self.weights = mean.copy()
        for _ in range(50):
            p = self._probability(design)
            slope = design.T @ (weight * (p - y)) + prior * (self.weights - mean)
            bend = (design * (weight * p * (1 - p))[:, None]).T @ design + np.diag(prior)
            step = np.linalg.solve(bend, slope)
            self.weights -= step / max(1.0, np.abs(step).max() / 4)

    def _probability(self, design: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(design @ self.weights, -40, 40)))

    def __call__(self, features: np.ndarray) -> np.ndarray:
        x = np.asarray(features, float)
        return self._probability(np.c_[x / self.scale, np.ones(len(x))])
