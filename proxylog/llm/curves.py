"""Turning raw classifier scores into probabilities."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bins per unit of the stretched score, which grows like a logarithm far from 0.
BINS_PER_UNIT = 20


def never_falling(positives: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The share of positives in each bin, with neighbours pooled wherever it would fall."""
    pools: list[tuple[float, float, int]] = []
    for pool in zip(positives, totals, [1] * len(totals)):
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            last = pools.pop()
            pool = (last[0] + pool[0], last[1] + pool[1], last[2] + pool[2])
        pools.append(pool)
    return np.concatenate([np.full(bins, p / n) for p, n, bins in pools])


@dataclass(frozen=True)
class Curve:
    """A monotone map from raw scores to probabilities (isotonic regression)."""

    raw: np.ndarray
    probability: np.ndarray

    @classmethod
    def fit(cls, labelled: DataFrame) -> Curve:
        """From ``raw`` and ``label`` of all training rows, summed up in bins by Spark."""
        stretched = F.asinh(F.greatest(F.least("raw", F.lit(1e9)), F.lit(-1e9)))
        rows = labelled.groupBy(F.floor(stretched * BINS_PER_UNIT).alias("bin")).agg(
            F.avg("raw").alias("raw"), F.sum("label").alias("positives"), F.count(F.lit(1)).alias("n")
        ).orderBy("bin").collect()
        raw, positives, n = (np.array([r[c] for r in rows], float) for c in ("raw", "positives", "n"))
        share = never_falling(positives, n)
        return cls(raw, 0.001 + 0.998 * share)

    def __call__(self, raw: np.ndarray) -> np.ndarray:
        # The small slope keeps the order of scores that fall into one pool.
        return np.clip(np.interp(raw, self.raw, self.probability) + 0.001 * np.tanh(raw / 100), 0, 1)
