"""Classes of similar values in one numeric column, found at any table size."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Equal steps the whole range is first cut into, and a step that is too coarse later.
FIRST_CUTS, FINER_CUTS = 256, 16
# Spread, as a share of the total, that doubles can't tell from none.
ROUNDING = 1e-12


def best_classes(counts: np.ndarray, means: np.ndarray, k: int) -> tuple[list[int], float]:
    """Split ordered points into ``k`` runs with the least squared distance to their means.

    Returns where each run starts and that least sum.
    """
    means = means - np.average(means, weights=counts)
    n, total, squares = (np.concatenate([[0.0], np.cumsum(counts * means**p)]) for p in range(3))

    def spread(starts: np.ndarray, end: int) -> np.ndarray:
        return np.maximum(squares[end] - squares[starts] - (total[end] - total[starts]) ** 2 / (n[end] - n[starts]), 0)

    size = len(counts)
    least = np.array([0.0] + [spread(np.array([0]), end)[0] for end in range(1, size + 1)])
    chosen = []
    for run in range(1, k):
        now, start = np.full(size + 1, np.inf), np.zeros(size + 1, int)
        for end in range(run + 1, size + 1):
            starts = np.arange(run, end)
            sums = least[starts] + spread(starts, end)
            start[end] = starts[i := int(np.argmin(sums))]
            now[end] = sums[i]
        least = now
        chosen.append(start)
    runs = [size]
    for start in reversed(chosen):
        runs.append(int(start[runs[-1]]))
    return [0, *reversed(runs[1:])], float(least[size])


def class_starts(values: DataFrame, k: int, tolerance: float = 0.05) -> list[float]:
    """The smallest value of each of ``k`` classes of the one column of ``values``.

    The squared distances to the class means sum to at most ``tolerance`` more
    than for the best split. Values are counted in narrow steps, and only the
    steps' counts and means reach the driver. Steps that blur the result are
    cut finer until the bound holds. Fewer different values than ``k`` give a
    class each; no values give none. Nulls are ignored.
    """
    values = values.toDF("value").dropna()
    low, high = values.agg(F.min("value"), F.max("value")).first()
    if low is None:
        return []
    cuts = np.linspace(low, high, FIRST_CUTS + 1)[1:]
    while True:
        splits = [-np.inf, *map(float, np.unique(cuts)), np.inf]
        steps = Bucketizer(splits=splits, inputCol="value", outputCol="step").transform(values)
        rows = steps.groupBy("step").agg(
            F.count("*"), F.avg("value"), F.var_pop("value"), F.min("value"), F.max("value")
        ).orderBy("step").collect()
        _, n, mean, variance, least, most = np.array(rows, float).T
        blur = np.where(most > least, n * variance, 0.0)
        starts, between = best_classes(n, mean, min(k, len(n)))
        # Moving values to their steps' means changes the root of any split's sum by that of the blur at most.
        lowest = max(np.sqrt(between) - np.sqrt(blur.sum()), 0) ** 2
        total = blur.sum() + (n * (mean - np.average(mean, weights=n)) ** 2).sum()
        if between + blur.sum() <= (1 + tolerance) * lowest or blur.sum() <= ROUNDING * total and len(n) >= k or not blur.any():
            return [float(least[i]) for i in starts]
        coarse = blur >= blur.sum() / (4 * len(n))
        finer = [np.linspace(a, b, FINER_CUTS + 1)[1:] for a, b in zip(least[coarse], most[coarse])]
        cuts = np.concatenate([cuts, *finer])
