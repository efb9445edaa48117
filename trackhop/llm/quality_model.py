"""Quality of documents by ordinal regression on graded ratings.

A cumulative-link model: one weight per hashed token, shared by all grades, and
ordered thresholds between them, P(grade > k) = sigmoid(score - threshold[k]).
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackhop.llm.common import read_table

BUCKETS = 1 << 18
# Labelled documents the model is fitted on at most, picked by a hash of their id.
MAX_TRAINING_ROWS = 10_000
# A token gets a weight if it speaks for a grade in more documents than this.
MIN_SUPPORT = 3.0
STEPS = 200

TOKEN = re.compile(r"[^\W_]+|[^\w\s]+")


def features(text: str | None) -> np.ndarray:
    """Hash buckets of the distinct words and runs of symbols of a text, and of how much it repeats itself."""
    tokens = TOKEN.findall((text or "").lower())
    distinct = set(tokens)
    variety = f"variety {10 * len(distinct) // max(len(tokens), 1)} {len(tokens).bit_length()}"
    hashes = [zlib.crc32(t.encode()) % BUCKETS for t in (*distinct, variety)]
    return np.unique(np.array(hashes, np.int32))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def exceeds(self, buckets: np.ndarray) -> np.ndarray:
        """For each grade but the highest, the probability of a better one."""
        return _sigmoid(self.weights[buckets].sum() - self.thresholds)


def fit(rows: list[np.ndarray], grades: np.ndarray, support: float = MIN_SUPPORT, steps: int = STEPS) -> OrdinalModel:
    """Fit by accelerated proximal gradient steps; ``support`` drives weights of uninformative tokens to zero.

    ``grades`` count from 0. Thresholds start at the shares of the grades.
    """
    n_grades = int(grades.max(initial=0)) + 1
    shares = np.array([(grades > k).mean() if len(grades) else 0.5 for k in range(n_grades - 1)]).clip(1e-3, 1 - 1e-3)
    thresholds = np.log((1 - shares) / shares)
    weights = np.zeros(BUCKETS)
    if not rows or n_grades < 2:
        return OrdinalModel(weights, thresholds)
    buckets, owner = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    # Tokens count by how rare they are, which evens out the sizes of the steps.
    scale = 1 / np.sqrt(np.maximum(np.bincount(buckets, minlength=BUCKETS), 1))
    scores = lambda w: np.bincount(owner, (w * scale)[buckets], len(rows))
    pulled_back = lambda r: np.bincount(buckets, r[owner], BUCKETS) * scale
    # The loss curves by a quarter of the largest eigenvalue at most, which power iteration finds.
    direction = scale
    for _ in range(20):
        direction = direction / np.linalg.norm(direction)
        direction = pulled_back(scores(direction))
    step = 4 * len(rows) / (1.1 * np.linalg.norm(direction))
    ahead, momentum = weights, 1.0
    for _ in range(steps):
        score = scores(ahead)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        upper, lower = _sigmoid(edges[grades + 1] - score), _sigmoid(edges[grades] - score)
        slope = (1 - upper - lower) / len(rows)
        moved = ahead - step * pulled_back(slope)
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * support / len(rows) * scale, 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, weights, momentum = new + (momentum - 1) / following * (new - weights), new, following
        inside = np.maximum(upper - lower, 1e-9)
        pull = [
            ((grades == k + 1) * lower * (1 - lower) / inside - (grades == k) * upper * (1 - upper) / inside).mean()
            for k in range(n_grades - 1)
        ]
        thresholds = np.maximum.accumulate(thresholds - np.array(pull) + 1e-6 * np.arange(n_grades - 1))
    return OrdinalModel(weights * scale, thresholds)


def train(rated: DataFrame, text_col: str = "text", grade_col: str = "grade", id_col: str = "doc_id",
          max_rows: int = MAX_TRAINING_ROWS) -> OrdinalModel:
    """Fit on at most ``max_rows`` rated documents. Only their hashed tokens reach the driver."""

    @F.arrow_udf("array<int>")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py()) for t in texts], pa.list_(pa.int32()))

    rated = rated.where(F.col(grade_col).isNotNull())
    n = rated.count()
    # The ids' hashes are even, so this share gives about max_rows rows; the limit makes it a bound.
    chosen = rated.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(1e6 * min(1, max_rows / max(n, 1)))).limit(max_rows)
    rows = chosen.select(hashed(F.col(text_col)).alias("buckets"), F.col(grade_col).cast("int").alias("grade")).toArrow()
    buckets = [np.asarray(b.values) for b in rows["buckets"]]
    return fit(buckets, np.asarray(rows["grade"], dtype=np.int64))


def grade_documents(docs: DataFrame, model: OrdinalModel, text_col: str = "text") -> DataFrame:
    """Add ``expected_grade``, ``p_best`` (the probability of the highest grade) and ``kept`` (``p_best`` of a half or more).

    A null text is graded as an empty one. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<expected: double, best: double>")
    def grade(texts: pa.Array) -> pa.Array:
        tails = [shared.value.exceeds(features(t.as_py())) for t in texts]
        rows = [{"expected": float(t.sum()), "best": float(t[-1]) if len(t) else 1.0} for t in tails]
        return pa.array(rows, pa.struct([("expected", pa.float64()), ("best", pa.float64())]))

    out = docs.withColumn("_grade", grade(F.col(text_col)))
    best = F.col("_grade.best")
    return out.withColumns({"expected_grade": F.col("_grade.expected"), "p_best": best, "kept": best >= 0.5}).drop("_grade")


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its grade by a model of the rated ones: 0 toxic, 1 poor, 2 good."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    rated = read_table(spark, folder, "labels").select("doc_id", grade.alias("grade"))
    return grade_documents(docs, train(docs.join(rated, "doc_id"))).drop("text")
