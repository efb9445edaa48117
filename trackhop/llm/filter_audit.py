"""What each text filter removes, whatever order the filters run in.

A document is removed by the first filter of the order that it fails, so the
set of filters it fails (its mask) decides its fate in every order. Documents
are counted by mask once; the orders are then worked out from those counts.

Orders are numbered lexicographically, by their Lehmer codes. All orders that
begin alike are neighbours, so a mask is removed at a given step in a few
intervals of orders. Its count is added where an interval begins and taken off
where it ends; running sums over the orders give every order's totals.
"""

from __future__ import annotations

from functools import lru_cache, reduce
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackhop.llm.common import read_table
from trackhop.session import checkpointed

FILTERS = "ABCDE"
SPACE = r"[\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT = 100, 80, 10

COUNTS = ("n", "good", "toxic")
AUDIT_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: Column) -> Column:
    """The filters A to D that a text fails, as bits 1, 2, 4 and 8. Null counts as empty.

    A: under 100 words. B: under 80% of the words are different. C: over 10% of the
    characters are capitals A to Z. D: any of ``#$%&*|`` occurs.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    n_capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    fails = (
        F.size(words) < MIN_WORDS,
        100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        100 * n_capitals > MAX_CAPITAL_PERCENT * F.length(text),
        text.rlike(r"[#$%&*|]"),
    )
    return reduce(Column.__add__, (F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)))


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by ``part`` (the language, null as empty) and ``mask``, the filters they fail.

    Filter E is failed by every document whose text another one with a smaller
    ``doc_id`` has; null texts count as empty ones, and a null id as the
    smallest. ``good`` and ``toxic`` count documents that any row of ``labels``
    calls so. Repeated rows count as often as they occur.
    """
    marks = labels.groupBy("doc_id").agg(*(F.max(F.col(c) == 1).cast("int").alias(c) for c in ("quality", "toxic")))
    read = docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"),
        text_failures(F.col("text")).alias("mask"),
    )
    kind = ("part", "mask", "good", "toxic")
    marked = read.join(marks, "doc_id", "left").withColumns({c: F.coalesce(old, F.lit(0)) for c, old in (("good", "quality"), ("toxic", "toxic"))})
    rows = checkpointed(marked.groupBy("doc_id", "digest", *kind).agg(F.count("*").alias("n")))

    # All count as copies at first; each text's first document is then moved to those that are not.
    copy = 1 << FILTERS.index("E")
    first = rows.groupBy("digest").agg(F.min(F.struct("doc_id", *kind, "n")).alias("first")).select("first.*")
    moves = F.explode(F.array(*(F.struct((F.col("mask") + bit).alias("mask"), (sign * F.col("n")).alias("n")) for bit, sign in ((copy, -1), (0, 1)))))
    moved = first.select("part", "good", "toxic", moves.alias("to")).select("part", "to.mask", "good", "toxic", "to.n")
    everything = rows.select("part", (F.col("mask") + copy).alias("mask"), "good", "toxic", "n").union(moved)
    return everything.groupBy("part", "mask").agg(
        F.sum("n").alias("n"), *(F.sum(F.col("n") * F.col(c)).alias(c) for c in ("good", "toxic"))
    )


@lru_cache(maxsize=4)
def removal_intervals(filters: int) -> np.ndarray:
    """Rows (mask, step, start, end): in orders ``start`` to ``end - 1``, ``step`` removes what fails ``mask``.

    The orders that begin with one choice of filters fill an interval whose
    start is the rank of that choice times the number of ways to go on.
    """
    found = []
    for step in range(filters):
        ways = factorial(filters - step - 1)
        for rank, begun in enumerate(permutations(range(filters), step + 1)):
            passed, last = sum(1 << f for f in begun[:-1]), 1 << begun[-1]
            found += [(m, step, rank * ways, (rank + 1) * ways) for m in range(1 << filters) if m & last and not m & passed]
    return np.array(found)


def _orders(counts: pd.DataFrame, filters: str) -> pd.DataFrame:
    """All orders of one part, from its rows (mask, n, good, toxic)."""
    k = len(filters)
    orders = np.array(list(permutations(range(k))))
    of_mask = np.zeros((1 << k, len(COUNTS)), np.int64)
    of_mask[counts["mask"]] = counts[list(COUNTS)]
    mask, step, start, end = removal_intervals(k).T
    ends = np.zeros((len(orders) + 1, k, len(COUNTS)), np.int64)
    np.add.at(ends, (start, step), of_mask[mask])
    np.subtract.at(ends, (end, step), of_mask[mask])
    lost = ends.cumsum(axis=0)[:-1]

    removed, bits = lost[..., 0], np.arange(1 << k)
    failing = np.array([of_mask[bits >> f & 1 == 1, 0].sum() for f in range(k)])
    shapley = np.zeros(k, np.int64)
    np.add.at(shapley, orders, removed)
    return pd.DataFrame(
        {
            "part": counts["part"].iloc[0],
            "filter_order": np.repeat(["".join(filters[f] for f in order) for order in orders], k),
            "step": np.tile(np.arange(1, k + 1), len(orders)),
            "kept": (of_mask[:, 0].sum() - removed.cumsum(axis=1)).ravel(),
            "removed": removed.ravel(),
            "redundant": (failing[orders] - removed).ravel(),
            "unique_fails": of_mask[1 << orders, 0].ravel(),
            "good_lost": lost[..., 1].ravel(),
            "toxic_lost": lost[..., 2].ravel(),
            "shapley": shapley[orders].ravel(),
        }
    )


def audit_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of ``filters`` and step, from counts by ``part`` and ``mask``.

    Bit ``i`` of a mask is set if letter ``i`` of ``filters`` is failed. Per step:
    documents ``kept`` after it and ``removed`` by it; those that fail its filter
    but went earlier (``redundant``) or fail no other (``unique_fails``); the good
    and toxic ones removed; and ``shapley``, what the filter removes in all orders
    together. A part has at most one row per mask, so its counts fit one task.
    No documents, no rows.
    """
    return counts.groupBy("part").applyInPandas(lambda part: _orders(part, filters), AUDIT_SCHEMA)


def audited_filters(spark: SparkSession, folder: str) -> DataFrame:
    """How the five text filters interact on the ``documents`` table, by language and order."""
    return audit_orders(count_failures(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")))
