"""Ordered scans over groups that may be very large.

Pairing a reading with its predecessor, ranking lines within a key and
running maxima are all prefix scans over a group in some order. A plain
``Window.partitionBy(group)`` sends a whole group to one task, so one hot
trajectory or key would serialise the job. The helpers here split each group
into *time buckets* taken from the leading order column (a bucket is a
contiguous stretch of the order), scan each bucket in its own window
partition, and carry what a bucket needs from all earlier buckets of its group
through a small per-bucket table: one row per (group, bucket), joined back on
the same keys the big side is already partitioned by.

The per-bucket tables grow with the number of buckets, not rows, and are
never broadcast unless adaptive execution measures them small at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from trackhop.session import checkpointed

# Default bucket: one hour of the leading order column.
DEFAULT_BUCKET_MS = 3_600_000
_B = "_scan_bucket"
_K = "_scan_key"
_PART = [_K, _B]


def order_millis(df: DataFrame, col: str) -> Column:
    """The leading order column as epoch milliseconds (timestamps or numbers)."""
    dtype = df.schema[col].dataType
    if isinstance(dtype, TimestampType):
        return F.unix_millis(F.col(col))
    if isinstance(dtype, TimestampNTZType):
        return F.unix_millis(F.col(col).cast("timestamp"))
    return F.col(col).cast("bigint")


def _bucketed(
    df: DataFrame, by: Sequence[str], order: Sequence[str], bucket_ms: int, dedup: Sequence[str] | None = None
) -> DataFrame:
    """``df`` shuffled by group and bucket, with the group's columns held in one struct.

    Neither key is ever null, though the group's columns may be. Joins on them
    are plain equalities that need no null filters, and all branches of a scan
    read the same columns, so they share this one shuffle.
    """
    bucket = F.coalesce(F.floor(order_millis(df, order[0]) / F.lit(bucket_ms)), F.lit(-(1 << 62)))
    keyed = df.withColumns({_K: F.struct(F.lit(0).alias("_"), *by), _B: bucket}).drop(*by).repartition(*_PART)
    return keyed.dropDuplicates([*_PART, *dedup]) if dedup else keyed


def _ungrouped(out: DataFrame, df: DataFrame, by: Sequence[str], *added: str) -> DataFrame:
    """The columns of ``df``, those of the group back in their place, and the ``added`` ones."""
    return out.select(*(F.col(_K)[c].alias(c) if c in by else F.col(c) for c in df.columns), *added)


def previous_within(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    bucket_ms: int = DEFAULT_BUCKET_MS,
    dedup: Sequence[str] | None = None,
    lead_col: str | None = None,
) -> DataFrame:
    """Add ``prev_<c>`` for each of ``cols`` and ``is_first``.

    The previous row is the one just before in ``order`` within the group
    ``by``; the first row of a group is its own predecessor, so ``prev_<c>``
    is never null for non-null ``c``. ``order`` must be a total order within a
    group. ``dedup`` names columns that identify a row: exact copies are
    dropped inside the same shuffle. ``lead_col`` adds ``next_<lead_col>``,
    the value of the following row in the same bucket (null for a bucket's
    last row).
    """
    order, cols = list(order), list(cols)
    keyed = _bucketed(df, by, order, bucket_ms, dedup)
    w = Window.partitionBy(*_PART).orderBy(*order)
    extra = [F.lag(c).over(w).alias(f"_lag_{c}") for c in cols]
    extra.append((F.row_number().over(w) == 1).alias("_bucket_first"))
    if lead_col:
        extra.append(F.lead(lead_col).over(w).alias(f"next_{lead_col}"))
    scanned = keyed.select("*", *extra)

    last = keyed.groupBy(*_PART).agg(
        F.max_by(F.struct(*cols), F.struct(*order)).alias("_last")
    )
    wb = Window.partitionBy(_K).orderBy(_B)
    carry = last.select(*_PART, F.lag("_last").over(wb).alias("_carry"))

    joined = scanned.join(carry, _PART, "left")
    first = F.col("_bucket_first")
    out = joined.withColumns(
        {
            f"prev_{c}": F.when(first, F.coalesce(F.col("_carry")[c], F.col(c))).otherwise(
                F.col(f"_lag_{c}")
            )
            for c in cols
        }
    ).withColumn("is_first", first & F.col("_carry").isNull())
    following = [f"next_{lead_col}"] if lead_col else []
    return _ungrouped(out, df, by, *following, *(f"prev_{c}" for c in cols), "is_first")


def rank_within(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    name: str,
    bucket_ms: int = DEFAULT_BUCKET_MS,
    dedup: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``name``: the rank from 1 of each row within ``by`` in ``order``.

    Rows are numbered within each (group, bucket) and shifted by the number of
    rows in earlier buckets of the group. ``dedup`` names columns that
    identify a row; exact copies are dropped inside the same shuffle.
    """
    order = list(order)
    keyed = _bucketed(df, by, order, bucket_ms, dedup)
    w = Window.partitionBy(*_PART).orderBy(*order)
    numbered = keyed.withColumn("_rn", F.row_number().over(w))
    counts = keyed.groupBy(*_PART).agg(F.count(F.lit(1)).alias("_n"))
    wb = Window.partitionBy(_K).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*_PART, F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_off"))
    out = numbered.join(offsets, _PART, "inner")
    return _ungrouped(out.withColumn(name, (F.col("_off") + F.col("_rn")).cast("bigint")), df, by, name)


def running_max_before(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    col: str,
    name: str,
    bucket_ms: int = DEFAULT_BUCKET_MS,
    dedup: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``name``: the greatest ``col`` among earlier rows of the group (null if none).

    ``dedup`` names columns that identify a row; exact copies are dropped
    inside the same shuffle.
    """
    order = list(order)
    keyed = _bucketed(df, by, order, bucket_ms, dedup)
    w = Window.partitionBy(*_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = keyed.withColumn("_inner", F.max(col).over(w))
    maxima = keyed.groupBy(*_PART).agg(F.max(col).alias("_m"))
    wb = Window.partitionBy(_K).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = maxima.select(*_PART, F.max("_m").over(wb).alias("_carry"))
    out = scanned.join(carry, _PART, "left")
    return _ungrouped(out.withColumn(name, F.greatest(F.col("_inner"), F.col("_carry"))), df, by, name)


def global_rank(df: DataFrame, order: Sequence[str], name: str, buckets: int | None = None) -> DataFrame:
    """Add ``name``: the rank from 1 of each row over the whole table in ``order``.

    The rows are computed once and written to the checkpoint folder, then once
    more in ``buckets`` ranges of ``order``, each sorted. A row's rank is its place in its
    range after the rows of all earlier ranges. So no task holds the whole table, and
    many rows with one value of the leading column spread as well. The sizes of the
    ranges are one row per range, a bounded table that is broadcast.
    """
    rows = checkpointed(df)
    ranges = rows.repartitionByRange(buckets, *order) if buckets else rows.repartitionByRange(*order)
    # The id holds the number of the range in its upper bits and the place in it, from 0, in the lower 33.
    placed = checkpointed(ranges.sortWithinPartitions(*order).withColumn(_B, F.monotonically_increasing_id()))
    part, place = F.shiftright(_B, 33), F.col(_B).bitwiseAND(F.lit((1 << 33) - 1))
    sizes = placed.groupBy(part.alias("_range")).agg(F.count("*").alias("_n"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    out = placed.join(F.broadcast(offsets), part == F.col("_range"))
    return out.select(*df.columns, (F.col("_off") + place + 1).cast("bigint").alias(name))


def running_count(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    flag: str,
    name: str,
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Add ``name``: how many rows of the group up to and including this one have ``flag`` set."""
    order = list(order)
    keyed = _bucketed(df, by, order, bucket_ms)
    one = F.col(flag).cast("bigint")
    w = Window.partitionBy(*_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    scanned = keyed.withColumn("_inner", F.sum(one).over(w))
    sums = keyed.groupBy(*_PART).agg(F.sum(one).alias("_s"))
    wb = Window.partitionBy(_K).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = sums.select(*_PART, F.coalesce(F.sum("_s").over(wb), F.lit(0)).alias("_carry"))
    out = scanned.join(carry, _PART, "inner")
    return _ungrouped(out.withColumn(name, (F.col("_inner") + F.col("_carry")).cast("bigint")), df, by, name)
