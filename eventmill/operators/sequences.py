"""Per-user ordered operations that stay balanced when one user owns a large share of rows.

A plain ``Window.partitionBy(user)`` sends all rows of a user to one task; a test
account or crawler holding a third of the log would then sort in a single task.
Here rows are windowed per (user, time bucket) instead, and bucket boundaries are
stitched together through a per-bucket summary (first row, last row, counts). The
summary has one row per active bucket of a user, so even the heaviest user's
summary is small, and the only wide windows run over it.

Rows with equal times always share a bucket, so ties never straddle a boundary.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmill.session import stored

DEFAULT_BUCKET_MS = 600_000

_BUCKET = "_bucket"


def exceeds_gap(later: Column, earlier: Column, gap_ms: int) -> Column:
    """Whether two times lie more than ``gap_ms`` apart, however far: an overflow is a gap too."""
    return F.coalesce(F.try_subtract(later, earlier) > F.lit(gap_ms), F.lit(True))


def time_bucket(ts: Column | str, bucket_ms: int = DEFAULT_BUCKET_MS) -> Column:
    """Floor of ``ts / bucket_ms``; monotone in ``ts``, so bucket order is time order."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(ts / F.lit(bucket_ms))


def with_neighbours(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    values: Sequence[str],
    *,
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Add ``prev_<v>`` and ``next_<v>`` for each column ``v`` in ``values``.

    Rows are ordered per ``key`` by ``order`` (ascending, NULL first); ``order[0]``
    must be the epoch-millisecond time. Previous/next are NULL at the ends. Rows equal
    in every ``order`` column are interchangeable.
    """
    ts = order[0]
    rows = df.withColumn(_BUCKET, time_bucket(ts, bucket_ms))
    w = Window.partitionBy(key, _BUCKET).orderBy(*order)
    record = F.struct(*[F.col(c) for c in order], *[F.col(v).alias(f"_v_{v}") for v in values])
    rows = rows.withColumn("_rec", record)
    rows = rows.select(
        "*",
        F.lag("_rec").over(w).alias("_prev_in"),
        F.lead("_rec").over(w).alias("_next_in"),
    )

    buckets = rows.groupBy(key, _BUCKET).agg(
        F.min("_rec").alias("_first"), F.max("_rec").alias("_last")
    )
    wb = Window.partitionBy(key).orderBy(_BUCKET)
    buckets = buckets.select(
        key,
        _BUCKET,
        F.lag("_last").over(wb).alias("_prev_bucket_last"),
        F.lead("_first").over(wb).alias("_next_bucket_first"),
    )
    joined = rows.join(buckets, [key, _BUCKET], "left")
    prev = F.when(F.col("_prev_in").isNull(), F.col("_prev_bucket_last")).otherwise(F.col("_prev_in"))
    nxt = F.when(F.col("_next_in").isNull(), F.col("_next_bucket_first")).otherwise(F.col("_next_in"))
    out = joined.withColumn("_prev", prev).withColumn("_next", nxt)
    extra = []
    for c in order:
        extra += [F.col(f"_prev.{c}").alias(f"prev_{c}"), F.col(f"_next.{c}").alias(f"next_{c}")]
    for v in values:
        extra += [F.col(f"_prev._v_{v}").alias(f"prev_{v}"), F.col(f"_next._v_{v}").alias(f"next_{v}")]
    keep = [c for c in df.columns]
    return out.select(*keep, *extra)


def sessionize(
    df: DataFrame,
    key: str,
    ts: str,
    gap_ms: int,
    *,
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Add ``session_no`` (1, 2, ... per ``key`` by start time).

    A session starts at a key's first row and wherever ``ts`` exceeds the previous
    row's by more than ``gap_ms``; equal times share a session.
    """
    rows = df.withColumn(_BUCKET, time_bucket(ts, bucket_ms))
    w = Window.partitionBy(key, _BUCKET).orderBy(ts)
    prev_in = F.lag(ts).over(w)
    rows = rows.withColumn("_prev_in", prev_in)
    inner_start = F.col("_prev_in").isNotNull() & exceeds_gap(F.col(ts), F.col("_prev_in"), gap_ms)
    rows = rows.withColumn("_inner_start", inner_start.cast("int"))

    buckets = rows.groupBy(key, _BUCKET).agg(
        F.min(ts).alias("_first_ts"),
        F.max(ts).alias("_last_ts"),
        F.sum("_inner_start").alias("_inner_starts"),
    )
    wb = Window.partitionBy(key).orderBy(_BUCKET)
    prev_last = F.lag("_last_ts").over(wb)
    buckets = buckets.withColumn(
        "_bucket_start",
        (prev_last.isNull() | exceeds_gap(F.col("_first_ts"), prev_last, gap_ms)).cast("int"),
    )
    buckets = buckets.withColumn("_starts", F.col("_bucket_start") + F.col("_inner_starts"))
    buckets = buckets.select(
        key,
        _BUCKET,
        "_bucket_start",
        (F.sum("_starts").over(wb.rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    joined = rows.join(buckets, [key, _BUCKET], "left")
    # Running count of starts inside the bucket; RANGE frame, so equal times agree.
    running = F.sum("_inner_start").over(w)
    session_no = (
        F.coalesce(F.col("_before"), F.lit(0)) + F.col("_bucket_start") + running
    ).cast("int")
    return joined.withColumn("session_no", session_no).select(*df.columns, "session_no")


def latest_before(df: DataFrame, key: str, ts: str, value: str, *, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Add ``before``, the ``ts`` and ``value`` of the key's latest earlier row that has a ``value``.

    ``df`` must have one row at most for each ``key`` and ``ts``. It is read twice. ``before`` is
    NULL where no earlier row has a value.
    """
    rows = df.withColumn(_BUCKET, time_bucket(ts, bucket_ms))
    rows = rows.withColumn("_known", F.when(F.col(value).isNotNull(), F.struct(ts, value)))
    earlier = (Window.unboundedPreceding, -1)
    within = F.last("_known", ignorenulls=True).over(Window.partitionBy(key, _BUCKET).orderBy(ts).rowsBetween(*earlier))
    buckets = rows.groupBy(key, _BUCKET).agg(F.max("_known").alias("_latest"))
    over_buckets = Window.partitionBy(key).orderBy(_BUCKET).rowsBetween(*earlier)
    buckets = buckets.select(key, _BUCKET, F.last("_latest", ignorenulls=True).over(over_buckets).alias("_past"))
    joined = rows.withColumn("_within", within).join(buckets, [key, _BUCKET])
    return joined.select(*df.columns, F.coalesce("_within", "_past").alias("before"))


def numbered(df: DataFrame, order: Sequence[Column], number: str) -> DataFrame:
    """Add ``number``: 1, 2, ... over all rows by ``order``, which must not leave ties.

    Rows are sorted by ranges over many tasks; only the ranges' sizes are added up in one.
    """
    ranges = stored(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("_range", F.coalesce(before, F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.join(sizes, "_range").withColumn(number, F.col("_before") + place).select(*df.columns, number)
