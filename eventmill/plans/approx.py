"""Approximate reports with bounded memory per task.

* Distinct users come from one HyperLogLog sketch per group, which is exact for small groups.
* The most viewed listings come from Spark's frequent-items sketch (``approx_top_k``).
* Event-time quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna style
  sketch), which returns values that occur in the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.functions.calendar import local_day
from eventmill.plans.listings import listing_views
from eventmill.plans.reports import _tracked

# Binary logarithm of a sketch's registers; the standard error is about 0.8%.
SKETCH_SIZE = 14
TOP_LISTINGS = 20
# Items a sketch tracks; an estimate is off by less than 0.05% of all rows.
ITEMS_TRACKED = 10_000
QUANTILE_ACCURACY = 10_000


def approx_distinct_users(events: DataFrame, group: list[str | Column], name: str = "users_estimate") -> DataFrame:
    """Approximate distinct ``user_id`` per group, in one aggregate."""
    users = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_SIZE))
    return events.groupBy(*group).agg(users.cast("double").alias(name))


def approx_users_per_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct users per feed over the whole log."""
    return approx_distinct_users(_tracked(spark, base_dir), ["event"])


def approx_daily_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct identified users per local day."""
    return approx_distinct_users(_tracked(spark, base_dir), [local_day("event_ts").alias("local_day")])


def heavy_hitters(items: DataFrame, k: int, tracked: int = ITEMS_TRACKED) -> DataFrame:
    """The ``k`` most frequent values of column ``item`` with their approximate counts."""
    top = items.agg(F.expr(f"approx_top_k(item, {k}, {tracked})").alias("top"))
    return top.select(F.explode("top").alias("top")).select("top.item", F.col("top.count").alias("estimate"))


def approx_top_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most viewed listings by approximate view count (error below 0.05% of views)."""
    views = listing_views(spark, base_dir).select(F.col("building_id").alias("item"))
    top = heavy_hitters(views.where("item is not null"), TOP_LISTINGS)
    return top.select(F.col("item").alias("building_id"), F.col("estimate").alias("views_estimate"))


def approx_event_time_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile event time per feed."""
    q = F.percentile_approx("event_ts", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per = _tracked(spark, base_dir).groupBy("event").agg(q.alias("_q"))
    return per.select("event", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
