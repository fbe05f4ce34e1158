"""Feeds for others to use: released day by day once they look normal, or under pseudonyms."""

from __future__ import annotations

import hmac
import re
import secrets

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmill.operators import routing
from eventmill.operators.joins import broadcast_if_small
from eventmill.plans.rule_sql import ROUTED_SQL
from eventmill.session import stored, work_dir
from eventmill.sources.tables import read_track_log_dir

# --------------------------------------------------------------------------- releases

WEEKS = 4


def arrival_date(createday: Column) -> Column:
    """The date that ``createday`` writes as yyyy-MM-dd, else NULL."""
    return F.when(createday.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), createday.try_cast("date"))


def check_feed_days(routed: DataFrame) -> DataFrame:
    """Whether each event's arrival days look normal: ``event, day, events, failed, usual, released``.

    ``routed`` has event, createday and reason, NULL for accepted rows. ``usual`` is the median of the events
    on the same weekday of the four weeks before, NULL if the log doesn't reach back that far. A day
    is released if at most a tenth of its rows failed and its events are between half and twice the
    usual number. Days without rows count too if there usually are some.
    """
    accepted = F.col("reason").isNull()
    days = routed.groupBy("event", arrival_date(F.col("createday")).alias("day")).agg(
        F.count_if(accepted).alias("events"), F.count_if(~accepted).alias("failed")
    )
    # One row for each event and day from here on.
    whole = Window.partitionBy()
    days = days.where("day is not null").withColumns({"first": F.min("day").over(whole), "last": F.max("day").over(whole)})
    # Each day also tells the same weekday of the next weeks how many events it had.
    weeks = days.withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(WEEKS))))
    weeks = weeks.withColumn("day", F.date_add("day", F.col("week") * 7)).where("day <= last")
    earlier = [F.sum(F.when(F.col("week") == week, F.col("events")).otherwise(0)) for week in range(1, WEEKS + 1)]
    checked = weeks.groupBy("event", "day", "first").agg(
        F.sum(F.when(F.col("week") == 0, F.col("events")).otherwise(0)).alias("events"),
        F.sum(F.when(F.col("week") == 0, F.col("failed")).otherwise(0)).alias("failed"),
        F.array_sort(F.array(*earlier)).alias("earlier"),
    )
    median = (F.get("earlier", WEEKS // 2 - 1) + F.get("earlier", WEEKS // 2)) / 2
    checked = checked.withColumn("usual", F.when(F.date_sub("day", WEEKS * 7) >= F.col("first"), median))
    few_failed = F.col("failed") * 10 <= F.col("events") + F.col("failed")
    as_usual = F.col("usual").isNull() | F.col("events").between(F.col("usual") / 2, F.col("usual") * 2)
    checked = checked.select("event", "day", "events", "failed", "usual", (few_failed & as_usual).alias("released"))
    return checked.where("events > 0 or failed > 0 or usual > 0")


def release_feeds(log: DataFrame, root: str) -> DataFrame:
    """Write the accepted events of ``log`` to ``<root>/state=released`` or ``<root>/state=held``.

    Held are those of days that don't pass :func:`check_feed_days`, whose rows are returned, and events
    without an arrival day. One write commits both tables together.
    """
    routed = routing.route_events(log)
    report = stored(check_feed_days(routed), "checked-days")
    good = report.where("released").select("event", F.col("day").alias("_day"), F.lit("released").alias("state"))
    events = routing.tracked_events(routed, extra=("createday",)).withColumn("_day", arrival_date(F.col("createday")))
    dealt = events.join(broadcast_if_small(good), ["event", "_day"], "left").drop("_day").fillna("held", ["state"])
    dealt.write.partitionBy("state").parquet(root)
    return report


def release_checked_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Release the feed days that look normal, hold the rest, and report on every feed and day."""
    return release_feeds(read_track_log_dir(spark, base_dir), work_dir(spark, "release_checked_feeds"))


RELEASE_CHECKED_FEEDS_SQL = (
    "WITH r AS (SELECT event, reason, CASE WHEN regexp_full_match(createday, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    f"THEN TRY_CAST(createday AS DATE) END AS day FROM ({ROUTED_SQL})), "
    "c AS (SELECT event, day, count(*) FILTER (WHERE reason IS NULL) AS events, count(*) FILTER (WHERE reason IS NOT NULL) AS failed "
    "FROM r WHERE day IS NOT NULL GROUP BY 1, 2), "
    "b AS (SELECT min(day) AS first, max(day) AS last FROM c), "
    "g AS (SELECT event, day, first FROM (SELECT DISTINCT event FROM c) CROSS JOIN "
    "(SELECT unnest(generate_series(first::TIMESTAMP, last::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day, first FROM b)), "
    "n AS (SELECT g.event, g.day, first, coalesce(c.events, 0) AS events, coalesce(c.failed, 0) AS failed, list_sort(["
    + ", ".join(f"coalesce(c{w}.events, 0)" for w in range(1, 5))
    + "]) AS e FROM g LEFT JOIN c ON c.event = g.event AND c.day = g.day "
    + " ".join(f"LEFT JOIN c AS c{w} ON c{w}.event = g.event AND c{w}.day = g.day - {7 * w}" for w in range(1, 5))
    + "), u AS (SELECT event, day, events, failed, CASE WHEN day - 28 >= first THEN (e[2] + e[3]) / 2 END AS usual FROM n) "
    "SELECT *, failed * 10 <= events + failed AND (usual IS NULL OR (events * 2 >= usual AND events <= 2 * usual)) AS released "
    "FROM u WHERE events > 0 OR failed > 0 OR coalesce(usual, 0) > 0"
)

# --------------------------------------------------------------------------- pseudonyms

#: Ids within attributes: what follows "inviter=" up to the next "&", and elsewhere runs of more than ten digits.
INNER_ID = re.compile("(?<=inviter=)[^&]+|[0-9]{11,}")


def pseudonymise(events: DataFrame, key: bytes) -> DataFrame:
    """Tracked ``events`` with ``user_ref`` for user_id, and pseudonyms for the ids within attr_value.

    A pseudonym is a keyed hash (HMAC-SHA256, 128 bits) of the id without the spaces around it: the same
    in all feeds and runs with the same ``key``, and useless without it. The key goes to the workers
    inside the function's code. Spark's own hash functions would show it in plans and logs.
    """
    if len(key) < 16:
        raise ValueError("the key must have 16 bytes or more, or it can be guessed")

    def pseudonym(text: str) -> str:
        return "u" + hmac.digest(key, text.strip(" ").encode(), "sha256").hex()[:32]

    @F.arrow_udf("string")
    def of_ids(ids: pa.Array) -> pa.Array:
        return pa.array([None if i is None else pseudonym(i) for i in ids.to_pylist()], pa.string())

    @F.arrow_udf("string")
    def within(values: pa.Array) -> pa.Array:
        replaced = (None if v is None else INNER_ID.sub(lambda m: pseudonym(m[0]), v) for v in values.to_pylist())
        return pa.array(replaced, pa.string())

    return events.select("event", of_ids("user_id").alias("user_ref"), "event_ts", "attr_key", within("attr_value").alias("attr_value"))


def export_pseudonymised_feeds(spark: SparkSession, base_dir: str, key: bytes | None = None) -> DataFrame:
    """All tracked events for an outside analyst, with a pseudonym in place of every user id.

    Without a ``key`` one is drawn for this run and forgotten, so later exports have other pseudonyms.
    """
    events = routing.route_all_events(read_track_log_dir(spark, base_dir))
    return stored(pseudonymise(events, key or secrets.token_bytes(32)), "pseudonymised")
