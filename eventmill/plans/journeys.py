"""How users move through the app: where visits begin and what leads to a contact or a listing.

Events shrink to one row for each user and time, or user and item, before anything is ordered or
joined, so repeated rows and a client with a stuck clock cost nothing there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmill.functions.parsing import leading_digits_id
from eventmill.operators import routing
from eventmill.operators.joins import broadcast_if_small
from eventmill.operators.rules import (
    BUILTIN_RULES,
    CONTACT_CHAT_CLICK,
    CONTACT_PHONE_CLICK,
    LISTING_DETAIL_PAGE_VIEW,
    NEWS_BANNER_CLICK,
    SEARCH_RESULT_CLICK,
)
from eventmill.operators.sequences import latest_before, sessionize
from eventmill.plans.listings import _digits_sql, listing_views
from eventmill.plans.reports import ASCII_LOWER, ASCII_UPPER, DEFAULT_SESSION_GAP_MS, _white_space_trim_sql, searched_terms
from eventmill.plans.rule_sql import rule_events_sql, tracked_with
from eventmill.session import stored
from eventmill.sources.tables import read_table, read_track_log_dir

SOURCE_WINDOW_MS = 7 * 86_400_000
ANSWER_WINDOW_MS = 86_400_000


def _tracked(spark: SparkSession, base_dir: str, rules=BUILTIN_RULES) -> DataFrame:
    return routing.route_all_events(read_track_log_dir(spark, base_dir), rules)


def credit_contacts(events: DataFrame, window_ms: int = SOURCE_WINDOW_MS) -> DataFrame:
    """Contacts of tracked ``events`` by the event that led to them: ``event, source, contacts, users``.

    The source is the user's latest earlier event, up to ``window_ms`` before the contact, other
    than contacts and the listing page they are made from; the smallest by name if several share
    that time, NULL if there is none.
    """
    contacts = (CONTACT_PHONE_CLICK.event, CONTACT_CHAT_CLICK.event)
    candidate = ~F.col("event").isin(*contacts, LISTING_DETAIL_PAGE_VIEW.event)
    moments = events.groupBy("user_id", "event_ts").agg(
        F.min(F.when(candidate, F.col("event"))).alias("candidate"),
        *(F.count_if(F.col("event") == c).alias(c) for c in contacts),
    )
    found = latest_before(stored(moments, "moments"), "user_id", "event_ts", "candidate")
    # A difference beyond 64 bits is NULL, and beyond the window too.
    source = F.when(F.try_subtract("event_ts", "before.event_ts") <= window_ms, F.col("before.candidate"))
    made = F.explode(F.array(*(F.struct(F.lit(c).alias("event"), F.col(c).alias("n")) for c in contacts)))
    made = found.select("user_id", source.alias("source"), made.alias("made")).where("made.n > 0")
    per_user = made.groupBy("made.event", "source", "user_id").agg(F.sum("made.n").alias("n"))
    return per_user.groupBy("event", "source").agg(F.sum("n").alias("contacts"), F.count("*").alias("users"))


def contact_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which part of the app last led users towards a phone or chat contact, within seven days."""
    return credit_contacts(_tracked(spark, base_dir))


CONTACT_SOURCES_SQL = tracked_with(
    ", c AS (SELECT event, user_id, event_ts, row_number() OVER () AS id FROM tracked "
    "WHERE event IN ('app_lxPhoneClick', 'app_lxCustomerClick')), "
    "s AS (SELECT DISTINCT user_id, event_ts, event FROM tracked "
    "WHERE event NOT IN ('app_lxPhoneClick', 'app_lxCustomerClick', 'app_lpDetailPageView')), "
    "r AS (SELECT c.id, s.event AS source, row_number() OVER (PARTITION BY c.id ORDER BY s.event_ts DESC, s.event) AS place "
    "FROM c JOIN s ON s.user_id = c.user_id AND c.event_ts::HUGEINT - s.event_ts BETWEEN 1 AND 604800000) "
    "SELECT event, source, count(*) AS contacts, count(DISTINCT user_id) AS users "
    "FROM c LEFT JOIN (SELECT * FROM r WHERE place = 1) USING (id) GROUP BY 1, 2"
)


def count_session_starts(events: DataFrame, gap_ms: int = DEFAULT_SESSION_GAP_MS) -> DataFrame:
    """Which events start the sessions of tracked ``events``: ``event, sessions, users, share``.

    A session is started by all events at its first time, so shares can add up to more than 1.
    """
    moments = events.groupBy("user_id", "event_ts").agg(F.collect_set("event").alias("events"))
    sessions = sessionize(stored(moments, "moments"), "user_id", "event_ts", gap_ms)
    starts = sessions.groupBy("user_id", "session_no").agg(F.min(F.struct("event_ts", "events")).alias("first"))
    # A NULL beside the events counts the session itself.
    started = F.explode(F.concat("first.events", F.array(F.lit(None).cast("string"))))
    per_user = starts.select("user_id", started.alias("event")).groupBy("event", "user_id").agg(F.count("*").alias("n"))
    counts = per_user.groupBy("event").agg(F.sum("n").alias("sessions"), F.count("*").alias("users"))
    # One row for each event name.
    total = F.max(F.when(F.col("event").isNull(), F.col("sessions"))).over(Window.partitionBy())
    return counts.withColumn("share", F.col("sessions") / total).where("event is not null")


def sessions_per_feed_entry(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many user sessions each feed starts, and their share of all sessions."""
    return count_session_starts(_tracked(spark, base_dir))


SESSIONS_PER_FEED_ENTRY_SQL = tracked_with(
    ", a AS (SELECT user_id, event_ts, event, event_ts::HUGEINT - lag(event_ts) OVER w AS gap FROM tracked "
    "WINDOW w AS (PARTITION BY user_id ORDER BY event_ts)), "
    "s AS (SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap > 1800000) OVER (PARTITION BY user_id ORDER BY event_ts "
    "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM a), "
    "f AS (SELECT user_id, session_no, min(event_ts) AS event_ts FROM s GROUP BY 1, 2), "
    "e AS (SELECT DISTINCT user_id, session_no, event FROM f JOIN s USING (user_id, session_no, event_ts)) "
    "SELECT event, count(*) AS sessions, count(DISTINCT user_id) AS users, "
    "count(*) / (SELECT count(*) FROM f) AS share FROM e GROUP BY 1"
)


def follow_readers(reads: DataFrame, views: DataFrame, articles: DataFrame) -> DataFrame:
    """How many readers of an article about a listing view that listing from their first read on.

    ``reads`` has article_id, user_id and event_ts, ``views`` building_id, user_id and event_ts,
    ``articles`` article_id, title and building_id. One row for each article about a listing that was
    read: ``article_id, title, building_id, readers, followers, share``.
    """
    about = broadcast_if_small(articles.where("building_id is not null").select("article_id", "title", "building_id"))
    first = reads.groupBy("article_id", "user_id").agg(F.min("event_ts").alias("read_ts"))
    last = views.groupBy("building_id", "user_id").agg(F.max("event_ts").alias("view_ts"))
    met = first.join(about, "article_id").join(last, ["building_id", "user_id"], "left")
    counts = met.groupBy("article_id", "title", "building_id").agg(
        F.count("*").alias("readers"), F.count_if(F.col("view_ts") >= F.col("read_ts")).alias("followers")
    )
    return counts.withColumn("share", F.col("followers") / F.col("readers"))


def news_to_listing_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which articles about a listing lead their readers to view it."""
    reads = _tracked(spark, base_dir, (NEWS_BANNER_CLICK,)).withColumn("article_id", leading_digits_id("attr_value"))
    return follow_readers(reads, listing_views(spark, base_dir), read_table(spark, base_dir, "articles"))


NEWS_TO_LISTING_VIEWS_SQL = (
    f"WITH r AS (SELECT {_digits_sql('attr_value')} AS article_id, user_id, min(event_ts) AS ts "
    f"FROM ({rule_events_sql('zxBannerClick')}) e GROUP BY 1, 2), "
    f"v AS (SELECT {_digits_sql('attr_value')} AS building_id, user_id, event_ts FROM ({rule_events_sql('lpDetailPageView')}) e), "
    "f AS (SELECT a.article_id, a.title, a.building_id, r.user_id, EXISTS (SELECT 1 FROM v WHERE v.building_id = a.building_id "
    "AND v.user_id = r.user_id AND v.event_ts >= r.ts) AS follows FROM articles a JOIN r USING (article_id) "
    "WHERE a.building_id IS NOT NULL) "
    "SELECT article_id, title, building_id, count(*) AS readers, count(*) FILTER (WHERE follows) AS followers, "
    "count(*) FILTER (WHERE follows) / count(*) AS share FROM f GROUP BY 1, 2, 3"
)


def answer_searches(searches: DataFrame, views: DataFrame, window_ms: int = ANSWER_WINDOW_MS) -> DataFrame:
    """Which search terms lead to a listing: ``term, searches, answered, users, vain_users``.

    ``searches`` has term, user_id and event_ts, ``views`` user_id and event_ts. A search is answered
    if the user views any listing at that time or up to ``window_ms`` later. ``vain_users`` never
    got an answer to the term.
    """
    moments = searches.select("user_id", "event_ts", F.lit(None).cast("boolean").alias("viewed"))
    moments = moments.union(views.select("user_id", "event_ts", F.lit(True)))
    # ~t falls as t grows, at any 64-bit value, so the latest view before ~t is the next one after t.
    moments = moments.groupBy("user_id", "event_ts").agg(F.max("viewed").alias("viewed")).withColumn("turned", F.bitwise_not("event_ts"))
    found = latest_before(stored(moments, "moments"), "user_id", "turned", "viewed")
    # A difference beyond 64 bits is NULL, and beyond the window too.
    soon = F.try_subtract(F.bitwise_not("before.turned"), "event_ts") <= window_ms
    answered = found.select("user_id", "event_ts", F.coalesce("viewed", soon, F.lit(False)).alias("answered"))
    per_time = searches.groupBy("term", "user_id", "event_ts").agg(F.count("*").alias("n")).join(answered, ["user_id", "event_ts"])
    per_user = per_time.groupBy("term", "user_id").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("answered"), F.col("n")).otherwise(0)).alias("good"))
    return per_user.groupBy("term").agg(
        F.sum("n").alias("searches"), F.sum("good").alias("answered"), F.count("*").alias("users"), F.count_if(F.col("good") == 0).alias("vain_users")
    )


def search_term_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which search terms lead users to a listing within a day, and which leave them without one."""
    searches = searched_terms(_tracked(spark, base_dir, (SEARCH_RESULT_CLICK,)))
    return answer_searches(searches, _tracked(spark, base_dir, (LISTING_DETAIL_PAGE_VIEW,)))


SEARCH_TERM_OUTCOMES_SQL = (
    f"WITH s AS (SELECT translate({_white_space_trim_sql('attr_value')}, '{ASCII_UPPER}', '{ASCII_LOWER}') AS term, user_id, event_ts "
    f"FROM ({rule_events_sql('searchResultClick')}) e), v AS ({rule_events_sql('lpDetailPageView')}), "
    "a AS (SELECT *, EXISTS (SELECT 1 FROM v WHERE v.user_id = s.user_id AND v.event_ts::HUGEINT - s.event_ts BETWEEN 0 AND 86400000) AS good "
    "FROM s WHERE term <> ''), "
    "u AS (SELECT term, user_id, count(*) AS n, count(*) FILTER (WHERE good) AS good FROM a GROUP BY 1, 2) "
    "SELECT term, sum(n)::BIGINT AS searches, sum(good)::BIGINT AS answered, count(*) AS users, count(*) FILTER (WHERE good = 0) AS vain_users "
    "FROM u GROUP BY 1"
)
