"""Listing and article reports: tracked events joined to the listing and article tables.

Events are reduced to one row per (item, user) before any join, so the join input
grows with the number of distinct item-user pairs, not with raw events, and a heavy
user contributes one row per item. Item ids come from link tokens: the run of ASCII
digits at the start of the token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmill.functions.parsing import leading_digits_id, link_token
from eventmill.operators import routing
from eventmill.operators.joins import broadcast_if_small
from eventmill.operators.rules import (
    CONTACT_CHAT_CLICK,
    CONTACT_PHONE_CLICK,
    LISTING_DETAIL_PAGE_VIEW,
    NEWS_BANNER_CLICK,
    SHARE_POSTER_CLICK,
)
from eventmill.operators.sequences import exceeds_gap, with_neighbours
from eventmill.plans.rule_sql import KEPT_ROWS_SQL, rule_events_sql, token_sql
from eventmill.sources.tables import read_table, read_track_log_dir

TOP_LISTINGS_PER_CITY = 10
TRANSITION_GAP_MS = 1_800_000


def _events(spark: SparkSession, base_dir: str, rules, carry=()) -> DataFrame:
    log = read_track_log_dir(spark, base_dir)
    return routing.tracked_events(routing.route_events(log, rules, carry=carry), extra=carry)


def listing_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing detail views naming a listing id: ``user_id, event_ts, building_id``."""
    t = _events(spark, base_dir, (LISTING_DETAIL_PAGE_VIEW,))
    return t.select("user_id", "event_ts", leading_digits_id("attr_value").alias("building_id")).where(
        F.col("building_id").isNotNull()
    )


def _per_item(df: DataFrame, item: str, count_name: str, users_name: str) -> DataFrame:
    pairs = df.groupBy(item, "user_id").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy(item).agg(F.sum("_n").alias(count_name), F.count(F.lit(1)).alias(users_name))


def _listings(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return broadcast_if_small(read_table(spark, base_dir, "listings").select("building_id", *cols))


def listing_detail_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten listings per city by detail views (ties by lower id), with views and viewers.

    ``row_number() <= 10`` lets Spark keep a partial top ten per task before the
    shuffle (window group limit), so a city with many listings ships only top rows.
    """
    per = _per_item(listing_views(spark, base_dir), "building_id", "views", "users")
    ranked = per.join(_listings(spark, base_dir, "city_code", "name"), "building_id")
    w = Window.partitionBy("city_code").orderBy(F.col("views").desc(), F.col("building_id").asc())
    return (
        ranked.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= TOP_LISTINGS_PER_CITY)
        .select("city_code", "rank", "building_id", "name", "views", "users")
    )


def _digits_sql(col: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({col}, '^[0-9]+', 0), '') AS BIGINT)"


LISTING_DETAIL_RANKING_SQL = (
    f"WITH v AS (SELECT user_id, {_digits_sql('attr_value')} AS building_id FROM ({rule_events_sql('lpDetailPageView')}) e), "
    "p AS (SELECT building_id, count(*) AS views, count(DISTINCT user_id) AS users FROM v "
    "WHERE building_id IS NOT NULL GROUP BY 1), "
    "r AS (SELECT l.city_code, CAST(row_number() OVER (PARTITION BY l.city_code ORDER BY p.views DESC, p.building_id) AS INTEGER) AS rank, "
    "p.building_id, l.name, p.views, p.users FROM p JOIN listings l USING (building_id)) "
    "SELECT * FROM r WHERE rank <= 10"
)


def _contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contact rows naming a listing: ``user_id, event_ts, building_id, phone`` (1 for phone, 0 for chat)."""
    t = _events(spark, base_dir, (CONTACT_PHONE_CLICK, CONTACT_CHAT_CLICK), carry=("url",))
    phone = F.col("event") == F.lit(CONTACT_PHONE_CLICK.event)
    building = F.when(phone, leading_digits_id(link_token("url", "buildingId="))).otherwise(
        leading_digits_id("attr_value")
    )
    return t.select("user_id", "event_ts", building.alias("building_id"), phone.cast("int").alias("phone")).where(
        F.col("building_id").isNotNull()
    )


def _contact_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (existing listing, contacting user) with phone and chat counts."""
    pairs = _contacts(spark, base_dir).groupBy("building_id", "user_id").agg(
        F.sum("phone").alias("phone_clicks"), F.sum(1 - F.col("phone")).alias("chat_views")
    )
    return pairs.join(_listings(spark, base_dir), "building_id", "left_semi")


def listing_contact_leads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phone clicks, chat views and distinct contacting users per existing listing."""
    return _contact_pairs(spark, base_dir).groupBy("building_id").agg(
        F.sum("phone_clicks").alias("phone_clicks"),
        F.sum("chat_views").alias("chat_views"),
        F.count(F.lit(1)).alias("contact_users"),
    )


def _contact_rows_sql() -> str:
    # Phone rows need the input row's url next to the accepted event, so the rule is restated.
    phone = (
        f"SELECT user_id, ts AS event_ts, {_digits_sql(token_sql('url', 'buildingId='))} AS building_id, 1 AS phone "
        f"FROM ({KEPT_ROWS_SQL}) k WHERE event = 'WebClick' AND title = '楼盘详情' AND element_content = '电话' "
        f"AND ts IS NOT NULL AND ({token_sql('element_target_url', 'tel:')}) IS NOT NULL"
    )
    chat = (
        f"SELECT user_id, event_ts, {_digits_sql('attr_value')} AS building_id, 0 AS phone "
        f"FROM ({rule_events_sql('lxCustomerClick')}) c"
    )
    return f"SELECT * FROM ({phone} UNION ALL {chat}) u WHERE building_id IN (SELECT building_id FROM listings)"


LISTING_CONTACT_LEADS_SQL = (
    f"SELECT building_id, count(*) FILTER (WHERE phone = 1) AS phone_clicks, "
    f"count(*) FILTER (WHERE phone = 0) AS chat_views, count(DISTINCT user_id) AS contact_users "
    f"FROM ({_contact_rows_sql()}) c GROUP BY 1"
)


def listing_contact_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per viewed listing: distinct viewers, those who also contacted it, and the share."""
    viewers = (
        listing_views(spark, base_dir)
        .select("building_id", "user_id")
        .distinct()
        .join(_listings(spark, base_dir), "building_id", "left_semi")
    )
    contacted = _contact_pairs(spark, base_dir).select(
        "building_id", "user_id", F.lit(1).alias("_contacted")
    )
    joined = viewers.join(contacted, ["building_id", "user_id"], "left")
    counts = joined.groupBy("building_id").agg(
        F.count(F.lit(1)).alias("viewers"), F.count("_contacted").alias("contacting_viewers")
    )
    return counts.withColumn("rate", F.col("contacting_viewers") / F.col("viewers"))


LISTING_CONTACT_RATE_SQL = (
    f"WITH v AS (SELECT DISTINCT {_digits_sql('attr_value')} AS building_id, user_id "
    f"FROM ({rule_events_sql('lpDetailPageView')}) e), "
    f"vv AS (SELECT * FROM v WHERE building_id IN (SELECT building_id FROM listings)), "
    f"c AS (SELECT DISTINCT building_id, user_id FROM ({_contact_rows_sql()}) x) "
    f"SELECT vv.building_id, count(*) AS viewers, count(c.user_id) AS contacting_viewers, "
    f"count(c.user_id) / count(*) AS rate FROM vv LEFT JOIN c USING (building_id, user_id) GROUP BY 1"
)


def contact_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time from a user's first detail view of an existing listing to their first contact from then on.

    Views shrink to one row per (user, listing) before they meet the contacts. A latency
    beyond 64 bits, which only broken client clocks give, is NULL.
    """
    pair = ["user_id", "building_id"]
    first_views = listing_views(spark, base_dir).groupBy(*pair).agg(F.min("event_ts").alias("first_view_ts"))
    first_views = first_views.join(_listings(spark, base_dir), "building_id", "left_semi")
    later = _contacts(spark, base_dir).join(first_views, pair).where("event_ts >= first_view_ts")
    firsts = later.groupBy(*pair, "first_view_ts").agg(F.min("event_ts").alias("first_contact_ts"))
    return firsts.withColumn("latency_ms", F.try_subtract("first_contact_ts", "first_view_ts"))


CONTACT_LATENCY_SQL = (
    f"WITH v AS (SELECT user_id, {_digits_sql('attr_value')} AS building_id, min(event_ts) AS first_view_ts "
    f"FROM ({rule_events_sql('lpDetailPageView')}) e GROUP BY 1, 2), "
    f"f AS (SELECT user_id, building_id, first_view_ts, min(event_ts) AS first_contact_ts "
    f"FROM v JOIN ({_contact_rows_sql()}) c USING (user_id, building_id) WHERE event_ts >= first_view_ts GROUP BY 1, 2, 3) "
    "SELECT *, TRY_CAST(first_contact_ts::HUGEINT - first_view_ts::HUGEINT AS BIGINT) AS latency_ms FROM f"
)


def news_article_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views and distinct readers per existing article, from article page views."""
    t = _events(spark, base_dir, (NEWS_BANNER_CLICK,))
    views = t.select("user_id", leading_digits_id("attr_value").alias("article_id")).where(
        F.col("article_id").isNotNull()
    )
    per = _per_item(views, "article_id", "views", "readers")
    articles = broadcast_if_small(read_table(spark, base_dir, "articles").select("article_id", "title", "category"))
    return per.join(articles, "article_id").select("article_id", "title", "category", "views", "readers")


NEWS_ARTICLE_POPULARITY_SQL = (
    f"WITH v AS (SELECT user_id, {_digits_sql('attr_value')} AS article_id FROM ({rule_events_sql('zxBannerClick')}) e) "
    "SELECT a.article_id, a.title, a.category, count(*) AS views, count(DISTINCT v.user_id) AS readers "
    "FROM v JOIN articles a USING (article_id) GROUP BY 1, 2, 3"
)


def poster_views_by_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Promotion poster views and distinct viewers per existing listing."""
    t = _events(spark, base_dir, (SHARE_POSTER_CLICK,))
    views = t.select("user_id", leading_digits_id("attr_value").alias("building_id")).where(
        F.col("building_id").isNotNull()
    )
    per = _per_item(views, "building_id", "views", "viewers")
    return per.join(_listings(spark, base_dir, "name"), "building_id").select(
        "building_id", "name", "views", "viewers"
    )


POSTER_VIEWS_BY_LISTING_SQL = (
    f"WITH v AS (SELECT user_id, {_digits_sql('attr_value')} AS building_id FROM ({rule_events_sql('fxPosterClick')}) e) "
    "SELECT l.building_id, l.name, count(*) AS views, count(DISTINCT v.user_id) AS viewers "
    "FROM v JOIN listings l USING (building_id) GROUP BY 1, 2"
)


def listing_views_by_city_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detail views, distinct viewers and distinct listings viewed per city tier."""
    pairs = listing_views(spark, base_dir).groupBy("building_id", "user_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    cities = broadcast_if_small(read_table(spark, base_dir, "cities").select("city_code", "tier"))
    placed = pairs.join(_listings(spark, base_dir, "city_code"), "building_id").join(cities, "city_code")
    return placed.groupBy("tier").agg(
        F.sum("_n").alias("views"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("building_id").alias("listings"),
    )


LISTING_VIEWS_BY_CITY_TIER_SQL = (
    f"WITH v AS (SELECT user_id, {_digits_sql('attr_value')} AS building_id FROM ({rule_events_sql('lpDetailPageView')}) e) "
    "SELECT c.tier, count(*) AS views, count(DISTINCT v.user_id) AS users, count(DISTINCT v.building_id) AS listings "
    "FROM v JOIN listings l USING (building_id) JOIN cities c ON c.city_code = l.city_code GROUP BY 1"
)


def listing_view_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs (listing viewed, next listing the same user viewed within 30 minutes)."""
    views = listing_views(spark, base_dir)
    n = with_neighbours(views, "user_id", ["event_ts", "building_id"], [])
    moves = n.where(
        F.col("next_event_ts").isNotNull()
        & ~exceeds_gap(F.col("next_event_ts"), F.col("event_ts"), TRANSITION_GAP_MS)
    ).select(F.col("building_id").alias("from_id"), F.col("next_building_id").alias("to_id"), "user_id")
    return (
        moves.groupBy("from_id", "to_id", "user_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("from_id", "to_id")
        .agg(F.sum("_n").alias("transitions"), F.count(F.lit(1)).alias("users"))
    )


LISTING_VIEW_TRANSITIONS_SQL = (
    f"WITH v AS (SELECT user_id, event_ts, {_digits_sql('attr_value')} AS building_id "
    f"FROM ({rule_events_sql('lpDetailPageView')}) e), "
    "n AS (SELECT user_id, building_id AS from_id, event_ts, "
    "lead(building_id) OVER w AS to_id, lead(event_ts) OVER w AS next_ts FROM v WHERE building_id IS NOT NULL "
    "WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, building_id)) "
    "SELECT from_id, to_id, count(*) AS transitions, count(DISTINCT user_id) AS users FROM n "
    "WHERE next_ts IS NOT NULL AND next_ts - event_ts <= 1800000 GROUP BY 1, 2"
)
