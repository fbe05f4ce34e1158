"""Rule jobs over a table folder: each function takes ``(spark, base_dir)``.

``base_dir`` holds the tables as ``<name>.parquet``. Each single-rule job writes its
feed as JSON lines into its own fresh folder of the shared checkpoint folder
(refusing to overwrite) and returns the feed read back as flat events; the other
jobs return lazy DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventmill.functions.parsing import link_token, strict_long
from eventmill.operators import routing
from eventmill.plans.exports import export_rule_feed
from eventmill.operators.filters import shared_filter
from eventmill.operators.rules import (
    BUILTIN_RULES,
    CONTACT_CHAT_CLICK,
    CONTACT_PHONE_CLICK,
    HOME_CHOOSE_CITY,
    HOME_PAGE_VIEW,
    LISTING_CARD_PATTERN_LITERAL_D,
    LISTING_DETAIL_PAGE_VIEW,
    LISTING_LIST_CLICK,
    NEWS_BANNER_CLICK,
    NEWS_DETAIL_PAGE_VIEW,
    NEWS_LIST_CLICK,
    NEWS_LIST_PAGE_VIEW,
    REGISTER_PAGE_VIEW,
    SEARCH_RESULT_CLICK,
    SEARCH_RESULT_PAGE_VIEW,
    SHARE_POSTER_CLICK,
    rules_from_table,
)
from eventmill.plans.rule_sql import (
    KEPT_ROWS_SQL,
    REJECTED_ROWS_SQL,
    ROUTED_SQL,
    RULE_WHERE_SQL,
    TRACKED_EVENTS_SQL,
    card_pattern_sql,
    rule_events_sql,
    strict_long_sql,
    token_sql,
)
from eventmill.session import work_dir
from eventmill.sources.tables import read_table, read_track_log_dir


def route_all_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """All fourteen rules over the whole log in one scan: every accepted event."""
    return routing.route_all_events(read_track_log_dir(spark, base_dir))


ROUTE_ALL_EVENTS_SQL = TRACKED_EVENTS_SQL


def home_page_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Home tab taps by identified users."""
    return export_rule_feed(spark, base_dir, HOME_PAGE_VIEW)


def home_choose_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """City picker taps with the chosen city text."""
    return export_rule_feed(spark, base_dir, HOME_CHOOSE_CITY)


def listing_list_click(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing card clicks, recognised by the card text 'name-8 digits'."""
    return export_rule_feed(spark, base_dir, LISTING_LIST_CLICK)


def listing_list_click_literal_d(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing card clicks under the card pattern with eight letters 'd' in place of digits."""
    rule = LISTING_LIST_CLICK.with_pattern(LISTING_CARD_PATTERN_LITERAL_D)
    return routing.rule_events(read_track_log_dir(spark, base_dir), rule)


def search_result_page_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views of the listing search page."""
    return export_rule_feed(spark, base_dir, SEARCH_RESULT_PAGE_VIEW)


def search_result_click(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks on the listing search page with the clicked text."""
    return export_rule_feed(spark, base_dir, SEARCH_RESULT_CLICK)


def news_banner_click(spark: SparkSession, base_dir: str) -> DataFrame:
    """Article page views counted as banner clicks, with the article id from the URL."""
    return export_rule_feed(spark, base_dir, NEWS_BANNER_CLICK)


def news_list_page_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views of the news list page."""
    return export_rule_feed(spark, base_dir, NEWS_LIST_PAGE_VIEW)


def news_list_click(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks on an article page with the clicked text."""
    return export_rule_feed(spark, base_dir, NEWS_LIST_CLICK)


def news_detail_page_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Article page views with the full page URL."""
    return export_rule_feed(spark, base_dir, NEWS_DETAIL_PAGE_VIEW)


def listing_detail_page_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing detail page views with the listing id from the URL."""
    return export_rule_feed(spark, base_dir, LISTING_DETAIL_PAGE_VIEW)


def share_poster_click(spark: SparkSession, base_dir: str) -> DataFrame:
    """Promotion poster views with the listing id from the URL."""
    return export_rule_feed(spark, base_dir, SHARE_POSTER_CLICK)


def contact_phone_click(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phone button clicks on listing pages with the dialled number."""
    return export_rule_feed(spark, base_dir, CONTACT_PHONE_CLICK)


def contact_chat_click(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views of the online consultation page with the house id from the URL."""
    return export_rule_feed(spark, base_dir, CONTACT_CHAT_CLICK)


def register_page_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views of the membership invitation page."""
    return export_rule_feed(spark, base_dir, REGISTER_PAGE_VIEW)


HOME_PAGE_VIEW_SQL = rule_events_sql("syPageView")
HOME_CHOOSE_CITY_SQL = rule_events_sql("syChooseCity")
LISTING_LIST_CLICK_SQL = rule_events_sql("lpListClick")
LISTING_LIST_CLICK_LITERAL_D_SQL = rule_events_sql("lpListClick", card_code="d{8}")
SEARCH_RESULT_PAGE_VIEW_SQL = rule_events_sql("searchResultPageView")
SEARCH_RESULT_CLICK_SQL = rule_events_sql("searchResultClick")
NEWS_BANNER_CLICK_SQL = rule_events_sql("zxBannerClick")
NEWS_LIST_PAGE_VIEW_SQL = rule_events_sql("zxListPageView")
NEWS_LIST_CLICK_SQL = rule_events_sql("zxListClick")
NEWS_DETAIL_PAGE_VIEW_SQL = rule_events_sql("zxDetailPageView")
LISTING_DETAIL_PAGE_VIEW_SQL = rule_events_sql("lpDetailPageView")
SHARE_POSTER_CLICK_SQL = rule_events_sql("fxPosterClick")
CONTACT_PHONE_CLICK_SQL = rule_events_sql("lxPhoneClick")
CONTACT_CHAT_CLICK_SQL = rule_events_sql("lxCustomerClick")
REGISTER_PAGE_VIEW_SQL = rule_events_sql("registerPageView")


def quarantine_bad_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the rows that a rule matched but rejected, with the first reason, as a table; return it."""
    path = work_dir(spark, "quarantine")
    routing.quarantine_bad_rows(read_track_log_dir(spark, base_dir)).write.parquet(path)
    return spark.read.parquet(path)


QUARANTINE_BAD_ROWS_SQL = REJECTED_ROWS_SQL


def preview_unfiltered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Debug export of the home tab and city picker feeds: no filter, time kept as text."""
    return routing.preview_unfiltered(read_track_log_dir(spark, base_dir))


PREVIEW_UNFILTERED_SQL = """
SELECT 'app_syPageView' AS event, user_id, event_time, CAST(NULL AS VARCHAR) AS attr_key,
       CAST(NULL AS VARCHAR) AS attr_value FROM track_log
UNION ALL
SELECT 'app_syChooseCity', user_id, event_time, 'cityName_var', element_content FROM track_log
"""


def route_by_rule_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route the log with the rules read from the ``event_rules`` table."""
    rules = rules_from_table(read_table(spark, base_dir, "event_rules"))
    return routing.route_all_events(read_track_log_dir(spark, base_dir), rules)


def _java_pattern_as_re2(pattern_sql: str) -> str:
    """Java's '.' skips line terminators and its final '$' also accepts one; RE2 needs both spelled out."""
    terminators = "\\n\\r\\x{85}\\x{2028}\\x{2029}"
    dotted = f"replace({pattern_sql}, '.', '[^{terminators}]')"
    return (
        f"(CASE WHEN suffix({dotted}, '$') THEN substr({dotted}, 1, length({dotted}) - 1) "
        f"|| '(\\r\\n|[{terminators}])?$' ELSE {dotted} END)"
    )


_RULE_SOURCE_SQL = (
    "CASE r.attr_source WHEN 'url' THEN k.url WHEN 'element_content' THEN k.element_content "
    "WHEN 'element_target_url' THEN k.element_target_url END"
)
_AFTER_MARKER_SQL = f"substr({_RULE_SOURCE_SQL}, strpos({_RULE_SOURCE_SQL}, r.token_marker) + length(r.token_marker))"

# Rules as rows: every non-NULL match column must equal its input column.
ROUTE_BY_RULE_TABLE_SQL = f"""
WITH kept AS ({KEPT_ROWS_SQL}),
m AS (
  SELECT r.event_name AS event, k.user_id, k.ts AS event_ts, r.attr_name AS attr_key,
         r.token_marker, {_RULE_SOURCE_SQL} AS src,
         CASE WHEN r.token_marker IS NULL THEN {_RULE_SOURCE_SQL}
              WHEN strpos({_RULE_SOURCE_SQL}, r.token_marker) > 0
               AND replace({_AFTER_MARKER_SQL}, r.token_marker, '') <> ''
              THEN split_part({_AFTER_MARKER_SQL}, r.token_marker, 1) END AS attr_value
  FROM kept k JOIN event_rules r
    ON (r.match_event IS NULL OR k.event = r.match_event)
   AND (r.match_title IS NULL OR k.title = r.match_title)
   AND (r.match_element_id IS NULL OR k.element_id = r.match_element_id)
   AND (r.match_element_type IS NULL OR k.element_type = r.match_element_type)
   AND (r.match_element_content IS NULL OR k.element_content = r.match_element_content)
   AND (r.content_pattern IS NULL
        OR coalesce(regexp_matches(k.element_content, {_java_pattern_as_re2('r.content_pattern')}), false))
)
SELECT event, user_id, event_ts, attr_key, attr_value FROM m
WHERE event_ts IS NOT NULL AND (token_marker IS NULL OR attr_value IS NOT NULL)
"""


def read_track_log_validated(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw log against its declared schema, rows unchanged; fails when a rule column is missing."""
    return read_track_log_dir(spark, base_dir).drop("lib")


READ_TRACK_LOG_VALIDATED_SQL = """
SELECT track_id, user_id, event_time, event, title, url, element_id, element_type,
       element_content, element_target_url, createday
FROM track_log
"""


def parse_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict integer parse of every row's client time, with a flag for rows that fail."""
    log = read_track_log_dir(spark, base_dir)
    ts = strict_long("event_time")
    return log.select("track_id", "event_time", ts.alias("event_ts"), ts.isNotNull().alias("parsed"))


PARSE_EVENT_TIME_SQL = f"""
SELECT track_id, event_time, {strict_long_sql('event_time')} AS event_ts,
       ({strict_long_sql('event_time')}) IS NOT NULL AS parsed
FROM track_log
"""


def extract_link_token(spark: SparkSession, base_dir: str) -> DataFrame:
    """The token after each of the four link markers, for every row."""
    log = read_track_log_dir(spark, base_dir)
    return log.select(
        "track_id",
        link_token("url", "id=").alias("id_token"),
        link_token("url", "buildingId=").alias("building_token"),
        link_token("url", "houseID=").alias("house_token"),
        link_token("element_target_url", "tel:").alias("tel_token"),
    )


EXTRACT_LINK_TOKEN_SQL = f"""
SELECT track_id, {token_sql('url', 'id=')} AS id_token, {token_sql('url', 'buildingId=')} AS building_token,
       {token_sql('url', 'houseID=')} AS house_token, {token_sql('element_target_url', 'tel:')} AS tel_token
FROM track_log
"""


def shared_filter_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows every rule considers: identified user and arrival day from 2020-01-01 on."""
    log = read_track_log_dir(spark, base_dir)
    return log.where(shared_filter()).select("track_id", "user_id", "createday")


SHARED_FILTER_ROWS_SQL = """
SELECT track_id, user_id, createday FROM track_log
WHERE length(user_id) > 10 AND createday >= '2020-01-01'
"""


def rule_match_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each kept row matching any rule, the sorted set of feeds whose predicate it matches."""
    return routing.rule_match_matrix(read_track_log_dir(spark, base_dir))


def _match_flags_sql() -> str:
    flags = []
    for feed, where in RULE_WHERE_SQL.items():
        if feed == "lpListClick":
            where = card_pattern_sql("element_content")
        flags.append(f"CASE WHEN coalesce({where}, false) THEN '{feed}' END")
    return ", ".join(flags)


RULE_MATCH_MATRIX_SQL = f"""
SELECT track_id, createday, feeds FROM (
  SELECT track_id, createday,
         list_sort(list_distinct(list_filter([{_match_flags_sql()}], lambda x: x IS NOT NULL))) AS feeds
  FROM ({KEPT_ROWS_SQL}) k
) WHERE len(feeds) > 0
"""


def rule_overlap_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept rows matching both rules, for each pair of feeds that share rows."""
    return routing.rule_overlap_counts(read_track_log_dir(spark, base_dir))


RULE_OVERLAP_COUNTS_SQL = f"""
WITH m AS ({RULE_MATCH_MATRIX_SQL}),
     numbered AS (SELECT row_number() OVER () AS rid, feeds FROM m),
     f AS (SELECT rid, unnest(feeds) AS feed FROM numbered)
SELECT a.feed AS feed_a, b.feed AS feed_b, count(*) AS rows
FROM f a JOIN f b ON a.rid = b.rid AND a.feed < b.feed
GROUP BY 1, 2
"""


def feed_acceptance_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rule: rows matched, accepted, and rejected by reason."""
    return routing.feed_acceptance_summary(read_track_log_dir(spark, base_dir))


FEED_ACCEPTANCE_SUMMARY_SQL = f"""
WITH r AS ({ROUTED_SQL}),
     feeds AS (SELECT * FROM (VALUES {", ".join(f"('{r.feed}')" for r in BUILTIN_RULES)}) v(feed))
SELECT feeds.feed,
       count(r.feed) AS matched,
       count(r.feed) FILTER (WHERE r.reason IS NULL) AS accepted,
       count(r.feed) FILTER (WHERE r.reason = 'null_source') AS null_source,
       count(r.feed) FILTER (WHERE r.reason = 'missing_token') AS missing_token,
       count(r.feed) FILTER (WHERE r.reason = 'bad_timestamp') AS bad_timestamp
FROM feeds LEFT JOIN r ON r.feed = feeds.feed
GROUP BY feeds.feed
"""
