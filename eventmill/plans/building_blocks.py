"""The routing pipeline's building blocks, each as a job over the whole log: ``(spark, base_dir)``.

Reading, the shared filters, rule predicates, the event envelope and attributes,
JSON encoding and the output shuffle are composed by the routing and export jobs;
these jobs expose each step on its own for inspection and monitoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.functions.json_lines import event_attrs, event_json_line
from eventmill.operators import routing
from eventmill.operators.filters import content_pattern, field_match, since_day, valid_user
from eventmill.operators.rules import BUILTIN_RULES, LISTING_CARD_PATTERN
from eventmill.plans.exports import export_all_feeds
from eventmill.plans.rule_sql import ROUTED_SQL, RULE_WHERE_SQL, TRACKED_EVENTS_SQL, card_pattern_sql
from eventmill.sources import feeds as feed_io
from eventmill.sources.tables import read_track_log_dir


def scan_event_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw log bound to its declared schema (fails when a rule column is missing)."""
    return read_track_log_dir(spark, base_dir)


SCAN_EVENT_LOG_SQL = "SELECT * FROM track_log"


def filter_valid_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose user id is longer than ten characters."""
    return read_track_log_dir(spark, base_dir).where(valid_user()).select("track_id", "user_id")


FILTER_VALID_USERS_SQL = "SELECT track_id, user_id FROM track_log WHERE length(user_id) > 10"


def filter_since_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that arrived on 2020-01-01 or later (text comparison)."""
    return read_track_log_dir(spark, base_dir).where(since_day()).select("track_id", "createday")


FILTER_SINCE_DAY_SQL = "SELECT track_id, createday FROM track_log WHERE createday >= '2020-01-01'"


def filter_field_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each rule with equalities, the rows meeting them (no shared filter): ``track_id, feed``."""
    log = read_track_log_dir(spark, base_dir)
    hits = [F.when(field_match(rule.equals), F.lit(rule.feed)) for rule in BUILTIN_RULES if rule.equals]
    return log.select("track_id", F.explode(F.array(*hits)).alias("feed")).where(F.col("feed").isNotNull())


def _field_match_sql() -> str:
    parts = [
        f"SELECT track_id, '{feed}' AS feed FROM track_log WHERE {where}"
        for feed, where in RULE_WHERE_SQL.items()
        if feed != "lpListClick"
    ]
    return " UNION ALL ".join(parts)


FILTER_FIELD_MATCH_SQL = _field_match_sql()


def filter_content_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose widget text reads like a listing card ('name-8 digits')."""
    log = read_track_log_dir(spark, base_dir)
    return log.where(content_pattern(LISTING_CARD_PATTERN)).select("track_id", "element_content")


FILTER_CONTENT_PATTERN_SQL = (
    f"SELECT track_id, element_content FROM track_log WHERE {card_pattern_sql('element_content')}"
)


def project_event_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each kept (row, matching rule) narrowed to user, raw time and the rule's attribute source."""
    routed = routing.route_events(read_track_log_dir(spark, base_dir), carry=("url", "element_content", "element_target_url"))
    source = F.coalesce(
        *[
            F.when(F.col("feed") == F.lit(rule.feed), F.col(rule.attr_source))
            for rule in BUILTIN_RULES
            if rule.attr_source is not None
        ]
    )
    return routed.select("feed", "user_id", "event_time", source.alias("source"))


PROJECT_EVENT_FIELDS_SQL = (
    f"SELECT feed, user_id, event_time, coalesce(source_value, attr_value) AS source FROM ({ROUTED_SQL}) r"
)


def build_event_envelope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted events with the wire names: ``event, userId, timestamp``."""
    t = routing.route_all_events(read_track_log_dir(spark, base_dir))
    return t.select("event", F.col("user_id").alias("userId"), F.col("event_ts").alias("timestamp"))


BUILD_EVENT_ENVELOPE_SQL = f"SELECT event, user_id AS userId, event_ts AS timestamp FROM ({TRACKED_EVENTS_SQL}) t"


def build_event_attrs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted events with their attribute map: ``{key: value}``, ``{}`` or NULL."""
    t = routing.route_all_events(read_track_log_dir(spark, base_dir))
    return t.select("event", "user_id", event_attrs("attr_key", "attr_value").alias("attrs"))


BUILD_EVENT_ATTRS_SQL = (
    "SELECT event, user_id, CASE WHEN attr_key IS NULL THEN NULL WHEN attr_value IS NULL THEN MAP {} "
    f"ELSE MAP {{attr_key: attr_value}} END::MAP(VARCHAR, VARCHAR) AS attrs FROM ({TRACKED_EVENTS_SQL}) t"
)


def encode_event_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted events as ``feed, line`` JSON lines, without writing them."""
    routed = routing.route_events(read_track_log_dir(spark, base_dir))
    return routed.where(F.col("reason").isNull()).select(
        "feed", event_json_line("event", "user_id", "event_ts", "attr_key", "attr_value").alias("line")
    )


def rebalance_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed lines after the output shuffle: five hash buckets per feed, one task each."""
    routed = routing.route_events(read_track_log_dir(spark, base_dir))
    lines = feed_io.feed_lines(routed).where(~F.col("rejected"))
    feeds = [rule.feed for rule in BUILTIN_RULES]
    return feed_io.rebalance_lines(lines, feeds, feed_io.DEFAULT_FILES_PER_FEED).select("feed", "line")


def write_event_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every feed's JSON lines to its own folder and return the written lines."""
    return export_all_feeds(spark, base_dir)
