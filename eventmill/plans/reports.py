"""Reports over the tracked events and the raw log; each job takes ``(spark, base_dir)``.

Counting jobs aggregate with map-side combining, so a user or feed holding a large
share of rows costs one partial aggregate per task. Distinct counts group by the
counted key first for the same reason. Per-user ordered jobs use the bucketed
windows of :mod:`eventmill.operators.sequences`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.functions.calendar import local_day, local_hour, local_weekday, week_start
from eventmill.functions.parsing import strict_long
from eventmill.operators import routing
from eventmill.operators.filters import shared_filter
from eventmill.operators.joins import broadcast_if_small
from eventmill.operators.rules import (
    CONTACT_CHAT_CLICK,
    CONTACT_PHONE_CLICK,
    HOME_CHOOSE_CITY,
    HOME_PAGE_VIEW,
    LISTING_DETAIL_PAGE_VIEW,
    NEWS_DETAIL_PAGE_VIEW,
    NEWS_LIST_CLICK,
    NEWS_LIST_PAGE_VIEW,
    REGISTER_PAGE_VIEW,
    SEARCH_RESULT_CLICK,
    SHARE_POSTER_CLICK,
)
from eventmill.operators.sequences import sessionize, time_bucket, with_neighbours
from eventmill.plans.rule_sql import ROUTED_SQL, local_day_sql, rule_events_sql, strict_long_sql, tracked_with
from eventmill.session import work_dir
from eventmill.sources.tables import read_table, read_track_log_dir

DEFAULT_SESSION_GAP_MS = 1_800_000
HEAVY_USER_SHARE = 0.01

# Unicode White_Space characters, for trimming search words and city names.
WHITE_SPACE = "\t\n\v\f\r \u0085\u00a0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
WHITE_SPACE_CLASS_RE2 = (
    "[\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _tracked(spark: SparkSession, base_dir: str, rules=None, carry=()) -> DataFrame:
    log = read_track_log_dir(spark, base_dir)
    routed = routing.route_events(log, rules, carry=carry) if rules else routing.route_events(log, carry=carry)
    return routing.tracked_events(routed, extra=carry)


def trim_white_space(c: Column) -> Column:
    """Remove leading and trailing Unicode White_Space."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def _white_space_trim_sql(col: str) -> str:
    return f"regexp_replace({col}, '^{WHITE_SPACE_CLASS_RE2}+|{WHITE_SPACE_CLASS_RE2}+$', '', 'g')"


# --------------------------------------------------------------------------- volumes


def feed_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and distinct users per feed and local (UTC+8) event day."""
    t = _tracked(spark, base_dir)
    return t.groupBy("event", local_day("event_ts").alias("local_day")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )


FEED_DAILY_COUNTS_SQL = tracked_with(
    f"SELECT event, {local_day_sql('event_ts')} AS local_day, count(*) AS events, "
    f"count(DISTINCT user_id) AS users FROM tracked GROUP BY 1, 2"
)


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracked rows by feed and days between the local event day and the arrival day."""
    t = _tracked(spark, base_dir, carry=("createday",))
    arrival = F.when(
        F.col("createday").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        F.try_to_date(F.col("createday"), "yyyy-MM-dd"),
    )
    t = t.select("event", arrival.alias("arrival"), local_day("event_ts").alias("local_day"))
    return (
        t.where(F.col("arrival").isNotNull())
        .groupBy("event", F.datediff("arrival", "local_day").cast("int").alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


LATE_ARRIVAL_REPORT_SQL = (
    f"WITH r AS (SELECT event, event_ts, createday FROM ({ROUTED_SQL}) x WHERE reason IS NULL) "
    f"SELECT event, CAST(date_diff('day', {local_day_sql('event_ts')}, TRY_CAST(createday AS DATE)) AS INTEGER) "
    f"AS lag_days, count(*) AS rows FROM r "
    f"WHERE regexp_full_match(createday, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(createday AS DATE) IS NOT NULL "
    f"GROUP BY 1, 2"
)


def daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct identified users and tracked events per local day, across all feeds."""
    t = _tracked(spark, base_dir)
    return t.groupBy(local_day("event_ts").alias("local_day")).agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("events")
    )


DAILY_ACTIVE_USERS_SQL = tracked_with(
    f"SELECT {local_day_sql('event_ts')} AS local_day, count(DISTINCT user_id) AS users, "
    f"count(*) AS events FROM tracked GROUP BY 1"
)


def hourly_activity_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracked events by local ISO weekday (1 Monday) and hour."""
    t = _tracked(spark, base_dir)
    return t.groupBy(
        local_weekday("event_ts").alias("weekday"), local_hour("event_ts").alias("hour")
    ).agg(F.count(F.lit(1)).alias("events"))


HOURLY_ACTIVITY_PROFILE_SQL = tracked_with(
    f"SELECT CAST(isodow({local_day_sql('event_ts')}) AS INTEGER) AS weekday, "
    f"CAST(((event_ts + 28800000) % 86400000 + 86400000) % 86400000 // 3600000 AS INTEGER) AS hour, "
    f"count(*) AS events FROM tracked GROUP BY 1, 2"
)


def heavy_user_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users producing at least 1% of all tracked events (test accounts, crawlers)."""
    t = _tracked(spark, base_dir)
    total = t.agg(F.count(F.lit(1))).scalar()
    per_user = t.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))
    return per_user.select(
        "user_id", "events", (F.col("events") / total).alias("share")
    ).where(F.col("share") >= F.lit(HEAVY_USER_SHARE))


HEAVY_USER_SHARE_SQL = tracked_with(
    "SELECT user_id, events, share FROM (SELECT user_id, count(*) AS events, "
    "count(*) / (SELECT count(*) FROM tracked) AS share FROM tracked GROUP BY 1) WHERE share >= 0.01"
)


# --------------------------------------------------------------------------- feeds in detail


def searched_terms(clicks: DataFrame) -> DataFrame:
    """``term, user_id, event_ts`` of clicks on the search page that have search words."""
    term = F.translate(trim_white_space(F.col("attr_value")), ASCII_UPPER, ASCII_LOWER)
    return clicks.select(term.alias("term"), "user_id", "event_ts").where("term != ''")


def search_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search words clicked on the search page: searches and distinct users per normalised term."""
    return (
        searched_terms(_tracked(spark, base_dir, rules=(SEARCH_RESULT_CLICK,)))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("searches"), F.count_distinct("user_id").alias("users"))
    )


SEARCH_TERM_COUNTS_SQL = (
    f"WITH s AS ({rule_events_sql('searchResultClick')}), "
    f"t AS (SELECT translate({_white_space_trim_sql('attr_value')}, '{ASCII_UPPER}', '{ASCII_LOWER}') AS term, "
    f"user_id FROM s) "
    f"SELECT term, count(*) AS searches, count(DISTINCT user_id) AS users FROM t "
    f"WHERE term IS NOT NULL AND term <> '' GROUP BY 1"
)


def city_choice_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """City picker choices matched to the city list, plus one row for unmatched choices."""
    t = _tracked(spark, base_dir, rules=(HOME_CHOOSE_CITY,))
    name = F.regexp_replace(trim_white_space(F.col("attr_value")), "市\\z", "")
    per_user = t.groupBy(name.alias("city_name"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    cities = broadcast_if_small(read_table(spark, base_dir, "cities").select("city_code", "city_name"))
    matched = per_user.join(cities, "city_name", "left")
    return matched.groupBy(
        "city_code", F.when(F.col("city_code").isNotNull(), F.col("city_name")).alias("city_name")
    ).agg(F.sum("n").alias("choices"), F.count_distinct("user_id").alias("users"))


CITY_CHOICE_COUNTS_SQL = (
    f"WITH c AS ({rule_events_sql('syChooseCity')}), "
    f"n AS (SELECT regexp_replace({_white_space_trim_sql('attr_value')}, '市$', '') AS name, user_id FROM c) "
    f"SELECT cities.city_code, cities.city_name, count(*) AS choices, count(DISTINCT n.user_id) AS users "
    f"FROM n LEFT JOIN cities ON n.name = cities.city_name GROUP BY 1, 2"
)


def news_click_through_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """News list views, article views and article clicks per local day, with views per list view."""
    rules = (NEWS_LIST_PAGE_VIEW, NEWS_DETAIL_PAGE_VIEW, NEWS_LIST_CLICK)
    t = _tracked(spark, base_dir, rules=rules)
    counts = t.groupBy(local_day("event_ts").alias("local_day")).agg(
        F.count_if(F.col("event") == NEWS_LIST_PAGE_VIEW.event).alias("list_views"),
        F.count_if(F.col("event") == NEWS_DETAIL_PAGE_VIEW.event).alias("article_views"),
        F.count_if(F.col("event") == NEWS_LIST_CLICK.event).alias("article_clicks"),
    )
    ratio = F.when(F.col("list_views") > 0, F.col("article_views") / F.col("list_views"))
    return counts.withColumn("ratio", ratio.cast("double"))


NEWS_CLICK_THROUGH_DAILY_SQL = tracked_with(
    f"SELECT {local_day_sql('event_ts')} AS local_day, "
    f"count(*) FILTER (WHERE event = 'app_zxListPageView') AS list_views, "
    f"count(*) FILTER (WHERE event = 'app_zxDetailPageView') AS article_views, "
    f"count(*) FILTER (WHERE event = 'app_zxListClick') AS article_clicks, "
    f"CASE WHEN count(*) FILTER (WHERE event = 'app_zxListPageView') > 0 THEN "
    f"count(*) FILTER (WHERE event = 'app_zxDetailPageView') / count(*) FILTER (WHERE event = 'app_zxListPageView') END AS ratio "
    f"FROM tracked WHERE event IN ('app_zxListPageView', 'app_zxDetailPageView', 'app_zxListClick') GROUP BY 1"
)


def _inviter(url: Column) -> Column:
    pos = F.locate("inviter=", url)
    after = F.substring(url, pos + F.lit(len("inviter=")), F.lit(2147483647))
    value = F.substring_index(after, "&", 1)
    return F.when((pos > 0) & (value != F.lit("")), value)


def invite_reach_by_inviter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views of invitation pages and posters, and distinct viewers, per inviter in the link."""
    t = _tracked(spark, base_dir, rules=(REGISTER_PAGE_VIEW, SHARE_POSTER_CLICK), carry=("url",))
    t = t.select(_inviter(F.col("url")).alias("inviter_id"), "event", "user_id").where(
        F.col("inviter_id").isNotNull()
    )
    per_user = t.groupBy("inviter_id", "user_id").agg(
        F.count_if(F.col("event") == REGISTER_PAGE_VIEW.event).alias("i"),
        F.count_if(F.col("event") == SHARE_POSTER_CLICK.event).alias("p"),
    )
    return per_user.groupBy("inviter_id").agg(
        F.sum("i").alias("invite_views"),
        F.sum("p").alias("poster_views"),
        F.count(F.lit(1)).alias("viewers"),
    )


def _inviter_sql(col: str) -> str:
    after = f"substr({col}, strpos({col}, 'inviter=') + 8)"
    return f"CASE WHEN strpos({col}, 'inviter=') > 0 AND split_part({after}, '&', 1) <> '' THEN split_part({after}, '&', 1) END"


INVITE_REACH_BY_INVITER_SQL = (
    "WITH kept AS (SELECT *, " + strict_long_sql("event_time") + " AS ts FROM track_log "
    "WHERE length(user_id) > 10 AND createday >= '2020-01-01' AND ts IS NOT NULL AND event = 'Pageview' "
    "AND title IN ('会员招募邀请函', '优惠海报')), "
    "v AS (SELECT " + _inviter_sql("url") + " AS inviter_id, user_id, title, url FROM kept "
    "WHERE title = '会员招募邀请函' OR (strpos(url, 'buildingId=') > 0 "
    "AND replace(substr(url, strpos(url, 'buildingId=') + 11), 'buildingId=', '') <> '')) "
    "SELECT inviter_id, count(*) FILTER (WHERE title = '会员招募邀请函') AS invite_views, "
    "count(*) FILTER (WHERE title = '优惠海报') AS poster_views, count(DISTINCT user_id) AS viewers "
    "FROM v WHERE inviter_id IS NOT NULL GROUP BY 1"
)


# --------------------------------------------------------------------------- per-user order


def user_sessions(
    spark: SparkSession, base_dir: str, gap_ms: int = DEFAULT_SESSION_GAP_MS
) -> DataFrame:
    """Sessions of each user's tracked events, split at idle gaps longer than ``gap_ms``."""
    t = _tracked(spark, base_dir).select("user_id", "event_ts", "event")
    s = sessionize(t, "user_id", "event_ts", gap_ms)
    return s.groupBy("user_id", "session_no").agg(
        F.min("event_ts").alias("start_ts"),
        F.max("event_ts").alias("end_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event").alias("feeds"),
    )


USER_SESSIONS_SQL = tracked_with(
    "SELECT user_id, CAST(session_no AS INTEGER) AS session_no, min(event_ts) AS start_ts, max(event_ts) AS end_ts, "
    "count(*) AS events, count(DISTINCT event) AS feeds FROM ("
    "  SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY event_ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no"
    "  FROM (SELECT *, CASE WHEN lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) IS NULL"
    "         OR event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) > 1800000 THEN 1 ELSE 0 END AS st"
    "        FROM tracked) a) b GROUP BY user_id, session_no"
)


def user_event_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each tracked event with the user's previous and next event (by time, event, value)."""
    t = _tracked(spark, base_dir).select("user_id", "event_ts", "event", "attr_value")
    n = with_neighbours(t, "user_id", ["event_ts", "event", "attr_value"], [])
    return n.select(
        "user_id", "event_ts", "event", "attr_value",
        F.col("prev_event").alias("prev_event"), F.col("next_event").alias("next_event"),
    )


USER_EVENT_SEQUENCE_SQL = tracked_with(
    "SELECT user_id, event_ts, event, attr_value, "
    "lag(event) OVER w AS prev_event, lead(event) OVER w AS next_event FROM tracked "
    "WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, event, attr_value NULLS FIRST)"
)


def weekly_retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of users first seen in a week (Monday start, local time), how many are active k weeks later."""
    t = _tracked(spark, base_dir)
    weeks = t.select("user_id", week_start(local_day("event_ts")).alias("week")).distinct()
    cohorts = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = weeks.join(cohorts, "user_id").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    )
    counts = active.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("users"))
    return counts.join(sizes, "cohort_week").select("cohort_week", "week_offset", "users", "cohort_size")


WEEKLY_RETENTION_COHORTS_SQL = tracked_with(
    f", w AS (SELECT DISTINCT user_id, date_trunc('week', {local_day_sql('event_ts')})::DATE AS week FROM tracked), "
    "c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY 1), "
    "s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1) "
    "SELECT c.cohort_week, CAST(date_diff('day', c.cohort_week, w.week) // 7 AS INTEGER) AS week_offset, "
    "count(*) AS users, any_value(s.cohort_size) AS cohort_size "
    "FROM w JOIN c USING (user_id) JOIN s USING (cohort_week) GROUP BY 1, 2"
)


def home_to_contact_funnel(spark: SparkSession, base_dir: str, bucket_ms: int = 600_000) -> DataFrame:
    """Users reaching home tab, then a listing detail view, then a contact, in that order.

    Step 2 needs the user's first detail view at or after their first home tap. Detail
    views are reduced to per (user, time bucket) minima; only the bucket holding the
    home time is looked at row by row, joined on (user, bucket), so a heavy user's
    rows are never gathered in one task.
    """
    rules = (HOME_PAGE_VIEW, LISTING_DETAIL_PAGE_VIEW, CONTACT_PHONE_CLICK, CONTACT_CHAT_CLICK)
    # The steps below read these narrow rows several times, the log only once.
    path = work_dir(spark, "funnel")
    _tracked(spark, base_dir, rules=rules).select("user_id", "event", "event_ts").write.parquet(path)
    t = spark.read.parquet(path)
    home = t.where(F.col("event") == HOME_PAGE_VIEW.event)
    detail = t.where(F.col("event") == LISTING_DETAIL_PAGE_VIEW.event)
    contact = t.where(F.col("event").isin(CONTACT_PHONE_CLICK.event, CONTACT_CHAT_CLICK.event))

    step1 = home.groupBy("user_id").agg(F.min("event_ts").alias("t1"))
    step1 = step1.withColumn("b1", time_bucket("t1", bucket_ms))
    detail = detail.withColumn("b", time_bucket("event_ts", bucket_ms))
    detail_buckets = detail.groupBy("user_id", "b").agg(F.min("event_ts").alias("dmin"))
    later = (
        detail_buckets.join(step1, "user_id")
        .where(F.col("b") > F.col("b1"))
        .groupBy("user_id")
        .agg(F.min("dmin").alias("t2_later"))
    )
    same = (
        detail.join(step1, (detail.user_id == step1.user_id) & (detail.b == step1.b1))
        .where(F.col("event_ts") >= F.col("t1"))
        .groupBy(detail.user_id)
        .agg(F.min("event_ts").alias("t2_same"))
    )
    step2 = (
        step1.select("user_id")
        .join(later, "user_id", "left")
        .join(same, "user_id", "left")
        .select("user_id", F.least("t2_later", "t2_same").alias("t2"))
        .where(F.col("t2").isNotNull())
    )
    last_contact = contact.groupBy("user_id").agg(F.max("event_ts").alias("cmax"))
    step3 = step2.join(last_contact, "user_id").where(F.col("cmax") >= F.col("t2"))

    n1 = step1.agg(F.count(F.lit(1))).scalar()
    n2 = step2.agg(F.count(F.lit(1))).scalar()
    n3 = step3.agg(F.count(F.lit(1))).scalar()
    steps = F.array(
        *[F.struct(F.lit(i).alias("step"), n.alias("users")) for i, n in ((1, n1), (2, n2), (3, n3))]
    )
    return spark.range(1).select(F.explode(steps).alias("_s")).select("_s.step", "_s.users")


HOME_TO_CONTACT_FUNNEL_SQL = tracked_with(
    ", s1 AS (SELECT user_id, min(event_ts) AS t1 FROM tracked WHERE event = 'app_syPageView' GROUP BY 1), "
    "s2 AS (SELECT s1.user_id, min(d.event_ts) AS t2 FROM s1 JOIN tracked d ON d.user_id = s1.user_id "
    "AND d.event = 'app_lpDetailPageView' AND d.event_ts >= s1.t1 GROUP BY 1), "
    "s3 AS (SELECT DISTINCT s2.user_id FROM s2 JOIN tracked c ON c.user_id = s2.user_id "
    "AND c.event IN ('app_lxPhoneClick', 'app_lxCustomerClick') AND c.event_ts >= s2.t2) "
    "SELECT 1 AS step, (SELECT count(*) FROM s1) AS users UNION ALL "
    "SELECT 2, (SELECT count(*) FROM s2) UNION ALL SELECT 3, (SELECT count(*) FROM s3)"
)


# --------------------------------------------------------------------------- raw log quality


def track_log_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival day: rows, missing and short user ids, unreadable times, retried sends."""
    log = read_track_log_dir(spark, base_dir)
    return log.groupBy("createday").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("user_id").isNull()).alias("null_user"),
        F.count_if(F.length("user_id") <= 10).alias("short_user"),
        F.count_if(strict_long("event_time").isNull()).alias("bad_time"),
        (F.count(F.lit(1)) - F.count_distinct("track_id")).alias("retries"),
    )


TRACK_LOG_QUALITY_REPORT_SQL = (
    "SELECT createday, count(*) AS rows, count(*) FILTER (WHERE user_id IS NULL) AS null_user, "
    "count(*) FILTER (WHERE length(user_id) <= 10) AS short_user, "
    f"count(*) FILTER (WHERE ({strict_long_sql('event_time')}) IS NULL) AS bad_time, "
    "count(*) - count(DISTINCT track_id) AS retries FROM track_log GROUP BY 1"
)


def identified_share_by_platform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per SDK platform: raw rows, rows passing the shared filter, and their share."""
    log = read_track_log_dir(spark, base_dir)
    counts = log.groupBy("lib").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(shared_filter()).alias("kept")
    )
    return counts.withColumn("share", F.col("kept") / F.col("rows"))


IDENTIFIED_SHARE_BY_PLATFORM_SQL = (
    "SELECT lib, count(*) AS rows, count(*) FILTER (WHERE length(user_id) > 10 AND createday >= '2020-01-01') AS kept, "
    "kept / rows AS share FROM track_log GROUP BY 1"
)


DEDUPE_ORDER = (
    "user_id", "event_time", "event", "title", "url", "element_id", "element_type",
    "element_content", "element_target_url", "lib",
)


def dedupe_retried_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per client event id: the earliest arrival, ties broken by the row's text."""
    return first_arrivals(read_track_log_dir(spark, base_dir))


def first_arrivals(log: DataFrame) -> DataFrame:
    """The row of each ``track_id`` in ``log`` that arrived first.

    Most ids occur once, and their rows pass as they are. Only ids are counted and shuffled for that.
    Each repeated id sets one of 2^26 bits, which every executor gets, and rows whose bit is set are
    compared; a single row among them wins against nobody. That is an aggregate (``min`` of the row as
    a struct, NULL arrival day last) rather than a window, so a much-retried id is combined map-side.
    """
    slot = F.xxhash64("track_id").bitwiseAND(F.lit(2**26 - 1))
    word, bit = F.shiftright(slot, 6), slot.bitwiseAND(F.lit(63)).cast("int")
    repeated = log.groupBy("track_id").agg(F.count("*").alias("n")).where("n > 1").select(word.alias("_word"), bit.alias("_bit"))
    marks = repeated.groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    marked = log.withColumn("_word", word).join(F.broadcast(marks), "_word", "left")
    may_repeat = F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))
    record = F.struct(
        F.col("createday").isNull().alias("_no_day"),
        "createday",
        *DEDUPE_ORDER,
    )
    first = marked.where(may_repeat).groupBy("track_id").agg(F.min(record).alias("_r"))
    first = first.select(
        "track_id", "_r.user_id", "_r.event_time", "_r.event", "_r.title", "_r.url",
        "_r.element_id", "_r.element_type", "_r.element_content", "_r.element_target_url",
        "_r.createday", "_r.lib",
    )
    return marked.where(~may_repeat).select(first.columns).union(first)


DEDUPE_RETRIED_EVENTS_SQL = (
    "SELECT track_id, user_id, event_time, event, title, url, element_id, element_type, element_content, "
    "element_target_url, createday, lib FROM (SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY "
    "createday NULLS LAST, " + ", ".join(f"{c} NULLS FIRST" for c in DEDUPE_ORDER) + ") AS rn FROM track_log) "
    "WHERE rn = 1"
)
