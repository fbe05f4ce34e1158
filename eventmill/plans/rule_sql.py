"""Reference SQL (DuckDB dialect) for the event rules, used to test the Spark plans.

The fragments state the rule semantics a second time, independently of the column
expressions in :mod:`eventmill.operators`: the shared filter, the strict time parse,
the token cut and the listing-card pattern. Queries over the tables ``track_log``,
``members``, ``listings``, ``articles``, ``cities`` and ``event_rules`` build on
:data:`TRACKED_EVENTS_SQL`.
"""

from __future__ import annotations


def strict_long_sql(col: str) -> str:
    """Optional sign and ASCII digits, else NULL (TRY_CAST alone also reads 1.0, 1e3, 0x10)."""
    return f"CASE WHEN regexp_full_match({col}, '[+-]?[0-9]+') THEN TRY_CAST({col} AS BIGINT) END"


def token_sql(col: str, marker: str) -> str:
    """Text after the first marker up to the next one or the end; NULL when nothing remains."""
    after = f"substr({col}, strpos({col}, '{marker}') + {len(marker)})"
    return (
        f"CASE WHEN strpos({col}, '{marker}') > 0 AND replace({after}, '{marker}', '') <> '' "
        f"THEN split_part({after}, '{marker}', 1) END"
    )


def token_reason_sql(col: str, marker: str) -> str:
    after = f"substr({col}, strpos({col}, '{marker}') + {len(marker)})"
    return (
        f"CASE WHEN {col} IS NULL THEN 'null_source' "
        f"WHEN strpos({col}, '{marker}') = 0 OR replace({after}, '{marker}', '') = '' "
        f"THEN 'missing_token' END"
    )


def card_pattern_sql(col: str, code: str = "[0-9]{8}") -> str:
    """Listing-card text: a CJK first character, no line terminator, '-', the code, one optional final terminator."""
    return (
        f"regexp_matches({col}, '^[\\x{{4e00}}-\\x{{9fa5}}][^\\n\\r\\x{{85}}\\x{{2028}}\\x{{2029}}]*-"
        f"{code}(\\r\\n|[\\n\\r\\x{{85}}\\x{{2028}}\\x{{2029}}])?$')"
    )


KEPT_ROWS_SQL = f"""
SELECT *, {strict_long_sql('event_time')} AS ts
FROM track_log
WHERE length(user_id) > 10 AND createday >= '2020-01-01'
"""

# (feed, where clause, attribute key, attribute value, token source, marker)
_RULES = [
    ("syPageView", "event = 'AppClick' AND element_content = '首页' AND element_type = 'TextView'",
     None, None, None, None),
    ("syChooseCity", "event = 'AppClick' AND element_id = 'city' AND element_type = 'TextView'",
     "cityName_var", "element_content", None, None),
    ("lpListClick", card_pattern_sql("element_content"), "lpName_var", "element_content", None, None),
    ("searchResultPageView", "event = 'Pageview' AND title = '搜索楼盘'", None, None, None, None),
    ("searchResultClick", "event = 'WebClick' AND title = '搜索楼盘'",
     "searchWords_var", "element_content", None, None),
    ("zxBannerClick", "event = 'Pageview' AND title = '资讯详情'", "zxId_var", None, "url", "id="),
    ("zxListPageView", "event = 'Pageview' AND title = '资讯列表'", None, None, None, None),
    ("zxListClick", "event = 'WebClick' AND title = '资讯详情'", "zxName_var", "element_content", None, None),
    ("zxDetailPageView", "event = 'Pageview' AND title = '资讯详情'", "zxUrl_var", "url", None, None),
    ("lpDetailPageView", "event = 'Pageview' AND title = '楼盘详情'", "lpID_var", None, "url", "buildingId="),
    ("fxPosterClick", "event = 'Pageview' AND title = '优惠海报'", "lpID_var", None, "url", "buildingId="),
    ("lxPhoneClick", "event = 'WebClick' AND title = '楼盘详情' AND element_content = '电话'",
     "lxPhone_var", None, "element_target_url", "tel:"),
    ("lxCustomerClick", "event = 'Pageview' AND title = '在线咨询'", "houseID_var", None, "url", "houseID="),
    ("registerPageView", "event = 'Pageview' AND title = '会员招募邀请函'", None, None, None, None),
]

RULE_WHERE_SQL = {feed: where for feed, where, *_ in _RULES}


def _matches_sql(feed: str, where: str, key, copy, source, marker) -> str:
    """All kept rows matching one rule, with value and first failure reason."""
    key_sql = f"'{key}'" if key else "CAST(NULL AS VARCHAR)"
    if source is not None:
        value = token_sql(source, marker)
        reason = f"coalesce({token_reason_sql(source, marker)}, CASE WHEN ts IS NULL THEN 'bad_timestamp' END)"
        src = source
    else:
        value = copy if copy else "CAST(NULL AS VARCHAR)"
        reason = "CASE WHEN ts IS NULL THEN 'bad_timestamp' END"
        src = "CAST(NULL AS VARCHAR)"
    return (
        f"SELECT '{feed}' AS feed, 'app_{feed}' AS event, user_id, ts AS event_ts, {key_sql} AS attr_key, "
        f"{value} AS attr_value, {reason} AS reason, track_id, event_time, createday, {src} AS source_value "
        f"FROM kept WHERE {where}"
    )


def rule_matches_sql(feeds: list[str] | None = None, card_code: str = "[0-9]{8}") -> str:
    """``feed, event, user_id, event_ts, attr_key, attr_value, reason, track_id, event_time, createday, source_value``."""
    parts = []
    for feed, where, key, copy, source, marker in _RULES:
        if feeds is not None and feed not in feeds:
            continue
        if feed == "lpListClick":
            where = card_pattern_sql("element_content", card_code)
        parts.append(_matches_sql(feed, where, key, copy, source, marker))
    return f"WITH kept AS ({KEPT_ROWS_SQL}) " + " UNION ALL ".join(parts)


ROUTED_SQL = rule_matches_sql()

TRACKED_EVENTS_SQL = (
    f"SELECT event, user_id, event_ts, attr_key, attr_value FROM ({ROUTED_SQL}) r WHERE reason IS NULL"
)

REJECTED_ROWS_SQL = (
    f"SELECT event, reason, track_id, user_id, event_time, createday, source_value "
    f"FROM ({ROUTED_SQL}) r WHERE reason IS NOT NULL"
)


def rule_events_sql(feed: str, card_code: str = "[0-9]{8}") -> str:
    """Accepted events of one rule."""
    return (
        f"SELECT event, user_id, event_ts, attr_key, attr_value "
        f"FROM ({rule_matches_sql([feed], card_code)}) r WHERE reason IS NULL"
    )


def tracked_with(body: str) -> str:
    """Prefix a query with a ``tracked`` CTE holding the accepted events."""
    return f"WITH tracked AS ({TRACKED_EVENTS_SQL}) {body}"


def local_day_sql(ts: str) -> str:
    """Calendar date in UTC+8 of an epoch-millisecond time."""
    return f"(DATE '1970-01-01' + CAST(floor(({ts} + 28800000) / 86400000.0) AS INTEGER))"
