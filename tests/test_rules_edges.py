"""Edge cases of the rule semantics on small rows built here (all values made up for the tests)."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from eventmill.functions.json_lines import event_json_line
from eventmill.functions.parsing import leading_digits_id, link_token, link_token_status, strict_long
from eventmill.operators import routing
from eventmill.operators.rules import (
    LISTING_CARD_PATTERN,
    LISTING_CARD_PATTERN_LITERAL_D,
    MATCH_COLUMNS,
    NEWS_BANNER_CLICK,
    NEWS_DETAIL_PAGE_VIEW,
)
from eventmill.plans.reports import first_arrivals
from eventmill.plans.rule_checks import near_misses
from eventmill.sources.tables import RULE_COLUMNS, MissingColumnsError, conform_track_log

USER = "u0000000042"
TIME = "1577836800000"
DAY = "2020-01-01"


def plan_text(df) -> str:
    """The formatted physical plan, as ``DataFrame.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def log_rows(spark, rows):
    """Log rows from dicts; unspecified columns default to a valid user, time and day, else NULL."""
    full = []
    for i, r in enumerate(rows):
        base = {c: None for c in RULE_COLUMNS}
        base.update(user_id=USER, event_time=TIME, createday=DAY)
        base.update(r)
        full.append((i, *[base[c] for c in RULE_COLUMNS], None))
    schema = "track_id long, " + ", ".join(f"{c} string" for c in RULE_COLUMNS) + ", lib string"
    return conform_track_log(spark.createDataFrame(full, schema))


def test_strict_long(spark):
    cases = {
        "+5": 5, "-5": -5, "007": 7,
        "9223372036854775807": 9223372036854775807,
        "-9223372036854775808": -9223372036854775808,
        "9223372036854775808": None, "1.0": None, "1e3": None, "1_0": None, "0x10": None,
        "": None, " 5": None, "5 ": None, "5\n": None, "１２": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r.t: r.v for r in df.select("t", strict_long("t").alias("v")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_link_token(spark):
    cases = {
        "/n?id=42": "42",
        "/n?id=42&from=share": "42&from=share",
        "/n?uid=7&id=42": "7&",
        "/n?id=a%20b#top": "a%20b#top",
        "https://e.test/#/n?id=4": "4",
        "id=9": "9",
        "/n?id=1id=": "1",
        "/n?id=id=5": "",
        "/n?id=": None, "/n?id=id=": None, "id=": None, "/n?buildingId=3": None, "/n": None, "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "u string")
    rows = df.select("u", link_token("u", "id=").alias("t"), link_token_status("u", "id=").alias("s")).collect()
    got = {r.u: (r.t, r.s) for r in rows}
    assert got[None] == (None, "null_source")
    for url, token in cases.items():
        assert got[url][0] == token, url
        assert (got[url][1] is None) == (token is not None), url


def test_leading_digits(spark):
    df = spark.createDataFrame([("10000041&from=share",), ("x1",), ("",), (None,), ("99999999999999999999",)], "v string")
    assert [r.i for r in df.select(leading_digits_id("v").alias("i")).collect()] == [10000041, None, None, None, None]


@pytest.mark.parametrize(
    "text,digits,letters",
    [
        ("花园-12345678", True, False),
        ("花-12345678", True, False),
        ("花园-12345678\n", True, False),
        ("花园-dddddddd", False, True),
        ("A花-12345678", False, False),
        ("花园-1234567", False, False),
        ("花园-123456789", False, False),
    ],
)
def test_listing_card_pattern(spark, text, digits, letters):
    df = spark.createDataFrame([(text,)], "c string")
    row = df.select(
        F.col("c").rlike(LISTING_CARD_PATTERN).alias("d"), F.col("c").rlike(LISTING_CARD_PATTERN_LITERAL_D).alias("l")
    ).first()
    assert (row.d, row.l) == (digits, letters)


def test_shared_filter(spark):
    rows = [
        {"user_id": "u0000000042"},
        {"user_id": "123456789  "},
        {"user_id": "u000000004"},
        {"user_id": "城" * 10},
        {"user_id": None},
        {"createday": "2099-01-01"},
        {"createday": "2019-12-31"},
        {"createday": None},
        {"createday": "2020/01/05"},
    ]
    log = log_rows(spark, [{**r, "event": "Pageview", "title": "资讯列表"} for r in rows])
    assert routing.route_all_events(log).count() == 4


def test_golden_lines(spark):
    log = log_rows(
        spark,
        [
            {"event": "Pageview", "title": "资讯列表"},
            {"event": "Pageview", "title": "楼盘详情", "url": "/p?buildingId=7"},
            {"event": "WebClick", "title": "搜索楼盘"},
        ],
    )
    t = routing.route_all_events(log)
    lines = {r.line for r in t.select(event_json_line("event", "user_id", "event_ts", "attr_key", "attr_value").alias("line")).collect()}
    assert lines == {
        '{"event":"app_zxListPageView","userId":"u0000000042","timestamp":1577836800000}',
        '{"event":"app_lpDetailPageView","userId":"u0000000042","timestamp":1577836800000,"attrs":{"lpID_var":"7"}}',
        '{"event":"app_searchResultClick","userId":"u0000000042","timestamp":1577836800000,"attrs":{}}',
    }


def test_overlapping_rules_fan_out(spark):
    log = log_rows(
        spark,
        [
            {"event": "AppClick", "element_type": "TextView", "element_id": "city", "element_content": "首页"},
            {"event": "Pageview", "title": "资讯详情", "url": "/n"},
            {"event": "Pageview", "title": "资讯详情", "url": "/n?id=1", "element_content": "花园-12345678"},
        ],
    )
    routed = routing.route_events(log)
    got = sorted((r.track_id, r.feed, r.reason) for r in routed.collect())
    assert got == [
        (0, "syChooseCity", None),
        (0, "syPageView", None),
        (1, "zxBannerClick", "missing_token"),
        (1, "zxDetailPageView", None),
        (2, "lpListClick", None),
        (2, "zxBannerClick", None),
        (2, "zxDetailPageView", None),
    ]


def test_repeated_rows_repeat(spark):
    row = {"event": "Pageview", "title": "资讯列表"}
    assert routing.route_all_events(log_rows(spark, [row, row])).count() == 2


def test_reject_reason_order(spark):
    log = log_rows(
        spark,
        [
            {"event": "Pageview", "title": "资讯详情", "url": None, "event_time": "n/a"},
            {"event": "Pageview", "title": "资讯详情", "url": "/n?id=", "event_time": "n/a"},
            {"event": "Pageview", "title": "资讯详情", "url": "/n?id=3", "event_time": "n/a"},
        ],
    )
    rej = routing.quarantine_bad_rows(log, (NEWS_BANNER_CLICK,))
    assert sorted((r.track_id, r.reason) for r in rej.collect()) == [
        (0, "null_source"), (1, "missing_token"), (2, "bad_timestamp")
    ]


def test_preview_keeps_everything(spark):
    log = log_rows(spark, [{"user_id": None, "event_time": "n/a", "createday": None}])
    rows = routing.preview_unfiltered(log).collect()
    assert sorted((r.event, r.event_time) for r in rows) == [("app_syChooseCity", "n/a"), ("app_syPageView", "n/a")]
    line = routing.preview_unfiltered(log).where(F.col("event") == "app_syPageView").select(
        event_json_line("event", "user_id", "event_time", "attr_key", "attr_value").alias("l")
    ).first().l
    assert json.loads(line) == {"event": "app_syPageView", "timestamp": "n/a"}


def test_missing_column_fails_before_rows(spark):
    df = spark.createDataFrame([(1, "x")], "track_id long, user_id string")
    with pytest.raises(MissingColumnsError):
        conform_track_log(df)


def test_news_rules_share_a_predicate(spark, sf001):
    from eventmill.sources.tables import read_track_log_dir

    log = read_track_log_dir(spark, sf001)
    a = routing.keep_matching_rows(log, (NEWS_BANNER_CLICK,)).count()
    b = routing.keep_matching_rows(log, (NEWS_DETAIL_PAGE_VIEW,)).count()
    assert a == b


def test_routing_plan_is_one_scan_without_python_or_shuffle(spark, sf001):
    from eventmill.sources.tables import read_track_log_dir

    plan = plan_text(routing.route_all_events(read_track_log_dir(spark, sf001)))
    assert plan.count("Scan parquet") == 2
    assert "Exchange" not in plan
    assert "EvalPython" not in plan


def test_single_rule_pushes_equalities_to_the_scan(spark, sf001):
    from eventmill.sources.tables import read_track_log_dir

    plan = plan_text(routing.rule_events(read_track_log_dir(spark, sf001), NEWS_BANNER_CLICK))
    assert "EqualTo(event,Pageview)" in plan
    assert "GreaterThanOrEqual(createday,2020-01-01)" in plan


def test_near_misses_differ_in_case_or_white_space_only(spark, sf001):
    wide = "　"  # an ideographic space, which counts as white space
    rows = [
        dict(event="pageview", title="搜索楼盘"),
        dict(event="pageview", title=f"搜索楼盘{wide}"),
        dict(event="Pageview", title="搜索楼盘"),
        dict(event="Pageview", title="搜索 楼盘"),
        dict(event="PAGEVİEW", title="搜索楼盘"),
        dict(event=None, title="搜索楼盘"),
    ]
    rules = spark.read.parquet(f"{sf001}/event_rules.parquet")
    got = near_misses(log_rows(spark, rows), rules).select("feed", "field", "found", "rows", "users").collect()
    assert {tuple(r) for r in got} == {
        ("searchResultPageView", "event", "pageview", 2, 1),
        ("searchResultPageView", "title", f"搜索楼盘{wide}", 1, 1),
    }


def test_near_misses_normalise_each_column_once(spark, sf001):
    found = near_misses(log_rows(spark, [{}]), spark.read.parquet(f"{sf001}/event_rules.parquet"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("translate(") <= 2 * len(MATCH_COLUMNS)


def test_first_arrivals_compare_only_repeated_ids(spark):
    rows = log_rows(spark, [dict(title=str(i), createday=f"2020-01-{9 - i // 4:02d}") for i in range(12)])
    shared = F.when(F.col("track_id") < 3, F.col("track_id") * 0).when(F.col("track_id") % 4 != 3, F.col("track_id"))
    first = first_arrivals(rows.withColumn("track_id", shared))
    assert {(r.track_id, r.title) for r in first.collect()} == {(0, "0"), (None, "11")} | {(i, str(i)) for i in (4, 5, 6, 8, 9, 10)}
    assert "Union" in first._jdf.queryExecution().optimizedPlan().toString()
