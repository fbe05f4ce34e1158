"""Contact sources, session starts, member versions and recommendations on hand-made rows."""

from __future__ import annotations

import pytest

from eventmill.plans import recommend
from eventmill.plans.journeys import ANSWER_WINDOW_MS, SOURCE_WINDOW_MS, answer_searches, count_session_starts, credit_contacts, follow_readers
from eventmill.sources.tables import read_table

EVENTS = "event string, user_id string, event_ts bigint"
PHONE, CHAT, VIEW = "app_lxPhoneClick", "app_lxCustomerClick", "app_lpDetailPageView"


def sources(spark, rows):
    return {tuple(r) for r in credit_contacts(spark.createDataFrame(rows, EVENTS)).collect()}


def test_a_source_is_the_latest_event_before_a_contact(spark):
    week = SOURCE_WINDOW_MS
    assert sources(spark, [("b", "u", 5), ("a", "u", 5), ("z", "u", 4), (VIEW, "u", 6), (PHONE, "u", 7)]) == {(PHONE, "a", 1, 1)}
    assert sources(spark, [("a", "u", 7), (PHONE, "u", 7)]) == {(PHONE, None, 1, 1)}
    assert sources(spark, [("a", "u", 0), (PHONE, "u", week), (CHAT, "u", week + 1)]) == {(PHONE, "a", 1, 1), (CHAT, None, 1, 1)}
    assert sources(spark, [("a", "u", 1), (PHONE, "v", 2), (PHONE, "v", 2), (PHONE, "w", 2)]) == {(PHONE, None, 3, 2)}


def test_times_at_the_edges_of_64_bits(spark):
    low, high = -(2**63), 2**63 - 1
    rows = [("a", "u", low), (PHONE, "u", high), ("b", "v", high - 1), (PHONE, "v", high), ("c", "w", low), (PHONE, "w", low + 1)]
    assert sources(spark, rows) == {(PHONE, None, 1, 1), (PHONE, "b", 1, 1), (PHONE, "c", 1, 1)}


def test_events_that_share_the_first_time_all_start_a_session(spark):
    rows = [("a", "u", 10), ("b", "u", 10), ("b", "u", 10), ("c", "u", 11), ("a", "u", 5_000_000), ("c", "v", -3)]
    got = {r.event: (r.sessions, r.users, round(r.share, 6)) for r in count_session_starts(spark.createDataFrame(rows, EVENTS)).collect()}
    assert got == {"a": (2, 1, 0.666667), "b": (1, 1, 0.333333), "c": (1, 1, 0.333333)}


def test_followers_view_after_their_own_first_read(spark):
    reads = spark.createDataFrame([(1, "u", 10), (1, "u", 20), (1, "v", 10), (1, "w", 5), (2, "u", 1)], "article_id long, user_id string, event_ts long")
    views = spark.createDataFrame([(7, "u", 10), (7, "v", 9), (8, "w", 9)], "building_id long, user_id string, event_ts long")
    articles = spark.createDataFrame([(1, "t", 7), (2, "s", None), (3, "r", 7)], "article_id long, title string, building_id long")
    assert [tuple(r) for r in follow_readers(reads, views, articles).collect()] == [(1, "t", 7, 3, 1, 1 / 3)]


def popular_hits(order, seen, later):
    """How many users view one of the ten most popular listings that were new to them."""
    return sum(bool(later[u] & set([b for b in order if b not in seen.get(u, ())][:10])) for u in later)


def test_recommendations_follow_what_users_view_in_a_row(spark):
    # Listings 1 and 2 are viewed by many; 8 and 9 by few, but always in a row.
    rows = [(f"p{i}", i, b) for i in range(200) for b in (1, 2)] + [(f"q{i}", i * 10 + b, b) for i in range(60) for b in (8, 9)]
    rows += [("reader", 5, 8)]
    views = spark.createDataFrame(rows, "user_id string, event_ts long, building_id long")
    members = spark.createDataFrame([("reader",), ("newcomer",)], "user_id string")
    listings = spark.createDataFrame([(b,) for b in range(1, 12)], "building_id long")
    got = recommend.suggest_listings(views, members, listings, suggestions=2).orderBy("user_id", "rank").collect()
    assert [tuple(r) for r in got] == [("newcomer", 1, 1), ("newcomer", 2, 2), ("reader", 1, 9), ("reader", 2, 1)]


@pytest.mark.parametrize("rows", [[], [("u", 1, 5)]])
def test_recommendations_without_listings_or_views(spark, rows):
    views = spark.createDataFrame(rows, "user_id string, event_ts long, building_id long")
    members = spark.createDataFrame([("u",)], "user_id string")
    listings = spark.createDataFrame([(5,)] if rows else [], "building_id long")
    assert recommend.suggest_listings(views, members, listings).count() == 0


def test_searches_are_answered_by_the_next_view_within_a_day(spark):
    low, high, day = -(2**63), 2**63 - 1, ANSWER_WINDOW_MS
    searches = [("a", "u", 5), ("a", "u", 5), ("b", "u", 6), ("c", "v", 0), ("c", "w", 0), ("d", "x", low), ("e", "y", high), ("e", "x", high)]
    views = [("u", 5), ("u", 5), ("u", 4), ("v", day), ("w", day + 1), ("x", high - 1), ("y", high)]
    got = answer_searches(
        spark.createDataFrame(searches, "term string, user_id string, event_ts long"),
        spark.createDataFrame(views, "user_id string, event_ts long"),
    )
    assert {tuple(r) for r in got.collect()} == {("a", 2, 2, 1, 0), ("b", 1, 0, 1, 1), ("c", 2, 1, 2, 1), ("d", 1, 0, 1, 1), ("e", 2, 1, 2, 1)}
