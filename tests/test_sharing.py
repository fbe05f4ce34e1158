"""Releases of feed days and pseudonyms, on hand-made rows and the log."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from eventmill.operators import routing
from eventmill.plans import sharing
from eventmill.sources.tables import read_track_log_dir

EVENTS = "event string, user_id string, event_ts long, attr_key string, attr_value string"


def test_released_and_held_events_are_all_accepted_ones(spark, odd, scratch):
    log = read_track_log_dir(spark, odd)
    report = {(r.event, str(r.day)): r.released for r in sharing.release_feeds(log, f"{scratch}/feeds").collect()}
    rows = spark.read.parquet(f"{scratch}/feeds").collect()
    for row in rows:
        assert (row.state == "released") == report.get((row.event, row.createday), False)
    accepted = routing.tracked_events(routing.route_events(log), extra=("createday",)).collect()
    assert Counter(tuple(r)[:6] for r in rows) == Counter(map(tuple, accepted))


def test_a_missing_or_doubled_day_is_held(spark):
    start = dt.date(2020, 3, 2)
    events = [("a", str(start + dt.timedelta(7 * week)), None) for week, n in enumerate((4, 4, 4, 4, 9, 0, 2)) for _ in range(n)]
    events += [("a", "2020-04-13", "bad_timestamp"), ("a", "2020-02-30", None), ("b", "2020-03-02", "bad_timestamp")]
    got = sharing.check_feed_days(spark.createDataFrame(events, "event string, createday string, reason string")).collect()
    report = {(r.event, (r.day - start).days // 7): (r.events, r.failed, r.usual, r.released) for r in got}
    assert report == {
        **{("a", week): (4, 0, None, True) for week in range(4)},
        ("a", 4): (9, 0, 4.0, False),
        ("a", 5): (0, 0, 4.0, False),
        ("a", 6): (2, 1, 4.0, False),
        ("b", 0): (0, 1, None, False),
    }


def test_ids_get_the_same_pseudonym_everywhere(spark):
    # Made-up ids and key.
    rows = [
        ("a", "u-1234567890", 1, "k", "x?inviter=u-1234567890&n=1"),
        ("b", " u-1234567890 ", 2, "k", "inviter=&tel 13800000000, 1380000000"),
        ("b", "13800000000", 3, None, None),
        ("b", "u-1234567891", 4, "k", "inviter=13800000000x"),
    ]
    events = spark.createDataFrame(rows, EVENTS)
    a, b, c, d = sharing.pseudonymise(events, b"made up for tests").collect()
    assert a.user_ref == b.user_ref and len({a.user_ref, c.user_ref, d.user_ref}) == 3
    assert a.attr_value == f"x?inviter={a.user_ref}&n=1"
    assert b.attr_value == f"inviter=&tel {c.user_ref}, 1380000000"
    assert c.attr_value is None and c.user_ref not in d.attr_value
    assert sharing.pseudonymise(events, b"another made-up key").first().user_ref != a.user_ref
    assert "made up" not in sharing.pseudonymise(events, b"made up for tests")._jdf.queryExecution().toString()
    with pytest.raises(ValueError):
        sharing.pseudonymise(events, b"short")
