"""Upkeep of stored feeds: what changes, what doesn't, and what a stop leaves behind."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from eventmill.operators.rules import BUILTIN_RULES, LISTING_CARD_PATTERN_LITERAL_D, LISTING_LIST_CLICK
from eventmill.plans.rule_feeds import ROUTE_ALL_EVENTS_SQL
from eventmill.plans.upkeep import canonical_json, compare_exports, erase_members, update_feed_table, without_members
from eventmill.session import checkpoint_dir
from eventmill.sources import parts
from eventmill.sources.tables import read_track_log_dir
from tests.oracle import assert_same_bag

EVENTS = "event string, user_id string, event_ts bigint, attr_key string, attr_value string"
GONE = "1111222233334444"


def files(root):
    return {p: (os.stat(p).st_mtime_ns, p.stat().st_size) for p in Path(root).rglob("*") if p.is_file()}


def rows(spark, table):
    return Counter(tuple(r) for r in parts.read_parts(spark, table).collect())


def test_only_events_with_changed_rules_are_rebuilt(spark, sf001, scratch):
    log, table = read_track_log_dir(spark, sf001), f"{scratch}/feeds"
    other = LISTING_LIST_CLICK.with_pattern(LISTING_CARD_PATTERN_LITERAL_D)
    earlier = [other if r is LISTING_LIST_CLICK else r for r in BUILTIN_RULES]
    assert len(update_feed_table(spark, log, table, earlier)) == len(BUILTIN_RULES)
    before = files(table)
    assert update_feed_table(spark, log, table, BUILTIN_RULES) == [LISTING_LIST_CLICK.event]
    added = {p: f for p, f in files(table).items() if before.get(p) != f}
    assert not added.keys() & before.keys()
    events = {e for p in added if "part=" in str(p) and p.suffix == ".parquet" for e in spark.read.parquet(str(p)).select("event").distinct().toPandas()["event"]}
    assert events == {LISTING_LIST_CLICK.event}
    assert_same_bag(parts.read_parts(spark, table), ROUTE_ALL_EVENTS_SQL, sf001)
    now = files(table)
    assert update_feed_table(spark, log, table, BUILTIN_RULES[::-1]) == [] and files(table) == now
    assert update_feed_table(spark, log, table, BUILTIN_RULES[:-1]) == [BUILTIN_RULES[-1].event]
    assert parts.read_parts(spark, table, BUILTIN_RULES[-1].event).count() == 0


@pytest.mark.parametrize("step", ["_commit", "move_folder"])
def test_a_stopped_replacement_changes_nothing(spark, scratch, monkeypatch, step):
    table, first = f"{scratch}/t", spark.createDataFrame([("a/b", 1), ("c", 2)], "k string, v int")
    parts.replace_parts(spark, table, first, "k", {"a/b": 1, "c": 1, "none": 1})

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(parts, step, stop)
        parts.replace_parts(spark, table, first.withColumn("v", F.lit(9)), "k", {"a/b": 2, "c": 2})
    assert rows(spark, table) == Counter({("a/b", 1): 1, ("c", 2): 1})
    with pytest.raises(ValueError):
        parts.replace_parts(spark, table, first, "k", {"c": 2})
    parts.replace_parts(spark, table, parts.read_parts(spark, table, "c").withColumn("v", F.lit(7)), "k", {"c": 3})
    assert rows(spark, table) == Counter({("a/b", 1): 1, ("c", 7): 1})
    assert parts.part_notes(spark, table) == {"a/b": 1, "c": 3, "none": 1}
    left = parts.unused_folders(spark, table)
    assert len(left) == 5 and all(os.path.isdir(p) for p in left)


def test_erased_ids_go_from_users_and_links(spark):
    link = f"/p?inviter={GONE}&id=1"
    table = [
        ("e", GONE, 1, None, None),
        ("e", f" {GONE} ", 2, "k", "v"),
        ("e", f"\t{GONE}", 3, "k", link),
        ("e", "guest_000001", 4, "k", link),
        ("e", "guest_000001", 4, "k", link),
        ("e", "guest_000002", 5, "k", f"inviter={GONE}0&inviter={GONE}&x={GONE}&inviter={GONE}"),
        ("e", "guest_000003", 6, "k", f"INVITER={GONE}"),
        ("e", "guest_000004", 7, "k", None),
    ]
    got = without_members(spark.createDataFrame(table, EVENTS), spark.createDataFrame([(GONE,)], "user_id string"))
    assert Counter((r.event_ts, r.attr_value) for r in got.collect()) == Counter(
        [(3, "/p?inviter=&id=1"), (4, "/p?inviter=&id=1"), (4, "/p?inviter=&id=1"), (6, f"INVITER={GONE}"), (7, None)]
        + [(5, f"inviter={GONE}0&inviter=&x={GONE}&inviter=")]
    )


def test_erasing_twice_changes_nothing(spark, scratch):
    table = f"{scratch}/t"
    events = spark.createDataFrame([("e", GONE, 1, None, None), ("f", "back", 2, "k", f"inviter={GONE}")], EVENTS)
    parts.replace_parts(spark, table, events, "event", {"e": None, "f": None})
    fields = "change_id long, user_id string, op string, nickname string, mobile_masked string, city_code string, inviter_id string, level string, registered_at int, updated_at int"
    log = [(1, GONE, "insert", 1), (2, GONE, "delete", 2), (3, "back", "delete", 1), (4, "back", "insert", 2)]
    changes = spark.createDataFrame([(i, u, op, None, None, None, None, "gold", 0, at) for i, u, op, at in log], fields)
    for _ in range(2):
        assert [tuple(r) for r in erase_members(spark, changes, table).collect()] == [("f", "back", 2, "k", "inviter=")]


def test_json_lines_are_equal_when_their_values_are():
    same = [
        ('{"a": 1, "b": [2, "é"]}', '{"b":[2.0,"\\u00e9"],"a":10e-1}'),
        ("12345678901234567890123", " 12345678901234567890123.0"),
        ("-0", "0"),
    ]
    different = [
        ('{"a": 9007199254740993}', '{"a": 9007199254740992}'),
        ('{"a": {}}', "{}"),
        ('{"a": null}', "{}"),
        ('{"a": 1}', '[["a", 1]]'),
        ('{"number": "1e0"}', "1"),
        ('"1"', "1"),
        ("1" + "0" * 5000, "1" + "0" * 4999),
        ("{broken", "{ broken"),
        ("NaN", "nan"),
        ("", " "),
    ]
    assert all(canonical_json(a) == canonical_json(b) for a, b in same)
    assert all(canonical_json(a) != canonical_json(b) for a, b in different)


def test_exports_compare_as_multisets(spark, scratch):
    sides = {
        "left": {"one": [['{"a":1,"b":2}', "", ""], ['{"a":1,"b":2}', "x"]], "two": [["y"]], "empty": [[]]},
        "right": {"one": [['{"b": 2, "a": 1}', "", "z"]], "empty": [[]], "three": [["w", "w"]]},
    }
    for side, feeds in sides.items():
        for feed, parts_ in feeds.items():
            os.makedirs(f"{scratch}/{side}/{feed}")
            Path(f"{scratch}/{side}/{feed}/_SUCCESS").touch()
            for i, lines in enumerate(parts_):
                Path(f"{scratch}/{side}/{feed}/part-{i}.txt").write_text("".join(f"{line}\n" for line in lines))
    got = compare_exports(spark, f"{scratch}/left", f"{scratch}/right", f"{scratch}/differences")
    assert {tuple(r) for r in got.collect()} == {("one", 5, 3, 2, 3, 1), ("two", 1, 0, 0, 1, 0), ("three", 0, 2, 0, 0, 2)}
    left_over = {tuple(r) for r in spark.read.parquet(f"{scratch}/differences").select("feed", "side", "line", "copies").collect()}
    assert left_over == {("one", "left", '{"a":1,"b":2}', 1), ("one", "left", "", 1), ("one", "left", "x", 1), ("one", "right", "z", 1), ("two", "left", "y", 1), ("three", "right", "w", 2)}
    swapped = compare_exports(spark, f"{scratch}/right", f"{scratch}/left", f"{scratch}/swapped")
    assert {(r.feed, r.right_only, r.left_only) for r in swapped.collect()} == {(r.feed, r.left_only, r.right_only) for r in got.collect()}


def test_comparison_stores_only_the_differences(spark, scratch):
    for side in ("left", "right"):
        os.makedirs(f"{scratch}/{side}/one")
        Path(f"{scratch}/{side}/one/_SUCCESS").touch()
        Path(f"{scratch}/{side}/one/part-0.txt").write_text(f"same\n{side}\n")
    runs = Path(checkpoint_dir(spark)) / "eventmill"
    before = set(runs.glob("*"))
    got = compare_exports(spark, f"{scratch}/left", f"{scratch}/right", f"{scratch}/differences")
    assert [tuple(r) for r in got.collect()] == [("one", 2, 2, 1, 1, 1)]
    assert set(runs.glob("*")) == before
