"""Feed files, approximate reports and streaming jobs, checked against exact batch results."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from eventmill.operators import routing
from eventmill.operators.rules import BUILTIN_RULES, HOME_PAGE_VIEW
from eventmill.plans import approx, exports, reports, rule_feeds
from eventmill.sources import feeds as feed_io
from eventmill.sources.tables import TRACK_LOG_SCHEMA, MissingColumnsError, read_table, read_track_log_dir
from eventmill.streaming import jobs
from tests.oracle import assert_same_bag, duckdb_rows


def expected_lines(base):
    _, rows = duckdb_rows(rule_feeds.ROUTE_ALL_EVENTS_SQL, base)
    out = Counter()
    for event, user, ts, key, value in rows:
        rec = {"event": event, "userId": user, "timestamp": ts}
        if key is not None:
            rec["attrs"] = {} if value is None else {key: value}
        out[(event[len("app_"):], json.dumps(rec, sort_keys=True, ensure_ascii=False))] += 1
    return out


def test_export_round_trip_and_refusal(spark, sf001, scratch):
    log = read_track_log_dir(spark, sf001)
    root = f"{scratch}/feeds"
    written = exports.export_feeds(spark, log, root, n_files=3)
    assert written == [r.feed for r in BUILTIN_RULES]
    got = Counter(
        (r.feed, json.dumps(json.loads(r.line), sort_keys=True, ensure_ascii=False))
        for r in feed_io.read_feed_lines(spark, root).collect()
    )
    assert got == expected_lines(sf001)
    for feed in written:
        parts = [n for n in os.listdir(f"{root}/{feed}") if not n.startswith(("_", "."))]
        assert len(parts) <= 3
        assert os.path.exists(f"{root}/{feed}/_SUCCESS")
    with pytest.raises(feed_io.OutputExistsError):
        exports.export_feeds(spark, log, root)
    rejects = feed_io.read_rejects(spark, f"{root}/_rejected")
    assert_same_bag(rejects, rule_feeds.QUARANTINE_BAD_ROWS_SQL, sf001)


def test_fixed_file_layout_and_blank_lines(spark, sf001, scratch):
    log = read_track_log_dir(spark, sf001)
    root = f"{scratch}/fixed"
    exports.export_feeds(spark, log, root, n_files=4, exact_files=True, on_error="blank")
    lines = feed_io.read_feed_lines(spark, root)
    blanks = dict(lines.where(F.col("line") == "").groupBy("feed").count().collect())
    rejected = dict(
        routing.route_events(log).where(F.col("reason").isNotNull()).groupBy("feed").count().collect()
    )
    assert blanks == rejected
    for rule in BUILTIN_RULES:
        parts = [n for n in os.listdir(f"{root}/{rule.feed}") if not n.startswith(("_", "."))]
        assert len(parts) == 4


def test_loading_reads_each_line_once_and_sets_malformed_ones_aside(spark, scratch):
    # Made-up lines, some of them malformed on purpose.
    tap, view = '{"event":"a","userId":"u","timestamp":5}', '{"event":"b","userId":"v","timestamp":6,"attrs":{"id":"7"}}'
    malformed = ["no JSON", '{"event":"a","userId":"u","timestamp":"5"}', '{"event":"a","userId":null,"timestamp":5}', '{"event":"a"}']
    for feed, lines in (("one", [tap, "", tap, *malformed]), ("two", [view, malformed[0]])):
        spark.createDataFrame([(line,) for line in lines], "line string").write.text(f"{scratch}/feeds/{feed}")
    loaded = exports.load_feed_lines(spark, f"{scratch}/feeds", f"{scratch}/rejects", ["one", "two"])
    assert Counter(map(tuple, loaded.collect())) == {("a", "u", 5, None, None): 2, ("b", "v", 6, "id", "7"): 1}
    rejects = Counter(map(tuple, spark.read.parquet(f"{scratch}/rejects").collect()))
    assert rejects == Counter([*(("one", line) for line in malformed), ("two", malformed[0])])
    assert not any(f"{scratch}/feeds" in file for file in loaded.inputFiles())


def test_resume_writes_only_missing_feeds(spark, sf001, scratch):
    log = read_track_log_dir(spark, sf001)
    root = f"{scratch}/resume"
    exports.export_feeds(spark, log, root, rules=BUILTIN_RULES[:3])
    written = exports.resume_feeds(spark, log, root)
    assert written == [r.feed for r in BUILTIN_RULES[3:]]
    assert exports.resume_feeds(spark, log, root) == []
    got = Counter(
        (r.feed, json.dumps(json.loads(r.line), sort_keys=True, ensure_ascii=False))
        for r in feed_io.read_feed_lines(spark, root).collect()
    )
    assert got == expected_lines(sf001)


def test_export_stopped_at_any_commit_resumes_to_the_same_folders(spark, sf001, scratch, monkeypatch):
    log, rules = read_track_log_dir(spark, sf001), BUILTIN_RULES[9:12]
    move, moves = feed_io.move_folder, []

    def content(root):
        lines = Counter(map(tuple, feed_io.read_feed_lines(spark, root).collect()))
        rejects = Counter(map(tuple, feed_io.read_rejects(spark, f"{root}/_rejected").collect()))
        return lines, rejects, {name for name in os.listdir(root) if not name.startswith("_staging")}

    def moving(*paths, allowed=100):
        if len(moves) == allowed:
            raise InterruptedError
        moves.append(paths)
        move(*paths)

    monkeypatch.setattr(feed_io, "move_folder", moving)
    exports.export_feeds(spark, log, f"{scratch}/whole", rules=rules)
    expected, total = content(f"{scratch}/whole"), len(moves)
    assert total > len(rules) and expected[1]
    for allowed in range(total):
        root = f"{scratch}/stopped-{allowed}"
        moves.clear()
        monkeypatch.setattr(feed_io, "move_folder", lambda *paths: moving(*paths, allowed=allowed))
        with pytest.raises(InterruptedError):
            exports.export_feeds(spark, log, root, rules=rules)
        monkeypatch.setattr(feed_io, "move_folder", move)
        exports.resume_feeds(spark, log, root, rules=rules)
        assert content(root) == expected


def test_empty_lines_spread_over_the_tasks_of_their_feed(spark, sf001):
    lines = feed_io.feed_lines(routing.route_events(read_track_log_dir(spark, sf001)), on_error="blank")
    dealt = feed_io.rebalance_lines(lines, [r.feed for r in BUILTIN_RULES], 3)
    assert dealt.rdd.getNumPartitions() == 3 * len(BUILTIN_RULES)
    tasks = dealt.select("feed", "line", F.spark_partition_id().alias("task"))
    assert tasks.groupBy("task").agg(F.count_distinct("feed").alias("n")).where("n > 1").isEmpty()
    most = tasks.where("line = ''").groupBy("feed").agg(F.count_distinct("task").alias("n")).agg(F.max("n")).first()[0]
    assert most == 3


def test_preview_export_holds_every_row_of_its_two_feeds(spark, odd, scratch):
    log = read_track_log_dir(spark, odd)
    written = exports.export_preview(spark, log, f"{scratch}/preview", n_files=3)
    assert max(feed_io.file_counts(spark, f"{scratch}/preview", written).values()) <= 3
    lines = feed_io.read_feed_lines(spark, f"{scratch}/preview", written).collect()
    unfiltered = {"syPageView", "syChooseCity"}

    def text(record):
        return json.dumps(record, sort_keys=True)

    expected = Counter()
    for event, user, time, key, value in duckdb_rows(rule_feeds.PREVIEW_UNFILTERED_SQL, odd)[1]:
        record = {k: v for k, v in (("event", event), ("userId", user), ("timestamp", time)) if v is not None}
        if key is not None:
            record["attrs"] = {} if value is None else {key: value}
        expected[text(record)] += 1
    assert Counter(text(json.loads(r.line)) for r in lines if r.feed in unfiltered) == expected
    exports.export_feeds(spark, log, f"{scratch}/usual", on_error="blank")
    usual = feed_io.read_feed_lines(spark, f"{scratch}/usual").collect()
    assert Counter(r for r in lines if r.feed not in unfiltered) == Counter(r for r in usual if r.feed not in unfiltered)
    with pytest.raises(feed_io.OutputExistsError):
        exports.export_preview(spark, log, f"{scratch}/preview")


def test_unfiltered_preview_feeds_are_written_by_the_tasks_that_read_them(spark, sf001, scratch):
    written = exports.export_preview(spark, read_track_log_dir(spark, sf001).repartition(2), f"{scratch}/preview", n_files=5)
    files = feed_io.file_counts(spark, f"{scratch}/preview", written)
    assert files["syPageView"] == files["syChooseCity"] == 2


def test_log_is_exported_from_a_catalog_table(spark, odd, scratch):
    log = read_track_log_dir(spark, odd)
    log.select(*reversed(log.columns), F.lit(1).alias("further")).createOrReplaceTempView("log_by_name")
    exports.export_table_feeds(spark, "log_by_name", f"{scratch}/feeds")
    assert_same_bag(exports.typed_feeds(spark, f"{scratch}/feeds"), rule_feeds.ROUTE_ALL_EVENTS_SQL, odd)
    log.drop("title").createOrReplaceTempView("log_without_title")
    with pytest.raises(MissingColumnsError):
        exports.export_table_feeds(spark, "log_without_title", f"{scratch}/none")
    with pytest.raises(AnalysisException):
        exports.export_table_feeds(spark, "no_such_log", f"{scratch}/none")
    assert not os.path.exists(f"{scratch}/none")


def test_day_export_replaces_only_its_day(spark, sf001, scratch):
    log = read_track_log_dir(spark, sf001)
    table = f"{scratch}/table"
    exports.export_day(spark, log, "2020-01-05", table)
    first = sorted(map(tuple, exports.read_day(spark, table, "2020-01-05").collect()))
    exports.export_day(spark, log, "2020-01-06", table)
    exports.export_day(spark, log, "2020-01-06", table)
    assert sorted(map(tuple, exports.read_day(spark, table, "2020-01-05").collect())) == first
    expected = routing.route_all_events(log.where(F.col("createday") == "2020-01-06")).count()
    assert exports.read_day(spark, table, "2020-01-06").count() == expected


def test_merge_is_idempotent(spark, sf001, scratch):
    log = read_track_log_dir(spark, sf001)
    target = f"{scratch}/merged"
    days = ["2020-01-05", "2020-01-06"]
    once = exports.merge_days(spark, log, target, days).count()
    again = exports.merge_days(spark, log, target, days).count()
    assert once == again > 0


def test_merging_days_equals_single_batches_without_reading_the_target(spark, scratch, monkeypatch):
    days = ["2020-03-06", "2020-03-05", "2020-03-07", "2020-03-05"]
    # Made-up taps: each day has the ids 0, n and n + 1, and a row without an id, which is never a repeat.
    ids = [(i, day, f"{1583000000000 + n}") for n, day in enumerate(sorted(set(days))) for i in (None, 0, n, n + 1)]
    log = tap_log(spark, [(i, "1000000000000000", time, day) for i, day, time in ids])
    merge, files = exports.merge_batch, []

    def merging(session, batch, target, *existing):
        files.extend(existing[0].inputFiles() if existing else [target])
        merge(session, batch, target, *existing)

    def rows(target):
        return Counter(map(tuple, spark.read.parquet(target).collect()))

    events = routing.tracked_events(routing.route_events(log), extra=("track_id", "createday"))
    monkeypatch.setattr(exports, "merge_batch", merging)
    for _ in range(2):
        for day in days:
            merge(spark, events.where(F.col("createday") == day), f"{scratch}/singly")
        exports.merge_days(spark, log, f"{scratch}/merged", days)
        assert rows(f"{scratch}/merged") == rows(f"{scratch}/singly")
    assert files and not any(f"{scratch}/merged" in file for file in files)


def test_merging_shuffles_only_pairs_that_may_be_repeated(spark):
    schema = "track_id long, event string, user_id string, event_ts long, attr_key string, attr_value string, createday string"
    rows = [(1, "a", "u", 1, None, None, "d"), (1, "b", "u", 1, None, None, "d"), (2, "a", "v", 5, None, None, "d"), (2, "a", "u", 9, None, None, "d")]
    batch = spark.createDataFrame(rows, schema)
    new = exports.new_pairs(batch, spark.createDataFrame([(1, "a"), (3, "a")], "track_id long, event string"))
    assert {(r.track_id, r.event, r.event_ts) for r in new.collect()} == {(1, "b", 1), (2, "a", 9)}
    assert "LeftSemi, BuildRight" in new._jdf.queryExecution().executedPlan().toString()


def test_approximate_distinct_users_is_exact_when_small(spark, sf001):
    got = {r.event: r.users_estimate for r in approx.approx_users_per_feed(spark, sf001).collect()}
    _, rows = duckdb_rows(
        f"WITH tracked AS ({rule_feeds.ROUTE_ALL_EVENTS_SQL}) SELECT event, count(DISTINCT user_id) FROM tracked GROUP BY 1",
        sf001,
    )
    for event, users in rows:
        if users < 100:
            assert got[event] == users
        else:
            assert abs(got[event] - users) <= 0.05 * users


def test_heavy_hitters_error_bound(spark):
    items = spark.range(0, 50_000).select(F.when(F.col("id") % 3 == 0, F.col("id") % 7).otherwise(F.col("id")).alias("item"))
    exact = dict(items.groupBy("item").count().collect())
    top = dict(approx.heavy_hitters(items, 7, tracked=1000).collect())
    assert set(top) == set(range(7))
    assert all(abs(n - exact[item]) <= 0.01 * 50_000 for item, n in top.items())


def test_approximate_reports_read_the_log_once(spark, sf001):
    for job in (approx.approx_users_per_feed, approx.approx_daily_users):
        assert job(spark, sf001)._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_stream_refuses_a_log_without_a_rule_column(spark, sf001, scratch):
    read_track_log_dir(spark, sf001).drop("title").write.parquet(f"{scratch}/log")
    with pytest.raises(MissingColumnsError, match="title"):
        jobs.read_log_stream(spark, f"{scratch}/log")


def test_quantiles_come_from_the_data(spark, sf001):
    q = approx.approx_event_time_quantiles(spark, sf001)
    values = {r.event_ts for r in routing.route_all_events(read_track_log_dir(spark, sf001)).collect()}
    for row in q.collect():
        assert {row.p50, row.p90, row.p99} <= values


def test_streaming_routing_equals_batch(spark, sf001, scratch):
    source = f"{scratch}/source"
    read_track_log_dir(spark, sf001).repartition(4).write.parquet(source)
    queries = jobs.start_routing(spark, source, f"{scratch}/events", f"{scratch}/rejects", f"{scratch}/chk")
    for q in queries:
        q.awaitTermination()
    assert_same_bag(jobs.read_events_sink(spark, f"{scratch}/events"), rule_feeds.ROUTE_ALL_EVENTS_SQL, sf001)
    again = jobs.start_routing(spark, source, f"{scratch}/events", f"{scratch}/rejects", f"{scratch}/chk")
    for q in again:
        q.awaitTermination()
    assert_same_bag(jobs.read_events_sink(spark, f"{scratch}/events"), rule_feeds.ROUTE_ALL_EVENTS_SQL, sf001)


def test_streaming_dedupe_keeps_one_row_per_id(spark, sf001, scratch):
    source = f"{scratch}/source"
    log = read_track_log_dir(spark, sf001)
    log.repartition(4).write.parquet(source)
    q = jobs.start_dedupe(spark, source, f"{scratch}/out", f"{scratch}/chk")
    q.awaitTermination()
    out = jobs.read_log_sink(spark, f"{scratch}/out")
    assert out.count() == out.select("track_id").distinct().count() == log.select("track_id").distinct().count()
    assert out.subtract(log).count() == 0


def tap_log(spark, rows):
    """A log of home tab taps, each given as ``track_id, user_id, event_time, createday``."""
    taps = spark.createDataFrame(rows, "track_id long, user_id string, event_time string, createday string")
    tap = dict(HOME_PAGE_VIEW.equals)
    others = {name: F.lit(tap.get(name)).cast("string") for name in TRACK_LOG_SCHEMA.names if name not in taps.columns}
    return taps.withColumns(others).select(TRACK_LOG_SCHEMA.names)


def land_taps(spark, source):
    """Three files of made-up home tab taps: 90 rows with 60 ids, by 7 users on 3 days."""
    rows = [
        (i % 60, f"{1000000000000000 + i % 7}", f"{1583000000000 + i % 3 * 86400000}", "2020-03-05")
        for i in range(90)
    ]
    log = tap_log(spark, rows)
    log.repartition(3).write.parquet(source)
    return log


def test_dedupe_takes_a_backlog_in_batches_and_keeps_ids_on_disk(spark, scratch):
    log = land_taps(spark, f"{scratch}/source")
    q = jobs.start_dedupe(spark, f"{scratch}/source", f"{scratch}/out", f"{scratch}/chk", max_bytes_per_trigger=1)
    q.awaitTermination()
    batches = [p for p in q.recentProgress if p.numInputRows]
    assert len(batches) == 3
    assert any(name.startswith("rocksdb") for name in batches[0].stateOperators[0].customMetrics)
    out = jobs.read_log_sink(spark, f"{scratch}/out")
    assert sorted(r.track_id for r in out.collect()) == list(range(60))
    assert out.subtract(log).isEmpty()


def test_streamed_counts_take_a_backlog_in_batches(spark, scratch):
    table = f"{scratch}/counts"
    land_taps(spark, f"{scratch}/source")
    q = jobs.start_feed_counts(spark, f"{scratch}/source", table, f"{scratch}/chk", max_bytes_per_trigger=1)
    q.awaitTermination()
    assert len([p for p in q.recentProgress if p.numInputRows]) == 3
    assert sum(p.numInputRows for p in q.recentProgress) == 90  # each row is read once
    assert [(r.events, r.users) for r in jobs.read_feed_counts(spark, table).collect()] == [(30, 7)] * 3


def test_streamed_counts_equal_the_daily_report_after_each_arrival(spark, odd, scratch):
    source, table = f"{scratch}/source", f"{scratch}/counts"
    log = read_track_log_dir(spark, odd).withColumn("half", F.pmod(F.xxhash64("track_id", "event_time"), F.lit(2)))
    for half in (0, 1):
        log.where(F.col("half") == half).drop("half").write.mode("append").parquet(source)
        jobs.start_feed_counts(spark, source, table, f"{scratch}/chk").awaitTermination()
    assert_same_bag(jobs.read_feed_counts(spark, table), reports.FEED_DAILY_COUNTS_SQL, odd)
    replayed = jobs.read_feed_counts(spark, table)
    jobs.add_feed_counts(spark, replayed, 1, table)
    assert_same_bag(jobs.read_feed_counts(spark, table), reports.FEED_DAILY_COUNTS_SQL, odd)
