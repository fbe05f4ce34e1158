"""Export jobs: route the log and write event feeds, resume a stopped export, load feeds back.

Library functions take the log as a DataFrame and output locations as arguments.
The ``(spark, base_dir)`` jobs at the bottom run them into a fresh folder of the
shared checkpoint folder and return what was written, read back from the files.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmill.functions.json_lines import event_json_line
from eventmill.operators import routing
from eventmill.operators.joins import broadcast_if_small
from eventmill.operators.rules import BUILTIN_RULES, HOME_CHOOSE_CITY, HOME_PAGE_VIEW, Rule
from eventmill.plans.rule_sql import ROUTED_SQL
from eventmill.session import stored, work_dir
from eventmill.sources import feeds as feed_io
from eventmill.sources.parts import read_parts, replace_parts
from eventmill.sources.tables import read_track_log_dir, read_track_log_table

# Ids of a batch that are sent to every executor at most; each takes some 50 bytes there.
MERGE_BROADCAST_ROWS = 2_000_000


def export_feeds(
    spark: SparkSession,
    log: DataFrame,
    root: str,
    *,
    rules: Sequence[Rule] = BUILTIN_RULES,
    n_files: int = feed_io.DEFAULT_FILES_PER_FEED,
    on_error: str = "skip",
    exact_files: bool = False,
) -> list[str]:
    """Route ``log`` with ``rules`` and write one JSON-lines folder per feed under ``root``.

    One scan, one shuffle, one write job. Fails before writing if ``root`` exists.
    Rejected rows go to ``<root>/_rejected``.
    """
    if feed_io.path_exists(spark, root):
        raise feed_io.OutputExistsError(f"{root} already exists")
    lines = feed_io.feed_lines(routing.route_events(log, rules), on_error=on_error)
    return feed_io.write_feeds(
        spark,
        lines,
        root,
        feeds=[r.feed for r in rules],
        n_files=n_files,
        exact_files=exact_files,
    )


def export_table_feeds(
    spark: SparkSession, table_name: str, root: str, *, n_files: int = feed_io.DEFAULT_FILES_PER_FEED
) -> list[str]:
    """:func:`export_feeds` of the log that the catalog knows as ``table_name``.

    Fails before writing if there is no such table or it lacks a column that the rules need.
    """
    return export_feeds(spark, read_track_log_table(spark, table_name), root, n_files=n_files)


def export_preview(
    spark: SparkSession, log: DataFrame, root: str, *, n_files: int = feed_io.DEFAULT_FILES_PER_FEED
) -> list[str]:
    """Write all feeds for debugging: home page views and city picks unfiltered, the others as usual.

    The two unfiltered feeds hold a line for every row of ``log``, with its time as text, and are
    written as the log is read, without a shuffle or sort. The others have an empty line for each
    rejected row. Fails before writing if ``root`` exists.
    """
    if feed_io.path_exists(spark, root):
        raise feed_io.OutputExistsError(f"{root} already exists")
    unfiltered = (HOME_PAGE_VIEW, HOME_CHOOSE_CITY)
    for rule in unfiltered:
        line = event_json_line("event", "user_id", "event_time", "attr_key", "attr_value")
        feed_io.write_whole_feed(spark, routing.preview_unfiltered(log, (rule,)).select(line), root, rule.feed, n_files=n_files)
    others = [rule for rule in BUILTIN_RULES if rule not in unfiltered]
    lines = feed_io.feed_lines(routing.route_events(log, others), on_error="blank")
    feed_io.write_feeds(spark, lines, root, feeds=[r.feed for r in others], n_files=n_files, must_not_exist=False)
    return [rule.feed for rule in BUILTIN_RULES]


def resume_feeds(
    spark: SparkSession,
    log: DataFrame,
    root: str,
    *,
    rules: Sequence[Rule] = BUILTIN_RULES,
    n_files: int = feed_io.DEFAULT_FILES_PER_FEED,
    on_error: str = "skip",
) -> list[str]:
    """Finish an export into ``root``: write every feed not yet committed, leave committed ones.

    ``log`` must be that of the stopped run, whose staging data stays hidden and is never
    read. Running it after completion writes nothing. Returns the feeds written by this call.
    """
    if not feed_io.path_exists(spark, root):
        return export_feeds(spark, log, root, rules=rules, n_files=n_files, on_error=on_error)
    done = set(feed_io.committed_feeds(spark, root))
    todo = [r for r in rules if r.feed not in done]
    if not todo:
        return []
    lines = feed_io.feed_lines(routing.route_events(log, todo), on_error=on_error)
    return feed_io.write_feeds(
        spark, lines, root, feeds=[r.feed for r in todo], n_files=n_files, must_not_exist=False
    )


def typed_feed(spark: SparkSession, root: str, rule: Rule) -> DataFrame:
    """Read one rule's feed folder back as flat events; the attribute key comes from the rule."""
    raw = spark.read.schema("value string").text(f"{root}/{rule.feed}").where(F.col("value") != "")
    rec = F.from_json("value", "event string, userId string, timestamp bigint, attrs map<string,string>")
    parsed = raw.select(rec.alias("r"))
    key = F.lit(rule.attr_name).cast("string")
    value = F.col("r.attrs")[F.lit(rule.attr_name)] if rule.attr_name else F.lit(None).cast("string")
    return parsed.select(
        F.col("r.event").alias("event"),
        F.col("r.userId").alias("user_id"),
        F.col("r.timestamp").alias("event_ts"),
        key.alias("attr_key"),
        value.alias("attr_value"),
    )


def typed_feeds(spark: SparkSession, root: str, rules: Sequence[Rule] = BUILTIN_RULES) -> DataFrame:
    """The feeds of all ``rules`` under ``root`` as flat events."""
    return reduce(DataFrame.unionByName, (typed_feed(spark, root, rule) for rule in rules))


# --------------------------------------------------------------------------- loading


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Validate and parse JSON event lines (column ``line``); adds ``ok`` and the event columns.

    A valid line is a JSON object with exactly the keys event (string), userId
    (string), timestamp (integer) and optionally attrs (an object with at most one
    string entry). Parsing uses Spark's variant type, so types are checked, not coerced.
    """
    v = F.try_parse_json("line")
    schema = F.schema_of_variant(v)
    keys = F.json_object_keys("line")
    attrs = F.try_variant_get(v, "$.attrs", "map<string,string>")
    attrs_schema = F.schema_of_variant(F.variant_get(v, "$.attrs", "variant"))
    allowed = F.array(F.lit("event"), F.lit("userId"), F.lit("timestamp"), F.lit("attrs"))
    ok = (
        v.isNotNull()
        & schema.startswith("OBJECT<")
        & (F.size(F.array_except(keys, allowed)) == 0)
        & (F.schema_of_variant(F.variant_get(v, "$.event", "variant")) == "STRING")
        & (F.schema_of_variant(F.variant_get(v, "$.userId", "variant")) == "STRING")
        & (F.schema_of_variant(F.variant_get(v, "$.timestamp", "variant")) == "BIGINT")
        & (
            F.variant_get(v, "$.attrs", "variant").isNull()
            | (
                attrs_schema.startswith("OBJECT<")
                & (attrs_schema.rlike(r"^OBJECT<([^:]+: STRING)?>$"))
            )
        )
    )
    ok = F.coalesce(ok, F.lit(False))
    entry_key = F.try_element_at(F.map_keys(attrs), F.lit(1))
    entry_value = F.try_element_at(F.map_values(attrs), F.lit(1))
    return lines.select(
        "*",
        ok.alias("ok"),
        F.try_variant_get(v, "$.event", "string").alias("event"),
        F.try_variant_get(v, "$.userId", "string").alias("user_id"),
        F.try_variant_get(v, "$.timestamp", "bigint").alias("event_ts"),
        F.when(entry_value.isNotNull(), entry_key).alias("attr_key"),
        entry_value.alias("attr_value"),
    )


def load_feed_lines(
    spark: SparkSession, root: str, rejects_path: str, feeds: Sequence[str] | None = None
) -> DataFrame:
    """Read exported feed folders back into typed events; malformed lines go to ``rejects_path``.

    Empty lines are skipped. Each line is read and parsed once: the outcome is stored in the shared work
    folder, the reject table (``feed, line``) is written from it, and the events are a lazy read of it.
    """
    lines = feed_io.read_feed_lines(spark, root, feeds).where(F.col("line") != "")
    # The text of a line is needed only if it is malformed.
    parsed = parse_feed_lines(lines).withColumn("line", F.when(~F.col("ok"), F.col("line")))
    parsed = stored(parsed, "parsed-lines")
    parsed.where(~F.col("ok")).select("feed", "line").write.mode("errorifexists").parquet(rejects_path)
    return parsed.where(F.col("ok")).select("event", "user_id", "event_ts", "attr_key", "attr_value")


# --------------------------------------------------------------------------- day partitions


def export_day(spark: SparkSession, log: DataFrame, day: str, table: str) -> DataFrame:
    """Route the rows that arrived on ``day`` and replace that day's partitions of ``table``.

    ``table`` is kept in parts, one for each day and feed. All parts of the day are replaced in
    one step, so a stopped run leaves the day as it was. Other days are not touched, and rerunning a
    day gives the same table. Returns the day's new content, read back.
    """
    if day < "2020-01-01":
        raise ValueError("days before 2020-01-01 are outside every rule")
    routed = routing.route_events(log.where(F.col("createday") == F.lit(day)))
    events = routing.tracked_events(routed, extra=("createday", F.concat_ws("/", "createday", "feed").alias("day_feed")))
    replace_parts(spark, table, events, "day_feed", {f"{day}/{rule.feed}": None for rule in BUILTIN_RULES})
    return read_day(spark, table, day)


def read_day(spark: SparkSession, table: str, day: str) -> DataFrame:
    """Rows of one day of a feed table as ``createday, event, user_id, event_ts, attr_key, attr_value``."""
    rows = read_parts(spark, table, *(f"{day}/{rule.feed}" for rule in BUILTIN_RULES))
    return rows.select("createday", "event", "user_id", "event_ts", "attr_key", "attr_value")


# --------------------------------------------------------------------------- merging


def new_pairs(batch: DataFrame, existing: DataFrame, *, only_of_batch: bool = False) -> DataFrame:
    """The best row of each (track_id, event) pair of ``batch`` that ``existing`` lacks.

    The smallest (user_id, event_ts, attr_value with NULL first) row of a pair wins, chosen by an
    aggregate. ``existing`` is filtered by the batch's ids where it is read, so that of a large
    table only the few pairs that may be repeated are shuffled. With ``only_of_batch`` it has no others,
    and the ids aren't read for that.
    """
    order = F.struct("user_id", "event_ts", "attr_value", "attr_key", "createday")
    best = batch.groupBy("track_id", "event").agg(F.min(order).alias("_b")).select(
        "track_id", "event", "_b.user_id", "_b.event_ts", "_b.attr_key", "_b.attr_value", "_b.createday"
    )
    seen = existing.select("track_id", "event") if only_of_batch else _with_ids_of(batch, existing)
    return best.join(seen, ["track_id", "event"], "left_anti")


def _with_ids_of(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """The pairs of ``existing`` whose id is in ``batch``."""
    ids = broadcast_if_small(batch.select("track_id"), MERGE_BROADCAST_ROWS)
    return existing.select("track_id", "event").join(ids, "track_id", "left_semi")


def merge_batch(spark: SparkSession, batch: DataFrame, target: str, existing: DataFrame | None = None) -> None:
    """Insert the batch's new (track_id, event) pairs into the target table; existing pairs stay.

    Reapplying a batch inserts nothing. A caller that knows which pairs of the batch the target holds
    gives them as ``existing``; else the keys of the whole target are read.
    """
    held = _target_rows(spark, batch, target) if existing is None else existing
    new_pairs(batch, held, only_of_batch=existing is not None).write.mode("append").parquet(target)


def _target_rows(spark: SparkSession, like: DataFrame, target: str) -> DataFrame:
    """The rows of the target table, which has the columns of ``like``; none if it isn't there yet."""
    return spark.read.schema(like.schema).parquet(target) if feed_io.path_exists(spark, target) else like.limit(0)


def repeated_pairs(events: DataFrame, days: Sequence[str], existing: DataFrame) -> DataFrame:
    """The pairs of each batch that ``existing`` or an earlier batch has: ``track_id, event, turn``.

    The batches are ``events`` of each of ``days``, and ``turn`` counts them from 0. Reads the keys of
    both tables once, however many days there are.
    """
    turns = events.sparkSession.createDataFrame([*enumerate(days)], "turn int, createday string")
    arriving = events.where(F.col("createday").isin(*days)).join(F.broadcast(turns), "createday")
    held = _with_ids_of(events, existing).withColumn("turn", F.lit(-1))
    pairs = arriving.select("track_id", "event", "turn").unionByName(held).distinct()
    first = F.min("turn").over(Window.partitionBy("track_id", "event"))
    return pairs.withColumn("first", first).where("turn > first").drop("first")


def _stored_by(rows: DataFrame, column: str, name: str) -> DataFrame:
    """``rows`` stored in a folder for each value of their last column, so that one value's rows are read alone."""
    folder = work_dir(rows.sparkSession, name)
    rows.hint("rebalance", column).write.partitionBy(column).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def merge_days(spark: SparkSession, log: DataFrame, target: str, days: Sequence[str] | None = None) -> DataFrame:
    """Apply the log as batches of one arrival day each, ascending, merging into ``target``.

    The routed events are stored once, and so are the pairs that a batch repeats. Each batch reads
    only its own part of both, not the target.
    """
    routed = routing.tracked_events(routing.route_events(log), extra=("track_id", "createday"))
    routed = _stored_by(routed, "createday", "events-by-day")
    if days is None:
        days = [r[0] for r in routed.select("createday").distinct().orderBy("createday").toLocalIterator()]
    repeated = _stored_by(repeated_pairs(routed, days, _target_rows(spark, routed, target)), "turn", "repeated-pairs")
    for turn, day in enumerate(days):
        batch = routed.where(F.col("createday") == F.lit(day))
        merge_batch(spark, batch, target, repeated.where(F.col("turn") == turn))
    return spark.read.parquet(target).select(
        "track_id", "event", "user_id", "event_ts", "attr_key", "attr_value", "createday"
    )


# --------------------------------------------------------------------------- jobs


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_track_log_dir(spark, base_dir)


def export_all_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route all rules and write each feed as JSON lines (5 files at most per feed)."""
    root = f"{work_dir(spark, 'export_all_feeds')}/feeds"
    written = export_feeds(spark, _log(spark, base_dir), root)
    return feed_io.read_feed_lines(spark, root, written)


def export_feeds_blank_on_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """As :func:`export_all_feeds`, with an empty line in its feed for every rejected row."""
    root = f"{work_dir(spark, 'export_feeds_blank_on_error')}/feeds"
    written = export_feeds(spark, _log(spark, base_dir), root, on_error="blank")
    return feed_io.read_feed_lines(spark, root, written)


def export_preview_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The debug export of all feeds, read back as lines."""
    root = f"{work_dir(spark, 'export_preview_files')}/feeds"
    written = export_preview(spark, _log(spark, base_dir), root)
    return feed_io.read_feed_lines(spark, root, written)


def write_feeds_fixed_files(spark: SparkSession, base_dir: str, n_files: int = 5) -> DataFrame:
    """Write all feeds with exactly ``n_files`` part files per folder; report files and lines per feed."""
    root = f"{work_dir(spark, 'write_feeds_fixed_files')}/feeds"
    written = export_feeds(spark, _log(spark, base_dir), root, n_files=n_files, exact_files=True)
    files = feed_io.file_counts(spark, root, written)
    counts = feed_io.read_feed_lines(spark, root, written).groupBy("feed").agg(F.count(F.lit(1)).alias("lines"))
    listing = spark.createDataFrame([(f, files[f]) for f in written], "feed string, files int")
    return listing.join(counts, "feed", "left").select(
        "feed", "files", F.coalesce("lines", F.lit(0)).alias("lines")
    )


def load_feed_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export with blank lines for rejected rows, then load the folders back as typed events."""
    run = work_dir(spark, "load_feed_lines")
    export_feeds(spark, _log(spark, base_dir), f"{run}/feeds", on_error="blank")
    return load_feed_lines(spark, f"{run}/feeds", f"{run}/malformed", [r.feed for r in BUILTIN_RULES])


def export_day_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily export of the latest arrival day into a feed table already holding earlier runs.

    The table first receives the two latest days (an earlier run); the latest day is
    then exported again, replacing only its own partitions.
    """
    log = _log(spark, base_dir)
    days = [
        r[0]
        for r in log.select("createday")
        .where(F.col("createday").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"))
        .distinct()
        .orderBy(F.col("createday").desc())
        .limit(2)
        .collect()
    ]
    table = f"{work_dir(spark, 'export_day_partition')}/feed_table"
    for day in reversed(days):
        export_day(spark, log, day, table)
    return export_day(spark, log, days[0], table)


def merge_tracked_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the routed log, one arrival day at a time, into a table keyed by (track_id, event)."""
    target = f"{work_dir(spark, 'merge_tracked_events')}/tracked"
    return merge_days(spark, _log(spark, base_dir), target)


def export_rule_feed(spark: SparkSession, base_dir: str, rule: Rule) -> DataFrame:
    """Write one rule's feed as JSON lines in its own folder and read it back as flat events."""
    root = f"{work_dir(spark, rule.feed)}/feeds"
    export_feeds(spark, _log(spark, base_dir), root, rules=(rule,))
    return typed_feed(spark, root, rule)


EXPORT_DAY_PARTITION_SQL = (
    "SELECT createday, event, user_id, event_ts, attr_key, attr_value FROM ("
    + ROUTED_SQL
    + ") r WHERE reason IS NULL AND createday = (SELECT max(createday) FROM track_log "
    "WHERE regexp_full_match(createday, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))"
)

MERGE_TRACKED_EVENTS_SQL = (
    "SELECT track_id, event, user_id, event_ts, attr_key, attr_value, createday FROM ("
    "SELECT *, row_number() OVER (PARTITION BY track_id, event ORDER BY createday, user_id, event_ts, "
    "attr_value NULLS FIRST, attr_key NULLS FIRST) AS rn FROM (" + ROUTED_SQL + ") r WHERE reason IS NULL) WHERE rn = 1"
)

LOAD_FEED_LINES_SQL = (
    "SELECT event, user_id, event_ts, CASE WHEN attr_value IS NULL THEN NULL ELSE attr_key END AS attr_key, "
    "attr_value FROM (" + ROUTED_SQL + ") r WHERE reason IS NULL"
)
