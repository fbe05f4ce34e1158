"""Upkeep of stored event feeds: erase deleted members, rebuild feeds after rule changes, compare exports."""

from __future__ import annotations

import json
from dataclasses import asdict
from decimal import Decimal
from typing import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.operators import routing
from eventmill.operators.joins import salted_left_join
from eventmill.operators.rules import Rule
from eventmill.plans.members import fold_member_changes
from eventmill.sources.feeds import read_feed_lines
from eventmill.sources.parts import part_notes, read_parts, replace_parts

INVITER = "inviter="

# --------------------------------------------------------------------------- feed tables


def rules_by_event(rules: Sequence[Rule]) -> dict[str, str]:
    """A text for each event that changes when its rules do, but not with their order."""
    made_by: dict[str, list[str]] = {}
    for rule in rules:
        made_by.setdefault(rule.event, []).append(json.dumps(asdict(rule), sort_keys=True))
    return {event: "\n".join(sorted(texts)) for event, texts in made_by.items()}


def update_feed_table(spark: SparkSession, log: DataFrame, table: str, rules: Sequence[Rule]) -> list[str]:
    """Bring the stored events of ``log`` in ``table`` up to date with ``rules``; return the rebuilt events.

    The table keeps each event apart, with the rules it was made by. Events whose rules differ from
    those are rebuilt in full, all in one step; an event without rules becomes empty. The files of
    all others aren't touched, and nothing is written if no rule changed. The first call makes the table.
    """
    wanted, stored_rules = rules_by_event(rules), part_notes(spark, table)
    stale = sorted(e for e in wanted.keys() | stored_rules.keys() if wanted.get(e) != stored_rules.get(e))
    if not stale:
        return []
    changed = [rule for rule in rules if rule.event in stale]
    if changed:
        rows = routing.route_all_events(log, changed)
    else:
        rows = read_parts(spark, table).limit(0)
    replace_parts(spark, table, rows, "event", {event: wanted.get(event) for event in stale})
    return stale


# --------------------------------------------------------------------------- erasure


def erased_ids(changes: DataFrame) -> DataFrame:
    """``user_id`` of every member whose last change is a deletion."""
    return fold_member_changes(changes).where("op = 'delete'").select("user_id")


def without_members(events: DataFrame, gone: DataFrame) -> DataFrame:
    """Tracked ``events`` without the users in ``gone`` (user_id) and without their ids as inviters.

    A user's own rows go even if spaces surround the id. In links of others, an id that fills
    ``inviter=`` up to the next ``&`` or the end is cut out. ``events`` is read twice.
    """
    marked = gone.select("user_id").distinct().withColumn("_gone", F.lit(True))
    rows = events.withColumn("_own", F.col("user_id")).withColumn("user_id", F.btrim("user_id", F.lit(" ")))
    rows = salted_left_join(rows, marked, "user_id", ["event_ts", "attr_value"]).where("_gone is null")
    rows = rows.withColumn("user_id", F.col("_own"))

    # Each different link is cut at its markers once, and put together again without erased ids.
    links = events.select("attr_value").where(F.col("attr_value").contains(INVITER)).distinct()
    pieces = links.select("attr_value", F.posexplode(F.split("attr_value", INVITER)).alias("at", "piece"))
    pieces = pieces.withColumn("user_id", F.when(F.col("at") > 0, F.substring_index("piece", "&", 1)))
    pieces = salted_left_join(pieces, marked, "user_id", ["attr_value"])
    rest = F.when(F.col("_gone"), F.expr("substr(piece, length(user_id) + 1)")).otherwise(F.col("piece"))
    cleaned = pieces.groupBy("attr_value").agg(
        F.array_sort(F.collect_list(F.struct("at", rest.alias("text")))).alias("parts"), F.max("_gone").alias("changed")
    )
    joined = F.array_join(F.transform("parts", lambda part: part["text"]), INVITER)
    cleaned = cleaned.where("changed").select("attr_value", joined.alias("_cleaned"))
    rows = salted_left_join(rows, cleaned, "attr_value", ["user_id", "event_ts"])
    return rows.withColumn("attr_value", F.coalesce("_cleaned", "attr_value")).select(events.columns)


def erase_members(spark: SparkSession, changes: DataFrame, table: str) -> DataFrame:
    """Remove members who deleted their account from the feed table in ``table``; return its content.

    All events are replaced in one step. A second run changes nothing, and a member who came back
    after a deletion loses nothing. The rows replaced stay on disk until
    :func:`eventmill.sources.parts.unused_folders` are cleaned up.
    """
    replace_parts(spark, table, without_members(read_parts(spark, table), erased_ids(changes)), "event", part_notes(spark, table))
    return read_parts(spark, table)



# --------------------------------------------------------------------------- comparison


def canonical_json(line: str) -> str:
    """A text that two JSON lines share if and only if their values are equal; other text unchanged.

    Numbers compare by value at any size. Of a key's repeats in one object the last counts.
    """

    def number(text: str) -> dict:
        # Zeros at the end of the digits move into the exponent, without rounding.
        sign, digits, exponent = Decimal(text).as_tuple()
        written = "".join(map(str, digits)).lstrip("0")
        short = written.rstrip("0")
        return {"number": f"{'-' * sign}{short}e{exponent + len(written) - len(short)}" if short else "0"}

    def constant(name: str):
        raise ValueError(f"{name} isn't JSON")

    def keyed(pairs: list) -> dict:
        return {"object": sorted(dict(pairs).items())}

    try:
        value = json.loads(line, parse_int=number, parse_float=number, parse_constant=constant, object_pairs_hook=keyed)
        return "json " + json.dumps(value)
    except (ValueError, ArithmeticError, RecursionError):
        return "text " + line


def compare_exports(spark: SparkSession, left: str, right: str, differences: str) -> DataFrame:
    """Compare the feeds under two export folders as multisets of lines.

    JSON lines are equal when their values are, other lines when their text is. Returns one row for each
    feed with a line: ``feed, left_lines, right_lines, common, left_only, right_only``. Lines without a
    partner go to the table ``differences``: ``feed``, ``side``, ``line`` and how many ``copies`` of it
    are left over; of equal lines written differently, one stands for all.

    Equal texts are counted on either side first. So only lines that differ as text are parsed, and
    many copies of a line meet as one row.
    """
    @F.arrow_udf("string")
    def canonical(lines: pa.Array) -> pa.Array:
        return pa.array([canonical_json(line.as_py()) for line in lines], pa.string())

    sides = [read_feed_lines(spark, root).withColumn("left", F.lit(is_left)) for root, is_left in ((left, True), (right, False))]
    written = sides[0].union(sides[1])
    copies = F.count_if("left").alias("in_left"), F.count_if(~F.col("left")).alias("in_right")
    # Copies that pair off as text leave the rest of both sides to be parsed.
    same = F.least("in_left", "in_right")
    rest = written.groupBy("feed", "line").agg(*copies).where("in_left != in_right").select(
        "feed", "line", canonical("line").alias("value"), (F.col("in_left") - same).alias("l"), (F.col("in_right") - same).alias("r")
    )
    matched = rest.groupBy("feed", "value").agg(
        F.sum("l").alias("l"),
        F.sum("r").alias("r"),
        F.min(F.when(F.col("l") > 0, F.col("line"))).alias("left_line"),
        F.min(F.when(F.col("r") > 0, F.col("line"))).alias("right_line"),
    )
    more = F.col("l") > F.col("r")
    matched = matched.where("l != r").select(
        "feed",
        F.when(more, "left").otherwise("right").alias("side"),
        F.when(more, F.col("left_line")).otherwise(F.col("right_line")).alias("line"),
        F.abs(F.col("l") - F.col("r")).alias("copies"),
    )
    matched.write.parquet(differences)
    left_over = spark.read.schema(matched.schema).parquet(differences)
    lines = written.groupBy("feed").agg(*copies).withColumnsRenamed({"in_left": "left_lines", "in_right": "right_lines"})
    only = left_over.groupBy("feed").agg(
        *(F.sum(F.when(F.col("side") == side, F.col("copies")).otherwise(0)).alias(f"{side}_only") for side in ("left", "right"))
    )
    return (
        lines.join(only, "feed", "left")
        .fillna(0, ["left_only", "right_only"])
        .select("feed", "left_lines", "right_lines", (F.col("left_lines") - F.col("left_only")).alias("common"), "left_only", "right_only")
    )
