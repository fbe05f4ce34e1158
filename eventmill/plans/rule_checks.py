"""Checks of the event rules against the log, to find tags or rules that need repair."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.operators import routing
from eventmill.operators.filters import shared_filter
from eventmill.operators.rules import MATCH_COLUMNS
from eventmill.plans.reports import ASCII_LOWER, ASCII_UPPER, _white_space_trim_sql, trim_white_space
from eventmill.plans.rule_feeds import _java_pattern_as_re2
from eventmill.plans.rule_sql import KEPT_ROWS_SQL, RULE_WHERE_SQL, card_pattern_sql
from eventmill.sources.tables import read_table, read_track_log_dir


def _alike(c: Column) -> Column:
    """Equal for texts that differ only in ASCII case and in white space around them."""
    return F.translate(trim_white_space(c), ASCII_UPPER, ASCII_LOWER)


def near_misses(log: DataFrame, rules_table: DataFrame) -> DataFrame:
    """Values that keep rows of ``log`` from matching a rule only by their case or white space.

    A row nearly matches a rule when all columns that the rule tests are alike its values, but not all
    are equal, and its text pattern matches as it is. Returns ``rule_id, feed, field, expected, found,
    rows, users``, one row for each value that differs; a row that differs in two fields counts for both.
    One scan serves all rules: each tested column is normalised once, and the row then meets the small
    table of rules.
    """
    # "_" begins the names of the normalised columns.
    kept = log.where(shared_filter()).select("user_id", *MATCH_COLUMNS, *(_alike(F.col(c)).alias(f"_{c}") for c in MATCH_COLUMNS))
    expected = [f"match_{c}" for c in MATCH_COLUMNS]
    rules = rules_table.select("rule_id", "feed", "content_pattern", *expected, *(_alike(F.col(c)).alias(f"_{c}") for c in expected))
    alike = reduce(and_, (F.col(f"match_{c}").isNull() | (F.col(f"_{c}") == F.col(f"_match_{c}")) for c in MATCH_COLUMNS))
    differs = {c: F.col(c) != F.col(f"match_{c}") for c in MATCH_COLUMNS}
    matches = F.col("content_pattern").isNull() | F.rlike("element_content", F.col("content_pattern"))
    missed = kept.join(F.broadcast(rules), alike & reduce(or_, differs.values()) & matches)
    fields = [
        F.when(differs[c], F.struct(F.lit(c).alias("field"), F.col(f"match_{c}").alias("expected"), F.col(c).alias("found")))
        for c in MATCH_COLUMNS
    ]
    found = missed.select("user_id", "rule_id", "feed", F.explode(F.array(*fields)).alias("miss"))
    keys = ["rule_id", "feed", "field", "expected", "found"]
    per_user = found.where("miss is not null").select("user_id", "rule_id", "feed", "miss.*").groupBy(*keys, "user_id").agg(F.count("*").alias("n"))
    return per_user.groupBy(*keys).agg(F.sum("n").alias("rows"), F.count("*").alias("users"))


def rule_near_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log values that an event rule misses only through letter case or stray white space."""
    return near_misses(read_track_log_dir(spark, base_dir), read_table(spark, base_dir, "event_rules"))


def _alike_sql(col: str) -> str:
    return f"translate({_white_space_trim_sql(col)}, '{ASCII_UPPER}', '{ASCII_LOWER}')"


_NEAR_SQL = " AND ".join(f"(r.match_{c} IS NULL OR coalesce(k.{c}_alike = {_alike_sql(f'r.match_{c}')}, false))" for c in MATCH_COLUMNS)
_FIELDS_SQL = ", ".join(f"{{'field': '{c}', 'expected': r.match_{c}, 'found': k.{c}}}" for c in MATCH_COLUMNS)

RULE_NEAR_MISSES_SQL = (
    f"WITH k AS (SELECT *, {', '.join(f'{_alike_sql(c)} AS {c}_alike' for c in MATCH_COLUMNS)} FROM ({KEPT_ROWS_SQL})), "
    f"m AS (SELECT r.rule_id, r.feed, k.user_id, unnest([{_FIELDS_SQL}]) AS f FROM k JOIN event_rules r ON {_NEAR_SQL} "
    f"AND (r.content_pattern IS NULL OR coalesce(regexp_matches(k.element_content, {_java_pattern_as_re2('r.content_pattern')}), false))) "
    "SELECT rule_id, feed, f.field AS field, f.expected AS expected, f.found AS found, count(*) AS rows, count(DISTINCT user_id) AS users "
    "FROM m WHERE f.expected <> f.found GROUP BY ALL"
)


def untracked_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """User actions that no event rule picks up, by kind and place in the app, with rows and users.

    A row that a rule matches but can't turn into an event is not one of them. NULL and '' are
    different places. Rows shrink to one for each action and user before an action's users meet.
    """
    place = ["event", "title", "element_id", "element_type"]
    rows = routing.drop_matching_rows(read_track_log_dir(spark, base_dir))
    per_user = rows.groupBy(*place, "user_id").agg(F.count("*").alias("n"))
    return per_user.groupBy(*place).agg(F.sum("n").alias("rows"), F.count("*").alias("users"))


_MATCHED_SQL = " OR ".join(f"({where})" for where in (RULE_WHERE_SQL | {"lpListClick": card_pattern_sql("element_content")}).values())

UNTRACKED_ACTIONS_SQL = (
    "SELECT event, title, element_id, element_type, count(*) AS rows, count(DISTINCT user_id) AS users "
    f"FROM ({KEPT_ROWS_SQL}) WHERE NOT coalesce({_MATCHED_SQL}, false) GROUP BY ALL"
)
