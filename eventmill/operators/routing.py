"""Apply event rules to the tracking log in one scan.

Plan shape, for any number of rules::

    scan -> where(shared filter AND (p1 OR ... OR pn))
         -> project(event_ts, one token per distinct (source, marker))
         -> explode(array(when(p1, match1), ..., when(pn, matchn))) -> drop NULL matches

A row yields one match per rule it satisfies (rules overlap; there is no first-match
choice). Each match carries its rule's outcome: accepted, or rejected with the first
failing reason (``null_source``, ``missing_token``, ``bad_timestamp``). The plan is
narrow: no shuffle, no Python, and it works unchanged on a streaming DataFrame.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.functions.parsing import BAD_TIMESTAMP, link_token, link_token_status, strict_long
from eventmill.operators.filters import (
    DEFAULT_MIN_USER_ID_LENGTH,
    DEFAULT_SINCE_DAY,
    shared_filter,
)
from eventmill.operators.rules import BUILTIN_RULES, HOME_CHOOSE_CITY, HOME_PAGE_VIEW, Rule

EVENT_COLUMNS = ("event", "user_id", "event_ts", "attr_key", "attr_value")
REJECT_COLUMNS = ("event", "reason", "track_id", "user_id", "event_time", "createday", "source_value")

ROUTED_COLUMNS = (
    "feed", "event", "user_id", "event_ts", "attr_key", "attr_value", "reason",
    "track_id", "event_time", "createday", "source_value",
)

_STRING = "string"


def _any_rule(rules: Sequence[Rule]) -> Column:
    return reduce(or_, [rule.predicate() for rule in rules])


def _check_rules(rules: Sequence[Rule]) -> tuple[Rule, ...]:
    rules = tuple(rules)
    if not rules:
        raise ValueError("no rules to apply")
    return rules


def keep_matching_rows(
    log: DataFrame,
    rules: Sequence[Rule] = BUILTIN_RULES,
    *,
    min_user_length: int = DEFAULT_MIN_USER_ID_LENGTH,
    since: str = DEFAULT_SINCE_DAY,
) -> DataFrame:
    """Rows passing the shared filter and at least one rule predicate."""
    rules = _check_rules(rules)
    return log.where(shared_filter(min_user_length, since) & _any_rule(rules))


def drop_matching_rows(log: DataFrame, rules: Sequence[Rule] = BUILTIN_RULES) -> DataFrame:
    """Rows passing the shared filter that no rule's predicate picks up."""
    return log.where(shared_filter() & ~F.coalesce(_any_rule(_check_rules(rules)), F.lit(False)))


def route_events(
    log: DataFrame,
    rules: Sequence[Rule] = BUILTIN_RULES,
    *,
    min_user_length: int = DEFAULT_MIN_USER_ID_LENGTH,
    since: str = DEFAULT_SINCE_DAY,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Every (row, matching rule) pair with its outcome.

    Columns: ``feed, event, user_id, event_ts, attr_key, attr_value, reason,
    track_id, event_time, createday, source_value``, then the input columns named in
    ``carry``; ``reason`` is NULL for accepted events. Split with
    :func:`tracked_events` and :func:`rejected_events`.
    """
    rules = _check_rules(rules)
    kept = keep_matching_rows(log, rules, min_user_length=min_user_length, since=since)
    carry = [c for c in carry if c not in ROUTED_COLUMNS]

    # Values shared by several rules are computed once per row, before the fan-out.
    token_cols: dict[tuple[str, str], tuple[str, str]] = {}
    computed = [strict_long("event_time").alias("_event_ts")]
    for rule in rules:
        if rule.kind == "token":
            key = (rule.attr_source, rule.token_marker)
            if key not in token_cols:
                i = len(token_cols)
                token_cols[key] = (f"_token{i}", f"_token_status{i}")
                computed.append(link_token(rule.attr_source, rule.token_marker).alias(f"_token{i}"))
                computed.append(
                    link_token_status(rule.attr_source, rule.token_marker).alias(f"_token_status{i}")
                )
    staged = kept.select("*", *computed)

    ts = F.col("_event_ts")
    matches = []
    for rule in rules:
        bad_time = F.when(ts.isNull(), F.lit(BAD_TIMESTAMP))
        if rule.kind == "token":
            token, status = token_cols[(rule.attr_source, rule.token_marker)]
            value, reason = F.col(token), F.coalesce(F.col(status), bad_time)
        else:
            value, reason = rule.source_value(), bad_time
        match = F.struct(
            F.lit(rule.feed).alias("feed"),
            F.lit(rule.event).alias("event"),
            F.lit(rule.attr_name).cast(_STRING).alias("attr_key"),
            value.cast(_STRING).alias("attr_value"),
            reason.alias("reason"),
            rule.token_source_value().cast(_STRING).alias("source_value"),
        )
        matches.append(F.when(rule.predicate(), match))

    exploded = staged.select(
        "track_id",
        "user_id",
        "event_time",
        "createday",
        *[F.col(c).alias(f"_carry_{c}") for c in carry],
        ts.alias("event_ts"),
        F.explode(F.array(*matches)).alias("_m"),
    ).where(F.col("_m").isNotNull())
    return exploded.select(
        F.col("_m.feed").alias("feed"),
        F.col("_m.event").alias("event"),
        "user_id",
        # A rejected row has no event time to report.
        F.when(F.col("_m.reason").isNull(), F.col("event_ts")).alias("event_ts"),
        F.col("_m.attr_key").alias("attr_key"),
        F.col("_m.attr_value").alias("attr_value"),
        F.col("_m.reason").alias("reason"),
        "track_id",
        "event_time",
        "createday",
        F.col("_m.source_value").alias("source_value"),
        *[F.col(f"_carry_{c}").alias(c) for c in carry],
    )


def tracked_events(routed: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """Accepted events in the flat form ``event, user_id, event_ts, attr_key, attr_value``."""
    return routed.where(F.col("reason").isNull()).select(*EVENT_COLUMNS, *extra)


def rejected_events(routed: DataFrame) -> DataFrame:
    """Rows a rule matched but could not turn into an event, with the first reason."""
    return routed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def route_all_events(log: DataFrame, rules: Sequence[Rule] = BUILTIN_RULES, **kwargs) -> DataFrame:
    """The accepted events of all ``rules`` over ``log``: the bag union of each rule's events."""
    return tracked_events(route_events(log, rules, **kwargs))


def rule_events(log: DataFrame, rule: Rule, **kwargs) -> DataFrame:
    """The accepted events of one rule. Its equalities reach the Parquet scan."""
    return route_all_events(log, (rule,), **kwargs)


def quarantine_bad_rows(log: DataFrame, rules: Sequence[Rule] = BUILTIN_RULES, **kwargs) -> DataFrame:
    """Rows a rule matched but rejected, once per (row, rule), with the first failing reason."""
    return rejected_events(route_events(log, rules, **kwargs))


def preview_unfiltered(
    log: DataFrame, rules: Sequence[Rule] = (HOME_PAGE_VIEW, HOME_CHOOSE_CITY)
) -> DataFrame:
    """Debug export: every input row yields one row per rule, with no filter at all.

    The time stays raw text (``event_time``) and nothing is rejected. Columns:
    ``event, user_id, event_time, attr_key, attr_value``.
    """
    rules = _check_rules(rules)
    rows = [
        F.struct(
            F.lit(rule.event).alias("event"),
            F.lit(rule.attr_name).cast(_STRING).alias("attr_key"),
            rule.attribute_value().cast(_STRING).alias("attr_value"),
        )
        for rule in rules
    ]
    return log.select("user_id", "event_time", F.explode(F.array(*rows)).alias("_m")).select(
        F.col("_m.event").alias("event"),
        "user_id",
        "event_time",
        F.col("_m.attr_key").alias("attr_key"),
        F.col("_m.attr_value").alias("attr_value"),
    )


def rule_match_matrix(
    log: DataFrame, rules: Sequence[Rule] = BUILTIN_RULES, **kwargs
) -> DataFrame:
    """For each kept row matching any rule: ``track_id, createday, feeds`` (sorted, distinct)."""
    rules = _check_rules(rules)
    kept = keep_matching_rows(log, rules, **kwargs)
    names = F.array(*[F.when(rule.predicate(), F.lit(rule.feed)) for rule in rules])
    feeds = F.array_sort(F.array_distinct(F.array_compact(names)))
    return kept.select("track_id", "createday", feeds.alias("feeds"))


def rule_overlap_counts(
    log: DataFrame, rules: Sequence[Rule] = BUILTIN_RULES, **kwargs
) -> DataFrame:
    """Kept rows matching both rules of each pair of feeds, for pairs that share rows.

    One pass with a single global aggregate of one counter per pair: the pairs come
    from the rule list, not from the data, so nothing is paired per row or per group.
    """
    rules = _check_rules(rules)
    kept = keep_matching_rows(log, rules, **kwargs)
    by_feed: dict[str, Column] = {}
    for rule in rules:
        p = rule.predicate()
        by_feed[rule.feed] = (by_feed[rule.feed] | p) if rule.feed in by_feed else p
    feeds = sorted(by_feed)
    pairs = [(a, b) for i, a in enumerate(feeds) for b in feeds[i + 1 :]]
    counters = [
        F.count_if(by_feed[a] & by_feed[b]).alias(f"_pair{i}") for i, (a, b) in enumerate(pairs)
    ]
    totals = kept.agg(*counters)
    rows = F.array(
        *[
            F.struct(F.lit(a).alias("feed_a"), F.lit(b).alias("feed_b"), F.col(f"_pair{i}").alias("rows"))
            for i, (a, b) in enumerate(pairs)
        ]
    )
    return (
        totals.select(F.explode(rows).alias("_p"))
        .select("_p.feed_a", "_p.feed_b", "_p.rows")
        .where(F.col("rows") > 0)
    )


def feed_acceptance_summary(
    log: DataFrame, rules: Sequence[Rule] = BUILTIN_RULES, **kwargs
) -> DataFrame:
    """Per rule: rows matched, accepted, and rejected by reason; every rule present, zeros included.

    One scan and one global aggregate with a counter per (rule, outcome); the rule
    list, not the data, decides the output rows.
    """
    rules = _check_rules(rules)
    routed = route_events(log, rules, **kwargs)
    outcomes = ("accepted", "null_source", "missing_token", "bad_timestamp")
    counters = []
    for i, rule in enumerate(rules):
        mine = F.col("feed") == F.lit(rule.feed)
        counters.append(F.count_if(mine).alias(f"_r{i}_matched"))
        counters.append(F.count_if(mine & F.col("reason").isNull()).alias(f"_r{i}_accepted"))
        for reason in outcomes[1:]:
            counters.append(F.count_if(mine & (F.col("reason") == reason)).alias(f"_r{i}_{reason}"))
    totals = routed.agg(*counters)
    rows = F.array(
        *[
            F.struct(
                F.lit(rule.feed).alias("feed"),
                F.col(f"_r{i}_matched").alias("matched"),
                *[F.col(f"_r{i}_{o}").alias(o) for o in outcomes],
            )
            for i, rule in enumerate(rules)
        ]
    )
    return totals.select(F.explode(rows).alias("_s")).select(
        "_s.feed", "_s.matched", *[f"_s.{o}" for o in outcomes]
    )
