"""Referral counts on deep chains and cycles, and client times at the ends of the 64-bit range."""

from __future__ import annotations

import random

import pytest

from eventmill.operators.graph import descendant_counts, parent_edges
from eventmill.operators.sequences import sessionize


def counted(parents):
    """Direct children and all nodes below each, by walking up from every node."""
    below = {n: set() for n in parents}
    for node in parents:
        up = parents[node]
        while up in parents and node not in below[up]:
            below[up].add(node)
            up = parents[up]
    return {(n, sum(p == n for p in parents.values()), len(below[n] - {n})) for n in parents}


def random_parents(seed):
    rng = random.Random(seed)
    return {i: rng.choice([None, *range(40), 99]) for i in range(40)}


@pytest.mark.parametrize(
    "parents",
    [
        {i: i - 1 for i in range(70)},
        {1: 3, 2: 1, 3: 2, 4: 1, 5: 4, 6: 6, 7: 6, 8: None, 9: 8},
        random_parents(1),
    ],
    ids=["deep chain", "cycles with branches", "random"],
)
def test_descendants_match_a_walk(spark, parents):
    nodes = spark.createDataFrame(list(parents.items()), "node long, parent long")
    got = descendant_counts(parent_edges(nodes, "node", "parent")).collect()
    assert {tuple(r) for r in got} == counted(parents)


def test_sessions_with_extreme_times(spark):
    # A made-up client whose clock reports the ends of the 64-bit range.
    times = [-(2**63), -5, 0, 2**63 - 1]
    rows = spark.createDataFrame([("u", t) for t in times], "user_id string, event_ts long")
    got = sessionize(rows, "user_id", "event_ts", 1_800_000).collect()
    assert sorted((r.event_ts, r.session_no) for r in got) == list(zip(times, [1, 2, 2, 3]))
