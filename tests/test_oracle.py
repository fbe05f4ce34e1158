"""Every query with reference SQL gives the same multiset of rows as DuckDB running it."""

from __future__ import annotations

import pytest

from eventmill.plans import exports
from tests.oracle import assert_same_bag


def test_loaded_feeds_match_routed_events(spark, sf001):
    assert_same_bag(exports.load_feed_lines_job(spark, sf001), exports.LOAD_FEED_LINES_SQL, sf001)


def test_merge_batches_match_earliest_arrival(spark, sf001):
    assert_same_bag(exports.merge_tracked_events(spark, sf001), exports.MERGE_TRACKED_EVENTS_SQL, sf001)
