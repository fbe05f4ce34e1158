"""Shards and mixes: every document once, sizes near their targets, the same result each time."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from eventmill.llm.mixing import mix_sources, mixed_corpus, mixed_documents, permuted, row_key, words_taken
from eventmill.llm.sharding import SHARDED_DOCUMENTS_SQL, shard_by_bytes, sharded_documents
from tests.oracle import assert_same_bag, data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_shards_match_reference_sql(spark, folder):
    got = sharded_documents(spark, data_dir(folder))
    assert_same_bag(got.select("doc_id", "size", "shard", "slot"), SHARDED_DOCUMENTS_SQL, data_dir(folder))


def test_shards_of_odd_rows(make_docs):
    rows = [(5, "x" * 40), (5, "x" * 40), (5, "x" * 40), (None, "é"), (2, None), (9, "")] * 6
    got = shard_by_bytes(make_docs(rows), 4).collect()
    assert Counter((r.doc_id, r["size"]) for r in got) == Counter((i, 8 + len((t or "").encode())) for i, t in rows)
    sizes, slots = Counter(), defaultdict(list)
    for r in got:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 48
    assert shard_by_bytes(make_docs([]), 4).count() == 0


def expected_targets(sizes):
    """Words by weight; what exceeds twice a source's size goes to the others again."""
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, free, left = {}, set(sizes), 1.5 * sum(sizes.values())
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * unit > 2 * sizes[s]}
        if not full:
            return target | {s: weight[s] * unit for s in free}
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2.0 * sizes[s] for s in full)
        free -= full
    return target


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_source_gets_its_target(spark, folder):
    rows = mixed_documents(spark, data_dir(folder)).collect()
    sources = dict(spark.read.parquet(f"{data_dir(folder)}/documents.parquet").select("doc_id", "source").collect())
    assert len(rows) == len(sources)
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r["size"]
        sizes[sources[r.doc_id]] += r["size"]
        taken[sources[r.doc_id]] += r.taken
        target[sources[r.doc_id]] = r.target
    for source, want in expected_targets(sizes).items():
        assert target[source] == pytest.approx(want)
        assert abs(taken[source] - want) <= 128
    assert sorted(mixed_documents(spark, data_dir(folder)).collect()) == sorted(rows)


def test_mixed_texts_hold_the_words_taken(make_docs):
    # Made-up texts whose words tell where they come from.
    rows = [(i, " ".join(f"{i}.{k}" for k in range(n)), "en", s) for i, (n, s) in enumerate(
        [(700, "a"), (3, "a"), (0, "a"), (900, "b"), (50, None), (1, "c"), (2000, "c")])]
    rows += [(1, rows[1][1], "en", "a"), (None, "no id", "en", "b"), (20, None, "en", None)]
    docs = make_docs(rows)
    taken = Counter()
    for r in words_taken(docs).collect():
        taken[r.doc_id] += r.taken
    words = Counter()
    for r in mixed_corpus(docs).collect():
        own = r.text.split()
        assert r.n_chars == len(r.text) and len(set(own)) == len(own)
        words[r.doc_id] += len(own)
    assert words == +taken
    assert words_taken(make_docs([])).count() == mixed_corpus(make_docs([])).count() == 0


def test_small_sources_get_their_exact_targets(make_docs):
    # Made-up texts; most sources end in a block that isn't full.
    sizes = {"a": 900, "b": 129, "c": 700, "d": 301, "e": 128, "f": 1000, "g": 1, "h": 515, "i": 260}
    docs = make_docs([(10 * i + k, "w " * (n // 3 + (n % 3 if k == 0 else 0)), "en", s) for i, (s, n) in enumerate(sizes.items()) for k in range(3)])
    taken, target = Counter(), {}
    for r in words_taken(docs).collect():
        taken[r.doc_id // 10] += r.taken
        target[r.doc_id // 10] = r.target
    assert all(abs(taken[i] - target[i]) <= 0.5 for i in target), (taken, target)


def test_permutation_is_one_to_one():
    for size in (1, 2, 3, 10, 1000, 4097):
        got = permuted(np.arange(size), np.full(size, size), np.full(size, 99))
        assert sorted(got) == list(range(size))
        assert permuted(got, np.full(size, size), np.full(size, 99), inverse=True).tolist() == list(range(size))


def test_the_mix_broadcasts_no_slots(make_docs):
    _, mix = mix_sources(make_docs([(i, "some words " * 200, "en", f"s{i % 3}") for i in range(30)]))
    plan = mix._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"(\w+Join) \[source_no#\d+, block#", plan) == ["SortMergeJoin"]


def test_blocks_are_picked_once(make_docs):
    mix = mix_sources(make_docs([(i, "a b c " * 50) for i in range(20)]))[1]
    plan = mix._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_rows_differ_by_nulls_too(spark):
    rows = spark.createDataFrame([(1, None, "a"), (1, "a", None), (None, None, "a"), (1, None, "a")], "doc_id long, text string, source string")
    assert rows.select(row_key(rows)).distinct().count() == 3
