"""Exact and near duplicates against plain Python over small corpora."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventmill.llm.exact_dedup import (
    EXACT_DUPLICATE_DOCUMENTS_SQL,
    drop_exact_duplicates,
    exact_duplicate_documents,
    find_exact_duplicates,
)
from eventmill.llm.near_dedup import drop_near_duplicates, find_near_duplicates, near_duplicate_documents
from tests.oracle import assert_same_bag, data_dir

# Made-up texts: copies that differ in white space, nulls, and rows that repeat.
COPIES = [(4, "a b"), (2, "a  b"), (9, "a  b"), (7, "ab"), (1, None), (3, " \n"), (3, " \n"), (5, ""), (None, "ab"), (8, "a b")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exact_duplicates_match_reference_sql(spark, folder):
    assert_same_bag(exact_duplicate_documents(spark, data_dir(folder)), EXACT_DUPLICATE_DOCUMENTS_SQL, data_dir(folder))


@pytest.mark.parametrize("digest", [None, lambda content: F.lit("same")])
def test_exact_duplicates_compare_contents(make_docs, digest):
    docs = make_docs(COPIES).withColumn("keep_id", F.lit(0))
    got = find_exact_duplicates(docs, **({"digest": digest} if digest else {})).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got), key=str) == sorted(
        [(4, 2, 5, False), (2, 2, 5, True), (9, 2, 5, False), (7, 2, 5, False), (None, 2, 5, False)]
        + [(1, 3, 4, False), (3, 3, 4, True), (3, 3, 4, True), (5, 3, 4, False), (8, 8, 1, True)],
        key=str,
    )


def test_one_row_of_each_text_stays(make_docs):
    kept = drop_exact_duplicates(make_docs(COPIES).withColumn("digest", F.lit("own")))
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 8]
    assert drop_exact_duplicates(make_docs([])).count() == 0


def brute_force(docs):
    """Components by comparing all pairs of shingle sets."""
    sets = {}
    for doc_id, text in docs:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    ids, parent = sorted(sets), {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {(i, len(sets[i]), root(i), root(i) == i) for i in ids}


def edited(rng, words, share):
    return [rng.choice("pqrst") * 3 if rng.random() < share else w for w in words]


def test_near_duplicates_match_brute_force(make_docs):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(3000)]
    docs, base = [], [rng.choice(vocabulary) for _ in range(150)]
    for _ in range(25):
        own = [rng.choice(vocabulary) for _ in range(rng.randrange(60, 400))]
        docs += [own] + [edited(rng, own, rng.choice([0.002, 0.01, 0.03, 0.05])) for _ in range(4)]
    docs += [edited(rng, base, 0.02) for _ in range(120)]  # a group whose members differ around the limit
    rows = [(1000 - i, " ".join(d)) for i, d in enumerate(docs)]
    rows += [(1, None), (2, ""), (3, " \t"), (4, "Two words"), (5, "two  WORDS"), (6, "two words more"), (7, "É x"), (8, "é x")]
    got = find_near_duplicates(make_docs(rows).withColumn("signature", F.lit(1))).collect()
    assert {tuple(r) for r in got} == brute_force(rows)
    assert len(got) == len(rows)


def test_near_duplicates_of_all_documents(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()
    assert {tuple(r) for r in near_duplicate_documents(spark, sf01).collect()} == brute_force(rows)


def test_odd_rows_stay(make_docs):
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "A b c"), (3, None)]
    got = sorted((tuple(r) for r in find_near_duplicates(make_docs(rows)).collect()), key=str)
    assert got == sorted([(1, 1, 1, True)] * 2 + [(None, 1, None, True), (2, 1, 1, False), (3, 0, 3, True)], key=str)
    assert sorted((r.doc_id for r in drop_near_duplicates(make_docs(rows)).collect()), key=str) == [1, 1, 3, None]
    assert find_near_duplicates(make_docs([])).count() == 0
