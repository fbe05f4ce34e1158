"""The filter audit against a replay of every order, one document at a time."""

from __future__ import annotations

import random
from itertools import permutations

from eventmill.llm.filter_audit import audit_filters

LABELS = "doc_id long, quality int, toxic int"


def failed(text, earlier):
    words = text.encode().split()
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
        "D": any(c in "#$%&*|" for c in text),
        "E": text in earlier,
    }


def replay(docs, labels):
    """Rows of the audit, from filtering the documents in each order."""
    quality, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    judged, seen = [], set()
    for doc_id, text, _, source in sorted(docs):
        judged.append((doc_id, source or "", failed(text or "", seen)))
        seen.add(text or "")
    rows, overall = {}, {}
    for part in {p for _, p, _ in judged}:
        mine = [(i, f) for i, p, f in judged if p == part]
        for order in permutations("ABCDE"):
            left = dict(mine)
            for step, name in enumerate(order, 1):
                gone = {i for i, f in left.items() if f[name]}
                repeated = sum(f[name] for i, f in mine if i not in left)
                only = sum(f[name] and sum(f.values()) == 1 for _, f in mine)
                left = {i: f for i, f in left.items() if i not in gone}
                overall[part, name] = overall.get((part, name), 0) + len(gone)
                rows[part, "".join(order), step] = [len(left), len(gone), repeated, only, len(gone & quality), len(gone & toxic)]
    return {(*key, *row, overall[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_matches_a_replay_of_every_order(spark, make_docs):
    rng = random.Random(5)
    texts = [None, "", " \t\n", "short text", "HAS CAPITALS # and signs", "  é Ω " * 30]
    for _ in range(40):
        words = [rng.choice(["alpha", "Beta", "GAMMA", "d%", *map(str, range(90))]) for _ in range(rng.choice([10, 49, 50, 80]))]
        texts.append(" ".join(words))
        texts.append(rng.choice(texts))
    docs = [(i, text, "en", rng.choice(["web", "book", "", None])) for i, text in enumerate(texts)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(docs) + 5, 2)]
    got = audit_filters(make_docs(docs), spark.createDataFrame(labels, LABELS)).collect()
    assert len(got) == 3 * 120 * 5
    assert {tuple(row) for row in got} == replay(docs, labels)


def test_odd_rows_count_once(spark, make_docs):
    # Repeated rows, rows without an id, and columns named like the operator's own.
    docs = make_docs([(1, "same"), (1, "same"), (None, "same"), (None, None)])
    docs = docs.selectExpr("*", "1 as failed", "'x' as part", "2 as good", "3 as digest")
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1), (None, 1, 1)], LABELS).selectExpr("*", "7 as good")
    first = next(r for r in audit_filters(docs, labels).collect() if r.filter_order == "EABCD" and r.step == 1)
    assert (first.part, first.removed, first.kept, first.good_lost, first.toxic_lost) == ("web", 2, 2, 1, 1)
    assert audit_filters(make_docs([]), labels).count() == 0
