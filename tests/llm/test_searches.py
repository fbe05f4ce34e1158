"""Personal data, secrets, languages and nearest vectors against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest

from eventmill.llm.language import document_languages, has_letter, identify_languages, keep_identified
from eventmill.llm.neighbours import nearest_embeddings, nearest_vectors
from eventmill.llm.personal_data import KINDS, document_personal_data, find_personal_data
from eventmill.llm.secrets import BASE_RULES, SecretRule, document_secrets, find_secrets, trigram_query

# The formats in their plain form.
FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, match):
    digits = [int(d) for d in re.sub("[^0-9]", "", match)]
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def base_spans(text):
    return [
        (k, m.start(), m.end()) for k in KINDS for m in re.finditer(FORMATS[k], text or "") if valid(k, m.group())
    ]


# Made-up personal data and made-up near misses of it.
PERSONAL = [
    "",
    None,
    "mail joe.b+x@mail-1.example.com, or a@b or @c.d or x@y.z_q@r.st",
    "😀 é 10.0.0.255 10.0.0.256 1.2.3.4.5.6.7.8 0001.02.3.4 1.2.3",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112 and 12345678901234567890123 4111111111111111",
    "call +49 (30) 1234.5678 or +1 2 or +1 (((( or +123456789012345678 now",
    "a@b.c" * 3,
    "9" * 30_000 + " " + "x" * 30_000 + "@",
    " ".join(f"10.1.{i % 256}.{i % 7}" for i in range(3000)),
]


def test_personal_data_of_known_formats(make_docs):
    rng = random.Random(2)
    texts = PERSONAL + ["".join(rng.choice(["1", "42", ".", "+", "@", " ", "-", "a", "é", "(", "4111111111111111"]) for _ in range(80)) for _ in range(300)]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.base] for r in find_personal_data(make_docs(enumerate(texts))).collect()}
    assert got == {i: base_spans(t) for i, t in enumerate(texts)}
    assert find_personal_data(make_docs([])).count() == 0


def test_offsets_in_texts_with_many_matches(make_docs):
    # Made-up addresses, some more and some fewer than whole blocks of offsets.
    texts = [" ".join(f"{'x' * (i % 7)}{i}@b.example, 10.0.{i % 300}.1" for i in range(n)) for n in (1, 255, 256, 257, 700)]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.base] for r in find_personal_data(make_docs(enumerate(texts))).collect()}
    assert got == {i: base_spans(t) for i, t in enumerate(texts)}


def test_contexts_reveal_identifiers_of_unknown_format(make_docs):
    # Made-up notes: the words before a number tell what it is, whatever its format.
    rows = [(i, f"note {i}. Please phone number: +1 555 000 {1000 + i} today") for i in range(40)]
    rows += [(100 + i, f"Please phone number: 0555-{1000 + i} today, room A{i}, see b{i} too") for i in range(5)]
    found = {r.doc_id: r for r in find_personal_data(make_docs(rows)).collect()}
    for doc_id, text in rows[40:]:
        [span] = found[doc_id].spans
        assert (span.kind, text[span.start : span.end]) == ("phone", text.split()[3])
        assert found[doc_id].base == []
    assert all(len(found[i].spans) == 1 for i in range(40))


def test_contexts_reach_over_other_numbers(make_docs):
    # Made-up notes with made-up phone numbers.
    rows = [(i, f"note {i}. Please phone number: +1 555 000 {1000 + i} today") for i in range(40)]
    rows += [(100 + i, f"from line {i % 9} phone +1 555 000 {2000 + i} today") for i in range(40)]
    odd = {
        200: ("see line 2 phone 555-0199 today", ["555-0199"]),
        201: ("phone number: 030 1234 5678, 12 people", ["030 1234 5678"]),
        202: ("phone number: 030 1234 5pm or 10.0.0.1", ["030 1234", "10.0.0.1"]),
        203: ("phone number: 030 10.0.0.1 22", ["030", "10.0.0.1"]),
        204: ("phone number: 0301, 22 people", ["0301,"]),
        205: ("phone number: 0301 " + "1234567 " * 40, ["0301 1234567 1234567"]),
        206: ("a1 " * 100 + "5 phone 555-0199", ["555-0199"]),
    }
    docs = make_docs(rows + [(i, text) for i, (text, _) in odd.items()])
    found = {r.doc_id: sorted((s.start, s.end) for s in r.spans) for r in find_personal_data(docs).collect()}
    assert {i: [text[a:b] for a, b in found[i]] for i, (text, _) in odd.items()} == {i: want for i, (_, want) in odd.items()}


@pytest.fixture(scope="module")
def documents(spark, sf01):
    return dict(spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect())


def check_digests(rows, documents, spans_of, kinds):
    assert len(rows) == len(documents)
    for r in rows:
        spans = spans_of(documents[r.doc_id])
        joined = [f"{k}:{s}:{e}" for k, s, e in spans]
        assert [r[f"n_{k}"] for k in kinds] == [sum(s[0] == k for s in spans) for k in kinds]
        assert r.base_sha256 == hashlib.sha256(",".join(joined).encode()).hexdigest()
        assert set(joined) <= set(r.spans.split(",")) | {""}


def test_personal_data_of_all_documents(spark, sf01, documents):
    check_digests(document_personal_data(spark, sf01).collect(), documents, base_spans, KINDS)


def secret_spans(text):
    found = []
    for no, rule in enumerate(BASE_RULES):
        pattern = r"[0-9a-f]+" if rule.kind == "hex" else rule.pattern
        least = 24 if rule.kind == "hex" else rule.least
        for m in re.finditer(pattern, text or "", re.ASCII | (re.IGNORECASE if rule.any_case else 0)):
            if m.end(rule.group) - m.start(rule.group) >= least:
                found.append((m.start(), no, m.end()))
    return [(BASE_RULES[no].kind, s, e) for s, no, e in sorted(found)]


def test_secrets(spark, sf01, documents, make_docs):
    kinds = [r.kind for r in BASE_RULES]
    check_digests(document_secrets(spark, sf01).collect(), documents, secret_spans, kinds)
    # Made-up credentials.
    texts = ["", None, "é API_KEY: 'abc/def=1' PassWd=short x toKEN=12345 apikey=123456", "AKIA" + "Z" * 16 + " AKIAshort", "a1" * 12]
    texts += ["secret=token : abcdef", "pa" * 9000, "-----BEGIN RSA PRIVATE KEY-----"]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(make_docs(enumerate(texts))).collect()}
    for i, text in enumerate(texts[:-1]):
        assert got[i] == secret_spans(text), text
    assert got[len(texts) - 1] == [("private_key", 0, 31)]


def test_trigram_queries():
    def code(t):
        return int.from_bytes(t.encode(), "big")

    assert trigram_query(SecretRule("x", r"Abcd?e[0-9]+xyz")) == ("and", (code("abc"), code("xyz")))
    either = ("or", (("and", (code("abc"),)), ("and", (code("xyz"),))))
    assert trigram_query(SecretRule("x", r"(abc|xyz)[0-9]")) == ("and", (("and", (either,)),))
    assert trigram_query(SecretRule("x", r"(abc|xy)[0-9]*")) is None


def test_languages_of_held_out_documents(spark, sf01):
    rows = document_languages(spark, sf01).collect()
    known = dict(spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang").collect())
    assert len(rows) == len(known)
    held = [r for r in rows if r.held_out]
    assert {r.doc_id for r in held} == {i for i in known if zlib.crc32(str(i).encode()) % 5 == 0}
    right = np.array([r.lang_pred == known[r.doc_id] for r in held if known[r.doc_id]])
    assert right.mean() > 0.97
    scores = np.array([r.score for r in held if known[r.doc_id]])
    assert ((scores >= 0) & (scores <= 1)).all() and abs(scores.mean() - right.mean()) < 0.05


def test_languages_of_odd_texts(make_docs):
    rows = [(i, "the cat and the dog " * 3, "en", "a") for i in range(30)] + [(100 + i, "der Hund und die Katze " * 3, "de", "a") for i in range(30)]
    rows += [(200, None, "en", "a"), (201, "", None, "a"), (202, "12 34 %%", "de", "a"), (None, "und der Hund", None, None), (203, "the dog", None, None)]
    docs = make_docs(rows)
    got = {r.doc_id: r.lang_pred for r in identify_languages(docs.withColumnRenamed("source", "found")).collect()}
    assert [got[i] for i in (200, 201, 202, None, 203, 3, 103)] == ["und", "und", "und", "de", "en", "en", "de"]
    assert keep_identified(docs).count() == 62
    assert has_letter("12 é") and not has_letter("12 ²")
    unlabelled = make_docs([(1, "some text", None, None)])
    assert [r.lang_pred for r in identify_languages(unlabelled).collect()] == ["und"]
    assert keep_identified(unlabelled).count() == 1
    assert identify_languages(make_docs([])).count() == 0


def test_texts_without_letters_go_without_labels_too(make_docs):
    docs = make_docs([(1, "some text", None, None), (2, None, None, None), (3, "12 34", None, None), (4, "", None, None)])
    assert [r.doc_id for r in keep_identified(docs).collect()] == [1]


def test_the_predicted_language_decides_what_stays(make_docs):
    # Made-up texts in two languages; the last ones have no label, or the letters of both.
    en, de = "the cat sat on the mat and there it was", "der hund saß auf der matte und da war er"
    rows = [(i, (en, de)[i % 2] + f" {i}", ("en", "de")[i % 2], "a") for i in range(60)]
    docs = make_docs([*rows, (100, en, None, "a"), (101, de, None, "a"), (102, "12", "en", "a")])
    stays = {(r.doc_id, r.lang) for r in keep_identified(docs, languages=["de"]).collect()}
    assert stays == {(i, "de") for i in [*range(1, 60, 2), 101]}
    assert {r.lang for r in keep_identified(docs).where("doc_id in (100, 101)").collect()} == {"en", "de"}
    assert keep_identified(docs, least_score=1.1).count() == 0
    assert keep_identified(make_docs([(1, "text", None, "a")]), languages=["en"]).count() == 0


def test_every_language_is_learned(make_docs):
    # Made-up languages, each with letters of its own; the last has a single document.
    def text(k):
        return " ".join(chr(0x4E00 + 20 * k + i % 20) * 2 for i in range(40))

    rows = [(1000 * k + i, text(k), f"l{k:03}", "a") for k in range(230) for i in range(12 if k < 229 else 1)]
    rows[-1] = (next(i for i in range(10**6, 10**7) if zlib.crc32(str(i).encode()) % 5), *rows[-1][1:])
    got = identify_languages(make_docs(rows)).collect()
    known = {r[0]: r[2] for r in rows}
    assert [r.doc_id for r in got if r.lang_pred != known[r.doc_id]] == []


def exact_neighbours(vectors, every, k):
    ids, matrix = np.array(sorted(vectors)), np.array([vectors[i] for i in sorted(vectors)], dtype=float)
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    found = {}
    for row in np.flatnonzero(ids % every == 0):
        scores = np.round(matrix @ matrix[row], 12)
        best = [i for i in np.lexsort((ids, -scores)) if i != row][:k]
        found[int(ids[row])] = [(int(ids[i]), scores[i]) for i in best]
    return found


def test_recall_of_nearest_embeddings(spark, sf01):
    table = spark.read.parquet(f"{sf01}/embeddings.parquet").select("vec_id", "embedding").collect()
    want = exact_neighbours(dict(table), 50, 5)
    got = nearest_embeddings(spark, sf01).collect()
    hits = sum((r.query_id, r.vec_id) in {(q, v) for q, best in want.items() for v, _ in best} for r in got)
    assert len(got) == 5 * len(want)
    assert hits >= 0.9 * len(got)


def test_neighbours_of_odd_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = {i: rng.standard_normal(8).tolist() for i in range(1, 60)}
    vectors |= {i: [1.0, 2.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0] for i in range(60, 90)}  # ties
    odd = [(100, None), (101, []), (102, [0.0] * 8), (103, [float("nan")] * 8), (104, [None] + [1.0] * 7), (105, [float("inf")] * 8), (None, [1.0] * 8), (110, [1.0, 2.0])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    want = exact_neighbours({i: np.float32(v) for i, v in vectors.items()}, 10, 5)
    got = {}
    for r in nearest_vectors(table, 10, block_rows=40, block_queries=4).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, pytest.approx(r.score)))
    assert got.keys() == want.keys()
    assert got[60] == want[60] and got[80] == want[80]
    assert sum(len(set(i for i, _ in got[q]) & set(i for i, _ in want[q])) for q in want) >= 0.9 * 5 * len(want)
    few = spark.createDataFrame([(10, [1.0, 0.0]), (11, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert [(r.query_id, r.rank, r.vec_id) for r in nearest_vectors(few, 10).collect()] == [(10, 1, 11)]
    assert nearest_vectors(few.limit(0), 10).count() == 0
    repeated = nearest_vectors(few.union(few.where("vec_id = 10")), 10).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in repeated] == [(10, 1, 10), (10, 1, 10), (10, 2, 11), (10, 2, 11)]
