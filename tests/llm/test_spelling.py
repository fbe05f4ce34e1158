"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from eventmill.llm import spelling
from eventmill.llm.spelling import decompose, group_spellings


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def brute_force(texts):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    n = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(lower)))
    n = {w: c for w, c in n.items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        if best is not None and n[best] >= 2 * n[word]:
            form[word] = best

    def last(word):
        return last(form[word]) if word in form else word

    return {(w, form.get(w), last(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


@pytest.mark.parametrize("frequent", [2, 30])
def test_variants_match_all_pairs(make_docs, monkeypatch, frequent):
    monkeypatch.setattr(spelling, "FREQUENT", frequent)
    rng = random.Random(frequent)
    words = ["".join(rng.choice("abÀé") for _ in range(rng.randint(4, 14))) for _ in range(60)]
    words += ["nation", "nations", "national", "notion", "Option", "aaaaa", "aaaaaa", "aaaaaaa"]
    for word in words[:60]:
        at = rng.randrange(len(word))
        words += [word[:at] + word[at + 1 :], word[:at] + "b" + word[at:], word[:at] + "x" + word[at + 1 :]]
    picks = [w for w in words for _ in range(rng.choice([1, 3, 4, 9, 30, 70]))]
    rng.shuffle(picks)
    texts = [" ".join(picks[i : i + 50]) for i in range(0, len(picks), 50)] + [None, "", "12 34", "ok-ÿ×÷Ω " * 5]
    docs = make_docs(list(enumerate(texts))).selectExpr("*", "1 as word", "2 as n")
    assert {tuple(r) for r in group_spellings(docs).collect()} == brute_force(texts)


def test_no_texts_give_no_words(make_docs):
    assert group_spellings(make_docs([])).count() == 0


def test_grams_end_where_they_are_rare():
    assert decompose("abcdefgh", set()) == [(0, "abc"), (3, "defgh")]
    assert decompose("abcdefgh", {"abc", "abcd"}) == [(0, "abcde"), (5, "fgh")]
    assert decompose("ab", {"ab"}) == [(0, "ab")]
    assert "".join(g for _, g in decompose("abcabcabcab", {"abc"})) == "abcabcabcab"
