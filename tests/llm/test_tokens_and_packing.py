"""Counts and packed ids equal those of the tokenizer's own encoding of each whole text."""

from __future__ import annotations

import json
import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from eventmill.llm.packing import pack_documents, packed_documents, with_checksums
from eventmill.llm.tokens import TextEncoder, count_long_text, count_tokens, document_token_counts, merging_encoder

# Made-up texts that try every way in which words, spaces and special strings can meet.
ODD_TEXTS = [
    "",
    " ",
    "   ",
    "one",
    " one",
    "one ",
    "a  b   c\n d \n\n e\t f",
    "tabs\tand hard　spaces   lines \x1c end",
    "it's we'll I'd 'tis x'",
    "stop<|endoftext|> go <|endoftext|>\n<|endoftext|",
    "nul \0 byte",
    "Größe école 漢字かな 😀😀 é",
    "x" * 3000,
    "12345 67,890.12 $%&/ ((()))",
]


@pytest.fixture(scope="module")
def library(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def random_text(rng, size):
    return "".join(rng.choice(["the", " ", " of", "\n", "  ", "é", "<|endoftext|>", "漢", "'s", "42", "."]) for _ in range(size))


def test_cached_words_give_the_library_ids(tokenizer_path, library):
    rng = random.Random(5)
    encoder = TextEncoder(tokenizer_path)
    texts = ODD_TEXTS + [random_text(rng, 60) for _ in range(400)]
    for _ in range(2):  # the second time from the cache
        for text, ids in zip(texts, encoder.encode(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == library(text), text


@pytest.mark.parametrize("first,then", [(" \u00a0 b", "a \u00a0 \u00a0 b"), (" ", "a    b"), (" \u00a0b", "a  \u00a0b")])
def test_white_space_read_before_changes_no_ids(tokenizer_path, library, first, then):
    encoder = TextEncoder(tokenizer_path)
    encoder.encode(["a", " b", first])
    assert np.frombuffer(encoder.encode([then])[0], "<u4").tolist() == library(then)


@pytest.mark.parametrize("chunk,overlap", [(40, 8), (64, 2), (200, 32)])
def test_spliced_chunks_count_like_the_whole_text(tokenizer_path, library, chunk, overlap):
    rng = random.Random(chunk)
    encoder = TextEncoder(tokenizer_path)
    texts = [random_text(rng, 300) for _ in range(40)] + ["word " * 400, "y" * 1500, " " * 900, ODD_TEXTS[12] + " end"]
    for text in texts:
        assert count_long_text(encoder, text, chunk, overlap) == len(library(text))


def test_counts_of_documents(make_docs, tokenizer_path, library):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(99, None), (None, "no id"), (3, "one")]
    got = count_tokens(make_docs(rows).withColumnRenamed("n_chars", "n_tokens"), tokenizer_path, chunk=1000).collect()
    want = [(i, len((t or "").encode()), len(library(t or ""))) for i, t in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert count_tokens(make_docs([]), tokenizer_path).count() == 0


def check_pieces(pieces, docs, library, length):
    """Every id lies in exactly one piece, and every sequence is filled without gaps."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    assert by_doc.keys() == docs.keys()
    for doc_id, text in docs.items():
        own = sorted(by_doc[doc_id], key=lambda p: p.start)
        want = [*library(text or ""), 0]
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == want
        assert [p.start for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
        assert {p.doc_tokens for p in own} == {len(want)}
    for spans in by_sequence.values():
        at = 0
        for offset, size in sorted(spans):
            assert offset == at
            at += size
        assert at <= length
    return len(by_sequence)


def test_packing_keeps_every_id_once(make_docs, tokenizer_path, library):
    rng = random.Random(1)
    docs = dict(enumerate(ODD_TEXTS + [None] + [random_text(rng, rng.randrange(400)) for _ in range(200)]))
    pieces = pack_documents(make_docs(docs.items(), 5), tokenizer_path, length=128, windows=4, slack=3, merged_tasks=2).collect()
    sequences = check_pieces(pieces, docs, library, 128)
    tokens = sum(p.length for p in pieces)
    assert tokens > 0.97 * 128 * (sequences - 3)
    assert pack_documents(make_docs([]), tokenizer_path).count() == 0


def test_queries_cover_all_documents(spark, sf01, tokenizer_path):
    counts = {r.doc_id: r.n_tokens for r in document_token_counts(spark, sf01).collect()}
    pieces = packed_documents(spark, sf01).collect()
    tokens = defaultdict(int)
    for p in pieces:
        tokens[p.doc_id] += p.length
    assert tokens == {d: n + 1 for d, n in counts.items()}
    assert sum(tokens.values()) > 0.99 * 1024 * len({p.sequence_id for p in pieces})


def test_checksums_are_of_little_endian_ids(make_docs, tokenizer_path, library):
    import zlib

    [row] = with_checksums(pack_documents(make_docs([(1, "a few words")]), tokenizer_path)).collect()
    assert row.ids_crc32 == zlib.crc32(np.array([*library("a few words"), 0], "<u4").tobytes())


def test_ids_of_whole_tables_are_the_tokenizers(sf01, tokenizer_path):
    texts = [t for t in pq.read_table(f"{sf01}/documents.parquet", columns=["text"]).column("text").to_pylist() if t]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    want = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    got = TextEncoder(tokenizer_path).encode(texts)
    assert all(np.array_equal(np.frombuffer(ids, dtype="<u4"), w.ids) for ids, w in zip(got, want))


def test_words_merge_fast_only_if_ids_must_agree(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    model = json.loads(tokenizer.to_str())["model"]
    assert merging_encoder(tokenizer, model)(" isn't") == tokenizer.encode(" isn't", add_special_tokens=False).ids
    assert merging_encoder(tokenizer, model | {"merges": model["merges"][::-1]}) is None
    assert merging_encoder(tokenizer, model | {"ignore_merges": True}) is None
