"""Token ids of whole texts, and exact token counts of very long ones.

Byte-level BPE splits a text into words before it merges bytes, and a space followed by
another character that isn't white space always begins a new word. So a text may be cut
there without changing a single id. :class:`TextEncoder` uses this to encode each distinct
word once; :func:`count_long_text` uses the tokenizer's own word boundaries to splice
overlapping chunks.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventmill.llm.common import in_parts, read_table

_WORD_START = re.compile(r"(?= \S)")
#: How a piece begins that no text may be cut before: its space belongs to a run of white space.
_NO_WORD_START = re.compile(r" (?!\S)")
_ID = np.dtype("<u4")
#: How byte-level BPE splits text into words before it merges bytes.
_WORDS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Latin words, which every Unicode version splits alike.
_LATIN = re.compile("[ ]?[!-~\u00A1-\u024F]+")


def merging_encoder(tokenizer: Tokenizer, model: dict) -> Callable[[str], list[int]] | None:
    """A faster encoder with the tokenizer's ids for Latin words, or None if they may differ.

    It merges any two neighbours that make up a token, the token with the smallest id first. The
    tokenizer merges by a list of pairs. Both agree if the list is in the order of ids and the
    tokenizer encodes each token's own text as just that token: bytes that end up as two
    neighbours would do so in the token's text alone too, and there only the listed pair does.
    """
    if model["type"] != "BPE" or any(model.get(k) for k in ("dropout", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix")):
        return None
    # Printable bytes stand for themselves in the vocabulary, the others for U+0100 and on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    pairs = ("".join(pair if isinstance(pair, list) else pair.split(" ")) for pair in model["merges"])
    merged = [model["vocab"][token] for token in pairs]
    tokens = {t: i for t, i in model["vocab"].items() if all(c in byte for c in t) and (len(t) == 1 or i >= merged[0])}
    if merged != sorted(set(merged)) or len(tokens) != len(merged) + 256:
        return None
    if any([t.id for t in tokenizer.model.tokenize(token)] != [i] for token, i in tokens.items()):
        return None
    ranks = {bytes(byte[c] for c in token): i for token, i in tokens.items()}
    return tiktoken.Encoding("words", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class TextEncoder:
    """Ids as the tokenizer's default encoding gives them, without begin and end tokens.

    Ids come as bytes: little-endian unsigned 32-bit integers, one after the other.
    """

    #: Words kept at once, and the longest one that is kept.
    CACHED_WORDS, CACHED_CHARS = 600_000, 48

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        parts = json.loads(self.tokenizer.to_str())
        before = parts["pre_tokenizer"] or {}
        self.specials = [t["content"] for t in parts["added_tokens"]]
        #: Whether a text may be cut before a space as this module's docstring says.
        self.cuts_at_spaces = (
            before.get("type") == "ByteLevel"
            and before["use_regex"]
            and not before["add_prefix_space"]
            and parts["normalizer"] is None
            and any(t["special"] and not (t["lstrip"] or t["rstrip"] or t["single_word"]) for t in parts["added_tokens"])
        )
        if self.cuts_at_spaces:
            self.separator = next(t for t in parts["added_tokens"] if t["special"])
            self.merge = merging_encoder(self.tokenizer, parts["model"])
        self.words: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.cuts_at_spaces:
            return [self._whole(t) for t in texts]
        if len(self.words) > self.CACHED_WORDS:
            self.words.clear()
        known = self.words.get
        words, ids, unseen = [], [], {}
        for text in texts:
            # Each word but the first keeps the space before it.
            own = [text] if "\0" in text else text.replace(" ", "\0 ").split("\0")
            found = list(map(known, own))
            if None in found:
                new = _missing(own, found)
                if any(map(_NO_WORD_START.match, new)):
                    own = _WORD_START.split(text)
                    found = list(map(known, own))
                    new = _missing(own, found)
                unseen.update(dict.fromkeys(new))
            words.append(own)
            ids.append(found)
        self._learn(unseen)
        for own, found in zip(words, ids):
            if None in found:
                for i, part in enumerate(found):
                    if part is None:
                        found[i] = unseen[own[i]]
        return [b"".join(found) for found in ids]

    def _learn(self, unseen: dict[str, bytes | None]) -> None:
        """Fill in the ids of ``unseen`` words, those that aren't Latin many to a call with a special token between them."""
        plain = []
        for word in unseen:
            if len(word) > 1_000 or any(s in word for s in self.specials):
                unseen[word] = self._whole(word)
            elif self.merge and _LATIN.fullmatch(word):
                unseen[word] = array("I", self.merge(word)).tobytes()
            else:
                plain.append(word)
        mark, width = self.separator, _ID.itemsize
        for at in range(0, len(plain), 2_000):
            some = plain[at : at + 2_000]
            joined = np.frombuffer(self._whole(mark["content"].join(some)), dtype=_ID)
            raw, start = joined.tobytes(), 0
            ends = [*np.flatnonzero(joined == mark["id"]).tolist(), len(joined)]
            for word, end in zip(some, ends, strict=True):
                unseen[word] = raw[start * width : end * width]
                start = end + 1
        # `encode` trusts a cut at every space if all pieces are kept ones, so only words may be kept.
        self.words.update((w, v) for w, v in unseen.items() if len(w) <= self.CACHED_CHARS and not _NO_WORD_START.match(w))

    def _whole(self, text: str) -> bytes:
        encoded = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        return np.array(encoded.ids, dtype=_ID).tobytes()


def _missing(words: list[str], found: list[bytes | None]) -> list[str]:
    return [w for w, part in zip(words, found) if part is None]


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each Python worker, which keeps its words from task to task."""
    return TextEncoder(path)


def _encode_chunk(tokenizer: Tokenizer, text: str, begin: int, end: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Where words start in ``text[begin:end]`` (offsets in ``text``), the tokens before each, and all tokens."""
    encoded = tokenizer.encode(text[begin:end], add_special_tokens=False)
    words = np.array([-1 if w is None else w for w in encoded.word_ids], dtype=np.int64)
    starts = np.fromiter((s for s, _ in encoded.offsets), dtype=np.int64, count=len(words)) + begin
    first = np.ones(len(words), dtype=bool)
    first[1:] = (words[1:] != words[:-1]) | (words[1:] < 0)
    return starts[first], np.flatnonzero(first), len(words)


def count_long_text(encoder: TextEncoder, text: str, chunk: int = 32_768, overlap: int = 512) -> int:
    """Tokens of ``text``, encoded in chunks that overlap.

    A chunk's encoding is right up to shortly before its end, as a word's tokens depend on
    the word and the two characters after it. The next chunk may begin inside a word and be
    wrong at first, but where it begins a word at the same offset as the chunk before, both
    are right from there on. The count is spliced at such an offset. If the overlap has none,
    the next chunk starts further back and reaches further on; at worst it starts where the
    chunk before is known to be right.
    """
    # A special token cut off at the end of a chunk would be read as ordinary text.
    margin = max([0, *map(len, encoder.specials)]) + 2
    right_from, end, total, width = 0, min(chunk, len(text)), 0, overlap
    starts, before, n = _encode_chunk(encoder.tokenizer, text, 0, end)
    done = 0  # tokens of the current chunk that are counted already, or belong to no word of its own
    while end < len(text):
        begin = max(right_from, end - width)
        reach = min(len(text), end + max(chunk, width))
        next_starts, next_before, next_n = _encode_chunk(encoder.tokenizer, text, begin, reach)
        _, i, j = np.intersect1d(starts, next_starts, return_indices=True)
        fit = np.flatnonzero((starts[i] <= end - margin) & (starts[i] >= right_from))
        if not len(fit):
            width *= 2
            continue
        at = fit[-1]
        total += int(before[i[at]]) - done
        right_from, done = int(starts[i[at]]), int(next_before[j[at]])
        starts, before, n, end = next_starts, next_before, next_n, reach
    return total + n - done


def count_tokens(docs: DataFrame, tokenizer_path: str, chunk: int = 32_768) -> DataFrame:
    """``docs`` (doc_id, text) with the number of tokens of each whole text.

    Returns ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``, one row for each row of
    ``docs``, repeated ones too. A null text counts as empty: no bytes, no tokens. Other
    columns of ``docs`` are ignored. Texts of over ``chunk`` characters are counted in
    overlapping chunks, so no task holds the encoding of a whole huge text.
    """

    def count(batches):
        encoder = text_encoder(tokenizer_path)
        for batch in in_parts(batches):
            texts = batch.column("text").to_pylist()
            counts = np.zeros(len(texts), dtype=np.int64)
            long = [i for i, t in enumerate(texts) if len(t) > chunk and encoder.cuts_at_spaces]
            for i in long:
                counts[i] = count_long_text(encoder, texts[i], chunk)
                texts[i] = ""
            counts += np.array([len(ids) // _ID.itemsize for ids in encoder.encode(texts)], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts)], ["doc_id", "n_bytes", "n_tokens"]
            )

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None, limit: int = 512) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds ``limit`` tokens."""
    counts = count_tokens(read_table(spark, sf_dir, "documents"), tokenizer_path or default_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that the environment variable TOKENIZER_DIR names."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
