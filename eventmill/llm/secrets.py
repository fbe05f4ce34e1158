"""Search for credentials in texts, through an index of the trigrams that the rules need."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from re import _constants as op
from re import _parser as regex_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.llm.common import count_of_kind, in_parts, joined_spans, read_table


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=6,
        group=2,
        any_case=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=20),
    # The same as runs of any length of which those under 24 are dropped, but faster.
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
#: Published formats of credentials that the base rules miss.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJhbGciOi[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    SecretRule("repo_token", r"github_pat_[A-Za-z0-9_]{22,}"),
    SecretRule("chat_hook", r"hooks\.slack\.com/services/[A-Za-z0-9/]{20,}"),
)

#: A Boolean trigram query: a trigram, ("and" | "or", parts), or None if it can't exclude any text.
Query = int | tuple[str, tuple] | None


def trigram_query(rule: SecretRule) -> Query:
    """What a text must contain for ``rule`` to match, in trigrams of lower-case ASCII."""
    return _of_sequence(regex_parser.parse(rule.pattern))


def _of_sequence(items) -> Query:
    parts, literal = [], bytearray()

    def end_literal():
        parts.extend(a << 16 | b << 8 | c for a, b, c in zip(literal, literal[1:], literal[2:]))
        literal.clear()

    for kind, value in items:
        if kind is op.LITERAL and value < 128:
            literal += chr(value).lower().encode()
            continue
        end_literal()
        if kind is op.SUBPATTERN:
            parts.append(_of_sequence(value[-1]))
        elif kind is op.BRANCH:
            branches = [_of_sequence(branch) for branch in value[1]]
            parts.append(None if None in branches else ("or", tuple(branches)))
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
            parts.append(_of_sequence(value[-1]))
    end_literal()
    parts = [p for p in parts if p is not None]
    return ("and", tuple(parts)) if parts else None


def _trigrams(query: Query) -> set[int]:
    if isinstance(query, tuple):
        return set().union(*map(_trigrams, query[1]))
    return {query} - {None}


class TrigramIndex:
    """Postings of the wanted trigrams over a few texts: for each trigram, the texts that hold it."""

    def __init__(self, texts: list[str], wanted: np.ndarray):
        raw = [t.encode("utf-8", "surrogatepass").lower() for t in texts]
        text = np.frombuffer(b"\0\0".join(raw), dtype=np.uint8).astype(np.uint32)
        codes = text[:-2] << 16 | text[1:-1] << 8 | text[2:]
        at = np.flatnonzero(wanted[codes])
        ends = np.cumsum([len(r) + 2 for r in raw])
        pairs = np.unique(codes[at].astype(np.int64) << 32 | np.searchsorted(ends, at, side="right"))
        trigrams, starts = np.unique(pairs >> 32, return_index=True)
        self.everything = np.arange(len(texts))
        self.postings = dict(zip(trigrams.tolist(), np.split(pairs & 0xFFFFFFFF, starts[1:])))

    def search(self, query: Query) -> np.ndarray:
        """The texts that may match, in order."""
        if query is None:
            return self.everything
        if isinstance(query, int):
            return self.postings.get(query, self.everything[:0])
        found = [self.search(part) for part in query[1]]
        return reduce(np.intersect1d if query[0] == "and" else np.union1d, found)


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = BASE_RULES + FORMAT_RULES) -> DataFrame:
    """``docs`` (doc_id, text) with the secrets of each whole text.

    Each rule's pattern yields a Boolean query on trigrams. Every task indexes its texts, a
    few MB at a time, by the trigrams in these queries; a rule's pattern then runs only on the
    texts that its query finds. A rule without a mandatory trigram runs on all of them.

    Returns ``doc_id`` and ``spans``, an array of (kind, start, end) in code points, by start
    and then by rule. Matches of one rule don't overlap; those of different rules may. A null
    text counts as empty, repeated rows are searched each, and other columns are ignored.
    """
    queries = [trigram_query(rule) for rule in rules]

    def search(batches):
        patterns = [rule.compiled() for rule in rules]
        wanted = np.zeros(1 << 24, dtype=bool)
        wanted[list(set().union(*map(_trigrams, queries)))] = True
        for batch in in_parts(batches):
            texts = batch.column("text").to_pylist()
            spans: list[list[tuple]] = [[] for _ in texts]
            index = TrigramIndex(texts, wanted)
            for no, (rule, pattern, query) in enumerate(zip(rules, patterns, queries)):
                for i in index.search(query):
                    for m in pattern.finditer(texts[i]):
                        if m.end(rule.group) - m.start(rule.group) >= rule.least:
                            spans[i].append((m.start(), no, m.end()))
            found = [[{"kind": rules[no].kind, "start": s, "end": e} for s, no, e in sorted(own)] for own in spans]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "spans"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(search, "doc_id long, spans array<struct<kind string, start int, end int>>")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the base kinds, and all spans."""
    found = find_secrets(read_table(spark, sf_dir, "documents"))
    kinds = [rule.kind for rule in BASE_RULES]
    base = joined_spans(F.filter("spans", lambda s: s["kind"].isin(kinds)))
    return found.select(
        "doc_id",
        *(count_of_kind("spans", kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(base, 256).alias("base_sha256"),
        joined_spans(F.col("spans")).alias("spans"),
    )
