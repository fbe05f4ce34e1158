"""Groups of near-duplicate texts: banded MinHash candidates, Bayesian pruning, exact verification."""

from __future__ import annotations

import hashlib
import math
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.llm.common import in_parts, read_table, stored
from eventmill.llm.shingles import VALUES, ShingleHasher, bands, first_shared, signature, similar
from eventmill.operators.joins import salted_left_join

#: Links need this share of common shingles, in percent.
PERCENT = 75
#: Signature values compared at a time, and the probability of a link at which a pair is given up.
STEP, MISS = 32, 1e-5
#: Buckets of more members are compared in blocks of half this size.
BLOCK = 2_000


@lru_cache
def least_matches(percent: int = PERCENT, miss: float = MISS) -> dict[int, int]:
    """For each number of compared values the matches that a pair needs to stay a candidate.

    If all similarities are equally likely beforehand, then after m matches in n values the
    similarity is at least t with the probability that n + 1 draws of chance t succeed at most m
    times.
    """
    needed, t = {}, percent / 100
    for n in range(STEP, VALUES + 1, STEP):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        needed[n] = m
    return needed


def likely(values: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Which of the pairs (rows ``one`` and ``other`` of ``values``) may be links, compared batch by batch."""
    left, matches = np.arange(len(one)), np.zeros(len(one), dtype=np.int32)
    for n, needed in least_matches().items():
        part = slice(n - STEP, n)
        matches = matches + (values[one[left], part] == values[other[left], part]).sum(axis=1)
        left, matches = left[matches >= needed], matches[matches >= needed]
    return left


def _matrix(signatures) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), dtype=np.uint16).reshape(-1, VALUES)


def sketch(docs: DataFrame) -> DataFrame:
    """Each text's number of distinct shingles, a hash of their set, its signature and bands."""

    def sketches(batches):
        hasher = ShingleHasher()
        for batch in in_parts(batches):
            sets = (hasher.distinct(t) for t in batch.column("text").to_pylist())
            found = [(len(s), hashlib.blake2b(s, digest_size=16).digest(), signature(s)) for s in sets]
            sizes, hashes, signatures = zip(*found) if found else ([], [], [])
            keys = bands(np.array(signatures, dtype=np.uint16).reshape(-1, VALUES))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(hashes, pa.binary()),
                    pa.array([s.tobytes() for s in signatures], pa.binary()),
                    pa.array(list(keys), pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_hash", "signature", "bands"],
            )

    schema = "doc_id long, n_shingles long, set_hash binary, signature binary, bands array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketches, schema)


def connected_components(links: DataFrame) -> DataFrame:
    """For each ``a`` and ``b`` of ``links`` the smallest id that links lead to: ``id``, ``component``.

    Every round ties each id's larger neighbours, then its smaller ones, to the smallest. This
    roughly halves the way to a component's smallest id, and ends when every id is tied to it.
    The links of an id that many others are tied to are spread over several tasks.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = salted_left_join(both.where("v > u"), least, "u", ["v"]).select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = salted_left_join(large, least, "u", ["v"])
        edges = small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            small.select("u", F.col("m").alias("v"))
        )
        edges = stored(edges.distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = state


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets are similar enough."""

    def verify(batches):
        hasher, last = ShingleHasher(), (None, None)
        for batch in in_parts(batches, "text_b"):
            a, b, one, other = (batch.column(c).to_pylist() for c in ("a", "b", "text_a", "text_b"))
            keep = []
            for i in range(len(a)):
                if one[i] != last[0]:  # pairs of one text come together
                    last = one[i], hasher.distinct(one[i])
                keep.append(similar(last[1], hasher.distinct(other[i]), PERCENT))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    other = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(other, "b").join(one, "a").select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")


def _first_pairs(members: DataFrame, signatures: DataFrame) -> DataFrame:
    """Each document with the one that most of its buckets have as their smallest, if a link is likely."""

    @F.pandas_udf("boolean")
    def may_link(one: pd.Series, other: pd.Series) -> pd.Series:
        n, keep = len(one), np.zeros(len(one), dtype=bool)
        keep[likely(_matrix([*one, *other]), np.arange(n), np.arange(n, 2 * n))] = True
        return pd.Series(keep)

    shared = members.where("doc_id != smallest").groupBy("doc_id", "smallest").count()
    best = shared.groupBy("doc_id").agg(F.max(F.struct("count", F.bitwise_not("smallest").alias("id"))).alias("best"))
    pairs = best.select(F.bitwise_not("best.id").alias("a"), F.col("doc_id").alias("b"))
    one = signatures.select(F.col("doc_id").alias("a"), F.col("signature").alias("one"))
    other = signatures.select(F.col("doc_id").alias("b"), F.col("signature").alias("other"))
    return pairs.join(one, "a").join(other, "b").where(may_link("one", "other")).select("a", "b")


def _short_sets(texts: DataFrame) -> DataFrame:
    """The shingle sets of ``texts``, cut to 32 bits a shingle."""

    def shorten(batches):
        hasher = ShingleHasher()
        for batch in in_parts(batches):
            sets = [(hasher.distinct(t) >> np.uint64(32)).astype(np.uint32) for t in batch.column("text").to_pylist()]
            short = pa.array([np.unique(s).tobytes() for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), short], ["doc_id", "shingles"])

    return texts.mapInArrow(shorten, "doc_id long, shingles binary")


def _open_pairs(members: DataFrame, components: DataFrame, signatures: DataFrame, texts: DataFrame) -> DataFrame:
    """Likely links between different components that share a bucket.

    Documents of a bucket are compared in one task: by their signatures, then by their sets of
    shortened shingles, of which a few may coincide by chance. Large buckets are dealt to
    blocks, and each two blocks are compared in a task of their own.
    """
    named = members.join(components, members["doc_id"] == components["id"], "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    mixed = named.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n")
    )
    mixed = stored(named.join(mixed.where("low < high").drop("low", "high"), "bucket"), "open-buckets")
    groups = max(1, math.ceil(mixed.count() / 5_000))
    blocks = F.ceil(F.col("n") / (BLOCK // 2)).cast("int")
    block = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    others = F.filter(F.sequence(F.lit(0), blocks - 1), lambda i: i != block)
    large = F.col("n") > BLOCK
    group = F.when(large, F.xxhash64("bucket", F.least("other", block), F.greatest("other", block))).otherwise(
        F.pmod("bucket", F.lit(groups))
    )
    dealt = mixed.select("*", F.explode(F.when(large, others).otherwise(F.array(F.lit(0)))).alias("other"))
    dealt = dealt.select(group.alias("group"), "bucket", "doc_id", "component")
    dealt = dealt.join(signatures.join(_short_sets(texts), "doc_id"), "doc_id")

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bucket", kind="stable")
        values, sets = _matrix(pdf["signature"]), [np.frombuffer(x, dtype=np.uint32) for x in pdf["shingles"]]
        ids, component, bucket = (pdf[c].to_numpy() for c in ("doc_id", "component", "bucket"))
        ends = np.searchsorted(bucket, bucket, side="right")
        keep: list[tuple] = []
        at, distance = np.arange(len(pdf)), 1
        # Each row with the one that follows it at some distance in its bucket.
        while len(at := at[at + distance < ends[at]]):
            one = at[component[at] != component[at + distance]]
            one = one[likely(values, one, one + distance)]
            # Of the buckets that two documents share, the first band's is the one to settle the pair.
            one = one[first_shared(values[one], values[one + distance]) == bucket[one]]
            keep += [(ids[i], ids[i + distance]) for i in one if similar(sets[i], sets[i + distance], PERCENT - 1)]
            distance += 1
        found = np.sort(np.array(keep, dtype=np.int64).reshape(-1, 2), axis=1)
        return pd.DataFrame(found, columns=["a", "b"])

    compared = dealt.groupBy("group").applyInPandas(compare, "a long, b long")
    return compared.distinct()


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of each document among those linked by similar texts.

    Texts are split at ASCII white space, with A-Z in lower case. Two documents are linked if
    their sets of five-word shingles share at least 75 % of their union; a text with fewer words is
    one shingle, and one without words links with nothing.

    Documents with the same set count once. Those that share a band of their MinHash
    signatures are candidates. Their signatures are compared in batches until a link has become too
    unlikely, and the rest by their full sets. This happens in two rounds: first each
    document with one other, then all candidates that the first links leave in different groups.

    Returns one row for each row of ``docs`` (doc_id, text): ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest linked doc_id, its own included) and ``kept`` (whether that is
    its own). Repeated rows get the same result; if a doc_id has several texts, their links
    count for each other. Rows without one are linked with nothing and kept. Other columns of
    ``docs`` are ignored.
    """
    sketches = stored(sketch(docs), "sketches")
    linkable = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = linkable.groupBy("set_hash").agg(F.min(F.struct("doc_id", "signature", "bands")).alias("first"))
    classes = stored(classes.select("set_hash", "first.*"), "classes")
    signatures = classes.select("doc_id", "signature")

    entries = classes.select("doc_id", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.min("doc_id").alias("smallest"), F.count("*").alias("n")).where("n > 1")
    members = stored(entries.join(shared.drop("n"), "bucket"), "buckets")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    texts = stored(texts, "candidates")

    links = stored(_verified(_first_pairs(members, signatures), texts), "links")
    components = connected_components(links)
    more = stored(_verified(_open_pairs(members, components, signatures, texts), texts), "links")
    if not more.isEmpty():
        components = connected_components(components.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))

    named = classes.join(components, classes["doc_id"] == components["id"], "left").select(
        "set_hash", F.coalesce("component", "doc_id").alias("component_id")
    )
    found = linkable.select("doc_id", "n_shingles", "set_hash").join(named, "set_hash")
    alone = sketches.where("n_shingles = 0 or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    found = found.select("doc_id", "n_shingles", "component_id").union(alone)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay: of each group the document with the smallest doc_id."""
    decided = find_near_duplicates(docs).groupBy("doc_id").agg(F.max("kept").alias("kept"))
    gone = decided.where("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return find_near_duplicates(read_table(spark, sf_dir, "documents"))
