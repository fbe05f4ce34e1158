"""What corpus filters remove, repeat and lose under every order in which they can run."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.llm.common import in_parts, read_table, stored

#: The filters that documents are judged by: too few words (A), too repetitive (B), too many
#: capitals (C), markup characters (D), the same text as an earlier document (E).
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
MARKUP = b"#$%&*|"

AUDIT_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def removal_steps(filters: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders of some filters, and the step at which each order removes each kind of document.

    A kind is the set of filters that a document fails, as a bit mask. The step is the least place
    in the order of any of them: the min-plus product of the kinds (0 for a failed filter, else
    infinity) and the places (each order's inverse permutation). Documents that fail none get the
    step after the last.
    """
    orders = np.array(list(permutations(range(filters))))
    places = np.argsort(orders, axis=1)
    failed = np.arange(1 << filters)[:, None] >> np.arange(filters) & 1
    cost = np.where(failed == 1, 0, filters)
    return orders, np.minimum((cost[:, None, :] + places).min(axis=2), filters)


def audit_parts(batches: Iterator[pd.DataFrame], filters: str = FILTERS) -> Iterator[pd.DataFrame]:
    """One row for each part, order and step, from each part's counts of documents of each kind."""
    orders, steps = removal_steps(len(filters))
    kinds = np.arange(1 << len(filters))
    names = np.array(["".join(filters[f] for f in order) for order in orders])
    removes_at = steps[:, :, None] == np.arange(len(filters))
    for batch in batches:
        for part, counts in zip(batch["part"], batch["counts"]):
            weights = np.zeros((3, len(kinds)), dtype=np.int64)
            for row in counts:
                weights[:, row["failed"]] = row["n"], row["good"], row["toxic"]
            removed, good, toxic = np.tensordot(weights, removes_at, 1)
            fails = np.array([weights[0][kinds >> f & 1 == 1].sum() for f in range(len(filters))])
            overall = np.bincount(orders.ravel(), removed.ravel()).astype(np.int64)
            yield pd.DataFrame(
                {
                    "part": part,
                    "filter_order": np.repeat(names, len(filters)),
                    "step": np.tile(np.arange(1, len(filters) + 1), len(orders)),
                    "kept": (weights[0].sum() - removed.cumsum(axis=1)).ravel(),
                    "removed": removed.ravel(),
                    "redundant": (fails[orders] - removed).ravel(),
                    "unique_fails": weights[0][1 << orders].ravel(),
                    "good_lost": good.ravel(),
                    "toxic_lost": toxic.ravel(),
                    "shapley": overall[orders].ravel(),
                }
            )


def _judged(docs: DataFrame) -> DataFrame:
    """Each document with a digest of its text and the filters that the text alone fails."""

    def judge(batches):
        for batch in in_parts(batches):
            failed, digests = [], []
            for text in batch.column("text").to_pylist():
                raw = (text or "").encode()
                words = raw.split()
                fails = (
                    len(words) < 50,
                    100 * len(set(words)) < 65 * len(words),
                    100 * (len(raw) - len(raw.translate(None, CAPITALS))) > 5 * len(text or ""),
                    len(raw.translate(None, MARKUP)) < len(raw),
                )
                failed.append(sum(1 << i for i, fail in enumerate(fails) if fail))
                digests.append(hashlib.sha256(raw).digest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(failed, pa.int32()), pa.array(digests, pa.binary())],
                ["doc_id", "part", "failed", "digest"],
            )

    part = F.coalesce(F.col("source").cast("string"), F.lit(""))
    chosen = docs.select(F.col("doc_id").cast("long"), part.alias("part"), "text")
    return chosen.mapInArrow(judge, "doc_id long, part string, failed int, digest binary")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How five filters share their work on ``docs`` (doc_id, source, text), in all 120 orders.

    A document fails A with under 50 words, B if fewer than 65 % of its words are distinct, C if
    over 5 % of its characters are capitals A-Z, D if it holds any of ``#$%&*|``, and E if a document
    with a smaller doc_id has the same text. Words are what ASCII white space separates.

    Returns, for each source (``part``; null: empty), order and step, how many documents are left
    (``kept``), go at this step (``removed``), fail its filter but went earlier (``redundant``) or fail
    no other filter (``unique_fails``), how many that go are good or toxic by ``labels`` (doc_id,
    quality, toxic), and what the filter removes over all orders together (``shapley``).

    A null text is an empty one. Of equal texts exactly one row doesn't fail E: that with the
    smallest doc_id, or any of the rows that repeat it; rows without one come last. Documents without
    labels are neither good nor toxic, and one with several is both if any of them says so. No
    documents give no rows. Other columns are ignored.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.max((F.col("quality") == 1).cast("int")), F.lit(0)).alias("good"),
        F.coalesce(F.max((F.col("toxic") == 1).cast("int")), F.lit(0)).alias("toxic"),
    )
    judged = stored(_judged(docs).join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]), "judged")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "part", "failed", "good", "toxic"))
    firsts = judged.groupBy("digest").agg(first.alias("first")).select("first.*")

    # Every document counts as a copy; then the first of each text is moved to where it belongs.
    def counted(rows: DataFrame, failed, sign: int) -> DataFrame:
        return rows.select(
            "part", failed.alias("failed"), F.lit(sign).alias("n"), (sign * F.col("good")).alias("good"), (sign * F.col("toxic")).alias("toxic")
        )

    as_copy = F.col("failed").bitwiseOR(COPY)
    counts = counted(judged, as_copy, 1).union(counted(firsts, as_copy, -1)).union(counted(firsts, F.col("failed"), 1))
    counts = counts.groupBy("part", "failed").agg(*(F.sum(c).alias(c) for c in ("n", "good", "toxic")))
    # At most 32 kinds of documents for each part.
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("counts"))
    return parts.mapInPandas(audit_parts, AUDIT_SCHEMA)


def document_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The interaction of the filters over all documents, by source."""
    return audit_filters(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
