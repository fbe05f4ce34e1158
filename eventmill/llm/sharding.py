"""Cutting a corpus into contiguous shards of nearly equal size in bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmill.llm.common import read_table, stored

#: Bytes that each document takes besides its text.
ROW_BYTES = 8


def running_totals(rows: DataFrame, order: list[str], amounts: list[str], by: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with ``<amount>_before``, the sum of each amount over all earlier rows.

    "Earlier" is by ``order``, within the same value of the ``by`` columns, which must not be
    null. The rows are range-partitioned; each partition's total is summed first, and only
    those totals, one for each partition and group, are added up across partitions. So a
    group that holds most rows is still worked on by many tasks. ``<amount>_total`` is the
    sum over the whole group.
    """
    # Rows that tie in everything else still spread over partitions.
    spread = rows.repartitionByRange(*by, *order, F.monotonically_increasing_id())
    placed = stored(spread.withColumn("part", F.spark_partition_id()), "ranges")
    group, earlier = Window.partitionBy(*by), (Window.unboundedPreceding, -1)
    parts = placed.groupBy(*by, "part").agg(*(F.sum(a).alias(a) for a in amounts))
    parts = parts.select(
        *by,
        "part",
        *(F.coalesce(F.sum(a).over(group.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias(f"{a}_base") for a in amounts),
        *(F.sum(a).over(group).alias(f"{a}_total") for a in amounts),
    )
    within = Window.partitionBy(*by, "part").orderBy(*order).rowsBetween(*earlier)
    summed = placed.withColumns({f"{a}_before": F.coalesce(F.sum(a).over(within), F.lit(0)) for a in amounts})
    summed = summed.join(parts, [*by, "part"])
    return summed.withColumns({f"{a}_before": F.col(f"{a}_before") + F.col(f"{a}_base") for a in amounts}).drop(
        "part", *(f"{a}_base" for a in amounts)
    )


def shard_by_bytes(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` (doc_id, text) in ``shards`` runs of consecutive doc_ids with nearly equal bytes.

    The corpus is cut where the running size passes each multiple of the mean, so a shard
    misses the mean by at most one document. Returns ``doc_id``, ``size`` (UTF-8 bytes of the
    text plus 8), ``text_crc32``, ``shard`` (from 0) and ``slot`` (the place in the shard,
    without gaps from 0). A null text has no bytes. Null ids come first, and repeated rows
    take a slot each. Other columns of ``docs`` are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(ROW_BYTES).cast("long")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit(1).cast("long").alias("row"),
    )
    placed = running_totals(rows, ["doc_id", "text_crc32", "size"], ["size", "row"])
    # A document goes where its middle lies.
    shard = F.expr(f"least((2 * size_before + size) * {shards} div (2 * size_total), {shards - 1})").cast("int")
    placed = placed.withColumn("shard", shard)
    first = placed.groupBy("shard").agg(F.min("row_before").alias("first"))
    # One row for each shard.
    placed = placed.join(F.broadcast(first), "shard")
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("row_before") - F.col("first")).alias("slot"))


def sharded_documents(spark: SparkSession, sf_dir: str, shards: int = 24) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    placed = shard_by_bytes(read_table(spark, sf_dir, "documents"), shards)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


SHARDED_DOCUMENTS_SQL = """
WITH sized AS (
  SELECT doc_id, strlen(coalesce(text, '')) + 8 AS size FROM documents
), placed AS (
  SELECT doc_id, size, sum(size) OVER () AS total,
         sum(size) OVER (ORDER BY doc_id NULLS FIRST) - size AS before
  FROM sized
), sharded AS (
  SELECT doc_id, size, CAST(least((2 * before + size) * 24 // (2 * total), 23) AS INT) AS shard FROM placed
)
SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id NULLS FIRST) - 1 AS slot
FROM sharded
"""
