"""Exact deduplication of texts, comparing whole contents and not only their digests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.llm.common import free_name, read_table, stored

#: White space that doesn't count when texts are compared.
IGNORED = r"[\x20\x09-\x0D]+"


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def content_of(text: str) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), IGNORED, "")


def _combined(docs: DataFrame, digest: Callable[[Column], Column], salts: int) -> DataFrame:
    """One row for each distinct content: digest, content, keep_id, group_size.

    Copies meet in three steps, so that no task gets all rows of a large group: first within
    each scan task (Spark's partial aggregate), then within salt groups of such tasks, then
    across the salts. Each step groups by the content itself.
    """
    rows = docs.select(
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).alias("chars"),
        content_of("text").alias("content"),
        (F.spark_partition_id() % salts).alias("salt"),
    ).withColumn("digest", digest(F.col("content")))
    merged = rows.groupBy("digest", "content", "chars", "salt").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
    # The complement turns "smallest id" into "largest" without overflow; a null id comes last.
    winner = F.max(F.struct("chars", F.bitwise_not("doc_id").alias("id")))
    return merged.groupBy("digest", "content").agg(
        F.bitwise_not(winner["id"]).alias("keep_id"), F.sum("n").alias("group_size")
    )


def content_groups(
    docs: DataFrame, digest: Callable[[Column], Column] = sha256, salts: int = 32
) -> tuple[DataFrame, list[str]]:
    """The groups of equal contents, and the columns that tell them apart.

    That is the digest alone, unless two contents share one; then it is digest and content.
    """
    groups = _combined(docs, digest, salts)
    slim = stored(groups.drop("content"), "content-groups")
    if slim.groupBy("digest").count().where("count > 1").isEmpty():
        return slim, ["digest"]
    return groups, ["digest", "content"]


def find_exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """For each row of ``docs`` (doc_id, text) the document that stands for its text.

    Texts are equal if they are identical without their white space; a null text counts as
    empty. The row with the most code points in the original text stays, then the one with
    the smallest doc_id (null last). Returns ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``digest``. A row that repeats another's id and text shares its decision and
    counts in the size. Other columns of ``docs`` are ignored.
    """
    groups, keys = content_groups(docs, digest)
    rows = docs.select("doc_id", content_of("text").alias("content")).withColumn("digest", digest(F.col("content")))
    found = rows.select("doc_id", *keys).join(groups, keys)
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one for each distinct text, with all their columns.

    The choice is that of :func:`find_exact_duplicates`; of rows that repeat both id and text
    any one stays.
    """
    groups, keys = content_groups(docs)
    names = {k: free_name(docs, f"own_{k}") for k in keys}
    rows = docs.withColumn(names["digest"], sha256(content_of("text")))
    if "content" in names:
        rows = rows.withColumn(names["content"], content_of("text"))
    # Joining on the id as well spreads a large group's rows over all tasks.
    match = F.lit(True)
    for key, name in names.items():
        match &= rows[name] == groups[key]
    kept = rows.join(groups, match & rows["doc_id"].eqNullSafe(groups["keep_id"]), "left_semi")
    return kept.dropDuplicates(list(names.values())).select(docs.columns)


def exact_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stands for each text of the corpus, with the SHA-256 of the compared text."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents")).withColumnRenamed("digest", "text_sha256")


EXACT_DUPLICATE_DOCUMENTS_SQL = r"""
WITH contents AS (
  SELECT doc_id, length(coalesce(text, '')) AS chars,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id IS NOT DISTINCT FROM first_value(doc_id) OVER best AS kept,
       text_sha256
FROM contents
WINDOW best AS (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id ASC NULLS LAST)
"""
