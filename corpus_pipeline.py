"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns documents again; the
last returns the packed token sequences. The output of every stage is written as Parquet, so
a later stage never repeats an earlier one's work.

Null texts and texts without a letter go at the first stage. Of repeated rows one stays. An
empty table gives no sequences. Extra columns are carried along until the texts are packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventmill.llm.common import read_table, stored
from eventmill.llm.exact_dedup import drop_exact_duplicates
from eventmill.llm.language import keep_identified
from eventmill.llm.mixing import mixed_corpus
from eventmill.llm.near_dedup import drop_near_duplicates
from eventmill.llm.packing import pack_documents
from eventmill.llm.tokens import default_tokenizer


def limit_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """Let the session send at most ``rows`` texts at once to a Python worker, which holds them all in memory."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, rows)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are in no language, and name that of texts without one."""
    limit_batches(spark)
    return keep_identified(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row for each distinct text."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and cut documents so that the sources have their target weights."""
    return mixed_corpus(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the mix and pack it into sequences of 1024 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language", identify_language),
    ("exact_copies", remove_exact_copies),
    ("near_copies", remove_near_copies),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
