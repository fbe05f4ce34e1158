"""Mixing of sources to target weights, in blocks of equal length."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmill.llm.common import free_name, read_table, stored
from eventmill.llm.sharding import running_totals

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: Words of a block.
BLOCK = 128
#: Blocks that an output shard has on average.
SHARD_BLOCKS = 8_192


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How many words the mix takes from each source.

    ``sizes`` has one row for each source: ``source``, ``source_size``. The sources, by code
    point with null last, get the ``weights`` in turn and divide ``share`` times all words
    among them. No target exceeds ``most`` times its source's size; what is cut off goes to
    the others by weight, until none is above. Adds ``source_no`` and ``target``.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    ranked = sizes.withColumn("source_no", F.row_number().over(by_name) - 1)
    cycle = F.array(*map(F.lit, weights))
    ranked = ranked.withColumns(
        {"weight": F.get(cycle, F.col("source_no") % len(weights)), "cap": F.col("source_size") * F.lit(float(most))}
    )
    # If the sources that reach their cap first are full, the rest get this many words for
    # each unit of weight. The largest such level is the one at which the targets add up.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    full = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    words = F.sum("source_size").over(everything) * share
    ranked = ranked.withColumn("level", (words - full) / open_weight)
    level = F.max("level").over(everything)
    return ranked.withColumn("target", F.least("cap", F.col("weight") * level)).drop("weight", "cap", "level")


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Each ``index`` below ``size`` mapped to another one; for equal size and key no two to the same.

    A four-round Feistel network permutes the numbers up to the next power of four; what
    lands at or above ``size`` goes through it again. ``inverse`` maps back.
    """
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2).astype(float))).astype(np.uint64) + np.uint64(1)) // np.uint64(2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    value, todo = index.astype(np.uint64), np.ones(len(index), dtype=bool)
    while todo.any():
        v, h, m, k = value[todo], half[todo], mask[todo], key[todo].astype(np.uint64)
        left, right = (v & m, v >> h) if inverse else (v >> h, v & m)
        for turn in range(4, 0, -1) if inverse else range(1, 5):
            mixed = (right + k + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & m)
        value[todo] = (right << h) | left if inverse else (left << h) | right
        todo = value >= size.astype(np.uint64)
    return value.astype(np.int64)


def _keys(seed: int, source_no: pd.Series, turn: np.ndarray) -> np.ndarray:
    """The key of the permutation for each source and pass over it."""
    return (seed * 1_000_003 + source_no.to_numpy().astype(np.int64)) * 64 + turn


def _with_slots(targets: DataFrame, seed: int, block: int) -> DataFrame:
    """Adds each source's ``blocks``, its ``slots`` and ``last_words``, how many words the last slot takes.

    All blocks are full but a source's last one, so where the permutation puts that one in the
    final pass tells how many slots reach the target.
    """

    @F.pandas_udf("long")
    def place_of_short(blocks: pd.Series, source_no: pd.Series, turn: pd.Series) -> pd.Series:
        size = np.maximum(blocks.to_numpy(), 1)
        return pd.Series(permuted(size - 1, size, _keys(seed, source_no, turn.to_numpy()), inverse=True))

    size, wanted = F.greatest("source_size", F.lit(1)), F.round("target").cast("long")
    df = targets.withColumns({"blocks": F.ceil(F.col("source_size") / block), "rest": wanted % size})
    df = df.withColumn("turn", ((wanted - F.col("rest")) / size).cast("long"))
    df = df.withColumn("short", place_of_short("blocks", "source_no", "turn"))
    lacking, full = F.col("blocks") * block - F.col("source_size"), F.ceil(F.col("rest") / block)
    df = df.withColumn("final", F.when(F.col("short") < full, F.ceil((F.col("rest") + lacking) / block)).otherwise(full))
    before = (F.col("final") - 1) * block - F.when(F.col("short") < F.col("final") - 1, lacking).otherwise(0)
    last_words = F.when(F.col("rest") > 0, F.col("rest") - before).otherwise(block).cast("long")
    df = df.withColumns({"slots": F.col("turn") * F.col("blocks") + F.col("final"), "last_words": last_words})
    return df.drop("rest", "turn", "short", "final")


def _slots(sources: DataFrame, seed: int, block: int) -> DataFrame:
    """The mix as slots: shard, source_no, the block of the source that each slot holds, and its ``room`` in words.

    Each source's slots fall on the shards by a multinomial draw. A shard's counts by source
    are so multinomial too, while each source has exactly its number of slots.
    """

    def draw(batches):
        for pdf in batches:
            for row in pdf.itertuples():
                counts = np.random.default_rng([seed, row.source_no]).multinomial(row.slots, np.full(row.shards, 1 / row.shards))
                used = np.flatnonzero(counts)
                yield pd.DataFrame(
                    {
                        "source_no": row.source_no,
                        "blocks": row.blocks,
                        "shard": used,
                        "first": (np.cumsum(counts) - counts)[used],
                        "n": counts[used],
                        "last": row.slots - 1,
                        "last_words": row.last_words,
                    }
                )

    @F.pandas_udf("long")
    def pick(slot: pd.Series, blocks: pd.Series, source_no: pd.Series) -> pd.Series:
        turn, place = np.divmod(slot.to_numpy(), blocks.to_numpy())
        return pd.Series(permuted(place, blocks.to_numpy(), _keys(seed, source_no, turn)))

    shards = F.ceil(F.sum("slots").over(Window.partitionBy()) / SHARD_BLOCKS)
    drawn = sources.where("slots > 0").select("source_no", "blocks", "slots", "last_words", shards.alias("shards"))
    counts = drawn.mapInPandas(draw, "source_no int, blocks long, shard long, first long, n long, last long, last_words long")
    slots = counts.repartition("source_no", "shard").select(
        "source_no", "blocks", "shard", "last", "last_words", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)).alias("slot")
    )
    room = F.when(F.col("slot") == F.col("last"), F.col("last_words")).otherwise(block)
    # Otherwise Spark runs it once more to drop nulls before a join, with a second Python worker for each task.
    picked = pick.asNondeterministic()("slot", "blocks", "source_no")
    return slots.select("source_no", "shard", "slot", picked.alias("block"), room.alias("room"))


def row_key(docs: DataFrame) -> Column:
    """128 bits that tell apart rows that differ in any column, nulls included."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    nulls = F.concat(*(F.when(c.isNull(), "1").otherwise("0") for c in columns))
    return F.concat(F.hex(F.xxhash64(nulls, *columns)), F.lit("-"), F.hex(F.xxhash64(*reversed(columns), nulls)))


def mix_sources(docs: DataFrame, seed: int = 17, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """A mix of ``docs`` (doc_id, text, source) in which each source has its target of words.

    Each source's words, in doc_id order, are cut into blocks of ``block`` words. The slots of
    the mix are dealt to output shards and mapped to blocks by a pseudorandom permutation for
    each source and pass over it, so a block comes again only after all others of its source,
    and none more than twice. A source's last slot takes only the words still missing to its target.

    Returns two tables. The first has a row for each row of ``docs``: ``row_hash`` (of all
    its columns), ``doc_id``, ``size`` (words), ``source_size``, ``target``, ``source_no`` and
    ``size_before`` (words of the source before it). The second is the mix: ``shard``,
    ``slot``, ``source_no``, ``size_before`` of the document, and the run of its words that
    the slot holds (``first_word`` from 0, ``words``). A null or blank text has no words and
    isn't in the mix. A null source is a source of its own.
    """
    rows = docs.select(
        row_key(docs).alias("row_hash"),
        "doc_id",
        "source",
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"),
    )
    rows = stored(rows, "sizes")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = stored(_with_slots(targets, seed, block), "targets")
    numbered = rows.join(targets.select("source", "source_no", "source_size", "target"), rows["source"].eqNullSafe(targets["source"]))
    placed = running_totals(numbered.drop("source"), ["doc_id", "row_hash"], ["size"], by=("source_no",)).drop("size_total")

    start, end = F.col("size_before"), F.col("size_before") + F.col("size")
    pieces = placed.where("size > 0").select(
        "source_no",
        "size_before",
        "size",
        F.explode(F.sequence(F.floor(start / block), F.floor((end - 1) / block))).alias("block"),
    )
    first = F.greatest(F.col("block") * block, start)
    pieces = pieces.withColumns(
        {
            "first_word": first - start,
            "words": F.least((F.col("block") + 1) * block, end) - first,
            "in_block": first - F.col("block") * block,
        }
    ).drop("size")
    # Spark sees the few sources that slots come from, not how many slots there are, so a shuffle is asked for.
    mix = _slots(targets, seed, block).join(pieces.hint("merge"), ["source_no", "block"])
    mix = mix.withColumn("words", F.least("words", F.col("room") - F.col("in_block"))).where("words > 0")
    return placed, mix.drop("block", "room", "in_block")


def mixed_corpus(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: each row holds those words of a document that one pass takes.

    A document taken whole twice comes as two rows; one of which no word is taken is gone.
    A text taken whole is unchanged. ``n_chars``, if present, is that of the new text.
    """
    placed, mix = mix_sources(docs)

    @F.pandas_udf("string")
    def cut(text: pd.Series, size: pd.Series, runs: pd.Series) -> pd.Series:
        import re

        def one(text, size, runs):
            if sum(r["words"] for r in runs) == size:
                return text
            starts = [m.start() for m in re.finditer(WORD, text)] + [len(text)]
            return "".join(text[starts[r["first_word"]] : starts[r["first_word"] + r["words"]]] for r in runs)

        return pd.Series([one(*row) for row in zip(text, size, runs)], dtype=object)

    # Within a pass each block occurs once, so a document's runs of a pass don't overlap.
    again = Window.partitionBy("source_no", "size_before", "first_word").orderBy("slot")
    runs = mix.withColumn("turn", F.row_number().over(again)).groupBy("source_no", "size_before", "turn")
    runs = runs.agg(F.array_sort(F.collect_list(F.struct("first_word", "words"))).alias("runs"))
    taken = placed.where("size > 0").join(runs, ["source_no", "size_before"]).select("row_hash", "size", "runs")
    names = {c: free_name(docs, f"mix_{c}") for c in taken.columns}
    taken = taken.withColumnsRenamed(names)
    key = names["row_hash"]
    # Rows that are equal in all columns are one row here, as `taken` has a row for each of them.
    texts = docs.withColumn(key, row_key(docs)).dropDuplicates([key])
    mixed = texts.join(taken, key).withColumn("text", cut("text", names["size"], names["runs"]))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(docs.columns)


def words_taken(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` how many of its words the mix takes, repeats counted."""
    placed, mix = mix_sources(docs)
    taken = mix.groupBy("source_no", "size_before").agg(F.sum("words").alias("taken")).withColumn("in_mix", F.lit(True))
    found = placed.withColumn("in_mix", F.col("size") > 0).join(taken, ["source_no", "size_before", "in_mix"], "left")
    return found.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix takes from each document, next to its source's size and target."""
    return words_taken(read_table(spark, sf_dir, "documents"))
