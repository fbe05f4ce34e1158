"""Nearest vectors by cosine, found by counting collisions in windows of sorted projections."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmill.llm.common import read_table, stored

RESULT = "query_row long, query_id long, vec_id long, score double"


class ProjectionIndex:
    """Vectors of length 1, each projected on random lines; every line's values are sorted.

    A vector at distance d from a query lies within w of it on a line with a probability that
    falls with d. So near vectors fall into the query's window on more lines than others.
    """

    #: Lines, and the standard errors by which a near vector's count may fall short.
    LINES, SLACK = 32, 1.5
    #: Distances of the successive windows; beyond the last every vector is looked at.
    RADII = (0.25, 1.0, 1.2, np.inf)

    def __init__(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray):
        self.rows, self.ids, self.vectors = rows, ids, vectors
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        self.lines = np.random.default_rng(11).standard_normal((vectors.shape[1], self.LINES))
        places = ((vectors / self.norms[:, None]) @ self.lines).T.astype(np.float32)
        self.order = np.argsort(places, axis=1).astype(np.int32)
        self.places = np.take_along_axis(places, self.order, axis=1)
        inside = math.erf(1 / math.sqrt(2))  # of a vector at just the window's distance
        self.needed = self.LINES * inside - self.SLACK * math.sqrt(self.LINES * inside * (1 - inside))

    def search(self, own_row: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the ``k`` nearest vectors found, without the query's own row."""
        norm = np.sqrt((query * query).sum())
        centre = (query / norm) @ self.lines
        n = len(self.ids)
        counts = np.zeros(n, dtype=np.int64)
        low = high = np.array([np.searchsorted(line, c) for line, c in zip(self.places, centre.astype(np.float32))])
        seen = self.rows == own_row
        found, scores = np.zeros(0, dtype=np.int64), np.zeros(0)
        for radius in self.RADII:
            # The windows widen around the query, so only their new flanks are counted.
            if math.isinf(radius):
                near = np.flatnonzero(~seen)
            else:
                lower = [np.searchsorted(line, c - radius) for line, c in zip(self.places, centre.astype(np.float32))]
                upper = [np.searchsorted(line, c + radius, "right") for line, c in zip(self.places, centre.astype(np.float32))]
                flanks = [o[a:b] for o, a, b in zip(self.order, lower, low)] + [o[a:b] for o, a, b in zip(self.order, high, upper)]
                counts += np.bincount(np.concatenate(flanks), minlength=n)
                low, high = lower, upper
                near = np.flatnonzero((counts >= self.needed) & ~seen)
            seen[near] = True
            found = np.append(found, near)
            scores = np.append(scores, (self.vectors[near] * query).sum(axis=1) / (self.norms[near] * norm))
            best = np.lexsort((self.ids[found], -scores))[:k]
            found, scores = found[best], scores[best]
            if len(found) == k and math.sqrt(max(0.0, 2 - 2 * scores[-1])) <= radius:
                break
        return self.ids[found], scores


def nearest_vectors(
    vectors: DataFrame, every: int, k: int = 5, block_rows: int = 20_000, block_queries: int = 10_000
) -> DataFrame:
    """The ``k`` nearest of all ``vectors`` (vec_id, embedding) to each with an id divisible by ``every``.

    The vectors are dealt to blocks by id, and the queries to blocks of their own; each pair of
    blocks is one group with its own :class:`ProjectionIndex`, so no task holds more than a
    block of either. Each query's best of all blocks are then ranked.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine in double
    precision; ties go to the smaller id. Null or empty vectors, vectors of zeros and those
    with null or non-finite components take no part, nor do rows without an id. Vectors of different
    length aren't compared. Rows that share an id count each: as candidates of one another, and
    with results of their own.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    usable = usable.select(
        "vec_id", F.col("embedding").cast("array<double>"), F.size("embedding").alias("length"), F.monotonically_increasing_id().alias("row")
    )
    usable = stored(usable, "vectors")
    is_query = F.col("vec_id") % every == 0
    n, queries = usable.agg(F.count("*"), F.count_if(is_query)).first()
    blocks, query_blocks = max(1, math.ceil(n / block_rows)), max(1, math.ceil(queries / block_queries))
    # Few blocks leave tasks to spare, which smaller blocks of queries use.
    spare = vectors.sparkSession.sparkContext.defaultParallelism // blocks
    query_blocks = max(query_blocks, min(spare, math.ceil(queries / 100)))

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        """Each row in its own block, once for each block of the other side."""
        own_block = F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int").alias(own)
        return df.select("*", own_block, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(queries) and len(candidates):
            index = ProjectionIndex(candidates["row"].to_numpy(), candidates["vec_id"].to_numpy(), np.stack(candidates["embedding"]))
            for row, query_id, query in zip(queries["row"], queries["vec_id"], queries["embedding"]):
                rows += [(row, query_id, i, s) for i, s in zip(*index.search(row, query, k))]
        return pd.DataFrame(rows, columns=["query_row", "query_id", "vec_id", "score"])

    keys = ["length", "block", "query_block"]
    asked = dealt(usable.where(is_query), "query_block", query_blocks, "block", blocks).groupBy(*keys)
    among = dealt(usable, "block", blocks, "query_block", query_blocks).groupBy(*keys)
    found = asked.cogroup(among).applyInPandas(search, RESULT)
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest embeddings to every fiftieth one."""
    return nearest_vectors(read_table(spark, sf_dir, "embeddings"), every=50)
