"""Groups of near-duplicate embeddings: exact threshold links by comparing cover trees."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.llm.common import read_table, stored
from eventmill.llm.near_dedup import connected_components
from eventmill.operators.joins import salted_left_join

#: Links need this cosine.
COSINE = 0.93
#: About as many vectors share a tree.
BLOCK = 2_000
#: Nodes with a smaller radius aren't split.
FINEST = 1 / 64
#: More than the rounding errors of distances between vectors of length 1.
ROUNDING = 1e-6

TREE_SCHEMA = "label string, size int, blocks int, block int, rows array<long>, ids array<long>, vectors binary, nodes binary"


def distances(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (one @ other.T), 0))


@dataclass
class CoverTree:
    """Vectors of length 1 in an order in which each node's are neighbours.

    Rows of ``nodes`` hold the start and end of a node's vectors, its radius, its first child and
    their number. The first vector is a node's centre and that of its first child too. Its other
    children's centres lie further from it than half its radius, rounded up to a power of two.
    """

    vectors: np.ndarray
    nodes: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray) -> tuple[CoverTree, np.ndarray]:
        """The tree of ``vectors``, and the row that each of its vectors had."""
        apart = distances(vectors, vectors)
        order = np.arange(len(vectors))
        nodes, at = [[0, len(vectors), apart[0].max(), 0, 0]], 0
        while at < len(nodes):
            start, end, radius = nodes[at][:3]
            if radius > FINEST:
                reach = 2.0 ** (math.ceil(math.log2(radius)) - 1)
                left, parts = order[start:end], []
                while len(left):
                    near = apart[left[0], left] <= reach
                    near[0] = True
                    parts.append(left[near])
                    left = left[~near]
                order[start:end] = np.concatenate(parts)
                nodes[at][3:] = len(nodes), len(parts)
                for part in parts:
                    nodes.append([start, start + len(part), apart[part[0], part].max(), 0, 0])
                    start += len(part)
            at += 1
        return cls(vectors[order], np.array(nodes)), order

    def below(self, node: int) -> np.ndarray:
        """A node's children, or the node itself if it has none."""
        first, number = self.nodes[node, 3:].astype(int)
        return np.arange(first, first + number) if number else np.array([node])


class Links:
    """Links found between two trees: how many each vector has, and which vectors they connect."""

    def __init__(self, size: int):
        self.size = size
        self.more = np.zeros(size + 1, dtype=np.int64)
        self.chain = np.zeros(size + 1, dtype=np.int64)
        self.edges = [np.zeros((0, 2), dtype=np.int64)]

    def add(self, start, end, other_start, other_end) -> None:
        """Every vector from ``start`` to ``end`` links with every one of the other range."""
        for a, b, n in ((start, end, other_end - other_start), (other_start, other_end, end - start)):
            np.add.at(self.more, a, n)
            np.subtract.at(self.more, b, n)
            self._connect(a, b)
        self.edges.append(np.stack([start, other_start], axis=1))

    def add_within(self, start, end) -> None:
        """The vectors of a range all link with each other."""
        np.add.at(self.more, start, end - start - 1)
        np.subtract.at(self.more, end, end - start - 1)
        self._connect(start, end)

    def _connect(self, start, end) -> None:
        np.add.at(self.chain, start, 1)
        np.subtract.at(self.chain, end - 1, 1)

    def counts(self) -> np.ndarray:
        return np.cumsum(self.more)[:-1]

    def groups(self) -> np.ndarray:
        """For each vector the smallest position that links lead to."""
        chained = np.flatnonzero(np.cumsum(self.chain)[:-1] > 0)
        one, other = np.concatenate([*self.edges, np.stack([chained, chained + 1], axis=1)]).T
        root = np.arange(self.size)
        while True:
            least = np.minimum(root[one], root[other])
            lower = root.copy()
            np.minimum.at(lower, root[one], least)
            np.minimum.at(lower, root[other], least)
            lower = lower[lower]
            if (lower == root).all():
                return root
            root = lower


def find_links(one: CoverTree, other: CoverTree | None = None, cosine: float = COSINE) -> Links:
    """Links between the vectors of two trees, or of one, from node pairs that may hold any.

    A pair of nodes is given up when their centres are further apart than both radii and the
    longest link, and linked as a whole when all of their vectors must be close enough. Else
    their children are compared, and in the end the vectors.
    """
    same, other = other is None, other or one
    longest = math.sqrt(2 - 2 * cosine)
    shift = 0 if same else len(one.vectors)
    links = Links(shift + len(other.vectors))
    # Positions in the second tree follow those in the first.
    starts, ends = one.nodes[:, :2].astype(int).T
    other_starts, other_ends = other.nodes[:, :2].astype(int).T + shift
    pairs = [(0, 0)]
    while pairs:
        a, b = pairs.pop()
        left, right = one.below(a), other.below(b)
        apart = distances(one.vectors[starts[left]], other.vectors[other_starts[right] - shift])
        spread = one.nodes[left, 2][:, None] + other.nodes[right, 2]
        whole = apart + spread <= longest - ROUNDING
        open_ = ~whole & (apart - spread <= longest + ROUNDING)
        if same and a == b:  # each pair of different children once, and each child with itself
            whole, open_ = np.triu(whole, 1), np.triu(open_, 1)
            within = 2 * one.nodes[left, 2] <= longest - ROUNDING
            links.add_within(starts[left[within]], ends[left[within]])
            open_[np.diag_indices(len(left))] = ~within
        i, j = np.nonzero(whole)
        links.add(starts[left[i]], ends[left[i]], other_starts[right[j]], other_ends[right[j]])
        for c, d in zip(left[np.nonzero(open_)[0]], right[np.nonzero(open_)[1]]):
            if one.nodes[c, 4] or other.nodes[d, 4]:
                pairs.append((c, d))
                continue
            near = one.vectors[starts[c] : ends[c]] @ other.vectors[other_starts[d] - shift : other_ends[d] - shift].T >= cosine
            x, y = np.nonzero(np.triu(near, 1) if same and c == d else near)
            x, y = x + starts[c], y + other_starts[d]
            links.add(x, x + 1, y, y + 1)
    return links


def _trees(vectors: DataFrame) -> DataFrame:
    """A cover tree for each block of the vectors that share a label and a length."""

    def plant(pdf: pd.DataFrame) -> pd.DataFrame:
        values = np.stack(pdf["embedding"]).astype(np.float64)
        values /= np.abs(values).max(axis=1, keepdims=True)
        tree, order = CoverTree.build(values / np.linalg.norm(values, axis=1, keepdims=True))
        first = pdf.iloc[0]
        rows, ids = pdf["row"].to_numpy()[order], pdf["vec_id"].to_numpy()[order]
        tree = [first["label"], first["size"], first["blocks"], first["block"], rows, ids, tree.vectors.tobytes(), tree.nodes.tobytes()]
        return pd.DataFrame([tree], columns=["label", "size", "blocks", "block", "rows", "ids", "vectors", "nodes"])

    return vectors.groupBy("label", "size", "block").applyInPandas(plant, TREE_SCHEMA)


def _compared(trees: DataFrame) -> DataFrame:
    """For each two trees of a kind, the vectors with links: how many, and the smallest vec_id they lead to."""

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        grown = [
            CoverTree(np.frombuffer(v).reshape(-1, size), np.frombuffer(n).reshape(-1, 5))
            for v, n, size in zip(pdf["vectors"], pdf["nodes"], pdf["size"])
        ]
        links = find_links(*grown)
        rows, ids, root = np.concatenate([*pdf["rows"]]), np.concatenate([*pdf["ids"]]), links.groups()
        smallest = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(smallest, root, ids)
        found = pd.DataFrame({"row": rows, "vec_id": ids, "n": links.counts(), "linked": smallest[root]})
        return found[found["n"] > 0]

    partner = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = trees.withColumn("partner", partner).withColumn("low", F.least("block", "partner")).withColumn("high", F.greatest("block", "partner"))
    return pairs.groupBy("label", "size", "low", "high").applyInPandas(compare, "row long, vec_id long, n long, linked long")


def find_near_vectors(vectors: DataFrame) -> DataFrame:
    """The group of each vector among those linked by a cosine of at least 0.93, within its label.

    Vectors of one label are dealt to blocks of about 2,000, and each block becomes a cover tree once.
    Each two trees of a label are compared in a task of their own. That finds every link. If the
    vectors of a label form no clusters, nothing can be pruned and the work grows with their square.

    Returns one row for each row of ``vectors`` (vec_id, embedding, label): ``vec_id``, ``n_links``
    (the other rows linked directly), ``component_id`` (the smallest vec_id that links lead to, its own
    included) and ``kept`` (whether that is its own). Rows link with nothing if any of the three columns
    is null, if the vector is empty or zero, or if it holds null or non-finite values; vectors of
    different lengths don't link either. Rows that repeat a vec_id count as vectors of their own
    and share a group. Other columns are ignored.
    """
    chosen = vectors.select(F.col("vec_id").cast("long"), "embedding", F.col("label").cast("string"))
    rows = stored(chosen.withColumn("row", F.monotonically_increasing_id()), "vectors")
    usable = (
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    usable = rows.where("label is not null").where(usable).withColumn("size", F.size("embedding"))
    kind = F.to_json(F.struct("label", "size"))
    usable = usable.withColumn("kind", kind)
    blocks = usable.groupBy("kind").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = salted_left_join(usable, blocks, "kind", ["row"]).withColumn("block", F.pmod(F.xxhash64("row"), "blocks").cast("int"))
    found = stored(_compared(stored(_trees(dealt), "trees")), "links")

    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("linked").alias("b")))
    counts = found.groupBy("row").agg(F.sum("n").alias("n_links"))
    named = rows.select("row", "vec_id").join(counts, "row", "left").join(components, F.col("vec_id") == F.col("id"), "left")
    component = F.coalesce("component", "vec_id")
    return named.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every embedding."""
    return find_near_vectors(read_table(spark, sf_dir, "embeddings"))
