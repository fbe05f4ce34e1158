"""Iterative graph jobs over a parent-pointer forest (each node has at most one parent).

Each round is one distributed join; rounds repeat until nothing changes, with the
state checkpointed into the shared checkpoint folder every round so that lineage
stays short and a lost executor recomputes one round, not the whole history. The
loop checks a count per round on the driver; no node data is collected.

* :func:`roots` jumps pointers (each round doubles the distance covered), so a
  chain of length d needs about log2(d) rounds. A chain that walks more links than
  there are nodes has entered a cycle.
* :func:`descendant_counts` doubles the depth that each count covers every round, after
  cutting the links of cycles, and counts each cycle as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmill.session import checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def parent_edges(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """``node, parent`` with parents that are not themselves nodes set to NULL."""
    known = nodes.select(F.col(node).alias("_known"))
    edges = nodes.select(F.col(node).alias("node"), F.col(parent).alias("parent"))
    return edges.join(known, edges.parent == known._known, "left").select(
        "node", F.when(F.col("_known").isNotNull(), F.col("parent")).alias("parent")
    )


def roots(edges: DataFrame) -> DataFrame:
    """``node, root, depth`` for ``node, parent`` edges; NULL root and depth for chains entering a cycle."""
    spark = edges.sparkSession
    checkpoint_dir(spark)
    n = edges.count()
    state = _cut(
        edges.select(
            "node",
            F.coalesce("parent", "node").alias("anc"),
            F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("dist"),
            F.col("parent").isNull().alias("done"),
        )
    )
    # Distances double, so each chain ends or exceeds the number of nodes.
    while True:
        pending = state.where(~F.col("done"))
        if pending.isEmpty():
            break
        lookup = state.select(
            F.col("node").alias("anc"),
            F.col("anc").alias("_anc"),
            F.col("dist").alias("_dist"),
            F.col("done").alias("_done"),
        )
        step = pending.join(lookup, "anc").select(
            "node", F.col("_anc").alias("anc"), (F.col("dist") + F.col("_dist")).alias("dist"), "_done"
        )
        looped = F.coalesce(F.col("dist") > F.lit(n), F.lit(True))
        step = step.select(
            "node",
            F.when(~looped, F.col("anc")).alias("anc"),
            F.when(~looped, F.col("dist")).alias("dist"),
            (F.col("_done") | looped).alias("done"),
        )
        state = _cut(state.where(F.col("done")).unionByName(step))
    return state.select("node", F.col("anc").alias("root"), F.col("dist").cast("int").alias("depth"))


def cycle_members(edges: DataFrame) -> DataFrame:
    """``node, cycle`` for the nodes that lie on a cycle, named by its smallest node."""
    looped = roots(edges).where("root is null").select("node")
    ring = edges.join(looped, "node").select("node", F.col("parent").alias("anc"), F.least("node", "parent").alias("cycle"))
    ring = _cut(ring)
    n, reach = ring.count(), 1
    while reach < n:
        onward = ring.select(F.col("node").alias("anc"), F.col("anc").alias("_anc"), F.col("cycle").alias("_cycle"))
        ring = _cut(ring.join(onward, "anc").select("node", F.col("_anc").alias("anc"), F.least("cycle", "_cycle").alias("cycle")))
        reach *= 2
    # As many steps as there are nodes end on a cycle, and all nodes of a cycle are such ends.
    return ring.join(ring.select(F.col("anc").alias("node")).distinct(), "node").select("node", "cycle")


def descendant_counts(edges: DataFrame) -> DataFrame:
    """``node, direct, total``: children, and all nodes reachable downwards (each once, self excluded)."""
    checkpoint_dir(edges.sparkSession)
    children = edges.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("direct"))
    cycles = _cut(cycle_members(edges))
    state = _cut(
        edges.join(cycles, "node", "left").select(
            "node", F.when(F.col("cycle").isNull(), F.col("parent")).alias("anc"), F.lit(1).cast("long").alias("size")
        )
    )
    # ``size`` counts the node and what lies below it at less than some distance; ``anc`` is
    # the node at just that distance above. Each round doubles the distance.
    while not state.where("anc is not null").isEmpty():
        below = state.where("anc is not null").groupBy(F.col("anc").alias("node")).agg(F.sum("size").alias("_below"))
        onward = state.select(F.col("node").alias("anc"), F.col("anc").alias("_anc"))
        state = _cut(
            state.join(below, "node", "left")
            .join(onward, "anc", "left")
            .select("node", F.col("_anc").alias("anc"), (F.col("size") + F.coalesce("_below", F.lit(0))).alias("size"))
        )
    sizes = cycles.join(state, "node").groupBy("cycle").agg(F.sum("size").alias("_whole"))
    whole = cycles.join(sizes, "cycle").select("node", "_whole")
    return (
        state.join(children, "node", "left")
        .join(whole, "node", "left")
        .select(
            "node",
            F.coalesce("direct", F.lit(0)).cast("long").alias("direct"),
            (F.coalesce("_whole", "size") - 1).cast("long").alias("total"),
        )
    )
