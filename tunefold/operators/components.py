"""Connected components of an undirected graph given as an edge DataFrame.

Uses the alternating Large-Star / Small-Star rounds of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014). Each round is one aggregation (the
least neighbour of every node) and one join; after O(log² n) rounds every component is a
star around its least node. No node's neighbour list is ever collected: only the minimum
is aggregated, map-side. Edges are checkpointed after each round to cut lineage, so a lost
executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefold.session import checkpoint_root


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    nbrs = _both_ways(edges)
    least = nbrs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        nbrs.join(least, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    nbrs = _both_ways(edges).where(F.col("v") <= F.col("u"))
    least = nbrs.groupBy("u").agg(F.min("v").alias("m"))
    linked = nbrs.join(least, "u").select("u", "v", "m")
    out = linked.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        linked.select("u", F.col("m").alias("v"))
    )
    return out.where(F.col("u") != F.col("v")).distinct()


def _canonical(edges: DataFrame) -> DataFrame:
    return edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(
        F.col("u") != F.col("v")
    ).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Number of edges and two combined hashes of them: equal for equal sets of edges."""
    return tuple(
        edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first()
    )


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Label every node with the least node reachable from it.

    ``nodes`` has a column ``node``; ``edges`` has columns ``u`` and ``v`` (any direction,
    repeats allowed). Returns ``node, component`` for every node; a node without edges is
    its own component.
    """
    checkpoint_root(nodes.sparkSession)
    current = _canonical(edges).checkpoint()
    after = _fingerprint(current)
    for _ in range(max_rounds):
        nxt = _canonical(_small_star(_canonical(_large_star(current)))).checkpoint()
        before, after = after, _fingerprint(nxt)
        current = nxt
        if before == after:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # converged: every edge links a node to the least node of its component
    parent = current.groupBy("u").agg(F.min("v").alias("component"))
    return (
        nodes.select("node")
        .distinct()
        .join(parent.withColumnRenamed("u", "node"), "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
