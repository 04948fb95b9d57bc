"""Merkle manifest of a dataset: one root for all rows, and a short proof for each of them.

Each group of rows has a tree of its own, and the roots of the groups are the leaves of a last tree.
A tree is kept as postorder logs. Its leaves are cut into spans that are aligned with its subtrees;
one builder takes one span and appends every node once it is complete. The place of a node in such
a log follows from the sizes of the subtrees before it, so the siblings that prove a leaf are
addressed without a search. The roots of the spans are the leaves of the next tier of logs.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunefold.llm.storage import saved
from tunefold.operators import running_total

#: Children of a node, levels that one builder closes, and the leaves under them.
ARITY, LEVELS = 3, 6
SPAN = ARITY**LEVELS
#: Characters of a digest in hexadecimal.
WIDTH = 64

PROOF = "array<struct<left: string, right: string>>"


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold_proof(leaf: str, proof: str) -> Column:
    """The root that a leaf and the siblings of its ``proof`` lead to."""
    return F.aggregate(proof, F.col(leaf), lambda node, x: F.sha2(F.concat(x["left"], node, x["right"]), 256))


def append_nodes(leaves: Sequence[str], height: int) -> str:
    """Digests of all nodes of a subtree, one after the other in the order they are complete."""
    log: list[str] = []
    runs: list[list[str]] = [[] for _ in range(height + 1)]

    def close(level: int) -> None:
        node, runs[level] = sha256("".join(runs[level]).encode()).hexdigest(), []
        add(node, level + 1)

    def add(node: str, level: int) -> None:
        log.append(node)
        runs[level].append(node)
        if level < height and len(runs[level]) == ARITY:
            close(level)

    for leaf in leaves:
        add(leaf, 0)
    for level in range(height):
        if runs[level]:  # the last run may be short
            close(level)
    return "".join(log)


def postorder(level: int, place: np.ndarray, leaves: int) -> np.ndarray:
    """Where in its log each node stands that is number ``place`` on ``level``.

    A node follows the last leaf below it and the nodes that this leaf completes on lower levels.
    Before the leaf stand all earlier leaves and every subtree that ended with one of them.
    """
    last = np.minimum((place + 1) * ARITY**level, leaves) - 1
    at, whole = last + level, last // ARITY
    while whole.any():
        at, whole = at + whole, whole // ARITY
    return at


def span_proofs(log: str, leaves: int, height: int) -> list[list[tuple[str, str]]]:
    """For each leaf of a log the siblings to its left and right on every level."""
    out: list[list[tuple[str, str]]] = [[] for _ in range(leaves)]
    for level in range(height):
        width = -(-leaves // ARITY**level)
        at = postorder(level, np.arange(width), leaves) * WIDTH
        nodes = [log[a : a + WIDTH] for a in at.tolist()]
        sides = []
        for i in range(width):
            first = i - i % ARITY
            sides.append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + ARITY])))
        for leaf, proof in enumerate(out):
            proof.append(sides[leaf // ARITY**level])
    return out


@F.pandas_udf(T.StringType())
def _append(leaves: pd.Series, height: pd.Series) -> pd.Series:
    return pd.Series([append_nodes(x, h) for x, h in zip(leaves, height)], dtype=object)


def _height(leaves: Column) -> Column:
    """Levels above ``leaves`` leaves of a span: as few as lead to one node."""
    return F.size(F.filter(F.array(*[F.lit(ARITY**i) for i in range(LEVELS)]), lambda size: size < leaves))


def grow_trees(nodes: DataFrame) -> list[DataFrame]:
    """Logs of all trees, tier by tier, from ``tree, index, digest, current, key``.

    ``index`` counts the leaves of a tree from 0. Each row of a log is a span: ``tree, span, spans`` (how
    many the tree has in this tier), ``height, log, root`` and the ``items`` it was built from.
    """
    tiers = []
    while True:
        spans = nodes.groupBy("tree", F.floor(F.col("index") / SPAN).alias("span")).agg(
            F.sort_array(F.collect_list(F.struct("index", "digest", "current", "key"))).alias("items")  # SPAN at most
        )
        counts = spans.groupBy("tree").agg(F.count("*").alias("spans"))
        height = F.when(F.col("spans") == 1, _height(F.size("items"))).otherwise(LEVELS)
        spans = spans.join(counts, "tree").withColumn("height", height)
        logs = spans.withColumn("log", _append(F.col("items.digest"), "height"))
        tiers.append(saved(logs.withColumn("root", F.substring("log", -WIDTH, WIDTH)), "merkle-log"))
        open_ = tiers[-1].where("spans > 1")
        if open_.isEmpty():
            return tiers
        root, none = F.col("root"), F.lit(None).cast("bigint").alias("key")
        nodes = open_.select("tree", F.col("span").alias("index"), root.alias("digest"), root.alias("current"), none)


def tree_roots(tiers: list[DataFrame]) -> DataFrame:
    """``tree, root`` of every tree, each from the tier where a single span holds it."""
    roots = [t.where("spans = 1").select("tree", "root") for t in tiers]
    for more in roots[1:]:
        roots[0] = roots[0].unionByName(more)
    return roots[0]


def leaf_proofs(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """``tree, index, key, digest, current, proof, subroot`` of every leaf of the first tier.

    ``above`` (``tree, proof, subroot``) is what follows the root of each tree in the proofs of its
    leaves, and the root to note beside them.
    """

    def extract(batches):
        for batch in batches:
            for row in batch.itertuples(index=False):
                found = span_proofs(row.log, len(row.digest), row.height)
                upper = [(x["left"], x["right"]) for x in row.proof]
                yield pd.DataFrame(
                    {
                        "tree": row.tree,
                        "index": row.span * SPAN + np.arange(len(found)),
                        "key": pd.array(row.key, "Int64"),
                        "digest": row.digest,
                        "current": row.current,
                        "proof": [own + upper for own in found],
                        "subroot": row.subroot,
                    }
                )

    schema = f"tree string, index bigint, key bigint, digest string, current string, proof {PROOF}, subroot string"
    upper = None
    for tier in reversed(tiers):
        tails = tier.where("spans = 1").join(above, "tree").select("tree", "span", "proof", "subroot")
        if upper is not None:
            tails = tails.unionByName(upper.select("tree", F.col("index").alias("span"), "proof", "subroot"))
        spans = tier.join(tails, ["tree", "span"]).select(
            "tree", "span", "height", "log", "items.digest", "items.current", F.col("items.key").cast("array<string>").alias("key"), "proof", "subroot"
        )
        upper = spans.mapInPandas(extract, schema)
    return upper


def prove_rows(leaves: DataFrame) -> DataFrame:
    """``doc_id, leaf, current, subroot, root, proof`` for ``tree, doc_id, leaf, current``.

    The leaves of each ``tree`` stand in order of doc_id, nulls first; rows that share one follow the order of
    ``leaf``. Trees are ordered by the bytes of their name, with null as the first. ``current`` is carried
    along: the digest of a later copy of the row, which ``fold_proof`` leads to ``root`` only if
    the copy is the same. The only row of the only tree has an empty proof, and an empty table
    gives an empty result.
    """
    # A mark before the name keeps null apart from the empty name, and first.
    name = F.coalesce(F.concat(F.lit("="), F.col("tree").cast("string")), F.lit(""))
    rows = leaves.select(name.alias("tree"), F.col("leaf").alias("digest"), "current", F.col("doc_id").cast("bigint").alias("key"))
    order = [F.col("key").asc_nulls_first(), "digest", "current"]
    tiers = grow_trees(_numbered(rows, ["tree"], order))
    roots = saved(tree_roots(tiers), "subroots")
    one, none = F.lit("").alias("tree"), F.lit(None).cast("bigint").alias("key")
    tops = roots.select(one, F.col("root").alias("digest"), F.col("tree").alias("current"), none)
    last = grow_trees(_numbered(tops, ["tree"], ["current"]))
    root = tree_roots(last).select("root").first()
    end = tree_roots(last).select("tree", F.array().cast(PROOF).alias("proof"), F.lit(None).cast("string").alias("subroot"))
    above = leaf_proofs(last, end).select(F.col("current").alias("tree"), "proof", F.col("digest").alias("subroot"))
    return leaf_proofs(tiers, saved(above, "subroot-proofs")).select(
        F.col("key").alias("doc_id"),
        F.col("digest").alias("leaf"),
        "current",
        "subroot",
        F.lit(root and root["root"]).cast("string").alias("root"),
        "proof",
    )


def _numbered(nodes: DataFrame, tree: list[str], order: list) -> DataFrame:
    """``nodes`` with ``index``, their number in their tree from 0."""
    return running_total(nodes, F.lit(1), tree, order, "index").withColumn("index", F.col("index") - 1)
