"""Collaboration clusters: artists linked by being credited together on a track or album."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunefold.operators.components import connected_components


def credit_lists(frames: Iterable[tuple[DataFrame, Column]]) -> DataFrame:
    """One row per credit list, as an array of its non-null artist ids (``ids``)."""
    lists = None
    for df, credits in frames:
        ids = F.filter(F.transform(credits, lambda c: c.getField("id")), lambda i: i.isNotNull())
        part = df.select(F.array_distinct(ids).alias("ids")).where(F.size("ids") > 0)
        lists = part if lists is None else lists.unionByName(part)
    return lists


def artist_credit_components(lists: DataFrame) -> DataFrame:
    """Per credited artist: the least artist id of its cluster and the cluster's size.

    Each credit list becomes a star around its least id rather than all pairs, which keeps
    the edge count linear in the number of credits while preserving connectivity.
    """
    nodes = lists.select(F.explode("ids").alias("node"))
    edges = (
        lists.where(F.size("ids") > 1)
        .select(F.array_min("ids").alias("v"), F.explode("ids").alias("u"))
        .where(F.col("u") != F.col("v"))
    )
    labelled = connected_components(nodes, edges)
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component").select(
        F.col("node").alias("artist_id"), F.col("component").alias("component_id"), "component_size"
    )
