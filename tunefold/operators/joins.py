"""Lookup joins that keep every row of the fact side."""

from __future__ import annotations

from pyspark.sql import DataFrame


def left_lookup(fact: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None) -> DataFrame:
    """Left equi-join of ``fact`` to ``dim`` on one key, keeping the fact's row count.

    ``dim`` must hold at most one row per key. Fact rows whose key is null match nothing and get
    null dimension columns. One join serves all rows, so the work behind ``fact`` runs once. Skew,
    of null keys too, is left to adaptive execution, which splits oversized partitions of the fact
    side.
    """
    dim_key = dim_key or key
    dim = dim.withColumnRenamed(dim_key, key) if dim_key != key else dim
    return fact.join(dim, key, "left")
