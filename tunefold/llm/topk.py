"""Exact top-k search by integer inner product over tiled matrix products.

The candidates are dealt into shards and the queries into blocks. Each task multiplies one block
with one shard, keeps the best k of every query in that tile, and the lists of the tiles merge in
a tree, so no task ever sees all candidates or all lists of a query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunefold.llm.storage import saved

#: Rows of a shard, queries of a block, and queries multiplied at once inside a task.
SHARD_ROWS, BLOCK_ROWS, STRIP_ROWS = 16384, 16384, 256
#: Lists that meet in one node of the merge tree.
FAN_IN = 64


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vec`` of every vector without null, NaN or infinite components.

    An id that occurs more than once counts once, with its least vector. Rows without an id or
    a vector, and vectors without components, take no part.
    """
    odd = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (
        vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & ~odd)
        .groupBy(F.col(id_col).cast("bigint").alias("id"))
        .agg(F.min(vector_col).alias("vec"))
    )


def best_of_tile(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int):
    """Best ``k`` rows of one tile for every query as (query_id, id, score); ``ids`` ascend."""
    out = []
    for at in range(0, len(queries), STRIP_ROWS):
        strip = query_ids[at : at + STRIP_ROWS]
        scores = queries[at : at + STRIP_ROWS] @ rows.T
        own = ids[None, :] == strip[:, None]
        # Every row above or at the k-th best score stays; ties are cut by id below.
        least = -np.inf if scores.dtype.kind == "f" else np.iinfo(np.int64).min
        ranked = np.where(own, least, scores)
        if ranked.shape[1] > k:
            bar = np.partition(ranked, ranked.shape[1] - k, axis=1)[:, -k]
            near = (ranked >= bar[:, None]) & ~own
        else:
            near = ~own
        q, r = np.nonzero(near)
        order = np.lexsort((r, -scores[q, r], q))
        q, r = q[order], r[order]
        first = np.searchsorted(q, q)
        keep = np.arange(len(q)) - first < k
        q, r = q[keep], r[keep]
        out.append((strip[q], ids[r], scores[q, r].astype(np.int64)))
    return [np.concatenate(x) for x in zip(*out)]


def _tile_task(scale: float, k: int):
    def integers(column: pd.Series) -> np.ndarray:
        return np.floor(scale * np.stack(column.to_numpy()).astype(np.float64))

    def multiply(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({c: np.empty(0, np.int64) for c in ("query_id", "id", "score", "node")})
        right = right.sort_values("row_id")
        q, r = integers(left["vec"]), integers(right["row"])
        # Doubles are exact up to 2**53; larger products are summed in 64-bit integers.
        if np.abs(q).max(initial=0) * np.abs(r).max(initial=0) * q.shape[1] >= 2**53:
            q, r = q.astype(np.int64), r.astype(np.int64)
        query, row, score = best_of_tile(q, left["id"].to_numpy(), r, right["row_id"].to_numpy(), k)
        return pd.DataFrame({"query_id": query, "id": row, "score": score, "node": left["shard"].iloc[0]})

    return multiply


def exact_top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    scale: float = 256.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``query_id, rank, <id_col>, score`` of the ``k`` best other rows of each query.

    ``is_query`` selects the queries by the column ``id``. Components become ``floor(scale * x)``
    and the score is their inner product; equal scores rank by smaller id. Vectors of different
    lengths are not compared. Queries without any other row give no rows.
    """
    spark = vectors.sparkSession
    rows = saved(usable_vectors(vectors, id_col, vector_col), "vectors").withColumn("dim", F.size("vec"))
    total, asked = rows.agg(F.count("*"), F.count_if(is_query)).first()
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = max(-(-total // SHARD_ROWS), spread)
    blocks = max(1, -(-asked // BLOCK_ROWS))

    def deal(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = rows.where(is_query).select("id", "vec", "dim", deal(blocks).alias("block"), every(shards).alias("shard"))
    right = rows.select(F.col("id").alias("row_id"), F.col("vec").alias("row"), "dim", deal(shards).alias("shard"), every(blocks).alias("block"))
    tile = ["dim", "block", "shard"]
    best = (
        left.groupBy(*tile)
        .cogroup(right.groupBy(*tile))
        .applyInPandas(_tile_task(scale, k), "query_id bigint, id bigint, score bigint, node int")
    )
    return merge_lists(best, k, shards).select("query_id", "rank", F.col("id").alias(id_col), "score")


def merge_lists(best: DataFrame, k: int, lists: int) -> DataFrame:
    """Merge ``lists`` top lists per query, ``FAN_IN`` at a time, and number the last ones."""
    while True:
        lists = -(-lists // FAN_IN)
        best = best.withColumn("node", F.floor(F.col("node") / FAN_IN).cast("int"))
        order = Window.partitionBy("query_id", "node").orderBy(F.desc("score"), "id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if lists <= 1:
            return best
