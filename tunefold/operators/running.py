"""Running totals as a parallel prefix sum."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunefold.sources.tables import stored

#: Running sum, number of values so far and place in the partition.
WITHIN = T.StructType([T.StructField(name, T.LongType()) for name in ("total", "counted", "place")])


@F.pandas_udf(WITHIN)
def _within_partition(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """Running sum and number of values per key over the sorted rows of one partition."""
    key, sums, place = None, np.zeros(2, np.int64), 0
    for keys, values, there in batches:
        names, n = keys.to_numpy(), len(keys)
        if not n:
            yield pd.DataFrame({"total": [], "counted": [], "place": []}, dtype=np.int64)
            continue
        grown = np.cumsum(np.stack([values.to_numpy(np.int64), there.to_numpy(np.int64)]), axis=1)
        new = np.r_[names[0] != key, names[1:] != names[:-1]]
        # What had been summed before the key of each row began; the first key may be an old one.
        begin = np.maximum.accumulate(np.where(new, np.arange(n), -1))
        before = np.where(begin > 0, grown[:, begin - 1], 0)
        out = grown - before + np.where(begin < 0, sums[:, None], 0)
        yield pd.DataFrame({"total": out[0], "counted": out[1], "place": np.arange(place, place + n)})
        key, sums, place = names[-1], out[:, -1], place + n


def _carried(ends: list) -> list[tuple[int, int, int, int]]:
    """(part, key, total, counted): what the first key of each partition brings from earlier ones."""
    out, key, total, counted = [], None, 0, 0
    for part, first, last in ends:
        if first == key:
            out.append((part, key, total, counted))
        whole = first == key == last["key"]  # the partition only continues the key
        total, counted = last["total"] + total * whole, last["counted"] + counted * whole
        key = last["key"]
    return out


def running_total(
    df: DataFrame, value: str | Column, partition_by: Sequence[str], order_by: Sequence[str | Column], alias: str
) -> DataFrame:
    """``df`` with ``alias``, the cumulative sum of the integer ``value`` per ``partition_by``.

    Equivalent to ``sum(value) over (partition by P order by O rows between unbounded preceding and
    current row)``: nulls are skipped, and the result is null while every value so far is null. Rows
    that tie on all of ``order_by`` follow each other in any order.

    No task holds a whole partition of the window, however many rows one key has. A single range
    shuffle by (P, O) spreads the rows, each task sums its own, and only the total of the key that
    crosses into the next partition is carried forward: at most one row per partition, which is
    what the driver sees and what is broadcast. The summed rows are stored in between, because
    totals and rows must come from the same ranges.
    """
    column = F.col(value) if isinstance(value, str) else value
    keys = [F.col(k).asc_nulls_first() for k in partition_by]
    order = [*keys, *order_by]
    # Null flags keep (null, x) apart from (x, null), which hash alike.
    name = F.xxhash64(*[c for k in partition_by for c in (F.isnull(k), F.col(k))]) if partition_by else F.lit(0)
    rows = df.withColumns(
        {"_key": name.cast("bigint"), "_value": F.coalesce(column.cast("bigint"), F.lit(0)), "_there": column.isNotNull()}
    )
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    summed = stored(
        rows.select(
            *df.columns,
            "_key",
            F.spark_partition_id().alias("_part"),
            # Not deterministic to the planner: a later filter must not slip below the sum.
            _within_partition.asNondeterministic()("_key", "_value", "_there").alias("_own"),
        ),
        "running",
    )
    last = F.struct(F.col("_key").alias("key"), "_own.total", "_own.counted")
    ends = summed.groupBy("_part").agg(F.min_by("_key", "_own.place"), F.max_by(last, "_own.place"))
    carried = df.sparkSession.createDataFrame(
        _carried(sorted(ends.collect(), key=lambda r: r["_part"])), "_part int, _key bigint, _total bigint, _counted bigint"
    )
    total = F.col("_own.total") + F.coalesce("_total", F.lit(0))
    there = F.col("_own.counted") + F.coalesce("_counted", F.lit(0)) > 0
    joined = summed.join(F.broadcast(carried), ["_part", "_key"], "left")
    return joined.select(*df.columns, F.when(there, total).alias(alias))
