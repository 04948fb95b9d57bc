"""Running totals against a plain window."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tunefold.operators import running_total


@pytest.fixture(scope="module")
def plays(spark):
    """Half of all rows belong to one track; keys, dates and values can be null."""
    rng = random.Random(3)
    rows = []
    for i in range(6000):
        track = "hit" if i % 2 else rng.choice([None, "", "a", "b", f"t{rng.randint(0, 900)}"])
        streams = None if rng.random() < 0.3 else rng.choice([0, 5, 2**60 // 6000, -3])
        rows.append((i, track, rng.choice([None, "fr", "de"]) if track != "hit" else "fr", rng.choice([None, *range(40)]), streams))
    return spark.createDataFrame(rows, "no int, track string, country string, day int, streams long").repartition(7)


@pytest.mark.parametrize("partitions", ["1", "8", "61"])
def test_equals_a_plain_window(spark, plays, partitions):
    keys, order = ["track", "country"], [F.col("day").desc_nulls_last(), F.col("no")]
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = running_total(plays, "streams", keys, order, "total")
        window = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        expected = plays.withColumn("total", F.sum("streams").over(window))
        assert found.columns == expected.columns
        assert {r.no: r for r in found.collect()} == {r.no: r for r in expected.collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_counts_rows_without_a_key(plays):
    found = running_total(plays, F.lit(1), [], ["no"], "n").where("no >= 5990").collect()
    assert {r.no: r.n for r in found} == {i: i + 1 for i in range(5990, 6000)}


def test_empty_table(plays):
    assert running_total(plays.where("no < 0"), "streams", ["track"], ["no"], "total").count() == 0
