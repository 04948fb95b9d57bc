"""File round trips: bronze NDJSON, silver and chart tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from tunefold.plans import charts, silver
from tunefold.sources.landed import read_landed
from tunefold.sources.tables import PartitionedTable


def test_silver_and_chart_tables_round_trip(spark, small_root):
    out = tempfile.mkdtemp(prefix="silver-")
    artists = silver.stg_artists(read_landed(spark, small_root, "artist_snapshots"))
    silver.write_silver(artists, os.path.join(out, "stg_artists"))
    silver.write_silver(artists, os.path.join(out, "stg_artists"))
    back = spark.read.parquet(os.path.join(out, "stg_artists"))
    assert back.count() == artists.count()
    assert back.groupBy("id").count().where("count > 1").count() == 0
    fact = charts.load_chart_files(read_landed(spark, small_root, "chart_entries"))
    charts.write_chart_table(fact, os.path.join(out, "charts"))
    assert spark.read.parquet(os.path.join(out, "charts")).count() == fact.count()


def test_partitions_are_written_once_and_emptied(spark, tmp_path):
    schema = "value int, day string"
    table = PartitionedTable(spark, str(tmp_path / "table"), spark.createDataFrame([], schema).schema, ["day"])
    days = [("a",), ("b",), ("c",)]
    table.replace_partitions(spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], schema), None, days)
    table.replace_partitions(spark.createDataFrame([(4, "b")], schema), None, days[:2])
    assert sorted(map(tuple, table.read().collect())) == [(3, "c"), (4, "b")]
    assert os.listdir(tmp_path) == ["table"]
