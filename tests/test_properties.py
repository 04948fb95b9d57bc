"""Properties that must hold whatever the data: order independence, idempotence, totals."""

from __future__ import annotations

from pyspark.sql import functions as F

from tunefold import queries
from tunefold.plans import gold, silver
from tunefold.sources.landed import read_landed


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_silver_does_not_depend_on_row_order_or_partitioning(spark, odd_root):
    artists = read_landed(spark, odd_root, "artist_snapshots")
    shuffled = artists.repartition(5, F.rand(7)).orderBy(F.rand(3))
    assert _rows(silver.stg_artists(artists)) == _rows(silver.stg_artists(shuffled))


def test_latest_snapshot_is_idempotent(spark, odd_root):
    once = silver.stg_artists(read_landed(spark, odd_root, "artist_snapshots"))
    again = once.select(
        "id",
        "name",
        F.struct(F.col("web_url").alias("web")).alias("external_urls"),
        F.when(F.col("image_url").isNotNull(), F.array(F.struct(F.col("image_url").alias("url"), F.lit(1).cast("bigint").alias("height")))).alias("images"),
        F.col("extraction_date").alias("_extraction_date"),
        F.col("extraction_timestamp").alias("_extraction_timestamp"),
    )
    assert _rows(silver.stg_artists(again)) == _rows(once)


def test_track_streams_keeps_chart_rows_and_running_totals_end_at_group_sums(spark, small_root):
    charts = queries.load_chart_files(spark, small_root)
    ts = queries.track_streams(spark, small_root)
    assert ts.count() == charts.count()
    last = ts.groupBy("track_id", "country").agg(F.max("cumulative_streams").alias("last"), F.sum("streams").alias("total"))
    assert last.where(~F.col("last").eqNullSafe(F.col("total"))).count() == 0


def test_monthly_shares_sum_to_about_100(spark, small_root):
    ts = queries.track_streams(spark, small_root)
    sums = ts.groupBy("country", "chart_year", "chart_month").agg(F.sum("pct_monthly_streams").alias("s"))
    assert sums.where(F.col("s").isNotNull() & (F.abs(F.col("s") - 100) > 0.05)).count() == 0


def test_playlist_shares_sum_to_about_100(spark, small_root):
    total = queries.playlist_insights(spark, small_root).agg(F.sum("pct_of_total")).first()[0]
    assert abs(total - 100) < 0.1


def test_album_trends_month_end_equals_month_to_date(spark, small_root):
    t = queries.album_trends(spark, small_root)
    per_month = t.groupBy("release_year", "release_month").agg(
        F.max("cumulative_albums_in_year").alias("running"), F.sum("album_count").alias("n")
    )
    expected = per_month.withColumn(
        "mtd", F.sum("n").over(__import__("pyspark.sql", fromlist=["Window"]).Window.partitionBy("release_year").orderBy("release_month"))
    )
    assert expected.where(F.col("running") != F.col("mtd")).count() == 0


def test_chart_reload_is_idempotent(spark, small_root):
    entries = read_landed(spark, small_root, "chart_entries")
    twice = entries.unionByName(entries)
    from tunefold.plans import charts

    assert _rows(charts.load_chart_files(twice)) == _rows(charts.load_chart_files(entries))


def test_gold_marts_on_empty_input(spark, small_root):
    albums = silver.stg_albums(read_landed(spark, small_root, "album_snapshots").limit(0))
    assert gold.album_trends(albums).count() == 0
    assert gold.release_patterns(albums).count() == 0
