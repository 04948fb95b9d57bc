"""Stored serving views, the refresh from response pages, and the forecast of plays."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tunefold import queries
from tunefold.plans import forecast, views


def test_stored_views_equal_the_serving_queries_and_follow_their_marts(spark, small_root):
    sizes = {r["view_name"]: (r["row_count"], r["column_count"]) for r in queries.publish_serving_views(spark, small_root).collect()}
    assert set(sizes) == set(views.STORED_VIEWS)
    other = spark.newSession()
    for view in views.STORED_VIEWS:
        stored = spark.table(f"tunefold_serving.{view}")
        expected = getattr(queries, view)(spark, small_root)
        assert stored.columns == expected.columns and sizes[view] == (expected.count(), len(expected.columns))
        assert stored.exceptAll(expected).count() == 0
    mart = spark.table("tunefold_serving.playlist_insights").limit(1).toPandas()
    spark.createDataFrame(mart, spark.table("tunefold_serving.playlist_insights").schema).write.mode("overwrite").saveAsTable(
        "tunefold_serving.playlist_insights")
    assert other.table("tunefold_serving.lk_playlist_insights").count() == 1


def _charts(spark, rows):
    return spark.createDataFrame(
        [(c, t, k, dt.date(2026, 1, d), s) for c, t, k, d, s in rows],
        "country string, chart_type string, track_id string, chart_date date, streams bigint")


def test_forecast_follows_a_steady_trend_and_repeats_what_is_new(spark):
    rising = [("FR", "weekly", "a", d, 100 * d) for d in (1, 2, 3, 4)]
    rows = rising + [("FR", "Weekly", "b", 4, 50), ("FR", "weekly", "", 4, 9), ("FR", "weekly", "c", 4, None), ("US", "daily", "a", 2, 7)]
    found = {(r["country"], r["track_id"]): r for r in forecast.forecast_chart_streams(_charts(spark, rows)).collect()}
    assert set(found) == {("FR", "a"), ("FR", "b"), ("US", "a")}
    a, b, us = found["FR", "a"], found["FR", "b"], found["US", "a"]
    assert (a["streams"], a["previous_streams"]) == (400, 300)
    assert a["backtest"] == pytest.approx(320) and a["forecast"] == pytest.approx(420)
    assert (b["previous_streams"], b["backtest"], b["forecast"]) == (None, None, 50)
    assert us["forecast"] == 7


def test_backtest_is_about_as_good_as_repeating_the_last_plays(spark, mid_root):
    rows = queries.forecast_chart_streams(spark, mid_root).where("previous_streams is not null")
    ours, naive = rows.agg(F.sum(F.abs(F.col("backtest") - F.col("streams"))), F.sum(F.abs(F.col("previous_streams") - F.col("streams")))).first()
    assert ours <= 1.05 * naive
