"""Sketch-based queries stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from tunefold import queries


def _within(est, exact, rel):
    return abs(est - exact) <= rel * exact


def test_approx_kpis_within_two_percent(spark, mid_root):
    approx = queries.approx_stream_kpis(spark, mid_root).first()
    exact = queries.stream_kpis(spark, mid_root).first()
    assert approx.total_streams == exact.total_streams
    for col in ("unique_tracks", "countries", "chart_dates"):
        assert _within(approx[col], exact[col], 0.02), col


def test_approx_monthly_reach_within_five_percent(spark, mid_root):
    charts = queries.load_chart_files(spark, mid_root)
    exact = {
        (r.country, r.year_month): (r.streams, r.n)
        for r in charts.groupBy("country", F.date_format("chart_date", "yyyy-MM").alias("year_month"))
        .agg(F.sum("streams").alias("streams"), F.count_distinct("track_id").alias("n"))
        .collect()
    }
    for r in queries.approx_monthly_track_reach(spark, mid_root).collect():
        streams, n = exact[(r.country, r.year_month)]
        assert r.streams == streams and _within(r.distinct_tracks, n, 0.05)


def _rank_ok(sorted_values, value, q):
    n = len(sorted_values)
    positions = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(p - q * n) <= 0.01 * n + 1 for p in positions)


def test_approx_quantiles_within_rank_error(spark, mid_root):
    charts = queries.load_chart_files(spark, mid_root).where(F.col("streams").isNotNull())
    groups = {}
    for r in charts.select("country", "chart_type", "streams").collect():
        groups.setdefault((r.country, r.chart_type), []).append(r.streams)
    for r in queries.approx_stream_quantiles(spark, mid_root).collect():
        values = sorted(groups[(r.country, r.chart_type)])
        assert r.entries == len(values)
        assert r.p50 <= r.p90 <= r.p99
        assert _rank_ok(values, r.p50, 0.5) and _rank_ok(values, r.p90, 0.9) and _rank_ok(values, r.p99, 0.99)


def test_approx_playlist_median_within_rank_error(spark, mid_root):
    exact = {(r.size_bucket, r.is_public, r.is_collaborative): r for r in queries.playlist_insights(spark, mid_root).collect()}
    sizes = {}
    for r in queries.stg_playlists(spark, mid_root).where(F.col("track_count").isNotNull()).collect():
        bucket = next(label for bound, label in [(10, "micro (< 10)"), (50, "small (10-49)"), (200, "medium (50-199)"), (1000, "large (200-999)"), (10**18, "mega (1000+)")] if r.track_count < bound)
        sizes.setdefault((bucket, r.is_public, r.is_collaborative), []).append(r.track_count)
    for r in queries.approx_playlist_median(spark, mid_root).collect():
        key = (r.size_bucket, r.is_public, r.is_collaborative)
        assert r.playlist_count == exact[key].playlist_count and r.avg_tracks == exact[key].avg_tracks
        assert _rank_ok(sorted(sizes[key]), r.median_tracks, 0.5)
