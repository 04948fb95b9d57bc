"""Entry points: one function per query, each taking (spark, root) and returning a DataFrame.

``root`` is the folder holding the landed tables (``{root}/{table}.parquet``). Every function
reads whole tables and composes the plan functions; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefold.plans import (
    analytics,
    charts,
    date_ranges,
    forecast,
    gold,
    graph,
    lakehouse,
    markets,
    reports,
    schema_inference,
    silver,
    views,
)
from tunefold.session import scratch_dir
from tunefold.streaming import pages as streaming_pages
from tunefold.sources.landed import SNAPSHOT_TABLES, Landed
from tunefold.sources.tables import stored


# --- chart load -----------------------------------------------------------------------------


def load_chart_files(spark: SparkSession, root: str) -> DataFrame:
    return charts.load_chart_files(Landed(spark, root).chart_entries)


def chart_rows_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return charts.chart_rows_quarantine(Landed(spark, root).chart_entries)


def chart_file_audit(spark: SparkSession, root: str) -> DataFrame:
    return charts.chart_file_audit(Landed(spark, root).chart_entries)


def chart_value_checks(spark: SparkSession, root: str) -> DataFrame:
    return charts.chart_value_checks(load_chart_files(spark, root))


# --- silver -----------------------------------------------------------------------------------


def stg_artists(spark: SparkSession, root: str) -> DataFrame:
    return silver.stg_artists(Landed(spark, root).artist_snapshots)


def stg_albums(spark: SparkSession, root: str) -> DataFrame:
    return silver.stg_albums(Landed(spark, root).album_snapshots)


def stg_albums_full(spark: SparkSession, root: str) -> DataFrame:
    landed = Landed(spark, root)
    return silver.stg_albums_full(landed.album_snapshots, landed.artist_album_snapshots)


def stg_tracks(spark: SparkSession, root: str) -> DataFrame:
    landed = Landed(spark, root)
    return silver.stg_tracks(landed.track_snapshots, landed.album_track_snapshots)


def stg_playlists(spark: SparkSession, root: str) -> DataFrame:
    return silver.stg_playlists(Landed(spark, root).playlist_snapshots)


def latest_artist_profiles(spark: SparkSession, root: str) -> DataFrame:
    return silver.latest_artist_profiles(Landed(spark, root).artist_profiles)


# --- gold -------------------------------------------------------------------------------------


def track_streams(spark: SparkSession, root: str) -> DataFrame:
    fact = charts.load_chart_files(Landed(spark, root).chart_entries, columns=gold.FACT_COLUMNS)
    return gold.track_streams(fact, stg_tracks(spark, root), stg_artists(spark, root))


def _enriched_charts(spark: SparkSession, root: str) -> DataFrame:
    return gold.enriched_charts(load_chart_files(spark, root), stg_tracks(spark, root), stg_artists(spark, root))


def _latest_enriched_charts(spark: SparkSession, root: str) -> DataFrame:
    newest = charts.load_chart_files(Landed(spark, root).chart_entries, latest_date_only=True)
    return gold.enriched_charts(newest, stg_tracks(spark, root), stg_artists(spark, root))


def top_artists(spark: SparkSession, root: str) -> DataFrame:
    return gold.top_artists(stg_artists(spark, root), stg_tracks(spark, root), stg_albums(spark, root))


def album_trends(spark: SparkSession, root: str) -> DataFrame:
    return gold.album_trends(stg_albums(spark, root))


def release_patterns(spark: SparkSession, root: str) -> DataFrame:
    return gold.release_patterns(stg_albums(spark, root))


def playlist_insights(spark: SparkSession, root: str) -> DataFrame:
    return gold.playlist_insights(stg_playlists(spark, root))


def approx_playlist_median(spark: SparkSession, root: str) -> DataFrame:
    return gold.playlist_insights(stg_playlists(spark, root), approx_median=True)


# --- serving views ----------------------------------------------------------------------------


def lk_streams(spark: SparkSession, root: str) -> DataFrame:
    return views.lk_streams(track_streams(spark, root))


def lk_artists(spark: SparkSession, root: str) -> DataFrame:
    return views.lk_artists(top_artists(spark, root))


def lk_album_trends(spark: SparkSession, root: str) -> DataFrame:
    return views.lk_album_trends(album_trends(spark, root))


def lk_release_patterns(spark: SparkSession, root: str) -> DataFrame:
    return views.lk_release_patterns(release_patterns(spark, root))


def lk_playlist_insights(spark: SparkSession, root: str) -> DataFrame:
    return views.lk_playlist_insights(playlist_insights(spark, root))


def lk_streams_weekly_summary(spark: SparkSession, root: str) -> DataFrame:
    return views.lk_streams_weekly_summary(views.lk_streams(_latest_enriched_charts(spark, root)))


# --- dashboard --------------------------------------------------------------------------------


def stream_calculated_fields(spark: SparkSession, root: str) -> DataFrame:
    return reports.stream_calculated_fields(track_streams(spark, root))


def stream_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.stream_kpis(_enriched_charts(spark, root))


def streams_over_time(spark: SparkSession, root: str) -> DataFrame:
    return reports.streams_over_time(_enriched_charts(spark, root))


def streams_by_country(spark: SparkSession, root: str) -> DataFrame:
    return reports.streams_by_country(_enriched_charts(spark, root))


def weekly_top_tracks(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekly_top_tracks(_latest_enriched_charts(spark, root))


def top_artists_by_streams(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_artists_by_streams(_enriched_charts(spark, root))


def artist_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return reports.artist_leaderboard(_enriched_charts(spark, root))


def artist_market_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.artist_market_share(_enriched_charts(spark, root))


def artist_rank_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.artist_rank_trend(_enriched_charts(spark, root))


def track_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return reports.track_leaderboard(_enriched_charts(spark, root))


def top_track_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_track_trend(_enriched_charts(spark, root))


def number_one_streams(spark: SparkSession, root: str) -> DataFrame:
    return reports.number_one_streams(_enriched_charts(spark, root))


def monthly_releases_by_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_releases_by_type(album_trends(spark, root))


def album_length_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.album_length_trend(album_trends(spark, root))


def prolific_artists(spark: SparkSession, root: str) -> DataFrame:
    return reports.prolific_artists(album_trends(spark, root))


def playlist_size_mix(spark: SparkSession, root: str) -> DataFrame:
    return reports.playlist_size_mix(playlist_insights(spark, root))


def playlist_segments(spark: SparkSession, root: str) -> DataFrame:
    return reports.playlist_segments(playlist_insights(spark, root))


def playlist_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.playlist_kpis(playlist_insights(spark, root))


# --- quality ----------------------------------------------------------------------------------


# --- ingest -----------------------------------------------------------------------------------


# --- analytics --------------------------------------------------------------------------------


def chart_track_runs(spark: SparkSession, root: str) -> DataFrame:
    return analytics.chart_track_runs(load_chart_files(spark, root))


def release_to_chart_lag(spark: SparkSession, root: str) -> DataFrame:
    return analytics.release_to_chart_lag(_enriched_charts(spark, root))


def market_weekly_movers(spark: SparkSession, root: str) -> DataFrame:
    return analytics.market_weekly_movers(load_chart_files(spark, root))


def label_market_share(spark: SparkSession, root: str) -> DataFrame:
    return analytics.label_market_share(load_chart_files(spark, root))


def top_tracks_per_country_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_tracks_per_country_month(_enriched_charts(spark, root))


def explicit_share_by_market(spark: SparkSession, root: str) -> DataFrame:
    return analytics.explicit_share_by_market(_enriched_charts(spark, root))


def catalogue_coverage(spark: SparkSession, root: str) -> DataFrame:
    return analytics.catalogue_coverage(load_chart_files(spark, root), stg_tracks(spark, root))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    return analytics.orphan_references(stg_artists(spark, root), stg_albums_full(spark, root), stg_tracks(spark, root))


def artist_genre_streams(spark: SparkSession, root: str) -> DataFrame:
    return analytics.artist_genre_streams(
        _enriched_charts(spark, root), stg_tracks(spark, root), latest_artist_profiles(spark, root)
    )


def artist_country_reach(spark: SparkSession, root: str) -> DataFrame:
    return analytics.artist_country_reach(_enriched_charts(spark, root), stg_tracks(spark, root))


def playlist_owner_stats(spark: SparkSession, root: str) -> DataFrame:
    return analytics.playlist_owner_stats(stg_playlists(spark, root))


def release_date_audit(spark: SparkSession, root: str) -> DataFrame:
    landed = Landed(spark, root)
    return analytics.release_date_audit(landed.album_snapshots, landed.artist_album_snapshots)


def snapshot_freshness(spark: SparkSession, root: str) -> DataFrame:
    landed = Landed(spark, root)
    return analytics.snapshot_freshness({name: getattr(landed, name) for name in SNAPSHOT_TABLES})


def recomputed_chart_history(spark: SparkSession, root: str) -> DataFrame:
    return analytics.recomputed_chart_history(load_chart_files(spark, root))


def artist_popularity_changes(spark: SparkSession, root: str) -> DataFrame:
    return analytics.artist_popularity_changes(Landed(spark, root).artist_profiles)


def playlist_size_history(spark: SparkSession, root: str) -> DataFrame:
    return analytics.playlist_size_history(Landed(spark, root).playlist_snapshots)


def chart_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    return analytics.chart_coverage_gaps(load_chart_files(spark, root))


def approx_stream_kpis(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_stream_kpis(_enriched_charts(spark, root))


def approx_stream_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_stream_quantiles(load_chart_files(spark, root))


def approx_monthly_track_reach(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_monthly_track_reach(load_chart_files(spark, root))


def date_range_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline numbers of every range of months, from one stored summary per chart."""
    summaries = stored(date_ranges.chart_date_summaries(load_chart_files(spark, root)), "chart-date-summaries")
    return date_ranges.date_range_kpis(summaries)


def stream_kpi_cube(spark: SparkSession, root: str) -> DataFrame:
    return markets.stream_kpi_cube(load_chart_files(spark, root))


def forecast_chart_streams(spark: SparkSession, root: str) -> DataFrame:
    plays = charts.load_chart_files(Landed(spark, root).chart_entries, columns=forecast.PLAY_COLUMNS)
    return forecast.forecast_chart_streams(plays)


def market_local_share(spark: SparkSession, root: str) -> DataFrame:
    return markets.market_local_share(load_chart_files(spark, root))


def match_uncatalogued_tracks(spark: SparkSession, root: str) -> DataFrame:
    return markets.match_uncatalogued_tracks(load_chart_files(spark, root), stg_tracks(spark, root))


def streams_with_artist_popularity(spark: SparkSession, root: str) -> DataFrame:
    profiles = silver.profile_projection(Landed(spark, root).artist_profiles)
    return markets.streams_with_artist_popularity(load_chart_files(spark, root), stg_tracks(spark, root), profiles)


# --- history, graph, refresh ------------------------------------------------------------------


def artist_credit_components(spark: SparkSession, root: str) -> DataFrame:
    landed = Landed(spark, root)
    lists = graph.credit_lists(
        [
            (landed.track_snapshots, F.col("artists")),
            (landed.album_track_snapshots, F.col("artists")),
            (landed.album_track_snapshots, F.col("album.artists")),
            (landed.album_snapshots, F.col("artists")),
            (landed.artist_album_snapshots, F.col("artists")),
        ]
    )
    return graph.artist_credit_components(lists)


def build_lakehouse(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh into a fresh folder under the session's shared checkpoint location."""
    return lakehouse.build_lakehouse(spark, root, scratch_dir(spark, "lakehouse"))


def staged_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Publish the tables as they stood before the latest harvest, then refresh them with it."""
    landed, warehouse = Landed(spark, root), scratch_dir(spark, "staged-lakehouse")
    feeds = ("artist_snapshots", "album_snapshots", "track_snapshots", "album_track_snapshots", "playlist_snapshots")
    latest = [getattr(landed, t).agg(F.max("_extraction_date")).first()[0] for t in feeds]
    day = max((d for d in latest if d), default=None)
    if day:
        lakehouse.staged_refresh(spark, lakehouse.landed_before(landed, day), warehouse)
    return lakehouse.staged_refresh(spark, landed, warehouse)


def refresh_from_responses(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh from response pages and chart rows alone, into fresh folders."""
    landed = Landed(spark, root)
    folders = scratch_dir(spark, "response-bronze"), scratch_dir(spark, "response-lakehouse")
    return lakehouse.refresh_from_responses(spark, landed.api_responses, landed.chart_entries, *folders)


def publish_serving_views(spark: SparkSession, root: str) -> DataFrame:
    """Save the five marts in the database ``tunefold_serving`` and publish the views over them."""
    marts = {
        "track_streams": track_streams(spark, root),
        "top_artists": top_artists(spark, root),
        "album_trends": album_trends(spark, root),
        "release_patterns": release_patterns(spark, root),
        "playlist_insights": playlist_insights(spark, root),
    }
    return views.publish_stored_views(spark, marts, "tunefold_serving", scratch_dir(spark, "serving"))


# --- incremental jobs -------------------------------------------------------------------------


# --- streaming --------------------------------------------------------------------------------


def stream_search_pages(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_dir(spark, "page-stream")
    sink = streaming_pages.SearchPageSink(spark, f"{work}/out")
    source = f"{root.rstrip('/')}/api_responses*.parquet"
    streaming_pages.start_page_stream(spark, source, sink, f"{work}/checkpoint").awaitTermination()
    sink.finish()
    return sink.records()


def infer_bronze_schemas(spark: SparkSession, root: str) -> DataFrame:
    return schema_inference.infer_bronze_schemas(Landed(spark, root).api_responses)
