"""Analyses across markets: headline-number cube, local hits, uncatalogued hits, artist fame."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunefold.functions import strip_text, utc_date
from tunefold.operators import latest_per_key, left_lookup
from tunefold.plans import duckdb_text as _sql
from tunefold.sources.tables import stored

CONTROLS = ["country", "chart_type", "year_month"]


def _with_month(charts: DataFrame) -> DataFrame:
    return charts.withColumn("year_month", F.date_format("chart_date", "yyyy-MM"))


def stream_kpi_cube(charts: DataFrame) -> DataFrame:
    """Headline numbers for every setting of the dashboard's controls; null stands for "all".

    Chart rows are first reduced to one row per track and setting, and to one per chart date, so
    that the eight groupings of the cube expand those and not the rows themselves.
    """
    charts = _with_month(charts)
    tracks = charts.groupBy(*CONTROLS, "track_id").agg(F.sum("streams").alias("streams"))
    plays = tracks.cube(*CONTROLS).agg(
        F.sum("streams").alias("total_streams"), F.count_distinct("track_id").alias("unique_tracks")
    )
    dates = charts.select(*CONTROLS, "chart_date", F.col("country").alias("market")).distinct()
    reach = dates.cube(*CONTROLS).agg(
        F.count_distinct("market").alias("countries"), F.count_distinct("chart_date").alias("chart_dates")
    )
    same = [plays[c].eqNullSafe(reach[c]) for c in CONTROLS]
    return plays.join(reach, same).select(
        *[plays[c] for c in CONTROLS], "total_streams", "unique_tracks", "countries", "chart_dates"
    )


def market_local_share(charts: DataFrame) -> DataFrame:
    """Per country and month, the tracks and plays that chart in no other country that month.

    The worldwide chart and rows without a track id are left out.
    """
    rows = _with_month(charts).where((F.col("track_id") != "") & (F.col("country") != "GLOBAL"))
    per_track = rows.groupBy("country", "year_month", "track_id").agg(
        F.coalesce(F.sum("streams"), F.lit(0)).alias("streams")
    )
    # one row per country in each window
    markets = F.count(F.lit(1)).over(Window.partitionBy("track_id", "year_month"))
    shares = (
        per_track.withColumn("is_local", markets == 1)
        .groupBy("country", "year_month")
        .agg(
            F.count(F.lit(1)).alias("tracks"),
            F.count_if("is_local").alias("local_tracks"),
            F.sum("streams").alias("streams"),
            F.sum(F.when(F.col("is_local"), F.col("streams")).otherwise(0)).alias("local_streams"),
        )
    )
    pct = F.when(F.col("streams") != 0, F.lit(100.0) * F.col("local_streams") / F.col("streams"))
    return shares.withColumn("pct_local_streams", pct)


def match_uncatalogued_tracks(charts: DataFrame, tracks: DataFrame) -> DataFrame:
    """Charting track ids the catalogue lacks, with the catalogue tracks of equal title and artist.

    A catalogue artist matches the whole credit line or its leading credits. Names compare in lower
    case without white space at their ends. Catalogue tracks are counted per name first, so a common
    title joins as one row; a catalogue track has one name, so the counts add up. The chart rows are
    read once, and counted per track and name before anything is joined.
    """
    named = (
        charts.where(F.col("track_id") != "")
        .groupBy("track_id", "track_name", "artist_names")
        .agg(F.count(F.lit(1)).alias("chart_rows"), F.sum("streams").alias("streams"))
    )
    missing = stored(named.join(tracks.select(F.col("id").alias("track_id")), "track_id", "left_anti"), "uncatalogued")
    totals = missing.groupBy("track_id").agg(F.sum("chart_rows").alias("chart_rows"), F.sum("streams").alias("streams"))

    def name(c):
        return F.lower(strip_text(c))

    credits = F.split("artist_names", ", ")
    leading = F.transform(credits, lambda _, i: F.array_join(F.slice(credits, 1, i + 1), ", "))
    names = missing.select("track_id", name("track_name").alias("title"), name("artist_names").alias("artist_names"))
    keys = names.distinct().select("track_id", "title", F.explode(leading).alias("artist")).distinct()
    catalogue = (
        tracks.select("id", name("name").alias("title"), name("primary_artist_name").alias("artist"))
        .where("title != '' and artist != ''")
        .groupBy("title", "artist")
        .agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("least_id"))
    )
    matches = (
        keys.join(catalogue, ["title", "artist"])
        .groupBy("track_id")
        .agg(F.sum("n").alias("candidates"), F.min("least_id").alias("matched_track_id"))
    )
    return totals.join(matches, "track_id", "left").select(
        "track_id", "chart_rows", "streams", F.coalesce("candidates", F.lit(0)).alias("candidates"), "matched_track_id"
    )


def streams_with_artist_popularity(charts: DataFrame, tracks: DataFrame, profiles: DataFrame) -> DataFrame:
    """Chart rows with their artist's popularity and followers as known on the chart date.

    ``profiles`` holds flat profile versions. Each artist's versions, one per extraction date, lie
    in one array that the look-up carries to the chart rows, so no row is multiplied by them.
    """
    versions = latest_per_key(
        profiles.withColumn("day", utc_date("extraction_timestamp")),
        ["id", "day"],
        "extraction_timestamp",
        tiebreak=profiles.columns[1:],
    )
    by_artist = versions.groupBy(F.col("id").alias("artist_id")).agg(
        F.sort_array(
            F.collect_list(F.struct("day", "extraction_timestamp", "popularity", "followers"))
        ).alias("versions")
    )
    artists = tracks.select(F.col("id").alias("track_id"), F.col("primary_artist_id").alias("artist_id"))
    known = left_lookup(charts, left_lookup(artists, by_artist, "artist_id"), "track_id")
    past = F.filter("versions", lambda v: v.getField("day") <= F.col("chart_date"))
    return known.withColumn("last", F.get(past, F.size(past) - 1)).select(
        "chart_date",
        "country",
        "chart_type",
        "rank",
        "track_id",
        "streams",
        "artist_id",
        "last.popularity",
        "last.followers",
        F.col("last.extraction_timestamp").alias("profile_timestamp"),
    )


# Reference statements (DuckDB) of what the queries return, used by the tests.
_CHARTS = _sql.chart_fact_ctes()

STREAM_KPI_CUBE_SQL = f"""WITH {_CHARTS},
s AS (SELECT *, strftime(chart_date, '%Y-%m') AS year_month, country AS market FROM charts)
SELECT country, chart_type, year_month, CAST(sum(streams) AS BIGINT) AS total_streams,
       count(DISTINCT track_id) AS unique_tracks, count(DISTINCT market) AS countries,
       count(DISTINCT chart_date) AS chart_dates
FROM s GROUP BY CUBE (country, chart_type, year_month)"""

MARKET_LOCAL_SHARE_SQL = f"""WITH {_CHARTS},
s AS (SELECT *, strftime(chart_date, '%Y-%m') AS year_month FROM charts WHERE track_id <> '' AND country <> 'GLOBAL'),
r AS (SELECT *, NOT EXISTS (SELECT 1 FROM s o WHERE o.track_id = s.track_id AND o.year_month = s.year_month
                            AND o.country <> s.country) AS is_local FROM s)
SELECT country, year_month, count(DISTINCT track_id) AS tracks,
       count(DISTINCT track_id) FILTER (is_local) AS local_tracks,
       CAST(coalesce(sum(streams), 0) AS BIGINT) AS streams,
       CAST(coalesce(sum(streams) FILTER (is_local), 0) AS BIGINT) AS local_streams,
       100.0 * coalesce(sum(streams) FILTER (is_local), 0) / nullif(sum(streams), 0) AS pct_local_streams
FROM r GROUP BY ALL"""
