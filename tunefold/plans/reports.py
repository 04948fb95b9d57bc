"""Dashboard queries over the enriched chart fact, album trends and playlist segments.

Each function is the query behind one dashboard widget. Stream widgets take the enriched
chart fact after ``filter_streams`` (all filters optional); filters run before aggregation so
Catalyst can push them down to the scan of a saved fact partitioned by chart date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunefold.functions import month_label, round_ratio, scaled_integer
from tunefold.operators import top_k, top_k_with_rest
from tunefold.plans import duckdb_text as _sql
from tunefold.plans import gold as _gold
from tunefold.plans.views import rows_of_latest_date
from tunefold.session import checkpoint_root

DateLike = dt.date | str


def filter_streams(
    s: DataFrame,
    countries: Sequence[str] | None = None,
    start: DateLike | None = None,
    end: DateLike | None = None,
    chart_type: str | None = None,
    artists: Sequence[str] | None = None,
) -> DataFrame:
    """Apply the dashboard's optional controls: countries, date range, frequency, artists."""
    if countries is not None:
        s = s.where(F.col("country").isin(list(countries)))
    if start is not None:
        s = s.where(F.col("chart_date") >= F.lit(start).cast("date"))
    if end is not None:
        s = s.where(F.col("chart_date") <= F.lit(end).cast("date"))
    if chart_type is not None:
        s = s.where(F.col("chart_type") == F.lit(chart_type))
    if artists is not None:
        s = s.where(F.col("artist_name").isin(list(artists)))
    return s


def stream_calculated_fields(s: DataFrame) -> DataFrame:
    """Chart rows plus plays in millions, a top-ten flag, ISO week number and month label."""
    return s.select(
        "*",
        round_ratio("streams", F.lit(1_000_000), 2).alias("streams_m"),
        F.when(F.col("rank") <= 10, F.lit("Top 10")).otherwise(F.lit("11-200")).alias("top10_flag"),
        F.weekofyear("chart_date").cast("bigint").alias("week_no"),
        month_label("chart_date").alias("month_label"),
    )


def stream_kpis(s: DataFrame) -> DataFrame:
    """Total plays and distinct tracks, countries and chart dates, in one row."""
    return s.agg(
        F.sum("streams").alias("total_streams"),
        F.count_distinct("track_id").alias("unique_tracks"),
        F.count_distinct("country").alias("countries"),
        F.count_distinct("chart_date").alias("chart_dates"),
    )


def streams_over_time(s: DataFrame, by_country: bool = False) -> DataFrame:
    """Total plays per chart date, optionally per country too, in date order."""
    if by_country:
        out = s.groupBy("chart_date", "country").agg(F.sum("streams").alias("streams"))
    else:
        out = s.groupBy("chart_date").agg(F.sum("streams").alias("streams"))
        out = out.select("chart_date", F.lit(None).cast("string").alias("country"), "streams")
    return out.orderBy("chart_date", "country")


def streams_by_country(s: DataFrame) -> DataFrame:
    """Total plays and number of chart dates per country."""
    return s.groupBy("country").agg(
        F.sum("streams").alias("streams"), F.count_distinct("chart_date").alias("weeks")
    )


def weekly_top_tracks(s: DataFrame, k: int = 20) -> DataFrame:
    """Best-ranked entries of the latest chart date across all countries."""
    latest = rows_of_latest_date(s)
    groups = latest.groupBy("rank", "track_name", "artist_names", "country").agg(
        F.sum("streams").alias("streams"),
        F.max("weeks_on_chart").alias("weeks_on_chart"),
        F.min("peak_rank").alias("peak_rank"),
    )
    order = [F.col("rank").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ("track_name", "artist_names", "country")
    ]
    return top_k(groups, order, k)


def _artist_totals(s: DataFrame) -> DataFrame:
    return s.groupBy("artist_name").agg(F.sum("streams").alias("streams"))


def _by_streams() -> list[F.Column]:
    return [F.col("streams").desc_nulls_last(), F.col("artist_name").asc_nulls_last()]


def top_artists_by_streams(s: DataFrame, k: int = 15) -> DataFrame:
    """Artists with the most chart plays; uncatalogued tracks form one null-named group."""
    return top_k(_artist_totals(s), _by_streams(), k)


def artist_leaderboard(s: DataFrame, k: int = 20) -> DataFrame:
    """Artists by plays, with distinct charting tracks, longest run and best peak."""
    groups = s.groupBy("artist_name").agg(
        F.sum("streams").alias("streams"),
        F.count_distinct("track_id").alias("tracks"),
        F.max("weeks_on_chart").alias("max_weeks_on_chart"),
        F.min("peak_rank").alias("best_peak_rank"),
    )
    return top_k(groups, _by_streams(), k)


def artist_market_share(s: DataFrame, k: int = 10, rest_label: str = "Autres") -> DataFrame:
    """Share of plays of the ``k`` biggest artists, the others folded into one slice."""
    checkpoint_root(s.sparkSession)
    # one row per artist, stored: the top slices and the rest both start from it
    totals = _artist_totals(s).checkpoint()
    slices = top_k_with_rest(totals, "artist_name", "streams", _by_streams(), k, rest_label)
    # the slices partition every artist group, so their sum is the total of s; at most k + 1 rows
    total = F.sum("streams").over(Window.partitionBy())
    return slices.select(
        "artist_name",
        "streams",
        F.when(total != 0, F.lit(100.0) * F.col("streams") / total).alias("share_pct"),
    )


def artist_rank_trend(s: DataFrame, max_rank: int = 10) -> DataFrame:
    """Mean rank per chart date and artist over entries ranked ``max_rank`` or better."""
    return (
        s.where(F.col("rank") <= max_rank)
        .groupBy("chart_date", "artist_name")
        .agg(F.avg("rank").alias("avg_rank"), F.count(F.lit(1)).alias("entries"))
    )


def track_leaderboard(s: DataFrame, page: int | None = None, size: int = 25) -> DataFrame:
    """Per track, credits and country: plays, best rank and peak, run, duration, explicit flag.

    The mean duration is summed as exact hundredths, so it does not depend on the order in
    which partial sums meet. The explicit flag is the most frequent non-null value, false on
    a tie.
    """
    groups = s.groupBy("track_name", "artist_names", "country").agg(
        F.sum("streams").alias("streams"),
        F.min("rank").alias("best_rank"),
        F.min("peak_rank").alias("peak_rank"),
        F.max("weeks_on_chart").alias("weeks_on_chart"),
        F.sum(scaled_integer("duration_min", 2)).alias("_cents"),
        F.count("duration_min").alias("_durations"),
        F.count_if(F.col("explicit")).alias("_explicit_true"),
        F.count_if(~F.col("explicit")).alias("_explicit_false"),
    )
    out = groups.select(
        "track_name",
        "artist_names",
        "country",
        "streams",
        "best_rank",
        "peak_rank",
        "weeks_on_chart",
        (F.col("_cents") / (F.col("_durations") * F.lit(100.0))).alias("avg_duration_min"),
        F.when(F.col("_explicit_true") > F.col("_explicit_false"), F.lit(True))
        .when(F.col("_explicit_true") + F.col("_explicit_false") > 0, F.lit(False))
        .alias("explicit"),
    )
    order = [F.col("streams").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ("track_name", "artist_names", "country")
    ]
    if page is None:
        return out.orderBy(*order)
    return top_k(out, order, size, offset=page * size)


def top_track_trend(s: DataFrame, max_rank: int = 5) -> DataFrame:
    """Plays per chart date and track name over entries ranked ``max_rank`` or better."""
    return (
        s.where(F.col("rank") <= max_rank)
        .groupBy("chart_date", "track_name")
        .agg(F.sum("streams").alias("streams"))
        .orderBy("chart_date", "track_name")
    )


def number_one_streams(s: DataFrame) -> DataFrame:
    """Total plays and count of number-one entries."""
    return s.where(F.col("rank") == 1).agg(
        F.sum("streams").alias("streams"), F.count(F.lit(1)).alias("entries")
    )


def monthly_releases_by_type(t: DataFrame) -> DataFrame:
    """Albums released per month and type."""
    return (
        t.groupBy("year_month", "album_type")
        .agg(F.sum("album_count").alias("album_count"))
        .orderBy("year_month", F.col("album_type").asc_nulls_last())
    )


def _exact_mean_of_tenths(c: str) -> F.Column:
    return F.sum(scaled_integer(c, 1)) / (F.count(c) * F.lit(10.0))


def album_length_trend(t: DataFrame) -> DataFrame:
    """Unweighted monthly mean of average tracks per full-length album."""
    return (
        t.where(F.col("album_type") == "album")
        .groupBy("year_month")
        .agg(_exact_mean_of_tenths("avg_tracks_per_album").alias("avg_tracks"))
        .orderBy("year_month")
    )


def prolific_artists(t: DataFrame) -> DataFrame:
    """Artists by albums released since 2000, with mean length and first and last year."""
    return (
        t.groupBy("primary_artist_name")
        .agg(
            F.sum("album_count").alias("albums"),
            _exact_mean_of_tenths("avg_tracks_per_album").alias("avg_tracks"),
            F.min("release_year").alias("first_year"),
            F.max("release_year").alias("last_year"),
        )
        .orderBy(F.col("albums").desc_nulls_last(), F.col("primary_artist_name").asc_nulls_last())
    )


def playlist_size_mix(p: DataFrame) -> DataFrame:
    """Playlists per size bucket with the mean segment share."""
    return p.groupBy("size_bucket").agg(
        F.sum("playlist_count").alias("playlists"),
        (F.sum(scaled_integer("pct_of_total", 2)) / (F.count("pct_of_total") * F.lit(100.0))).alias(
            "avg_pct_of_total"
        ),
    )


def playlist_segments(p: DataFrame) -> DataFrame:
    """The segments table ordered by mean playlist size."""
    return p.select(
        "size_bucket",
        "is_public",
        "is_collaborative",
        "playlist_count",
        "avg_tracks",
        "median_tracks",
        "unique_owners",
        "pct_of_total",
    ).orderBy(
        F.col("avg_tracks").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in ("size_bucket", "is_public", "is_collaborative")],
    )


def playlist_kpis(p: DataFrame) -> DataFrame:
    """Total playlists, percentage public and median of the segment medians."""
    total = F.sum("playlist_count")
    public = F.sum(F.when(F.col("is_public"), F.col("playlist_count")).otherwise(F.lit(0)))
    return p.agg(
        total.alias("total_playlists"),
        (F.lit(100.0) * public / total).alias("pct_public"),
        F.median("median_tracks").alias("median_size"),
    )


# Reference statements (DuckDB) of what the reports return, used by the tests.
_S = _gold.TRACK_STREAMS_CTES

STREAM_CALCULATED_FIELDS_SQL = f"""WITH {_S}
SELECT *, {_sql.round_ratio('streams', '1000000', 2)} AS streams_m,
       CASE WHEN rank <= 10 THEN 'Top 10' ELSE '11-200' END AS top10_flag,
       CAST(weekofyear(chart_date) AS BIGINT) AS week_no, strftime(chart_date, '%b %Y') AS month_label
FROM track_streams"""

STREAM_KPIS_SQL = f"""WITH {_S}
SELECT CAST(sum(streams) AS BIGINT) AS total_streams, count(DISTINCT track_id) AS unique_tracks,
       count(DISTINCT country) AS countries, count(DISTINCT chart_date) AS chart_dates
FROM track_streams"""

STREAMS_OVER_TIME_SQL = f"""WITH {_S}
SELECT chart_date, CAST(NULL AS VARCHAR) AS country, CAST(sum(streams) AS BIGINT) AS streams
FROM track_streams GROUP BY chart_date ORDER BY chart_date"""

STREAMS_BY_COUNTRY_SQL = f"""WITH {_S}
SELECT country, CAST(sum(streams) AS BIGINT) AS streams, count(DISTINCT chart_date) AS weeks
FROM track_streams GROUP BY country"""

WEEKLY_TOP_TRACKS_SQL = f"""WITH {_S}
SELECT rank, track_name, artist_names, country, CAST(sum(streams) AS BIGINT) AS streams,
       max(weeks_on_chart) AS weeks_on_chart, min(peak_rank) AS peak_rank
FROM track_streams WHERE chart_date = (SELECT max(chart_date) FROM track_streams)
GROUP BY ALL ORDER BY rank NULLS LAST, track_name, artist_names, country LIMIT 20"""

_ARTIST_ORDER = "streams DESC NULLS LAST, artist_name ASC NULLS LAST"

TOP_ARTISTS_BY_STREAMS_SQL = f"""WITH {_S}
SELECT artist_name, CAST(sum(streams) AS BIGINT) AS streams FROM track_streams
GROUP BY artist_name ORDER BY {_ARTIST_ORDER} LIMIT 15"""

ARTIST_LEADERBOARD_SQL = f"""WITH {_S}
SELECT artist_name, CAST(sum(streams) AS BIGINT) AS streams, count(DISTINCT track_id) AS tracks,
       max(weeks_on_chart) AS max_weeks_on_chart, min(peak_rank) AS best_peak_rank
FROM track_streams GROUP BY artist_name ORDER BY {_ARTIST_ORDER} LIMIT 20"""

ARTIST_MARKET_SHARE_SQL = f"""WITH {_S},
per_artist AS (SELECT artist_name, CAST(sum(streams) AS BIGINT) AS streams FROM track_streams GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY {_ARTIST_ORDER}) AS rn FROM per_artist),
slices AS (
  SELECT artist_name, streams FROM ranked WHERE rn <= 10
  UNION ALL
  SELECT 'Autres', CAST(sum(streams) AS BIGINT) FROM ranked WHERE rn > 10 HAVING count(*) > 0
)
SELECT artist_name, streams,
       CASE WHEN (SELECT sum(streams) FROM track_streams) <> 0
            THEN 100.0 * streams / (SELECT sum(streams) FROM track_streams) END AS share_pct
FROM slices"""

ARTIST_RANK_TREND_SQL = f"""WITH {_S}
SELECT chart_date, artist_name, avg(rank) AS avg_rank, count(*) AS entries
FROM track_streams WHERE rank <= 10 GROUP BY ALL"""

TRACK_LEADERBOARD_SQL = f"""WITH {_S}
SELECT track_name, artist_names, country, CAST(sum(streams) AS BIGINT) AS streams,
       min(rank) AS best_rank, min(peak_rank) AS peak_rank, max(weeks_on_chart) AS weeks_on_chart,
       sum(CAST(round(duration_min * 100) AS BIGINT)) / (count(duration_min) * 100.0) AS avg_duration_min,
       CASE WHEN count(*) FILTER (WHERE explicit) > count(*) FILTER (WHERE NOT explicit) THEN true
            WHEN count(explicit) > 0 THEN false END AS explicit
FROM track_streams GROUP BY ALL
ORDER BY streams DESC NULLS LAST, track_name, artist_names, country"""

TOP_TRACK_TREND_SQL = f"""WITH {_S}
SELECT chart_date, track_name, CAST(sum(streams) AS BIGINT) AS streams
FROM track_streams WHERE rank <= 5 GROUP BY ALL ORDER BY chart_date, track_name"""

NUMBER_ONE_STREAMS_SQL = f"""WITH {_S}
SELECT CAST(sum(streams) AS BIGINT) AS streams, count(*) AS entries FROM track_streams WHERE rank = 1"""

_T = _gold.ALBUM_TRENDS_CTES

MONTHLY_RELEASES_BY_TYPE_SQL = f"""WITH {_T}
SELECT year_month, album_type, CAST(sum(album_count) AS BIGINT) AS album_count
FROM album_trends GROUP BY ALL ORDER BY year_month, album_type NULLS LAST"""

ALBUM_LENGTH_TREND_SQL = f"""WITH {_T}
SELECT year_month,
       sum(CAST(round(avg_tracks_per_album * 10) AS BIGINT)) / (count(avg_tracks_per_album) * 10.0) AS avg_tracks
FROM album_trends WHERE album_type = 'album' GROUP BY year_month ORDER BY year_month"""

PROLIFIC_ARTISTS_SQL = f"""WITH {_T}
SELECT primary_artist_name, CAST(sum(album_count) AS BIGINT) AS albums,
       sum(CAST(round(avg_tracks_per_album * 10) AS BIGINT)) / (count(avg_tracks_per_album) * 10.0) AS avg_tracks,
       min(release_year) AS first_year, max(release_year) AS last_year
FROM album_trends GROUP BY 1 ORDER BY albums DESC NULLS LAST, primary_artist_name NULLS LAST"""

_P = _gold.PLAYLIST_INSIGHTS_CTES

PLAYLIST_SIZE_MIX_SQL = f"""WITH {_P}
SELECT size_bucket, CAST(sum(playlist_count) AS BIGINT) AS playlists,
       sum(CAST(round(pct_of_total * 100) AS BIGINT)) / (count(pct_of_total) * 100.0) AS avg_pct_of_total
FROM playlist_insights GROUP BY 1"""

PLAYLIST_SEGMENTS_SQL = f"""WITH {_P}
SELECT size_bucket, is_public, is_collaborative, playlist_count, avg_tracks, median_tracks,
       unique_owners, pct_of_total
FROM playlist_insights
ORDER BY avg_tracks DESC NULLS LAST, size_bucket NULLS LAST, is_public NULLS LAST, is_collaborative NULLS LAST"""

PLAYLIST_KPIS_SQL = f"""WITH {_P}
SELECT CAST(sum(playlist_count) AS BIGINT) AS total_playlists,
       100.0 * sum(CASE WHEN is_public THEN playlist_count ELSE 0 END) / sum(playlist_count) AS pct_public,
       median(median_tracks) AS median_size
FROM playlist_insights"""
