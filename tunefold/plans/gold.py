"""Gold marts: enriched chart fact, artist activity, album trends, release patterns, playlists.

Aggregations run before joins wherever the result allows it, totals used as denominators
come from map-side aggregates joined back rather than from partition-wide windows, and running
totals are parallel prefix sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunefold.functions import round_ratio, scaled_integer
from tunefold.operators import left_lookup, running_total
from tunefold.plans import duckdb_text as _sql

TRACK_STREAMS_COLUMNS = [
    "chart_date",
    "country",
    "chart_type",
    "chart_year",
    "chart_month",
    "year_month",
    "rank",
    "peak_rank",
    "weeks_on_chart",
    "track_id",
    "track_name",
    "artist_names",
    "duration_min",
    "explicit",
    "album_release_date",
    "artist_name",
    "streams",
    "cumulative_streams",
    "pct_monthly_streams",
]

DEFAULT_AS_OF = dt.date(2026, 6, 1)


def _year_month(date_col: str) -> F.Column:
    return F.date_format(F.col(date_col), "yyyy-MM")


def track_catalogue(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """One row per catalogue track with the fields the chart fact needs and its artist's name.

    Tracks are joined to artists once, on the small catalogue side, so the large chart fact
    needs a single lookup join afterwards.
    """
    slim = tracks.select(
        F.col("id").alias("track_id"),
        F.col("name").alias("catalogue_track_name"),
        "duration_min",
        "explicit",
        "album_release_date",
        "primary_artist_id",
        F.lit(True).alias("_in_catalogue"),
    )
    names = artists.select(F.col("id").alias("primary_artist_id"), F.col("name").alias("artist_name"))
    return left_lookup(slim, names, "primary_artist_id").drop("primary_artist_id")


#: Columns of the chart table that the enriched fact is made from.
FACT_COLUMNS = (
    "chart_date",
    "country",
    "chart_type",
    "rank",
    "peak_rank",
    "weeks_on_chart",
    "track_id",
    "track_name",
    "artist_names",
    "streams",
)


def _chart_fact(charts: DataFrame) -> DataFrame:
    return charts.select(
        "chart_date",
        "country",
        "chart_type",
        "rank",
        "peak_rank",
        "weeks_on_chart",
        "track_id",
        F.col("track_name").alias("chart_track_name"),
        "artist_names",
        "streams",
    )


def _with_catalogue(fact: DataFrame, tracks: DataFrame, artists: DataFrame) -> DataFrame:
    enriched = left_lookup(fact, track_catalogue(tracks, artists), "track_id").withColumn(
        "track_name",
        F.when(F.col("_in_catalogue"), F.col("catalogue_track_name")).otherwise(F.col("chart_track_name")),
    )
    enriched = enriched.withColumns(
        {
            "chart_year": F.year("chart_date").cast("bigint"),
            "chart_month": F.month("chart_date").cast("bigint"),
            "year_month": _year_month("chart_date"),
        }
    )
    return enriched.select(*[c for c in TRACK_STREAMS_COLUMNS if c in enriched.columns])


def enriched_charts(charts: DataFrame, tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """``track_streams`` without its running total and monthly share.

    Reports that use neither start here, which spares them the shuffles behind both.
    """
    return _with_catalogue(_chart_fact(charts), tracks, artists)


def monthly_track_totals(charts: DataFrame) -> DataFrame:
    """Plays per track, country and month: what running totals pass on from month to month."""
    months = charts.select("track_id", "streams", "country", _year_month("chart_date").alias("year_month"))
    return months.groupBy("track_id", "country", "year_month").agg(F.sum("streams").alias("streams"))


def _carried_totals(monthly: DataFrame) -> DataFrame:
    """Plays of each track and country before each of its months."""
    before = Window.partitionBy("track_id", "country").orderBy("year_month").rowsBetween(Window.unboundedPreceding, -1)
    return monthly.select("track_id", "country", "year_month", F.sum("streams").over(before).alias("_carried"))


def track_streams(
    charts: DataFrame, tracks: DataFrame, artists: DataFrame, monthly: DataFrame | None = None
) -> DataFrame:
    """Every chart row enriched with catalogue details, running plays and monthly share.

    - ``cumulative_streams`` runs per (track_id, country) ordered by chart_date, chart_type,
      rank, streams (nulls first); a parallel prefix sum spreads a track with a very long
      chart history, or the blank track id, over many tasks.
    - ``pct_monthly_streams`` divides by the (country, year, month) total, a map-side
      aggregate of the chart rows. It has one row per country and month, which is broadcast, so
      the chart rows stay in place; weekly and daily rows share one total.

    Both are computed on the chart fact alone; the catalogue lookup is the last step.

    ``charts`` may be some whole months of some countries if ``monthly`` has the
    ``monthly_track_totals`` of all months of these countries: what a track had before is added.
    """
    fact = _chart_fact(charts)
    if monthly is not None:
        fact = fact.withColumn("year_month", _year_month("chart_date"))
    with_running = running_total(
        fact,
        "streams",
        ["track_id", "country"] if monthly is None else ["track_id", "country", "year_month"],
        [F.col(c).asc_nulls_first() for c in ("chart_date", "chart_type", "rank", "streams")],
        "cumulative_streams",
    )
    if monthly is not None:
        own = F.col("cumulative_streams")
        total = F.when(own.isNull(), F.col("_carried")).otherwise(own + F.coalesce("_carried", F.lit(0)))
        carried = _carried_totals(monthly)
        with_running = (
            with_running.join(carried, ["track_id", "country", "year_month"], "left")
            .withColumn("cumulative_streams", total)
            .drop("_carried")
        )
    month = ["country", "_month"]
    dated = with_running.withColumn("_month", F.trunc("chart_date", "month"))
    # from the stored rows behind the running total, so the charts are not loaded again
    month_totals = dated.groupBy(*month).agg(F.sum("streams").alias("_month_total"))
    with_share = dated.join(F.broadcast(month_totals), month, "left").withColumn(
        "pct_monthly_streams", round_ratio("streams", "_month_total", 4, factor=100)
    )
    return _with_catalogue(with_share, tracks, artists)


def top_artists(artists: DataFrame, tracks: DataFrame, albums: DataFrame) -> DataFrame:
    """One activity profile per catalogue artist.

    Tracks and albums are aggregated per primary artist first (map-side), then joined to the
    artists with left joins, so artists without tracks or albums keep their row and nothing
    fans out.
    """
    track_stats = (
        tracks.where(F.col("primary_artist_id").isNotNull())
        .groupBy(F.col("primary_artist_id").alias("artist_id"))
        .agg(
            F.count(F.lit(1)).alias("total_tracks"),
            F.sum(scaled_integer("duration_min", 2)).alias("_duration_cents"),
            F.count("duration_min").alias("_durations"),
            F.count_if(F.col("explicit")).alias("explicit_track_count"),
        )
    )
    album_stats = (
        albums.where(F.col("primary_artist_id").isNotNull())
        .groupBy(F.col("primary_artist_id").alias("artist_id"))
        .agg(
            F.count(F.lit(1)).alias("total_albums"),
            F.min("release_date").alias("first_album_date"),
            F.max("release_date").alias("latest_album_date"),
        )
    )
    base = artists.select(
        F.col("id").alias("artist_id"), F.col("name").alias("artist_name"), "web_url", "image_url"
    )
    joined = base.join(track_stats, "artist_id", "left").join(album_stats, "artist_id", "left")
    return joined.select(
        "artist_id",
        "artist_name",
        "web_url",
        "image_url",
        F.coalesce("total_tracks", F.lit(0)).cast("bigint").alias("total_tracks"),
        round_ratio("_duration_cents", F.col("_durations") * 100, 2).alias("avg_track_duration_min"),
        F.coalesce("explicit_track_count", F.lit(0)).cast("bigint").alias("explicit_track_count"),
        F.coalesce("total_albums", F.lit(0)).cast("bigint").alias("total_albums"),
        "first_album_date",
        "latest_album_date",
        (F.year("latest_album_date") - F.year("first_album_date")).cast("bigint").alias("career_span_years"),
    )


def album_trends(albums: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Monthly album releases since 2000 by type and primary artist.

    The running count partitions by year, of which there are few; the parallel prefix sum
    spreads each over as many tasks as its groups need.
    """
    as_of_year = F.year(F.lit(as_of).cast("date"))
    base = albums.where(
        F.col("release_date").isNotNull() & F.year("release_date").between(F.lit(2000), as_of_year)
    ).select(
        F.year("release_date").cast("bigint").alias("release_year"),
        F.month("release_date").cast("bigint").alias("release_month"),
        "album_type",
        "primary_artist_id",
        "primary_artist_name",
        "total_tracks",
    )
    keys = ["release_year", "release_month", "album_type", "primary_artist_id", "primary_artist_name"]
    groups = base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("album_count"),
        F.sum("total_tracks").alias("_track_sum"),
        F.count("total_tracks").alias("_track_n"),
        F.max("total_tracks").alias("max_tracks"),
        F.min("total_tracks").alias("min_tracks"),
    )
    running = running_total(
        groups,
        "album_count",
        ["release_year"],
        [F.col(c).asc_nulls_last() for c in ("release_month", "album_type", "primary_artist_id", "primary_artist_name")],
        "cumulative_albums_in_year",
    )
    year_totals = F.broadcast(groups.groupBy("release_year").agg(F.sum("album_count").alias("_year_total")))
    out = running.join(year_totals, "release_year", "left")
    return out.select(
        "release_year",
        "release_month",
        F.format_string("%04d-%02d", "release_year", "release_month").alias("year_month"),
        "album_type",
        "primary_artist_id",
        "primary_artist_name",
        F.col("album_count").cast("bigint").alias("album_count"),
        round_ratio("_track_sum", "_track_n", 1).alias("avg_tracks_per_album"),
        "max_tracks",
        "min_tracks",
        F.col("cumulative_albums_in_year").cast("bigint").alias("cumulative_albums_in_year"),
        round_ratio("album_count", "_year_total", 2, factor=100).alias("pct_of_year_by_type"),
    )


def release_patterns(albums: DataFrame) -> DataFrame:
    """Day-precise releases by calendar slot, type and artist, with shares and cadence.

    Cadence (count, first and last date per artist) is a map-side aggregate joined back on
    the artist id; a null id never matches, so those rows get no cadence. Yearly totals hold
    one row per year and are broadcast.
    """
    base = albums.where(
        F.col("release_date").isNotNull() & (F.col("release_date_precision") == F.lit("day"))
    ).select(
        "release_date",
        F.year("release_date").cast("bigint").alias("release_year"),
        F.quarter("release_date").cast("bigint").alias("release_quarter"),
        F.month("release_date").cast("bigint").alias("release_month"),
        F.date_format("release_date", "MMMM").alias("release_month_name"),
        F.dayofweek("release_date").cast("bigint").alias("release_dow"),
        F.date_format("release_date", "EEEE").alias("release_day_name"),
        "album_type",
        "primary_artist_id",
        "primary_artist_name",
    )
    keys = [
        "release_year",
        "release_quarter",
        "release_month",
        "release_month_name",
        "release_dow",
        "release_day_name",
        "album_type",
        "primary_artist_id",
        "primary_artist_name",
    ]
    groups = base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("releases_count"),
        F.count_if(F.col("release_dow") == 6).alias("friday_releases"),
    )
    year_totals = F.broadcast(base.groupBy("release_year").agg(F.count(F.lit(1)).alias("_year_total")))
    cadence = (
        base.where(F.col("primary_artist_id").isNotNull())
        .groupBy("primary_artist_id")
        .agg(
            F.count(F.lit(1)).alias("artist_total_releases"),
            F.datediff(F.max("release_date"), F.min("release_date")).alias("_span_days"),
        )
        .withColumn(
            "avg_days_between_releases",
            F.when(
                F.col("artist_total_releases") > 1,
                round_ratio("_span_days", F.col("artist_total_releases") - 1, 0),
            ),
        )
    )
    out = groups.join(year_totals, "release_year", "left").join(cadence, "primary_artist_id", "left")
    return out.select(
        "release_year",
        "release_quarter",
        "release_month",
        "release_month_name",
        "release_dow",
        "release_day_name",
        "album_type",
        "primary_artist_id",
        "primary_artist_name",
        F.col("releases_count").cast("bigint").alias("releases_count"),
        round_ratio("releases_count", "_year_total", 2, factor=100).alias("pct_of_year"),
        F.col("friday_releases").cast("bigint").alias("friday_releases"),
        round_ratio("friday_releases", "releases_count", 1, factor=100).alias("pct_friday"),
        "avg_days_between_releases",
        F.col("artist_total_releases").cast("bigint").alias("artist_total_releases"),
    )


SIZE_BUCKETS = [
    (10, "micro (< 10)"),
    (50, "small (10-49)"),
    (200, "medium (50-199)"),
    (1000, "large (200-999)"),
]
LARGEST_BUCKET = "mega (1000+)"


def size_bucket(track_count: str = "track_count") -> F.Column:
    """Playlist size label; the first matching upper bound wins."""
    expr = None
    for bound, label in SIZE_BUCKETS:
        cond = F.col(track_count) < bound
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(LARGEST_BUCKET))


def playlist_insights(playlists: DataFrame, approx_median: bool = False) -> DataFrame:
    """Playlist segments by size bucket, visibility and collaboration.

    ``median_tracks`` is the exact lower median (``percentile_disc(0.5)``), whose buffer grows
    with the number of distinct sizes, not with rows; ``approx_median=True`` takes it from a
    quantile sketch instead (relative rank error 1%). There are at most 5 × 3 × 3 segments,
    so the share of all playlists is a window over that tiny result.
    """
    base = playlists.where(F.col("track_count").isNotNull()).withColumn("size_bucket", size_bucket())
    if approx_median:
        median = F.percentile_approx("track_count", 0.5, 100).cast("bigint")
    else:
        median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY track_count)").cast("bigint")
    groups = base.groupBy("size_bucket", "is_public", "is_collaborative").agg(
        F.count(F.lit(1)).alias("playlist_count"),
        F.sum("track_count").alias("_track_sum"),
        F.max("track_count").alias("max_tracks"),
        F.min("track_count").alias("min_tracks"),
        median.alias("median_tracks"),
        F.count_distinct("owner_id").alias("unique_owners"),
        F.max_by("owner_name", F.struct("track_count", "id")).alias("top_owner_by_tracks"),
    )
    total = F.sum("playlist_count").over(Window.partitionBy())
    return groups.select(
        "size_bucket",
        "is_public",
        "is_collaborative",
        F.col("playlist_count").cast("bigint").alias("playlist_count"),
        round_ratio("_track_sum", "playlist_count", 1).alias("avg_tracks"),
        "max_tracks",
        "min_tracks",
        "median_tracks",
        F.col("unique_owners").cast("bigint").alias("unique_owners"),
        "top_owner_by_tracks",
        round_ratio("playlist_count", total, 2, factor=100).alias("pct_of_total"),
    )


def write_gold(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned mart."""
    df.write.mode("overwrite").parquet(path)


# Reference statements (DuckDB) of what the marts return, used by the tests. Each mart is also
# available as a CTE body so that views and reports can build on it.
_rr = _sql.round_ratio

TRACK_STREAMS_CTES = f"""{_sql.chart_fact_ctes()},
{_sql.silver_ctes()},
catalogue AS (
  SELECT t.id AS track_id, t.name AS catalogue_name, t.duration_min, t.explicit,
         t.album_release_date, a.name AS artist_name
  FROM stg_tracks t LEFT JOIN stg_artists a ON a.id = t.primary_artist_id
),
enriched AS (
  SELECT c.*, year(c.chart_date) AS chart_year, month(c.chart_date) AS chart_month,
         strftime(c.chart_date, '%Y-%m') AS year_month,
         k.catalogue_name, k.duration_min, k.explicit, k.album_release_date, k.artist_name,
         k.track_id IS NOT NULL AS hit
  FROM charts c LEFT JOIN catalogue k ON k.track_id = c.track_id
),
track_streams AS (
  SELECT chart_date, country, chart_type, CAST(chart_year AS BIGINT) AS chart_year,
         CAST(chart_month AS BIGINT) AS chart_month, year_month, rank, peak_rank, weeks_on_chart,
         track_id, CASE WHEN hit THEN catalogue_name ELSE track_name END AS track_name,
         artist_names, duration_min, explicit, album_release_date, artist_name, streams,
         CAST(sum(streams) OVER (PARTITION BY track_id, country ORDER BY chart_date,
              chart_type NULLS FIRST, rank NULLS FIRST, streams NULLS FIRST
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_streams,
         {_rr('streams', 'sum(streams) OVER (PARTITION BY country, chart_year, chart_month)', 4, 100)}
           AS pct_monthly_streams
  FROM enriched
)"""

TRACK_STREAMS_SQL = f"WITH {TRACK_STREAMS_CTES}\nSELECT * FROM track_streams"

TOP_ARTISTS_CTES = f"""{_sql.silver_ctes()},
track_stats AS (
  SELECT primary_artist_id AS artist_id, count(*) AS total_tracks,
         sum(CAST(round(duration_min * 100) AS BIGINT)) AS cents, count(duration_min) AS n,
         count(*) FILTER (WHERE explicit) AS expl
  FROM stg_tracks WHERE primary_artist_id IS NOT NULL GROUP BY 1
),
album_stats AS (
  SELECT primary_artist_id AS artist_id, count(*) AS total_albums,
         min(release_date) AS first_album_date, max(release_date) AS latest_album_date
  FROM stg_albums WHERE primary_artist_id IS NOT NULL GROUP BY 1
),
top_artists AS (
  SELECT a.id AS artist_id, a.name AS artist_name, a.web_url, a.image_url,
         CAST(coalesce(ts.total_tracks, 0) AS BIGINT) AS total_tracks,
         {_rr('ts.cents', 'ts.n * 100', 2)} AS avg_track_duration_min,
         CAST(coalesce(ts.expl, 0) AS BIGINT) AS explicit_track_count,
         CAST(coalesce(al.total_albums, 0) AS BIGINT) AS total_albums,
         al.first_album_date, al.latest_album_date,
         CAST(year(al.latest_album_date) - year(al.first_album_date) AS BIGINT) AS career_span_years
  FROM stg_artists a LEFT JOIN track_stats ts ON ts.artist_id = a.id
       LEFT JOIN album_stats al ON al.artist_id = a.id
)"""

TOP_ARTISTS_SQL = f"WITH {TOP_ARTISTS_CTES}\nSELECT * FROM top_artists"

ALBUM_TRENDS_CTES = f"""{_sql.silver_ctes()},
trend_base AS (
  SELECT year(release_date) AS y, month(release_date) AS m, album_type, primary_artist_id,
         primary_artist_name, total_tracks
  FROM stg_albums WHERE release_date IS NOT NULL AND year(release_date) BETWEEN 2000 AND 2026
),
trend_groups AS (
  SELECT y, m, album_type, primary_artist_id, primary_artist_name, count(*) AS c,
         sum(total_tracks) AS s, count(total_tracks) AS n, max(total_tracks) AS mx,
         min(total_tracks) AS mn
  FROM trend_base GROUP BY ALL
),
album_trends AS (
  SELECT CAST(y AS BIGINT) AS release_year, CAST(m AS BIGINT) AS release_month,
         printf('%04d-%02d', y, m) AS year_month, album_type, primary_artist_id,
         primary_artist_name, CAST(c AS BIGINT) AS album_count,
         {_rr('s', 'n', 1)} AS avg_tracks_per_album, mx AS max_tracks, mn AS min_tracks,
         CAST(sum(c) OVER (PARTITION BY y ORDER BY m, album_type NULLS LAST,
              primary_artist_id NULLS LAST, primary_artist_name NULLS LAST
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_albums_in_year,
         {_rr('c', 'sum(c) OVER (PARTITION BY y)', 2, 100)} AS pct_of_year_by_type
  FROM trend_groups
)"""

ALBUM_TRENDS_SQL = f"WITH {ALBUM_TRENDS_CTES}\nSELECT * FROM album_trends"

RELEASE_PATTERNS_CTES = f"""{_sql.silver_ctes()},
rp_base AS (
  SELECT release_date AS d, year(release_date) AS y, quarter(release_date) AS q,
         month(release_date) AS m, strftime(release_date, '%B') AS mname,
         dayofweek(release_date) + 1 AS dow, strftime(release_date, '%A') AS dname,
         album_type, primary_artist_id, primary_artist_name
  FROM stg_albums WHERE release_date IS NOT NULL AND release_date_precision = 'day'
),
rp_groups AS (
  SELECT y, q, m, mname, dow, dname, album_type, primary_artist_id, primary_artist_name,
         count(*) AS c, count(*) FILTER (WHERE dow = 6) AS fr
  FROM rp_base GROUP BY ALL
),
rp_years AS (SELECT y, count(*) AS t FROM rp_base GROUP BY y),
rp_cadence AS (
  SELECT primary_artist_id, count(*) AS n, date_diff('day', min(d), max(d)) AS span
  FROM rp_base WHERE primary_artist_id IS NOT NULL GROUP BY 1
),
release_patterns AS (
  SELECT CAST(g.y AS BIGINT) AS release_year, CAST(g.q AS BIGINT) AS release_quarter,
         CAST(g.m AS BIGINT) AS release_month, g.mname AS release_month_name,
         CAST(g.dow AS BIGINT) AS release_dow, g.dname AS release_day_name, g.album_type,
         g.primary_artist_id, g.primary_artist_name, CAST(g.c AS BIGINT) AS releases_count,
         {_rr('g.c', 'yr.t', 2, 100)} AS pct_of_year, CAST(g.fr AS BIGINT) AS friday_releases,
         {_rr('g.fr', 'g.c', 1, 100)} AS pct_friday,
         CASE WHEN cd.n > 1 THEN {_rr('cd.span', 'cd.n - 1', 0)} END AS avg_days_between_releases,
         CAST(cd.n AS BIGINT) AS artist_total_releases
  FROM rp_groups g JOIN rp_years yr ON yr.y = g.y
       LEFT JOIN rp_cadence cd ON cd.primary_artist_id = g.primary_artist_id
)"""

RELEASE_PATTERNS_SQL = f"WITH {RELEASE_PATTERNS_CTES}\nSELECT * FROM release_patterns"

_BUCKET_SQL = (
    "CASE "
    + " ".join(f"WHEN track_count < {b} THEN '{label}'" for b, label in SIZE_BUCKETS)
    + f" ELSE '{LARGEST_BUCKET}' END"
)

PLAYLIST_INSIGHTS_CTES = f"""{_sql.silver_ctes()},
pl_base AS (SELECT *, {_BUCKET_SQL} AS size_bucket FROM stg_playlists WHERE track_count IS NOT NULL),
pl_groups AS (
  SELECT size_bucket, is_public, is_collaborative, count(*) AS c, sum(track_count) AS s,
         max(track_count) AS mx, min(track_count) AS mn,
         CAST(quantile_disc(track_count, 0.5) AS BIGINT) AS med,
         count(DISTINCT owner_id) AS uo,
         arg_max_null(owner_name, struct_pack(t := track_count, i := id)) AS top_owner
  FROM pl_base GROUP BY ALL
),
playlist_insights AS (
  SELECT size_bucket, is_public, is_collaborative, CAST(c AS BIGINT) AS playlist_count,
         {_rr('s', 'c', 1)} AS avg_tracks, mx AS max_tracks, mn AS min_tracks,
         med AS median_tracks, CAST(uo AS BIGINT) AS unique_owners, top_owner AS top_owner_by_tracks,
         {_rr('c', 'sum(c) OVER ()', 2, 100)} AS pct_of_total
  FROM pl_groups
)"""

PLAYLIST_INSIGHTS_SQL = f"WITH {PLAYLIST_INSIGHTS_CTES}\nSELECT * FROM playlist_insights"
