"""Serving views: labelled projections of the marts for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefold.functions import month_label, round_ratio
from tunefold.plans import duckdb_text as _sql
from tunefold.plans import gold as _gold


def rank_bucket(rank: str = "rank") -> F.Column:
    """'#1', 'Top 3', 'Top 10', 'Top 50', else 'Top 200' (a null rank included)."""
    r = F.col(rank)
    return (
        F.when(r == 1, F.lit("#1"))
        .when(r <= 3, F.lit("Top 3"))
        .when(r <= 10, F.lit("Top 10"))
        .when(r <= 50, F.lit("Top 50"))
        .otherwise(F.lit("Top 200"))
    )


def lk_streams(track_streams: DataFrame) -> DataFrame:
    """Enriched chart rows plus month label, plays in millions and rank bucket."""
    return track_streams.select(
        "*",
        month_label("chart_date").alias("month_label"),
        round_ratio("streams", F.lit(1_000_000), 2).alias("streams_m"),
        rank_bucket().alias("rank_bucket"),
    )


def lk_artists(top_artists: DataFrame) -> DataFrame:
    """Artist profiles plus the percentage of explicit tracks (null without tracks)."""
    cols = []
    for c in top_artists.columns:
        cols.append(F.col(c))
        if c == "explicit_track_count":
            cols.append(round_ratio("explicit_track_count", "total_tracks", 1, factor=100).alias("pct_explicit"))
    return top_artists.select(*cols)


def lk_album_trends(album_trends: DataFrame) -> DataFrame:
    """Album trends without the artist id; rows are not re-aggregated."""
    return album_trends.drop("primary_artist_id")


def lk_release_patterns(release_patterns: DataFrame) -> DataFrame:
    """Release patterns without the artist id; rows are not re-aggregated."""
    return release_patterns.drop("primary_artist_id")


def lk_playlist_insights(playlist_insights: DataFrame) -> DataFrame:
    """Playlist segments with readable visibility and edition labels (null counts as false)."""
    return playlist_insights.select(
        "*",
        F.when(F.col("is_public"), F.lit("Publique")).otherwise(F.lit("Privée")).alias("visibilite"),
        F.when(F.col("is_collaborative"), F.lit("Collaborative")).otherwise(F.lit("Solo")).alias("type_edition"),
    )


def rows_of_latest_date(df: DataFrame, date_col: str = "chart_date") -> DataFrame:
    """Rows on the single greatest date of ``df``.

    The greatest date is a one-row global aggregate, broadcast to an equi-join, so the fact
    is filtered where it lies instead of being sorted or shuffled.
    """
    latest = F.broadcast(df.agg(F.max(date_col).alias(date_col)))
    return df.join(latest, date_col, "left_semi")


def lk_streams_weekly_summary(lk: DataFrame) -> DataFrame:
    """Chart rows of the latest chart date across all countries, by country then rank."""
    return (
        rows_of_latest_date(lk)
        .select(
            "chart_date",
            "country",
            "rank",
            "track_name",
            "artist_names",
            "streams",
            "peak_rank",
            "weeks_on_chart",
            "rank_bucket",
        )
        .orderBy(F.col("country").asc_nulls_last(), F.col("rank").asc_nulls_last())
    )


VIEW_BUILDERS = {
    "lk_streams": ("track_streams", lk_streams),
    "lk_artists": ("top_artists", lk_artists),
    "lk_album_trends": ("album_trends", lk_album_trends),
    "lk_release_patterns": ("release_patterns", lk_release_patterns),
    "lk_playlist_insights": ("playlist_insights", lk_playlist_insights),
}


def publish_views(spark: SparkSession, marts: dict[str, DataFrame], shared: bool = False) -> list[str]:
    """Register the six serving views over the given marts, replacing earlier definitions.

    Views are session views by default; ``shared=True`` registers them in the global
    temporary namespace so other sessions of the same application can query them. Pass
    marts read back from their saved tables so the views stay thin projections.
    """
    built: dict[str, DataFrame] = {}
    for view, (mart, build) in VIEW_BUILDERS.items():
        built[view] = build(marts[mart])
    built["lk_streams_weekly_summary"] = lk_streams_weekly_summary(built["lk_streams"])
    for view, df in built.items():
        if shared:
            df.createOrReplaceGlobalTempView(view)
        else:
            df.createOrReplaceTempView(view)
    return list(built)


#: The stored text of each view; ``{db}`` is the database that holds the marts.
STORED_VIEWS = {
    "lk_streams": """SELECT *, date_format(chart_date, 'MMM yyyy') AS month_label,
        CAST(round(CAST(streams AS DECIMAL(20, 0)) / 1000000, 2) AS DOUBLE) AS streams_m,
        CASE WHEN rank = 1 THEN '#1' WHEN rank <= 3 THEN 'Top 3' WHEN rank <= 10 THEN 'Top 10'
             WHEN rank <= 50 THEN 'Top 50' ELSE 'Top 200' END AS rank_bucket
        FROM {db}.track_streams""",
    "lk_artists": """SELECT artist_id, artist_name, web_url, image_url, total_tracks, avg_track_duration_min,
        explicit_track_count,
        (2000 * explicit_track_count + total_tracks) DIV nullif(2 * total_tracks, 0) / 10D AS pct_explicit,
        total_albums, first_album_date, latest_album_date, career_span_years
        FROM {db}.top_artists""",
    "lk_album_trends": "SELECT * EXCEPT (primary_artist_id) FROM {db}.album_trends",
    "lk_release_patterns": "SELECT * EXCEPT (primary_artist_id) FROM {db}.release_patterns",
    "lk_playlist_insights": """SELECT *, if(is_public, 'Publique', 'Privée') AS visibilite,
        if(is_collaborative, 'Collaborative', 'Solo') AS type_edition
        FROM {db}.playlist_insights""",
    "lk_streams_weekly_summary": """SELECT chart_date, country, rank, track_name, artist_names, streams, peak_rank,
        weeks_on_chart, rank_bucket
        FROM {db}.lk_streams WHERE chart_date = (SELECT max(chart_date) FROM {db}.lk_streams)
        ORDER BY country NULLS LAST, rank NULLS LAST""",
}


def publish_stored_views(spark: SparkSession, marts: dict[str, DataFrame], database: str, location: str) -> DataFrame:
    """Save the marts as tables of ``database`` and put the six serving views over them.

    The views are stored in the catalog and hold no rows, so other sessions see each mart as it was
    last saved; with a metastore they outlive the application. ``location`` is the folder of
    a database that does not exist yet. Publishing again replaces the marts and the views and
    leaves other tables alone. Returns the rows and columns of each view as a new session reads it.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for name, rows in marts.items():
        rows.write.mode("overwrite").saveAsTable(f"{database}.{name}")
    for view, text in STORED_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{view} AS {text.format(db=database)}")
    reader = spark.newSession()
    found = [(view, reader.table(f"{database}.{view}")) for view in STORED_VIEWS]
    sizes = [(view, rows.count(), len(rows.columns)) for view, rows in found]
    return spark.createDataFrame(sizes, "view_name string, row_count bigint, column_count int")


# Reference statements (DuckDB) of what the views return, used by the tests.
_RANK_BUCKET_SQL = (
    "CASE WHEN rank = 1 THEN '#1' WHEN rank <= 3 THEN 'Top 3' WHEN rank <= 10 THEN 'Top 10' "
    "WHEN rank <= 50 THEN 'Top 50' ELSE 'Top 200' END"
)

LK_STREAMS_CTES = f"""{_gold.TRACK_STREAMS_CTES},
lk_streams AS (
  SELECT *, strftime(chart_date, '%b %Y') AS month_label,
         {_sql.round_ratio('streams', '1000000', 2)} AS streams_m, {_RANK_BUCKET_SQL} AS rank_bucket
  FROM track_streams
)"""

LK_STREAMS_SQL = f"WITH {LK_STREAMS_CTES}\nSELECT * FROM lk_streams"

LK_ARTISTS_SQL = f"""WITH {_gold.TOP_ARTISTS_CTES}
SELECT artist_id, artist_name, web_url, image_url, total_tracks, avg_track_duration_min,
       explicit_track_count, {_sql.round_ratio('explicit_track_count', 'total_tracks', 1, 100)} AS pct_explicit,
       total_albums, first_album_date, latest_album_date, career_span_years
FROM top_artists"""

LK_ALBUM_TRENDS_SQL = f"WITH {_gold.ALBUM_TRENDS_CTES}\nSELECT * EXCLUDE (primary_artist_id) FROM album_trends"

LK_RELEASE_PATTERNS_SQL = (
    f"WITH {_gold.RELEASE_PATTERNS_CTES}\nSELECT * EXCLUDE (primary_artist_id) FROM release_patterns"
)

LK_PLAYLIST_INSIGHTS_SQL = f"""WITH {_gold.PLAYLIST_INSIGHTS_CTES}
SELECT *, CASE WHEN is_public THEN 'Publique' ELSE 'Privée' END AS visibilite,
       CASE WHEN is_collaborative THEN 'Collaborative' ELSE 'Solo' END AS type_edition
FROM playlist_insights"""

LK_STREAMS_WEEKLY_SUMMARY_SQL = f"""WITH {LK_STREAMS_CTES}
SELECT chart_date, country, rank, track_name, artist_names, streams, peak_rank, weeks_on_chart,
       rank_bucket
FROM lk_streams WHERE chart_date = (SELECT max(chart_date) FROM lk_streams)
ORDER BY country, rank NULLS LAST"""
