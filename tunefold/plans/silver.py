"""Silver models: the latest valid snapshot of each catalogue entity, flat and typed.

Every model follows the same three steps: drop rows with a null id or name (so a newer
snapshot with a null name never replaces an older valid one), project the flat output
columns, then keep per id the newest snapshot, breaking timestamp ties on the output values
in column order, ascending with nulls last. The result does not depend on input order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefold.functions import (
    first_element_field,
    largest_image_url,
    list_size,
    parse_partial_date,
    round_ratio,
    strip_text,
)
from tunefold.operators import latest_per_key
from tunefold.plans import duckdb_text as _sql


def _valid(df: DataFrame) -> DataFrame:
    return df.where(F.col("id").isNotNull() & F.col("name").isNotNull())


def _stamps() -> list[F.Column]:
    return [
        F.col("_extraction_date").alias("extraction_date"),
        F.col("_extraction_timestamp").alias("extraction_timestamp"),
    ]


def latest(flat: DataFrame) -> DataFrame:
    """Per id, the newest flat row; ties go to the smallest output values, nulls last."""
    return _latest(flat)


def _latest(flat: DataFrame) -> DataFrame:
    return latest_per_key(flat, ["id"], "extraction_timestamp", tiebreak=flat.columns[1:])


def artist_projection(artists: DataFrame) -> DataFrame:
    """Flat artist columns from artist snapshots, before deduplication."""
    return _valid(artists).select(
        "id",
        strip_text("name").alias("name"),
        F.col("external_urls.web").alias("web_url"),
        largest_image_url("images").alias("image_url"),
        *_stamps(),
    )


def stg_artists(artists: DataFrame) -> DataFrame:
    """Latest artist snapshot per id: trimmed name, profile link, tallest image."""
    return _latest(artist_projection(artists))


def album_projection(albums: DataFrame) -> DataFrame:
    """Flat album columns from an album snapshot feed, before deduplication."""
    return _valid(albums).select(
        "id",
        strip_text("name").alias("name"),
        "album_type",
        "total_tracks",
        parse_partial_date("release_date").alias("release_date"),
        "release_date_precision",
        first_element_field("artists", "id").alias("primary_artist_id"),
        first_element_field("artists", "name").alias("primary_artist_name"),
        list_size("artists").alias("artist_count"),
        F.col("external_urls.web").alias("web_url"),
        first_element_field("images", "url").alias("image_url"),
        *_stamps(),
    )


def stg_albums(albums: DataFrame) -> DataFrame:
    """Latest album snapshot per id from search results."""
    return _latest(album_projection(albums))


def stg_albums_full(albums: DataFrame, artist_albums: DataFrame) -> DataFrame:
    """Latest album snapshot per id over search results and artist discographies together.

    Each feed is projected to the flat shape first, so differences in their raw nested
    fields cannot break the union.
    """
    return _latest(album_projection(albums).unionByName(album_projection(artist_albums)))


def track_projection(tracks: DataFrame) -> DataFrame:
    """Flat track columns from a track snapshot feed, before deduplication."""
    return _valid(tracks).select(
        "id",
        strip_text("name").alias("name"),
        "duration_ms",
        round_ratio("duration_ms", F.lit(60000), 2).alias("duration_min"),
        "explicit",
        "track_number",
        "disc_number",
        F.col("album.id").alias("album_id"),
        F.col("album.name").alias("album_name"),
        parse_partial_date(F.col("album.release_date")).alias("album_release_date"),
        F.col("album.album_type").alias("album_type"),
        first_element_field("artists", "id").alias("primary_artist_id"),
        first_element_field("artists", "name").alias("primary_artist_name"),
        F.col("external_urls.web").alias("web_url"),
        *_stamps(),
    )


def stg_tracks(tracks: DataFrame, album_tracks: DataFrame) -> DataFrame:
    """Latest track snapshot per id over search results and per-album track lists."""
    return _latest(track_projection(tracks).unionByName(track_projection(album_tracks)))


def stg_playlists(playlists: DataFrame) -> DataFrame:
    """Latest playlist snapshot per id: trimmed text, flags, track count and owner."""
    return _latest(playlist_projection(playlists))


def playlist_projection(playlists: DataFrame) -> DataFrame:
    """Flat playlist columns from playlist snapshots, before deduplication."""
    return _valid(playlists).select(
        "id",
        strip_text("name").alias("name"),
        strip_text("description").alias("description"),
        F.col("public").alias("is_public"),
        F.col("collaborative").alias("is_collaborative"),
        F.col("items.total").alias("track_count"),
        F.col("owner.id").alias("owner_id"),
        F.col("owner.display_name").alias("owner_name"),
        first_element_field("images", "url").alias("image_url"),
        F.col("external_urls.web").alias("web_url"),
        *_stamps(),
    )


def profile_projection(profiles: DataFrame) -> DataFrame:
    """Flat profile columns from batch look-ups, before deduplication."""
    return _valid(profiles).select(
        "id",
        strip_text("name").alias("name"),
        "popularity",
        F.col("followers.total").alias("followers"),
        "genres",
        list_size("genres").alias("genre_count"),
        F.col("_extraction_timestamp").alias("extraction_timestamp"),
    )


def latest_artist_profiles(profiles: DataFrame) -> DataFrame:
    """Latest batch-looked-up profile per artist: popularity, followers and genres."""
    return _latest(profile_projection(profiles))


def write_silver(df: DataFrame, path: str) -> None:
    """Replace a silver table: partitioned by extraction_date, sorted by id within files.

    Static overwrite replaces every partition, so an id that moved to a newer extraction
    date leaves no stale copy behind in its old partition. Range partitioning on
    (extraction_date, id) splits a large extraction date over several writers, each holding
    a sorted id range.
    """
    (
        df.repartitionByRange("extraction_date", "id")
        .sortWithinPartitions("extraction_date", "id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("extraction_date")
        .parquet(path)
    )


# Reference statements (DuckDB) of what the silver models return, used by the tests.

STG_ARTISTS_SQL = f"WITH {_sql.silver_ctes()}\nSELECT * FROM stg_artists"
STG_ALBUMS_SQL = f"WITH {_sql.silver_ctes()}\nSELECT * FROM stg_albums"
STG_ALBUMS_FULL_SQL = f"WITH {_sql.silver_ctes()}\nSELECT * FROM stg_albums_full"
STG_TRACKS_SQL = f"WITH {_sql.silver_ctes()}\nSELECT * FROM stg_tracks"
STG_PLAYLISTS_SQL = f"WITH {_sql.silver_ctes()}\nSELECT * FROM stg_playlists"

_PROFILE_COLUMNS = ["id", "name", "popularity", "followers", "genres", "genre_count", "extraction_timestamp"]
LATEST_ARTIST_PROFILES_SQL = f"""
WITH flat AS (
  SELECT id, {_sql.strip('name')} AS name, popularity, followers.total AS followers, genres,
         CAST(coalesce(len(genres), 0) AS INTEGER) AS genre_count,
         _extraction_timestamp AS extraction_timestamp
  FROM artist_profiles WHERE id IS NOT NULL AND name IS NOT NULL
)
{_sql.latest_row('flat', _PROFILE_COLUMNS)}
"""
