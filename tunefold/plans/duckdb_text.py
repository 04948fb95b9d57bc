"""SQL text fragments for the reference statements of the queries, in DuckDB's dialect.

Each plan module states what some of its queries return as a plain SQL statement over the
landed tables (registered as views under their table names). Tests run those statements
in DuckDB and compare them with the Spark results. These helpers spell the shared
cleaning rules once, so the statements stay readable.
"""

from __future__ import annotations

from tunefold.functions.dates import CHART_FILE_PATTERN
from tunefold.functions.text import WHITESPACE

WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"
FILE_PATTERN = CHART_FILE_PATTERN


def strip(x: str) -> str:
    return f"trim({x}, {WS})"


def safe_int(x: str) -> str:
    cleaned = strip(f"replace({x}, ',', '')")
    return f"(CASE WHEN regexp_full_match({cleaned}, '[+-]?[0-9]+') THEN TRY_CAST({cleaned} AS BIGINT) END)"


def is_blank(x: str) -> str:
    return f"coalesce({strip(x)} = '', true)"


def partial_date(x: str) -> str:
    padded = (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}') THEN {x} || '-01-01' "
        f"WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}') THEN {x} || '-01' "
        f"WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN {x} END)"
    )
    return f"(CASE WHEN substr({padded}, 1, 4) <> '0000' THEN CAST(TRY_STRPTIME({padded}, '%Y-%m-%d') AS DATE) END)"


def round_ratio(num: str, den: str, scale: int, factor: int = 1) -> str:
    mult = factor * 10**scale
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    sign = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END)"
    whole = f"((2 * abs({n}) * {mult} + abs({d})) // (2 * abs({d})))"
    return (
        f"(CASE WHEN {d} IS NULL OR {d} = 0 OR {n} IS NULL THEN NULL "
        f"ELSE CAST({sign} * {whole} AS DOUBLE) / {float(10**scale)!r} END)"
    )


def chart_fact_ctes() -> str:
    """CTEs ending in ``charts``: the typed chart fact of the latest load of each file."""
    p = FILE_PATTERN
    return f"""
chart_named AS (
  SELECT *, TRY_CAST(regexp_extract(file_name, '{p}', 4) AS DATE) AS _start
  FROM chart_entries WHERE regexp_matches(file_name, '{p}')
),
chart_latest AS (
  SELECT DISTINCT file_name, line_no, loaded_at, rank, uri, artist_names, track_name, source,
         peak_rank, previous_rank, weeks_on_chart, streams, _start
  FROM (SELECT *, max(loaded_at) OVER (PARTITION BY file_name) AS _mx
        FROM chart_named WHERE _start IS NOT NULL)
  WHERE loaded_at = _mx
),
charts AS (
  SELECT _start AS chart_date,
         upper(regexp_extract(file_name, '{p}', 2)) AS country,
         regexp_extract(file_name, '{p}', 3) AS chart_type,
         {safe_int('rank')} AS rank,
         {strip("coalesce(uri, '')")} AS track_uri,
         string_split({strip("coalesce(uri, '')")}, ':')[-1] AS track_id,
         {strip("coalesce(track_name, '')")} AS track_name,
         {strip("coalesce(artist_names, '')")} AS artist_names,
         {safe_int('streams')} AS streams,
         {safe_int('peak_rank')} AS peak_rank,
         {safe_int('previous_rank')} AS previous_rank,
         {safe_int('weeks_on_chart')} AS weeks_on_chart,
         {strip("coalesce(source, '')")} AS source
  FROM chart_latest
)"""


def latest_row(flat_cte: str, columns: list[str]) -> str:
    """SELECT keeping per id the newest row, ties to the smallest output values (nulls last)."""
    ties = ", ".join(f"{c} ASC NULLS LAST" for c in columns[1:])
    cols = ", ".join(columns)
    return (
        f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "
        f"extraction_timestamp DESC, {ties}) AS _rn FROM {flat_cte}) WHERE _rn = 1"
    )


def first_image_url(images: str) -> str:
    return f"{images}[1].url"


def largest_image_url(images: str) -> str:
    return (
        f"(SELECT _i.url FROM (SELECT unnest({images}) AS _i) WHERE _i IS NOT NULL "
        f"ORDER BY _i.height DESC NULLS LAST, _i.url DESC NULLS LAST LIMIT 1)"
    )


ARTIST_COLUMNS = ["id", "name", "web_url", "image_url", "extraction_date", "extraction_timestamp"]
ALBUM_COLUMNS = [
    "id", "name", "album_type", "total_tracks", "release_date", "release_date_precision",
    "primary_artist_id", "primary_artist_name", "artist_count", "web_url", "image_url",
    "extraction_date", "extraction_timestamp",
]
TRACK_COLUMNS = [
    "id", "name", "duration_ms", "duration_min", "explicit", "track_number", "disc_number",
    "album_id", "album_name", "album_release_date", "album_type", "primary_artist_id",
    "primary_artist_name", "web_url", "extraction_date", "extraction_timestamp",
]
PLAYLIST_COLUMNS = [
    "id", "name", "description", "is_public", "is_collaborative", "track_count", "owner_id",
    "owner_name", "image_url", "web_url", "extraction_date", "extraction_timestamp",
]


def _album_flat(table: str) -> str:
    return f"""SELECT id, {strip('name')} AS name, album_type, total_tracks,
         {partial_date('release_date')} AS release_date, release_date_precision,
         artists[1].id AS primary_artist_id, artists[1].name AS primary_artist_name,
         CAST(coalesce(len(artists), 0) AS INTEGER) AS artist_count,
         external_urls.web AS web_url, {first_image_url('images')} AS image_url,
         _extraction_date AS extraction_date, _extraction_timestamp AS extraction_timestamp
  FROM {table} WHERE id IS NOT NULL AND name IS NOT NULL"""


def _track_flat(table: str) -> str:
    return f"""SELECT id, {strip('name')} AS name, duration_ms,
         {round_ratio('duration_ms', '60000', 2)} AS duration_min,
         explicit, track_number, disc_number, album.id AS album_id, album.name AS album_name,
         {partial_date('album.release_date')} AS album_release_date, album.album_type AS album_type,
         artists[1].id AS primary_artist_id, artists[1].name AS primary_artist_name,
         external_urls.web AS web_url,
         _extraction_date AS extraction_date, _extraction_timestamp AS extraction_timestamp
  FROM {table} WHERE id IS NOT NULL AND name IS NOT NULL"""


def silver_ctes() -> str:
    """CTEs ``stg_artists``, ``stg_albums``, ``stg_albums_full``, ``stg_tracks``, ``stg_playlists``."""
    return f"""
artists_flat AS (
  SELECT id, {strip('name')} AS name, external_urls.web AS web_url,
         {largest_image_url('images')} AS image_url,
         _extraction_date AS extraction_date, _extraction_timestamp AS extraction_timestamp
  FROM artist_snapshots WHERE id IS NOT NULL AND name IS NOT NULL
),
stg_artists AS ({latest_row('artists_flat', ARTIST_COLUMNS)}),
albums_flat AS ({_album_flat('album_snapshots')}),
stg_albums AS ({latest_row('albums_flat', ALBUM_COLUMNS)}),
albums_full_flat AS ({_album_flat('album_snapshots')} UNION ALL {_album_flat('artist_album_snapshots')}),
stg_albums_full AS ({latest_row('albums_full_flat', ALBUM_COLUMNS)}),
tracks_flat AS ({_track_flat('track_snapshots')} UNION ALL {_track_flat('album_track_snapshots')}),
stg_tracks AS ({latest_row('tracks_flat', TRACK_COLUMNS)}),
playlists_flat AS (
  SELECT id, {strip('name')} AS name, {strip('description')} AS description,
         public AS is_public, collaborative AS is_collaborative, items.total AS track_count,
         owner.id AS owner_id, owner.display_name AS owner_name,
         {first_image_url('images')} AS image_url, external_urls.web AS web_url,
         _extraction_date AS extraction_date, _extraction_timestamp AS extraction_timestamp
  FROM playlist_snapshots WHERE id IS NOT NULL AND name IS NOT NULL
),
stg_playlists AS ({latest_row('playlists_flat', PLAYLIST_COLUMNS)})"""
