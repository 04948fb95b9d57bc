"""Analyses over the chart fact and the catalogue: runs, lags, movers, shares, coverage, audits.

Everything is an aggregation, a join against a per-key aggregate, or a window whose
partition is bounded by a chart, a track's chart dates or a country's labels; hot keys are
reduced map-side before they move.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunefold.functions import parse_partial_date
from tunefold.operators import top_k_per_group
from tunefold.plans import duckdb_text as _sql
from tunefold.plans import gold as _gold
from tunefold.sources.tables import stored

# Relative standard deviation of the HyperLogLog++ sketches behind the approximate counts.
DISTINCT_RSD_TIGHT = 0.005
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketches: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 1000


def _year_month(c: str = "chart_date") -> F.Column:
    return F.date_format(F.col(c), "yyyy-MM")


def chart_track_runs(charts: DataFrame) -> DataFrame:
    """Per track, country and frequency: first/last date, dates, best rank, plays, longest run.

    The longest run is the longest chain of chart dates spaced exactly one step apart (7
    days for weekly charts, 1 for daily). Only dates that fall on the same day of the step can
    follow each other, so each such day has its own numbering: there ``date - step × position``
    is constant exactly along a chain.
    """
    key = ["track_id", "country", "chart_type"]
    stats = charts.groupBy(*key).agg(
        F.min("chart_date").alias("first_chart_date"),
        F.max("chart_date").alias("last_chart_date"),
        F.count_distinct("chart_date").alias("chart_dates"),
        F.min("rank").alias("best_rank"),
        F.sum("streams").alias("streams"),
    )
    step = F.when(F.lower("chart_type") == "daily", F.lit(1)).otherwise(F.lit(7))
    day = F.pmod(F.unix_date("chart_date"), step)
    dates = charts.select(*key, "chart_date", day.alias("_day")).distinct()
    position = F.row_number().over(Window.partitionBy(*key, "_day").orderBy("chart_date"))
    chains = dates.withColumn(
        "_chain", F.unix_date("chart_date") - step * position
    ).groupBy(*key, "_day", "_chain").agg(F.count(F.lit(1)).alias("_len"))
    longest = chains.groupBy(*key).agg(F.max("_len").alias("longest_run"))
    return stats.join(longest, key, "inner").select(
        *key,
        "first_chart_date",
        "last_chart_date",
        F.col("chart_dates").cast("bigint").alias("chart_dates"),
        "best_rank",
        "streams",
        F.col("longest_run").cast("bigint").alias("longest_run"),
    )


def release_to_chart_lag(track_streams: DataFrame) -> DataFrame:
    """Days from a catalogued track's album release to its first chart date, per country."""
    first = (
        track_streams.where(F.col("album_release_date").isNotNull())
        .groupBy("track_id", "country")
        .agg(
            F.max("album_release_date").alias("album_release_date"),
            F.min(F.struct("chart_date", F.col("rank").isNull().alias("_no_rank"), "rank")).alias("_first"),
        )
    )
    return first.select(
        "track_id",
        "country",
        "album_release_date",
        F.col("_first.chart_date").alias("first_chart_date"),
        F.datediff("_first.chart_date", "album_release_date").alias("lag_days"),
        F.col("_first.rank").alias("first_rank"),
    )


def market_weekly_movers(charts: DataFrame, k: int = 10) -> DataFrame:
    """Per chart, the ``k`` entries that climbed most since the previous chart."""
    chart = ["chart_date", "country", "chart_type"]
    movers = charts.where(F.col("rank").isNotNull() & (F.col("previous_rank") >= 1)).withColumn(
        "climb", F.col("previous_rank") - F.col("rank")
    )
    top = top_k_per_group(
        movers,
        chart,
        [F.col("climb").desc(), F.col("rank").asc(), F.col("track_id").asc()],
        k,
    )
    return top.select(
        *chart,
        F.col("position").cast("int").alias("position"),
        "rank",
        "previous_rank",
        "climb",
        "track_id",
        "track_name",
    )


def label_market_share(charts: DataFrame) -> DataFrame:
    """Share of each country-month's plays held by each label."""
    per_label = charts.groupBy("country", _year_month().alias("year_month"), "source").agg(
        F.coalesce(F.sum("streams"), F.lit(0)).alias("streams")
    )
    total = F.sum("streams").over(Window.partitionBy("country", "year_month"))
    return per_label.select(
        "country",
        "year_month",
        "source",
        "streams",
        F.when(total != 0, F.lit(100.0) * F.col("streams") / total).alias("share_pct"),
    )


def top_tracks_per_country_month(track_streams: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-played tracks of each country and month."""
    per_track = track_streams.groupBy("country", "year_month", "track_id").agg(
        F.coalesce(F.sum("streams"), F.lit(0)).alias("streams"),
        F.min("track_name").alias("track_name"),
    )
    top = top_k_per_group(
        per_track, ["country", "year_month"], [F.col("streams").desc(), F.col("track_id").asc()], k
    )
    return top.select(
        "country", "year_month", F.col("position").cast("int").alias("position"), "track_id", "track_name", "streams"
    )


def explicit_share_by_market(track_streams: DataFrame) -> DataFrame:
    """Per country and month, the share of catalogued plays from explicit tracks."""
    agg = (
        track_streams.where(F.col("explicit").isNotNull())
        .groupBy("country", "year_month")
        .agg(
            F.sum("streams").alias("streams"),
            F.coalesce(F.sum(F.when(F.col("explicit"), F.col("streams"))), F.lit(0)).alias("explicit_streams"),
        )
    )
    return agg.withColumn(
        "pct_explicit",
        F.when(F.col("streams") != 0, F.lit(100.0) * F.col("explicit_streams") / F.col("streams")),
    )


def catalogue_coverage(charts: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per chart: rows and plays whose track is in the catalogue (a blank id never matches)."""
    ids = tracks.select(F.col("id").alias("track_id"), F.lit(True).alias("_hit"))
    flagged = charts.join(ids, "track_id", "left").withColumn(
        "_hit", F.coalesce(F.col("_hit"), F.lit(False)) & (F.col("track_id") != "")
    )
    agg = flagged.groupBy("country", "chart_date", "chart_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_hit").alias("matched_rows"),
        F.coalesce(F.sum("streams"), F.lit(0)).alias("streams"),
        F.coalesce(F.sum(F.when(F.col("_hit"), F.col("streams"))), F.lit(0)).alias("matched_streams"),
    )
    return agg.withColumn(
        "pct_matched_streams",
        F.when(F.col("streams") != 0, F.lit(100.0) * F.col("matched_streams") / F.col("streams")),
    )


def _orphans(name: str, refs: DataFrame, ids: DataFrame) -> DataFrame:
    known = ids.select(F.col("id").alias("ref"), F.lit(True).alias("_known")).distinct()
    flagged = refs.where(F.col("ref").isNotNull()).join(known, "ref", "left")
    missing = F.col("_known").isNull()
    return flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(missing).alias("missing_rows"),
        F.count_distinct(F.when(missing, F.col("ref"))).alias("missing_ids"),
    ).select(F.lit(name).alias("relation"), "rows", "missing_rows", "missing_ids")


def orphan_references(artists: DataFrame, albums: DataFrame, tracks: DataFrame) -> DataFrame:
    """Links that point at nothing: track to album, track to artist, album to artist."""
    return (
        _orphans("track_album", tracks.select(F.col("album_id").alias("ref")), albums)
        .unionByName(_orphans("track_artist", tracks.select(F.col("primary_artist_id").alias("ref")), artists))
        .unionByName(_orphans("album_artist", albums.select(F.col("primary_artist_id").alias("ref")), artists))
    )


def artist_genre_streams(track_streams: DataFrame, tracks: DataFrame, profiles: DataFrame) -> DataFrame:
    """Plays per genre, country and month, each track's plays credited to its artist's genres.

    Genres are attached to the small catalogue first (track → artist → profile), so the
    chart fact takes part in one inner join and one explode.
    """
    track_genres = (
        tracks.select(F.col("id").alias("track_id"), F.col("primary_artist_id").alias("artist_id"))
        .where(F.col("artist_id").isNotNull())
        .join(profiles.select(F.col("id").alias("artist_id"), "genres"), "artist_id", "inner")
        .select("track_id", F.explode(F.array_distinct("genres")).alias("genre"))
    )
    return (
        track_streams.join(track_genres, "track_id", "inner")
        .groupBy("country", "year_month", "genre")
        .agg(F.sum("streams").alias("streams"), F.count_distinct("track_id").alias("tracks"))
    )


def artist_country_reach(track_streams: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per catalogued artist: countries and chart dates charted, first date, plays, tracks."""
    owners = tracks.select(F.col("id").alias("track_id"), F.col("primary_artist_id").alias("artist_id"))
    rows = track_streams.where(F.col("artist_name").isNotNull()).join(owners, "track_id", "inner")
    return rows.groupBy("artist_id").agg(
        F.max("artist_name").alias("artist_name"),
        F.count_distinct("country").alias("countries"),
        F.count_distinct("chart_date").alias("chart_dates"),
        F.min("chart_date").alias("first_chart_date"),
        F.coalesce(F.sum("streams"), F.lit(0)).alias("streams"),
        F.count_distinct("track_id").alias("tracks"),
    )


def playlist_owner_stats(playlists: DataFrame) -> DataFrame:
    """Per owner: latest display name, playlists, total and largest size, public, collaborative."""
    return (
        playlists.where(F.col("owner_id").isNotNull())
        .groupBy("owner_id")
        .agg(
            F.max_by("owner_name", F.struct("extraction_timestamp", "id")).alias("owner_name"),
            F.count(F.lit(1)).alias("playlists"),
            F.sum("track_count").alias("total_tracks"),
            F.max("track_count").alias("max_tracks"),
            F.count_if(F.col("is_public")).alias("public_playlists"),
            F.count_if(F.col("is_collaborative")).alias("collaborative_playlists"),
        )
    )


def release_date_audit(albums: DataFrame, artist_albums: DataFrame) -> DataFrame:
    """Raw release dates per feed and stated precision: nulls, parsed, unparsed, mismatched."""
    feeds = albums.select(F.lit("search").alias("feed"), "release_date", "release_date_precision").unionByName(
        artist_albums.select(F.lit("discography").alias("feed"), "release_date", "release_date_precision")
    )
    raw = F.col("release_date")
    parsed = raw.isNotNull() & parse_partial_date(raw).isNotNull()
    form = (
        F.when(raw.rlike(r"^[0-9]{4}\z"), F.lit("year"))
        .when(raw.rlike(r"^[0-9]{4}-[0-9]{2}\z"), F.lit("month"))
        .otherwise(F.lit("day"))
    )
    mismatch = parsed & F.col("release_date_precision").isNotNull() & (form != F.col("release_date_precision"))
    return feeds.groupBy("feed", "release_date_precision").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(raw.isNull()).alias("null_dates"),
        F.count_if(parsed).alias("parsed"),
        F.count_if(raw.isNotNull() & ~parsed).alias("unparsed"),
        F.count_if(mismatch).alias("precision_mismatch"),
    )


def snapshot_freshness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per snapshot table and extraction date: rows, null ids, distinct, new and repeated rows."""
    parts = []
    for name, df in tables.items():
        per_date = df.groupBy("_extraction_date").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("id").isNull()).alias("null_ids"),
            F.count_distinct("id").alias("distinct_ids"),
            F.max("_extraction_timestamp").alias("latest_timestamp"),
        )
        distinct_rows = df.distinct().groupBy("_extraction_date").agg(F.count(F.lit(1)).alias("_distinct_rows"))
        first_seen = (
            df.where(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.min("_extraction_date").alias("_extraction_date"))
            .groupBy("_extraction_date")
            .agg(F.count(F.lit(1)).alias("new_ids"))
        )
        parts.append(
            per_date.join(distinct_rows, "_extraction_date", "left")
            .join(first_seen, "_extraction_date", "left")
            .select(
                F.lit(name).alias("table_name"),
                F.col("_extraction_date").alias("extraction_date"),
                "rows",
                "null_ids",
                "distinct_ids",
                F.coalesce("new_ids", F.lit(0)).cast("bigint").alias("new_ids"),
                (F.col("rows") - F.col("_distinct_rows")).alias("repeated_rows"),
                "latest_timestamp",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def recomputed_chart_history(charts: DataFrame) -> DataFrame:
    """Recompute peak rank, weeks on chart and previous rank from the history; flag mismatches.

    A series is (country, frequency ignoring case). Per track the history is first reduced to
    one best rank per chart date, so the windows run over a track's dates, never its rows; the
    previous chart date of each series comes from a window over the series' distinct dates. A
    track's previous rank is that of its date before, if the series has no chart in between. The
    few columns needed are stored first, so that the charts are loaded once.
    """
    needed = ["chart_date", "country", "chart_type", "rank", "track_id", "peak_rank", "weeks_on_chart", "previous_rank"]
    charts = stored(charts.select(*needed), "chart-ranks")
    rows = charts.where(F.col("rank").isNotNull() & (F.col("track_id") != "")).withColumn(
        "_series_type", F.lower("chart_type")
    )
    series = ["country", "_series_type"]
    per_date = rows.groupBy(*series, "track_id", "chart_date").agg(F.min("rank").alias("_best"))
    by_date = Window.partitionBy(*series, "track_id").orderBy("chart_date")
    history_w = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    history = per_date.select(
        *series,
        "track_id",
        "chart_date",
        F.min("_best").over(history_w).alias("calc_peak_rank"),
        F.count(F.lit(1)).over(history_w).alias("calc_weeks"),
        F.lag("chart_date").over(by_date).alias("_own_date"),
        F.lag("_best").over(by_date).alias("_own_rank"),
    )
    dates = rows.select(*series, "chart_date").distinct()
    prev = dates.withColumn(
        "_prev_date", F.lag("chart_date").over(Window.partitionBy(*series).orderBy("chart_date"))
    )
    out = (
        rows.join(history, [*series, "track_id", "chart_date"], "left")
        .join(F.broadcast(prev), [*series, "chart_date"], "left")  # one row per chart
        .withColumn("calc_previous_rank", F.when(F.col("_own_date") == F.col("_prev_date"), F.col("_own_rank")))
    )
    file_previous = F.when(F.col("previous_rank") >= 1, F.col("previous_rank"))
    mismatch = (
        ~F.col("peak_rank").eqNullSafe(F.col("calc_peak_rank"))
        | ~F.col("weeks_on_chart").eqNullSafe(F.col("calc_weeks"))
        | ~file_previous.eqNullSafe(F.col("calc_previous_rank"))
    )
    return out.select(
        "chart_date",
        "country",
        "chart_type",
        "rank",
        "track_id",
        "calc_peak_rank",
        F.col("calc_weeks").cast("bigint").alias("calc_weeks"),
        "calc_previous_rank",
        mismatch.alias("mismatch"),
    )


def approx_stream_kpis(track_streams: DataFrame) -> DataFrame:
    """Exact total plays with HyperLogLog++ estimates of distinct tracks, countries and dates."""
    return track_streams.agg(
        F.sum("streams").alias("total_streams"),
        F.approx_count_distinct("track_id", DISTINCT_RSD_TIGHT).alias("unique_tracks"),
        F.approx_count_distinct("country", DISTINCT_RSD_TIGHT).alias("countries"),
        F.approx_count_distinct("chart_date", DISTINCT_RSD_TIGHT).alias("chart_dates"),
    )


def approx_stream_quantiles(charts: DataFrame) -> DataFrame:
    """Per country and frequency: exact entry count and sketched median, p90 and p99 plays."""
    q = F.percentile_approx("streams", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = (
        charts.where(F.col("streams").isNotNull())
        .groupBy("country", "chart_type")
        .agg(F.count(F.lit(1)).alias("entries"), q.alias("_q"))
    )
    return agg.select(
        "country",
        "chart_type",
        "entries",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_monthly_track_reach(charts: DataFrame) -> DataFrame:
    """Per country and month: exact plays and a sketched count of distinct charting tracks."""
    return charts.groupBy("country", _year_month().alias("year_month")).agg(
        F.sum("streams").alias("streams"),
        F.approx_count_distinct("track_id", DISTINCT_RSD).alias("distinct_tracks"),
    )


def _snapshot_changes(per_snapshot: DataFrame, measures: list[str]) -> DataFrame:
    """Add ``<measure>_change`` = value minus the previous snapshot's value of the same id.

    The window spans one id's distinct snapshot times, which grow by one per harvest.
    """
    order = Window.partitionBy("id").orderBy("extraction_timestamp")
    return per_snapshot.select(
        "*", *[(F.col(m) - F.lag(m).over(order)).alias(f"{m}_change") for m in measures]
    )


def artist_popularity_changes(profiles: DataFrame) -> DataFrame:
    """Per artist and look-up time: popularity and followers, and their change since the last look-up.

    Repeated look-ups of one artist at one time are reduced to their greatest values first.
    """
    per_snapshot = (
        profiles.where(F.col("id").isNotNull())
        .groupBy("id", F.col("_extraction_timestamp").alias("extraction_timestamp"))
        .agg(F.max("popularity").alias("popularity"), F.max("followers.total").alias("followers"))
    )
    return _snapshot_changes(per_snapshot, ["popularity", "followers"])


def playlist_size_history(playlists: DataFrame) -> DataFrame:
    """Per playlist and snapshot time: track count and its change since the previous snapshot."""
    per_snapshot = (
        playlists.where(F.col("id").isNotNull())
        .groupBy("id", F.col("_extraction_timestamp").alias("extraction_timestamp"))
        .agg(F.max("items.total").alias("track_count"))
    )
    return _snapshot_changes(per_snapshot, ["track_count"])


def chart_coverage_gaps(charts: DataFrame) -> DataFrame:
    """Chart dates missing from each series' own cadence.

    A series is (country, frequency ignoring case); its expected dates run from its first
    chart date to its last in steps of 7 days (weekly) or 1 day (daily). Each series' date
    range is expanded with ``sequence`` on its own row (bounded by the calendar span), and
    an anti join against the dates present leaves the gaps.
    """
    dates = charts.select("country", F.lower("chart_type").alias("chart_type"), "chart_date").distinct()
    step = F.when(F.col("chart_type") == "daily", F.expr("INTERVAL 1 DAY")).otherwise(F.expr("INTERVAL 7 DAYS"))
    spans = dates.groupBy("country", "chart_type").agg(
        F.min("chart_date").alias("_first"), F.max("chart_date").alias("_last")
    )
    expected = spans.select(
        "country", "chart_type", F.explode(F.sequence("_first", "_last", step)).alias("chart_date")
    )
    return expected.join(dates, ["country", "chart_type", "chart_date"], "left_anti").select(
        "country", "chart_type", F.col("chart_date").alias("missing_date")
    )


# Reference statements (DuckDB) of what the exact analyses return, used by the tests.
_C = _sql.chart_fact_ctes()
_S = _gold.TRACK_STREAMS_CTES

CHART_TRACK_RUNS_SQL = f"""WITH {_C},
dates AS (SELECT DISTINCT track_id, country, chart_type, chart_date,
                 date_diff('day', DATE '1970-01-01', chart_date) AS day,
                 CASE WHEN lower(chart_type) = 'daily' THEN 1 ELSE 7 END AS step FROM charts),
chains AS (
  SELECT track_id, country, chart_type, day % step AS weekday,
         day - step * row_number() OVER (PARTITION BY track_id, country, chart_type, day % step ORDER BY day) AS chain
  FROM dates
),
longest AS (
  SELECT track_id, country, chart_type, max(n) AS longest_run
  FROM (SELECT track_id, country, chart_type, weekday, chain, count(*) AS n FROM chains GROUP BY ALL) GROUP BY ALL
)
SELECT c.track_id, c.country, c.chart_type, min(chart_date) AS first_chart_date,
       max(chart_date) AS last_chart_date, count(DISTINCT chart_date) AS chart_dates,
       min(rank) AS best_rank, CAST(sum(streams) AS BIGINT) AS streams, any_value(l.longest_run) AS longest_run
FROM charts c JOIN longest l USING (track_id, country, chart_type)
GROUP BY c.track_id, c.country, c.chart_type"""

RELEASE_TO_CHART_LAG_SQL = f"""WITH {_S},
r AS (SELECT * FROM track_streams WHERE album_release_date IS NOT NULL),
f AS (SELECT track_id, country, max(album_release_date) AS album_release_date, min(chart_date) AS first_chart_date
      FROM r GROUP BY ALL)
SELECT f.track_id, f.country, f.album_release_date, f.first_chart_date,
       CAST(date_diff('day', f.album_release_date, f.first_chart_date) AS INTEGER) AS lag_days,
       (SELECT min(rank) FROM r WHERE r.track_id = f.track_id AND r.country = f.country
          AND r.chart_date = f.first_chart_date) AS first_rank
FROM f"""

MARKET_WEEKLY_MOVERS_SQL = f"""WITH {_C},
m AS (SELECT *, previous_rank - rank AS climb FROM charts WHERE rank IS NOT NULL AND previous_rank >= 1),
r AS (SELECT *, row_number() OVER (PARTITION BY chart_date, country, chart_type
                                   ORDER BY climb DESC, rank, track_id) AS position FROM m)
SELECT chart_date, country, chart_type, CAST(position AS INTEGER) AS position, rank, previous_rank,
       climb, track_id, track_name
FROM r WHERE position <= 10"""

LABEL_MARKET_SHARE_SQL = f"""WITH {_C},
g AS (SELECT country, strftime(chart_date, '%Y-%m') AS year_month, source,
             CAST(coalesce(sum(streams), 0) AS BIGINT) AS streams FROM charts GROUP BY ALL)
SELECT *, CASE WHEN sum(streams) OVER (PARTITION BY country, year_month) <> 0
               THEN 100.0 * streams / sum(streams) OVER (PARTITION BY country, year_month) END AS share_pct
FROM g"""

TOP_TRACKS_PER_COUNTRY_MONTH_SQL = f"""WITH {_S},
g AS (SELECT country, year_month, track_id, CAST(coalesce(sum(streams), 0) AS BIGINT) AS streams,
             min(track_name) AS track_name FROM track_streams GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY country, year_month ORDER BY streams DESC, track_id) AS position FROM g)
SELECT country, year_month, CAST(position AS INTEGER) AS position, track_id, track_name, streams
FROM r WHERE position <= 10"""

EXPLICIT_SHARE_BY_MARKET_SQL = f"""WITH {_S},
g AS (SELECT country, year_month, CAST(sum(streams) AS BIGINT) AS streams,
             CAST(coalesce(sum(streams) FILTER (WHERE explicit), 0) AS BIGINT) AS explicit_streams
      FROM track_streams WHERE explicit IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN streams <> 0 THEN 100.0 * explicit_streams / streams END AS pct_explicit FROM g"""

CATALOGUE_COVERAGE_SQL = f"""WITH {_C},
{_sql.silver_ctes()},
f AS (SELECT c.*, (t.id IS NOT NULL AND c.track_id <> '') AS hit
      FROM charts c LEFT JOIN stg_tracks t ON t.id = c.track_id),
g AS (SELECT country, chart_date, chart_type, count(*) AS rows, count(*) FILTER (WHERE hit) AS matched_rows,
             CAST(coalesce(sum(streams), 0) AS BIGINT) AS streams,
             CAST(coalesce(sum(streams) FILTER (WHERE hit), 0) AS BIGINT) AS matched_streams
      FROM f GROUP BY ALL)
SELECT *, CASE WHEN streams <> 0 THEN 100.0 * matched_streams / streams END AS pct_matched_streams FROM g"""

ORPHAN_REFERENCES_SQL = f"""WITH {_sql.silver_ctes()},
rel AS (
  SELECT 'track_album' AS relation, album_id AS ref, album_id IN (SELECT id FROM stg_albums_full) AS known
  FROM stg_tracks WHERE album_id IS NOT NULL
  UNION ALL
  SELECT 'track_artist', primary_artist_id, primary_artist_id IN (SELECT id FROM stg_artists)
  FROM stg_tracks WHERE primary_artist_id IS NOT NULL
  UNION ALL
  SELECT 'album_artist', primary_artist_id, primary_artist_id IN (SELECT id FROM stg_artists)
  FROM stg_albums_full WHERE primary_artist_id IS NOT NULL
)
SELECT relation, count(*) AS rows, count(*) FILTER (WHERE NOT known) AS missing_rows,
       count(DISTINCT ref) FILTER (WHERE NOT known) AS missing_ids
FROM rel GROUP BY relation"""

_PROFILE_CTE = f"""profiles_flat AS (
  SELECT id, {_sql.strip('name')} AS name, genres, _extraction_timestamp AS ts,
         popularity, followers.total AS followers
  FROM artist_profiles WHERE id IS NOT NULL AND name IS NOT NULL
),
latest_profiles AS (
  SELECT id, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, name NULLS LAST, popularity NULLS LAST,
           followers NULLS LAST, genres NULLS LAST) AS rn FROM profiles_flat) WHERE rn = 1
)"""

ARTIST_GENRE_STREAMS_SQL = f"""WITH {_S},
{_PROFILE_CTE},
tg AS (SELECT DISTINCT t.id AS track_id, unnest(p.genres) AS genre
       FROM stg_tracks t JOIN latest_profiles p ON p.id = t.primary_artist_id)
SELECT s.country, s.year_month, tg.genre, CAST(sum(s.streams) AS BIGINT) AS streams,
       count(DISTINCT s.track_id) AS tracks
FROM track_streams s JOIN tg ON tg.track_id = s.track_id GROUP BY ALL"""

ARTIST_COUNTRY_REACH_SQL = f"""WITH {_S}
SELECT t.primary_artist_id AS artist_id, max(s.artist_name) AS artist_name,
       count(DISTINCT s.country) AS countries, count(DISTINCT s.chart_date) AS chart_dates,
       min(s.chart_date) AS first_chart_date, CAST(coalesce(sum(s.streams), 0) AS BIGINT) AS streams,
       count(DISTINCT s.track_id) AS tracks
FROM track_streams s JOIN stg_tracks t ON t.id = s.track_id
WHERE s.artist_name IS NOT NULL GROUP BY 1"""

PLAYLIST_OWNER_STATS_SQL = f"""WITH {_sql.silver_ctes()}
SELECT owner_id, arg_max_null(owner_name, struct_pack(t := extraction_timestamp, i := id)) AS owner_name,
       count(*) AS playlists, CAST(sum(track_count) AS BIGINT) AS total_tracks, max(track_count) AS max_tracks,
       count(*) FILTER (WHERE is_public) AS public_playlists,
       count(*) FILTER (WHERE is_collaborative) AS collaborative_playlists
FROM stg_playlists WHERE owner_id IS NOT NULL GROUP BY owner_id"""

RELEASE_DATE_AUDIT_SQL = f"""WITH feeds AS (
  SELECT 'search' AS feed, release_date, release_date_precision FROM album_snapshots
  UNION ALL SELECT 'discography', release_date, release_date_precision FROM artist_album_snapshots
),
x AS (
  SELECT *, release_date IS NOT NULL AND {_sql.partial_date('release_date')} IS NOT NULL AS parsed,
         CASE WHEN regexp_full_match(release_date, '[0-9]{{4}}') THEN 'year'
              WHEN regexp_full_match(release_date, '[0-9]{{4}}-[0-9]{{2}}') THEN 'month' ELSE 'day' END AS form
  FROM feeds
)
SELECT feed, release_date_precision, count(*) AS rows, count(*) FILTER (WHERE release_date IS NULL) AS null_dates,
       count(*) FILTER (WHERE parsed) AS parsed,
       count(*) FILTER (WHERE release_date IS NOT NULL AND NOT parsed) AS unparsed,
       count(*) FILTER (WHERE parsed AND release_date_precision IS NOT NULL AND form <> release_date_precision)
         AS precision_mismatch
FROM x GROUP BY ALL"""


def _freshness_sql(table: str) -> str:
    return f"""SELECT '{table}' AS table_name, d.extraction_date, d.rows, d.null_ids, d.distinct_ids,
       coalesce(n.new_ids, 0) AS new_ids, d.rows - u.distinct_rows AS repeated_rows, d.latest_timestamp
FROM (SELECT _extraction_date AS extraction_date, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS null_ids,
             count(DISTINCT id) AS distinct_ids, max(_extraction_timestamp) AS latest_timestamp
      FROM {table} GROUP BY 1) d
JOIN (SELECT _extraction_date AS extraction_date, count(*) AS distinct_rows
      FROM (SELECT DISTINCT * FROM {table}) GROUP BY 1) u USING (extraction_date)
LEFT JOIN (SELECT f AS extraction_date, count(*) AS new_ids
           FROM (SELECT id, min(_extraction_date) AS f FROM {table} WHERE id IS NOT NULL GROUP BY id) GROUP BY 1) n
  USING (extraction_date)"""


SNAPSHOT_FRESHNESS_SQL = "\nUNION ALL\n".join(
    _freshness_sql(t)
    for t in (
        "artist_snapshots",
        "album_snapshots",
        "artist_album_snapshots",
        "track_snapshots",
        "album_track_snapshots",
        "playlist_snapshots",
        "artist_profiles",
    )
)

RECOMPUTED_CHART_HISTORY_SQL = f"""WITH {_C},
r AS (SELECT *, lower(chart_type) AS st FROM charts WHERE rank IS NOT NULL AND track_id <> ''),
d AS (SELECT country, st, track_id, chart_date, min(rank) AS best FROM r GROUP BY ALL),
h AS (SELECT *, min(best) OVER w AS calc_peak_rank, count(*) OVER w AS calc_weeks FROM d
      WINDOW w AS (PARTITION BY country, st, track_id ORDER BY chart_date
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
sd AS (SELECT country, st, chart_date, lag(chart_date) OVER (PARTITION BY country, st ORDER BY chart_date) AS prev
       FROM (SELECT DISTINCT country, st, chart_date FROM r))
SELECT r.chart_date, r.country, r.chart_type, r.rank, r.track_id, h.calc_peak_rank,
       CAST(h.calc_weeks AS BIGINT) AS calc_weeks, p.best AS calc_previous_rank,
       (r.peak_rank IS DISTINCT FROM h.calc_peak_rank) OR (r.weeks_on_chart IS DISTINCT FROM h.calc_weeks)
         OR ((CASE WHEN r.previous_rank >= 1 THEN r.previous_rank END) IS DISTINCT FROM p.best) AS mismatch
FROM r
JOIN h ON h.country = r.country AND h.st = r.st AND h.track_id = r.track_id AND h.chart_date = r.chart_date
JOIN sd ON sd.country = r.country AND sd.st = r.st AND sd.chart_date = r.chart_date
LEFT JOIN d p ON p.country = r.country AND p.st = r.st AND p.track_id = r.track_id AND p.chart_date = sd.prev"""


ARTIST_POPULARITY_CHANGES_SQL = """WITH p AS (
  SELECT id, _extraction_timestamp AS extraction_timestamp, max(popularity) AS popularity,
         max(followers.total) AS followers
  FROM artist_profiles WHERE id IS NOT NULL GROUP BY ALL
)
SELECT *, popularity - lag(popularity) OVER w AS popularity_change,
       followers - lag(followers) OVER w AS followers_change
FROM p WINDOW w AS (PARTITION BY id ORDER BY extraction_timestamp)"""

PLAYLIST_SIZE_HISTORY_SQL = """WITH p AS (
  SELECT id, _extraction_timestamp AS extraction_timestamp, max(items.total) AS track_count
  FROM playlist_snapshots WHERE id IS NOT NULL GROUP BY ALL
)
SELECT *, track_count - lag(track_count) OVER (PARTITION BY id ORDER BY extraction_timestamp) AS track_count_change
FROM p"""


CHART_COVERAGE_GAPS_SQL = f"""WITH {_C},
d AS (SELECT DISTINCT country, lower(chart_type) AS chart_type, chart_date FROM charts),
s AS (SELECT country, chart_type, min(chart_date) AS f, max(chart_date) AS l FROM d GROUP BY ALL),
e AS (
  SELECT country, chart_type,
         CAST(unnest(generate_series(f, l, CASE WHEN chart_type = 'daily' THEN INTERVAL 1 DAY
                                                ELSE INTERVAL 7 DAY END)) AS DATE) AS chart_date
  FROM s
)
SELECT country, chart_type, chart_date AS missing_date FROM e
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.country = e.country AND d.chart_type = e.chart_type
                  AND d.chart_date = e.chart_date)"""
