"""The weekly refresh: landed rows to chart table, silver, gold, serving views and quality report.

Each layer is written once and read back by the next, so every model is computed a single
time, later steps scan compact Parquet instead of re-deriving their inputs, and a lost
executor only costs the step that was running. Each run writes new tables beside the published
ones and publishes them together at its end, so readers never see a half-finished refresh.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from types import SimpleNamespace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunefold.plans import charts, gold, history, landing, quality, silver, views
from tunefold.sources.bronze import read_bronze
from tunefold.sources.landed import SNAPSHOT_TABLES, Landed
from tunefold.sources.releases import Releases
from tunefold.sources.schemas import bronze_schema

TABLE_ORDER = (
    "charts",
    "stg_artists",
    "stg_albums",
    "stg_tracks",
    "stg_playlists",
    "track_streams",
    "top_artists",
    "album_trends",
    "release_patterns",
    "playlist_insights",
    "quality_report",
)

MARTS = ("track_streams", "top_artists", "album_trends", "release_patterns", "playlist_insights")


def table_folder(folder: str, name: str) -> str:
    """Where a release keeps a table: in its bronze, silver or gold layer."""
    layer = "bronze" if name == "charts" else "gold" if name in (*MARTS, "quality_report") else "silver"
    return f"{folder}/{layer}/{name}"


def build_lakehouse(
    spark: SparkSession,
    root: str,
    warehouse: str,
    as_of: dt.date | str = gold.DEFAULT_AS_OF,
    run_checks: bool = True,
    fail_on_quality: bool = False,
    shared_views: bool = False,
) -> DataFrame:
    """Rebuild every table from the landed tables under ``root`` as a new release in ``warehouse``.

    Returns one row per output table with its row count. With ``fail_on_quality`` the run
    raises when any rule fails, and the tables published before stay in place.
    """
    releases = Releases(spark, warehouse)
    folder = releases.new_folder()
    tables = refresh_tables(spark, Landed(spark, root), folder, as_of, run_checks, fail_on_quality)
    return publish_tables(releases, folder, tables, shared_views)


def publish_tables(releases: Releases, folder: str, tables: dict[str, DataFrame], shared_views: bool = False) -> DataFrame:
    """Publish the tables written under ``folder`` and put the serving views over them; returns row counts."""
    counts = releases.publish(folder, {name: (table_folder(folder, name), df) for name, df in tables.items()})
    views.publish_views(releases.spark, {name: tables[name] for name in MARTS}, shared=shared_views)
    return counts


def refresh_tables(
    spark: SparkSession,
    landed: Landed | SimpleNamespace,
    folder: str,
    as_of: dt.date | str = gold.DEFAULT_AS_OF,
    run_checks: bool = True,
    fail_on_quality: bool = False,
) -> dict[str, DataFrame]:
    """Write every table under the new ``folder``, from landed tables given as attributes, and read them back."""
    paths = {name: table_folder(folder, name) for name in TABLE_ORDER}

    sources = {
        "charts": charts.load_chart_files(landed.chart_entries),
        "stg_artists": silver.stg_artists(landed.artist_snapshots),
        "stg_albums": silver.stg_albums(landed.album_snapshots),
        "stg_tracks": silver.stg_tracks(landed.track_snapshots, landed.album_track_snapshots),
        "stg_playlists": silver.stg_playlists(landed.playlist_snapshots),
    }
    for name, rows in sources.items():
        write = charts.write_chart_table if name == "charts" else silver.write_silver
        write(rows, paths[name])

    def saved(name: str) -> DataFrame:
        # A partitioned table without rows has no file to take a schema from.
        reader = spark.read.schema(sources[name].schema) if name in sources else spark.read
        return reader.parquet(paths[name])

    gold.write_gold(gold.track_streams(saved("charts"), saved("stg_tracks"), saved("stg_artists")), paths["track_streams"])
    gold.write_gold(gold.top_artists(saved("stg_artists"), saved("stg_tracks"), saved("stg_albums")), paths["top_artists"])
    gold.write_gold(gold.album_trends(saved("stg_albums"), as_of), paths["album_trends"])
    gold.write_gold(gold.release_patterns(saved("stg_albums")), paths["release_patterns"])
    gold.write_gold(gold.playlist_insights(saved("stg_playlists")), paths["playlist_insights"])

    tables = [t for t in TABLE_ORDER if t != "quality_report"]
    if run_checks:
        report = quality.evaluate_rules(
            {m: saved(m) for m in ("stg_artists", "stg_albums", "stg_tracks", "stg_playlists", "top_artists", "playlist_insights")}
        )
        gold.write_gold(report, paths["quality_report"])
        tables.append("quality_report")
        if fail_on_quality:
            quality.assert_passed(saved("quality_report"))

    return {name: saved(name) for name in tables}


#: Columns that tell when a row was harvested, not what it says.
HARVEST_STAMPS = ("extraction_date", "extraction_timestamp")


def row_digest(schema: T.StructType) -> list[Column]:
    """Two 64-bit hashes, ``_high`` and ``_low``, of the columns in ``schema``: equal for equal rows, nulls included."""
    values = []
    for field in schema.fields:
        value = F.col(field.name).cast(field.dataType)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            value = value + F.lit(0.0)  # -0.0 equals 0.0, but has a hash of its own
        values += [value.isNull(), value]  # a hash passes over nulls
    return [F.xxhash64(F.lit(seed), *values).alias(name) for seed, name in ((1, "_high"), (2, "_low"))]


def table_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: rows before and after, and how many were added and removed. Repeated rows count one by one.

    Rows are told apart by a digest of 128 bits, so that the rows themselves stay where they are. Both
    versions are counted in one aggregation, which starts before its shuffle.
    """
    columns = [c for c in after.columns if c not in HARVEST_STAMPS]
    digest = row_digest(after.select(*columns).schema)
    sides = before.select(*digest, F.lit(1).alias("_before"), F.lit(0).alias("_after")).unionByName(
        after.select(*digest, F.lit(0).alias("_before"), F.lit(1).alias("_after"))
    )
    rows = sides.groupBy("_high", "_low").agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
    gained = F.col("_after") - F.col("_before")

    def total(c: Column) -> Column:
        return F.coalesce(F.sum(c), F.lit(0))

    return rows.agg(
        total(F.col("_before")).alias("rows_before"),
        total(F.col("_after")).alias("rows_after"),
        total(F.greatest(gained, F.lit(0))).alias("added_rows"),
        total(F.greatest(-gained, F.lit(0))).alias("removed_rows"),
    )


def staged_refresh(
    spark: SparkSession, landed: Landed | SimpleNamespace, warehouse: str, as_of: dt.date | str = gold.DEFAULT_AS_OF
) -> DataFrame:
    """Refresh beside the published tables, report what changes in each, then switch all readers over.

    Returns ``table_name`` with the columns of ``table_changes``. The report is stored before the
    switch, so it can be checked even if the run stops there.
    """
    releases = Releases(spark, warehouse)
    published, folder = releases.tables(), releases.new_folder()
    tables = refresh_tables(spark, landed, folder, as_of)
    changes = [
        table_changes(published.get(name, df.limit(0)), df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    report = f"{folder}/changes"
    reduce(DataFrame.unionByName, changes).write.parquet(report)
    publish_tables(releases, folder, tables)
    return spark.read.parquet(report)


def landed_before(landed: Landed, day: dt.date) -> SimpleNamespace:
    """The landed tables as they stood at the start of ``day`` (UTC)."""
    snapshots = {t: getattr(landed, t).where(F.col("_extraction_date") < F.lit(day)) for t in SNAPSHOT_TABLES}
    midnight = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    return SimpleNamespace(chart_entries=landed.chart_entries.where(F.col("loaded_at") < F.lit(midnight)), **snapshots)


#: Where the records of each bronze resource stand in for a landed table.
BRONZE_TABLES = {
    "artist_snapshots": "artists",
    "album_snapshots": "albums",
    "artist_album_snapshots": "artist_albums",
    "track_snapshots": "tracks",
    "album_track_snapshots": "album_tracks",
    "playlist_snapshots": "playlists",
    "artist_profiles": "artist_enriched",
}


def refresh_from_responses(
    spark: SparkSession,
    responses: DataFrame,
    chart_entries: DataFrame,
    bronze: str,
    warehouse: str,
    as_of: dt.date | str = gold.DEFAULT_AS_OF,
    fail_on_quality: bool = False,
) -> DataFrame:
    """Rebuild everything from landed response pages and chart rows, without snapshot tables.

    The records go to the new folder ``bronze`` as NDJSON and are read back as the snapshots. Besides
    the tables of ``build_lakehouse`` this writes the full albums, the latest artist profiles and the
    history of artist names. All are published together. Returns one row per table with its row count.
    """
    albums = silver.stg_albums(landing.bronze_records(responses.where(F.col("resource") == "albums"), "albums", None))
    landing.land_bronze(responses, albums, bronze)
    tables = {
        table: read_bronze(spark, bronze, resource, bronze_schema(resource)).select(*bronze_schema(resource).names)
        for table, resource in BRONZE_TABLES.items()
    }
    landed = SimpleNamespace(chart_entries=chart_entries, **tables)
    releases = Releases(spark, warehouse)
    folder = releases.new_folder()
    written = refresh_tables(spark, landed, folder, as_of, fail_on_quality=fail_on_quality)
    more = {
        "stg_albums_full": silver.stg_albums_full(landed.album_snapshots, landed.artist_album_snapshots),
        "latest_artist_profiles": silver.latest_artist_profiles(landed.artist_profiles),
        "artist_name_history": history.artist_name_history(landed.artist_snapshots),
    }
    for name, rows in more.items():
        rows.write.parquet(table_folder(folder, name))
        written[name] = spark.read.parquet(table_folder(folder, name))
    return publish_tables(releases, folder, written)
