"""Landed input tables, one Parquet dataset per table under a common root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_TABLES = (
    "artist_snapshots",
    "album_snapshots",
    "artist_album_snapshots",
    "track_snapshots",
    "album_track_snapshots",
    "playlist_snapshots",
    "artist_profiles",
)

LANDED_TABLES = ("chart_entries", "api_responses") + SNAPSHOT_TABLES


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table, ``{root}/{name}.parquet`` (a file or a folder of parts).

    Parquet carries the schema, so nothing is inferred; projections and filters that later
    steps apply are pushed into the scan by Catalyst.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Landed:
    """Lazy accessor for the landed tables under one root: ``Landed(spark, root).chart_entries``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in LANDED_TABLES:
            raise AttributeError(name)
        return read_landed(self.spark, self.root, name)
