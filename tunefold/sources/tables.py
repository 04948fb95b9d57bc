"""Partitioned Parquet tables updated in place: replace some partitions, clear others.

A table is registered in the session catalog over its folder, so partition replacement uses
Spark's own INSERT OVERWRITE semantics: a dynamic overwrite replaces exactly the partitions
that receive rows, and a static overwrite with no rows clears a partition that became empty.
New partition contents are first written to a staging folder, so a job never reads a
partition while overwriting it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunefold.session import scratch_dir


def _literal(value) -> str:
    import datetime as dt

    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(value)


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) on its file system when missing."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Later steps start from files that every executor can reach, and see rows in the partitions
    they were computed in.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class PartitionedTable:
    """A Parquet table at ``path`` partitioned by ``partition_cols`` (last in the schema)."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition_cols: Iterable[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_cols = list(partition_cols)
        data = [f for f in schema.fields if f.name not in self.partition_cols]
        parts = [schema[c] for c in self.partition_cols]
        self.schema = T.StructType(data + parts)
        self.name = "tunefold_" + hashlib.sha1(self.path.encode()).hexdigest()[:16]
        ensure_folder(spark, self.path)
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({cols}) USING parquet "
            f"PARTITIONED BY ({', '.join(self.partition_cols)}) LOCATION '{self.path}'"
        )
        spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(*self.columns)

    def _oldest_files(self, touched: list[tuple]) -> dict[tuple, str]:
        """One file name of each ``touched`` partition that holds rows; a replaced partition has only new ones."""
        rows = self.spark.table(self.name)
        for i, column in enumerate(self.partition_cols):
            rows = rows.where(F.col(column).isin(sorted({values[i] for values in touched})))
        names = rows.groupBy(*self.partition_cols).agg(F.min("_metadata.file_name").alias("_file")).collect()
        return {tuple(r)[:-1]: r["_file"] for r in names if tuple(r)[:-1] in touched}

    def replace_partitions(self, rows: DataFrame, staging: str | None, touched: Iterable[tuple] = ()) -> None:
        """Replace the partitions present in ``rows`` and clear the other ``touched`` ones.

        ``rows`` is computed once, into ``staging`` (a fresh folder), then inserted with a dynamic
        overwrite. Rows that do not come from this table need no ``staging`` and are written once, but
        then ``touched`` must name all their partitions. Each touched partition (a tuple of partition values)
        without rows gets a static overwrite with no rows.
        """
        touched = [tuple(values) for values in touched]
        if staging is None:
            staged, before = rows.select(*self.columns), self._oldest_files(touched)
        else:
            rows.select(*self.columns).write.mode("overwrite").parquet(staging)
            staged = self.spark.read.parquet(staging).select(*self.columns)
            present = {tuple(r) for r in staged.select(*self.partition_cols).distinct().collect()}
            cleared = [values for values in touched if values not in present]
        previous = self.spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            staged.write.insertInto(self.name, overwrite=True)
        finally:
            self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
        if staging is None:
            self.spark.sql(f"REFRESH TABLE {self.name}")
            after = self._oldest_files(list(before)) if before else {}
            cleared = [values for values, name in before.items() if after.get(values) == name]
        data_cols = [f for f in self.schema.fields if f.name not in self.partition_cols]
        empty = self.spark.createDataFrame([], T.StructType(data_cols))
        empty.createOrReplaceTempView(f"{self.name}_empty")
        for values in cleared:
            spec = ", ".join(f"{c} = {_literal(v)}" for c, v in zip(self.partition_cols, values))
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self.name} PARTITION ({spec}) "
                f"SELECT {', '.join(f.name for f in data_cols)} FROM {self.name}_empty"
            )
        self.spark.sql(f"REFRESH TABLE {self.name}")


class BatchLog:
    """Append-only record of applied batch ids, kept as Parquet next to a job's table."""

    SCHEMA = "batch_id string, rows bigint, applied_at timestamp, mark timestamp"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def applied(self) -> set[str]:
        try:
            df = self.spark.read.schema(self.SCHEMA).parquet(self.path)
        except Exception as exc:  # a log that does not exist yet means nothing was applied
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return set()
            raise
        return {r.batch_id for r in df.select("batch_id").distinct().collect()}

    def watermark(self):
        """The greatest ``mark`` recorded so far (such as the last landing time applied)."""
        try:
            df = self.spark.read.schema(self.SCHEMA).parquet(self.path)
        except Exception as exc:  # a log that does not exist yet means nothing was applied
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        return df.agg(F.max("mark")).first()[0]

    def record(self, batch_id: str, rows: int, mark=None) -> None:
        import datetime as dt

        entry = self.spark.createDataFrame(
            [(batch_id, rows, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), mark)], self.SCHEMA
        )
        entry.coalesce(1).write.mode("append").parquet(self.path)
