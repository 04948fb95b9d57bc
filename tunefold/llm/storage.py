"""Intermediate tables in the shared folder: each is computed once and survives lost executors."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from tunefold.session import scratch_dir

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Readers of the result start from files every executor can reach, so neither a lost
    executor nor a second use repeats the work behind them. Spark also learns the table's real
    size, which decides between a broadcast and a sort-merge join.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that ``saved`` returned, once nothing will read it again."""
    context = table.sparkSession.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
    path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
