"""Streaming unpacking of landed search response pages.

Pages of one request may land in any order and in different micro-batches, so a request is
held until its outcome can no longer change: page 0 is present and reading stops at a failed
page, an empty page, a page without ``next`` or the page cap, with every page before it
present. Its records are then appended to bronze partitions by extraction date, and its pages are
let go. A micro-batch reads only the pages still held and its own, however long the history is.

A replayed batch starts from what the batch before it held and replaces its own output, so
no record is emitted twice. A closed request is remembered for ``remember_days`` of fetching time,
and pages that land for it by then are dropped, newer copies of its pages included. ``finish`` releases
the requests still held when the input ends, reading them under the batch rules (a missing page
ends a request).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tunefold.functions import utc_date
from tunefold.plans import ingest
from tunefold.sources.tables import BatchLog, ensure_folder

REQUEST = ["resource", "request_id"]
RECORD_SCHEMA = "resource string, request_id string, page_no int, item_no int, id string, name string"
PARTITIONS = "extraction_date date, epoch bigint"


class SearchPageSink:
    """The ``foreachBatch`` target that keeps unpacked search records under ``out_root``.

    ``records`` holds settled requests by extraction date and batch, ``held-0`` and ``held-1`` in turn
    what each batch left open, and ``released`` what ``finish`` made of the last of them.
    """

    def __init__(
        self, spark: SparkSession, out_root: str, max_pages: int = ingest.DEFAULT_MAX_PAGES, remember_days: int = 7
    ):
        self.spark = spark
        self.root = out_root.rstrip("/")
        self.max_pages = max_pages
        self.remember_days = remember_days
        self.batches = BatchLog(spark, f"{self.root}/batches")
        for folder in ("records", "released"):
            ensure_folder(spark, f"{self.root}/{folder}")

    def _held(self, epoch: int) -> DataFrame:
        """What batch ``epoch`` left: pages of open requests, and one row per closed one (``closed``)."""
        return self.spark.read.parquet(f"{self.root}/held-{epoch % 2}")

    def _append(self, items: DataFrame, folder: str, epoch: int) -> None:
        """Write the records of ``items``; a repeated batch replaces its own partitions."""
        records = ingest.item_names(items, utc_date("fetched_at").alias("extraction_date"), F.lit(epoch).alias("epoch"))
        (
            records.hint("rebalance", "extraction_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("extraction_date", "epoch")
            .parquet(f"{self.root}/{folder}")
        )

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        arrived = batch.withColumn("closed", F.lit(False))
        if epoch_id > 0:
            before = self._held(epoch_id - 1)
            known = before.where("closed")
            arrived = arrived.join(known.select(*REQUEST), REQUEST, "left_anti").unionByName(before)
        arrived = arrived.persist()
        pages = ingest.parse_pages(arrived.where("not closed").drop("closed"))
        requests = ingest.settle_requests(pages, self.max_pages).persist()
        self._append(ingest.kept_items(pages, requests.where("settled")), "records", epoch_id)

        settled = requests.where("settled").select(*REQUEST)
        still_open = arrived.where("not closed").join(settled, REQUEST, "left_anti")
        ended = arrived.join(settled, REQUEST, "left_semi").groupBy(*REQUEST).agg(F.max("fetched_at").alias("fetched_at"))
        newest = arrived.agg(F.max("fetched_at")).first()[0]
        recent = F.col("fetched_at") >= F.lit(newest) - F.make_dt_interval(F.lit(self.remember_days))
        closed = arrived.where("closed").unionByName(ended.withColumn("closed", F.lit(True)), allowMissingColumns=True)
        still_open.unionByName(closed.where(recent)).write.mode("overwrite").parquet(f"{self.root}/held-{epoch_id % 2}")
        self.batches.record(str(epoch_id), 0, newest)
        requests.unpersist()
        arrived.unpersist()

    def _last_epoch(self) -> int:
        return max(map(int, self.batches.applied()), default=-1)

    def finish(self) -> None:
        """Release every held request under the batch rules, once the input has ended.

        The requests stay held: if the stream goes on after all, what was released is set aside.
        """
        epoch = self._last_epoch()
        if epoch >= 0:
            pages = ingest.parse_pages(self._held(epoch).where("not closed").drop("closed"))
            self._append(ingest.kept_items(pages, ingest.settle_requests(pages, self.max_pages)), "released", epoch)

    def records(self) -> DataFrame:
        """Records of the settled requests, and of those released since the last batch."""
        reader = self.spark.read.schema(f"{RECORD_SCHEMA}, {PARTITIONS}")
        released = reader.parquet(f"{self.root}/released").where(F.col("epoch") == self._last_epoch())
        columns = T.StructType.fromDDL(RECORD_SCHEMA).names
        return reader.parquet(f"{self.root}/records").unionByName(released).select(*columns)


def start_page_stream(
    spark: SparkSession,
    source: str,
    sink: SearchPageSink,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream over landed response files matching ``source`` (a folder or glob)."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source).where(F.col("resource").isin(list(ingest.SEARCH_RESOURCES)))
    return (
        stream.writeStream.foreachBatch(sink.process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
