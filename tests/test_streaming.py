"""Streams over several landing files, with restarts, end equal to the batch queries."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import zlib

import pyspark.sql.functions as F

import oracle
from tunefold import queries
from tunefold.streaming import pages as streaming_pages


def _land_in_parts(df, folder, name, order_col, parts):
    """Write ``df`` as ``parts`` landing files in ``order_col`` order (a test-made split)."""
    times = sorted(r[0] for r in df.select(order_col).distinct().collect())
    size = -(-len(times) // parts)
    paths = []
    for i in range(parts):
        chunk = times[i * size : (i + 1) * size]
        if not chunk:
            continue
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        df.where(F.col(order_col).isin(chunk)).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _page(request, number, items, following=True, status=200, day=1):
    """A made-up landed search page."""
    body = json.dumps({"items": [{"id": i, "name": i} for i in items], "next": "more" if following else None})
    fetched = dt.datetime(2024, 1, day, 12, tzinfo=dt.timezone.utc)
    return (zlib.crc32(f"{request}{number}".encode()), "tracks", request, None, number, status, fetched, "FR", body)


def test_page_batches_keep_open_requests_only_and_can_be_repeated(spark):
    schema = ("response_id long, resource string, request_id string, parent_id string, page_no int, status int, "
              "fetched_at timestamp, market string, body string")
    batches = [
        [_page("whole", 0, "ab", False), _page("late", 1, "d", False), _page("failed", 0, "x")],
        [_page("late", 0, "c", day=2), _page("whole", 1, "z"), _page("failed", 1, "y", status=500), _page("gap", 0, "g")],
        [_page("gap", 2, "h", False, day=20), _page("new", 0, "n", False, day=20)],
    ]
    root = tempfile.mkdtemp(prefix="page-batches-")
    held, found = [], []
    for epoch, rows in enumerate(batches):
        for _ in range(2):  # the second time is a replay after a stop, by a new sink
            sink = streaming_pages.SearchPageSink(spark, root)
            sink.process(spark.createDataFrame(rows, schema), epoch)
        state = spark.read.parquet(f"{root}/held-{epoch % 2}")
        held.append(sorted((r["request_id"], r["page_no"], r["closed"]) for r in state.collect()))
        found.append("".join(sorted(r["id"] for r in sink.records().collect())))
        sink.finish()
    assert held[0] == [("failed", 0, False), ("late", 1, False), ("whole", None, True)]
    assert found == ["ab", "abcd", "abcdn"]
    assert held[2] == [("gap", 0, False), ("gap", 2, False), ("new", None, True)]
    assert "".join(sorted(r["id"] for r in sink.records().collect())) == "abcdgn"
    days = {(r["id"], str(r["extraction_date"])) for r in spark.read.parquet(f"{root}/records").collect()}
    assert days == {("a", "2024-01-01"), ("b", "2024-01-01"), ("c", "2024-01-02"), ("d", "2024-01-01"), ("n", "2024-01-20")}
