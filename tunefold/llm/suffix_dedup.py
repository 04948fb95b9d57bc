"""Remove byte strings that an earlier document holds too, by blockwise suffix sorting.

Two documents can only share a string of the wanted length if they share its anchor, the substring of
least hash in it. So only suffixes under anchors that occur in several documents are sorted. They
fall into buckets by anchor, which keeps equal suffixes together and at the same distance from a
column grid. A bucket first ranks the suffixes on that grid, the cover sample; every other suffix
is then sorted by its bytes up to the next grid column and the rank there, however long the tie.
"""

from __future__ import annotations

from hashlib import md5

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefold.llm.storage import discard, saved

#: Bytes of text in one block and, on average, behind one bucket; distance of the grid columns.
BLOCK_BYTES, BUCKET_BYTES, GRID = 1_500_000, 16_000_000, 16


def _pack(array: np.ndarray) -> bytes:
    return array.nbytes.to_bytes(8, "little") + pa.compress(array.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, kind: str) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    return np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True), kind)


def short(hashes: np.ndarray) -> np.ndarray:
    """Anchor hashes of 32 bits. Where two anchors share one, a few more suffixes are sorted."""
    return hashes >> np.uint64(32)


def text_blocks(docs: DataFrame) -> DataFrame:
    """``block, doc_ids, ends, body``: runs of whole documents with their UTF-8 text side by side.

    ``block`` is a number of the row, also where documents share an id; it holds once the table is saved.
    """

    def build(batches):
        for batch in batches:
            ids, texts, start, size = batch.column(0).to_pylist(), batch.column(1).to_pylist(), 0, 0
            bodies = [(t or "").encode() for t in texts]
            for i, body in enumerate(bodies):
                size += len(body)
                if size >= BLOCK_BYTES or i == len(bodies) - 1:
                    part, ends = bodies[start : i + 1], np.cumsum([len(b) for b in bodies[start : i + 1]])
                    row = {
                        "doc_ids": [_pack(np.array(ids[start : i + 1], "<i8"))],
                        "ends": [_pack(ends.astype("<i8"))],
                        "body": [_pack(np.frombuffer(b"".join(part), np.uint8))],
                    }
                    yield pa.RecordBatch.from_pydict(row, pa.schema(
                        [("doc_ids", pa.binary()), ("ends", pa.binary()), ("body", pa.binary())]))
                    start, size = i + 1, 0

    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    blocks = rows.mapInArrow(build, "doc_ids binary, ends binary, body binary")
    return blocks.select(F.monotonically_increasing_id().alias("block"), "doc_ids", "ends", "body")


def find_cells(body: np.ndarray, ends: np.ndarray, length: int):
    """Runs of windows with one anchor: (first window, last window, anchor, its hash, document).

    A window is ``length`` bytes inside one document, and its anchor depends on those alone.
    """
    size = length * 2 // 5
    reach = length - size + 1  # anchors that fit into a window
    none = np.empty(0, np.int64)
    if len(body) < length:
        return none, none, none, none.astype(np.uint64), none
    hashes, width = (body.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1
    while width < size:  # from hashes of `width` bytes to those of up to twice as many
        step = min(width, size - width)
        hashes = hashes[: len(hashes) - step] * np.uint64(0xD6E8FEB86659FD93) + (hashes[step:] ^ (hashes[step:] >> np.uint64(29)))
        width += step
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    least = (hashes & ~np.uint64(2**32 - 1)) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[: len(least) - step], least[step:])
        width += step
    anchors = (least & np.uint64(2**32 - 1)).astype(np.int64)
    starts = np.r_[0, ends[:-1]]
    inside = np.zeros(len(body) + 1, np.int32)
    fits = ends - starts >= length
    inside[starts[fits]] += 1
    inside[ends[fits] - length + 1] -= 1
    windows = np.flatnonzero(np.cumsum(inside)[: len(anchors)])
    if not len(windows):
        return none, none, none, none.astype(np.uint64), none
    own = anchors[windows]
    first = np.flatnonzero(np.r_[True, (own[1:] != own[:-1]) | (windows[1:] != windows[:-1] + 1)])
    last = np.r_[first[1:], len(windows)] - 1
    # Two documents never share an anchor, since a window lies in one of them.
    return windows[first], windows[last], own[first], hashes[own[first]], np.searchsorted(ends, windows[first], "right")


def shared_anchors(blocks: DataFrame, length: int, buckets: int) -> DataFrame:
    """``block, shared``: the anchors of each block that several documents hold, as hashes."""

    def send(batches):
        for batch in batches:
            for row in batch.itertuples():
                _, _, _, hashes, doc = find_cells(_unpack(row.body, "u1"), _unpack(row.ends, "<i8"), length)
                hashes = short(hashes)
                order = np.lexsort((doc, hashes))
                hashes, doc = hashes[order], doc[order]
                first = np.r_[True, hashes[1:] != hashes[:-1]][: len(hashes)]
                at = np.flatnonzero(first)
                several = doc[np.r_[at[1:], len(doc)] - 1] != doc[at] if len(at) else np.empty(0, bool)
                hashes = hashes[at]
                bucket = (hashes % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                there, first = np.unique(bucket[order], return_index=True)
                hashes = hashes.astype(np.uint32)
                parts = [(_pack(hashes[p]), _pack(several[p])) for p in np.split(order, first[1:])] if len(there) else []
                yield pd.DataFrame({"bucket": there, "block": row.block, "hashes": [p[0] for p in parts], "several": [p[1] for p in parts]})

    def match(rows: pd.DataFrame) -> pd.DataFrame:
        hashes = [_unpack(x, "<u4") for x in rows["hashes"]]
        several = np.concatenate([_unpack(x, "?") for x in rows["several"]])
        every = np.concatenate(hashes)
        _, name, count = np.unique(every, return_inverse=True, return_counts=True)
        shared = (count > 1) | (np.bincount(name, several) > 0)
        keep = np.split(shared[name], np.cumsum([len(h) for h in hashes])[:-1])
        found = [h[k] for h, k in zip(hashes, keep)]
        out = pd.DataFrame({"block": rows["block"], "shared": [_pack(h) for h in found]})
        return out[[len(h) > 0 for h in found]]

    sent = blocks.select("block", "ends", "body").mapInPandas(send, "bucket bigint, block bigint, hashes binary, several binary")
    return sent.groupBy("bucket").applyInPandas(match, "block bigint, shared binary")


def earliest_holders(cells: np.ndarray, docs: np.ndarray, low: np.ndarray, high: np.ndarray, length: int) -> np.ndarray:
    """For each row and column the least document that holds the ``length`` bytes from there.

    ``cells`` has one text a row with anchors in one column; suffixes run from ``low`` to ``high``.
    """
    columns = cells.shape[1] // GRID
    words = cells.reshape(len(cells), -1, 8).view(">u8")[..., 0].astype(np.uint64)
    ranks = np.zeros((len(cells), columns + 1), np.int64)
    for i in range(columns - 1, -1, -1):  # the cover sample, from right to left
        keys = (ranks[:, i + 1], words[:, 2 * i + 1], words[:, 2 * i])
        order = np.lexsort(keys)
        new = np.zeros(len(order), bool)
        for key in keys:
            new[1:] |= key[order][1:] != key[order][:-1]
        ranks[order, i] = np.cumsum(new)
    out = np.full((len(cells), int(high.max(initial=-1)) + 1), np.iinfo(np.int64).max)
    for column in range(out.shape[1]):  # one suffix bucket at a time
        rows = np.flatnonzero((low <= column) & (column <= high))
        if not len(rows):
            continue
        head = np.ascontiguousarray(cells[rows, column : column + GRID]).view(">u8").astype(np.uint64)
        order = np.lexsort((ranks[rows, -(-column // GRID)], head[:, 1], head[:, 0]))
        text = cells[rows[order], column : column + length]
        new = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]).any(axis=1)])
        least = np.minimum.reduceat(docs[rows[order]], new)
        out[rows[order], column] = np.repeat(least, np.diff(np.r_[new, len(rows)]))
    return out


def repeated_windows(blocks: DataFrame, shared: DataFrame, length: int, buckets: int) -> DataFrame:
    """``block, starts``: windows whose bytes also stand in a document with a smaller id."""
    before = length - length * 2 // 5  # windows start at most so far before their anchor
    width = -(-(before + length) // GRID) * GRID

    def send(batches):
        for batch in batches:
            for row in batch.itertuples():
                body, ends = _unpack(row.body, "u1"), _unpack(row.ends, "<i8")
                low, high, anchor, hashes, doc = find_cells(body, ends, length)
                keep = np.isin(short(hashes), np.concatenate([_unpack(x, "<u4") for x in row.shared]))
                low, high, anchor, hashes, doc = low[keep], high[keep], anchor[keep], hashes[keep], doc[keep]
                ids, bucket = _unpack(row.doc_ids, "<i8")[doc], (hashes % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                there, first = np.unique(bucket[order], return_index=True)
                padded = np.r_[np.zeros(before, np.uint8), body, np.zeros(width, np.uint8)]
                rows = []
                for part in np.split(order, first[1:]) if len(there) else []:
                    # The text between the first byte and the last of the run; zeros around it.
                    cells = padded[anchor[part][:, None] + np.arange(width)]
                    at = anchor[part][:, None] - before + np.arange(width)
                    cells[(at < low[part][:, None]) | (at >= high[part][:, None] + length)] = 0
                    rows.append([_pack(x) for x in (cells, ids[part], low[part], high[part], anchor[part])])
                out = pd.DataFrame(rows, columns=["cells", "ids", "low", "high", "anchor"])
                yield out.assign(bucket=there, block=row.block)[["bucket", "block", "cells", "ids", "low", "high", "anchor"]]

    def match(rows: pd.DataFrame) -> pd.DataFrame:
        cells = np.concatenate([_unpack(x, "u1") for x in rows["cells"]]).reshape(-1, width)
        sizes = [len(_unpack(x, "<i8")) for x in rows["ids"]]
        ids, low, high, anchor = (np.concatenate([_unpack(x, "<i8") for x in rows[c]]) for c in ("ids", "low", "high", "anchor"))
        first, last = low - anchor + before, high - anchor + before
        # Equal cells are sorted once, for the least of their documents.
        keys = cells.view(f"V{width}")[:, 0]
        _, at, name = np.unique(keys, return_index=True, return_inverse=True)
        least = np.full(len(at), np.iinfo(np.int64).max)
        np.minimum.at(least, name, ids)
        holders = earliest_holders(cells[at], least, first[at], last[at], length)
        columns = np.arange(holders.shape[1])
        found = (holders[name] < ids[:, None]) & (columns >= first[:, None]) & (columns <= last[:, None])
        row, column = np.nonzero(found)
        starts, block = anchor[row] - before + column, np.repeat(np.arange(len(sizes)), sizes)[row]
        parts = np.split(starts, np.searchsorted(block, np.arange(1, len(sizes))))
        out = pd.DataFrame({"block": rows["block"], "starts": [_pack(p) for p in parts]})
        return out[[len(p) > 0 for p in parts]]

    own = shared.groupBy("block").agg(F.collect_list("shared").alias("shared"))  # at most the anchors of a block
    kinds = "bucket bigint, block bigint, cells binary, ids binary, low binary, high binary, anchor binary"
    sent = blocks.join(own, "block").select("block", "doc_ids", "ends", "body", "shared").mapInPandas(send, kinds)
    return sent.groupBy("bucket").applyInPandas(match, "block bigint, starts binary")


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept, digest`` of every document.

    A byte goes if a string of ``length`` bytes covers it that also starts in a document with a smaller
    doc_id; ``kept`` are the others, in order. ``digest`` is the MD5 of the whole text, which tells rows
    apart that share a doc_id. Strings are judged on the whole input. Null texts count as empty. Rows without a doc_id are left out; rows that share one count as one document
    and do not shorten each other.
    """
    docs = docs.where("doc_id is not null")
    blocks = saved(text_blocks(docs), "text-blocks")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // BUCKET_BYTES))
    shared = saved(shared_anchors(blocks, length, buckets), "shared-anchors")
    repeats = saved(repeated_windows(blocks, shared, length, buckets), "repeats")
    discard(shared)

    def cut(batches):
        for batch in batches:
            for row in batch.itertuples():
                body, ends, ids = _unpack(row.body, "u1"), _unpack(row.ends, "<i8"), _unpack(row.doc_ids, "<i8")
                edges = np.zeros(len(body) + 1, np.int32)
                for part in row.starts if row.starts is not None else []:
                    at = _unpack(part, "<i8")
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + length, -1)
                gone, rows, start = np.cumsum(edges)[:-1] > 0, [], 0
                for doc_id, end in zip(ids.tolist(), ends.tolist()):
                    own, text = gone[start:end], body[start:end]
                    spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
                    whole = text.tobytes()
                    kept = text[~own].tobytes() if spans else whole
                    rows.append((doc_id, end - start, int(own.sum()), spans, kept, md5(whole).hexdigest()))
                    start = end
                yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "digest"])

    own = repeats.groupBy("block").agg(F.collect_list("starts").alias("starts"))
    joined = blocks.join(own, "block", "left").select("doc_ids", "ends", "body", "starts")
    kinds = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, digest string"
    return joined.mapInPandas(cut, kinds)
