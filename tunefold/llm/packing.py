"""Pack tokenised documents into as few fixed-length sequences as possible.

Pieces of equal length are interchangeable, so the packing is planned on the number of pieces of
each length. Martello and Toth's dominance rule first fixes small sets that no other choice can
beat; best fit packs the rest. Spark then numbers the pieces of each length and looks up their
places in the plan.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunefold.llm.byte_bpe import SPLIT_PATTERN
from tunefold.llm.chunks import slices

#: Parts in which the pieces of one length are numbered, so that a common length has many tasks.
SALTS = 256


def tokenised_pieces(
    docs: DataFrame, tokens: list[bytes], special: dict[str, int], capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """``doc_id, piece, start, length, ids`` of every document, cut to ``capacity`` tokens.

    ``tokens`` are the byte-level BPE tokens in the order of their ranks, and the strings of
    ``special`` have ids of their own. Each document ends with ``end_id``; null texts count as
    empty and hold it alone. Only longer documents are cut: into full pieces, after a first one
    that takes what is left over. ``ids`` are little-endian unsigned 32-bit integers.
    """

    def cut(batches):
        ranks = {token: i for i, token in enumerate(tokens)}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        end, size = end_id.to_bytes(4, "little"), 4 * capacity
        for batch in batches:
            doc_ids, texts, at = batch.column(0).to_pylist(), batch.column(1).to_pylist(), 0
            for part in slices(texts):
                rows = []
                for doc_id, text in zip(doc_ids[at : at + len(part)], part):
                    ids = encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes() + end
                    first = len(ids) % size or size
                    edges = [0, *range(first, len(ids) + 1, size)]
                    rows += [(doc_id, i, a // 4, (b - a) // 4, ids[a:b]) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
                at += len(part)
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                names = ["doc_id", "piece", "start", "length", "ids"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def _partners(counts: np.ndarray, room: int) -> tuple[int, ...] | None:
    """Lengths to put beside a piece that leaves ``room``, if they dominate every other choice."""
    there = np.flatnonzero(counts)
    fits = there[there <= room]
    if not len(fits):
        return ()
    most = int(fits[-1])
    least = np.repeat(there[:3], np.minimum(counts[there[:3]], 3))[:3]
    if most == room or len(least) < 2 or least[:2].sum() > room:
        return (most,)  # it fills the room, or nothing fits beside any partner
    if len(least) == 3 and least.sum() <= room:
        return None  # three more pieces can fit: no simple rule
    # The fullest pair: for each length the longest other piece that still fits.
    other = there[np.searchsorted(there, room - fits, "right").clip(1) - 1]
    twice = (other == fits) & (counts[fits] < 2)
    below = there[(np.searchsorted(there, other) - 1).clip(0)]
    other = np.where(twice, np.where(below < other, below, room + 1), other)
    sums = np.where(other + fits <= room, other + fits, 0)
    best = int(sums.argmax())
    if most >= sums[best]:
        return (most,)
    long, short = max(int(fits[best]), int(other[best])), min(int(fits[best]), int(other[best]))
    over = there[there > short]
    next_two = np.repeat(over[:2], np.minimum(counts[over[:2]], 2))[:2]
    if most == long and (len(next_two) < 2 or next_two.sum() > room):
        return (long, short)  # every other pair is no longer in both parts
    return None


def plan_packing(counts: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """Fillings and how often each is used, for ``counts[length]`` pieces of each length.

    A filling maps lengths to the number of such pieces in the sequence.
    """
    counts, plan, found = counts.astype(np.int64).copy(), [], True
    while found:
        found = False
        for length in range(capacity, 0, -1):
            while counts[length]:
                counts[length] -= 1
                partners = _partners(counts, capacity - length)
                counts[length] += 1
                if partners is None:
                    break
                filling = Counter((length, *partners))
                times = min(int(counts[x]) // n for x, n in filling.items())
                for x, n in filling.items():
                    counts[x] -= n * times
                plan.append((dict(filling), times))
                found = True
    return plan + _best_fit(counts, capacity)


def _best_fit(counts: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """Best fit in order of falling length; sequences filled alike are handled together."""
    open_: dict[int, list[tuple[dict[int, int], int]]] = {}
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        for room in sorted(r for r in open_ if r >= length):
            groups, each = open_.pop(room), room // length
            while groups and left:
                filling, times = groups.pop()
                full = min(times, left // each)
                for n, some in ((each, full), (left % each, int(full < times and left // each == full))):
                    if n and some:
                        open_.setdefault(room - n * length, []).append((filling | {length: n}, some))
                        left, times = left - n * some, times - some
                if times:
                    groups.append((filling, times))
            if groups:
                open_.setdefault(room, []).extend(groups)
            if not left:
                break
        each = capacity // length
        for n, some in ((each, left // each), (left % each, 1)):
            if n and some:
                open_.setdefault(capacity - n * length, []).append(({length: n}, some))
    return [group for groups in open_.values() for group in groups]


def _places(plan: list[tuple[dict[int, int], int]]) -> dict[int, np.ndarray]:
    """For each length the rows (first number, pieces a sequence, first sequence, offset)."""
    rows: dict[int, list[tuple[int, int, int, int]]] = {}
    used: Counter = Counter()
    sequence = 0
    for filling, times in plan:
        offset = 0
        for length, n in filling.items():
            rows.setdefault(length, []).append((used[length], n, sequence, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    return {length: np.array(x, np.int64) for length, x in rows.items()}


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of each in its sequence.

    ``pieces`` has doc_id, piece and length (1 to ``capacity``) and should be a stored table, as it is
    read more than once; other columns stay. The driver holds one count per length and the plan,
    whose size depends on ``capacity`` alone.
    """
    counts = np.zeros(capacity + 1, np.int64)
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)).cast("int"))
    parts = salted.groupBy("length", "_salt").agg(F.count("*").alias("_n"))
    for length, n in parts.groupBy("length").agg(F.sum("_n")).collect():
        counts[length] = n
    places = _places(plan_packing(counts, capacity))
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    first = parts.select("length", "_salt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    order = Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")
    numbered = salted.withColumn("_number", F.row_number().over(order) - 1).join(first, ["length", "_salt"])

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        for size, rows in number.groupby(length.to_numpy()).indices.items():
            table, own = places[size], number.to_numpy()[rows]
            at = table[np.searchsorted(table[:, 0], own, "right") - 1]
            step = own - at[:, 0]
            out[rows, 0] = at[:, 2] + step // at[:, 1]
            out[rows, 1] = at[:, 3] + step % at[:, 1] * size
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    placed = numbered.withColumn("_place", place("length", F.col("_number") + F.col("_first")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")
