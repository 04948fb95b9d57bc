"""Byte-level BPE encoding and decoding with padded numpy matrices.

Pieces of similar length share a matrix with one row each. In every round each row merges its
leftmost pair of least rank, which a hash table of pairs finds for all rows at once; the freed
cell is then squeezed out of the row, and finished rows leave the matrix.
"""

from __future__ import annotations

import base64
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefold.llm.chunks import chunk_encoder, slices

#: How text is cut into the pieces that are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NEVER = np.uint32(2**32 - 1)
#: Cells of one matrix at most, unless a single piece is longer.
MATRIX_CELLS = 4_000_000


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file in the order of their ids: lines of base64 and rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in (x.split() for x in lines if x.strip())}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


class PairTable:
    """Open-addressing hash table from two adjacent ids to the id that they merge to."""

    def __init__(self, ids: dict[bytes, int]):
        found = [
            (ids[token[:i]] << 32 | ids[token[i:]], to)
            for token, to in ids.items()
            for i in range(1, len(token))
            if token[:i] in ids and token[i:] in ids
        ]
        keys, values = np.array(found, np.uint64).reshape(-1, 2).T
        self.shift = np.uint64(64 - max(4, int(4 * len(keys)).bit_length()))
        size = 1 << (64 - int(self.shift))
        self.keys, self.values = np.full(size, 2**64 - 1, np.uint64), np.full(size, NEVER, np.uint32)
        slot, left = self.slot(keys), np.arange(len(keys))
        while len(left):
            free = left[self.values[slot[left]] == NEVER]
            _, first = np.unique(slot[free], return_index=True)
            placed = free[first]
            self.keys[slot[placed]], self.values[slot[placed]] = keys[placed], values[placed]
            left = np.setdiff1d(left, placed, assume_unique=True)
            slot[left] = (slot[left] + 1) % size

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of each merged pair, or ``NEVER``."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        slot = self.slot(keys)
        out = np.where(self.keys[slot] == keys, self.values[slot], NEVER)
        todo = np.flatnonzero((self.keys[slot] != keys) & (self.values[slot] != NEVER))
        while len(todo):
            slot[todo] = (slot[todo] + 1) % len(self.keys)
            at = slot[todo]
            hit = self.keys[at] == keys[todo]
            out[todo[hit]] = self.values[at[hit]]
            todo = todo[~hit & (self.values[at] != NEVER)]
        return out


def merge_matrix(cells: np.ndarray, pairs: PairTable) -> list[np.ndarray]:
    """Ids of each row of ``cells`` (byte ids, padded with ``NEVER``) after all merges."""
    out: list[np.ndarray] = [None] * len(cells)
    rows = np.arange(len(cells))
    ranks = pairs.merged(cells[:, :-1].ravel(), cells[:, 1:].ravel()).reshape(len(cells), -1)
    while len(rows):
        at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
        best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NEVER)
        done = best == NEVER
        if done.any():
            for row, ids in zip(rows[done], cells[done]):
                out[row] = ids[ids != NEVER]
            go = ~done
            rows, cells, ranks, at, best = rows[go], cells[go], ranks[go], at[go], best[go]
            if not len(rows):
                break
        each, width = np.arange(len(rows)), cells.shape[1]
        cells[each, at] = best
        stay = np.ones(cells.shape, bool)
        stay[each, at + 1] = False
        cells = cells[stay].reshape(-1, width - 1)
        stay = np.ones(ranks.shape, bool)
        stay[each, at] = False
        ranks = ranks[stay].reshape(-1, width - 2)
        for side in (at - 1, at):  # only the pairs beside the merged cell have changed
            ok = np.flatnonzero((side >= 0) & (side < width - 2))
            ranks[ok, side[ok]] = pairs.merged(cells[ok, side[ok]], cells[ok, side[ok] + 1])
    return out


def piece_encoder(tokens: list[bytes]) -> Callable[[list[str]], list[bytes]]:
    """A function that encodes texts piece by piece into little-endian unsigned 32-bit ids."""
    ids = {token: i for i, token in enumerate(tokens)}
    pairs = PairTable(ids)
    of_byte = np.array([ids[bytes([b])] for b in range(256)], np.uint32)
    find = regex.compile(SPLIT_PATTERN).findall

    def encode_pieces(pieces: list[bytes]) -> dict[bytes, bytes]:
        out = {p: ids[p].to_bytes(4, "little") for p in pieces if p in ids}
        rest = sorted((p for p in pieces if p not in ids), key=len)
        start = 0
        while start < len(rest):
            # Rows of one matrix differ by at most a quarter in length.
            widest, end = max(len(rest[start]) * 5 // 4, 8), start
            while end < len(rest) and len(rest[end]) <= widest and (end - start) * widest < MATRIX_CELLS:
                end += 1
            end = max(end, start + 1)
            group = rest[start:end]
            lengths = np.fromiter(map(len, group), np.int64, len(group))
            cells = np.full((len(group), lengths.max()), NEVER, np.uint32)
            inside = np.arange(cells.shape[1]) < lengths[:, None]
            cells[inside] = of_byte[np.frombuffer(b"".join(group), np.uint8)]
            out.update(zip(group, (x.astype("<u4").tobytes() for x in merge_matrix(cells, pairs))))
            start = end
        return out

    def encode(texts: list[str]) -> list[bytes]:
        split = [[p.encode() for p in find(t)] for t in texts]
        known = encode_pieces(list({p for pieces in split for p in pieces}))
        return [b"".join(map(known.__getitem__, pieces)) for pieces in split]

    return encode


def _with_column(df: DataFrame, source: str, name: str, make) -> DataFrame:
    """``df`` with the binary column ``name``; ``make()`` gives the function over lists of values."""
    schema = df.drop(name).withColumn(name, F.lit(b"")).schema
    at = df.columns.index(source)

    def run(batches):
        convert = make()
        for batch in batches:
            values = [v for part in slices(batch.column(at).to_pylist()) for v in convert(part)]
            kept = [i for i, c in enumerate(batch.schema.names) if c != name]
            columns = [batch.column(i) for i in kept] + [pa.array(values, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [batch.schema.names[i] for i in kept] + [name])

    return df.mapInArrow(run, schema)


def encode_texts(docs: DataFrame, tokens: list[bytes], text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each text as little-endian unsigned 32-bit integers.

    Null texts count as empty and have no ids. Other columns stay; one named like ``ids`` is
    replaced.
    """

    def make():
        run = chunk_encoder(piece_encoder(tokens))
        return run

    return _with_column(docs.withColumn(text, F.coalesce(text, F.lit(""))), text, ids, make)


def decode_ids(encoded: DataFrame, tokens: list[bytes], ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that its ids stand for. Null ids give empty bytes."""

    def make():
        def run(values):
            return [b"".join(map(tokens.__getitem__, np.frombuffer(v, "<u4").tolist())) for v in values]

        return run

    return _with_column(encoded.withColumn(ids, F.coalesce(ids, F.lit(b""))), ids, decoded, make)
