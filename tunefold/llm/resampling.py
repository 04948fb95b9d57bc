"""Importance resampling: draw the documents that look most like a target collection.

Every word n-gram falls into a hash bucket. A bucket's gain is the log of how much more often the
target uses it than the corpus does, and a document's weight is the sum of the gains of its n-grams.
Gumbel noise turns the highest weights into a draw without replacement. The draw needs an exact
ranking of all candidates, which comes from parallel sorting by regular sampling: each task sorts
its run, regular samples of the runs give splitters, the segments between them are exchanged and
merged, and the sizes of the earlier segments complete the ranks.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunefold.llm.storage import saved

#: Hash buckets of the n-grams, and words in the longest of them.
BUCKETS, LONGEST = 10_000, 3
#: Samples taken for each segment of the sort; more samples make the segments more even.
OVERSAMPLE = 32
#: Words that a task remembers before it starts anew.
KNOWN_WORDS = 300_000

# Letters, digits and all bytes above ASCII make words; everything else is a gap.
_WORD = np.full(256, ord(" "), np.uint8)
_WORD[ord("0") : ord("9") + 1] = range(ord("0"), ord("9") + 1)
_WORD[ord("a") : ord("z") + 1] = _WORD[ord("A") : ord("Z") + 1] = range(ord("a"), ord("z") + 1)
_WORD[128:] = range(128, 256)
WORD_BYTES = _WORD.tobytes()


class Checksums:
    """CRC-32 of joined words from the checksums of the words alone.

    The checksum of two joined strings is that of the first, moved by the length of the second, xor
    that of the second. Moving is linear, so it takes one table for each byte of the checksum.
    """

    LONGEST_MOVE = 64

    def __init__(self):
        byte = np.arange(256, dtype=np.uint32)
        for _ in range(8):
            byte = (byte >> np.uint32(1)) ^ np.where(byte & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
        self.byte = byte
        moves = [np.stack([np.arange(256, dtype=np.uint32) << np.uint32(8 * i) for i in range(4)])]
        for _ in range(self.LONGEST_MOVE):
            moves.append((moves[-1] >> np.uint32(8)) ^ byte[moves[-1] & np.uint32(255)])
        self.moves = np.concatenate(moves).ravel()

    def spaced(self, first: np.ndarray) -> np.ndarray:
        """Checksums of each string of ``first`` with a space after it."""
        return ~((~first >> np.uint32(8)) ^ self.byte[(~first ^ np.uint32(32)) & np.uint32(255)])

    def join(self, first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Checksums of each string of ``first`` followed by one of ``second``, ``lengths`` bytes long."""
        table, out = np.minimum(lengths, self.LONGEST_MOVE) << 10, second.copy()
        for i in range(4):
            out ^= self.moves[table + (256 * i + ((first >> np.uint32(8 * i)) & np.uint32(255)))]
        for at in np.flatnonzero(lengths > self.LONGEST_MOVE):
            out[at] = moved(int(first[at]), int(lengths[at])) ^ int(second[at])
        return out


def moved(checksum: int, length: int) -> int:
    """``checksum`` moved by ``length`` bytes, in as many steps as ``length`` has binary digits."""

    def times(matrix: list[int], x: int) -> int:
        out = 0
        for column in matrix:
            out ^= column * (x & 1)
            x >>= 1
        return out

    matrix = [0xEDB88320, *(1 << i for i in range(31))]  # by one bit
    for _ in range(3):
        matrix = [times(matrix, column) for column in matrix]
    while length:
        if length & 1:
            checksum = times(matrix, checksum)
        matrix, length = [times(matrix, column) for column in matrix], length >> 1
    return checksum


def feature_finder() -> Callable[[str], tuple[np.ndarray, int]]:
    """A function from a text to the buckets of its n-grams, repeats included, and its word count."""
    checksums, known = Checksums(), {}

    def find(text: str) -> tuple[np.ndarray, int]:
        words = text.encode().translate(WORD_BYTES).split()
        if len(known) > KNOWN_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = len(word) << 32 | zlib.crc32(word)
        packed = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        own, lengths = packed.astype(np.uint32), packed >> 32
        grams = [own]
        for n in range(1, min(LONGEST, len(words))):
            grams.append(checksums.join(checksums.spaced(grams[-1][:-1]), own[n:], lengths[n:]))
        return np.concatenate(grams) % np.uint32(BUCKETS), len(words)

    return find


def count_features(docs: DataFrame) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket; the driver gets one count a bucket."""

    def count(batches):
        find, total = feature_finder(), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(find(text)[0], minlength=BUCKETS)
        bucket = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": bucket, "n": total[bucket]})

    counted = docs.where("text is not null").select("text").mapInPandas(count, "bucket int, n bigint")
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's smoothed share in the target and the corpus."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = [(t + 1.0) * all_corpus / ((s + 1.0) * all_target) for s, t in zip(corpus.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(x)) for x in ratios], np.int64)


def gumbel_noise(seed: int, doc_id: int) -> int:
    """Thousandths of a Gumbel variate that depends on ``seed`` and ``doc_id`` alone."""
    head = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((head + 0.5) / 2**32)))


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int = 42) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every document.

    Null and empty texts have weight 0. A row without a doc_id has no noise, hence no score.
    """

    def score(batches):
        find = feature_finder()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found, words = find(text or "")
                weight = int(gains[found].sum())
                rows.append((words, len(found), weight, None if doc_id is None else weight + gumbel_noise(seed, int(doc_id))))
            columns = [pd.array(x, "Int64") for x in zip(*rows)] or [pd.array([], "Int64")] * 4
            out = dict(zip(["n_words", "n_features", "weight", "score"], columns))
            yield pd.DataFrame({"doc_id": pd.array(batch["doc_id"], "Int64"), **out})

    schema = "doc_id bigint, n_words bigint, n_features bigint, weight bigint, score bigint"
    # Ids travel as text: pandas would turn a column with a null among them into rounded doubles.
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(score, schema)


def rank_rows(rows: DataFrame, segments: int | None = None) -> DataFrame:
    """``rows`` with ``rank``: 1 for the highest ``score``, ties in order of ``doc_id``.

    ``rows`` should be a stored table without nulls in both columns. ``segments`` is the number of
    tasks that merge; by default that of the session's shuffles, or more for over a million rows each.
    """
    spark, n = rows.sparkSession, rows.count()
    segments = segments or max(int(spark.conf.get("spark.sql.shuffle.partitions")), n // 1_000_000)
    step = max(1, n // (segments * OVERSAMPLE))

    def regular(batches):
        seen = 0
        for batch in batches:
            yield batch.iloc[(-seen - 1) % step :: step]  # the last row of every full step
            seen += len(batch)

    runs = rows.select("score", "doc_id").sortWithinPartitions(F.desc("score"), "doc_id")
    samples = runs.mapInPandas(regular, "score bigint, doc_id bigint").toPandas()
    samples = samples.sort_values(["score", "doc_id"], ascending=[False, True])
    splitters = samples.iloc[:: OVERSAMPLE].iloc[1:]
    # Falling scores as rising numbers, as a binary search needs them.
    high, ids = -splitters["score"].to_numpy(np.int64), splitters["doc_id"].to_numpy(np.int64)

    @F.pandas_udf("int")
    def segment(score: pd.Series, doc_id: pd.Series) -> pd.Series:
        own = -score.to_numpy(np.int64)
        out, end = np.searchsorted(high, own, "left"), np.searchsorted(high, own, "right")
        for value in np.unique(own[out < end]):  # splitters of the same score are told apart by id
            tied = own == value
            first, last = np.searchsorted(high, value, "left"), np.searchsorted(high, value, "right")
            out[tied] = first + np.searchsorted(ids[first:last], doc_id.to_numpy(np.int64)[tied], "right")
        return pd.Series(out.astype(np.int32))

    placed = saved(rows.withColumn("_segment", segment("score", "doc_id")), "segments")
    sizes = dict(placed.groupBy("_segment").count().collect())
    before, earlier = [], 0
    for i in range(len(splitters) + 1):
        before.append((i, earlier))
        earlier += sizes.get(i, 0)
    offsets = F.broadcast(spark.createDataFrame(before, "_segment int, _before bigint"))  # a row a segment
    order = Window.partitionBy("_segment").orderBy(F.desc("score"), "doc_id")
    merged = placed.withColumn("_place", F.row_number().over(order)).join(offsets, "_segment")
    return merged.select(*rows.columns, (F.col("_place") + F.col("_before")).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` of every document.

    ``docs`` has doc_id and text, ``target`` has text. Of the documents with at least ``min_words``
    words, ``percent`` in a hundred are drawn and have a ``rank``; for the others it is null. Null and
    empty texts weigh 0 and are never drawn, nor are rows without a doc_id. Rows that share a doc_id
    share their noise but are drawn one by one. An empty ``target`` makes common n-grams count less.
    """
    gains = bucket_gains(count_features(docs), count_features(target))
    scored = saved(score_documents(docs, gains, seed), "scored")
    candidate = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    candidates = scored.where(candidate)
    drawn = percent * candidates.count() // 100
    ranked = rank_rows(candidates)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")).cast("bigint"))
    return ranked.unionByName(scored.where(~candidate).withColumn("rank", F.lit(None).cast("bigint")))
