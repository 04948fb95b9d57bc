"""Document quality from preferences: a Bradley-Terry model of which of two texts is better.

Labelled documents give pairs of a good and a bad text. The model scores each text by a weighted sum
of its features, and the probability that one beats another is the logistic function of the
difference of their scores. A quantile of the scores becomes the threshold, and a document's
quality is the probability that it beats a text on that threshold.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunefold.llm.storage import saved
from tunefold.operators import running_total

#: Opponents of each labelled document.
OPPONENTS = 6
#: Documents of the commoner kind in a block, and of the rarer kind at least.
BLOCK, RARER = 1000, 100
#: Buckets of hashed words, and words that a task remembers before it starts anew.
WORD_BUCKETS, KNOWN_WORDS = 128, 300_000
#: Pull of the weights towards 0, per pair.
RIDGE = 1e-3


class Model(NamedTuple):
    """Standardised features are weighted and compared with ``threshold``."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float


def text_features() -> Callable[[str], np.ndarray]:
    """A function from a text to numbers on its characters, words, lines and repetition."""
    known: dict[bytes, int] = {}

    def share(part: float, whole: float) -> float:
        return part / whole if whole else 0.0

    def find(text: str) -> np.ndarray:
        body = text.encode()
        size, chars = len(body), np.bincount(np.frombuffer(body, np.uint8), minlength=256)
        words, lines = Counter(body.split()), Counter(x for x in body.split(b"\n") if x.strip())
        n_words, n_lines = words.total(), lines.total()
        if len(known) > KNOWN_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = zlib.crc32(word.lower()) % WORD_BUCKETS
        buckets = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        hashed = np.bincount(buckets, np.fromiter(words.values(), np.float64, len(words)), WORD_BUCKETS)
        upper, lower = chars[65:91].sum(), chars[97:123].sum()
        shape = [
            np.log1p(size),
            np.log1p(n_words),
            np.log1p(n_lines),
            share(chars[128:].sum(), size),
            share(upper, upper + lower),
            share(size, n_words + 1),
            share(len(words), n_words),
            share(np.log1p(len(words)), np.log1p(n_words)),
            share(max(words.values(), default=0), n_words),
            share(len(lines), n_lines),
            share(max(lines.values(), default=0), n_lines),
        ]
        return np.concatenate([shape, np.sqrt(chars[:128] / max(size, 1)), np.sqrt(hashed / max(n_words, 1))]).astype(np.float32)

    return find


def _opponents(good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of winners and losers: every document meets ``OPPONENTS`` of the other kind."""
    winners, losers = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(winners) or not len(losers):
        return winners[:0], losers[:0]
    turns = np.arange(max(len(winners), len(losers)) * OPPONENTS)
    # The second list moves on by one each time around the first, so that opponents change.
    return winners[turns % len(winners)], losers[(turns + turns // len(winners) + turns // len(losers)) % len(losers)]


def _pull(x: np.ndarray, good: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Number of pairs, and slope and curvature of their logistic loss, in one row of numbers."""
    a, b = _opponents(good)
    slope, curve = np.zeros(len(weights)), np.zeros((len(weights),) * 2)
    for at in range(0, len(a), 4096):
        ahead = x[a[at : at + 4096]] - x[b[at : at + 4096]]
        loses = 1 / (1 + np.exp(np.clip(ahead @ weights, -30, 30)))
        slope -= loses @ ahead
        curve += (ahead * (loses * (1 - loses))[:, None]).T @ ahead
    return np.r_[len(a), slope, curve.ravel()]


def _newton(pull: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Weights with the least loss; ``pull`` gives what ``_pull`` does, over all pairs."""
    weights = np.zeros(width)
    for _ in range(12):
        found = pull(weights)
        slope = found[1 : width + 1] / found[0] + RIDGE * weights
        curve = found[width + 1 :].reshape(width, width) / found[0] + RIDGE * np.eye(width)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def fit_preferences(features: np.ndarray, good: np.ndarray, base_rate: float) -> Model:
    """Fit a model to documents in memory that are ``good`` or not; ``base_rate`` is the share of good ones."""
    mean, spread = features.mean(axis=0), features.std(axis=0)
    spread[spread < 1e-6] = 1
    x = ((features - mean) / spread).astype(np.float64)
    weights = _newton(lambda weights: _pull(x, good, weights), x.shape[1])
    return Model(mean, spread, weights, _threshold(x @ weights, good, base_rate))


def _threshold(scores: np.ndarray, good: np.ndarray, base_rate: float) -> float:
    """The quantile of the scores, each kind at its true share, that puts fewest texts on the wrong side."""
    order = np.argsort(scores, kind="stable")
    weight = np.where(good, base_rate / good.sum(), (1 - base_rate) / (~good).sum())[order]
    ranked, fine = scores[order], good[order]
    wrong = np.cumsum(np.where(fine, weight, 0))[:-1] + np.cumsum(np.where(fine, 0, weight)[::-1])[::-1][1:]
    best = np.flatnonzero(wrong <= wrong.min() + 1e-12)
    at = best[len(best) // 2]
    return float((ranked[at] + ranked[at + 1]) / 2)


def _blocks(docs: DataFrame, known: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """Features of all labelled documents in stored blocks, within which they meet.

    The commoner kind is dealt over the blocks, and so is the rarer one; each of its documents goes to
    as many blocks as it takes to have about ``RARER`` in each. ``first`` marks one copy of each.
    """
    common = max(sizes, key=sizes.get)
    blocks = max(1, sizes[common] // BLOCK)
    copies = min(blocks, -(-blocks * RARER // sizes[1 - common]))
    copy = F.explode(F.sequence(F.lit(0), F.when(F.col("good") == common, 0).otherwise(copies - 1)))
    # Copies lie in different blocks, as there are no more of them than blocks.
    place = F.pmod(F.xxhash64("doc_id") % blocks + F.col("copy"), F.lit(blocks))

    def find(batches):
        features = text_features()
        for batch in batches:
            found = [features(t or "").tobytes() for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "features": found})

    # The texts stay where they are: only their features, which are smaller, go into the join.
    found = docs.select("doc_id", "text").mapInPandas(find, "doc_id bigint, features binary").join(known, "doc_id")
    placed = found.withColumn("copy", copy).withColumn("block", place)

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "features"])
        good, first = (rows["good"] == 1).to_numpy(), (rows["copy"] == 0).to_numpy()
        return pd.DataFrame({"good": [good.tobytes()], "first": [first.tobytes()], "features": [b"".join(rows["features"])]})

    return saved(placed.groupBy("block").applyInPandas(gather, "good binary, first binary, features binary"), "labelled-features")


def _open(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Features, kind and ``first`` of each block."""
    for batch in batches:
        for good, first, features in zip(batch["good"], batch["first"], batch["features"]):
            kinds = np.frombuffer(good, bool)
            yield np.frombuffer(features, np.float32).reshape(len(kinds), -1), kinds, np.frombuffer(first, bool)


def _total(blocks: DataFrame, measure: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``measure`` over all blocks. Tasks add up their own, and a few tasks add up those sums."""

    def add(batches):
        total = sum(measure(*block) for block in _open(batches))
        if np.ndim(total):
            yield pd.DataFrame({"total": [total]})

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"total": [np.sum(np.stack(rows["total"]), axis=0)]})

    sums = blocks.mapInPandas(add, "total array<double>").groupBy(F.spark_partition_id() % 16)
    return np.sum([r["total"] for r in sums.applyInPandas(merge, "total array<double>").collect()], axis=0)


def _best_cut(scores: DataFrame) -> float:
    """The middle of the cuts between ``scores`` (score, good) that put fewest texts on the wrong side."""
    # Good texts up to a score, less the bad ones: what a cut above it gets wrong, but for a constant.
    lead = scores.groupBy("score").agg(F.sum(2 * F.col("good") - 1).alias("lead"))
    cuts = saved(running_total(lead, "lead", [], ["score"], "wrong").select("score", "wrong"), "cuts")
    top = cuts.agg(F.max("score")).first()[0]
    below = cuts.where(F.col("score") < top)
    least = below.agg(F.min("wrong")).first()[0]
    if least is None:  # all texts score alike
        return top
    low = below.where(F.col("wrong") == least).agg(F.expr("percentile_disc(0.5) within group (order by score)")).first()[0]
    return (low + cuts.where(F.col("score") > low).agg(F.min("score")).first()[0]) / 2


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "quality") -> Model | float:
    """Fit the model to all labelled documents.

    ``labels`` has doc_id and ``label`` (0 or 1); ``usable`` selects the rows it may learn from. All of ``docs`` are
    read, so leave out those that cannot be among them. Features are
    stored in blocks, and each step of the fit sums over all of them; only sums reach the driver.
    If one kind is missing there are no pairs, and the result is the share of good ones.
    """
    known = labels.where(usable & F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("good"))
    known = known.join(docs.select("doc_id"), "doc_id", "left_semi")
    sizes = {r["good"]: r["count"] for r in known.groupBy("good").count().collect()}
    if len(sizes) < 2:
        return 1.0 if 1 in sizes else 0.0 if sizes else 0.5
    blocks = _blocks(docs, known, sizes)

    def moments(x, good, first):
        own = x[first].astype(np.float64)
        return np.r_[len(own), own.sum(axis=0), (own**2).sum(axis=0)]

    count, *sums = _total(blocks, moments)
    mean, square = np.array(sums).reshape(2, -1) / count
    spread = np.sqrt(np.maximum(square - mean**2, 0))
    spread[spread < 1e-6] = 1
    weights = _newton(
        lambda weights: _total(blocks, lambda x, good, first: _pull((x - mean) / spread, good, weights)), len(mean)
    )

    def score(batches):
        for x, good, first in _open(batches):
            yield pd.DataFrame({"score": ((x - mean) / spread @ weights)[first], "good": good[first].astype(np.int32)})

    return Model(mean, spread, weights, _best_cut(blocks.mapInPandas(score, "score double, good int")))


def score_quality(docs: DataFrame, model: Model | float) -> DataFrame:
    """``doc_id, score``: the probability that each text beats one on the threshold.

    Only the text is read. Null texts count as empty, which is a text like any other.
    """

    def score(batches):
        features = text_features()
        for batch in batches:
            if isinstance(model, float):
                out = np.full(len(batch), model)
            else:
                x = np.stack([features(t or "") for t in batch["text"]])
                ahead = (x - model.mean) / model.spread @ model.weights - model.threshold
                out = 1 / (1 + np.exp(-np.clip(ahead, -30, 30)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": out})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id bigint, score double")
