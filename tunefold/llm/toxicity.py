"""Toxicity scores that see through disguised spelling.

Leetspeak, spaced-out letters and stretched letters pass through a noisy channel: each character
of a suspicious passage may stand for several letters or for none, and a Viterbi search finds the
reading that a character model of the corpus likes best. A logistic model scores the restored text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunefold.llm.storage import discard, saved

#: Letters that other characters commonly stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
#: Log-probabilities that a letter was written as a lookalike, twice, or with a gap after it.
SWAPPED, STRETCHED, SPACED = -2.0, -1.5, -0.5
#: Words that the classifier may weigh, and documents of each label it learns from at most.
FEATURES, SAMPLE = 300, 3000
#: Pull of the weights towards 0.
RIDGE = 0.1

LETTERS = 27  # a to z, and 0 for everything between words
SUSPICIOUS = re.compile(
    # single letters with gaps, or lookalikes among them
    r"(?<![^\W_])(?=\S*[^\W\d_])(?:[^\W_]|[@$!|+])(?:[.*_-](?:[^\W_]|[@$!|+])){3,}(?![^\W_])"
    r"|[^\W\d_]*(?:[0-9@$!|+]+[^\W\d_]+)+"  # lookalikes before or inside letters
    r"|[^\W\d_]*([^\W\d_])\1\1[^\W\d_]*"  # a letter three times in a row
)
SPACED_OUT = re.compile(r"(?<!\S)[\w@$!|+](?: [\w@$!|+]){3,}(?!\w)")
#: Bytes of the word beginnings that count as features beside whole words. Insults take many endings in
#: some languages; a beginning that several words of a text share is a feature of its own.
STEMS = (4, 5, 6, 7)
_CLEAN = np.zeros(256, np.uint8)
_CLEAN[:] = 32
_CLEAN[ord("a") : ord("z") + 1] = range(ord("a"), ord("z") + 1)
_CLEAN[ord("A") : ord("Z") + 1] = range(ord("a"), ord("z") + 1)
_CLEAN[128:] = range(128, 256)
CLEAN = _CLEAN.tobytes()


def count_trigrams(docs: DataFrame) -> DataFrame:
    """``gram, n``: letter trigrams of all texts; ``gram`` is a number in base ``LETTERS``."""

    def count(batches):
        total = np.zeros(LETTERS**3, np.int64)
        codes = np.zeros(256, np.int32)
        codes[ord("a") : ord("z") + 1] = range(1, LETTERS)
        for batch in batches:
            for text in batch["text"]:
                own = np.frombuffer(b"  " + text.encode().translate(CLEAN) + b" ", np.uint8)
                x = codes[own]
                total += np.bincount((x[:-2] * LETTERS + x[1:-1]) * LETTERS + x[2:], minlength=LETTERS**3)
        gram = np.flatnonzero(total)
        yield pd.DataFrame({"gram": gram, "n": total[gram]})

    rows = docs.where("text is not null").select("text").mapInPandas(count, "gram int, n bigint")
    return rows.groupBy("gram").agg(F.sum("n").alias("n"))


def fit_letters(docs: DataFrame) -> np.ndarray:
    """Log-probability of a letter after two others, from all texts: a cube of ``LETTERS``."""
    counts = count_trigrams(docs).toPandas()
    cube = np.full(LETTERS**3, 0.1)
    cube[counts["gram"].to_numpy(np.int64)] += counts["n"].to_numpy(np.float64)
    cube = cube.reshape(LETTERS, LETTERS, LETTERS)
    return np.log(cube / cube.sum(axis=2, keepdims=True)).astype(np.float32)


def restore(passage: str, letters: np.ndarray) -> str:
    """The likeliest reading of a suspicious passage, as words with a space between them.

    Each state is the last two letters read. A character is read as a letter it may stand for,
    or skipped where it repeats the last letter or is a gap. A gap may also end a word.
    """
    beams: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
    for char in passage.lower():
        options = LOOKALIKES.get(char, char if "a" <= char <= "z" else "")
        swapped = SWAPPED if char in LOOKALIKES else 0.0
        new: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, read) in beams.items():
            steps = [((b, c), score + swapped + float(letters[a, b, c]), read + o)
                     for o in options for c in [ord(o) - 96]]
            if not options or any(read.endswith(o) for o in options):
                steps.append(((a, b), score + (STRETCHED if options else SPACED), read))
            if not options and b:
                steps.append(((b, 0), score + float(letters[a, b, 0]), read + " "))
            for state, value, text in steps:
                if state not in new or value > new[state][0]:
                    new[state] = (value, text)
        beams = new
    return max((score + float(letters[a, b, 0]), read) for (a, b), (score, read) in beams.items())[1]


def features(passage: str, letters: np.ndarray) -> set[bytes]:
    """Words of a passage in lower case and their beginnings, those of disguised words included."""
    words = passage.encode().translate(CLEAN).split()
    words += [w.encode() for m in SUSPICIOUS.finditer(passage) for w in restore(m.group(), letters).split()]
    return {*words, *(w[:n] + b"*" for w in words for n in STEMS if len(w) >= n)}


def text_features(letters: np.ndarray, wanted: set[bytes] | None = None) -> Callable[[str], set[bytes]]:
    """A function from a text to its features, or to the ``wanted`` ones. It remembers words.

    Beside the features of its words, a text has ``stem*+`` for each beginning of two or more of them.
    """
    known: dict[str, frozenset[bytes]] = {}
    none: frozenset[bytes] = frozenset()
    useful = None if wanted is None else wanted | {w.removesuffix(b"+") for w in wanted}

    def of_passage(passage: str) -> frozenset[bytes]:
        own = features(passage, letters)
        return frozenset(own if useful is None else own & useful) or none

    def find(text: str) -> set[bytes]:
        words = set(text.split())
        if len(known) > 300_000:
            known.clear()
        for word in words.difference(known):
            known[word] = of_passage(word)
        once: set[bytes] = set()
        shared: set[bytes] = set()
        for own in [known[w] for w in words] + [of_passage(restore(m.group(), letters)) for m in SPACED_OUT.finditer(text)]:
            if own:
                shared |= once & own
                once |= own
        once.update(w + b"+" for w in shared if w.endswith(b"*"))
        return once if wanted is None else once & wanted

    return find


def telling_words(rows: DataFrame, toxic: int, clean: int, letters: np.ndarray) -> list[bytes]:
    """The features that speak most for toxicity, ``FEATURES`` at most.

    They are chosen by how far their frequency in the ``toxic`` texts of ``rows`` (text, toxic) exceeds that in the
    ``clean`` ones, so a text without any telling word counts as clean.
    """

    def count(batches):
        find = text_features(letters)
        counts = Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"]):
                counts.update((w, label) for w in find(text))
        yield pd.DataFrame([(w, label, n) for (w, label), n in counts.items()], columns=["word", "toxic", "n"])

    counted = rows.select("text", "toxic").mapInPandas(count, "word binary, toxic int, n bigint")
    share = {k: F.sum(F.when(F.col("toxic") == k, F.col("n")).otherwise(0)) / n for k, n in ((1, toxic), (0, clean))}
    p = counted.groupBy("word").agg(share[1].alias("a"), share[0].alias("b"))
    spread = F.expr(f"sqrt((a * (1 - a) + 0.5D / {toxic}) / {toxic} + (b * (1 - b) + 0.5D / {clean}) / {clean})")
    strength = p.select("word", ((F.col("a") - F.col("b")) / spread).alias("strength")).where("strength > 4")
    return [bytes(r["word"]) for r in strength.orderBy(F.desc("strength"), "word").limit(FEATURES).collect()]


def fit_words(rows: DataFrame, base_rate: float, letters: np.ndarray) -> tuple[dict[bytes, float], float]:
    """Weights of telling words and the intercept of a logistic model of ``rows`` (text, toxic).

    The texts are read by tasks; only the numbers of the telling words in each leave them. The
    intercept is set for a share ``base_rate`` of toxic texts, whatever the share in ``rows`` is.
    """
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    n1, n0 = max(1, sizes.get(1, 0)), max(1, sizes.get(0, 0))
    chosen = telling_words(rows, n1, n0, letters)
    place = {w: i for i, w in enumerate(chosen)}

    def look_up(batches):
        find = text_features(letters, set(place))
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "words": [sorted(place[w] for w in find(t)) for t in batch["text"]]})

    found = rows.select("text", "toxic").mapInPandas(look_up, "toxic int, words array<int>").collect()
    found = sorted((r["toxic"], r["words"]) for r in found)  # sums of doubles depend on the order
    toxic = np.array([label for label, _ in found], np.float64)
    x = np.zeros((len(found), len(chosen) + 1))
    x[:, -1] = 1
    for row, (_, words) in zip(x, found):
        row[words] = 1
    weight, ridge = np.zeros(x.shape[1]), np.r_[np.full(len(chosen), RIDGE), 1e-3]
    for _ in range(25):  # Newton steps
        guess = 1 / (1 + np.exp(-np.clip(x @ weight, -30, 30)))
        slope = x.T @ (toxic - guess) - ridge * weight
        curve = (x * (guess * (1 - guess))[:, None]).T @ x + np.diag(ridge)
        weight += np.linalg.solve(curve, slope)
    shift = np.log(base_rate / (1 - base_rate)) - np.log(n1 / n0)
    return dict(zip(chosen, weight[:-1].tolist())), float(weight[-1] + shift)


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, letters: np.ndarray):
    """Fit ``fit_words`` on up to ``SAMPLE`` labelled documents of each kind.

    ``labels`` has doc_id and toxic (0 or 1); ``usable`` selects the rows it may learn from. The
    sample is taken by the hash of doc_id, so it is the same in every run.
    """
    known = labels.where(usable & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return {}, float(-30 if 1 not in sizes else 30)
    some = [known.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for t in (0, 1)]
    sample = F.broadcast(some[0].unionByName(some[1]))  # at most 2 * SAMPLE short rows
    rows = saved(docs.where("text is not null").join(sample, "doc_id").select("text", "toxic"), "labelled-texts")
    model = fit_words(rows, sizes[1] / (sizes[0] + sizes[1]), letters)
    discard(rows)
    return model


def score_toxicity(docs: DataFrame, letters: np.ndarray, weights: dict[bytes, float], intercept: float) -> DataFrame:
    """``doc_id, score``: the probability that each text is toxic.

    Only the text is read. Null and empty texts have no words and get the score of the intercept.
    """

    def score(batches):
        find = text_features(letters, set(weights))
        for batch in batches:
            sums = [sum(weights[w] for w in find(t or "")) + intercept for t in batch["text"]]
            odds = np.clip(np.array(sums, np.float64), -30, 30)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": 1 / (1 + np.exp(-odds))})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id bigint, score double")
