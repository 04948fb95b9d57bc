"""Language identification of texts that may mix languages.

Each text is taken as a mixture of languages. Expectation-maximisation estimates the share of
each from the likelihoods of its n-grams, and a penalised likelihood picks how many languages the
text holds. The language with the largest share is the prediction.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hash buckets of the n-grams, and the number of bytes in one.
BUCKETS, GRAM = 1 << 16, 4
#: Rounds of expectation-maximisation at most, and the change of a share that ends them.
ROUNDS, SETTLED = 30, 0.002

_FOLD = np.zeros(256, np.uint32)  # letters and bytes above ASCII count, everything else is a gap
_FOLD[ord("a") : ord("z") + 1] = range(1, 27)
_FOLD[128:] = range(27, 155)


def grams(text: str) -> np.ndarray:
    """Buckets of the n-grams of ``text`` in lower case; those of gaps alone are left out."""
    codes = _FOLD[np.frombuffer(text.lower().encode(), np.uint8)]
    codes = np.concatenate([[0], codes, np.zeros(GRAM - 1)]).astype(np.uint32)
    n = len(codes) - GRAM + 1
    mixed, seen = np.zeros(n, np.uint32), np.zeros(n, np.uint32)
    for i in range(GRAM):
        part = codes[i : i + n]
        mixed = mixed * np.uint32(0x01000193) + part
        seen |= part
    return ((mixed * np.uint32(0x9E3779B1)) >> np.uint32(16))[seen > 0]


def count_grams(docs: DataFrame, lang: str = "lang") -> DataFrame:
    """``lang, gram, n``: how often each n-gram bucket occurs in the texts of each language."""

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, name in zip(batch["text"], batch["lang"]):
                table = totals.setdefault(name, np.zeros(BUCKETS, np.int64))
                table += np.bincount(grams(text), minlength=BUCKETS)
        for name, table in totals.items():
            gram = np.flatnonzero(table)
            yield pd.DataFrame({"lang": name, "gram": gram, "n": table[gram]})

    rows = docs.where(F.col("text").isNotNull() & F.col(lang).isNotNull()).select("text", F.col(lang).alias("lang"))
    counted = rows.mapInPandas(count, "lang string, gram int, n bigint")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def fit_languages(docs: DataFrame, lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and the likelihood of each n-gram in them, from all labelled rows of ``docs``.

    The driver gets one count per language and n-gram bucket, whatever the number of rows.
    """
    counts = count_grams(docs, lang).toPandas()
    names = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(names)), 0.5)
    for i, name in enumerate(names):
        own = counts[counts["lang"] == name]
        table[own["gram"].to_numpy(), i] += own["n"].to_numpy()
    return names, (table / table.sum(axis=0)).astype(np.float32) if names else table


def _shares(likelihood: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares of the languages by expectation-maximisation, and the log-likelihood."""
    share = start / start.sum()
    for _ in range(ROUNDS):
        total = likelihood @ share
        new = share * ((1 / total) @ likelihood) / len(likelihood)
        moved, share = np.abs(new - share).max(), new
        if moved < SETTLED:
            break
    return share, float(np.log(likelihood @ share).sum())


def mixture(found: np.ndarray, likelihood: np.ndarray) -> np.ndarray:
    """Share of each language in a text with the n-grams ``found``; most are 0."""
    own = likelihood[found]
    own = own / own.max(axis=1, keepdims=True)
    n = own.shape[1]
    share, _ = _shares(own, np.ones(n, np.float32))
    order, penalty = np.argsort(-share, kind="stable"), np.log(len(own) + 1)
    best, fit = np.array([1.0]), float(np.log(own[:, order[0]]).sum())
    for size in range(2, n + 1):  # one more language has to earn its penalty
        some, likely = _shares(own[:, order[:size]], np.maximum(share[order[:size]], 1e-3))
        if likely - fit <= penalty:
            break
        best, fit = some, likely
    out = np.zeros(n)
    out[order[: len(best)]] = best
    return out


def predict_languages(docs: DataFrame, names: list[str], likelihood: np.ndarray) -> DataFrame:
    """``doc_id, lang_pred, score``: the main language of each text and its share of it.

    Only the text is read. A null text, or one without a letter, is ``und`` with score 0, as is
    every text when no language was learned. Equal shares go to the first name.
    """

    def predict(batches):
        for batch in batches:
            out = []
            for text in batch["text"]:
                found = grams(text) if text and names and any(map(str.isalpha, text)) else ()
                share = mixture(found, likelihood) if len(found) else np.zeros(1)
                top = int(share.argmax())
                out.append((names[top], min(1.0, float(share[top]))) if len(found) else ("und", 0.0))
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "lang_pred": [x[0] for x in out], "score": [x[1] for x in out]}
            )

    return docs.select("doc_id", "text").mapInPandas(predict, "doc_id bigint, lang_pred string, score double")
