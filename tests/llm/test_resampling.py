"""Importance resampling against a plain computation. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from tunefold.llm import resampling


def features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    grams = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return [zlib.crc32(g.encode()) % 10_000 for g in grams], len(words)


def expected(docs, target, percent):
    corpus, wanted = Counter(), Counter()
    for _, text in docs:
        corpus.update(features(text)[0])
    for text in target:
        wanted.update(features(text)[0])
    s_all, t_all, rows = sum(corpus.values()), sum(wanted.values()), []
    for doc_id, text in docs:
        found, words = features(text)
        weight = sum(
            math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((corpus[b] + 1) * (t_all + 10_000)))) for b in found
        )
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, words, len(found), weight, score))
    order = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: i for i, r in enumerate(order[: percent * len(order) // 100], 1)}
    return {(*r, rank.get(r[0])) for r in rows}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    words = ["River", "stone", "été", "ZÉRO", "x1", "a", "日本", "under", "l" * 70, "y" * 700, "no.body", "tab\tbed", " "]
    return [" ".join(rng.choice(words) for _ in range(rng.choice([0, 1, 2, 3, 19, 20, 21, 90]))) for _ in range(400)]


def test_draw_equals_a_plain_computation(make_docs, spark, texts):
    docs = [(i * 37 % 4001 - 50, t) for i, t in enumerate(texts)] + [(5000, None), (5001, ""), (5002, "..."), (2**53 + 1, texts[9])]
    target = [*texts[:30], None, ""]
    found = resampling.resample(make_docs(docs), spark.createDataFrame([(t,) for t in target], "text string"), percent=20)
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == expected(docs, target, 20) and len(rows) == len(docs)


def test_odd_tables(make_docs, spark, texts):
    none = spark.createDataFrame([], "text string")
    assert resampling.resample(make_docs([]), none).count() == 0
    long = next(t for t in texts if len(t.split()) > 80)
    copies = [(7, long)] * 30 + [(None, long)] * 5
    found = resampling.resample(make_docs(copies), none, percent=50).collect()
    assert sorted(r.rank for r in found if r.rank) == list(range(1, 16))
    assert all(r.score is None and r.rank is None for r in found if r.doc_id is None) and len(found) == 35


@pytest.mark.parametrize("segments", [1, 3, 40])
def test_ranks_with_ties_and_many_segments(spark, segments):
    rng = random.Random(7)
    rows = [(i, rng.choice([5, 5, 5, -2, 9, rng.randint(-50, 50)])) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, score long").repartition(5)
    found = resampling.rank_rows(table, segments).collect()
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert {r.doc_id: r["rank"] for r in found} == {r[0]: i for i, r in enumerate(order, 1)}


def test_moving_a_checksum_equals_joining_the_strings():
    for length in (1, 7, 64, 65, 1000):
        tail = b"t" * length
        assert resampling.moved(zlib.crc32(b"head"), length) ^ zlib.crc32(tail) == zlib.crc32(b"head" + tail)
