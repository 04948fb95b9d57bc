"""Jaccard join and removal of repeated bytes against brute force."""

from __future__ import annotations

import random
import re

import pytest

from tunefold.llm import jaccard_join, suffix_dedup


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def classes(rows, n, percent):
    sets, root = {i: shingles(t, n) for i, t in rows}, {i: i for i, _ in rows}
    ids = sorted(sets)
    for at, a in enumerate(ids):
        for b in ids[at + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in ids}


@pytest.mark.parametrize(("n", "percent", "tile"), [(3, 90, 4096), (5, 80, 60)])
def test_classes_match_brute_force(make_docs, monkeypatch, n, percent, tile):
    monkeypatch.setattr(jaccard_join, "TILE", tile)
    monkeypatch.setattr(jaccard_join, "LEAF", 20)
    rng = random.Random(4)
    rows = []
    for size in [1, 2, 4, 9, 10, 11, 20, 35, 60, 150] * 4 + [120]:
        base = [f"w{rng.randint(0, 300)}" for _ in range(size)]
        for _ in range(150 if size == 120 else rng.choice([1, 3, 5])):
            words = list(base)
            for _ in range(rng.randint(0, 1 + size // 40)):
                words[rng.randrange(size)] = f"W{rng.randint(0, 300)}"
            rows.append((len(rows) * 7 % 1009, rng.choice([" ", "\n", "\t "]).join(words)))
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, "a b"), (2004, "A b")]
    found = jaccard_join.similar_documents(make_docs(rows), n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == classes(rows, n, percent)
    assert len(found) == len(rows)


def test_chains_across_blocks_stay_whole(make_docs, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE", 2)  # a block for each document of a region of three
    rows = []
    for chain in range(40):
        words = [f"c{chain}w{i}" for i in range(48)]
        # The first two are linked by the last alone.
        rows += [(3 * chain + i, " ".join(part)) for i, part in enumerate([words[:40], words[8:], words[4:44]])]
    found = jaccard_join.similar_documents(make_docs(rows), 1, 80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == classes(rows, 1, 80)


def test_a_phrase_in_every_document_brings_no_candidates(make_docs):
    rng = random.Random(17)
    phrase = " ".join(f"common{i}" for i in range(12))
    rows = []
    for i in range(600):
        own = [f"w{rng.randint(0, 10**6)}" for _ in range(rng.choice([30, 80, 400]))]
        rows.append((2 * i, f"{' '.join(own)} {phrase}"))
        if i % 10 == 0:
            rows.append((2 * i + 1, f"{' '.join(own)} {phrase} more"))
    found = jaccard_join.similar_documents(make_docs(rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == classes(rows, 5, 80)
    sets = jaccard_join.shingle_sets(make_docs(rows), 5).withColumnRenamed("doc_id", "node")
    assert {(r.u, r.v) for r in jaccard_join.near_pairs(sets, 80).collect()} == {(2 * i + 1, 2 * i) for i in range(0, 600, 10)}


def test_chance_phrases_do_not_chain_regions(make_docs, monkeypatch):
    monkeypatch.setattr(jaccard_join, "LEAF", 20)
    rng = random.Random(23)
    rows = []
    for group in range(40):
        words = [f"w{rng.randint(0, 10**6)}" for _ in range(200)]
        for _ in range(4):
            copy = list(words)
            copy[rng.randrange(200)] = "changed"
            # Every group shares a phrase with the next one, and nothing else.
            links = [f"phrase{(group + i) % 40}of{j}" for i in (0, 1) for j in range(5)]
            rows.append((len(rows), " ".join(copy + links)))
    found = jaccard_join.similar_documents(make_docs(rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == classes(rows, 5, 80)
    sets = jaccard_join.shingle_sets(make_docs(rows), 5).withColumnRenamed("doc_id", "node")
    chained = sets.selectExpr("node", "0L AS component")
    regions = jaccard_join.split_regions(chained, sets, 90).collect()
    assert {r.node: r.component for r in regions} == {i: i - i % 4 for i in range(160)}


def test_near_copies_of_a_large_region_meet_in_few_pairs(make_docs, monkeypatch):
    monkeypatch.setattr(jaccard_join, "LEAF", 20)
    rng = random.Random(29)
    rows = []
    for i in range(300):
        words = [f"w{j}" for j in range(400)]
        for _ in range(3):
            words[rng.randrange(400)] = f"own{i}"
        rows.append((i, " ".join(words)))
    sets = jaccard_join.shingle_sets(make_docs(rows), 3).withColumnRenamed("doc_id", "node")
    met, distinct = [], type(sets).distinct

    def counted(self):
        met.append(self.count() if self.columns == ["u", "v"] else 0)
        return distinct(self)

    monkeypatch.setattr(type(sets), "distinct", counted)
    regions = jaccard_join.split_regions(sets.selectExpr("node", "0L AS component"), sets, 90).collect()
    assert {r.node: r.component for r in regions} == dict.fromkeys(range(300), 0)
    assert max(met) < 40 * len(rows)  # not one for each of the 147 bands


def without_repeats(rows, length=50):
    first, out = {}, {}
    for i, text in sorted(rows):
        for at in range(len(text.encode()) - length + 1):
            first.setdefault(text.encode()[at : at + length], i)
    for i, text in rows:
        body = text.encode()
        gone = bytearray(len(body))
        for at in range(len(body) - length + 1):
            if first[body[at : at + length]] < i:
                gone[at : at + length] = b"\1" * length
        spans = len(re.findall(b"\1+", gone))
        out[i] = (len(body), sum(gone), spans, bytes(b for b, g in zip(body, gone) if not g))
    return out


@pytest.mark.parametrize("length", [50, 23])
def test_repeated_bytes_match_brute_force(make_docs, monkeypatch, length):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 2000)
    rng = random.Random(5)

    def word(n):
        return "".join(rng.choice("ab é") for _ in range(n))

    shared = [word(n) for n in (49, 50, 51, 60, 200)]
    rows = []
    for i in range(150):
        parts = [rng.choice([word(rng.randint(0, 70)), rng.choice(shared), "a" * rng.randint(0, 120)]) for _ in range(5)]
        rows.append((i * 13 % 1009, "".join(parts[: rng.randint(0, 5)])))
    rows += [(2001, ""), (2002, rows[5][1]), (2003, "x" * 50), (2004, "x" * 51), (2005, "ab" * 500)]
    found = suffix_dedup.remove_repeats(make_docs([*rows, (3000, None), (None, "x" * 60)]), length).collect()
    result = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found}
    assert result.pop(3000) == (0, 0, 0, b"")
    assert result == without_repeats(rows, length)


def test_rows_that_share_an_id_lose_only_their_own_repeats(make_docs, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 10)  # a block for each document
    rng = random.Random(14)
    first, other, short = ("".join(rng.choice("abcdefgh") for _ in range(n)) for n in (80, 300, 30))
    rows = [(1, first), (5, other[:100] + first), (5, other[100:]), (5, short)]
    found = suffix_dedup.remove_repeats(make_docs(rows)).collect()
    kept = sorted((r.doc_id, r.n_removed, bytes(r.kept).decode()) for r in found)
    assert kept == sorted([(1, 0, first), (5, 80, other[:100]), (5, 0, other[100:]), (5, 0, short)])


def test_empty_tables(make_docs):
    assert jaccard_join.similar_documents(make_docs([])).count() == 0
    assert suffix_dedup.remove_repeats(make_docs([])).count() == 0


def test_copies_of_one_group_give_their_common_bands_once(spark):
    import pandas as pd

    # made-up bands: 200 near copies of node 7 agree in nine of ten, node 8 has bands of its own
    rows = [(7, [*range(9), 1000 + i]) for i in range(200)] + [(8, list(range(20, 30)))]
    signed = spark.createDataFrame(pd.DataFrame(rows, columns=["node", "bands"]), "node bigint, bands array<bigint>").coalesce(1)
    held = jaccard_join.held_bands(signed, 2, 10).collect()
    assert len(held) == 7 + 200 + 8
    assert {tuple(r) for r in held} == {(node, band) for node, bands in rows for band in bands[2:]}
