"""Each stage from raw documents to packed sequences. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


@pytest.fixture
def prose():
    rng = random.Random(18)
    return lambda n: " ".join(f"w{rng.randint(0, 10**9)}" for _ in range(n))


@pytest.fixture
def run(spark):
    def stage(function, rows):
        """(doc_id, text) of what a stage keeps; n_chars has to match."""
        full = [(i, t, None, s, None if t is None else len(t)) for i, t, s in rows]
        docs = spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars int")
        found = function(spark, docs, "")
        assert found.schema == docs.schema
        rows = found.collect()
        assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows)
        return sorted((r.doc_id, r.text) for r in rows)

    return stage


def test_quality_rules_cut_frequent_lines_and_drop_poor_documents(run, prose):
    own = {i: prose(40) for i in range(30)}
    rows = [(i, f"Menu of the site\n{t}", "a") for i, t in own.items()]
    rows += [(40, "Menu of the site", "a"), (41, None, "a"), (42, " \n\t", None), (43, "too short", "a")]
    rows += [(50, f"Menu of the site\n{own[3]}", "b"), (51, f"{own[4]} �", None)]
    assert run(corpus_pipeline.drop_poor_documents, rows) == [*own.items(), (50, f"Menu of the site\n{own[3]}"), (51, f"{own[4]} �")]


def test_lines_of_many_sites_go(run, prose):
    own = {i: prose(9) for i in range(10)}
    rows = [(i, f"{t}\nAll rights reserved", f"site{i}") for i, t in own.items()]
    rows += [(20, "All rights reserved", "site1"), (21, None, "site1"), (22, "\n \n", "site1")]
    assert run(corpus_pipeline.drop_boilerplate_lines, rows) == list(own.items())


def test_one_of_each_group_of_near_copies_stays(run, prose):
    base, other = prose(100), prose(50)
    rows = [(5, base, "a"), (3, f"{base} end", "b"), (9, base, None), (4, other, "a"), (7, None, "a"), (8, "", "a"), (4, other, "a")]
    expected = [(3, f"{base} end"), (4, other), (4, other), (7, None), (8, "")]
    assert run(corpus_pipeline.drop_near_copies, rows) == expected


def test_repeated_passages_go_without_half_characters(run, prose):
    passage = prose(20) + " é"
    rows = [(1, passage, "a"), (2, f"Mine � {passage[:-1]}è", "a"), (3, passage, "b"), (4, None, "a"), (5, " \n", "a")]
    rows += [(6, f"one {passage}", "a"), (6, f"two {passage}", "a")]
    assert run(corpus_pipeline.drop_repeated_passages, rows) == [(1, passage), (2, "Mine � "), (6, "one"), (6, "two")]


def test_pieces_fill_sequences_without_gaps(spark, tokenizer_dir, prose):
    docs = spark.createDataFrame([(i, prose(60 * i)) for i in range(12)] + [(20, None)], "doc_id long, text string")
    places = {}
    for r in corpus_pipeline.pack_documents(spark, docs, "").collect():
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
