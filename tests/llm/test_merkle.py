"""Merkle manifest against a recursive computation. All texts are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tunefold.llm import merkle


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """Root of a list of digests, and for each of them the digests beside its way up."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for own, place in enumerate(at):
            run, i = runs[place // 3], place % 3
            beside[own] += run[:i] + run[i + 1 :]
            at[own] = place // 3
        nodes = [digest("".join(run)) for run in runs]
    return nodes[0], beside


def expected(rows):
    trees = {}
    for source, doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1])):
        trees.setdefault(source, []).append((doc_id, leaf(doc_id, source, text)))
    tops = {source: climb([x for _, x in tree]) for source, tree in trees.items()}
    root, above = climb([top for top, _ in tops.values()])
    return {
        (doc_id, own, tops[source][0], root, "".join(beside + up))
        for (source, tree), up in zip(trees.items(), above)
        for (doc_id, own), beside in zip(tree, tops[source][1])
    }


def prove(make_docs, rows, current=None):
    docs = make_docs([(doc_id, text, source) for source, doc_id, text in rows])
    own = merkle.row_digest(["doc_id", "source", "text"])
    return merkle.prove_rows(docs.select(F.col("source").alias("tree"), "doc_id", own.alias("leaf"), (own if current is None else current).alias("current")))


def siblings(proof):
    return "".join(x.left + x.right for x in proof)


@pytest.fixture
def small_spans(monkeypatch):
    monkeypatch.setattr(merkle, "LEVELS", 2)
    monkeypatch.setattr(merkle, "SPAN", 9)


@pytest.mark.parametrize("sizes", [[1], [1, 1], [2, 9, 10], [200, 82, 81, 1, 3, 27, 28, 5, 4, 1, 1, 1]])
def test_proofs_equal_a_recursive_computation(make_docs, small_spans, sizes):
    rng, ids = random.Random(8), iter(random.Random(9).sample(range(-300, 3000), 600))
    names = [None, "", "a", "Z", "é", "日", "a b", "𝄞", "～", "=", "b", "c"]
    rows = [(names[i], next(ids), rng.choice([None, "", "x\ny", "été"])) for i, n in enumerate(sizes) for _ in range(n)]
    found = prove(make_docs, rows).withColumn("folded", merkle.fold_proof("current", "proof")).collect()
    assert {(r.doc_id, r.leaf, r.subroot, r.root, siblings(r.proof)) for r in found} == expected(rows)
    assert len(found) == len(rows) and all(r.folded == r.root for r in found)


def test_changed_rows_do_not_lead_to_the_root(make_docs):
    rows = [("s", i, f"line {i}\nend") for i in range(900)]
    changed = merkle.row_digest(["doc_id", "source", F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))])
    found = prove(make_docs, rows, changed).withColumn("folded", merkle.fold_proof("current", "proof")).collect()
    assert {r.doc_id for r in found if r.folded == r.root} == set(range(1, 900, 2))


def test_repeated_and_empty_rows(make_docs, small_spans):
    assert prove(make_docs, []).count() == 0
    rows = [("s", 1, "a")] * 20 + [("s", None, None)] * 3 + [(None, 1, "b")]
    found = prove(make_docs, rows).withColumn("folded", merkle.fold_proof("leaf", "proof")).collect()
    assert len(found) == 24 and {r.root for r in found} == {r.folded for r in found} and len({r.root for r in found}) == 1


def test_places_in_a_log_follow_the_order_of_completion():
    for leaves in (1, 2, 3, 4, 9, 10, 26, 27, 28):
        height = next(h for h in range(9) if 3**h >= leaves)
        log = merkle.append_nodes([digest(str(i)) for i in range(leaves)], height)
        level = [digest(str(i)) for i in range(leaves)]
        for h in range(height + 1):
            places = merkle.postorder(h, merkle.np.arange(len(level)), leaves) * 64
            assert [log[p : p + 64] for p in places] == level
            level = [digest("".join(level[i : i + 3])) for i in range(0, len(level), 3)]
