"""Collaboration clusters equal a union-find over the same credit lists."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd

import union_find
from tunefold import queries
from tunefold.plans import graph


def _lists(root):
    out = []
    for table in ("track_snapshots", "album_track_snapshots", "album_snapshots", "artist_album_snapshots"):
        for credits in pd.read_parquet(os.path.join(root, f"{table}.parquet"))["artists"]:
            if credits is not None:
                out.append([c["id"] for c in credits if c is not None])
    for album in pd.read_parquet(os.path.join(root, "album_track_snapshots.parquet"))["album"]:
        if album is not None and album.get("artists") is not None:
            out.append([c["id"] for c in album["artists"] if c is not None])
    return out


def test_clusters_match_union_find(spark, small_root):
    comp = union_find.components(_lists(small_root))
    sizes = Counter(comp.values())
    want = {(k, v, sizes[v]) for k, v in comp.items()}
    got = {tuple(r) for r in queries.artist_credit_components(spark, small_root).collect()}
    assert got == want


def test_long_chain_collapses_to_least_id(spark):
    # made-up credit lists forming one chain a0-a1-...-a40 plus a lone credit
    lists = [[f"a{i:02d}", f"a{i + 1:02d}"] for i in range(40)] + [["solo"], [None, "a05"]]
    df = spark.createDataFrame([(x,) for x in lists], "ids array<string>")
    got = {r.artist_id: (r.component_id, r.component_size) for r in graph.artist_credit_components(
        df.selectExpr("filter(ids, x -> x is not null) as ids")).collect()}
    assert got["a40"] == ("a00", 41) and got["solo"] == ("solo", 1)
