"""The full refresh: counts equal the queries, reruns replace outputs, views are published."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest

from tunefold import queries
from tunefold.plans import lakehouse
from tunefold.plans.lakehouse import build_lakehouse


def _rows(df):
    return Counter(tuple(map(str, r)) for r in df.drop(*lakehouse.HARVEST_STAMPS).collect())


def test_changes_count_repeated_rows_one_by_one(spark):
    schema = "a string, b double, extraction_date string"
    before = spark.createDataFrame([("x", None, "1")] * 3 + [("X", 1.0, "1"), ("", 2.0, "1")], schema)
    after = spark.createDataFrame([("x", None, "2")] * 5 + [(None, 2.0, "1")], schema)
    assert tuple(lakehouse.table_changes(before, after).first()) == (5, 6, 3, 2)
    assert tuple(lakehouse.table_changes(before.limit(0), after.limit(0)).first()) == (0, 0, 0, 0)


def test_table_changes_move_digests_only(spark):
    rows = [(1, None, "x", 0.0), (2, "ab", "c", 1.5), (3, None, None, None)]
    after = spark.createDataFrame([*rows, (2, "a", "bc", 1.5)], "id long, a string, b string, share double")
    before = spark.createDataFrame([(1, "x", None, 0.0), rows[1], rows[2], (1, None, "x", -0.0)], after.schema)
    changes = lakehouse.table_changes(before, after)
    assert tuple(changes.first()) == (4, 4, 1, 1)
    plan = changes._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [_high" in plan and "Aggregate [id" not in plan
