"""Compare a Spark DataFrame with a DuckDB statement over the same landed tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

LANDED = (
    "chart_entries",
    "api_responses",
    "artist_snapshots",
    "album_snapshots",
    "artist_album_snapshots",
    "track_snapshots",
    "album_track_snapshots",
    "playlist_snapshots",
    "artist_profiles",
)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    return v


def compare(spark_df, root: str, sql: str, ordered: bool = False) -> list[str]:
    """Differences between the DataFrame and the statement; empty when they agree."""
    cols, expected = duckdb_rows(root, sql)
    problems = []
    if list(spark_df.columns) != cols:
        problems.append(f"columns differ: spark={spark_df.columns} duckdb={cols}")
        return problems
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    if ordered:
        if got != want:
            for i, (a, b) in enumerate(zip(got, want)):
                if a != b:
                    problems.append(f"row {i}: spark={a} duckdb={b}")
                    break
            if len(got) != len(want):
                problems.append(f"row counts: spark={len(got)} duckdb={len(want)}")
        return problems
    cg, cw = Counter(got), Counter(want)
    if cg != cw:
        only_spark = list((cg - cw).elements())[:3]
        only_duck = list((cw - cg).elements())[:3]
        problems.append(
            f"rows differ (spark={len(got)}, duckdb={len(want)}); "
            f"only in spark: {only_spark}; only in duckdb: {only_duck}"
        )
    return problems
