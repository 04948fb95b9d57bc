"""Numbers of month ranges from stored summaries, against a plain count of the chart rows."""

from __future__ import annotations

import datetime as dt
from itertools import combinations_with_replacement, product

from tunefold import queries
from tunefold.plans import date_ranges


def plain_ranges(rows):
    """Exact numbers by (country, chart_type, from_month, to_month) of (country, type, date, track, streams)."""
    months = sorted({f"{r[2]:%Y-%m}" for r in rows})
    settings = product({None} | {r[0] for r in rows}, {None} | {r[1] for r in rows})
    out = {}
    for country, kind in settings:
        fitting = [(f"{r[2]:%Y-%m}", r) for r in rows if country in (None, r[0]) and kind in (None, r[1])]
        for first, last in combinations_with_replacement(months, 2):
            own = [r for month, r in fitting if first <= month <= last]
            if own:
                plays = [r[4] for r in own if r[4] is not None]
                counts = (len({r[0] for r in own}), len({r[2] for r in own}))
                out[country, kind, first, last] = (sum(plays) if plays else None, len({r[3] for r in own}), *counts)
    return out


def found_ranges(df):
    rows = df.collect()
    found = {tuple(r)[:4]: tuple(r)[4:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_ranges_with_gaps_blank_ids_and_missing_plays(spark):
    rows = [
        ("FR", "weekly", dt.date(2024, 1, 4), "a", 5), ("FR", "weekly", dt.date(2024, 1, 4), "", 1),
        ("FR", "weekly", dt.date(2024, 4, 4), "a", 7), ("US", "daily", dt.date(2024, 2, 1), "b", None),
        ("US", "weekly", dt.date(2024, 4, 4), "c", 2), ("US", "weekly", dt.date(2024, 4, 4), "c", 2),
    ]
    charts = spark.createDataFrame(rows, "country string, chart_type string, chart_date date, track_id string, streams bigint")
    summaries = date_ranges.chart_date_summaries(charts)
    assert found_ranges(date_ranges.date_range_kpis(summaries)) == plain_ranges(rows)
    assert date_ranges.date_range_kpis(summaries.where("false")).count() == 0


def test_ranges_of_landed_charts_are_exact_but_for_tracks(spark, small_root):
    charts = queries.load_chart_files(spark, small_root)
    rows = [tuple(r) for r in charts.select("country", "chart_type", "chart_date", "track_id", "streams").collect()]
    found, expected = found_ranges(queries.date_range_kpis(spark, small_root)), plain_ranges(rows)
    assert {k: (v[0], *v[2:]) for k, v in found.items()} == {k: (v[0], *v[2:]) for k, v in expected.items()}
    errors = [abs(found[k][1] - v[1]) / v[1] for k, v in expected.items()]
    assert max(errors) <= 0.05 and sum(errors) / len(errors) <= 0.02
