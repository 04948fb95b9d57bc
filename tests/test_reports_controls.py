"""Dashboard controls and pages, the fan-out frontiers, and the appended chart table."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tunefold.plans import reports

DAY = dt.date(2026, 1, 8)


def test_each_dashboard_control_filters_alone_and_together(spark):
    rows = [(c, DAY + dt.timedelta(d), k, a) for c in ("FR", "DE", None) for d in (0, 7) for k in ("Weekly", "Daily") for a in ("A", None)]
    s = spark.createDataFrame(rows, "country string, chart_date date, chart_type string, artist_name string")

    def left(**controls):
        return sorted(map(tuple, reports.filter_streams(s, **controls).collect()), key=str)

    def expected(keep):
        return sorted((r for r in rows if keep(*r)), key=str)

    assert left() == expected(lambda *_: True)
    assert left(countries=["FR"]) == expected(lambda c, d, k, a: c == "FR")
    assert left(countries=[]) == []
    assert left(start="2026-01-09") == expected(lambda c, d, k, a: d > DAY)
    assert left(end=DAY) == expected(lambda c, d, k, a: d == DAY)
    assert left(chart_type="Daily", artists=["A"]) == expected(lambda c, d, k, a: k == "Daily" and a == "A")


def test_leaderboard_pages_join_up_to_the_whole_order(spark):
    rows = [(f"t{i % 20}", "x", "FR", None if i % 7 == 0 else i % 5, 3, 2, 1, 2.5, i % 2 == 0) for i in range(23)]
    columns = "track_name string, artist_names string, country string, streams long, rank long, peak_rank long, weeks_on_chart long, duration_min double, explicit boolean"
    s = spark.createDataFrame(rows, columns)
    whole = reports.track_leaderboard(s).collect()
    pages = [reports.track_leaderboard(s, page, 6).collect() for page in range(5)]
    assert [len(p) for p in pages] == [6, 6, 6, 2, 0]
    assert [r for p in pages for r in p] == whole


@pytest.fixture
def fan_out(spark):
    """Made-up response pages of three parents for each kind of fan-out request."""
    at = dt.datetime(2026, 1, 8, 6)

    def pages(resource, item):
        rows = []
        for parent in ("p1", "p2", "p3"):
            bodies = [{"items": [item(parent, 0), None], "next": "more"}, {"items": [item(parent, 1)], "next": None}, {"items": [item(parent, 2)], "next": None}]
            rows += [(10 * int(parent[1]) + i, resource, f"r-{parent}", parent, i, 200, at, "FR", json.dumps(b)) for i, b in enumerate(bodies)]
        return spark.createDataFrame(rows, "response_id long, resource string, request_id string, parent_id string, page_no int, status int, fetched_at timestamp, market string, body string")

    return pages
