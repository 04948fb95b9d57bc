"""Artist fame without looking ahead, matches for uncatalogued tracks, revisions and bronze landing."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import paging_replay
import pandas as pd

from tunefold import queries
from tunefold.plans import analytics, markets

CHARTS = "chart_date date, country string, chart_type string, rank long, track_id string, track_name string, artist_names string, streams long"


def test_popularity_never_looks_ahead(spark):
    # made-up chart rows and profiles
    days = [dt.date(2024, 1, d) for d in (7, 8, 20)]
    charts = spark.createDataFrame([(d, "FR", "weekly", 1, "t", "T", "A", 5) for d in days] + [(days[0], "FR", "weekly", 2, "", "", "", None)], CHARTS)
    tracks = spark.createDataFrame([("t", "a")], "id string, primary_artist_id string")
    profiles = spark.createDataFrame(
        [("a", 10, 1, dt.datetime(2024, 1, 8, 6)), ("a", 20, 2, dt.datetime(2024, 1, 15, 6))],
        "id string, popularity long, followers long, extraction_timestamp timestamp",
    )
    got = markets.streams_with_artist_popularity(charts, tracks, profiles).collect()
    assert {(r.chart_date.day, r.rank, r.artist_id, r.popularity) for r in got} == {
        (7, 1, "a", None), (8, 1, "a", 10), (20, 1, "a", 20), (7, 2, None, None)
    }


def test_uncatalogued_tracks_match_by_title_and_leading_credits(spark):
    # made-up chart rows and catalogue
    day = dt.date(2024, 1, 4)
    rows = [("x", "Song", "Ann, Bob", 5), ("x", "SONG", "Ann", None), ("y", "Song", "Anna", None), ("k1", "Song", "Ann", 9), ("", "Song", "Ann", 9)]
    charts = spark.createDataFrame([(day, "FR", "weekly", 1, t, n, a, s) for t, n, a, s in rows], CHARTS)
    tracks = spark.createDataFrame(
        [("k2", " song ", "ANN"), ("k1", "Song", "Ann"), ("k3", "Song", "Ann, Bob"), ("k4", "Song", None), ("k5", "", "Ann")],
        "id string, name string, primary_artist_name string",
    )
    got = {tuple(r) for r in markets.match_uncatalogued_tracks(charts, tracks).collect()}
    assert got == {("x", 2, 5, 3, "k1"), ("y", 1, None, 0, None)}


def test_a_date_off_the_rhythm_does_not_break_a_run(spark):
    # made-up weekly chart dates: three a week apart, with one in between
    rows = [("t", "FR", "Weekly", dt.date(2026, 1, d), 3, 10) for d in (1, 4, 8, 15)]
    rows += [("t", "FR", "daily", dt.date(2026, 1, d), 3, 10) for d in (1, 2, 3, 5)]
    table = spark.createDataFrame(rows, "track_id string, country string, chart_type string, chart_date date, rank long, streams long")
    assert {r.chart_type: r.longest_run for r in analytics.chart_track_runs(table).collect()} == {"Weekly": 3, "daily": 3}
