"""Column helpers on small hand-made rows, including awkward values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tunefold.functions import (
    largest_image_url,
    pad_partial_date,
    parse_chart_file_name,
    parse_partial_date,
    round_ratio,
    safe_int,
    strip_text,
    uri_id,
)


def _one(spark, values, schema, expr):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_strip_text_removes_unicode_white_space(spark):
    values = ["　 a b\t", " x ", "​keep", "", None, "\n\r\x0b\x0c"]
    assert _one(spark, values, "s string", strip_text("s")) == ["a b", "x", "​keep", "", None, ""]


def test_safe_int_accepts_commas_signs_and_padding_only(spark):
    values = ["1,234", " 42 ", "+7", "-1", "1.5", "n/a", "", None, "1e3", "12a", "9223372036854775808"]
    assert _one(spark, values, "s string", safe_int("s")) == [1234, 42, 7, -1, None, None, None, None, None, None, None]


def test_uri_id_takes_last_segment(spark):
    values = ["music:track:abc", "abc", "", None, "a:b:"]
    assert _one(spark, values, "s string", uri_id("s")) == ["abc", "abc", "", "", ""]


def test_parse_partial_date_rules(spark):
    values = ["1997", "1997-03", "1997-3-5", "2024-02-30", "0000", "1997-3", "2024-01-01T00:00", "2024-02-29", None]
    expected = [dt.date(1997, 1, 1), dt.date(1997, 3, 1), dt.date(1997, 3, 5), None, None, None, None, dt.date(2024, 2, 29), None]
    assert _one(spark, values, "s string", parse_partial_date("s")) == expected


def test_pad_partial_date_pads_digits_only(spark):
    values = ["1996", "1996-3", "1996-03-02", "abc", "-3", None]
    assert _one(spark, values, "s string", pad_partial_date("s")) == [
        "1996-01-01", "1996-3-01", "1996-03-02", "abc", "-3-01", None
    ]


def test_round_ratio_is_exact_half_up(spark):
    df = spark.createDataFrame([(1005, 1000), (1, 3), (-5, 10), (5, 0), (None, 2), (2, 8)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio("n", "d", 2)).collect()]
    assert got == [1.01, 0.33, -0.5, None, None, 0.25]
    pct = [r[0] for r in df.select(round_ratio("n", "d", 1, factor=100)).collect()]
    assert pct[0] == 100.5 and pct[1] == 33.3


def test_largest_image_prefers_height_then_url(spark):
    rows = [
        ([("a", 10), ("b", 30), ("c", None)],),
        ([("a", 10), ("z", 10)],),
        ([("a", None), ("b", None)],),
        ([],),
        (None,),
    ]
    df = spark.createDataFrame(rows, "images array<struct<url: string, height: bigint>>")
    assert [r[0] for r in df.select(largest_image_url("images")).collect()] == ["b", "z", "b", None, None]


def test_chart_file_names(spark):
    names = [
        "regional-fr-weekly-2024-01-04--2024-01-11.csv",
        "VIRAL-De-Daily-2024-02-01.csv",
        "notes-fr-weekly-2024-01-04.csv",
        "regional-fr-weekly-2024-02-30.csv",
        "regional-fr-weekly-2024-01-04.csv.bak",
        "x-regional-fr-weekly-2024-01-04.csv",
    ]
    df = spark.createDataFrame([(n,) for n in names], "f string").select(parse_chart_file_name("f").alias("m"))
    got = [(r.m.parsed, r.m.chart_date, r.m.country, r.m.chart_type) for r in df.collect()]
    assert got[0] == (True, dt.date(2024, 1, 4), "FR", "weekly")
    assert got[1] == (True, dt.date(2024, 2, 1), "DE", "Daily")
    assert got[2][0] is False and got[3][0] is False and got[5][0] is False
    assert got[4][0] is True
