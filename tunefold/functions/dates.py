"""Date helpers: partial release dates, chart file names and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Chart file names: kind (regional or viral), market letters, frequency (weekly or daily),
# start date, an optional end date after a double dash, then ".csv". Matched
# case-insensitively and anchored at the start only.
CHART_FILE_PATTERN = (
    r"(?i)^(regional|viral)-([a-z]+)-(weekly|daily)-([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(--[0-9]{4}-[0-9]{2}-[0-9]{2})?\.csv"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_partial_date(c: Column | str) -> Column:
    """Parse a release date given as ``YYYY``, ``YYYY-MM`` or ``YYYY-M-D``.

    A bare year becomes January 1 and a year-month the first of the month. Anything else,
    impossible dates (30 February) and years below 1 give null.
    """
    s = _col(c)
    padded = (
        F.when(s.rlike(r"^[0-9]{4}\z"), F.concat(s, F.lit("-01-01")))
        .when(s.rlike(r"^[0-9]{4}-[0-9]{2}\z"), F.concat(s, F.lit("-01")))
        .when(s.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), s)
    )
    return F.when(F.substring(padded, 1, 4) != F.lit("0000"), F.try_to_date(padded, "yyyy-M-d"))


def pad_partial_date(c: Column | str) -> Column:
    """Pad an all-digit year, or a year and all-digit month, to a full date text.

    ``1996`` becomes ``1996-01-01`` and ``1996-3`` becomes ``1996-3-01``; other text is kept.
    This is the landing-time normalisation; it does not validate the result.
    """
    s = _col(c)
    return (
        F.when(s.rlike(r"^[0-9]+\z"), F.concat(s, F.lit("-01-01")))
        .when(s.rlike(r"^[^-]*-[0-9]+\z"), F.concat(s, F.lit("-01")))
        .otherwise(s)
    )


def parse_chart_file_name(c: Column | str) -> Column:
    """Struct of (parsed, chart_date, country, chart_type) for a chart file name.

    ``parsed`` is true only when the name matches and its start date is a real date.
    """
    name = _col(c)
    matches = name.rlike(CHART_FILE_PATTERN)
    start = F.try_to_date(F.regexp_extract(name, CHART_FILE_PATTERN, 4), "yyyy-MM-dd")
    chart_date = F.when(matches, start)
    return F.struct(
        (matches & start.isNotNull()).alias("parsed"),
        chart_date.alias("chart_date"),
        F.when(matches, F.upper(F.regexp_extract(name, CHART_FILE_PATTERN, 2))).alias("country"),
        F.when(matches, F.regexp_extract(name, CHART_FILE_PATTERN, 3)).alias("chart_type"),
    )


def chart_name_fields(c: Column | str) -> Column:
    """Struct of (chart_date, country, chart_type) for a name already known to parse.

    The name's leading parts are fixed by the chart file pattern, so splitting on dashes
    takes the fields without evaluating a regular expression per row. Every access is
    null-safe, because Spark may evaluate it before the filter that admits only parsed names.
    """
    parts = F.split(_col(c), "-", 7)
    start = F.concat_ws("-", F.get(parts, 3), F.get(parts, 4), F.substring(F.get(parts, 5), 1, 2))
    return F.struct(
        F.try_to_date(start, "yyyy-MM-dd").alias("chart_date"),
        F.upper(F.get(parts, 1)).alias("country"),
        F.get(parts, 2).alias("chart_type"),
    )


def month_label(c: Column | str) -> Column:
    """English three-letter month and year, such as ``Jan 2026``."""
    return F.date_format(_col(c), "MMM yyyy")


def utc_date(ts: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    day = 24 * 60 * 60 * 1_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / day).cast("int"))
