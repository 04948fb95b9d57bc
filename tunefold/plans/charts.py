"""Chart files: typed load, quarantine of unusable lines, per-file audit and value checks.

Landed chart rows keep every CSV cell as text together with the file name, the line number
and the landing time. The typed fact takes each parseable file's latest load, counts exact
repeats once, and derives the chart date, country and frequency from the file name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefold.functions import (
    chart_name_fields,
    is_blank,
    parse_chart_file_name,
    safe_int,
    strip_text,
    uri_id,
    utc_date,
)
from tunefold.plans import duckdb_text as _sql

ROW_IDENTITY = ["file_name", "line_no", "loaded_at"]
NUMBER_CELLS = ["rank", "streams", "peak_rank", "previous_rank", "weeks_on_chart"]

CHART_COLUMNS = [
    "chart_date",
    "country",
    "chart_type",
    "rank",
    "track_uri",
    "track_id",
    "track_name",
    "artist_names",
    "streams",
    "peak_rank",
    "previous_rank",
    "weeks_on_chart",
    "source",
]


def latest_chart_files(entries: DataFrame) -> DataFrame:
    """One row per parseable chart file: its latest landing time and the fields of its name.

    The latest landing per file is a map-side aggregate, and the name is parsed once per
    file rather than once per row.
    """
    files = entries.groupBy("file_name").agg(F.max("loaded_at").alias("loaded_at"))
    meta = parse_chart_file_name(F.col("file_name"))
    return (
        files.withColumn("_meta", meta)
        .where(F.col("_meta.parsed"))
        .select("file_name", "loaded_at", "_meta.chart_date", "_meta.country", "_meta.chart_type")
    )


def rows_of_latest_date(entries: DataFrame, files: DataFrame) -> DataFrame:
    """The rows whose file name holds the greatest chart date of ``files``.

    That date is one value, so all other rows are dropped where they are read.
    """
    newest = F.broadcast(files.agg(F.max("chart_date").alias("_newest")))
    return entries.join(newest, chart_name_fields("file_name")["chart_date"] == F.col("_newest"), "left_semi")


def type_chart_rows(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed chart columns for landed rows that carry chart_date, country and chart_type.

    ``keep`` names extra columns to carry in front (such as the row identity).
    """
    uri = strip_text(F.coalesce(F.col("uri"), F.lit("")))
    return rows.select(
        *keep,
        "chart_date",
        "country",
        "chart_type",
        safe_int("rank").alias("rank"),
        uri.alias("track_uri"),
        uri_id(uri).alias("track_id"),
        strip_text(F.coalesce(F.col("track_name"), F.lit(""))).alias("track_name"),
        strip_text(F.coalesce(F.col("artist_names"), F.lit(""))).alias("artist_names"),
        safe_int("streams").alias("streams"),
        safe_int("peak_rank").alias("peak_rank"),
        safe_int("previous_rank").alias("previous_rank"),
        safe_int("weeks_on_chart").alias("weeks_on_chart"),
        strip_text(F.coalesce(F.col("source"), F.lit(""))).alias("source"),
    )


def load_chart_files(
    entries: DataFrame,
    latest_date_only: bool = False,
    columns: Sequence[str] = CHART_COLUMNS,
    landed_once: bool = False,
) -> DataFrame:
    """The typed chart fact: one row per line of each parseable file's latest load.

    The per-file table (one row per file) selects each file's latest load through a left
    semi join on (file_name, loaded_at): only the per-file side can be broadcast, which
    adaptive execution does when its measured size allows; otherwise both sides are
    hash-partitioned on the two keys, spreading a file landed many times over many tasks.
    Rows equal in (file_name, line_no, loaded_at) are exact copies, so a ``distinct`` removes
    them with a hash aggregate, partially applied before its shuffle. The cells are typed after
    it, where the rows are spread over all tasks however few splits the landed files have; the
    names are known to parse by then, so their fields are cut without a regex per row.
    Rebuilding from all landed rows is idempotent. ``latest_date_only`` loads only the files of
    the greatest chart date. With fewer ``columns`` the cells behind the others are not shuffled.

    ``landed_once`` says that ``entries`` hold one load of each file and each of its lines once, as a folder of
    chart files does. Nothing has to be chosen or compared then, and the rows are typed where they are read.
    """
    if landed_once and not latest_date_only:
        meta = parse_chart_file_name(F.col("file_name"))
        parsed = entries.where(meta["parsed"]).select("*", *[meta[c].alias(c) for c in CHART_COLUMNS[:3]])
        return type_chart_rows(parsed).select(*columns)
    files = latest_chart_files(entries)
    if latest_date_only:
        entries = rows_of_latest_date(entries, files)
        files = latest_chart_files(entries)
    latest = entries.join(files.select("file_name", "loaded_at"), ["file_name", "loaded_at"], "left_semi")
    wanted = {"uri" if c in ("track_uri", "track_id") else c for c in columns}
    cells = ["uri", "track_name", "artist_names", "source", *NUMBER_CELLS]
    rows = latest.select(*ROW_IDENTITY, *[c for c in cells if c in wanted]).distinct()
    rows = rows.withColumns({c: F.lit(None).cast("string") for c in cells if c not in wanted})
    named = rows.withColumn("_meta", chart_name_fields("file_name")).select(
        "*", "_meta.chart_date", "_meta.country", "_meta.chart_type"
    )
    return type_chart_rows(named).select(*columns)


def chart_rows_quarantine(entries: DataFrame) -> DataFrame:
    """Landed lines the typed load cannot use cleanly, one row per (line, reason).

    Reasons: ``bad_file_name`` (alone), ``stale_load`` when the file landed again later,
    ``bad_number`` when a numeric cell is non-blank yet unparseable, ``missing_number`` when
    rank is blank, ``blank_uri`` when the URI is blank. File names are parsed once per file;
    the reasons are computed where the rows lie, and exact repeats collapse afterwards.
    """
    files = entries.groupBy("file_name").agg(F.max("loaded_at").alias("_latest_at")).select(
        "file_name", "_latest_at", parse_chart_file_name(F.col("file_name")).getField("parsed").alias("_parsed")
    )
    bad_number = F.lit(False)
    for c in NUMBER_CELLS:
        bad_number = bad_number | (~is_blank(c) & safe_int(c).isNull())
    # The cells stay where they are: only what is wrong with them goes into the join.
    flags = {"_bad_number": bad_number, "_no_rank": is_blank("rank"), "_no_uri": is_blank("uri")}
    rows = entries.select(*ROW_IDENTITY, *[c.alias(name) for name, c in flags.items()]).join(files, "file_name", "left")
    reasons = F.when(~F.col("_parsed"), F.array(F.lit("bad_file_name"))).otherwise(
        F.filter(
            F.array(
                F.when(F.col("loaded_at") < F.col("_latest_at"), F.lit("stale_load")),
                F.when(F.col("_bad_number"), F.lit("bad_number")),
                F.when(F.col("_no_rank"), F.lit("missing_number")),
                F.when(F.col("_no_uri"), F.lit("blank_uri")),
            ),
            lambda r: r.isNotNull(),
        )
    )
    flagged = rows.select(*ROW_IDENTITY, reasons.alias("_reasons")).where(F.size("_reasons") > 0).distinct()
    return flagged.select(*ROW_IDENTITY, F.explode("_reasons").alias("reason"))


def chart_file_audit(entries: DataFrame) -> DataFrame:
    """One row per landed file name: parse result, landings, lateness and latest line count.

    Three map-side aggregations (per line, per landing, per file); no row-level window.
    """
    per_line = entries.groupBy(*ROW_IDENTITY).agg(F.count(F.lit(1)).alias("_copies"))
    per_load = per_line.groupBy("file_name", "loaded_at").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("_copies").alias("_rows")
    )
    per_file = per_load.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.max_by("_lines", "loaded_at").alias("latest_lines"),
        (F.sum("_rows") - F.sum("_lines")).alias("repeated_rows"),
    )
    meta = parse_chart_file_name(F.col("file_name"))
    chart_date = F.when(meta.getField("parsed"), meta.getField("chart_date"))
    return per_file.select(
        "file_name",
        meta.getField("parsed").alias("parsed"),
        chart_date.alias("chart_date"),
        "loads",
        "first_loaded_at",
        "last_loaded_at",
        F.col("latest_lines").cast("bigint").alias("latest_lines"),
        F.col("repeated_rows").cast("bigint").alias("repeated_rows"),
        F.datediff(utc_date("first_loaded_at"), chart_date).alias("lag_days"),
    )


def chart_value_checks(charts: DataFrame) -> DataFrame:
    """Four consistency rules on the typed chart table, each with a failure count."""
    chart = ["chart_date", "country", "chart_type"]

    def rule(df: DataFrame, name: str, failing) -> DataFrame:
        return df.agg(F.count_if(failing).cast("bigint").alias("failures")).select(
            F.lit(name).alias("rule"), "failures", (F.col("failures") == 0).alias("passed")
        )

    positions = charts.where(F.col("rank").isNotNull()).groupBy(*chart, "rank").agg(F.count(F.lit(1)).alias("_n"))
    per_chart = positions.groupBy(*chart).agg(
        F.count(F.lit(1)).alias("_distinct"), F.min("rank").alias("_lo"), F.max("rank").alias("_hi")
    )
    return (
        rule(charts, "peak_worse_than_rank", F.col("peak_rank") > F.col("rank"))
        .unionByName(rule(charts, "weeks_below_one", F.col("weeks_on_chart") < 1))
        .unionByName(rule(positions, "repeated_position", F.col("_n") > 1))
        .unionByName(rule(per_chart, "rank_gap", (F.col("_lo") != 1) | (F.col("_distinct") != F.col("_hi"))))
    )


def write_chart_table(charts: DataFrame, path: str) -> None:
    """Replace the chart table at ``path``, partitioned by chart_date.

    The rows of a date meet in one writer, and adaptive execution spreads a busy date over several. Unlike a
    range partitioning, this does not compute the rows a second time to find the ranges.
    """
    (
        charts.hint("rebalance", "chart_date")
        .write.mode("overwrite")
        .partitionBy("chart_date")
        .parquet(path)
    )


# Reference statements (DuckDB) of what the chart queries return, used by the tests.

LOAD_CHART_FILES_SQL = f"WITH {_sql.chart_fact_ctes()}\nSELECT * FROM charts"

_P = _sql.FILE_PATTERN
_ID = "file_name, line_no, loaded_at"

CHART_ROWS_QUARANTINE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM chart_entries),
x AS (
  SELECT *, max(loaded_at) OVER (PARTITION BY file_name) AS _mx,
         regexp_matches(file_name, '{_P}')
           AND TRY_CAST(regexp_extract(file_name, '{_P}', 4) AS DATE) IS NOT NULL AS _ok
  FROM d
)
SELECT {_ID}, 'bad_file_name' AS reason FROM x WHERE NOT _ok
UNION ALL SELECT {_ID}, 'stale_load' FROM x WHERE _ok AND loaded_at < _mx
UNION ALL SELECT {_ID}, 'bad_number' FROM x WHERE _ok AND (
  {' OR '.join(f"(NOT {_sql.is_blank(c)} AND {_sql.safe_int(c)} IS NULL)" for c in NUMBER_CELLS)})
UNION ALL SELECT {_ID}, 'missing_number' FROM x WHERE _ok AND {_sql.is_blank('rank')}
UNION ALL SELECT {_ID}, 'blank_uri' FROM x WHERE _ok AND {_sql.is_blank('uri')}
"""

CHART_FILE_AUDIT_SQL = f"""
WITH per_line AS (SELECT {_ID}, count(*) AS copies FROM chart_entries GROUP BY ALL),
per_load AS (SELECT file_name, loaded_at, count(*) AS lines, sum(copies) AS rws FROM per_line GROUP BY ALL),
per_file AS (
  SELECT file_name, count(*) AS loads, min(loaded_at) AS f, max(loaded_at) AS l,
         arg_max(lines, loaded_at) AS ll, sum(rws) - sum(lines) AS rep
  FROM per_load GROUP BY file_name
),
named AS (
  SELECT *, regexp_matches(file_name, '{_P}')
              AND TRY_CAST(regexp_extract(file_name, '{_P}', 4) AS DATE) IS NOT NULL AS ok,
         TRY_CAST(regexp_extract(file_name, '{_P}', 4) AS DATE) AS start
  FROM per_file
)
SELECT file_name, ok AS parsed, CASE WHEN ok THEN start END AS chart_date, loads,
       f AS first_loaded_at, l AS last_loaded_at, CAST(ll AS BIGINT) AS latest_lines,
       CAST(rep AS BIGINT) AS repeated_rows,
       CAST(CASE WHEN ok THEN date_diff('day', start, CAST(timezone('UTC', f) AS DATE)) END AS INTEGER) AS lag_days
FROM named
"""

CHART_VALUE_CHECKS_SQL = f"""
WITH {_sql.chart_fact_ctes()},
pos AS (SELECT chart_date, country, chart_type, rank, count(*) AS n FROM charts
        WHERE rank IS NOT NULL GROUP BY ALL),
per_chart AS (SELECT chart_date, country, chart_type, count(*) AS d, min(rank) AS lo, max(rank) AS hi
              FROM pos GROUP BY ALL),
r AS (
  SELECT 'peak_worse_than_rank' AS rule, count(*) FILTER (WHERE peak_rank > rank) AS failures FROM charts
  UNION ALL SELECT 'weeks_below_one', count(*) FILTER (WHERE weeks_on_chart < 1) FROM charts
  UNION ALL SELECT 'repeated_position', count(*) FILTER (WHERE n > 1) FROM pos
  UNION ALL SELECT 'rank_gap', count(*) FILTER (WHERE lo <> 1 OR d <> hi) FROM per_chart
)
SELECT rule, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM r
"""
