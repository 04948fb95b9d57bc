"""Headline chart numbers for any range of months, answered from small stored summaries.

Plays add up over months, but distinct tracks do not, so each summary holds a mergeable sketch of
its track ids. Whatever range a dashboard's date picker asks for, only summaries are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Sketches have 2 ** SKETCH_BITS cells: a standard error of about 0.8 % in at most 16 KB.
SKETCH_BITS = 14


def chart_date_summaries(charts: DataFrame) -> DataFrame:
    """One row per country, chart type and chart date: plays, and a sketch of the track ids.

    New chart dates only add rows. Ids are hashed first, because sketches pass over empty text and
    the blank id counts as one track.
    """
    return charts.groupBy("country", "chart_type", "chart_date").agg(
        F.sum("streams").alias("streams"), F.hll_sketch_agg(F.xxhash64("track_id"), SKETCH_BITS).alias("tracks")
    )


def monthly_settings(summaries: DataFrame) -> DataFrame:
    """Merged summaries per month for every country and chart type, null standing for all of them."""
    months = summaries.groupBy("country", "chart_type", F.date_format("chart_date", "yyyy-MM").alias("month")).agg(
        F.sum("streams").alias("streams"),
        F.hll_union_agg("tracks").alias("tracks"),
        F.collect_set("chart_date").alias("dates"),
    )
    country, chart_type, month = F.col("country"), F.col("chart_type"), F.col("month")
    settings = [[country, chart_type, month], [country, month], [chart_type, month], [month]]
    return (
        months.withColumn("market", country)
        .groupingSets(settings, country, chart_type, month)
        .agg(
            F.sum("streams").alias("streams"),
            F.hll_union_agg("tracks").alias("tracks"),
            F.size(F.array_distinct(F.flatten(F.collect_list("dates")))).alias("dates"),
            F.collect_set("market").alias("markets"),
        )
    )


def date_range_kpis(summaries: DataFrame) -> DataFrame:
    """Plays, tracks, countries and chart dates of every range of months with chart rows.

    A month counts in every range that starts at or before it. For each start the months are merged
    one after another, so that each longer range adds one month to the one before. A range that
    ends in a month without rows repeats the last one with rows. ``unique_tracks`` is an estimate.
    """
    # The months of a calendar: a dozen a year.
    months = [r[0] for r in summaries.select(F.date_format("chart_date", "yyyy-MM")).distinct().collect()]
    calendar = F.array(*[F.lit(m) for m in sorted(months)]).cast("array<string>")
    starts = monthly_settings(summaries).withColumn(
        "from_month", F.explode(F.filter(calendar, lambda m: m <= F.col("month")))
    )
    following = Window.partitionBy("country", "chart_type", "from_month").orderBy("month")
    so_far = following.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = starts.select(
        "country",
        "chart_type",
        "from_month",
        "month",
        F.lead("month").over(following).alias("next_month"),
        F.sum("streams").over(so_far).alias("total_streams"),
        F.hll_sketch_estimate(F.hll_union_agg("tracks").over(so_far)).alias("unique_tracks"),
        F.size(F.array_distinct(F.flatten(F.collect_list("markets").over(so_far)))).cast("bigint").alias("countries"),
        F.sum("dates").over(so_far).alias("chart_dates"),
    )
    ends = F.filter(
        calendar, lambda m: (m >= F.col("month")) & (F.col("next_month").isNull() | (m < F.col("next_month")))
    )
    return ranges.withColumn("to_month", F.explode(ends)).select(
        "country", "chart_type", "from_month", "to_month", "total_streams", "unique_tracks", "countries", "chart_dates"
    )
