"""Short-term forecast of chart plays, with a backtest on the latest chart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["country", "chart_type"]
#: Columns of the chart table that a forecast needs.
PLAY_COLUMNS = (*SERIES, "chart_date", "track_id", "streams")
#: How far a forecast follows the last change: 0 repeats the last plays, below 0 smooths them.
TRENDS = (0.0, 0.2, -0.2, -0.4)


def _predict(last: str, before: str, trend: Column) -> Column:
    change = F.col(last) - F.coalesce(before, last)
    return F.greatest(F.col(last) + trend * change, F.lit(0.0))


def _best_trend(actual: str, last: str, before: str) -> Column:
    """The trend with the least total error over the tracks of a series; 0 where none can be told."""
    errors = [
        F.struct(F.sum(F.abs(_predict(last, before, F.lit(t)) - F.col(actual))).alias("error"), F.lit(i), F.lit(t).alias("trend"))
        for i, t in enumerate(TRENDS)
    ]
    return F.array_min(F.array(*errors))["trend"]


def forecast_chart_streams(typed: DataFrame) -> DataFrame:
    """Expected plays on the next chart date of every track on a series' latest chart.

    A series is a country and a frequency. Its last four dates are put side by side per track, and
    the trend that would have predicted the newest known date best is used for the next one.
    ``backtest`` forecasts the latest chart in the same way from the dates before it.
    """
    plays = (
        typed.where(F.col("streams").isNotNull() & (F.col("track_id") != ""))
        .groupBy("country", F.lower("chart_type").alias("chart_type"), "track_id", "chart_date")
        .agg(F.sum("streams").alias("plays"))
    )
    newest_first = Window.partitionBy(*SERIES).orderBy(F.desc("chart_date"))
    dates = plays.select(*SERIES, "chart_date").distinct().withColumn("age", F.row_number().over(newest_first) - 1)
    recent = (
        plays.join(dates.where(F.col("age") < 4), [*SERIES, "chart_date"])
        .groupBy(*SERIES, "track_id")
        .agg(
            F.max(F.when(F.col("age") == 0, F.col("chart_date"))).alias("chart_date"),
            *[F.max(F.when(F.col("age") == i, F.col("plays"))).alias(f"plays_{i}") for i in range(4)],
        )
    )
    trends = recent.groupBy(*SERIES).agg(
        _best_trend("plays_1", "plays_2", "plays_3").alias("trend_before"),
        _best_trend("plays_0", "plays_1", "plays_2").alias("trend"),
    )
    return (
        recent.where(F.col("plays_0").isNotNull())
        .join(trends, SERIES)
        .select(
            *SERIES,
            "track_id",
            "chart_date",
            F.col("plays_0").alias("streams"),
            F.col("plays_1").alias("previous_streams"),
            F.when(F.col("plays_1").isNotNull(), _predict("plays_1", "plays_2", F.col("trend_before"))).alias("backtest"),
            _predict("plays_0", "plays_1", F.col("trend")).alias("forecast"),
        )
    )
