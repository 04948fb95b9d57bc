"""Keep one whole row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    newest: str,
    tiebreak: Sequence[str] | None = None,
) -> DataFrame:
    """The row with the greatest ``newest`` per key; ties go to the smallest ``tiebreak`` values.

    ``tiebreak`` defaults to every other column in output order, ascending with nulls last,
    so the winner is fully determined by the data and not by input order.

    Catalyst turns ``row_number() == 1`` into a WindowGroupLimit that keeps one row per key
    inside each input partition before the shuffle and again after it, so a key that holds a
    large share of the rows is reduced to one row per map task before it moves.
    """
    if tiebreak is None:
        tiebreak = [c for c in df.columns if c not in keys and c != newest]
    order: list[Column] = [F.col(newest).desc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in tiebreak]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank_in_key", F.row_number().over(w)).where("_rank_in_key = 1").drop("_rank_in_key")
