"""Line dedup: remove lines that spread over many sites.

HyperLogLog sketches of the sites per line merge map-side and after the shuffle. A line whose
estimate lies near the limit gets an exact distinct count before it is judged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefold.llm.lines import document_lines, without_lines
from tunefold.llm.storage import saved

#: log2 of the sketch size: a relative standard error of about 1.6 percent.
SKETCH_BITS = 12
#: Estimates within this relative distance of the limit are counted exactly.
DOUBT = 0.15


def boilerplate_lines(docs: DataFrame, site: str = "source", min_sites: int = 8) -> DataFrame:
    """``line`` keys found on at least ``min_sites`` sites, in at least as many different texts.

    The second condition leaves alone the lines of a document that was copied from site to site
    as a whole.
    """
    lines = document_lines(docs, site).select("line", "site", "body")
    # A line's repeats on one site and in one text are merged before any sketch is built.
    distinct = lines.groupBy("line", "site", "body").agg(F.lit(1).alias("one"))
    spread = distinct.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
        F.hll_sketch_estimate(F.hll_sketch_agg("body", F.lit(SKETCH_BITS))).alias("texts"),
    )
    low, high = min_sites * (1 - DOUBT), min_sites * (1 + DOUBT)
    least = F.least("sites", "texts")
    # Stored, so that Spark knows how few lines are left and need not shuffle all others to them.
    spread = saved(spread.where(least >= low), "spread-lines")
    clear = spread.where(least > high).select("line")
    near = spread.where(least <= high).select("line")
    exact = (
        distinct.join(near, "line", "left_semi")
        .groupBy("line")
        .agg(F.countDistinct("site").alias("sites"), F.countDistinct("body").alias("texts"))
        .where(F.least("sites", "texts") >= min_sites)
        .select("line")
    )
    return saved(clear.unionByName(exact), "boilerplate-lines")


def remove_boilerplate_lines(docs: DataFrame, site: str = "source", min_sites: int = 8) -> DataFrame:
    """``docs`` with such lines cut from ``text`` and their number in ``n_removed_lines``.

    The other lines stay as they are, in order; lines without a word are never cut. All columns
    are kept, and an input column named ``n_removed_lines`` is replaced. Null texts stay null
    with nothing removed; a text of boilerplate alone becomes empty. Rows that share a doc_id
    lose the same lines. A row without a doc_id stays as it is.
    """
    lines = document_lines(docs, site).select("doc_id", "line")
    return without_lines(docs, lines.join(boilerplate_lines(docs, site, min_sites), "line", "left_semi"))
