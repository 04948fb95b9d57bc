"""Lines of documents as rows, with a hash of the whole text that each line stands in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The white space that separates words: the space and U+0009 to U+000D.
BLANKS = r"[ \t-\r]+"


#: What is trimmed from a line before it is compared.
EDGES = " \t\v\f\r"


def line_key(line: Column) -> Column:
    """Hash of a line in lower case without white space at its ends."""
    return F.xxhash64(F.btrim(F.lower(line), F.lit(EDGES)))


def has_word(line: Column) -> Column:
    return F.btrim(line, F.lit(EDGES)) != ""


def document_lines(docs: DataFrame, site: str) -> DataFrame:
    """One row per line that holds a word: doc_id, site, line, body, chars.

    ``line`` is the ``line_key`` and ``body`` hashes the keys of all lines of the text in order, so
    that copies of one text share it. Null text has no lines; a null site counts as a site of its
    own, ``''``.
    """
    trimmed = F.transform(F.split(F.lower("text"), "\n"), lambda x: F.btrim(x, F.lit(EDGES)))
    keyed = docs.select(
        "doc_id",
        F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
        F.transform(
            F.array_remove(trimmed, ""), lambda x: F.struct(F.xxhash64(x).alias("line"), F.length(x).alias("chars"))
        ).alias("lines"),
    ).where("text is not null")
    # The hash is a projection below the explode, so it is computed once per text.
    whole = keyed.select("doc_id", "site", F.xxhash64("lines.line").alias("body"), "lines")
    rows = whole.select("doc_id", "site", "body", F.explode("lines").alias("x"))
    return rows.select("doc_id", "site", "x.line", "body", "x.chars")


def without_lines(docs: DataFrame, cut: DataFrame) -> DataFrame:
    """``docs`` without the lines that ``cut`` (doc_id, line) names, and their number in ``n_removed_lines``.

    The other lines stay as they are, in order; lines without a word are never cut. A text that loses
    all its lines becomes empty, and a null text stays null.
    """
    joined = docs.join(cut.groupBy("doc_id").agg(F.collect_set("line").alias("_cut_lines")), "doc_id", "left")

    def stays(x):
        return ~F.coalesce(F.array_contains("_cut_lines", line_key(x)) & has_word(x), F.lit(False))

    split, touched = F.split("text", "\n"), F.col("_cut_lines").isNotNull()
    result = joined.withColumn("_rest", F.when(touched, F.filter(split, stays))).withColumn(
        "n_removed_lines", F.coalesce(F.size(split) - F.size("_rest"), F.lit(0)).cast("bigint")
    )
    result = result.withColumn("text", F.when(touched, F.array_join("_rest", "\n")).otherwise(F.col("text")))
    return result.select(*[c for c in docs.columns if c != "n_removed_lines"], "n_removed_lines")
