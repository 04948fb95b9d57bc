"""Quality rules: per-document text statistics and the frequency of lines across documents.

A line that stands in many documents of one host is boilerplate and goes. Documents that consist
mostly of such lines are rejected, as are very short and very repetitive ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunefold.llm.lines import BLANKS, document_lines, has_word, without_lines
from tunefold.llm.storage import saved

#: Words in a window that counts as repeated when found twice.
WINDOW = 8


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text.

    Each step is a projection of its own and each array is named at least twice in the next
    one, so Spark evaluates it once per row instead of once per element.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), has_word)
    step = docs.select(
        "doc_id",
        F.array_remove(F.split(text, BLANKS), "").alias("words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        lines.alias("lines"),
    )
    step = step.select(
        "doc_id",
        "n_symbols",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    kept = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines"]
    # Hashes of 2, 4 and then 8 words in a row, each from two hashes of half the length.
    for half in (1, 2, 4):
        later = F.slice("hashes", half + 1, F.greatest(F.size("hashes"), F.lit(1)))
        step = step.select(*kept, F.zip_with("hashes", later, lambda a, b: F.xxhash64(a, b)).alias("hashes"))
    whole = F.slice("hashes", 1, F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0)))
    step = step.select(*kept, whole.alias("windows"))
    ordered = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = F.size(F.array_distinct("windows")) < F.size("windows")
    step = step.select(*kept, F.when(repeated, ordered).alias("ordered"))
    step = step.select(*kept, F.sort_array(F.transform(_with_twin("ordered"), lambda x: x["i"])).alias("starts"))
    reach = F.transform(
        "starts", lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", k + 1), p + WINDOW) - p)
    )
    total = F.aggregate(reach, F.lit(0).cast("bigint"), lambda a, x: a + x)
    return step.select(*kept, F.coalesce(total, F.lit(0).cast("bigint")).alias("n_repeat_words"))


def _with_twin(ordered: str) -> Column:
    """Entries of a sorted array whose neighbour has the same hash."""
    return F.filter(
        ordered,
        lambda x, k: (x["h"] == F.get(ordered, k - 1)["h"]) | (x["h"] == F.get(ordered, k + 1)["h"]),
    )


def frequent_lines(docs: DataFrame, host: str = "source", line_limit: int = 20) -> DataFrame:
    """``site, line`` of the lines that over ``line_limit`` documents of a host hold, as a stored table.

    Copies of one whole text count once.
    """
    lines = document_lines(docs, host).select("site", "line", "body")
    # One row for each line and text leaves every task, however often the text repeats the line.
    counted = lines.distinct().groupBy("site", "line").agg(F.count("*").alias("documents"))
    return saved(counted.where(F.col("documents") > line_limit).select("site", "line"), "frequent-lines")


def boilerplate_share(docs: DataFrame, frequent: DataFrame, host: str = "source") -> DataFrame:
    """doc_id and the share of its characters in lines that are ``frequent`` on its host.

    Only documents with such lines have a row. Rows that share a doc_id are judged together.
    """
    lines = document_lines(docs, host).select("doc_id", "site", "line", "chars")
    marked = lines.join(frequent.withColumn("frequent", F.lit(True)), ["site", "line"], "left")
    removed = F.sum(F.when(F.col("frequent"), F.col("chars")).otherwise(0))
    return (
        marked.groupBy("doc_id")
        .agg(removed.alias("removed"), F.sum("chars").alias("all"))
        .where(F.col("removed") > 0)
        .select("doc_id", (F.col("removed") / F.col("all")).alias("boilerplate"))
    )


def judge_documents(
    docs: DataFrame,
    host: str = "source",
    line_limit: int = 20,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    max_boilerplate: float = 0.8,
    frequent: DataFrame | None = None,
) -> DataFrame:
    """Statistics and verdict of every document: ``base_failed`` and ``kept``.

    ``docs`` has doc_id, text and the host column; other columns are ignored. A document fails
    the base rules with fewer than ``min_words`` words, or with more than ``max_repeat_percent``
    of its words in repeated windows. It is depleted, and not kept, when more than
    ``max_boilerplate`` of its characters stand in lines frequent on its host. Null and empty texts
    have no words and fail. An empty table gives an empty result; repeated rows stay repeated.
    ``frequent`` spares the count of lines where ``frequent_lines`` has been called before.
    """
    stats = text_statistics(docs)
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    if frequent is None:
        frequent = frequent_lines(docs, host, line_limit)
    judged = stats.withColumn("base_failed", failed).join(boilerplate_share(docs, frequent, host), "doc_id", "left")
    share = F.coalesce("boilerplate", F.lit(0.0))
    return judged.select(
        *stats.columns,
        "base_failed",
        (~F.col("base_failed") & (share <= max_boilerplate)).alias("kept"),
        share.alias("boilerplate"),
    )


def keep_good_documents(docs: DataFrame, host: str = "source", line_limit: int = 20, **rules) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, without the lines that are frequent on their host."""
    frequent = frequent_lines(docs, host, line_limit)
    rejected = judge_documents(docs, host, frequent=frequent, **rules).where(~F.col("kept")).select("doc_id")
    lines = document_lines(docs, host).select("doc_id", "site", "line")
    kept = docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)
    return without_lines(kept, lines.join(frequent, ["site", "line"], "left_semi")).select(*docs.columns)
