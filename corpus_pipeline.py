"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, root) and returns the documents it keeps, with the same columns; the
last returns the place of every piece in the sequences.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunefold.llm import jaccard_join, line_dedup, packing, quality, suffix_dedup
from tunefold.llm.lines import EDGES
from tunefold.llm.queries import packing_vocabulary
from tunefold.llm.storage import saved


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with a matching ``n_chars``, without documents that have no text left."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.where(F.btrim("text", F.lit(EDGES + "\n")) != "").select(*columns)


@F.pandas_udf(T.StringType())
def _whole_characters(kept: pd.Series) -> pd.Series:
    """Text of UTF-8 bytes without the halves of characters that a cut left."""
    return kept.map(lambda x: x.decode(errors="ignore"), na_action="ignore")


def drop_poor_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out short, repetitive and boilerplate documents, and the frequent lines of the others."""
    return _with_text(quality.keep_good_documents(docs), docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut lines that spread over many sources."""
    return _with_text(line_dedup.remove_boilerplate_lines(docs), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each class of near copies."""
    classes = jaccard_join.similar_documents(docs, words=5, percent=80)
    first = classes.where(F.col("component_id") == F.col("doc_id")).select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document holds; characters cut in half go as a whole."""
    found = suffix_dedup.remove_repeats(docs).where("n_removed > 0").dropDuplicates(["doc_id", "digest"])
    found = found.select("doc_id", F.col("digest").alias("_digest"), _whole_characters("kept").alias("_kept"))
    cut = docs.withColumn("_digest", F.md5(F.col("text").cast("binary"))).join(found, ["doc_id", "_digest"], "left")
    return _with_text(cut.withColumn("text", F.coalesce("_kept", "text")), docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place every document in sequences of 2048 tokens."""
    pieces = packing.tokenised_pieces(docs, *packing_vocabulary()).drop("ids")
    return packing.pack_pieces(saved(pieces, "pieces"))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``<root>/documents.parquet``; each reads what the one before stored."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
