"""The operators applied to whole tables: one function of (spark, root) each.

``root`` is the folder that holds ``<table>.parquet``. Tokenizer files are read from the folder in the
environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefold.llm import (
    byte_bpe,
    html_text,
    jaccard_join,
    language,
    line_dedup,
    merkle,
    packing,
    preference,
    quality,
    resampling,
    suffix_dedup,
    topk,
    toxicity,
)
from tunefold.llm.storage import saved


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packing_vocabulary() -> tuple[list[bytes], dict[str, int]]:
    """Tokens of the 50k byte-level vocabulary, and its string that marks the end of a text."""
    return byte_bpe.read_ranks(_tokenizer_file("byte_bpe_50k.tiktoken")), {"<|endoftext|>": 50256}


def _remainder(n: int) -> Column:
    """A stable split of the documents: CRC-32 of the id as text, modulo ``n``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    return topk.exact_top_k(_table(spark, root, "embeddings"), F.col("id") % 50 == 0, k=5)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length."""
    texts = html_text.extract_articles(_table(spark, root, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of every document in sequences of at most 2048 tokens."""
    pieces = packing.tokenised_pieces(_table(spark, root, "documents"), *packing_vocabulary())
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(saved(digests, "pieces"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Main language of every document, learned from two thirds of them."""
    docs, held_out = _table(spark, root, "documents"), _remainder(3) == 1
    names, likelihood = language.fit_languages(docs.where(~held_out))
    found = language.predict_languages(docs, names, likelihood)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses when strings of 50 bytes that an earlier one holds are removed."""
    found = suffix_dedup.remove_repeats(_table(spark, root, "documents"), length=50)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs, held_out = _table(spark, root, "documents"), _remainder(5) == 0
    letters = toxicity.fit_letters(docs)
    weights, intercept = toxicity.fit_toxicity(docs, _table(spark, root, "labels"), ~held_out, letters)
    found = toxicity.score_toxicity(docs, letters, weights, intercept)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return found.select("doc_id", held_out.alias("held_out"), "score", predicted)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Class of every document under links of 90 per cent common three-word shingles."""
    return jaccard_join.similar_documents(_table(spark, root, "documents"), words=3, percent=90)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and verdict of every document."""
    return quality.judge_documents(_table(spark, root, "documents"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of their decoding."""
    tokens = byte_bpe.read_ranks(_tokenizer_file("byte_bpe_50k.tiktoken"))
    docs = _table(spark, root, "documents").select("doc_id", "text")
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, tokens).select("doc_id", "ids"), tokens)
    return decoded.select(
        "doc_id",
        F.floor(F.length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that spread over many sources."""
    return line_dedup.remove_boilerplate_lines(_table(spark, root, "documents"))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Draw of the twentieth of all documents that look most like the benchmark texts."""
    found = resampling.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"), percent=5)
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def preferred_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels."""
    docs, held_out = _table(spark, root, "documents"), _remainder(3) == 1
    model = preference.fit_quality(docs.where(~held_out), _table(spark, root, "labels"), ~held_out)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return preference.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", predicted)


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Merkle proof of every document, and whether a copy without line breaks in every other text passes it."""
    docs = _table(spark, root, "documents")
    values = ["doc_id", "source", "lang", "n_chars"]
    joined = F.when(_remainder(2) == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    leaves = docs.select(
        F.col("source").alias("tree"),
        "doc_id",
        merkle.row_digest([*values, "text"]).alias("leaf"),
        merkle.row_digest([*values, joined]).alias("current"),
    )
    siblings = F.array_join(F.transform("proof", lambda x: F.concat(x["left"], x["right"])), "")
    return merkle.prove_rows(leaves).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        merkle.fold_proof("current", "proof").alias("folded_root"),
        (F.col("root") == merkle.fold_proof("current", "proof")).alias("verified"),
    )
