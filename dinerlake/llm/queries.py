"""The operators of this package applied to a whole ``documents`` table.

Each function takes a session and the folder that holds the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlake.llm import (
    byte_bpe,
    exact_dedup,
    language_model,
    license_scan,
    line_dedup,
    mixing,
    packing,
    quality,
    repeated_text,
    shingle_join,
    token_files,
)


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def corpus_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places and checksums of all documents, read back from wavelet-matrix token files."""
    return token_files.token_files_round_trip(documents(spark, source_dir))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into as few sequences of 4096 tokens as possible."""
    return packing.pack_best_fit(packing.token_pieces(documents(spark, source_dir)))


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal but for the case of A-Z."""
    return exact_dedup.exact_duplicates(documents(spark, source_dir))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words a mix of all sources takes of each document."""
    return mixing.mix(documents(spark, source_dir))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule figures, likeness to trusted text and verdict of every document."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    judged = quality.judge(documents(spark, source_dir).select("doc_id", "text"), labels)
    figures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
    return judged.select("doc_id", *figures)


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences that each document names or quotes."""
    return license_scan.license_labels(documents(spark, source_dir))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that links of shingle similarity connect."""
    return shingle_join.similar_groups(documents(spark, source_dir))


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which lines of each document repeat an earlier line, give or take one word."""
    rows = documents(spark, source_dir).withColumn("row", F.monotonically_increasing_id())
    found = line_dedup.repeated_lines(rows)
    return found.select("doc_id", "n_lines", F.size("removed").cast("long").alias("n_removed"), "removed")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without the strings of 100 bytes that repeat earlier text."""
    return repeated_text.without_repeats(documents(spark, source_dir)).drop("kept")


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 probability of every document under a log-bilinear model and under word counts."""
    return language_model.score_documents(documents(spark, source_dir))


def byte_token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checksums of every document's byte-level token ids and of the text they decode to."""
    decoded = byte_bpe.decode(byte_bpe.encode(documents(spark, source_dir)))
    ids, text = F.sha2("tokens", 256), F.sha2(F.col("text").cast("binary"), 256)
    return decoded.select("doc_id", "n_tokens", ids.alias("ids_sha256"), text.alias("decoded_sha256"))
