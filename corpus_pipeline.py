"""A corpus from raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, source_dir), reads the documents that the one
before it kept, and returns a DataFrame. ``run`` writes each result as
Parquet in the cluster's shared folder and hands the next stage what it
reads back. No documents give no rows at any stage, and repeated rows count as
documents of their own until a stage finds them alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlake.llm import line_dedup, mixing, packing, quality, shingle_join
from dinerlake.llm.queries import documents
from dinerlake.llm.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; null and empty texts are among them."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    # The verdict brings columns of its own, so those of the documents get other names meanwhile.
    own = {c: c if c in ("doc_id", "text") else f"_document_{c}" for c in docs.columns}
    kept = quality.judge(docs.withColumnsRenamed(own), labels).where("kept")
    return kept.select(*[F.col(name).alias(c) for c, name in own.items()])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop lines that repeat an earlier line, give or take one word."""
    return line_dedup.without_repeated_lines(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first document of each group of similar ones."""
    return shingle_join.first_of_groups(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take from each source as many words as its target asks for."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 4096."""
    return packing.pack_best_fit(packing.token_pieces(docs))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("similar documents", drop_similar),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``source_dir``."""
    docs = documents(spark, source_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
