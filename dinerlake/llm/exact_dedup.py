"""Exact duplicates by distributed radix partitioning, highest byte first.

Documents are split by length and first bytes, then by further bytes, until
a document is alone in its group or the group's text has ended. Groups are
told apart by the bytes themselves, so equality rests on no digest. Each
step reads more bytes than the one before, so the number of steps grows with
the logarithm of the longest text, and only documents that still share all
bytes so far take part.

Most documents are alone after the first step. A bitmap of fixed size, sent to
every executor, tells which may not be, so that only their texts are moved.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlake.llm.bitmaps import perhaps_in
from dinerlake.llm.storage import stored

FIRST_BYTES = 32
GROWTH = 16


def _normalised(docs: DataFrame) -> DataFrame:
    """Texts with A-Z in lower case as bytes, with their size and first bytes."""
    lowered = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = docs.select(F.col("doc_id").cast("long"), lowered.cast("binary").alias("bytes"))
    digit = F.expr(f"substring(bytes, 1, {FIRST_BYTES})")
    return rows.withColumn("size", F.length("bytes").cast("long")).withColumn("digit", digit)


def _groups(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The groups of two rows and more, each with a number of its own."""
    counted = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    return stored(counted.withColumn("_next", F.monotonically_increasing_id()), "radix-groups")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty. The largest doc_id of a group stays, null ids last; of repeated
    rows with that id, one stays. No documents give no rows.
    """
    keys = ["size", "digit"]
    texts = _normalised(docs)
    groups = _groups(texts, keys)
    rest = F.when(F.col("perhaps"), F.expr(f"substring(bytes, {FIRST_BYTES + 1})")).alias("rest")
    rows = perhaps_in(texts, groups, keys).select("doc_id", *keys, F.sha2("bytes", 256).alias("text_sha256"), "perhaps", rest)
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "radix-texts")
    alone = [rows.where("not perhaps")]
    rows = stored(rows.where("perhaps").join(groups, keys, "left"), "radix-rows")
    alone.append(rows.where("_next is null"))
    same, rows, read, width = [], rows.where("_next is not null"), FIRST_BYTES, FIRST_BYTES
    while True:
        same.append(rows.where(F.col("size") <= read))
        rows = rows.where(F.col("size") > read).select("doc_id", "size", "text_sha256", "row", F.col("_next").alias("label"), "rest")
        if rows.isEmpty():
            break
        width *= GROWTH
        rest = F.expr(f"substring(rest, {width + 1})")
        rows = rows.withColumn("digit", F.expr(f"substring(rest, 1, {width})")).withColumn("rest", rest)
        groups = _groups(rows, ["label", "digit"])
        rows = stored(rows.join(groups, ["label", "digit"], "left").drop("label", "digit"), "radix-rows")
        alone.append(rows.where("_next is null"))
        rows, read = rows.where("_next is not null"), read + width
    singles = reduce(DataFrame.unionByName, [a.select("doc_id", "text_sha256") for a in alone])
    singles = singles.select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    # Group numbers of different steps may be equal, so the step is part of the key.
    steps = [s.select(F.lit(k).alias("_step"), "_next", "doc_id", "row", "group_size", "text_sha256") for k, s in enumerate(same)]
    copies = stored(reduce(DataFrame.unionByName, steps), "radix-copies")
    best = copies.groupBy("_step", "_next").agg(F.max(F.struct("doc_id", "row")).alias("_best"))
    copies = copies.join(stored(best, "radix-best"), ["_step", "_next"]).select(
        "doc_id",
        F.col("_best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("_best.row")).alias("kept"),
        "text_sha256",
    )
    return singles.unionByName(copies)
