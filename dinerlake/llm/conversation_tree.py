"""Conversations that begin alike, as a tree of their shared beginnings.

Whole conversations are collapsed first: equal ones become one sequence with
a weight, its members' ids kept aside in bounded lists. Only these sequences
are spread into their beginnings, whose weights then add up to the nodes of
the tree. A sequence that is the beginning of another one is no leaf.

A beginning is known by two 64-bit fingerprints that cover the role, text and
place of each of its turns, so no text moves between tasks. Each node belongs
to the smallest conversation that passes through it. What a node owns is
therefore a run of one conversation's turns, and sums over a subtree need no
step for each level: they are running sums along conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinerlake.llm.storage import stored

NODE = ("depth", "a", "b")
ENDS_IN_ROW = 100_000


@dataclass(frozen=True)
class ConversationTree:
    """``nodes`` and ``ends``; ``conv_id`` and ``depth`` name a node in both.

    ``nodes`` has a row for each distinct beginning: its smallest
    conversation ``conv_id``, ``depth`` in turns, ``parent_conv_id`` (null
    for the root), ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_chars``, the characters that storing its subtree once saves.

    ``ends`` lists the conversations that end at a node: ascending
    ``conv_ids`` in rows of bounded size, ``part`` giving the order of rows.
    """

    nodes: DataFrame
    ends: DataFrame


def _beginnings(turns: DataFrame) -> DataFrame:
    """Each conversation's beginnings: depth, fingerprints, size of the last text, whether it is whole."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        "turn",
        F.xxhash64(F.lit(1), role, text).alias("a"),
        F.xxhash64(F.lit(2), role, text).alias("b"),
        F.length(text).cast("long").alias("chars"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("depth", F.row_number().over(order)).withColumn("whole", F.lead("a").over(order).isNull())
    return placed.select(
        "conv_id",
        "depth",
        F.bit_xor(F.xxhash64("depth", "a")).over(so_far).alias("a"),
        F.bit_xor(F.xxhash64("depth", "b")).over(so_far).alias("b"),
        "chars",
        "whole",
    )


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> ConversationTree:
    """The tree of all beginnings of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are
    ordered by ``turn``, null first; those of equal number by fingerprint. A
    null role or text counts as empty, rows without ``conv_id`` are left out,
    repeated rows are turns of their own. ``conversations`` names further
    conversations by ``conv_id``; one without turns belongs to the root
    alone. No conversations give no nodes. Other columns are ignored.
    """
    beginnings = stored(_beginnings(turns), "conversation-beginnings")
    whole = beginnings.where("whole").select("conv_id", *NODE)
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        empty = named.join(whole, "conv_id", "left_anti")
        whole = whole.unionByName(empty.selectExpr("conv_id", "0 depth", "0L a", "0L b"))
    whole = stored(whole, "conversation-ends")
    sequences = whole.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"))
    sequences = stored(sequences, "conversation-sequences")

    weighted = sequences.select("conv_id", "weight").join(beginnings.drop("whole"), "conv_id")
    roots = sequences.selectExpr("conv_id", "weight", "0 depth", "0L a", "0L b", "0L chars")
    paths = stored(weighted.unionByName(roots), "conversation-paths")
    owners = paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.count(F.lit(1)).alias("n_sequences")
    )
    owners = stored(owners, "conversation-owners")

    # Where further sequences pass through the node of a whole one, it is a proper prefix of them.
    prefixes = owners.where("n_sequences > 1").select(*NODE)
    leaves = sequences.join(prefixes, list(NODE), "left_anti").select("conv_id", F.lit(1).alias("leaf"))

    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    downwards = Window.partitionBy("conv_id").orderBy("depth")
    own = paths.join(owners.select("conv_id", "depth", "n_convs"), ["conv_id", "depth"], "left").join(leaves, "conv_id", "left")
    saved = F.coalesce((F.col("n_convs") - 1) * F.col("chars"), F.lit(0))
    summed = own.select(
        *("conv_id", *NODE, "n_convs", "leaf"),
        F.sum(saved).over(upwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("saved"),
        F.lag("n_convs").over(upwards).isNotNull().cast("long").alias("child"),
        F.when(F.lag("n_convs").over(downwards).isNull(), F.struct(*[F.lag(c).over(downwards).alias(c) for c in NODE])).alias("above"),
    )
    nodes = summed.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.max("n_convs").alias("n_convs"),
        F.sum("child").alias("n_children"),
        F.count("leaf").alias("n_leaves"),
        F.sum("saved").alias("saved_chars"),
        F.max(F.when(F.col("n_convs").isNotNull(), F.col("above"))).alias("above"),
    )
    nodes = stored(nodes, "conversation-nodes")
    ends = whole.groupBy(*NODE, F.floor(F.col("conv_id") / ENDS_IN_ROW).alias("part")).agg(
        F.sort_array(F.collect_list("conv_id")).alias("conv_ids")
    )
    ends = ends.join(owners.select("conv_id", *NODE), list(NODE)).select("conv_id", "depth", "part", "conv_ids")
    return ConversationTree(_with_parents(nodes), ends)


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add each node's ``parent_conv_id``.

    A node whose parent has the same owner needs no look-up, nor do the
    root's children, so only rows at other forks are joined.
    """
    columns = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars")
    root = nodes.where("depth = 0").select("conv_id").first()
    known = F.when(F.col("depth") == 1, F.lit(root and root.conv_id)).when(F.col("depth") > 1, F.col("conv_id"))
    forks = F.coalesce(F.col("above.depth") > 0, F.lit(False))
    plain = nodes.where(~forks).withColumn("parent_conv_id", known.cast("long"))
    above = nodes.select(F.col("conv_id").alias("parent_conv_id"), *[F.col(c).alias(f"above_{c}") for c in NODE])
    lower = nodes.where(forks).select("*", *[F.col(f"above.{c}").alias(f"above_{c}") for c in NODE])
    joined = lower.join(above, [f"above_{c}" for c in NODE])
    return plain.select(*columns).unionByName(joined.select(*columns))


def ends_checksums(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` of each node at which conversations end.

    The SHA-256 of their ids in decimal, ascending and joined by commas.
    Lists are read row by row, so a node's ids are never held together.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            found = []
            for conv_id, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "ids"))):
                if node != (conv_id, depth):
                    if node:
                        found.append((*node, state.hexdigest()))
                    node, state = (conv_id, depth), hashlib.sha256()
                else:
                    state.update(b",")
                state.update(ids.encode())
            yield _digests(found)
        if node:
            yield _digests([(*node, state.hexdigest())])

    rows = ends.select("conv_id", "depth", "part", F.array_join("conv_ids", ",").alias("ids"))
    rows = rows.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part")
    return rows.mapInArrow(digest, "conv_id long, depth int, ends_sha256 string")


def _digests(found: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*found)) or [(), (), ()]
    kinds = {"conv_id": pa.int64(), "depth": pa.int32(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))
