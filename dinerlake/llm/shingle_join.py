"""Groups of documents whose five-word shingles have a high Jaccard similarity.

Documents and shingles form a sparse incidence matrix; its product with its
own transpose holds the shared shingles of every two documents. The matrix
is laid out in blocks by shingle hash. A first pass over the blocks keeps
only shingles of two documents and more, and then only documents of which
such shingles make up enough to reach the similarity at all. The product is
formed for what is left: overlap counts come from each document's first
shingles in one common order, and pairs whose counts cannot reach the bound
that their sizes set are discarded before whole sets are compared.

Documents that link form a component. Each document is first compared with
the one it shares most with, so a large group of near copies is joined by as
many comparisons as it has members; after that only pairs that would join
two components are left to compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerlake.llm.storage import stored
from dinerlake.llm.tokens import repeats_last, repeats_neighbour, slices
from dinerlake.operators.graph import component_labels

SHINGLE = 5
PERCENT = 75
# A shingle that so many slices of text hold comes late in the common order.
COMMON = 12
# Members of a shingle's list that one task compares at once with as many others.
TILE = 256
TASK_ROWS = 20_000
SHINGLES_AT_ONCE = 4096
_MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in a row, sorted within it, and the texts' bounds."""
    words = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    coded = words.flatten().dictionary_encode()
    lowered = pc.ascii_lower(coded.dictionary)
    own = mixed(pd.util.hash_array(lowered.to_numpy(zero_copy_only=False).astype(object), categorize=False))
    filled = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)
    at = coded.indices.to_numpy(zero_copy_only=False)
    keep = filled[at]
    ends = np.concatenate([[0], np.cumsum(keep)])[words.offsets.to_numpy() - words.offsets[0].as_py()]
    hashes = own[at[keep]]
    run = hashes.copy()
    for k in range(1, min(SHINGLE, len(run))):
        run[: len(run) - k] = mixed(run[: len(run) - k] + hashes[k:] * np.uint64(2 * k + 1))
    out, sizes = [], []
    for a, b in zip(ends.tolist(), ends[1:].tolist()):
        if b - a >= SHINGLE:
            part = np.unique(run[a : b - SHINGLE + 1])
        else:  # the whole sequence, told apart from shingles by its length
            part = hashes[a:b]
            part = mixed(np.array([hash_few(part)], np.uint64)) if len(part) else part
        out.append(part)
        sizes.append(len(part))
    return np.concatenate(out) if out else hashes, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def hash_few(hashes: np.ndarray) -> int:
    total = len(hashes)
    for h in hashes.tolist():
        total = (total * 1_000_003 ^ h) & (2**64 - 1)
    return total


def _planes(values: np.ndarray) -> bytes:
    """Sorted hashes by byte place, which compresses their leading bytes away."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def shared_shingles(docs: DataFrame, blocks: int) -> DataFrame:
    """The incidence matrix without the shingles of one document only.

    ``docs`` has ``row``, ``doc_id`` and ``text``. Returns three kinds of rows:
    ``row`` and ``hash`` for each cell; where ``hash`` is null, ``row``,
    ``doc_id``, the size ``n`` of its set and two digests of the set; and,
    where ``row`` is null, a common ``hash`` and how widely it is spread, ``n``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            if not batch.num_rows:
                continue
            hashes, bounds = shingle_sets(batch.column("text"))
            rows, sizes = batch.column("row").to_numpy(), np.diff(bounds)
            running = [np.concatenate([[0], np.cumsum(h, dtype=np.uint64)]) for h in (hashes, mixed(hashes ^ _MIX))]
            digests = [(c.astype(np.uint64)[bounds[1:]] - c.astype(np.uint64)[bounds[:-1]]).view(np.int64) for c in running]
            known = pa.RecordBatch.from_pydict({"row": rows, "doc_id": batch.column("doc_id").cast(pa.int64()), "n": sizes, "d1": digests[0], "d2": digests[1]})
            order = np.argsort(hashes, kind="stable")
            hashes, owner = hashes[order], np.repeat(rows, sizes)[order]
            like_last, twice = repeats_last(hashes), repeats_neighbour(hashes)
            # Shingles that the slice has twice are known to be shared. Their
            # cells need no comparison; marks tell the other slices, two of them
            # and one more for each doubling of the cells.
            cells = pa.RecordBatch.from_pydict({"row": owner[twice], "hash": hashes[twice].view(np.int64)})
            begins = np.flatnonzero(~like_last[twice])
            doublings = np.log2(np.diff(np.append(begins, twice.sum()))).astype(np.int64)
            marks = np.repeat(hashes[twice][begins], 1 + doublings)
            hashes, owner = np.concatenate([hashes[~twice], marks]), np.concatenate([owner[~twice], np.full(len(marks), -1)])
            order = np.argsort(hashes, kind="stable")
            hashes, owner = hashes[order], owner[order]
            base = int(rows.min())
            places = np.where(owner < 0, 0, owner - base + 1)
            places = places.astype(np.uint16 if int(rows.max()) - base < 65_000 else np.uint64)
            block = ((hashes >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
            cuts = np.searchsorted(block, np.arange(blocks + 1, dtype=np.uint64)).tolist()
            out = [(k, base, _planes(hashes[a:b]), places[a:b].tobytes(), None) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            for k, table in ((base % blocks, known), ((base + 1) % blocks, cells)):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, table.schema) as writer:
                    writer.write_batch(table)
                out.append((k, base, None, None, sink.getvalue().to_pybytes()))
            kinds = (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names=["block", "base", "hashes", "places", "ready"])

    schema = pa.schema([(c, pa.int64()) for c in ("row", "hash", "doc_id", "n", "d1", "d2")])

    def compare(block: pa.Table) -> pa.Table:
        hashes, owners, ready = [], [], []
        for r in block.select(["base", "hashes", "places", "ready"]).to_pylist():
            if r["ready"] is not None:
                table = pa.ipc.open_stream(r["ready"]).read_all()
                ready.append(pa.table({f.name: table[f.name] if f.name in table.column_names else pa.nulls(len(table), f.type) for f in schema}))
                continue
            own = np.ascontiguousarray(np.frombuffer(r["hashes"], np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
            place = np.frombuffer(r["places"], np.uint16 if len(r["places"]) == 2 * len(own) else np.uint64).astype(np.int64)
            hashes.append(own)
            owners.append(np.where(place == 0, -1, place - 1 + r["base"]))
        if hashes:
            own, owner = np.concatenate(hashes), np.concatenate(owners)
            order = np.argsort(own, kind="stable")
            own, owner = own[order], owner[order]
            shared = repeats_neighbour(own) & (owner >= 0)
            begins = np.flatnonzero(~repeats_last(own))
            spread = np.diff(np.append(begins, len(own)))
            common = spread >= COMMON
            for part in (
                {"row": owner[shared], "hash": own[shared].view(np.int64)},
                {"hash": own[begins[common]].view(np.int64), "n": spread[common]},
            ):
                count = len(part["hash"])
                ready.append(pa.table({f.name: pa.array(part[f.name]) if f.name in part else pa.nulls(count, f.type) for f in schema}))
        return pa.concat_tables(ready).cast(schema)

    cut_up = docs.select("row", "doc_id", "text").mapInArrow(cut, "block int, base long, hashes binary, places binary, ready binary")
    return cut_up.groupBy("block").applyInArrow(compare, ", ".join(f"{f.name} long" for f in schema))


def _reachable(overlap: Column | str) -> Column:
    """Whether so many shared shingles reach the similarity, given sizes ``n`` and ``n2``."""
    overlap = F.col(overlap) if isinstance(overlap, str) else overlap
    return (100 + PERCENT) * overlap >= PERCENT * (F.col("n") + F.col("n2"))


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs of rows ``a`` and ``b`` with the ``overlap`` of their whole sets."""
    left = sets.select(F.col("row").alias("a"), "n", "shared")
    right = sets.select(F.col("row").alias("b"), F.col("n").alias("n2"), F.col("shared").alias("shared2"))
    overlap = F.size(F.array_intersect("shared", "shared2")).alias("overlap")
    return stored(pairs.join(left, "a").join(right, "b").select("a", "b", "n", "n2", overlap), "shingle-pairs")


def overlap_counts(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """How many values each two lists have in common: a product of incidence matrices, some columns at a time."""
    values, codes = np.unique(np.concatenate([left.flatten(), right.flatten()]), return_inverse=True)
    owners = [np.repeat(np.arange(len(side)), pc.list_value_length(side)) for side in (left, right)]
    codes = np.split(codes, [len(owners[0])])
    counts = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(values), SHINGLES_AT_ONCE):
        blocks = []
        for side, owner, code in zip((left, right), owners, codes):
            inside = (code >= start) & (code < start + SHINGLES_AT_ONCE)
            block = np.zeros((len(side), min(SHINGLES_AT_ONCE, len(values) - start)), np.float32)
            block[owner[inside], code[inside] - start] = 1
            blocks.append(block)
        counts += blocks[0] @ blocks[1].T
    return counts


def _open_pairs(cells: pa.Table) -> pa.Table:
    """Pairs of documents in different components whose overlap counts can reach the bound.

    Each cell has some members ``left`` of a list, none of the list's main
    component, and some others to compare them with.
    """
    cells = cells.combine_chunks().sort_by([("hash", "ascending"), ("i", "ascending"), ("j", "ascending"), ("left", "ascending")])
    col = {c: cells[c].to_numpy() for c in cells.column_names if c != "prefix"}
    prefix = cells["prefix"].combine_chunks()
    begins = np.flatnonzero(np.r_[True, np.any([np.diff(col[c]) != 0 for c in ("hash", "i", "j")], axis=0)])
    found = [np.empty((0, 2), np.int64)]
    for begin, end in zip(begins, np.append(begins[1:], cells.num_rows)):
        middle = begin + int(np.count_nonzero(~col["left"][begin:end]))
        if middle in (begin, end):
            continue
        a = {c: v[middle:end, None] for c, v in col.items()}
        b = {c: v[None, begin:middle] for c, v in col.items()}
        fits = (a["component"] != b["component"]) & ((b["component"] == b["main"]) | (a["row"] < b["row"]))
        fits &= (b["n"] <= a["largest"]) & (a["n"] <= b["largest"])
        # Two documents have in common at most what both share with a common pivot
        # and, of what is not in the pivot, what both share with any document.
        most = np.minimum(a["o"], b["o"]) + np.minimum(a["s"] - a["o"], b["s"] - b["o"])
        most = np.where((a["pivot"] == b["pivot"]) & (a["pivot"] >= 0), most, np.minimum(a["s"], b["s"]))
        needed = PERCENT * (a["n"] + b["n"])
        fits &= (100 + PERCENT) * most >= needed
        if fits.any():
            # Beyond the first shingles there are at most ``rest`` in common.
            counts = overlap_counts(prefix[middle:end], prefix[begin:middle]) + np.maximum(a["rest"], b["rest"])
            x, y = np.nonzero(fits & ((100 + PERCENT) * counts >= needed))
            found.append(np.stack([col["row"][middle:end][x], col["row"][begin:middle][y]], axis=1))
    pairs = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _between_components(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a`` and ``b`` of documents in different components that may link.

    ``placed`` has the first shingles of each document with its component. In
    each shingle's list, members outside its largest component meet the
    others. Long lists are cut into tiles, so a task compares at most TILE
    members with about as many others, and pairs become rows only where their
    counts reach the bound.
    """
    lists = placed.groupBy("hash").agg(
        F.max(F.struct("members", "component"))["component"].alias("main"),
        F.min("component").alias("_a"),
        F.max("component").alias("_b"),
        F.min("n").alias("_least"),
    )
    # A document whose shingle stands too late for even the smallest member has no partner here.
    lists = placed.join(lists.where("_a != _b").drop("_a", "_b"), "hash").where("largest >= _least").drop("_least", "members")
    lists = stored(lists, "shingle-mixed")
    tiles = lists.groupBy("hash").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("_tiles"), F.max(F.col("component") != F.col("main")).alias("_open"))
    prefixes = sets.select("row", F.slice("shared", F.lit(1), F.size("shared") - F.col("rest")).alias("prefix"))
    lists = lists.join(tiles.where("_open").drop("_open"), "hash").join(prefixes, "row").withColumn("_own", F.pmod(F.xxhash64("row"), "_tiles"))
    lists = lists.na.fill(-1, ["pivot"]).na.fill(0, ["o"]).withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_tiles") - 1)))
    roles = F.array(
        F.when(F.col("component") != F.col("main"), F.struct(F.col("_own").alias("i"), F.col("_other").alias("j"), F.lit(True).alias("left"))),
        F.struct(F.col("_other").alias("i"), F.col("_own").alias("j"), F.lit(False).alias("left")),
    )
    cells = lists.select("*", F.inline(F.array_compact(roles))).drop("_own", "_other", "_tiles")
    cells = stored(cells, "shingle-cells")
    tasks = 1 + cells.count() // TASK_ROWS
    cells = cells.withColumn("_task", F.pmod(F.xxhash64("hash", "i", "j"), F.lit(tasks)))
    return cells.groupBy("_task").applyInArrow(_open_pairs, "a long, b long").distinct()


def labelled_rows(numbered: DataFrame, blocks: int | None = None) -> DataFrame:
    """``row``, ``doc_id``, ``n_shingles`` and ``component``, a row of the group, for each document.

    ``numbered`` has ``row``, ``doc_id`` and ``text``.
    """
    blocks = blocks or 2 * int(numbered.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    matrix = stored(shared_shingles(numbered, blocks), "shingle-matrix")
    known = matrix.where("hash is null").select("row", "doc_id", "n", "d1", "d2")
    # Documents with equal sets take part once.
    same = known.where("n > 0").groupBy("d1", "d2", "n").agg(F.min("row").alias("first"))
    same = stored(same, "shingle-classes")
    cells = matrix.where("row is not null and hash is not null").select("row", "hash")
    # In the common order of shingles the widely spread come last. A passage that
    # many documents hold then stands behind what tells them apart, and brings
    # together only documents made of little else.
    common = stored(matrix.where("row is null").select("hash", F.col("n").alias("spread")), "shingle-common")
    cells = cells.join(common, "hash", "left").join(same.select(F.col("first").alias("row"), "n"), "row")
    rare, late = F.when(F.col("spread").isNull(), F.col("hash")), F.when(F.col("spread").isNotNull(), F.struct("spread", "hash"))
    ordered = F.concat(F.array_sort(F.collect_list(rare)), F.array_sort(F.collect_list(late))["hash"])
    sets = cells.groupBy("row", "n").agg(ordered.alias("shared"))
    sets = stored(sets.where(100 * F.size("shared") >= PERCENT * F.col("n")), "shingle-sets")
    # Shingles of one document come first in the common order. Similar documents share one of their first n - 0.75 n + 1.
    unshared = F.col("n") - F.size("shared")
    length = (F.floor((100 - PERCENT) * F.col("n") / 100) + 1 - unshared).cast("int")
    sets = sets.withColumn("rest", F.size("shared") - F.greatest(length, F.lit(0)))
    first = sets.where(length > 0).select("row", "n", F.size("shared").alias("s"), "rest", F.posexplode(F.slice("shared", F.lit(1), length)).alias("_place", "hash"), (unshared / F.col("n")).alias("own"))
    # If this is the first shingle that a partner shares, so large may the partner be.
    most = F.col("s") - F.col("_place")
    first = first.withColumn("largest", F.floor((100 + PERCENT) * most / PERCENT) - F.col("n")).drop("_place")
    first = stored(first, "shingle-first")
    me = F.struct("row", "n", "rest")
    ways = [F.min(F.struct(key.alias("k"), me.alias("hub")))["hub"] for key in (F.col("own"), F.col("row"), F.xxhash64("row"))]
    hubs = first.groupBy("hash").agg(F.count(F.lit(1)).alias("_members"), F.array(*ways).alias("_hubs")).where("_members > 1")
    stars = first.join(hubs, "hash").select(F.col("row").alias("a"), "n", "rest", F.posexplode("_hubs").alias("way", "hub"))
    stars = stars.select("a", "n", "rest", "way", F.col("hub.row").alias("b"), F.col("hub.n").alias("n2"), F.col("hub.rest").alias("rest2"))
    counted = stars.where("a != b").groupBy("a", "b", "n", "n2", "rest", "rest2", "way").agg(F.count(F.lit(1)).alias("c"))
    counted = counted.where(_reachable(F.col("c") + F.greatest("rest", "rest2")))
    best = counted.groupBy("a", "way").agg(F.max(F.struct("c", "b"))["b"].alias("b"))
    compared = _compared(best.select("a", "b").distinct(), sets)
    links = compared.where(_reachable("overlap")).select("a", "b")
    # The hub that most others were compared with serves as a document's pivot.
    popular = compared.groupBy("b").agg(F.count(F.lit(1)).alias("_n"))
    toward = compared.join(popular, "b").select(F.col("a").alias("row"), "_n", F.col("b").alias("pivot"), "overlap")
    itself = popular.join(sets.select(F.col("row").alias("b"), F.size("shared").alias("overlap")), "b")
    toward = toward.unionByName(itself.select(F.col("b").alias("row"), (F.col("_n") + 1).alias("_n"), F.col("b").alias("pivot"), "overlap"))
    pivots = toward.groupBy("row").agg(F.max(F.struct("_n", "pivot", "overlap")).alias("p")).select("row", "p.pivot", F.col("p.overlap").alias("o"))
    # What is left is to find links between the components so far.
    labels = component_labels(links)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    labels = labels.join(sizes, "component").withColumnRenamed("id", "row")
    placed = first.drop("own").join(labels, "row", "left")
    placed = placed.withColumn("component", F.coalesce("component", "row")).withColumn("members", F.coalesce("members", F.lit(1)))
    placed = stored(placed.join(pivots, "row", "left"), "shingle-placed")
    more = _compared(_between_components(placed, sets), sets).where(_reachable("overlap")).select("a", "b")
    labels = component_labels(links.unionByName(more)).withColumnRenamed("id", "first")
    whole = known.join(same, ["d1", "d2", "n"], "left").join(labels, "first", "left")
    return whole.select("row", "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "first", "row").alias("component"))


def similar_groups(docs: DataFrame, blocks: int | None = None) -> DataFrame:
    """One row per document: ``n_shingles`` and ``component_id``, the smallest doc_id that links reach.

    A text of fewer than five words is one shingle as a whole. Null and empty
    texts have none and link with nothing. Rows with a null doc_id take part;
    a group of only such rows has a null component_id.
    """
    whole = labelled_rows(docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id()), blocks)
    least = whole.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return whole.join(least, "component").select("doc_id", "n_shingles", "component_id")


def first_of_groups(docs: DataFrame) -> DataFrame:
    """``docs`` with only the document of the smallest doc_id of each group.

    Documents without words are in no group and stay.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "shingle-documents")
    whole = labelled_rows(rows.select(F.col("_row").alias("row"), "doc_id", "text"))
    first = whole.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("_row"))
    return rows.join(first.select("_row"), "_row", "left_semi").select(*docs.columns)
