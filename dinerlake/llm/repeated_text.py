"""Removal of passages that repeat earlier text, byte for byte.

A byte goes if it lies in a string of 100 bytes that also starts earlier in
the corpus. In suffix order, the nearest suffixes that start earlier in the
corpus, before and after a suffix, hold its longest earlier match; this
longest-previous-factor array says which strings repeat.

The order of all suffixes of a corpus would be many times its size. So each
string of 100 bytes is represented by one anchor, the run of 40 bytes in it
with the smallest hash; equal strings have equal anchors. Anchors that occur
once need no further look. Anchors whose surroundings equal those of an
earlier one repeat as a whole. Only what is left, mostly the edges of
repeated passages, is compared in suffix order, block by block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlake.llm.storage import stored
from dinerlake.llm.tokens import repeats_last, repeats_neighbour, slices

STRING = 100
ANCHOR = 40
SEGMENT = 1 << 22
BLOCK_BYTES = 1 << 24  # text whose anchors are compared in one block
BLOCK_EDGES = 8_000
PART = 1_000_000  # bytes of text whose anchors are Python objects at one time
_BASE = 0x5851F42D4C957F2D
_BYTES = np.random.Generator(np.random.PCG64(7)).integers(0, 2**64, 256, np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base % 2**64, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def anchors(text: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
    """The anchors of joined texts that end at ``ends``.

    ``start`` and ``last`` are the first and last start of the strings that an
    anchor stands for, ``at`` its own place, ``gram`` its hash and ``around``
    a hash of all bytes of those strings.
    """
    n = len(text) - STRING + 1
    if n <= 0:
        return {k: np.zeros(0, np.uint64 if k in ("gram", "around") else np.int64) for k in ("start", "last", "at", "gram", "around")}
    runs = {1: _BYTES[text]}
    for width in (1, 2, 4, 8, 16):
        now = runs[width]
        runs[2 * width] = now[:-width] * np.uint64(pow(_BASE, width, 2**64)) + now[width:]
    size = len(text) - ANCHOR + 1
    gram = _mixed(runs[32][:size] * np.uint64(pow(_BASE, 8, 2**64)) + runs[8][32 : 32 + size])
    values = runs[1]
    del runs
    # The smallest hash in each string, with its place in the low bits.
    bits = np.uint64(max(1, len(text).bit_length()))
    least = (gram >> bits << bits) | np.arange(size, dtype=np.uint64)
    width, wanted = 1, STRING - ANCHOR + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[wanted - width : wanted - width + n])
    at = (least & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    whole = np.ones(len(text), bool)
    for end in ends.tolist():
        whole[max(0, end - STRING + 1) : end] = False
    whole = whole[:n]
    new = whole & np.concatenate([[True], (at[1:] != at[:-1]) | ~whole[:-1]])
    over = whole & np.concatenate([(at[1:] != at[:-1]) | ~whole[1:], [True]])
    start, last = np.flatnonzero(new), np.flatnonzero(over)
    at = at[start]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(_BASE, len(text)), dtype=np.uint64)])
    around = (total[last + STRING] - total[start]) * _powers(pow(_BASE, -1, 2**64), len(text))[start]
    around = _mixed(around + ((at - start) * 128 + (last - start)).astype(np.uint64) * _MIX)
    return {"start": start, "last": last, "at": at, "gram": gram[at], "around": around}


def _segments(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Joined texts of bounded size: bytes, rows, places in the rows' texts, and bounds."""
    texts = batch.column("text").cast(pa.large_binary())
    rows = batch.column("row").to_numpy()
    held: list[tuple[int, int, np.ndarray]] = []
    size = 0
    for k, value in enumerate(texts):
        text = np.frombuffer(value.as_buffer(), np.uint8) if value.is_valid else np.zeros(0, np.uint8)
        for first in range(0, max(1, len(text) - STRING + 1), SEGMENT):
            part = text[first : first + SEGMENT + STRING - 1]
            held.append((k, first, part))
            size += len(part)
            if size >= SEGMENT:
                yield _joined(held, rows)
                held, size = [], 0
    if held:
        yield _joined(held, rows)


def _joined(held: list, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    places = np.array([h[0] for h in held])
    ends = np.cumsum([len(h[2]) for h in held])
    return np.concatenate([h[2] for h in held]), rows[places], np.array([h[1] for h in held]), ends


ENTRY = np.dtype([("gram", "u8"), ("around", "u8"), ("start", "u4"), ("doc", "u4"), ("at", "u1"), ("span", "u1")])


def repeated_anchors(docs: DataFrame, blocks: int) -> DataFrame:
    """Anchors that occur more than once: ``row``, ``start``, ``last``, ``at``, ``gram``.

    ``gram`` is null where the surroundings equal those of an earlier anchor,
    so that all of the anchor's strings repeat.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = dict(zip(batch.column("row").to_pylist(), batch.column("doc_id").to_pylist()))
            for text, rows, firsts, ends in _segments(batch):
                found = anchors(text, ends)
                doc = np.searchsorted(ends, found["start"], "right")
                begin = np.concatenate([[0], ends[:-1]])[doc]
                entries = np.empty(len(doc), ENTRY)
                entries["gram"], entries["around"], entries["doc"] = found["gram"], found["around"], doc
                entries["start"] = found["start"] - begin
                entries["at"], entries["span"] = found["at"] - found["start"], found["last"] - found["start"]
                block = ((entries["gram"] >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
                order = np.argsort(block, kind="stable")
                entries, cuts = entries[order], np.searchsorted(block[order], np.arange(blocks + 1, dtype=np.uint64)).tolist()
                # Null ids come before all others.
                known = [ids[r] for r in rows.tolist()]
                head = np.stack([rows, firsts, [0 if d is None else d for d in known], [d is not None for d in known]], 1)
                out = []
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    if a < b:
                        part = entries[a:b]
                        used, part["doc"] = np.unique(part["doc"], return_inverse=True)
                        out.append((k, head[used].astype(np.int64).tobytes(), b"".join(part[c].tobytes() for c in ENTRY.names), b - a))
                kinds = (pa.int32(), pa.binary(), pa.binary(), pa.int64())
                columns = zip(*out) if out else [()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["block", "docs", "entries", "n"])

    def compare(block: pa.Table) -> pa.Table:
        parts, heads, size = [], [], 0
        for r in block.to_pylist():
            part, at = np.empty(r["n"], ENTRY), 0
            for c in ENTRY.names:
                kind = ENTRY[c]
                part[c] = np.frombuffer(r["entries"], kind, r["n"], at)
                at += kind.itemsize * r["n"]
            part["doc"] += size
            heads.append(np.frombuffer(r["docs"], np.int64).reshape(-1, 4))
            size += len(heads[-1])
            parts.append(part)
        entries, head = np.concatenate(parts), np.concatenate(heads)
        order = np.argsort(entries["gram"], kind="stable")
        entries = entries[order]
        entries = entries[repeats_neighbour(entries["gram"])]
        row, first, doc_id, named = head[entries["doc"]].T
        start = entries["start"] + first
        order = np.lexsort((start, row, doc_id, named, entries["around"], entries["gram"]))
        entries, row, start = entries[order], row[order], start[order]
        gram, around = entries["gram"], entries["around"]
        like_last = repeats_last(gram, around)
        # A gram with one kind of surroundings is settled by that alone.
        group = np.cumsum(~repeats_last(gram)) - 1
        kinds = np.bincount(group, ~like_last)
        keep = like_last | (kinds[group] > 1)
        columns = {
            "row": row,
            "start": start,
            "last": start + entries["span"],
            "at": start + entries["at"],
            "gram": pa.array(gram.view(np.int64), mask=like_last),
        }
        table = pa.table({k: pa.array(v) if isinstance(v, np.ndarray) else v for k, v in columns.items()})
        return table.filter(pa.array(keep))

    cut_up = docs.mapInArrow(cut, "block int, docs binary, entries binary, n long")
    return cut_up.groupBy("block").applyInArrow(compare, "row long, start long, last long, at long, gram long")


def longest_previous(places: list[int], common: list[int]) -> list[int]:
    """Each suffix's longest match with one at a smaller place.

    Suffixes come in suffix order; ``common[i]`` is what suffix ``i`` has in
    common with the one before it. The nearest smaller places on either side
    hold the longest match.
    """
    longest = [0] * len(places)
    waiting: list[tuple[int, int, int]] = []
    for i, place in enumerate(places):
        match = common[i]
        while waiting and waiting[-1][0] > place:
            _, k, before = waiting.pop()
            longest[k] = max(before, match)
            match = min(match, before)
        waiting.append((place, i, match if waiting else 0))
    for _, k, before in waiting:
        longest[k] = before
    return longest


def repeats_in_suffix_order(snippets: list[bytes], place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each string of STRING bytes in the snippets: its snippet, and whether it repeats an earlier one.

    ``place`` ranks the snippets' first strings in the corpus.
    """
    sizes = np.array([len(s) - STRING + 1 for s in snippets])
    owner = np.repeat(np.arange(len(snippets)), sizes)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    first = np.repeat(np.cumsum(sizes + STRING - 1) - (sizes + STRING - 1), sizes) + inside
    joined = np.frombuffer(b"".join(snippets), np.uint8)
    strings = np.zeros((len(first), 104), np.uint8)
    strings[:, :STRING] = joined[first[:, None] + np.arange(STRING)]
    words = strings.view(">u8").astype(np.uint64)
    order = np.lexsort(tuple(words[:, k] for k in reversed(range(words.shape[1]))))
    rank = np.empty(len(order), np.int64)
    rank[np.lexsort((inside, place[owner]))] = np.arange(len(order))
    strings = strings[order]
    differ = strings[1:] != strings[:-1]
    common = np.where(differ.any(1), differ.argmax(1), STRING)
    found = longest_previous(rank[order].tolist(), [0, *common.tolist()])
    repeats = np.empty(len(order), bool)
    repeats[order] = np.array(found) >= STRING
    return owner, repeats


def edge_repeats(marked: DataFrame, blocks: int) -> DataFrame:
    """``row``, ``start``, ``end`` of the strings around unsettled anchors that repeat earlier ones."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, PART, "bytes"):
            for r in batch.to_pylist():
                marks = [m for m in r["marks"] if m["gram"] is not None]
                yield pa.RecordBatch.from_pydict(
                    {
                        "block": pa.array([m["gram"] % blocks for m in marks], pa.int32()),
                        "doc_id": pa.array([r["doc_id"]] * len(marks), pa.int64()),
                        "row": pa.array([r["row"]] * len(marks), pa.int64()),
                        "start": pa.array([m["start"] for m in marks], pa.int64()),
                        "snippet": pa.array([r["bytes"][m["start"] : m["last"] + STRING] for m in marks], pa.binary()),
                    }
                )

    def compare(block: pa.Table) -> pa.Table:
        named = pc.is_valid(block["doc_id"]).to_numpy(zero_copy_only=False)
        doc_id = pc.fill_null(block["doc_id"], 0).to_numpy()
        row, start = block["row"].to_numpy(), block["start"].to_numpy()
        order = np.lexsort((start, row, doc_id, named))
        row, start = row[order], start[order]
        # The anchors of a text do not overlap in the strings they stand for,
        # so the order of snippets is the order of their strings.
        owner, repeats = repeats_in_suffix_order(block["snippet"].take(pa.array(order)).to_pylist(), np.arange(len(order)))
        inside = np.arange(len(owner)) - np.searchsorted(owner, owner)
        owner, begin = owner[repeats], (start[owner] + inside)[repeats]
        new = np.concatenate([[True], (owner[1:] != owner[:-1]) | (begin[1:] != begin[:-1] + 1)]) if len(owner) else np.zeros(0, bool)
        last = np.append(new[1:], True) if len(owner) else new
        return pa.table({"row": row[owner[new]], "start": begin[new], "end": begin[last] + STRING})

    schema = "block int, doc_id long, row long, start long, snippet binary"
    snippets = marked.where(F.exists("marks", lambda m: m["gram"].isNotNull())).select("row", "doc_id", "bytes", "marks").mapInArrow(cut, schema)
    return snippets.groupBy("block").applyInArrow(compare, "row long, start long, end long")


def without_repeats(docs: DataFrame, blocks: int | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept``.

    Earlier means a smaller doc_id (null first), then an earlier row, then an
    earlier place in the text. ``kept`` has the bytes that stay, where some
    went; removed runs may split a character. Null texts count as empty.
    """
    least = blocks or 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row", F.monotonically_increasing_id())
    rows = stored(rows, "passage-texts")
    # A task holds one block at a time, so the number of blocks grows with the corpus.
    n_bytes = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    found = stored(repeated_anchors(rows, max(least, n_bytes // BLOCK_BYTES)), "passage-anchors")
    n_edges = found.where("gram is not null").count()
    marks = found.groupBy("row").agg(F.collect_list(F.struct("start", "last", "at", "gram")).alias("marks"))
    joined = rows.join(marks, "row", "left")
    whole = F.col("marks").isNull()
    joined = joined.select(
        "row",
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.when(whole, F.sha2("text", 256)).alias("kept_sha256"),
        F.when(~whole, F.col("text").cast("binary")).alias("bytes"),
        "marks",
    )
    joined = stored(joined, "passage-marks")
    marked = joined.where("marks is not null")
    edges = stored(edge_repeats(marked, max(least, n_edges // BLOCK_EDGES)), "passage-edges").groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("edges"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, PART, "bytes"):
            out = []
            for r in batch.to_pylist():
                steps = np.zeros(len(r["bytes"]) + 1, np.int64)
                spans = [(m["start"], m["last"] + STRING) for m in r["marks"] if m["gram"] is None]
                spans += [(e["start"], e["end"]) for e in r["edges"] or []]
                if spans:
                    np.add.at(steps, [a for a, _ in spans], 1)
                    np.add.at(steps, [b for _, b in spans], -1)
                gone = np.cumsum(steps[:-1]) > 0
                kept = np.frombuffer(r["bytes"], np.uint8)[~gone].tobytes()
                runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                out.append((r["doc_id"], r["n_bytes"], int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept))
            kinds = (*[pa.int64()] * 4, pa.string(), pa.binary())
            columns = zip(*out) if out else [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    cut = marked.select("row", "doc_id", "n_bytes", "bytes", "marks").join(edges, "row", "left").mapInArrow(finish, schema)
    none = F.lit(0).cast("long")
    intact = joined.where("marks is null").select("doc_id", "n_bytes", none.alias("n_removed"), none.alias("n_spans"), "kept_sha256", F.lit(None).cast("binary").alias("kept"))
    return intact.unionByName(cut)
