"""Best-fit packing of tokenised documents into sequences of bounded length.

Pieces are dealt to groups of bounded size, and each group is packed by
best-fit decreasing. Dual feasible functions give a lower bound on the
sequences that a group needs. A group that meets its bound is settled; the
sequences with room in the other groups are opened, their pieces exchanged
between groups, and packed again, until that saves nothing.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlake.llm.storage import stored
from dinerlake.llm.tokens import SharedTokenizer, slices

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, capacity: int = 4096, end_id: int = 1, tokenizer: str | None = None) -> DataFrame:
    """Each document's ids and the end id, cut only where longer than ``capacity``.

    A null text counts as empty and still yields its end id.
    """
    shared = SharedTokenizer(docs.sparkSession, tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.encoder()
        for batch in slices(batches):
            ids, bounds = encoder.encode(batch.column("text"))
            out: list[tuple] = []
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), bounds.tolist(), bounds[1:].tolist()):
                own = np.append(ids[a:b], end_id).astype("<u4")
                for k, at in enumerate(range(0, len(own), capacity)):
                    part = own[at : at + capacity]
                    out.append((doc, k, at, len(part), zlib.crc32(part.tobytes())))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ("doc_id", "piece", "start", "length", "ids_crc32")
            columns = zip(*out) if out else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that hold pieces of these lengths.

    Each dual feasible function maps lengths so that whatever fits into one
    sequence still does; the mapped total over the capacity is then a bound.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    best = -(-int(count @ size) // capacity)
    for small in np.unique(np.linspace(1, capacity // 2, 64, dtype=int)) if capacity > 1 else []:
        mapped = np.where(size > capacity - small, capacity, np.where(size < small, 0, size))
        best = max(best, -(-int(count @ mapped) // capacity))
    for k in range(1, 33):
        scaled = (k + 1) * size
        mapped = np.where(scaled % capacity == 0, k * size, scaled // capacity * capacity)
        best = max(best, -(-int(count @ mapped) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, longest first into the tightest room."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    free, used = 0, 0  # free has bit r set while some sequence has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = free >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = rooms[room].pop()
            if not rooms[room]:
                free ^= 1 << room
        else:
            at, room, used = used, capacity, used + 1
        sequence[i], offset[i] = at, capacity - room
        if room > size:
            rooms[room - size].append(at)
            free |= 1 << (room - size)
    return sequence, offset


def pack_best_fit(pieces: DataFrame, capacity: int = 4096, group_rows: int = 100_000) -> DataFrame:
    """Place pieces (any columns, with ``length`` from 1 to ``capacity``) in sequences.

    Adds ``sequence_id`` and ``offset``. Only rows of counted size travel, so
    ``group_rows`` bounds what one task holds. An empty table gives an empty
    result.
    """
    columns = pieces.columns
    schema = pieces.withColumns(
        {"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long"), "_open": F.lit(True)}
    ).schema
    open_pieces = stored(pieces, "pieces")
    settled, last, step = [], None, 0
    while True:
        rows = open_pieces.count()
        groups = max(1, -(-rows // group_rows))

        def pack(pdf: pd.DataFrame) -> pd.DataFrame:
            lengths = pdf["length"].to_numpy(np.int64)
            sequence, offset = best_fit_decreasing(lengths, capacity)
            filled = np.bincount(sequence, lengths)
            gap = len(filled) > fewest_sequences(lengths, capacity)
            first = (step << 56) + (int(pdf["_group"].iat[0]) << 24)
            out = pdf[columns].assign(sequence_id=first + sequence, offset=offset)
            # A group that meets its bound still offers its emptiest sequence.
            offered = gap | (filled[sequence] == filled.min())
            return out.assign(_open=offered & (filled[sequence] < capacity))

        # Another deal in each step brings together pieces that have not met.
        row = F.struct(*columns)
        dealt = open_pieces.withColumn("_group", F.pmod(F.xxhash64(F.lit(step), row), F.lit(groups)))
        packed = stored(dealt.groupBy("_group").applyInPandas(pack, schema), "packed")
        sequences = packed.where("_open").where("offset = 0").count()
        if groups == 1 or sequences == 0 or (last is not None and sequences >= last):
            settled.append(packed.drop("_open"))
            return reduce(DataFrame.unionByName, settled)
        settled.append(packed.where("not _open").drop("_open"))
        open_pieces, last, step = packed.where("_open").select(*columns), sequences, step + 1
