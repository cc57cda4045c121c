"""Token files: one wavelet matrix per shard of a tokenised corpus.

A shard holds consecutive whole documents. Its ids are stored as bit planes
from the highest bit down; each plane is followed by a stable partition of
the ids into those with a 0 and those with a 1. With a directory of counted
ones, a reader finds the id at a place, counts a token in a range and finds
its occurrences without expanding the shard. Shards are rows of compressed
Parquet files, so any store that Spark reads can hold them.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinerlake.llm.tokens import SharedTokenizer, slices
from dinerlake.sources.tables import shared_folder

BLOCK = 512
SHARD_TOKENS = 1 << 21
SHARDS = (
    "part int, shard int, n_tokens long, bits int, zeros binary, planes binary, ranks binary, "
    "doc_ids array<long>, lengths array<long>"
)


class WaveletMatrix:
    """Ids below ``2**bits`` with access, rank, count and select."""

    def __init__(self, size: int, bits: int, zeros: np.ndarray, planes: np.ndarray, ranks: np.ndarray):
        self.size, self.bits, self.zeros, self.planes, self.ranks = size, bits, zeros, planes, ranks

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> "WaveletMatrix":
        size, now = len(ids), ids.astype(np.uint16 if bits <= 16 else np.uint32)
        width = -(-size // BLOCK) * BLOCK // 8
        planes, zeros = np.zeros((bits, width), np.uint8), np.zeros(bits, np.int64)
        for level in range(bits):
            one = (now & now.dtype.type(1 << (bits - 1 - level))) != 0
            packed = np.packbits(one)
            planes[level, : len(packed)] = packed
            now = np.concatenate([now[~one], now[one]])
            zeros[level] = size - np.count_nonzero(one)
        ones = np.bitwise_count(planes.view(np.uint64)).reshape(bits, -1, BLOCK // 64).sum(2, dtype=np.uint32)
        return cls(size, bits, zeros, planes, np.cumsum(ones, 1, dtype=np.uint32) - ones)

    def plane(self, level: int) -> np.ndarray:
        return np.unpackbits(self.planes[level], count=self.size).view(bool)

    def tokens(self) -> np.ndarray:
        """All ids in order."""
        now = np.zeros(self.size, np.uint16 if self.bits <= 16 else np.uint32)
        for level in reversed(range(self.bits)):
            one, above = self.plane(level), np.empty_like(now)
            above[~one] = now[: self.zeros[level]]
            above[one] = now[self.zeros[level] :] | now.dtype.type(1 << (self.bits - 1 - level))
            now = above
        return now

    def ones_before(self, level: int, at: int) -> int:
        """Ones of a plane before a place, from the directory and one block."""
        block = min(at // BLOCK, self.ranks.shape[1] - 1) if self.size else 0
        if not self.size:
            return 0
        rest = np.unpackbits(self.planes[level, block * BLOCK // 8 : -(-at // 8)], count=at - block * BLOCK)
        return int(self.ranks[level, block]) + int(rest.sum())

    def access(self, at: int) -> int:
        """The id at a place."""
        value = 0
        for level in range(self.bits):
            one = self.planes[level, at // 8] >> (7 - at % 8) & 1
            ones = self.ones_before(level, at)
            at = int(self.zeros[level]) + ones if one else at - ones
            value = value << 1 | int(one)
        return value

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        for level in range(self.bits):
            a, b = self.ones_before(level, start), self.ones_before(level, end)
            if token >> (self.bits - 1 - level) & 1:
                start, end = int(self.zeros[level]) + a, int(self.zeros[level]) + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, start: int, end: int) -> int:
        """Occurrences of a token between two places."""
        a, b = self._range(token, start, end)
        return b - a

    def select(self, token: int, k: int) -> int:
        """The place of a token's occurrence ``k`` (from 0); -1 if there are fewer."""
        a, b = self._range(token, 0, self.size)
        if k >= b - a:
            return -1
        at = a + k
        for level in reversed(range(self.bits)):
            one = bool(token >> (self.bits - 1 - level) & 1)
            wanted = at - int(self.zeros[level]) if one else at
            low, high = 0, self.size  # the place before which wanted + 1 such bits lie
            while low < high:
                middle = (low + high) // 2
                ones = self.ones_before(level, middle + 1)
                low, high = (low, middle) if (ones if one else middle + 1 - ones) > wanted else (middle + 1, high)
            at = low
        return at

    def columns(self) -> dict:
        return {
            "n_tokens": self.size,
            "bits": self.bits,
            "zeros": self.zeros.tobytes(),
            "planes": self.planes.tobytes(),
            "ranks": self.ranks.tobytes(),
        }

    @classmethod
    def from_columns(cls, row: dict) -> "WaveletMatrix":
        bits = row["bits"]
        planes = np.frombuffer(row["planes"], np.uint8).reshape(bits, -1)
        ranks = np.frombuffer(row["ranks"], np.uint32).reshape(bits, -1)
        return cls(row["n_tokens"], bits, np.frombuffer(row["zeros"], np.int64), planes, ranks)


def write_token_files(
    docs: DataFrame, path: str, end_id: int = 2, shard_tokens: int = SHARD_TOKENS, tokenizer: str | None = None
) -> None:
    """Write every document's ids and the end id, in ascending doc_id order.

    A shard closes at the first document end past ``shard_tokens``. A null
    text counts as empty; null ids come first; repeated ids stay together.
    """
    shared = SharedTokenizer(docs.sparkSession, tokenizer)
    bits = max(shared.vocabulary - 1, end_id).bit_length()
    schema = pa.schema(
        [("part", pa.int32()), ("shard", pa.int32()), ("n_tokens", pa.int64()), ("bits", pa.int32())]
        + [(c, pa.binary()) for c in ("zeros", "planes", "ranks")]
        + [(c, pa.list_(pa.int64())) for c in ("doc_ids", "lengths")]
    )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, shard = shared.encoder(), TaskContext.get().partitionId(), 0
        held: list[np.ndarray] = []
        doc_ids: list = []
        lengths: list[int] = []
        size = 0

        def close() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(held), bits)
            row = {"part": part, "shard": shard, "doc_ids": doc_ids, "lengths": lengths} | matrix.columns()
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in slices(batches):
            ids, bounds = encoder.encode(batch.column("text"))
            ids = np.insert(ids, bounds[1:], end_id)
            ends = bounds[1:] + np.arange(1, len(bounds))
            known, at, first = batch.column("doc_id").to_pylist(), 0, 0
            while at < len(ends):
                last = min(int(np.searchsorted(ends, first + shard_tokens - size)), len(ends) - 1)
                own = np.diff(ends[at : last + 1], prepend=first)
                held.append(ids[first : ends[last]].astype(np.uint16 if bits <= 16 else np.uint32))
                doc_ids += known[at : last + 1]
                lengths += own.tolist()
                size, at, first = size + int(own.sum()), last + 1, int(ends[last])
                if size >= shard_tokens:
                    yield close()
                    held, doc_ids, lengths, size, shard = [], [], [], 0, shard + 1
        if held:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(build, SHARDS).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The shards of a corpus, one row each."""
    return spark.read.schema(SHARDS).parquet(path)


def shard_starts(shards: DataFrame) -> DataFrame:
    """``part``, ``shard`` and ``first``, the ids of the corpus before each shard."""
    sizes = shards.select("part", "shard", "n_tokens")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("_size"))
    parts = parts.select("part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_part_first"))
    inside = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("_part_first") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))
    return sizes.join(parts, "part").select("part", "shard", first.alias("first"))


def document_digests(shards: DataFrame) -> DataFrame:
    """Each document's place, length and checksum, decoded from its shard."""
    names = ("doc_id", "start", "n_tokens", "ids_crc32")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = WaveletMatrix.from_columns(row).tokens().astype("<u4")
                sizes = np.array(row["lengths"], np.int64)
                starts = np.cumsum(sizes) - sizes
                sums = [zlib.crc32(ids[a : a + n]) for a, n in zip(starts.tolist(), sizes.tolist())]
                place = [np.full(len(sizes), row[c], np.int32) for c in ("part", "shard")]
                columns = [pa.array(c, pa.int64()) for c in (row["doc_ids"], starts, sizes, sums)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, place), *columns], names=["part", "shard", *names])

    inside = shards.mapInArrow(decode, "part int, shard int, " + ", ".join(f"{n} long" for n in names))
    placed = inside.join(shard_starts(shards), ["part", "shard"])
    return placed.select("doc_id", (F.col("start") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")


def token_files_round_trip(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write a corpus to fresh token files and read every document back."""
    path = f"{shared_folder(docs.sparkSession)}/corpus/tokens-{uuid.uuid4().hex}"
    write_token_files(docs, path, tokenizer=tokenizer)
    return document_digests(read_token_files(docs.sparkSession, path))
