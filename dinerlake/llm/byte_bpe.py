"""Byte-level BPE: texts to token ids and back.

A token can only span two neighbouring bytes that stand side by side inside
some entry of the vocabulary. Every other pair marks a certain cut: no merge
crosses it, so the pieces between cuts are encoded on their own and their ids
put in a row. Pieces are short and repeat, so each distinct one is encoded
once per worker, however long or common the texts are.

The tokenizer also splits texts by a pattern, whose matches depend on what
follows. Only cuts that leave those matches as they are count: before white
space, and between ASCII letters, digits and signs.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dinerlake.llm.tokens import slices

KNOWN_PIECES = 150_000
AT_ONCE = 5_000  # the library keeps far more than the ids of what it encodes in one call
SLICE_BYTES = 1_500_000
WHITE = b"\t\n\x0b\x0c\r "
_codecs: dict[int, "ByteBpe"] = {}


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary.

    Printable bytes stand for themselves, the others for the code points
    from 256 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def _vocabulary(definition: dict) -> dict[int, bytes]:
    """The bytes that each id stands for, added tokens included."""
    letters = _byte_letters()
    names = dict(map(reversed, definition["model"]["vocab"].items()))
    names |= {t["id"]: t["content"] for t in definition["added_tokens"]}
    return {
        i: bytes(map(letters.__getitem__, name)) if letters.keys() >= set(name) else name.encode()
        for i, name in names.items()
    }


def _check(definition: dict) -> None:
    split = definition["pre_tokenizer"] or {}
    plain = split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
    loose = any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in definition["added_tokens"])
    if definition["normalizer"] or not plain or loose:
        raise ValueError("only byte-level BPE files without normaliser and prefix space are supported")


def certain_cuts(tokens: list[bytes]) -> np.ndarray:
    """Whether a text may be cut between two bytes, as a table of 256 by 256."""
    inside = np.zeros((256, 256), bool)
    for token in tokens:
        values = np.frombuffer(token, np.uint8)
        inside[values[:-1], values[1:]] = True
    kind = np.zeros(256, np.int8)  # 0: white space and bytes that are not ASCII
    for b in set(range(128)) - set(WHITE):
        kind[b] = 1 if chr(b).isalpha() else 2 if chr(b).isdigit() else 3
    free = (kind[:, None] != kind) & (kind[:, None] > 0) & (kind > 0)
    free[ord("'")] = False  # it may begin a short form, such as 's
    free[:, list(WHITE)] = True
    return free & ~inside


class ByteBpe:
    """Encodes and decodes arrays of texts; keeps the ids of recent pieces."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        parsed = json.loads(definition)
        _check(parsed)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = _vocabulary(parsed)
        self.cuts = certain_cuts(list(vocabulary.values()))
        self.widths = np.zeros(max(vocabulary) + 1, np.int64)
        for i, token in vocabulary.items():
            self.widths[i] = len(token)
        self.firsts = np.cumsum(self.widths) - self.widths
        self.bytes = np.frombuffer(b"".join(vocabulary[i] for i in sorted(vocabulary)), np.uint8)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.sizes, self.pool = np.zeros(0, np.int64), np.zeros(0, "<u4")

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces and add them to the known ones."""
        sizes, pool = [self.sizes], [self.pool]
        for at in range(0, len(pieces), AT_ONCE):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces[at : at + AT_ONCE], add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
            pool.append(np.fromiter((i for piece in found for i in piece), "<u4", int(sizes[-1].sum())))
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.sizes, self.pool = np.concatenate(sizes), np.concatenate(pool)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and each text's offset among them (one more than texts)."""
        texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
        ends = ends - ends[0]
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = self.cuts[data[:-1], data[1:]]
        cut[ends] = True
        places = np.flatnonzero(cut)
        pieces = pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(data))
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > KNOWN_PIECES:
            self.forget()
        self.learn([p for p in distinct if p not in self.known])
        row = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        row = row[coded.indices.to_numpy(zero_copy_only=False)]
        ids, bounds = _gathered(self.pool, (np.cumsum(self.sizes) - self.sizes)[row], self.sizes[row])
        return ids, bounds[np.searchsorted(places, ends)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The texts whose ids lie between the bounds; bytes that are no UTF-8 become U+FFFD."""
        data, ends = _gathered(self.bytes, self.firsts[ids], self.widths[ids])
        ends = ends[bounds]
        raw = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)])
        try:
            return raw.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.decode("utf-8", "replace") for t in raw.to_pylist()], pa.string())


def _gathered(pool: np.ndarray, firsts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``pool`` in a row, and where each begins (and the last ends)."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    at = np.repeat(firsts - ends[:-1], sizes)
    at += np.arange(len(at))
    return pool[at], ends


class SharedByteBpe:
    """A tokenizer file sent once to every executor."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        with open(path or default_tokenizer(), encoding="utf-8") as f:
            definition = f.read()
        _check(json.loads(definition))
        self.definition = spark.sparkContext.broadcast(definition)

    def codec(self) -> ByteBpe:
        """The worker's codec, made once per Python process."""
        key = hash(self.definition.value)
        if key not in _codecs:
            _codecs[key] = ByteBpe(self.definition.value)
        return _codecs[key]


def encode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``tokens`` of each text, one row per document.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers, the
    form that ``numpy.frombuffer`` reads. A null text counts as empty and has
    no tokens; the name of a special token inside a text is that token. No
    documents give no rows; other columns are left out.
    """
    shared = SharedByteBpe(docs.sparkSession, tokenizer)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SLICE_BYTES):
            ids, bounds = shared.codec().encode(batch.column("text"))
            ends = pa.py_buffer((bounds * 4).astype(np.int32))
            tokens = pa.Array.from_buffers(pa.binary(), len(batch), [None, ends, pa.py_buffer(ids)])
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id").cast(pa.int64()), "n_tokens": np.diff(bounds), "tokens": tokens}
            )

    return docs.select("doc_id", "text").mapInArrow(convert, "doc_id long, n_tokens long, tokens binary")


def decode(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The rows that ``encode`` returned, with their ids turned back into a column ``text``.

    Null ids give an empty text. Other columns are kept; one called ``text``
    is replaced.
    """
    shared = SharedByteBpe(encoded.sparkSession, tokenizer)
    rows = encoded.drop("text")

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SLICE_BYTES, "tokens"):
            tokens = pa.concat_arrays([pc.fill_null(batch.column("tokens"), b"").cast(pa.large_binary())])
            ends = np.frombuffer(tokens.buffers()[1], np.int64)[tokens.offset : tokens.offset + len(tokens) + 1]
            ids = np.frombuffer(tokens.buffers()[2] or b"", "<u4", (ends[-1] - ends[0]) // 4, ends[0])
            text = shared.codec().decode(ids, (ends - ends[0]) // 4)
            yield pa.RecordBatch.from_arrays([*batch.columns, text], [*batch.schema.names, "text"])

    return rows.mapInArrow(convert, T.StructType([*rows.schema.fields, T.StructField("text", T.StringType())]))
