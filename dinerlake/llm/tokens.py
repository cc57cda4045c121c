"""Token ids of whole texts from a public tokenizer file.

The supported tokenizers never join text across white space, so a text's ids
are the ids of its words one after the other. Every distinct word of a batch
is encoded once and the ids are gathered with numpy, which is many times
faster than encoding running text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

CACHED_WORDS = 1_000_000
SLICE_BYTES = 4_000_000
_encoders: dict[int, "WordEncoder"] = {}


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Encodes arrays of texts; keeps the ids of recent words."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.lowers = "Lowercase" in str(json.loads(definition).get("normalizer"))
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.sizes, self.pool = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def learn(self, words: list[str]) -> None:
        """Encode words and add them to the known ones.

        Many words go into one text, as a call for each word costs more than
        encoding it; the ids' character offsets tell whose they are.
        """
        sizes, pool = [self.sizes], [self.pool]
        for at in range(0, len(words), 500):
            part = words[at : at + 500]
            found = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            ends = np.cumsum(np.fromiter(map(len, part), np.int64, len(part)) + 1)
            starts = np.fromiter((a for a, _ in found.offsets), np.int64, len(found))
            sizes.append(np.bincount(np.searchsorted(ends, starts, "right"), minlength=len(part)))
            pool.append(np.array(found.ids, np.uint32))
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.sizes, self.pool = np.concatenate(sizes), np.concatenate(pool)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and each text's offset among them (one more than texts)."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        row = coded.indices.to_numpy(zero_copy_only=False)
        if self.lowers:  # fewer distinct words, which the tokenizer lowers anyway
            lowered = pc.ascii_lower(coded.dictionary).dictionary_encode()
            coded, row = lowered, lowered.indices.to_numpy(zero_copy_only=False)[row]
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > CACHED_WORDS:
            self.forget()
        self.learn([w for w in distinct if w not in self.known])
        row = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[row]
        sizes, first = self.sizes[row], (np.cumsum(self.sizes) - self.sizes)[row]
        ends = np.cumsum(sizes)
        gathered = np.repeat(first - (ends - sizes), sizes)
        gathered += np.arange(len(gathered))
        bounds = np.concatenate([[0], ends])[words.offsets.to_numpy() - words.offsets[0].as_py()]
        return self.pool[gathered], bounds


class SharedTokenizer:
    """A tokenizer definition sent once to every executor."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        with open(path or default_tokenizer(), encoding="utf-8") as f:
            definition = f.read()
        model = json.loads(definition)
        added = [t["id"] for t in model.get("added_tokens", [])]
        self.vocabulary = 1 + max(chain(model["model"]["vocab"].values(), added))
        self.definition = spark.sparkContext.broadcast(definition)

    def encoder(self) -> WordEncoder:
        """The worker's encoder, made once per Python process."""
        key = hash(self.definition.value)
        if key not in _encoders:
            _encoders[key] = WordEncoder(self.definition.value)
        return _encoders[key]


def repeats_last(*columns: np.ndarray) -> np.ndarray:
    """Whether each place of sorted columns equals the place before it."""
    same = np.ones(max(len(columns[0]) - 1, 0), bool)
    for c in columns:
        same &= c[1:] == c[:-1]
    return np.concatenate([[False], same])[: len(columns[0])]


def repeats_neighbour(column: np.ndarray) -> np.ndarray:
    """Whether each place of a sorted column equals the one before or after it."""
    last = repeats_last(column)
    return last | np.append(last[1:], False)[: len(last)]


def slices(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds a bounded size of text, or one row."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(size, dtype=np.int64) - size) // limit
        cuts = [*np.flatnonzero(np.diff(part, prepend=-1)), len(size)]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
