"""Language-model scores of whole texts.

The model is log-bilinear: a vector of an earlier token, times a matrix,
times a vector of the next token, plus the next token's bias, gives a score;
its softmax over all classes is the chance of the next class. Each of the
``CONTEXT`` tokens before gives such a chance, and their weighted mean counts.
The most frequent words are classes of their own. All others share classes by
their last letters, which keeps the sums over all words short.

Every word seen ``LEAST_COUNT`` times in training has two vectors of its own,
so their number grows with the corpus: one says how the classes after the word
differ from those after its class, the other how its chance within its class
depends on the class before. They are fitted block by block to the pairs of
words and classes in all training documents. Rarer words go by their class and
count. The chances of all words, unseen ones included, add up to one.

Words travel as hashes: each slice of documents asks for the counts of its
distinct words, block by block, and gets them back in the same order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlake.llm.storage import stored
from dinerlake.llm.tokens import slices

WORDS, ENDINGS = 447, 64
CLASSES = WORDS + ENDINGS + 1  # and the end of a text
END = CLASSES - 1
CONTEXT, SIZE, LEAST_COUNT = 3, 16, 5
CODES = (CONTEXT + 1) * CLASSES  # classes after a word, by distance, and the class before it
FOLDS, HELD_OUT = 5, 1
BLOCK_SLICES = 4  # a block of words takes about as much memory as so many slices
SLICES = "slice long, doc_ids array<long>, held binary, bounds binary, tokens binary, words binary, endings binary"


def is_held_out(doc_id: int | None) -> bool:
    """Whether a document is left out of training; a null id counts as empty text."""
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % FOLDS == HELD_OUT


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one at a time, as each may hold a slice of documents."""
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


def _hashes(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def word_slices(docs: DataFrame) -> DataFrame:
    """Slices of documents as numbered distinct words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for k, batch in enumerate(slices(batches, limit=10_000_000)):
            if not batch.num_rows:
                continue
            lists = pc.ascii_split_whitespace(pc.fill_null(batch.column("text"), "").cast(pa.large_string()))
            coded = lists.flatten().dictionary_encode()
            lowered = pc.ascii_lower(coded.dictionary).dictionary_encode()
            word = lowered.indices.to_numpy(zero_copy_only=False)[coded.indices.to_numpy(zero_copy_only=False)]
            empty = pc.equal(lowered.dictionary, "").to_numpy(zero_copy_only=False)
            keep = ~empty[word]
            bounds = np.concatenate([[0], np.cumsum(keep)])[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
            last = pc.utf8_slice_codeunits(pc.utf8_rtrim(lowered.dictionary, ".,;:!?"), -2, 2**31 - 1).dictionary_encode()
            ending = (_hashes(last.dictionary) % ENDINGS).astype(np.uint8)[last.indices.to_numpy(zero_copy_only=False)]
            doc_ids = batch.column("doc_id").to_pylist()
            row = {
                "slice": [first + k],
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "held": [np.array([*map(is_held_out, doc_ids)]).tobytes()],
                "bounds": [bounds.astype(np.int64).tobytes()],
                "tokens": [word[keep].astype(np.uint32).tobytes()],
                "words": [_hashes(lowered.dictionary).tobytes()],
                "endings": [ending.tobytes()],
            }
            yield pa.RecordBatch.from_pydict(row)

    return docs.select("doc_id", "text").mapInArrow(cut, SLICES)


def _trained(row: dict) -> np.ndarray:
    """Which tokens of a slice belong to training documents."""
    sizes = np.diff(np.frombuffer(row["bounds"], np.int64))
    return np.repeat(~np.frombuffer(row["held"], bool), sizes)


def word_counts(texts: DataFrame, blocks: int) -> DataFrame:
    """Corpus counts of each slice's words, and a summary of each block of words.

    For a slice: ``slice``, ``block`` and ``counts``, in the order of the
    slice's words of that block. For a block, with a null slice: its most
    frequent words, ``top``, and the ``counts`` and ``kinds`` of words by ending.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words, endings = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["endings"], np.uint8)
            own = np.bincount(np.frombuffer(row["tokens"], np.uint32)[_trained(row)], minlength=len(words)).astype(np.uint32)
            block = words % np.uint64(blocks)
            order = np.argsort(block, kind="stable")
            cuts = np.searchsorted(block[order], np.arange(blocks + 1, dtype=np.uint64)).tolist()
            out = [(k, row["slice"], *(x[order[a:b]].tobytes() for x in (words, own, endings))) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            kinds = (pa.int32(), pa.int64(), *[pa.binary()] * 3)
            columns = zip(*out) if out else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["block", "slice", "words", "own", "endings"])

    top = pa.list_(pa.struct([("word", pa.int64()), ("n", pa.int64()), ("ending", pa.int32())]))
    schema = pa.schema([("slice", pa.int64()), ("block", pa.int32()), ("counts", pa.binary()), ("kinds", pa.binary()), ("top", top)])

    def answer(block: pa.Table) -> pa.Table:
        rows = block.to_pylist()
        words, own, endings = (np.concatenate([np.frombuffer(r[c], t) for r in rows]) for c, t in (("words", np.uint64), ("own", np.uint32), ("endings", np.uint8)))
        distinct, first, at = np.unique(words, return_index=True, return_inverse=True)
        total = np.bincount(at, own, len(distinct)).astype(np.int64)
        ends = np.cumsum([len(r["words"]) // 8 for r in rows])
        number = block["block"][0].as_py()
        out = [{"slice": r["slice"], "block": number, "counts": c.tobytes()} for r, c in zip(rows, np.split(total[at], ends[:-1]))]
        best = np.lexsort((distinct, -total))[:WORDS]
        ending = endings[first]
        summary = {
            "block": number,
            "counts": np.bincount(ending, total, ENDINGS).astype(np.int64).tobytes(),
            "kinds": np.bincount(ending, total > 0, ENDINGS).astype(np.int64).tobytes(),
            "top": [{"word": int(distinct[i].view(np.int64)), "n": int(total[i]), "ending": int(ending[i])} for i in best if total[i]],
        }
        return pa.Table.from_pylist([*out, summary], schema=schema)

    asked = texts.mapInArrow(ask, "block int, slice long, words binary, own binary, endings binary")
    spark_schema = "slice long, block int, counts binary, kinds binary, top array<struct<word:long,n:long,ending:int>>"
    return asked.groupBy("block").applyInArrow(answer, spark_schema)


class Vocabulary:
    """Word classes and the training counts that fix chances within them."""

    def __init__(self, summaries: DataFrame, n_documents: int):
        best = summaries.select(F.explode("top").alias("t")).select("t.*").orderBy(F.desc("n"), "word").limit(WORDS).collect()
        self.top = np.array([r["word"] for r in best], np.int64).view(np.uint64)
        self.order = np.argsort(self.top)

        def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((2, ENDINGS), np.int64)
            for row in _rows(batches):
                total += [np.frombuffer(row[c], np.int64) for c in ("counts", "kinds")]
            yield pa.RecordBatch.from_pydict({"ending": np.arange(ENDINGS, dtype=np.int32), "n": total[0], "kinds": total[1]})

        sums = summaries.select("counts", "kinds").mapInArrow(added, "ending int, n long, kinds long")
        sums = {r["ending"]: r for r in sums.groupBy("ending").agg(F.sum("n").alias("n"), F.sum("kinds").alias("kinds")).collect()}
        self.counts = np.array([sums[e]["n"] if e in sums else 0 for e in range(ENDINGS)], np.int64)
        self.kinds = np.array([sums[e]["kinds"] if e in sums else 0 for e in range(ENDINGS)], np.int64)
        self.n_tokens, self.n_words = int(self.counts.sum()) + n_documents, int(self.kinds.sum()) + (n_documents > 0)
        for r in best:  # words with a class of their own leave the shared one
            self.counts[r["ending"]] -= r["n"]
            self.kinds[r["ending"]] -= 1

    def classes(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        """The class of each word hash."""
        shared = WORDS + endings.astype(np.int64)
        if not len(self.top):
            return shared
        at = self.order[np.searchsorted(self.top[self.order], words).clip(max=len(self.top) - 1)]
        return np.where(self.top[at] == words, at, shared)


def _class_tokens(row: dict, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes of a slice's tokens with each text's end, and the ends' places."""
    bounds = np.frombuffer(row["bounds"], np.int64)
    tokens = np.insert(kind[np.frombuffer(row["tokens"], np.uint32)], bounds[1:], END)
    return tokens, bounds[1:] + np.arange(len(bounds) - 1)


def _earlier(ends: np.ndarray, distance: int) -> np.ndarray:
    """For each token the place so far before it, or -1, the last end, if its text starts later."""
    sizes = np.diff(ends, prepend=-1)
    places = np.arange(ends[-1] + 1)
    return np.where(places - np.repeat(ends - sizes + 1, sizes) >= distance, places - distance, -1)


def class_pairs(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often each class follows each in training text, by distance; ends stand before a text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CONTEXT, CLASSES * CLASSES), np.int64)
        for row in _rows(batches):
            kind = vocabulary.classes(np.frombuffer(row["words"], np.uint64), np.frombuffer(row["endings"], np.uint8))
            tokens, ends = _class_tokens(row, kind)
            used = np.repeat(~np.frombuffer(row["held"], bool), np.diff(ends, prepend=-1))
            for k in range(CONTEXT):
                total[k] += np.bincount((tokens[_earlier(ends, k + 1)] * CLASSES + tokens)[used], minlength=CLASSES * CLASSES)
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"pair": pair, "n": total.ravel()[pair]})

    counted = texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(CONTEXT * CLASSES * CLASSES)
    table[counted["pair"].to_numpy(np.int64)] = counted["n"]
    return table.reshape(CONTEXT, CLASSES, CLASSES)


def train_log_bilinear(pairs: np.ndarray, size: int = 32, noise: int = 20, steps: int = 400, rate: float = 0.03) -> np.ndarray:
    """Log10 chances of the next class (column) after each class (row).

    Noise-contrastive estimation: the model learns to tell the counted pairs
    from ``noise`` times as many in which the next class is drawn by frequency
    alone. Each step weighs all pairs by their expected number, so training
    needs no sampling and gives the same model each time.
    """
    n = len(pairs)
    random = np.random.default_rng(0)
    total = max(pairs.sum(), 1.0)
    frequency = (pairs.sum(0) + 0.5) / (pairs.sum() + 0.5 * n)
    before = pairs.sum(1, keepdims=True)
    scale = 1 / np.sqrt(np.maximum(before, 1) * total)  # rows of rare classes learn too
    true, false = pairs * scale, noise * before * frequency * scale
    offset = np.log(noise * frequency)
    values = {"context": random.normal(0, 0.1, (n, size)), "mix": np.eye(size), "next": random.normal(0, 0.1, (n, size)), "bias": np.log(frequency)}
    means = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in values.items()}
    for step in range(1, steps + 1):
        context, mix, following, bias = values.values()
        mixed = context @ mix
        real = 1 / (1 + np.exp(np.clip(offset - (mixed @ following.T + bias), -50, 50)))
        error = true * (1 - real) - false * real
        back = error @ following
        slopes = {"context": back @ mix.T, "mix": context.T @ back, "next": error.T @ mixed, "bias": error.sum(0)}
        for k, slope in slopes.items():
            first, second = means[k]
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            values[k] = values[k] + pace * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-12)
    scores = values["context"] @ values["mix"] @ values["next"].T + values["bias"]
    scores -= scores.max(1, keepdims=True)
    return (scores - np.log(np.exp(scores).sum(1, keepdims=True))) / np.log(10)


def distance_weights(texts: DataFrame, vocabulary: Vocabulary, chances: np.ndarray) -> np.ndarray:
    """How much the chance given by each distance counts, by expectation maximisation in each slice."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            kind = vocabulary.classes(np.frombuffer(row["words"], np.uint64), np.frombuffer(row["endings"], np.uint8))
            tokens, ends = _class_tokens(row, kind)
            used = np.repeat(~np.frombuffer(row["held"], bool), np.diff(ends, prepend=-1))
            each = np.stack([chances[k][tokens[_earlier(ends, k + 1)], tokens][used] for k in range(CONTEXT)])
            weights = np.full(CONTEXT, 1 / CONTEXT)
            for _ in range(10 if used.any() else 0):
                weights = weights * (each / (weights @ each)).mean(1)
            yield pa.RecordBatch.from_pydict({"distance": np.arange(CONTEXT, dtype=np.int32), "weight": weights * used.sum()})

    sums = texts.mapInArrow(weigh, "distance int, weight double").groupBy("distance").agg(F.sum("weight").alias("weight")).collect()
    weights = np.full(CONTEXT, 1e-9)
    for r in sums:
        weights[r["distance"]] += r["weight"]
    return weights / weights.sum()


def own_vectors(counts: np.ndarray, expected: np.ndarray, features: np.ndarray, noise: int = 20, steps: int = 8) -> np.ndarray:
    """A vector for each row whose products with ``features`` tell counted from expected pairs.

    The objective is that of ``train_log_bilinear``. With fixed features it has
    one optimum for each row, which Newton's method finds; rows that have got
    there, as far as the result's 16 bits tell, are left alone.
    """
    squares = (features[:, :, None] * features[:, None]).reshape(len(features), -1)
    values = np.zeros((len(counts), SIZE), np.float32)
    moving = np.arange(len(counts))
    for _ in range(steps):
        some, usual, at = counts[moving], noise * expected[moving], values[moving]
        real = 1 / (1 + noise * np.exp(-np.clip(at @ features.T, -20, 20)))
        slope = (some * (1 - real) - usual * real) @ features - at
        curve = (((some + usual) * real * (1 - real)) @ squares).reshape(-1, SIZE, SIZE) + np.eye(SIZE, dtype=np.float32)
        move = np.clip(np.linalg.solve(curve, slope[:, :, None])[:, :, 0], -1, 1)
        values[moving] = np.clip(at + move, -8, 8)
        moving = moving[np.abs(move).max(1) > 5e-4]
        if not len(moving):
            break
    return values.astype(np.float16)


def class_features(chances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of classes as the next one, by distance, and as the one before."""
    logs = np.log(np.concatenate(chances, axis=1))
    left, _, right = np.linalg.svd(logs - logs.mean(0), full_matrices=False)
    return (right[:SIZE].T * np.sqrt(CLASSES)).astype(np.float32), (left[:, :SIZE] * np.sqrt(CLASSES)).astype(np.float32)


def word_vectors(texts: DataFrame, vocabulary: Vocabulary, pairs: np.ndarray, chances: np.ndarray, blocks: int) -> DataFrame:
    """Each slice's words that have vectors of their own, ``at``, with these.

    ``after`` and ``before`` are the vectors, ``sums`` the sums of changed
    chances of the next class by distance. A row with a null slice tells in
    ``sums`` how a block changes the total of each shared class after each class.
    """
    after, before = class_features(chances)
    usual = (pairs[0] / np.maximum(pairs[0].sum(0), 1)).T.astype(np.float32)
    flat = np.concatenate(chances, axis=1).astype(np.float32)
    names = ("words", "at", "endings", "sizes", "code", "n")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words, endings = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["endings"], np.uint8)
            kind = vocabulary.classes(words, endings)
            tokens, ends = _class_tokens(row, kind)
            block = (words % np.uint64(blocks)).astype(np.int64)
            at = np.flatnonzero(kind >= WORDS)
            at = at[np.argsort(block[at], kind="stable")]
            rank = np.full(len(words), -1)
            rank[at] = np.arange(len(at))
            word = np.insert(rank[np.frombuffer(row["tokens"], np.uint32)], np.frombuffer(row["bounds"], np.int64)[1:], -1)
            used = np.repeat(~np.frombuffer(row["held"], bool), np.diff(ends, prepend=-1))
            found = []
            for k in range(CONTEXT + 1):  # one distance at a time; the last is the class before a word
                who, code = (word[_earlier(ends, k + 1)], tokens) if k < CONTEXT else (word, tokens[_earlier(ends, 1)])
                own = used & (who >= 0)
                found.append(np.unique(who[own] * CODES + k * CLASSES + code[own], return_counts=True))
            pair, n = map(np.concatenate, zip(*found))
            order = np.argsort(pair, kind="stable")
            pair, n = pair[order], n[order].astype(np.uint32)
            code, sizes = (pair % CODES).astype(np.uint16), np.bincount(pair // CODES, minlength=len(at))
            cuts = np.searchsorted(block[at], np.arange(blocks + 1))
            pair_cuts = np.concatenate([[0], np.cumsum(sizes)])[cuts]
            parts = [(x, cuts) for x in (words[at], at.astype(np.uint32), endings[at], sizes.astype(np.uint16))] + [(code, pair_cuts), (n, pair_cuts)]
            own = np.flatnonzero(np.diff(cuts)).tolist()
            columns = {c: pa.array([x[at_[b] : at_[b + 1]].tobytes() for b in own], pa.binary()) for c, (x, at_) in zip(names, parts)}
            yield pa.RecordBatch.from_pydict({"block": pa.array(own, pa.int32()), "slice": pa.array([row["slice"]] * len(own), pa.int64()), **columns})

    schema = pa.schema([("slice", pa.int64()), *[(c, pa.binary()) for c in ("at", "after", "before", "sums")]])

    def answer(block: pa.Table) -> pa.Table:
        rows = block.to_pylist()
        words, endings, sizes, code, n = (
            [np.frombuffer(r[c], kind) for r in rows] for c, kind in (("words", np.uint64), ("endings", np.uint8), ("sizes", np.uint16), ("code", np.uint16), ("n", np.uint32))
        )
        distinct, first, place = np.unique(np.concatenate(words), return_index=True, return_inverse=True)
        ending = np.concatenate(endings)[first]
        places = np.split(place, np.cumsum([len(w) for w in words])[:-1])
        pair_word = np.concatenate([np.repeat(p, s) for p, s in zip(places, sizes)])
        code, n = np.concatenate(code).astype(np.int64), np.concatenate(n)
        total = np.bincount(pair_word, n * (code >= CONTEXT * CLASSES), len(distinct))
        frequent = np.flatnonzero(total >= LEAST_COUNT)
        order = np.argsort(pair_word, kind="stable")
        pair_word, code, n = pair_word[order], code[order], n[order]
        vectors = [np.zeros((len(frequent), w), t) for w, t in ((SIZE, np.float16), (SIZE, np.float16), (CONTEXT, np.float32))]
        changed = np.zeros((ENDINGS, CLASSES))
        for start in range(0, len(frequent), 512):
            part = frequent[start : start + 512]
            a, b = np.searchsorted(pair_word, [part[0], part[-1] + 1])
            row = np.searchsorted(part, pair_word[a:b])
            own = part[row] == pair_word[a:b]
            counts = np.bincount((row * CODES + code[a:b])[own], n[a:b][own], len(part) * CODES).reshape(len(part), CODES).astype(np.float32)
            later, earlier = counts[:, : CONTEXT * CLASSES], counts[:, CONTEXT * CLASSES :]
            shared = WORDS + ending[part].astype(np.int64)
            sizes = np.repeat(later.reshape(-1, CONTEXT, CLASSES).sum(2), CLASSES, axis=1)
            one = own_vectors(later, sizes * flat[shared], after)
            two = own_vectors(earlier, earlier.sum(1, keepdims=True) * usual[shared], before)
            sums = (flat[shared] * np.exp(one.astype(np.float32) @ after.T)).reshape(-1, CONTEXT, CLASSES).sum(2)
            for all_, some in zip(vectors, (one, two, sums)):
                all_[start : start + 512] = some
            np.add.at(changed, ending[part], (total[part, None] + 0.5) * np.expm1(two.astype(np.float64) @ before.T))
        slot = np.full(len(distinct), -1)
        slot[frequent] = np.arange(len(frequent))
        out = [{"slice": None, "sums": changed.tobytes()}]
        for r, p in zip(rows, places):
            own = slot[p] >= 0
            values = [v[slot[p][own]].tobytes() for v in vectors]
            out.append({"slice": r["slice"], "at": np.frombuffer(r["at"], np.uint32)[own].tobytes(), **dict(zip(("after", "before", "sums"), values))})
        return pa.Table.from_pylist(out, schema=schema)

    asked = texts.mapInArrow(ask, "block int, slice long, " + ", ".join(f"{c} binary" for c in names))
    return asked.groupBy("block").applyInArrow(answer, "slice long, at binary, after binary, before binary, sums binary")


def class_totals(vectors: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """What the weights of all words of a shared class (row) add up to after each class (column)."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ENDINGS * CLASSES)
        for batch in batches:
            for sums in batch.column("sums").to_pylist():
                total += np.frombuffer(sums)
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    total = np.repeat(vocabulary.counts + 0.5 * (vocabulary.kinds + 1), CLASSES)
    for r in vectors.where("slice is null").select("sums").mapInArrow(added, "sums binary").toLocalIterator():
        total = total + np.frombuffer(r["sums"])
    return total.reshape(ENDINGS, CLASSES)


def _products(a: np.ndarray, i: np.ndarray, b: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Products of rows ``i`` of ``a`` with rows ``j`` of ``b``; row -1 of ``a`` is zero."""
    out = np.zeros(len(i))
    own = np.flatnonzero(i >= 0)
    for some in np.array_split(own, len(own) // 100_000 + 1):
        out[some] = np.einsum("nd,nd->n", a[i[some]].astype(np.float32), b[j[some]])
    return out


def score_documents(docs: DataFrame, blocks: int | None = None) -> DataFrame:
    """One row per document: log10 probability of its text, by the model and by word counts alone.

    Null and empty texts consist of their end. An empty table gives an empty
    result; without training documents all words are unseen.
    """
    texts = stored(word_slices(docs), "word-slices")
    # A task holds one block of words, so their number grows with the corpus.
    blocks = blocks or max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(texts.count() / BLOCK_SLICES))
    counts = stored(word_counts(texts, blocks), "word-counts")

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [int((~np.frombuffer(h, bool)).sum()) for h in batch.column("held").to_pylist()]})

    n_documents = texts.select("held").mapInArrow(trained, "n long").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    vocabulary = Vocabulary(counts.where("slice is null"), n_documents)
    pairs = class_pairs(texts, vocabulary)
    chances = np.stack([10 ** train_log_bilinear(p) for p in pairs])
    weights = distance_weights(texts, vocabulary, chances)
    after, before = class_features(chances)
    vectors = stored(word_vectors(texts, vocabulary, pairs, chances, blocks), "word-vectors")
    totals = class_totals(vectors, vocabulary)
    n_tokens, n_words = vocabulary.n_tokens, vocabulary.n_words
    names = ("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    kinds = (pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64())

    def score(slice_: pa.Table, answers: pa.Table) -> pa.Table:
        row = slice_.to_pylist()[0]
        words = np.frombuffer(row["words"], np.uint64)
        known = np.zeros(len(words), np.int64)
        replies = answers.to_pylist()
        own = [r for r in replies if r["block"] is None]
        replies = sorted((r for r in replies if r["block"] is not None), key=lambda r: r["block"])
        if replies:
            known[np.argsort(words % np.uint64(blocks), kind="stable")] = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in replies])
        kind = vocabulary.classes(words, np.frombuffer(row["endings"], np.uint8))
        tokens, ends = _class_tokens(row, kind)
        word = np.frombuffer(row["tokens"], np.uint32)
        places = np.delete(np.arange(len(tokens)), ends)
        seen = np.full(len(tokens), n_documents)
        seen[places] = known[word]
        at, afters, befores, sums = (
            np.frombuffer(b"".join(r[c] for r in own), t) for c, t in (("at", np.uint32), ("after", np.float16), ("before", np.float16), ("sums", np.float32))
        )
        slot = np.full(len(words), -1)
        slot[at] = np.arange(len(at))
        slots = np.full(len(tokens), -1)
        slots[places] = slot[word]
        afters, befores, sums = afters.reshape(-1, SIZE), befores.reshape(-1, SIZE), np.vstack([sums.reshape(-1, CONTEXT), np.ones(CONTEXT)])
        model = np.zeros(len(tokens))
        for k in range(CONTEXT):
            earlier = _earlier(ends, k + 1)
            change = np.exp(_products(afters, slots[earlier], after, k * CLASSES + tokens)) / sums[slots[earlier], k]
            model += weights[k] * chances[k][tokens[earlier], tokens] * change
        model = np.log10(model)
        last = tokens[_earlier(ends, 1)]
        shared = np.flatnonzero((tokens >= WORDS) & (tokens != END))
        weight = np.log10(seen[shared] + 0.5) + _products(befores, slots[shared], before, last[shared]) / np.log(10)
        model[shared] += weight - np.log10(totals[tokens[shared] - WORDS, last[shared]])
        base = np.log10((seen + 0.5) / (n_tokens + 0.5 * (n_words + 1)))
        starts = np.concatenate([[0], ends[:-1] + 1])
        sums = [np.add.reduceat(x, starts) for x in (seen > 0, base, model)]
        columns = (row["doc_ids"], np.frombuffer(row["held"], bool), ends - starts + 1, sums[0].astype(np.int64), np.full(len(ends), n_tokens), *sums[1:])
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    answers = counts.where("slice is not null").select("slice", "block", "counts")
    answers = answers.unionByName(vectors.where("slice is not null"), allowMissingColumns=True)
    return texts.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(score, schema)
