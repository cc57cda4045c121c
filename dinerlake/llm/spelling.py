"""Spelling variants: words one letter apart, found in suffix-rank indexes.

Two words that differ by one letter share either the first or the last half
of each, letter for letter. Spark deals the vocabulary by such halves, so the
words that can be near each other meet in one block. A block ranks all
suffixes of its delimited words once. A search then matches the shared half
exactly, from its end backwards, and goes on across the other half, allowing
one inserted, deleted or replaced letter. Each state of a search is a range
of suffix ranks, however many words lie in it. Reversed words in blocks of
their own give the search in the other direction.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlake.llm.storage import stored

LETTERS = "[A-Za-zÀ-ÿ]+"
BLOCK_LETTERS = 1_000_000
HALF_WORDS = 50_000  # further words with one half go to blocks of their own
SEARCHES = 20_000  # run together


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` of each run of letters in whole texts, A-Z in lower case; none for a null text."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit(LETTERS), F.lit(0))).alias("word"))


class SuffixRanks:
    """The suffixes of delimited words in order, and ranges of them by their letters.

    ``before`` holds the letter in front of each suffix, by rank; 0 is the
    delimiter. Suffixes are compared up to their word's end.
    """

    def __init__(self, words: list[str]):
        text = np.frombuffer("\0".join(["", *words, ""]).encode("utf-32-le"), np.uint32)
        self.letters, codes = np.unique(text, return_inverse=True)
        ends = np.flatnonzero(codes == 0)
        left = ends[np.searchsorted(ends, np.arange(len(codes)))] - np.arange(len(codes))  # letters to the word's end
        bits = max(int(len(self.letters) - 1).bit_length(), 1)
        seen = min(62 // bits, int(left.max()) + 1)
        ranks = np.zeros(len(codes), np.int64)
        for k in range(seen):
            ranks = (ranks << bits) | np.where(left >= k, codes[np.minimum(np.arange(len(codes)) + k, len(codes) - 1)], 0)
        while True:
            order = np.argsort(ranks, kind="stable")
            new = np.cumsum(np.diff(ranks[order], prepend=ranks[order[0]]) != 0)
            ranks[order] = new
            if seen > left.max():
                break
            after = np.where(left >= seen, ranks[np.minimum(np.arange(len(codes)) + seen, len(codes) - 1)] + 1, 0)
            ranks = ranks * (len(codes) + 1) + after
            seen *= 2
        self.before = codes[order - 1]
        self.before[order == 0] = 0
        self.word = np.searchsorted(ends, order)  # counted from 1
        self.size = len(codes)
        by_letter = np.argsort(self.before, kind="stable")
        self.places = self.before[by_letter].astype(np.int64) * (self.size + 1) + by_letter
        self.counts = np.searchsorted(codes[order], np.arange(len(self.letters) + 1))
        self.firsts = np.searchsorted(self.before[by_letter], np.arange(len(self.letters) + 1))

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of suffixes that have ``letter`` in front of those in the given ranges."""
        key = letter * (self.size + 1)
        shift = self.counts[letter] - self.firsts[letter]
        return np.searchsorted(self.places, key + low) + shift, np.searchsorted(self.places, key + high) + shift

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every letter that stands in front of some suffix of each range: row of the range, letter."""
        ranges, row = np.unique(low * (self.size + 1) + high, return_inverse=True)
        first, last = ranges // (self.size + 1), ranges % (self.size + 1)
        owner, place = _spread(first, last - first)
        pairs = np.unique(owner * len(self.letters) + self.before[place])
        owner, letter = pairs // len(self.letters), pairs % len(self.letters)
        owner, letter = owner[letter > 0], letter[letter > 0]
        starts = np.searchsorted(owner, np.arange(len(ranges) + 1))
        source, at = _spread(starts[row], np.diff(starts)[row])
        return source, letter[at]

    def whole_words(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges that hold a suffix which is a whole word, and that word's number."""
        at = np.searchsorted(self.places, low)  # places of the delimiter come first
        place = self.places[np.minimum(at, self.size - 1)]
        row = np.flatnonzero((place < high) & (low >= self.counts[1]))  # from there on suffixes have letters
        return row, self.word[place[row]] - 1


def _spread(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of places: the number of the run and the place, one pair for each place."""
    owner = np.repeat(np.arange(len(starts)), sizes)
    return owner, np.arange(len(owner)) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def one_apart(index: SuffixRanks, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of ``words``, number of an indexed word) that are one edit apart.

    The last ``exact`` letters of each word are matched as they are; the edit
    lies in front of them. All searches go one letter on at each step.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    text = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    codes = np.minimum(np.searchsorted(index.letters, text), len(index.letters) - 1)
    codes = np.where(index.letters[codes] == text, codes, -1)
    last = np.cumsum(sizes) - 1
    found = []

    def collect(row: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        hit, word = index.whole_words(low, high)
        found.append(np.stack([row[hit], word]))

    def match(step: int, row: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[np.ndarray]:
        """The states that go on with the letter their word has at this step."""
        row, low, high = (c[sizes[row] > step] for c in (row, low, high))
        letter = codes[last[row] - step]
        low, high = index.extend(low, high, np.maximum(letter, 0))
        alive = (letter >= 0) & (low < high)
        return [row[alive], low[alive], high[alive]]

    # States are a word's row and a range of ranks; changed ones have had their edit.
    same = [np.arange(len(words)), np.zeros(len(words), np.int64), np.full(len(words), index.counts[1])]
    changed = [np.zeros(0, np.int64)] * 3
    step = 0
    while len(same[0]) or len(changed[0]):
        collect(*(c[sizes[changed[0]] == step] for c in changed))
        row, low, high = (c[exact[same[0]] <= step] for c in same)
        # In a run of equal letters only the first edit is tried: the others give the same word.
        begun = exact[row] < step
        previous = np.full(len(row), -2)
        previous[begun] = codes[last[row[begun]] - step + 1]
        source, letter = index.branches(low, high)
        states, wanted = row[source], np.full(len(source), -2)
        more = sizes[states] > step
        wanted[more] = codes[last[states[more]] - step]
        branch = [states, *index.extend(low[source], high[source], letter)]
        inserted = [c[letter != previous[source]] for c in branch]
        collect(*(c[sizes[inserted[0]] == step] for c in inserted))
        replaced = [c[more & (letter != wanted)] for c in branch]
        more = sizes[row] > step
        more[more] = codes[last[row[more]] - step] != previous[more]
        left_out = [c[more] for c in (row, low, high)]
        waiting = match(step, *map(np.concatenate, zip(changed, inserted)))
        changed = list(map(np.concatenate, zip(waiting, replaced, left_out)))
        same = match(step, *same)
        step += 1
    pairs = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.int64)
    return pairs[0], pairs[1]


def _near_in_block(rows: pd.DataFrame) -> pd.DataFrame:
    """The pairs of words one edit apart in a block of searched and indexed words."""
    indexed = rows[rows["exact"] < 0].drop_duplicates("word")
    # Searches with the same half run together, as they share their ranges.
    searched = rows[rows["exact"] >= 0].drop_duplicates("word")
    searched = searched.iloc[np.argsort([w[::-1] for w in searched["word"]], kind="stable")] if len(searched) else searched
    pairs = [pd.DataFrame({"word": [], "near": [], "near_n": []})]
    if len(indexed) and len(searched):
        index = SuffixRanks(indexed["word"].tolist())
        for at in range(0, len(searched), SEARCHES):
            part = searched.iloc[at : at + SEARCHES]
            row, near = one_apart(index, part["word"].tolist(), part["exact"].to_numpy(np.int64))
            pairs.append(
                pd.DataFrame(
                    {
                        "word": part["word"].to_numpy()[row],
                        "near": indexed["word"].to_numpy()[near],
                        "near_n": indexed["n"].to_numpy()[near],
                    }
                )
            )
    out = pd.concat(pairs[1:] or pairs)
    return out.assign(turned=bool(rows["turned"].iloc[0]))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near``, ``near_n``: each pair of distinct ``word`` with one edit between them, both ways round."""
    one, half = F.length("word"), F.lit(2)
    sides = []
    for turned in (False, True):
        # The half that must match: the last one, or the first one read backwards.
        size = (lambda n: F.floor(n / half)) if turned else (lambda n: F.ceil(n / half))
        side = words.select((F.reverse("word") if turned else F.col("word")).alias("word"), "n", F.lit(turned).alias("turned"))
        targets = side.withColumn("size", F.explode(F.array_distinct(F.array(*[size(one + d) for d in (-1, 0, 1)]))))
        sides.append(side.withColumn("size", size(one)).withColumn("exact", F.col("size")))
        sides.append(targets.withColumn("exact", F.lit(-1).cast("long")))
    entries = sides[0].unionByName(sides[1]).unionByName(sides[2]).unionByName(sides[3])
    entries = entries.withColumn("half", F.expr("right(word, cast(size as int))")).drop("size")
    letters = words.agg(F.sum(F.length("word"))).first()[0] or 0
    blocks = max(1, 4 * letters // BLOCK_LETTERS)
    crowds = entries.where("exact < 0").groupBy("turned", "half").count().where(F.col("count") > HALF_WORDS)
    crowds = crowds.select("turned", "half", F.ceil(F.col("count") / HALF_WORDS).alias("parts"))
    entries = entries.join(crowds, ["turned", "half"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    # An indexed word goes to one part of a crowded half, a search to all of them.
    own = F.array(F.pmod(F.xxhash64("word"), "parts"))
    every = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    entries = entries.withColumn("part", F.explode(F.when(F.col("exact") < 0, own).otherwise(every)))
    block = F.pmod(F.xxhash64("half", "part"), F.lit(blocks))
    entries = entries.select(block.alias("block"), "turned", "word", "n", "exact")
    found = entries.groupBy("block", "turned").applyInPandas(_near_in_block, "word string, near string, near_n long, turned boolean")
    turn = [F.when(F.col("turned"), F.reverse(c)).otherwise(F.col(c)).alias(c) for c in ("word", "near")]
    return found.select(*turn, "near_n").distinct()


def spelling_forms(runs: DataFrame, shortest: int = 5, fewest: int = 3) -> DataFrame:
    """Each frequent word with the more usual spelling that it seems to be a variant of.

    ``runs`` has a row with ``word`` for each occurrence; other columns are
    ignored. Words of at least ``shortest`` letters that occur ``fewest``
    times or more count. ``n`` is the number of occurrences and ``n_near``
    that of words one edit away. ``form`` is the most frequent of those (of
    equal ones the first in code-point order) if it occurs at least twice as
    often, with its count ``form_n``; else both are null. ``root`` ends the
    chain of forms and is the word itself where there is none. Null words
    are left out; no words give no rows.
    """
    counted = runs.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = stored(counted.where(F.col("n") >= fewest), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= 2 * F.col("n")
    rows = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n"),
    )
    rows = stored(rows, "spelling-forms")
    roots = _roots(rows.where("form is not null").select("word", F.col("form").alias("root")))
    return rows.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(links: DataFrame) -> DataFrame:
    """Follow links to their ends; each pass doubles how far every word has come."""
    while True:
        links = stored(links, "spelling-links")
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(further, "root", "left_semi").isEmpty():
            return links
        links = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
