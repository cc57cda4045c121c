"""Each operator against a plain computation over small documents."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dinerlake.llm import (
    exact_dedup,
    language_model,
    license_scan,
    line_dedup,
    mixing,
    packing,
    quality,
    repeated_text,
    shingle_join,
    token_files,
)

WORD = re.compile("[^\x20\x09-\x0d]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.fixture(scope="module")
def texts():
    # Made-up documents: random words, with copies, small edits and shared lines.
    pick = random.Random(5)
    stock = ["".join(pick.choices("aeiounrstÉß", k=pick.randint(1, 7))) for _ in range(400)] + ["The", "the", "MIT", "license", "under"]

    def line(n):
        return " ".join(pick.choices(stock, k=n))

    shared = line(40)
    out = ["\n".join(line(pick.randint(1, 30)) for _ in range(pick.randint(1, 12))) for _ in range(50)]
    for k in range(0, 50, 4):
        words = out[k].split(" ")
        words[len(words) // 2] = "edited"
        out += [out[k], out[k].upper().translate(LOWER), " ".join(words), f"{line(9)}\n{shared}\n{line(30)}"]
    out += [f"x y under the MIT License {line(3)} Apache License, Version 2.0", "CC BY-NC cc by nc", line(5) * 900]
    pick.shuffle(out)
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 5}") for i, t in texts.items()], "doc_id long, text string, source string").repartition(3)


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in texts.items()}


def test_exact_duplicates(docs, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t.translate(LOWER)].append(i)
    expected = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert set(map(tuple, exact_dedup.exact_duplicates(docs).collect())) == expected


def test_token_files_round_trip(docs, ids):
    expected, start = set(), 0
    for i in sorted(ids):
        own = np.array([*ids[i], 2], "<u4")
        expected.add((i, start, len(own), zlib.crc32(own.tobytes())))
        start += len(own)
    assert set(map(tuple, token_files.token_files_round_trip(docs).collect())) == expected


def test_wavelet_matrix_answers():
    tokens = np.random.default_rng(1).integers(0, 50, 3000)
    matrix = token_files.WaveletMatrix.build(tokens, 6)
    places = np.flatnonzero(tokens == 7)
    assert (matrix.tokens() == tokens).all()
    assert [matrix.access(i) for i in (0, 511, 512, 2999)] == tokens[[0, 511, 512, 2999]].tolist()
    assert matrix.count(7, 100, 2000) == ((places >= 100) & (places < 2000)).sum()
    assert [matrix.select(7, k) for k in (0, 5, len(places))] == [places[0], places[5], -1]


def test_packing_holds_every_token(docs, ids):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_best_fit(packing.token_pieces(docs, capacity=512), capacity=512, group_rows=40).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, own in ids.items():
        own, at = np.array([*own, 1], "<u4"), 0
        for p in sorted(pieces[i], key=lambda p: p.piece):
            assert (p.start, p.ids_crc32) == (at, zlib.crc32(own[at : at + p.length].tobytes()))
            at += p.length
        assert at == len(own) and len(pieces[i]) == -(-at // 512)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 512
    lengths = np.array([r.length for own in pieces.values() for r in own])
    at_once = packing.best_fit_decreasing(lengths, 512)[0].max() + 1
    assert packing.fewest_sequences(lengths, 512) <= len(sequences) <= at_once + 1


def test_mix_meets_targets(docs, texts):
    rows = mixing.mix(docs).collect()
    sizes, targets, taken = Counter(), {}, Counter()
    for r in rows:
        assert r.size == len(WORD.findall(texts[r.doc_id])) and r.taken <= 3 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    free = {s for s in sizes if targets[s] < 3 * sizes[s]}
    assert len({round(targets[s] / (1 + int(s[1]) % 3), 3) for s in free}) == 1
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix(docs).collect()))


def test_quality_figures(spark, docs, texts):
    labels = spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    for r in quality.judge(docs, labels).collect():
        words = WORD.findall(texts[r.doc_id])
        lines = [line for line in texts[r.doc_id].split("\n") if WORD.search(line)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        covered = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 8)}
        figures = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == figures
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_quality_rejects_what_trusted_text_lacks(spark):
    # Made-up corpus: half of it is marked-up noise that no trusted document has.
    pick = random.Random(2)
    clean = [" ".join(pick.choices("the of and to in house road tree".split(), k=60)) for _ in range(60)]
    rows = [(i, t if i % 2 else t.replace(" ", "*** ")) for i, t in enumerate(clean)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(1, 30, 2)], "doc_id long, quality int, toxic int")
    judged = quality.judge(spark.createDataFrame(rows, "doc_id long, text string"), labels)
    assert {r.doc_id for r in judged.where("kept").collect()} == set(range(1, 60, 2))


def test_quality_rejects_a_single_insult_in_ordinary_text(spark):
    # Made-up corpus: every fifth document has one made-up insult among ordinary words.
    pick = random.Random(3)
    stock = [f"word{k}" for k in range(300)]
    rows = [(i, " ".join([*pick.choices(stock, k=150), "blockhead" if i % 5 == 0 else "neighbour", *pick.choices(stock, k=150)])) for i in range(400)]
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    judged = quality.judge(spark.createDataFrame(rows, "doc_id long, text string"), labels)
    assert {r.doc_id for r in judged.where("kept").collect()} == {i for i in range(400) if i % 5}


def test_model_beats_word_counts_on_held_out_text(spark):
    # Made-up corpus in which each word says which one follows.
    pick = random.Random(4)
    stock = [f"word{k}" for k in range(30)]
    rows = []
    for i in range(200):
        at, words = pick.randrange(30), []
        for _ in range(60):
            words.append(stock[at])
            at = (at * 7 + 3 + pick.randrange(2)) % 30
        rows.append((i, " ".join(words)))
    found = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).where("held_out").collect()
    assert sum(r.score for r in found) > 0.5 * sum(r.base_score for r in found)


def test_words_beyond_the_most_frequent_say_what_follows(spark):
    # Made-up corpus of 1,000 equally frequent words with one ending; each says whether "yes" or "no" follows.
    pick = random.Random(5)
    training = [i for i in range(1000) if not language_model.is_held_out(i)][:400]
    held_out = iter(i for i in range(1000, 20_000) if language_model.is_held_out(i))
    rows = [(i, " ".join(f"w{k}xx {('no', 'yes')[k % 2]}" for k in pick.choices(range(1000), k=60))) for i in training]
    asked = {next(held_out): (k, answer) for k in range(1000) for answer in (0, 1)}
    rows += [(i, f"w{k}xx {('no', 'yes')[answer]}") for i, (k, answer) in asked.items()]
    scores = {asked[r.doc_id]: r.score for r in language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).where("held_out").collect()}
    assert sum(scores[k, k % 2] > scores[k, 1 - k % 2] for k in range(1000)) > 950


def test_word_count_scores(docs, texts):
    words = {i: [*WORD.findall(t.translate(LOWER)), None] for i, t in texts.items()}
    counts = Counter(w for i, own in words.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in own)
    total, kinds = sum(counts.values()), len(counts)
    for r in language_model.score_documents(docs).collect():
        own = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in own))


def test_chances_add_up():
    chances = 10 ** language_model.train_log_bilinear(np.random.default_rng(3).integers(0, 9, (12, 12)).astype(float))
    assert chances.sum(1) == pytest.approx(1)


def test_blocks_of_words_grow_with_the_corpus(spark, docs, monkeypatch):
    expected = sorted(language_model.score_documents(docs).drop("score").collect())
    asked, count = [], language_model.word_counts
    monkeypatch.setattr(language_model, "BLOCK_SLICES", 0.01)
    monkeypatch.setattr(language_model, "word_counts", lambda texts, blocks: asked.append(blocks) or count(texts, int(blocks)))
    assert sorted(language_model.score_documents(docs).drop("score").collect()) == expected
    assert asked[0] >= 100


def test_repeated_lines(docs, texts):
    seen, gaps, cuts, expected = set(), set(), set(), defaultdict(list)
    for i, text in sorted(texts.items()):
        for k, line in enumerate(text.split("\n")):
            words = tuple(WORD.findall(line))
            if not words:
                continue
            long = len(words) >= line_dedup.LEAST_WORDS
            own_gaps = {(*words[:j], None, *words[j + 1 :]) for j in range(len(words)) if long}
            own_cuts = {(*words[:j], None, *words[j:]) for j in range(len(words) + 1) if long}
            if words in seen or own_gaps & (gaps | cuts) or own_cuts & gaps:
                expected[i].append(k)
            if words not in seen:
                seen.add(words)
                gaps |= own_gaps
                cuts |= own_cuts
    rows = docs.withColumn("row", F.monotonically_increasing_id())
    assert {r.doc_id: r.removed for r in line_dedup.repeated_lines(rows).collect() if r.removed} == expected


def test_short_lines_go_only_as_exact_copies(spark):
    rows = [(1, "All rights reserved.\n\nRead more"), (2, "All  rights reserved.\n\nAll rights waived."), (3, "Read more\nRead\nRead")]
    rows = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.col("doc_id"))
    assert {r.doc_id: r.removed for r in line_dedup.repeated_lines(rows).collect()} == {1: [], 2: [0], 3: [0, 2]}


def test_repeated_passages(docs, texts):
    seen, expected = set(), set()
    for i, text in sorted(texts.items()):
        data = text.encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(data[p : p + 100])
        kept = bytes(c for c, g in zip(data, gone) if not g)
        runs = sum(g and not before for before, g in zip(b"\0" + gone, gone))
        expected.add((i, len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    assert set(map(tuple, repeated_text.without_repeats(docs).drop("kept").collect())) == expected


def test_blocks_of_passages_grow_with_the_corpus(docs, monkeypatch):
    expected = sorted(repeated_text.without_repeats(docs).drop("kept").collect())
    asked = []
    for name, size in (("repeated_anchors", "BLOCK_BYTES"), ("edge_repeats", "BLOCK_EDGES")):
        call = getattr(repeated_text, name)
        monkeypatch.setattr(repeated_text, size, 1 << 10 if size == "BLOCK_BYTES" else 1)
        monkeypatch.setattr(repeated_text, name, lambda rows, blocks, call=call: asked.append(blocks) or call(rows, blocks))
    assert sorted(repeated_text.without_repeats(docs).drop("kept").collect()) == expected
    assert min(asked) > 16


def test_license_places(docs, texts):
    found = {r.doc_id: r for r in license_scan.license_labels(docs).collect()}
    for i, text in texts.items():
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text.translate(LOWER))
        starts, labels = [], set()
        for phrase, label in license_scan.NAMES.items():
            phrase = phrase.split()
            own = [k for k in range(len(words)) if words[k : k + len(phrase)] == phrase]
            starts += own
            labels |= {label} if own else set()
        r = found[i]
        expected = (len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)))
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected


def test_similar_groups(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(text.translate(LOWER))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    expected = {(i, len(s), group[i]) for i, s in sets.items()}
    assert set(map(tuple, shingle_join.similar_groups(docs).collect())) == expected


def test_families_of_similar_documents(spark):
    # Made-up families: every member changes some words of an earlier one, and many share a passage.
    pick = random.Random(11)
    passage = [f"p{k}" for k in range(40)]
    sets, rows = [], []
    for family in range(12):
        members = [[f"w{pick.randrange(3000)}" for _ in range(pick.randint(60, 160))]]
        for _ in range(24):
            words = list(pick.choice(members))
            for _ in range(pick.randint(1, 5)):
                words[pick.randrange(len(words))] = f"e{pick.randrange(60)}"
            members.append(words)
        for words in members:
            words = words + passage if pick.random() < 0.4 else words
            sets.append({tuple(words[k : k + 5]) for k in range(len(words) - 4)})
            rows.append((len(rows), " ".join(words)))
    expected = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and expected[a] != expected[b]:
                low, high = sorted((expected[a], expected[b]))
                expected = [low if e == high else e for e in expected]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(4, "doc_id")
    found = {r.doc_id: r.component_id for r in shingle_join.similar_groups(frame).collect()}
    assert found == dict(enumerate(expected))
