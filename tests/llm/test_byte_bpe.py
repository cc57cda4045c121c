"""Byte-level token ids against the tokenizers library itself."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from dinerlake.llm import byte_bpe

# Made-up pieces that meet in every order: white space of all kinds, short
# forms, signs, letters with accents and the special token's name and parts.
PIECES = [
    *("a", "the", "ing", "S", " ", "  ", "\n", "\t", "\r\n", " ", "　", "\x85", "\x1c", "\x00", "1", "23", "²"),
    *("'", "'s", "'ll", "'re", "!", ",", ".", "-", "_", "<|endoftext|>", "<|", "|>", "endoftext", "é", "中", "🙂", "́"),
]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    made = ["".join(pick.choices(PIECES, k=pick.randint(0, 25))) for _ in range(5000)]
    return [None, "", "a" * 200_000, " \n" * 50_000, *made]


def test_ids_equal_the_librarys_and_decode_to_the_text(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = Tokenizer.from_file(byte_bpe.default_tokenizer())
    expected = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    rows = byte_bpe.decode(byte_bpe.encode(docs)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = np.frombuffer(bytes(r.tokens), "<u4").tolist()
        assert ids == expected[r.doc_id] and r.n_tokens == len(ids)
        assert r.text == library.decode(ids, skip_special_tokens=False) == (texts[r.doc_id] or "")


def test_ids_that_are_no_text_decode_as_the_library_does(spark):
    pick = random.Random(6)
    ids = [[pick.randrange(50257) for _ in range(6)] for _ in range(2000)]
    rows = [(k, bytearray(np.array(i, "<u4").tobytes()), "old", None) for k, i in enumerate(ids)]
    frame = spark.createDataFrame(rows, "doc_id long, tokens binary, text string, note string")
    library = Tokenizer.from_file(byte_bpe.default_tokenizer())
    decoded = byte_bpe.decode(frame)
    assert decoded.columns == ["doc_id", "tokens", "note", "text"]
    assert all(r.text == library.decode(ids[r.doc_id], skip_special_tokens=False) for r in decoded.collect())


def test_odd_rows(spark):
    schema = "doc_id long, text string, tokens string, n_tokens int"
    assert byte_bpe.decode(byte_bpe.encode(spark.createDataFrame([], schema))).count() == 0
    rows = [(1, "same", "x", 1), (1, "same", "x", 1), (None, None, None, None)]
    encoded = byte_bpe.encode(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in encoded) == [(0, 0), (1, 1), (1, 1)]
    nothing = spark.createDataFrame([(1, None)], "doc_id long, tokens binary")
    assert byte_bpe.decode(nothing).first().text == ""


def test_other_tokenizers_are_refused(spark):
    with pytest.raises(ValueError):
        byte_bpe.SharedByteBpe(spark, byte_bpe.default_tokenizer().replace("byte_bpe_50k", "word_bpe_49k"))
