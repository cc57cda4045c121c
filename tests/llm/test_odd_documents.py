"""Every operator on nulls, empty and very long texts, ties, repeated rows, clashing columns and no rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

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

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, size long, block int, n long, labels string"
LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def odd(spark):
    # Made-up texts: only their shapes matter.
    words = " ".join(f"w{i % 997}x{i % 89}" for i in range(60_000))
    texts = [
        (1, "one two three four five six seven"),
        (1, "one two three four five six seven"),
        (2, "One Two Three Four Five Six Seven"),
        (3, None),
        (4, ""),
        (5, " \n\t "),
        (None, "one two three four five six seven"),
        (None, None),
        (6, words),
        (7, words),
        (8, "a" * 300_000),
        (9, "x"),
    ]
    rows = [(i, t, None if k % 3 else "en", None if k % 4 == 0 else f"s{k % 2}", None, 5, 5, 5, 5, "x") for k, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _quality(docs):
    labels = docs.sparkSession.createDataFrame([(6, 1, 0), (7, 1, None), (None, 1, 0), (1, None, None)], LABELS)
    return quality.judge(docs, labels)


def _lines(docs):
    return line_dedup.repeated_lines(docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id()))


PER_DOCUMENT = {
    "exact": exact_dedup.exact_duplicates,
    "files": token_files.token_files_round_trip,
    "quality": _quality,
    "scores": language_model.score_documents,
    "lines": _lines,
    "passages": repeated_text.without_repeats,
    "licences": license_scan.license_labels,
    "similar": shingle_join.similar_groups,
    "mix": mixing.mix,
}


@pytest.mark.parametrize("name", PER_DOCUMENT)
def test_one_row_for_each_odd_document(odd, name):
    rows = PER_DOCUMENT[name](odd).collect()
    assert sorted(r.doc_id or 0 for r in rows) == sorted(r.doc_id or 0 for r in odd.collect())


@pytest.mark.parametrize("name", PER_DOCUMENT)
def test_no_rows_give_no_rows(odd, name):
    assert PER_DOCUMENT[name](odd.limit(0)).count() == 0


def test_stages_keep_the_columns(odd):
    for stage in (line_dedup.without_repeated_lines, shingle_join.first_of_groups, mixing.mixed_documents):
        assert stage(odd).columns == odd.columns
        assert stage(odd).count() > 0
        assert stage(odd.limit(0)).count() == 0


def test_odd_documents_pack(odd):
    rows = packing.pack_best_fit(packing.token_pieces(odd)).collect()
    assert len({r.doc_id for r in rows}) == 10
    assert packing.pack_best_fit(packing.token_pieces(odd.limit(0))).count() == 0


def test_odd_documents_meet_as_documented(odd):
    kept = exact_dedup.exact_duplicates(odd).where("group_size = 4").collect()
    assert {r.keep_id for r in kept} == {2} and sum(r.kept for r in kept) == 1
    groups = {r.doc_id: r for r in shingle_join.similar_groups(odd.where("doc_id is not null")).collect()}
    assert groups[2].component_id == 1 and groups[7].component_id == 6
    assert groups[3].component_id == 3 and groups[5].n_shingles == 0 and groups[9].n_shingles == 1
    passages = {r.doc_id: r for r in repeated_text.without_repeats(odd).where("doc_id > 5").collect()}
    assert passages[7].n_removed == passages[7].n_bytes and passages[7].n_spans == 1
    assert passages[8].n_removed == 299_999
