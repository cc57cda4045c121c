"""The whole pipeline on a few made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, kept string, n_words int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    pick = random.Random(8)
    stock = ["".join(pick.choices("aeinorst", k=pick.randint(2, 8))) for _ in range(3000)]
    texts = ["\n".join(" ".join(pick.choices(stock, k=30)) for _ in range(4)) for _ in range(60)]
    texts += [texts[0], texts[1].replace(" ", "  ", 3), "too short", None, ""]
    path = tmp_path_factory.mktemp("corpus")
    rows = [(k, t, "en", f"s{k % 3}", len(t or ""), f"own {k}", None, k) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(0, 60, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_rejected_documents_go_and_columns_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.keep_good(spark, docs, folder)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert {62, 63, 64}.isdisjoint(r.doc_id for r in rows) and len(rows) > 50
    assert all(r.score == f"own {r.doc_id}" and r.kept is None and r.n_words == r.doc_id for r in rows)


def test_run_packs_each_text_once(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    packed = {r.doc_id for r in rows}
    assert {60, 61, 62, 63, 64}.isdisjoint(packed) and len(packed) > 50
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    for (a, start, size), (b, after, _) in zip(places, places[1:]):
        assert after == (start + size if a == b else 0)
