"""Licence notices with nearly the same wording keep their own labels."""

from __future__ import annotations

import pytest

from dinerlake.llm.license_scan import NOTICES, license_labels

CC = "Some page.\nThis work is licensed under a Creative Commons {} 4.0 International License."
GNU = "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by"
TEXTS = {
    CC.format("Attribution"): "cc-by",
    CC.format("Attribution-ShareAlike"): "cc-by-sa",
    CC.format("Attribution-NonCommercial"): "cc-by-nc",
    CC.format("Attribution-NonCommercial-NoDerivatives"): "cc-by-nc-nd",
    GNU.format("program", "General Public License"): "gpl",
    GNU.format("library", "Lesser General Public License"): "lgpl",
    GNU.format("program", "Lesser General Public License"): "lgpl",
    GNU.format("program", "Affero General Public License"): "agpl",
    GNU.format("program", "General Public License") + "\n" + CC.format("Attribution"): "cc-by,gpl",
    "Permission is hereby granted, free of charge, to any person obtaining one copy of this software and associated documentation files": "mit",
    "The GNU General Public License is a licence. Creative Commons Attribution 4.0 is another one.": "",
}


@pytest.fixture(scope="module")
def found(spark):
    texts = [*TEXTS, *[sentence for _, _, sentence in NOTICES]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {texts[r.doc_id]: r for r in license_labels(docs).collect()}


def test_labels(found):
    assert {t: found[t].labels for t in TEXTS} == TEXTS


def test_every_sentence_has_its_own_label_alone(found):
    for label, core, sentence in NOTICES:
        assert core in sentence
        assert found[sentence].labels == label and found[sentence].score == 1
