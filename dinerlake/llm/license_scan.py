"""Licence notices in texts, found by diagonal voting.

Every run of three words of a document is hashed and joined with the runs of
a fixed set of licence phrases. A match votes for the diagonal "place in the
document less place in the phrase"; a phrase that stands in the text, even
with a few words added or left out, collects its votes on one diagonal or on
neighbouring ones. Merged diagonals are kept if their matches cover enough of
the phrase and all of its core, the words that tell the licence from others
with the same wording.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinerlake.llm.words import after, bound

# Phrases that name a licence outright: each place where one stands counts.
NAMES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Sentences of well-known licences: label, core that must stand word for word, sentence.
NOTICES = (
    ("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "apache license version 2", "licensed under the apache license version 2 0 you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("bsd", "endorse or promote products", "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software"),
    ("gpl", "the gnu general public license", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "gnu lesser general public license", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("agpl", "gnu affero general public license", "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("mpl-2", "mozilla public license v 2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("epl-2", "eclipse public license 2", "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0"),
    ("isc", "permission to use copy modify and or distribute", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("unlicense", "free and unencumbered software", "this is free and unencumbered software released into the public domain"),
    ("cc-by", "commons attribution 4 0", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-sa", "attribution sharealike 4 0", "this work is licensed under a creative commons attribution sharealike 4 0 international license"),
    ("cc-by-nd", "attribution noderivatives 4 0", "this work is licensed under a creative commons attribution noderivatives 4 0 international license"),
    ("cc-by-nc", "attribution noncommercial 4 0", "this work is licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-nc-sa", "attribution noncommercial sharealike 4 0", "this work is licensed under a creative commons attribution noncommercial sharealike 4 0 international license"),
    ("cc-by-nc-nd", "attribution noncommercial noderivatives 4 0", "this work is licensed under a creative commons attribution noncommercial noderivatives 4 0 international license"),
)
RUN = 3
NEIGHBOURS = 4
COVERED = 0.7


def runs_of(words: Column) -> Column:
    """A hash for each run of three words, by the run's first word; null for the last two places."""

    def runs(hashes: Column) -> Column:
        pairs = F.zip_with(hashes, after(hashes, 1), lambda a, b: F.xxhash64(a, b))
        return F.zip_with(pairs, after(hashes, 2), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))

    return bound(F.transform(words, lambda w: F.xxhash64(F.lower(w))), runs)


def core_places(sentence: str, core: str) -> int:
    """One bit for each run of the sentence that lies in its core, the first run's bit being 1."""
    first, size = len(f"{sentence.partition(core)[0]}_".split()) - 1, len(core.split()) - (RUN - 1)
    return (2**size - 1) << first


def phrase_runs(docs: DataFrame) -> DataFrame:
    """The runs of all phrases: ``run``, ``phrase``, ``place``, ``runs``, ``core``, ``label``, ``named``."""
    phrases = [(text, label, core_places(text, text), True) for text, label in NAMES.items()]
    phrases += [(text, label, core_places(text, core), False) for label, core, text in NOTICES]
    rows = docs.sparkSession.createDataFrame([(i, *p) for i, p in enumerate(phrases)], "phrase int, text string, label string, core long, named boolean")
    found = rows.withColumn("_words", F.split("text", " ")).withColumn("runs", F.size("_words") - (RUN - 1))
    return found.select("phrase", "runs", "core", "label", "named", F.posexplode(runs_of(F.col("_words"))).alias("place", "run")).where("run is not null")


def license_labels(docs: DataFrame) -> DataFrame:
    """One row per document with the licences it names or quotes.

    ``n_base`` counts the places of the outright names, ``first_word`` and
    ``last_word`` are their first and last start; ``labels`` also has the
    licences of quoted notices; ``score`` is the best share of a phrase that a
    place with its core covers. A null or empty text has no words and no
    labels. No documents give no rows.
    """
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"), F.lit(0))
    rows = docs.select("doc_id", words.alias("_words")).withColumn("row", F.monotonically_increasing_id())
    # A last element without words keeps documents that match nothing.
    runs = rows.select("row", "doc_id", F.size("_words").alias("n_words"), F.concat(runs_of(F.col("_words")), F.array(F.lit(0).cast("long"))).alias("_runs"))
    runs = runs.select("row", "doc_id", "n_words", F.posexplode("_runs").alias("at", "run")).where("run is not null")
    phrases = phrase_runs(docs)
    nothing = phrases.limit(1).select(F.lit(-1).alias("phrase"), F.lit(1).alias("runs"), F.lit(0).cast("long").alias("core"), F.lit(None).cast("string").alias("label"), F.lit(False).alias("named"), F.lit(0).alias("place"), F.lit(0).cast("long").alias("run"))
    # The phrases above are all there is to broadcast.
    votes = runs.join(F.broadcast(phrases.unionByName(nothing)), "run")
    diagonals = votes.groupBy("row", "doc_id", "n_words", "phrase", "runs", "core", "label", "named", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place"))).alias("places")
    )
    order = Window.partitionBy("row", "phrase").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > NEIGHBOURS, F.lit(True)) | F.col("named")
    merged = diagonals.withColumn("_span", F.sum(apart.cast("int")).over(order))
    spans = merged.groupBy("row", "doc_id", "n_words", "phrase", "runs", "core", "label", "named", "_span").agg(
        F.min("diagonal").alias("start"), F.bit_or("places").alias("places")
    )
    verified = (F.col("phrase") >= 0) & (F.col("places").bitwiseAND(F.col("core")) == F.col("core"))
    share = F.when(verified, F.bit_count("places") / F.col("runs")).otherwise(0.0)
    spans = spans.withColumn("share", share).withColumn("_base", F.col("named") & (F.col("share") == 1))
    start = F.when(F.col("_base"), F.col("start").cast("long"))
    found = F.when(F.when(F.col("named"), F.col("_base")).otherwise(F.col("share") >= COVERED), F.col("label"))
    names = {"base_labels": F.when(F.col("_base"), F.col("label")), "labels": found}
    return spans.groupBy("row", "doc_id", "n_words").agg(
        F.count_if(F.col("_base")).alias("n_base"),
        F.min(start).alias("first_word"),
        F.max(start).alias("last_word"),
        *(F.array_join(F.array_sort(F.collect_set(c)), ",").alias(n) for n, c in names.items()),
        F.max("share").alias("score"),
    ).select("doc_id", F.col("n_words").cast("long").alias("n_words"), "n_base", "first_word", "last_word", "base_labels", "labels", "score")
