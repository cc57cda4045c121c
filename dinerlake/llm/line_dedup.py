"""Near-duplicate lines across a corpus, by a deletion-neighbourhood join.

Two lines are near duplicates if one turns into the other by adding, leaving
out or changing one word. Each line emits, as hashes, itself with each one
word left out; lines that differ in one word agree in one of these variants.
Of such lines the earliest stays.

Equal lines of any length are merged first. Of the rest only those of at least
``LEAST_WORDS`` words take part of which the first or second half occurs in
another line too, as one changed word leaves one half as it was. In a shorter
line one word makes too much of a difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinerlake.llm.bitmaps import perhaps_in
from dinerlake.llm.storage import stored
from dinerlake.llm.words import words_of

LEAST_WORDS = 5


def halves(words: Column) -> Column:
    """Hashes of the halves that a line shares with any line one word away.

    A line one word longer may be cut one place further on, so both cuts count.
    """
    n = F.size(words)
    cuts = [F.floor(n / 2).cast("int"), F.floor((n - 1) / 2).cast("int")]
    heads = [F.xxhash64(F.lit("head"), F.slice(words, F.lit(1), c)) for c in cuts]
    tails = [F.xxhash64(F.lit("tail"), F.slice(words, c + 1, n)) for c in (cuts[0], cuts[1], cuts[0] + 1)]
    return F.array_distinct(F.array(*heads, *tails))


def one_word_apart(a: Column, b: Column) -> Column:
    """Whether one added, missing or changed word turns one array into the other."""
    differ = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False).cast("int")
    (here_a, next_a), (here_b, next_b) = ((F.slice(w, differ + k, 2**30) for k in (0, 1)) for w in (a, b))
    return (differ > 0) & ((next_a == next_b) | (next_a == here_b) | (here_a == next_b))


def numbered_lines(rows: DataFrame) -> DataFrame:
    """The lines of each row's text with their place, words and digests."""
    lines = rows.select("row", "doc_id", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\\n")).alias("line", "_line"))
    lines = lines.select("row", "doc_id", "line", words_of("_line").alias("words"))
    some, long = F.size("words") > 0, F.size("words") >= LEAST_WORDS
    return lines.select(
        "row",
        "doc_id",
        "line",
        F.when(some, F.xxhash64("words")).alias("d1"),
        F.when(some, F.xxhash64(F.lit("line"), "words")).alias("d2"),
        F.when(long, halves(F.col("words"))).alias("halves"),
        F.when(long, F.array_join("words", " ")).alias("text"),
    )


def variants(lines: DataFrame) -> DataFrame:
    """``key`` and ``kind`` of each line's variants: one word left out, or a cut between words.

    A word adds a hash of itself and its place, counted from the start before
    the gap and from the end after it, so all variants of a line come from one
    running sum over its words.
    """
    words = lines.select("no", F.size("words").alias("n"), F.posexplode(F.concat("words", F.array(F.lit("")))).alias("at", "word"))
    line = Window.partitionBy("no").orderBy("at")
    from_start = F.when(F.col("at") < F.col("n"), F.xxhash64("word", "at")).otherwise(0)
    from_end = F.when(F.col("at") < F.col("n"), F.xxhash64("word", F.col("at") - F.col("n"))).otherwise(0)
    before = F.coalesce(F.bit_xor(from_start).over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    until = F.bit_xor(from_end).over(line.rowsBetween(Window.unboundedPreceding, 0))
    whole = F.bit_xor(from_end).over(Window.partitionBy("no"))
    summed = words.select("no", "at", "n", before.alias("b"), whole.bitwiseXOR(until).alias("gap"), whole.bitwiseXOR(until).bitwiseXOR(from_end).alias("cut"))
    # The place and the number of words that remain are part of the key.
    gap = F.when(F.col("at") < F.col("n"), F.struct(F.xxhash64("b", "gap", "at", F.col("n") - 1).alias("key"), F.lit(True).alias("gap")))
    cut = F.struct(F.xxhash64("b", "cut", "at", F.col("n")).alias("key"), F.lit(False).alias("gap"))
    return summed.select("no", F.explode(F.array(gap, cut)).alias("v")).where("v is not null").select("no", "v.key", "v.gap")


def repeated_lines(rows: DataFrame) -> DataFrame:
    """Per row ``n_lines`` and ``removed``, the numbers (from 0) of its lines that repeat an earlier one.

    ``rows`` has ``row``, ``doc_id`` and ``text``. Lines are compared by their
    words; earlier means a smaller doc_id, then row, then line, null ids first.
    Lines of fewer than ``LEAST_WORDS`` words go only if they equal an earlier
    one. Lines without words always stay, as do null and empty texts, which are
    one empty line.
    """
    lines = stored(numbered_lines(rows), "lines")
    place = F.struct("doc_id", "row", "line")
    narrow = lines.where("d1 is not null").select("row", "line", "d1", "d2", place.alias("place"), "halves")
    distinct = narrow.groupBy("d1", "d2").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("copies"), F.min("halves").alias("halves"))
    distinct = stored(distinct, "distinct-lines")
    parts = distinct.select("d1", "d2", "first", F.explode("halves").alias("half"))
    common = parts.groupBy("half").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("half")
    likely = parts.join(common, "half", "left_semi").select("d1", "d2", "first").distinct()
    # Numbers in corpus order stand for the lines from here on.
    likely = stored(likely.sort("first").withColumn("no", F.monotonically_increasing_id()), "line-numbers")
    texts = lines.where("text is not null").select("row", "line", "text")
    likely = likely.withColumn("row", F.col("first.row")).withColumn("line", F.col("first.line"))
    texts = perhaps_in(texts, likely, ["row", "line"]).where("perhaps")
    likely = stored(likely.join(texts, ["row", "line"]).select("no", "d1", "d2", F.split("text", " ").alias("words")), "likely-lines")
    found = stored(variants(likely), "line-variants")
    # Lines with one gap in common are one word apart from each other; a line
    # cut at a place is one word apart from those with a gap there.
    least = found.groupBy("key").agg(
        F.min(F.when(F.col("gap"), F.col("no"))).alias("_gap"),
        F.min(F.when(~F.col("gap"), F.col("no"))).alias("_cut"),
        F.count(F.lit(1)).alias("_n"),
    )
    met = found.join(least.where("_n > 1 and _gap is not null").drop("_n"), "key")
    earlier = F.when(F.col("gap"), F.least("_gap", "_cut")).otherwise(F.col("_gap"))
    pairs = met.withColumn("earlier", earlier).where("earlier < no").groupBy("no").agg(F.min("earlier").alias("earlier"))
    pairs = pairs.join(likely, "no")
    partners = likely.select(F.col("no").alias("earlier"), F.col("words").alias("words2"))
    near = pairs.join(partners, "earlier").where(one_word_apart(F.col("words"), F.col("words2"))).select("d1", "d2", F.lit(True).alias("near"))
    doubtful = distinct.select("d1", "d2", "first", "copies").join(near, ["d1", "d2"], "left").where("copies > 1 or near")
    gone = narrow.select("row", "line", "d1", "d2", "place").join(stored(doubtful, "doubtful-lines"), ["d1", "d2"])
    gone = gone.where("near or place != first").groupBy("row").agg(F.array_sort(F.collect_list("line")).alias("removed"))
    counted = lines.groupBy("row", "doc_id").agg(F.count(F.lit(1)).alias("n_lines"))
    none = F.array().cast("array<int>")
    return counted.join(gone, "row", "left").select("row", "doc_id", "n_lines", F.coalesce("removed", none).alias("removed"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without its repeated lines; documents of which no word is left go."""
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "line-documents")
    found = repeated_lines(rows.select(F.col("_row").alias("row"), "doc_id", "text")).where("size(removed) > 0")
    joined = rows.join(found.select(F.col("row").alias("_row"), "removed"), "_row", "left")
    lines = F.split("text", "\\n")
    kept = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains("removed", i)), "\n")
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(kept)
    joined = joined.withColumn("text", text).where(F.col("removed").isNull() | (F.size(words_of("text")) > 0))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return joined.select(*docs.columns)
