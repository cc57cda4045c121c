"""Quality rules: repetition, length, likeness to trusted text, and toxic words.

Besides fixed rules, a document is judged by how much likelier its words and
word pairs are under a multinomial of trusted documents than under one of the
whole corpus. N-grams are hashed to a fixed number of bins, so the model has
the same size for any corpus. The mean log-likelihood ratio of a document's
n-grams is compared with a fixed threshold.

A few insults vanish in that mean. So a document also fails if it has a single
n-gram that marks toxic text: one that is too frequent in documents labelled
toxic for its part of the whole corpus, and rare in those labelled otherwise.
These are told apart by their full hashes, as in bins a long text would meet
one of them by accident.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerlake.llm.storage import stored
from dinerlake.llm.words import SPACE, after, bound, words_of

BINS = 1 << 18
TRUSTED_DOCUMENTS = 20_000
THRESHOLD = -0.3
PRIOR = 5.0
TOXIC_SHARE = 0.8
BROADCAST_IDS = 1_000_000
WINDOW = 8
SYMBOLS = "#*$%&|<>"


def ngrams(words: Column) -> Column:
    """Hashes of a text's words and of its pairs of neighbouring words."""

    def with_pairs(hashes: Column) -> Column:
        first = F.slice(hashes, 1, F.greatest(F.size(hashes) - 1, F.lit(0)))
        return F.concat(hashes, F.zip_with(first, after(hashes, 1), lambda a, b: F.xxhash64(a, b)))

    return bound(F.transform(words, lambda w: F.xxhash64(w)), with_pairs)


def bin_of(ngram: Column) -> Column:
    return ngram.bitwiseAND(F.lit(BINS - 1)).cast("int")


def trusted_ids(labels: DataFrame) -> DataFrame:
    """At most TRUSTED_DOCUMENTS ids of documents labelled good and not toxic, by the hash of their id."""
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCUMENTS)


def bin_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How many n-grams of the whole corpus, and of trusted documents, each bin has."""
    trusted = F.broadcast(trusted_ids(labels).withColumn("_trusted", F.lit(1)))
    marked = docs.select("doc_id", "text").join(trusted, "doc_id", "left")
    bins = marked.select("_trusted", F.explode(ngrams(words_of("text"))).alias("ngram")).select("_trusted", bin_of(F.col("ngram")).alias("bin"))
    counts = bins.groupBy("bin").agg(F.count(F.lit(1)).alias("_all"), F.count("_trusted").alias("_good"))
    return docs.sparkSession.range(BINS).withColumnRenamed("id", "bin").join(counts, "bin", "left").na.fill(0)


def likelihood_ratios(counts: DataFrame) -> DataFrame:
    """One row with one array: each bin's log ratio of trusted count to expected count.

    Rare bins stay near 0, and without trusted text all are 0.
    """
    table = counts.agg(
        F.sum("_all").alias("_n_all"),
        F.sum("_good").alias("_n_good"),
        F.array_sort(F.collect_list(F.struct("bin", "_all", "_good"))).alias("_bins"),
    )
    part = F.coalesce(F.try_divide("_n_good", "_n_all"), F.lit(0.0))
    ratio = F.transform("_bins", lambda b: F.log((b["_good"] + PRIOR) / (b["_all"] * F.col("_part") + PRIOR)).cast("float"))
    return table.withColumn("_part", part).select(ratio.alias("ratios"))


def surprise(n: Column, expected: Column) -> Column:
    """The chance of n cases or more where so many are expected is below exp(-surprise)."""
    return F.when(n > expected, n * F.log(n / expected) - n + expected).otherwise(0.0)


def toxic_ngrams(docs: DataFrame, labels: DataFrame, counts: DataFrame) -> DataFrame:
    """One row with one array: the n-grams that mark toxic text.

    Candidates are more frequent in documents labelled toxic than their bins'
    part of the whole corpus explains. Of the labelled documents that have one,
    TOXIC_SHARE and more are toxic. Either has to be rarer by chance than one
    in all n-grams of toxic text.
    """
    labelled = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))

    def texts(toxic: int) -> DataFrame:
        ids = labelled.where(F.col("_toxic") == toxic).select("doc_id")
        few = ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
        return docs.select("doc_id", "text").join(F.broadcast(ids) if few else ids, "doc_id", "left_semi").select("text")

    def found(texts: DataFrame) -> DataFrame:
        return texts.select(F.explode(F.array_distinct(ngrams(words_of("text")))).alias("ngram"))

    # Copies of one text are no further evidence; they mostly agree in their least window.
    least = F.coalesce(F.array_min(window_hashes(words_of("text"))), F.xxhash64("text"))
    toxic = stored(found(texts(1).groupBy(least.alias("_least")).agg(F.min("text").alias("text"))).groupBy("ngram").agg(F.count(F.lit(1)).alias("_n")), "toxic-ngrams")
    totals = toxic.agg(F.sum("_n").alias("_n_toxic"), F.count(F.lit(1)).alias("_kinds")).crossJoin(counts.agg(F.sum("_all").alias("_n_all")))
    likely = toxic.where("_n > 1").withColumn("bin", bin_of(F.col("ngram"))).join(counts.select("bin", "_all"), "bin").crossJoin(F.broadcast(totals))
    likely = likely.where(surprise(F.col("_n"), F.col("_all") * F.col("_n_toxic") / F.col("_n_all")) > F.log("_kinds"))
    likely = stored(likely.select("ngram", "_n", "_kinds"), "likely-toxic-ngrams")
    clean = found(texts(0)).join(F.broadcast(likely.select("ngram")), "ngram").groupBy("ngram").agg(F.count(F.lit(1)).alias("_clean"))
    share = labelled.agg(F.avg("_toxic").alias("_share"))
    marks = likely.join(clean, "ngram", "left").na.fill(0, ["_clean"]).crossJoin(F.broadcast(share))
    both = F.col("_n") + F.col("_clean")
    marks = marks.where((F.col("_n") >= TOXIC_SHARE * both) & ((F.col("_share") == 1) | (surprise(F.col("_n"), both * F.col("_share")) > F.log("_kinds"))))
    return marks.agg(F.collect_list("ngram").alias("ngrams"))


def window_hashes(words: Column) -> Column:
    """A hash for each window of eight words, from hashes of two and of four."""

    def wider(runs: Column, width: int) -> Column:
        first = F.slice(runs, 1, F.greatest(F.size(runs) - width, F.lit(0)))
        return F.zip_with(first, after(runs, width), lambda a, b: F.xxhash64(a, b))

    singles = F.transform(words, lambda w: F.xxhash64(w))
    return bound(singles, lambda one: bound(wider(one, 1), lambda two: bound(wider(two, 2), lambda four: wider(four, 4))))


def repeated_words(runs: Column) -> Column:
    """Words covered by the windows that occur more than once.

    ``runs`` has a hash for each window, by its first word. Equal windows meet
    by sorting; only texts that have some are sorted.
    """

    def places(sorted_runs: Column) -> Column:
        """First words of the windows that equal a neighbour in hash order, in text order."""
        hashes = F.transform(sorted_runs, lambda r: r["h"])
        like_next = F.zip_with(hashes, after(hashes, 1), lambda a, b: F.coalesce(a == b, F.lit(False)))
        like_last = F.concat(F.array(F.lit(False)), like_next)
        repeated = F.zip_with(like_next, like_last, lambda a, b: a | b)
        marked = F.zip_with(sorted_runs, repeated, lambda run, again: F.when(again, run["i"]))
        return F.array_sort(F.filter(marked, lambda i: i.isNotNull()))

    def covered(at: Column) -> Column:
        steps = F.zip_with(at, after(at, 1), lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda n, x: n + x)

    in_order = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = F.size(F.array_distinct(runs)) < F.size(runs)
    return F.when(repeated, bound(bound(in_order, places), covered)).otherwise(0).cast("long")


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with its rule figures, ``score``, ``toxic``, ``base_failed`` and ``kept``.

    A null or empty text has no words and fails the length rule. The text and
    other columns of ``docs`` stay; columns with the names of the figures are
    replaced.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACE, "") != "")
    out = docs.withColumn("_words", words_of("text")).withColumn("_runs", window_hashes(F.col("_words"))).withColumn("_lines", lines)
    out = out.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.translate(text, SPACE, "")).cast("long"),
            "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": repeated_words(F.col("_runs")),
            "_ngrams": ngrams(F.col("_words")),
        }
    ).drop("_words", "_runs", "_lines")
    counts = stored(bin_counts(docs, labels), "ngram-bins")
    # The table of ratios is one value for all rows; the optimizer puts it into
    # the sum below, so it is not copied into rows.
    out = out.withColumn("_ratios", likelihood_ratios(counts).scalar())
    total = F.aggregate("_ngrams", F.lit(0.0), lambda sum_, n: sum_ + F.get("_ratios", bin_of(n)))
    toxic = F.arrays_overlap("_ngrams", toxic_ngrams(docs, labels, counts).scalar())
    out = out.withColumn("_total", total).withColumn("toxic", toxic).drop("_ratios", "_ngrams")
    out = out.withColumn("score", F.col("_total") / F.greatest(2 * F.col("n_words") - 1, F.lit(1))).drop("_total")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return out.withColumn("base_failed", failed).withColumn("kept", ~failed & ~F.col("toxic") & (F.col("score") >= THRESHOLD))
