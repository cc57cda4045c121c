"""Mix the sources of a corpus to target shares of words.

Each source's words are packed into blocks of one fixed length. A source
gets as many slots in the mix as its target asks for; every slot falls into
a random output shard, so a source's counts over the shards are multinomial
while its total is exact. A pseudorandom permutation of a source's block
numbers says which block each of its slots takes, pass after pass, so no
block comes again before all have come. Joining slots with blocks on source
and block number gives the mix.

Everything random is a hash of numbers, so a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinerlake.llm.storage import stored
from dinerlake.llm.words import words_of

BLOCK_WORDS = 256
SHARD_WORDS = 10_000_000
MOST_REPEATS = 3
BUCKETS = 1024
MIXING_STEPS = 16
SLOTS_PER_ROW = 4096


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source``, ``source_no``, ``source_size``, ``target``: one row per source.

    Sources in code-point order, null last, weigh 1, 2, 3 and so on again.
    Targets share all words by weight; none is above three times its source,
    and what a source cannot take is shared by weight among the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = totals.withColumn("source_no", number).withColumn("_weight", 1 + F.pmod("source_no", F.lit(3)))
    # Sources fill up in order of size by weight. With the first k of them
    # full, the others share what is left; the right k is the first at which
    # the next source is not overfull, and later ones give lower shares.
    filling = Window.orderBy(F.col("source_size") / F.col("_weight"), "source_no")
    earlier, later = (filling.rowsBetween(*r) for r in ((Window.unboundedPreceding, -1), (0, Window.unboundedFollowing)))
    cap = MOST_REPEATS * F.col("source_size")
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(cap).over(earlier), F.lit(0))
    share = left / F.sum("_weight").over(later)
    weighed = weighed.withColumn("_share", F.when(share * F.col("_weight") <= cap, share))
    target = F.least(cap.cast("double"), F.max("_share").over(Window.partitionBy()) * F.col("_weight"))
    return weighed.select("source", "source_no", "source_size", F.coalesce(target, F.lit(0.0)).alias("target"))


def permuted(index: Column, size: Column, key: Column, back: bool = False) -> Column:
    """A pseudorandom permutation of 0 to ``size`` - 1, chosen by ``key``, or its inverse.

    Each step pairs the numbers off and swaps the pairs that a hash picks, so
    every step is a permutation for any size, and undoes itself.
    """

    def step(at: Column, k: Column) -> Column:
        partner = F.pmod(F.xxhash64(key, k) % size - at, size)
        swap = F.xxhash64(F.greatest(at, partner), key, k) % 2 == 0
        return F.when(swap, partner).otherwise(at)

    steps = (MIXING_STEPS - 1, 0) if back else (0, MIXING_STEPS - 1)
    return F.aggregate(F.sequence(*map(F.lit, steps)), index.cast("long"), step)


def mix_slots(targets: DataFrame) -> DataFrame:
    """``source_no``, ``slot``, ``block``, ``words``, ``shard``: what fills the mix.

    The last slot of a source takes only the first words of its block, as
    many as the target still lacks.
    """
    size, blocks = F.col("source_size"), F.ceil(F.col("source_size") / BLOCK_WORDS)
    sources = targets.where("source_size > 0").withColumn("_blocks", blocks)
    sources = sources.withColumn("_passes", F.floor(F.round("target") / size))
    sources = sources.withColumn("_rest", F.round("target").cast("long") - F.col("_passes") * size)
    # The last block of a source may be short. If the last pass takes all of
    # it before the target is met, the missing words come from further slots.
    lack = F.col("_blocks") * BLOCK_WORDS - size
    short_at = permuted(F.col("_blocks") - 1, F.col("_blocks"), F.col("source_no"), back=True)
    short_used = F.col("_rest") - short_at * BLOCK_WORDS > BLOCK_WORDS - lack
    sources = sources.withColumn("_rest", F.col("_rest") + F.when(short_used, lack).otherwise(0))
    slots = F.col("_passes") * F.col("_blocks") + F.ceil(F.col("_rest") / BLOCK_WORDS)
    sources = sources.withColumn("_slots", slots).where("_slots > 0")
    runs = sources.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_slots") - 1) / SLOTS_PER_ROW))).alias("_run"))
    first = F.col("_run") * SLOTS_PER_ROW
    last = F.least(first + SLOTS_PER_ROW, F.col("_slots")) - 1
    slots = runs.repartition("source_no", "_run").select("*", F.explode(F.sequence(first, last)).alias("slot"))
    left = F.col("_rest") - (F.col("slot") - F.col("_passes") * F.col("_blocks")) * BLOCK_WORDS
    words = F.when(F.col("slot") < F.col("_passes") * F.col("_blocks"), BLOCK_WORDS).otherwise(F.least(F.lit(BLOCK_WORDS), left))
    total = targets.agg(F.ceil(F.sum("source_size") / SHARD_WORDS).alias("n"))
    return slots.select(
        "source_no",
        "slot",
        permuted(F.pmod("slot", "_blocks"), F.col("_blocks"), F.col("source_no")).alias("block"),
        words.cast("long").alias("words"),
        F.pmod(F.xxhash64("source_no", "slot", F.lit("shard")), total.scalar()).alias("shard"),
    )


def place_in_sources(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds ``first``, the words of a row's source before it, and the source's target.

    ``rows`` has ``row``, ``doc_id``, ``source`` and ``size``. A source is
    summed in many buckets first, so no task reads a whole source.
    """
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS)))
    rows = rows.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    sums = rows.groupBy("source_no", "_bucket").agg(F.sum("size").alias("_sum"))
    earlier = Window.partitionBy("source_no").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("source_no", "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("source_no", "_bucket").orderBy("doc_id", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(sums, ["source_no", "_bucket"])
    return placed.withColumn("first", F.col("_inside") + F.col("_offset")).drop("_inside", "_offset", "_bucket")


def mixed_pieces(placed: DataFrame, slots: DataFrame) -> DataFrame:
    """Which words of which row each slot takes: ``row``, ``shard``, ``slot``, ``start``, ``taken``."""
    end = F.col("first") + F.col("size")
    pieces = placed.where("size > 0").select(
        "row",
        "source_no",
        "first",
        end.alias("_end"),
        F.explode(F.sequence(F.floor(F.col("first") / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS))).alias("block"),
    )
    begin = F.greatest("first", F.col("block") * BLOCK_WORDS)
    taken = F.least("_end", F.col("block") * BLOCK_WORDS + F.col("words")) - begin
    # Slots are made from a few rows, but grow with the corpus: too many to broadcast.
    joined = pieces.join(slots.hint("merge"), ["source_no", "block"])
    return joined.select("row", "shard", "slot", (begin - F.col("first")).alias("start"), taken.alias("taken")).where("taken > 0")


def mix(docs: DataFrame) -> DataFrame:
    """One row per document with its source's target and ``taken``, the words the mix takes of it.

    Repeats count. A null or empty text has size 0 and is never taken; a null
    source is a source of its own; an empty table gives an empty result.
    """
    rows = docs.select("doc_id", "source", F.size(words_of("text")).cast("long").alias("size"))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "mixing-sizes")
    targets = stored(source_targets(rows), "mixing-targets")
    placed = place_in_sources(rows, targets)
    taken = mixed_pieces(placed, mix_slots(targets)).groupBy("row").agg(F.sum("taken").alias("taken"))
    return placed.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source"
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents: the columns of ``docs``, with the texts that the mix takes.

    A document that comes several times gives a row for each pass; each row's
    text has the words taken in that pass, in order, with the white space
    after them, and ``n_chars``, where there is such a column, is its length.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "mixing-documents")
    sizes = stored(rows.select(F.col("_row").alias("row"), "doc_id", "source", F.size(words_of("text")).cast("long").alias("size")), "mixing-sizes")
    targets = stored(source_targets(sizes), "mixing-targets")
    placed = place_in_sources(sizes, targets)
    blocks = targets.select("source_no", F.ceil(F.col("source_size") / BLOCK_WORDS).alias("_blocks"))
    slots = mix_slots(targets).join(blocks, "source_no").withColumn("shard", F.floor(F.col("slot") / F.col("_blocks")))
    passes = mixed_pieces(placed, slots).groupBy(F.col("row").alias("_row"), F.col("shard").alias("_pass"))
    passes = passes.agg(F.sort_array(F.collect_list(F.struct("start", "taken"))).alias("_pieces"), F.sum("taken").alias("_taken"))
    spaced = F.regexp_extract_all(F.ltrim("text"), F.lit("[^ \\t-\\r]+[ \\t-\\r]*"), F.lit(0))
    part = F.flatten(F.transform("_pieces", lambda p: F.slice(F.col("_spaced"), p["start"] + 1, p["taken"])))
    joined = rows.join(passes, "_row").join(sizes.select(F.col("row").alias("_row"), F.col("size").alias("_size")), "_row")
    whole = F.col("_taken") == F.col("_size")
    joined = joined.withColumn("_spaced", F.when(~whole, spaced))
    joined = joined.withColumn("text", F.when(whole, F.col("text")).otherwise(F.array_join(part, "")))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return joined.select(*docs.columns)
