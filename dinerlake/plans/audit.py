"""What each landing batch adds to, changes in or repeats of earlier ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinerlake.operators.frames import keys_present
from dinerlake.sources.readers import BATCH_DATE


def _audit(name: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The audit of one entity.

    Rows shrink to two 64-bit fingerprints, copies to one row with a count. A
    key's rows in a batch are a set, known by the exclusive or of its rows'
    fingerprints, so neither their order nor copies matter. Only one narrow
    row for each key and batch is then sorted to find the batch before.
    """
    values = [c for c in rows.columns if c != BATCH_DATE]
    # Hashes skip NULLs, so which values are NULL is hashed as well.
    content = [*values, *[F.col(c).isNull() for c in values]]
    prints = {f"_print{k}": F.xxhash64(F.lit(k), *content) for k in (1, 2)}
    sent = rows.select(BATCH_DATE, *keys, *[h.alias(c) for c, h in prints.items()])
    distinct = sent.groupBy(*sent.columns).agg(F.count(F.lit(1)).alias("_copies"))
    present = F.when(keys_present(keys), True)
    # Rows without a key are no set of their own: they stay apart, so that many of them are no hot group.
    apart = F.when(~keys_present(keys), F.col("_print1")).alias("_apart")
    sets = distinct.groupBy(BATCH_DATE, *keys, apart).agg(
        F.sum("_copies").alias("_received"),
        F.count(F.lit(1)).alias("_distinct"),
        *[F.bit_xor(c).alias(c) for c in prints],
    )
    before = Window.partitionBy(*keys, "_apart").orderBy(BATCH_DATE)
    content = F.struct("_distinct", *prints)
    compared = sets.withColumn("_same", content == F.lag(content).over(before))
    return compared.groupBy(BATCH_DATE).agg(
        F.sum("_received").alias("received_rows"),
        (F.sum("_received") - F.sum("_distinct")).alias("exact_copies"),
        F.coalesce(F.sum(F.when(~keys_present(keys), F.col("_received"))), F.lit(0)).alias("null_key_rows"),
        F.count(F.when(F.col("_same").isNull(), present)).alias("new_keys"),
        F.count(F.when(~F.col("_same"), present)).alias("changed_keys"),
        F.count(F.when(F.col("_same"), present)).alias("unchanged_keys"),
    ).select(F.lit(name).alias("entity"), "*")


def batch_load_audit(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per entity and batch: rows received, copies, rows without a key, and keys new, changed or unchanged.

    A key is compared with its rows in the latest earlier batch that holds
    it, in all columns but the batch date. Different rows for one key in a
    batch are compared as a set, and are no error. A table without rows
    gives none.
    """
    return reduce(DataFrame.unionByName, [_audit(name, df, keys[name]) for name, df in tables.items()])
