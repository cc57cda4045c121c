"""Telling rows that a join can leave out before they are moved.

The keys of one side become a bitmap of fixed size, which every executor gets.
However many keys there are, the bitmap stays as small; with very many it only
lets more rows through, which the join itself then drops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITMAP_BITS = 2**25  # 4 MB, in rows of 32,768 bits


def perhaps_in(rows: DataFrame, some: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``perhaps``: false for rows whose keys are surely not among those of ``some``."""
    place = F.pmod(F.xxhash64(*keys), F.lit(BITMAP_BITS))
    part, bit = F.call_function("bitmap_bucket_number", place), F.call_function("bitmap_bit_position", place)
    bits = some.groupBy(part.alias("_part")).agg(F.call_function("bitmap_construct_agg", bit).alias("_bits"))
    rows = rows.withColumn("_part", part).join(F.broadcast(bits), "_part", "left").withColumn("_bit", bit)
    byte = F.expr("cast(conv(hex(substring(_bits, cast(_bit div 8 as int) + 1, 1)), 16, 10) as int)")
    held = F.getbit(byte, F.col("_bit") % 8) == 1
    return rows.withColumn("perhaps", F.coalesce(held, F.lit(False))).drop("_part", "_bits", "_bit")
