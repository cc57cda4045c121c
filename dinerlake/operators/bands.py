"""Equal bands of rows by value, exact and with ties together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def band_bounds(rows: DataFrame, columns: Sequence[str], bands: int) -> dict[str, list]:
    """For each column, the smallest value of every band above the first that has rows.

    Rows shrink to counts per value, which are dealt by ranges of values.
    Running totals within a range start from the totals of the ranges below,
    so no task sees all values.
    """
    n = rows.count()
    stacked = F.inline(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("decimal(38,2)").alias("value")) for c in columns]))
    counts = rows.select(stacked).groupBy("name", "value").count()
    ranges = counts.repartitionByRange("name", "value").withColumn("_range", F.spark_partition_id()).checkpoint()
    below = Window.partitionBy("name").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("name", "_range").agg(F.sum("count").alias("total")).withColumn("before", F.sum("total").over(below))
    smaller = Window.partitionBy("name", "_range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    within = ranges.withColumn("within", F.sum("count").over(smaller)).join(totals, ["name", "_range"])
    less = F.coalesce("before", F.lit(0)) + F.coalesce("within", F.lit(0))
    band = F.floor(less * bands / F.lit(max(n, 1)))
    firsts = within.groupBy("name", band.alias("band")).agg(F.min("value").alias("value")).where("band > 0").collect()
    return {c: [(r.band, r.value) for r in firsts if r.name == c] for c in columns}


def equal_bands(rows: DataFrame, columns: Sequence[str], bands: int = 5) -> dict[str, Column]:
    """For each column an expression for a row's band, from 1 to ``bands``.

    A row's band is 1 + floor(bands * b / n), where n is the number of rows
    and b that of rows with a smaller value, so equal values share a band.
    Columns are numbers with at most two decimals and no nulls. ``rows`` is
    read twice; keep it if it is costly.
    """
    bounds = band_bounds(rows, columns, bands)

    def reached(c: str) -> Column:
        return F.array_max(F.array(F.lit(1), *[F.when(F.col(c) >= F.lit(v), int(band) + 1) for band, v in bounds[c]]))

    return {c: reached(c) for c in columns}
