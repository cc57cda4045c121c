"""What was known before a moment: totals over strictly earlier events."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SECOND = 1_000_000
WEEK = 7 * 86400 * SECOND


def totals_before(
    events: DataFrame, key: str, sums: Mapping[str, Column], latest: Mapping[str, Column] = {}, known: DataFrame | None = None
) -> DataFrame:
    """``events`` with totals over the strictly earlier events of their ``key``.

    Events happen ``at`` a microsecond; those of one moment do not count for
    each other. ``sums`` are added up (0 where nothing came before), of
    ``latest`` the largest value is taken (NULL where nothing came before). An
    event without a key has NULL totals.

    Each week of a key is swept on its own, on top of the totals of the weeks
    before, so the busiest key is spread over as many tasks as it has weeks.
    ``known`` may give the same events with fewer columns, where those are
    cheaper to compute, for the totals of whole weeks.
    """
    week = F.floor(F.col("at") / WEEK).alias("_week")
    totals = [*[F.sum(v).alias(f"_{c}") for c, v in sums.items()], *[F.max(v).alias(f"_{c}") for c, v in latest.items()]]
    weeks = (events if known is None else known).where(F.col(key).isNotNull()).groupBy(key, week).agg(*totals)
    before = Window.partitionBy(key).orderBy("_week").rowsBetween(Window.unboundedPreceding, -1)
    carried = weeks.select(
        key, "_week", *[F.sum(f"_{c}").over(before).alias(f"_{c}") for c in sums], *[F.max(f"_{c}").over(before).alias(f"_{c}") for c in latest]
    )
    so_far = Window.partitionBy(key, "_week").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)

    def of_key(total: Column, name: str) -> Column:
        return F.when(F.col(key).isNotNull(), total).alias(name)

    none = F.lit(0)
    return events.select("*", week).join(carried, [key, "_week"], "left").select(
        *events.columns,
        *[of_key(F.coalesce(F.sum(v).over(so_far), none) + F.coalesce(f"_{c}", none), c) for c, v in sums.items()],
        *[of_key(F.greatest(F.max(v).over(so_far), f"_{c}"), c) for c, v in latest.items()],
    )
