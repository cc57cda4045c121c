"""Second chance for quarantined rows whose missing key has been looked up.

The source sends repairs that name a rejected row and give its key. Repaired
rows are loaded as if they had arrived complete on their own day, and leave
the quarantine; the others stay there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlake.operators.frames import keys_present
from dinerlake.plans.entities import entity
from dinerlake.plans.silver import LAYER, select_batches
from dinerlake.plans.upsert import upsert_table
from dinerlake.sources.readers import BATCH_DATE, Landing
from dinerlake.sources.tables import PART_COLUMN, QUARANTINE_LAYER, Lakehouse

REPAIRED_DATE = "quarantined_date"


def usable_repairs(repairs: DataFrame, name_by: str, key: str) -> DataFrame:
    """The key that the latest repair gives each rejected row; none if that repair found no key."""
    latest = repairs.groupBy(name_by, REPAIRED_DATE).agg(F.max_by(F.struct(key), BATCH_DATE).alias("_repair"))
    latest = latest.select(name_by, F.col(REPAIRED_DATE).alias(BATCH_DATE), F.col(f"_repair.{key}").alias("_repaired"))
    return latest.where("_repaired is not null")


def replay_quarantine(
    lake: Lakehouse,
    landing: Landing,
    name: str,
    repairs: DataFrame,
    name_by: str,
    dates: str | Sequence[str] | None = None,
) -> DataFrame:
    """Load the repaired rows of an entity's quarantined batches (all by default).

    ``repairs`` names a rejected row by its ``name_by`` value and its batch,
    ``quarantined_date``, and holds the entity's key. A repaired row keeps its
    batch date as load date and never replaces a row loaded on a later day.
    It is compared with the rows that its batch brought for the same key, as
    it would have been on its day: a different one is a conflict. Returns the
    silver table. Replaying again changes nothing.
    """
    e = entity(name)
    (key,) = e.keys
    table = f"{QUARANTINE_LAYER}_{name}"
    rejected = lake.read_or_none(table)
    if rejected is None:
        return lake.read(name)
    rejected = select_batches(rejected, dates)
    marked = rejected.join(usable_repairs(repairs, name_by, key), [name_by, BATCH_DATE], "left")
    marked = marked.select(*rejected.columns, "_repaired").checkpoint()
    repaired = marked.where(F.col("_repaired").isNotNull()).withColumn(key, F.col("_repaired"))
    repaired = repaired.drop("_repaired", PART_COLUMN)
    days = [r[0] for r in repaired.select(BATCH_DATE).distinct().collect()]
    if not days:
        return lake.read(name)
    sent = select_batches(landing.read_all(lake.spark, name, e.schema), days).where(keys_present(e.keys))
    rivals = sent.join(repaired.select(key, BATCH_DATE).distinct(), [key, BATCH_DATE], "left_semi")
    complete = repaired.unionByName(rivals.select(*repaired.columns))
    merged = upsert_table(lake, name, e.cleaned(complete, F.col(BATCH_DATE)), e.keys, layer=LAYER, keep_later=True)
    # Only now, with the rows in their table, may they leave the quarantine.
    parts = marked.where(F.col("_repaired").isNotNull()).select(BATCH_DATE, PART_COLUMN).distinct()
    touched = [f"{BATCH_DATE}={day}/{PART_COLUMN}={part}" for day, part in parts.collect()]
    left = marked.where(F.col("_repaired").isNull()).drop("_repaired").join(parts, [BATCH_DATE, PART_COLUMN], "left_semi")
    lake.replace_partitions(left.select(*rejected.columns), table, QUARANTINE_LAYER, emptied=touched)
    return merged
