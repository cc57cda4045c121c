"""Taking back a faulty landing day from tables that are already loaded."""

from __future__ import annotations

from pyspark.sql import functions as F

from dinerlake.operators.merge import merge_into
from dinerlake.plans.entities import ENTITIES, entity
from dinerlake.plans.gold import build_gold
from dinerlake.plans.silver import LAYER, select_batches
from dinerlake.plans.steps import run_together
from dinerlake.plans.upsert import LOAD_DATE, months_of
from dinerlake.sources.readers import BATCH_DATE, Landing
from dinerlake.sources.tables import PARTITION_COLUMN, QUARANTINE_LAYER, Lakehouse


def withdraw_batch(lake: Lakehouse, landing: Landing, name: str, date: str) -> bool:
    """Undo what the batch of ``date`` changed in a silver table; whether it had changed anything.

    A key whose row came from that batch gets back its row of the latest
    earlier batch, or goes if there is none. Only the raw rows of such keys and
    the months that hold them are read and rewritten. The batch's rejected rows
    leave the quarantine.
    """
    e = entity(name)
    rejected = f"{QUARANTINE_LAYER}_{name}"
    if lake.exists(rejected):
        gone = [p for p in lake.partitions(rejected) if p.startswith(f"{BATCH_DATE}={date}/")]
        if gone:
            lake.replace_partitions(lake.stored(rejected).limit(0), rejected, QUARANTINE_LAYER, emptied=gone)
    stored = lake.stored(name)
    withdrawn = stored.where(F.col(LOAD_DATE) == date).select(*e.keys, PARTITION_COLUMN)
    months = months_of(withdrawn)
    if not months:
        return False
    earlier = select_batches(landing.read_all(lake.spark, name, e.schema), before=date)
    earlier = earlier.join(withdrawn.select(*e.keys), list(e.keys), "left_semi").select(*earlier.columns)
    restored = merge_into(None, e.cleaned(earlier, F.col(BATCH_DATE)), e.keys, order_by=LOAD_DATE)
    # A key stays in the month of its first load, where later merges look for it.
    restored = restored.join(withdrawn, list(e.keys))
    kept = stored.where(F.col(PARTITION_COLUMN).isin(months) & ~F.col(LOAD_DATE).eqNullSafe(date))
    rows = kept.unionByName(restored, allowMissingColumns=True).select(*stored.columns)
    lake.replace_partitions(rows, name, LAYER, emptied=[f"{PARTITION_COLUMN}={m}" for m in months])
    return True


def withdraw_day(lake: Lakehouse, landing: Landing, date: str) -> None:
    """Leave all silver tables as if nothing had landed on ``date``, and rebuild gold from them.

    Raw landings are not touched. Withdrawing a day again changes nothing.
    """
    run_together(lambda n=name: withdraw_batch(lake, landing, n, date) for name in ENTITIES)
    build_gold(lake)
