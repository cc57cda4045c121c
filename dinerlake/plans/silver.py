"""Bronze → silver loads: full replaces and keyed incremental upserts.

A full load replaces a silver table by one dated batch, cleaned, copies and
NULL keys included. An incremental load sets rows with a NULL key aside in
the quarantine folder, then upserts the batch into the table on the
entity's key (see ``dinerlake.operators.merge``).

Several batches can be applied in one incremental load; they are applied in
ascending ``batch_date`` order, which gives the same table as loading them
one day at a time, in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlake.operators.frames import keys_present, null_key_rows
from dinerlake.operators.merge import ConflictingKeyError, merge_into
from dinerlake.plans.entities import ENTITIES, Entity, entity
from dinerlake.plans.steps import run_together
from dinerlake.plans.upsert import upsert_table
from dinerlake.sources.readers import BATCH_DATE, Landing
from dinerlake.sources.tables import Lakehouse

LOAD_TYPES = ("full", "incremental")
LAYER = "silver"


def check_load_type(load_type: str) -> str:
    """Exactly 'full' or 'incremental'; anything else is an error."""
    if load_type not in LOAD_TYPES:
        raise ValueError(f"unknown load type {load_type!r}; use 'full' or 'incremental'")
    return load_type


def select_batches(
    bronze: DataFrame,
    dates: str | Sequence[str] | None = None,
    *,
    before: str | None = None,
    until: str | None = None,
) -> DataFrame:
    """Restrict raw rows to some batch dates (all of them by default)."""
    if isinstance(dates, str):
        bronze = bronze.where(F.col(BATCH_DATE) == F.lit(dates))
    elif dates is not None:
        bronze = bronze.where(F.col(BATCH_DATE).isin(list(dates)))
    if before is not None:
        bronze = bronze.where(F.col(BATCH_DATE) < F.lit(before))
    if until is not None:
        bronze = bronze.where(F.col(BATCH_DATE) <= F.lit(until))
    return bronze


def cleaned_batch(spark: SparkSession, landing: Landing, name: str, schedule_date: str) -> DataFrame:
    """One dated batch of an entity, cleaned, every row kept."""
    e = entity(name)
    batch = landing.read_batch(spark, e.name, e.schema, schedule_date)
    return e.cleaned(batch, schedule_date)


def load_full(lake: Lakehouse, landing: Landing, name: str, schedule_date: str) -> DataFrame:
    """Replace a silver table by one cleaned batch; returns the new table.

    Rows are written where they are read, NULL keys included. The next
    incremental load arranges the table by key.
    """
    e = entity(name)
    return upsert_table(lake, e.name, cleaned_batch(lake.spark, landing, name, schedule_date), (), layer=LAYER)


def upsert_batches(
    lake: Lakehouse,
    e: Entity,
    bronze: DataFrame,
    *,
    keys: Sequence[str] | None = None,
    update_columns: Sequence[str] | None = None,
    add_new_columns: bool = False,
    part: str = "batch",
) -> DataFrame:
    """Quarantine NULL keys, then upsert raw batches into the silver table.

    ``bronze`` holds raw rows with a ``batch_date``; with no keys the table
    is replaced by the batch as it is. ``part`` names a load that brings only
    some of a day's rows, so that its rejected rows get a folder of their own.
    """
    keys = e.keys if keys is None else tuple(keys)
    steps = [
        lambda: upsert_table(
            lake,
            e.name,
            e.cleaned(bronze, F.col(BATCH_DATE)),
            keys,
            layer=LAYER,
            update_columns=update_columns,
            add_new_columns=add_new_columns,
        )
    ]
    if keys:
        # The quarantine write reads only rows with a NULL key, a filter the
        # Parquet scan can answer from row-group NULL counts; it runs beside
        # the merge as its own job.
        steps.append(lambda: lake.write_quarantine(null_key_rows(bronze, keys), e.name, part, bronze))
    return run_together(steps)[0]


def check_same_day_rows(lake: Lakehouse, e: Entity, bronze: DataFrame) -> None:
    """Raise if a key already has a different row from the same batch date.

    Needed where a day arrives in several loads, each of which sees only its
    own rows.
    """
    stored = lake.read_or_none(e.name)
    if stored is None:
        return
    new = e.cleaned(bronze, F.col(BATCH_DATE)).where(keys_present(e.keys)).select(*stored.columns)
    days = [r[0] for r in new.select("load_date").distinct().collect()]
    row = F.struct(*stored.columns)
    old = stored.where(F.col("load_date").isin(days)).select(*e.keys, "load_date", row.alias("_old"))
    both = new.select(*e.keys, "load_date", row.alias("_new")).join(old, [*e.keys, "load_date"])
    if not both.where(~F.col("_new").eqNullSafe(F.col("_old"))).isEmpty():
        raise ConflictingKeyError(f"{e.name}: a batch date holds different rows for one key")


def load_incremental(
    lake: Lakehouse,
    landing: Landing,
    name: str,
    dates: str | Sequence[str] | None = None,
    *,
    before: str | None = None,
    keys: Sequence[str] | None = None,
    update_columns: Sequence[str] | None = None,
    add_new_columns: bool = False,
) -> DataFrame:
    """Upsert dated batches (all by default) into a silver table, in date order."""
    e = entity(name)
    bronze = select_batches(landing.read_all(lake.spark, e.name, e.schema), dates, before=before)
    return upsert_batches(lake, e, bronze, keys=keys, update_columns=update_columns, add_new_columns=add_new_columns)


def load_entity(lake: Lakehouse, landing: Landing, name: str, schedule_date: str, load_type: str) -> DataFrame:
    """Load one entity's batch for a schedule date, by full replace or upsert."""
    if check_load_type(load_type) == "incremental":
        return load_incremental(lake, landing, name, schedule_date)
    return load_full(lake, landing, name, schedule_date)


def current_rows(
    spark: SparkSession,
    landing: Landing,
    name: str,
    *,
    keys: Sequence[str] | None = None,
    update_columns: Sequence[str] | None = None,
    before: str | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The silver table that replaying every batch would leave, as a plan.

    Nothing is written: this is the same upsert a replay performs, computed
    from the landing in one pass, for reports that need current rows without
    a lake. It raises on conflicting rows in a batch, like a load.

    ``columns`` keeps only those columns (with the keys and ``load_date``)
    through the shuffles. Two batch rows that differ only in a dropped
    column are still told apart by a 64-bit fingerprint of the whole
    cleaned row, so the conflict check keeps its meaning.
    """
    e = entity(name)
    keys = e.keys if keys is None else tuple(keys)
    bronze = select_batches(landing.read_all(spark, e.name, e.schema), before=before)
    cleaned = e.cleaned(bronze, F.col(BATCH_DATE))
    if columns is not None:
        kept = [c for c in cleaned.columns if c in keys or c in columns or c == "load_date"]
        values = [c for c in cleaned.columns if c not in keys]
        # xxhash64 skips NULL inputs, so the NULL pattern is hashed as well.
        nulls = [F.col(c).isNull() for c in values]
        cleaned = cleaned.select(*kept, F.xxhash64(*values, *nulls).alias("__fingerprint"))
    current = merge_into(None, cleaned, keys, update_columns=update_columns, order_by="load_date")
    return current.drop("__fingerprint") if columns is not None else current


def current_silver(spark: SparkSession, landing: Landing) -> dict[str, DataFrame]:
    """``current_rows`` of all eight entities."""
    return {name: current_rows(spark, landing, name) for name in ENTITIES}
