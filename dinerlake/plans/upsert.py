"""Keyed upserts into any table of the lake, given by name.

The first upsert creates the table, bucketed on its merge keys, which the
catalog remembers. A batch with a ``load_date`` makes a table partitioned by
the month of each key's first load. A merge never changes that month, so a
later batch reads and rewrites only the months that its keys live in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlake.operators.frames import keys_present
from dinerlake.operators.merge import ConflictingKeyError, is_conflict_error, merge_into
from dinerlake.sources.tables import PARTITION_COLUMN, Lakehouse

LOAD_DATE = "load_date"


def with_load_month(df: DataFrame) -> DataFrame:
    """Add the storage partition column: the month of each row's load date."""
    return df.withColumn(PARTITION_COLUMN, F.substring(LOAD_DATE, 1, 7))


def months_of(df: DataFrame) -> list[str]:
    """The distinct partition months of a frame: a handful of values."""
    return sorted(r[0] for r in df.select(PARTITION_COLUMN).distinct().collect() if r[0] is not None)


def merge_keys(lake: Lakehouse, table: str) -> list[str]:
    """The keys that the catalog has for a table; empty if it was stored without."""
    found = lake.bucketing(table) if lake.exists(table) else None
    return found[1] if found else []


def upsert_table(
    lake: Lakehouse,
    table: str,
    batch: DataFrame,
    keys: Sequence[str] | None = None,
    *,
    layer: str = "silver",
    update_columns: Sequence[str] | None = None,
    add_new_columns: bool = False,
    keep_later: bool = False,
) -> DataFrame:
    """Upsert ``batch`` into the table called ``table`` and return the table.

    ``keys`` may be left out once the table exists; an empty list replaces
    the table by the batch as it is. Without ``update_columns`` a matched row
    takes every column of the batch. New columns are appended if
    ``add_new_columns`` is set and ignored otherwise. With a ``load_date``,
    the batch may hold several days, applied in order; ``keep_later`` then
    leaves rows alone that were loaded on a later day. Rows with a null key
    are left out. Upserting a batch again changes nothing, and two different
    rows for one key and day raise ``ConflictingKeyError``.
    """
    keys = merge_keys(lake, table) if keys is None else list(keys)
    dated = LOAD_DATE in batch.columns
    source = with_load_month(batch) if dated else batch
    partition_by = [PARTITION_COLUMN] if dated else None
    if not keys:
        return lake.replace(source, table, layer, partition_by=partition_by)
    if update_columns is None:
        update_columns = [c for c in batch.columns if c not in keys]
    options = {
        "update_columns": update_columns,
        "add_new_columns": add_new_columns,
        "order_by": LOAD_DATE if dated else None,
        "keep_later": keep_later,
    }
    stored = lake.stored_or_none(table)
    bucketed_by = merge_keys(lake, table)
    if stored is not None and PARTITION_COLUMN in stored.columns and not dated:
        raise ValueError(f"{table} is kept by load month, but the batch has no {LOAD_DATE}")
    try:
        if stored is None or not bucketed_by or PARTITION_COLUMN not in stored.columns:
            merged = merge_into(stored, source, keys, **options)
            partition_by = [PARTITION_COLUMN] if PARTITION_COLUMN in merged.columns else None
            return lake.replace(merged, table, layer, bucket_by=keys, partition_by=partition_by, arranged=True)
        batch_keys = source.where(keys_present(keys)).select(*keys).distinct()
        matched = stored.select(*keys, PARTITION_COLUMN).join(batch_keys, on=keys)
        touched = months_of(matched.select(PARTITION_COLUMN).unionByName(source.select(PARTITION_COLUMN)))
        target = stored.where(F.col(PARTITION_COLUMN).isin(touched))
        merged = merge_into(target, source, keys, **options)
        return lake.replace_partitions(merged, table, layer, arranged=keys == bucketed_by)
    except Exception as error:
        if is_conflict_error(error):
            raise ConflictingKeyError(f"{table}: a batch holds different rows for one key") from error
        raise
