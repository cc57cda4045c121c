"""Erasing customers for good from every table that names them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlake.plans.steps import run_together
from dinerlake.plans.upsert import merge_keys, months_of
from dinerlake.sources.tables import PARTITION_COLUMN, Lakehouse

# Tables with a column user_id, by layer.
CUSTOMER_TABLES = {
    "users": "silver",
    "address": "silver",
    "orders": "silver",
    "ratings": "silver",
    "dim_users": "gold",
    "dim_address": "gold",
    "fact_orders": "gold",
    "fact_ratings": "gold",
}


def delete_by_key(lake: Lakehouse, table: str, layer: str, keys: DataFrame) -> tuple[int, int]:
    """Delete the rows whose key is in ``keys``; how many went and how many are left.

    ``keys`` has the key column alone, each value once. Rows with a null key
    stay. Only months that hold such rows are rewritten; a table without any
    is left as it is.
    """
    stored = lake.stored(table)
    before, key = stored.count(), keys.columns
    named = stored.join(keys, key, "left_semi")
    if PARTITION_COLUMN in stored.columns:
        months = months_of(named)
        if not months:
            return 0, before
        kept = stored.where(F.col(PARTITION_COLUMN).isin(months)).join(keys, key, "left_anti").select(*stored.columns)
        lake.replace_partitions(kept, table, layer, emptied=[f"{PARTITION_COLUMN}={m}" for m in months])
    elif named.isEmpty():
        return 0, before
    else:
        lake.replace(stored.join(keys, key, "left_anti").select(*stored.columns), table, layer, merge_keys(lake, table))
    left = lake.stored(table).count()
    return before - left, left


def erase_customers(lake: Lakehouse, user_ids: DataFrame) -> DataFrame:
    """Erase the customers in ``user_ids`` from the eight tables that name them.

    Earlier versions of the tables that this lake object wrote are deleted,
    so no stored file holds an erased row. Folders left by other runs are
    named in an error, as only the operator of the lake may remove them.
    Raw landings and quarantined raw rows are not touched. Returns
    ``table_name``, ``rows_removed`` and ``rows_left``.
    """
    # Written down first: the ids may come from a table that is about to change.
    ids = user_ids.select("user_id").where("user_id is not null").distinct().checkpoint()
    counts = run_together(lambda t=t, layer=layer: delete_by_key(lake, t, layer, ids) for t, layer in CUSTOMER_TABLES.items())
    left = lake.remove_unused()
    if left:
        raise RuntimeError(f"earlier versions that may hold erased rows are still stored: {left}")
    rows = [(table, *count) for table, count in zip(CUSTOMER_TABLES, counts)]
    return lake.spark.createDataFrame(rows, "table_name string, rows_removed long, rows_left long")
