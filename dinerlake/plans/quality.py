"""Data-quality checks over raw landings and current silver tables.

All checks are aggregations whose first step runs map-side, so a column
value, key or group of copies holding a large share of the rows is reduced
inside each map task before any shuffle. Results are small (one row per
table, column or relation) and are built as unions of per-table plans.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinerlake.functions.columns import plain_seconds_to_timestamp, utc_day
from dinerlake.operators.frames import keys_present, null_key_rows
from dinerlake.sources.readers import BATCH_DATE
from dinerlake.sources.tables import Lakehouse


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _cells(df: DataFrame, table: str) -> DataFrame:
    """Every cell of a table as (table_name, column_name, value text, blank)."""
    cells = []
    for f in df.schema.fields:
        text = F.col(f.name).cast("string")
        blank = (F.trim(F.col(f.name)) == "") if isinstance(f.dataType, T.StringType) else F.lit(False)
        cells.append(F.struct(F.lit(f.name).alias("column_name"), text.alias("value"), blank.alias("blank")))
    return df.select(F.lit(table).alias("table_name"), F.inline(F.array(*cells)))


def data_quality_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, blank texts and exact distinct values of every column.

    Cells are counted per distinct value first (a partial aggregate per map
    task), then per column, so the exact distinct count needs no set of
    values in any one task. Columns of a table without rows count 0.
    """
    cells = _union([_cells(df, name) for name, df in tables.items()])
    per_value = cells.groupBy("table_name", "column_name", "value", "blank").agg(F.count(F.lit(1)).alias("_n"))
    counted = per_value.groupBy("table_name", "column_name").agg(
        F.sum("_n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("_n"))).alias("null_count"),
        F.sum(F.when(F.col("blank"), F.col("_n"))).alias("blank_count"),
        F.count("value").alias("distinct_count"),
    )
    names = [(table, column) for table, df in tables.items() for column in df.columns]
    listed = cells.sparkSession.createDataFrame(names, "table_name string, column_name string")
    return listed.join(counted, ["table_name", "column_name"], "left").fillna(0)


def duplicate_key_report(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per raw table: rows, exact copies, NULL keys, keys and keys in many batches."""
    parts = []
    for name, df in tables.items():
        key = list(keys[name])
        distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        rows = distinct_rows.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("row_count"),
            (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).alias("exact_copies"),
            F.coalesce(F.sum(F.when(~keys_present(key), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        ).withColumn("table_name", F.lit(name))
        per_key = (
            distinct_rows.where(keys_present(key))
            .groupBy(*key)
            .agg(F.count_distinct(BATCH_DATE).alias("_batches"))
            .agg(
                F.count(F.lit(1)).alias("key_count"),
                F.count_if(F.col("_batches") >= 2).alias("keys_in_many_batches"),
            )
            .withColumn("table_name", F.lit(name))
        )
        parts.append(rows.join(per_key, on="table_name"))
    return _union(parts).select(
        "table_name", "row_count", "exact_copies", "null_keys", "key_count", "keys_in_many_batches"
    )


def conflicting_keys(tables: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    """Non-NULL keys held by two or more different rows within one batch.

    This is exactly the condition on which an incremental load stops.
    """
    parts = []
    for name, df in tables.items():
        key = keys[name]
        distinct_rows = df.where(F.col(key).isNotNull()).distinct()
        parts.append(
            distinct_rows.groupBy(BATCH_DATE, key)
            .agg(F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("distinct_rows") >= 2)
            .select(
                F.lit(name).alias("entity"),
                BATCH_DATE,
                F.col(key).cast("bigint").alias("key_value"),
                "distinct_rows",
            )
        )
    return _union(parts)


def quarantine_null_keys(lake: Lakehouse, tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Write every raw row with a NULL key to quarantine; count them per batch.

    Rows are written unchanged, copies kept, one folder per entity and
    batch date. The counts are read back from what was written.
    """
    parts = []
    for name, df in tables.items():
        lake.write_quarantine(null_key_rows(df, keys[name]), name)
        written = lake.read_quarantine(name, df.schema)
        parts.append(
            written.groupBy(F.col(BATCH_DATE).cast("string").alias(BATCH_DATE))
            .agg(F.count(F.lit(1)).alias("rejected_rows"))
            .select(F.lit(name).alias("entity"), BATCH_DATE, "rejected_rows")
        )
    return _union(parts)


# Each relation: (child table, child column, parent table, parent column).
RELATIONS = (
    ("orders", "user_id", "users", "user_id"),
    ("orders", "resturant_id", "restaurants", "resturant_id"),
    ("orders", "driver_id", "drivers", "driver_id"),
    ("orders", "payment_id", "payments", "payment_id"),
    ("payments", "payment_id", "orders", "payment_id"),
    ("ratings", "order_id", "orders", "order_id"),
    ("ratings", "user_id", "users", "user_id"),
    ("address", "user_id", "users", "user_id"),
    ("menu", "resturant_id", "restaurants", "resturant_id"),
)


def orphan_reference_report(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Per relation 'a.c->b': rows of a with c set, and those matching no row of b."""
    parts = []
    for child, column, parent, parent_column in RELATIONS:
        known = silver[parent].select(F.col(parent_column).alias(column)).distinct().withColumn("_found", F.lit(True))
        rows = silver[child].where(F.col(column).isNotNull()).select(column).join(known, on=column, how="left")
        parts.append(
            rows.agg(
                F.count(F.lit(1)).alias("child_rows"),
                F.count_if(F.col("_found").isNull()).alias("orphans"),
            ).select(F.lit(f"{child}.{column}->{parent}").alias("relation"), "child_rows", "orphans")
        )
    return _union(parts)


def late_arrival_report(orders: DataFrame) -> DataFrame:
    """Per raw orders batch: rows, timed rows, rows placed before the batch day.

    The placement time is read as plain epoch seconds.
    """
    placed_day = utc_day(plain_seconds_to_timestamp("order_placed_date"))
    batch_day = F.col(BATCH_DATE).cast("date")
    days_late = F.datediff(batch_day, placed_day)
    return orders.groupBy(BATCH_DATE).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(placed_day).alias("timed_rows"),
        F.count_if(F.coalesce(placed_day < batch_day, F.lit(False))).alias("late_rows"),
        F.max(F.when(placed_day < batch_day, days_late)).cast("int").alias("max_days_late"),
    )
