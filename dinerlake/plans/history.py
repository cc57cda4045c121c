"""Histories kept beside the current-state tables.

Both read the raw landing, where every batch a key arrived in is still
present, collapse exact copies with a map-side aggregation, then compare
each key's consecutive batches with ``lag`` over a window partitioned by the
key. A window partition holds at most one row per batch of one key, so its
size is bounded by the number of batches, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinerlake.operators.merge import collapse_batches
from dinerlake.plans.entities import USERS
from dinerlake.sources.readers import BATCH_DATE

HISTORY_COLUMNS = ("email", "password", "phone", "first_name", "last_name")


def users_history(bronze_users: DataFrame) -> DataFrame:
    """Every distinct version of each user with its validity period (SCD type 2).

    Rows are cleaned like silver users; a version starts a new row only
    when its cleaned values differ from the user's previous batch.
    ``valid_to`` is the next version's ``valid_from`` (NULL for the last),
    and only the last is current. A batch holding two different rows for
    one user is an error, as in a load.
    """
    cleaned = USERS.cleaned(bronze_users.where(F.col("user_id").isNotNull()), F.col(BATCH_DATE))
    versions = cleaned.select("user_id", F.struct(*HISTORY_COLUMNS).alias("_v"), F.col("load_date").alias(BATCH_DATE))
    per_batch = collapse_batches(versions.select("user_id", BATCH_DATE, "_v"), ["user_id", BATCH_DATE])
    rows = per_batch.select("user_id", BATCH_DATE, F.col("__latest._v").alias("_v"))
    by_batch = Window.partitionBy("user_id").orderBy(BATCH_DATE)
    changed = rows.withColumn("_prev", F.lag("_v").over(by_batch)).where(
        F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.col("_v"))
    )
    valid_from = F.col(BATCH_DATE).cast("date")
    return changed.select(
        "user_id",
        *[F.col(f"_v.{c}").alias(c) for c in HISTORY_COLUMNS],
        valid_from.alias("valid_from"),
        F.lead(valid_from).over(by_batch).alias("valid_to"),
        F.lead(valid_from).over(by_batch).isNull().alias("is_current"),
    )


def change_history(bronze: DataFrame, key: str, column: str, previous: str) -> DataFrame:
    """Each key's changes of one column across landing batches.

    One row per (key, batch) whose value differs from the key's previous
    batch; the first batch counts, with a NULL previous value. Values
    compare exactly and a change to or from NULL counts. Rows with a NULL
    key are left out. Of several values for a key in one batch the last in
    text order counts.
    """
    latest = F.max(F.struct(column))[column].alias(column)
    values = bronze.where(F.col(key).isNotNull()).groupBy(key, BATCH_DATE).agg(latest)
    by_batch = Window.partitionBy(key).orderBy(BATCH_DATE)
    with_prev = values.select(
        key,
        BATCH_DATE,
        column,
        F.lag(column).over(by_batch).alias(previous),
        F.row_number().over(by_batch).alias("_n"),
    )
    first = F.col("_n") == 1
    return with_prev.where(first | ~F.col(column).eqNullSafe(F.col(previous))).drop("_n")


def order_status_history(bronze_orders: DataFrame) -> DataFrame:
    """Each order's delivery-status changes across landing batches."""
    return change_history(bronze_orders, "order_id", "delivery_status", "previous_status")


def payment_status_history(bronze_payments: DataFrame) -> DataFrame:
    """Each payment's status changes across landing batches (Pending, then final)."""
    return change_history(bronze_payments, "payment_id", "status", "previous_status")


def menu_price_history(bronze_menu: DataFrame) -> DataFrame:
    """Each menu item's price changes across landing batches, as sent."""
    return change_history(bronze_menu, "menu_id", "price", "previous_price")
