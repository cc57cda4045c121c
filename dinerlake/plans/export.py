"""Everything the tables hold about customers who ask for it."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlake.sources.readers import BATCH_DATE

KEPT_BACK = ("password", BATCH_DATE)


def _current(bronze: DataFrame, key: str) -> DataFrame:
    """Each key's row of its latest batch, as sent."""
    rest = [c for c in bronze.columns if c not in (key, BATCH_DATE)]
    latest = bronze.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(BATCH_DATE, *rest)).alias("_row"))
    return latest.select(key, "_row.*").select(*bronze.columns)


def customer_data_export(bronze: Mapping[str, DataFrame], keys: Mapping[str, str], customers: DataFrame | None = None) -> DataFrame:
    """One row per customer and record about them: ``record`` is the row as the source sent it, as JSON.

    ``bronze`` has the raw users, address, orders, payments and ratings,
    ``keys`` their key columns. A record belongs to the customer it names, a
    payment to every customer with an order it pays. Passwords and landing dates
    are left out, and so are records without a customer. ``customers`` has the
    ``user_id`` of those who ask; by default it is everyone.
    """
    current = {name: _current(rows, keys[name]) for name, rows in bronze.items()}
    payers = current["orders"].select("user_id", "payment_id").where("user_id is not null").distinct()

    def records(name: str) -> DataFrame:
        rows, key = current[name], keys[name]
        fields = F.struct(*[c for c in rows.columns if c not in KEPT_BACK])
        rows = rows.withColumn("record", F.to_json(fields, {"ignoreNullFields": "false"}))
        rows = rows.join(payers, "payment_id") if name == "payments" else rows.where("user_id is not null")
        return rows.select("user_id", F.lit(name).alias("table_name"), F.col(key).alias("record_id"), "record")

    found = reduce(DataFrame.unionByName, map(records, current))
    return found if customers is None else found.join(customers.select("user_id").distinct(), "user_id", "left_semi")
