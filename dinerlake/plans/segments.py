"""Customer scores for marketing: how recently, how often and for how much."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlake.operators.bands import equal_bands
from dinerlake.plans.reports import user_order_summary


def customer_segments(orders: DataFrame, payments_fact: DataFrame, start: str = "2024-03-01", end: str = "2024-05-01") -> DataFrame:
    """Each ordering customer's scores from 1 (lowest fifth) to 5.

    Orders placed from ``start`` until before ``end`` (UTC days) count. Each
    score compares a customer with all others: by the time of the latest
    order, the number of orders and the money spent. Equal values share a
    score.
    """
    placed = F.unix_seconds("order_placed_date")
    first, last = (F.unix_date(F.lit(d).cast("date")).cast("long") * 86400 for d in (start, end))
    counted = orders.where((placed >= first) & (placed < last))
    values = user_order_summary(counted, payments_fact).select(
        "user_id",
        F.unix_micros("last_order").alias("recency"),
        F.col("orders").alias("frequency"),
        F.col("total_spent").alias("spend"),
    )
    values = values.checkpoint()
    scores = equal_bands(values, ["recency", "frequency", "spend"])
    return values.select("user_id", *[score.alias(f"{name}_score") for name, score in scores.items()])
