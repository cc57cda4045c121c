"""Features for predictions about orders, free of anything that happened later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlake.operators.earlier import SECOND, WEEK, totals_before
from dinerlake.plans.reports import placed_between

PLACED, A_WEEK_OLD, DELIVERED = range(3)


def order_features(orders: DataFrame, payments: DataFrame, start: str = "2024-03-01", end: str = "2024-05-01") -> DataFrame:
    """What was known of each order's customer and restaurant when it was placed.

    Orders placed from ``start`` until before ``end`` (UTC days) count, and only
    what happened strictly before an order enters its features. Those of the
    customer are NULL if the order names none. Every feature is a total over
    earlier events: a failed payment is one at the later of order and payment,
    and an order leaves its restaurant's last seven days by an event of its own.

    An order travels as an event itself, first to its restaurant's and then to
    its customer's, and collects its features on the way.
    """
    at, what = F.col("at"), F.col("what")
    counted = placed_between(orders, start, end).withColumn("at", F.unix_micros("order_placed_date"))

    moments = counted.select("order_id", "user_id", "resturant_id", "delivered_time", "at", F.explode(F.array(*map(F.lit, range(3)))).alias("what"))
    minutes = F.col("delivered_time").cast("long")
    later = F.when(what == A_WEEK_OLD, WEEK).when(what == DELIVERED, minutes * 60 * SECOND).otherwise(0)
    of_places = moments.where((what != DELIVERED) | (minutes > 0)).select(
        "resturant_id",
        (at + later).alias("at"),
        "what",
        *[F.when(what == PLACED, F.col(c)).alias(c) for c in ("order_id", "user_id")],
        F.when(what == DELIVERED, minutes).alias("minutes_taken"),
    )
    of_places = totals_before(
        of_places,
        "resturant_id",
        {
            "recent": F.when(what == PLACED, 1).when(what == A_WEEK_OLD, -1).otherwise(0),
            "deliveries": (what == DELIVERED).cast("long"),
            "minutes": F.coalesce("minutes_taken", F.lit(0)),
        },
    ).where(what == PLACED)
    placed = of_places.select(
        "order_id",
        "user_id",
        "at",
        F.col("recent").alias("restaurant_orders_7d"),
        F.try_divide("minutes", "deliveries").cast("double").alias("restaurant_avg_minutes"),
        F.lit(False).alias("failure"),
    )

    users = counted.where("user_id is not null").select("user_id", "payment_id", "at")
    failing = payments.where(F.col("status").isin("Failed", "Declined") & F.col("payment_date").isNotNull())
    failing = users.join(failing.select("payment_id", F.unix_micros("payment_date").alias("paid")), "payment_id")
    failing = failing.select("user_id", F.greatest("at", "paid").alias("at"), F.lit(True).alias("failure"))
    failure = F.col("failure")
    known = totals_before(
        placed.unionByName(failing, allowMissingColumns=True),
        "user_id",
        {"orders": (~failure).cast("long"), "failed": failure.cast("long")},
        {"last": F.when(~failure, at)},
        known=users.select("user_id", "at", F.lit(False).alias("failure")).unionByName(failing),
    )
    return known.where(~failure).select(
        "order_id",
        F.timestamp_micros("at").alias("order_placed_date"),
        F.col("orders").alias("user_orders"),
        F.floor((at - F.col("last")) / SECOND).alias("user_last_gap"),
        F.col("failed").alias("user_failed_payments"),
        "restaurant_orders_7d",
        "restaurant_avg_minutes",
    )
