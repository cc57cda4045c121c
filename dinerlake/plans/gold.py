"""Silver → gold: dimensions and the payments, orders and ratings facts.

Gold tables are always rebuilt whole from current silver; they have no
surrogate keys and no history. The dependency order is

    payments ──► fact_payments ──┐
    address  ──► dim_address ────┼──► fact_orders ──► fact_ratings
    orders   ────────────────────┘        ratings ──┘
    users, drivers, restaurants, menu ──► dim_*
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlake.functions.columns import apply_decline, zero_failed_amount
from dinerlake.plans.steps import run_together
from dinerlake.sources.tables import Lakehouse

LAYER = "gold"
DIMENSIONS = ("users", "drivers", "address", "restaurants", "menu")
FACTS = ("fact_payments", "fact_orders", "fact_ratings")
GOLD_TABLES = tuple(f"dim_{d}" for d in DIMENSIONS) + FACTS

FACT_ORDERS_COLUMNS = (
    "user_id",
    "payment_id",
    "order_id",
    "order_placed_date",
    "resturant_id",
    "order_status",
    "driver_id",
    "estimated_delivery_time",
    "delivered_time",
    "order_punctuality",
    "load_date",
    "order_total",
    "payment_status",
    "user_state",
    "user_city",
)


def _audit_last(df: DataFrame) -> DataFrame:
    """Rename ``load_date`` to ``at_load_date`` and put it last."""
    rest = [c for c in df.columns if c != "load_date"]
    return df.select(*rest, F.col("load_date").alias("at_load_date"))


def dimension(silver: DataFrame) -> DataFrame:
    """Publish a silver table as a dimension: same rows, audit column renamed."""
    return _audit_last(silver)


def fact_payments(payments: DataFrame) -> DataFrame:
    """Payments with the amount of an exactly 'Failed' payment set to '0'.

    'failed', ' Failed' and NULL statuses keep their amount. Amounts stay
    text, as the source sends them.
    """
    return _audit_last(payments.withColumn("amount", zero_failed_amount("status", "amount")))


def fact_orders(orders: DataFrame, payments_fact: DataFrame, address_dim: DataFrame) -> DataFrame:
    """Each order with its payment amount and status and its user's locations.

    An order gets ``order_total``/``payment_status`` of the payment with its
    ``payment_id`` (NULL when none), then ``user_state``/``user_city`` of
    every address of its user: a user with two addresses gives two rows, so
    totals can repeat; no address, or a NULL user, keeps one row of NULLs.
    The status becomes 'Declined' when the payment status is exactly
    'Declined'.

    Join order keeps the one-to-one payment join first and the fan-out join
    last. Neither side is forced to broadcast: payments grow with orders, and
    adaptive execution turns a shuffle join into a broadcast only when the
    measured side is small, and splits skewed user partitions.
    """
    payment = payments_fact.select(
        "payment_id", F.col("amount").alias("order_total"), F.col("status").alias("payment_status")
    )
    location = address_dim.select("user_id", F.col("state").alias("user_state"), F.col("city").alias("user_city"))
    joined = (
        orders.withColumnRenamed("delivery_status", "order_status")
        .join(payment, on="payment_id", how="left")
        .join(location, on="user_id", how="left")
        .withColumn("order_status", apply_decline("payment_status", "order_status"))
    )
    return joined.select(*FACT_ORDERS_COLUMNS)


def fact_ratings(ratings: DataFrame, order_times: DataFrame) -> DataFrame:
    """Each rating dated by the placement time of its order.

    ``order_times`` is any frame with ``order_id`` and ``order_placed_date``
    (fact_orders or silver orders); its distinct pairs are taken, which
    undoes the address fan-out of fact_orders. A rating whose order is
    unknown, or NULL, gets a NULL ``ratings_date``.
    """
    pairs = order_times.select("order_id", F.col("order_placed_date").alias("ratings_date")).distinct()
    rated = _audit_last(ratings).join(pairs, on="order_id", how="left")
    return rated.select("order_id", "rating_id", "user_id", "resturant_id", "raitings", "at_load_date", "ratings_date")


def build_gold(lake: Lakehouse) -> list[str]:
    """Rebuild the five dimensions and three facts, in dependency order.

    The dimensions and fact_payments depend on nothing but silver, so they
    are built together; fact_orders follows, then fact_ratings.

    fact_ratings takes its order times from silver orders, which carries
    exactly the (order_id, order_placed_date) pairs of fact_orders: the fact
    keeps every order and its time unchanged. Silver orders is bucketed on
    ``order_id``, so the distinct pairs need no shuffle and only ratings move
    for the join.
    """
    steps = [lambda d=d: lake.replace(dimension(lake.read(d)), f"dim_{d}", LAYER) for d in DIMENSIONS]
    steps.append(lambda: lake.replace(fact_payments(lake.read("payments")), "fact_payments", LAYER, bucket_by=["payment_id"]))
    lake.create_database()
    run_together(steps)
    written = [f"dim_{d}" for d in DIMENSIONS]
    lake.replace(
        fact_orders(lake.read("orders"), lake.read("fact_payments"), lake.read("dim_address")), "fact_orders", LAYER
    )
    lake.replace(fact_ratings(lake.read("ratings"), lake.read("orders")), "fact_ratings", LAYER)
    return written + list(FACTS)
