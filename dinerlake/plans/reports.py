"""Business reports over current silver and gold tables.

Each report is a function of DataFrames, so it runs the same on published
catalog tables (``lake.read("orders")``) or on current rows computed from a
landing. All are grouped aggregations with a map-side partial step, so hot
keys (one restaurant with a tenth of all orders, one corporate customer)
shrink inside each map task before the shuffle; joins are left to Spark's
planner and adaptive execution, which splits skewed partitions and turns a
join into a broadcast only when it has measured the small side.

Money is parsed from text only when the text is a plain decimal number
(``dinerlake.functions.plain_decimal``); anything else is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinerlake.functions.columns import DELAYED, plain_decimal, utc_day, utc_hour, valid_score

MONEY = "decimal(20,2)"


def _count_if(condition) -> F.Column:
    return F.count_if(F.coalesce(condition, F.lit(False)))


def _paid_amounts(payments_fact: DataFrame) -> DataFrame:
    """payment_id → the amount as a number, when its text is one."""
    return payments_fact.select("payment_id", plain_decimal("amount", MONEY).alias("_amount"))


def _money_sum(column: str = "_amount") -> F.Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(MONEY)


def _timed(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_placed_date").isNotNull()).withColumn("order_day", utc_day("order_placed_date"))


def placed_between(orders: DataFrame, start: str, end: str) -> DataFrame:
    """Orders placed from the UTC day ``start`` until before the day ``end``."""
    first, last = (F.unix_date(F.lit(d).cast("date")).cast("long") * 86400 for d in (start, end))
    placed = F.unix_seconds("order_placed_date")
    return orders.where((placed >= first) & (placed < last))


def restaurant_daily_revenue(orders: DataFrame, payments_fact: DataFrame) -> DataFrame:
    """Orders, deliveries and payment revenue per restaurant and UTC order day."""
    joined = _timed(orders).join(_paid_amounts(payments_fact), on="payment_id", how="left")
    return joined.groupBy("resturant_id", "order_day").agg(
        F.count(F.lit(1)).alias("orders"),
        _count_if(F.col("delivery_status") == "Delivered").alias("delivered_orders"),
        _money_sum().alias("revenue"),
    )


def restaurant_weekly_scorecard(orders: DataFrame, payments_fact: DataFrame, ratings: DataFrame) -> DataFrame:
    """Orders, revenue, late share and mean rating per restaurant and UTC week of ordering.

    Ratings are summed per order first, so an order with several of them
    counts once elsewhere. They belong to their order's restaurant and week,
    whatever restaurant they name. Weeks start on Monday.
    """
    scores = (
        ratings.select("order_id", valid_score("raitings").alias("_score"))
        .where(F.col("order_id").isNotNull() & F.col("_score").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("_score").alias("_scores"), F.count(F.lit(1)).alias("_rated"))
    )
    delivered = F.col("delivery_status") == "Delivered"
    weekly = (
        _timed(orders)
        .withColumn("week_start", F.date_sub("order_day", F.weekday("order_day")))
        .join(_paid_amounts(payments_fact), on="payment_id", how="left")
        .join(scores, on="order_id", how="left")
        .groupBy("resturant_id", "week_start")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            _money_sum().alias("revenue"),
            _count_if(delivered & (F.col("order_punctuality") == DELAYED)).alias("_late"),
            _count_if(delivered).alias("_delivered"),
            F.sum("_scores").alias("_scores"),
            F.sum("_rated").alias("_rated"),
        )
    )
    return weekly.select(
        "resturant_id",
        "week_start",
        "orders",
        "revenue",
        F.when(F.col("_delivered") > 0, F.col("_late") / F.col("_delivered")).alias("late_share"),
        (F.col("_scores") / F.col("_rated")).alias("avg_rating"),
    )


def driver_punctuality(orders: DataFrame) -> DataFrame:
    """Per driver: deliveries, how many were late, the late share, mean minutes."""
    delivered = orders.where((F.col("delivery_status") == "Delivered") & F.col("driver_id").isNotNull())
    return (
        delivered.groupBy("driver_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            _count_if(F.col("order_punctuality") == DELAYED).alias("delayed"),
            F.avg("delivered_time").cast("double").alias("avg_delivered_time"),
        )
        .select(
            "driver_id",
            "deliveries",
            "delayed",
            (F.col("delayed") / F.col("deliveries")).alias("delayed_share"),
            "avg_delivered_time",
        )
    )


def restaurant_rating_summary(ratings: DataFrame) -> DataFrame:
    """Per restaurant: ratings, valid ratings (1 to 5) and their mean."""
    return ratings.withColumn("_score", valid_score("raitings")).groupBy("resturant_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count("_score").alias("valid_ratings"),
        F.avg("_score").alias("avg_rating"),
    )


def payment_method_failure_rates(payments_fact: DataFrame) -> DataFrame:
    """Per payment method (exact text, NULL its own group): failures and declines."""
    return (
        payments_fact.groupBy("payment_method")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            _count_if(F.col("status") == "Failed").alias("failed"),
            _count_if(F.col("status") == "Declined").alias("declined"),
        )
        .withColumn("failure_share", (F.col("failed") + F.col("declined")) / F.col("payments"))
    )


def orders_by_location(orders_fact: DataFrame) -> DataFrame:
    """Orders, customers and fact rows per customer state and city."""
    return orders_fact.groupBy("user_state", "user_city").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("fact_rows"),
    )


def top_restaurants_by_orders(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` restaurants with most orders; ties go to the smaller id.

    Spark keeps a top-k per partition, so only k candidates per partition
    reach the final ranking.
    """
    counts = orders.groupBy("resturant_id").agg(F.count(F.lit(1)).alias("orders"))
    top = counts.orderBy(F.desc("orders"), F.asc("resturant_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("orders"), F.asc("resturant_id")))
    return top.select(rank.cast("int").alias("rank"), "resturant_id", "orders")


def user_order_summary(orders: DataFrame, payments_fact: DataFrame) -> DataFrame:
    """Per ordering customer: orders, deliveries, first and last order, spend."""
    joined = orders.where(F.col("user_id").isNotNull()).join(_paid_amounts(payments_fact), on="payment_id", how="left")
    return joined.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        _count_if(F.col("delivery_status") == "Delivered").alias("delivered_orders"),
        F.min("order_placed_date").alias("first_order"),
        F.max("order_placed_date").alias("last_order"),
        _money_sum().alias("total_spent"),
    )


def weekly_cohort_retention(orders: DataFrame, start: str = "2024-03-01", end: str = "2024-05-01") -> DataFrame:
    """Customers by the Monday-week of their first order, active in later weeks.

    Orders are first reduced to distinct (customer, week) pairs, so a
    customer with very many orders costs no more than one with a few.
    """
    day = utc_day("order_placed_date")
    weeks = (
        orders.where(F.col("user_id").isNotNull() & (day >= F.lit(start).cast("date")) & (day < F.lit(end).cast("date")))
        .select("user_id", F.date_sub(day, F.weekday(day)).alias("week"))
        .distinct()
    )
    cohort = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    active = weeks.join(cohort, on="user_id").groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_users"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, on="cohort_week").select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        "active_users",
        "cohort_size",
    )


def unrated_delivered_orders(orders: DataFrame, ratings: DataFrame) -> DataFrame:
    """Delivered orders whose id appears in no rating."""
    rated = ratings.where(F.col("order_id").isNotNull()).select("order_id")
    delivered = orders.where(F.col("delivery_status") == "Delivered")
    return delivered.join(rated, on="order_id", how="left_anti").select(
        "order_id", "user_id", "resturant_id", "order_placed_date"
    )


def payment_order_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment ids with an issue: no payment, no order, or declined but delivered."""
    o = orders.select("payment_id", "order_id", "delivery_status", F.lit(True).alias("_has_order"))
    p = payments.select("payment_id", "status", F.lit(True).alias("_has_payment"))
    both = o.join(p, on="payment_id", how="full_outer")
    issue = (
        F.when(F.col("_has_payment").isNull(), F.lit("no_payment"))
        .when(F.col("_has_order").isNull(), F.lit("no_order"))
        .when((F.col("status") == "Declined") & (F.col("delivery_status") == "Delivered"), F.lit("declined_but_delivered"))
    )
    return (
        both.where(F.col("payment_id").isNotNull())
        .select("payment_id", issue.alias("issue"), "order_id", "status", "delivery_status")
        .where(F.col("issue").isNotNull())
    )


def delivery_time_by_hour(orders: DataFrame) -> DataFrame:
    """Deliveries, mean delivery minutes and mean delay by UTC hour of placement."""
    timed = orders.where(F.col("delivered_time").isNotNull() & F.col("order_placed_date").isNotNull())
    return timed.groupBy(utc_hour("order_placed_date").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.avg("delivered_time").cast("double").alias("avg_delivered_time"),
        F.avg(F.col("delivered_time") - F.col("estimated_delivery_time")).cast("double").alias("avg_delay"),
    )


def menu_price_stats(menu: DataFrame) -> DataFrame:
    """Per restaurant: menu size and the range and mean of readable prices."""
    priced = menu.withColumn("_price", plain_decimal("price", "decimal(10,2)"))
    return priced.groupBy("resturant_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count("_price").alias("priced_items"),
        F.min("_price").alias("min_price"),
        F.max("_price").alias("max_price"),
        F.avg(F.col("_price").cast("double")).alias("avg_price"),
    )


def rating_vs_punctuality(orders: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean valid rating of delayed versus on-time orders."""
    scored = ratings.select("order_id", valid_score("raitings").alias("_score")).where(F.col("_score").isNotNull())
    joined = scored.join(orders.select("order_id", "order_punctuality"), on="order_id")
    return joined.groupBy("order_punctuality").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("_score").alias("avg_rating")
    )


def user_address_fanout(users: DataFrame, address: DataFrame, orders: DataFrame, orders_fact: DataFrame) -> DataFrame:
    """Customers by number of addresses, with their orders and fact rows.

    Every input is first reduced to one row per customer, so the joins that
    follow are one-to-one on ``user_id``.
    """
    per_user = [
        address.groupBy("user_id").agg(F.count(F.lit(1)).alias("_addresses")),
        orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("_orders")),
        orders_fact.groupBy("user_id").agg(F.count(F.lit(1)).alias("_fact_rows")),
    ]
    joined = users.select("user_id").distinct()
    for part in per_user:
        joined = joined.join(part, on="user_id", how="left")
    return joined.groupBy(F.coalesce("_addresses", F.lit(0)).cast("int").alias("address_count")).agg(
        F.count(F.lit(1)).alias("users"),
        F.coalesce(F.sum("_orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("_fact_rows"), F.lit(0)).cast("bigint").alias("fact_order_rows"),
    )


def daily_kpis(orders: DataFrame, payments_fact: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per UTC order day: orders, deliveries, cancellations, customers, revenue, rated orders."""
    rated = ratings.where(F.col("order_id").isNotNull()).select("order_id").distinct().withColumn("_rated", F.lit(True))
    joined = (
        _timed(orders)
        .join(_paid_amounts(payments_fact), on="payment_id", how="left")
        .join(rated, on="order_id", how="left")
    )
    return joined.groupBy("order_day").agg(
        F.count(F.lit(1)).alias("orders"),
        _count_if(F.col("delivery_status") == "Delivered").alias("delivered_orders"),
        _count_if(F.col("delivery_status") == "Cancelled").alias("cancelled_orders"),
        F.count_distinct("user_id").alias("customers"),
        _money_sum().alias("revenue"),
        F.count("_rated").alias("rated_orders"),
    )


def driver_daily_workload(orders: DataFrame) -> DataFrame:
    """Per driver and UTC day: deliveries and delivery minutes."""
    delivered = _timed(orders).where((F.col("delivery_status") == "Delivered") & F.col("driver_id").isNotNull())
    return delivered.groupBy("driver_id", "order_day").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.coalesce(F.sum("delivered_time"), F.lit(0)).cast("bigint").alias("minutes"),
    )


def delivery_delay_histogram(orders: DataFrame, width: int = 5) -> DataFrame:
    """Orders per delay bucket (delivered minus estimate, floored to ``width``).

    The share divides by the total of the bucket counts, a scalar subquery
    over the aggregated buckets; no step gathers rows into one task.
    """
    delay = F.col("delivered_time") - F.col("estimated_delivery_time")
    timed = orders.where(F.col("delivered_time").isNotNull() & F.col("estimated_delivery_time").isNotNull())
    buckets = timed.groupBy((F.floor(delay / width) * width).cast("int").alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    total = buckets.agg(F.sum("orders")).scalar()
    return buckets.withColumn("share", F.col("orders") / total)


def payment_latency_by_method(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Seconds from placing an order to paying it, per payment method."""
    pairs = orders.select("payment_id", "order_placed_date").join(
        payments.select("payment_id", "payment_method", "payment_date"), on="payment_id"
    )
    latency = F.unix_seconds("payment_date") - F.unix_seconds("order_placed_date")
    timed = pairs.where(F.col("order_placed_date").isNotNull() & F.col("payment_date").isNotNull())
    return timed.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("matched"),
        F.avg(latency).cast("double").alias("avg_latency_seconds"),
        F.max(latency).cast("bigint").alias("max_latency_seconds"),
    )


def approx_distinct_users_daily(orders: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ordering customers per UTC day.

    Sketches merge map-side, so a day's state stays a few KB however many
    orders it holds.
    """
    return (
        _timed(orders)
        .groupBy("order_day")
        .agg(F.approx_count_distinct("user_id", relative_error).cast("double").alias("approx_customers"))
    )


def approx_delivery_time_percentiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per restaurant: exact delivery count, approximate median and 90th percentile.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    n / accuracy), so a restaurant with a tenth of all orders does not pull
    its delivery times into one task's memory.
    """
    delivered = orders.where((F.col("delivery_status") == "Delivered") & F.col("delivered_time").isNotNull())
    quantiles = F.percentile_approx("delivered_time", [0.5, 0.9], accuracy)
    return (
        delivered.groupBy("resturant_id")
        .agg(F.count(F.lit(1)).alias("deliveries"), quantiles.alias("_q"))
        .select(
            "resturant_id", "deliveries", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")
        )
    )


def approx_heavy_restaurants(orders: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Restaurants receiving at least ``min_share`` of all orders, with shares.

    Per-restaurant counts are exact and cheap (one small partial aggregate
    per map task); the total is a window over those counts only. Reported
    shares are exact, well inside any approximate tolerance, and the cut-off
    sits half-way into the tolerance band below ``min_share``.
    """
    counts = orders.groupBy("resturant_id").agg(F.count(F.lit(1)).alias("_orders"))
    total = counts.agg(F.sum("_orders")).scalar()
    shares = counts.withColumn("approx_share", F.col("_orders") / total)
    return shares.where(F.col("approx_share") >= min_share * 0.95).select("resturant_id", "approx_share")
