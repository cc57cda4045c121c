"""How many orders each restaurant can expect on the coming days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlake.functions.columns import utc_day
from dinerlake.plans.reports import placed_between

HALF_LIFE_DAYS = 14
DAYS_AHEAD = 7


def restaurant_demand_forecast(orders: DataFrame, first_day: str = "2024-05-01", start: str = "2024-03-01") -> DataFrame:
    """Orders expected per restaurant on each of the seven days from ``first_day`` on.

    Learned from orders placed from ``start`` until before ``first_day`` (UTC
    days). A restaurant's mean orders a day, in which a day counts half as much
    as one two weeks later, is scaled by how busy that day of the week is over all
    restaurants. Restaurants without such an order have no row.
    """
    spark = orders.sparkSession
    first = F.lit(first_day).cast("date")
    weight = F.pow(F.lit(0.5), F.date_diff(first, "order_day") / HALF_LIFE_DAYS)
    daily = placed_between(orders, start, first_day).groupBy("resturant_id", utc_day("order_placed_date").alias("order_day"))
    daily = daily.agg(F.count(F.lit(1)).alias("_orders")).withColumn("_weighed", F.col("_orders") * weight)
    # Days on which nobody ordered count as well, so the weights come from the calendar.
    calendar = spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"), F.date_sub(first, 1))).alias("order_day"))
    calendar = calendar.withColumn("_weight", weight)
    per_day = daily.groupBy("order_day").agg(F.sum("_weighed").alias("_weighed"))
    weekdays = calendar.join(per_day, "order_day", "left").groupBy(F.weekday("order_day").alias("_weekday"))
    weekdays = weekdays.agg(F.sum("_weight").alias("_weight"), F.coalesce(F.sum("_weighed"), F.lit(0.0)).alias("_weighed"))
    # Seven rows at most.
    overall = weekdays.agg(F.sum("_weight").alias("_all_weight"), F.sum("_weighed").alias("_all_weighed"))
    busy = weekdays.crossJoin(overall).select(
        "_weekday", "_all_weight", (F.col("_weighed") / F.col("_weight") / (F.col("_all_weighed") / F.col("_all_weight"))).alias("_busy")
    )
    ahead = F.explode(F.sequence(first, F.date_add(first, DAYS_AHEAD - 1))).alias("order_day")
    coming = spark.range(1).select(ahead).withColumn("_weekday", F.weekday("order_day")).join(busy, "_weekday", "left")
    coming = coming.select("order_day", F.coalesce("_busy", F.lit(1.0)).alias("_busy"))
    weights = calendar.agg(F.sum("_weight")).scalar()
    rates = daily.groupBy("resturant_id").agg((F.sum("_weighed") / weights).alias("_rate"))
    return rates.crossJoin(F.broadcast(coming)).select("resturant_id", "order_day", (F.col("_rate") * F.col("_busy")).alias("expected_orders"))
