"""How many orders a restaurant has open at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86400


def restaurant_peak_load(orders: DataFrame) -> DataFrame:
    """Per restaurant and UTC day: the most orders open when one was placed, and when that was first so.

    An order is open from ``order_placed_date`` until ``delivered_time``
    minutes later; orders without these times, or delivered in no time, do
    not count. Days on which no counted order was placed have no row.

    Openings and closings are summed per second first. Each day of a
    restaurant is then swept on its own, starting from what the days before
    left open, so the busiest restaurant is spread over as many tasks as it
    has days.
    """
    start = F.unix_seconds("order_placed_date")
    counted = orders.where(F.col("order_placed_date").isNotNull() & (F.col("delivered_time") > 0))
    spans = counted.select("resturant_id", start.alias("start"), (start + F.col("delivered_time").cast("long") * 60).alias("end"))
    ends = F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.col("end").alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    )
    events = spans.select("resturant_id", F.inline(ends))
    moments = events.groupBy("resturant_id", F.floor(F.col("at") / DAY).alias("day"), "at").agg(
        F.sum("opened").alias("opened"), (F.sum("opened") - F.sum("closed")).alias("change")
    )
    earlier = Window.partitionBy("resturant_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("resturant_id", "day").agg(F.sum("change").alias("change"))
    carried = days.select(
        *("resturant_id", "day"),
        (F.col("day") * DAY - 1).alias("at"),
        F.lit(0).cast("long").alias("opened"),
        F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("change"),
    )
    so_far = Window.partitionBy("resturant_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    loads = moments.unionByName(carried).withColumn("load", F.sum("change").over(so_far)).where("opened > 0")
    peak = loads.groupBy("resturant_id", "day").agg(F.min(F.struct((-F.col("load")).alias("less"), "at")).alias("peak"))
    return peak.select(
        "resturant_id",
        F.date_from_unix_date(F.col("day").cast("int")).alias("order_day"),
        (-F.col("peak.less")).alias("peak_orders"),
        F.timestamp_seconds("peak.at").alias("peak_at"),
    )
