"""Peak loads, customer scores and recommendations on made-up orders."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from dinerlake.operators.bands import equal_bands
from dinerlake.plans.capacity import restaurant_peak_load


def test_peak_load_over_midnight_and_within_a_second(spark):
    # Restaurant, placed at, minutes until delivered.
    rows = [(1, "2024-03-01 23:50:00", 20), (1, "2024-03-02 00:05:00", 5), (1, "2024-03-02 00:10:00", 30), (1, "2024-03-02 00:10:00", 1)]
    rows += [(1, "2024-03-04 08:00:00", 2_000_000_000), (1, "2024-03-09 08:00:00", 1), (2, "2024-03-01 10:00:00", 0), (2, None, 5)]
    orders = spark.createDataFrame(rows, "resturant_id long, at string, delivered_time int").withColumn("order_placed_date", F.to_timestamp("at"))
    found = {(r.order_day.day, r.peak_orders, str(r.peak_at.time())) for r in restaurant_peak_load(orders).collect()}
    assert found == {(1, 1, "23:50:00"), (2, 2, "00:05:00"), (4, 1, "08:00:00"), (9, 2, "08:00:00")}


def test_bands_are_exact_and_keep_ties_together(spark):
    pick = random.Random(4)
    rows = [(k, pick.choice([0, 0, 0, pick.randint(1, 50)]), pick.random() * 1000 // 1) for k in range(997)]
    frame = spark.createDataFrame(rows, "id int, few int, many double")
    found = {r.id: (r.few_band, r.many_band) for r in frame.select("id", *[b.alias(f"{c}_band") for c, b in equal_bands(frame, ["few", "many"]).items()]).collect()}
    for k, few, many in rows:
        below = [sum(r[1] < few for r in rows), sum(r[2] < many for r in rows)]
        assert found[k] == tuple(1 + 5 * b // len(rows) for b in below)
    none = frame.limit(0)
    assert none.select(*equal_bands(none, ["few"]).values()).count() == 0
