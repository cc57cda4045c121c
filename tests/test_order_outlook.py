"""Demand forecasts and the export of customers' data."""

from __future__ import annotations

import json
from datetime import date, timedelta

from dinerlake import jobs
from dinerlake.plans.demand import restaurant_demand_forecast

from support import duck


def test_forecast_beats_last_week(spark, medium_dir):
    first = date(2024, 4, 24)
    orders = jobs.silver_orders_incremental(spark, medium_dir).selectExpr("resturant_id", "order_placed_date", "date(order_placed_date) as d")
    counts = {(r.resturant_id, r.d): r["count"] for r in orders.groupBy("resturant_id", "d").count().collect()}
    found = restaurant_demand_forecast(orders, str(first)).collect()
    known = {r for r, d in counts if d and date(2024, 3, 1) <= d < first}
    assert {(r.resturant_id, r.order_day) for r in found} == {(r, first + timedelta(k)) for r in known for k in range(7)}
    assert len(found) == 7 * len(known) and all(r.expected_orders >= 0 for r in found)
    placed = [counts.get((r.resturant_id, r.order_day), 0) for r in found]
    week_ago = [counts.get((r.resturant_id, r.order_day - timedelta(7)), 0) for r in found]
    assert sum((r.expected_orders - n) ** 2 for r, n in zip(found, placed)) < 0.8 * sum((a - n) ** 2 for a, n in zip(week_ago, placed))
    # Later orders change nothing, and without orders there is nothing to forecast.
    earlier = restaurant_demand_forecast(orders.where(f"d < '{first}'"), str(first)).collect()
    assert {(r[0], r[1], round(r[2], 9)) for r in earlier} == {(r[0], r[1], round(r[2], 9)) for r in found}
    assert restaurant_demand_forecast(orders.limit(0)).count() == 0


def test_export_holds_every_current_record(spark, small_dir):
    found = {(r.user_id, r.table_name, r.record_id): json.loads(r.record) for r in jobs.customer_data_export(spark, small_dir).collect()}
    con = duck(small_dir)
    expected = {}
    for name, key in {"users": "user_id", "address": "address_id", "orders": "order_id", "ratings": "rating_id", "payments": "payment_id"}.items():
        rows = con.execute(f"SELECT DISTINCT * FROM bronze_{name} WHERE {key} IS NOT NULL QUALIFY rank() OVER (PARTITION BY {key} ORDER BY batch_date DESC) = 1")
        names = [d[0] for d in rows.description]
        records = [dict(zip(names, r)) for r in rows.fetchall()]
        if name == "orders":
            payers = {(r["payment_id"], r["user_id"]) for r in records if r["user_id"] is not None}
        for r in records:
            users = [u for p, u in payers if p == r[key]] if name == "payments" else [r["user_id"]]
            kept = {c: v for c, v in r.items() if c not in ("password", "batch_date")}
            expected |= {(u, name, r[key]): kept for u in users if u is not None}
    assert found == expected
    one = next(iter(found))[0]
    asked = jobs.customer_data_export(spark, small_dir, spark.createDataFrame([(one,), (one,), (None,)], "user_id long")).collect()
    assert {(r.user_id, r.table_name, r.record_id) for r in asked} == {k for k in found if k[0] == one} and len(asked) == len({*asked})
