"""Physical plans: no Python in the hot path, pushed filters, narrow shuffles."""

from __future__ import annotations

import inspect
import re

import pytest

from dinerlake import jobs
from dinerlake.operators.merge import merge_into
from dinerlake.plans import features, gold, silver
from dinerlake.plans.entities import ENTITIES
from dinerlake.sources.readers import BatchTable
from dinerlake.sources.tables import Lakehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
REPORTS = [
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__
    and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
    and all(p.default is not p.empty for p in list(inspect.signature(fn).parameters.values())[2:])
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_udf(spark, small_dir, name):
    text = plan(getattr(jobs, name)(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_full_load_is_scan_project_write(spark, small_dir):
    e = ENTITIES["orders"]
    df = silver.cleaned_batch(spark, BatchTable(small_dir), "orders", "2024-03-01")
    text = plan(df)
    assert "Exchange" not in text
    assert "EqualTo(batch_date,2024-03-01)" in text
    assert len(df.columns) == len(e.silver_columns)


def test_filtered_scan_pushes_condition(spark, small_dir):
    text = plan(jobs.scan_table_filtered(spark, small_dir))
    assert "EqualTo(delivery_status,Delivered)" in text


def test_merge_into_bucketed_table_shuffles_only_the_batch(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        lake = Lakehouse.in_shared_folder(spark)
        src = BatchTable(small_dir)
        silver.load_incremental(lake, src, "orders", before="2024-04-01")
        batch = ENTITIES["orders"].cleaned(src.read_batch(spark, "orders", ENTITIES["orders"].schema, "2024-04-01"), "2024-04-01")
        merged = merge_into(lake.read("orders"), batch, ["order_id"], order_by="load_date")
        text = plan(merged)
        scan_side = text.split("SortMergeJoin")[1].split("Exchange")[0]
        assert "FileScan parquet" in scan_side and "orders" in scan_side
        assert text.count("Exchange hashpartitioning(order_id") >= 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_order_features_move_orders_few_times(spark):
    seconds = "timestamp_seconds(1710000000 + t)"
    orders = spark.createDataFrame(
        [(1, 7, 5, 91, 20, 0), (2, 7, 5, 92, None, 1200), (3, 7, 5, 93, None, 1201), (4, None, 5, 94, None, 1201)],
        "order_id long, user_id long, resturant_id long, payment_id long, delivered_time int, t long",
    ).selectExpr("*", f"{seconds} AS order_placed_date")
    payments = spark.createDataFrame([(91, "Failed", 1200)], "payment_id long, status string, t long")
    found = features.order_features(orders, payments.selectExpr("*", f"{seconds} AS payment_date"))
    assert plan(found).count("Exchange hashpartitioning") <= 12
    rows = sorted(tuple(r)[:1] + tuple(r)[2:] for r in found.collect())
    assert rows == [(1, 0, None, 0, 0, None), (2, 1, 1200, 0, 1, None), (3, 2, 1, 1, 2, 20.0), (4, None, None, None, 2, 20.0)]


def test_ratings_fact_does_not_move_orders(spark, small_dir, monkeypatch):
    plans, build = [], gold.fact_ratings

    def noted(ratings, order_times):
        built = build(ratings, order_times)
        plans.append(plan(built))
        return built

    monkeypatch.setattr(gold, "fact_ratings", noted)
    jobs.fact_ratings(spark, small_dir)
    assert len(plans) == 1
    assert not re.search(r"Exchange hashpartitioning\(order_id#\d+L?, ratings_date", plans[0])
