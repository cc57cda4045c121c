"""Streaming loads and counts: resume after a stop, and agree with batch results."""

from __future__ import annotations

from pyspark.sql import functions as F

from dinerlake.functions import epoch_to_timestamp
from dinerlake.plans import silver
from dinerlake.plans.entities import ENTITIES
from dinerlake.sources.readers import BatchTable
from dinerlake.sources.tables import Lakehouse
from dinerlake.streaming import jobs as streaming


def land(spark, src, name, root, days):
    raw = src.read_all(spark, name, ENTITIES[name].schema)
    for day in days:
        raw.where(F.col("batch_date") == day).drop("batch_date").write.parquet(f"{root}/{name}/batch_date={day}")


def test_upsert_stream_resumes_where_it_stopped(spark, small_dir, tmp_path):
    src = BatchTable(small_dir)
    days = sorted(r[0] for r in src.read_all(spark, "orders", ENTITIES["orders"].schema).select("batch_date").distinct().collect())
    lake = Lakehouse.in_shared_folder(spark)
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    land(spark, src, "orders", landing, days[:10])
    streaming.upsert_stream(lake, streaming.read_landing_stream(spark, landing, "orders", max_files_per_trigger=3), "orders", checkpoint)
    land(spark, src, "orders", landing, days[10:])
    streaming.upsert_stream(lake, streaming.read_landing_stream(spark, landing, "orders", max_files_per_trigger=3), "orders", checkpoint)
    expected = silver.current_rows(spark, src, "orders")
    assert sorted(lake.read("orders").collect()) == sorted(expected.collect())


def test_failed_payment_counts_match_a_batch_count(spark, small_dir, tmp_path):
    src = BatchTable(small_dir)
    raw = src.read_all(spark, "payments", ENTITIES["payments"].schema)
    days = sorted(r[0] for r in raw.select("batch_date").distinct().collect())
    landing = str(tmp_path / "landing")
    land(spark, src, "payments", landing, days)
    lake = Lakehouse.in_shared_folder(spark)
    rows = streaming.failed_payments(streaming.read_landing_stream(spark, landing, "payments", max_files_per_trigger=20))
    count = ("failed_hourly", ["window_start"], "payment_id", "failed_payments")
    streaming.count_distinct_stream(lake, rows, *count, str(tmp_path / "checkpoint"))
    ts = epoch_to_timestamp("payment_date")
    expected = (
        raw.where((F.col("status") == "Failed") & F.col("payment_id").isNotNull() & ts.isNotNull())
        .groupBy(F.window(ts, "1 hour").start.alias("window_start"))
        .agg(F.count_distinct("payment_id").alias("failed_payments"))
    )
    assert sorted(lake.read("failed_hourly").collect()) == sorted(expected.collect())
    # The same files again, as a new stream: known ids change nothing.
    streaming.count_distinct_stream(lake, rows, *count, str(tmp_path / "again"))
    assert sorted(lake.read("failed_hourly").collect()) == sorted(expected.collect())


def test_counts_of_other_days_are_left_alone(spark, tmp_path):
    lake = Lakehouse.in_shared_folder(spark)
    schema = "shop int, id int, count_day string"
    # Made-up ids; the second arrival repeats one and brings a late one for the first day.
    arrivals = [[(1, 1, "2024-03-01"), (1, 2, "2024-03-02")], [(1, 1, "2024-03-01"), (1, 3, "2024-03-01"), (None, 3, "2024-03-01")]]
    folders = []
    for rows in arrivals:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(schema).parquet(str(tmp_path / "in"))
        streaming.count_distinct_stream(lake, stream, "counts", ["shop"], "id", "n", str(tmp_path / "checkpoint"))
        files = lake.stored("counts").select("count_day", F.input_file_name().alias("file")).distinct().collect()
        folders.append({r.count_day: r.file for r in files})
    assert sorted(map(str, lake.stored("counts").select("count_day", "shop", "n").collect())) == [
        "Row(count_day='2024-03-01', shop=1, n=2)",
        "Row(count_day='2024-03-01', shop=None, n=1)",
        "Row(count_day='2024-03-02', shop=1, n=1)",
    ]
    assert folders[0]["2024-03-02"] == folders[1]["2024-03-02"]
    assert folders[0]["2024-03-01"] != folders[1]["2024-03-01"]


def test_counts_of_scattered_days_share_a_part_for_each_month(spark):
    # Made-up times: 20 days of March 2024, and one that an extra digit moves to the year 2511.
    times = [f"{1709294802 + 86400 * day}.9" for day in range(20)] + ["1709294802.95"]
    payments = spark.createDataFrame([(k, "Failed", t) for k, t in enumerate(times)], "payment_id long, status string, payment_date string")
    orders = payments.selectExpr("payment_id AS order_id", "1 AS resturant_id", "payment_date AS order_placed_date")
    for rows in (streaming.failed_payments(payments), streaming.restaurant_orders(orders)):
        assert sorted(r[0] for r in rows.select("count_day").distinct().collect()) == ["2024-03-01", "2511-08-01"]
        assert rows.count() == 21
