"""Loads and runs: errors, idempotence, formats, and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dinerlake import jobs
from dinerlake.operators.merge import ConflictingKeyError
from dinerlake.plans import quality, silver
from dinerlake.plans.entities import ENTITIES
from dinerlake.sources.readers import BatchTable, DatedFolders, read_data
from dinerlake.sources.tables import Lakehouse

from support import assert_same_rows


def lake(spark) -> Lakehouse:
    return Lakehouse.in_shared_folder(spark)


def test_conflicting_batch_stops_the_load_and_keeps_the_table(spark, odd_dir):
    target = lake(spark)
    src = BatchTable(odd_dir)
    conflicts = jobs.conflicting_key_check(spark, odd_dir).where("entity = 'users'")
    first_conflict = conflicts.agg(F.min("batch_date")).first()[0]
    dates = src.read_all(spark, "users", ENTITIES["users"].schema).select("batch_date").distinct()
    clean_days = sorted(r[0] for r in dates.where(F.col("batch_date") < first_conflict).collect())
    if not clean_days:
        clean_days = [first_conflict]
    silver.load_incremental(target, src, "users", before=first_conflict) if clean_days[0] < first_conflict else None
    before = sorted(target.read("users").collect()) if target.exists("users") else None
    with pytest.raises(ConflictingKeyError):
        silver.load_incremental(target, src, "users")
    after = sorted(target.read("users").collect()) if target.exists("users") else None
    assert after == before


def test_conflicts_are_reported_on_odd_tables(spark, odd_dir):
    found = jobs.conflicting_key_check(spark, odd_dir)
    entities = {r.entity for r in found.select("entity").distinct().collect()}
    assert entities == {"users", "orders", "payments"}
    assert found.where(F.col("distinct_rows") < 2).count() == 0


def test_tolerant_reports_run_on_odd_tables(spark, odd_dir):
    for name in ("data_quality_profile", "duplicate_key_report", "late_arrival_report", "order_status_history"):
        assert getattr(jobs, name)(spark, odd_dir).count() > 0


def test_reapplying_a_batch_changes_nothing(spark, small_dir):
    target = lake(spark)
    src = BatchTable(small_dir)
    first = silver.load_incremental(target, src, "orders", "2024-03-05")
    once = sorted(first.collect())
    again = silver.load_incremental(target, src, "orders", "2024-03-05")
    assert sorted(again.collect()) == once


def test_day_by_day_equals_one_pass(spark, small_dir):
    src = BatchTable(small_dir)
    daily = lake(spark)
    days = sorted(r[0] for r in src.read_all(spark, "payments", ENTITIES["payments"].schema).select("batch_date").distinct().collect())
    for day in days[:6]:
        silver.load_incremental(daily, src, "payments", day)
    bulk = lake(spark)
    silver.load_incremental(bulk, src, "payments", days[:6])
    assert sorted(daily.read("payments").collect()) == sorted(bulk.read("payments").collect())


def test_formats(spark, tmp_path):
    schema = ENTITIES["ratings"].schema
    with pytest.raises(ValueError):
        read_data(spark, str(tmp_path), "avro", schema)
    # Made-up ratings for the test; the second file holds JSON Lines.
    (tmp_path / "ratings" / "2024-03-01").mkdir(parents=True)
    (tmp_path / "ratings" / "2024-03-01" / "a.json").write_text(
        '{"rating_id": 5000000001, "order_id": 1, "user_id": 2, "resturant_id": 3, "raitings": "4"}\n'
        '{"rating_id": 5000000002, "order_id": 1, "user_id": 2, "resturant_id": 3, "raitings": "5"}\n'
    )
    default = DatedFolders(str(tmp_path), "JSON").read_batch(spark, "ratings", schema, "2024-03-01")
    per_line = DatedFolders(str(tmp_path), "json", {"multiLine": "false"}).read_batch(spark, "ratings", schema, "2024-03-01")
    assert default.count() == 1
    assert per_line.count() == 2
    assert per_line.select("batch_date").distinct().collect()[0][0] == "2024-03-01"


def test_csv_binds_by_position(spark, tmp_path):
    # Made-up menu rows: a quoted newline, text in a number field, a short row.
    folder = tmp_path / "menu" / "2024-03-01"
    folder.mkdir(parents=True)
    (folder / "m.csv").write_text(
        'menu_id,resturant_id,item_name,price\n1,2,"Soup\nof the day",12.50\nx,3,Tea,1\n4,5\n'
    )
    rows = DatedFolders(str(tmp_path), "csv").read_batch(spark, "menu", ENTITIES["menu"].schema, "2024-03-01").collect()
    assert [tuple(r)[:4] for r in rows] == [(1, 2, "Soup\nof the day", "12.50"), (None, 3, "Tea", "1"), (4, 5, None, None)]


def test_quarantine_rows_are_written_unchanged(spark, odd_dir):
    target = lake(spark)
    tables = {"orders": BatchTable(odd_dir).read_all(spark, "orders", ENTITIES["orders"].schema)}
    counts = quality.quarantine_null_keys(target, tables, {"orders": ("order_id",)})
    written = target.read_quarantine("orders", tables["orders"].schema)
    expected = tables["orders"].where(F.col("order_id").isNull())
    assert_same_rows(written.select(*expected.columns).collect(), expected.collect())
    assert counts.agg(F.sum("rejected_rows")).first()[0] == expected.count()


def test_pruned_current_rows_still_see_conflicts(spark, tmp_path):
    # Made-up users for the test: two rows of one user in one batch that
    # differ only in columns a report does not read, NULLs swapped.
    rows = [
        (7, "Ada Park", None, "pw", "555.1", "2024-03-01"),
        (7, "Ada Park", "555.1", "pw", None, "2024-03-01"),
    ]
    schema = "user_id long, name string, email string, password string, phone string, batch_date string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "bronze_users.parquet"))
    pruned = silver.current_rows(spark, BatchTable(str(tmp_path)), "users", columns=["first_name"])
    with pytest.raises(Exception, match="DINERLAKE_CONFLICTING_KEY"):
        pruned.collect()


def partition_locations(spark, table: str) -> dict[str, str]:
    out = {}
    for (spec,) in spark.sql(f"SHOW PARTITIONS {table}").collect():
        column, value = spec.split("=", 1)
        rows = spark.sql(f"DESCRIBE FORMATTED {table} PARTITION ({column} = '{value}')").collect()
        out[spec] = next(r.data_type for r in rows if r.col_name == "Location")
    return out


def test_daily_merge_rewrites_only_touched_partitions(spark, small_dir):
    src = BatchTable(small_dir)
    target = lake(spark)
    silver.load_incremental(target, src, "orders", before="2024-04-20")
    before = partition_locations(spark, target.name("orders"))
    silver.load_incremental(target, src, "orders", "2024-04-20")
    after = partition_locations(spark, target.name("orders"))
    assert before["first_load_month=2024-03"] == after["first_load_month=2024-03"]
    assert before["first_load_month=2024-04"] != after["first_load_month=2024-04"]
    replay = silver.current_rows(spark, src, "orders", before="2024-04-21")
    assert sorted(target.read("orders").collect()) == sorted(replay.collect())
