"""Upserts by table name, and corrections to tables that are already loaded."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dinerlake.functions.columns import plain_decimal
from dinerlake.operators.merge import ConflictingKeyError
from dinerlake.plans import silver
from dinerlake.plans.audit import batch_load_audit
from dinerlake.plans.entities import ENTITIES
from dinerlake.plans.erasure import CUSTOMER_TABLES, erase_customers
from dinerlake.plans.history import change_history
from dinerlake.plans.quality import data_quality_profile, duplicate_key_report
from dinerlake.plans.replay import replay_quarantine
from dinerlake.plans.upsert import merge_keys, upsert_table
from dinerlake.plans.withdrawal import withdraw_batch
from dinerlake.sources.readers import BatchTable
from dinerlake.sources.tables import PARTITION_COLUMN, Lakehouse


def _folders(spark, lake, table):
    found = {}
    for spec in lake.partitions(table):
        month = spec.split("=")[1]
        rows = spark.sql(f"DESCRIBE FORMATTED {lake.name(table)} PARTITION ({PARTITION_COLUMN} = '{month}')").collect()
        found[month] = next(r.data_type for r in rows if r.col_name == "Location")
    return found


def _orders_landing(spark, folder, rows) -> BatchTable:
    """Made-up raw orders: only key, payment, status and batch matter."""
    fields = [*ENTITIES["orders"].schema.fieldNames(), "batch_date"]
    blank = dict.fromkeys(fields)
    values = [tuple((blank | dict(zip(("order_id", "payment_id", "delivery_status", "batch_date"), r)))[f] for f in fields) for r in rows]
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ENTITIES["orders"].schema.fields) + ", batch_date string"
    spark.createDataFrame(values, ddl).write.mode("overwrite").parquet(f"{folder}/bronze_orders.parquet")
    return BatchTable(str(folder))


def test_any_table_is_created_merged_and_extended(spark):
    lake = Lakehouse.in_shared_folder(spark)
    first = spark.createDataFrame([("a", 1, "x", "2024-01-05"), ("a", 2, "y", "2024-02-05")], "kind string, id int, v string, load_date string")
    upsert_table(lake, "things", first, ["kind", "id"])
    assert merge_keys(lake, "things") == ["kind", "id"]
    untouched = _folders(spark, lake, "things")["2024-01"]
    later = [("a", 2, None, "2024-02-06", "new"), ("b", 1, "z", "2024-02-06", None), (None, 3, "q", "2024-02-06", "q")]
    second = spark.createDataFrame(later, "kind string, id int, v string, load_date string, extra string")
    for _ in range(2):
        rows = upsert_table(lake, "things", second, add_new_columns=True)
        assert rows.columns == ["kind", "id", "v", "load_date", "extra"]
        assert sorted(map(tuple, rows.collect())) == [
            ("a", 1, "x", "2024-01-05", None),
            ("a", 2, None, "2024-02-06", "new"),
            ("b", 1, "z", "2024-02-06", None),
        ]
    assert _folders(spark, lake, "things")["2024-01"] == untouched
    with pytest.raises(ConflictingKeyError):
        upsert_table(lake, "things", second.withColumn("kind", F.lit("a")).withColumn("id", F.lit(1)))
    with pytest.raises(ValueError):
        upsert_table(lake, "things", first.drop("load_date"))


def test_a_table_without_load_dates(spark):
    lake = Lakehouse.in_shared_folder(spark)
    upsert_table(lake, "plain", spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string"), ["id"])
    rows = upsert_table(lake, "plain", spark.createDataFrame([(2, "c"), (3, "d")], "id int, v string"))
    assert sorted(map(tuple, rows.collect())) == [(1, "a"), (2, "c"), (3, "d")]


def test_reading_between_the_renames_of_a_replace(spark, monkeypatch):
    lake = Lakehouse.in_shared_folder(spark)
    lake.replace(spark.range(5), "numbers", "gold")
    run, seen = type(spark).sql, []

    def reading(self, text, *args, **kwargs):
        result = run(self, text, *args, **kwargs)
        if text.startswith("ALTER") and not seen:
            seen.append(True)
            assert lake.exists("numbers")
            seen.append(lake.read("numbers").count())
        return result

    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "sql", reading)
        lake.replace(spark.range(7), "numbers", "gold")
    assert seen == [True, 5]
    assert lake.read("numbers").count() == 7


def test_a_clean_rerun_empties_its_quarantine(spark, tmp_path):
    lake = Lakehouse.in_shared_folder(spark)
    days = ("2024-03-01", "2024-03-02")
    src = _orders_landing(spark, tmp_path / "a", [(None, 1, "Placed", days[0]), (None, 2, "Placed", days[1]), (3, 3, "Placed", days[1])])
    silver.load_incremental(lake, src, "orders")
    mended = _orders_landing(spark, tmp_path / "b", [(1, 1, "Placed", days[0])])
    silver.load_incremental(lake, mended, "orders", days[0])
    schema = src.read_all(spark, "orders", ENTITIES["orders"].schema).schema
    assert [r.payment_id for r in lake.read_quarantine("orders", schema).collect()] == [2]
    assert lake.read_quarantine("users", schema).count() == 0


def test_replay_of_repaired_rows(spark, tmp_path):
    lake = Lakehouse.in_shared_folder(spark)
    # Keyless rows: one for a new order, one older than its order's row, one never repaired, one whose last repair found nothing.
    rows = [(1, 10, "Delivered", "2024-03-05"), (None, 11, "Placed", "2024-03-01"), (None, 10, "Placed", "2024-03-01")]
    rows += [(None, 12, "Placed", "2024-03-01"), (None, 13, "Placed", "2024-03-02"), (7, 14, "Placed", "2024-03-02")]
    src = _orders_landing(spark, tmp_path, rows)
    silver.load_incremental(lake, src, "orders")
    repairs = [(11, 9, "2024-03-01", "2024-03-03"), (11, 2, "2024-03-01", "2024-03-04"), (10, 1, "2024-03-01", "2024-03-03")]
    repairs += [(13, 3, "2024-03-02", "2024-03-03"), (13, None, "2024-03-02", "2024-03-04"), (14, 8, "2024-03-02", "2024-03-04")]
    repairs = spark.createDataFrame(repairs, "payment_id long, order_id long, quarantined_date string, batch_date string")
    schema = src.read_all(spark, "orders", ENTITIES["orders"].schema).schema
    for _ in range(2):
        found = replay_quarantine(lake, src, "orders", repairs, "payment_id").collect()
        assert {(r.order_id, r.payment_id, r.delivery_status, r.load_date) for r in found} == {
            (1, 10, "Delivered", "2024-03-05"),
            (2, 11, "Placed", "2024-03-01"),
            (7, 14, "Placed", "2024-03-02"),
        }
        assert sorted(r.payment_id for r in lake.read_quarantine("orders", schema).collect()) == [12, 13]


def test_a_repaired_row_may_not_contradict_its_batch(spark, tmp_path):
    lake = Lakehouse.in_shared_folder(spark)
    rows = [(1, 10, "Placed", "2024-03-01"), (None, 11, "Placed", "2024-03-01"), (1, 10, "Delivered", "2024-03-02")]
    src = _orders_landing(spark, tmp_path, rows)
    silver.load_incremental(lake, src, "orders")
    repairs = spark.createDataFrame([(11, 1, "2024-03-01", "2024-03-03")], "payment_id long, order_id long, quarantined_date string, batch_date string")
    with pytest.raises(ConflictingKeyError):
        replay_quarantine(lake, src, "orders", repairs, "payment_id")


def test_erased_customers_are_in_no_stored_file(spark):
    lake = Lakehouse.in_shared_folder(spark)
    rows = spark.createDataFrame([(1, "a", "2024-01-01"), (2, "b", "2024-02-01"), (None, "c", "2024-02-01")], "user_id long, v string, load_date string")
    for table, layer in CUSTOMER_TABLES.items():
        if layer == "silver":
            upsert_table(lake, table, rows, ())
            upsert_table(lake, table, rows.where("user_id = 2"), ["v"])
        else:
            lake.replace(rows, table, layer)
    ids = lake.read("users").where("user_id = 1").select("user_id")
    assert {tuple(r)[1:] for r in erase_customers(lake, ids).collect()} == {(1, 2)}
    stored = spark.read.option("recursiveFileLookup", "true").parquet(f"{lake.base_uri}/data")
    assert {r.v for r in stored.select("v").distinct().collect()} == {"b", "c"}
    again = spark.createDataFrame([(1,), (1,), (None,)], "user_id long")
    assert {tuple(r)[1:] for r in erase_customers(lake, again).collect()} == {(0, 2)}


def test_folders_of_other_runs_are_only_named(spark):
    lake = Lakehouse.in_shared_folder(spark)
    lake.replace(spark.range(3), "numbers", "gold")
    other = Lakehouse(spark, lake.base_uri, lake.database)
    other.replace(spark.range(4), "numbers", "gold")
    (old,) = other.remove_unused()
    assert Path(old.removeprefix("file:")).is_dir()
    assert lake.remove_unused() == [] and not Path(old.removeprefix("file:")).exists()
    assert lake.read("numbers").count() == 4


def test_audit_compares_sets_of_rows(spark):
    # Made-up rows: key 1 recurs in another order with copies, key 2 gains a row, key 3 swaps a NULL.
    days = [[(1, "a", None), (1, "b", None), (2, "a", None), (3, "x", None), (None, "n", None), (None, "n", None)]]
    days.append([(1, "b", None), (1, "a", None), (1, "a", None), (2, "a", None), (2, "b", None), (3, None, "x"), (None, "n", None)])
    rows = [(*r, f"2024-03-0{k + 1}") for k, day in enumerate(days) for r in day]
    frame = spark.createDataFrame(rows, "id long, v string, w string, batch_date string")
    found = {tuple(r) for r in batch_load_audit({"things": frame}, {"things": ["id"]}).collect()}
    assert found == {("things", "2024-03-01", 6, 1, 2, 3, 0, 0), ("things", "2024-03-02", 7, 1, 1, 0, 2, 1)}
    assert batch_load_audit({"things": frame.limit(0)}, {"things": ["id"]}).count() == 0


def test_a_number_followed_by_a_line_end_is_none(spark):
    rows = spark.createDataFrame([("12.50",), (" 12.50 ",), ("12.50\n",), ("\n1",)], "v string")
    assert [r[0] is not None for r in rows.select(plain_decimal("v")).collect()] == [True, True, False, False]


def test_checks_of_tables_without_rows(spark):
    none = spark.createDataFrame([], "id long, v string, batch_date string")
    profile = {tuple(r) for r in data_quality_profile({"things": none}).collect()}
    assert profile == {("things", c, 0, 0, 0, 0) for c in none.columns}
    assert [tuple(r) for r in duplicate_key_report({"things": none}, {"things": ["id"]}).collect()] == [("things", 0, 0, 0, 0, 0)]


def test_one_change_for_each_key_and_batch(spark):
    # Made-up statuses: the second batch holds two for one key.
    rows = [(1, "a", "2024-03-01"), (1, "b", "2024-03-02"), (1, "a", "2024-03-02"), (1, "b", "2024-03-03"), (1, None, "2024-03-04")]
    found = change_history(spark.createDataFrame(rows, "id long, v string, batch_date string"), "id", "v", "before")
    assert {tuple(r) for r in found.collect()} == {(1, "2024-03-01", "a", None), (1, "2024-03-02", "b", "a"), (1, "2024-03-04", None, "b")}


def test_withdrawn_day_leaves_no_trace(spark, tmp_path):
    # (order_id, payment_id, status, batch): 1 is older, 2 only landed that day, 3 changed later, 4 came from a month before.
    rows = [
        *[(1, 11, "Placed", "2024-03-14"), (1, 11, "Delivered", "2024-03-15")],
        *[(2, 12, "Placed", "2024-03-15"), (3, 13, "Placed", "2024-03-15"), (3, 13, "Delivered", "2024-04-02")],
        *[(4, 14, "Placed", "2024-02-20"), (4, 14, None, "2024-03-15"), (4, 14, None, "2024-03-15")],
        *[(None, 15, "Placed", "2024-03-15"), (None, 16, "Placed", "2024-03-14")],
    ]
    source = _orders_landing(spark, tmp_path / "all", rows)
    lake = Lakehouse.in_shared_folder(spark)
    silver.load_incremental(lake, source, "orders")
    assert withdraw_batch(lake, source, "orders", "2024-03-15")
    found = lake.read("orders").select("order_id", "delivery_status", "load_date").collect()
    assert sorted(map(tuple, found)) == [(1, "Placed", "2024-03-14"), (3, "Delivered", "2024-04-02"), (4, "Placed", "2024-02-20")]
    assert [r.payment_id for r in lake.read("quarantine_orders").collect()] == [16]
    folders = _folders(spark, lake, "orders")
    assert not withdraw_batch(lake, source, "orders", "2024-03-15")
    assert not withdraw_batch(lake, source, "orders", "2024-01-01")
    assert _folders(spark, lake, "orders") == folders
    # Loading the day again brings everything back.
    silver.load_incremental(lake, source, "orders", "2024-03-15")
    assert lake.read("orders").where("order_id = 2").count() == 1 and lake.read("orders").count() == 4
