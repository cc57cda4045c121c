"""Merges keep every row across settings, keys and stops."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinerlake.operators.graph import component_labels
from dinerlake.operators.merge import ConflictingKeyError
from dinerlake.plans import silver
from dinerlake.plans.entities import ENTITIES
from dinerlake.sources.readers import BatchTable
from dinerlake.sources.tables import Lakehouse
from dinerlake.streaming import jobs as streaming


@pytest.mark.parametrize("counts", [(8, 16), (16, 8)])
def test_merges_after_another_bucket_count_equal_a_replay(spark, small_dir, counts):
    src = BatchTable(small_dir)
    first = Lakehouse.in_shared_folder(spark, buckets=counts[0])
    silver.load_incremental(first, src, "orders", before="2024-04-10")
    second = Lakehouse(spark, first.base_uri, first.database, buckets=counts[1])
    for day in ("2024-04-10", "2024-04-11"):
        silver.load_incremental(second, src, "orders", day)
    expected = silver.current_rows(spark, src, "orders", before="2024-04-12")
    assert sorted(second.read("orders").collect()) == sorted(expected.collect())


def test_merge_on_other_keys_keeps_one_row_each(spark, small_dir):
    src = BatchTable(small_dir)
    lake = Lakehouse.in_shared_folder(spark)
    silver.load_incremental(lake, src, "menu")
    silver.load_incremental(lake, src, "menu", keys=["resturant_id", "menu_id"])
    silver.load_incremental(lake, src, "menu")
    rows = lake.read("menu")
    assert rows.count() == rows.select("menu_id").distinct().count()


@pytest.mark.parametrize("stop", range(4))
def test_replace_survives_a_stop_before_each_catalog_statement(spark, monkeypatch, stop):
    lake = Lakehouse.in_shared_folder(spark)
    lake.replace(spark.range(5), "numbers", "gold")
    run, seen = type(spark).sql, []

    def stopping(self, text, *args, **kwargs):
        if text.startswith(("ALTER", "DROP")):
            seen.append(text)
            if len(seen) == stop + 1:
                raise RuntimeError("stopped")
        return run(self, text, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "sql", stopping)
        try:
            lake.replace(lake.read("numbers").union(spark.range(5, 7)), "numbers", "gold")
        except RuntimeError:
            pass
    assert lake.exists("numbers")
    assert lake.read("numbers").count() in (5, 7)
    lake.replace(lake.read("numbers").union(spark.range(5, 7)).distinct(), "numbers", "gold")
    assert lake.read("numbers").count() == 7


def test_one_file_for_each_bucket(spark):
    lake = Lakehouse.in_shared_folder(spark, buckets=4)
    lake.replace(spark.range(0, 10_000, 1, 40), "numbers", "gold", bucket_by=["id"])
    assert len(lake.read("numbers").inputFiles()) == 4


def _orders(spark, rows):
    # Made-up orders: only key, status and day matter.
    schema = T.StructType([*ENTITIES["orders"].schema.fields, T.StructField("batch_date", T.StringType())])
    blank = dict.fromkeys(schema.fieldNames())
    return spark.createDataFrame([tuple((blank | r)[f] for f in schema.fieldNames()) for r in rows], schema)


def _stream(spark, lake, root):
    stream = streaming.read_landing_stream(spark, f"{root}/in", "orders", max_files_per_trigger=1)
    streaming.upsert_stream(lake, stream, "orders", f"{root}/checkpoint")


def test_a_day_in_two_micro_batches(spark, tmp_path):
    lake = Lakehouse.in_shared_folder(spark)
    day = "2024-03-01"
    folder = f"{tmp_path}/in/orders/batch_date={day}"
    for part in ([(1, "Placed"), (None, "a")], [(2, "Placed"), (None, "b")]):
        rows = [{"order_id": i, "delivery_status": s, "batch_date": day} for i, s in part]
        _orders(spark, rows).drop("batch_date").coalesce(1).write.mode("append").parquet(folder)
        _stream(spark, lake, tmp_path)
    raw = _orders(spark, []).schema
    assert {r.delivery_status for r in lake.read_quarantine("orders", raw).collect()} == {"a", "b"}
    assert lake.read("orders").count() == 2
    other = [{"order_id": 1, "delivery_status": "Cancelled", "batch_date": day}]
    _orders(spark, other).drop("batch_date").coalesce(1).write.mode("append").parquet(folder)
    with pytest.raises(Exception, match="different rows for one key"):
        _stream(spark, lake, tmp_path)


@pytest.mark.parametrize("step", [1, 1237])
def test_long_chains_join_in_few_rounds(spark, monkeypatch, step):
    order = [0, *(k * step % 1999 + 1 for k in range(1999, 0, -1))]
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    kind, rounds = type(links), []
    checkpoint = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda self, *a: rounds.append(1) or checkpoint(self, *a))
    labels = component_labels(links)
    assert labels.agg(F.count("id"), F.max("component")).first() == (1999, 0)
    assert len(rounds) <= 31


def test_tables_of_ids_take_less_room_than_with_the_default_codec(spark):
    lake = Lakehouse.in_shared_folder(spark)
    ids = spark.range(200_000).select((F.xxhash64("id") % 100_000_000 + 60_000_000_000).alias("order_id"))
    default = f"{lake.base_uri}/default_codec"
    ids.write.parquet(default)

    def size(folder):
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        return path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path).getLength()

    assert lake.replace(ids, "ids", "gold").count() == 200_000
    assert size(lake.table_root("gold", "ids")) < 0.85 * size(default)
