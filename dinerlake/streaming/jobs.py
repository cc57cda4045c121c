"""Structured Streaming variants of the loads and counts.

Landing folders are read as a file stream: every new file is an arrival,
and ``{entity}/batch_date=YYYY-MM-DD/`` folders give each row its batch
date. Progress (which files were processed) is recorded in the query's
checkpoint folder, so a stopped query resumes where it left off.

Sinks are lake tables written through ``foreachBatch``: each micro-batch is
upserted on the table's key, and upserting the same micro-batch again
changes nothing, so a micro-batch replayed after a failure is harmless and
the table is exactly-once in effect.

Distinct counts include rows however late they are. The ids counted so far
are kept in a lake table by month, beside the counts, rather than in streaming
state. A micro-batch reads and rewrites only the months that its rows belong to.
Times that were sent with too many digits are spread over years of far-off
days, so a part for each day would soon mean thousands of tiny parts.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dinerlake.functions.columns import epoch_to_timestamp, utc_day
from dinerlake.plans.entities import entity
from dinerlake.plans.silver import check_same_day_rows, upsert_batches
from dinerlake.sources.readers import BATCH_DATE, normalize_format
from dinerlake.sources.tables import COUNT_DAY, Lakehouse


def read_landing_stream(
    spark: SparkSession,
    root: str,
    name: str,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of an entity's raw rows landing under ``{root}/{name}/batch_date=.../``."""
    e = entity(name)
    schema = T.StructType(list(e.schema.fields) + [T.StructField(BATCH_DATE, T.StringType())])
    reader = spark.readStream.schema(schema).format(normalize_format(file_format))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(f"{root.rstrip('/')}/{name}")


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def upsert_stream(
    lake: Lakehouse,
    stream: DataFrame,
    name: str,
    checkpoint: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Clean and upsert each arriving batch of raw rows into a silver table.

    Every micro-batch goes through the same incremental load as a daily
    run: NULL keys quarantined, copies collapsed, conflicts an error, then
    a keyed upsert applied in batch-date order. A day may arrive in several
    micro-batches: each keeps its own rejected rows, and conflicts between
    them are errors too.
    """
    e = entity(name)
    source = f"{zlib.crc32(checkpoint.encode()):08x}"

    def apply(batch: DataFrame, epoch: int) -> None:
        check_same_day_rows(lake, e, batch)
        upsert_batches(lake, e, batch, part=f"stream-{source}-{epoch}")

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    return _run(query) if available_now else query


def count_distinct_stream(
    lake: Lakehouse,
    rows: DataFrame,
    table: str,
    keys: Sequence[str],
    counted: str,
    name: str,
    checkpoint: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep a table of how many distinct ``counted`` values each group of ``keys`` has had.

    ``rows`` is a stream of the keys, the counted id and ``count_day``, the
    first day of the period that a group is stored with. The number goes into
    the column ``name``.
    Ids already seen are in the table ``{table}_ids``, so a micro-batch that
    is run again, or brings known ids, changes nothing.
    """

    def store(df: DataFrame, target: str) -> None:
        df = df.hint("rebalance", COUNT_DAY)  # few files for each period, more only for large ones
        if lake.exists(target):
            lake.replace_partitions(df, target, "gold")
        else:
            lake.replace(df, target, "gold", partition_by=[COUNT_DAY])

    def apply(batch: DataFrame, _epoch: int) -> None:
        ids = f"{table}_ids"
        batch = batch.select(*keys, counted, COUNT_DAY).distinct().persist()
        days = [r[0] for r in batch.select(COUNT_DAY).distinct().collect()]
        if days:
            seen = lake.stored_or_none(ids)
            new = batch if seen is None else seen.where(F.col(COUNT_DAY).isin(days)).unionByName(batch).distinct()
            store(new, ids)
            groups = lake.stored(ids).where(F.col(COUNT_DAY).isin(days)).groupBy(*keys, COUNT_DAY)
            store(groups.agg(F.count(F.lit(1)).alias(name)), table)
        batch.unpersist()

    writer = rows.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    return _run(query) if available_now else query


def _month(ts: Column) -> Column:
    """The first day of the UTC month of a time, as text."""
    return F.trunc(utc_day(ts), "month").cast("string").alias(COUNT_DAY)


def failed_payments(payments: DataFrame) -> DataFrame:
    """Ids of failed payments with the one-hour UTC window of their payment time."""
    ts = epoch_to_timestamp("payment_date")
    failed = payments.where((F.col("status") == "Failed") & F.col("payment_id").isNotNull() & ts.isNotNull())
    return failed.select(F.window(ts, "1 hour").start.alias("window_start"), "payment_id", _month(ts))


def restaurant_orders(orders: DataFrame) -> DataFrame:
    """Ids of orders with their restaurant and UTC order day."""
    ts = epoch_to_timestamp("order_placed_date")
    timed = orders.where(F.col("order_id").isNotNull() & ts.isNotNull())
    return timed.select("resturant_id", utc_day(ts).alias("order_day"), "order_id", _month(ts))
