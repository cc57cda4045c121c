"""Column expressions: pinned values and edge cases, under ANSI on and off."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from dinerlake import functions as fn


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_epoch_rule(spark, ansi):
    got = one_column(
        spark,
        ["1618257621", "1700000000.0", "1700000000.9", "1709294802.9", "", ".", "junk", None, "99999999999999999999", " "],
        fn.epoch_to_timestamp,
    )
    assert got[0] == datetime(1975, 2, 16, 23, 36, 2)
    assert got[1] == got[2] == datetime(2023, 11, 14, 22, 13, 20)
    assert got[3] == datetime(2024, 3, 1, 12, 6, 42)
    assert got[4:] == [None] * 6


def test_epoch_rule_out_of_range_is_null(spark, ansi):
    assert one_column(spark, ["99999999999999999"], fn.epoch_to_timestamp) == [None]


def test_plain_seconds(spark, ansi):
    got = one_column(
        spark, ["1709294802", "1709294802.9", "1709294802.45", "1709294802123", "", "N/A", None], fn.plain_seconds_to_timestamp
    )
    assert got[:3] == [datetime(2024, 3, 1, 12, 6, 42)] * 3
    assert got[3:] == [None] * 4


def test_phone(spark, ansi):
    assert one_column(spark, ["555.010.22", "(555)010-22", None], fn.phone_dashes) == ["555-010-22", "(555)010-22", None]


def test_email_hash(spark, ansi):
    got = one_column(spark, ["a@example.com", None, "A@example.com "], fn.hash_email)
    assert got[0] == "b418773a2c51fb9777a1648346fa7394"
    assert got[1] is None
    assert got[2] != got[0]


def test_name_pieces(spark, ansi):
    names = ["Ada Park", "Dr Ada Park", "Ada", "Ada  Park", None, " Ada Park "]
    first = one_column(spark, names, lambda c: fn.name_piece(c, 0))
    last = one_column(spark, names, lambda c: fn.name_piece(c, 1))
    assert list(zip(first, last)) == [
        ("Ada", "Park"),
        ("Dr", "Ada"),
        ("Ada", None),
        ("Ada", ""),
        (None, None),
        ("", "Ada"),
    ]


def test_postal_code(spark, ansi):
    got = one_column(spark, ["1 Elm St, OH 04501", "Nowhere", "1 Elm St ", None, "a\nb 12345-6789"], fn.postal_code)
    assert got == ["04501", "Nowhere", "", None, "12345-6789"]


def test_punctuality(spark, ansi):
    df = spark.createDataFrame([(30, 29), (30, 30), (30, 31), (30, None), (None, 5)], "e int, d int")
    got = [r[0] for r in df.select(fn.order_punctuality("e", "d")).collect()]
    assert got == ["order on-time", "order delayed", "order delayed", "order on-time", "order on-time"]


def test_failed_amount_and_declines(spark, ansi):
    df = spark.createDataFrame([("Failed", "12.50"), ("failed", "12.50"), ("Declined", "12.50"), (None, "12.50")], "s string, a string")
    assert [r[0] for r in df.select(fn.zero_failed_amount("s", "a")).collect()] == ["0", "12.50", "12.50", "12.50"]
    assert [r[0] for r in df.select(fn.apply_decline("s", F.lit("Delivered"))).collect()] == [
        "Delivered",
        "Delivered",
        "Declined",
        "Delivered",
    ]


def test_plain_decimal_and_scores(spark, ansi):
    values = ["12.50", " 12.5 ", "-3", "$12.50", "12,50", "", "market price", None, "12."]
    got = one_column(spark, values, lambda c: fn.plain_decimal(c, "decimal(10,2)"))
    assert [None if g is None else float(g) for g in got] == [12.5, 12.5, -3.0, None, None, None, None, None, None]
    scores = one_column(spark, ["4.5", "five", "10", "0", "4 stars", " 4", "5 ", "", None], fn.valid_score)
    assert scores == [4.5, None, None, None, None, 4.0, 5.0, None, None]


def test_utc_parts_ignore_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("1709254800.0",)], "v string").select(fn.epoch_to_timestamp("v").alias("t"))
        row = df.select(fn.utc_day("t"), fn.utc_hour("t"), F.date_format(fn.utc_local_time("t"), "yyyy-MM-dd HH")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (str(row[0]), row[1], row[2]) == ("2024-03-01", 1, "2024-03-01 01")
