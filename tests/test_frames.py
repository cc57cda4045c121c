"""Frame operators: pinned cases and their edges."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from dinerlake.operators import frames


def test_replace_patterns_regex_and_groups(spark):
    # Made-up passwords for the test.
    df = spark.createDataFrame([(1, "pw@1", "x"), (2, None, "y"), (3, "ñ@@é", "z")], "id long, password string, other string")
    out = frames.replace_patterns(df, {"password": ("@", ""), "other": ("(x)", "$1$1"), "absent": ("a", "b")})
    assert out.collect() == [(1, "pw1", "xx"), (2, None, "y"), (3, "ñé", "z")]


def test_format_dates(spark):
    df = spark.createDataFrame([("2022-01-01",), ("2022-03-30",), ("2022-05-20",), ("junk",), (None,)], "d string")
    got = [r[0] for r in frames.format_dates(df, ["d"], "dd-MM-yyyy").collect()]
    assert got == ["01-01-2022", "30-03-2022", "20-05-2022", None, None]


def test_rename_in_mapping_order(spark):
    df = spark.createDataFrame([(1, "a", "b")], "user_id long, name string, x string")
    out = frames.rename_columns(df, {"user_id": "id", "name": "names", "missing": "m"})
    assert out.columns == ["id", "names", "x"]
    chained = frames.rename_columns(df, {"name": "x2", "x2": "y"})
    assert chained.columns == ["user_id", "y", "x"]


def test_cast_columns(spark):
    df = spark.createDataFrame([("2022-01-01", "12.5", "4.5"), ("junk", "$1", "7")], "d string, p string, i string")
    out = frames.cast_columns(df, {"d": "date", "p": "decimal(10,2)", "i": "int"}).collect()
    assert out[0][0] == date(2022, 1, 1) and float(out[0][1]) == 12.5 and out[0][2] is None
    assert out[1] == (None, None, 7)


def test_null_keys_and_dedupe(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (2, None)], "k long, v string")
    assert frames.drop_null_keys(df, ["k"]).count() == 3
    assert frames.null_key_rows(df, ["k"]).collect() == [(None, "b")]
    assert frames.dedupe_rows(df).count() == 3


def test_preview_rows_in_key_order(spark):
    df = spark.range(100).select((F.col("id") * 7 % 100).alias("k"))
    assert [r[0] for r in frames.preview_rows(df, ["k"], 5).collect()] == [0, 1, 2, 3, 4]
