"""Keyed upserts: the merge rules, against a sequential brute force."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dinerlake.operators.merge import CONFLICT_MARKER, merge_into

SCHEMA = "id long, a string, b string"
TARGET = [(1, "a1", "b1"), (2, "a2", "b2")]
BATCH = [(2, None, "B2"), (2, None, "B2"), (3, "A3", "B3"), (None, "x", "y")]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_all_columns(spark):
    out = merge_into(spark.createDataFrame(TARGET, SCHEMA), spark.createDataFrame(BATCH, SCHEMA), ["id"])
    assert rows(out) == [(1, "a1", "b1"), (2, None, "B2"), (3, "A3", "B3")]


def test_update_only_some_columns(spark):
    out = merge_into(spark.createDataFrame(TARGET, SCHEMA), spark.createDataFrame(BATCH, SCHEMA), ["id"], update_columns=["b"])
    assert rows(out) == [(1, "a1", "b1"), (2, "a2", "B2"), (3, "A3", "B3")]


def test_new_columns(spark):
    batch = spark.createDataFrame([r + ("c",) for r in BATCH], SCHEMA + ", c string")
    target = spark.createDataFrame(TARGET, SCHEMA)
    added = merge_into(target, batch, ["id"], add_new_columns=True)
    assert added.columns == ["id", "a", "b", "c"]
    assert rows(added) == [(1, "a1", "b1", None), (2, None, "B2", "c"), (3, "A3", "B3", "c")]
    assert merge_into(target, batch, ["id"]).columns == ["id", "a", "b"]


def test_missing_target_and_twice(spark):
    batch = spark.createDataFrame(BATCH, SCHEMA)
    once = merge_into(None, batch, ["id"])
    assert rows(once) == [(2, None, "B2"), (3, "A3", "B3")]
    assert rows(merge_into(once, batch, ["id"])) == rows(once)


def test_keyless_replaces(spark):
    batch = spark.createDataFrame(BATCH, SCHEMA)
    assert rows(merge_into(spark.createDataFrame(TARGET, SCHEMA), batch, [])) == rows(batch)


def test_conflicting_rows_raise(spark):
    batch = spark.createDataFrame(BATCH + [(3, "other", "B3")], SCHEMA)
    with pytest.raises(Exception, match="DINERLAKE_CONFLICTING_KEY"):
        merge_into(spark.createDataFrame(TARGET, SCHEMA), batch, ["id"]).count()


def test_composite_key(spark):
    schema = "r long, m long, v string"
    target = spark.createDataFrame([(1, 1, "a"), (1, 2, "b")], schema)
    batch = spark.createDataFrame([(1, 2, "B"), (2, 1, "C"), (None, 1, "x")], schema)
    assert rows(merge_into(target, batch, ["r", "m"])) == [(1, 1, "a"), (1, 2, "B"), (2, 1, "C")]


def brute_force(batches, update):
    """Apply dated batches one by one with plain Python dictionaries."""
    table: dict[int, dict] = {}
    for _, batch in sorted(batches.items()):
        clean = {}
        for k, a, b in set(batch):
            if k is None:
                continue
            assert clean.get(k, (a, b)) == (a, b)
            clean[k] = (a, b)
        for k, (a, b) in clean.items():
            if k in table:
                table[k].update({c: v for c, v in {"a": a, "b": b}.items() if c in update})
            else:
                table[k] = {"a": a, "b": b}
    return sorted((k, v["a"], v["b"]) for k, v in table.items())


value = st.sampled_from(["p", "q", None])


@settings(max_examples=15, deadline=None)
@given(
    st.dictionaries(
        st.sampled_from(["2024-03-01", "2024-03-02", "2024-03-03"]),
        st.lists(st.tuples(st.sampled_from([1, 2, 3, None]), value, value), max_size=6),
        min_size=1,
    ),
    st.sampled_from([("a", "b"), ("b",)]),
)
def test_one_pass_equals_batch_by_batch(spark, batches, update):
    deduped = {}
    for day, batch in batches.items():
        seen = {}
        for k, a, b in batch:
            if k is not None and seen.setdefault(k, (a, b)) != (a, b):
                break
        else:
            deduped[day] = batch
    if not deduped:
        return
    flat = [(k, a, b, day) for day, batch in deduped.items() for k, a, b in batch]
    source = spark.createDataFrame(flat, SCHEMA + ", day string")
    out = merge_into(None, source, ["id"], update_columns=list(update) + ["day"], order_by="day")
    got = sorted((r.id, r.a, r.b) for r in out.collect())
    assert got == brute_force(deduped, set(update))


def test_batches_are_dealt_by_key_once(spark, capsys):
    rows = spark.createDataFrame([(1, "a", "2024-03-01"), (1, "b", "2024-03-02")], "id long, v string, load_date string")
    merge_into(None, rows, ["id"], order_by="load_date").explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_versions_are_found_in_one_sort(spark, capsys):
    rows = spark.createDataFrame([(1, "a", "2024-03-01"), (1, "b", "2024-03-02")], "id long, v string, load_date string")
    merge_into(None, rows, ["id"], order_by="load_date").explain()
    plan = capsys.readouterr().out
    assert plan.count("Sort [") == 1 and "SortAggregate" not in plan


def test_conflict_in_an_earlier_batch_is_an_error_when_rows_are_only_counted(spark):
    rows = [(1, "a", "2024-03-01"), (1, "b", "2024-03-01"), (1, "c", "2024-03-02")]
    source = spark.createDataFrame(rows, "id long, v string, load_date string")
    with pytest.raises(Exception, match=CONFLICT_MARKER):
        merge_into(None, source, ["id"], order_by="load_date").count()
