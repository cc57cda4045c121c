"""Identity groups against a union-find brute force; sketches within tolerance."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from dinerlake import jobs
from dinerlake.operators.graph import connected_components
from dinerlake.plans import silver
from dinerlake.plans.identity import identity_groups
from dinerlake.sources.readers import BatchTable


def union_find(users):
    parent = {u: u for u, _, _ in users}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for u, email, phone in users:
        for value in (("e", email), ("p", phone)):
            if value[1] is None:
                continue
            if value in owner:
                a, b = find(u), find(owner[value])
                parent[max(a, b)] = min(a, b)
            else:
                owner[value] = u
    groups = {u: find(u) for u in parent}
    sizes = {}
    for g in groups.values():
        sizes[g] = sizes.get(g, 0) + 1
    return sorted((u, g, sizes[g]) for u, g in groups.items())


def test_identity_groups_match_union_find(spark, medium_dir):
    users = silver.current_rows(spark, BatchTable(medium_dir), "users")
    expected = union_find([tuple(r) for r in users.select("user_id", "email", "phone").collect()])
    got = sorted(tuple(r) for r in jobs.user_identity_groups(spark, medium_dir).collect())
    assert got == expected
    assert any(size > 1 for _, _, size in got)


def test_driver_groups_match_union_find(spark, medium_dir):
    drivers = silver.current_rows(spark, BatchTable(medium_dir), "drivers")
    expected = union_find([tuple(r) for r in drivers.select("driver_id", "email", "phone").collect()])
    got = sorted(tuple(r) for r in jobs.driver_identity_groups(spark, medium_dir).collect())
    assert got == expected


def test_chains_link_through_both_attributes(spark):
    # Made-up accounts: 1-2 share an email, 2-3 a phone, 4 is alone.
    users = spark.createDataFrame(
        [(1, "e1", "p1"), (2, "e1", "p2"), (3, "e3", "p2"), (4, None, None), (5, "e5", "p5")],
        "user_id long, email string, phone string",
    )
    assert sorted(tuple(r) for r in identity_groups(users).collect()) == [
        (1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)
    ]


def test_components_of_a_long_chain(spark):
    # Record i holds values v_i and v_(i+1), so neighbours share one value.
    pairs = [(i, f"v{i + step}") for i in range(1, 40) for step in (0, 1)]
    edges = spark.createDataFrame(pairs, "id long, value string")
    ids = spark.range(1, 40)
    labels = connected_components(ids, edges)
    assert {r.component for r in labels.collect()} == {1}


def test_approx_distinct_within_five_percent(spark, medium_dir):
    orders = silver.current_rows(spark, BatchTable(medium_dir), "orders")
    from dinerlake.functions import utc_day

    exact = dict(
        orders.where(F.col("order_placed_date").isNotNull())
        .groupBy(utc_day("order_placed_date").alias("d"))
        .agg(F.count_distinct("user_id"))
        .collect()
    )
    for day, approx in jobs.approx_distinct_users_daily(spark, medium_dir).collect():
        assert abs(approx - exact[day]) <= 0.05 * exact[day]
    assert len(exact) == jobs.approx_distinct_users_daily(spark, medium_dir).count()


def test_approx_percentiles_rank_within_one_percent(spark, medium_dir):
    orders = silver.current_rows(spark, BatchTable(medium_dir), "orders")
    times = {}
    delivered = orders.where((F.col("delivery_status") == "Delivered") & F.col("delivered_time").isNotNull())
    for rid, t in delivered.select("resturant_id", "delivered_time").collect():
        times.setdefault(rid, []).append(t)
    for rid, n, p50, p90 in jobs.approx_delivery_time_percentiles(spark, medium_dir).collect():
        values = sorted(times[rid])
        assert n == len(values)
        for q, got in ((0.5, p50), (0.9, p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_heavy_restaurants_cover_the_threshold(spark, medium_dir):
    orders = silver.current_rows(spark, BatchTable(medium_dir), "orders")
    total = orders.count()
    shares = {r[0]: r[1] / total for r in orders.groupBy("resturant_id").count().collect()}
    got = dict(jobs.approx_heavy_restaurants(spark, medium_dir).collect())
    assert {r for r, s in shares.items() if s >= 0.01} <= set(got)
    assert all(shares[r] >= 0.009 and abs(got[r] - shares[r]) <= 0.001 for r in got)
