"""Predictions judged on held-out rows against constant predictors."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dinerlake import jobs
from dinerlake.plans import predictions as P
from dinerlake.plans import silver
from dinerlake.sources.readers import BatchTable


@pytest.fixture(scope="module")
def current(spark, medium_dir):
    src = BatchTable(medium_dir)
    return {name: silver.current_rows(spark, src, name).cache() for name in ("orders", "payments", "ratings")}


def held_out(column):
    return (F.abs(F.xxhash64(column)) % 5) == 0


def test_delivery_minutes_beat_the_median(current):
    rows = P.delivery_features(current["orders"]).where(
        (F.col("status") == "DELIVERED") & F.col("label").isNotNull() & F.col("estimate").isNotNull()
    )
    train, test = rows.where(~held_out("order_id")), rows.where(held_out("order_id"))
    predicted = P.DeliveryTimeModel.fit(train).predict(test)
    median = train.approxQuantile("label", [0.5], 0.001)[0]
    model_error = predicted.agg(F.avg(F.abs(F.col("predicted_minutes") - F.col("label")))).first()[0]
    constant_error = test.agg(F.avg(F.abs(F.col("label") - median))).first()[0]
    assert model_error < constant_error


def test_only_open_orders_get_delivery_minutes(spark):
    # Made-up orders: fifty delivered ones to learn from, then one of each odd kind.
    rows = [(k, k % 5, k % 3, 20 + k % 30, 22 + k % 30, "Delivered") for k in range(50)]
    rows += [(50, 1, 1, 30, None, "Placed"), (51, 1, None, None, None, "In transit"), (52, 1, 1, 30, None, None)]
    rows += [(60, 1, 1, 30, None, "Cancelled"), (61, 1, 1, 30, 31, "delivered"), (62, 1, 1, 30, None, "Delivered ")]
    names = "order_id long, resturant_id long, driver_id long, estimated_delivery_time int, delivered_time int, delivery_status string"
    orders = spark.createDataFrame(rows, names).withColumn("order_placed_date", F.lit("2024-03-01 12:00:00").cast("timestamp"))
    found = {r.order_id: r for r in P.delivery_time_prediction(orders).collect()}
    assert set(found) == {50, 51, 52}
    assert found[51].estimated_delivery_time is None
    assert 20 < found[51].predicted_minutes < 52


def test_failure_probabilities_are_calibrated(current):
    rows = P.payment_features(current["payments"], current["orders"]).where(F.col("label").isNotNull())
    train, test = rows.where(~held_out("payment_id")), rows.where(held_out("payment_id"))
    scored = P.PaymentFailureModel.fit(train).predict(test)
    mean_probability, rate = scored.agg(F.avg("failure_probability"), F.avg("label")).first()
    assert abs(mean_probability - rate) < 0.03


def test_ratings_no_worse_than_the_mean(current):
    rows = P.rated_orders(current["orders"], current["ratings"])
    train, test = rows.where(~held_out("order_id")), rows.where(held_out("order_id"))
    predicted = P.RatingModel.fit(train).predict(test)
    mean = train.agg(F.avg("label")).first()[0]
    model_rmse = predicted.agg(F.sqrt(F.avg((F.col("predicted_rating") - F.col("label")) ** 2))).first()[0]
    constant_rmse = test.agg(F.sqrt(F.avg((F.col("label") - mean) ** 2))).first()[0]
    assert model_rmse <= constant_rmse * 1.02


def test_prediction_jobs_score_the_right_rows(spark, medium_dir, current):
    orders, payments = current["orders"], current["payments"]
    state = F.coalesce(F.lower(F.trim("delivery_status")), F.lit(""))
    underway = orders.where(~state.isin("delivered", "cancelled")).count()
    assert jobs.delivery_time_prediction(spark, medium_dir).count() == underway
    status = F.upper(F.trim("status"))
    open_payments = payments.where(F.col("status").isNull() | (status == "PENDING")).count()
    probabilities = jobs.payment_failure_prediction(spark, medium_dir)
    assert probabilities.count() == open_payments
    assert probabilities.where((F.col("failure_probability") < 0) | (F.col("failure_probability") > 1)).count() == 0
    ratings = jobs.rating_prediction(spark, medium_dir)
    assert ratings.count() == jobs.unrated_delivered_orders(spark, medium_dir).count()
    assert ratings.where((F.col("predicted_rating") < 1) | (F.col("predicted_rating") > 5)).count() == 0
