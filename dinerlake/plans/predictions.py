"""Predictions learned from past outcomes, with Spark ML.

Categorical signals with many values (restaurant, driver, payment method,
hour) enter the models as smoothed target encodings: per value, the mean
outcome shrunk toward the overall mean by ``prior_weight`` pseudo-rows,

    encoding = (sum of outcomes + prior_weight * overall mean) / (count + prior_weight)

computed with one grouped aggregation (map-side partial sums, so a hot
restaurant costs nothing extra) and joined back on the value. Values never
seen in training get the overall mean. The models themselves are Spark ML
linear and logistic regressions over a handful of numeric columns, fitted
by distributed aggregation, so training grows with the data without any
step collecting rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlake.functions.columns import DELAYED, plain_decimal, utc_hour, valid_score

PRIOR_WEIGHT = 20.0


@dataclass
class TargetEncoder:
    """Smoothed mean of a label per value of some key columns."""

    columns: tuple[str, ...]
    label: str
    prior_weight: float = PRIOR_WEIGHT

    def fit(self, train: DataFrame) -> "FittedEncoder":
        overall = train.agg(F.avg(self.label)).first()[0]
        stats = {
            c: train.groupBy(c).agg(F.sum(self.label).alias(f"{c}_sum"), F.count(F.lit(1)).alias(f"{c}_n"))
            for c in self.columns
        }
        return FittedEncoder(self.columns, self.label, overall, self.prior_weight, stats)


@dataclass
class FittedEncoder:
    """Per-value label sums and counts, applied as smoothed means.

    On training rows each row's own label is taken out of its value's sum
    and count (leave-one-out), so a value seen a few times cannot leak the
    label it is meant to predict.
    """

    columns: tuple[str, ...]
    label: str
    overall: float
    prior_weight: float
    stats: dict[str, DataFrame]

    def transform(self, df: DataFrame, training: bool = False) -> DataFrame:
        m, mu = F.lit(self.prior_weight), F.lit(self.overall)
        for c in self.columns:
            total = F.coalesce(F.col(f"{c}_sum"), F.lit(0.0))
            count = F.coalesce(F.col(f"{c}_n"), F.lit(0))
            if training:
                total, count = total - F.col(self.label), count - 1
            df = (
                df.join(self.stats[c], on=c, how="left")
                .withColumn(f"{c}_enc", (total + m * mu) / (count + m))
                .drop(f"{c}_sum", f"{c}_n")
            )
        return df

    @property
    def outputs(self) -> list[str]:
        return [f"{c}_enc" for c in self.columns]


# Delivery minutes.


def delivery_features(orders: DataFrame) -> DataFrame:
    """Orders with the inputs of the delivery-time model."""
    return orders.select(
        "order_id",
        "resturant_id",
        F.coalesce(F.col("driver_id"), F.lit(-1)).alias("driver_id"),
        F.coalesce(utc_hour("order_placed_date"), F.lit(-1)).alias("hour_of_day"),
        F.col("estimated_delivery_time").cast("double").alias("estimate"),
        F.col("delivered_time").cast("double").alias("label"),
        F.upper(F.trim("delivery_status")).alias("status"),
    )


@dataclass
class DeliveryTimeModel:
    encoder: FittedEncoder
    regression: LinearRegressionModel
    assembler: VectorAssembler
    usual_estimate: float

    @classmethod
    def fit(cls, delivered: DataFrame) -> "DeliveryTimeModel":
        """Fit on delivered orders (``delivery_features`` rows with a label).

        Huber loss keeps the few huge delivery times from pulling the line.
        """
        train = delivered.where(F.col("label").isNotNull() & F.col("estimate").isNotNull())
        encoder = TargetEncoder(("resturant_id", "driver_id", "hour_of_day"), "label").fit(train)
        assembler = VectorAssembler(inputCols=["known_estimate", *encoder.outputs], outputCol="features")
        data = encoder.transform(train, training=True).withColumn("known_estimate", F.col("estimate"))
        regression = LinearRegression(loss="huber", maxIter=50, regParam=0.01).fit(assembler.transform(data))
        return cls(encoder, regression, assembler, train.agg(F.avg("estimate")).first()[0])

    def predict(self, rows: DataFrame) -> DataFrame:
        """Orders without an estimate get the usual one, so the other inputs decide."""
        known = rows.withColumn("known_estimate", F.coalesce("estimate", F.lit(self.usual_estimate)))
        scored = self.regression.transform(self.assembler.transform(self.encoder.transform(known)))
        return scored.withColumn("predicted_minutes", F.greatest(F.col("prediction"), F.lit(0.0)))


def delivery_time_prediction(orders: DataFrame) -> DataFrame:
    """Predicted delivery minutes of current orders that can still be delivered.

    Delivered and cancelled orders are left out, however their status is spelled.
    """
    features = delivery_features(orders).checkpoint()  # read by every step of the training
    delivered = features.where(F.col("status") == "DELIVERED")
    pending = features.where(F.col("status").isNull() | ~F.col("status").isin("DELIVERED", "CANCELLED"))
    model = DeliveryTimeModel.fit(delivered)
    return model.predict(pending).select(
        "order_id",
        "resturant_id",
        F.when(F.col("driver_id") >= 0, F.col("driver_id")).alias("driver_id"),
        F.when(F.col("hour_of_day") >= 0, F.col("hour_of_day")).alias("hour_of_day"),
        F.col("estimate").cast("int").alias("estimated_delivery_time"),
        "predicted_minutes",
    )


# Payment failures.

FINAL_STATUSES = ("PAID", "FAILED", "DECLINED")


def payment_features(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments with their normalised status, failure label and model inputs."""
    status = F.upper(F.trim(F.col("status")))
    restaurant = orders.select("payment_id", "resturant_id")
    amount = plain_decimal("amount", "double")
    return payments.join(restaurant, on="payment_id", how="left").select(
        "payment_id",
        "payment_method",
        "status",
        F.coalesce(F.upper(F.trim("payment_method")), F.lit("?")).alias("method_key"),
        F.coalesce(F.col("resturant_id"), F.lit(-1)).alias("resturant_id"),
        F.coalesce(utc_hour("payment_date"), F.lit(-1)).alias("hour_of_day"),
        F.log1p(F.abs(F.coalesce(amount, F.lit(0.0)))).alias("log_amount"),
        amount.isNull().cast("double").alias("unreadable_amount"),
        status.alias("_status"),
        F.when(status.isin(*FINAL_STATUSES), status.isin("FAILED", "DECLINED").cast("double")).alias("label"),
    )


@dataclass
class PaymentFailureModel:
    encoder: FittedEncoder
    classifier: LogisticRegressionModel
    assembler: VectorAssembler

    @classmethod
    def fit(cls, decided: DataFrame) -> "PaymentFailureModel":
        train = decided.where(F.col("label").isNotNull())
        encoder = TargetEncoder(("method_key", "resturant_id", "hour_of_day"), "label").fit(train)
        inputs = ["log_amount", "unreadable_amount", *encoder.outputs]
        assembler = VectorAssembler(inputCols=inputs, outputCol="features")
        data = assembler.transform(encoder.transform(train, training=True))
        classifier = LogisticRegression(maxIter=50, regParam=0.01).fit(data)
        return cls(encoder, classifier, assembler)

    def predict(self, rows: DataFrame) -> DataFrame:
        scored = self.classifier.transform(self.assembler.transform(self.encoder.transform(rows)))
        return scored.withColumn("failure_probability", vector_to_array("probability")[1])


def payment_failure_prediction(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Chance that each pending or new payment fails or is declined."""
    features = payment_features(payments, orders).checkpoint()  # read by every step of the training
    model = PaymentFailureModel.fit(features)
    open_payments = features.where(F.col("_status").isNull() | (F.col("_status") == "PENDING"))
    return model.predict(open_payments).select("payment_id", "payment_method", "status", "failure_probability")


# Ratings.


def rating_features(orders: DataFrame) -> DataFrame:
    delay = (F.col("delivered_time") - F.col("estimated_delivery_time")).cast("double")
    return orders.select(
        "order_id",
        "resturant_id",
        "order_punctuality",
        "delivery_status",
        (F.col("order_punctuality") == DELAYED).cast("double").alias("delayed"),
        F.coalesce(delay, F.lit(0.0)).alias("delay"),
        F.coalesce(F.col("delivered_time").cast("double"), F.lit(0.0)).alias("minutes"),
    )


@dataclass
class RatingModel:
    encoder: FittedEncoder
    regression: LinearRegressionModel
    assembler: VectorAssembler

    @classmethod
    def fit(cls, rated: DataFrame) -> "RatingModel":
        encoder = TargetEncoder(("resturant_id",), "label").fit(rated)
        assembler = VectorAssembler(inputCols=["delayed", "delay", "minutes", *encoder.outputs], outputCol="features")
        data = assembler.transform(encoder.transform(rated, training=True))
        return cls(encoder, LinearRegression(maxIter=50, regParam=0.01).fit(data), assembler)

    def predict(self, rows: DataFrame) -> DataFrame:
        scored = self.regression.transform(self.assembler.transform(self.encoder.transform(rows)))
        return scored.withColumn("predicted_rating", F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(5.0)))


def rated_orders(orders: DataFrame, ratings: DataFrame) -> DataFrame:
    """Orders with the mean valid score of their ratings as ``label``."""
    scores = (
        ratings.select("order_id", valid_score("raitings").alias("_score"))
        .where(F.col("_score").isNotNull())
        .groupBy("order_id")
        .agg(F.avg("_score").alias("label"))
    )
    return rating_features(orders).join(scores, on="order_id")


def rating_prediction(orders: DataFrame, ratings: DataFrame) -> DataFrame:
    """Predicted rating of delivered orders that have no rating yet."""
    orders = orders.select("order_id", "resturant_id", "order_punctuality", "delivery_status", "delivered_time", "estimated_delivery_time").checkpoint()
    ratings = ratings.select("order_id", "raitings").checkpoint()
    model = RatingModel.fit(rated_orders(orders, ratings).checkpoint())
    rated_ids = ratings.where(F.col("order_id").isNotNull()).select("order_id")
    unrated = rating_features(orders).where(F.col("delivery_status") == "Delivered").join(rated_ids, on="order_id", how="left_anti")
    return model.predict(unrated).select("order_id", "resturant_id", "order_punctuality", "predicted_rating")
