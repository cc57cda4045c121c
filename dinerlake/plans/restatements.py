"""How reported figures of a day changed as later batches landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinerlake.functions.columns import plain_decimal, utc_day, zero_failed_amount
from dinerlake.operators.merge import collapse_batches
from dinerlake.plans.reports import MONEY

NEVER = "9999-12-31"


def _versions(cleaned: DataFrame, key: str, **values: F.Column) -> DataFrame:
    """Each key's row of each batch, valid from ``since`` until before ``until``."""
    narrow = cleaned.where(F.col(key).isNotNull()).select(key, "load_date", F.struct(*[v.alias(c) for c, v in values.items()]).alias("_v"))
    rows = collapse_batches(narrow, [key, "load_date"]).select(key, F.col("load_date").alias("since"), "__latest._v.*")
    following = F.lead("since").over(Window.partitionBy(key).orderBy("since"))
    return rows.withColumn("until", F.coalesce(following, F.lit(NEVER)))


def _changes(valid: DataFrame, since: F.Column, until: F.Column, orders: F.Column, revenue: F.Column) -> DataFrame:
    """What a version adds to its day when it begins to hold, and takes away when it ends."""
    ends = F.array(
        F.struct(since.alias("batch_date"), orders.alias("orders"), revenue.alias("revenue")),
        F.struct(until.alias("batch_date"), (-orders).alias("orders"), (-revenue).alias("revenue")),
    )
    return valid.select("order_day", F.inline(ends)).where(F.col("batch_date") < NEVER)


def revenue_restatements(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders and revenue of each UTC order day after every batch that changed them.

    ``orders`` and ``payments`` are the cleaned rows of all batches. Each of a
    key's versions holds until its next one lands; revenue holds while an order's
    version and its payment's version both do. So every batch is a set of
    changes to days, summed once, and no batch is computed again.
    """
    placed = _versions(orders, "order_id", order_day=utc_day("order_placed_date"), payment_id=F.col("payment_id"))
    placed = placed.where("order_day is not null").select("order_day", "payment_id", "since", "until")
    amount = plain_decimal(zero_failed_amount("status", "amount"), MONEY)
    paid = _versions(payments, "payment_id", amount=amount).where("amount is not null")
    paid = paid.withColumnsRenamed({"since": "_since", "until": "_until"})
    both = placed.join(paid, "payment_id").withColumns({"_from": F.greatest("since", "_since"), "_to": F.least("until", "_until")})
    nothing, one = F.lit(0).cast(MONEY), F.lit(1).cast("long")
    changes = _changes(placed, F.col("since"), F.col("until"), one, nothing).unionByName(
        _changes(both.where("_from < _to"), F.col("_from"), F.col("_to"), F.lit(0).cast("long"), F.col("amount"))
    )
    changes = changes.groupBy("order_day", "batch_date").agg(F.sum("orders").alias("_orders"), F.sum("revenue").alias("_revenue"))
    changes = changes.where("_orders != 0 or _revenue != 0")
    so_far = Window.partitionBy("order_day").orderBy("batch_date")
    return changes.select(
        "order_day",
        "batch_date",
        F.sum("_orders").over(so_far).alias("orders"),
        F.sum("_revenue").over(so_far).cast(MONEY).alias("revenue"),
    )
