"""Customer accounts that belong to one person.

Two accounts are linked when they hold the same non-NULL email hash or the
same non-NULL phone text; groups are the connected components of those
links, so links chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlake.operators.graph import connected_components


def identity_groups(users: DataFrame, key: str = "user_id") -> DataFrame:
    """``key``, ``group_id`` (smallest key of its group), ``group_size``.

    ``users`` is any table of accounts with ``key``, ``email`` and ``phone``
    (customers or drivers).

    Group sizes are a grouped count joined back on the group id, so one
    very large group is counted map-side rather than gathered in one task.
    """
    ids = users.select(F.col(key).alias("id"))
    edges = users.select(
        F.col(key).alias("id"),
        F.explode(
            F.array(
                F.when(F.col("email").isNotNull(), F.concat(F.lit("email:"), "email")),
                F.when(F.col("phone").isNotNull(), F.concat(F.lit("phone:"), "phone")),
            )
        ).alias("value"),
    ).where(F.col("value").isNotNull())
    groups = connected_components(ids, edges)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, on="component").select(
        F.col("id").alias(key), F.col("component").alias("group_id"), "group_size"
    )
