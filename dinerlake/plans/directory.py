"""One directory of all business partners: restaurants and drivers.

The table belongs to no raw entity. Each day's restaurants and drivers are
upserted into it on the partner's type and id, and bring the columns that
only one kind of partner has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlake.plans.entities import ENTITIES
from dinerlake.plans.silver import select_batches
from dinerlake.plans.upsert import upsert_table
from dinerlake.sources.readers import BATCH_DATE, Landing
from dinerlake.sources.tables import Lakehouse

TABLE = "partner_directory"
KEYS = ("partner_type", "partner_id")
# Entity: partner type, id column, columns that it brings beside name and phone.
PARTNERS = {
    "restaurants": ("restaurant", "resturant_id", ("pincode",)),
    "drivers": ("driver", "driver_id", ("state", "city")),
}


def partner_batch(bronze: DataFrame, name: str) -> DataFrame:
    """Raw restaurants or drivers as rows of the directory: the name as sent, all else cleaned."""
    kind, key, columns = PARTNERS[name]
    sent = bronze.withColumn("partner_name", F.col("name"))
    cleaned = ENTITIES[name].cleaned(sent, F.col(BATCH_DATE))
    return cleaned.select(
        F.lit(kind).alias("partner_type"),
        F.col(key).alias("partner_id"),
        F.col("partner_name").alias("name"),
        "phone",
        *columns,
        "load_date",
    )


def load_partner_directory(lake: Lakehouse, landing: Landing, dates: str | Sequence[str] | None = None) -> DataFrame:
    """Upsert the restaurants, then the drivers, of some batches (all by default).

    The two kinds never share a key, so merging all days of one kind before
    those of the other gives the same table as going day by day.
    """
    for name in PARTNERS:
        e = ENTITIES[name]
        batch = partner_batch(select_batches(landing.read_all(lake.spark, name, e.schema), dates), name)
        upsert_table(lake, TABLE, batch, KEYS, add_new_columns=True)
    columns = ("name", "phone", "pincode", "load_date", "state", "city")
    return lake.read(TABLE).select(*KEYS, *columns)
