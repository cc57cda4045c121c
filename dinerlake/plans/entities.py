"""The eight raw entities: declared schema, merge key and cleaning.

One definition per entity drives every load of that entity. The
cleaning of a batch is a single projection of built-in expressions, so a
silver load is scan → project → write with no shuffle.

Field order matters because CSV binds by position; the spellings
``resturant_id`` and ``raitings`` matter because JSON and Parquet bind by
name, and they are kept as the source sends them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinerlake.functions.columns import (
    epoch_to_timestamp,
    hash_email,
    name_piece,
    order_punctuality,
    phone_dashes,
    postal_code,
)

Cleaner = Callable[[DataFrame, Column], DataFrame]


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        data_type = {"BIGINT": T.LongType(), "STRING": T.StringType(), "INT": T.IntegerType()}[kind]
        fields.append(T.StructField(name, data_type, True))
    return T.StructType(fields)


@dataclass(frozen=True)
class Entity:
    """A raw entity: its bronze schema, its merge key and how to clean it."""

    name: str
    schema: T.StructType
    keys: tuple[str, ...]
    clean: Cleaner
    silver_columns: tuple[str, ...]

    def cleaned(self, bronze: DataFrame, load_date: Column | str) -> DataFrame:
        """Bronze rows → silver rows, with ``load_date`` as the audit column.

        Columns a batch carries beyond the declared schema (other than
        ``batch_date``) pass through after the silver columns, so a merge can
        choose to add them to the table.
        """
        stamp = F.lit(load_date) if isinstance(load_date, str) else load_date.cast("string")
        declared = set(self.schema.fieldNames()) | {"batch_date"}
        extra = [c for c in bronze.columns if c not in declared and c not in self.silver_columns]
        return self.clean(bronze, stamp).select(*self.silver_columns, *extra)


def _clean_person(df: DataFrame, load_date: Column) -> DataFrame:
    """Users and drivers: hash the email, fix the phone, split the name.

    ``name`` itself is left out by the entity's silver column list.
    """
    return df.withColumns(
        {
            "email": hash_email("email"),
            "phone": phone_dashes("phone"),
            "first_name": name_piece("name", 0),
            "last_name": name_piece("name", 1),
            "load_date": load_date,
        }
    )


def _clean_address(df: DataFrame, load_date: Column) -> DataFrame:
    return df.withColumns({"pin_code": postal_code("address"), "load_date": load_date})


def _clean_restaurants(df: DataFrame, load_date: Column) -> DataFrame:
    return df.withColumns(
        {"phone": phone_dashes("phone"), "pincode": postal_code("address"), "load_date": load_date}
    )


def _clean_menu(df: DataFrame, load_date: Column) -> DataFrame:
    return df.withColumns({"currency": F.lit("USD"), "load_date": load_date})


def _clean_orders(df: DataFrame, load_date: Column) -> DataFrame:
    return df.withColumns(
        {
            "order_placed_date": epoch_to_timestamp("order_placed_date"),
            "order_punctuality": order_punctuality("estimated_delivery_time", "delivered_time"),
            "load_date": load_date,
        }
    )


def _clean_payments(df: DataFrame, load_date: Column) -> DataFrame:
    return df.withColumns(
        {"payment_date": epoch_to_timestamp("payment_date"), "currency": F.lit("USD"), "load_date": load_date}
    )


def _clean_ratings(df: DataFrame, load_date: Column) -> DataFrame:
    return df.withColumn("load_date", load_date)


USERS = Entity(
    "users",
    _schema("user_id BIGINT, name STRING, email STRING, password STRING, phone STRING"),
    ("user_id",),
    _clean_person,
    ("user_id", "email", "password", "phone", "first_name", "last_name", "load_date"),
)
ADDRESS = Entity(
    "address",
    _schema("address_id BIGINT, user_id BIGINT, state STRING, city STRING, address STRING"),
    ("address_id",),
    _clean_address,
    ("address_id", "user_id", "state", "city", "address", "pin_code", "load_date"),
)
RESTAURANTS = Entity(
    "restaurants",
    _schema("resturant_id BIGINT, name STRING, address STRING, phone STRING"),
    ("resturant_id",),
    _clean_restaurants,
    ("resturant_id", "name", "address", "phone", "pincode", "load_date"),
)
MENU = Entity(
    "menu",
    _schema("menu_id BIGINT, resturant_id BIGINT, item_name STRING, price STRING"),
    ("menu_id",),
    _clean_menu,
    ("menu_id", "resturant_id", "item_name", "price", "currency", "load_date"),
)
DRIVERS = Entity(
    "drivers",
    _schema("driver_id BIGINT, name STRING, email STRING, state STRING, city STRING, phone STRING"),
    ("driver_id",),
    _clean_person,
    ("driver_id", "email", "state", "city", "phone", "first_name", "last_name", "load_date"),
)
RATINGS = Entity(
    "ratings",
    _schema("rating_id BIGINT, order_id BIGINT, user_id BIGINT, resturant_id BIGINT, raitings STRING"),
    ("rating_id",),
    _clean_ratings,
    ("rating_id", "order_id", "user_id", "resturant_id", "raitings", "load_date"),
)
ORDERS = Entity(
    "orders",
    _schema(
        "order_id BIGINT, order_placed_date STRING, user_id BIGINT, resturant_id BIGINT, payment_id BIGINT, "
        "delivery_status STRING, driver_id BIGINT, estimated_delivery_time INT, delivered_time INT"
    ),
    ("order_id",),
    _clean_orders,
    (
        "order_id",
        "order_placed_date",
        "user_id",
        "resturant_id",
        "payment_id",
        "delivery_status",
        "driver_id",
        "estimated_delivery_time",
        "delivered_time",
        "order_punctuality",
        "load_date",
    ),
)
PAYMENTS = Entity(
    "payments",
    _schema("payment_id BIGINT, payment_date STRING, payment_method STRING, amount STRING, status STRING"),
    ("payment_id",),
    _clean_payments,
    ("payment_id", "payment_date", "payment_method", "amount", "status", "currency", "load_date"),
)

# Load order of a daily run; silver tables do not depend on each other.
ENTITIES: dict[str, Entity] = {
    e.name: e for e in (USERS, DRIVERS, ADDRESS, RESTAURANTS, MENU, ORDERS, PAYMENTS, RATINGS)
}


def entity(name: str) -> Entity:
    """The entity called ``name``; an unknown name is an error."""
    try:
        return ENTITIES[name]
    except KeyError:
        raise ValueError(f"unknown entity {name!r}; known: {sorted(ENTITIES)}") from None
