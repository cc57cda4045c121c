"""Runnable jobs: each takes a Spark session and a landing folder.

``source_dir`` is a folder holding one Parquet table per raw entity,
``bronze_<entity>.parquet``, each with every landed batch and its
``batch_date`` (see ``dinerlake.sources.readers.BatchTable``). Jobs that
write tables create a fresh lake in the cluster's shared folder
(``spark.checkpoint.dir``) and return the table they wrote, read back from
the catalog; report jobs return a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlake.functions import columns
from dinerlake.functions.columns import (
    name_piece,
    phone_dashes,
    plain_seconds_to_timestamp,
    zero_failed_amount,
)
from dinerlake.operators import frames
from dinerlake.plans import (
    audit,
    capacity,
    demand,
    directory,
    erasure,
    export,
    features,
    gold,
    history,
    identity,
    predictions,
    quality,
    recommendations,
    replay,
    reports,
    restatements,
    runs,
    segments,
    silver,
    withdrawal,
)
from dinerlake.plans.entities import ENTITIES
from dinerlake.plans.steps import run_together
from dinerlake.sources.readers import BATCH_DATE, BatchTable
from dinerlake.sources.tables import Lakehouse

FIRST_BATCH = "2024-03-01"
# Columns a delivery update may change on an order that is already loaded.
DELIVERY_COLUMNS = ("delivery_status", "driver_id", "delivered_time", "order_punctuality", "load_date")


def landing(source_dir: str) -> BatchTable:
    """The raw landing kept in ``source_dir``."""
    return BatchTable(source_dir)


def new_lake(spark: SparkSession) -> Lakehouse:
    """An empty lake in the shared folder."""
    return Lakehouse.in_shared_folder(spark)


# Full loads: one dated batch replaces the silver table.


def silver_users_full(spark: SparkSession, source_dir: str, schedule_date: str = FIRST_BATCH) -> DataFrame:
    """Users batch of one date: email hashed, phone fixed, name split."""
    return silver.load_full(new_lake(spark), landing(source_dir), "users", schedule_date)


def silver_drivers_full(spark: SparkSession, source_dir: str, schedule_date: str = FIRST_BATCH) -> DataFrame:
    """Drivers batch of one date: email hashed, phone fixed, name split."""
    return silver.load_full(new_lake(spark), landing(source_dir), "drivers", schedule_date)


def silver_address_full(spark: SparkSession, source_dir: str, schedule_date: str = FIRST_BATCH) -> DataFrame:
    """Address batch of one date with the postal code extracted."""
    return silver.load_full(new_lake(spark), landing(source_dir), "address", schedule_date)


def silver_restaurants_full(spark: SparkSession, source_dir: str, schedule_date: str = FIRST_BATCH) -> DataFrame:
    """Restaurants batch of one date: postal code extracted, phone fixed."""
    return silver.load_full(new_lake(spark), landing(source_dir), "restaurants", schedule_date)


def silver_menu_full(spark: SparkSession, source_dir: str, schedule_date: str = FIRST_BATCH) -> DataFrame:
    """Menu batch of one date, tagged with its currency."""
    return silver.load_full(new_lake(spark), landing(source_dir), "menu", schedule_date)


def silver_orders_full(spark: SparkSession, source_dir: str, schedule_date: str = FIRST_BATCH) -> DataFrame:
    """Orders batch of one date: placement time parsed, punctuality labelled."""
    return silver.load_full(new_lake(spark), landing(source_dir), "orders", schedule_date)


def silver_payments_full(spark: SparkSession, source_dir: str, schedule_date: str = FIRST_BATCH) -> DataFrame:
    """Payments batch of one date: payment time parsed, currency tagged."""
    return silver.load_full(new_lake(spark), landing(source_dir), "payments", schedule_date)


def silver_ratings_full(spark: SparkSession, source_dir: str, schedule_date: str = FIRST_BATCH) -> DataFrame:
    """Ratings batch of one date, stamped with its load date."""
    return silver.load_full(new_lake(spark), landing(source_dir), "ratings", schedule_date)


# Incremental loads: every batch upserted in date order into an empty table.


def silver_users_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current users: each user's cleaned row from its latest batch."""
    return silver.load_incremental(new_lake(spark), landing(source_dir), "users")


def silver_drivers_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current drivers: each driver's cleaned row from its latest batch."""
    return silver.load_incremental(new_lake(spark), landing(source_dir), "drivers")


def silver_address_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current addresses: each address's cleaned row from its latest batch."""
    return silver.load_incremental(new_lake(spark), landing(source_dir), "address")


def silver_restaurants_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current restaurants: each restaurant's cleaned row from its latest batch."""
    return silver.load_incremental(new_lake(spark), landing(source_dir), "restaurants")


def silver_menu_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current menu items: each item's cleaned row from its latest batch."""
    return silver.load_incremental(new_lake(spark), landing(source_dir), "menu")


def silver_orders_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders: each order's cleaned row from its latest batch."""
    return silver.load_incremental(new_lake(spark), landing(source_dir), "orders")


def silver_payments_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current payments: each payment's cleaned row from its latest batch."""
    return silver.load_incremental(new_lake(spark), landing(source_dir), "payments")


def silver_ratings_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current ratings: each rating's cleaned row from its latest batch."""
    return silver.load_incremental(new_lake(spark), landing(source_dir), "ratings")


# Gold: dimensions and facts rebuilt from current silver.


def _dimension_job(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    lake = new_lake(spark)
    silver.load_incremental(lake, landing(source_dir), name)
    return lake.replace(gold.dimension(lake.read(name)), f"dim_{name}", gold.LAYER)


def dim_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current users published as the users dimension."""
    return _dimension_job(spark, source_dir, "users")


def dim_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current drivers published as the drivers dimension."""
    return _dimension_job(spark, source_dir, "drivers")


def dim_address(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current addresses published as the address dimension."""
    return _dimension_job(spark, source_dir, "address")


def dim_restaurants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current restaurants published as the restaurants dimension."""
    return _dimension_job(spark, source_dir, "restaurants")


def dim_menu(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current menu items published as the menu dimension."""
    return _dimension_job(spark, source_dir, "menu")


def _load(lake: Lakehouse, source_dir: str, *names: str) -> None:
    lake.create_database()
    run_together(lambda n=name: silver.load_incremental(lake, landing(source_dir), n) for name in names)


def fact_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current payments with failed amounts zeroed."""
    lake = new_lake(spark)
    _load(lake, source_dir, "payments")
    return lake.replace(gold.fact_payments(lake.read("payments")), "fact_payments", gold.LAYER, bucket_by=["payment_id"])


def _orders_fact(lake: Lakehouse, source_dir: str, *more: str) -> DataFrame:
    _load(lake, source_dir, "payments", "address", "orders", *more)
    run_together(
        [
            lambda: lake.replace(
                gold.fact_payments(lake.read("payments")), "fact_payments", gold.LAYER, bucket_by=["payment_id"]
            ),
            lambda: lake.replace(gold.dimension(lake.read("address")), "dim_address", gold.LAYER),
        ]
    )
    built = gold.fact_orders(lake.read("orders"), lake.read("fact_payments"), lake.read("dim_address"))
    return lake.replace(built, "fact_orders", gold.LAYER)


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders with payment amount and status and user locations."""
    return _orders_fact(new_lake(spark), source_dir)


def fact_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current ratings dated by their orders' placement times.

    The times come from silver orders, as in ``gold.build_gold``: the same
    pairs as in the orders fact, already arranged by order.
    """
    lake = new_lake(spark)
    _orders_fact(lake, source_dir, "ratings")
    return lake.replace(gold.fact_ratings(lake.read("ratings"), lake.read("orders")), "fact_ratings", gold.LAYER)


# Scheduled runs.


def daily_load_run(
    spark: SparkSession, source_dir: str, schedule_date: str | None = None, load_type: str = "incremental"
) -> DataFrame:
    """One schedule date (the latest by default) into a lake that starts empty.

    Use ``dinerlake.plans.runs.daily_load_run`` with your own lake to run a
    date on top of earlier loads.
    """
    src = landing(source_dir)
    date = schedule_date or runs.latest_batch_date(spark, src)
    return runs.daily_load_run(new_lake(spark), src, date, load_type)


def backfill_all_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every silver and gold table rebuilt from nothing, replaying all batches."""
    return runs.backfill_all_batches(new_lake(spark), landing(source_dir))


# Upsert variants.


def upsert_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders replay that updates only delivery columns of known orders."""
    return silver.load_incremental(
        new_lake(spark), landing(source_dir), "orders", update_columns=DELIVERY_COLUMNS
    )


def upsert_composite_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Menu replay matching on (restaurant, menu item) together."""
    return silver.load_incremental(new_lake(spark), landing(source_dir), "menu", keys=("resturant_id", "menu_id"))


def upsert_keyless(spark: SparkSession, source_dir: str, schedule_date: str | None = None) -> DataFrame:
    """A merge with no keys: the payments table is replaced by one batch as it is."""
    lake = new_lake(spark)
    src = landing(source_dir)
    date = schedule_date or runs.latest_batch_date(spark, src, ("payments",))
    silver.load_incremental(lake, src, "payments", before=date)
    return silver.load_incremental(lake, src, "payments", date, keys=())


def partner_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restaurants and drivers in one table of their own, upserted from all batches."""
    return directory.load_partner_directory(new_lake(spark), landing(source_dir))


# Corrections to tables that are already loaded.


def quarantine_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders after rows that had landed without their key are loaded with the repaired one."""
    lake, src = new_lake(spark), landing(source_dir)
    silver.load_incremental(lake, src, "orders")
    repairs = spark.read.parquet(f"{source_dir}/order_key_repairs.parquet")
    return replay.replay_quarantine(lake, src, "orders", repairs, "payment_id")


def erase_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows removed from each table that names customers when those who never ordered are erased."""
    lake = new_lake(spark)
    _orders_fact(lake, source_dir, "users", "ratings")
    run_together(
        [
            lambda: lake.replace(gold.dimension(lake.read("users")), "dim_users", gold.LAYER),
            lambda: lake.replace(gold.fact_ratings(lake.read("ratings"), lake.read("orders")), "fact_ratings", gold.LAYER),
        ]
    )
    never_ordered = lake.read("users").join(lake.read("orders").select("user_id"), "user_id", "left_anti")
    return erasure.erase_customers(lake, never_ordered)


def batch_withdrawal(spark: SparkSession, source_dir: str, date: str = "2024-03-15") -> DataFrame:
    """The orders fact after everything that landed on ``date`` is taken back from all tables."""
    lake, src = new_lake(spark), landing(source_dir)
    runs.backfill_all_batches(lake, src, build=False)
    withdrawal.withdraw_day(lake, src, date)
    return lake.read("fact_orders")


# Reports over current silver and gold.


def _current(spark: SparkSession, source_dir: str, name: str, *columns: str) -> DataFrame:
    """Current rows of an entity; with ``columns``, only those travel through the shuffles."""
    return silver.current_rows(spark, landing(source_dir), name, columns=columns or None)


ORDER_COLUMNS = ("order_placed_date", "user_id", "resturant_id", "payment_id", "delivery_status", "driver_id")
TIMING_COLUMNS = ("order_placed_date", "estimated_delivery_time", "delivered_time", "delivery_status")


def _current_payments_fact(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    return gold.fact_payments(_current(spark, source_dir, "payments", *columns))


def _current_orders_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    address_dim = gold.dimension(_current(spark, source_dir, "address"))
    return gold.fact_orders(
        _current(spark, source_dir, "orders"), _current_payments_fact(spark, source_dir), address_dim
    )


def restaurant_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, deliveries and revenue per restaurant per UTC day."""
    return reports.restaurant_daily_revenue(
        _current(spark, source_dir, "orders", *ORDER_COLUMNS), _current_payments_fact(spark, source_dir, "amount", "status")
    )


def restaurant_weekly_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, revenue, late share and mean rating per restaurant per week."""
    return reports.restaurant_weekly_scorecard(
        _current(spark, source_dir, "orders", *ORDER_COLUMNS, "order_punctuality"),
        _current_payments_fact(spark, source_dir, "amount", "status"),
        _current(spark, source_dir, "ratings", "order_id", "raitings"),
    )


def driver_punctuality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per driver: deliveries, late deliveries and mean delivery time."""
    return reports.driver_punctuality(
        _current(spark, source_dir, "orders", "driver_id", "order_punctuality", *TIMING_COLUMNS)
    )


def restaurant_rating_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per restaurant: ratings, valid ratings and mean valid score."""
    return reports.restaurant_rating_summary(_current(spark, source_dir, "ratings", "resturant_id", "raitings"))


def payment_method_failure_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per payment method: payments, failures, declines, failing share."""
    return reports.payment_method_failure_rates(
        _current_payments_fact(spark, source_dir, "payment_method", "status", "amount")
    )


def orders_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and customers per customer state and city."""
    return reports.orders_by_location(_current_orders_fact(spark, source_dir))


def top_restaurants_by_orders(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k restaurants with the most current orders."""
    return reports.top_restaurants_by_orders(_current(spark, source_dir, "orders", "resturant_id"), k)


def user_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: orders, deliveries, first and last order, spend."""
    return reports.user_order_summary(
        _current(spark, source_dir, "orders", *ORDER_COLUMNS), _current_payments_fact(spark, source_dir, "amount", "status")
    )


def weekly_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly first-order cohorts and their activity in later weeks."""
    return reports.weekly_cohort_retention(_current(spark, source_dir, "orders", "user_id", "order_placed_date"))


def unrated_delivered_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders without a rating."""
    return reports.unrated_delivered_orders(
        _current(spark, source_dir, "orders", *ORDER_COLUMNS), _current(spark, source_dir, "ratings", "order_id")
    )


def payment_order_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment ids whose order and payment do not agree."""
    return reports.payment_order_reconciliation(
        _current(spark, source_dir, "orders", "payment_id", "delivery_status"),
        _current(spark, source_dir, "payments", "status"),
    )


def delivery_time_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries, mean minutes and mean delay by UTC hour of placement."""
    return reports.delivery_time_by_hour(_current(spark, source_dir, "orders", *TIMING_COLUMNS))


def menu_price_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per restaurant: menu size and the range and mean of readable prices."""
    return reports.menu_price_stats(_current(spark, source_dir, "menu", "resturant_id", "price"))


def rating_vs_punctuality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean valid rating of delayed versus on-time orders."""
    return reports.rating_vs_punctuality(
        _current(spark, source_dir, "orders", "order_punctuality"), _current(spark, source_dir, "ratings", "order_id", "raitings")
    )


def user_address_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by address count, with their orders and orders-fact rows.

    Silver tables and the orders fact are written once, then read several
    times by the report, so nothing is recomputed per use.
    """
    lake = new_lake(spark)
    _orders_fact(lake, source_dir, "users")
    return reports.user_address_fanout(lake.read("users"), lake.read("address"), lake.read("orders"), lake.read("fact_orders"))


def daily_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC order day: orders, deliveries, cancellations, customers, revenue, rated orders."""
    return reports.daily_kpis(
        _current(spark, source_dir, "orders", *ORDER_COLUMNS),
        _current_payments_fact(spark, source_dir, "amount", "status"),
        _current(spark, source_dir, "ratings", "order_id"),
    )


def driver_daily_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per driver per UTC day: deliveries and delivery minutes."""
    return reports.driver_daily_workload(_current(spark, source_dir, "orders", "driver_id", *TIMING_COLUMNS))


def delivery_delay_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery delay against the estimate in five-minute buckets."""
    return reports.delivery_delay_histogram(_current(spark, source_dir, "orders", *TIMING_COLUMNS))


def payment_latency_by_method(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per payment method: seconds from placing an order to paying it."""
    return reports.payment_latency_by_method(
        _current(spark, source_dir, "orders", "payment_id", "order_placed_date"),
        _current(spark, source_dir, "payments", "payment_method", "payment_date"),
    )


def approx_distinct_users_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per UTC day."""
    return reports.approx_distinct_users_daily(_current(spark, source_dir, "orders", "user_id", "order_placed_date"))


def approx_delivery_time_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery minutes per restaurant."""
    return reports.approx_delivery_time_percentiles(
        _current(spark, source_dir, "orders", "resturant_id", *TIMING_COLUMNS)
    )


def approx_heavy_restaurants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restaurants receiving at least 1% of all current orders."""
    return reports.approx_heavy_restaurants(_current(spark, source_dir, "orders", "resturant_id"))


def restaurant_peak_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per restaurant and UTC day: the most orders open at once, and when."""
    return capacity.restaurant_peak_load(_current(spark, source_dir, "orders", "resturant_id", *TIMING_COLUMNS))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ordering customer's scores for recency, frequency and spend."""
    return segments.customer_segments(
        _current(spark, source_dir, "orders", *ORDER_COLUMNS), _current_payments_fact(spark, source_dir, "amount", "status")
    )


# Histories.


def _raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    e = ENTITIES[name]
    return landing(source_dir).read_all(spark, e.name, e.schema)


def dim_users_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct version of each user with its validity period."""
    return history.users_history(_raw(spark, source_dir, "users"))


def order_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery-status changes of each order across landing batches."""
    return history.order_status_history(_raw(spark, source_dir, "orders"))


def payment_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status changes of each payment across landing batches."""
    return history.payment_status_history(_raw(spark, source_dir, "payments"))


def menu_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price changes of each menu item across landing batches."""
    return history.menu_price_history(_raw(spark, source_dir, "menu"))


# Data quality.


def _raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {f"bronze_{name}": _raw(spark, source_dir, name) for name in ENTITIES}


def _raw_keys() -> dict[str, tuple[str, ...]]:
    return {f"bronze_{name}": e.keys for name, e in ENTITIES.items()}


def data_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs, blank texts and distinct values of every raw column."""
    return quality.data_quality_profile(_raw_tables(spark, source_dir))


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated rows and repeated keys in each raw table."""
    return quality.duplicate_key_report(_raw_tables(spark, source_dir), _raw_keys())


def batch_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per entity and batch: rows received and set aside, keys added, changed and repeated."""
    tables = {name: _raw(spark, source_dir, name) for name in ENTITIES}
    return audit.batch_load_audit(tables, {name: e.keys for name, e in ENTITIES.items()})


def conflicting_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys with different rows inside one landing batch."""
    tables = {name: _raw(spark, source_dir, name) for name in ENTITIES}
    return quality.conflicting_keys(tables, {name: e.keys[0] for name, e in ENTITIES.items()})


def quarantine_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows with a NULL key written to quarantine, counted per batch."""
    tables = {name: _raw(spark, source_dir, name) for name in ENTITIES}
    return quality.quarantine_null_keys(new_lake(spark), tables, {name: e.keys for name, e in ENTITIES.items()})


def orphan_reference_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """References between current silver tables whose target is missing.

    The eight silver tables are loaded once, together, and the report reads
    them back; each is used by several relations.
    """
    lake = new_lake(spark)
    _load(lake, source_dir, *ENTITIES)
    return quality.orphan_reference_report({name: lake.read(name) for name in ENTITIES})


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order rows landing after the day the order was placed."""
    return quality.late_arrival_report(_raw(spark, source_dir, "orders"))


def user_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer accounts grouped by shared email or phone, transitively."""
    return identity.identity_groups(_current(spark, source_dir, "users"))


def driver_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Driver accounts grouped by shared email or phone, transitively."""
    return identity.identity_groups(_current(spark, source_dir, "drivers", "email", "phone"), "driver_id")


# Column operators on raw and silver tables.


def replace_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw users with every '@' removed from passwords."""
    return frames.replace_patterns(_raw(spark, source_dir, "users"), {"password": ("@", "")})


def format_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order landing dates and parsed placement times as dd-MM-yyyy text."""
    orders = _raw(spark, source_dir, "orders").select(
        "order_id", columns.epoch_to_timestamp("order_placed_date").alias("order_placed_date"), BATCH_DATE
    )
    orders = frames.format_dates(orders, ["order_placed_date"], "dd-MM-yyyy HH:mm:ss")
    return frames.format_dates(orders, [BATCH_DATE], "dd-MM-yyyy")


def cast_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw menu with prices cast to DECIMAL(10,2), unreadable ones NULL."""
    return frames.cast_columns(_raw(spark, source_dir, "menu"), {"price": "decimal(10,2)"})


def preview_rows(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The first rows of current silver users in user_id order."""
    return frames.preview_rows(_current(spark, source_dir, "users"), ["user_id"], n)


def scan_table_filtered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders of the silver orders table, read with a pushed filter."""
    lake = new_lake(spark)
    silver.load_incremental(lake, landing(source_dir), "orders")
    return lake.read("orders", "delivery_status = 'Delivered'")


def epoch_plain_seconds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw payment times by the source rule and by plain-seconds reading."""
    return _raw(spark, source_dir, "payments").select(
        "payment_id",
        F.col("payment_date").alias("raw"),
        columns.epoch_to_timestamp("payment_date").alias("reference_ts"),
        plain_seconds_to_timestamp("payment_date").alias("plain_ts"),
    )


# Predictions learned from current tables.


def delivery_time_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted delivery minutes of orders not yet delivered."""
    return predictions.delivery_time_prediction(_current(spark, source_dir, "orders"))


def payment_failure_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance of failing or being declined for each pending or new payment."""
    return predictions.payment_failure_prediction(
        _current(spark, source_dir, "payments"), _current(spark, source_dir, "orders")
    )


def restaurant_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's five best restaurants among those not ordered from."""
    liked = recommendations.preferences(
        _current(spark, source_dir, "orders", "user_id", "resturant_id"),
        _current(spark, source_dir, "ratings", "user_id", "resturant_id", "raitings"),
    )
    return recommendations.restaurant_recommendations(liked.checkpoint())


def order_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """What was known of each order's customer and restaurant when it was placed."""
    return features.order_features(
        _current(spark, source_dir, "orders", "order_placed_date", "user_id", "resturant_id", "payment_id", "delivered_time"),
        _current(spark, source_dir, "payments", "payment_date", "status"),
    )


def restaurant_demand_forecast(spark: SparkSession, source_dir: str, first_day: str = "2024-05-01") -> DataFrame:
    """Orders each restaurant can expect on each of the seven days from ``first_day`` on."""
    return demand.restaurant_demand_forecast(_current(spark, source_dir, "orders", "order_placed_date", "resturant_id"), first_day)


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue of each day after every batch that changed them."""
    raw = {n: landing(source_dir).read_all(spark, n, ENTITIES[n].schema) for n in ("orders", "payments")}
    return restatements.revenue_restatements(*[ENTITIES[n].cleaned(rows, F.col(BATCH_DATE)) for n, rows in raw.items()])


def customer_data_export(spark: SparkSession, source_dir: str, customers: DataFrame | None = None) -> DataFrame:
    """Every current record about each customer, as the source sent it."""
    names = ("users", "address", "orders", "payments", "ratings")
    raw = {n: landing(source_dir).read_all(spark, n, ENTITIES[n].schema) for n in names}
    return export.customer_data_export(raw, {n: ENTITIES[n].keys[0] for n in names}, customers)


def rating_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted rating of delivered orders without a rating."""
    return predictions.rating_prediction(_current(spark, source_dir, "orders"), _current(spark, source_dir, "ratings"))


# Single operators applied to the landing, one row per raw row unless stated.


def read_dated_batch(spark: SparkSession, source_dir: str, schedule_date: str = FIRST_BATCH) -> DataFrame:
    """The raw orders rows of one schedule date, read with the declared schema."""
    e = ENTITIES["orders"]
    return landing(source_dir).read_batch(spark, e.name, e.schema, schedule_date)


def read_entity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw ratings row, read by entity name with its registered schema."""
    return _raw(spark, source_dir, "ratings")


def scan_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole silver users table, read back from the catalog."""
    lake = new_lake(spark)
    silver.load_incremental(lake, landing(source_dir), "users")
    return lake.read("users")


def rename_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw users with ``user_id`` renamed ``id`` and ``name`` renamed ``names``."""
    return frames.rename_columns(_raw(spark, source_dir, "users"), {"user_id": "id", "name": "names"})


def drop_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders rows whose key is set."""
    return frames.drop_null_keys(_raw(spark, source_dir, "orders"), ["order_id"])


def dedupe_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders with exact copies collapsed to one row."""
    return frames.dedupe_rows(_raw(spark, source_dir, "orders"))


def normalize_phone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw user phones with every '.' turned into '-'."""
    return _raw(spark, source_dir, "users").select("user_id", "phone", phone_dashes("phone").alias("normalized_phone"))


def hash_email(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw user emails and their hex MD5."""
    return _raw(spark, source_dir, "users").select("user_id", "email", columns.hash_email("email").alias("email_hash"))


def split_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw user names and their first and second space-separated pieces."""
    return _raw(spark, source_dir, "users").select(
        "user_id", "name", name_piece("name", 0).alias("first_name"), name_piece("name", 1).alias("last_name")
    )


def postal_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw addresses and the text after their last space."""
    return _raw(spark, source_dir, "address").select("address_id", "address", columns.postal_code("address").alias("pin_code"))


def epoch_to_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order times and the timestamps the epoch rule gives them."""
    return _raw(spark, source_dir, "orders").select(
        "order_id", F.col("order_placed_date").alias("raw"), columns.epoch_to_timestamp("order_placed_date").alias("order_placed_date")
    )


def order_punctuality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders labelled delayed or on time against their estimate."""
    return _raw(spark, source_dir, "orders").select(
        "order_id",
        "estimated_delivery_time",
        "delivered_time",
        columns.order_punctuality("estimated_delivery_time", "delivered_time").alias("order_punctuality"),
    )


def zero_failed_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw payments with the amount of exactly 'Failed' ones set to '0'."""
    return _raw(spark, source_dir, "payments").select(
        "payment_id", "status", "amount", zero_failed_amount("status", "amount").alias("fact_amount")
    )


def join_order_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current order with its payment's amount and status (NULL when none)."""
    payment = _current_payments_fact(spark, source_dir).select(
        "payment_id", F.col("amount").alias("order_total"), F.col("status").alias("payment_status")
    )
    orders = _current(spark, source_dir, "orders").select("order_id", "payment_id")
    return orders.join(payment, on="payment_id", how="left").select("order_id", "payment_id", "order_total", "payment_status")


def join_order_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current order with every state and city of its user's addresses."""
    location = gold.dimension(_current(spark, source_dir, "address")).select(
        "user_id", F.col("state").alias("user_state"), F.col("city").alias("user_city")
    )
    orders = _current(spark, source_dir, "orders").select("order_id", "user_id")
    return orders.join(location, on="user_id", how="left").select("order_id", "user_id", "user_state", "user_city")


def distinct_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The distinct (order_id, order_placed_date) pairs of the orders fact."""
    return _current_orders_fact(spark, source_dir).select("order_id", "order_placed_date").distinct()
