"""Build individual views and marts directly from the raw source tables.

Each mart is written to `target`, or to scratch storage if none is given, and then read back.
To build them all, use `tillroll.plans.build`, which computes shared inputs only once.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import unstored
from tillroll.models.daily_sales import sort_by_date_and_rank
from tillroll.models.staging import DEFAULT_RULES, Staging, StagingRules
from tillroll.storage.scratch import open_warehouse


def stg_customers(spark: SparkSession, source: str) -> DataFrame:
    """Register the customers staging view."""
    return Staging(spark, source).publish("stg_customers")


def stg_locations(spark: SparkSession, source: str) -> DataFrame:
    """Register the store locations staging view."""
    return Staging(spark, source).publish("stg_locations")


def stg_order_items(spark: SparkSession, source: str) -> DataFrame:
    """Register the order items staging view."""
    return Staging(spark, source).publish("stg_order_items")


def stg_orders(spark: SparkSession, source: str) -> DataFrame:
    """Register the orders staging view, with exact dollar amounts and order dates."""
    return Staging(spark, source).publish("stg_orders")


def stg_products(
    spark: SparkSession, source: str, rules: StagingRules = DEFAULT_RULES
) -> DataFrame:
    """Register the products staging view, with food and drink flags."""
    return Staging(spark, source, rules).publish("stg_products")


def stg_supplies(
    spark: SparkSession, source: str, rules: StagingRules = DEFAULT_RULES
) -> DataFrame:
    """Register the supplies (bill of materials) staging view, with its surrogate key."""
    return Staging(spark, source, rules).publish("stg_supplies")


def mart_locations(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the location dimension, with each store's tax rate and opening date."""
    return _write_and_read(stg_locations(spark, source), target, "locations")


def mart_products(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    rules: StagingRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the product dimension, with dollar prices and food and drink flags."""
    return _write_and_read(stg_products(spark, source, rules), target, "products")


def mart_supplies(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    rules: StagingRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the supply dimension: the supplies used per unit of each product and their cost."""
    return _write_and_read(stg_supplies(spark, source, rules), target, "supplies")


def mart_order_items(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    rules: StagingRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the order items mart, with order date, product details and supply cost.

    One row per unit sold is the finest grain of the warehouse. Items with no matching order or
    product are kept, with nulls in the joined columns.
    """
    return _write_and_read(
        unstored.order_items(Staging(spark, source, rules)), target, "order_items"
    )


def mart_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    rules: StagingRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the orders mart, with cost, item counts, flags and a per-customer order number.

    Number 1 is the customer's most recent order. Item-derived columns are null, not zero, for
    orders with no items.
    """
    return _write_and_read(
        unstored.orders(Staging(spark, source, rules)), target, "orders"
    )


def mart_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the customers mart, with lifetime order count, dates, spend and customer type.

    Customers with at least two distinct orders are labelled returning. Customers with no orders
    are labelled new and have null metrics.
    """
    return _write_and_read(
        unstored.customers(Staging(spark, source)), target, "customers"
    )


def mart_daily_sales(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the daily sales mart and return it sorted by date and rank.

    Products sold on each date are ranked by revenue at list price. Items with no order date are
    ranked as a separate group, which sorts last.
    """
    daily_sales_df = unstored.daily_sales(Staging(spark, source))
    return sort_by_date_and_rank(_write_and_read(daily_sales_df, target, "daily_sales"))


def _write_and_read(df: DataFrame, target: str | None, name: str) -> DataFrame:
    return open_warehouse(df.sparkSession, target).table(name).overwrite(df).read()
