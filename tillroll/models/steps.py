"""Intermediate results of each mart transformation, for tracing a suspect value to its source.

These call the same functions as the marts and select only the columns that each step adds.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import keys, labels
from tillroll.functions.dates import day_of
from tillroll.models import customers, daily_sales, order_items, orders, unstored
from tillroll.models.staging import Staging
from tillroll.storage.scratch import open_warehouse


def materialize_view(spark: SparkSession, source: str) -> DataFrame:
    """Register the order items mart as the view `live_order_items`, with no storage or build."""
    unstored.order_items(Staging(spark, source)).createOrReplaceTempView(
        "live_order_items"
    )
    return spark.table("live_order_items")


def materialize_table(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    view: str = "stg_orders",
) -> DataFrame:
    """Snapshot a staging view to a table that is unaffected by later changes to the raw data."""
    table = open_warehouse(spark, target).table(f"{view}_snapshot")
    return table.overwrite(Staging(spark, source).model(view)).read()


def cents_to_dollars(spark: SparkSession, source: str) -> DataFrame:
    """Return each order's amounts in both cents and dollars."""
    return Staging(spark, source).orders.drop(
        "location_id", "customer_id", "order_date"
    )


def timestamp_to_date(spark: SparkSession, source: str) -> DataFrame:
    """Return each order's timestamp and the order date derived from it."""
    return Staging(spark, source).timed_orders.select(
        "order_id", "ordered_at", "order_date"
    )


def truncate_to_day(spark: SparkSession, source: str) -> DataFrame:
    """Return the order count and the first and last order timestamps per day."""
    return (
        Staging(spark, source)
        .timed_orders.groupBy(day_of("ordered_at").alias("order_date"))
        .agg(
            F.count("*").alias("order_count"),
            F.min("ordered_at").alias("first_ordered_at"),
            F.max("ordered_at").alias("last_ordered_at"),
        )
    )


def surrogate_key(spark: SparkSession, source: str) -> DataFrame:
    """Add an order line surrogate key to each item, derived from its order and product IDs."""
    line_key = keys.surrogate_key("order_id", "product_id")
    return Staging(spark, source).order_items.withColumn("line_key", line_key)


def category_flags(spark: SparkSession, source: str) -> DataFrame:
    """Return each item's product type and the food and drink flags derived from it."""
    return join_items_products(spark, source).select(
        "order_item_id", "product_id", "product_type", "is_food_item", "is_drink_item"
    )


def product_supply_cost(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate supply costs per product."""
    return order_items.supply_cost_per_product(Staging(spark, source).supplies)


def join_items_orders(spark: SparkSession, source: str) -> DataFrame:
    """Join order items to orders to add the order date."""
    staging = Staging(spark, source)
    return order_items.with_order_columns(
        staging.order_items, staging.orders, "order_date"
    )


def join_items_products(spark: SparkSession, source: str) -> DataFrame:
    """Join order items to products to add the product name, price, flags and type."""
    staging = Staging(spark, source)
    return order_items.with_product_columns(
        staging.order_items, staging.products, *order_items.PRODUCT_DETAILS
    )


def join_items_supply_cost(spark: SparkSession, source: str) -> DataFrame:
    """Add the supply cost to each order item."""
    staging = Staging(spark, source)
    return order_items.with_supply_cost(staging.order_items, staging.supplies)


def order_item_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return the cost, list-price subtotal and item count per order ID."""
    return _item_summary(spark, source).drop("count_food_items", "count_drink_items")


def order_category_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return the food and drink item counts per order ID."""
    return _item_summary(spark, source).select(
        "order_id", "count_food_items", "count_drink_items"
    )


def join_orders_item_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the orders mart before customer order numbers are assigned."""
    staging = Staging(spark, source)
    return orders.with_item_summary(
        staging.orders, unstored.build_item_summary(staging)
    )


def count_threshold_flags(spark: SparkSession, source: str) -> DataFrame:
    """Return each order's food and drink item counts and the flags derived from them."""
    return join_orders_item_summary(spark, source).select(
        "order_id",
        "count_food_items",
        "count_drink_items",
        "is_food_order",
        "is_drink_order",
    )


def customer_order_number(
    spark: SparkSession, source: str, newest_first: bool = True
) -> DataFrame:
    """Return each order's sequence number within its customer's order history."""
    orders_df = Staging(spark, source).orders
    skew = orders.find_order_skew(orders_df)
    numbered_df = orders.with_customer_order_number(orders_df, skew, newest_first)
    return numbered_df.select(
        "order_id", "customer_id", "order_date", "customer_order_number"
    )


def customer_order_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct order count and repeat buyer flag per customer ID."""
    return _order_summary(spark, source).select(
        "customer_id",
        "count_lifetime_orders",
        labels.is_repeat_buyer("count_lifetime_orders").alias("is_repeat_buyer"),
    )


def customer_first_last_order(spark: SparkSession, source: str) -> DataFrame:
    """Return the first and last order dates per customer ID."""
    summary = _order_summary(spark, source)
    return summary.select("customer_id", "first_order_date", "last_order_date")


def customer_lifetime_spend(spark: SparkSession, source: str) -> DataFrame:
    """Return lifetime pre-tax spend, tax paid and total spend per customer ID."""
    return _order_summary(spark, source).select(
        "customer_id", "lifetime_spend_pretax", "lifetime_tax_paid", "lifetime_spend"
    )


def join_customers_order_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the customers mart before the customer type label is added."""
    staging = Staging(spark, source)
    return customers.with_order_summary(staging.customers, staging.orders)


def constant_column(spark: SparkSession, source: str) -> DataFrame:
    """Add the customers mart's constant column to the staged customers."""
    return customers.with_test_column(Staging(spark, source).customers)


def customer_type_label(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's order count and the customer type derived from it."""
    mart = unstored.customers(Staging(spark, source))
    return mart.select("customer_id", "count_lifetime_orders", "customer_type")


def daily_product_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return daily sales totals per product, before ranking."""
    return daily_sales.daily_totals(unstored.build_dated_items(Staging(spark, source)))


def daily_product_rank(spark: SparkSession, source: str) -> DataFrame:
    """Return ranked daily product sales, before sorting."""
    return daily_sales.with_daily_rank(daily_product_sales(spark, source))


def sort_leaderboard(spark: SparkSession, source: str) -> DataFrame:
    """Return daily product sales sorted by date and rank, without writing a table."""
    return daily_sales.sort_by_date_and_rank(daily_product_rank(spark, source))


def _item_summary(spark: SparkSession, source: str) -> DataFrame:
    return unstored.build_item_summary(Staging(spark, source))


def _order_summary(spark: SparkSession, source: str) -> DataFrame:
    return customers.order_summary(Staging(spark, source).orders)
