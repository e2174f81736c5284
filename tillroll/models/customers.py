"""Customers mart: lifetime orders and spend per customer."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.labels import customer_type
from tillroll.functions.money import cents_sum
from tillroll.operators.skew import balanced_join, find_hot_keys, is_hot

Summariser = Callable[[DataFrame], DataFrame]


def order_summary(orders: DataFrame) -> DataFrame:
    """Aggregate distinct order count, first and last order dates, and spend per customer.

    Spend is summed over all order rows, including duplicates.
    """
    return orders.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("count_lifetime_orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        cents_sum("subtotal_cents").alias("lifetime_spend_pretax"),
        cents_sum("tax_paid_cents").alias("lifetime_tax_paid"),
        cents_sum("order_total_cents").alias("lifetime_spend"),
    )


def stored_order_summary(orders: DataFrame) -> DataFrame:
    """Compute `order_summary` from the materialised orders mart, shuffling half as many bytes.

    The mart is clustered by customer, so repartitioning by customer compresses well and needs one
    shuffle instead of the two a distinct count takes. Only hot keys use the two-shuffle path.
    """
    is_hot_key = is_hot("customer_id", find_hot_keys(orders, "customer_id"))
    non_hot_summary = order_summary(
        orders.filter(~is_hot_key).repartition("customer_id")
    )
    return non_hot_summary.unionByName(order_summary(orders.filter(is_hot_key)))


def with_order_summary(
    customers: DataFrame, orders: DataFrame, summarise: Summariser = order_summary
) -> DataFrame:
    """Left join the order summary. Customers without orders get nulls, including for the count."""
    return balanced_join(customers, summarise(orders), "customer_id", "left")


def with_test_column(customers: DataFrame) -> DataFrame:
    """Add the constant `test_column`, which is part of the mart's published schema."""
    return customers.withColumn("test_column", F.lit("testing"))


def build_customers(
    customers: DataFrame, orders: DataFrame, summarise: Summariser = order_summary
) -> DataFrame:
    """Build the customers mart. `orders` may be the staged orders or the orders mart."""
    return with_test_column(
        with_order_summary(customers, orders, summarise)
    ).withColumn("customer_type", customer_type("count_lifetime_orders"))
