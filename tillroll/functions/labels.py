"""Flags and labels shared across models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName, as_column

NEW_CUSTOMER = "new"
RETURNING_CUSTOMER = "returning"


def is_category(product_type: ColumnOrName, category: str) -> Column:
    """Return whether the product type equals `category`. Null-safe: a null type gives false."""
    return as_column(product_type).eqNullSafe(category)


def is_repeat_buyer(order_count: ColumnOrName) -> Column:
    """Return whether a customer has more than one order, or null if `order_count` is null."""
    return as_column(order_count) > 1


def customer_type(order_count: ColumnOrName) -> Column:
    """Return 'returning' for repeat buyers, otherwise 'new', including customers with no orders."""
    return F.when(is_repeat_buyer(order_count), RETURNING_CUSTOMER).otherwise(
        NEW_CUSTOMER
    )
