"""Marts as query plans over the raw tables, for use when no materialized mart is available.

Each is built directly from staging and reads only the raw tables that it needs.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from tillroll.models.customers import build_customers
from tillroll.models.daily_sales import build_daily_sales, build_dated_priced_items
from tillroll.models.order_items import build_order_items
from tillroll.models.orders import build_orders, item_summary_from_staging
from tillroll.models.staging import STAGING_VIEWS, Staging


def order_items(staging: Staging) -> DataFrame:
    """Build the order items mart."""
    return build_order_items(
        staging.order_items, staging.orders, staging.products, staging.supplies
    )


def build_item_summary(staging: Staging) -> DataFrame:
    """Aggregate order items by order ID."""
    return item_summary_from_staging(
        staging.order_items, staging.orders, staging.products, staging.supplies
    )


def orders(staging: Staging) -> DataFrame:
    """Build the orders mart."""
    return build_orders(staging.orders, build_item_summary(staging))


def customers(staging: Staging) -> DataFrame:
    """Build the customers mart."""
    return build_customers(staging.customers, staging.orders)


def build_dated_items(staging: Staging) -> DataFrame:
    """Build the subset of the order items mart needed for daily sales."""
    return build_dated_priced_items(
        staging.order_items, staging.orders, staging.products
    )


def daily_sales(staging: Staging) -> DataFrame:
    """Build the daily sales mart."""
    return build_daily_sales(build_dated_items(staging))


_MART_BUILDERS: dict[str, Callable[[Staging], DataFrame]] = {
    "locations": lambda staging: staging.locations,
    "products": lambda staging: staging.products,
    "supplies": lambda staging: staging.supplies,
    "order_items": order_items,
    "orders": orders,
    "customers": customers,
    "daily_sales": daily_sales,
}


def models(staging: Staging, names: Iterable[str]) -> dict[str, DataFrame]:
    """Return the requested staging views and marts, keyed by name."""
    return {
        name: (
            staging.model(name)
            if name in STAGING_VIEWS
            else _MART_BUILDERS[name](staging)
        )
        for name in names
    }
