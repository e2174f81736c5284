"""Catalog of marts and their upstream dependencies."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillroll.models.customers import build_customers, stored_order_summary
from tillroll.models.daily_sales import build_daily_sales
from tillroll.models.order_items import build_order_items
from tillroll.models.orders import build_orders, item_summary


@dataclass(frozen=True)
class Mart:
    """A materialised model. `build` receives the upstream models listed in `reads`, in order.

    `bucket_by` is the order ID column when it is the join key for both this and downstream marts.
    """

    name: str
    reads: tuple[str, ...]
    build: Callable[..., DataFrame] = lambda df: df
    bucket_by: str | None = None

    def rows(self, models: Mapping[str, DataFrame]) -> DataFrame:
        """Build the mart's DataFrame from its upstream models."""
        return self.build(*[models[name] for name in self.reads])


# Marts depend only on staging views and earlier stages, so those in a stage can build in parallel.
BUILD_STAGES = (
    (
        Mart("locations", ("stg_locations",)),
        Mart("products", ("stg_products",)),
        Mart("supplies", ("stg_supplies",)),
        Mart(
            "order_items",
            ("stg_order_items", "stg_orders", "stg_products", "stg_supplies"),
            build_order_items,
            bucket_by="order_id",
        ),
    ),
    (
        Mart(
            "orders",
            ("stg_orders", "order_items"),
            lambda orders, order_items: build_orders(orders, item_summary(order_items)),
        ),
        Mart("daily_sales", ("order_items",), build_daily_sales),
    ),
    (
        Mart(
            "customers",
            ("stg_customers", "orders"),
            lambda customers, orders: build_customers(
                customers, orders, stored_order_summary
            ),
        ),
    ),
)
MARTS = tuple(mart for stage in BUILD_STAGES for mart in stage)

# Column summed as a control total to reconcile each model with related models and earlier builds.
CONTROL_AMOUNTS = {
    "stg_orders": "order_total",
    "stg_products": "product_price",
    "stg_supplies": "supply_cost",
    "products": "product_price",
    "supplies": "supply_cost",
    "order_items": "product_price",
    "orders": "order_total",
    "customers": "lifetime_spend",
    "daily_sales": "daily_revenue",
}
