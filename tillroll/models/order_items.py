"""Order items mart: each unit sold, with its order date, product details and supply cost.

The mart uses only left joins, so items with no matching order or product are kept with nulls.
Duplicate order or product rows fan out their items; the uniqueness checks report those duplicates.
"""

from pyspark.sql import DataFrame

from tillroll.functions.money import dollar_sum
from tillroll.operators.skew import balanced_fact_join, balanced_join

PRODUCT_DETAILS = (
    "product_name",
    "product_price",
    "is_food_item",
    "is_drink_item",
    "product_type",
)


def supply_cost_per_product(supplies: DataFrame) -> DataFrame:
    """Return the total supply cost per unit of each product."""
    return supplies.groupBy("product_id").agg(
        dollar_sum("supply_cost").alias("supply_cost")
    )


def with_order_columns(items: DataFrame, orders: DataFrame, *columns: str) -> DataFrame:
    """Left join the given order columns onto each item."""
    joined = balanced_fact_join(
        items, orders.select("order_id", *columns), "order_id", "left"
    )
    return joined.select(*items.columns, *columns)


def with_product_columns(
    items: DataFrame, products: DataFrame, *columns: str
) -> DataFrame:
    """Left join the given product columns onto each item."""
    joined = balanced_join(
        items, products.select("product_id", *columns), "product_id", "left"
    )
    return joined.select(*items.columns, *columns)


def with_supply_cost(items: DataFrame, supplies: DataFrame) -> DataFrame:
    """Add `supply_cost` to each item. Supplies are aggregated first to avoid join fan-out."""
    return with_product_columns(items, supply_cost_per_product(supplies), "supply_cost")


def with_product_details(
    items: DataFrame, products: DataFrame, supplies: DataFrame
) -> DataFrame:
    """Enrich each item with its product attributes and supply cost."""
    return with_supply_cost(
        with_product_columns(items, products, *PRODUCT_DETAILS), supplies
    )


def select_sold_items(items: DataFrame, orders: DataFrame, *columns: str) -> DataFrame:
    """Return `product_id` and the given order columns for each item with a matching order."""
    item_df = items.select("order_id", "product_id")
    order_df = orders.select("order_id", *columns)
    return balanced_fact_join(item_df, order_df, "order_id", "inner").drop("order_id")


def build_order_items(
    items: DataFrame, orders: DataFrame, products: DataFrame, supplies: DataFrame
) -> DataFrame:
    """Build the order items mart from four staging tables."""
    return with_product_details(
        with_order_columns(items, orders, "order_date"), products, supplies
    )
