"""Orders mart: each order with its item summary and per-customer sequence number."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import cents_to_dollars, dollar_sum
from tillroll.models.order_items import with_product_details
from tillroll.models.staging import ORDER_AMOUNTS
from tillroll.operators import windows
from tillroll.operators.skew import (
    HotKeys,
    balanced_join,
    find_hot_keys_by_column,
    collapse_duplicates,
    expand_duplicates,
)

ORDER_NUMBER = "customer_order_number"

# Together with customer and date, these distinguish all staged orders except exact duplicates.
_TIE_BREAKERS = (
    "order_id",
    "location_id",
    "subtotal_cents",
    "tax_paid_cents",
    "order_total_cents",
)


class OrderSkew(NamedTuple):
    """Hot keys and heavy duplication that would put too many order rows in a single task."""

    customers: HotKeys
    order_ids: HotKeys
    has_mass_of_copies: bool


def find_order_skew(orders: DataFrame) -> OrderSkew:
    """Detect skew in the staged orders, which is cheaper than profiling any downstream model."""
    hashed = orders.withColumn(
        "copies", F.xxhash64("order_id", "customer_id", "order_date")
    )
    hot_keys = find_hot_keys_by_column(hashed, ["customer_id", "order_id", "copies"])
    return OrderSkew(
        hot_keys["customer_id"], hot_keys["order_id"], bool(hot_keys["copies"])
    )


def item_summary(order_items: DataFrame) -> DataFrame:
    """Aggregate the order items mart into cost, list-price subtotal and item counts per order."""
    return order_items.groupBy("order_id").agg(
        dollar_sum("supply_cost").alias("order_cost"),
        dollar_sum("product_price").alias("order_items_subtotal"),
        F.count_if("is_food_item").alias("count_food_items"),
        F.count_if("is_drink_item").alias("count_drink_items"),
        F.count("order_item_id").alias("count_order_items"),
    )


def item_summary_from_staging(
    items: DataFrame, orders: DataFrame, products: DataFrame, supplies: DataFrame
) -> DataFrame:
    """Compute `item_summary` directly from staging tables to avoid shuffling individual items."""
    return for_each_order_row(
        item_summary(with_product_details(items, products, supplies)), orders
    )


def for_each_order_row(summary: DataFrame, orders: DataFrame) -> DataFrame:
    """Multiply aggregates by each order ID's row count to match the order items mart's fan-out."""
    duplicate_counts = orders.groupBy("order_id").count().filter(F.col("count") > 1)
    scaled_cols = {
        name: F.coalesce((F.col(name) * F.col("count")).cast(data_type), name)
        for name, data_type in summary.drop("order_id").dtypes
    }
    return (
        summary.join(duplicate_counts, "order_id", "left")
        .withColumns(scaled_cols)
        .drop("count")
    )


def with_item_summary(
    orders: DataFrame, summary: DataFrame, hot_order_ids: HotKeys | None = None
) -> DataFrame:
    """Add the item summary and the food and drink flags; all are null for orders with no items."""
    return balanced_join(
        orders, summary, "order_id", "left", hot_order_ids
    ).withColumns(_flags())


def with_customer_order_number(
    orders: DataFrame, skew: OrderSkew, newest_first: bool = True
) -> DataFrame:
    """Number each customer's orders from 1 by date (nulls last), breaking ties by order ID."""
    epoch_day = F.unix_date("order_date")
    date_sort_keys = [F.isnull("order_date"), -epoch_day if newest_first else epoch_day]
    # IDs are random, so their prefix splits even a single day of a hot customer into many blocks.
    id_prefix = F.substring("order_id", 1, 2)

    def add_number(df: DataFrame, window_fn: windows.BlockFunction) -> DataFrame:
        return windows.balanced_window(
            df,
            "customer_id",
            order=[*date_sort_keys, *_TIE_BREAKERS],
            blocks=[*date_sort_keys, id_prefix],
            functions={ORDER_NUMBER: window_fn},
            hot_keys=skew.customers,
        )

    if not skew.has_mass_of_copies:
        return add_number(orders, windows.row_number())
    # No sort key can split exact duplicates across blocks, so collapse them before the window.
    result = expand_duplicates(
        add_number(collapse_duplicates(orders), windows.running_sum("copies"))
    )
    return result.withColumn(ORDER_NUMBER, F.col(ORDER_NUMBER) - F.col("copy")).drop(
        "copy"
    )


def build_orders(
    orders: DataFrame, summary: DataFrame, newest_first: bool = True
) -> DataFrame:
    """Build the orders mart from the staged orders and their item summary.

    Derived columns are dropped and recomputed after the shuffles to reduce shuffle size.
    """
    skew = find_order_skew(orders)
    enriched = with_item_summary(orders, summary, skew.order_ids)
    derived = {
        amount: cents_to_dollars(f"{amount}_cents") for amount in ORDER_AMOUNTS
    } | _flags()
    numbered = with_customer_order_number(enriched.drop(*derived), skew, newest_first)
    return numbered.withColumns(derived).select(*enriched.columns, ORDER_NUMBER)


def _flags() -> dict[str, Column]:
    return {
        f"is_{kind}_order": F.col(f"count_{kind}_items") > 0
        for kind in ("food", "drink")
    }
