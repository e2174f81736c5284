"""Daily sales leaderboard: revenue, units sold and rank per product and date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import dollar_sum
from tillroll.models.order_items import with_order_columns, with_product_columns

LEADERBOARD_KEY = ("order_date", "product_id", "product_name")


def build_dated_priced_items(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Build the order item columns needed for the leaderboard, skipping the supplies join."""
    # Item IDs are only counted, so replacing them with empty strings halves the shuffle size.
    blank_id = F.when(F.col("order_item_id").isNotNull(), "")
    dated_df = with_order_columns(
        items.withColumn("order_item_id", blank_id), orders, "order_date"
    )
    return with_product_columns(dated_df, products, "product_name", "product_price")


def daily_totals(order_items: DataFrame) -> DataFrame:
    """Sum revenue and count non-null item IDs per date and product.

    Items with no matching order are grouped under a null date.
    """
    return order_items.groupBy(*LEADERBOARD_KEY).agg(
        dollar_sum("product_price").alias("daily_revenue"),
        F.count("order_item_id").alias("items_sold"),
    )


def with_daily_rank(totals: DataFrame) -> DataFrame:
    """Rank products within each date by descending revenue, starting at 1.

    Window partitions stay small because each date has only one row per product.
    """
    rank_window = Window.partitionBy("order_date").orderBy(
        F.desc_nulls_last("daily_revenue"),
        F.asc_nulls_last("product_id"),
        F.asc_nulls_last("product_name"),
    )
    return totals.withColumn(
        "daily_rank", F.row_number().over(rank_window).cast("bigint")
    )


def sort_by_date_and_rank(daily_sales: DataFrame) -> DataFrame:
    """Sort by date (nulls last), then rank. Applied on read because stored rows are unordered."""
    return daily_sales.orderBy(F.asc_nulls_last("order_date"), "daily_rank")


def build_daily_sales(order_items: DataFrame) -> DataFrame:
    """Build the daily sales leaderboard from the order items mart."""
    return with_daily_rank(daily_totals(order_items))
