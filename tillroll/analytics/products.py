"""Product reports. Units are aggregated before joining prices to keep the joins small."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.analytics.stores import filter_store_orders
from tillroll.functions.columns import coalesce_zero
from tillroll.functions.dates import month_of
from tillroll.functions.money import DOLLAR_TOTAL, dollar_sum, ratio
from tillroll.models.order_items import select_sold_items, supply_cost_per_product


def compute_margins(
    products: DataFrame, supplies: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute unit cost, units sold, profit and margin per product row, including unsold ones."""
    unit_costs = supply_cost_per_product(supplies).withColumnRenamed(
        "supply_cost", "unit_cost"
    )
    units_sold = items.groupBy("product_id").agg(F.count("*").alias("units_sold"))
    unit_margin = F.col("product_price") - F.col("unit_cost")
    return (
        products.select("product_id", "product_name", "product_price")
        .join(unit_costs, "product_id", "left")
        .join(units_sold, "product_id", "left")
        .withColumn("units_sold", coalesce_zero("units_sold"))
        .withColumn(
            "gross_profit", (F.col("units_sold") * unit_margin).cast(DOLLAR_TOTAL)
        )
        .withColumn("margin_rate", ratio(unit_margin, "product_price"))
    )


def rank_top_products_per_store(
    items: DataFrame, orders: DataFrame, products: DataFrame, top_n: int
) -> DataFrame:
    """Return the top N products by revenue per store and month. Ties share a rank and are kept."""
    sold_items = select_sold_items(
        items, filter_store_orders(orders), "location_id", "order_date"
    )
    items_with_month = sold_items.withColumn("order_month", month_of("order_date"))
    return _select_top_by_revenue(
        items_with_month, products, ["location_id", "order_month"], top_n
    )


def find_top_product_streaks(
    items: DataFrame, orders: DataFrame, products: DataFrame, top_n: int
) -> DataFrame:
    """Find runs of consecutive days on which a product is in the chain-wide top N by revenue."""
    sold_items = select_sold_items(
        items, orders.filter(F.col("order_date").isNotNull()), "order_date"
    )
    row_number = F.row_number().over(
        Window.partitionBy("product_id").orderBy("order_date")
    )
    return (
        _select_top_by_revenue(sold_items, products, ["order_date"], top_n)
        # Gaps and islands: the date minus the row number is constant within each streak.
        .withColumn("streak", F.date_sub("order_date", row_number))
        .groupBy("product_id", "streak")
        .agg(
            F.min("order_date").alias("start_date"),
            F.max("order_date").alias("end_date"),
            F.count("*").alias("streak_days"),
            dollar_sum("revenue").alias("revenue"),
        )
        .drop("streak")
    )


def find_sales_gaps(
    orders: DataFrame, items: DataFrame, min_missed_days: int
) -> DataFrame:
    """Find gaps between consecutive sales of a product at a store, measured in its trading days."""
    orders = filter_store_orders(orders)
    store_day_keys = ["location_id", "order_date"]
    day_number = F.row_number().over(
        Window.partitionBy("location_id").orderBy("order_date")
    )
    trading_days = (
        orders.select(*store_day_keys).distinct().withColumn("day_number", day_number)
    )
    product_sale_days = select_sold_items(
        items.dropna(subset="product_id"), orders, *store_day_keys
    ).distinct()

    def lead_by_date(column: str) -> Column:
        window = Window.partitionBy("location_id", "product_id").orderBy("order_date")
        return F.lead(column).over(window)

    missed_days = lead_by_date("day_number") - F.col("day_number") - 1
    return (
        product_sale_days.join(trading_days, store_day_keys)
        .select(
            "location_id",
            "product_id",
            F.col("order_date").alias("last_sold"),
            lead_by_date("order_date").alias("next_sold"),
            missed_days.cast("bigint").alias("missed_days"),
        )
        .filter(F.col("missed_days") >= min_missed_days)
    )


def compute_reorder_rates(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each product's reorder rate and mean days to first reorder.

    Repeat purchases on the same day do not count as reorders.
    """
    purchase_dates = F.sort_array(F.collect_set("order_date"))
    days_to_reorder = F.datediff(F.get(purchase_dates, 1), F.get(purchase_dates, 0))
    return (
        select_sold_items(items, orders, "customer_id", "order_date")
        .dropna()
        .groupBy("product_id", "customer_id")
        .agg(days_to_reorder.alias("wait"))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("buyers"),
            F.count("wait").alias("repeat_buyers"),
            (F.count("wait") / F.count("*")).alias("reorder_rate"),
            F.avg("wait").alias("mean_days_to_reorder"),
        )
    )


def _select_top_by_revenue(
    sold_items: DataFrame, products: DataFrame, group_keys: list[str], top_n: int
) -> DataFrame:
    prices = products.select("product_id", "product_price").dropna()
    revenue = dollar_sum(F.col("count") * F.col("product_price"))
    rank = F.rank().over(Window.partitionBy(*group_keys).orderBy(F.desc("revenue")))
    return (
        sold_items.groupBy(*group_keys, "product_id")
        .count()
        .join(prices, "product_id")
        .groupBy(*group_keys, "product_id")
        .agg(F.sum("count").alias("units"), revenue.alias("revenue"))
        .withColumn("revenue_rank", rank.cast("bigint"))
        .filter(F.col("revenue_rank") <= top_n)
    )
