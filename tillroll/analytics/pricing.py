"""Reports that use the price in effect at the time of sale instead of the current list price."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import coalesce_zero
from tillroll.functions.dates import month_of
from tillroll.functions.money import DOLLAR_TOTAL, dollar_sum_or_zero, ratio
from tillroll.models.history import build_product_history
from tillroll.models.order_items import select_sold_items
from tillroll.operators.versions import as_of_join
from tillroll.storage.scratch import materialize


def compute_revenue_as_sold(
    items: DataFrame, timestamped_orders: DataFrame, product_updates: DataFrame
) -> DataFrame:
    """Compute units and revenue per month and product at point-in-time prices.

    Sales with no price in effect are counted in `unpriced_units`.
    """
    sold_items = select_sold_items(items, timestamped_orders, "ordered_at").dropna()
    return (
        _with_as_of_price(sold_items, product_updates, "ordered_at")
        .groupBy(month_of("ordered_at").alias("order_month"), "product_id")
        .agg(
            F.count("*").alias("units"),
            F.count_if(F.isnull("product_price")).alias("unpriced_units"),
            dollar_sum_or_zero("product_price").alias("revenue"),
        )
    )


def revenue_bridge(monthly_revenue: DataFrame) -> DataFrame:
    """Decompose month-over-month revenue change into price, volume and mix effects.

    Expects the output of `compute_revenue_as_sold`. `volume_effect` is the change in units valued
    at the prior month's average price. `price_effect` is current revenue minus current units valued
    at each product's prior-month price. `mix_effect` is the residual, caused by a shift to more or
    less expensive products. Unpriced units are excluded throughout.

    Returns one row for every month after the first, through the last. A month without sales has
    zero revenue and no prices, so the next month's change is attributed entirely to volume.
    """
    monthly_revenue = materialize(monthly_revenue)
    priced_units = (F.col("units") - F.col("unpriced_units")).alias("units")
    is_current_month = F.col("months_later") == 0
    product_months = (
        monthly_revenue.select("order_month", "product_id", priced_units, "revenue")
        # Emit each row twice: for its own month and as the baseline for the next month.
        .withColumn("months_later", F.explode(F.lit([0, 1])))
        .groupBy(
            F.add_months("order_month", "months_later").alias("order_month"),
            "product_id",
        )
        .agg(
            F.sum(F.when(is_current_month, F.col("units"))).alias("units"),
            F.sum(F.when(is_current_month, F.col("revenue"))).alias("revenue"),
            F.sum(F.when(~is_current_month, F.col("units"))).alias("base_units"),
            F.sum(F.when(~is_current_month, F.col("revenue"))).alias("base_revenue"),
        )
    )
    current_revenue, base_revenue, current_units, base_units = (
        coalesce_zero(F.sum(name))
        for name in ("revenue", "base_revenue", "units", "base_units")
    )
    revenue_change = current_revenue - base_revenue
    volume_effect = F.coalesce(
        (current_units - base_units) * ratio(base_revenue, base_units),
        revenue_change.cast("double"),
    )
    price_effect = coalesce_zero(
        F.sum(F.col("revenue") - F.col("units") * ratio("base_revenue", "base_units"))
    )
    month_range = F.sequence(
        F.min("order_month"), F.max("order_month"), F.expr("INTERVAL 1 MONTH")
    )
    month_spine = monthly_revenue.agg(month_range.alias("span")).select(
        F.posexplode("span").alias("n", "order_month")
    )
    return (
        month_spine.filter("n > 0")
        .join(product_months, "order_month", "left")
        .groupBy("order_month")
        .agg(
            dollar_sum_or_zero("revenue").alias("revenue"),
            revenue_change.cast(DOLLAR_TOTAL).alias("revenue_change"),
            volume_effect.alias("volume_effect"),
            price_effect.alias("price_effect"),
            (revenue_change - volume_effect - price_effect).alias("mix_effect"),
        )
    )


def estimate_price_elasticities(
    items: DataFrame, orders: DataFrame, product_updates: DataFrame
) -> DataFrame:
    """Fit a least-squares regression of ln(daily share) on ln(price) for each repriced product.

    Using the share of daily units controls for effects common to all products, such as day of week
    and chain growth. Each day uses the price in effect at the start of that day.
    """
    unit_share = F.col("count") / F.sum("count").over(Window.partitionBy("order_date"))
    daily_sales = (
        select_sold_items(items, orders, "order_date")
        .dropna()
        .groupBy("product_id", "order_date")
        .count()
        .withColumns(
            {"share": unit_share, "midnight": F.col("order_date").cast("timestamp_ntz")}
        )
    )
    log_share = F.ln("share")
    log_price = F.ln("product_price")
    return (
        _with_as_of_price(daily_sales, product_updates, "midnight")
        .filter(F.col("product_price") > 0)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("day_count"),
            F.count_distinct("product_price").alias("price_count"),
            F.regr_slope(log_share, log_price).alias("elasticity"),
            F.regr_intercept(log_share, log_price).alias("intercept"),
        )
        .filter(F.col("price_count") > 1)
    )


def _with_as_of_price(
    events: DataFrame, product_updates: DataFrame, time_column: str
) -> DataFrame:
    price_history = build_product_history(product_updates, tracked=["product_price"])
    return as_of_join(events, price_history, "product_id", time_column)
