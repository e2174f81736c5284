"""Store-level reports.

Orders are skewed toward a few stores, so reports aggregate by day or month before windowing by
store. Window partition size is then bounded by the date range, regardless of order volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import iso_weekday, month_number, month_of, week_of
from tillroll.functions.money import (
    DOLLAR_TOTAL,
    cents_sum_or_zero,
    dollar_sum_or_zero,
    ratio,
)
from tillroll.models.order_items import (
    select_sold_items,
    with_product_columns,
    with_supply_cost,
)
from tillroll.operators.frames import create_small_dataframe
from tillroll.operators.skew import balanced_join
from tillroll.operators.windows import accumulate


def filter_store_orders(orders: DataFrame) -> DataFrame:
    """Return orders with a non-null `location_id` and `order_date`."""
    return orders.filter(
        F.col("location_id").isNotNull() & F.col("order_date").isNotNull()
    )


def aggregate_daily_sales(orders: DataFrame) -> DataFrame:
    """Aggregate `order_count` and `revenue` per store and trading day."""
    return (
        filter_store_orders(orders)
        .groupBy("location_id", "order_date")
        .agg(F.count("*").alias("order_count"), _revenue_sum())
    )


def get_opening_dates(locations: DataFrame) -> DataFrame:
    """Return the earliest `opened_date` per store, excluding stores without one."""
    opening_dates = locations.groupBy("location_id").agg(
        F.min("opened_date").alias("opened_date")
    )
    return opening_dates.dropna()


def compute_monthly_profit(
    orders: DataFrame, items: DataFrame, supplies: DataFrame, locations: DataFrame
) -> DataFrame:
    """Compute revenue, tax, supply cost and gross profit per store and month.

    Costs are aggregated per order before the join, so fan-out cannot double-count order amounts.
    """
    order_costs = (
        with_supply_cost(items.select("order_id", "product_id"), supplies)
        .groupBy("order_id")
        .agg(F.sum("supply_cost").alias("cost"))
    )
    order_amounts = orders.select(
        "order_id", "location_id", "order_date", "subtotal_cents", "tax_paid_cents"
    )
    metrics = {
        "order_count": F.count("*"),
        "revenue": cents_sum_or_zero("subtotal_cents"),
        "tax": cents_sum_or_zero("tax_paid_cents"),
        "cost": dollar_sum_or_zero("cost"),
    }
    store_names = locations.groupBy("location_id").agg(
        F.min("location_name").alias("location_name")
    )
    return (
        balanced_join(order_amounts, order_costs, "order_id", "left")
        .groupBy("location_id", month_of("order_date").alias("order_month"))
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .join(store_names, "location_id", "left")
        .select("location_id", "order_month", "location_name", *metrics)
        .withColumn(
            "gross_profit", (F.col("revenue") - F.col("cost")).cast(DOLLAR_TOTAL)
        )
    )


def compute_rolling_revenue(orders: DataFrame) -> DataFrame:
    """Compute daily, rolling and year-to-date revenue from each store's first order to its last."""
    store_window = Window.partitionBy("location_id").orderBy("order_date")
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("order_date").over(store_window), 1), "order_date"
    )
    gap_filled = (
        aggregate_daily_sales(orders)
        .withColumn("days", F.sequence("order_date", fill_end_date))
        .select(
            "location_id",
            "revenue",
            F.posexplode("days").alias("idle_days", "order_date"),
        )
        .withColumn(
            "revenue", F.when(F.col("idle_days") == 0, F.col("revenue")).otherwise(0)
        )
    )
    windows = {
        "revenue_7d": store_window.rowsBetween(-6, 0),
        "revenue_28d": store_window.rowsBetween(-27, 0),
        "revenue_ytd": store_window.partitionBy("location_id", F.year("order_date")),
    }
    totals = [
        F.sum("revenue").over(w).cast(DOLLAR_TOTAL).alias(name)
        for name, w in windows.items()
    ]
    return gap_filled.select("location_id", "order_date", "revenue", *totals)


def compute_revenue_growth(orders: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per store.

    Growth is null if the base month has no orders or no positive revenue.
    """
    month_window = Window.partitionBy("location_id").orderBy(
        month_number("order_month")
    )

    def growth_rate(lag_months: int) -> Column:
        base = F.max("revenue").over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return F.when(base > 0, ratio(F.col("revenue") - base, base))

    return (
        filter_store_orders(orders)
        .groupBy("location_id", month_of("order_date").alias("order_month"))
        .agg(_revenue_sum())
        .withColumns({"month_growth": growth_rate(1), "year_growth": growth_rate(12)})
    )


def compute_ramp_up(orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute order count, customer count and revenue per store and week since opening.

    Orders placed before the opening date get negative week numbers.
    """
    store_orders = filter_store_orders(orders).select(
        "location_id", "order_date", "customer_id", "subtotal_cents"
    )
    week_number = F.floor(F.datediff("order_date", "opened_date") / 7).cast("int")
    return (
        balanced_join(store_orders, get_opening_dates(locations), "location_id")
        .groupBy("location_id", week_number.alias("week_number"))
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            _revenue_sum(),
        )
    )


def compute_order_mix(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Count each store's orders by contents: food, drink, both, other items or no items."""
    order_products = items.select("order_id", "product_id")
    item_counts = (
        with_product_columns(order_products, products, "is_food_item", "is_drink_item")
        .groupBy("order_id")
        .agg(
            F.count_if("is_food_item").alias("foods"),
            F.count_if("is_drink_item").alias("drinks"),
        )
    )
    has_food = F.col("foods") > 0
    has_drink = F.col("drinks") > 0
    return (
        balanced_join(
            orders.select("order_id", "location_id"), item_counts, "order_id", "left"
        )
        .groupBy("location_id")
        .agg(
            F.count_if(has_food & ~has_drink).alias("food_only"),
            F.count_if(has_drink & ~has_food).alias("drink_only"),
            F.count_if(has_food & has_drink).alias("food_and_drink"),
            F.count_if(~has_food & ~has_drink).alias("other_items"),
            F.count_if(has_food.isNull()).alias("no_items"),
            ratio(F.count_if(has_food & has_drink), F.count_if(has_food)).alias(
                "drink_attach_rate"
            ),
        )
    )


def compute_hourly_demand(timed_orders: DataFrame) -> DataFrame:
    """Compute total, mean and peak order counts per store, weekday and hour over trading days."""
    hourly_counts = (
        filter_store_orders(timed_orders)
        .groupBy("location_id", "order_date", F.hour("ordered_at").alias("hour_of_day"))
        .count()
        .withColumn("weekday", iso_weekday("order_date"))
    )
    weekday_window = Window.partitionBy("location_id", "weekday")
    return (
        hourly_counts.withColumn(
            "day_number", F.dense_rank().over(weekday_window.orderBy("order_date"))
        )
        .withColumn("trading_days", F.max("day_number").over(weekday_window))
        .groupBy("location_id", "weekday", "hour_of_day")
        .agg(
            F.sum("count").alias("order_count"),
            (F.sum("count") / F.max("trading_days")).alias("mean_orders"),
            F.max("count").alias("peak_orders"),
        )
    )


def compute_supply_usage(
    items: DataFrame, orders: DataFrame, supplies: DataFrame
) -> DataFrame:
    """Compute weekly usage and cost per store and supply.

    Units are aggregated by week before the one-to-many join with the bill of materials.
    """
    dated_orders = orders.filter(F.col("order_date").isNotNull())
    weekly_units = (
        select_sold_items(items, dated_orders, "location_id", "order_date")
        .groupBy("location_id", week_of("order_date").alias("week_start"), "product_id")
        .agg(F.count("*").alias("units"))
    )
    cost = F.col("units") * F.col("supply_cost")
    perishable_cost = F.when(F.col("is_perishable_supply"), cost)
    return (
        weekly_units.join(supplies, "product_id")
        .groupBy("location_id", "week_start", "supply_id")
        .agg(
            F.sum("units").alias("uses"),
            dollar_sum_or_zero(cost).alias("total_cost"),
            dollar_sum_or_zero(perishable_cost).alias("perishable_cost"),
        )
    )


def compute_order_value_percentiles(
    orders: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of order totals per store and chain-wide, without interpolation.

    Percentiles are derived from a histogram of distinct totals to avoid sorting the orders.
    """
    store_histogram = (
        orders.filter(F.col("order_total").isNotNull())
        .groupBy(F.lit("store").alias("scope"), "location_id", "order_total")
        .agg(F.count("*").alias("orders"))
    )
    chain_histogram = store_histogram.groupBy(
        F.lit("chain").alias("scope"), "order_total"
    ).agg(F.sum("orders").alias("orders"))
    histogram = store_histogram.unionByName(chain_histogram, allowMissingColumns=True)
    default_chain_row = create_small_dataframe(
        orders.sparkSession, [("chain", 0)], "scope string, orders bigint"
    )

    def percentile_expr(percentile: int) -> Column:
        meets_rank = F.col("running_orders") * 100 >= F.col("total_orders") * percentile
        return F.min(F.when(meets_rank, F.col("order_total"))).alias(f"p{percentile}")

    return (
        accumulate(histogram, ["scope", "location_id"], "order_total", ["orders"])
        .unionByName(default_chain_row, allowMissingColumns=True)
        .groupBy("scope", "location_id")
        .agg(F.sum("orders").alias("order_count"), *map(percentile_expr, percentiles))
    )


def detect_anomalous_days(orders: DataFrame, min_score: float) -> DataFrame:
    """Return the days on which a store's order count is an outlier for that weekday.

    The score is the deviation from the median in units of median absolute deviation (MAD). Unlike
    the mean and standard deviation, these statistics are robust to the outliers being detected.
    """
    weekday_window = Window.partitionBy("location_id", "weekday")
    deviation = F.col("order_count") - F.col("usual_count")
    return (
        aggregate_daily_sales(orders)
        .withColumn("weekday", iso_weekday("order_date"))
        .withColumn("usual_count", F.median("order_count").over(weekday_window))
        .withColumn("spread", F.median(F.abs(deviation)).over(weekday_window))
        .withColumn("score", deviation / F.greatest("spread", F.lit(1.0)))
        .filter(F.abs("score") >= min_score)
        .drop("weekday", "revenue")
    )


def _revenue_sum() -> Column:
    return cents_sum_or_zero("subtotal_cents").alias("revenue")
