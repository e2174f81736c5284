"""Daily order forecasts per store.

A store's forecast is its recent level times a weekday factor. The factors are estimated across
all stores, because a small store has too few orders to estimate its own weekly seasonality.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.analytics.stores import aggregate_daily_sales
from tillroll.functions.money import ratio

# A day's weight in a store's level decays exponentially with a four-week half-life.
_DAILY_DECAY = 0.5 ** (1 / 28)


def forecast_orders(
    orders: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast daily `predicted_orders` from the cutoff for each store with prior orders."""
    history = aggregate_daily_sales(orders.filter(F.col("order_date") < cutoff))
    factors = _compute_weekday_factors(history)

    def weekday_factor(day: Column) -> Column:
        return F.lit(factors)[F.weekday(day)]

    def decay_weight(day: Column) -> Column:
        return F.pow(_DAILY_DECAY, F.datediff(F.lit(cutoff), day))

    # Days without orders lower the level, but only after the store's first order.
    history_dates = F.sequence(F.min("order_date"), F.lit(cutoff - timedelta(1)))
    exposure = F.aggregate(
        history_dates,
        F.lit(0.0),
        lambda acc, day: acc + decay_weight(day) * weekday_factor(day),
    )
    weighted_orders = F.sum(decay_weight(F.col("order_date")) * F.col("order_count"))
    level = F.coalesce(ratio(weighted_orders, exposure), F.lit(0.0))
    forecast_dates = F.sequence(
        F.lit(cutoff), F.lit(cutoff + timedelta(horizon_days - 1))
    )
    return (
        history.groupBy("location_id")
        .agg(level.alias("level"))
        .withColumn("forecast_date", F.explode(forecast_dates))
        .withColumn(
            "predicted_orders", F.col("level") * weekday_factor(F.col("forecast_date"))
        )
        .drop("level")
    )


def backtest(orders: DataFrame, cutoff: date, horizon_days: int = 28) -> DataFrame:
    """Join the forecast to actual orders and a naive baseline repeating the pre-cutoff week."""
    daily_counts = aggregate_daily_sales(orders).select(
        "location_id", "order_date", "order_count"
    )
    days_ahead = F.datediff("forecast_date", F.lit(cutoff))
    baseline_date = F.date_add(F.lit(cutoff), days_ahead % 7 - 7)
    actuals = daily_counts.toDF("location_id", "forecast_date", "actual_orders")
    baseline = daily_counts.toDF("location_id", "last_week", "naive_orders")
    return (
        forecast_orders(orders, cutoff, horizon_days)
        .withColumn("last_week", baseline_date)
        .join(actuals, ["location_id", "forecast_date"], "left")
        .join(baseline, ["location_id", "last_week"], "left")
        .select(
            "location_id",
            "forecast_date",
            "actual_orders",
            "naive_orders",
            "predicted_orders",
        )
        .fillna(0)
    )


def _compute_weekday_factors(history: DataFrame) -> list[float]:
    """Return the median chain-wide order count for each weekday, Monday first.

    The median is robust to outliers such as fairs and holidays.
    """
    daily_totals = history.groupBy("order_date").agg(
        F.sum("order_count").alias("orders")
    )
    medians = dict(
        daily_totals.groupBy(F.weekday("order_date")).agg(F.median("orders")).collect()
    )
    return [medians.get(weekday, 0.0) for weekday in range(7)]
