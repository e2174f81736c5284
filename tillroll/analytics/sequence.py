"""Chronological sequencing of each customer's orders."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.analytics.customers import filter_customer_orders
from tillroll.functions.dates import day_of, hour_of, seconds_between
from tillroll.functions.money import DOLLAR_TOTAL, cents_to_wide_dollars
from tillroll.operators import windows
from tillroll.operators.skew import HotKeys, balanced_join, find_hot_keys_by_column


def compute_order_sequence(timed_orders: DataFrame) -> DataFrame:
    """Compute each order's sequence number, days since the previous order and cumulative spend.

    All three are computed per customer. Orders tied on timestamp get the same values.
    """
    key_cols = ["order_id", "customer_id", "ordered_at"]
    orders = filter_customer_orders(timed_orders).select(
        *key_cols,
        cents_to_wide_dollars("order_total_cents").alias("order_total"),
        _customer_time_key(hour_of("ordered_at")).alias("hour"),
        _customer_time_key(F.col("ordered_at")).alias("instant"),
    )
    hot_keys = find_hot_keys_by_column(orders, ["customer_id", "hour", "instant"])
    if hot_keys["instant"]:
        sequenced = _sequence_by_timestamp(orders, hot_keys)
    else:
        sequenced = _sequence_with_skew_handling(orders, windows.rank(), hot_keys)
    return sequenced.select(
        *key_cols,
        "order_number",
        F.datediff(day_of("ordered_at"), day_of("previous_at")).alias(
            "days_since_previous"
        ),
        F.col("running_spend").cast(DOLLAR_TOTAL),
    )


def _sequence_with_skew_handling(
    df: DataFrame,
    order_number_fn: windows.BlockFunction,
    hot_keys: Mapping[str, HotKeys],
) -> DataFrame:
    """Sequence rows per customer, sub-partitioning hot customers by hour and hot hours by second."""
    hour = hour_of("ordered_at")
    second = F.when(
        _customer_time_key(hour).isin(hot_keys["hour"]),
        seconds_between(hour, "ordered_at"),
    )
    return windows.balanced_window(
        df,
        "customer_id",
        order=["ordered_at"],
        blocks=[hour, second],
        functions={
            "order_number": order_number_fn,
            "previous_at": windows.lag_before_ties("ordered_at"),
            "running_spend": windows.running_sum("order_total"),
        },
        hot_keys=hot_keys["customer_id"],
    )


def _sequence_by_timestamp(
    orders: DataFrame, hot_keys: Mapping[str, HotKeys]
) -> DataFrame:
    """Aggregate orders by customer and timestamp, sequence them, then join back to the orders.

    Pre-aggregation is needed because orders tied on timestamp cannot be split across partitions.
    """
    timestamp_totals = orders.groupBy("instant", "customer_id", "ordered_at").agg(
        F.count("*").alias("orders"), F.sum("order_total").alias("order_total")
    )
    sequenced = _sequence_with_skew_handling(
        timestamp_totals, windows.running_sum("orders"), hot_keys
    ).withColumn("order_number", F.col("order_number") - F.col("orders") + 1)
    order_keys = orders.select("order_id", "instant")
    return balanced_join(order_keys, sequenced, "instant", hot_keys=hot_keys["instant"])


def _customer_time_key(timestamp: Column) -> Column:
    return F.concat_ws("/", timestamp, "customer_id")
