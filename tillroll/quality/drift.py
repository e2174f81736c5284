"""Measure month-over-month drift in a column's distribution.

The input must have an `order_month` column and is scanned once to count rows by month and value.
Each month reports `row_count`, `null_count` and the `distance` between its distribution of non-null
values and the previous month's. The distance is null if either month has no non-null values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import coalesce_zero
from tillroll.functions.money import ratio
from tillroll.operators.windows import accumulate
from tillroll.storage.scratch import materialize

_VALUES_PER_BLOCK = 100_000
_SIDES = ("now", "before")


def compute_numeric_drift(df: DataFrame, column: str) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance (maximum CDF difference) for an integer column."""
    counts = _monthly_value_counts(df, column)
    cumulative_df = accumulate(
        _pair_with_previous_month(counts),
        ["order_month"],
        "value",
        _SIDES,
        _VALUES_PER_BLOCK,
    )
    cdf_diff = ratio("running_now", "total_now") - ratio(
        "running_before", "total_before"
    )
    return _summarise_drift_by_month(counts, cumulative_df, F.max(F.abs(cdf_diff)))


def compute_categorical_drift(df: DataFrame, column: str) -> DataFrame:
    """Compute the total variation distance: the fraction of rows that would have to change value."""
    counts = _monthly_value_counts(df, column)
    paired_df = _pair_with_previous_month(counts)
    # One row per calendar month, so this is small enough to broadcast.
    totals = paired_df.groupBy("order_month").agg(
        *[F.sum(side).alias(f"total_{side}") for side in _SIDES]
    )
    proportion_diff = ratio("now", "total_now") - ratio("before", "total_before")
    distance = F.sum(F.abs(proportion_diff)) / 2
    # Rounding error can push the distance slightly above 1.
    capped_distance = F.when(distance > 1, 1.0).otherwise(distance)
    return _summarise_drift_by_month(
        counts, paired_df.join(F.broadcast(totals), "order_month"), capped_distance
    )


def _monthly_value_counts(df: DataFrame, column: str) -> DataFrame:
    return materialize(df.groupBy("order_month", F.col(column).alias("value")).count())


def _pair_with_previous_month(counts: DataFrame) -> DataFrame:
    """Return each non-null value's count in a month (`now`) and the previous month (`before`)."""
    offset = F.col("months_later")
    count_exprs = [
        coalesce_zero(F.sum(F.when(offset == n, F.col("count"))))
        for n in range(len(_SIDES))
    ]
    return (
        counts.filter(F.col("value").isNotNull())
        .withColumn("months_later", F.explode(F.lit([0, 1])))
        .groupBy(F.add_months("order_month", offset).alias("order_month"), "value")
        .agg(*count_exprs)
        .toDF("order_month", "value", *_SIDES)
    )


def _summarise_drift_by_month(
    counts: DataFrame, comparison_df: DataFrame, distance: Column
) -> DataFrame:
    monthly_totals = counts.groupBy("order_month").agg(
        F.sum("count").alias("row_count"),
        coalesce_zero(F.sum(F.when(F.isnull("value"), F.col("count")))).alias(
            "null_count"
        ),
    )
    distances = comparison_df.groupBy("order_month").agg(distance.alias("distance"))
    return monthly_totals.join(distances, "order_month", "left")
