"""Estimates of a new store's incremental and cannibalized revenue.

Customers who ordered both before and after an opening are grouped by the store of their first
post-opening order. Each has exactly one such order, so the grouping is not biased toward frequent
buyers. If customers who switched to the new store increase their total spend no more than those
who stayed, its revenue is entirely cannibalized from existing stores; if the extra increase equals
their spend there, it is entirely incremental. The estimated incremental share is applied to the
store's total revenue.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.analytics.stores import get_opening_dates, filter_store_orders
from tillroll.functions.columns import coalesce_zero
from tillroll.functions.money import DOLLAR_TOTAL, cents_sum_or_zero, dollar_sum, ratio
from tillroll.operators.skew import balanced_join
from tillroll.storage.scratch import materialize

# Orders from one account are correlated, so they are down-weighted to keep the account's
# effective sample size below this limit.
_INDEPENDENT_ORDERS = 50


def estimate_opening_impact(
    timed_orders: DataFrame,
    locations: DataFrame,
    window_days: int = 84,
    shared_accounts: Sequence[str] = (),
) -> DataFrame:
    """Estimate each opening's impact from the orders within `window_days` before and after it.

    Returns one row per store with an opening date. `days_before` and `days_after` count the days
    of each window covered by the order data. `raw_share` is the estimated incremental share,
    `added_share` is that estimate clamped to [0, 1], and `added_share_error` is its standard error.
    These three and the revenue split are null if there are no customers to compare. Orders from
    `shared_accounts`, such as the walk-in account, count toward revenue but are excluded from the
    customer comparison.
    """
    is_customer = F.col("customer_id").isNotNull() & ~F.col("customer_id").isin(
        *shared_accounts
    )
    is_eligible = is_customer & (F.col("before") > 0)
    switched = is_eligible & F.col("went_first")
    stayed = is_eligible & ~F.col("went_first")
    weight = 1 / (1 + F.col("orders_before") / _INDEPENDENT_ORDERS)
    pre_spend, post_spend, new_store_spend = (
        weight * F.col(name) for name in ("before", "after", "at_new_store")
    )

    def ratio_to_pre_spend(amount: Column, group: Column) -> Column:
        return ratio(_sum_where(group, amount), _sum_where(group, pre_spend))

    def uplift(amount: Column) -> Column:
        return ratio_to_pre_spend(amount, switched) - ratio_to_pre_spend(amount, stayed)

    def variance(group: Column) -> Column:
        growth = ratio_to_pre_spend(post_spend, group)
        squared_residuals = (
            _sum_where(group, post_spend * post_spend)
            - 2 * growth * _sum_where(group, post_spend * pre_spend)
            + growth**2 * _sum_where(group, pre_spend * pre_spend)
        )
        return ratio(F.abs(squared_residuals), _sum_where(group, pre_spend) ** 2)

    store_uplift = F.when(uplift(new_store_spend) > 0, uplift(new_store_spend))
    orders = filter_store_orders(timed_orders)
    openings = materialize(
        _with_days_covered(get_opening_dates(locations), orders, window_days)
    )
    estimates = (
        _aggregate_spend_around_openings(orders, openings, window_days)
        .groupBy(F.col("new_store").alias("location_id"))
        .agg(
            dollar_sum("at_new_store").alias("store_revenue"),
            F.count_if(switched).alias("switched_customers"),
            (uplift(post_spend) / store_uplift).alias("raw_share"),
            (F.sqrt(variance(switched) + variance(stayed)) / store_uplift).alias(
                "added_share_error"
            ),
        )
    )
    raw_share = F.col("raw_share")
    revenue = F.col("store_revenue")
    return (
        openings.join(estimates, "location_id", "left")
        .withColumns(
            {
                name: coalesce_zero(name)
                for name in ("store_revenue", "switched_customers")
            }
        )
        .withColumn(
            "added_share",
            F.when(raw_share < 0, 0.0).when(raw_share > 1, 1.0).otherwise(raw_share),
        )
        .withColumn(
            "added_revenue", (revenue * F.col("added_share")).cast(DOLLAR_TOTAL)
        )
        .withColumn(
            "taken_revenue", (revenue - F.col("added_revenue")).cast(DOLLAR_TOTAL)
        )
    )


def _with_days_covered(
    openings: DataFrame, orders: DataFrame, window_days: int
) -> DataFrame:
    min_date, max_date = orders.agg(F.min("order_date"), F.max("order_date")).first()

    def count_covered_days(start: Column) -> Column:
        if min_date is None:
            return F.lit(0)
        end = F.least(F.date_add(start, window_days - 1), F.lit(max_date))
        return F.greatest(
            F.datediff(end, F.greatest(start, F.lit(min_date))) + 1, F.lit(0)
        )

    opened_date = F.col("opened_date")
    coverage = {
        "days_before": count_covered_days(F.date_sub(opened_date, window_days)),
        "days_after": count_covered_days(opened_date),
    }
    return openings.withColumns(coverage)


def _aggregate_spend_around_openings(
    orders: DataFrame, openings: DataFrame, window_days: int
) -> DataFrame:
    """Aggregate pre-opening, post-opening and new-store spend per opening and customer.

    `went_first` flags customers whose first post-opening order was at the new store.
    """
    window_dates = F.sequence(
        F.date_sub("opened_date", window_days),
        F.date_add("opened_date", window_days - 1),
    )
    opening_windows = openings.select(
        "location_id", "opened_date", F.explode(window_dates)
    ).toDF("new_store", "opened_date", "order_date")
    is_after = F.col("order_date") >= F.col("opened_date")
    is_new_store = F.col("location_id") == F.col("new_store")
    subtotal = F.col("subtotal_cents")
    order_spend = orders.select(
        "order_date", "ordered_at", "location_id", "customer_id", subtotal
    )
    return (
        balanced_join(order_spend, opening_windows, "order_date")
        .groupBy("new_store", "customer_id")
        .agg(
            F.count_if(~is_after).alias("orders_before"),
            cents_sum_or_zero(F.when(~is_after, subtotal)).alias("before"),
            cents_sum_or_zero(F.when(is_after, subtotal)).alias("after"),
            cents_sum_or_zero(F.when(is_after & is_new_store, subtotal)).alias(
                "at_new_store"
            ),
            F.min_by(is_new_store, F.when(is_after, F.col("ordered_at"))).alias(
                "went_first"
            ),
        )
    )


def _sum_where(condition: Column, amount: Column) -> Column:
    return F.sum(F.when(condition, amount))
