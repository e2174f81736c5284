"""Entry points for the machine learning jobs, which read from a source of raw tables.

Predictive jobs hold out data on or after `cutoff` and return actuals alongside predictions. To
predict future outcomes, pass tomorrow's date as the cutoff.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.learning import demand, openings, outlook, segments, substitutes, tastes
from tillroll.models.staging import Staging

CUSTOMER_CUTOFF = date(2024, 10, 1)
DEMAND_CUTOFF = date(2024, 12, 4)


def churn_scores(
    spark: SparkSession, source: str, cutoff: date = CUSTOMER_CUTOFF
) -> DataFrame:
    """Return each customer's churn probability (no orders for 90 days) and the actual outcome.

    Customers with a high churn probability and high past spend are the best win-back targets.
    """
    orders = Staging(spark, source).orders
    actuals = outlook.outcomes(orders, cutoff).select("customer_id", "churned")
    return actuals.join(outlook.predict_churn(orders, cutoff), "customer_id")


def future_customer_spend(
    spark: SparkSession, source: str, cutoff: date = CUSTOMER_CUTOFF
) -> DataFrame:
    """Return each customer's prior 90-day spend, and actual and predicted spend for the next 90.

    This projects customer lifetime value forward to estimate the value of retaining a customer.
    """
    orders = Staging(spark, source).orders
    actuals = outlook.outcomes(orders, cutoff).drop("churned")
    return actuals.join(outlook.predict_spend(orders, cutoff), "customer_id")


def customer_segments(spark: SparkSession, source: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend.

    Segment 0 spends the least and segment 4 the most.
    """
    return segments.cluster_customers(Staging(spark, source).orders)


def similar_customers(spark: SparkSession, source: str, passes: int = 8) -> DataFrame:
    """Find the five most similar customers for each customer who bought at least ten products.

    `similarity` is the exact Jaccard similarity of their product sets. The search is approximate
    and may miss a nearer neighbour; more `passes` improve recall.
    """
    staging = Staging(spark, source)
    return tastes.find_similar_customers(staging.orders, staging.order_items, passes)


def product_recommendations(
    spark: SparkSession,
    source: str,
    cutoff: date = CUSTOMER_CUTOFF,
    taste_groups: int = tastes.TASTE_CLUSTERS,
) -> DataFrame:
    """Recommend ten menu products each customer has not bought, based on their preferences.

    `pick_rank` 1 is the best. Only products purchased before the cutoff are candidates.
    """
    staging = Staging(spark, source)
    return tastes.recommend_products(
        staging.orders,
        staging.order_items,
        staging.products,
        cutoff,
        groups=taste_groups,
    )


def product_substitutes(spark: SparkSession, source: str) -> DataFrame:
    """Find three substitutes for each product, to offer when it is out of stock.

    A substitute has the same product type and is bought by the same customers in separate orders.
    """
    staging = Staging(spark, source)
    return substitutes.find_substitutes(
        staging.orders, staging.order_items, staging.products
    )


def store_demand_forecast(
    spark: SparkSession, source: str, cutoff: date = DEMAND_CUTOFF
) -> DataFrame:
    """Return four weeks of actual, baseline and forecast daily orders for each store.

    The naive baseline repeats the week before the cutoff, as a manager would without a model.
    """
    return demand.backtest(Staging(spark, source).orders, cutoff)


def store_opening_impact(
    spark: SparkSession, source: str, shared_accounts: str = ""
) -> DataFrame:
    """Split each store's first twelve weeks of revenue into incremental and cannibalized revenue.

    The split is estimated from customers who switched stores and includes a standard error.
    `shared_accounts` is a space-separated list of customer IDs that are used by many people.
    """
    staging = Staging(spark, source)
    return openings.estimate_opening_impact(
        staging.timed_orders, staging.locations, shared_accounts=shared_accounts.split()
    )
