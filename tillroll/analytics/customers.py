"""Customer-level reports, with one row per customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import cents_sum, cents_sum_or_zero, ratio
from tillroll.models.order_items import select_sold_items
from tillroll.operators import windows
from tillroll.operators.skew import balanced_join
from tillroll.storage.scratch import materialize

_SCORE_LEVELS = 5


def filter_customer_orders(orders: DataFrame) -> DataFrame:
    """Return orders with a non-null customer ID and order date."""
    return orders.filter(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    )


def compute_rfm_measures(orders: DataFrame) -> DataFrame:
    """Compute recency, frequency and spend per customer.

    `recency_days` is relative to the latest order date across all customers.
    """
    totals = materialize(
        filter_customer_orders(orders)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_day"),
            F.count("*").alias("frequency"),
            cents_sum_or_zero("order_total_cents").alias("spend"),
        )
    )
    recency = F.datediff(totals.agg(F.max("last_day")).scalar(), "last_day")
    return totals.select(
        "customer_id", recency.alias("recency_days"), "frequency", "spend"
    )


def compute_rfm_scores(orders: DataFrame) -> DataFrame:
    """Score each RFM measure from 1 to 5 by the exact fraction of customers with a worse value.

    To avoid a global sort of customers, the score thresholds (at most 15) are collected from
    histograms and each customer is compared against them.
    """
    measures = compute_rfm_measures(orders)
    score_inputs = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("spend"),
    }
    histogram = (
        measures.withColumns(score_inputs)
        .unpivot([], list(score_inputs), "measure", "merit")
        .groupBy("measure", "merit")
        .count()
    )
    score = F.expr(
        f"1 + {_SCORE_LEVELS} * (running_count - count) DIV total_count"
    ).alias("score")
    thresholds = (
        windows.accumulate(histogram, ["measure"], "merit", ["count"])
        .groupBy("measure", score)
        .min("merit")
        .collect()
    )
    scores = dict.fromkeys(score_inputs, F.lit(1))
    for measure, level, threshold in sorted(thresholds):
        scores[measure] = F.when(score_inputs[measure] >= threshold, level).otherwise(
            scores[measure]
        )
    return measures.withColumns(scores)


def find_favorites(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Find each customer's most frequent store and product, breaking ties by smallest ID."""
    orders = orders.filter(F.col("customer_id").isNotNull())
    top_stores = _compute_mode_per_customer(orders, "location_id").toDF(
        "customer_id", "usual_location_id", "location_orders", "distinct_locations"
    )
    top_products = _compute_mode_per_customer(
        select_sold_items(items, orders, "customer_id"), "product_id"
    ).toDF("customer_id", "favorite_product_id", "product_units", "distinct_products")
    return (
        top_stores.drop("distinct_locations")
        .join(top_products, "customer_id", "left")
        .fillna(0)
    )


def rank_by_spend(orders: DataFrame) -> DataFrame:
    """Rank customers with positive spend, highest first, and add the cumulative share of spend."""
    customer_spend = materialize(
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(cents_sum("order_total_cents").alias("lifetime_spend"))
        .filter(F.col("lifetime_spend") > 0)
    )
    histogram = customer_spend.groupBy("lifetime_spend").agg(
        F.count("*").alias("customers"), F.sum("lifetime_spend").alias("takings")
    )
    ranks = windows.accumulate(
        histogram, [], -F.col("lifetime_spend"), ["customers", "takings"]
    ).select(
        "lifetime_spend",
        (F.col("running_customers") - F.col("customers") + 1).alias("spend_rank"),
        ratio("running_takings", "total_takings").alias("cumulative_share"),
    )
    return balanced_join(customer_spend, ranks, "lifetime_spend").select(
        "customer_id", *ranks.columns
    )


def _compute_mode_per_customer(df: DataFrame, column: str) -> DataFrame:
    """Return the mode, its frequency and the distinct value count per customer, ignoring nulls."""
    counts = df.groupBy("customer_id", column).agg(F.count(column).alias("rows"))
    return counts.groupBy("customer_id").agg(
        F.min_by(column, F.struct(-F.col("rows"), column)),
        F.max("rows"),
        F.count(column),
    )
