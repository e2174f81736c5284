"""Analytics report entry points that run against a source of raw tables.

Raw rows are read as is: duplicate rows are counted and refunds count as negative amounts.
To exclude duplicates, run the reports on a source produced by `dedupe_raw_tables`.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import (
    baskets,
    cube,
    customers,
    identity,
    pricing,
    products,
    retention,
    sampling,
    sequence,
    sketches,
    stores,
)
from tillroll.models.staging import DEFAULT_RULES, Staging, StagingRules
from tillroll.operators.frames import union_with_label
from tillroll.storage.scratch import open_warehouse

# Join and grouping keys of the fact tables, as (table, column) pairs.
_FACT_KEYS = (
    ("raw_items", "sku"),
    ("raw_items", "order_id"),
    ("raw_orders", "customer"),
)


def store_monthly_profit(spark: SparkSession, source: str) -> DataFrame:
    """Return revenue, tax, supply cost and gross profit per store and month.

    Revenue is the sum of pre-tax order subtotals. Orders with a null store or timestamp are
    grouped under null keys, so the report reconciles to the chain total.
    """
    staging = Staging(spark, source)
    return stores.compute_monthly_profit(
        staging.orders, staging.order_items, staging.supplies, staging.locations
    )


def rolling_store_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Return daily revenue per store with rolling and year-to-date totals.

    Days without orders are filled with zero revenue, so the series can be charted directly.
    """
    return stores.compute_rolling_revenue(Staging(spark, source).orders)


def store_revenue_growth(spark: SparkSession, source: str) -> DataFrame:
    """Return month-over-month and year-over-year revenue growth per store.

    Growth is a fraction (0.1 means 10%). It is null if the base month has no positive revenue.
    """
    return stores.compute_revenue_growth(Staging(spark, source).orders)


def store_ramp_up(spark: SparkSession, source: str) -> DataFrame:
    """Return order count, customer count and revenue per store and week since opening.

    This makes stores with different opening dates comparable. Week 0 starts on the opening date,
    so a negative week indicates an incorrect opening date or trial orders.
    """
    staging = Staging(spark, source)
    return stores.compute_ramp_up(staging.orders, staging.locations)


def food_drink_mix(
    spark: SparkSession, source: str, rules: StagingRules = DEFAULT_RULES
) -> DataFrame:
    """Return each store's order counts by food/drink category and its drink attach rate.

    Every order falls into one of five categories. A low `drink_attach_rate` shows where staff
    could offer drinks with food more often.
    """
    staging = Staging(spark, source, rules)
    return stores.compute_order_mix(
        staging.orders, staging.order_items, staging.products
    )


def store_hourly_demand(spark: SparkSession, source: str) -> DataFrame:
    """Return order volume per store, weekday and hour, for staff planning.

    Monday is weekday 1. The mean excludes closed days; the peak is the highest single-hour count.
    """
    return stores.compute_hourly_demand(Staging(spark, source).timed_orders)


def weekly_supply_usage(spark: SparkSession, source: str) -> DataFrame:
    """Return weekly usage and cost per store and supply, for purchasing.

    Usage is derived from units sold and the bill of materials, so it excludes waste. Weeks start
    on Monday. The cost of perishable supplies is also reported separately.
    """
    staging = Staging(spark, source)
    return stores.compute_supply_usage(
        staging.order_items, staging.orders, staging.supplies
    )


def order_value_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Return the exact median and upper percentiles of order value, per store and chain-wide.

    Unlike the mean, these are robust to outliers such as catering orders or mistyped amounts.
    """
    return stores.compute_order_value_percentiles(Staging(spark, source).orders)


def unusual_store_days(
    spark: SparkSession, source: str, min_score: float = 5.0
) -> DataFrame:
    """Return the days on which a store's order count is an outlier for that weekday.

    A high score suggests a local event or a duplicate load; a low score suggests an outage or a
    partial load. Days without orders are treated as closed.
    """
    return stores.detect_anomalous_days(Staging(spark, source).orders, min_score)


def sales_cube(spark: SparkSession, source: str) -> DataFrame:
    """Return units, orders and revenue by month, store and product type, with all subtotals.

    Order counts are not additive across product types, so dashboards should use the precomputed
    subtotals. `rolled_up` distinguishes subtotals from rows with an unknown month, store or type.
    """
    staging = Staging(spark, source)
    return cube.build_sales_cube(staging.order_items, staging.orders, staging.products)


def product_margin(spark: SparkSession, source: str) -> DataFrame:
    """Return unit cost, margin, units sold and profit per product, at current prices and costs.

    Products with no sales are included, as they are the first candidates to drop from the menu.
    """
    staging = Staging(spark, source)
    return products.compute_margins(
        staging.products, staging.supplies, staging.order_items
    )


def top_products_per_store(
    spark: SparkSession, source: str, places: int = 5
) -> DataFrame:
    """Return the top products by list-price revenue for each store and month.

    All products tied at the cutoff rank are included.
    """
    staging = Staging(spark, source)
    return products.rank_top_products_per_store(
        staging.order_items, staging.orders, staging.products, places
    )


def leaderboard_streaks(spark: SparkSession, source: str, places: int = 3) -> DataFrame:
    """Return each product's streaks at the top of the daily leaderboard.

    Each row is a run of consecutive days, which separates steady sellers from one-day spikes.
    """
    staging = Staging(spark, source)
    return products.find_top_product_streaks(
        staging.order_items, staging.orders, staging.products, places
    )


def product_sales_gaps(
    spark: SparkSession, source: str, min_missed_days: int = 7
) -> DataFrame:
    """Return possible stock-outs: periods when a store was open but did not sell a product.

    Each gap is bounded by two sales and is measured in the store's trading days.
    """
    staging = Staging(spark, source)
    return products.find_sales_gaps(
        staging.orders, staging.order_items, min_missed_days
    )


def product_reorder_rate(spark: SparkSession, source: str) -> DataFrame:
    """Return the reorder rate and time to reorder for each product.

    Repeat purchases on the same day do not count as reorders.
    """
    staging = Staging(spark, source)
    return products.compute_reorder_rates(staging.order_items, staging.orders)


def revenue_at_sale_price(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly revenue per product using the price in effect at order time.

    Unlike the marts, which use the current list price, this report is not restated when prices
    change. Units with no price in the product history are counted separately.
    """
    staging = Staging(spark, source)
    return pricing.compute_revenue_as_sold(
        staging.order_items, staging.timed_orders, staging.product_saves
    )


def revenue_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Decompose each month's revenue change into volume, price and product mix effects.

    The three effects sum to the month-over-month change, using prices in effect at order time.
    """
    return pricing.revenue_bridge(revenue_at_sale_price(spark, source))


def price_elasticity(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the price elasticity of daily sales share for each repriced product.

    An `elasticity` of -1.5 means that a 1% higher price is associated with a 1.5% lower share.
    """
    staging = Staging(spark, source)
    return pricing.estimate_price_elasticities(
        staging.order_items, staging.orders, staging.product_saves
    )


def basket_pairs(spark: SparkSession, source: str, min_baskets: int = 2) -> DataFrame:
    """Return co-purchased product pairs with confidence and lift, for designing combos.

    `confidence` is the fraction of orders containing product a that also contain b. A `lift` above
    1 means that the two co-occur more often than expected if they were independent.
    """
    return baskets.compute_product_pairs(
        Staging(spark, source).order_items, min_baskets
    )


def product_centrality(spark: SparkSession, source: str) -> DataFrame:
    """Return each product's PageRank in the co-purchase graph.

    A product scores high if it is ordered with other high-scoring products, so a stock-out would
    affect many kinds of order. The scores sum to 1.
    """
    return baskets.compute_pagerank(Staging(spark, source).order_items)


def frequent_product_sets(
    spark: SparkSession, source: str, min_baskets: int = 5, min_support: float = 0.002
) -> DataFrame:
    """Return product itemsets of any size that meet both frequency thresholds.

    `min_baskets` is an order count; `min_support` is a fraction of all orders with items.
    """
    return baskets.find_frequent_itemsets(
        Staging(spark, source).order_items, min_baskets, min_support
    )


def menu_reach(spark: SparkSession, source: str, size: int = 10) -> DataFrame:
    """Select a short menu (e.g. for a kiosk) that covers the most customers by past purchases.

    Products are listed in selection order, each with the number of additional customers it covers.
    """
    staging = Staging(spark, source)
    return baskets.select_max_coverage_menu(staging.orders, staging.order_items, size)


def customer_order_sequence(spark: SparkSession, source: str) -> DataFrame:
    """Number each customer's orders oldest first, with days between orders and cumulative spend.

    Unlike the order mart's newest-first numbering, these numbers are stable as new orders arrive.
    """
    return sequence.compute_order_sequence(Staging(spark, source).timed_orders)


def customer_rfm(spark: SparkSession, source: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM), for campaigns.

    A score of 5 ranks above at least 80% of customers. Tied values get the same score.
    """
    return customers.compute_rfm_scores(Staging(spark, source).orders)


def customer_favorites(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's favorite store and product, for personalized offers.

    Stores are ranked by order count and products by units purchased.
    """
    staging = Staging(spark, source)
    return customers.find_favorites(staging.orders, staging.order_items)


def spend_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Rank customers by lifetime spend, with the cumulative share of total spend at each rank.

    This shows how much the chain depends on its top customers. Customers whose spend is fully
    offset by refunds are excluded.
    """
    return customers.rank_by_spend(Staging(spark, source).orders)


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Return retention and spend per customer for each monthly acquisition cohort.

    `value_per_customer` is cumulative, for comparison with customer acquisition cost.
    """
    return retention.compute_cohort_retention(Staging(spark, source).orders)


def time_to_second_order(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the time to second order for each store's new customers.

    `return_probability` is the probability of reordering within `wait_days`. It accounts for
    right-censoring of recent customers, so new and established stores are comparable.
    """
    return retention.estimate_reorder_curves(Staging(spark, source).timed_orders)


def customer_lifecycle(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly counts of new, retained, reactivated and lapsed customers.

    Together they explain the month-over-month change in active customers.
    """
    return retention.count_lifecycle_stages(Staging(spark, source).orders)


def rolling_active_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return exact distinct customer counts for each day and the trailing 7 and 28 days.

    Each customer counts once per window, so these cannot be derived by summing daily counts.
    """
    return retention.count_active_customers(Staging(spark, source).orders)


def duplicate_customer_names(spark: SparkSession, source: str) -> DataFrame:
    """Return possible duplicate accounts whose names are within an edit distance of 1.

    Matching ignores case and whitespace and skips short names such as "Guest". Each matched
    account is listed once, with its match count and one example match.
    """
    return identity.count_fuzzy_name_matches(Staging(spark, source).customers)


def linked_customer_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group linked accounts into connected components, each with its combined spend.

    Every account has a row. `group_id` is the smallest id in its component (its own if unlinked).
    """
    staging = Staging(spark, source)
    links = staging.raw("raw_customer_links")
    return identity.group_linked_accounts(staging.customers, links, staging.orders)


def approx_order_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate monthly order value percentiles in a single scan with minimal shuffle."""
    return sketches.estimate_order_quantiles(Staging(spark, source).orders)


def approx_store_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Estimate customer overlap for each pair of stores, to identify stores that compete."""
    return sketches.estimate_store_overlap(Staging(spark, source).orders)


def approx_distinct_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write a customer sketch per store and month, then estimate all rollups from the sketches.

    The `customer_sketches` table also supports other rollups without rescanning the orders.
    """
    customer_sketches = sketches.build_customer_sketches(Staging(spark, source).orders)
    table = (
        open_warehouse(spark, target)
        .table("customer_sketches")
        .overwrite(customer_sketches)
    )
    return sketches.estimate_distinct_customers(table.read())


def approx_heavy_hitters(
    spark: SparkSession, source: str, min_percent: int = 1
) -> DataFrame:
    """Return the product, order and customer keys that account for a large share of a fact table.

    A new heavy hitter is often a placeholder id or a POS terminal emitting duplicates.
    """
    staging = Staging(spark, source)
    heavy_hitters = {
        f"{table}.{column}": sketches.find_heavy_hitters(
            staging.raw(table), column, min_percent
        )
        for table, column in _FACT_KEYS
    }
    return union_with_label(heavy_hitters, "column_name")


def sample_customers(
    spark: SparkSession, source: str, target: str | None = None, share: float = 0.1
) -> DataFrame:
    """Write a sample of customers with all their orders and items; return row counts per customer.

    Sampled customers keep their full history, so per-customer metrics match the full dataset.
    """
    warehouse = open_warehouse(spark, target)
    sampling.write_customer_sample(Staging(spark, source), warehouse, share)
    return sampling.count_rows_per_customer(Staging(spark, warehouse.location))
