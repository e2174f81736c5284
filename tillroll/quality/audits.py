"""Financial audits of orders and items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import coalesce_zero
from tillroll.functions.dates import month_of
from tillroll.functions.money import (
    DOLLAR_TOTAL,
    DOLLARS,
    cents_sum_or_zero,
    dollar_sum,
    dollar_sum_or_zero,
    cents_to_wide_dollars,
)
from tillroll.functions.text import normalize_name
from tillroll.models.order_items import with_product_columns
from tillroll.operators.skew import balanced_join
from tillroll.quality.checks import orphan_rows


def find_tax_mismatches(orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Return orders whose tax differs from subtotal times the store's rate, rounded to the cent.

    For duplicate stores, the highest rate between 0 and 1 is used. Orders with no rate, subtotal
    or tax cannot be audited and are excluded.
    """
    rates = (
        locations.filter(F.col("tax_rate").between(0, 1))
        .groupBy("location_id")
        .agg(F.max("tax_rate").cast("decimal(5,4)").alias("rate"))
    )
    amounts = orders.select("order_id", "location_id", "subtotal", "tax_paid")
    expected_tax = F.round(F.col("subtotal") * F.col("rate"), 2).cast(DOLLARS)
    return (
        balanced_join(amounts, rates, "location_id")
        .select(
            "order_id", "location_id", "tax_paid", expected_tax.alias("expected_tax")
        )
        .filter(F.col("tax_paid") != F.col("expected_tax"))
        .withColumn(
            "difference", (F.col("tax_paid") - F.col("expected_tax")).cast(DOLLARS)
        )
    )


def reconcile_revenue(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Reconcile booked order subtotals against item list prices, by month and match status.

    Orders and items are unioned and grouped by order id. This replaces a full outer join with a
    single shuffle, and partially aggregates very large orders before that shuffle.
    """
    prices = products.groupBy("product_id").agg(
        dollar_sum("product_price").alias("listed")
    )
    priced_items = with_product_columns(
        items.select("order_id", "product_id"), prices, "listed"
    )
    subtotals = orders.select(
        "order_id",
        "order_date",
        cents_to_wide_dollars("subtotal_cents").alias("booked"),
    )
    combined_df = subtotals.withColumn("is_order", F.lit(True)).unionByName(
        priced_items.withColumn("is_order", F.lit(False)), allowMissingColumns=True
    )
    status = (
        F.when(~F.bool_or("is_order"), "no_order")
        .when(F.bool_and("is_order"), "no_items")
        .when(
            coalesce_zero(F.sum("booked")) == coalesce_zero(F.sum("listed")), "matched"
        )
        .otherwise("differs")
    )
    totals = [
        dollar_sum_or_zero(column).alias(column) for column in ("booked", "listed")
    ]
    return (
        combined_df.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            month_of(F.min("order_date")).alias("order_month"),
            status.alias("status"),
            *totals
        )
        .groupBy("order_month", "status")
        .agg(F.count("*").alias("order_count"), *totals)
    )


def compute_restatements(old_orders: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Compute the net change in each store's monthly totals when staged orders are replaced.

    An order that moves between months affects both. Months with no net change are excluded.
    """
    is_written = F.col("is_written")
    combined_df = new_orders.withColumn("is_written", F.lit(True)).unionByName(
        old_orders.withColumn("is_written", F.lit(False))
    )

    def compute_net_change(cents_column: str) -> Column:
        added = cents_sum_or_zero(F.when(is_written, F.col(cents_column)))
        removed = cents_sum_or_zero(F.when(~is_written, F.col(cents_column)))
        return (added - removed).cast(DOLLAR_TOTAL)

    return (
        combined_df.groupBy("location_id", month_of("order_date").alias("order_month"))
        .agg(
            (F.count_if(is_written) - F.count_if(~is_written)).alias("order_change"),
            compute_net_change("subtotal_cents").alias("revenue_change"),
            compute_net_change("tax_paid_cents").alias("tax_change"),
        )
        .filter("order_change != 0 OR revenue_change != 0 OR tax_change != 0")
    )


def find_unknown_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return sold product ids that are missing from `products` and so unpriced in the marts.

    If exactly one product matches after normalizing case and whitespace, it is reported as
    `likely_product_id`, and `missed_revenue` is the units sold times its lowest list price.
    """
    normalized_id = normalize_name("product_id").alias("spelling")
    unambiguous_products = (
        products.groupBy(normalized_id)
        .agg(
            F.count_distinct("product_id").alias("products"),
            F.min("product_id").alias("likely_product_id"),
            F.min("product_price").alias("price"),
        )
        .filter(F.col("products") == 1)
    )
    units_sold = items.groupBy("product_id").agg(F.count("*").alias("units"))
    missed_revenue = (F.col("units") * F.col("price")).cast(DOLLAR_TOTAL)
    return (
        orphan_rows(units_sold, "product_id", products, "product_id")
        .select("*", normalized_id)
        .join(unambiguous_products, "spelling", "left")
        .select(
            "product_id",
            "units",
            "likely_product_id",
            missed_revenue.alias("missed_revenue"),
        )
    )
