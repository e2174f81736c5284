"""Market basket analysis. A basket is the set of distinct products for one order ID."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.models.order_items import select_sold_items
from tillroll.operators import itemsets
from tillroll.operators.frames import create_small_dataframe
from tillroll.operators.graphs import page_rank
from tillroll.storage.scratch import materialize


def compute_product_pairs(items: DataFrame, min_baskets: int) -> DataFrame:
    """Compute co-occurrence counts, confidence (a -> b) and lift for product pairs."""
    baskets = _build_weighted_baskets(items, min_baskets)
    product_counts = itemsets.item_weights(baskets)
    pair_counts = itemsets.pair_weights(baskets).toDF(
        "product_a", "product_b", "pair_count"
    )
    confidence = F.col("pair_count") / F.col("count_a")
    return (
        pair_counts.filter(F.col("pair_count") >= min_baskets)
        .join(product_counts.toDF("product_a", "count_a"), "product_a")
        .join(product_counts.toDF("product_b", "count_b"), "product_b")
        .select(
            *pair_counts.columns,
            "count_a",
            "count_b",
            confidence.alias("confidence"),
            (confidence * itemsets.total_weight(baskets) / F.col("count_b")).alias(
                "lift"
            ),
        )
    )


def compute_pagerank(items: DataFrame) -> DataFrame:
    """Compute PageRank on the product co-occurrence graph, weighted by shared basket count."""
    edges = materialize(itemsets.pair_weights(_build_weighted_baskets(items)))
    return page_rank(edges).withColumnRenamed("node", "product_id")


def find_frequent_itemsets(
    items: DataFrame, min_baskets: int, min_support: float
) -> DataFrame:
    """Find itemsets of two or more products that meet both `min_baskets` and `min_support`."""
    baskets = _build_weighted_baskets(items, min_baskets)
    total_baskets = itemsets.total_weight(baskets)
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * total_baskets))
    return (
        itemsets.frequent_combinations(baskets, min_count)
        .filter(F.size("items") > 1)
        .select(
            F.col("items").alias("products"),
            F.size("items").alias("set_size"),
            F.col("weight").alias("basket_count"),
            (F.col("weight") / total_baskets).alias("support"),
        )
    )


def select_max_coverage_menu(
    orders: DataFrame, items: DataFrame, menu_size: int
) -> DataFrame:
    """Greedily build a menu by repeatedly adding the product with the most uncovered customers.

    Each iteration scans the distinct purchase histories once and collects only the top product.
    """
    purchases = select_sold_items(items, orders, "customer_id")
    uncovered = itemsets.build_weighted_itemsets(purchases, "customer_id", "product_id")
    selections, covered_count = [], 0
    for pick_number in range(1, menu_size + 1):
        top_product = (
            itemsets.item_weights(uncovered).orderBy(F.desc("weight"), "item").first()
        )
        if top_product is None:
            break
        covered_count += top_product.weight
        selections.append(
            (pick_number, top_product.item, top_product.weight, covered_count)
        )
        uncovered = uncovered.filter(~F.array_contains("items", top_product.item))
    schema = "pick_number int, product_id string, added_customers bigint, reached_customers bigint"
    return create_small_dataframe(orders.sparkSession, selections, schema)


def _build_weighted_baskets(items: DataFrame, min_units: int = 1) -> DataFrame:
    return itemsets.build_weighted_itemsets(items, "order_id", "product_id", min_units)
