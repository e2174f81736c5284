"""Substitute recommendations for out-of-stock products.

A substitute has the same product type, overlapping buyers and a similar price, but is rarely
bought in the same basket as the original product.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import coalesce_zero
from tillroll.functions.money import ratio
from tillroll.models.order_items import select_sold_items
from tillroll.operators import itemsets
from tillroll.operators.graphs import symmetrize_edges
from tillroll.operators.skew import balanced_join

# Additive smoothing of the observed and expected counts shrinks lift toward 1 when support is low.
_SMOOTHING = 10


def find_substitutes(
    orders: DataFrame, items: DataFrame, products: DataFrame, top_k: int = 3
) -> DataFrame:
    """Return the `top_k` substitutes for each menu product, with supporting metrics.

    `buyer_lift` and `basket_lift` are the ratios of observed to expected co-occurrence by buyer and
    by basket. `score` is the buyer lift, penalized when the basket lift exceeds it (indicating a
    complementary product) and when the prices differ.
    """
    menu_items = balanced_join(items, products, "product_id", "left_semi")
    purchases = select_sold_items(menu_items, orders, "customer_id")
    customer_itemsets = itemsets.build_weighted_itemsets(
        purchases, "customer_id", "product_id"
    )
    pairs = _with_basket_lift(itemsets.pair_weights(customer_itemsets), menu_items)
    menu = products.groupBy("product_id").agg(
        F.min("product_type"), F.min("product_price")
    )
    candidates = (
        symmetrize_edges(pairs)
        .toDF("product_id", "substitute_id", "shared_buyers", "basket_lift")
        .join(menu.toDF("product_id", "product_type", "price"), "product_id")
        .join(menu.toDF("substitute_id", "other_type", "other_price"), "substitute_id")
        .filter(F.col("product_type").eqNullSafe(F.col("other_type")))
    )

    product_total, substitute_total, type_total = (
        F.sum("shared_buyers").over(Window.partitionBy(column))
        for column in ("product_id", "substitute_id", "product_type")
    )
    complement_penalty = F.least(F.col("buyer_lift") / F.col("basket_lift"), F.lit(1.0))
    price_distance = F.abs(F.ln(ratio("other_price", "price")))
    price_similarity = F.coalesce(F.exp(-price_distance / 2), F.lit(1.0))
    rank_window = Window.partitionBy("product_id").orderBy(
        F.desc("score"), "substitute_id"
    )
    metric_columns = ["shared_buyers", "buyer_lift", "basket_lift"]
    return (
        candidates.withColumn(
            "buyer_lift",
            _smoothed_lift(
                F.col("shared_buyers"), product_total / type_total * substitute_total
            ),
        )
        .withColumn(
            "score", F.col("buyer_lift") * complement_penalty * price_similarity
        )
        .withColumn("pick_rank", F.row_number().over(rank_window))
        .filter(F.col("pick_rank") <= top_k)
        .select("product_id", "pick_rank", "substitute_id", "score", *metric_columns)
    )


def _with_basket_lift(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Add `basket_lift` for products `a` and `b`, including pairs that never share a basket."""
    baskets = itemsets.build_weighted_itemsets(items, "order_id", "product_id")
    item_counts = itemsets.item_weights(baskets)
    expected_count = F.col("with_a") / itemsets.total_weight(baskets) * F.col("with_b")
    return (
        pairs.join(
            itemsets.pair_weights(baskets).toDF("a", "b", "with_both"),
            ["a", "b"],
            "left",
        )
        .join(item_counts.toDF("a", "with_a"), "a")
        .join(item_counts.toDF("b", "with_b"), "b")
        .select(
            *pairs.columns,
            _smoothed_lift(coalesce_zero("with_both"), expected_count).alias(
                "basket_lift"
            )
        )
    )


def _smoothed_lift(observed: Column, expected: Column) -> Column:
    return (observed + _SMOOTHING) / (expected + _SMOOTHING)
