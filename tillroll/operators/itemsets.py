"""Co-occurrence counting and frequent itemset mining.

The input is a table of *weighted itemsets*: `items`, a sorted array of distinct values, and
`weight`, its occurrence count. Itemset size is bounded by the item catalogue, regardless of the
number of source rows. Combinations are aggregated map-side, so each task shuffles one count per
combination rather than every combination of every itemset.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.frames import union_all
from tillroll.operators.skew import balanced_join
from tillroll.storage.scratch import materialize


def collect_itemsets(
    df: DataFrame, group_col: str, item_col: str, min_count: int = 1
) -> DataFrame:
    """Collect the sorted, distinct, non-null `items` for each non-null group key.

    Items with fewer than `min_count` rows cannot appear in that many itemsets, and are pruned so
    that rare values do not inflate them. Their groups are kept, even if the itemset is empty.
    """
    group_items = df.select(group_col, item_col).dropna()
    if min_count > 1:
        frequent_items = materialize(
            group_items.groupBy(item_col).count().filter(F.col("count") >= min_count)
        )
        group_items = balanced_join(
            group_items, frequent_items, item_col, "left"
        ).withColumn(item_col, F.when(F.col("count").isNotNull(), F.col(item_col)))
    return group_items.groupBy(group_col).agg(
        F.sort_array(F.collect_set(item_col)).alias("items")
    )


def build_weighted_itemsets(
    df: DataFrame, group_col: str, item_col: str, min_count: int = 1
) -> DataFrame:
    """Materialize the distinct itemsets, weighted by the number of groups that have each."""
    itemsets = collect_itemsets(df, group_col, item_col, min_count)
    return materialize(itemsets.groupBy("items").agg(F.count("*").alias("weight")))


def total_weight(itemsets: DataFrame) -> int:
    """Return the total number of itemset occurrences."""
    return itemsets.agg(F.sum("weight")).first()[0] or 0


def item_weights(itemsets: DataFrame) -> DataFrame:
    """Sum the `weight` of the itemsets containing each `item`."""
    exploded_df = itemsets.select(F.explode("items").alias("item"), "weight")
    return exploded_df.groupBy("item").agg(F.sum("weight").alias("weight"))


def pair_weights(itemsets: DataFrame) -> DataFrame:
    """Sum the `weight` of the itemsets containing each co-occurring pair, with `a` < `b`."""
    suffix = F.slice("items", F.col("position") + 2, F.size("items"))
    return (
        itemsets.select("*", F.posexplode("items").alias("position", "a"))
        .select("a", F.explode(suffix).alias("b"), "weight")
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("weight"))
    )


def frequent_combinations(itemsets: DataFrame, min_weight: int) -> DataFrame:
    """Return all sorted combinations of `items`, of any size, with `weight` >= `min_weight`.

    Each iteration extends the frequent combinations by one frequent item, reading only the
    previous iteration's materialized output. Unlike an FP-tree, this keeps no in-memory state that
    grows with the number of itemsets.
    """
    # Safe to collect: the result is bounded by the size of the item catalogue.
    frequent_items = [
        row.item
        for row in item_weights(itemsets)
        .filter(F.col("weight") >= min_weight)
        .collect()
    ]
    remaining_items = F.filter("items", lambda item: item.isin(frequent_items))
    prefixes = itemsets.select(
        F.array().alias("chosen"), remaining_items.alias("rest"), "weight"
    )
    levels = []
    while True:
        candidates = _extend_itemsets(prefixes)
        support_counts = candidates.groupBy("chosen").agg(
            F.sum("weight").alias("weight")
        )
        levels.append(materialize(support_counts.filter(F.col("weight") >= min_weight)))
        if levels[-1].isEmpty():
            return union_all(levels).withColumnRenamed("chosen", "items")
        extendable_df = candidates.filter(F.size("rest") > 0)
        prefixes = materialize(extendable_df.join(levels[-1], "chosen", "left_semi"))


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    """Emit a row per item in `rest`, appending it to `chosen` and leaving later items in `rest`."""
    return prefixes.select("*", F.posexplode("rest").alias("position", "item")).select(
        F.concat("chosen", F.array("item")).alias("chosen"),
        F.slice("rest", F.col("position") + 2, F.size("rest")).alias("rest"),
        "weight",
    )
