"""Approximate aggregations that use fixed-size sketches to avoid shuffling every row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import coalesce_zero
from tillroll.functions.dates import month_of
from tillroll.functions.money import cents_to_dollars
from tillroll.storage.scratch import materialize

# 2^14 registers take 16 KB and have a standard error of 0.8%.
_HLL_SIZE_LOG2 = 14
# 2^16 hashes take 512 KB; union and intersection error is at most 0.4% of the union size.
_THETA_SIZE_LOG2 = 16
# Approximate quantiles have a relative rank error of at most 1/2000.
_QUANTILE_ACCURACY = 2_000
# Number of buckets per store in the first stage of the two-stage theta sketch merge.
_MERGE_BUCKETS = 256
_STORE_GROUPS = 8


def build_customer_sketches(orders: DataFrame) -> DataFrame:
    """Build a HyperLogLog customer sketch and an order count for each store and month."""
    return (
        orders.dropna(subset=["customer_id", "location_id", "order_date"])
        .groupBy("location_id", month_of("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("order_count"),
            F.hll_sketch_agg(_customer_hash(), _HLL_SIZE_LOG2).alias("customers"),
        )
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per store and month, per store, per month and overall.

    A null key marks a rolled-up dimension.
    """
    agg_exprs = [
        coalesce_zero(F.sum("order_count")).alias("order_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customer_estimate"),
    ]
    keys = ["location_id", "order_month"]
    subtotals = sketches.groupingSets([keys, keys[:1], keys[1:]], *keys).agg(*agg_exprs)
    # Unlike an empty grouping set, a global aggregate returns a grand total even for empty input.
    return subtotals.unionByName(sketches.agg(*agg_exprs), allowMissingColumns=True)


def estimate_order_quantiles(
    orders: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate monthly percentiles of order totals, without interpolation."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx("order_total_cents", fractions, _QUANTILE_ACCURACY)
    return (
        orders.dropna(subset=["order_date", "order_total_cents"])
        .groupBy(month_of("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("order_count"),
            *[
                cents_to_dollars(quantiles[i]).alias(f"p{p}")
                for i, p in enumerate(percentiles)
            ],
        )
    )


def find_heavy_hitters(df: DataFrame, column: str, min_percent: int) -> DataFrame:
    """Find and count the values that make up at least `min_percent` of a column's non-null rows.

    The first pass finds candidates using a fixed number of counters, with no false negatives. The
    second pass counts only those candidates, so the returned counts are exact.
    """
    values = df.select(F.col(column).alias("value")).dropna()
    frequent_items = values.freqItems(["value"], support=min_percent / 200)
    # There are at most 200 / min_percent candidates, so they are safe to broadcast.
    candidates = F.broadcast(
        frequent_items.select(F.explode("value_freqItems").alias("key_value"))
    )
    counts = (
        values.join(candidates, F.col("value") == F.col("key_value"), "left")
        .groupBy("key_value")
        .agg(F.count("*").alias("row_estimate"))
    )
    is_heavy_hitter = F.col("row_estimate") * 100 >= F.col("total_rows") * min_percent
    return (
        counts.agg(
            F.collect_list(F.struct("key_value", "row_estimate")).alias("counts"),
            F.sum("row_estimate").alias("total_rows"),
        )
        .select(F.inline("counts"), "total_rows")
        .filter(F.col("key_value").isNotNull() & is_heavy_hitter)
    )


def estimate_store_overlap(orders: DataFrame) -> DataFrame:
    """Estimate the size of the customer intersection and union for each pair of stores.

    Customers are first aggregated into theta sketches, so the self-join pairs one row per store.
    """
    merge_bucket = F.pmod(F.spark_partition_id(), _MERGE_BUCKETS)
    store_sketches = materialize(
        orders.dropna(subset=["customer_id", "location_id"])
        .withColumn("lane", merge_bucket)
        .groupBy("location_id", "lane")
        .agg(F.theta_sketch_agg(_customer_hash(), _THETA_SIZE_LOG2).alias("customers"))
        .groupBy("location_id")
        .agg(F.theta_union_agg("customers", _THETA_SIZE_LOG2).alias("customers"))
    )
    # Salt the right side and replicate the left to distribute the store pairs across tasks.
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(_STORE_GROUPS - 1)))
    salt = F.pmod(F.hash("location_b"), _STORE_GROUPS)
    left = store_sketches.toDF("location_a", "a").withColumn("group", all_salts)
    right = store_sketches.toDF("location_b", "b").withColumn("group", salt)

    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", _THETA_SIZE_LOG2))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return (
        left.repartitionById(_STORE_GROUPS, "group")
        .join(right, "group")
        .filter(F.col("location_a") < F.col("location_b"))
        .select(
            "location_a",
            "location_b",
            F.least(intersection_size, union_size).alias("shared_estimate"),
            union_size.alias("union_estimate"),
        )
    )


def _customer_hash() -> Column:
    """Hash `customer_id` so that empty-string ids, which sketches ignore, are still counted."""
    return F.xxhash64("customer_id")
