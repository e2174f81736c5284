"""Copy the raw tables, with items and orders bucketed by order id.

Joining items with orders is the largest shuffle in the build and in most reports. Bucketing both
tables on the join key incurs that shuffle once at write time, so jobs that read the copy avoid it.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.concurrency import run_concurrently
from tillroll.operators.frames import estimated_bytes
from tillroll.operators.skew import find_hot_keys, fits_broadcast
from tillroll.sources.raw import CATALOG_PREFIX, list_raw_tables, read_raw

ORDER_ID_COLUMNS = {"raw_orders": "id", "raw_items": "order_id"}
_BYTES_PER_BUCKET = 16 * 2**20
# Also caps the bucket count when Spark has no size estimate for a source.
_MAX_BUCKETS = 4_096


def choose_order_bucket_count(
    raw_items: DataFrame, raw_orders: DataFrame
) -> int | None:
    """Choose the number of order id buckets, rounded up to a power of two so it rarely changes.

    Return None if the orders are small enough to broadcast, or if a hot key would skew a bucket.
    """
    if fits_broadcast(raw_orders):
        return None
    if find_hot_keys(raw_items, "order_id") or find_hot_keys(raw_orders, "id"):
        return None
    cores = raw_items.sparkSession.sparkContext.defaultParallelism
    min_buckets = max(
        cores, max(map(estimated_bytes, (raw_items, raw_orders))) // _BYTES_PER_BUCKET
    )
    return min(2 ** (min_buckets - 1).bit_length(), _MAX_BUCKETS)


def copy_to_bucketed_tables(
    spark: SparkSession, source: str, database: str, buckets: int
) -> str:
    """Copy a source to new tables in a catalog database and return the copy's source identifier."""
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])

    def copy_table(name: str) -> None:
        df = read_raw(spark, source, name)
        writer = df.write
        if key := ORDER_ID_COLUMNS.get(name):
            # Write one file per bucket, or several if a hot key makes it too large for one task.
            writer = (
                df.hint("rebalance", buckets, key)
                .write.bucketBy(buckets, key)
                .sortBy(key)
            )
        writer.saveAsTable(f"{database}.{name}", format="parquet")

    run_concurrently(
        spark, [partial(copy_table, name) for name in list_raw_tables(spark, source)]
    )
    return f"{CATALOG_PREFIX}{database}"
