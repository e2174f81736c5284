"""Validation and deduplication of raw rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.skew import balanced_join, find_hot_keys
from tillroll.operators.versions import greatest_per_key
from tillroll.sources.schemas import ORDER_COLUMNS, SHOP_KEYS

# Errors detectable one row at a time, so streaming jobs can check them too.
ROW_ERROR_FLAGS = ("null_id", "unknown_customer", "bad_total")
ORDER_ERROR_FLAGS = ("null_id", "repeated_id", "unknown_customer", "bad_total")

# For duplicate order ids, the row that sorts highest by these columns is kept.
_DEDUP_SORT_COLUMNS = (
    "ordered_at",
    "order_total",
    "subtotal",
    "tax_paid",
    "customer",
    "store_id",
)


def with_row_error_flags(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Add a non-null boolean column for each flag in `ROW_ERROR_FLAGS`."""
    customer_ids = raw_customers.select(
        F.col("id").alias("customer"), F.lit(True).alias("_known")
    )
    # Cast to decimal so that adding two extreme amounts cannot overflow.
    expected_total = F.col("subtotal").cast("decimal(20,0)") + F.col("tax_paid")
    return (
        balanced_join(raw_orders, customer_ids.distinct(), "customer", "left")
        .withColumn("null_id", F.isnull("id"))
        .withColumn(
            "unknown_customer", F.col("customer").isNotNull() & F.isnull("_known")
        )
        .withColumn(
            "bad_total", (F.col("order_total") != expected_total).eqNullSafe(True)
        )
        .select(*raw_orders.columns, *ROW_ERROR_FLAGS)
    )


def format_failure_reasons(error_flags: Sequence[str]) -> Column:
    """Return the comma-separated names of the flags that are set, or null if none are."""
    names = F.concat_ws(",", *[F.when(F.col(flag), flag) for flag in error_flags])
    return F.nullif(names, F.lit("")).alias("reasons")


def with_failure_reasons(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Add a `reasons` column listing the `ORDER_ERROR_FLAGS` that apply to each raw order."""
    duplicate_ids = (
        raw_orders.groupBy("id")
        .agg((F.count("*") > 1).alias("repeated_id"))
        .filter("repeated_id")
    )
    flagged_df = with_row_error_flags(raw_orders, raw_customers)
    joined_df = balanced_join(
        flagged_df, duplicate_ids, "id", "left", find_hot_keys(raw_orders, "id")
    )
    return joined_df.select(
        *raw_orders.columns, format_failure_reasons(ORDER_ERROR_FLAGS)
    )


def deduplicate_by_key(table_name: str, df: DataFrame) -> DataFrame:
    """Keep one whole row per key of a raw table. Null keys cannot be compared, so those rows stay.

    For conflicting orders, the latest row is kept. Other tables have no recency column, so the row
    that sorts highest, column by column, is kept.
    """
    key_columns = SHOP_KEYS[table_name]
    has_null_key = F.expr(" OR ".join(f"{column} IS NULL" for column in key_columns))
    sort_columns = _DEDUP_SORT_COLUMNS if table_name == "raw_orders" else ()
    deduplicated_df = greatest_per_key(
        df.filter(~has_null_key), key_columns, sort_columns
    )
    return deduplicated_df.unionByName(df.filter(has_null_key))


def deduplicate_orders_with_counts(raw_orders: DataFrame) -> DataFrame:
    """Return the latest row per non-null order id, with its row and distinct version counts."""
    versions = (
        raw_orders.filter(F.col("id").isNotNull()).groupBy(*ORDER_COLUMNS).count()
    )
    return (
        versions.groupBy("id")
        .agg(
            F.max(F.struct(*_DEDUP_SORT_COLUMNS)).alias("kept"),
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_versions"),
        )
        .select("id", "kept.*", "n_rows", "n_versions")
        .select(*ORDER_COLUMNS, "n_rows", "n_versions")
    )
