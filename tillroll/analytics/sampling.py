"""Development samples of the raw data: a subset of customers with all their orders and items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.models.staging import Staging
from tillroll.operators.skew import balanced_join, find_hot_keys
from tillroll.storage.tables import Warehouse


def write_customer_sample(
    staging: Staging, warehouse: Warehouse, fraction: float, seed: int = 0
) -> None:
    """Write the raw customer, order and item rows for a sampled fraction of customers.

    Sampling depends only on a hash of the customer id, so it is deterministic and orders can be
    filtered during the scan, before any join.
    """

    def is_sampled(id_col: str) -> Column:
        normalized_hash = F.xxhash64(id_col, F.lit(seed)) / 2.0**64 + 0.5
        return F.col(id_col).isNotNull() & (normalized_hash < fraction)

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return (
            warehouse.table(name)
            .overwrite(df.select(*staging.raw(name).columns))
            .read()
        )

    def filter_by_parent(
        df: DataFrame, foreign_key: str, parent_df: DataFrame
    ) -> DataFrame:
        return balanced_join(
            df,
            parent_df.select(F.col("id").alias(foreign_key)),
            foreign_key,
            "left_semi",
        )

    customers = write_table(
        "raw_customers", staging.raw("raw_customers").filter(is_sampled("id"))
    )
    candidate_orders = staging.raw("raw_orders").filter(is_sampled("customer"))
    orders = write_table(
        "raw_orders", filter_by_parent(candidate_orders, "customer", customers)
    )
    write_table(
        "raw_items", filter_by_parent(staging.raw("raw_items"), "order_id", orders)
    )


def count_rows_per_customer(sample: Staging) -> DataFrame:
    """Count the order rows and item rows for each customer in a sample."""
    item_counts = sample.order_items.groupBy("order_id").agg(
        F.count("*").alias("item_rows")
    )
    order_counts = sample.orders.groupBy("order_id", "customer_id").agg(
        F.count("*").alias("order_rows")
    )
    hot_order_ids = find_hot_keys(sample.orders, "order_id")
    totals = (
        balanced_join(order_counts, item_counts, "order_id", "left", hot_order_ids)
        .groupBy("customer_id")
        .agg(
            F.sum("order_rows").alias("order_rows"),
            F.sum("item_rows").alias("item_rows"),
        )
    )
    customer_ids = sample.customers.select("customer_id").distinct()
    return customer_ids.join(totals, "customer_id", "left").fillna(0)
