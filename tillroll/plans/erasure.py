"""Erase dormant customers while retaining their sales records."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.concurrency import run_concurrently
from tillroll.functions.dates import timestamp_ntz_literal
from tillroll.models.orders import (
    ORDER_NUMBER,
    find_order_skew,
    with_customer_order_number,
)
from tillroll.operators.frames import union_with_label, union_all
from tillroll.operators.skew import balanced_join
from tillroll.storage.scratch import materialized
from tillroll.storage.tables import StoredTable

# Customer id columns by table.
ID_COLUMNS = {
    "raw_customers": ("id",),
    "raw_customer_links": ("customer_id", "linked_id"),
    "customers": ("customer_id",),
    "orders": ("customer_id",),
    "raw_orders": ("customer",),
    "raw_order_changes": ("customer",),
}
# These tables determine who is dormant. They are erased last so an interrupted job can be rerun.
_ACTIVITY_TABLES = ("raw_orders", "raw_order_changes")
# In these tables the customer id is set to null. In the others the row is deleted.
_SALES_TABLES = ("orders", *_ACTIVITY_TABLES)


class IncompleteErasure(Exception):
    """Raised when folders this job is not allowed to remove still contain erased customer ids."""


def erase_dormant(tables: Mapping[str, StoredTable], cutoff: datetime) -> DataFrame:
    """Erase customers whose latest `ordered_at` across orders and changes is before `cutoff`.

    `tables` holds the tables in `ID_COLUMNS`. Earlier versions written through these objects are
    removed. If other folders still contain an erased id, `IncompleteErasure` lists them after all
    tables are processed. Returns each table's `row_count`, `erased_rows` and `customer_count`.
    """
    spark = tables["raw_orders"].spark
    erased_counts = {}
    activity_df = union_all(
        tables[name].read().select("customer", "ordered_at")
        for name in _ACTIVITY_TABLES
    )
    latest_df = (
        activity_df.dropna()
        .groupBy("customer")
        .agg(F.max("ordered_at").alias("latest"))
    )
    with materialized(
        latest_df.filter(F.col("latest") < timestamp_ntz_literal(cutoff)).drop("latest")
    ) as dormant:
        for table_names in (
            [name for name in ID_COLUMNS if name not in _ACTIVITY_TABLES],
            _ACTIVITY_TABLES,
        ):
            jobs = [
                partial(_erase_from_table, name, tables[name], dormant)
                for name in table_names
            ]
            erased_counts.update(
                zip(table_names, run_concurrently(spark, jobs), strict=True)
            )
        if remaining_folders := [
            path
            for name in ID_COLUMNS
            for path in _find_folders_with_erased_ids(name, tables[name], dormant)
        ]:
            raise IncompleteErasure(
                f"remove these folders to finish the erasure: {' '.join(remaining_folders)}"
            )
    metrics_by_table = {
        name: _compute_erasure_metrics(name, tables[name], count)
        for name, count in erased_counts.items()
    }
    return union_with_label(metrics_by_table, "table_name")


def _with_erasure_flag(name: str, df: DataFrame, dormant: DataFrame) -> DataFrame:
    """Add an `is_erased` flag that is true for rows referencing a dormant customer."""
    flagged_df = df.withColumn("is_erased", F.lit(False))
    for column in ID_COLUMNS[name]:
        lookup_df = dormant.toDF(column).withColumn("hit", F.lit(True))
        flagged_df = balanced_join(flagged_df, lookup_df, column, "left").select(
            *df.columns, F.coalesce("hit", "is_erased").alias("is_erased")
        )
    return flagged_df


def _erase_from_table(name: str, table: StoredTable, dormant: DataFrame) -> int:
    """Rewrite a table if it references dormant customers, and return the affected row count."""
    flagged_df = _with_erasure_flag(name, table.read(), dormant)
    is_retained = ~F.col("is_erased")
    if erased_count := flagged_df.filter("is_erased").count():
        if name in _SALES_TABLES:
            df = flagged_df.withColumns(
                {
                    column: F.when(is_retained, F.col(column))
                    for column in ID_COLUMNS[name]
                }
            )
        else:
            df = flagged_df.filter(is_retained)
        df = df.drop("is_erased")
        if ORDER_NUMBER in df.columns:
            df = with_customer_order_number(df.drop(ORDER_NUMBER), find_order_skew(df))
        table.overwrite(df)
    table.discard_own_leftovers()
    return erased_count


def _find_folders_with_erased_ids(
    name: str, table: StoredTable, dormant: DataFrame
) -> list[str]:
    reader = table.spark.read.schema(table.read().schema)
    return [
        folder
        for folder in table.unused_folders()
        if not _with_erasure_flag(name, reader.parquet(folder), dormant)
        .filter("is_erased")
        .isEmpty()
    ]


def _compute_erasure_metrics(
    name: str, table: StoredTable, erased_count: int
) -> DataFrame:
    ids_df = table.read().select(
        F.posexplode(F.array(*ID_COLUMNS[name])).alias("end", "customer")
    )
    return ids_df.agg(
        F.count_if(F.col("end") == 0).alias("row_count"),
        F.lit(erased_count).cast("bigint").alias("erased_rows"),
        F.count_distinct("customer").alias("customer_count"),
    )
