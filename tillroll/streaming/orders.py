"""Streaming jobs for orders and their change data capture (CDC) events."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillroll.functions.dates import day_of, hour_of
from tillroll.functions.money import cents_sum_or_zero
from tillroll.models.staging import stage_orders, stage_timed_orders
from tillroll.operators.skew import balanced_join
from tillroll.plans.changes import apply_winners, get_latest_changes
from tillroll.quality.cleaning import (
    ROW_ERROR_FLAGS,
    format_failure_reasons,
    with_row_error_flags,
)
from tillroll.storage.scratch import materialized
from tillroll.storage.tables import CommitMetadata, StoredTable
from tillroll.streaming import sinks


def stage_order_stream(raw_orders: DataFrame, folder: str) -> DataStreamWriter:
    """Stage incoming orders and append them to a Parquet folder."""
    return sinks.write_to_files(stage_orders(raw_orders), folder)


def aggregate_hourly_sales(
    raw_orders: DataFrame, table: StoredTable
) -> DataStreamWriter:
    """Maintain order count and revenue per store and clock hour, including late-arriving orders."""
    totals = (
        stage_timed_orders(raw_orders)
        .filter(F.col("ordered_at").isNotNull())
        .groupBy("location_id", hour_of("ordered_at").alias("hour_start"))
        .agg(
            F.count("*").alias("order_count"),
            cents_sum_or_zero("order_total_cents").alias("takings"),
        )
    )
    return sinks.upsert_to_table(totals, table, "location_id", "hour_start")


def apply_changes(changes: DataFrame, orders_table: StoredTable) -> DataStreamWriter:
    """Apply a CDC stream to the orders table, tolerating out-of-order and duplicate events.

    The state holds the latest change for each id, including deletes, so a stale event can neither
    overwrite a newer row nor restore a deleted order.
    """
    return sinks.write_to_table(
        get_latest_changes(changes), orders_table, partial(apply_winners, orders_table)
    )


def monitor_quality(
    raw_orders: DataFrame,
    raw_customers: DataFrame,
    counts_table: StoredTable,
    quarantine_table: StoredTable,
) -> DataStreamWriter:
    """Quarantine invalid orders with failure reasons, and count rows and errors per order date."""

    def commit_batch(batch: DataFrame, metadata: CommitMetadata) -> None:
        # Shuffle only the customers referenced by this batch, regardless of the table's size.
        batch_customers = balanced_join(
            raw_customers, batch.select("customer").toDF("id"), "id", "left_semi"
        )
        flagged = with_row_error_flags(batch, batch_customers).select(
            "*", format_failure_reasons(ROW_ERROR_FLAGS)
        )
        with materialized(flagged.dropna(subset="reasons")) as invalid_rows:
            if not sinks.is_batch_committed(quarantine_table, metadata):
                quarantine_table.append(invalid_rows.drop(*ROW_ERROR_FLAGS), metadata)
            counts = sinks.union_with_stored_rows(
                _compute_fault_increments(batch, invalid_rows),
                counts_table,
                "order_date",
            )
            sum_exprs = [
                F.sum(column).alias(column)
                for column in counts.drop("order_date").columns
            ]
            counts_table.upsert(
                counts.groupBy("order_date").agg(*sum_exprs), ["order_date"], metadata
            )

    return sinks.write_to_table(raw_orders, counts_table, commit_batch)


def _compute_fault_increments(batch: DataFrame, invalid_rows: DataFrame) -> DataFrame:
    """Return a batch's per-row increments to the daily row and error counts."""
    order_date = day_of("ordered_at").alias("order_date")
    error_columns = [
        F.col(flag).cast("int").alias(f"{flag}s") for flag in ROW_ERROR_FLAGS
    ]
    row_increments = batch.select(order_date, F.lit(1).alias("row_count"))
    error_increments = invalid_rows.select(
        order_date, *error_columns, F.lit(1).alias("faulty_rows")
    )
    return row_increments.unionByName(
        error_increments, allowMissingColumns=True
    ).fillna(0)
