"""Streaming jobs that compute customer lifetime metrics and visits from orders."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillroll.functions.dates import day_of, seconds_between, timestamp_ntz_literal
from tillroll.functions.labels import customer_type
from tillroll.functions.money import cents_sum, dollar_sum_or_zero
from tillroll.models.staging import stage_orders, stage_timed_orders
from tillroll.storage.scratch import materialized
from tillroll.storage.tables import CommitMetadata, StoredTable
from tillroll.streaming import sinks
from tillroll.streaming.copies import preaggregate_duplicates

VISIT_GAP = timedelta(minutes=30)

_VISIT_KEY_COLUMNS = ("customer_id", "location_id")


def track_lifetime_value(raw_orders: DataFrame, table: StoredTable) -> DataStreamWriter:
    """Maintain each customer's distinct order count, first and last order dates, spend and type.

    Order IDs are stored as separate state rows rather than as a set per customer. This spreads the
    skewed walk-in account across all tasks and keeps each state row a fixed size. Duplicate order
    IDs are pre-aggregated before the deduplication shuffle.
    """
    orders_df = stage_orders(raw_orders).filter(F.col("customer_id").isNotNull())
    order_ids_df = preaggregate_duplicates(
        orders_df.select("customer_id", "order_id").dropna()
    )
    distinct_ids_df = order_ids_df.drop("copies").dropDuplicates()
    lifetime_metrics_df = (
        orders_df.select("customer_id", "order_date", "order_total_cents")
        .unionByName(distinct_ids_df, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            F.count("order_id").alias("count_lifetime_orders"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            cents_sum("order_total_cents").alias("lifetime_spend"),
        )
        .withColumn("customer_type", customer_type("count_lifetime_orders"))
    )
    return sinks.upsert_to_table(lifetime_metrics_df, table, "customer_id")


def sessionize_visits(
    raw_orders: DataFrame, table: StoredTable, gap: timedelta = VISIT_GAP
) -> DataStreamWriter:
    """Sessionize orders into visits per customer and store, split by inactivity longer than `gap`.

    Spark's session windows emit a visit only once a watermark has closed it. Here the target table
    holds the state instead, so a late order can still extend a visit or merge two. Each visit has
    an `end_date`, because Parquet predicate pushdown supports dates but not TIMESTAMP_NTZ.
    """

    def upsert_batch(batch_df: DataFrame, notes: CommitMetadata) -> None:
        with materialized(
            _aggregate_partial_visits(batch_df, gap)
        ) as partial_visits_df:
            existing_df = table.read() if table.exists() else partial_visits_df.limit(0)
            adjacent_df = _find_adjacent_visits(existing_df, partial_visits_df, gap)
            visits_df = _merge_partial_visits(
                partial_visits_df.unionByName(adjacent_df), gap
            )
            table.replace_keys(
                adjacent_df.select(*_VISIT_KEY_COLUMNS, "visit_start"), visits_df, notes
            )

    orders_df = stage_timed_orders(raw_orders).select(
        *_VISIT_KEY_COLUMNS, "ordered_at", "order_total_cents"
    )
    return sinks.write_to_table(
        orders_df.dropna(subset=[*_VISIT_KEY_COLUMNS, "ordered_at"]),
        table,
        upsert_batch,
    )


def _aggregate_partial_visits(orders_df: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate orders into tumbling windows of length `gap`, which never span two visits.

    This leaves at most one row per customer, store and window, regardless of order volume.
    """
    window_index = F.floor(
        seconds_between(timestamp_ntz_literal(datetime.min), "ordered_at")
        / gap.total_seconds()
    )
    return (
        orders_df.groupBy(*_VISIT_KEY_COLUMNS, window_index.alias("slot"))
        .agg(
            F.min("ordered_at").alias("visit_start"),
            F.max("ordered_at").alias("visit_end"),
            F.count("*").alias("order_count"),
            cents_sum("order_total_cents").alias("spend"),
        )
        .drop("slot")
        .withColumn("end_date", day_of("visit_end"))
    )


def _find_adjacent_visits(
    visits_df: DataFrame, partial_visits_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the stored visits that may merge with new partial visits. Only these are rewritten."""
    bounds_df = partial_visits_df.groupBy(*_VISIT_KEY_COLUMNS).agg(
        (F.min("visit_start") - F.lit(gap)).alias("earliest"),
        (F.max("visit_end") + F.lit(gap)).alias("latest"),
    )
    # This lower bound is pushed down to the scan, which skips the files of older visits.
    min_end_date = partial_visits_df.agg(
        day_of(F.min("visit_start") - F.lit(gap))
    ).scalar()
    return (
        visits_df.filter(F.col("end_date") >= min_end_date)
        .join(bounds_df, list(_VISIT_KEY_COLUMNS))
        .filter("visit_end >= earliest AND visit_start <= latest")
        .select(*visits_df.columns)
    )


def _merge_partial_visits(partial_visits_df: DataFrame, gap: timedelta) -> DataFrame:
    visit_window = Window.partitionBy(*_VISIT_KEY_COLUMNS).orderBy("visit_start")
    max_previous_end = F.max("visit_end").over(
        visit_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_visits_df.withColumn(
            "after_break", F.col("visit_start") > max_previous_end + F.lit(gap)
        )
        .withColumn("visit", F.count_if("after_break").over(visit_window))
        .groupBy(*_VISIT_KEY_COLUMNS, "visit")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("order_count").alias("order_count"),
            dollar_sum_or_zero("spend").alias("spend"),
        )
        .drop("visit")
        .withColumn("end_date", day_of("visit_end"))
    )
