"""End-to-end build and update jobs, from raw source tables to stored results.

Each job uses the warehouse at `target`, or an empty scratch warehouse by default.
"""

from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import timestamp_ntz_literal
from tillroll.models import unstored
from tillroll.models.catalog import BUILD_STAGES
from tillroll.models.daily_sales import build_daily_sales
from tillroll.models.history import build_order_history, build_product_history
from tillroll.models.staging import DEFAULT_RULES, Staging, StagingRules
from tillroll.operators.frames import union_with_label
from tillroll.plans import (
    backfill,
    build,
    changes,
    delivery,
    erasure,
    gate,
    history,
    refresh,
)
from tillroll.plans.publication import Publication, get_raw_area
from tillroll.plans.publish import compute_published_metrics
from tillroll.session import with_settings
from tillroll.sources import csv_delivery
from tillroll.sources.raw import has_raw_table, read_raw
from tillroll.storage.scratch import open_warehouse

_FIRST_LOAD = backfill.MonthRange(stop=date(2024, 12, 1))
_BACKFILL = backfill.MonthRange(first=date(2024, 10, 1))
_FIRST_HISTORY_LOAD_END = datetime(2024, 1, 1)
_AUDIT_TIME = datetime(2025, 1, 3, 3)
_RETENTION_CUTOFF = datetime(2024, 1, 1)
_SEASONAL_MENU = StagingRules(food_type="seasonal")


def full_build(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    rules: StagingRules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild all views, marts and the quality report; return each model's control totals.

    This is the nightly job. Row counts and monetary totals are returned for comparison with the
    previous run. Failed checks are recorded in `quality_report` and do not fail the build.
    """
    return build.build_warehouse(
        Staging(spark, source, rules), open_warehouse(spark, target)
    )


def gated_build(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    failure_limit: float = gate.FAILURE_LIMIT,
    rules: StagingRules = DEFAULT_RULES,
) -> DataFrame:
    """Build and validate each model. The build has failed if any model's status is 'failed'.

    A model fails if any check's failure count exceeds `failure_limit` times its row count; fewer
    failures only warn. Models downstream of a failed one are skipped and keep their last good table.
    """
    warehouse = open_warehouse(spark, target)
    return gate.build_gated(
        Staging(spark, source, rules), warehouse, failure_limit
    ).report(spark)


def resume_build(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    rules: StagingRules = DEFAULT_RULES,
) -> DataFrame:
    """Simulate a failure while writing the order mart, then resume the build.

    The first run completes four marts and is interrupted after a partial write of the order mart.
    Returns each mart's control totals and the run that wrote it.
    """
    warehouse = open_warehouse(spark, target)
    staging = Staging(spark, source, rules)
    first_run = build.BuildRun(staging, warehouse)
    first_run.complete(BUILD_STAGES[0])
    with suppress(InterruptedError), first_run.writing("orders") as orders_table:
        orders_table.write_files(unstored.orders(staging).filter("is_drink_order"))
        raise InterruptedError

    build.build_marts(staging, warehouse, resume=True)
    return build.mart_status(warehouse)


def build_from_csv(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    folder: str | None = None,
    rules: StagingRules = _SEASONAL_MENU,
) -> DataFrame:
    """Ingest a CSV delivery, then build and validate all models; return each model's metrics.

    Input is read from `folder` if given, falling back to the source's `raw_csv_lines` table and then
    to the files in `source`. Existing stores, products and supplies in the source are kept alongside
    the ingested ones. Rejected records and failed checks are counted and stored without failing the
    build. As in any build, an amount of 10**16 cents or more raises an error.
    """
    if not folder and has_raw_table(spark, source, "raw_csv_lines"):
        records = csv_delivery.extract_records_from_lines(
            read_raw(spark, source, "raw_csv_lines")
        )
    else:
        records = csv_delivery.read_records_from_folder(spark, folder or source)
    names = [
        name for name in delivery.REFERENCE_TABLES if has_raw_table(spark, source, name)
    ]
    reference_tables = {name: read_raw(spark, source, name) for name in names}
    return delivery.build_delivery(
        records, reference_tables, open_warehouse(spark, target), rules
    )


def publish_catalog(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    schema: str = "tillroll_drill",
    rules: StagingRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish a warehouse to the catalog; return the metrics other sessions see across two builds.

    At the 'changed' stage, the change log has been applied to the published orders. Views reflect
    this immediately, marts only at 'rebuilt'. Also registers `<schema>.cents_to_dollars`.
    """
    staging = Staging(spark, source, rules)
    warehouse = open_warehouse(spark, target)
    publication = Publication.start(warehouse, schema)
    build.build_marts(staging, warehouse)
    metrics = {"built": compute_published_metrics(publication)}

    orders_table = get_raw_area(warehouse).table("raw_orders")
    published_df = read_raw(spark, publication.source, "raw_orders")
    buckets = orders_table.buckets()
    # Match shuffle partitions to the bucket count so that only the changes are shuffled.
    settings = {"spark.sql.shuffle.partitions": str(buckets.number)} if buckets else {}
    with with_settings(spark, settings):
        updated_df = changes.apply_order_changes(
            published_df, staging.raw("raw_order_changes")
        )
        orders_table.overwrite(updated_df, buckets=buckets)
    publication.show_raw_table("raw_orders")
    metrics["changed"] = compute_published_metrics(publication)

    build.build_marts(Staging(spark, publication.source, rules), warehouse)
    return union_with_label(
        metrics | {"rebuilt": compute_published_metrics(publication)}, "stage"
    )


def erase_dormant_customers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: datetime = _RETENTION_CUTOFF,
    rules: StagingRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the tables that identify customers, then erase customers with no order since `cutoff`.

    Their accounts and links are deleted. Their orders are kept with a null customer, so totals are
    unchanged. Pre-erasure files are purged. Returns a summary of what remains in each table.
    """
    staging = Staging(spark, source, rules)
    dfs = {"orders": unstored.orders(staging), "customers": unstored.customers(staging)}
    dfs |= {name: staging.raw(name) for name in erasure.ID_COLUMNS if name not in dfs}
    tables = dict(zip(dfs, open_warehouse(spark, target).overwrite(dfs), strict=True))
    return erasure.erase_dormant(tables, cutoff)


def merge_order_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the raw orders to `current_orders`, then merge the change log into that table.

    The latest change for each order is applied, regardless of arrival order. The batch is committed
    atomically.
    """
    orders_table = open_warehouse(spark, target).table("current_orders")
    orders_table.overwrite(read_raw(spark, source, "raw_orders"))
    return changes.merge_changes(
        orders_table, read_raw(spark, source, "raw_order_changes")
    ).read()


def refresh_order_items_mart(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    rules: StagingRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the item mart, then update the item dates for orders in the change log."""
    staging = Staging(spark, source, rules)
    mart = open_warehouse(spark, target).table("order_items")
    mart.overwrite(unstored.order_items(staging))
    return refresh.refresh_order_items(
        mart, staging, staging.raw("raw_order_changes")
    ).read()


def refresh_orders_mart(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    rules: StagingRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the order mart, then refresh it incrementally from the change log.

    Orders are numbered newest first, so adding or removing one renumbers that customer's orders.
    The result matches a full rebuild from the updated orders.
    """
    staging = Staging(spark, source, rules)
    mart = open_warehouse(spark, target).table("orders")
    mart.overwrite(unstored.orders(staging))
    return refresh.refresh_orders(
        mart, staging, staging.raw("raw_order_changes")
    ).read()


def refresh_customers_mart(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the customer mart, then refresh it incrementally from the change log.

    Only customers with a changed order are recomputed; a reassigned order affects both customers.
    """
    staging = Staging(spark, source)
    mart = open_warehouse(spark, target).table("customers")
    mart.overwrite(unstored.customers(staging))
    return refresh.refresh_customers(
        mart, staging, staging.raw("raw_order_changes")
    ).read()


def refresh_daily_sales(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the daily sales leaderboard, then recompute the dates affected by the change log.

    Items take their order's new date, or a null date if the order was deleted.
    """
    staging = Staging(spark, source)
    warehouse = open_warehouse(spark, target)
    items_table = refresh.store_dated_items(warehouse, staging)
    mart = warehouse.table("daily_sales").overwrite(
        build_daily_sales(items_table.read())
    )

    change_log = staging.raw("raw_order_changes")
    refresh.refresh_dated_items(items_table, staging, change_log)
    return refresh.refresh_leaderboard(
        mart, items_table.read(), staging, change_log
    ).read()


def backfill_order_items(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    ranges: tuple[backfill.MonthRange, ...] = (_FIRST_LOAD, _BACKFILL),
    rules: StagingRules = DEFAULT_RULES,
) -> DataFrame:
    """Backfill the monthly item mart with one run per month range; return a monthly summary.

    The default is an initial load followed by an overlapping backfill. The summary lists each
    month's item count, revenue and the run that last wrote it.
    """
    table = backfill.monthly_item_table(open_warehouse(spark, target))
    staging = Staging(spark, source, rules)
    for month_range in ranges:
        backfill.backfill(table, staging, month_range)
    return backfill.month_summary(table)


def order_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the order change log as an SCD Type 2 history table.

    Each version is valid from `valid_from` (inclusive) to `valid_to` (exclusive), which supports
    point-in-time audits. A deleted order has no current version.
    """
    versions = build_order_history(read_raw(spark, source, "raw_order_changes"))
    return (
        open_warehouse(spark, target).table("order_history").overwrite(versions).read()
    )


def orders_as_of(
    spark: SparkSession, source: str, as_of: datetime = _AUDIT_TIME
) -> DataFrame:
    """Return a snapshot of the orders at `as_of`, for reproducing historical reports."""
    change_log = read_raw(spark, source, "raw_order_changes")
    changes_as_of = change_log.filter(
        F.col("changed_at") <= timestamp_ntz_literal(as_of)
    )
    return changes.apply_order_changes(
        read_raw(spark, source, "raw_orders"), changes_as_of
    )


def product_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_load_end: datetime = _FIRST_HISTORY_LOAD_END,
) -> DataFrame:
    """Write the product history up to `first_load_end`, then merge later updates into it.

    Updates that leave name, type and price unchanged do not create a version, so the table holds
    only the changes relevant to reporting.
    """
    updates = Staging(spark, source).product_saves
    is_initial_load = F.col("valid_from") < timestamp_ntz_literal(first_load_end)
    table = open_warehouse(spark, target).table("product_history")
    table.overwrite(build_product_history(updates.filter(is_initial_load)))
    return history.merge_product_saves(table, updates, since=first_load_end).read()
