"""Incrementally refresh stored marts from order changes.

Each refresh takes the raw orders that the mart was built from and all subsequent changes. It
recomputes only the affected orders, customers or dates and replaces their stored rows. Refreshes
are idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import month_of
from tillroll.models.customers import build_customers
from tillroll.models.daily_sales import build_daily_sales, build_dated_priced_items
from tillroll.models.order_items import build_order_items
from tillroll.models.orders import (
    ORDER_NUMBER,
    find_order_skew,
    item_summary_from_staging,
    with_customer_order_number,
    with_item_summary,
)
from tillroll.models.staging import Staging, stage_orders
from tillroll.operators.frames import null_safe_anti_join, create_small_dataframe
from tillroll.operators.skew import balanced_join
from tillroll.plans.changes import (
    apply_order_changes,
    get_upsert_rows,
    get_affected_order_versions,
    get_latest_changes,
)
from tillroll.plans.publication import Publication
from tillroll.storage.scratch import materialize
from tillroll.storage.tables import StorageFormat, StoredTable, Warehouse


def refresh_warehouse(
    warehouse: Warehouse, staging: Staging, changes: DataFrame
) -> None:
    """Refresh every mart that depends on orders. Published marts are rewritten for the catalog."""
    order_items = refresh_order_items(warehouse.table("order_items"), staging, changes)
    refresh_leaderboard(
        warehouse.table("daily_sales"), order_items.read(), staging, changes
    )
    refresh_orders(warehouse.table("orders"), staging, changes)
    refresh_customers(warehouse.table("customers"), staging, changes)
    if publication := Publication.of(warehouse):
        for name in ("order_items", "daily_sales", "orders", "customers"):
            publication.show_mart(name)


def refresh_order_items(
    mart: StoredTable, staging: Staging, changes: DataFrame
) -> StoredTable:
    """Recompute the items of changed orders, whose date may have been updated, set or cleared."""
    dimensions = (staging.products, staging.supplies)
    return _upsert_changed_items(mart, staging, changes, build_order_items, *dimensions)


def store_dated_items(warehouse: Warehouse, staging: Staging) -> StoredTable:
    """Write the leaderboard's input items, partitioned by month, for use without an item mart."""
    table = warehouse.table("dated_units", StorageFormat(partition_by=["order_month"]))
    return table.overwrite(
        _build_monthly_items(staging.order_items, staging.orders, staging.products)
    )


def refresh_dated_items(
    table: StoredTable, staging: Staging, changes: DataFrame
) -> StoredTable:
    """Recompute the items of changed orders in the table written by `store_dated_items`."""
    return _upsert_changed_items(
        table, staging, changes, _build_monthly_items, staging.products
    )


def refresh_leaderboard(
    mart: StoredTable, items: DataFrame, staging: Staging, changes: DataFrame
) -> StoredTable:
    """Recompute daily sales for the old and new dates of changed orders, and for the null date.

    `items` holds the refreshed item mart rows. They already include `order_date`, so items of
    unchanged orders are filtered by date without joining back to the orders. If they are
    partitioned by `order_month`, unaffected partitions are pruned.
    """
    # Distinct dates are few enough to collect, and literals enable predicate pushdown to the scan.
    days = [
        day
        for (day,) in _get_affected_values(staging, changes, "order_date")
        .dropna()
        .collect()
    ]
    is_affected = F.isnull("order_date") | F.col("order_date").isin(days)
    if "order_month" in items.columns:
        months = sorted({day.replace(day=1) for day in days})
        is_affected &= F.isnull("order_month") | F.col("order_month").isin(months)
    keys = create_small_dataframe(
        staging.spark, [(day,) for day in (None, *days)], "order_date date"
    )
    return mart.replace_keys(keys, build_daily_sales(items.filter(is_affected)))


def refresh_orders(
    mart: StoredTable, staging: Staging, changes: DataFrame
) -> StoredTable:
    """Recompute the changed orders, and renumber all orders of their old and new customers."""
    items = _changed_items(staging, changes)
    orders = _stage_upserted_orders(changes)
    summary = item_summary_from_staging(
        items, orders, staging.products, staging.supplies
    )
    changed_df = materialize(with_item_summary(orders, summary, hot_order_ids=()))

    customer_ids = materialize(_get_affected_values(staging, changes, "customer_id"))
    existing_df = mart.read().drop(ORDER_NUMBER)
    unchanged_df = null_safe_anti_join(
        _filter_by_customers(existing_df, customer_ids), _changed_ids(changes)
    )
    skew = find_order_skew(
        staging.orders.unionByName(stage_orders(get_upsert_rows(changes)))
    )
    renumbered_df = with_customer_order_number(
        unchanged_df.unionByName(changed_df), skew
    )
    return mart.replace_keys(customer_ids, renumbered_df)


def refresh_customers(
    mart: StoredTable, staging: Staging, changes: DataFrame
) -> StoredTable:
    """Recompute and upsert the customers with an added, removed or updated order."""
    customer_ids = materialize(_get_affected_values(staging, changes, "customer_id"))
    current_orders = stage_orders(
        apply_order_changes(staging.raw("raw_orders"), changes)
    )
    customers, orders = (
        balanced_join(df, customer_ids, "customer_id", "left_semi")
        for df in (staging.customers, current_orders)
    )
    return mart.upsert(build_customers(customers, orders), ["customer_id"])


def _upsert_changed_items(
    table: StoredTable,
    staging: Staging,
    changes: DataFrame,
    build_fn: Callable[..., DataFrame],
    *dimensions: DataFrame,
) -> StoredTable:
    items = materialize(_changed_items(staging, changes))
    return table.upsert(
        build_fn(items, _stage_upserted_orders(changes), *dimensions), ["order_id"]
    )


def _build_monthly_items(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    dated_items = build_dated_priced_items(items, orders, products)
    return dated_items.withColumn("order_month", month_of("order_date"))


def _filter_by_customers(orders: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """Filter orders to `customer_ids`, which may include null and the skewed walk-in account."""
    join_key = F.to_json(F.array("customer_id")).alias("owner")
    matched_df = balanced_join(
        orders.select("*", join_key),
        customer_ids.select(join_key),
        "owner",
        "left_semi",
    )
    return matched_df.drop("owner")


def _changed_ids(changes: DataFrame) -> DataFrame:
    return changes.select(F.col("id").alias("order_id")).distinct()


def _changed_items(staging: Staging, changes: DataFrame) -> DataFrame:
    items = staging.order_items
    changed_df = balanced_join(items, _changed_ids(changes), "order_id", "left_semi")
    return changed_df.select(*items.columns)


def _stage_upserted_orders(changes: DataFrame) -> DataFrame:
    return stage_orders(get_upsert_rows(get_latest_changes(changes)))


def _get_affected_values(
    staging: Staging, changes: DataFrame, column: str
) -> DataFrame:
    affected_orders = stage_orders(
        get_affected_order_versions(staging.raw("raw_orders"), changes)
    )
    return affected_orders.select(column).distinct()
