"""Apply the order change data capture (CDC) log.

For each order id, the change with the latest `changed_at` applies, with ties broken by the highest
`change_id`. A delete removes all rows for the id; any other change replaces them with the full row
it contains. The result is therefore unaffected by out-of-order or duplicate delivery.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.skew import balanced_join
from tillroll.operators.versions import greatest_per_key
from tillroll.sources.schemas import DELETE_OP, ORDER_COLUMNS
from tillroll.storage.tables import IS_DELETION, CommitMetadata, StoredTable


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each order id from a batch or streaming DataFrame."""
    return greatest_per_key(changes, ["id"], ["changed_at", "change_id"])


def get_upsert_rows(changes: DataFrame) -> DataFrame:
    """Return the raw order rows from inserts and updates."""
    return changes.filter(F.col("op") != DELETE_OP).select(*ORDER_COLUMNS)


def apply_order_changes(raw_orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the raw orders with the changes applied."""
    unchanged_df = balanced_join(raw_orders, changes.select("id"), "id", "left_anti")
    return unchanged_df.unionByName(get_upsert_rows(get_latest_changes(changes)))


def get_before_and_after_rows(
    raw_orders: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the affected raw order rows before and after the changes are applied."""
    before_df = balanced_join(raw_orders, changes.select("id"), "id", "left_semi")
    return before_df, get_upsert_rows(get_latest_changes(changes))


def get_affected_order_versions(raw_orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return every version of each changed order.

    Superseded changes are included, since a mart may have been refreshed while they were current.
    """
    before_df, _ = get_before_and_after_rows(raw_orders, changes)
    return before_df.unionByName(get_upsert_rows(changes))


def apply_winners(
    orders: StoredTable, winners: DataFrame, notes: CommitMetadata | None = None
) -> StoredTable:
    """Upsert deduplicated changes (at most one per id) into `orders`, writing only those rows."""
    updates_df = winners.select(
        *ORDER_COLUMNS, (F.col("op") == DELETE_OP).alias(IS_DELETION)
    )
    return orders.upsert(updates_df, ["id"], notes)


def merge_changes(orders: StoredTable, changes: DataFrame) -> StoredTable:
    """Merge a batch of changes into a stored order table in one commit."""
    return apply_winners(orders, get_latest_changes(changes))
