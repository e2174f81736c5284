"""Registry of streaming jobs and the warehouse tables they maintain."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillroll.models.staging import Staging
from tillroll.storage.tables import StoredTable, Warehouse
from tillroll.streaming import customers, items, orders, sinks
from tillroll.streaming.runner import read_raw_stream


@dataclass(frozen=True)
class LiveTable:
    """A table maintained by a streaming job.

    `job` takes one stream per raw table in `reads`, then the static tables and the target table.
    """

    name: str
    reads: tuple[str, ...]
    job: Callable[..., DataStreamWriter]
    is_file_sink: bool = False

    def writer(
        self,
        input_dir: str,
        fixed: Staging,
        warehouse: Warehouse,
        files_per_batch: int | None = None,
    ) -> DataStreamWriter:
        """Build the job's stream writer, reading new files from `<input_dir>/<raw table>`."""
        streams = [
            read_raw_stream(fixed.spark, f"{input_dir}/{name}", name, files_per_batch)
            for name in self.reads
        ]
        return self.job(*streams, fixed, warehouse.table(self.name))

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the table as of the last completed micro-batch."""
        table = warehouse.table(self.name)
        if self.is_file_sink:
            return table.spark.read.parquet(table.location).drop(sinks.BATCH_COLUMN)
        return table.read()


def _build_staged_orders_job(
    raw_orders: DataFrame, _: Staging, table: StoredTable
) -> DataStreamWriter:
    return orders.stage_order_stream(raw_orders, table.location)


def _build_hourly_sales_job(
    raw_orders: DataFrame, _: Staging, table: StoredTable
) -> DataStreamWriter:
    return orders.aggregate_hourly_sales(raw_orders, table)


def _build_live_orders_job(
    changes: DataFrame, fixed: Staging, table: StoredTable
) -> DataStreamWriter:
    if not table.exists():
        table.overwrite(fixed.raw("raw_orders"))
    return orders.apply_changes(changes, table)


def _build_order_faults_job(
    raw_orders: DataFrame, fixed: Staging, table: StoredTable
) -> DataStreamWriter:
    quarantine_table = StoredTable(table.spark, f"{table.location}_quarantine")
    return orders.monitor_quality(
        raw_orders, fixed.raw("raw_customers"), table, quarantine_table
    )


def _build_customer_lifetime_job(
    raw_orders: DataFrame, _: Staging, table: StoredTable
) -> DataStreamWriter:
    return customers.track_lifetime_value(raw_orders, table)


def _build_customer_visits_job(
    raw_orders: DataFrame, _: Staging, table: StoredTable
) -> DataStreamWriter:
    return customers.sessionize_visits(raw_orders, table)


def _build_unique_items_job(
    raw_items: DataFrame, _: Staging, table: StoredTable
) -> DataStreamWriter:
    return items.deduplicate_items(raw_items, table)


def _build_matched_items_job(
    raw_items: DataFrame, raw_orders: DataFrame, fixed: Staging, table: StoredTable
) -> DataStreamWriter:
    return items.join_item_and_order_streams(
        raw_items, raw_orders, fixed.products, table.location
    )


def _build_leaderboard_job(
    raw_items: DataFrame, fixed: Staging, table: StoredTable
) -> DataStreamWriter:
    return items.maintain_leaderboard(raw_items, fixed.orders, fixed.products, table)


STAGED_ORDERS = LiveTable(
    "staged_orders", ("raw_orders",), _build_staged_orders_job, is_file_sink=True
)
HOURLY_SALES = LiveTable("hourly_sales", ("raw_orders",), _build_hourly_sales_job)
LIVE_ORDERS = LiveTable("live_orders", ("raw_order_changes",), _build_live_orders_job)
ORDER_FAULTS = LiveTable("order_faults", ("raw_orders",), _build_order_faults_job)
CUSTOMER_LIFETIME = LiveTable(
    "customer_lifetime", ("raw_orders",), _build_customer_lifetime_job
)
CUSTOMER_VISITS = LiveTable(
    "customer_visits", ("raw_orders",), _build_customer_visits_job
)
UNIQUE_ITEMS = LiveTable("unique_items", ("raw_items",), _build_unique_items_job)
MATCHED_ITEMS = LiveTable(
    "matched_items",
    ("raw_items", "raw_orders"),
    _build_matched_items_job,
    is_file_sink=True,
)
LIVE_DAILY_SALES = LiveTable("live_daily_sales", ("raw_items",), _build_leaderboard_job)

LIVE_TABLES = {
    table.name: table
    for table in (
        STAGED_ORDERS,
        HOURLY_SALES,
        LIVE_ORDERS,
        ORDER_FAULTS,
        CUSTOMER_LIFETIME,
        CUSTOMER_VISITS,
        UNIQUE_ITEMS,
        MATCHED_ITEMS,
        LIVE_DAILY_SALES,
    )
}
