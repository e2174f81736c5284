"""Backfill any range of monthly partitions of the order items mart."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import month_of
from tillroll.functions.money import dollar_sum
from tillroll.models.order_items import build_order_items
from tillroll.models.staging import Staging
from tillroll.storage.tables import StorageFormat, StoredTable, Warehouse


@dataclass(frozen=True)
class MonthRange:
    """A month range from `first` (inclusive) to `stop` (exclusive); either bound is optional.

    Items with a null date are treated as earlier than every month.
    """

    first: date | None = None
    stop: date | None = None

    def __post_init__(self) -> None:
        if any(month and month.day != 1 for month in (self.first, self.stop)):
            raise ValueError("a month is given by its first day")
        if self.first and self.stop and self.first >= self.stop:
            raise ValueError(
                f"there is no month from {self.first} and before {self.stop}"
            )

    def condition(self) -> str:
        """Return the range as a SQL predicate on `order_month`."""
        lower = f"order_month >= DATE '{self.first}'" if self.first else "true"
        upper = (
            f"order_month IS NULL OR order_month < DATE '{self.stop}'"
            if self.stop
            else "true"
        )
        return f"{lower} AND ({upper})"


def monthly_item_table(warehouse: Warehouse) -> StoredTable:
    """Return the warehouse's order items table partitioned by month."""
    return warehouse.table(
        "order_items_by_month", StorageFormat(partition_by=["order_month"])
    )


def monthly_items(staging: Staging, months: MonthRange) -> DataFrame:
    """Build the order items for a month range, with an `order_month` column.

    Orders are filtered at the source because Spark cannot push a filter through a salted join. A
    range with no lower bound needs all orders to identify items that have no matching order.
    """
    orders = staging.timed_orders
    if months.first:
        orders = orders.filter(
            F.col("ordered_at") >= F.lit(months.first).cast("timestamp_ntz")
        )
    if months.first and months.stop:
        orders = orders.filter(
            F.col("ordered_at") < F.lit(months.stop).cast("timestamp_ntz")
        )
    items = build_order_items(
        staging.order_items, orders, staging.products, staging.supplies
    )
    return items.withColumn("order_month", month_of("order_date")).filter(
        months.condition()
    )


def backfill(table: StoredTable, staging: Staging, months: MonthRange) -> StoredTable:
    """Overwrite a month range in one commit, including partitions that no longer have items."""
    run_number = table.notes().get("run", 0) + 1
    items = monthly_items(staging, months).withColumn(
        "written_in_run", F.lit(run_number)
    )
    return table.replace_where(months.condition(), items, {"run": run_number})


def month_summary(table: StoredTable) -> DataFrame:
    """Return the row count and revenue of each monthly partition, with the run that wrote it."""
    return (
        table.read()
        .groupBy("order_month", "written_in_run")
        .agg(
            F.count("*").alias("row_count"),
            dollar_sum("product_price").alias("revenue"),
        )
    )
