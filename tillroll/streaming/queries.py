"""Queries that run the streaming jobs on a replay of a source's raw tables.

Each job starts with empty state in the scratch space and is restarted between batches. Its table
is returned once all rows have been processed. To run a job on files as they arrive, use
`tillroll.streaming.catalog` or the `stream` command.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models.staging import Staging
from tillroll.streaming import catalog
from tillroll.streaming.replay import replay


def stream_stage_orders(spark: SparkSession, source: str) -> DataFrame:
    """Stage each incoming order exactly once.

    The table has the rows and columns of the view `stg_orders`, without waiting for a full load.
    """
    return replay(Staging(spark, source), catalog.STAGED_ORDERS)


def stream_hourly_sales(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate order count and revenue per store and hour, including late-arriving orders.

    The table includes the current, incomplete hour to give a live view of sales.
    """
    return replay(Staging(spark, source), catalog.HOURLY_SALES)


def stream_order_changes(spark: SparkSession, source: str) -> DataFrame:
    """Maintain a replica of the orders table from its CDC stream.

    The result matches a single merge of all changes, even if events are delayed or duplicated.
    """
    return replay(Staging(spark, source), catalog.LIVE_ORDERS)


def stream_quality_monitor(spark: SparkSession, source: str) -> DataFrame:
    """Quarantine invalid orders as they arrive and return their daily counts.

    Only row-level checks are applied: missing id, unknown customer and incorrect total.
    """
    return replay(Staging(spark, source), catalog.ORDER_FAULTS)


def stream_customer_lifetime(spark: SparkSession, source: str) -> DataFrame:
    """Update each customer's lifetime value and new or returning label as orders arrive.

    As in the customer mart, a redelivered order adds to the spend but not to the order count.
    """
    return replay(Staging(spark, source), catalog.CUSTOMER_LIFETIME)


def stream_customer_visits(spark: SparkSession, source: str) -> DataFrame:
    """Sessionize orders into visits, so that follow-up orders do not count as return visits.

    A customer's visit to a store ends after more than 30 minutes without an order.
    """
    return replay(Staging(spark, source), catalog.CUSTOMER_VISITS).drop("end_date")


def stream_dedupe_items(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate incoming items.

    A duplicate has the same id, order and product as an earlier row, with no time limit.
    """
    return replay(Staging(spark, source), catalog.UNIQUE_ITEMS)


def stream_order_items(spark: SparkSession, source: str) -> DataFrame:
    """Join items with their orders, regardless of which arrives first, and add prices.

    Unmatched rows are buffered indefinitely and emitted only once they have a match.
    """
    return replay(Staging(spark, source), catalog.MATCHED_ITEMS)


def stream_daily_leaderboard(spark: SparkSession, source: str) -> DataFrame:
    """Update the daily product leaderboard as items arrive.

    A late-arriving item updates the totals and ranks for its order date.
    """
    return replay(Staging(spark, source), catalog.LIVE_DAILY_SALES)
