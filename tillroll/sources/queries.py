"""Load and export jobs that read from a source of raw tables.

Each job writes its tables under `target`, or to scratch storage if no target is given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.models import unstored
from tillroll.models.staging import Staging
from tillroll.sources import csv_delivery, exports
from tillroll.sources.csv_records import LOADED
from tillroll.sources.raw import read_raw
from tillroll.sources.schemas import ORDER_COLUMNS
from tillroll.storage.scratch import open_warehouse, create_scratch_folder


def scan_source_table(
    spark: SparkSession, source: str, name: str = "raw_orders"
) -> DataFrame:
    """Read a raw table with its declared schema, to inspect the warehouse's input data."""
    return read_raw(spark, source, name)


def load_raw_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load all CSV lines into the six raw tables and return the record counts per table.

    Invalid records never fail the load. They are written to `rejected_records` with the file name,
    raw text and rejection reason, as is every record in a file with an invalid header.
    """
    raw_warehouse = open_warehouse(spark, target)
    csv_delivery.load_records(
        csv_delivery.extract_records_from_lines(_read_csv_lines(spark, source)),
        raw_warehouse,
    )
    return csv_delivery.summarize_load(raw_warehouse)


def load_csv_seed(
    spark: SparkSession, source: str, target: str | None = None, name: str = "raw_items"
) -> DataFrame:
    """Load one raw table from its CSV lines and return it. Other raw tables are unchanged."""
    raw_warehouse = open_warehouse(spark, target)
    records = csv_delivery.extract_records_from_lines(
        _read_csv_lines(spark, source), [name]
    )
    csv_delivery.load_records(records, raw_warehouse)
    return read_raw(spark, raw_warehouse.location, name)


def load_orders_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the order CSV lines and return each line's status, with its parsed values if loaded.

    The status is 'loaded', 'bad_header', 'malformed' or 'bad_value', so that every input line can
    be reconciled with the sender.
    """
    raw_warehouse = open_warehouse(spark, target)
    records = csv_delivery.extract_records_from_lines(
        _read_csv_lines(spark, source), ["raw_orders"]
    )
    csv_delivery.load_records(records, raw_warehouse, keep=["line_id"])
    loaded_df = (
        raw_warehouse.table("raw_orders").read().withColumn("status", F.lit(LOADED))
    )
    rejected_df = csv_delivery.read_rejected_records(raw_warehouse, ["raw_orders"])
    status_df = loaded_df.unionByName(rejected_df, allowMissingColumns=True)
    return status_df.select("line_id", "status", *ORDER_COLUMNS)


def load_customers_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the customer CSV lines to a landing folder, load that folder and return the table.

    Names may contain padding, quotes and non-Latin characters, and are stored unmodified.
    """
    landing_path = f"{create_scratch_folder(spark, 'landing')}/files"
    lines_df = _read_csv_lines(spark, source).filter(
        F.col("table_name") == "raw_customers"
    )
    csv_delivery.write_landing_files(lines_df, landing_path)
    raw_warehouse = open_warehouse(spark, target)
    records = csv_delivery.read_records_from_folder(
        spark, landing_path, ["raw_customers"]
    )
    csv_delivery.load_records(records, raw_warehouse)
    return raw_warehouse.table("raw_customers").read()


def export_customers_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the customer mart as CSV and read it back. Lossless except for empty strings.

    Every field is quoted to preserve commas, line breaks and padding in names. Replaces the
    previous export in `<target>/customers_csv`.
    """
    customers_df = unstored.customers(Staging(spark, source))
    target = open_warehouse(spark, target).location
    return exports.export_dataset(
        customers_df, target, "customers_csv", exports.LOSSLESS_CSV
    )


def export_receipts_json(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export each order with its line items as one JSON document, and read the export back.

    A line item is a product and its quantity. An order without items has an empty array. Replaces
    the previous export in `<target>/receipts_json`.
    """
    staging = Staging(spark, source)
    receipts_df = exports.build_receipts(staging.timed_orders, staging.order_items)
    target = open_warehouse(spark, target).location
    return exports.export_dataset(
        receipts_df, target, "receipts_json", exports.JSON_LINES
    )


def _read_csv_lines(spark: SparkSession, source: str) -> DataFrame:
    return read_raw(spark, source, "raw_csv_lines")
