"""Ingest a CSV delivery, build the marts and run data quality checks in a single run."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import coalesce_zero
from tillroll.models.staging import RAW_TABLES, Staging, StagingRules
from tillroll.plans.build import build_warehouse
from tillroll.plans.publication import get_raw_area
from tillroll.quality.declared import REPORT_TABLE
from tillroll.sources.csv_delivery import load_records, read_rejected_records
from tillroll.storage.tables import Warehouse

# Reference data that a store chain reuses across deliveries.
REFERENCE_TABLES = ("raw_stores", "raw_products", "raw_supplies")

# Suffix of the `is_food_*` and `is_drink_*` columns in each model that has them.
_FLAG_SUFFIX_BY_MODEL = {
    "stg_products": "item",
    "products": "item",
    "order_items": "item",
    "orders": "order",
}


def build_delivery(
    records: Mapping[str, DataFrame],
    reference_data: Mapping[str, DataFrame],
    warehouse: Warehouse,
    rules: StagingRules,
) -> DataFrame:
    """Load records and reference data into the raw area, then build and validate the warehouse.

    Returns each model's control totals and counts of rejects, check failures, food and drink rows.
    """
    raw_area = get_raw_area(warehouse)
    load_records(records, raw_area, standing=reference_data)
    metrics_df = build_warehouse(
        Staging(warehouse.spark, raw_area.location, rules),
        warehouse,
        food_rows=partial(_flag_count, "food"),
        drink_rows=partial(_flag_count, "drink"),
    )

    view_by_table = F.map_from_arrays(
        F.lit(list(RAW_TABLES.values())), F.lit(list(RAW_TABLES))
    )
    view_name = view_by_table[F.col("table_name")].alias("model")
    reject_counts = read_rejected_records(raw_area).groupBy(view_name).count()
    report_df = warehouse.table(REPORT_TABLE).read()
    failure_counts = report_df.groupBy("model").agg(F.sum("failures").alias("failures"))
    return (
        metrics_df.join(reject_counts, "model", "left")
        .join(failure_counts, "model", "left")
        .select(
            "model",
            "row_count",
            "control_total",
            F.when(F.col("kind") == "view", coalesce_zero("count")).alias(
                "rejected_rows"
            ),
            coalesce_zero("failures").alias("failures"),
            "food_rows",
            "drink_rows",
        )
    )


def _flag_count(kind: str, model: str) -> Column:
    """Return an aggregate counting a model's food or drink rows, or null if it has no such flag."""
    if model not in _FLAG_SUFFIX_BY_MODEL:
        return F.lit(None).cast("bigint")
    return F.count_if(f"is_{kind}_{_FLAG_SUFFIX_BY_MODEL[model]}")
