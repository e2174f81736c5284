"""SCD Type 2 order and product history, with versions valid from `valid_from` until `valid_to`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import cents_to_dollars
from tillroll.operators.versions import (
    drop_unchanged_versions,
    greatest_per_key,
    with_valid_to,
)
from tillroll.sources.schemas import DELETE_OP

TRACKED_PRODUCT_COLUMNS = ("product_name", "product_type", "product_price")


def build_order_history(changes: DataFrame) -> DataFrame:
    """Build one version per CDC insert or update. Deletes only close the previous version."""
    deduplicated_changes = changes.select(
        "change_id",
        "op",
        F.col("id").alias("order_id"),
        F.col("customer").alias("customer_id"),
        cents_to_dollars("order_total").alias("order_total"),
        F.col("changed_at").alias("valid_from"),
    ).distinct()
    return (
        with_valid_to(deduplicated_changes, "order_id", tie_breakers=["change_id"])
        .filter(F.col("op") != DELETE_OP)
        .withColumn("is_current", F.isnull("valid_to"))
        .drop("op")
    )


def build_product_history(
    updates: DataFrame, tracked: Sequence[str] = TRACKED_PRODUCT_COLUMNS
) -> DataFrame:
    """Build one version per update that changes a tracked column.

    If a product has several updates with the same timestamp, keep the highest `version_id`.
    """
    projected = updates.select("product_id", "valid_from", "version_id", *tracked)
    latest = greatest_per_key(projected, ["product_id", "valid_from"], ["version_id"])
    versions = with_valid_to(
        drop_unchanged_versions(latest, "product_id", tracked), "product_id"
    )
    return versions.select("product_id", "valid_from", "valid_to", *tracked)
