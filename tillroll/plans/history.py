"""Incrementally update the product history (SCD Type 2) table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import timestamp_ntz_literal
from tillroll.models.history import build_product_history
from tillroll.storage.tables import StoredTable


def merge_product_saves(
    history: StoredTable, updates: DataFrame, since: datetime
) -> StoredTable:
    """Merge product updates from `since` onward into a history that includes all earlier updates.

    The version in effect just before `since` is treated as another update, so it is closed or left
    open by the same rules as in the initial load. Versions that ended earlier are not rewritten.
    To handle a late-arriving update, rerun the merge from its timestamp.
    """
    start = timestamp_ntz_literal(since)
    recent_updates = updates.filter(F.col("valid_from") >= start)
    affected_versions = (
        history.read()
        .filter(F.isnull("valid_to") | (F.col("valid_to") >= start))
        .join(recent_updates.select("product_id").distinct(), "product_id", "left_semi")
    )
    prior_versions = affected_versions.filter(F.col("valid_from") < start)
    new_versions = build_product_history(
        recent_updates.unionByName(prior_versions, allowMissingColumns=True)
    )
    return history.replace_keys(
        affected_versions.select("product_id", "valid_from"), new_versions
    )
