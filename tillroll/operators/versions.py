"""Operators for versioned records: latest-record selection, validity intervals and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import hour_of, month_number
from tillroll.operators import windows
from tillroll.operators.skew import balanced_join


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the greatest row per key by `order_by`, then by the other columns, with nulls lowest.

    Uses an aggregation, so it reduces hot keys before the shuffle and supports streaming.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    greatest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_columns)).alias("_row")
    )
    return greatest_df.select(*keys, "_row.*").select(*df.columns)


def with_valid_to(
    versions: DataFrame, key: str, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Add `valid_to`: the `valid_from` of the key's next version, or null for the latest one."""
    window_functions = {"valid_to": windows.lead("valid_from")}
    return _apply_version_window(versions, key, tie_breakers, window_functions)


def drop_unchanged_versions(
    versions: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Keep each key's first version and every later version that changes `tracked_columns`."""
    tracked_values = F.struct(*tracked_columns)
    lagged_df = _apply_version_window(
        versions, key, (), {"_before": windows.lag(tracked_values)}
    )
    return lagged_df.filter(~tracked_values.eqNullSafe(F.col("_before"))).drop(
        "_before"
    )


def as_of_join(
    events: DataFrame, history: DataFrame, key: str, time_column: str
) -> DataFrame:
    """Join each event to the version valid at its event time, with nulls if there is none.

    `history` has half-open [`valid_from`, `valid_to`) intervals that do not overlap within a key.
    Each is exploded into the months it covers, so an event is compared only with versions in the
    same month. Events after a key's last change join on the month of that change.
    """
    last_change_month = F.max(month_number(F.coalesce("valid_to", "valid_from"))).alias(
        "_last_month"
    )
    last_month_df = history.groupBy(key).agg(last_change_month)
    months = F.sequence(
        month_number("valid_from"), F.coalesce(month_number("valid_to"), "_last_month")
    )
    monthly_versions = (
        history.join(last_month_df, key)
        .withColumn("_month", F.explode(months))
        .withColumnRenamed(key, "_key")
        .drop("_last_month")
    )
    join_conditions = [
        F.col(key) == F.col("_key"),
        F.least(month_number(time_column), "_last_month") == F.col("_month"),
        F.col(time_column) >= F.col("valid_from"),
        F.isnull("valid_to") | (F.col(time_column) < F.col("valid_to")),
    ]
    value_columns = history.drop(key, "valid_from", "valid_to").columns
    joined_df = balanced_join(events, last_month_df, key, "left").join(
        monthly_versions, join_conditions, "left"
    )
    return joined_df.select(*events.columns, *value_columns)


def _apply_version_window(
    versions: DataFrame,
    key: str,
    tie_breakers: Sequence[str],
    functions: dict[str, windows.BlockFunction],
) -> DataFrame:
    order_by = ["valid_from", *tie_breakers]
    return windows.balanced_window(
        versions, key, order_by, [hour_of("valid_from")], functions
    )
