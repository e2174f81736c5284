"""Checks for any table. Each returns what is wrong, so an empty result is a pass."""

from collections.abc import Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import seconds_between, wall_clock
from tillroll.operators.skew import balanced_join


def null_rows(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each row once for every listed column that is null in it, named in `column_name`."""
    missing = F.array_compact(
        F.array(*[F.when(F.isnull(name), name) for name in columns])
    )
    # The plain filter reaches the scan, which then skips row groups without nulls.
    any_missing = " OR ".join(f"`{name}` IS NULL" for name in columns)
    return table.filter(any_missing).select(
        F.explode(missing).alias("column_name"), "*"
    )


def repeated_values(table: DataFrame, column: str) -> DataFrame:
    """The non-null values that several rows hold, as `value` and `n_records`."""
    counts = _value_counts(table.filter(F.col(column).isNotNull()), column)
    return counts.filter(F.col("n_records") > 1)


def orphan_rows(
    child: DataFrame, column: str, parent: DataFrame, field: str
) -> DataFrame:
    """The child rows whose non-null `column` equals no parent's `field`."""
    referring = child.filter(F.col(column).isNotNull())
    known = parent.select(F.col(field).alias(column))
    return balanced_join(referring, known, column, "left_anti").select(*child.columns)


def unexpected_values(
    table: DataFrame, column: str, allowed: Sequence[Any]
) -> DataFrame:
    """The non-null values outside a list, as `value` and `n_records`."""
    listed = F.col(column).isin([value for value in allowed if value is not None])
    return _value_counts(table.filter(F.col(column).isNotNull() & ~listed), column)


def failing_rows(table: DataFrame, condition: Column | str) -> DataFrame:
    """The rows for which a condition, a column or SQL text, is false. Null passes."""
    return table.filter(
        ~(F.expr(condition) if isinstance(condition, str) else condition)
    )


def freshness(table: DataFrame, loaded_at: str, as_of: datetime) -> DataFrame:
    """One row with the newest load time and its age at `as_of`; both null without a time."""
    newest = table.agg(F.max(loaded_at).alias("max_loaded_at"))
    return newest.withColumn(
        "age_seconds", seconds_between("max_loaded_at", wall_clock(as_of))
    )


def differing_rows(
    actual: DataFrame, expected: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """The value combinations that two tables hold a different number of times.

    The tables are compared on `columns`, by default those of `expected`; null equals null.
    `side` names the table with more such rows and `n_rows` says how many more.
    """
    columns = list(columns or expected.columns)
    votes = actual.select(*columns, F.lit(1).alias("_vote")).unionByName(
        expected.select(*columns, F.lit(-1).alias("_vote"))
    )
    surplus = F.col("_surplus")
    return (
        votes.groupBy(*columns)
        .agg(F.sum("_vote").alias("_surplus"))
        .filter(surplus != 0)
        .select(
            *columns,
            F.when(surplus > 0, "actual").otherwise("expected").alias("side"),
            F.abs(surplus).alias("n_rows"),
        )
    )


def _value_counts(table: DataFrame, column: str) -> DataFrame:
    return table.groupBy(F.col(column).alias("value")).agg(
        F.count("*").alias("n_records")
    )
