"""Helpers that accept a Column or a column name, like Spark's built-in functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def coalesce_zero(column: ColumnOrName) -> Column:
    """Replace nulls in a numeric column with zero of the same type."""
    return F.coalesce(column, F.lit(0))
