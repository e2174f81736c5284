"""Surrogate key generation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName, as_column

NULL_MARKER = "_surrogate_key_null_"


def surrogate_key(*columns: ColumnOrName, null_marker: str = NULL_MARKER) -> Column:
    """MD5-hash the hyphen-joined columns. `null_marker` distinguishes nulls from empty strings."""
    strings = [
        F.coalesce(as_column(col).cast("string"), F.lit(null_marker)) for col in columns
    ]
    return F.md5(F.concat_ws("-", *strings))
