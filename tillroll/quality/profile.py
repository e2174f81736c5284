"""Column profiles: missing values, cardinality and skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import coalesce_zero
from tillroll.operators.frames import create_small_dataframe


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row, null, blank, distinct and most-frequent-value counts for each column.

    The input is scanned once. Values are partially aggregated before the shuffle, so skew is cheap.
    """
    string_df = df.select(*[F.col(name).cast("string") for name in df.columns])
    unpivoted_df = string_df.unpivot([], df.columns, "column_name", "value")
    counts = unpivoted_df.groupBy("column_name", "value").agg(
        F.count("*").alias("rows")
    )
    # Zero-count placeholders keep every column in the result when the input is empty.
    placeholder_df = create_small_dataframe(
        df.sparkSession,
        [(name, None, 0) for name in df.columns],
        "column_name string, value string, rows bigint",
    )

    frequency, value = F.col("rows"), F.col("value")
    return (
        counts.unionByName(placeholder_df)
        .groupBy("column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(value.isNull(), frequency)).alias("null_count"),
            coalesce_zero(F.sum(F.when(F.trim(value) == "", frequency))).alias(
                "blank_count"
            ),
            F.count(value).alias("distinct_count"),
            coalesce_zero(F.max(F.when(value.isNotNull(), frequency))).alias(
                "top_count"
            ),
        )
    )
