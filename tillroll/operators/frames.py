"""Utilities for combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_TASK = 200_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names."""
    dfs = list(dfs)
    if len(dfs) < 2:
        return dfs[0]
    # Spark reanalyses both sides of every union, so a balanced tree is cheaper than a chain.
    midpoint = len(dfs) // 2
    return union_all(dfs[:midpoint]).unionByName(union_all(dfs[midpoint:]))


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, prepending `label_col` with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before adaptive coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without running a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_deterministically(
    rows: DataFrame, key: str, row_count: int
) -> DataFrame:
    """Repartition and sort by a unique key so that seeded algorithms are reproducible."""
    return rows.repartition(1 + row_count // _ROWS_PER_TASK, key).sortWithinPartitions(
        key
    )


def null_safe_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows with a match in `keys`, using null-safe equality on all of its columns."""
    return _null_safe_join(rows, keys, "left_semi")


def null_safe_anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows with no match in `keys`, using null-safe equality on all of its columns."""
    return _null_safe_join(rows, keys, "left_anti")


def _null_safe_join(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    renamed_keys = keys.toDF(*[f"_key_{name}" for name in keys.columns])
    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"_key_{name}")) for name in keys.columns
    ]
    return rows.join(renamed_keys, join_conditions, how)
