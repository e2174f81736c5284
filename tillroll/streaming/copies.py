"""Pre-aggregate duplicate rows before a shuffle, for streams that cannot add another aggregation."""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def preaggregate_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, adding each row's per-batch count as `copies`."""
    return df.mapInArrow(
        _count_duplicates_per_batch, StructType([*df.schema]).add("copies", "long")
    )


def _count_duplicates_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
        counts = groups.aggregate([([], "count_all")]).rename_columns(
            {"count_all": "copies"}
        )
        yield from counts.to_batches()
