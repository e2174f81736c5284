"""Helpers for running vectorised Python functions over a DataFrame's text column."""

import gc
import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import Any, Generic, TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.llm.arrays import SLICE_BYTES, slice_by_text_bytes
from tillroll.llm.documents import make_temp_column_name, sanitised_text

Built = TypeVar("Built")
# Takes columns as Arrow arrays, text column first, and returns columns as Arrow or NumPy arrays.
Kernel = Callable[..., Sequence[Any]]


class PerWorker(Generic[Built]):
    """An object built once per Python worker from broadcast arguments and reused across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[..., Built], *args: Any):
        pickled_factory = cloudpickle.dumps(partial(factory, *args))
        self._shared = spark.sparkContext.broadcast({"recipe": pickled_factory})

    def get(self) -> Built:
        """Return this worker's instance, building it on first use."""
        cache = self._shared.value
        if "built" not in cache:
            # Free objects from earlier jobs on this worker that reference cycles keep alive.
            gc.collect()
            pa.default_memory_pool().release_unused()
            cache.update(built=pickle.loads(cache["recipe"])(), recipe=None)
        return cache["built"]


def add_columns(
    docs: DataFrame, kernel: Kernel, schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in `schema`, computed by `kernel` from the text and any extra `inputs`."""
    struct_type = StructType.fromDDL(schema)
    map_batches = _make_slice_mapper(kernel, struct_type, SLICE_BYTES)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in map_batches(map(pa.RecordBatch.from_struct_array, batches)):
            yield batch.to_struct_array()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its output.
    results = F.arrow_udf(compute, struct_type).asNondeterministic()(
        F.struct(sanitised_text(), *inputs)
    )
    temp_column = make_temp_column_name(docs)
    fields = {field: F.col(temp_column)[field] for field in struct_type.names}
    return docs.withColumn(temp_column, results).withColumns(fields).drop(temp_column)


def map_slices(
    df: DataFrame, kernel: Kernel, schema: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Apply `kernel` to each slice of `df`, whose first column must contain text."""
    struct_type = StructType.fromDDL(schema)
    return df.mapInArrow(
        _make_slice_mapper(kernel, struct_type, slice_bytes), struct_type
    )


def _make_slice_mapper(
    kernel: Kernel, struct_type: StructType, slice_bytes: int
) -> Callable:
    schema = to_arrow_schema(struct_type)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_text_bytes(batch[0], slice_bytes):
                yield pa.record_batch(
                    list(kernel(*batch[row_slice].columns)), schema=schema
                )

    return map_batches
