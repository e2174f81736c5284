"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import with_settings
from tillroll.storage.buckets import BucketSpec
from tillroll.storage.files import TemporaryFolder
from tillroll.storage.tables import COMPRESSION, Warehouse


def create_scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """A new folder under `spark.checkpoint.dir` that lasts until the application ends."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = f"file://{tempfile.gettempdir()}"
    return TemporaryFolder(spark, root, f"tillroll-{purpose}")


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage to compute it once and truncate its lineage.

    Unlike a cache, the files survive executor loss. They also give the optimizer accurate size
    statistics, so it broadcasts the data only if it is small.
    """
    return _round_trip_parquet(
        rows, create_scratch_folder(rows.sparkSession, "step"), compression
    )


def materialize_bucketed(rows: DataFrame, buckets: BucketSpec) -> DataFrame:
    """Materialize with bucketing, for data joined or grouped by one key upstream and downstream."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "step") / "rows"
    # Match shuffle partitions to the bucket count so the write can reuse an upstream shuffle.
    with with_settings(spark, {"spark.sql.shuffle.partitions": str(buckets.number)}):
        return buckets.write(rows, folder, format="parquet", compression=COMPRESSION)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize for one `with` block, then clean up so long-running jobs do not fill the disk."""
    folder = create_scratch_folder(rows.sparkSession, "step")
    try:
        yield _round_trip_parquet(rows, folder)
    finally:
        folder.remove()


def open_warehouse(spark: SparkSession, target: str | None) -> Warehouse:
    """Open the warehouse at `target`, or an empty one in scratch storage if no target is given."""
    return Warehouse(spark, str(target or create_scratch_folder(spark, "warehouse")))


def _round_trip_parquet(
    rows: DataFrame, folder: TemporaryFolder, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(f"{folder}/rows", compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
