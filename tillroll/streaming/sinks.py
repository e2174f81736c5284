"""Exactly-once streaming sinks. Each checkpoint is stored in its target table's folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillroll.operators.frames import null_safe_semi_join
from tillroll.storage.files import UniqueFolder, SharedPath
from tillroll.storage.tables import COMPRESSION, CommitMetadata, StoredTable

_BATCH_METADATA_KEY = "batch"
# Partition column of the folders written by `add_batch`.
BATCH_COLUMN = "batch"


def write_to_files(rows: DataFrame, folder: str) -> DataStreamWriter:
    """Append to a Parquet folder with Spark's file sink, whose log hides uncommitted batches."""
    options = {"path": str(folder), "checkpointLocation": f"{folder}/_checkpoint"}
    return rows.writeStream.format("parquet").options(**options)


def add_batch(rows: DataFrame, folder: str, batch_id: int) -> str:
    """Write a batch as a partition of a Parquet folder, unless it exists, and return its path.

    The rows are written to a hidden temporary folder that is then renamed, so readers never see a
    partial batch.
    """
    partition_path = SharedPath(
        rows.sparkSession, f"{folder}/{BATCH_COLUMN}={batch_id}"
    )
    if not partition_path.exists():
        temp_folder = UniqueFolder(rows.sparkSession, str(folder), "_draft-")
        try:
            rows.write.parquet(str(temp_folder), compression=COMPRESSION)
            temp_folder.move_to(partition_path)
        finally:
            temp_folder.remove()
    return str(partition_path)


def write_to_table(
    rows: DataFrame,
    table: StoredTable,
    commit_batch: Callable[[DataFrame, CommitMetadata], object],
) -> DataStreamWriter:
    """Call `commit_batch` with each batch of new or updated rows and the metadata to commit.

    The metadata holds the batch id. If the job stops between the table's commit and Spark's, the
    batch is replayed on restart and the id prevents it from being committed twice.
    """

    def commit_once(batch: DataFrame, batch_id: int) -> None:
        metadata = {_BATCH_METADATA_KEY: batch_id}
        if is_batch_committed(table, metadata):
            # Stateful operators commit their state only when their output is consumed.
            batch.write.format("noop").mode("append").save()
        else:
            commit_batch(batch, metadata)

    writer = rows.writeStream.outputMode("update").foreachBatch(commit_once)
    return writer.option("checkpointLocation", f"{table.location}/checkpoint")


def upsert_to_table(
    rows: DataFrame, table: StoredTable, *key_columns: str
) -> DataStreamWriter:
    """Upsert a streaming aggregate into a table, writing only the groups each batch changes."""
    return write_to_table(
        rows, table, lambda batch, notes: table.upsert(batch, key_columns, notes)
    )


def is_batch_committed(table: StoredTable, notes: CommitMetadata) -> bool:
    """Return whether the batch identified by `notes` is already committed to the table."""
    return table.notes().get(_BATCH_METADATA_KEY, -1) >= notes[_BATCH_METADATA_KEY]


def union_with_stored_rows(
    new_rows: DataFrame, table: StoredTable, *key_columns: str
) -> DataFrame:
    """Union new rows with the stored rows that share their keys, so that they can be merged."""
    if not table.exists():
        return new_rows
    stored_rows = null_safe_semi_join(
        table.read(), new_rows.select(*key_columns).distinct()
    )
    return new_rows.unionByName(stored_rows.select(*new_rows.columns))
