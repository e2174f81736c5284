"""Replay stored raw tables through a streaming job to test it before deployment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.models.staging import Staging
from tillroll.operators.frames import estimated_bytes, shuffle_partitions
from tillroll.session import with_settings
from tillroll.storage.files import SharedPath
from tillroll.storage.scratch import create_scratch_folder
from tillroll.storage.tables import Warehouse
from tillroll.streaming.catalog import LiveTable
from tillroll.streaming.runner import run_available_now

_INPUT_BYTES_PER_STATE_STORE = 16 * 2**20


def replay(staging: Staging, live_table: LiveTable, num_batches: int = 3) -> DataFrame:
    """Replay all source rows into a live table in the scratch space and return its contents.

    Rows arrive in their stored order, in `num_batches` batches of roughly equal size. The job is
    stopped after each batch and restarted from its checkpoint to simulate scheduled runs.
    """
    spark = staging.spark
    folder = create_scratch_folder(spark, "replay")
    pending_folder = folder / "waiting"
    input_folder = folder / "inbox"
    warehouse = Warehouse(spark, f"{folder}/warehouse")
    for table_name in live_table.reads:
        (input_folder / table_name).make_folder()
        _write_input_batches(
            staging.raw(table_name), pending_folder / table_name, num_batches
        )

    with with_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": str(
                _estimate_state_partitions(staging, live_table)
            )
        },
    ):
        for batch_id in range(num_batches):
            for table_name in live_table.reads:
                (pending_folder / f"{table_name}/delivery={batch_id}").move_to(
                    input_folder / f"{table_name}/{batch_id}"
                )
            run_available_now(
                spark, live_table.writer(str(input_folder), staging, warehouse)
            )
    return live_table.read(warehouse)


def _estimate_state_partitions(staging: Staging, live_table: LiveTable) -> int:
    """Estimate the number of state partitions from the total input size.

    Spark never coalesces a stream's partitions, but a replay's input size is known in advance.
    """
    spark = staging.spark
    input_bytes = sum(
        estimated_bytes(staging.raw(table_name)) for table_name in live_table.reads
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        input_bytes // _INPUT_BYTES_PER_STATE_STORE,
    )
    return min(shuffle_partitions(spark), num_partitions)


def _write_input_batches(rows: DataFrame, folder: SharedPath, num_batches: int) -> None:
    """Split the rows into batches and write one folder per batch, even if it is empty."""
    indexed = rows.withColumn("position", F.monotonically_increasing_id())
    probabilities = [batch_id / num_batches for batch_id in range(1, num_batches)]
    boundaries = indexed.approxQuantile("position", probabilities, relativeError=0.01)
    batch_id_expr = sum(
        ((F.col("position") > boundary).cast("int") for boundary in boundaries),
        F.lit(0),
    )
    batched = indexed.withColumn("delivery", batch_id_expr).drop("position")
    batched.write.partitionBy("delivery").parquet(str(folder))
    for batch_id in range(num_batches):
        if not (batch_path := folder / f"delivery={batch_id}").exists():
            rows.filter(F.lit(False)).write.parquet(str(batch_path))
