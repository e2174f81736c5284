"""Read raw tables as streams and run streaming queries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.session import with_settings
from tillroll.sources.schemas import RAW_SCHEMAS

# Without a watermark, state grows with the data, so it is kept on disk and not on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.join.stateFormatVersion": "3",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Changelog checkpointing makes commits cheaper, but the changelog is replayed on every restart.
_CHANGELOG_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"
}


def read_raw_stream(
    spark: SparkSession,
    input_folder: str,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder, recursively, using the raw schema of `table_name`."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(str(input_folder))


def start_with_interval(
    spark: SparkSession, writer: DataStreamWriter, seconds: int = 60
) -> StreamingQuery:
    """Start a query with a processing-time trigger, resuming from its checkpoint if one exists."""
    triggered_writer = writer.trigger(processingTime=f"{seconds} seconds")
    return _start_query(spark, triggered_writer, _STATE_SETTINGS | _CHANGELOG_SETTINGS)


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Run a query until it has processed all available input, then stop it."""
    _start_query(
        spark, writer.trigger(availableNow=True), _STATE_SETTINGS
    ).awaitTermination()


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, defaults: Mapping[str, str]
) -> StreamingQuery:
    """Start a query with defaults for unset config keys. The query copies the config at startup."""
    missing_settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    with with_settings(spark, missing_settings):
        return writer.start()
