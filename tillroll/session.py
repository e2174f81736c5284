"""Create Spark sessions and temporarily override their configuration."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def get_or_create_session() -> SparkSession:
    """Return the active or spark-submit session, falling back to a new local session."""
    if SparkSession.getActiveSession() or "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.getOrCreate()
    return create_local_session(os.cpu_count() or 1)


def create_local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a local session with one shuffle partition per core; `settings` override defaults."""
    defaults = {
        "spark.app.name": "tillroll",
        "spark.buffer.pageSize": "2m",
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "8g",
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Let AQE avoid sorts by using a shuffled hash join when every partition is small enough.
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
        # Reduce query planning and codegen overhead, which dominates runtime on small data.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.explainMode": "simple",
    }
    return SparkSession.builder.config(
        map={**defaults, **(settings or {})}
    ).getOrCreate()


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
