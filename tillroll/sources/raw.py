"""Read raw tables and validate them against their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, IntegralType

from tillroll.sources.schemas import RAW_SCHEMAS
from tillroll.storage.files import SharedPath
from tillroll.storage.tables import Warehouse

CATALOG_PREFIX = "catalog:"


class SourceError(Exception):
    """Raised when a raw table is missing or does not match its declared schema."""


def read_raw(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a raw table and conform it to its declared schema.

    `source` is a folder containing `<name>.parquet`, a warehouse populated by the CSV loader, or
    `catalog:<database>`. The schema is validated first, because Spark would silently read a
    missing Parquet column as nulls.
    """
    df = _read_if_exists(spark, str(source), name)
    if df is None:
        raise SourceError(f"there is no table {name} in {source}")
    actual_fields = {field.name.lower(): field for field in df.schema}
    for declared in RAW_SCHEMAS[name]:
        actual = actual_fields.get(declared.name)
        if actual is None:
            raise SourceError(f"{name} in {source} has no column {declared.name}")
        if not _is_compatible_type(actual.dataType, declared.dataType):
            raise SourceError(
                f"{name}.{declared.name} in {source} is {actual.dataType.simpleString()}, "
                f"not {declared.dataType.simpleString()}"
            )
    return df.to(RAW_SCHEMAS[name])


def has_raw_table(spark: SparkSession, source: str, name: str) -> bool:
    """Return whether the raw table exists in the source."""
    return _read_if_exists(spark, str(source), name) is not None


def list_raw_tables(spark: SparkSession, source: str) -> list[str]:
    """List the raw tables in the source, raising `SourceError` if there are none."""
    table_names = [name for name in RAW_SCHEMAS if has_raw_table(spark, source, name)]
    if not table_names:
        raise SourceError(f"there are no raw tables in {source}")
    return table_names


def resolve_source(spark: SparkSession, source: str) -> str:
    """Fully qualify a source so that other jobs can use it from any working directory."""
    return (
        source if source.startswith(CATALOG_PREFIX) else SharedPath(spark, source).url()
    )


def _read_if_exists(spark: SparkSession, source: str, name: str) -> DataFrame | None:
    if source.startswith(CATALOG_PREFIX):
        qualified_name = f"{source.removeprefix(CATALOG_PREFIX)}.{name}"
        if spark.catalog.tableExists(qualified_name):
            return spark.table(qualified_name)
    elif (parquet_path := SharedPath(spark, f"{source}/{name}.parquet")).exists():
        return spark.read.parquet(str(parquet_path))
    elif (table := Warehouse(spark, source).table(name)).exists():
        return table.read()
    return None


def _is_compatible_type(actual: DataType, declared: DataType) -> bool:
    """Allow only exact matches and integer widening, since other casts could change values."""
    both_integers = isinstance(actual, IntegralType) and isinstance(
        declared, IntegralType
    )
    return both_integers or actual == declared
