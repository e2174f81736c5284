"""Helpers for comparing Spark results with their reference SQL definitions."""

import math
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.definitions import load_sql_definition
from tillroll.sources.schemas import RAW_SCHEMAS


def run_sql(source: str, query: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in the source directory."""
    with duckdb.connect() as connection:
        for name in RAW_SCHEMAS:
            connection.read_parquet(f"{source}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_matches_definition(
    result_df: DataFrame, query_name: str, source: str
) -> None:
    """Assert that columns, types and rows match the SQL definition, ignoring row order."""
    expected = run_sql(source, load_sql_definition(query_name))
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result_df.schema.simpleString() == expected_schema.simpleString()
    actual_rows = _sorted_rows(result_df.toArrow())
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        if actual_row != expected_row:
            assert all(
                map(_values_match, actual_row, expected_row)
            ), f"{actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error does not determine row order."""
    exact_values = [value for value in row if not isinstance(value, float)]
    return repr(exact_values), [value for value in row if isinstance(value, float)]


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
