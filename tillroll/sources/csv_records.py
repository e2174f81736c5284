"""Strict parsing and type validation of single-line CSV records.

Spark's CSV reader is permissive: it repairs stray quotes, skips empty lines and accepts amounts
such as `+5`. A load must account for every record, so lines are validated with regular
expressions before casting.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

LOADED = "loaded"
BAD_HEADER = "bad_header"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"

# A field is either fully quoted with inner quotes doubled, or contains no quotes. Possessive
# quantifiers prevent regex backtracking and stack overflows on long text.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

# Required text format for each data type.
_VALUE_PATTERNS = {
    "bigint": r"-?[0-9]+",
    "double": r"[0-9]+(\.[0-9]+)?",
    "boolean": r"(?i:true|false)",
    "timestamp_ntz": r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?",
}


def parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse rows with a `line` and its file's `header`, adding `status` and the `schema` columns.

    The status is the first match among bad_header, malformed, bad_value and loaded. The schema
    columns are null unless the record is loaded. Empty fields become null and nothing is trimmed.
    """
    tokenized = records.withColumn("_fields", _split_fields(F.col("line")))
    text_columns = {
        f"_text_{name}": _unquote_field(F.get("_fields", i))
        for i, name in enumerate(schema.names)
    }
    typed_columns = {
        field.name: _parse_value(F.col(f"_text_{field.name}"), field.dataType)
        for field in schema
    }
    parse_failures = [
        F.col(f"_text_{name}").isNotNull() & F.isnull(name) for name in schema.names
    ]
    header_pattern = f"(?i:{','.join(schema.names)})"
    status = (
        F.when(
            ~_is_full_match(F.col("header"), header_pattern).eqNullSafe(True),
            BAD_HEADER,
        )
        .when(~F.array_size("_fields").eqNullSafe(len(schema)), MALFORMED)
        .when(F.array_contains(F.array(*parse_failures), True), BAD_VALUE)
        .otherwise(LOADED)
    )
    parsed = (
        tokenized.withColumns(text_columns)
        .withColumns(typed_columns)
        .withColumn("status", status)
    )
    is_loaded = F.col("status") == LOADED
    loaded_values = [
        F.when(is_loaded, F.col(name)).alias(name) for name in schema.names
    ]
    # Use a generator to block predicate pushdown. With a plain select, a filter on the status
    # would be pushed down, duplicating the regular expressions for every field reference.
    result_columns = F.inline(F.array(F.struct("status", *loaded_values)))
    return parsed.select(*records.drop("header").columns, result_columns)


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    has_valid_quoting = _is_full_match(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, quoted_fields
    )


def _unquote_field(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    text = F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
    return F.when(~field.isin("", '""'), text)


def _parse_value(text: Column, data_type: DataType) -> Column:
    """Cast `text` to `data_type`, returning null if it is not a valid value."""
    type_name = data_type.simpleString()
    if type_name == "string":
        return text
    return F.when(
        _is_full_match(text, _VALUE_PATTERNS[type_name]), text.try_cast(data_type)
    )
