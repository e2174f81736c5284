"""Load a delivery of CSV files into the typed raw tables.

A delivery is a folder of files or a table with one row per line. Both are first converted to
*records* for each raw table: rows of `table_name`, `file_name`, `line` and the file's `header`.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.concurrency import run_concurrently
from tillroll.functions.text import ascii_lower
from tillroll.operators.frames import union_all
from tillroll.operators.skew import balanced_join
from tillroll.sources.csv_records import LOADED, parse_records
from tillroll.sources.schemas import SHOP_SCHEMAS
from tillroll.storage.files import SharedPath
from tillroll.storage.scratch import materialize
from tillroll.storage.tables import Warehouse

CRLF = "\r\n"
REJECTS_TABLE = "rejected_records"
SHOP_TABLES = tuple(SHOP_SCHEMAS)


def extract_records_from_lines(
    lines: DataFrame, table_names: Sequence[str] = SHOP_TABLES
) -> dict[str, DataFrame]:
    """Extract records from a line table. A missing or ambiguous first line gives a null header."""
    selected_lines = lines.filter(F.col("table_name").isin(*table_names))
    headers = _extract_headers(selected_lines)
    return {
        name: _with_header(selected_lines.filter(F.col("table_name") == name), headers)
        for name in table_names
    }


def read_records_from_folder(
    spark: SparkSession,
    folder: str,
    table_names: Sequence[str] = SHOP_TABLES,
    line_ending: str = CRLF,
) -> dict[str, DataFrame]:
    """Recursively read records from the files in a folder. Large files are split across tasks.

    A file is assigned to the first table named in its path relative to the folder, such as
    `raw_orders.csv`, `raw_orders_0007.csv` or `raw_orders/monday.csv`. Other files are ignored.
    """
    root = SharedPath(spark, folder)
    if not root.exists():
        raise FileNotFoundError(f"there is no folder {folder}")
    reader = spark.read.options(lineSep=line_ending, recursiveFileLookup=True)
    lines = reader.text(str(folder)).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_offset"),
        F.col("value").alias("line"),
    )
    files = _get_file_metadata(lines, root)

    def read_table_records(name: str) -> DataFrame:
        # Spark pushes this filter down to the file listing, so other tables' files are not opened.
        table_lines = lines.filter(F.col("_file").contains(name)).drop("_offset")
        table_files = files.filter(F.col("table_name") == name)
        return _drop_header_lines(
            balanced_join(table_lines, table_files, "_file")
        ).drop("_file")

    return {name: read_table_records(name) for name in table_names}


def write_landing_files(
    lines: DataFrame, folder: str, lines_per_file: int = 1_000_000
) -> None:
    """Write a line table to a new folder as CSV files with CRLF line endings.

    Files longer than `lines_per_file` are split into parts, each with the header, so that no
    single task has to write the whole file.
    """
    partition_columns = ["table_name", "file_name", "part"]
    part = F.floor(F.col("line_no") / lines_per_file)
    records = _with_header(lines, _extract_headers(lines)).withColumn("part", part)
    headers = records.select(
        *partition_columns, F.coalesce("header", F.lit("")).alias("line")
    ).distinct()
    (
        records.select(*partition_columns, "line", "line_no")
        .unionByName(headers, allowMissingColumns=True)
        .repartition(*partition_columns)
        .sortWithinPartitions(*partition_columns, F.asc_nulls_first("line_no"))
        .drop("line_no")
        .write.partitionBy(*partition_columns)
        .text(str(folder), lineSep=CRLF)
    )


def load_records(
    records: Mapping[str, DataFrame],
    raw_warehouse: Warehouse,
    keep: Sequence[str] = (),
    standing: Mapping[str, DataFrame] | None = None,
) -> None:
    """Overwrite the typed tables named in `records`, and store rejected records with a reason.

    Other tables and their rejects are unchanged. `keep` lists passthrough columns, such as
    `line_id`, to store with the typed ones. `standing` holds existing rows to union with the load.
    """
    is_loaded = F.col("status") == LOADED

    def load_table(name: str) -> DataFrame:
        schema = SHOP_SCHEMAS[name]
        rejected_line = F.when(~is_loaded, F.col("line"))
        # Parsing is the most expensive step, so materialize it once for the table and the rejects.
        parsed = materialize(
            parse_records(records[name], schema).withColumn("line", rejected_line)
        )
        loaded = parsed.filter(is_loaded).select(*keep, *schema.names)
        if name in (standing or ()):
            loaded = loaded.unionByName(standing[name], allowMissingColumns=True)
        raw_warehouse.table(name).overwrite(loaded)
        return parsed.filter(~is_loaded).drop(*schema.names)

    rejected_dfs = run_concurrently(
        raw_warehouse.spark, [partial(load_table, name) for name in records]
    )
    rejects = union_all(rejected_dfs)
    rejects_table = raw_warehouse.table(REJECTS_TABLE)
    if rejects_table.exists():
        other_rejects = rejects_table.read().filter(~F.col("table_name").isin(*records))
        rejects = rejects.unionByName(other_rejects, allowMissingColumns=True)
    rejects_table.overwrite(rejects)


def read_rejected_records(
    raw_warehouse: Warehouse, table_names: Sequence[str] = SHOP_TABLES
) -> DataFrame:
    """Return the records rejected by the latest load of each given table."""
    return (
        raw_warehouse.table(REJECTS_TABLE)
        .read()
        .filter(F.col("table_name").isin(*table_names))
    )


def summarize_load(
    raw_warehouse: Warehouse, table_names: Sequence[str] = SHOP_TABLES
) -> DataFrame:
    """Count loaded rows, rejected records and null values in loaded rows for each stored table."""
    loaded_counts = [
        raw_warehouse.table(name)
        .read()
        .select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("loaded_rows"),
            F.lit(0).alias("rejected_rows"),
            sum(F.count_if(F.isnull(column)) for column in schema.names).alias(
                "null_fields"
            ),
        )
        for name, schema in SHOP_SCHEMAS.items()
        if name in table_names
    ]
    counts_per_reject = {
        "loaded_rows": F.lit(0),
        "rejected_rows": F.lit(1),
        "null_fields": F.lit(0),
    }
    rejects = (
        read_rejected_records(raw_warehouse, table_names)
        .select("table_name")
        .withColumns(counts_per_reject)
    )
    totals = [F.sum(metric).alias(metric) for metric in counts_per_reject]
    return union_all([*loaded_counts, rejects]).groupBy("table_name").agg(*totals)


def _with_file_key(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_file", F.concat_ws("/", "table_name", "file_name"))


def _extract_headers(lines: DataFrame) -> DataFrame:
    headers_match = F.min(ascii_lower("line")) == F.max(ascii_lower("line"))
    header = F.when(headers_match, F.min("line")).alias("header")
    return materialize(
        _with_file_key(lines).filter(F.col("line_no") == 1).groupBy("_file").agg(header)
    )


def _with_header(lines: DataFrame, headers: DataFrame) -> DataFrame:
    records = _with_file_key(lines).filter(F.col("line_no") != 1)
    return balanced_join(records, headers, "_file", "left").drop("_file")


def _get_file_metadata(lines: DataFrame, folder: SharedPath) -> DataFrame:
    """Return the `header`, `file_name` and `table_name` of each file."""
    first_line = F.min_by("line", "_position")
    # A file with different line endings is read as one line. Null its header so it is rejected.
    header = F.when(~first_line.rlike(r"[\r\n]"), first_line).alias("header")
    folder_url_pattern = rf"\A[^:]+:(//[^/]*)?(/[^/]+){{{folder.depth()}}}/"
    relative_path = F.regexp_replace("_file", folder_url_pattern, "")
    return materialize(
        lines.filter(F.col("_offset") == 0)
        .withColumn("_position", F.monotonically_increasing_id())
        .groupBy("_file")
        .agg(header)
        .withColumn(
            "file_name",
            F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))),
        )
        .withColumn(
            "table_name", F.regexp_extract("file_name", "|".join(SHOP_SCHEMAS), 0)
        )
    )


def _drop_header_lines(lines: DataFrame) -> DataFrame:
    """Drop one line matching the header from each file, since text files have no line numbers."""
    matches_header = F.col("line").eqNullSafe(F.col("header"))
    row_number = F.row_number().over(Window.partitionBy("_file").orderBy("line"))
    duplicate_headers = (
        lines.filter(matches_header)
        .withColumn("_copy", row_number)
        .filter(F.col("_copy") > 1)
    )
    return lines.filter(~matches_header).unionByName(duplicate_headers.drop("_copy"))
