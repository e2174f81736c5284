"""Text exports for external systems, written as plain files to a fixed folder path."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.skew import balanced_join
from tillroll.storage.files import UniqueFolder, SharedPath, TemporaryFolder
from tillroll.storage.tables import StorageFormat

log = logging.getLogger(__name__)

# Archive for previous exports. Spark and Hadoop skip folders with a leading underscore.
REPLACED_FOLDER = "_replaced"

_TIME_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# Spark's defaults trim text, escape with backslashes and rewrite line breaks inside quotes.
LOSSLESS_CSV = StorageFormat(
    "csv",
    {
        "encoding": "UTF-8",
        "escape": '"',
        "header": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "lineSep": "\n",
        "mode": "FAILFAST",
        "multiLine": True,
        "quoteAll": True,
        **_TIME_FORMAT,
    },
)

JSON_LINES = StorageFormat(
    "json", {"ignoreNullFields": False, "mode": "FAILFAST", **_TIME_FORMAT}
)


def export_dataset(
    df: DataFrame, target: str, name: str, storage_format: StorageFormat
) -> DataFrame:
    """Overwrite `<target>/<name>` with `df` and return the data read back from the export.

    Files are staged in a temporary folder, so a failed write leaves the previous export in place.
    On success the previous export is archived in `<target>/_replaced` for the owner to clean up.
    """
    spark = df.sparkSession
    folder = SharedPath(spark, target) / name
    temp_folder = TemporaryFolder(spark, target, "_draft")
    df.write.options(**storage_format.options).save(
        f"{temp_folder}/files", storage_format.file_format
    )
    if folder.exists():
        archive_folder = UniqueFolder(spark, f"{target}/{REPLACED_FOLDER}")
        archive_folder.make_folder()
        folder.move_to(archive_folder / name)
        log.info("the earlier export is now in %s", archive_folder)
    (temp_folder / "files").move_to(folder)
    temp_folder.remove()
    return spark.read.load(
        str(folder), storage_format.file_format, df.schema, **storage_format.options
    )


def build_receipts(timestamped_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return each order row with a `lines` array of unit counts, sorted by product, nulls last.

    Units are counted before being collected, so the array size is bounded by the product count.
    """
    unit_counts = (
        items.filter(F.col("order_id").isNotNull())
        .groupBy("order_id", "product_id")
        .agg(F.count("*").alias("units"))
    )
    sortable_line = F.struct(
        F.isnull("product_id"), F.struct("product_id", "units").alias("line")
    )
    sorted_lines = F.sort_array(F.collect_list(sortable_line))["line"].alias("lines")
    # Repartition first: map-side partial aggregation would only build single-element lists.
    lines = unit_counts.repartition("order_id").groupBy("order_id").agg(sorted_lines)
    orders = timestamped_orders.select("order_id", "ordered_at", "order_total")
    return balanced_join(orders, lines, "order_id", "left").withColumn(
        "lines", F.coalesce("lines", F.array())
    )
