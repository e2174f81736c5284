"""Hash bucketing, which avoids a shuffle in joins and aggregations on the bucket key."""

from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame

from tillroll.storage.files import SharedPath


class BucketSpec(NamedTuple):
    """The column to bucket by and the number of buckets."""

    column: str
    number: int

    def write(self, df: DataFrame, folder: SharedPath, **options: Any) -> DataFrame:
        """Write `df` to a new folder and read it back as a bucketed table."""
        spark = df.sparkSession
        table_name = f"tillroll_buckets_{uuid4().hex}"
        writer = df.repartition(self.number, self.column).write.bucketBy(
            self.number, self.column
        )
        # Bucketed writes require a catalog table. It is external, so dropping it keeps the files.
        try:
            writer.saveAsTable(table_name, path=folder.url(), **options)
            return spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table_name}")
