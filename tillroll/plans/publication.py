"""Publish a warehouse to the Spark catalog so any session can query it without this library.

Marts and raw tables are registered as external tables. Each version is written to a new directory
before the table location is updated, so readers never see a partial write.

Large raw item and order tables are bucketed by order id, as is the item mart, so builds avoid
shuffling on that key again. Spark cannot alter a table's bucket spec. When the bucket count changes
(as the data doubles), the table is dropped and recreated, and is briefly unavailable.
"""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillroll.models.catalog import Mart
from tillroll.models.staging import RAW_TABLES, Staging
from tillroll.models.staging_sql import CENTS_TO_DOLLARS, string_literal, view_query
from tillroll.sources.buckets import ORDER_ID_COLUMNS, choose_order_bucket_count
from tillroll.sources.raw import CATALOG_PREFIX, resolve_source
from tillroll.storage.buckets import BucketSpec
from tillroll.storage.files import Journal, SharedPath
from tillroll.storage.tables import StoredTable, Warehouse


def get_raw_area(warehouse: Warehouse) -> Warehouse:
    """Return the area that stores the warehouse's own raw tables."""
    return Warehouse(warehouse.spark, f"{warehouse.location}/raw")


@dataclass(frozen=True)
class Publication:
    """Publishes a warehouse's models to `schema` and its raw tables to `<schema>_raw`."""

    warehouse: Warehouse
    schema: str

    @classmethod
    def start(cls, warehouse: Warehouse, schema: str) -> "Publication":
        """Record `schema` as the publication target for all future builds and refreshes."""
        if not re.fullmatch(r"[A-Za-z_]\w*", schema, re.ASCII):
            raise ValueError(f"{schema!r} is not a plain schema name")
        version = (_publication_journal(warehouse).latest() or {"number": 0})[
            "number"
        ] + 1
        _publication_journal(warehouse).record(
            version, {"number": version, "schema": schema}
        )
        return cls(warehouse, schema)

    @classmethod
    def of(cls, warehouse: Warehouse) -> "Publication | None":
        """Return the warehouse's most recently started publication, or None if there is none."""
        entry = _publication_journal(warehouse).latest()
        return cls(warehouse, entry["schema"]) if entry else None

    @property
    def source(self) -> str:
        """The source identifier of the published raw tables. Builds that use it skip the copy."""
        return f"{CATALOG_PREFIX}{self.schema}_raw"

    def show_staging(self, staging: Staging) -> None:
        """Publish copies of the raw tables, the function `cents_to_dollars`, and the views."""
        spark = self.warehouse.spark
        raw_area = get_raw_area(self.warehouse)
        for schema, area in {
            self.schema: self.warehouse,
            f"{self.schema}_raw": raw_area,
        }.items():
            location_clause = self._at(f"{area.location}/catalog")
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} {location_clause}")
        if staging.source != self.source:
            if resolve_source(spark, staging.source) != resolve_source(
                spark, raw_area.location
            ):
                _copy_raw_tables(staging, raw_area)
            for name in RAW_TABLES.values():
                self.show_raw_table(name)

        function_name = f"{self.schema}.cents_to_dollars"
        spark.sql(f"CREATE FUNCTION IF NOT EXISTS {function_name}{CENTS_TO_DOLLARS}")
        for view in RAW_TABLES:
            query = view_query(view, f"{self.schema}_raw", function_name, staging.rules)
            spark.sql(f"CREATE OR REPLACE VIEW {self.schema}.{view} AS {query}")

    def show_raw_table(self, name: str) -> None:
        """Publish the current version of a table in the warehouse's raw area."""
        self._point(
            f"{self.schema}_raw.{name}", get_raw_area(self.warehouse).table(name)
        )

    def show_mart(self, name: str) -> None:
        """Publish the current version of a mart."""
        self._point(f"{self.schema}.{name}", self.warehouse.table(name))

    def read_mart(self, name: str) -> DataFrame:
        """Read a published mart through the catalog, Spark's only source of bucketing metadata."""
        return self.warehouse.spark.table(f"{self.schema}.{name}")

    def buckets_for(self, mart: Mart) -> BucketSpec | None:
        """Return the bucket spec, if any, that aligns a mart with the published items and orders."""
        item_spec = get_raw_area(self.warehouse).table("raw_items").buckets()
        return (
            BucketSpec(mart.bucket_by, item_spec.number)
            if item_spec and mart.bucket_by
            else None
        )

    def _point(self, name: str, table: StoredTable) -> None:
        spark = table.spark
        (path,) = table.compact().folders()
        buckets = table.buckets()
        if spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise FileExistsError(
                    f"{name} is taken by something that was not published here"
                )
            if self._declared_buckets(name) == buckets:
                spark.sql(f"ALTER TABLE {name} SET {self._at(path)}")
                return
        ddl = table.read().schema.toDDL()
        bucket_clause = (
            f"CLUSTERED BY ({buckets.column}) INTO {buckets.number} BUCKETS"
            if buckets
            else ""
        )
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(
            f"CREATE TABLE {name} ({ddl}) USING parquet {bucket_clause} {self._at(path)}"
        )

    def _declared_buckets(self, name: str) -> BucketSpec | None:
        metadata_rows = self.warehouse.spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        metadata = {label: value for label, value, _ in metadata_rows}
        if "Num Buckets" not in metadata:
            return None
        return BucketSpec(
            metadata["Bucket Columns"].strip("[`]"), int(metadata["Num Buckets"])
        )

    def _at(self, path: str) -> str:
        return (
            f"LOCATION {string_literal(SharedPath(self.warehouse.spark, path).url())}"
        )


def _copy_raw_tables(staging: Staging, raw_area: Warehouse) -> None:
    tables = {name: staging.raw(name) for name in RAW_TABLES.values()}
    num_buckets = choose_order_bucket_count(tables["raw_items"], tables["raw_orders"])
    buckets = {
        name: BucketSpec(key, num_buckets)
        for name, key in ORDER_ID_COLUMNS.items()
        if num_buckets
    }
    raw_area.overwrite(tables, buckets)


def _publication_journal(warehouse: Warehouse) -> Journal:
    return Journal(warehouse.spark, f"{warehouse.location}/publications")
