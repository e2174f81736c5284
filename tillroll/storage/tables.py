"""Versioned output tables with atomic commits.

Spark's overwrite mode deletes the old files before it writes the new ones, so a job that fails
midway leaves nothing readable. Here every write goes to a new folder and becomes visible only once
a small version file references it. Files are immutable. Concurrent writers are not supported.

Upserts are merge-on-read: only the changes are written, and readers merge them until `compact`.
"""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.concurrency import run_concurrently
from tillroll.operators.frames import (
    null_safe_semi_join,
    null_safe_anti_join,
    union_all,
)
from tillroll.storage.buckets import BucketSpec
from tillroll.storage.files import Journal, UniqueFolder, SharedPath

log = logging.getLogger(__name__)

# Optional tombstone flag on upserted rows. If true, the row only deletes stored rows with its key.
IS_DELETION = "_is_deletion"
# Merge the upsert folders at this threshold, so streaming jobs do not accumulate small files.
MAX_UPSERTS = 32
# Fact tables consist mostly of random IDs, which Snappy (Spark's default) compresses poorly.
COMPRESSION = "zstd"

CommitMetadata = Mapping[str, Any]


@dataclass(frozen=True)
class StorageFormat:
    """A Spark file format with its read/write options and partition columns."""

    file_format: str = "parquet"
    options: dict[str, Any] = field(default_factory=dict)
    partition_by: list[str] = field(default_factory=list)

    def write_options(self) -> dict[str, Any]:
        """Return the writer options, applying the default compression codec for Parquet."""
        defaults = {"compression": COMPRESSION} if self.file_format == "parquet" else {}
        return defaults | self.options


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    schema: dict[str, Any] | None = None
    layout: dict[str, Any] = field(default_factory=dict)
    # Maps each data folder to the SQL predicates that identify its superseded rows.
    folders: dict[str, list[str]] = field(default_factory=dict)
    upserts: list[str] = field(default_factory=list)
    upsert_key: list[str] = field(default_factory=list)
    notes: CommitMetadata = field(default_factory=dict)
    buckets: Sequence[Any] | None = None


class StoredTable:
    """A versioned table whose `layout` is fixed by its first write (plain Parquet by default).

    Each write accepts `notes`: metadata, such as a batch ID, committed atomically with the data.
    """

    def __init__(
        self, spark: SparkSession, location: str, layout: StorageFormat | None = None
    ):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._versions = Journal(spark, f"{self.location}/versions")
        self._data = f"{self.location}/data"
        self._first_layout = layout or StorageFormat()
        self._own_folders: list[UniqueFolder] = []

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._current().number > 0

    def notes(self) -> CommitMetadata:
        """Return the metadata from all commits, keeping the latest value for each key."""
        return self._current().notes

    def folders(self) -> list[str]:
        """Return the data folders referenced by the current version."""
        version = self._current()
        return [f"{self._data}/{name}" for name in (*version.folders, *version.upserts)]

    def buckets(self) -> BucketSpec | None:
        """Return the last overwrite's bucket spec. Newer rows are not bucketed until `compact`."""
        buckets = self._current().buckets
        return BucketSpec(*buckets) if buckets else None

    def unused_folders(self) -> list[str]:
        """Return superseded and uncommitted folders, including those of any write in progress."""
        all_folders = {
            f"{self._data}/{name}"
            for name in SharedPath(self.spark, self._data).names()
        }
        return sorted(all_folders.difference(self.folders()))

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._read(self._current())

    def overwrite(
        self,
        df: DataFrame,
        notes: CommitMetadata | None = None,
        buckets: BucketSpec | None = None,
    ) -> Self:
        """Replace the table's data, schema and bucket spec."""
        return self._overwrite(replace(self._current(), buckets=buckets), df, notes)

    def append(self, df: DataFrame, notes: CommitMetadata | None = None) -> Self:
        """Append rows to the table."""
        return self._add(df, [], notes)

    def replace_where(
        self, predicate: str, df: DataFrame, notes: CommitMetadata | None = None
    ) -> Self:
        """Replace the stored rows matching a SQL predicate with the matching rows of `df`.

        With a predicate on partition columns, partition pruning skips the replaced files on read.
        """
        return self._add(df.filter(predicate), [predicate], notes)

    def upsert(
        self, df: DataFrame, key: Sequence[str], notes: CommitMetadata | None = None
    ) -> Self:
        """Insert rows, replacing stored rows with the same key. Key matching is null-safe."""
        if IS_DELETION not in df.columns:
            df = df.withColumn(IS_DELETION, F.lit(False))
        current = self._current_for(df.drop(IS_DELETION), list(key))
        if not current.number:
            return self.overwrite(
                df.filter(~F.col(IS_DELETION)).drop(IS_DELETION), notes
            )
        upsert_folders = current.upserts
        if len(upsert_folders) >= MAX_UPSERTS:
            _, merged_df = self._latest_upserts(current)
            upsert_folders = [self.write_files(merged_df)]
        folder = self.write_files(df.withColumn("_version", F.lit(current.number + 1)))
        return self._commit(
            current, notes, upserts=[*upsert_folders, folder], upsert_key=list(key)
        )

    def replace_keys(
        self, keys_df: DataFrame, df: DataFrame, notes: CommitMetadata | None = None
    ) -> Self:
        """Upsert on the columns of `keys_df`, deleting any of its keys that are absent from `df`."""
        changes_df = df.withColumn(IS_DELETION, F.lit(False)).unionByName(
            keys_df.withColumn(IS_DELETION, F.lit(True)), allowMissingColumns=True
        )
        return self.upsert(changes_df, keys_df.columns, notes)

    def compact(self) -> Self:
        """Rewrite the table as one folder, which is faster to scan and readable without tillroll."""
        current = self._current()
        if len(current.folders) == 1 and not current.upserts:
            return self
        return self._overwrite(current, self._read(current), notes=None)

    def write_files(self, df: DataFrame) -> str:
        """Write `df` to a new, uncommitted folder and return the folder name."""
        layout = self._layout(self._current())
        if layout.partition_by:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            df = df.hint("rebalance", *layout.partition_by)
        folder = self._new_folder()
        writer = df.write.format(layout.file_format).options(**layout.write_options())
        writer.save(str(folder), partitionBy=layout.partition_by or None)
        return folder.name

    def discard_own_leftovers(self) -> None:
        """Delete uncommitted or superseded folders written by this instance."""
        active_folders = self.folders()
        for folder in self._own_folders:
            if str(folder) not in active_folders:
                folder.remove()

    def _read(self, version: _TableVersion) -> DataFrame:
        if not version.number:
            raise FileNotFoundError(f"no table has been stored at {self.location}")
        folders_by_filter = defaultdict(list)
        for name, predicates in version.folders.items():
            row_filter = " AND ".join(
                f"({predicate}) IS NOT TRUE" for predicate in predicates
            )
            folders_by_filter[row_filter or "true"].append(name)
        schema = StructType.fromJson(version.schema)
        base_df = union_all(
            self._scan(version, names, schema).filter(row_filter)
            for row_filter, names in folders_by_filter.items()
        )
        if not version.upserts:
            return base_df
        keys_df, changes_df = self._latest_upserts(version)
        upserts_df = changes_df.filter(~F.col(IS_DELETION)).select(*schema.names)
        return null_safe_anti_join(base_df, keys_df).unionByName(upserts_df)

    def _overwrite(
        self, current: _TableVersion, df: DataFrame, notes: CommitMetadata | None
    ) -> Self:
        name = (
            self._write_buckets(current, df)
            if current.buckets
            else self.write_files(df)
        )
        schema = df.schema.jsonValue()
        return self._commit(
            current, notes, schema=schema, folders={name: []}, upserts=[]
        )

    def _write_buckets(self, version: _TableVersion, df: DataFrame) -> str:
        layout = self._layout(version)
        folder = self._new_folder()
        save_options = {
            "format": layout.file_format,
            "partitionBy": layout.partition_by or None,
        }
        BucketSpec(*version.buckets).write(
            df, folder, **save_options, **layout.write_options()
        )
        return folder.name

    def _new_folder(self) -> UniqueFolder:
        folder = UniqueFolder(self.spark, self._data)
        self._own_folders.append(folder)
        return folder

    def _add(
        self, df: DataFrame, replace_predicates: list[str], notes: CommitMetadata | None
    ) -> Self:
        current = self._current_for(df, upsert_key=None)
        folders = {
            name: sorted({*predicates, *replace_predicates})
            for name, predicates in current.folders.items()
        }
        folders[self.write_files(df)] = []
        return self._commit(
            current, notes, schema=df.schema.jsonValue(), folders=folders
        )

    def _latest_upserts(self, version: _TableVersion) -> tuple[DataFrame, DataFrame]:
        """Return the distinct upserted keys and each key's latest rows, including tombstones."""
        schema = StructType.fromJson(version.schema).add(IS_DELETION, "boolean")
        changes_df = self._scan(
            version, version.upserts, schema.add("_version", "integer")
        )
        latest_versions_df = changes_df.groupBy(*version.upsert_key).agg(
            F.max("_version").alias("_version")
        )
        if len(version.upserts) > 1:
            changes_df = null_safe_semi_join(changes_df, latest_versions_df)
        return latest_versions_df.drop("_version"), changes_df

    def _scan(
        self, version: _TableVersion, names: Sequence[str], schema: StructType
    ) -> DataFrame:
        layout = self._layout(version)
        reader = self.spark.read.format(layout.file_format).options(**layout.options)
        paths = [f"{self._data}/{name}" for name in names]
        # Spark's partition discovery supports only one root path per scan.
        scan_paths = paths if layout.partition_by else [paths]
        return union_all(map(reader.schema(schema).load, scan_paths)).select(
            *schema.names
        )

    def _layout(self, version: _TableVersion) -> StorageFormat:
        return StorageFormat(**version.layout) if version.number else self._first_layout

    def _current(self) -> _TableVersion:
        return _TableVersion(**self._versions.latest() or {})

    def _current_for(
        self, df: DataFrame, upsert_key: list[str] | None
    ) -> _TableVersion:
        """Validate the schema, compact upserts on any other key, and return the current version."""
        current = self._current()
        incoming_schema = df.schema.simpleString()
        table_schema = (
            StructType.fromJson(current.schema).simpleString()
            if current.number
            else incoming_schema
        )
        if incoming_schema != table_schema:
            raise ValueError(
                f"{self.location} holds {table_schema}, not {incoming_schema}"
            )
        if current.upserts and current.upsert_key != upsert_key:
            return self.compact()._current()
        return current

    def _commit(
        self, previous: _TableVersion, notes: CommitMetadata | None, **updates: Any
    ) -> Self:
        version = replace(
            previous,
            number=previous.number + 1,
            layout=asdict(self._layout(previous)),
            notes={**previous.notes, **(notes or {})},
            **updates,
        )
        self._versions.record(version.number, asdict(version))
        log.info("committed version %d of %s", version.number, self.location)
        return self


class Warehouse:
    """A collection of stored tables under one root folder."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def table(self, name: str, layout: StorageFormat | None = None) -> StoredTable:
        """Return a handle to the named table, which may not exist yet."""
        return StoredTable(self.spark, f"{self.location}/{name}", layout)

    def table_names(self) -> list[str]:
        """Return the names of all tables with a committed version."""
        names = SharedPath(self.spark, self.location).names()
        return [name for name in names if self.table(name).exists()]

    def overwrite(
        self,
        tables: Mapping[str, DataFrame],
        buckets: Mapping[str, BucketSpec] | None = None,
    ) -> list[StoredTable]:
        """Overwrite multiple tables concurrently. Each table is committed independently."""
        writes = [
            partial(self.table(name).overwrite, df, buckets=(buckets or {}).get(name))
            for name, df in tables.items()
        ]
        return run_concurrently(self.spark, writes)
