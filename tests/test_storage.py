"""Tests for warehouse tables and scratch storage."""

from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.shops import collect_sorted_tuples
from tillroll.operators.frames import create_small_dataframe
from tillroll.storage import tables
from tillroll.storage.files import Journal
from tillroll.storage.scratch import materialize, create_scratch_folder


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_dataframe(
        spark, values, "key string, value int"
    )


@pytest.fixture
def table(warehouse, rows):
    return warehouse.table("t").overwrite(rows(("a", 1), ("a", 2), ("b", 3), (None, 4)))


def test_read_raises_on_missing_table(warehouse):
    assert not warehouse.table("t").exists()
    with pytest.raises(FileNotFoundError):
        warehouse.table("t").read()


def test_overwrite_preserves_existing_reader_snapshot(table, rows):
    snapshot_df = table.read()
    table.overwrite(rows(("z", 9)))
    assert collect_sorted_tuples(table.read()) == [("z", 9)]
    assert snapshot_df.count() == 4


def test_failed_write_leaves_table_unchanged(spark, table):
    original_rows = collect_sorted_tuples(table.read())
    value_col = (
        F.when(F.col("id") == 99, F.raise_error("disk full"))
        .otherwise(0)
        .alias("value")
    )
    failing_df = spark.range(100).select(F.lit("a").alias("key"), value_col)
    with pytest.raises(SparkRuntimeException, match="disk full"):
        table.upsert(failing_df, ["key"], {"batch": 1})
    assert collect_sorted_tuples(table.read()) == original_rows
    assert table.notes() == {}


def test_upsert_append_and_replace_apply_in_commit_order(table, rows):
    table.upsert(rows(("a", 5), (None, 6)), ["key"], {"first": 1})
    table.append(rows(("a", 7), ("c", 8)), {"second": 2})
    table.replace_keys(rows(("b", 0), ("c", 0)).select("key"), rows(("d", 9)))
    assert collect_sorted_tuples(table.read()) == [
        (None, 6),
        ("a", 5),
        ("a", 7),
        ("d", 9),
    ]
    table.replace_where("key < 'c'", rows(("b", 10), ("x", 11)))
    assert collect_sorted_tuples(table.read()) == [(None, 6), ("b", 10), ("d", 9)]
    assert table.notes() == {"first": 1, "second": 2}


def test_upsert_writes_only_incoming_rows(spark, table, rows):
    original_dirs = set(table.folders())
    (new_dir,) = set(table.upsert(rows(("b", 5)), ["key"]).folders()) - original_dirs
    assert original_dirs < set(table.folders())
    assert collect_sorted_tuples(spark.read.parquet(new_dir), "key", "value") == [
        ("b", 5)
    ]


def test_upserts_are_merged_without_rewriting_base_files(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_UPSERTS", 2)
    (base_dir,) = table.folders()
    table.replace_keys(rows(("b", 0)).select("key"), rows())
    for value in range(5):
        table.upsert(rows(("a", value)), ["key"])
        assert len(table.folders()) <= 3
    assert collect_sorted_tuples(table.read()) == [(None, 4), ("a", 4)]
    assert base_dir in table.folders()


def test_upsert_on_different_key_replaces_previously_upserted_rows(table, rows):
    table.upsert(rows(("a", 5)), ["key"]).upsert(rows(("z", 5)), ["value"])
    assert collect_sorted_tuples(table.read()) == [(None, 4), ("b", 3), ("z", 5)]


def test_compaction_writes_single_directory_with_same_partitioning(
    spark, warehouse, rows
):
    table = warehouse.table("t", tables.StorageFormat(partition_by=["key"]))
    original_dirs = (
        table.overwrite(rows(("a", 1), ("b", 2)))
        .upsert(rows(("a", 3)), ["key"])
        .folders()
    )
    (compacted_dir,) = warehouse.table("t").compact().folders()
    assert collect_sorted_tuples(spark.read.parquet(f"{compacted_dir}/key=a")) == [(3,)]
    assert table.unused_folders() == sorted(original_dirs)
    assert warehouse.table_names() == ["t"]


def test_partitioned_table_supports_multiple_appends_and_upserts(warehouse, rows):
    table = warehouse.table("t", tables.StorageFormat(partition_by=["key"]))
    table.append(rows(("a", 1))).append(rows(("b", 2), (None, 3)))
    table.upsert(rows(("a", 4)), ["key"]).upsert(rows(("c", 5)), ["key"])
    assert collect_sorted_tuples(table.read()) == [
        (None, 3),
        ("a", 4),
        ("b", 2),
        ("c", 5),
    ]


def test_append_raises_on_schema_mismatch(table, rows):
    with pytest.raises(ValueError, match="holds struct<key:string,value:int>"):
        table.append(rows(("a", 1)).drop("value"))


def test_journal_rejects_duplicate_version(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    journal.record(1, {"writer": "first"})
    with pytest.raises(FileExistsError):
        journal.record(1, {"writer": "second"})
    assert journal.latest() == {"writer": "first"}


def test_compaction_fails_on_concurrent_write_without_data_loss(
    warehouse, table, rows, monkeypatch
):
    table.append(rows(("c", 5)))
    original_write_files = table.write_files

    def write_with_concurrent_append(compacted_df):
        warehouse.table("t").append(rows(("d", 6)))
        return original_write_files(compacted_df)

    monkeypatch.setattr(table, "write_files", write_with_concurrent_append)
    with pytest.raises(FileExistsError):
        table.compact()
    assert table.read().count() == 6


def test_materialized_dataframe_reads_from_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(10))
    assert materialized_df.count() == 10
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.inputFiles()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "step"
        )
