"""Tests for raw table reads, CSV ingestion and exports."""

import csv
import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.shops import EDGE_CASE_NAMES, collect_sorted_tuples
from tillroll.sources import csv_delivery, exports, queries
from tillroll.sources.raw import SourceError, read_raw


class TestReadRaw:
    def test_raises_on_missing_table(self, spark, tmp_path):
        with pytest.raises(SourceError, match="no table raw_items"):
            read_raw(spark, tmp_path, "raw_items")

    @pytest.mark.parametrize(
        ("columns", "complaint"),
        [
            ({"id": ["a"]}, "no column name"),
            ({"id": [1], "name": ["a"]}, "bigint, not string"),
        ],
    )
    def test_raises_on_schema_mismatch(self, spark, tmp_path, columns, complaint):
        pq.write_table(pa.table(columns), tmp_path / "raw_customers.parquet")
        with pytest.raises(SourceError, match=complaint):
            read_raw(spark, tmp_path, "raw_customers")

    def test_selects_declared_columns_from_catalog_table(self, spark):
        spark.sql("CREATE DATABASE shop_raw")
        source_df = spark.sql("SELECT 'Ann' AS NAME, 7 AS extra, 'c1' AS ID")
        source_df.write.saveAsTable("shop_raw.raw_customers")
        customers_df = read_raw(spark, "catalog:shop_raw", "raw_customers")
        assert customers_df.first().asDict() == {"id": "c1", "name": "Ann"}


def write_lines(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\r\n" for line in lines).encode())


def test_loads_csv_directory_and_records_rejection_reasons(spark, tmp_path, warehouse):
    # The invalid records are synthetic. The root directory name must not determine target tables.
    input_dir = tmp_path / "raw_orders inbox"
    write_lines(
        input_dir / "raw_customers.csv",
        "ID,NAME",
        'c1,"open',
        "ID,NAME",
        "c2, NULL\\ ",
        "",
    )
    write_lines(input_dir / "raw_customers_2+ü.csv", "name,id", "Bo,c3")
    write_lines(
        input_dir / "raw_stores" / "north.csv",
        "id,name,opened_at,tax_rate",
        's1,"Quay, ""B""",2016-09-11T23:59:59.9999,0.0505',
        "s2,Halt,2023-02-29T00:00:00,0.04",
    )
    write_lines(input_dir / "notes.csv", "a", "b")
    csv_delivery.load_records(
        csv_delivery.read_records_from_folder(spark, str(input_dir)), warehouse
    )

    customers_df = read_raw(spark, warehouse.location, "raw_customers")
    assert collect_sorted_tuples(customers_df) == [("ID", "NAME"), ("c2", " NULL\\ ")]
    assert collect_sorted_tuples(warehouse.table("raw_stores").read()) == [
        ("s1", 'Quay, "B"', datetime(2016, 9, 11, 23, 59, 59, 999900), 0.0505)
    ]
    rejects_df = warehouse.table(csv_delivery.REJECTS_TABLE).read()
    assert collect_sorted_tuples(rejects_df, "file_name", "line", "status") == [
        ("raw_customers.csv", "", "malformed"),
        ("raw_customers.csv", 'c1,"open', "malformed"),
        ("raw_customers_2+ü.csv", "Bo,c3", "bad_header"),
        ("raw_stores/north.csv", "s2,Halt,2023-02-29T00:00:00,0.04", "bad_value"),
    ]


def test_file_with_lf_line_endings_is_recorded_in_rejects(spark, tmp_path, warehouse):
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    (input_dir / "raw_customers.csv").write_bytes(b"id,name\nc1,Ann\n")
    records_by_table = csv_delivery.read_records_from_folder(
        spark, str(input_dir), ["raw_customers"]
    )
    csv_delivery.load_records(records_by_table, warehouse)
    rejects_df = warehouse.table(csv_delivery.REJECTS_TABLE).read()
    assert collect_sorted_tuples(rejects_df, "line", "status") == [
        ("id,name\nc1,Ann\n", "bad_header")
    ]
    assert warehouse.table_names() == ["raw_customers", csv_delivery.REJECTS_TABLE]


def test_file_split_across_partitions_drops_only_header(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    lines = [f"c{index},name" for index in range(300)]
    write_lines(tmp_path / "raw_customers.csv", "id,name", *lines)
    records_df = csv_delivery.read_records_from_folder(spark, str(tmp_path))[
        "raw_customers"
    ]
    assert collect_sorted_tuples(records_df, "header", "line") == [
        ("id,name", line) for line in sorted(lines)
    ]


def test_large_landing_file_is_split_into_parts_with_headers(
    spark, make_shop, tmp_path
):
    file_metadata = {"table_name": "raw_customers", "file_name": "c.csv"}
    lines = [
        file_metadata | {"line_no": n, "line": text}
        for n, text in enumerate(["id,name", *"abcde"], 1)
    ]
    lines_df = read_raw(spark, make_shop(raw_csv_lines=lines[::-1]), "raw_csv_lines")
    csv_delivery.write_landing_files(
        lines_df, str(tmp_path / "landed"), lines_per_file=4
    )
    parts = sorted(path.read_bytes() for path in (tmp_path / "landed").rglob("part-*"))
    assert parts == [b"id,name\r\na\r\nb\r\n", b"id,name\r\nc\r\nd\r\ne\r\n"]


def test_latest_csv_export_is_readable_by_stdlib_csv(spark, make_shop, warehouse):
    for names in (["from an earlier export"], EDGE_CASE_NAMES):
        source = make_shop(raw_customers=[{"name": name} for name in names])
        queries.export_customers_csv(spark, source, warehouse.location)
    export_dir = f"{warehouse.location}/customers_csv"
    exported_names = []
    for path in Path(export_dir).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            exported_names += [row["customer_name"] for row in csv.DictReader(file)]
    assert sorted(exported_names) == sorted(EDGE_CASE_NAMES)


def test_direct_read_returns_only_last_successful_export(spark, tmp_path):
    for df in (spark.range(5), spark.range(2)):
        exports.export_dataset(df, str(tmp_path), "numbers", exports.JSON_LINES)
    failing_df = spark.range(1).selectExpr("int(raise_error('broken')) AS id")
    with pytest.raises(Exception, match="broken"):
        exports.export_dataset(failing_df, str(tmp_path), "numbers", exports.JSON_LINES)
    assert collect_sorted_tuples(spark.read.json(f"{tmp_path}/numbers")) == [(0,), (1,)]
    assert spark.read.json(str(tmp_path), recursiveFileLookup=True).count() == 2


def test_loading_one_table_preserves_rejects_of_other_tables(
    spark, messy_shop, warehouse
):
    initial_load_result = collect_sorted_tuples(
        queries.load_orders_csv(spark, messy_shop, warehouse.location)
    )
    order_rejects = collect_sorted_tuples(
        csv_delivery.read_rejected_records(warehouse), "table_name", "line"
    )
    for _ in range(2):
        queries.load_csv_seed(spark, messy_shop, warehouse.location, "raw_items")
    rejects = collect_sorted_tuples(
        csv_delivery.read_rejected_records(warehouse), "table_name", "line"
    )
    assert rejects == [("raw_items", "i,o"), *order_rejects]
    assert collect_sorted_tuples(
        csv_delivery.summarize_load(warehouse, ["raw_items"])
    ) == [("raw_items", 2, 1, 3)]
    assert (
        collect_sorted_tuples(
            queries.load_orders_csv(spark, messy_shop, warehouse.location)
        )
        == initial_load_result
    )


def test_receipt_is_exported_as_single_json_line(spark, make_shop, warehouse):
    order = {
        "id": "o",
        "ordered_at": datetime(2024, 5, 1, 8, 0, 0, 7),
        "order_total": 1050,
    }
    items = [{"order_id": "o", "sku": sku} for sku in (None, "b", "a", "b")]
    source = make_shop(raw_orders=[order], raw_items=items)
    queries.export_receipts_json(spark, source, warehouse.location)
    export_dir = f"{warehouse.location}/receipts_json"
    (line,) = [
        text
        for path in Path(export_dir).glob("*.json")
        for text in path.read_text().split()
    ]
    assert json.loads(line) == {
        "order_id": "o",
        "ordered_at": "2024-05-01T08:00:00.000007",
        "order_total": 10.5,
        "lines": [
            {"product_id": "a", "units": 1},
            {"product_id": "b", "units": 2},
            {"product_id": None, "units": 1},
        ],
    }
