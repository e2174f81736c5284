"""Tests for erasing dormant customers' data."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.shops import collect_sorted_tuples
from tillroll.models import unstored
from tillroll.models.staging import Staging
from tillroll.plans.erasure import ID_COLUMNS, IncompleteErasure, erase_dormant
from tillroll.plans.queries import erase_dormant_customers

CUTOFF = datetime(2024, 1, 1)
ORDERS = [
    {
        "id": "o1",
        "customer": "gone",
        "ordered_at": datetime(2023, 12, 31),
        "order_total": 100,
    },
    {"id": "o2", "customer": "gone", "order_total": 200},
    {
        "id": "o3",
        "customer": "back",
        "ordered_at": datetime(2023, 1, 1),
        "order_total": 300,
    },
    {
        "id": "o4",
        "customer": None,
        "ordered_at": datetime(2023, 6, 1),
        "order_total": 400,
    },
]


@pytest.fixture
def source(make_shop):
    insert_event = {"op": "insert", "changed_at": datetime(2025, 1, 1)}
    return make_shop(
        raw_customers=[
            {"id": customer_id} for customer_id in ("gone", "gone", "back", "idle")
        ],
        raw_orders=ORDERS,
        raw_order_changes=[
            insert_event
            | {"change_id": 1, "id": "o5", "customer": "back", "ordered_at": CUTOFF},
            insert_event | {"change_id": 2, **ORDERS[0]},
        ],
        raw_customer_links=[
            {"customer_id": "idle", "linked_id": linked_id}
            for linked_id in ("gone", None)
        ],
    )


def dump_warehouse_text(warehouse):
    files = Path(warehouse.location).rglob("*.parquet")
    return repr([pq.read_table(file).to_pylist() for file in files])


def test_erasure_removes_ids_from_all_files_and_is_idempotent(
    spark, source, make_shop, warehouse
):
    assert collect_sorted_tuples(
        erase_dormant_customers(spark, source, warehouse.location)
    ) == [
        ("customers", 2, 2, 2),
        ("orders", 4, 2, 1),
        ("raw_customer_links", 1, 1, 1),
        ("raw_customers", 2, 2, 2),
        ("raw_order_changes", 2, 1, 1),
        ("raw_orders", 4, 2, 1),
    ]
    assert "gone" not in dump_warehouse_text(
        warehouse
    ) and "back" in dump_warehouse_text(warehouse)
    anonymized_orders = [order | {"customer": None} for order in ORDERS[:2]]
    expected_df = unstored.orders(
        Staging(spark, make_shop(raw_orders=anonymized_orders + ORDERS[2:]))
    )
    assert collect_sorted_tuples(
        warehouse.table("orders").read()
    ) == collect_sorted_tuples(expected_df)

    tables = {name: warehouse.table(name) for name in ID_COLUMNS}
    folders_before = [table.folders() for table in tables.values()]
    assert (
        collect_sorted_tuples(erase_dormant(tables, CUTOFF), "erased_rows")
        == [(0,)] * 6
    )
    assert [table.folders() for table in tables.values()] == folders_before


def test_erasure_reports_but_keeps_other_jobs_files_with_erased_ids(
    spark, source, warehouse
):
    customers_df = Staging(spark, source).raw("raw_customers")
    (existing_folder,) = (
        warehouse.table("raw_customers").overwrite(customers_df).folders()
    )
    with pytest.raises(IncompleteErasure, match=existing_folder):
        erase_dormant_customers(spark, source, warehouse.location)
    assert Path(existing_folder).exists()
    assert collect_sorted_tuples(warehouse.table("raw_customers").read(), "id") == [
        ("back",),
        ("idle",),
    ]
