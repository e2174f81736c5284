"""Tests for builds and incremental updates: write scope, failure recovery, and idempotency."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.shops import collect_sorted_tuples
from tillroll.models.catalog import MARTS
from tillroll.models.history import build_product_history
from tillroll.models.staging import Staging
from tillroll.plans import backfill, build, changes, gate, history, refresh
from tillroll.plans.queries import build_from_csv, resume_build
from tillroll.quality.declared import REPORT_TABLE
from tillroll.sources.raw import SourceError
from tillroll.storage.tables import StoredTable


def make_order(order_id, customer, month, total=550):
    amounts = {"subtotal": 500, "tax_paid": 50, "order_total": total}
    return {
        "id": order_id,
        "customer": customer,
        "ordered_at": datetime(2024, month, 5),
        **amounts,
    }


def make_change(change_id, op, row):
    return {
        "change_id": change_id,
        "op": op,
        "changed_at": datetime(2025, 1, change_id),
        **row,
    }


VALID_ORDERS = [
    make_order("a", "ann", 1),
    make_order("b", "bo", 2),
    make_order("c", "cy", 3),
]


@pytest.fixture
def shop(spark, make_shop):
    """Return a Staging factory whose default tables pass every check and can be overridden."""
    valid_tables = {
        "raw_customers": [{"id": name} for name in ("ann", "bo", "cy", "di")],
        "raw_orders": VALID_ORDERS,
        "raw_items": [
            {"id": f"i{name}", "order_id": name, "sku": "melt"} for name in "abc"
        ],
        "raw_stores": [{"id": "quay"}],
        "raw_products": [{"sku": "melt", "price": 500}],
        "raw_supplies": [{"id": "bread", "sku": "melt", "cost": 40}],
    }
    return lambda **overrides: Staging(spark, make_shop(**valid_tables | overrides))


@pytest.fixture
def stop_at(monkeypatch):
    """Interrupt the next write to a table after its files are written but before it commits."""
    original_write_files = StoredTable.write_files

    def inject_failure(table_name):
        def write_then_fail(table, df):
            folder = original_write_files(table, df)
            if table.location.endswith(f"/{table_name}"):
                monkeypatch.undo()
                raise InterruptedError
            return folder

        monkeypatch.setattr(StoredTable, "write_files", write_then_fail)
        return pytest.raises(InterruptedError)

    return inject_failure


def read_marts(warehouse):
    return {
        mart.name: collect_sorted_tuples(warehouse.table(mart.name).read())
        for mart in MARTS
    }


def test_build_is_idempotent_and_passes_all_checks_on_valid_data(shop, warehouse):
    first, second = (
        collect_sorted_tuples(build.build_warehouse(shop(), warehouse))
        for _ in range(2)
    )
    assert first == second
    assert (
        collect_sorted_tuples(warehouse.table(REPORT_TABLE).read(), "failures")
        == [(0,)] * 27
    )


def test_missing_source_fails_build_before_any_write(spark, tmp_path, warehouse):
    with pytest.raises(SourceError):
        build.build_warehouse(Staging(spark, tmp_path), warehouse)
    assert not Path(warehouse.location).exists()


def test_resume_skips_completed_marts_and_rebuilds_stale_marts(
    shop, warehouse, stop_at
):
    build.build_marts(shop(), warehouse)
    updated_staging = shop(raw_orders=VALID_ORDERS[:2])
    with stop_at("orders"):
        build.build_marts(updated_staging, warehouse, resume=True)
    assert warehouse.table("orders").read().count() == 3
    assert warehouse.table("orders").unused_folders() == []
    committed_folders = warehouse.table("order_items").folders()

    build.build_marts(updated_staging, warehouse, resume=True)
    status = {row.model: row for row in build.mart_status(warehouse).collect()}
    expected_runs = {"supplies": 2, "order_items": 2, "orders": 3, "customers": 3}
    assert {name: status[name].built_in_run for name in expected_runs} == expected_runs
    assert status["orders"].row_count == 2
    assert warehouse.table("order_items").folders() == committed_folders


def test_resume_build_leaves_no_orphan_files(spark, messy_shop, warehouse):
    resume_build(spark, messy_shop, warehouse.location)
    on_disk_df = spark.read.parquet(
        f"{warehouse.location}/orders/data", recursiveFileLookup=True
    )
    assert on_disk_df.count() == Staging(spark, messy_shop).orders.count()


def test_build_from_csv_raises_on_amount_overflow(spark, messy_shop):
    with pytest.raises(Exception, match="cents is too large for a dollar amount"):
        build_from_csv(spark, messy_shop)


def test_failed_model_blocks_only_downstream_models(shop, warehouse):
    assert not gate.build_gated(shop(), warehouse).failed
    folders_before = warehouse.table("customers").folders()

    repriced_staging = shop(raw_products=[{"sku": "melt", "price": 600}])
    result = gate.build_gated(repriced_staging, warehouse)
    assert result.failed
    assert result.outcomes["orders"] == (gate.FAILED, 3, 3)
    assert result.outcomes["customers"] == (gate.SKIPPED, None, None)
    assert result.outcomes["daily_sales"] == (gate.PASSED, 3, 0)
    assert warehouse.table("customers").folders() == folders_before


def test_failures_within_limit_only_warn_and_skips_propagate_downstream(
    shop, warehouse
):
    invalid_staging = shop(
        raw_stores=[{"id": "quay"}, {"id": None}], raw_items=[{"id": None}]
    )
    outcomes = gate.build_gated(invalid_staging, warehouse, failure_limit=0.5).outcomes
    assert outcomes["stg_locations"] == (gate.WARNED, 2, 1)
    skipped = [
        name for name, outcome in outcomes.items() if outcome.status == gate.SKIPPED
    ]
    assert sorted(skipped) == ["customers", "daily_sales", "order_items", "orders"]
    assert not warehouse.table("order_items").exists()


def test_merge_changes_is_atomic_and_idempotent(shop, warehouse, stop_at):
    change_log = [
        make_change(1, "delete", {"id": "a"}),
        make_change(2, "update", make_order("d", "di", 4)),
    ]
    staging = shop(raw_order_changes=change_log)
    table = warehouse.table("current").overwrite(staging.raw("raw_orders"))
    with stop_at("current"):
        changes.merge_changes(table, staging.raw("raw_order_changes"))
    assert collect_sorted_tuples(table.read(), "id") == [("a",), ("b",), ("c",)]
    for _ in range(2):
        changes.merge_changes(table, staging.raw("raw_order_changes"))
        assert collect_sorted_tuples(table.read(), "id") == [("b",), ("c",), ("d",)]


def test_incremental_refresh_matches_full_rebuild(spark, shop, warehouse):
    first_update = make_order("a", "bo", 4)
    second_update = make_order("a", "di", 5)
    staging = shop(
        raw_order_changes=[
            make_change(1, "update", first_update),
            make_change(2, "update", second_update),
        ]
    )
    change_log = staging.raw("raw_order_changes")
    build.build_marts(staging, warehouse)

    customers = warehouse.table("customers")
    folders_before = set(customers.folders())
    refresh.refresh_warehouse(warehouse, staging, change_log.filter("change_id = 1"))
    written_df = spark.read.parquet(*set(customers.folders()) - folders_before)
    assert collect_sorted_tuples(written_df, "customer_id") == [("ann",), ("bo",)]

    for _ in range(2):
        refresh.refresh_warehouse(warehouse, staging, change_log)
    refreshed_marts = read_marts(warehouse)
    build.build_marts(shop(raw_orders=[second_update, *VALID_ORDERS[1:]]), warehouse)
    assert refreshed_marts == read_marts(warehouse)


def test_backfill_is_retryable_and_clears_months_with_no_source_rows(
    shop, warehouse, stop_at
):
    table = backfill.monthly_item_table(warehouse)
    backfill.backfill(table, shop(), backfill.MonthRange())

    updated_staging = shop(
        raw_orders=[
            make_order("a", "ann", 1),
            make_order("b", "bo", 3),
            make_order("c", "cy", 3),
        ]
    )
    month_range = backfill.MonthRange(date(2024, 2, 1), date(2024, 4, 1))
    with stop_at("order_items_by_month"):
        backfill.backfill(table, updated_staging, month_range)
    backfill.backfill(table, updated_staging, month_range)
    assert collect_sorted_tuples(
        backfill.month_summary(table), "order_month", "written_in_run", "row_count"
    ) == [
        (date(2024, 1, 1), 1, 1),
        (date(2024, 3, 1), 2, 2),
    ]


@pytest.mark.parametrize(
    "bounds", [(date(2024, 1, 2), None), (date(2024, 2, 1), date(2024, 2, 1))]
)
def test_month_range_rejects_partial_months_and_empty_ranges(bounds):
    with pytest.raises(ValueError, match="month"):
        backfill.MonthRange(*bounds)


def test_incremental_history_merge_matches_full_load(spark, messy_shop, warehouse):
    updates_df = Staging(spark, messy_shop).product_saves
    table = warehouse.table("history").overwrite(
        build_product_history(updates_df.limit(0))
    )
    for year, month in [(2023, 12), (2024, 1), (2024, 2), (2024, 2), (2024, 3)]:
        batch_df = updates_df.filter(f"month(valid_from) = {month}")
        history.merge_product_saves(table, batch_df, since=datetime(year, month, 1))
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        build_product_history(updates_df)
    )


def test_late_arriving_update_backdates_valid_from(shop, warehouse):
    price_by_month = {1: 500, 3: 600, 2: 600}
    updates_df = shop(
        raw_product_versions=[
            {
                "version_id": n,
                "sku": "melt",
                "price": price,
                "updated_at": datetime(2024, month, 1),
            }
            for n, (month, price) in enumerate(price_by_month.items())
        ]
    ).product_saves
    table = warehouse.table("history").overwrite(
        build_product_history(updates_df.filter("version_id < 2"))
    )
    history.merge_product_saves(table, updates_df, since=datetime(2024, 2, 1))
    assert collect_sorted_tuples(
        table.read(), "valid_from", "valid_to", "product_price"
    ) == [
        (datetime(2024, 1, 1), datetime(2024, 2, 1), 5),
        (datetime(2024, 2, 1), None, 6),
    ]
