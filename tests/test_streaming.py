"""Tests for streaming jobs under out-of-order micro-batches, crashes and restarts."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from tests.shops import collect_sorted_tuples
from tillroll.models.staging import Staging
from tillroll.sources.schemas import RAW_SCHEMAS
from tillroll.storage.files import Journal
from tillroll.streaming import sinks
from tillroll.streaming.catalog import LIVE_TABLES
from tillroll.streaming.runner import run_available_now, start_with_interval

NOON = datetime(2024, 5, 1, 12)


class StreamHarness:
    """Writes rows to a live table's input directory and runs its streaming job once."""

    def __init__(self, name, static_staging, warehouse, inbox):
        self.live = LIVE_TABLES[name]
        self.fixed = static_staging
        self.warehouse = warehouse
        self.inbox = inbox
        self.table = warehouse.table(name)
        for raw_table in self.live.reads:
            (inbox / raw_table).mkdir(parents=True)

    def deliver(self, **rows_by_table):
        for name, rows in rows_by_table.items():
            temp_file = self.inbox / f"{uuid4()}.parquet"
            pq.write_table(
                pa.Table.from_pylist(rows, to_arrow_schema(RAW_SCHEMAS[name])),
                temp_file,
            )
            temp_file.rename(self.inbox / name / temp_file.name)

    def job(self):
        return self.live.writer(str(self.inbox), self.fixed, self.warehouse)

    def __call__(self, **rows_by_table):
        self.deliver(**rows_by_table)
        run_available_now(self.fixed.spark, self.job())


@pytest.fixture
def start(spark, make_shop, warehouse, tmp_path):
    def make_harness(name, **static_tables):
        return StreamHarness(
            name,
            Staging(spark, make_shop(**static_tables)),
            warehouse,
            tmp_path / "inbox",
        )

    return make_harness


@pytest.fixture
def crash_after_commit(monkeypatch):
    """Fail the job right after its next table commit, before Spark checkpoints the batch."""
    original_record = Journal.record

    def record_and_crash(*args):
        original_record(*args)
        monkeypatch.undo()
        raise InterruptedError

    def inject_crash():
        monkeypatch.setattr(Journal, "record", record_and_crash)
        return pytest.raises(StreamingQueryException, match="InterruptedError")

    return inject_crash


def make_order(name, minutes=0, total=100):
    foreign_keys = {"customer": "ann", "store_id": "quay"}
    ordered_at = NOON + timedelta(minutes=minutes)
    return {"id": name, "ordered_at": ordered_at, "order_total": total} | foreign_keys


def test_restart_without_new_input_adds_no_rows(spark, start):
    harness = start("staged_orders")
    harness(raw_orders=[make_order("a"), make_order("a")])
    harness()
    assert collect_sorted_tuples(
        spark.read.parquet(harness.table.location), "order_id"
    ) == [("a",), ("a",)]


def test_deduplicates_across_batches_and_crash_recovery(start, crash_after_commit):
    item = {"id": "i", "sku": "melt"}
    null_id_item = {"sku": "melt"}
    harness = start("unique_items")
    with crash_after_commit():
        harness(raw_items=[item, item, null_id_item])
    harness(raw_items=[item, item | {"sku": "fizz"}, null_id_item])
    harness()
    assert collect_sorted_tuples(
        harness.table.read(), "order_item_id", "product_id"
    ) == [
        (None, "melt"),
        (None, "melt"),
        ("i", "fizz"),
        ("i", "melt"),
    ]


def test_replay_after_crash_between_quarantine_and_counts_is_idempotent(
    start, crash_after_commit
):
    harness = start("order_faults", raw_customers=[{"id": "ann"}])
    with crash_after_commit():
        harness(
            raw_orders=[make_order("a"), make_order(None) | {"customer": "stranger"}]
        )
    harness()
    assert collect_sorted_tuples(harness.table.read()) == [
        (date(2024, 5, 1), 2, 1, 1, 0, 1)
    ]
    quarantine = harness.warehouse.table("order_faults_quarantine").read()
    assert collect_sorted_tuples(quarantine, "reasons") == [
        ("null_id,unknown_customer",)
    ]


def test_order_id_repeated_in_later_batch_is_counted_once(start):
    harness = start("customer_lifetime")
    harness(raw_orders=[make_order("a")])
    harness(raw_orders=[make_order("a"), make_order(None)])
    lifetime = collect_sorted_tuples(
        harness.table.read(), "count_lifetime_orders", "lifetime_spend", "customer_type"
    )
    assert lifetime == [(1, Decimal("3.00"), "new")]


def test_late_order_merges_two_visits(start):
    harness = start("customer_visits")
    harness(
        raw_orders=[make_order("a", 0), make_order("c", 60), make_order("d", 90.001)]
    )
    assert harness.table.read().count() == 3
    harness(raw_orders=[make_order("b", 30)])
    last_order_time = NOON + timedelta(minutes=90.001)
    assert collect_sorted_tuples(
        harness.table.read(), "visit_start", "visit_end", "order_count"
    ) == [
        (NOON, NOON + timedelta(hours=1), 3),
        (last_order_time, last_order_time, 1),
    ]


def test_stale_change_does_not_overwrite_newer_update_or_delete(start):
    def make_change(day, op, row):
        return {"change_id": 0, "op": op, "changed_at": datetime(2025, 1, day)} | row

    harness = start(
        "live_orders", raw_orders=[make_order("a"), make_order("b"), make_order(None)]
    )
    newer_changes = [
        make_change(9, "delete", {"id": "a"}),
        make_change(9, "update", make_order("b", 0, 9)),
    ]
    harness(raw_order_changes=newer_changes)
    harness(
        raw_order_changes=[
            make_change(1, "update", make_order(order_id, 0, 1)) for order_id in "abc"
        ]
    )
    assert collect_sorted_tuples(harness.table.read(), "id", "order_total") == [
        (None, 100),
        ("b", 9),
        ("c", 1),
    ]


def test_joins_items_and_orders_arriving_in_different_runs(spark, start):
    harness = start("matched_items", raw_products=[{"sku": "melt", "price": 900}])
    early_items = [{"order_id": "a", "sku": "melt"}, {"order_id": "lost"}]
    harness(raw_items=early_items, raw_orders=[make_order("b")])
    harness(raw_items=[{"order_id": "b", "sku": "?"}], raw_orders=[make_order("a")])
    matched = spark.read.parquet(harness.table.location)
    assert collect_sorted_tuples(matched, "order_id", "product_price") == [
        ("a", Decimal("9.00")),
        ("b", None),
    ]


def test_join_does_not_use_state_store(start):
    harness = start("matched_items")
    harness.deliver(
        raw_items=[{"id": "i", "order_id": "a"}],
        raw_orders=[make_order("a"), make_order("b")],
    )
    query = harness.job().trigger(availableNow=True).start()
    query.awaitTermination()
    assert [len(progress.stateOperators) for progress in query.recentProgress] == [0]
    assert collect_sorted_tuples(harness.live.read(harness.warehouse)) == [
        ("i", "a", None, "quay", NOON, None)
    ]


@pytest.mark.parametrize("writes", [1, 2])
def test_join_emits_each_pair_exactly_once_after_crash(start, monkeypatch, writes):
    original_add_batch = sinks.add_batch
    write_results = []

    def add_and_crash(*args):
        write_results.append(original_add_batch(*args))
        if len(write_results) == writes:
            raise InterruptedError
        return write_results[-1]

    harness = start("matched_items")
    harness(raw_items=[{"id": "early", "order_id": "a"}], raw_orders=[make_order("a")])
    monkeypatch.setattr(sinks, "add_batch", add_and_crash)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        harness(
            raw_items=[{"id": "late", "order_id": "a"}], raw_orders=[make_order("a", 1)]
        )
    harness(raw_orders=[make_order("a", 2)])
    harness()
    order_times = [NOON + timedelta(minutes=minutes) for minutes in range(3)]
    matched = collect_sorted_tuples(
        harness.live.read(harness.warehouse), "order_item_id", "ordered_at"
    )
    assert matched == [
        (item_id, time) for item_id in ("early", "late") for time in order_times
    ]


def test_skewed_order_in_later_batch_is_split_across_tasks(spark, start, configure):
    configure({"spark.sql.shuffle.partitions": "8"})
    harness = start("matched_items")
    harness(raw_items=[{"id": "i", "order_id": "a"}], raw_orders=[make_order("a")])
    skewed_items = [{"id": f"i{index}", "order_id": "huge"} for index in range(400)]
    harness(raw_items=skewed_items, raw_orders=[make_order("huge")])
    matched = spark.read.parquet(harness.table.location).where("order_id = 'huge'")
    rows_per_task = [
        count for _, count in matched.groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(rows_per_task) == 400 and len(rows_per_task) >= 3


def test_job_can_switch_between_available_now_and_interval_triggers(spark, start):
    harness = start("hourly_sales")
    harness(raw_orders=[make_order("a")])
    query = start_with_interval(spark, harness.job(), seconds=1)
    try:
        harness.deliver(raw_orders=[make_order("b")])
        # The first call may return after a source listing that started before the file arrived.
        for _ in range(2):
            query.processAllAvailable()
        assert collect_sorted_tuples(harness.table.read(), "order_count") == [(2,)]
    finally:
        query.stop()
    harness(raw_orders=[make_order("c")])
    assert collect_sorted_tuples(harness.table.read(), "order_count") == [(3,)]


def test_starting_job_preserves_session_config(spark, start):
    original_conf = spark.conf.getAll
    start("hourly_sales")(raw_orders=[make_order("a")])
    assert spark.conf.getAll == original_conf
