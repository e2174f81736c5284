"""Scalability tests for data skew handling, scan pruning and shuffle counts."""

import re
from datetime import date, datetime, timedelta
from hashlib import md5

import pytest
from pyspark.sql import DataFrameWriter

from tests.shops import largest_task_share, collect_sorted_tuples
from tests.sql_check import assert_matches_definition
from tillroll.analytics import identity
from tillroll.analytics.sequence import compute_order_sequence
from tillroll.cli import main
from tillroll.jobs import JOBS
from tillroll.models import unstored
from tillroll.models.staging import Staging
from tillroll.operators import itemsets, skew
from tillroll.plans import backfill, build
from tillroll.quality import checks, suite
from tillroll.quality.declared import REPORT_TABLE
from tillroll.streaming import items
from tillroll.streaming.copies import preaggregate_duplicates

ROW_COUNT = 3_000


def order(number):
    return {
        "id": md5(bytes(number)).hexdigest(),
        "customer": f"c{number % 700}",
        "ordered_at": datetime(2024, 1, 1) + timedelta(hours=number),
    }


def item(number):
    return {
        "id": f"i{number}",
        "order_id": order(number)["id"],
        "sku": f"p{number % 700}",
    }


# Field overrides applied to every third order and every third item to create skew.
SKEW_SCENARIOS = {
    "one customer": ({"customer": "walk-in"}, {}),
    "no keys": ({"id": None, "customer": None}, {"order_id": None, "sku": None}),
    "copies of an order": (order(1), {}),
    "one huge order": ({}, {"order_id": order(1)["id"]}),
    "one product": ({}, {"sku": "p1"}),
    "copies of an item": ({}, item(1)),
}


@pytest.mark.usefixtures("as_if_large", "many_tasks")
@pytest.mark.parametrize("kind", SKEW_SCENARIOS)
def test_hot_key_rows_are_distributed_across_tasks(spark, make_shop, kind):
    order_overrides, item_overrides = SKEW_SCENARIOS[kind]
    source = make_shop(
        raw_orders=[
            order(n) | ({} if n % 3 else order_overrides) for n in range(ROW_COUNT)
        ],
        raw_items=[
            item(n) | ({} if n % 3 else item_overrides) for n in range(ROW_COUNT)
        ],
        raw_products=[{"sku": "p1"}],
        raw_supplies=[{"sku": "p1"}],
    )
    staging = Staging(spark, source)
    results = {
        "mart_order_items": unstored.order_items(staging),
        "mart_orders": unstored.orders(staging),
        "customer_order_sequence": compute_order_sequence(staging.timed_orders),
    }
    for job, df in results.items():
        assert largest_task_share(df) < 1 / 6, job
        assert_matches_definition(df, job, source)


@pytest.mark.usefixtures("as_if_large", "many_tasks")
def test_order_sequence_distributes_single_customer_burst_across_tasks(
    spark, make_shop
):
    def make_burst_overrides(number):
        ordered_at = datetime(2024, 2, 1) + timedelta(seconds=number // 7 * 1.5)
        return {"customer": "c1", "ordered_at": ordered_at, "order_total": number}

    source = make_shop(
        raw_orders=[
            order(n) | ({} if n % 3 else make_burst_overrides(n))
            for n in range(ROW_COUNT)
        ]
    )
    sequenced_df = compute_order_sequence(Staging(spark, source).timed_orders)
    assert largest_task_share(sequenced_df) < 1 / 6
    assert_matches_definition(sequenced_df, "customer_order_sequence", source)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("job", "columns", "most_shuffles"),
    [
        ("approx_order_quantiles", {"ordered_at", "order_total"}, 1),
        ("check_not_null", {"id", "order_id", "sku"}, 0),
        ("customer_order_sequence", {"id", "customer", "ordered_at", "order_total"}, 1),
        ("rolling_store_revenue", {"store_id", "ordered_at", "subtotal"}, 2),
        (
            "revenue_reconciliation",
            {"id", "ordered_at", "subtotal", "order_id", "sku", "price"},
            3,
        ),
        ("tax_audit", {"id", "store_id", "subtotal", "tax_paid", "tax_rate"}, 1),
    ],
)
def test_report_prunes_columns_and_limits_shuffles(
    spark, messy_shop, plan_of, job, columns, most_shuffles
):
    plan = plan_of(JOBS[job](spark, messy_shop))
    read_schemas = " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
    assert set(re.findall(r"(\w+):", read_schemas)) == columns
    assert count_shuffles(plan) <= most_shuffles
    assert "Python" not in plan


def test_checks_on_same_key_share_one_shuffle(spark, messy_shop, plan_of):
    models = unstored.models(
        Staging(spark, messy_shop), ["stg_orders", "stg_order_items"]
    )
    declared_checks = [
        suite.NotNull("stg_orders", "order_id"),
        suite.Unique("stg_orders", "order_id"),
        suite.NotNull("stg_order_items", "order_id"),
        suite.References("stg_order_items", "order_id", parent="stg_orders"),
    ]
    plan = plan_of(suite.run_checks(models, declared_checks))
    assert (plan.count("ReadSchema"), plan.count("hashpartitioning")) == (2, 1)


def test_bucketed_source_builds_same_item_mart_without_order_id_shuffle(
    spark, messy_shop, configure, plan_of
):
    assert main(f"bucket shop_buckets --buckets 4 --source {messy_shop}".split()) == 0
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    unbucketed_df, bucketed_df = (
        unstored.order_items(Staging(spark, source))
        for source in (messy_shop, "catalog:shop_buckets")
    )
    assert "hashpartitioning(order_id" in plan_of(unbucketed_df)
    assert "hashpartitioning(order_id" not in plan_of(bucketed_df)
    assert collect_sorted_tuples(bucketed_df) == collect_sorted_tuples(unbucketed_df)


def test_aqe_skew_join_applies_when_reading_upserted_table(
    spark, warehouse, configure, plan_of
):
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id AS value"
    )
    table = (
        warehouse.table("t")
        .overwrite(skewed_df)
        .upsert(skewed_df.filter("key = 1"), ["key"])
    )
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "48",
        }
    )
    current_df = table.read()
    assert len(current_df.collect()) == 30_000
    assert "skew=true" in plan_of(current_df)


def test_read_prunes_partitions_replaced_by_backfill(
    spark, messy_shop, warehouse, plan_of
):
    table = backfill.monthly_item_table(warehouse)
    for month_range in (
        backfill.MonthRange(),
        backfill.MonthRange(first=date(2024, 1, 1)),
    ):
        backfill.backfill(table, Staging(spark, messy_shop), month_range)
    plan = plan_of(table.read())
    assert "PartitionFilters" in plan
    assert not re.search(r"^\(\d+\) Filter", plan, re.MULTILINE)


@pytest.mark.usefixtures("as_if_large", "far_time_zone")
def test_backfill_date_filter_is_pushed_down_through_salted_join(
    spark, make_shop, plan_of
):
    start = datetime(2024, 2, 1)
    stop = datetime(2024, 3, 1)
    microsecond = timedelta(microseconds=1)
    timestamps = [None, start - microsecond, *[start] * 10, stop - microsecond, stop]
    source = make_shop(
        raw_orders=[{"id": "o", "ordered_at": ordered_at} for ordered_at in timestamps],
        raw_items=[{"order_id": "o"}, {"order_id": "unknown"}],
    )
    february = backfill.MonthRange(start.date(), stop.date())
    items_df = backfill.monthly_items(Staging(spark, source), february)
    assert collect_sorted_tuples(items_df, "order_date") == [(start.date(),)] * 10 + [
        (date(2024, 2, 29),)
    ]
    plan = plan_of(items_df)
    assert "_salt" in plan
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ordered_at.*LessThan\(ordered_at", plan
    )


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame subsequently written to a table or scratch storage."""
    written_dfs = []

    def make_spy(write_method):
        def spy(writer, *args, **kwargs):
            written_dfs.append(writer._df)
            return write_method(writer, *args, **kwargs)

        return spy

    for method in ("save", "parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, method, make_spy(getattr(DataFrameWriter, method))
        )
    return written_dfs


@pytest.mark.parametrize(
    ("job", "order_scans", "item_scans"),
    [("quality_report", 6, 4), ("check_failures", 7, 5)],
)
def test_quality_checks_compute_each_mart_once(
    spark, messy_shop, configure, written, plan_of, job, order_scans, item_scans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    JOBS[job](spark, messy_shop)
    plans = "".join(map(plan_of, written))
    assert 0 < plans.count("raw_orders.parquet") <= order_scans
    assert 0 < plans.count("raw_items.parquet") <= item_scans


@pytest.mark.usefixtures("as_if_large")
def test_orphan_check_joins_only_candidate_rows(spark, make_shop, monkeypatch):
    join_input_counts = []
    original_orphan_rows = checks.orphan_rows

    def spy_orphan_rows(child_df, column, parent_df, field):
        join_input_counts.append(child_df.count() + parent_df.count())
        return original_orphan_rows(child_df, column, parent_df, field)

    monkeypatch.setattr(checks, "orphan_rows", spy_orphan_rows)
    source = make_shop(
        raw_customers=[{"id": f"c{number}"} for number in range(700)],
        raw_orders=list(map(order, range(ROW_COUNT))),
        raw_items=list(map(item, range(ROW_COUNT + 1))),
    )
    failures = collect_sorted_tuples(
        JOBS["check_failures"](spark, source), "model", "check_name"
    )
    assert failures == [
        ("order_items", "relationships"),
        ("stg_order_items", "relationships"),
    ]
    assert len(join_input_counts) == 3 and max(join_input_counts) < 10


def test_check_failures_shuffles_items_by_order_only_once(
    spark, messy_shop, configure, written, plan_of
):
    expected = collect_sorted_tuples(JOBS["check_failures"](spark, messy_shop))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    written.clear()
    assert collect_sorted_tuples(JOBS["check_failures"](spark, messy_shop)) == expected
    plan = plan_of(next(df for df in written if "order_cost" in df.columns))
    assert "Bucketed: true" in plan and "raw_items" not in plan


def test_build_scans_amount_columns_once_for_metrics_and_checks(
    spark, messy_shop, warehouse, written, plan_of
):
    metrics_df = build.build_warehouse(Staging(spark, messy_shop), warehouse)
    assert "ReadSchema" not in plan_of(metrics_df)
    assert not re.search(
        r"ReadSchema: .*(order_total|lifetime_spend)", plan_of(written[-1])
    )
    assert_matches_definition(
        warehouse.table(REPORT_TABLE).read(), "quality_report", messy_shop
    )


def test_daily_sales_refresh_scans_only_affected_month_partitions(
    spark, make_shop, written, plan_of
):
    orders = [
        {"id": f"o{month}", "ordered_at": datetime(2024, month, 9)}
        for month in (1, 2, 3)
    ]
    delete_event = {
        "change_id": 1,
        "op": "delete",
        "changed_at": datetime(2025, 1, 1),
        "id": "o2",
    }
    order_items = [{"order_id": order["id"]} for order in orders]
    source = make_shop(
        raw_orders=orders, raw_items=order_items, raw_order_changes=[delete_event]
    )
    JOBS["refresh_daily_sales"](spark, source)
    partition_filters = re.findall(r"PartitionFilters: (.*)", plan_of(written[-1]))
    assert partition_filters and all(
        re.findall(r"2024-\d\d", predicate) == ["2024-02"]
        for predicate in partition_filters
    )


def test_each_itemset_level_reads_only_previous_level(spark, written, plan_of):
    baskets_df = spark.sql(
        "FROM VALUES (sequence(1, 5), 9), (sequence(1, 40), 1) AS t (items, weight)"
    )
    assert itemsets.frequent_combinations(baskets_df, 2).count() == 2**5 - 1
    assert {plan_of(df).count("posexplode") for df in written} == {1}
    assert max(df.count() for df in written) <= 2 * 10


def test_fuzzy_matching_scales_linearly_with_multiple_shared_names(spark, written):
    def count_written_rows(num_customers):
        names_expr = (
            "array('Alice Adams', 'Bruno Baker', 'Chris Clark', md5(string(id)))"
        )
        customers_df = spark.range(num_customers).selectExpr(
            "string(id) AS customer_id", f"explode({names_expr}) AS customer_name"
        )
        written.clear()
        match_counts = collect_sorted_tuples(
            identity.count_fuzzy_name_matches(customers_df), "match_count"
        )
        assert match_counts == [(num_customers - 1,)] * num_customers
        return sum(df.count() for df in written)

    assert count_written_rows(400) <= 2.1 * count_written_rows(200)


def test_matches_are_counted_once_beyond_pooled_name_limit(
    spark, messy_shop, monkeypatch
):
    monkeypatch.setattr(identity, "_POOLED_NAMES", 1)
    job = "duplicate_customer_names"
    assert_matches_definition(JOBS[job](spark, messy_shop), job, messy_shop)


@pytest.mark.usefixtures("as_if_large")
def test_find_hot_keys_does_not_limit_key_count(spark):
    skewed_df = spark.range(30_000).selectExpr("if(id < 20000, id % 2000, id) AS key")
    assert sorted(skew.find_hot_keys(skewed_df, "key")) == list(range(2_000))


@pytest.fixture
def with_huge_order(spark, make_shop):
    item_overrides = {"order_id": order(1)["id"], "sku": "p1"}
    order_items = [
        item(n) | ({} if n % 3 else item_overrides) for n in range(ROW_COUNT)
    ]
    return Staging(
        spark,
        make_shop(raw_orders=list(map(order, range(ROW_COUNT))), raw_items=order_items),
    )


@pytest.mark.usefixtures("as_if_large", "many_tasks")
def test_item_stream_join_handles_order_skew_automatically(with_huge_order):
    joined_df = items.join_items_with_orders(
        with_huge_order.order_items, with_huge_order.timed_orders, 4
    )
    assert joined_df.count() == ROW_COUNT and largest_task_share(joined_df) < 1 / 4


@pytest.mark.usefixtures("as_if_large")
def test_leaderboard_batch_does_not_scan_or_shuffle_raw_orders(
    spark, with_huge_order, tmp_path, plan_of
):
    order_days_dir = tmp_path / "days"
    items.materialize_order_days(with_huge_order.orders, str(order_days_dir))
    # Simulate an application restart, which loses the catalog entry.
    spark.sql(f"DROP TABLE {next(order_days_dir.glob('*.json')).stem}")
    order_days_df = items.materialize_order_days(
        with_huge_order.orders, str(order_days_dir)
    )
    assert (
        len(list(order_days_dir.glob("*/_SUCCESS"))) == 1
        and order_days_df.count() == ROW_COUNT
    )

    lines_df = items.aggregate_receipt_lines(with_huge_order.order_items)
    assert lines_df.groupBy("order_id").count().filter("count > 1").isEmpty()
    plan = plan_of(
        items.compute_leaderboard_increments(
            lines_df, order_days_df, with_huge_order.products
        )
    )
    assert "Bucketed: true" in plan and "raw_orders" not in plan


def test_duplicates_are_preaggregated_within_each_partition(spark):
    df = spark.range(0, 3_000, 1, 3).selectExpr("nullif(id % 2, 1) AS key")
    assert (
        collect_sorted_tuples(preaggregate_duplicates(df))
        == [(None, 500)] * 3 + [(0, 500)] * 3
    )
