"""Tests that sketches and samples stay within their stated error bounds."""

import math
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from tests.shops import read_rows, collect_sorted_tuples
from tillroll.analytics import queries, sketches
from tillroll.sources.raw import read_raw


@pytest.fixture(params=["messy", "sample"])
def source(request, messy_shop, sample_data):
    return messy_shop if request.param == "messy" else str(sample_data / "sf0.1")


def read_non_null_orders(source, *columns):
    orders = read_rows(source, "raw_orders")
    return [
        order for order in orders if all(order[name] is not None for name in columns)
    ]


def get_order_month(order):
    return order["ordered_at"].date().replace(day=1)


def test_approx_distinct_customers_at_every_grouping_level(spark, source):
    customers = defaultdict(list)
    for order in read_non_null_orders(source, "customer", "store_id", "ordered_at"):
        for group in product([order["store_id"], None], [get_order_month(order), None]):
            customers[group].append(order["customer"])
    result = queries.approx_distinct_customers(spark, source).collect()
    assert len(result) == len(customers)
    for store, order_month, order_count, estimate in result:
        customer_ids = customers[store, order_month]
        assert order_count == len(customer_ids)
        assert estimate == pytest.approx(len(set(customer_ids)), rel=0.05, abs=2)


def test_approx_quantiles_are_observed_totals_within_rank_error(spark, source):
    totals = defaultdict(list)
    for order in read_non_null_orders(source, "ordered_at", "order_total"):
        totals[get_order_month(order)].append(order["order_total"])
    result = queries.approx_order_quantiles(spark, source).collect()
    assert len(result) == len(totals)
    for order_month, count, *estimates in result:
        ranked = list(enumerate(sorted(totals[order_month]), 1))
        assert count == len(ranked)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            candidates = [
                cents
                for rank, cents in ranked
                if abs(rank - quantile * count) <= 0.005 * count + 1
            ]
            assert estimate * 100 in candidates


def test_heavy_hitters_match_exact_counts_at_one_percent_threshold(spark, source):
    expected = []
    for name in ("raw_items.order_id", "raw_items.sku", "raw_orders.customer"):
        table, column = name.split(".")
        counts = Counter(
            row[column] for row in read_rows(source, table) if row[column] is not None
        )
        total = counts.total()
        expected += [
            (name, value, n, total) for value, n in counts.items() if n * 100 >= total
        ]
    assert collect_sorted_tuples(queries.approx_heavy_hitters(spark, source)) == sorted(
        expected
    )


def test_approx_overlap_for_every_store_pair(spark, source):
    customers = defaultdict(set)
    for order in read_non_null_orders(source, "customer", "store_id"):
        customers[order["store_id"]].add(order["customer"])
    result = collect_sorted_tuples(queries.approx_store_overlap(spark, source))
    assert [row[:2] for row in result] == list(combinations(sorted(customers), 2))
    for a, b, shared_estimate, union_estimate in result:
        union_size = len(customers[a] | customers[b])
        assert union_estimate == pytest.approx(union_size, rel=0.05, abs=2)
        assert abs(shared_estimate - len(customers[a] & customers[b])) <= max(
            2, 0.02 * union_size
        )


def test_store_overlap_when_cardinality_exceeds_sketch_capacity(spark):
    def make_store_orders(store_id, start, stop):
        ids_df = spark.range(start, stop)
        return ids_df.selectExpr(
            f"'{store_id}' AS location_id", "string(id) AS customer_id"
        )

    orders = make_store_orders("a", 0, 600_000).union(
        make_store_orders("b", 400_000, 1_000_000)
    )
    (overlap,) = sketches.estimate_store_overlap(orders).collect()
    assert overlap.union_estimate == pytest.approx(1_000_000, rel=0.02)
    assert overlap.shared_estimate == pytest.approx(200_000, abs=10_000)


def test_sample_keeps_ten_percent_of_customers_with_all_related_rows(
    spark, source, warehouse
):
    result = collect_sorted_tuples(
        queries.sample_customers(spark, source, warehouse.location)
    )
    sampled_ids = {customer for customer, _, _ in result}
    all_ids = {row["id"] for row in read_rows(source, "raw_customers")} - {None}
    assert sampled_ids <= all_ids
    assert abs(len(result) - len(all_ids) / 10) <= 1.5 * math.sqrt(len(all_ids)) + 1

    def verify_sampled_rows(table_name, column, keys):
        expected = [row for row in read_rows(source, table_name) if row[column] in keys]
        actual = read_raw(spark, warehouse.location, table_name).collect()
        assert Counter(map(tuple, actual)) == Counter(
            tuple(row.values()) for row in expected
        )
        return expected

    verify_sampled_rows("raw_customers", "id", sampled_ids)
    orders = verify_sampled_rows("raw_orders", "customer", sampled_ids)
    items = verify_sampled_rows(
        "raw_items", "order_id", {order["id"] for order in orders} - {None}
    )
    items_per_order = Counter(item["order_id"] for item in items)
    for customer, order_count, item_count in result:
        order_ids = [order["id"] for order in orders if order["customer"] == customer]
        assert (order_count, item_count) == (
            len(order_ids),
            sum(items_per_order[o] for o in set(order_ids)),
        )


def test_sample_is_independent_of_row_order(spark, make_shop):
    customers = [{"id": f"c{number}"} for number in range(200)]
    original_source, reversed_source = (
        make_shop(raw_customers=rows) for rows in (customers, customers[::-1])
    )
    sample = collect_sorted_tuples(queries.sample_customers(spark, original_source))
    assert sample
    assert sample == collect_sorted_tuples(
        queries.sample_customers(spark, reversed_source)
    )
