"""Tests for the staging views and marts, using small inputs with hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.shops import collect_sorted_tuples
from tillroll.models import queries, steps
from tillroll.models.staging import StagingRules

PRODUCTS = [
    {"sku": "melt", "name": "Melt", "type": "sandwich", "price": 900},
    {"sku": "fizz", "name": "Fizz", "type": "beverage", "price": 300},
]


def make_items(order_id, *skus):
    return [
        {"id": f"{order_id}{n}", "order_id": order_id, "sku": s}
        for n, s in enumerate(skus)
    ]


def test_end_of_day_timestamp_truncates_to_same_date(spark, make_shop):
    timestamps = [datetime(2016, 9, 1), datetime(2079, 10, 27, 23, 59, 59, 999900)]
    source = make_shop(
        raw_stores=[{"opened_at": timestamp} for timestamp in timestamps]
    )
    opened_dates = collect_sorted_tuples(
        queries.mart_locations(spark, source), "opened_date"
    )
    assert opened_dates == [(date(2016, 9, 1),), (date(2079, 10, 27),)]


def test_staging_views_can_be_queried_by_name(spark, make_shop):
    queries.stg_orders(spark, make_shop(raw_orders=[{"id": "o", "subtotal": 7}]))
    assert spark.catalog.getTable("stg_orders").isTemporary
    assert collect_sorted_tuples(spark.sql("SELECT subtotal FROM stg_orders")) == [
        (Decimal("0.07"),)
    ]


def test_food_type_is_configurable(spark, make_shop):
    source = make_shop(raw_products=[*PRODUCTS, {"sku": "wrap", "type": "wrap"}])
    products = queries.mart_products(
        spark, source, rules=StagingRules(food_type="wrap")
    )
    assert collect_sorted_tuples(products.filter("is_food_item"), "product_id") == [
        ("wrap",)
    ]


def test_supply_costs_are_summed_per_item_without_join_fanout(spark, make_shop):
    costs = [("melt", 450), ("fizz", 350), ("fizz", 500)]
    source = make_shop(
        raw_products=PRODUCTS,
        raw_supplies=[{"sku": sku, "cost": cost} for sku, cost in costs],
        raw_orders=[{"id": "a"}, {"id": "b"}],
        raw_items=make_items("a", "melt") + make_items("b", "fizz", "fizz"),
    )
    assert collect_sorted_tuples(
        queries.mart_order_items(spark, source), "order_id", "supply_cost"
    ) == [
        ("a", Decimal("4.50")),
        ("b", Decimal("8.50")),
        ("b", Decimal("8.50")),
    ]


def test_order_counts_and_flags(spark, make_shop):
    null_id_item = {"order_id": "nameless", "sku": "melt"}
    source = make_shop(
        raw_products=PRODUCTS,
        raw_orders=[
            {"id": name} for name in ("both", "empty", "food", "nameless", "unknown")
        ],
        raw_items=[
            *make_items("both", "melt", "fizz"),
            *make_items("food", "melt"),
            *make_items("unknown", "?"),
            null_id_item,
        ],
    )
    count_columns = ["count_food_items", "count_drink_items", "count_order_items"]
    mart = queries.mart_orders(spark, source)
    assert collect_sorted_tuples(
        mart, "order_id", *count_columns, "is_food_order", "is_drink_order"
    ) == [
        ("both", 1, 1, 2, True, True),
        ("empty", None, None, None, None, None),
        ("food", 1, 0, 1, True, False),
        ("nameless", 1, 0, 0, True, False),
        ("unknown", 0, 0, 1, False, False),
    ]


@pytest.mark.parametrize(
    ("newest_first", "expected"), [(True, "bcad"), (False, "abcd")]
)
def test_order_numbers_break_ties_by_id_and_sort_null_dates_last(
    spark, make_shop, newest_first, expected
):
    timestamps = {
        "c": datetime(2024, 1, 2, 8),
        "b": datetime(2024, 1, 2, 9),
        "a": datetime(2024, 1, 1),
    }
    orders = [
        {"id": order_id, "customer": "x", "ordered_at": timestamps.get(order_id)}
        for order_id in "dcba"
    ]
    numbered_df = steps.customer_order_number(
        spark, make_shop(raw_orders=orders), newest_first
    )
    assert collect_sorted_tuples(
        numbered_df, "customer_order_number", "order_id"
    ) == list(enumerate(expected, 1))


def test_returning_customer_requires_two_distinct_orders(spark, make_shop):
    purchases = [("once", "a"), ("once", "a"), ("twice", "b"), ("twice", "c")]
    source = make_shop(
        raw_customers=[{"id": name} for name in ("never", "once", "twice")],
        raw_orders=[
            {"customer": customer, "id": order_id, "order_total": 100}
            for customer, order_id in purchases
        ],
    )
    columns = [
        "customer_id",
        "count_lifetime_orders",
        "lifetime_spend",
        "customer_type",
    ]
    assert collect_sorted_tuples(queries.mart_customers(spark, source), *columns) == [
        ("never", None, None, "new"),
        ("once", 1, Decimal("2.00"), "new"),
        ("twice", 2, Decimal("2.00"), "returning"),
    ]


def test_daily_sales_are_sorted_by_date_and_rank_with_null_dates_last(spark, make_shop):
    source = make_shop(
        raw_products=PRODUCTS,
        raw_orders=[
            {"id": f"o{day}", "ordered_at": datetime(2024, 1, day)} for day in (2, 1)
        ],
        raw_items=make_items("lost", "melt")
        + make_items("o2", "fizz")
        + make_items("o1", "?", "fizz", "melt"),
    )
    rows = queries.mart_daily_sales(spark, source).collect()
    assert [(row.order_date, row.daily_rank, row.product_id) for row in rows] == [
        (date(2024, 1, 1), 1, "melt"),
        (date(2024, 1, 1), 2, "fizz"),
        (date(2024, 1, 1), 3, "?"),
        (date(2024, 1, 2), 1, "fizz"),
        (None, 1, "melt"),
    ]
