"""Test each report against hand-computed results on small inputs with ties, gaps and nulls."""

from datetime import date, datetime
from decimal import Decimal
from math import log, sqrt

import pytest

from tillroll.jobs import JOBS

DEC = "2023-12-01"
JAN = "2024-01-01"
FEB = "2024-02-01"
MAR = "2024-03-01"


def parse_timestamp(timestamp):
    return timestamp and datetime.fromisoformat(timestamp)


def make_order(order_id, customer_id, store_id, ordered_at, amount_cents=None, tax=0):
    amounts = {"subtotal": amount_cents, "tax_paid": tax, "order_total": amount_cents}
    return {
        "id": order_id,
        "customer": customer_id,
        "store_id": store_id,
        "ordered_at": parse_timestamp(ordered_at),
        **amounts,
    }


def items(**skus_by_order):
    return [
        {"order_id": order_id, "sku": sku}
        for order_id, skus in skus_by_order.items()
        for sku in skus
    ]


def make_product_versions(*versions):
    return [
        {
            "version_id": version_id,
            "sku": sku,
            "updated_at": parse_timestamp(updated_at),
            "price": price,
        }
        for version_id, (sku, updated_at, price) in enumerate(versions)
    ]


def make_change(change_id, op, day, row):
    return {
        "change_id": change_id,
        "op": op,
        "changed_at": datetime(2025, 1, day),
        **row,
    }


def plain(value):
    """Normalize dates and timestamps to strings, and numbers to floats rounded to nine decimals."""
    if isinstance(value, date):
        return str(value)[:16]
    return (
        round(float(value), 9) + 0.0
        if isinstance(value, int | float | Decimal)
        else value
    )


@pytest.fixture
def expect(spark, make_shop):
    def assert_job_output(job, tables, expected_rows, where="true"):
        actual_rows = JOBS[job](spark, make_shop(**tables)).filter(where).collect()
        actual, expected = (
            [tuple(map(plain, row)) for row in rows]
            for rows in (actual_rows, expected_rows)
        )
        assert sorted(actual, key=repr) == sorted(expected, key=repr)

    return assert_job_output


CUSTOMER_TABLES = {
    "raw_orders": [
        make_order("a1", "ann", "s", "2023-12-30 09:00", 1000),
        make_order("a2", "ann", "s", "2023-12-30 09:00", 500),
        make_order("b1", "bo", "s", "2023-12-31 23:59"),
        make_order("b2", "bo", "s", "2024-01-02 09:30", 2000),
        make_order("a3", "ann", "t", "2024-03-02 10:00", 500),
        make_order("c1", "cy", "t", "2024-03-02 10:30", -300),
        make_order("n1", None, None, "2024-01-02 12:00", 700),
        make_order("d1", "di", "s", None, 400),
    ],
    "raw_stores": [
        {"id": "s", "opened_at": parse_timestamp("2023-12-31 12:00")},
        {"id": "s", "opened_at": parse_timestamp(MAR)},
        {"id": "t"},
    ],
    "raw_customers": [{"id": "ann"}, {"id": "cy"}, {"id": None}],
    "raw_customer_links": [
        {"customer_id": customer_id, "linked_id": linked_id}
        for customer_id, linked_id in [
            ("bo", "ann"),
            ("di", "bo"),
            ("ed", "ed"),
            (None, "fay"),
        ]
    ],
}
EXPECTED_CUSTOMER_REPORTS = {
    "cohort_retention": [
        (DEC, 0, 2, 2, 1, 15, 7.5),
        (DEC, 1, 2, 1, 0.5, 20, 17.5),
        (DEC, 3, 2, 1, 0.5, 5, 20),
        (MAR, 0, 1, 1, 1, -3, -3),
    ],
    "customer_lifecycle": [
        (DEC, 2, 0, 0, 0),
        (JAN, 0, 1, 0, 1),
        (FEB, 0, 0, 0, 1),
        (MAR, 1, 0, 1, 0),
    ],
    "customer_order_sequence": [
        ("a1", "ann", "2023-12-30 09:00", 1, None, 15),
        ("a2", "ann", "2023-12-30 09:00", 1, None, 15),
        ("a3", "ann", "2024-03-02 10:00", 3, 63, 20),
        ("b1", "bo", "2023-12-31 23:59", 1, None, 0),
        ("b2", "bo", "2024-01-02 09:30", 2, 2, 20),
        ("c1", "cy", "2024-03-02 10:30", 1, None, -3),
    ],
    "customer_rfm": [
        ("ann", 0, 3, 20, 2, 4, 2),
        ("bo", 60, 2, 20, 1, 2, 2),
        ("cy", 0, 1, -3, 2, 1, 1),
    ],
    "linked_customer_groups": [
        *[(member, "ann", 3, 44) for member in ("ann", "bo", "di")],
        ("cy", "cy", 1, -3),
        ("ed", "ed", 1, 0),
        ("fay", "fay", 1, 0),
    ],
    "order_value_percentiles": [
        ("store", "s", 4, 5, 20, 20),
        ("store", "t", 2, -3, 5, 5),
        ("store", None, 1, 7, 7, 7),
        ("chain", None, 7, 5, 20, 20),
    ],
    "rolling_store_revenue": [
        ("s", "2023-12-30", 15, 15, 15, 15),
        ("s", "2023-12-31", 0, 15, 15, 15),
        ("s", "2024-01-01", 0, 15, 15, 0),
        ("s", "2024-01-02", 20, 35, 35, 20),
        ("t", "2024-03-02", 2, 2, 2, 2),
    ],
    "spend_concentration": [
        ("ann", 20, 1, 40 / 44),
        ("bo", 20, 1, 40 / 44),
        ("di", 4, 3, 1),
    ],
    "store_ramp_up": [("s", -1, 2, 1, 15), ("s", 0, 2, 1, 20)],
}

SALES_TABLES = {
    "raw_orders": [
        make_order("o1", "ann", "s", "2024-01-01", 1000, 50),
        make_order("o2", "ann", "s", "2024-01-02", 700, 36),
        make_order("o3", "bo", "s", "2024-01-04", 500, 25),
        make_order("o4", "bo", "t", "2024-03-03"),
        make_order("o5", "cy", None, None, -10),
    ],
    "raw_items": items(
        o1=["melt", "fizz", "fizz"],
        o2=["melt", "fizz"],
        o3=["melt", None],
        o4=["mug"],
        lost=[" Melt"],
    ),
    "raw_stores": [
        {"id": "s", "name": "Quay"},
        {"id": "s", "name": "Pier"},
        {"id": "t"},
    ],
    "raw_products": [
        {"sku": "melt", "type": "sandwich", "price": 500, "name": "Melt"},
        {"sku": "fizz", "type": "beverage", "price": 250},
        {"sku": "mug", "type": "merch"},
        {"sku": "free", "price": 0},
    ],
    "raw_supplies": [
        *[{"id": "bread", "cost": 100, "perishable": True, "sku": "melt"}] * 2,
        {"id": "cup", "cost": 20, "perishable": False, "sku": "fizz"},
        {"sku": "fizz"},
        {"id": "lid", "cost": 5, "sku": "free"},
    ],
    "raw_product_versions": make_product_versions(
        ("melt", DEC, 400),
        ("melt", "2024-01-02", 450),
        ("melt", "2024-01-02", 500),
        ("fizz", JAN, 250),
        ("fizz", "2024-01-02", None),
    ),
}
# SKU "melt" has a daily unit share of 1/3 at $4, and shares of 1/2 and 1 at $5.
EXPECTED_ELASTICITY = log(sqrt(1 / 2) / (1 / 3)) / log(5 / 4)
EXPECTED_SALES_REPORTS = {
    "basket_pairs": [("fizz", "melt", 2, 2, 3, 1, 2 * 5 / (2 * 3))],
    "customer_favorites": [
        ("ann", "s", 2, "fizz", 3, 2),
        ("bo", "s", 1, "melt", 1, 2),
        ("cy", None, 0, None, 0, 0),
    ],
    "food_drink_mix": [
        ("s", 1, 0, 2, 0, 0, 2 / 3),
        ("t", 0, 0, 0, 1, 0, None),
        (None, 0, 0, 0, 0, 1, None),
    ],
    "leaderboard_streaks": [
        ("melt", JAN, "2024-01-02", 2, 10),
        ("melt", "2024-01-04", "2024-01-04", 1, 5),
        ("fizz", JAN, "2024-01-02", 2, 7.5),
    ],
    "price_elasticity": [
        ("melt", 3, 2, EXPECTED_ELASTICITY, log(1 / 3) - EXPECTED_ELASTICITY * log(4))
    ],
    "product_margin": [
        ("melt", "Melt", 5, 2, 3, 9, 0.6),
        ("fizz", None, 2.5, 0.2, 3, 6.9, 0.92),
        ("mug", None, None, None, 1, None, None),
        ("free", None, 0, 0.05, 0, 0, None),
    ],
    "product_reorder_rate": [
        ("melt", 2, 1, 0.5, 1),
        ("fizz", 1, 1, 1, 1),
        ("mug", 1, 0, 0, None),
    ],
    "revenue_at_sale_price": [
        (JAN, "melt", 3, 0, 14),
        (JAN, "fizz", 3, 1, 5),
        (MAR, "mug", 1, 1, 0),
    ],
    "revenue_reconciliation": [
        (JAN, "matched", 2, 15, 15),
        (JAN, "differs", 1, 7, 7.5),
        (MAR, "matched", 1, 0, 0),
        (None, "no_items", 1, -0.1, 0),
        (None, "no_order", 1, 0, 0),
    ],
    "store_monthly_profit": [
        ("s", JAN, "Pier", 3, 22, 1.11, 6.6, 15.4),
        ("t", MAR, None, 1, 0, 0, 0, 0),
        (None, None, None, 1, -0.1, 0, 0, -0.1),
    ],
    "unmatched_skus": [(" Melt", 1, "melt", 5)],
    "weekly_supply_usage": [
        ("s", JAN, "bread", 6, 6, 6),
        ("s", JAN, "cup", 3, 0.6, 0),
        ("s", JAN, None, 3, 0, 0),
    ],
}

CDC_TABLES = {
    "raw_orders": [
        make_order("o1", "ann", "s", JAN, 1000),
        make_order("o2", "ann", "s", JAN, 500),
        make_order("o3", "bo", "t", JAN, 100),
        make_order(None, "bo", "t", JAN, 1),
    ],
    "raw_order_changes": [
        *[make_change(1, "update", 4, make_order("o1", "ann", "s", FEB, 1000))] * 2,
        make_change(2, "update", 1, make_order("o1", "cy", "s", JAN, 900)),
        make_change(3, "update", 2, make_order("o2", None, "s", JAN)),
        make_change(4, "delete", 2, {"id": "o2"}),
        make_change(5, "update", 2, make_order("o3", "bo", "t", JAN, 100)),
        make_change(6, "insert", 5, make_order("o9", None, None, None, 700)),
    ],
}
EXPECTED_CDC_REPORTS = {
    "order_history": [
        (1, "o1", "ann", 10, "2025-01-04 00:00", None, True),
        (2, "o1", "cy", 9, "2025-01-01 00:00", "2025-01-04 00:00", False),
        (3, "o2", None, None, "2025-01-02 00:00", "2025-01-02 00:00", False),
        (5, "o3", "bo", 1, "2025-01-02 00:00", None, True),
        (6, "o9", None, 7, "2025-01-05 00:00", None, True),
    ],
    "orders_as_of": [
        ("o1", "cy", "2024-01-01 00:00", "s", 900, 0, 900),
        ("o3", "bo", "2024-01-01 00:00", "t", 100, 0, 100),
        (None, "bo", "2024-01-01 00:00", "t", 1, 0, 1),
    ],
    "revenue_restatements": [
        ("s", JAN, -2, -15, 0),
        ("s", FEB, 1, 10, 0),
        (None, None, 1, 7, 0),
    ],
}


@pytest.mark.parametrize("job", EXPECTED_CUSTOMER_REPORTS)
def test_customer_reports_match_expected_rows(expect, job):
    expect(job, CUSTOMER_TABLES, EXPECTED_CUSTOMER_REPORTS[job])


@pytest.mark.parametrize("job", EXPECTED_SALES_REPORTS)
def test_sales_reports_match_expected_rows(expect, job):
    expect(job, SALES_TABLES, EXPECTED_SALES_REPORTS[job])


@pytest.mark.parametrize("job", EXPECTED_CDC_REPORTS)
def test_cdc_reports_match_expected_rows(expect, job):
    expect(job, CDC_TABLES, EXPECTED_CDC_REPORTS[job])


def test_product_rankings_include_ties_at_cutoff(expect):
    prices = dict(zip("abcdefg", [9, 8, 7, 7, 6, 6, 5]))
    tables = {
        "raw_orders": [make_order("o", None, "s", JAN)],
        "raw_items": items(o=prices),
        "raw_products": [
            {"sku": sku, "price": 100 * price} for sku, price in prices.items()
        ],
    }
    ranks = zip("abcdef", [1, 2, 3, 3, 5, 5])
    expect(
        "top_products_per_store",
        tables,
        [("s", JAN, sku, 1, prices[sku], rank) for sku, rank in ranks],
    )
    expect(
        "leaderboard_streaks",
        tables,
        [(sku, JAN, JAN, 1, prices[sku]) for sku in "abcd"],
    )


def test_sales_cube_distinguishes_subtotals_from_null_dimensions(expect):
    tables = SALES_TABLES | {"raw_items": [*items(o1=["melt", "melt"]), {"sku": "mug"}]}
    melt_keys = [
        (0, JAN, "s", "sandwich"),
        (1, JAN, "s", None),
        (2, JAN, None, "sandwich"),
        (3, JAN, None, None),
        (4, None, "s", "sandwich"),
        (5, None, "s", None),
        (6, None, None, "sandwich"),
    ]
    mug_rows = [
        (grouping_id, None, None, None if grouping_id % 2 else "merch", 1, 0, 0)
        for grouping_id in range(7)
    ]
    grand_total = (7, None, None, None, 3, 1, 10)
    expect(
        "sales_cube",
        tables,
        [*[(*key, 2, 1, 10) for key in melt_keys], *mug_rows, grand_total],
    )


def test_sales_gaps_exclude_closed_days(expect):
    open_days = [*range(1, 10), *range(12, 30)]
    tables = {
        "raw_orders": [
            make_order(f"o{day}", None, "s", f"2024-01-{day:02}") for day in open_days
        ],
        "raw_items": items(o1=["melt", None], o9=["melt", "melt", None], o18=["melt"]),
    }
    expect("product_sales_gaps", tables, [("s", "melt", JAN, "2024-01-09", 7)])


def test_unusual_store_days_use_same_weekday_baseline(expect):
    order_counts = {1: 1, 8: 2, 15: 3, 29: 8, 2: 9}
    orders = [
        make_order(None, None, "s", f"2024-01-{day:02}")
        for day in order_counts
        for _ in range(order_counts[day])
    ]
    expect(
        "unusual_store_days",
        {"raw_orders": orders},
        [("s", "2024-01-29", 8, 2.5, 1, 5.5)],
    )


def test_hourly_demand_is_averaged_over_open_days(expect):
    timestamps = [
        "2024-01-01 09:00",
        "2024-01-01 09:59",
        "2024-01-15 09:30",
        "2024-01-22 23:00",
        None,
    ]
    tables = {
        "raw_orders": [
            make_order(None, None, "s", ordered_at) for ordered_at in timestamps
        ]
    }
    expect(
        "store_hourly_demand", tables, [("s", 1, 9, 3, 1, 2), ("s", 1, 23, 1, 1 / 3, 1)]
    )


def test_active_customers_leave_rolling_window_after_seven_days(expect):
    visits = [("ann", 1), ("ann", 1), ("ann", 3), ("bo", 10), (None, 11)]
    tables = {
        "raw_orders": [
            make_order(None, customer_id, "s", f"2024-01-{day:02}")
            for customer_id, day in visits
        ]
    }
    first_nine_days = [(f"2024-01-0{day}", day in (1, 3), 1, 1) for day in range(1, 10)]
    expect(
        "rolling_active_customers", tables, [*first_nine_days, ("2024-01-10", 1, 1, 2)]
    )


def test_growth_requires_positive_revenue_in_exact_comparison_month(expect):
    monthly_revenue = {
        "2023-03-01": 400,
        DEC: -100,
        JAN: 200,
        FEB: 300,
        MAR: None,
        "2024-05-01": 100,
    }
    tables = {
        "raw_orders": [
            make_order(None, None, "s", *order_args)
            for order_args in monthly_revenue.items()
        ]
    }
    expected_rows = [
        ("2023-03-01", 4, None, None),
        (DEC, -1, None, None),
        (JAN, 2, None, None),
        (FEB, 3, 0.5, None),
        (MAR, 0, -1, -1),
        ("2024-05-01", 1, None, None),
    ]
    expect("store_revenue_growth", tables, [("s", *row) for row in expected_rows])


def test_tax_audit_rounds_half_away_from_zero(expect):
    amounts_by_order = {
        "right": (10, 1),
        "low": (10, 0),
        "refund": (-30, -1),
        "untaxed": (10, None),
    }
    tables = {
        "raw_orders": [
            make_order(order_id, None, "s", None, *amounts)
            for order_id, amounts in amounts_by_order.items()
        ],
        "raw_stores": [
            {"id": "s", "tax_rate": rate} for rate in (0.04, 0.05, 7.0, None)
        ],
    }
    expect(
        "tax_audit",
        tables,
        [("low", "s", 0, 0.01, -0.01), ("refund", "s", -0.01, -0.02, 0.01)],
    )


def test_column_profile_distinguishes_blank_from_null(expect):
    tables = {
        "raw_customers": [
            {"name": name} for name in (None, "", "  ", "\t", "a", "a", "A")
        ]
    }
    expected_rows = [
        ("raw_customers", "id", 7, 7, 0, 0, 0),
        ("raw_customers", "name", 7, 1, 2, 5, 2),
    ]
    expect(
        "column_profile", tables, expected_rows, where="table_name = 'raw_customers'"
    )


def test_fuzzy_name_matches_are_deduplicated_and_not_transitive(expect):
    names = {
        "a": ["Anna Berg", "Anna Bergs"],
        "b": ["anna  BORG", "Anna Berg"],
        "c": ["Anna Born"],
    }
    names |= {"d": ["Guest"], "e": ["Guest", None], None: ["Anna Berg"]}
    tables = {
        "raw_customers": [
            {"id": customer_id, "name": name}
            for customer_id in names
            for name in names[customer_id]
        ]
    }
    expect(
        "duplicate_customer_names",
        tables,
        [("a", 1, "b"), ("b", 2, "a"), ("c", 1, "b")],
    )


def test_revenue_bridge_includes_months_without_sales(expect):
    tables = {
        "raw_orders": [
            make_order(f"o{month}", None, "s", f"2024-0{month}-09")
            for month in (1, 2, 5, 6)
        ],
        "raw_items": items(
            o1=["melt"] * 2, o2=["melt"] * 3, o5=["melt"], o6=["melt", "fizz", "?"]
        ),
        "raw_product_versions": make_product_versions(
            ("melt", JAN, 500), ("melt", FEB, 600), ("fizz", JAN, 250)
        ),
    }
    expected_rows = [
        (FEB, 18, 8, 5, 3, 0),
        (MAR, 0, -18, -18, 0, 0),
        ("2024-04-01", 0, 0, 0, 0, 0),
        ("2024-05-01", 6, 6, 6, 0, 0),
        ("2024-06-01", 8.5, 2.5, 6, 0, -3.5),
    ]
    assert sum(row[2] for row in expected_rows) == 8.5 - 10
    expect("revenue_bridge", tables, expected_rows)


def test_drift_compares_adjacent_calendar_months(expect):
    order_specs = [
        ("s", JAN, 100),
        ("s", JAN, 200),
        ("s", FEB, 200),
        ("t", FEB, 300),
        ("t", FEB, None),
    ]
    order_specs += [(None, "2024-04-30", 5), ("s", None, 7)]
    tables = {
        "raw_orders": [
            make_order(f"o{index}", None, *spec)
            for index, spec in enumerate(order_specs)
        ],
        "raw_items": items(o0=["melt", None], o2=["fizz"], o6=["melt"], lost=["melt"]),
    }
    expected_rows = [
        ("order_total", JAN, 2, 0, None),
        ("order_total", FEB, 3, 1, 0.5),
        ("order_total", "2024-04-01", 1, 0, None),
        ("store_id", JAN, 2, 0, None),
        ("store_id", FEB, 3, 0, 2 / 3),
        ("store_id", "2024-04-01", 1, 1, None),
        ("sku", JAN, 2, 1, None),
        ("sku", FEB, 1, 0, 1),
    ]
    expect("monthly_drift", tables, expected_rows)


def test_time_to_second_order_right_censors_recent_customers(expect):
    order_days = {"ann": [1, 1, 2], "bo": [1, 10], "cy": [7], "di": [1]}
    orders = [
        make_order(f"{customer_id}{index}", customer_id, "s", f"2024-01-{day:02}")
        for customer_id in order_days
        for index, day in enumerate(order_days[customer_id])
    ]
    orders += [
        make_order("di0", "di", "t", "2024-01-03"),
        make_order(None, "cy", "s", MAR),
    ]
    orders += [
        make_order("ann1", "ann", None, JAN),
        make_order("ed0", "ed", None, "2024-01-08"),
    ]
    expected_rows = [
        ("s", 0, 4, 1, 0, 1 / 4),
        ("s", 3, 3, 0, 1, 1 / 4),
        ("s", 9, 2, 1, 1, 5 / 8),
    ]
    expect(
        "time_to_second_order",
        {"raw_orders": orders},
        [*expected_rows, (None, 2, 1, 0, 1, 0)],
    )


def test_grand_total_rows_are_returned_for_empty_input(expect):
    expect("order_value_percentiles", {}, [("chain", None, 0, None, None, None)])
    expect("approx_distinct_customers", {}, [(None, None, 0, 0)])


def test_large_amounts_are_summed_without_decimal_overflow(expect):
    tables = {"raw_orders": [make_order("o", "ann", "s", JAN, 10**16)]}
    expect(
        "customer_order_sequence",
        tables,
        [("o", "ann", "2024-01-01 00:00", 1, None, 10**14)],
    )
    expect("revenue_reconciliation", tables, [(JAN, "no_items", 1, 10**14, 0)])
