"""Tests for data quality checks, mostly using generic tables unrelated to the shop schema."""

import pytest
from pyspark.sql import functions as F

from tests.shops import collect_sorted_tuples
from tillroll.operators import key_filter
from tillroll.operators.frames import create_small_dataframe
from tillroll.quality import checks, queries, suite
from tillroll.sources.raw import read_raw
from tillroll.sources.schemas import SHOP_KEYS


@pytest.fixture
def pets(spark):
    rows = [
        (1, "cat", 4),
        (1, "Cat", 4),
        (2, "", 3),
        (None, None, None),
        (None, "cat", 4),
    ]
    return create_small_dataframe(spark, rows, "id int, kind string, legs int")


def test_only_not_null_check_reports_nulls(spark, pets):
    kinds_df = create_small_dataframe(
        spark, [("cat",), ("cat",), (None,)], "name string"
    )
    null_rows_df = checks.find_null_rows(pets, ["id", "kind"])
    assert collect_sorted_tuples(null_rows_df, "column_name") == [
        ("id",),
        ("id",),
        ("kind",),
    ]
    assert collect_sorted_tuples(checks.find_duplicate_values(pets, "id")) == [(1, 2)]
    assert collect_sorted_tuples(
        checks.orphan_rows(pets, "kind", kinds_df, "name")
    ) == [(1, "Cat", 4), (2, "", 3)]
    assert collect_sorted_tuples(
        checks.find_unexpected_values(pets, "kind", ["cat", None])
    ) == [("", 1), ("Cat", 1)]
    assert collect_sorted_tuples(checks.find_failing_rows(pets, "legs = 4")) == [
        (2, "", 3)
    ]


def test_diff_tables_compares_expected_columns_and_counts_duplicates(spark, pets):
    expected_df = create_small_dataframe(spark, [(4,), (3,), (None,), (2,)], "legs int")
    assert collect_sorted_tuples(checks.diff_tables(pets, expected_df)) == [
        (2, "expected", 1),
        (4, "actual", 2),
    ]
    assert checks.diff_tables(pets, pets).isEmpty()


def test_run_checks_reports_failure_counts_for_custom_suite(pets):
    declared_checks = [
        suite.NotNull("pets", "id"),
        suite.Unique("pets", "kind"),
        suite.References("pets", "legs", parent="pets", field="id"),
        suite.AcceptedValues("pets", "kind", ("cat",)),
        suite.ExpressionIsTrue("pets", "legs", "legs > 0"),
    ]
    assert collect_sorted_tuples(
        suite.run_checks({"pets": pets}, declared_checks), "check_name", "failures"
    ) == [
        ("accepted_values", 2),
        ("expression", 0),
        ("not_null", 2),
        ("relationships", 4),
        ("unique", 1),
    ]


def test_key_columns_with_same_name_are_checked_per_model(spark, pets):
    models = {
        "pets": pets,
        "vets": create_small_dataframe(spark, [(1,), (3,), (3,), (None,)], "id int"),
        "toys": create_small_dataframe(
            spark, [("ball",), ("01",), ("1",)], "id string"
        ),
    }
    declared_checks = [
        check_cls(name, "id")
        for name in models
        for check_cls in (suite.NotNull, suite.Unique)
    ]
    declared_checks.append(suite.References("vets", "id", parent="pets"))
    report_df = suite.run_checks(models, declared_checks).filter("failures > 0")
    assert collect_sorted_tuples(report_df, "model", "check_name", "failures") == [
        ("pets", "not_null", 2),
        ("pets", "unique", 1),
        ("vets", "not_null", 1),
        ("vets", "relationships", 2),
        ("vets", "unique", 1),
    ]


def test_list_failures_includes_failing_row_or_value(pets):
    declared_checks = [
        suite.Unique("pets", "id"),
        suite.ExpressionIsTrue("pets", "legs", "legs = 4"),
    ]
    assert collect_sorted_tuples(
        suite.list_failures({"pets": pets}, declared_checks), "check_name", "failure"
    ) == [
        ("expression", '{"id":2,"kind":"","legs":3}'),
        ("unique", '{"value":1,"n_records":2}'),
    ]


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_list_failures_is_exact_for_large_models(
    spark, configure, monkeypatch, hashes_collide
):
    rows = [
        (1, 2),
        (1, 2),
        (2, None),
        (3, 9),
        (3, 9),
        (4, 1),
        (None, 4),
        (None, 8),
        (5, 4),
    ]
    models = {
        "staff": create_small_dataframe(spark, rows, "id int, boss int"),
        "desks": create_small_dataframe(spark, [(5,), (7,)], "id bigint"),
    }
    declared_checks = [
        suite.Unique("staff", "id"),
        suite.Unique("desks", "id"),
        suite.References("staff", "boss", parent="staff", field="id"),
        suite.References("desks", "id", parent="staff"),
    ]
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    if hashes_collide:
        monkeypatch.setattr(
            key_filter, "key_hash", lambda column: F.length(column).alias("key_hash")
        )
    assert collect_sorted_tuples(
        suite.list_failures(models, declared_checks), "model", "failure"
    ) == [
        ("desks", '{"id":7}'),
        *[("staff", '{"id":3,"boss":9}')] * 2,
        ("staff", '{"id":null,"boss":8}'),
        ("staff", '{"value":1,"n_records":2}'),
        ("staff", '{"value":3,"n_records":2}'),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_listed_failures_match_quality_report_counts(spark, messy_shop):
    failures_by_check = queries.check_failures(spark, messy_shop).groupBy(
        "model", "check_name", "target"
    )
    report_df = queries.quality_report(spark, messy_shop).filter("failures > 0")
    assert collect_sorted_tuples(failures_by_check.count()) == collect_sorted_tuples(
        report_df
    )


def test_deduplication_keeps_one_intact_row_per_key(spark, messy_shop, warehouse):
    queries.dedupe_raw_tables(spark, messy_shop, warehouse.location)
    for table_name, key_columns in SHOP_KEYS.items():
        raw_df, deduped_df = (
            read_raw(spark, source, table_name)
            for source in (messy_shop, warehouse.location)
        )
        assert deduped_df.exceptAll(raw_df).isEmpty()
        raw_keys, deduped_keys = (
            collect_sorted_tuples(df.select(*key_columns).dropna())
            for df in (raw_df, deduped_df)
        )
        assert deduped_keys == sorted(set(raw_keys))

    orders_df = read_raw(spark, warehouse.location, "raw_orders").dropna(subset="id")
    assert collect_sorted_tuples(orders_df) == collect_sorted_tuples(
        queries.dedupe_orders(spark, messy_shop), *orders_df.columns
    )
