"""Tests for publishing the warehouse to the catalog and reading it from other sessions."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.shops import collect_sorted_tuples
from tests.sql_check import assert_matches_definition
from tillroll.models.catalog import MARTS
from tillroll.models.staging import STAGING_VIEWS, Staging, StagingRules
from tillroll.plans import build, queries, refresh
from tillroll.plans.publication import Publication
from tillroll.storage.buckets import BucketSpec


def test_persistent_views_match_staging_models(spark, messy_shop, warehouse):
    rules = StagingRules(
        food_type="merch", drink_type="", null_marker="it's \\ ${a} {b}"
    )
    staging = Staging(spark, messy_shop, rules)
    Publication.start(warehouse, "deli").show_staging(staging)
    reader_session = spark.newSession()
    for view in STAGING_VIEWS:
        published_df = reader_session.table(f"deli.{view}")
        staged_df = staging.model(view)
        assert published_df.dtypes == staged_df.dtypes
        assert sorted(published_df.toJSON().collect()) == sorted(
            staged_df.toJSON().collect()
        )
    dollars_df = reader_session.sql(
        "SELECT deli.cents_to_dollars(c) FROM VALUES 7, -199, NULL AS amounts (c)"
    )
    assert collect_sorted_tuples(dollars_df) == [
        (None,),
        (Decimal("-1.99"),),
        (Decimal("0.07"),),
    ]


def test_builds_and_refreshes_update_catalog_automatically(spark, make_shop, warehouse):
    def read_order_ids(model):
        return [
            row.order_id
            for row in spark.newSession().table(f"bistro.{model}").collect()
        ]

    Publication.start(warehouse, "bistro")
    delete_event = {
        "change_id": 1,
        "op": "delete",
        "changed_at": datetime(2025, 1, 1),
        "id": "today",
    }
    for order_id in ("yesterday", "today"):
        staging = Staging(
            spark,
            make_shop(raw_orders=[{"id": order_id}], raw_order_changes=[delete_event]),
        )
        build.build_marts(staging, warehouse)
        assert read_order_ids("orders") == read_order_ids("stg_orders") == [order_id]
    refresh.refresh_warehouse(warehouse, staging, staging.raw("raw_order_changes"))
    assert read_order_ids("orders") == []


def test_published_build_avoids_shuffling_marts_by_order_id(
    spark, messy_shop, warehouse, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    Publication.start(warehouse, "diner")
    models = build.build_marts(Staging(spark, messy_shop), warehouse)
    for mart in MARTS:
        mart.rows(models).explain()
        assert "hashpartitioning(order_id" not in capsys.readouterr().out, mart.name
    for name in ("order_items", "orders", "customers"):
        published_df = spark.newSession().table(f"diner.{name}")
        assert_matches_definition(published_df, f"mart_{name}", messy_shop)


def test_order_changes_preserve_bucketing(spark, messy_shop, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    summary_df = queries.publish_catalog(spark, messy_shop, schema="grill")
    assert_matches_definition(summary_df, "publish_catalog", messy_shop)
    columns = spark.catalog.listColumns("grill_raw.raw_orders")
    assert [column.name for column in columns if column.isBucket] == ["id"]


def test_catalog_reflects_bucket_spec_changes(spark, warehouse):
    spark.sql("CREATE SCHEMA kiosk")
    publication = Publication.start(warehouse, "kiosk")
    table = warehouse.table("orders")
    for bucket_spec in (None, BucketSpec("id", 2), BucketSpec("id", 8), None):
        table.overwrite(spark.range(30), buckets=bucket_spec).append(
            spark.range(30, 40)
        )
        publication.show_mart("orders")
        assert table.buckets() == bucket_spec
        published_df = spark.newSession().table("kiosk.orders")
        assert [
            published_df.filter(f"id = {key}").count() for key in (1, 2, 3, 35)
        ] == [1] * 4


def test_publish_does_not_overwrite_unowned_table(spark, warehouse):
    spark.sql("CREATE SCHEMA canteen")
    spark.range(3).write.saveAsTable("canteen.orders")
    warehouse.table("orders").overwrite(spark.range(1))
    with pytest.raises(FileExistsError):
        Publication.start(warehouse, "canteen").show_mart("orders")
    assert spark.table("canteen.orders").count() == 3


def test_rejects_sql_injection_in_schema_name(warehouse):
    with pytest.raises(ValueError, match="schema name"):
        Publication.start(warehouse, "a; b")
