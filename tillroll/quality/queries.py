"""Data quality checks and audits that run against a source of raw shop tables.

Jobs that write tables use `target`, or scratch storage if no target is given.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.concurrency import run_concurrently
from tillroll.functions.dates import month_of
from tillroll.functions.labels import NEW_CUSTOMER, RETURNING_CUSTOMER
from tillroll.functions.money import DOLLAR_TOTAL, dollar_sum
from tillroll.models import unstored
from tillroll.models.catalog import MARTS
from tillroll.models.order_items import (
    select_sold_items,
    with_order_columns,
    with_product_columns,
)
from tillroll.models.orders import for_each_order_row
from tillroll.models.staging import (
    DEFAULT_RULES,
    STAGING_VIEWS,
    Staging,
    StagingRules,
    stage_orders,
)
from tillroll.operators.frames import union_with_label
from tillroll.operators.skew import balanced_join
from tillroll.plans.changes import apply_order_changes, get_before_and_after_rows
from tillroll.quality import audits, checks, cleaning, declared, drift, suite
from tillroll.quality.profile import profile_columns
from tillroll.sources.buckets import choose_order_bucket_count
from tillroll.sources.raw import read_raw
from tillroll.sources.schemas import LOAD_TIME_COLUMNS, SHOP_SCHEMAS
from tillroll.storage.buckets import BucketSpec
from tillroll.storage.scratch import materialize, materialize_bucketed, open_warehouse
from tillroll.storage.tables import COMPRESSION

REPORTING_TIME = datetime(2025, 1, 2)

# Raw table foreign keys as (child table, child column, parent table, parent column).
_FOREIGN_KEYS = {
    "item_order": ("raw_items", "order_id", "raw_orders", "id"),
    "item_product": ("raw_items", "sku", "raw_products", "sku"),
    "order_customer": ("raw_orders", "customer", "raw_customers", "id"),
    "order_store": ("raw_orders", "store_id", "raw_stores", "id"),
}


def quality_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run all declared checks without building the marts, and write the failure counts.

    The report has one row per check in `tillroll.quality.declared`, with 0 for a passing check.
    Run this on a new load to preview the failures that a build would report.
    """
    models = _build_pruned_models_for_checks(Staging(spark, source))
    report = suite.run_checks(models, declared.WAREHOUSE_CHECKS)
    return (
        open_warehouse(spark, target)
        .table(declared.REPORT_TABLE)
        .overwrite(report)
        .read()
    )


def check_failures(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    rules: StagingRules = DEFAULT_RULES,
) -> DataFrame:
    """Write each failing row or value counted in the quality report, for remediation."""
    models = _build_models_for_checks(Staging(spark, source, rules))
    failures = suite.list_failures(models, declared.WAREHOUSE_CHECKS)
    return (
        open_warehouse(spark, target)
        .table(declared.FAILURES_TABLE)
        .overwrite(failures)
        .read()
    )


def source_freshness(
    spark: SparkSession, source: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the age at `as_of` of the latest record in each timestamped source table.

    An increasing age indicates a stalled feed. The age is negative for a future-dated record,
    such as a planned store opening, and null for a table with no timestamp values.
    """
    freshness_by_table = {
        name: checks.measure_freshness(read_raw(spark, source, name), loaded_at, as_of)
        for name, loaded_at in LOAD_TIME_COLUMNS.items()
    }
    return union_with_label(freshness_by_table, "source_table")


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Return order items with a null item id or order id.

    These items cannot be counted or dated. An item missing both ids is listed twice.
    """
    return checks.find_null_rows(
        Staging(spark, source).order_items, ["order_item_id", "order_id"]
    )


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    """Return the duplicate primary key values in each staging view.

    The marts do not deduplicate, so each duplicate key causes fan-out in downstream joins.
    """
    staging = Staging(spark, source)
    duplicates = {
        view: checks.find_duplicate_values(
            staging.model(view), declared.PRIMARY_KEYS[view]
        )
        for view in STAGING_VIEWS
    }
    return union_with_label(duplicates, "model").withColumnRenamed("value", "key_value")


def check_relationships(spark: SparkSession, source: str) -> DataFrame:
    """Return items and orders that reference an unknown order, product, customer or store.

    These rows get null attributes in the marts. Null foreign keys are not violations here; the
    not-null check reports those.
    """
    raw = Staging(spark, source).raw
    orphans = {}
    for relation, (child, foreign_key, parent, parent_key) in _FOREIGN_KEYS.items():
        references = (
            raw(child).select("id", foreign_key).toDF("child_id", "missing_key")
        )
        orphans[relation] = checks.orphan_rows(
            references, "missing_key", raw(parent), parent_key
        )
    return union_with_label(orphans, "relation")


def check_accepted_values(
    spark: SparkSession, source: str, rules: StagingRules = DEFAULT_RULES
) -> DataFrame:
    """Return customer types other than new/returning and sold product types other than food/drink.

    Each unexpected value is reported with its customer or item count. Items with a misspelled
    product type count as neither food nor drink.
    """
    staging = Staging(spark, source, rules)
    customers = unstored.customers(staging)
    # Join products first so that only items with an unexpected type reach the join with orders.
    items_with_type = with_product_columns(
        staging.order_items, staging.products, "product_type"
    )
    items = with_order_columns(
        items_with_type.select("order_id", "product_type"), staging.orders
    )
    allowed = {
        "customer_type": (customers, [NEW_CUSTOMER, RETURNING_CUSTOMER]),
        "product_type": (items, [staging.rules.food_type, staging.rules.drink_type]),
    }
    unexpected = {
        column: checks.find_unexpected_values(table, column, values)
        for column, (table, values) in allowed.items()
    }
    return union_with_label(unexpected, "column_name")


def check_expression(spark: SparkSession, source: str) -> DataFrame:
    """Return orders and customers that violate an accounting identity, with both compared values.

    The 'net' and 'gross' rules reconcile an order's total with its subtotal and tax, 'items'
    compares its subtotal with its item list prices, and 'lifetime' reconciles a customer's totals.
    """
    staging = Staging(spark, source)
    orders = staging.orders
    item_subtotals = (
        with_product_columns(staging.order_items, staging.products, "product_price")
        .groupBy("order_id")
        .agg(dollar_sum("product_price").alias("order_items_subtotal"))
        .transform(for_each_order_row, orders)
    )
    subtotals = balanced_join(
        orders.select("order_id", "subtotal"), item_subtotals, "order_id"
    )
    customers = unstored.customers(staging)
    mismatches = {
        "net": _find_mismatches(
            orders, "order_id", "order_total - tax_paid", "subtotal"
        ),
        "gross": _find_mismatches(
            orders, "order_id", "order_total", "subtotal + tax_paid"
        ),
        "items": _find_mismatches(
            subtotals, "order_id", "order_items_subtotal", "subtotal"
        ),
        "lifetime": _find_mismatches(
            customers,
            "customer_id",
            "lifetime_spend_pretax + lifetime_tax_paid",
            "lifetime_spend",
        ),
    }
    return union_with_label(mismatches, "rule")


def table_diff(spark: SparkSession, source: str) -> DataFrame:
    """Diff the raw orders on id, customer and total, before and after applying order changes.

    Deleted rows appear on the 'actual' side, inserted rows on 'expected' and updated rows on both.
    """
    actual = read_raw(spark, source, "raw_orders")
    expected = apply_order_changes(actual, read_raw(spark, source, "raw_order_changes"))
    return checks.diff_tables(actual, expected, ["id", "customer", "order_total"])


def column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile missing values, cardinality and skew for every column of the six raw tables.

    Statistics are exact. A `top_count` close to `row_count` suggests a default value or a hot key.
    """
    profiles = {
        name: profile_columns(read_raw(spark, source, name)) for name in SHOP_SCHEMAS
    }
    return union_with_label(profiles, "table_name")


def monthly_drift(spark: SparkSession, source: str) -> DataFrame:
    """Measure month-over-month distribution drift in order totals, stores and products.

    `distance` ranges from 0 to 1. A spike suggests a bad load whose individual rows look valid,
    such as one with amounts in the wrong unit or a missing store.
    """
    staging = Staging(spark, source)
    orders = staging.orders.withColumn("order_month", month_of("order_date"))
    orders = orders.filter(F.col("order_month").isNotNull())
    drift_by_column = {
        "order_total": drift.compute_numeric_drift(orders, "order_total_cents"),
        "store_id": drift.compute_categorical_drift(orders, "location_id"),
        "sku": drift.compute_categorical_drift(
            select_sold_items(staging.order_items, orders, "order_month"), "product_id"
        ),
    }
    return union_with_label(drift_by_column, "column_name")


def tax_audit(spark: SparkSession, source: str) -> DataFrame:
    """Return orders whose tax does not match their store's tax rate.

    A positive `difference` is an overcharge and a negative one is an undercharge.
    """
    staging = Staging(spark, source)
    return audits.find_tax_mismatches(staging.orders, staging.locations)


def revenue_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile order subtotals with item list prices by month.

    Each order id is classified as 'matched', 'differs', 'no_items' or 'no_order'. This explains
    the revenue difference between the order mart and the item mart.
    """
    staging = Staging(spark, source)
    return audits.reconcile_revenue(
        staging.orders, staging.order_items, staging.products
    )


def revenue_restatements(spark: SparkSession, source: str) -> DataFrame:
    """Return the effect of order changes on each store's monthly order count, revenue and tax.

    A row for a closed accounting month means that its report or tax return needs a correction.
    """
    raw = Staging(spark, source).raw
    before_rows, after_rows = get_before_and_after_rows(
        raw("raw_orders"), raw("raw_order_changes")
    )
    return audits.compute_restatements(
        stage_orders(before_rows), stage_orders(after_rows)
    )


def unmatched_skus(spark: SparkSession, source: str) -> DataFrame:
    """Return sold SKUs missing from the product table, with the likely match and lost revenue."""
    staging = Staging(spark, source)
    return audits.find_unknown_products(staging.order_items, staging.products)


def quarantine_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Split orders into `clean_orders` and `quarantined_orders`; return both with failure reasons.

    No rows are dropped or modified. Orders are quarantined for a missing or duplicate id, an
    unknown customer or an inconsistent total, so the clean table has a valid primary key.
    """
    raw = Staging(spark, source).raw
    validated = materialize(
        cleaning.with_failure_reasons(raw("raw_orders"), raw("raw_customers"))
    )
    is_clean = F.isnull("reasons")
    clean_table, quarantine_table = open_warehouse(spark, target).overwrite(
        {
            "clean_orders": validated.filter(is_clean).drop("reasons"),
            "quarantined_orders": validated.filter(~is_clean),
        }
    )
    return clean_table.read().unionByName(
        quarantine_table.read(), allowMissingColumns=True
    )


def dedupe_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write one row per order to `deduplicated_orders`, and null-id rows to `orders_without_id`.

    When rows with the same id conflict, the entire row with the latest timestamp is kept.
    `n_versions` above 1 distinguishes such a conflict from an exact duplicate.
    """
    raw_orders = read_raw(spark, source, "raw_orders")
    deduplicated, _ = open_warehouse(spark, target).overwrite(
        {
            "deduplicated_orders": cleaning.deduplicate_orders_with_counts(raw_orders),
            "orders_without_id": raw_orders.filter(F.isnull("id")),
        }
    )
    return deduplicated.read()


def dedupe_raw_tables(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the six raw tables deduplicated by key, and return row counts before and after.

    The target can then be used as a build source, so that duplicates do not inflate mart metrics.
    """
    raw = Staging(spark, source).raw
    deduplicated_tables = open_warehouse(spark, target).overwrite(
        {name: cleaning.deduplicate_by_key(name, raw(name)) for name in SHOP_SCHEMAS}
    )
    counts = {
        name: table.read().agg(
            raw(name).agg(F.count("*")).scalar().alias("source_rows"),
            F.count("*").alias("kept_rows"),
        )
        for name, table in zip(SHOP_SCHEMAS, deduplicated_tables, strict=True)
    }
    return union_with_label(counts, "table_name")


def _build_models_for_checks(staging: Staging) -> dict[str, DataFrame]:
    """Build the models the declared checks need. As in a full build, marts read upstream marts."""
    required = {name for check in declared.WAREHOUSE_CHECKS for name in check.models()}
    for mart in reversed(MARTS):
        if mart.name in required:
            required.update(mart.reads)
    models = unstored.models(
        staging, [view for view in STAGING_VIEWS if view in required]
    )
    num_buckets = choose_order_bucket_count(
        staging.raw("raw_items"), staging.raw("raw_orders")
    )
    for mart in (mart for mart in MARTS if mart.name in required):
        df = mart.rows(models)
        if num_buckets and mart.bucket_by:
            models[mart.name] = materialize_bucketed(
                df, BucketSpec(mart.bucket_by, num_buckets)
            )
        else:
            models[mart.name] = materialize(df, COMPRESSION)
    return models


def _build_pruned_models_for_checks(staging: Staging) -> dict[str, DataFrame]:
    """Build the checked models, pruning each mart to the columns needed to count failures."""
    all_checks = declared.WAREHOUSE_CHECKS
    models = unstored.models(
        staging, sorted({name for check in all_checks for name in check.models()})
    )

    def materialize_pruned(name: str) -> DataFrame:
        columns = models[name].columns
        checked_columns = [
            column
            for column in columns
            if any(check.may_read((name, column)) for check in all_checks)
        ]
        return materialize(models[name].select(checked_columns), COMPRESSION)

    marts = [name for name in models if name not in STAGING_VIEWS]
    pruned = run_concurrently(
        staging.spark, [partial(materialize_pruned, name) for name in marts]
    )
    return models | dict(zip(marts, pruned, strict=True))


def _find_mismatches(
    table: DataFrame, id_column: str, left: str, right: str
) -> DataFrame:
    return checks.find_failing_rows(table, f"{left} = {right}").select(
        F.col(id_column).alias("row_id"),
        F.expr(left).cast(DOLLAR_TOTAL).alias("left_value"),
        F.expr(right).cast(DOLLAR_TOTAL).alias("right_value"),
    )
