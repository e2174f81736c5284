"""Data quality checks for the warehouse's views and marts. Checks added here run in every build."""

from tillroll.functions.labels import NEW_CUSTOMER, RETURNING_CUSTOMER
from tillroll.quality.suite import (
    Check,
    ExpressionIsTrue,
    NotNull,
    AcceptedValues,
    References,
    Unique,
)

REPORT_TABLE = "quality_report"
FAILURES_TABLE = "check_failures"

PRIMARY_KEYS = {
    "stg_customers": "customer_id",
    "stg_locations": "location_id",
    "stg_order_items": "order_item_id",
    "stg_orders": "order_id",
    "stg_products": "product_id",
    "stg_supplies": "supply_uuid",
    "order_items": "order_item_id",
    "orders": "order_id",
    "customers": "customer_id",
}

WAREHOUSE_CHECKS: tuple[Check, ...] = (
    *[
        check_cls(model, key)
        for model, key in PRIMARY_KEYS.items()
        for check_cls in (NotNull, Unique)
    ],
    NotNull("stg_order_items", "order_id"),
    References("stg_order_items", "order_id", parent="stg_orders"),
    References("order_items", "order_id", parent="orders"),
    References("orders", "customer_id", parent="stg_customers"),
    AcceptedValues("customers", "customer_type", (NEW_CUSTOMER, RETURNING_CUSTOMER)),
    ExpressionIsTrue("stg_orders", "order_total", "order_total - tax_paid = subtotal"),
    ExpressionIsTrue(
        "orders", "order_items_subtotal", "order_items_subtotal = subtotal"
    ),
    ExpressionIsTrue("orders", "order_total", "order_total = subtotal + tax_paid"),
    ExpressionIsTrue(
        "customers",
        "lifetime_spend",
        "lifetime_spend = lifetime_spend_pretax + lifetime_tax_paid",
    ),
)
