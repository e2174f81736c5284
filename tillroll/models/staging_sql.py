"""Spark SQL for the staging views and cents-to-dollars function, for persisting in a catalog.

The views return the same rows as `tillroll.models.staging`; tests enforce parity.
"""

from dataclasses import asdict

from tillroll.models.staging import RAW_TABLES, StagingRules

CENTS_TO_DOLLARS = """(cents BIGINT) RETURNS DECIMAL(16, 2) DETERMINISTIC
    COMMENT 'Integer cents as exact dollars'
    RETURN CAST(cents * 0.01 AS DECIMAL(16, 2))"""

_COLUMNS = {
    "stg_customers": "id AS customer_id, name AS customer_name",
    "stg_locations": """
        id AS location_id, name AS location_name, tax_rate, date(opened_at) AS opened_date""",
    "stg_order_items": "id AS order_item_id, order_id, sku AS product_id",
    "stg_orders": """
        id AS order_id, store_id AS location_id, customer AS customer_id,
        subtotal AS subtotal_cents, tax_paid AS tax_paid_cents, order_total AS order_total_cents,
        {dollars}(subtotal) AS subtotal, {dollars}(tax_paid) AS tax_paid,
        {dollars}(order_total) AS order_total, date(ordered_at) AS order_date""",
    "stg_products": """
        sku AS product_id, name AS product_name, type AS product_type,
        description AS product_description, {dollars}(price) AS product_price,
        type <=> {food_type} AS is_food_item, type <=> {drink_type} AS is_drink_item""",
    "stg_supplies": """
        md5(nvl(id, {null_marker}) || '-' || nvl(sku, {null_marker})) AS supply_uuid,
        id AS supply_id, sku AS product_id, name AS supply_name, {dollars}(cost) AS supply_cost,
        perishable AS is_perishable_supply""",
}


def view_query(
    view: str, raw_schema: str, dollars_udf: str, rules: StagingRules
) -> str:
    """Build a view's query over `raw_schema`. `dollars_udf` names the cents-to-dollars function."""
    literals = {name: string_literal(value) for name, value in asdict(rules).items()}
    columns = _COLUMNS[view].format(dollars=dollars_udf, **literals)
    return f"SELECT {columns} FROM {raw_schema}.{RAW_TABLES[view]}"


def string_literal(text: str) -> str:
    """Escape and quote a string for Spark SQL statements that do not support parameters."""
    escaped = "".join(
        f"\\u{ord(char):04x}" if char in "'\\$" else char for char in text
    )
    return f"'{escaped}'"
