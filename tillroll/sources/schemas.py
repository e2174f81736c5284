"""Raw table schemas. Amounts are in cents; timestamps are local time with no time zone."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INTEGER = LongType()
_TIME = TimestampNTZType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_ORDER_FIELDS = {
    "id": _TEXT,
    "customer": _TEXT,
    "ordered_at": _TIME,
    "store_id": _TEXT,
    "subtotal": _INTEGER,
    "tax_paid": _INTEGER,
    "order_total": _INTEGER,
}
_PRODUCT_FIELDS = {
    "sku": _TEXT,
    "name": _TEXT,
    "type": _TEXT,
    "price": _INTEGER,
    "description": _TEXT,
}

# Source tables for the warehouse. Only these can be loaded from CSV.
SHOP_SCHEMAS = {
    "raw_customers": _build_schema(id=_TEXT, name=_TEXT),
    "raw_orders": _build_schema(**_ORDER_FIELDS),
    "raw_items": _build_schema(id=_TEXT, order_id=_TEXT, sku=_TEXT),
    "raw_stores": _build_schema(
        id=_TEXT, name=_TEXT, opened_at=_TIME, tax_rate=DoubleType()
    ),
    "raw_products": _build_schema(**_PRODUCT_FIELDS),
    "raw_supplies": _build_schema(
        id=_TEXT, name=_TEXT, cost=_INTEGER, perishable=BooleanType(), sku=_TEXT
    ),
}

RAW_SCHEMAS = {
    **SHOP_SCHEMAS,
    "raw_order_changes": _build_schema(
        change_id=_INTEGER, op=_TEXT, changed_at=_TIME, **_ORDER_FIELDS
    ),
    "raw_product_versions": _build_schema(
        version_id=_INTEGER, **_PRODUCT_FIELDS, updated_at=_TIME
    ),
    "raw_customer_links": _build_schema(
        customer_id=_TEXT, linked_id=_TEXT, linked_at=_TIME
    ),
    "raw_csv_lines": _build_schema(
        line_id=_INTEGER,
        file_name=_TEXT,
        table_name=_TEXT,
        line_no=_INTEGER,
        line=_TEXT,
    ),
}

ORDER_COLUMNS = list(_ORDER_FIELDS)

# Expected primary keys. The source does not enforce uniqueness.
SHOP_KEYS = {
    "raw_customers": ("id",),
    "raw_orders": ("id",),
    "raw_items": ("id",),
    "raw_stores": ("id",),
    "raw_products": ("sku",),
    "raw_supplies": ("id", "sku"),
}

# The CDC `op` value that deletes an order. All other operations carry the full new row.
DELETE_OP = "delete"

# The load timestamp column for each source table that has one.
LOAD_TIME_COLUMNS = {"raw_orders": "ordered_at", "raw_stores": "opened_at"}
