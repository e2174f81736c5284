"""Staging models that rename and cast raw columns to the warehouse schema.

No rows are filtered and no strings are trimmed. Validation is left to the data quality checks.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import day_of
from tillroll.functions.keys import NULL_MARKER, surrogate_key
from tillroll.functions.labels import is_category
from tillroll.functions.money import cents_to_dollars
from tillroll.sources.raw import read_raw

# Maps each staging view to its raw source table.
RAW_TABLES = {
    "stg_customers": "raw_customers",
    "stg_locations": "raw_stores",
    "stg_order_items": "raw_items",
    "stg_orders": "raw_orders",
    "stg_products": "raw_products",
    "stg_supplies": "raw_supplies",
}
STAGING_VIEWS = tuple(RAW_TABLES)

ORDER_AMOUNTS = ("subtotal", "tax_paid", "order_total")


@dataclass(frozen=True)
class StagingRules:
    """Staging settings that vary between store chains."""

    food_type: str = "sandwich"
    drink_type: str = "beverage"
    null_marker: str = NULL_MARKER


DEFAULT_RULES = StagingRules()


def stage_customers(raw_customers: DataFrame) -> DataFrame:
    """Stage customer accounts."""
    return raw_customers.select("id", "name").toDF("customer_id", "customer_name")


def stage_locations(raw_stores: DataFrame) -> DataFrame:
    """Stage store locations with their opening date."""
    return raw_stores.select(
        F.col("id").alias("location_id"),
        F.col("name").alias("location_name"),
        "tax_rate",
        day_of("opened_at").alias("opened_date"),
    )


def stage_order_items(raw_items: DataFrame) -> DataFrame:
    """Stage order items, one row per unit sold."""
    return raw_items.select("id", "order_id", "sku").toDF(
        "order_item_id", "order_id", "product_id"
    )


def stage_timed_orders(raw_orders: DataFrame) -> DataFrame:
    """Stage orders, keeping the `ordered_at` timestamp for callers that need the time of day."""
    return raw_orders.select(
        F.col("id").alias("order_id"),
        F.col("store_id").alias("location_id"),
        F.col("customer").alias("customer_id"),
        *[F.col(amount).alias(f"{amount}_cents") for amount in ORDER_AMOUNTS],
        *[cents_to_dollars(amount).alias(amount) for amount in ORDER_AMOUNTS],
        day_of("ordered_at").alias("order_date"),
        "ordered_at",
    )


def stage_orders(raw_orders: DataFrame) -> DataFrame:
    """Stage orders with their order date and amounts in both cents and dollars."""
    return stage_timed_orders(raw_orders).drop("ordered_at")


def stage_products(
    raw_products: DataFrame, rules: StagingRules = DEFAULT_RULES
) -> DataFrame:
    """Stage products with dollar prices and non-null food and drink flags."""
    return raw_products.select(
        F.col("sku").alias("product_id"),
        *[
            F.col(name).alias(f"product_{name}")
            for name in ("name", "type", "description")
        ],
        cents_to_dollars("price").alias("product_price"),
        is_category("type", rules.food_type).alias("is_food_item"),
        is_category("type", rules.drink_type).alias("is_drink_item"),
    )


def stage_supplies(
    raw_supplies: DataFrame, rules: StagingRules = DEFAULT_RULES
) -> DataFrame:
    """Stage supplies, keyed by supply ID and SKU because products can share a supply."""
    return raw_supplies.select(
        surrogate_key("id", "sku", null_marker=rules.null_marker).alias("supply_uuid"),
        F.col("id").alias("supply_id"),
        F.col("sku").alias("product_id"),
        F.col("name").alias("supply_name"),
        cents_to_dollars("cost").alias("supply_cost"),
        F.col("perishable").alias("is_perishable_supply"),
    )


def stage_product_saves(raw_product_versions: DataFrame) -> DataFrame:
    """Stage every product version with its `valid_from` timestamp."""
    return raw_product_versions.select(
        "version_id",
        F.col("sku").alias("product_id"),
        F.col("updated_at").alias("valid_from"),
        F.col("name").alias("product_name"),
        F.col("type").alias("product_type"),
        cents_to_dollars("price").alias("product_price"),
    )


class Staging:
    """Staging models for a single source. Raw tables are loaded lazily on first access."""

    def __init__(
        self, spark: SparkSession, source: str, rules: StagingRules = DEFAULT_RULES
    ):
        self.spark = spark
        self.source = str(source)
        self.rules = rules
        self._opened: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        """Return a raw source table by name."""
        if name not in self._opened:
            self._opened[name] = read_raw(self.spark, self.source, name)
        return self._opened[name]

    def model(self, view: str) -> DataFrame:
        """Return the DataFrame for one of `STAGING_VIEWS`."""
        if view not in STAGING_VIEWS:
            raise KeyError(f"{view} is not a staging view")
        return getattr(self, view.removeprefix("stg_"))

    def publish(self, view: str) -> DataFrame:
        """Register a staging model as a temporary view and return the view as a DataFrame."""
        self.model(view).createOrReplaceTempView(view)
        return self.spark.table(view)

    @cached_property
    def customers(self) -> DataFrame:
        return stage_customers(self.raw("raw_customers"))

    @cached_property
    def locations(self) -> DataFrame:
        return stage_locations(self.raw("raw_stores"))

    @cached_property
    def order_items(self) -> DataFrame:
        return stage_order_items(self.raw("raw_items"))

    @cached_property
    def orders(self) -> DataFrame:
        return stage_orders(self.raw("raw_orders"))

    @cached_property
    def timed_orders(self) -> DataFrame:
        return stage_timed_orders(self.raw("raw_orders"))

    @cached_property
    def products(self) -> DataFrame:
        return stage_products(self.raw("raw_products"), self.rules)

    @cached_property
    def supplies(self) -> DataFrame:
        return stage_supplies(self.raw("raw_supplies"), self.rules)

    @cached_property
    def product_saves(self) -> DataFrame:
        return stage_product_saves(self.raw("raw_product_versions"))
