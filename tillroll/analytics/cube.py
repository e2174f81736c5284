"""Sales cube by month, store and product type, including all subtotals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_of
from tillroll.functions.money import dollar_sum_or_zero
from tillroll.models.order_items import with_order_columns, with_product_columns

DIMENSIONS = ("order_month", "location_id", "product_type")


def build_sales_cube(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate units, exact distinct orders and revenue for all eight groupings of `DIMENSIONS`.

    `rolled_up` is the grouping ID: a bitmask of the rolled-up dimensions (4, 2 and 1, in order).

    A distinct count in a cube would shuffle every order ID eight times. Nearly all orders belong
    to one month and one store, so their counts are additive across those dimensions. Only the IDs
    of the few orders that span multiple months or stores are passed to the cube.
    """
    orders_with_month = orders.withColumn("order_month", month_of("order_date"))
    order_items = with_order_columns(
        items.select("order_id", "product_id"), orders_with_month, *DIMENSIONS[:2]
    )
    order_lines = (
        with_product_columns(order_items, products, "product_type", "product_price")
        .groupBy("order_id", *DIMENSIONS)
        .agg(F.count("*").alias("units"), F.sum("product_price").alias("revenue"))
    )

    order_window = Window.partitionBy("order_id").orderBy(*DIMENSIONS)
    full_window = order_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    month_store = F.struct(*DIMENSIONS[:2])
    spans_groups = F.first(month_store).over(full_window) != F.last(month_store).over(
        full_window
    )
    flagged_lines = order_lines.withColumns(
        {
            "scattered_id": F.when(spans_groups, F.col("order_id")),
            "is_first_line": F.row_number().over(order_window) == 1,
        }
    )

    is_additive = F.col("order_id").isNotNull() & F.isnull("scattered_id")
    preaggregated = flagged_lines.groupBy(*DIMENSIONS, "scattered_id").agg(
        F.count_if(is_additive).alias("orders_with_type"),
        F.count_if(is_additive & F.col("is_first_line")).alias("orders"),
        *_sales_aggregates(),
    )
    is_type_rollup = F.grouping("product_type") == 1
    additive_count = F.when(is_type_rollup, F.sum("orders")).otherwise(
        F.sum("orders_with_type")
    )
    return (
        preaggregated.cube(*DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            (additive_count + F.count_distinct("scattered_id")).alias("order_count"),
            *_sales_aggregates(),
        )
        .select("rolled_up", *DIMENSIONS, "units", "order_count", "revenue")
    )


def _sales_aggregates() -> list[Column]:
    return [
        F.sum("units").alias("units"),
        dollar_sum_or_zero("revenue").alias("revenue"),
    ]
