"""Streaming jobs for order items."""

from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillroll.functions.money import dollar_sum
from tillroll.models import daily_sales
from tillroll.models.staging import stage_order_items, stage_timed_orders
from tillroll.models.staging_sql import string_literal
from tillroll.operators.frames import estimated_bytes, shuffle_partitions
from tillroll.operators.skew import balanced_join, find_hot_keys, fits_broadcast, is_hot
from tillroll.storage.files import UniqueFolder, SharedPath
from tillroll.storage.scratch import materialized
from tillroll.storage.tables import CommitMetadata, StoredTable
from tillroll.streaming import sinks
from tillroll.streaming.copies import preaggregate_duplicates

NUM_SALTS = 4
_ORDER_COLUMNS = ("order_id", "location_id", "ordered_at")


def deduplicate_items(raw_items: DataFrame, table: StoredTable) -> DataStreamWriter:
    """Append the first occurrence of each item row. Rows with a null id are not deduplicated.

    `dropDuplicates` would send all duplicates of a row to one task, whereas an aggregation combines
    them before the shuffle. A row is new if its earliest and latest batch timestamps are equal.
    """
    items = stage_order_items(raw_items)
    has_id = F.col("order_item_id").isNotNull()
    first_occurrences = (
        items.filter(has_id)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*items.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    return sinks.write_to_table(
        first_occurrences.unionByName(items.filter(~has_id)), table, table.append
    )


def join_item_and_order_streams(
    raw_items: DataFrame,
    raw_orders: DataFrame,
    products: DataFrame,
    folder: str,
    num_salts: int = NUM_SALTS,
) -> DataStreamWriter:
    """Join the item and order streams, add prices, and append the matches to a Parquet folder.

    Input rows are buffered in Parquet files next to the output, and each batch is joined with them
    in bulk. A stream-stream join's state store would read and write row by row, many times slower.
    """
    spark = raw_items.sparkSession
    buffer_path = f"{folder}/_waiting/rows"
    if SharedPath(spark, f"{folder}/_spark_metadata").exists():
        raise FileExistsError(
            f"the rows of {folder} wait in a state store; use another target"
        )
    items = stage_order_items(raw_items)
    orders = stage_timed_orders(raw_orders).select(*_ORDER_COLUMNS)
    combined_stream = items.withColumn("is_order", F.lit(False)).unionByName(
        orders.withColumn("is_order", F.lit(True)), allowMissingColumns=True
    )

    def join_rows(item_source: DataFrame, order_source: DataFrame) -> DataFrame:
        item_rows = item_source.filter(~F.col("is_order")).select(*items.columns)
        return join_items_with_orders(
            item_rows, order_source.filter("is_order"), num_salts
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        reader = spark.read.schema(combined_stream.schema)
        new_rows = reader.parquet(sinks.add_batch(batch, buffer_path, batch_id))
        buffered = reader.parquet(buffer_path)
        # Emit each match once, in the batch that contains the later of its two rows.
        matched = join_rows(
            new_rows, buffered.filter(F.col(sinks.BATCH_COLUMN) <= batch_id)
        )
        if batch_id:
            matched = matched.unionByName(
                join_rows(
                    buffered.filter(F.col(sinks.BATCH_COLUMN) < batch_id), new_rows
                )
            )
        priced = matched.join(products, "product_id", "left")
        sinks.add_batch(
            priced.select(*matched.columns, "product_price"), folder, batch_id
        )

    writer = combined_stream.dropna(subset="order_id").writeStream.foreachBatch(
        commit_batch
    )
    return writer.option("checkpointLocation", f"{folder}/_checkpoint")


def join_items_with_orders(
    items: DataFrame, timed_orders: DataFrame, num_salts: int
) -> DataFrame:
    """Join each item to every matching order row, adding the store and order timestamp.

    Salting replicates order rows, so all keys are salted only if the orders are small enough to
    broadcast. Otherwise, only hot keys are salted.
    """
    orders = timed_orders.select(*_ORDER_COLUMNS)
    if fits_broadcast(orders):
        matched_items = items.join(orders, "order_id", "left_semi").select(
            *items.columns
        )
        return _salted_join(matched_items, orders, num_salts)
    hot_keys = [*find_hot_keys(items, "order_id"), *find_hot_keys(orders, "order_id")]
    is_hot_key = is_hot("order_id", hot_keys)
    unsalted_matches = items.filter(~is_hot_key).join(
        orders.filter(~is_hot_key), "order_id"
    )
    joined = unsalted_matches.select(*items.columns, "location_id", "ordered_at")
    if hot_keys:
        return joined.unionByName(
            _salted_join(items.filter(is_hot_key), orders.filter(is_hot_key), num_salts)
        )
    return joined


def _salted_join(items: DataFrame, orders: DataFrame, num_salts: int) -> DataFrame:
    """Join on a salted order id, collapsing duplicates before the join and restoring them after."""
    item_counts, order_counts = (
        preaggregate_duplicates(df.dropna(subset="order_id")) for df in (items, orders)
    )
    item_counts = item_counts.withColumn(
        "salt", F.pmod(F.hash(*items.columns), num_salts)
    )
    order_counts = order_counts.withColumn(
        "salt", F.explode(F.lit(list(range(num_salts))))
    )
    return (
        item_counts.repartition(
            shuffle_partitions(items.sparkSession), "order_id", "salt"
        )
        .join(
            order_counts.withColumnRenamed("copies", "order_copies"),
            ["order_id", "salt"],
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .withColumn("order_copy", F.explode(F.sequence(F.lit(1), "order_copies")))
        .select(*items.columns, "location_id", "ordered_at")
    )


def maintain_leaderboard(
    raw_items: DataFrame, orders: DataFrame, products: DataFrame, table: StoredTable
) -> DataStreamWriter:
    """Add incoming items to the daily leaderboard and recompute ranks for the affected dates."""
    order_days = materialize_order_days(orders, f"{table.location}/order_days")

    def commit_batch(items: DataFrame, metadata: CommitMetadata) -> None:
        with (
            materialized(aggregate_receipt_lines(items)) as receipt_lines,
            materialized(
                compute_leaderboard_increments(receipt_lines, order_days, products)
            ) as increments,
        ):
            affected_rows = sinks.union_with_stored_rows(
                increments, table, "order_date"
            )
            totals = affected_rows.groupBy(*daily_sales.LEADERBOARD_KEY).agg(
                dollar_sum("daily_revenue").alias("daily_revenue"),
                F.sum("items_sold").alias("items_sold"),
            )
            table.upsert(daily_sales.with_daily_rank(totals), ["order_date"], metadata)

    return sinks.write_to_table(stage_order_items(raw_items), table, commit_batch)


def aggregate_receipt_lines(items: DataFrame) -> DataFrame:
    """Count units per order and product. Aggregating first avoids skew from large orders."""
    counts = F.count("*").alias("units"), F.count("order_item_id").alias("with_id")
    return items.groupBy("order_id", "product_id").agg(*counts)


def compute_leaderboard_increments(
    receipt_lines: DataFrame, order_days: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the revenue and item counts to add to the leaderboard.

    Takes the outputs of `aggregate_receipt_lines` and `materialize_order_days`.
    """
    product_lookup = products.select("product_id", "product_name", "product_price")
    order_row_count = F.coalesce("order_rows", F.lit(1))
    return (
        balanced_join(receipt_lines, product_lookup, "product_id", "left")
        .join(order_days, "order_id", "left")
        .groupBy(*daily_sales.LEADERBOARD_KEY)
        .agg(
            dollar_sum(F.col("units") * order_row_count * F.col("product_price")).alias(
                "daily_revenue"
            ),
            F.sum(F.col("with_id") * order_row_count).alias("items_sold"),
        )
    )


def materialize_order_days(orders: DataFrame, folder: str) -> DataFrame:
    """Materialize and return the row count (`order_rows`) per order id and date.

    The table is bucketed by order id so that batches can join it without shuffling it. It is
    written once and rebuilt only if the job is started with different order files.
    """
    spark = orders.sparkSession
    base_path = SharedPath(orders.sparkSession, folder)
    fingerprint_inputs = [
        base_path.url(),
        estimated_bytes(orders),
        *sorted(orders.inputFiles()),
    ]
    table_name = f"tillroll_order_days_{sha256(repr(fingerprint_inputs).encode()).hexdigest()[:16]}"
    manifest_path = base_path / f"{table_name}.json"
    if not manifest_path.exists():
        data_path = UniqueFolder(spark, folder).url()
        num_buckets = shuffle_partitions(spark)
        order_counts = orders.groupBy("order_id", "order_date").agg(
            F.count("*").alias("order_rows")
        )
        # A run that failed before writing the manifest may have left a stale catalog entry.
        # The table is external, so dropping it deletes no files.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        writer = order_counts.repartition(num_buckets, "order_id").write.bucketBy(
            num_buckets, "order_id"
        )
        writer.saveAsTable(table_name, format="parquet", path=data_path)
        manifest_path.create_json({"files": data_path, "buckets": num_buckets})
    # Bucketing metadata is stored only in the catalog, which may not persist across applications.
    manifest = manifest_path.read_json()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} (order_id STRING, order_date DATE, order_rows BIGINT) "
        f"USING parquet CLUSTERED BY (order_id) INTO {manifest['buckets']} BUCKETS "
        f"LOCATION {string_literal(manifest['files'])}"
    )
    return spark.table(table_name)
