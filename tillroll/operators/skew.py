"""Skew detection and key salting for joins.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
and never splits the right side of a left join. That excludes the most common warehouse joins, so
hot keys are salted here. The choice of hot keys affects only partitioning, never the result.
"""

import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.frames import estimated_bytes, shuffle_partitions

log = logging.getLogger(__name__)

# Session config keys. Hot key detection is skipped for inputs smaller than this.
MIN_INPUT_BYTES = "spark.tillroll.skew.minInputBytes"
# A key is hot if it reaches both this row count and this percentage of an average task's rows.
MIN_HOT_ROWS = "spark.tillroll.skew.minHotRows"
MIN_TASK_PERCENT = "spark.tillroll.skew.minTaskPercent"
_DEFAULTS = {MIN_INPUT_BYTES: 8 * 2**20, MIN_HOT_ROWS: 50_000, MIN_TASK_PERCENT: 50}

# Expected number of sampled rows for a key at the row count threshold.
_PROBE_HITS = 100
_SALTS_PER_PARTITION = 4

HotKeys = Sequence[Any]


def find_hot_keys(rows: DataFrame, key: str) -> list[Any]:
    """Return the values of `key`, including null, that have too many rows for one task."""
    return find_hot_keys_by_column(rows, [key])[key]


def find_hot_keys_by_column(
    rows: DataFrame, keys: Sequence[str]
) -> dict[str, list[Any]]:
    """Return the hot keys of each column, estimated from a random sample in a single job."""
    if estimated_bytes(rows) < _get_int_config(rows, MIN_INPUT_BYTES):
        return {key: [] for key in keys}
    min_rows = _get_int_config(rows, MIN_HOT_ROWS)
    sample_fraction = min(1.0, _PROBE_HITS / min_rows)
    grouping_column = F.coalesce(*[F.when(F.grouping(key) == 0, key) for key in keys])
    counts_df = (
        rows.select(*keys)
        .sample(sample_fraction, seed=0)
        .groupingSets([[], *[[key] for key in keys]], *keys)
        .agg(grouping_column.alias("_column"), F.count("*").alias("_hits"))
        .filter(F.col("_hits") >= min_rows * sample_fraction)
    )
    # The empty grouping set counts the whole sample. A hot key must reach a fixed fraction of a
    # task's rows, so each column has only a few hot keys per task, regardless of input size.
    hits_per_task = counts_df.agg(F.max("_hits")).scalar() / shuffle_partitions(
        rows.sparkSession
    )
    min_hits = hits_per_task * _get_int_config(rows, MIN_TASK_PERCENT) / 100
    hot_counts = counts_df.filter(F.col("_hits") >= min_hits).collect()
    hot_counts.sort(key=lambda row: (-row["_hits"], repr(row)))
    return {
        key: [row[key] for row in hot_counts if row["_column"] == key] for key in keys
    }


def is_hot(key: str, hot_keys: HotKeys) -> Column:
    """Return a predicate that tests whether `key` is in `hot_keys`, which may include None."""
    return F.when(F.col(key).isNull(), None in hot_keys).otherwise(
        F.col(key).isin(_drop_nulls(hot_keys))
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within the session's broadcast threshold."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def balanced_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Compute `rows.join(lookup, key, how)`, distributing the hot keys of `rows` across all tasks.

    If `lookup` is within the session's broadcast threshold, Spark is left to broadcast it.
    Otherwise the hot keys are salted. Pass `hot_keys` if detecting them would repeat costly work.

    Select and filter `rows` first: the salt hashes every column and blocks predicate pushdown.
    """
    if fits_broadcast(lookup):
        return rows.join(lookup, key, how)
    if how in ("left_semi", "left_anti"):
        lookup = lookup.select(key).distinct()
    if hot_keys is None:
        hot_keys = find_hot_keys(rows, key)
    return salted_join(rows, lookup, key, how, salt_count(rows.sparkSession), hot_keys)


def balanced_fact_join(
    left: DataFrame, right: DataFrame, key: str, how: str
) -> DataFrame:
    """Inner or left join two fact tables like `balanced_join`, handling skew on either side."""
    if fits_broadcast(right):
        return left.join(right, key, how)
    left_hot_keys = find_hot_keys(left, key)
    right_hot_keys = find_hot_keys(right, key)
    if fits_broadcast(left):
        # A left join cannot broadcast its left side, so pre-filter the right to cut its shuffle.
        right = right.join(left, key, "left_semi")
    return salted_join(
        left,
        right,
        key,
        how,
        salt_count(left.sparkSession),
        left_hot_keys,
        right_hot_keys,
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    num_salts: int,
    left_hot_keys: HotKeys,
    right_hot_keys: HotKeys = (),
) -> DataFrame:
    """Join by salting each hot key's rows and replicating the other side's rows for every salt.

    In a left join, every key in `right_hot_keys` must exist in `right`.
    """
    # Rows with a null key reach the shuffle only if the join keeps unmatched rows.
    left_hot_keys = (
        left_hot_keys if how in ("left", "left_anti") else _drop_nulls(left_hot_keys)
    )
    right_hot_keys = [
        value for value in _drop_nulls(right_hot_keys) if value not in left_hot_keys
    ]
    if how not in ("inner", "left") and (
        right_hot_keys or how not in ("left_semi", "left_anti")
    ):
        raise ValueError(f"a {how} join would return the copies that salting makes")
    if not left_hot_keys and not right_hot_keys:
        return left.join(right, key, how)

    log.info(
        "salting %d hot keys in a join on %s",
        len(left_hot_keys) + len(right_hot_keys),
        key,
    )
    left = _add_salt(left, key, num_salts, spread=left_hot_keys, copied=right_hot_keys)
    right = _add_salt(
        right, key, num_salts, spread=right_hot_keys, copied=left_hot_keys
    )
    joined_df = left.join(
        right.withColumn("_matched", F.lit(True)), [key, "_salt"], how
    )
    if right_hot_keys:
        # Drop unmatched replicas: the original row has its matches under other salts.
        joined_df = joined_df.filter(F.col("_matched") | ~is_hot(key, right_hot_keys))
    return joined_df.drop("_salt", "_matched")


def salt_count(spark: SparkSession) -> int:
    """Return the number of salts needed to distribute a key evenly across shuffle partitions."""
    return _SALTS_PER_PARTITION * shuffle_partitions(spark)


def collapse_duplicates(rows: DataFrame) -> DataFrame:
    """Deduplicate rows and add a `copies` count, for operations that cannot split equal rows."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))


def expand_duplicates(collapsed_df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times with a 0-based `copy` index. Large counts span many tasks."""
    chunk_size = _get_int_config(collapsed_df, MIN_HOT_ROWS)
    chunk_starts = F.sequence(F.lit(0), F.col("copies") - 1, F.lit(chunk_size))
    chunk_end = F.least(F.col("_start") + chunk_size, "copies")
    return (
        collapsed_df.withColumn("_start", F.explode(chunk_starts))
        .repartition(
            shuffle_partitions(collapsed_df.sparkSession),
            "_start",
            *collapsed_df.columns,
        )
        .withColumn("copy", F.explode(F.sequence("_start", chunk_end - 1)))
        .drop("_start", "copies")
    )


def _add_salt(
    rows: DataFrame, key: str, num_salts: int, spread: HotKeys, copied: HotKeys
) -> DataFrame:
    salt = F.lit(0)
    if spread:
        # The partition id separates exact duplicates that come from different tasks. Unlike a
        # random number or a row position, it is stable across task retries.
        hashed_salt = F.pmod(F.hash(F.spark_partition_id(), *rows.columns), num_salts)
        salt = F.when(is_hot(key, spread), hashed_salt).otherwise(salt)
    rows = rows.withColumn("_salt", salt)
    if copied:
        # This is needed even if only null is hot: Spark would drop a constant salt from the join.
        needs_replication = F.col(key).isin(_drop_nulls(copied))
        last_salt = F.when(needs_replication, num_salts - 1).otherwise(F.col("_salt"))
        rows = rows.withColumn("_salt", F.explode(F.sequence("_salt", last_salt)))
    return rows


def _drop_nulls(keys: HotKeys) -> list[Any]:
    return [value for value in keys if value is not None]


def _get_int_config(rows: DataFrame, config_key: str) -> int:
    return int(rows.sparkSession.conf.get(config_key, str(_DEFAULTS[config_key])))
