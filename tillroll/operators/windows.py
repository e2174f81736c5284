"""Window functions for partitions too large for one task.

A standard window sorts each partition in one task, which becomes a straggler when the walk-in
account has a third of all orders. This module splits a large partition into blocks along its sort
order. Each block is aggregated, a small window over the aggregates computes the value each block
inherits from the others, and a window within each block computes the final values. The result is
identical to that of a standard window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName, as_column, coalesce_zero
from tillroll.operators.skew import HotKeys, find_hot_keys, is_hot


@dataclass(frozen=True)
class BlockFunction:
    """A window function in a form that can be evaluated block by block."""

    # Builds the per-block aggregate from the sort key.
    summary: Callable[[Column], Column]
    # Computes a block's inherited value from the aggregates and a window over a partition's blocks.
    inherit: Callable[[Column, WindowSpec], Column]
    # Computes a row's result from the inherited value (null if none) and the in-block window.
    finish: Callable[[Column, WindowSpec], Column]


def row_number() -> BlockFunction:
    """Compute the 1-based row number."""
    return _position(F.row_number())


def rank() -> BlockFunction:
    """Compute the rank: 1 plus the number of rows that sort strictly earlier."""
    return _position(F.rank())


def running_sum(amount: ColumnOrName) -> BlockFunction:
    """Compute the cumulative sum through the current row and its ties, treating nulls as zero."""
    return BlockFunction(
        summary=lambda _: F.sum(amount),
        inherit=_sum_of_earlier_blocks,
        finish=lambda offset, window: coalesce_zero(offset)
        + coalesce_zero(F.sum(amount).over(window)),
    )


def lead(value: ColumnOrName) -> BlockFunction:
    """Get the value from the next row."""
    return _offset_function(value, F.lead, F.min_by)


def lag(value: ColumnOrName) -> BlockFunction:
    """Get the value from the previous row."""
    return _offset_function(value, F.lag, F.max_by)


def lag_before_ties(sort_key: ColumnOrName) -> BlockFunction:
    """Get the previous distinct value of `sort_key`, which must be the window's only sort key."""

    def finish(previous_block_max: Column, window: WindowSpec) -> Column:
        previous = F.lag(sort_key).over(window)
        previous_if_smaller = F.when(previous < as_column(sort_key), previous)
        return F.coalesce(F.max(previous_if_smaller).over(window), previous_block_max)

    return BlockFunction(
        summary=lambda _: F.max(sort_key),
        inherit=lambda block_max, window: F.lag(block_max).over(window),
        finish=finish,
    )


def balanced_window(
    df: DataFrame,
    key: str,
    order: Sequence[ColumnOrName],
    blocks: Sequence[Column],
    functions: Mapping[str, BlockFunction],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add a column per window function, partitioned by `key` and sorted ascending, nulls first.

    `blocks` must be a coarser form of `order`, such as a timestamp truncated to the hour. Only hot
    keys are split into blocks, so the rows are shuffled once, as in a standard window. Pass
    `hot_keys` if detecting them would repeat costly work.
    """
    if hot_keys is None:
        hot_keys = find_hot_keys(df, key)
    if hot_keys:
        return _apply_window_by_blocks(
            df, [key], order, blocks, functions, is_hot(key, hot_keys)
        )
    window = Window.partitionBy(key).orderBy(*order)
    return df.withColumns(
        {
            name: function.finish(F.lit(None), window)
            for name, function in functions.items()
        }
    )


def accumulate(
    histogram: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    amounts: Sequence[str],
    block_width: int = 1_000,
) -> DataFrame:
    """Add `running_<amount>` and `total_<amount>` per key, in ascending order of `value`.

    `histogram` has one row per key and value. With dollar values a block holds at most 100,000
    rows, and a key has at most one block for every thousand dollars that its values span.
    """
    functions = {f"running_{amount}": running_sum(amount) for amount in amounts}
    functions |= {f"total_{amount}": _total(amount) for amount in amounts}
    block_id = F.floor(as_column(value) / block_width)
    return _apply_window_by_blocks(
        histogram, keys, [value], [block_id], functions, F.lit(True)
    )


def _apply_window_by_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    blocks: Sequence[Column],
    functions: Mapping[str, BlockFunction],
    should_split: Column,
) -> DataFrame:
    # A struct key matches on null fields and lets the final window reuse the join's shuffle. Its
    # hash comes first because Spark sorts much faster on a numeric column.
    block_keys = ["_block_hash", "_block"]
    keyed_df = df.withColumn(
        "_block", F.when(should_split, F.struct(*keys, *blocks))
    ).withColumn("_block_hash", F.xxhash64(*keys, "_block"))

    cross_block_window = Window.partitionBy(
        *[F.col("_block")[key] for key in keys]
    ).orderBy("_block")
    in_block_window = Window.partitionBy(*block_keys, *keys).orderBy(*order)
    summary_exprs = []
    inherited_exprs = {}
    result_exprs = {}
    for name, function in functions.items():
        inherited_column = f"_inherited_{name}"
        summary_exprs.append(function.summary(F.struct(*order)).alias(inherited_column))
        inherited_exprs[inherited_column] = function.inherit(
            F.col(inherited_column), cross_block_window
        )
        result_exprs[name] = function.finish(F.col(inherited_column), in_block_window)

    per_block_df = (
        keyed_df.filter(should_split)
        .groupBy(*block_keys)
        .agg(*summary_exprs)
        .withColumns(inherited_exprs)
    )
    columns = [*df.columns, *functions]
    return (
        keyed_df.join(per_block_df, block_keys, "left")
        .withColumns(result_exprs)
        .select(*columns)
    )


def _sum_of_earlier_blocks(amount: Column, blocks: WindowSpec) -> Column:
    return F.sum(amount).over(blocks.rowsBetween(Window.unboundedPreceding, -1))


def _position(ranking_expr: Column) -> BlockFunction:
    return BlockFunction(
        summary=lambda _: F.count("*"),
        inherit=_sum_of_earlier_blocks,
        finish=lambda offset, window: coalesce_zero(offset)
        + ranking_expr.over(window).cast("bigint"),
    )


def _total(amount: str) -> BlockFunction:
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return BlockFunction(
        summary=lambda _: F.sum(amount),
        inherit=lambda sums, window: F.sum(sums).over(
            window.rowsBetween(*unbounded_frame)
        ),
        finish=lambda total, _: total,
    )


def _offset_function(
    value: ColumnOrName,
    offset_fn: Callable[[Column], Column],
    boundary_agg: Callable[[Column, Column], Column],
) -> BlockFunction:
    # The struct distinguishes an adjacent row with a null value from a missing row.
    wrapped = F.struct(as_column(value).alias("value"))
    return BlockFunction(
        summary=lambda sort_key: boundary_agg(wrapped, sort_key),
        inherit=lambda boundary_value, window: offset_fn(boundary_value).over(window),
        finish=lambda inherited, window: F.coalesce(
            offset_fn(wrapped).over(window), inherited
        )["value"],
    )
