"""Shared helpers for identifying document rows, sampling them and joining results to them.

A document DataFrame has nullable `doc_id` and `text` columns and may contain duplicate rows.
Other columns pass through, except that a result replaces an input column of the same name.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName
from tillroll.session import with_settings
from tillroll.storage.scratch import materialize, materialized

# The Spark SQL type of `row_key`.
ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
# Models store a column of weights per label, so this limit bounds their size.
MAX_LABELS = 256

# The size, in 64-bit words, of the filter that `split_by_bloom_filter` broadcasts.
_FILTER_WORDS = 2**20
# A step's shuffle files are never read once it is materialised, so they can be removed without
# waiting for Spark's garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Materialises a DataFrame in the shared scratch space, so that it is computed only once.
Step = Callable[[DataFrame], DataFrame]


def sanitised_text() -> Column:
    """Return the `text` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def row_key() -> Column:
    """Return a key that only duplicate rows share, even when `doc_id` is null or not unique."""
    return F.struct("doc_id", F.xxhash64(sanitised_text())).cast(ROW_KEY_TYPE)


def id_sort_key(doc_id: Column, tie_breaker: ColumnOrName) -> Column:
    """Return a sort key that orders by ascending `doc_id` with nulls last, then by `tie_breaker`."""
    return F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), tie_breaker)


def make_temp_column_name(*dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `dfs`."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    name = "_working"
    while name in existing_names:
        name += "_"
    return name


def join_results(
    docs: DataFrame, results: DataFrame, join_key: Column, how: str = "inner"
) -> DataFrame:
    """Join the columns of `results`, which must be unique on its `key` column, to `docs`."""
    temp_col = make_temp_column_name(docs, results)
    keyed_docs = docs.withColumn(temp_col, join_key).drop(*results.drop("key").columns)
    return keyed_docs.join(
        results.withColumnRenamed("key", temp_col), temp_col, how
    ).drop(temp_col)


def select_one_per_key(docs: DataFrame, keys: DataFrame, join_key: Column) -> DataFrame:
    """Deduplicate `docs` on `join_key`, keeping rows whose key is in the single column of `keys`."""
    temp_col = make_temp_column_name(docs)
    # If the key types differed, even only in nullability, the join would need another shuffle.
    deduplicated = docs.withColumn(
        temp_col, join_key.cast(keys.schema[0].dataType)
    ).dropDuplicates([temp_col])
    return deduplicated.join(keys.toDF(temp_col), temp_col, "left_semi").drop(temp_col)


def split_by_bloom_filter(
    df: DataFrame, key: Column, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may be in the single column of `keys` and rows whose key is not.

    A fixed-size Bloom filter does the split, so that only the first DataFrame needs a shuffle. The
    false positive rate grows with the number of keys, but there are no false negatives.
    """

    def word_index(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), _FILTER_WORDS)

    def bit_mask(value: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash(value), 64)
        )

    temp_col = make_temp_column_name(df)
    filter_words = keys.groupBy(word_index(keys[0]).alias("key")).agg(
        F.bit_or(bit_mask(keys[0])).alias(temp_col)
    )
    joined = join_results(df, F.broadcast(filter_words), word_index(key), "left")
    might_match = F.coalesce(
        F.col(temp_col).bitwiseAND(bit_mask(key)) != 0, F.lit(False)
    )
    return joined.filter(might_match).drop(temp_col), joined.filter(~might_match).drop(
        temp_col
    )


def uniform(*columns: ColumnOrName) -> Column:
    """Hash `columns` to a pseudorandom number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2**53


def sample_by_key(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows by hashing their unique key, independently of partitioning."""
    fraction = 1.2 * max_rows / max(df.count(), 1)
    return df.filter(uniform(key) < fraction).orderBy(uniform(key), key).limit(max_rows)


def sample_per_label(
    docs: DataFrame, label_col: str, rows_per_label: int
) -> tuple[DataFrame, dict[str, int]]:
    """Return a stratified sample and the input row count of each non-null label.

    The sample has up to roughly `rows_per_label` rows per label. Its columns are `text` and
    `label`, an index into the sorted labels.
    """
    label = F.col(label_col).cast("string")
    labelled = docs.filter(label.isNotNull())
    label_counts = dict(sorted(labelled.groupBy(label).count().take(MAX_LABELS + 1)))
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"{label_col} has more than {MAX_LABELS} different values")
    label_idx = (
        F.array_position(F.lit(list(label_counts)).cast("array<string>"), label) - 1
    ).cast("int")
    label_count = F.get(
        F.lit(list(label_counts.values())).cast("array<bigint>"), label_idx
    )
    sample = labelled.filter(uniform(row_key()) * label_count < rows_per_label)
    return (
        sample.select(sanitised_text().alias("text"), label_idx.alias("label")),
        label_counts,
    )


def materialise(df: DataFrame) -> DataFrame:
    """Materialise `df` in the shared scratch space, where it stays until the application ends."""
    with with_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


@contextmanager
def steps() -> Iterator[Step]:
    """Yield a function like `materialise` for intermediate results, which are deleted on exit."""
    with ExitStack() as stack:

        def materialise_step(df: DataFrame) -> DataFrame:
            with with_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
                return stack.enter_context(materialized(df))

        yield materialise_step
