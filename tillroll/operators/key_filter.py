"""A DataFrame-backed Bloom filter that avoids shuffling most rows when only a few keys matter.

Its size is bounded, so it can always be broadcast. The false positive rate grows with the number
of keys, but there are no false negatives. Callers must follow it with an exact match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FILTER_WORDS = 2**20


def key_hash(column: str) -> Column:
    """Return the `key_hash` used by the Bloom filter. The hash depends on the column's type."""
    return F.xxhash64(column).alias("key_hash")


def build(hashes: DataFrame) -> DataFrame:
    """Build a Bloom filter from the `key_hash` column of `hashes`."""
    word_index, mask = _word_index_and_mask(F.col("key_hash"))
    return hashes.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))


def with_membership_flag(
    df: DataFrame, column: str, bloom_filter: DataFrame, flag_col: str
) -> DataFrame:
    """Add `flag_col`, which is true if the value may be in the filter. Nulls never match."""
    word_index, mask = _word_index_and_mask(key_hash(column))
    might_contain = F.col(column).isNotNull() & F.col("_bits").bitwiseAND(
        mask
    ).eqNullSafe(mask)
    joined = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    return joined.withColumn(flag_col, might_contain).drop("_word", "_bits")


def _word_index_and_mask(hash_value: Column) -> tuple[Column, Column]:
    """Derive a word index from the hash's low bits and a three-bit mask from its high bits."""
    first, second, third = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position.cast("int"))
        for position in (
            F.shiftright(hash_value, shift).bitwiseAND(63) for shift in (40, 46, 52)
        )
    )
    return F.pmod(hash_value, _FILTER_WORDS), first.bitwiseOR(second).bitwiseOR(third)
