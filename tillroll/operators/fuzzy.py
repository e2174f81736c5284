"""Fuzzy matching of strings at edit distance 1, without an all-pairs comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.frames import shuffle_partitions
from tillroll.storage.scratch import materialize

# Strings are processed in chunks of this length to avoid rehashing an entire long string for
# each of its characters.
_CHUNK_LENGTH = 64


def one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Return (`text`, `other`) pairs that differ by one inserted, deleted or replaced code point.

    `texts` has a column `text` of distinct values; each pair is returned in both directions.
    Two such strings become equal after deleting at most one character from each, so these deletion
    variants serve as blocking keys. Block size is bounded by the variant length and the alphabet,
    not by the size of the table.
    """
    keyed_df = texts.select(F.xxhash64("text").alias("key"), "text")
    variants = _find_shared_variants(keyed_df)
    candidates = (
        variants.join(variants.toDF("other_key", "other_check", "variant"), "variant")
        .filter(
            (F.col("key") != F.col("other_key"))
            | (F.col("check") != F.col("other_check"))
        )
        .select("key", "other_key")
        .distinct()
    )
    return (
        candidates.join(keyed_df, "key")
        .join(keyed_df.toDF("other_key", "other"), "other_key")
        .filter(F.levenshtein("text", "other", threshold=1) == 1)
        .select("text", "other")
    )


def _find_shared_variants(keyed_df: DataFrame) -> DataFrame:
    """Find and materialize the few deletion variants that occur more than once."""
    # Each string explodes into many variants, so use full parallelism even for small inputs.
    repartitioned_df = keyed_df.repartition(
        shuffle_partitions(keyed_df.sparkSession), "key"
    )
    is_shared = F.count("*").over(Window.partitionBy("variant")) > 1
    flagged_df = _hash_deletion_variants(repartitioned_df).withColumn(
        "is_shared", is_shared
    )
    return materialize(flagged_df.filter("is_shared").drop("is_shared").distinct())


def _hash_deletion_variants(keyed_df: DataFrame) -> DataFrame:
    """Hash each string and all of its single-character deletion variants.

    Each row carries two independent hashes of the string instead of the string, which may be long.
    """
    text = F.col("text")
    start = F.col("start")
    length = F.length("text")
    chunks = keyed_df.withColumn(
        "start", F.explode(F.sequence(F.lit(0), length, F.lit(_CHUNK_LENGTH)))
    )
    parts = chunks.select(
        "key",
        F.hash(text).alias("check"),
        F.xxhash64(F.left(text, start)).alias("before"),
        F.substring(text, start + 1, _CHUNK_LENGTH).alias("stretch"),
        F.xxhash64(F.substr(text, start + _CHUNK_LENGTH + 1)).alias("after"),
        F.xxhash64(F.substr(text, start + _CHUNK_LENGTH)).alias("from_last"),
    )
    chunk, delete_pos = F.col("stretch"), F.col("cut")
    original_hash = F.xxhash64(
        "before", F.substring(chunk, 1, _CHUNK_LENGTH - 1), "from_last"
    )
    edited_chunk = F.concat(
        F.left(chunk, delete_pos - 1), F.substr(chunk, delete_pos + 1)
    )
    variant = F.when(delete_pos == 0, original_hash).otherwise(
        F.xxhash64("before", edited_chunk, "after")
    )
    deletions = parts.withColumn(
        "cut", F.explode(F.sequence(F.lit(0), F.length(chunk)))
    )
    return deletions.select("key", "check", variant.alias("variant"))
