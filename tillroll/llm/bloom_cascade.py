"""Exact set membership using a Bloom filter cascade (Larisch et al., 2017).

The first filter contains the member keys. The second contains the first filter's false positives
among the other keys of the universe, the third contains the members that match the second, and so
on until no false positives remain. A key in the universe is a member if and only if it matches an
odd number of filters before its first miss. Results are undefined for keys outside the universe.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrays import hash_strings, mix64
from tillroll.llm.documents import steps
from tillroll.llm.tasks import PerWorker

_MIN_HASHES = 2
_MAX_HASHES = 16


@dataclass(frozen=True)
class BloomFilter:
    """One cascade level. `depth` seeds the hashes, so levels have independent false positives."""

    depth: int
    n_hashes: int
    words: np.ndarray

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether each key might be in the filter, meaning that all its bits are set."""
        word_idx, bit_masks = _compute_bit_positions(
            hashes, self.depth, self.n_hashes, len(self.words)
        )
        return (self.words[word_idx] & bit_masks).all(axis=0)


def build_bloom_cascade(
    members: DataFrame, universe: DataFrame, max_bytes: int
) -> list[BloomFilter] | None:
    """Build the cascade's filters, or return None if they would exceed `max_bytes`.

    Both inputs have a non-null string column `key`, which may contain duplicates. Only the
    universe keys that match the first filter are shuffled.
    """
    spark, levels = members.sparkSession, []
    with steps() as step:
        included, excluded = step(members.distinct()), universe
        n_excluded = universe.agg(F.approx_count_distinct("key")).first()[0]
        for depth in count():
            n_included = included.count()
            if not n_included:
                return levels
            # The cascade is smallest when a level has about as many false positives as keys.
            n_hashes = min(
                max(round(log2(1 + 2 * n_excluded / n_included)), _MIN_HASHES),
                _MAX_HASHES,
            )
            n_words = ceil(n_included * n_hashes / log(2) / 64)
            if 8 * n_words + sum(level.words.nbytes for level in levels) > max_bytes:
                return None
            levels.append(_build_filter(included, depth, n_hashes, n_words))
            matched = excluded.filter(
                cascade_contains_any(spark, levels[-1:], F.array("key"))
            )
            false_positives = (
                matched.distinct().subtract(included) if depth == 0 else matched
            )
            included, excluded, n_excluded = step(false_positives), included, n_included


def cascade_contains_any(
    spark: SparkSession, levels: Sequence[BloomFilter], keys: Column
) -> Column:
    """Return a boolean column that is true if the cascade contains any key in the `keys` array."""
    cascade = PerWorker(spark, list, levels)

    def probe(key_arrays: pa.Array) -> pa.Array:
        encoded_keys = key_arrays.flatten().dictionary_encode()
        hashes = hash_strings(encoded_keys.dictionary)
        is_member = np.zeros(hashes.shape[1], bool)
        candidates = np.arange(hashes.shape[1])
        for level in cascade.get():
            candidates = candidates[level.passes(hashes[:, candidates])]
            is_member[candidates] ^= True
        matched_rows = pc.list_parent_indices(key_arrays).to_numpy()[
            is_member[encoded_keys.indices.to_numpy()]
        ]
        return pa.array(np.bincount(matched_rows, minlength=len(key_arrays)) > 0)

    return F.arrow_udf(probe, "boolean")(keys)


def _build_filter(
    keys: DataFrame, depth: int, n_hashes: int, n_words: int
) -> BloomFilter:
    def emit_bit_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_idx, bit_masks = _compute_bit_positions(
                hash_strings(batch["key"]), depth, n_hashes, n_words
            )
            yield pa.record_batch(
                {"word": word_idx.ravel(), "bits": bit_masks.ravel().view(np.int64)}
            )

    word_masks = keys.mapInArrow(emit_bit_masks, "word bigint, bits bigint")
    nonzero_words = (
        word_masks.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return BloomFilter(depth, n_hashes, words.view(np.uint64))


def _compute_bit_positions(
    hashes: np.ndarray, depth: int, n_hashes: int, n_words: int
) -> tuple:
    """Return the filter's word indices and bit masks, each shaped (n_hashes, n_keys)."""
    seeds = np.arange(n_hashes, dtype=np.uint64)[:, None] + depth * _MAX_HASHES
    seeded_hashes = mix64(hashes[0] ^ mix64(hashes[1] + seeds))
    return ((seeded_hashes >> 6) % n_words).astype(np.int64), np.uint64(1) << (
        seeded_hashes & 63
    )
