"""Approximate nearest neighbour search that scales linearly with the number of sets.

Sets are sorted by MinHash signature, which places similar ones close together, then split into
chunks and compared exactly within each chunk. Multiple independent sort orders improve recall.
Unlike hash buckets, chunks are evenly sized, so large groups of identical sets are distributed
across tasks without causing skew.
"""

import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.frames import shuffle_partitions

# Pickle this module's functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SIGNATURE_LENGTH = 12
_CHUNKS_PER_TASK = 8


def nearest_sets(
    sets: DataFrame, neighbours: int, orders: int = 8, stretch: int = 512
) -> DataFrame:
    """Return up to `neighbours` rows per `id`, with `neighbor_id` and exact Jaccard `similarity`.

    `sets` has one row per string `id`, with an array of distinct `items`, and is scanned several
    times. Increasing `orders` improves recall at a proportional cost. `stretch` is the chunk size.
    """
    max_partitions = shuffle_partitions(sets.sparkSession)
    num_partitions = min(
        max_partitions, 1 + sets.count() * orders // (stretch * _CHUNKS_PER_TASK)
    )
    hashes = F.transform("items", lambda item: F.hash("order", item))
    sort_key = ["order", "signature", "id"]
    candidates = (
        sets.withColumn("order", F.explode(F.sequence(F.lit(1), F.lit(orders))))
        .withColumn("signature", F.slice(F.sort_array(hashes), 1, _SIGNATURE_LENGTH))
        .repartitionByRange(num_partitions, *sort_key)
        .sortWithinPartitions(*sort_key)
        .select("id", "items")
        .mapInArrow(
            partial(_search_batches, neighbours=neighbours, stretch=stretch),
            "id string, neighbor_id string, similarity double",
        )
    )
    ranked_neighbours = F.sort_array(
        F.collect_set(F.struct("similarity", "neighbor_id")), asc=False
    )
    return (
        candidates.groupBy("id")
        .agg(F.slice(ranked_neighbours, 1, neighbours).alias("best"))
        .select("id", F.inline("best"))
        .select("id", "neighbor_id", "similarity")
    )


def _search_batches(
    batches: Iterator[pa.RecordBatch], neighbours: int, stretch: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        boundaries = np.linspace(
            0, len(batch), math.ceil(len(batch) / stretch) + 1, dtype=int
        )
        for start, end in zip(boundaries, boundaries[1:], strict=False):
            yield _top_k_in_chunk(batch[start:end], neighbours)


def _top_k_in_chunk(chunk: pa.RecordBatch, neighbours: int) -> pa.RecordBatch:
    # Deduplicate by ID: a chunk that spans two sort orders can contain the same set twice.
    _, unique_indices = np.unique(
        chunk["id"].dictionary_encode().indices, return_index=True
    )
    ids, items = chunk.take(unique_indices).columns
    sizes = items.value_lengths().to_numpy()
    codes = items.flatten().dictionary_encode()
    membership = np.zeros((len(ids), len(codes.dictionary)), np.float32)
    membership[np.repeat(np.arange(len(ids)), sizes), codes.indices.to_numpy()] = 1

    intersection_sizes = (membership @ membership.T).astype(np.float64)
    similarity = intersection_sizes / np.maximum(
        sizes[:, None] + sizes - intersection_sizes, 1
    )
    np.fill_diagonal(similarity, 0)

    k = min(neighbours, len(ids))
    neighbour_indices = np.argpartition(-similarity, k - 1, axis=1)[:, :k].ravel()
    query_indices = np.repeat(np.arange(len(ids)), k)
    result = {
        "id": ids.take(query_indices),
        "neighbor_id": ids.take(neighbour_indices),
        "similarity": similarity[query_indices, neighbour_indices],
    }
    return pa.record_batch(result).filter(result["similarity"] > 0)
