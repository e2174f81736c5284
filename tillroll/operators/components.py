"""Connected components of an edge table.

Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node
into the lowest-hash node it is known to reach, which shrinks any graph by a constant factor on
average. Even long chains converge in few iterations, and completed components need no further
work. Every iteration is materialized, so losing an executor recomputes at most part of one.
"""

import sys
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.skew import balanced_join, find_hot_keys_by_column
from tillroll.storage.scratch import materialize

# Pickle this module's functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENDPOINT_COLUMNS = ("a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with its `component`, identified by a representative node.

    `edges` has columns `a` and `b`. Edges are undirected; those with a null endpoint are ignored.
    """
    mappings = []
    edges = _normalize_edges(edges)
    for seed in count():
        mappings.append(materialize(_find_min_reachable(edges, seed)))
        edges = _normalize_edges(_contract_edges(edges, mappings[-1]))
        if edges.isEmpty():
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "final")
        components = balanced_join(mapping, final_labels, "component", "left").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [
        F.least(*_ENDPOINT_COLUMNS).alias("a"),
        F.greatest(*_ENDPOINT_COLUMNS).alias("b"),
    ]
    return materialize(
        edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each edge endpoint with the representative node it was merged into."""
    hot_keys = find_hot_keys_by_column(edges, _ENDPOINT_COLUMNS)
    for column in _ENDPOINT_COLUMNS:
        joined = balanced_join(
            edges, mapping.toDF(column, "merged"), column, hot_keys=hot_keys[column]
        )
        edges = joined.drop(column).withColumnRenamed("merged", column)
    return edges


def _find_min_reachable(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node that is adjacent or reachable within one batch."""
    node_type = dict(edges.dtypes)["a"]
    return (
        edges.select(
            *_ENDPOINT_COLUMNS,
            *[
                F.xxhash64(F.lit(seed), column).alias(f"hash_{column}")
                for column in _ENDPOINT_COLUMNS
            ],
        )
        .mapInArrow(
            _find_min_reachable_per_batch,
            f"node {node_type}, hash bigint, least {node_type}",
        )
        .groupBy("node")
        .agg(F.min(F.struct("hash", "least"))["least"].alias("component"))
    )


def _find_min_reachable_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for edges in batches:
        endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[codes] = np.concatenate([edges["hash_a"], edges["hash_b"]])

        # Index nodes by ascending hash. A node's parent is the lowest index it is known to reach.
        hash_order = np.argsort(hashes)
        a, b = np.argsort(hash_order)[codes].reshape(2, len(edges))
        parent = np.arange(len(hashes))
        while (parent[a] != parent[b]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[a], parent[b]),
                np.minimum(parent[a], parent[b]),
            )
            parent = parent[parent]

        nodes = endpoints.dictionary.take(hash_order)
        result = {
            "node": nodes,
            "hash": hashes[hash_order][parent],
            "least": nodes.take(parent),
        }
        yield pa.record_batch(result)
