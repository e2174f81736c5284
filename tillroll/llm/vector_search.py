"""Approximate maximum inner product search over learned partitions.

A router trained on a sample's nearest-neighbour graph assigns each vector to one partition. Each
query probes the partitions the router ranks highest and is scored exactly against their vectors.
The probe count is calibrated by running a brute-force search on a sample of the queries and
choosing the smallest count that reaches the target recall.

Each partition's vectors and queries are split into blocks, and a task processes one block of each.
This spreads large or frequently probed partitions across many tasks to limit skew.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    unflatten_lists,
    flatten_lists,
    lengths_to_offsets,
    expand_run_lengths,
)
from tillroll.llm.documents import sample_by_key, steps, materialise
from tillroll.llm.routing import Router
from tillroll.llm.tasks import PerWorker

log = logging.getLogger(__name__)

_GRAPH_DEGREE = 10
_BLOCK_ROWS = 8_192
_QUERY_BATCH_SIZE = 128


@dataclass(frozen=True)
class VectorIndex:
    """Indexed vectors (`vec_id`, `vector`, `partition`), their router and partition row counts."""

    rows: DataFrame
    router: Router
    sizes: np.ndarray


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return `vec_id` and a double-precision `vector` for each valid `embedding`.

    Drops rows with a null ID, a null or zero vector, or a null or non-finite component. Duplicate
    IDs are resolved by keeping the lexicographically smallest vector.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    grouped = embeddings.filter(is_valid).groupBy(
        F.col("vec_id").cast("bigint").alias("vec_id")
    )
    return grouped.agg(F.min(vector).alias("vector"))


def build_vector_index(
    embeddings: DataFrame, partitions: int = 64, sample_rows: int = 8_192
) -> VectorIndex:
    """Train a router on up to `sample_rows` vectors and assign every valid vector a partition."""
    with steps() as step:
        vectors = step(select_valid_vectors(embeddings))
        sample = step(sample_by_key(vectors, "vec_id", sample_rows))
        points = sample.toArrow().sort_by("vec_id")
        if len(points):
            knn_graph = exact_search(sample, sample, _GRAPH_DEGREE).select(
                "query_id", "vec_id"
            )
            edges = np.searchsorted(
                points["vec_id"].to_numpy(), knn_graph.toArrow().columns
            )
            router = Router.train(
                _to_matrix(points["vector"]), edges, min(partitions, len(points))
            )
        else:
            router = Router(np.zeros((1, 1)), np.zeros(1))
        partition_id = _apply_router(
            vectors, router, lambda model, x: model.log_odds(x).argmax(1)
        )
        rows = materialise(vectors.withColumn("partition", partition_id))
    return VectorIndex(rows, router, _count_partition_rows(rows, len(router.biases)))


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    trial_queries: int = 256,
) -> DataFrame:
    """Return the approximate top `k` neighbours of each query.

    The result has `query_id`, a one-based `rank`, `vec_id` and the exact `score`.

    `queries` uses the embeddings schema and is filtered by `select_valid_vectors`; extra columns
    are ignored. A query never matches its own ID, and returns all other rows if there are at most
    `k`. Ties are broken by ascending ID. Shorter vectors are zero-padded. The result is empty if
    there are no queries or indexed rows. `recall` is estimated on up to `trial_queries` queries.
    """
    queries = materialise(select_valid_vectors(queries))
    curve = recall_curve(index, sample_by_key(queries, "vec_id", trial_queries), k)
    n_probes = 1 + int(np.searchsorted(curve[:-1], recall))
    sizes = index.sizes
    log.info(
        "%d of %d partitions give a recall of %.3f",
        n_probes,
        len(sizes),
        curve[n_probes - 1],
    )

    def select_partitions(router: Router, matrix: np.ndarray) -> pa.ListArray:
        ranking = router.ranking(matrix)
        n_preceding_rows = np.cumsum(sizes[ranking], axis=1) - sizes[ranking]
        probe_mask = (np.arange(len(sizes)) < n_probes) | (n_preceding_rows <= k)
        return unflatten_lists(
            ranking[probe_mask], lengths_to_offsets(probe_mask.sum(axis=1))
        )

    partition_ids = _apply_router(
        queries, index.router, select_partitions, "array<bigint>"
    )
    probes = queries.withColumn("partition", F.explode(partition_ids))
    return _top_k_in_partitions(
        probes, _count_partition_rows(probes, len(sizes)), index.rows, sizes, k
    )


def recall_curve(index: VectorIndex, sample_queries: DataFrame, k: int) -> np.ndarray:
    """Return recall@k for each probe count from 1, using a small sample of valid query vectors."""
    with steps() as step:
        sample_queries = step(sample_queries)
        points = sample_queries.toArrow().sort_by("vec_id")
        ground_truth = F.broadcast(step(exact_search(sample_queries, index.rows, k)))
        matches = (
            index.rows.join(ground_truth, "vec_id")
            .select("query_id", "partition")
            .toArrow()
        )
    if not len(matches):
        return np.ones(len(index.sizes))
    ranking = index.router.ranking(
        _to_matrix(points["vector"], len(index.router.weights))
    )
    query_idx = np.searchsorted(
        points["vec_id"].to_numpy(), matches["query_id"].to_numpy()
    )
    partition_ranks = np.argsort(ranking, axis=1)[
        query_idx, matches["partition"].to_numpy()
    ]
    return np.cumsum(np.bincount(partition_ranks, minlength=len(index.sizes))) / len(
        matches
    )


def exact_search(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Run a blockwise brute-force equivalent of `search` on two DataFrames of valid vectors."""
    inputs = [df.withColumn("partition", F.lit(0)) for df in (queries, vectors)]
    return _top_k_in_partitions(
        inputs[0], [queries.count()], inputs[1], [vectors.count()], k
    )


def _apply_router(
    rows: DataFrame, router: Router, route_fn: Callable, return_type: str = "bigint"
) -> Column:
    """Return a column that applies `route_fn(router, matrix)` to each batch of vectors."""
    shared = PerWorker(rows.sparkSession, Router, router.weights, router.biases)

    def route(vectors: pa.Array) -> pa.Array:
        return pa.array(
            route_fn(shared.get(), _to_matrix(vectors, len(shared.get().weights)))
        )

    return F.arrow_udf(route, return_type)("vector")


def _count_partition_rows(rows: DataFrame, n_partitions: int) -> np.ndarray:
    row_counts = dict(rows.groupBy("partition").count().collect())
    return np.array([row_counts.get(partition, 0) for partition in range(n_partitions)])


def _top_k_in_partitions(
    queries: DataFrame,
    n_queries: np.ndarray,
    rows: DataFrame,
    n_rows: np.ndarray,
    k: int,
) -> DataFrame:
    def count_blocks(sizes: np.ndarray) -> Column:
        return F.lit([max(1, ceil(size / _BLOCK_ROWS)) for size in sizes])[
            F.col("partition")
        ]

    def salt(sizes: np.ndarray) -> Column:
        return F.pmod(F.hash("vec_id"), count_blocks(sizes))

    def replicate(sizes: np.ndarray) -> Column:
        return F.explode(F.sequence(F.lit(0), count_blocks(sizes) - 1))

    cell_keys = "partition", "query_block", "row_block"
    query_df = queries.select(
        "vec_id", "vector", "partition", salt(n_queries), replicate(n_rows)
    )
    vector_df = rows.select(
        "vec_id", "vector", "partition", replicate(n_queries), salt(n_rows)
    )
    hits = (
        query_df.toDF("query_id", "query", *cell_keys)
        .groupBy(*cell_keys)
        .cogroup(vector_df.toDF("vec_id", "vector", *cell_keys).groupBy(*cell_keys))
        .applyInArrow(
            partial(_top_k_in_cell, k=k), "query_id bigint, vec_id bigint, score double"
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _top_k_in_cell(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    query_ids = queries["query_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    hits = [(query_ids[:0], row_ids[:0], np.zeros(0))]
    if len(queries) and len(rows):
        vectors = _to_matrix(rows["vector"])
        query_vectors = _to_matrix(queries["query"], vectors.shape[1])
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            hits.append(
                _top_k(query_ids[batch], query_vectors[batch], row_ids, vectors, k)
            )
    return pa.table(
        list(map(np.concatenate, zip(*hits))), names=["query_id", "vec_id", "score"]
    )


def _top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    row_ids: np.ndarray,
    rows: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the `k` highest-scoring rows for each query.

    Rounding in a matrix product varies by position, so it is only used to select candidates. These
    are rescored by summing in component order, so identical vectors always get identical scores.
    """
    approx_scores = queries @ rows.T
    kth = max(len(rows) - k - 1, 0)
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(rows).max()
    cutoff = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
    q_idx, r_idx = np.nonzero(
        ~(approx_scores < cutoff[:, None]) & (query_ids[:, None] != row_ids)
    )
    scores = np.zeros(len(q_idx))
    for query_component, row_component in zip(queries.T, rows.T):
        scores += query_component.take(q_idx) * row_component.take(r_idx)
    order = np.lexsort((row_ids[r_idx], -scores, q_idx))
    top_idx = order[expand_run_lengths(np.bincount(q_idx))[1] < k]
    return query_ids[q_idx[top_idx]], row_ids[r_idx[top_idx]], scores[top_idx]


def _to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as rows, truncated or zero-padded to `width` (default: the longest vector)."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), width or lengths.max()), order="F")
    row_idx, col_idx = expand_run_lengths(lengths)
    in_bounds = col_idx < matrix.shape[1]
    matrix[row_idx[in_bounds], col_idx[in_bounds]] = values[in_bounds]
    return matrix
