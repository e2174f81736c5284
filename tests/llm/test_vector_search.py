"""Tests for vector search over learned partitions, using brute force as the reference."""

import numpy as np
import pytest

from tests.llm.corpora import to_sorted_tuples, with_conflicting_columns, write_source
from tillroll.llm import vector_search
from tillroll.llm.queries import nearest_embeddings, read_table
from tillroll.llm.routing import partition_graph
from tillroll.llm.vector_search import (
    build_vector_index,
    recall_curve,
    search,
    select_valid_vectors,
)
from tillroll.operators.frames import create_small_dataframe


def make_embeddings_df(spark, rows):
    return create_small_dataframe(spark, rows, "vec_id bigint, embedding array<double>")


def brute_force_knn(vectors, k=20):
    """Return the exact top-k neighbours for IDs divisible by 20, summing dot product terms in order."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    expected = []
    for query_id in ids[ids % 20 == 0].tolist():
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        expected += [
            (query_id, rank, ids[i].item(), scores[i].item())
            for rank, i in enumerate(top_k, 1)
        ]
    return expected


def compute_recall(actual, expected):
    """Return the fraction of true neighbours retrieved with their exact scores."""
    actual, expected = (
        {(row[0], *row[2:]) for row in rows} for rows in (actual, expected)
    )
    return len(actual & expected) / len(expected)


def test_graph_partitions_are_balanced_and_preserve_cliques():
    cliques = np.arange(80).reshape(4, 20)
    clique_edges = [
        (a, b) for clique in cliques for a in clique for b in clique if a < b
    ]
    partition_ids = partition_graph(
        np.array([*clique_edges, (0, 20), (20, 40), (40, 60)]).T, 80, 4
    )
    assert (
        sorted(len(set(assignments)) for assignments in partition_ids[cliques])
        == [1] * 4
    )
    assert np.bincount(partition_ids).tolist() == [20] * 4


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_on_sample_embeddings(spark, sample_data, scale):
    source = str(sample_data / scale)
    vectors = dict(
        read_table(spark, source, "embeddings").select("vec_id", "embedding").collect()
    )
    actual = sorted(nearest_embeddings(spark, source).collect())
    expected = brute_force_knn(vectors)
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert compute_recall(actual, expected) >= 0.93


def test_clustered_vectors_with_varying_norms_need_few_probes(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 16)).repeat(100, axis=0) + rng.normal(
        0, 0.2, (3_000, 16)
    )
    vectors = dict(enumerate((points * rng.uniform(0.7, 1.3, (3_000, 1))).tolist()))
    embeddings_df = make_embeddings_df(spark, vectors.items())
    index = build_vector_index(embeddings_df, partitions=32, sample_rows=1_000)
    assert index.sizes.sum() == 3_000 and index.sizes.max() < 3 * 3_000 / 32

    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    assert recall_curve(index, select_valid_vectors(queries_df), 20)[5] >= 0.95
    actual = search(index, queries_df, trial_queries=60).collect()
    assert compute_recall(actual, brute_force_knn(vectors)) >= 0.9


def test_duplicate_vector_ties_are_broken_by_id_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "_BLOCK_ROWS", 11)
    points = np.random.default_rng(1).normal(size=(300, 37))
    points[::2] = points[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = make_embeddings_df(spark, vectors.items())
    index = build_vector_index(embeddings_df, partitions=4)
    result_df = search(index, embeddings_df.filter("vec_id % 20 = 0"), recall=1.0)
    assert to_sorted_tuples(result_df) == to_sorted_tuples(brute_force_knn(vectors))


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [-3.0, 0.0]),
        (2, [4.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [
        (3, [0.0, 1.0, 7.0]),
        (3, [5.0, 5.0]),
        *zip(range(20, 200, 20), invalid_vectors),
    ]
    source = write_source(
        tmp_path, embeddings=with_conflicting_columns(make_embeddings_df(spark, rows))
    )
    result_df = nearest_embeddings(spark, source)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert to_sorted_tuples(result_df) == [
        (0, 1, 2, 4.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -3.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, tmp_path, rows):
    source = write_source(tmp_path, embeddings=make_embeddings_df(spark, rows))
    assert nearest_embeddings(spark, source).collect() == []
