"""Tests for BagMinHash and near-duplicate clustering against a brute-force reference."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
)
from tillroll.llm import near_dedup
from tillroll.llm.bag_minhash import Bags
from tillroll.llm.near_dedup import (
    compute_band_length,
    drop_near_duplicates,
    find_near_duplicates,
)
from tillroll.llm.queries import near_duplicate_classes, read_table


def count_shingles(text, width=5):
    words = (text or "").lower().split()
    return Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )


def similarity(left, right):
    overlap = (left & right).total()
    return overlap / (left.total() + right.total() - overlap)


def brute_force_clusters(rows):
    """Return (doc_id, smallest ID in its cluster, cluster size) for each row."""
    bags = [count_shingles(text) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    inverted_index = defaultdict(list)
    for i, bag in enumerate(bags):
        for shingle in bag:
            inverted_index[shingle].append(i)
    candidate_groups = set(map(tuple, inverted_index.values()))
    for a, b in {pair for group in candidate_groups for pair in combinations(group, 2)}:
        if b not in clusters[a] and similarity(bags[a], bags[b]) >= 0.8:
            merged = clusters[a] | clusters[b]
            for i in merged:
                clusters[i] = merged
    member_ids = [{rows[i][0] for i in members} - {None} for members in clusters]
    return [
        (row[0], min(ids, default=None), len(c))
        for row, ids, c in zip(rows, member_ids, clusters)
    ]


def apply_random_edits(text, seed, n_edits):
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ({"a": 1}, {"a": 2}),
        ({"a": 700, "b": 1}, {"a": 1000, "b": 3}),
        ({"a": 5, "b": 3, "c": 1}, {"a": 3, "b": 6, "d": 2}),
        (dict.fromkeys(range(300), 1), dict.fromkeys(range(100, 400), 1)),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(one, other):
    # Run 200 trials on the same two bags, each with a different vocabulary.
    texts = [
        " ".join(f"{word}_{trial}" for word in Counter(bag).elements())
        for bag in (one, other)
        for trial in range(200)
    ]
    bags = Bags.of_shingles(pa.array(texts), 1)
    left_sigs, right_sigs = bags.signatures(128).reshape(2, 200, 128)
    exact = similarity(Counter(one), Counter(other))
    estimates = (left_sigs == right_sigs).mean(axis=1)
    assert bags.similarities(0, np.array([200, 0, 1])).tolist() == [exact, 1, 0]
    assert estimates.mean() == pytest.approx(exact, abs=0.012)
    assert estimates.var() == pytest.approx(exact * (1 - exact) / 128, rel=0.35)


def test_signatures_are_independent_of_batching():
    texts = [
        "",
        "two words",
        "ha " * 500,
        generate_text(1, 50),
        generate_text(2, 30_000),
    ]
    batched_sigs = Bags.of_shingles(pa.array(texts), 5).signatures(128)
    individual_sigs = [
        Bags.of_shingles(pa.array([text]), 5).signatures(128)[0] for text in texts
    ]
    assert np.array_equal(batched_sigs, individual_sigs)


def test_lower_threshold_reduces_band_length():
    assert [compute_band_length(threshold) for threshold in (0.5, 0.8, 1.0)] == [
        2,
        5,
        128,
    ]


def test_clusters_match_brute_force(spark, corpus):
    rows = read_table(spark, corpus, "documents").select("doc_id", "text").collect()
    actual = near_duplicate_classes(spark, corpus).collect()
    assert to_sorted_tuples(row[:3] for row in actual) == to_sorted_tuples(
        brute_force_clusters(rows)
    )
    assert sum(row.class_size for row in actual if row.kept) == len(rows)
    assert all(row.doc_id == row.class_id for row in actual if row.kept)


def test_finds_non_pivot_edges_in_large_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_BLOCK_SHINGLES", 3_000)
    # Put all texts in a single bucket, so most edges can only be found by blockwise comparison.
    bucket_expr = "least(size, 1) AS bucket"
    monkeypatch.setattr(
        near_dedup, "_buckets", lambda nodes, _: nodes.selectExpr("node", bucket_expr)
    )
    base_text = generate_text(1, 200)
    texts = [apply_random_edits(base_text, seed, 1 + seed % 7) for seed in range(60)]
    texts += [
        apply_random_edits(text, 100 + seed, 3) for seed, text in enumerate(texts)
    ]
    texts += [
        " ".join(generate_text(2, 500).split()[start : start + 100])
        for start in range(0, 300, 9)
    ]
    rows = list(enumerate(texts))
    expected = brute_force_clusters(rows)
    assert 10 < len({cluster_id for _, cluster_id, _ in expected}) < 60
    clusters_df = find_near_duplicates(documents(spark, rows)).drop("kept")
    assert to_sorted_tuples(clusters_df) == to_sorted_tuples(expected)


@pytest.mark.usefixtures("as_if_large")
def test_large_exact_and_near_duplicate_groups_each_form_one_cluster(spark):
    triples = [
        (
            generate_text(1, 150),
            apply_random_edits(generate_text(2, 150), n, 1),
            generate_text(n + 9, 30),
        )
        for n in range(300)
    ]
    docs = documents(spark, enumerate(sum(triples, ())))
    representatives = (
        find_near_duplicates(docs)
        .filter("kept")
        .select("doc_id", "class_size")
        .collect()
    )
    assert dict(representatives) == {0: 300, 1: 300} | dict.fromkeys(
        range(2, 900, 3), 1
    )


def test_similarity_uses_shingle_counts_and_inclusive_threshold(spark):
    # All three have the same shingle set. As multisets, the second contains 80% of the first.
    rows = [(1, "ha " * 104), (2, "HA\n" * 84), (3, "ha " * 67)]
    clusters_df = find_near_duplicates(documents(spark, rows)).select(
        "doc_id", "class_id"
    )
    assert to_sorted_tuples(clusters_df) == [(1, 1), (2, 1), (3, 3)]


def test_keeps_one_unchanged_row_per_cluster(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    duplicate_text = dict(make_edge_case_rows())[-5]
    dropped_rows = {
        *make_edge_case_rows()[1:5],
        (None, duplicate_text),
        (20, duplicate_text),
    }
    assert to_sorted_tuples(deduped_df.select("doc_id", "text")) == to_sorted_tuples(
        set(make_edge_case_rows()) - dropped_rows
    )


def test_empty_input_returns_no_clusters(no_docs):
    assert find_near_duplicates(no_docs).collect() == []
