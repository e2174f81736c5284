"""Compare basket reports that have no SQL equivalent with brute-force results on messy data."""

from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest

from tests.shops import read_rows, collect_sorted_tuples
from tillroll.analytics import queries


@pytest.fixture(scope="module")
def baskets(messy_shop):
    skus_by_order = defaultdict(set)
    for item in read_rows(messy_shop, "raw_items"):
        if item["order_id"] is not None and item["sku"] is not None:
            skus_by_order[item["order_id"]].add(item["sku"])
    return dict(skus_by_order)


@pytest.mark.usefixtures("as_if_large")
def test_centrality_matches_exact_pagerank(spark, messy_shop, baskets):
    weights = Counter(
        pair for basket in baskets.values() for pair in permutations(basket, 2)
    )
    skus = sorted({sku for sku, _ in weights})
    adjacency = np.array([[weights[a, b] for b in skus] for a in skus])
    coefficients = np.eye(len(skus)) - 0.85 * adjacency / adjacency.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(skus), 0.15 / len(skus)))

    result = collect_sorted_tuples(queries.product_centrality(spark, messy_shop))
    degrees = zip(skus, (adjacency > 0).sum(axis=0), adjacency.sum(axis=0), strict=True)
    assert [row[:3] for row in result] == list(degrees)
    assert [row[3] for row in result] == pytest.approx(scores, rel=1e-9)


@pytest.mark.usefixtures("as_if_large")
def test_frequent_itemsets_match_brute_force_counts(spark, messy_shop, baskets):
    counts = Counter(
        itemset
        for basket in baskets.values()
        for size in range(2, len(basket) + 1)
        for itemset in combinations(sorted(basket), size)
    )
    expected = [
        (list(s), len(s), n, n / len(baskets)) for s, n in counts.items() if n >= 5
    ]
    assert any(size > 2 for _, size, _, _ in expected)
    assert collect_sorted_tuples(
        queries.frequent_product_sets(spark, messy_shop)
    ) == sorted(expected)


def test_menu_reach_matches_greedy_max_coverage(spark, messy_shop, baskets):
    customers_by_sku = defaultdict(set)
    for order in read_rows(messy_shop, "raw_orders"):
        for sku in baskets.get(order["id"], ()):
            customers_by_sku[sku] |= {order["customer"]} - {None}
    expected, covered = [], set()
    while len(expected) < 10:
        best_sku = min(
            customers_by_sku,
            key=lambda sku: (-len(customers_by_sku[sku] - covered), sku),
        )
        if not (newly_covered := customers_by_sku[best_sku] - covered):
            break
        covered |= newly_covered
        expected.append((len(expected) + 1, best_sku, len(newly_covered), len(covered)))
    assert 1 < len(expected) < 10
    assert collect_sorted_tuples(queries.menu_reach(spark, messy_shop)) == expected
