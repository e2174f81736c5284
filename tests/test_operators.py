"""Tests that compare the generic operators with native Spark or brute-force results."""

import random
from collections import Counter
from datetime import datetime
from itertools import combinations, permutations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.shops import largest_task_share, collect_sorted_tuples
from tillroll.operators import itemsets, skew, windows
from tillroll.operators.components import connected_components
from tillroll.operators.frames import create_small_dataframe
from tillroll.operators.fuzzy import one_edit_pairs
from tillroll.operators.graphs import page_rank
from tillroll.operators.neighbours import nearest_sets
from tillroll.operators.versions import as_of_join


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 6 != 1, F.col("id") % 2_000
    )
    amount = F.when(F.col("id") % 7 != 0, F.col("id") % 11)
    time = F.pmod(F.hash("id"), 500)
    return spark.range(6_000).withColumns({"key": key, "time": time, "amount": amount})


@pytest.mark.usefixtures("as_if_large")
class TestHotKeys:
    def test_detects_hot_keys_including_null(self, skewed):
        assert skew.find_hot_keys(skewed, "key") == [0, None]

    def test_detection_respects_min_task_percent(self, skewed, configure):
        configure({skew.MIN_TASK_PERCENT: "100"})
        hot_keys = skew.find_hot_keys_by_column(skewed, ["amount", "key"])
        assert hot_keys == {"amount": [], "key": [0]}

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_balanced_join_matches_native_join(self, spark, skewed, how):
        rows = [(0, "a"), (0, "b"), (2, "c"), (None, "d")]
        lookup_df = create_small_dataframe(spark, rows, "key bigint, label string")
        balanced_df = skew.balanced_join(skewed, lookup_df, "key", how)
        assert collect_sorted_tuples(balanced_df) == collect_sorted_tuples(
            skewed.join(lookup_df, "key", how)
        )

    def test_balanced_join_rejects_full_outer_join(self, skewed):
        with pytest.raises(ValueError, match="full join"):
            skew.balanced_join(skewed, skewed, "key", "full")

    @pytest.mark.usefixtures("many_tasks")
    def test_balanced_join_distributes_hot_keys_across_tasks(self, skewed):
        aggregated_df = skewed.groupBy("key").agg(F.max("id").alias("last"))
        assert largest_task_share(skewed.join(aggregated_df, "key")) > 1 / 3
        assert (
            largest_task_share(skew.balanced_join(skewed, aggregated_df, "key"))
            < 1 / 10
        )

    @pytest.mark.usefixtures("many_tasks")
    @pytest.mark.parametrize("how", ["inner", "left"])
    def test_balanced_fact_join_handles_skew_on_both_sides(self, spark, skewed, how):
        rows = [
            (0, "a"),
            (0, "b"),
            (2, "c"),
            (None, "d"),
            (-1, "e"),
            *[(4, "hot")] * 20,
        ]
        left_df = create_small_dataframe(spark, rows, "key bigint, label string")
        balanced_df = skew.balanced_fact_join(left_df, skewed, "key", how)
        assert collect_sorted_tuples(balanced_df) == collect_sorted_tuples(
            left_df.join(skewed, "key", how)
        )
        assert largest_task_share(balanced_df) < 1 / 5

    @pytest.mark.usefixtures("many_tasks")
    def test_collapsed_duplicates_are_expanded_across_tasks(self, skewed):
        expanded_df = skew.expand_duplicates(
            skew.collapse_duplicates(skewed.select("key"))
        )
        duplicate_index = (
            F.row_number().over(Window.partitionBy("key").orderBy("id")) - 1
        )
        assert collect_sorted_tuples(expanded_df) == collect_sorted_tuples(
            skewed.select("key", duplicate_index)
        )
        assert largest_task_share(expanded_df) < 1 / 10

    @pytest.mark.usefixtures("many_tasks")
    def test_balanced_window_distributes_hot_keys_across_tasks(self, skewed):
        numbered_df = windows.balanced_window(
            skewed,
            "key",
            ["time"],
            [F.floor(F.col("time") / 5)],
            {"n": windows.row_number()},
        )
        assert largest_task_share(numbered_df) < 1 / 10

    def test_balanced_window_matches_native_window_without_ties(self, skewed):
        functions = {
            "number": windows.row_number(),
            "next": windows.lead("amount"),
            "previous": windows.lag("amount"),
        }
        blocks = [F.floor(F.col("time") / 5)]
        balanced_df = windows.balanced_window(
            skewed, "key", ["time", "id"], blocks, functions
        )
        window = Window.partitionBy("key").orderBy("time", "id")
        native_columns = [
            f.over(window) for f in (F.row_number(), F.lead("amount"), F.lag("amount"))
        ]
        assert collect_sorted_tuples(balanced_df) == collect_sorted_tuples(
            skewed.select("*", *native_columns)
        )

    def test_balanced_window_matches_native_window_with_ties(self, skewed):
        functions = {
            "rank": windows.rank(),
            "so_far": windows.running_sum("amount"),
            "earlier": windows.lag_before_ties("time"),
        }
        blocks = [F.floor(F.col("time") / 5)]
        balanced_df = windows.balanced_window(
            skewed, "key", ["time"], blocks, functions
        )
        window = Window.partitionBy("key").orderBy("time")
        native_columns = [
            F.rank().over(window),
            F.coalesce(F.sum("amount").over(window), F.lit(0)),
            F.max("time").over(window.rangeBetween(Window.unboundedPreceding, -1)),
        ]
        assert collect_sorted_tuples(balanced_df) == collect_sorted_tuples(
            skewed.select("*", *native_columns)
        )


def test_hot_key_detection_skips_small_inputs(skewed):
    assert skew.find_hot_keys(skewed, "key") == []


def test_as_of_join_matches_version_valid_at_event_time(spark):
    january, march, june = (datetime(2024, month, 15) for month in (1, 3, 6))
    history = create_small_dataframe(
        spark,
        [("a", january, march, 1), ("a", march, None, 2), ("ended", january, march, 3)],
        "key string, valid_from timestamp_ntz, valid_to timestamp_ntz, price int",
    )
    expected = [
        (None, june, None),
        ("a", None, None),
        ("a", datetime(2024, 1, 14), None),
        ("a", january, 1),
        ("a", datetime(2024, 3, 14), 1),
        ("a", march, 2),
        ("a", datetime(2031, 1, 1), 2),
        ("ended", june, None),
        ("unknown", june, None),
    ]
    events = create_small_dataframe(
        spark, [row[:2] for row in expected], "key string, time timestamp_ntz"
    )
    assert collect_sorted_tuples(as_of_join(events, history, "key", "time")) == expected


@pytest.mark.parametrize("edges_per_batch", ["3", "10000"])
def test_connected_components_on_long_chain_star_and_pair(
    spark, configure, edges_per_batch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch})
    chain = [(n, n + 1) for n in range(200)]
    star = [(1_000, n) for n in range(500, 600)]
    special_cases = [(700, 701), (701, 700), (800, 800), (801, None)]
    labels_df = connected_components(
        create_small_dataframe(spark, chain + star + special_cases, "a int, b int")
    )
    components_df = labels_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert sorted(row.nodes for row in components_df.collect()) == [
        list(range(201)),
        [*range(500, 600), 1_000],
        [700, 701],
    ]


def test_page_rank_converges_on_disconnected_star_and_pair(spark):
    edges = [("hub", leaf, 1) for leaf in "abc"] + [("x", "y", 50)]
    scores_df = page_rank(
        create_small_dataframe(spark, edges, "a string, b string, weight int"),
        0.5,
        1e-6,
    )
    leaf = 7 / 54
    assert dict(collect_sorted_tuples(scores_df, "node", "score")) == pytest.approx(
        {"hub": 5 / 18, "a": leaf, "b": leaf, "c": leaf, "x": 1 / 6, "y": 1 / 6},
        abs=1e-6,
    )


def is_within_one_edit(first, second):
    while first and second and first[0] == second[0]:
        first, second = first[1:], second[1:]
    return first[1:] in (second, second[1:]) or first == second[1:]


def test_one_edit_pairs_match_brute_force_at_any_edit_position(spark):
    rng = random.Random(0)
    texts = {
        "".join(rng.choices("ab\U0001f33f", k=rng.randint(0, 4))) for _ in range(60)
    }
    for length in (63, 64, 65, 128, 129):
        base = "".join(rng.choices("abcé\U0001f33f", k=length))
        texts.add(base)
        for position in (0, 62, 63, 64, 65, length - 1, length):
            texts |= {
                base[:position] + edit + base[position + 1 :] for edit in ("", "z")
            }
            texts.add(base[:position] + "z" + base[position:])
    pairs_df = one_edit_pairs(
        create_small_dataframe(spark, [(text,) for text in texts], "text string")
    )
    assert collect_sorted_tuples(pairs_df) == sorted(
        p for p in permutations(texts, 2) if is_within_one_edit(*p)
    )


def test_finds_frequent_itemsets_of_every_size(spark):
    rng = random.Random(0)
    baskets = [sorted(rng.sample("abcdefg", rng.randint(1, 6))) for _ in range(60)]
    counts = Counter(
        c for b in baskets for size in range(1, 7) for c in combinations(b, size)
    )
    rows = [
        (basket_id, item)
        for basket_id, basket in enumerate(baskets)
        for item in basket * 2
    ]
    df = create_small_dataframe(
        spark, [*rows, (None, "a"), (99, None)], "owner int, item string"
    )
    result = itemsets.frequent_combinations(
        itemsets.build_weighted_itemsets(df, "owner", "item"), 4
    )
    expected = {itemset: count for itemset, count in counts.items() if count >= 4}
    assert max(map(len, expected)) >= 5
    assert {tuple(items): weight for items, weight in result.collect()} == expected


def test_nearest_sets_with_many_duplicates_and_a_disjoint_set(spark):
    duplicate_sets = [(f"copy{number}", ["a", "b"]) for number in range(1_500)]
    unique_sets = [("near", ["a", "b", "c"]), ("loner", ["z"])]
    sets_df = create_small_dataframe(
        spark, duplicate_sets + unique_sets, "id string, items array<string>"
    )
    result = nearest_sets(sets_df, neighbours=2).collect()
    assert all(row.id != row.neighbor_id for row in result)
    assert Counter(row.similarity for row in set(result)) == {1.0: 3_000, 2 / 3: 2}
