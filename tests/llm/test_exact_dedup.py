"""Tests for exact deduplication using block-level content IDs."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_matches_sql,
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    write_source,
)
from tests.shops import largest_task_share
from tillroll.llm import exact_dedup
from tillroll.llm.documents import steps
from tillroll.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tillroll.llm.queries import exact_duplicate_groups
from tillroll.llm.statements import EXACT_DUPLICATE_GROUPS


def count_join_output_rows(plan):
    """Return the total number of rows output by all joins in an executed plan."""
    node_rows = (
        plan.metrics().apply("numOutputRows").value()
        if "Join" in plan.nodeName()
        else 0
    )
    children = plan.children()
    return node_rows + sum(
        count_join_output_rows(children.apply(i)) for i in range(children.size())
    )


def test_groups_match_reference_sql(spark, corpus):
    groups_df = exact_duplicate_groups(spark, corpus)
    assert_matches_sql(groups_df, EXACT_DUPLICATE_GROUPS, corpus, "documents")


def test_content_ids_handle_hash_collisions_and_runs_spanning_batches(
    spark, configure, monkeypatch, tmp_path
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(
        exact_dedup, "_sort_prefix", lambda: F.pmod(F.xxhash64("content"), 2)
    )
    # Two copies of every a/b string up to length five, to cover shared prefixes and swapped blocks.
    texts = [
        f"{number:b}"[1:].translate({48: "a", 49: "b"}) for number in range(1, 64)
    ] * 2
    docs = documents(spark, enumerate(texts + ["abab"] * 60))
    source_dir = write_source(tmp_path, documents=docs)
    groups_df = find_exact_duplicates(docs, block_bytes=2)
    assert_matches_sql(groups_df, EXACT_DUPLICATE_GROUPS, source_dir, "documents")


@pytest.mark.usefixtures("as_if_large", "many_tasks")
def test_skewed_group_is_distributed_across_tasks(spark):
    text_expr = "if(id % 3 = 0, 'same', hex(id)) AS text"
    docs = spark.range(0, 3_000, 1, 24).selectExpr("id AS doc_id", text_expr)
    with steps() as checkpoint:
        positions = (
            exact_dedup._assign_content_ids(
                exact_dedup._split_into_blocks(docs, 16), checkpoint
            )
            .select("place")
            .collect()
        )
    # The high bits of `place` hold the ID of the partition in which the block was sorted.
    assert (
        max(Counter(position >> 33 for (position,) in positions).values()) < 3_000 / 6
    )
    groups_df = find_exact_duplicates(docs)
    assert largest_task_share(groups_df) < 1 / 6
    assert dict(groups_df.groupBy("group_size").count().collect()) == {
        1: 2_000,
        1_000: 1_000,
    }


@pytest.mark.usefixtures("as_if_large", "many_tasks")
@pytest.mark.parametrize("copies", [1_000, 5_000])
def test_id_assignment_joins_at_most_two_rows_per_batch_for_any_group_size(
    spark, copies
):
    text_expr = "if(id % 3 = 0, 'same', hex(id)) AS text"
    docs = spark.range(0, 3 * copies, 1, 24).selectExpr("id AS doc_id", text_expr)
    with steps() as checkpoint:
        content_ids_df = exact_dedup._assign_content_ids(
            exact_dedup._split_into_blocks(docs, 16), checkpoint
        ).select("name")
        block_counts = Counter(content_ids_df.collect())
    assert Counter(block_counts.values()) == {1: 2 * copies, copies: 1}
    # Each of the 24 tasks sorts one batch.
    assert (
        0
        < count_join_output_rows(content_ids_df._jdf.queryExecution().executedPlan())
        <= 2 * 24
    )


def test_keeps_one_unchanged_row_per_duplicate_group(odd_docs):
    deduped_df = drop_exact_duplicates(odd_docs, block_bytes=2**18)
    assert deduped_df.columns == odd_docs.columns
    duplicate_text = dict(make_edge_case_rows())[-5]
    dropped_rows = [
        (1, ""),
        (3, "\n"),
        (4, " \t\r\n\x0b\x0c "),
        (None, duplicate_text),
        (20, duplicate_text),
    ]
    assert to_sorted_tuples(deduped_df.select("doc_id", "text")) == to_sorted_tuples(
        set(make_edge_case_rows()) - set(dropped_rows)
    )


def test_empty_input_returns_no_groups(no_docs):
    assert find_exact_duplicates(no_docs).collect() == []
