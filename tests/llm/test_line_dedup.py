"""Tests for line deduplication and its perfect hash function."""

import numpy as np
import pytest

from tests.llm.corpora import assert_matches_sql, documents, to_sorted_tuples
from tillroll.llm import line_dedup
from tillroll.llm.line_dedup import build_line_index, drop_repeated_lines
from tillroll.llm.perfect_hash import PerfectHash
from tillroll.llm.queries import line_dedup_digests, read_table
from tillroll.llm.statements import LINE_DEDUP_DIGESTS


@pytest.mark.parametrize("n_keys", [1, 2, 63, 64, 50_000])
def test_hash_function_is_minimal_and_perfect(n_keys):
    keys = np.random.default_rng(n_keys).integers(
        2**64, size=(2, n_keys), dtype=np.uint64
    )
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n_keys))
    assert 8 * perfect_hash.words.nbytes <= 3.5 * n_keys + 512


def test_keys_differing_in_only_one_half_get_distinct_slots():
    keys = np.array([[7, 7, 8], [1, 2, 1]], np.uint64)
    assert sorted(PerfectHash.build(keys).slots(keys)) == [0, 1, 2]


def test_digests_match_reference_sql(spark, corpus):
    digests_df = line_dedup_digests(spark, corpus)
    assert_matches_sql(digests_df, LINE_DEDUP_DIGESTS, corpus, "documents")


def test_deduplicates_normalized_lines_across_documents_except_short_lines(spark):
    rows = [
        (2, "  TEN LETTER\r\nnine char\nÉÉÉÉÉÉÉÉÉÉ\nten letter\n"),
        (1, "ten letter\nnine char\néééééééééé\nten letter"),
        (3, "only here, twice\nonly here, twice"),
        (4, "ten letter"),
    ]
    deduped_df = drop_repeated_lines(documents(spark, rows))
    assert to_sorted_tuples(
        deduped_df.select("doc_id", "text", "n_lines", "n_dropped")
    ) == [
        (1, rows[1][1], 4, 0),
        (2, "nine char\nÉÉÉÉÉÉÉÉÉÉ\n", 5, 2),
        (3, rows[2][1], 2, 0),
        (4, "", 1, 1),
    ]


def test_min_documents_sets_document_frequency_threshold(spark):
    both_lines = "in three of them\nin two of them"
    docs = documents(spark, [(1, both_lines), (2, both_lines), (3, "in three of them")])
    deduped_df = drop_repeated_lines(docs, min_documents=3).select("doc_id", "text")
    assert to_sorted_tuples(deduped_df) == [
        (1, both_lines),
        (2, "in two of them"),
        (3, ""),
    ]


def test_full_index_deduplicates_original_and_new_corpus(spark):
    indexed_docs = documents(
        spark, [(1, "in both of them\nin one of them"), (2, "in both of them")]
    )
    index = build_line_index(indexed_docs, min_documents=1)
    assert index.n_lines == 2
    assert to_sorted_tuples(
        drop_repeated_lines(indexed_docs, index)
    ) == to_sorted_tuples(drop_repeated_lines(indexed_docs))
    new_docs = documents(spark, [(3, "in one of them\nin none of them")])
    assert (
        drop_repeated_lines(new_docs, index, min_documents=1).first().text
        == "in none of them"
    )


def test_sharded_lookup_matches_broadcast_lookup(spark, corpus, monkeypatch):
    monkeypatch.setattr(line_dedup, "_PROBES_PER_TASK", 200)
    docs = read_table(spark, corpus, "documents")
    index = build_line_index(docs, shard_lines=100)
    sharded_result = drop_repeated_lines(docs, index, max_broadcast_bytes=0)
    broadcast_result = drop_repeated_lines(docs, index).toArrow()
    assert to_sorted_tuples(
        sharded_result.toArrow().select(broadcast_result.column_names)
    ) == to_sorted_tuples(broadcast_result)


def test_small_index_lookup_avoids_join_and_shuffle(spark, sample_corpus, capsys):
    line_dedup_digests(spark, sample_corpus).explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "Exchange" not in plan


def test_empty_input_returns_no_rows(no_docs):
    assert drop_repeated_lines(no_docs).collect() == []
