"""Tests that every job handles all-null input tables."""

import pytest

import corpus_pipeline
from tests.llm.corpora import documents, with_conflicting_columns, write_source
from tillroll.llm import queries
from tillroll.operators.frames import create_small_dataframe

EXPECTED_ROW_COUNTS = {
    queries.toxicity_scores: 2,
    queries.token_file_digests: 2,
    queries.document_languages: 2,
    queries.nearest_embeddings: 0,
    queries.line_dedup_digests: 2,
    queries.near_duplicate_classes: 2,
    queries.url_verdicts: 2,
    queries.bpe_digests: 2,
    queries.source_mixture: 2,
    queries.exact_duplicate_groups: 2,
}


@pytest.fixture(scope="module")
def null_corpus(spark, tmp_path_factory):
    def create_null_df(schema):
        return with_conflicting_columns(
            create_small_dataframe(spark, [(None, None)] * 2, schema)
        )

    return write_source(
        tmp_path_factory.mktemp("nulls"),
        documents=with_conflicting_columns(documents(spark, [()] * 2)),
        labels=create_null_df("doc_id bigint, toxic int"),
        embeddings=create_null_df("vec_id bigint, embedding array<float>"),
        pages=create_null_df("page_id bigint, url string"),
    )


@pytest.mark.parametrize("job", EXPECTED_ROW_COUNTS)
def test_job_returns_expected_row_count(spark, null_corpus, job):
    assert len(job(spark, null_corpus).collect()) == EXPECTED_ROW_COUNTS[job]


def test_language_filter_drops_null_rows(spark, null_corpus):
    docs = queries.read_table(spark, null_corpus, "documents")
    assert corpus_pipeline.filter_languages(spark, docs, null_corpus).collect() == []
