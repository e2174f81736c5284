"""Shared data fixtures for the corpus operator tests."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm import corpora


@pytest.fixture(scope="session")
def sample_corpus(sample_data: Path) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture
def odd_docs(spark: SparkSession) -> DataFrame:
    return corpora.with_conflicting_columns(
        corpora.documents(spark, corpora.make_edge_case_rows())
    )


@pytest.fixture
def odd_corpus(odd_docs: DataFrame, tmp_path: Path) -> str:
    return corpora.write_source(tmp_path, documents=odd_docs)


@pytest.fixture(params=["sample_corpus", "odd_corpus"])
def corpus(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def no_docs(spark: SparkSession) -> DataFrame:
    return corpora.documents(spark, [])
