"""Tests for data mixing with soft domain membership."""

from collections import Counter

import pytest

from tests.llm.corpora import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
)
from tillroll.llm.mixing import mix_documents, fit_mixing_rates, train_domain_model
from tillroll.llm.queries import read_table, source_mixture

SINGLE_DOMAIN_ROWS = [
    (
        seed,
        generate_text(seed, 40 + seed % 30, lang),
        lang,
        "big" if seed % 5 else "small",
    )
    for seed, lang in enumerate(["aa", "aa", "aa", "aa", "bb", "bb", "cc"] * 60)
]
MIXED_DOMAIN_ROWS = [
    (
        1000 + n,
        f"{generate_text(n, 30, 'aa')} {generate_text(n, 30, 'bb')}",
        None,
        "big",
    )
    for n in range(40)
]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, SINGLE_DOMAIN_ROWS + MIXED_DOMAIN_ROWS)


@pytest.fixture(scope="module")
def model(docs):
    return train_domain_model(docs, "lang")


def compute_token_shares(rows, weight_col="rate"):
    """Return the weighted token count per domain and source as a fraction of all input tokens."""
    shares = Counter()
    total_tokens = sum(row.n_tokens for row in rows)
    for row in rows:
        for group, membership in {row.source: 1, **row.domains}.items():
            shares[group] += row[weight_col] * row.n_tokens * membership / total_tokens
    return shares


def test_expected_token_shares_match_domain_and_source_targets(docs, model):
    weights = {"aa": 4, "bb": 3, "cc": 3}, {"big": 0.6, "small": 0.4}
    rows = fit_mixing_rates(docs, model, *weights, volume=1.5, max_rate=10).collect()
    target_shares = {"aa": 0.6, "bb": 0.45, "cc": 0.45, "big": 0.9, "small": 0.6}
    assert compute_token_shares(rows) == pytest.approx(target_shares, rel=0.005)
    assert compute_token_shares(rows, "copies") == pytest.approx(target_shares, rel=0.1)
    assert all(0 <= row.rate <= 10 and abs(row.copies - row.rate) < 1 for row in rows)

    assert all(row.domains[row.lang] > 0.99 for row in rows if row.lang)
    mixed_domain_rows = [row for row in rows if 0.1 < row.domains["aa"] < 0.9]
    assert (
        len(mixed_domain_rows) > 10
        and len({round(row.rate, 3) for row in mixed_domain_rows}) > 10
    )


def test_rates_are_clamped_when_target_is_infeasible(docs, model):
    rows = fit_mixing_rates(
        docs, model, {"cc": 1}, 1.0, volume=0.5, max_rate=2
    ).collect()
    assert {row.rate for row in rows if row.lang == "cc"} == {2}
    assert all(0 <= row.rate < 0.2 for row in rows if row.lang != "cc")


def test_group_without_weight_is_excluded(docs, model):
    rows = fit_mixing_rates(docs, model, 1.0, {"big": 1}, volume=0.5).collect()
    assert compute_token_shares(rows)["small"] < 1e-4 and compute_token_shares(rows)[
        "big"
    ] == pytest.approx(0.5, rel=0.005)


def test_sample_corpus_languages_are_weighted_by_square_root_of_size(
    spark, sample_corpus
):
    labels_df = read_table(spark, sample_corpus, "documents").select("doc_id", "lang")
    rows = source_mixture(spark, sample_corpus).join(labels_df, "doc_id").collect()
    assert (
        len(rows) == labels_df.count()
        and sum(row.domain != row.lang for row in rows) <= 10
    )
    input_tokens, output_tokens = Counter(), Counter()
    for row in rows:
        input_tokens[row.lang] += row.n_tokens
        output_tokens[row.lang] += row.n_tokens * row.rate
    scale = input_tokens.total() / sum(size**0.5 for size in input_tokens.values())
    assert output_tokens == pytest.approx(
        {lang: scale * n**0.5 for lang, n in input_tokens.items()}, rel=0.01
    )


def test_edge_case_rows_get_sampling_rates_and_are_upsampled_unchanged(odd_docs, model):
    rows = fit_mixing_rates(odd_docs, model, 1.0, 1.0, volume=2).collect()
    assert to_sorted_tuples(row[:2] for row in rows) == to_sorted_tuples(
        make_edge_case_rows()
    )
    for row in rows:
        assert row.n_tokens == len((row.text or "").encode().split())
        assert row.rate == pytest.approx(2 * bool(row.n_tokens))
    mixed_df = mix_documents(
        odd_docs, model, domain_weights=1.0, source_weights=1.0, volume=2
    )
    nonblank_rows = [row for row in odd_docs.collect() if (row.text or "").strip()]
    assert to_sorted_tuples(mixed_df) == to_sorted_tuples(nonblank_rows * 2)


def test_mixes_only_by_source_without_domain_labels(docs, no_docs):
    empty_model = train_domain_model(no_docs, "lang")
    rows = fit_mixing_rates(docs, empty_model, source_weights=0).collect()
    assert compute_token_shares(rows) == pytest.approx(
        {"big": 0.5, "small": 0.5}, rel=0.005
    )
    assert mix_documents(no_docs, empty_model).collect() == []


def test_meets_per_source_targets_with_high_source_cardinality(spark, no_docs):
    sites_df = spark.range(12_000).selectExpr(
        "id AS doc_id",
        "repeat('word ', 1 + int(id % 3)) AS text",
        "concat('site', id) AS source",
    )
    rows = fit_mixing_rates(
        sites_df, train_domain_model(no_docs, "lang"), source_weights=0
    ).collect()
    assert [row.rate * row.n_tokens for row in rows] == pytest.approx(
        [2] * 12_000, rel=0.005
    )


def test_rates_match_with_and_without_broadcast(docs, model, request):
    def collect_rates():
        return dict(
            fit_mixing_rates(docs, model, max_steps=3)
            .select("doc_id", "rate")
            .collect()
        )

    broadcast_rates = collect_rates()
    request.getfixturevalue("as_if_large")
    assert collect_rates() == pytest.approx(broadcast_rates)


@pytest.mark.parametrize(
    "weights",
    [({"unknown": 1}, 0.5), (0.5, {"unknown": 1}), (0.5, {"big": 2, "small": -1})],
)
def test_rejects_weights_that_are_negative_or_match_no_group(docs, model, weights):
    with pytest.raises(ValueError, match="weights"):
        fit_mixing_rates(docs, model, *weights)
