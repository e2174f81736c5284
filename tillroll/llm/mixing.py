"""Resample a corpus to match target mixture weights, using soft domain assignments.

A naive Bayes classifier trained on labelled data gives each document a posterior over the domains.
A document sampled at a given rate contributes rate * tokens * posterior to each domain's expected
token total, and rate * tokens to its source's. Projected gradient descent finds the sampling rates,
between zero and a maximum, that minimise the squared error between those totals and their targets.
Each iteration is one aggregation over all documents. Per-source totals stay in a DataFrame, so the
number of sources is not limited. Only built-in Spark SQL functions are used.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import coalesce_zero
from tillroll.llm.documents import (
    Step,
    join_results,
    sample_per_label,
    row_key,
    steps,
    materialise,
    uniform,
    sanitised_text,
)
from tillroll.operators.skew import balanced_join

logger = logging.getLogger(__name__)

# Either weights by group name, where omitted groups get zero, or an exponent applied to each
# group's size, ranging from 1 (original distribution) to 0 (uniform).
Weights = Mapping[str, float] | float

_WORD_BUCKETS = 2**16
_SMOOTHING = 0.1
# Words are not independent, so cap the effective word count of each text at this value.
_INDEPENDENT_WORDS = 12
# Each document contributes to two groupings (domain and source), so any step below 1 converges.
_STEP_SIZE = 2 / 3
_CHECKPOINT_INTERVAL = 10


@dataclass(frozen=True)
class DomainModel:
    """Naive Bayes model: labelled row counts per domain and `log_likelihoods` per word `bucket`."""

    sizes: dict[str, int]
    words: DataFrame


def train_domain_model(
    labelled_docs: DataFrame, label: str, documents_per_domain: int = 5_000
) -> DomainModel:
    """Train a classifier on up to roughly `documents_per_domain` full texts per non-null label."""
    sample_df, label_counts = sample_per_label(
        labelled_docs, label, documents_per_domain
    )
    domains = range(len(label_counts))
    counts = F.array(*[F.count_if(F.col("label") == domain) for domain in domains])
    words_df = _words(sample_df).filter("bucket IS NOT NULL")
    counts_df = materialise(
        words_df.groupBy("bucket").agg(counts.cast("array<bigint>").alias("seen"))
    )
    totals = counts_df.agg(
        _double_array([coalesce_zero(F.sum(F.col("seen")[d])) for d in domains])
    ).first()[0]
    probs = [F.col("seen")[domain] / max(totals[domain], 1) for domain in domains]
    log_probs = _double_array(
        [F.log(prob + _SMOOTHING / _WORD_BUCKETS) for prob in probs]
    )
    return DomainModel(
        label_counts, counts_df.select("bucket", log_probs.alias("log_likelihoods"))
    )


def fit_mixing_rates(
    docs: DataFrame,
    model: DomainModel,
    domain_weights: Weights = 0.5,
    source_weights: Weights = 0.5,
    volume: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    max_steps: int = 60,
    seed: int = 0,
) -> DataFrame:
    """Fit sampling rates and add `n_tokens`, `domains` (posteriors), `rate` and sampled `copies`.

    Tokens are whitespace-delimited words. The token budget is `volume` times the tokens in `docs`,
    allocated by weight across domains and across values of the `source` column. Groups without
    tokens get no allocation. Targets that are infeasible under `max_rate` are approximated as
    closely as possible. Fitting stops when no total has a relative change above `tolerance`.

    All rows are preserved. Duplicate rows are each counted and get the same result. Null sources
    form one group. A text that is null or has no words gets a rate of 0. If the model has no
    domains, only sources are reweighted. Empty input produces empty output.
    """
    join_key = row_key().withField("source", _source_id(F.col("source")))
    with steps() as checkpoint:
        posteriors_df = checkpoint(_compute_posteriors(docs, join_key, model))
        baseline_df = checkpoint(
            _aggregate_token_totals(
                posteriors_df.withColumn("rate", F.lit(1.0)), len(model.sizes)
            )
        )
        targets = _compute_token_targets(
            baseline_df, list(model.sizes), domain_weights, source_weights, volume
        )
        initial_rate = float(min(volume, max_rate))
        fitted_df = _run_gradient_descent(
            posteriors_df,
            targets,
            initial_rate,
            max_rate,
            tolerance,
            max_steps,
            checkpoint,
        )

        rate = F.when(F.col("n_tokens") > 0, F.col("rate")).otherwise(0.0)
        domain_names = F.lit(list(model.sizes)).cast("array<string>")
        rates_df = fitted_df.select(
            "key",
            "n_tokens",
            F.map_from_arrays(domain_names, "posteriors").alias("domains"),
            rate.alias("rate"),
            F.floor(rate + uniform(F.lit(seed), "key")).cast("int").alias("copies"),
        )
        return join_results(docs, materialise(rates_df), join_key)


def mix_documents(docs: DataFrame, model: DomainModel, **options: Weights) -> DataFrame:
    """Emit each row, unchanged, as many times as `fit_mixing_rates` samples it with `options`."""
    packed_df = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    rates_df = fit_mixing_rates(packed_df, model, **options)
    return rates_df.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "row.*"
    )


@dataclass(frozen=True)
class _TokenTargets:
    """Available and target token counts for each domain and source."""

    # One (available, target) pair per domain.
    domains: list[tuple[float, float]]
    # One row per `source`, with `supply` (available) and `target` token counts.
    sources: DataFrame


def _source_id(source: Column) -> Column:
    """Hash the source to a non-null key that is cheap to include in every exploded word row."""
    return F.xxhash64(source.cast("string"))


def _aggregate_token_totals(
    rates_df: DataFrame, n_domains: int, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum the expected `tokens` per `source` at the given rates, overall and `by_domain`."""
    tokens = F.col("rate") * F.col("n_tokens") * F.col("rows")
    by_domain = [
        F.sum(tokens * F.col("posteriors")[domain]) for domain in range(n_domains)
    ]
    return rates_df.groupBy("source").agg(
        F.sum(tokens).alias("tokens"),
        _double_array(by_domain).alias("by_domain"),
        *[F.first(name).alias(name) for name in passthrough_cols],
    )


def _domain_totals(n_domains: int) -> Column:
    """Build an expression that sums tokens per domain over `_aggregate_token_totals` output."""
    return _double_array(
        [
            coalesce_zero(F.sum(F.col("by_domain")[domain]))
            for domain in range(n_domains)
        ]
    )


def _compute_token_targets(
    baseline_df: DataFrame,
    domains: list[str],
    domain_weights: Weights,
    source_weights: Weights,
    volume: float,
) -> _TokenTargets:
    """Allocate `volume` times the baseline tokens across domains and sources by weight.

    `baseline_df` is the output of `_aggregate_token_totals` at a sampling rate of 1.
    """
    if isinstance(source_weights, Mapping):
        source_ids = F.transform(F.lit(list(source_weights)), _source_id)
        weight_values = _double_array(
            [F.lit(value) for value in source_weights.values()]
        )
        weight = F.try_element_at(
            F.map_from_arrays(source_ids, weight_values), F.col("source")
        )
    else:
        weight = F.pow("tokens", float(source_weights))
    weight = coalesce_zero(F.when(F.col("tokens") > 0, weight))
    aggs = [
        coalesce_zero(expr) for expr in (F.sum("tokens"), F.min(weight), F.sum(weight))
    ]
    tokens, min_weight, total_weight, sizes = baseline_df.agg(
        *aggs, _domain_totals(len(domains))
    ).first()
    scale = _tokens_per_weight(tokens, min_weight, total_weight)
    sources_df = baseline_df.select(
        "source",
        F.col("tokens").alias("supply"),
        (volume * scale * weight).alias("target"),
    )

    if isinstance(domain_weights, Mapping):
        weights = [
            domain_weights.get(name, 0) if size else 0
            for name, size in zip(domains, sizes)
        ]
    else:
        weights = [size**domain_weights if size else 0 for size in sizes]
    scale = _tokens_per_weight(sum(sizes), min(weights, default=0), sum(weights))
    domain_targets = [volume * scale * domain_weight for domain_weight in weights]
    return _TokenTargets(list(zip(sizes, domain_targets)), sources_df)


def _tokens_per_weight(tokens: float, min_weight: float, total_weight: float) -> float:
    if min_weight < 0 or (tokens and not total_weight):
        raise ValueError(
            "weights must not be negative, and must name some group with tokens"
        )
    return tokens / (total_weight or 1)


def _run_gradient_descent(
    posteriors_df: DataFrame,
    targets: _TokenTargets,
    initial_rate: float,
    max_rate: float,
    tolerance: float,
    max_steps: int,
    checkpoint: Step,
) -> DataFrame:
    """Add the per-document `rate` that minimises the sum of (total - target)**2 / supply.

    For each document, the per-token gradient of half that sum is the relative residual of its
    source plus the posterior-weighted relative residuals of its domains. Recent residuals are kept
    as columns of the sources DataFrame, so each iteration materialises only the sources. Document
    rates are checkpointed every `_CHECKPOINT_INTERVAL` iterations.
    """
    n_domains = len(targets.domains)
    rate = F.col("rate")
    rates_df = posteriors_df = posteriors_df.withColumn("rate", F.lit(initial_rate))
    sources_df = targets.sources.withColumn("tokens", initial_rate * F.col("supply"))
    totals = [initial_rate * available for available, _ in targets.domains]
    for iteration in range(1, max_steps + 1):
        residual_col = f"excess_{iteration % _CHECKPOINT_INTERVAL}"
        residual = (F.col("tokens") - F.col("target")) / F.greatest(
            "supply", F.lit(1.0)
        )
        sources_df = sources_df.withColumns(
            {residual_col: residual, "before": F.col("tokens")}
        )
        sources_df = sources_df.drop("tokens", "by_domain")
        gradient = F.col(residual_col)
        for domain, (available, target) in enumerate(targets.domains):
            gradient += F.col("posteriors")[domain] * (
                (totals[domain] - target) / (available or 1)
            )
        rate = F.least(
            F.greatest(rate - _STEP_SIZE * gradient, F.lit(0.0)), F.lit(float(max_rate))
        )
        rates_df = balanced_join(posteriors_df, sources_df, "source").withColumn(
            "rate", rate
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            rates_df = checkpoint(rates_df)
            rate = F.col("rate")
            posteriors_df = rates_df.select(*posteriors_df.columns)

        sources_df, prev_totals = (
            checkpoint(
                _aggregate_token_totals(
                    rates_df, n_domains, sources_df.drop("source").columns
                )
            ),
            totals,
        )
        source_delta = F.abs(F.col("tokens") - F.col("before")) / F.greatest(
            "tokens", F.lit(1.0)
        )
        max_source_delta, totals = sources_df.agg(
            coalesce_zero(F.max(source_delta)), _domain_totals(n_domains)
        ).first()
        domain_deltas = [
            abs(curr - prev) / max(curr, 1) for curr, prev in zip(totals, prev_totals)
        ]
        if max([max_source_delta, *domain_deltas]) <= tolerance:
            logger.info("the totals have settled after %d steps", iteration)
            return rates_df
    logger.warning("the totals have not settled after %d steps", max_steps)
    return rates_df


def _double_array(values: Sequence[Column]) -> Column:
    return F.array(*values).cast("array<double>")


def _words(texts_df: DataFrame) -> DataFrame:
    """Explode each text into one row per token, with the token's `position` and hash `bucket`.

    Empty tokens have a null bucket. An empty text produces a single empty token.
    """
    tokens = F.posexplode(F.split("text", r"\s+")).alias("position", "word")
    bucket = F.when(
        F.col("word") != "", F.pmod(F.xxhash64(F.lower("word")), _WORD_BUCKETS)
    )
    return (
        texts_df.select("*", tokens).withColumn("bucket", bucket).drop("text", "word")
    )


def _compute_posteriors(docs: DataFrame, key: Column, model: DomainModel) -> DataFrame:
    """Compute each key's row count (`rows`) and its per-row `n_tokens` and domain `posteriors`."""
    texts_df = docs.select(key.alias("key"), sanitised_text().alias("text")).select(
        "key.*", "text"
    )
    key_cols = texts_df.drop("text").columns
    log_likelihoods = [
        coalesce_zero(F.sum(F.col("log_likelihoods")[d]))
        for d in range(len(model.sizes))
    ]
    aggregated_df = (
        _words(texts_df)
        .join(F.broadcast(model.words), "bucket", "left")
        .groupBy(*key_cols)
        .agg(
            F.count_if(F.col("position") == 0).alias("rows"),
            F.count("bucket").alias("words"),
            _double_array(log_likelihoods).alias("logs"),
        )
        .withColumn("n_tokens", F.expr("words div rows"))
    )
    weight = F.least("n_tokens", F.lit(_INDEPENDENT_WORDS)) / F.greatest(
        "words", F.lit(1)
    )
    log_priors = _double_array([F.lit(log(size)) for size in model.sizes.values()])
    total_odds = F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x)
    log_posteriors = F.zip_with(
        "logs", log_priors, lambda log_lik, log_prior: weight * log_lik + log_prior
    )
    return (
        aggregated_df.withColumn("logs", log_posteriors)
        .withColumn(
            "odds", F.transform("logs", lambda x: F.exp(x - F.array_max("logs")))
        )
        .withColumn("posteriors", F.transform("odds", lambda odds: odds / total_odds))
        .select(
            F.struct(*key_cols).alias("key"), "source", "rows", "n_tokens", "posteriors"
        )
    )
