"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

The built-in grammar covers English. Additional insults in any language are learned from labelled
documents: Spark counts each word and stem by label, keeps those strongly overrepresented in toxic
documents, and selects the highest-ranked candidates per toxic document. This last step filters out
words that merely co-occur with an insult in heavily duplicated text. A logistic regression fitted
on the same documents maps a document's total clause score and length to a probability.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import lengths_to_offsets
from tillroll.llm.documents import Step, sample_by_key, steps, sanitised_text
from tillroll.llm.grammar import ENGLISH, Grammar
from tillroll.llm.tasks import PerWorker, add_columns

_WORD = r"[\p{L}\p{N}]+(?:'[\p{L}\p{N}]+)?"
_STEM_LENGTHS = range(4, 11)
# Thresholds for a learned insult: count in toxic documents and toxic-to-clean frequency ratio.
_MIN_OCCURRENCES = 3
_MIN_RATIO = 16
# Frequency ratio at which a learned insult gets the same weight as a built-in one.
_FULL_WEIGHT_RATIO = 200
_VOTES_PER_DOCUMENT = 2
# L2 regularisation towards the default coefficients; only matters for small training sets.
_PRIOR_STRENGTH = 0.1
_NEWTON_STEPS = 50

_RESULT_SCHEMA = (
    "evidence double, n_words bigint, "
    "clauses array<struct<start: int, end: int, kind: string, score: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity scoring parameters. The defaults work on English without training."""

    # Vocabulary for each grammar symbol.
    words: Mapping[str, str] = field(default_factory=ENGLISH.copy)
    # Additional insults (words, or stems ending in `*`) mapped to weights of at most 1.
    insults: Mapping[str, float] = field(default_factory=dict)
    # Logistic regression intercept and coefficients for log(1 + evidence) and log(1 + n_words).
    curve: tuple[float, float, float] = (-2.5, 6.0, -0.8)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    toxic_weight: float = 3.0,
) -> ToxicityModel:
    """Learn insults and regression coefficients from up to `max_examples` labelled documents.

    `toxic_weight` is the toxic class weight in the regression, since false negatives cost more.

    `labels` has columns `doc_id` and `toxic` (0 or 1). Rows with a null in either are ignored, and
    an ID with conflicting labels is treated as toxic. Identical texts are deduplicated. Returns
    the default model unless both classes are present.
    """
    doc_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    )
    with steps() as step:
        sample = F.broadcast(step(sample_by_key(doc_labels, "doc_id", max_examples)))
        texts = docs.select("doc_id", sanitised_text().alias("text")).join(
            sample, "doc_id"
        )
        examples = step(texts.groupBy("text").agg(F.max("toxic").alias("toxic")))
        if examples.select("toxic").distinct().count() < 2:
            return ToxicityModel()
        model = ToxicityModel(insults=_learn_insults(examples, step))
        coefs = _fit_logistic_regression(
            score_toxicity(examples, model), model.curve, toxic_weight
        )
        return replace(model, curve=coefs)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (probability), matched `clauses`, `evidence` (total clause score) and `n_words`.

    Each clause has zero-based `start` and `end` code point offsets, a `kind` and a `score`. Only
    the text column is read, without truncation, and all rows are preserved. Null and empty texts
    get no clauses and the same low baseline score. Empty input produces an empty result.
    """
    grammar = PerWorker(docs.sparkSession, Grammar, model.words, model.insults)
    matched = add_columns(
        docs, lambda texts: _match_clauses(texts, grammar.get()), _RESULT_SCHEMA
    )
    log_odds = sum(coef * feature for coef, feature in zip(model.curve, _features()))
    return matched.withColumn("score", 1 / (1 + F.exp(-log_odds)))


def _features() -> list[Column]:
    return [F.lit(1.0), F.log1p("evidence"), F.log1p("n_words")]


def _match_clauses(texts: pa.Array, grammar: Grammar) -> tuple:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    rows = pc.list_parent_indices(lines_per_text).to_numpy()
    offsets = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    offsets = offsets[:-1] - offsets[lines_per_text.offsets.to_numpy()[rows]]

    clauses = [[] for _ in texts]
    for line in np.flatnonzero(
        pc.match_substring_regex(pc.utf8_lower(lines), grammar.trigger())
    ):
        for start, end, kind, score in grammar.clauses(lines[line].as_py()):
            clauses[rows[line]].append(
                (offsets[line] + start, offsets[line] + end, kind, score)
            )
    evidence = [sum(score for *_, score in doc_clauses) for doc_clauses in clauses]
    trimmed = pc.utf8_trim_whitespace(texts)
    n_words = pc.list_value_length(pc.utf8_split_whitespace(trimmed))
    return evidence, pc.if_else(pc.equal(trimmed, ""), 0, n_words), clauses


def _explode_patterns(words: DataFrame) -> DataFrame:
    """Explode each `word` into one row per matching `pattern`: the word itself and its stems."""
    stems = [
        F.when(
            F.length("word") >= length,
            F.concat(F.substring("word", 1, length), F.lit("*")),
        )
        for length in _STEM_LENGTHS
    ]
    return words.withColumn("pattern", F.explode(F.array("word", *stems))).dropna(
        subset="pattern"
    )


def _learn_insults(examples: DataFrame, step: Step) -> dict[str, float]:
    distinct_words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0)
    )
    words = examples.withColumn("example", F.xxhash64("text")).select(
        "example", "toxic", F.explode(distinct_words).alias("word")
    )
    n_toxic = F.col("in_toxic")
    n_clean = F.col("in_clean")
    sum_exprs = F.sum(n_toxic).alias("in_toxic"), F.sum(n_clean).alias("in_clean")
    word_counts = step(
        words.groupBy("word").agg(
            F.count_if("toxic").alias("in_toxic"),
            F.count_if(~F.col("toxic")).alias("in_clean"),
        )
    )
    total_toxic, total_clean = word_counts.agg(*sum_exprs).first()
    if not total_toxic or not total_clean:
        return {}

    def llr_term(observed: Column, class_total: int) -> Column:
        """Return one class's log-likelihood ratio term, with equal rates as the null hypothesis."""
        expected = (n_toxic + n_clean) * (class_total / (total_toxic + total_clean))
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)

    ratio = (n_toxic / total_toxic) / ((n_clean + 1) / total_clean)
    candidates = step(
        _explode_patterns(word_counts)
        .groupBy("pattern")
        .agg(*sum_exprs)
        .filter((n_toxic >= _MIN_OCCURRENCES) & (ratio >= _MIN_RATIO))
        .select(
            "pattern",
            F.least(F.log(float(_FULL_WEIGHT_RATIO), ratio), F.lit(1.0)).alias(
                "weight"
            ),
            (llr_term(n_toxic, total_toxic) + llr_term(n_clean, total_clean)).alias(
                "support"
            ),
        )
    )
    # Break ties in support by preferring the most specific pattern.
    is_word = ~F.col("pattern").endswith("*")
    length = F.length("pattern")
    sort_key = F.struct("support", is_word, length, "pattern", "weight")
    rank_window = Window.partitionBy("example").orderBy(F.desc("best"))
    top_patterns = (
        _explode_patterns(words.filter("toxic"))
        .join(candidates, "pattern")
        .groupBy("example", "word")
        .agg(F.max(sort_key).alias("best"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= _VOTES_PER_DOCUMENT)
    )
    return dict(
        sorted(top_patterns.select("best.pattern", "best.weight").distinct().collect())
    )


def _fit_logistic_regression(
    scored: DataFrame, default_coefs: tuple[float, ...], toxic_weight: float
) -> tuple[float, ...]:
    """Fit a logistic regression by Newton's method on grouped counts from the bounded sample."""
    # Exclude toxic examples with no matched clause: they carry no signal and would flatten the fit.
    train_df = scored.filter(~F.col("toxic") | (F.col("evidence") > 0))
    grouped_rows = (
        train_df.groupBy(*_features(), F.col("toxic").cast("double")).count().collect()
    )
    features, labels, weights = np.split(
        np.array(sorted(grouped_rows)), [-2, -1], axis=1
    )
    weights = weights * toxic_weight**labels
    coefs = prior = np.array(default_coefs)[:, None]
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = features.T @ (weights * (probs - labels)) + _PRIOR_STRENGTH * (
            coefs - prior
        )
        hessian = features.T @ (weights * probs * (1 - probs) * features)
        newton_step = np.linalg.solve(
            hessian + _PRIOR_STRENGTH * np.eye(len(coefs)), gradient
        )
        # Damp the update, since a full Newton step overshoots far from the optimum.
        coefs = coefs - newton_step / max(1, np.abs(features @ newton_step).mean())
    return tuple(coefs.ravel().tolist())
