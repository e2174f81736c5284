"""Tests for the toxicity grammar and model training. All abusive sentences are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    write_source,
)
from tillroll.llm.grammar import ENGLISH, Grammar
from tillroll.llm.queries import read_table, toxicity_scores
from tillroll.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tillroll.operators.frames import create_small_dataframe

LABELS_SCHEMA = "doc_id bigint, toxic int"


def score_texts(spark, model, *texts):
    return (
        score_toxicity(documents(spark, enumerate(texts)), model)
        .sort("doc_id")
        .collect()
    )


@pytest.mark.parametrize(
    ("line", "scores"),
    [
        ("What an idiot", [1]),
        ("You are an IDIOT.", [2]),
        ("You’re a complete moron!", [3]),
        ("Idiotic losers", [2]),
        ("An idiot. You are nice.", [1]),
        ("You are not an idiot.", [0.1]),
        ("No, you are an idiot.", [2]),
        ("You are not stupid but you are a loser", [0.1, 2]),
        ("She said you are an idiot. You fool.", [0.3, 2]),
        ('He wrote "Go away. You are scum." You clown', [0.3, 2]),
        ("He said you are not an idiot", [0.015]),
        ("I will kill you", [4]),
        ("I will never hurt you", [0.2]),
        ("They said they will kill you", [0.6]),
        ("You can kill the process.", []),
        ("A foolproof plan", []),
    ],
)
def test_clause_score_depends_on_full_pattern(line, scores):
    assert [score for *_, score in Grammar(ENGLISH, {}).clauses(line)] == pytest.approx(
        scores
    )


def test_default_model_flags_attacks_and_returns_offsets(spark):
    texts = ["Héllo.\nFine. I will kill you! Bye", "You idiot"]
    rows = score_texts(
        spark, ToxicityModel(), *texts, "You are no idiot", "Ann said you idiot"
    )
    assert [row.score >= 0.7 for row in rows] == [True, True, False, False]
    (clause,) = rows[0].clauses
    assert (texts[0][clause.start : clause.end], clause.kind) == (
        "I will kill you",
        "threat",
    )


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.85), ("sf0.1", 0.93)])
def test_holdout_precision_and_recall_meet_threshold(spark, sample_data, scale, least):
    source = str(sample_data / scale)
    scores_df = toxicity_scores(spark, source).filter("held_out")
    labeled_df = scores_df.join(read_table(spark, source, "labels"), "doc_id")
    counts_df = labeled_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    )
    true_positives, flagged_count, toxic_count = counts_df.first()
    assert (
        true_positives / flagged_count >= least
        and true_positives / toxic_count >= least
    )


def test_training_learns_stem_and_ignores_context_words_in_near_duplicates(spark):
    clean = [generate_text(seed, 80) for seed in range(100)]
    toxic = [
        f"{generate_text(seed, 80)} zorg{seed}x zorg{seed}y" for seed in range(100, 120)
    ]
    near_duplicates = [
        f"{generate_text(7, 80)} harmless bystander {i} zorga zorgb" for i in range(20)
    ]
    docs_df = documents(spark, enumerate(clean + toxic + near_duplicates))
    labels = [
        *[(n, int(n >= 100)) for n in range(140)],
        (None, 1),
        (3, None),
        (100, 0),
        (999, 1),
    ]
    model = train_toxicity_model(
        docs_df, create_small_dataframe(spark, labels, LABELS_SCHEMA)
    )
    assert list(model.insults) == ["zorg*"]
    unseen_rows = score_texts(
        spark, model, f"{generate_text(500, 80)} zorgish zorgs", "harmless bystander"
    )
    assert [row.score >= 0.7 for row in unseen_rows] == [True, False]


def test_holdout_labels_do_not_affect_scores(spark, sample_data, tmp_path):
    source = str(sample_data / "sf0.001")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    flipped_label = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    flipped_source = write_source(
        tmp_path,
        documents=read_table(spark, source, "documents").drop("lang", "source"),
        labels=read_table(spark, source, "labels").withColumn("toxic", flipped_label),
    )
    before, after = (
        to_sorted_tuples(toxicity_scores(spark, path))
        for path in (source, flipped_source)
    )
    assert before == after


def test_edge_case_rows_get_low_scores(spark, odd_docs):
    model = train_toxicity_model(
        odd_docs, create_small_dataframe(spark, [(0, 0), (20, 0)], LABELS_SCHEMA)
    )
    assert model == ToxicityModel()
    rows = score_toxicity(odd_docs, model).collect()
    assert to_sorted_tuples(row[:2] for row in rows) == to_sorted_tuples(
        make_edge_case_rows()
    )
    assert all(0 < row.score < 0.1 and row.clauses == [] for row in rows)


def test_training_on_examples_without_words_learns_no_insults(spark, odd_docs):
    assert not train_toxicity_model(
        odd_docs, create_small_dataframe(spark, [(0, 1), (2, 0)], LABELS_SCHEMA)
    ).insults


def test_matches_attack_at_end_of_long_text(spark):
    docs_df = documents(spark, [(1, f"{generate_text(1, 100_000)}. You idiot")])
    assert score_toxicity(docs_df, ToxicityModel()).first().evidence == 2


def test_empty_input_returns_no_scores(spark, no_docs):
    model = train_toxicity_model(
        no_docs, create_small_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert score_toxicity(no_docs, model).collect() == []
