"""Tests for the corpus pipeline and its individual stages."""

import re
from importlib.resources import files

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_source,
)
from tillroll.llm.documents import materialise
from tillroll.llm.queries import BYTE_TOKENIZER, tokenizer_path

FOOTER = generate_text(999, 12)
CLEAN_ROWS = [
    (
        100 + seed,
        f"{generate_text(500 + seed, 150, lang)}\n{FOOTER}",
        lang,
        f"source{seed % 2}",
        0,
    )
    for seed, lang in enumerate(["aa", "aa", "aa", "aa", "bb"] * 12)
]
NEAR_DUPLICATE_ROW = (300, f"{generate_text(500, 150)} takomi", "aa", "source0", 0)
UNKNOWN_LANGUAGE_ROW = (
    301,
    "совершенно незнакомый язык без примеров",
    None,
    "source0",
    0,
)


def test_each_stage_transforms_previous_stage_output(spark):
    rows = [
        *CLEAN_ROWS,
        NEAR_DUPLICATE_ROW,
        UNKNOWN_LANGUAGE_ROW,
        *make_edge_case_rows(),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    input_dtypes, outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialise(stage(spark, docs, "unused"))
        outputs[name] = docs.collect()
    doc_ids = {name: [row.doc_id for row in output] for name, output in outputs.items()}
    clean_ids = {row[0] for row in CLEAN_ROWS}

    assert set(doc_ids["language_id"]) == clean_ids | {300, -5, None, 20, 2**62}
    assert len(doc_ids["line_dedup"]) == len(doc_ids["language_id"])
    assert [row.doc_id for row in outputs["line_dedup"] if FOOTER in row.text] == [100]
    assert all(row.n_chars == len(row.text) for row in outputs["line_dedup"])
    assert {(row.n_lines, row.rate) for row in outputs["mix_sources"]} == {
        ("extra", "extra")
    }
    assert set(doc_ids["near_dedup"]) == set(doc_ids["line_dedup"]) - {300}
    assert doc_ids["near_dedup"].count(-5) == 1

    assert set(outputs["mix_sources"]) <= set(outputs["near_dedup"])
    assert sum(row.lang == "bb" for row in outputs["mix_sources"]) > 24

    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    expected = sorted(tokenizer.encode(row.text).ids for row in outputs["mix_sources"])
    assert sorted(row.ids for row in outputs["bpe_encode"]) == expected
    assert all(row.decodes_to_text for row in outputs["bpe_encode"])


def test_row_preserving_stages_handle_null_text(spark, odd_docs):
    deduped_df = corpus_pipeline.remove_repeated_lines(
        spark, odd_docs, "unused"
    ).filter("doc_id = 0")
    assert deduped_df.select("text", "n_chars").collect() == [("", 0)]
    encoded_df = corpus_pipeline.encode(spark, odd_docs, "unused").filter("doc_id = 0")
    assert encoded_df.select("n_tokens", "ids", "decodes_to_text").collect() == [
        (0, [], True)
    ]


def test_readme_example_runs(spark, sample_corpus, capsys):
    readme = (files("tillroll.llm") / "README.md").read_text(encoding="utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec(example.replace("/data/corpus", sample_corpus), {"spark": spark})
    assert "abuse" in capsys.readouterr().out


def test_pipeline_handles_empty_corpus(spark, no_docs, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_source(tmp_path, documents=no_docs)).collect()
        == []
    )
