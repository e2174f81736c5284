"""Corpus preprocessing pipeline: language filtering, deduplication, mixing and tokenization.

Each stage takes a SparkSession, the output of the previous stage, and the source directory. Every
stage except the last preserves the input schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.bpe import encode_documents
from tillroll.llm.documents import steps, materialise
from tillroll.llm.language import filter_by_language, train_language_model
from tillroll.llm.line_dedup import drop_repeated_lines
from tillroll.llm.mixing import mix_documents, train_domain_model
from tillroll.llm.near_dedup import drop_near_duplicates
from tillroll.llm.queries import BYTE_TOKENIZER, read_table, tokenizer_path


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with at least half their text in languages learned from the `lang` column.

    Rows whose text is null or has no letters are dropped. Rows with a null `lang` are classified
    normally, but if `lang` is null everywhere, no language is learned and the result is empty.
    """
    return filter_by_language(docs, train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each duplicate line from all but its first document and recompute `n_chars`.

    No rows are dropped. Text that is null or has all its lines removed becomes an empty string.
    """
    deduped_df = drop_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    row = F.col("row").withField("text", F.col("text"))
    row = row.withField("n_chars", F.length("text").cast("bigint"))
    return deduped_df.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates, choosing the smallest ID."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample rows to weight sources and languages by the square root of their size.

    The expected word count is preserved. Rows whose text is null or has no words are dropped.
    """
    return mix_documents(docs, train_domain_model(docs, "lang"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and flag whether it decodes back to its text. Null text has no tokens."""
    return encode_documents(docs, tokenizer_path(BYTE_TOKENIZER), decode=True).select(
        "doc_id",
        "lang",
        "source",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("decodes_to_text"),
    )


PIPELINE_STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mix_sources", mix_sources),
    ("bpe_encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`, materializing to Parquet between stages."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in PIPELINE_STAGES)
    with steps() as checkpoint:
        for stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialise(final_stage(spark, docs, sf_dir))
