"""Predefined jobs over a folder with the tables `documents`, `labels`, `embeddings` and `pages`.

Each job applies one operator to a whole table. See the operator's docstring for how it handles
nulls, duplicate rows and empty tables.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.bpe import encode_documents
from tillroll.llm.exact_dedup import find_exact_duplicates
from tillroll.llm.language import identify_languages, train_language_model
from tillroll.llm.line_dedup import drop_repeated_lines
from tillroll.llm.mixing import Weights, fit_mixing_rates, train_domain_model
from tillroll.llm.near_dedup import find_near_duplicates
from tillroll.llm.token_files import read_token_files, write_token_files
from tillroll.llm.toxicity import score_toxicity, train_toxicity_model
from tillroll.llm.url_filter import ALLOW, BLOCK, filter_urls
from tillroll.llm.vector_search import build_vector_index, search
from tillroll.operators.frames import create_small_dataframe
from tillroll.storage.scratch import create_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}
# Default blocklist of advertising, adult, gambling and spam sites, used unless another is given.
BLOCKED_SITES = (
    "ads-track.example.com",
    "adult-x.example.net",
    "casino-win.example.com",
    "cheap-pills.example.com",
    "free-bets.example.com",
    "spam-farm.example.com",
)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a Parquet table from the source folder."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(
    spark: SparkSession, source: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, source, "documents")
    held_out = _in_fold(1, of=3)
    model = train_toxicity_model(
        docs, read_table(spark, source, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= threshold).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        F.size("clauses").alias("n_clauses"),
    )


def token_file_digests(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write the corpus as token files and return each document's offset and checksum."""
    target = target or str(create_scratch_folder(spark, "tokens"))
    docs = read_table(spark, source, "documents")
    write_token_files(
        docs, target, tokenizer_path(WORD_TOKENIZER, tokenizers), end_id=1
    )
    return read_token_files(spark, target, as_bytes=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's main language, holding out a quarter of them from training."""
    docs = read_table(spark, source, "documents")
    held_out = _in_fold(2, of=4)
    return identify_languages(
        docs, train_language_model(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("languages").alias("n_languages"),
    )


def nearest_embeddings(spark: SparkSession, source: str, k: int = 20) -> DataFrame:
    """Find the `k` nearest neighbours in the table for each embedding with an id divisible by 20."""
    embeddings = read_table(spark, source, "embeddings")
    return search(
        build_vector_index(embeddings), embeddings.filter("vec_id % 20 = 0"), k
    )


def line_dedup_digests(spark: SparkSession, source: str) -> DataFrame:
    """Drop lines seen in earlier documents; return line counts and the remaining text's digest."""
    return drop_repeated_lines(read_table(spark, source, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return find_near_duplicates(read_table(spark, source, "documents"))


def url_verdicts(
    spark: SparkSession, source: str, blocklist: str | None = None
) -> DataFrame:
    """Return whether each page is allowed. `blocklist` is a text file with one site per line."""
    if blocklist:
        sites = spark.read.text(blocklist)
    else:
        sites = create_small_dataframe(spark, zip(BLOCKED_SITES), "site string")
    verdicts = filter_urls(read_table(spark, source, "pages"), sites, URL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "listed")


def bpe_digests(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    docs = read_table(spark, source, "documents")
    return encode_documents(
        docs, tokenizer_path(BYTE_TOKENIZER, tokenizers), decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "reused_bytes",
    )


def source_mixture(
    spark: SparkSession,
    source: str,
    domain: str = "lang",
    domain_weights: Weights = 0.5,
    source_weights: Weights = 0.5,
) -> DataFrame:
    """Compute per-document sampling rates that meet the target source and domain weights.

    The domain model is trained on the documents that have a value in the column `domain`. By
    default, each source and each domain is weighted by the square root of its size.
    """
    docs = read_table(spark, source, "documents")
    rates = fit_mixing_rates(
        docs, train_domain_model(docs, domain), domain_weights, source_weights
    )
    posteriors = F.transform(
        F.map_entries("domains"), lambda kv: F.struct(kv.value, kv.key)
    )
    top_domain = F.array_max(posteriors)
    return rates.select(
        "doc_id",
        "source",
        top_domain["key"].alias("domain"),
        top_domain["value"].alias("posterior"),
        "n_tokens",
        "rate",
        "copies",
    )


def exact_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether the document is kept."""
    return find_exact_duplicates(read_table(spark, source, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to `fold`, given `of` folds. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
