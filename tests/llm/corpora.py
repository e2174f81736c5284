"""Small test corpora and comparison helpers. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.frames import create_small_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "aa": "ta ko mi ra nu se ha yo".split(),
    "bb": "sch ung ver keit ach ber lich pf".split(),
    "cc": "eau oux ié gne ç què lle oi".split(),
}

# Edge cases for text splitting, chunking and encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c ",
    "one",
    "it's  we'll\n\n they'd ' s 'll",
    "naïve café e\u0301 \u0301 İSTANBUL ΟΔΟΣ",
    "漢字かな交じり文、句読点。\u3000全角 👩\u200d👩\u200d👧 🎉",
    "no\u00a0break \u00a0 \u2028 \u0085 x\x00y \x1c z",
    "a<|endoftext|>b <|endoftext|> <|startoftext|>.",
    "1234567890 3.14,15; ...!? a.,b",
    "x" * 5_000,
]

# Column names that the operators use for output or intermediate results.
CONFLICTING_COLUMNS = (
    "key row rank name score ids rate copies n_lines n_dropped languages host listed rule verdict "
    "label partition vector position count _working"
).split()


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate deterministic pseudorandom text in a synthetic language."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows with nulls, duplicate rows, a duplicate ID and very long text."""
    duplicate_text = f"{generate_text(1, 30)}\n{generate_text(2, 30)}"
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (-5, duplicate_text),
        (-5, duplicate_text),
        (None, duplicate_text),
        (None, generate_text(3, 40)),
        (20, duplicate_text),
        (20, generate_text(4, 40)),
        (2**62, "\n".join(generate_text(seed, 400) for seed in range(100, 200))),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition documents DataFrame, padding missing trailing columns with nulls."""
    padded_rows = [(*row, *[None] * (5 - len(row))) for row in rows]
    return create_small_dataframe(spark, padded_rows, DOCUMENTS_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those used by the operators."""
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


def write_source(source_dir: Path, **tables: DataFrame) -> str:
    """Write each table to `source_dir` as Parquet and return the directory path."""
    for name, df in tables.items():
        pq.write_table(df.toArrow(), source_dir / f"{name}.parquet")
    return str(source_dir)


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Convert rows to a sorted list of tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return sorted(map(tuple, rows), key=repr)


def assert_matches_sql(
    result_df: DataFrame, query: str, source_dir: str, table: str
) -> None:
    """Assert that the schema and rows match those of a DuckDB query over one source table."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{source_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(query).to_arrow_table()
    actual = result_df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
