"""Small synthetic corpora and reference implementations for the operator tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import data_folder
from tillbook.llm.queries import read_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "  two  spaces \n\n and\ttabs \x0b\x0c end ",
    "naïve é ́x ΟΔΟΣ İ 日本語 \U0001f600 a   b   　 ▁ ▁x",
    "nul\x00byte \x1c \x1f it's 'll 1,024.5 a.b, c... ~ x~y ~",
    "<|endoftext|> x<|startoftext|>y <s> </s> <unk>",
    "x" * 5_000,
    "same words again " * 3_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key id text_hash spans regions own digest size root tile score predicted toxic fold"
    " block shard file target offset length number position measures scan items item_id"
).split()


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_corpus_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create documents from (doc_id, text) rows, adding columns that collide with internal names."""
    docs = table(spark, "doc_id long, text string", rows)
    return docs.select(
        "*", *(F.lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return a row per edge-case text, plus a duplicate row and a row with a null ID."""
    return [*enumerate(EDGE_CASE_TEXTS), (3, EDGE_CASE_TEXTS[3]), (None, "nameless")]


def load_sample_rows(
    spark: SparkSession, scale: str = "sf0.001"
) -> list[tuple[int, str]]:
    """Load the sample documents as sorted (doc_id, text) tuples."""
    docs = read_table(spark, data_folder(scale), "documents")
    return sorted(map(tuple, docs.select("doc_id", "text").collect()))


def generate_words(seed: object, num_words: int) -> list[str]:
    """Generate random words that share no shingles with those from another seed."""
    return [
        f"wö{n}" for n in random.Random(str(seed)).choices(range(10**6), k=num_words)
    ]


def replace_words(
    words: Sequence[str], *positions: int, mark: object = ""
) -> list[str]:
    """Return a copy of `words` with new words substituted at the given positions."""
    return [
        f"new{mark}_{n}" if n in positions else word for n, word in enumerate(words)
    ]


def ngrams(words: Sequence[str], n: int = 5) -> list[tuple[str, ...]]:
    """Return all word n-grams in order."""
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def assert_extra_columns_preserved(result: DataFrame) -> None:
    """Assert that `result` has exactly the `make_corpus_df` columns, with the extras unchanged."""
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert {row[2:] for row in result.collect()} <= {
        tuple(f"my {name}" for name in CONFLICTING_COLUMNS)
    }
