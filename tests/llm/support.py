"""Helpers for building small test corpora. All texts, hosts, chats and credentials in this folder are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WORD = re.compile(r"[^\x20\x09-\x0D]+")
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = (
    "an",
    "be",
    "co",
    "da",
    "er",
    "fi",
    "go",
    "he",
    "in",
    "lu",
    "mo",
    "ne",
    "or",
    "sta",
    "thi",
)

# Null, empty and whitespace-only texts, non-ASCII separators, and words longer than one hash block.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "İstanbul ÉCOLE école Straße \U0001f600 a\u00a0b a\u2003b \x00 \x1c \x85",
    "abcdefgh abcdefghi abcdefghj abcdefghabcdefgh abcdefghabcdefgH",
    "x" * 70_001,
)


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split_words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 2, 2, 3, 4))))
        for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate ``n_words`` random words, grouped into sentences and lines."""
    sentences = []
    while n_words > 0:
        length = min(rng.randint(4, 16), n_words)
        sentences.append(
            " ".join(random_words(rng, length)).capitalize()
            + rng.choice((". ", ". ", ".\n"))
        )
        n_words -= length
    return "".join(sentences).strip()


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns, plus one that needs quoting."""
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in ("row", "a.b `c`", *names))
    )


def assert_conflicting_columns_preserved(
    result_df: DataFrame, input_df: DataFrame
) -> list:
    """Assert that the input schema and the conflicting columns' values are unchanged, and return the result rows."""
    assert result_df.dtypes == input_df.dtypes
    rows = result_df.collect()
    first_added_index = input_df.columns.index("row")
    assert all(set(row[first_added_index:]) == {"mine"} for row in rows)
    return rows


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
