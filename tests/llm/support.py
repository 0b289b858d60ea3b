"""DataFrame helpers and synthetic text generators for the corpus tests."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "!!!",
    "a",
    "  two  spaces ",
    "tab\there\r\n",
    "▁ é é 梦 🙂 ｆ \x00 ß İ",
]


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows)


def create_pages_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, "page_id long, url string, html string", rows)


def with_extra_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the given columns plus one with a dotted name, each containing its own name as a literal."""
    return df.select("*", *[lit(name).alias(name) for name in (*column_names, "a.b")])


def generate_words(seed: int, word_count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bdfgkmnpuv", k=rng.randint(3, 7)))
        for _ in range(word_count)
    ]


def generate_text(seed: int, word_count: int) -> str:
    return " ".join(generate_words(seed, word_count))


def shingles(text: str | None, width: int = 5) -> list[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    ]


def run_duckdb_query(sql: str, **tables: DataFrame) -> list[tuple]:
    """Run a DuckDB query against the given small DataFrames and return the result rows."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(sql).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
