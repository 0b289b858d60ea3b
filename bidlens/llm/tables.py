"""Shared DataFrame helpers for reading text, materializing intermediate tables and joining results to the input."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    to_json,
    xxhash64,
    zeroifnull,
)

from bidlens.scaling.joins import estimate_size_bytes
from bidlens.session import temporary_settings
from bidlens.sources.scratch import materialize

# Composite key, since ids may be null or non-unique. Rows that match on both columns are duplicates of one document.
DOCUMENT_KEY = ["doc_id", "text_hash"]

# Maximum in-memory size of a broadcast table, and the per-row overhead of its hash table.
MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_ENTRY = 64


def clean_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def document_key() -> dict[str, Column]:
    """Map each ``DOCUMENT_KEY`` column to its expression on a documents table."""
    return {"doc_id": col("doc_id"), "text_hash": xxhash64(clean_text())}


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns and the cleaned ``text``."""
    return docs.select(
        *[expr.alias(name) for name, expr in document_key().items()],
        clean_text().alias("text"),
    )


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column, *fields: str) -> DataFrame:
    """Add fields of a struct as columns, evaluating the struct once."""
    temp_name = temp_column_name()
    return (
        df.withColumn(temp_name, struct)
        .withColumns({field: col(temp_name)[field] for field in fields})
        .drop(temp_name)
    )


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint directory and clean up its upstream shuffle files."""
    with temporary_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df, purpose)


def hashed_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct rows with the smallest hashes. For unsampled rows, only the hash is shuffled."""
    row_hash = xxhash64(*df.columns)
    max_hash = (
        df.select(row_hash.alias("draw"))
        .distinct()
        .orderBy("draw")
        .limit(limit)
        .agg(F.max("draw"))
        .first()[0]
    )
    return df.where(row_hash <= lit(max_hash)).distinct()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if a materialized table is small when uncompressed, and a sort-merge join otherwise.

    Ids and line numbers can compress 100x, so file size alone is unreliable and row sizes are measured too.
    """
    size_bytes = zeroifnull(
        F.sum(octet_length(to_json(F.struct("*"))) + _BYTES_PER_ENTRY)
    )
    is_small = (
        estimate_size_bytes(df) <= MAX_BROADCAST_BYTES
        and df.agg(size_bytes).first()[0] <= MAX_BROADCAST_BYTES
    )
    return df.hint("broadcast" if is_small else "merge")


def join_findings(
    df: DataFrame, findings_df: DataFrame, key: dict[str, Column], how: str = "left"
) -> tuple[DataFrame, Column]:
    """Join the materialized ``findings_df`` to ``df`` as one struct column, and return the result and that column.

    ``key`` maps join key columns of ``findings_df`` to expressions on ``df``. A small findings table is broadcast
    to avoid shuffling the texts. A larger one uses a sort-merge join, where Spark can split skewed partitions.
    """
    temp_name = temp_column_name()
    findings_col = col(temp_name)
    struct_df = broadcast_if_small(findings_df).select(F.struct("*").alias(temp_name))
    return (
        df.join(
            struct_df,
            [expr.eqNullSafe(findings_col[column]) for column, expr in key.items()],
            how,
        ),
        findings_col,
    )
