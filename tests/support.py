"""Helpers for building small tables and comparing results."""

import io
import math
import re
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timedelta

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bidlens.sources.schemas import SCHEMAS
from bidlens.sources.tables import BidTables

DUCKDB_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[dict | Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    assert all(set(record) <= set(schema.names) for record in records)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict | Sequence]) -> DataFrame:
    """Create a DataFrame with the declared schema of the named source table."""
    return create_df(spark, SCHEMAS[name], rows)


def create_bid_tables(
    spark: SparkSession, **tables: Iterable[dict | Sequence]
) -> BidTables:
    """Create all source tables from the given rows. Omitted tables are empty."""
    return BidTables(spark, lambda name: table(spark, name, tables.get(name, [])))


def make_response(
    response_id: int,
    incentive: float | None,
    bid: str = "B1",
    group: str | None = "001",
    minute: int = 0,
) -> dict:
    """Build a pricing model response scored `minute` minutes after 2024-01-01 00:00."""
    return {
        "response_id": response_id,
        "nvp_bid_nr": bid,
        "svc_grp_nr": group,
        "incentive_freight": incentive,
        "target_low": 0.0,
        "target_high": 1.0,
        "scored_at": datetime(2024, 1, 1) + timedelta(minutes=minute),
    }


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rsplit("== Initial Plan ==", 1)[0]
    )


def estimate_shuffled_rows(df: DataFrame) -> float:
    """Run a query and return the approximate total row count of its shuffle stages."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return sum(
        map(
            float,
            re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan.getvalue()),
        )
    )


def create_duckdb_session(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each source table in `data_dir`."""
    conn = duckdb.connect()
    for name in SCHEMAS:
        conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return conn


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first so that floating-point error cannot misalign two results."""
    exact_values = [
        (position, str(value))
        for position, value in enumerate(row)
        if not isinstance(value, float)
    ]
    return exact_values, [
        float(f"{round(value, 8):.8g}") for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that two results contain the same rows, including duplicates, ignoring order."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a SQL query run in DuckDB."""
    with create_duckdb_session(data_dir) as conn:
        expected = conn.sql(sql)
        expected_types = [
            DUCKDB_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
        assert_rows_equal(df, expected.fetchall())
