"""CSV readers for full table exports and the small lookup tables maintained manually by the pricing team."""

from collections import defaultdict
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from bidlens.session import run_concurrently
from bidlens.sources import schemas
from bidlens.sources.csv_records import read_csv_records
from bidlens.sources.files import Files
from bidlens.sources.tables import BidTables

# Spark writer options for RFC 4180: quotes are escaped by doubling, and backslashes and spaces are literal.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Default row limit for settings files, which are collected into driver memory.
MAX_SETTINGS_ROWS = 100_000


class TableSink(Protocol):
    """A destination that stores tables by name, such as a ``Warehouse`` or a ``Database``."""

    def replace_table(self, name: str, df: DataFrame) -> None:
        """Create the table, or replace it if it exists."""


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns in ``schema`` from a CSV, matching header names regardless of order or case."""
    return schemas.conform_to_schema(read_csv_records(spark, path), schema, path)


def find_exports(spark: SparkSession, directory: str) -> dict[str, str]:
    """Return the path of each ``*.csv`` in a directory, keyed by table name (the file name up to the first dot)."""
    exports = {}
    for file_name in Files(spark, directory).names(directory):
        if file_name.lower().endswith(".csv"):
            table_name = file_name.partition(".")[0]
            if table_name in exports:
                raise ValueError(
                    f"{directory} holds more than one export of the table {table_name}"
                )
            exports[table_name] = f"{directory}/{file_name}"
    return exports


def ingest_csv_dir(spark: SparkSession, directory: str, sink: TableSink) -> list[str]:
    """Load each CSV export in a directory into its own table and return the table names.

    Column types are inferred. To pass exports to the jobs with their declared schemas, use ``read_csv_tables``.
    """

    def load_table(table_name: str, path: str) -> None:
        sink.replace_table(table_name, read_csv_records(spark, path, infer_types=True))

    exports = find_exports(spark, directory)
    run_concurrently(
        spark,
        [partial(load_table, table_name, path) for table_name, path in exports.items()],
    )
    return list(exports)


def read_csv_tables(spark: SparkSession, directory: str) -> BidTables:
    """Read the source tables from a directory of CSV exports, using their declared schemas."""
    exports = find_exports(spark, directory)

    def read_table(name: str) -> DataFrame:
        if name not in exports:
            raise FileNotFoundError(f"{directory} holds no export of the table {name}")
        return read_csv(spark, exports[name], schemas.SCHEMAS[name])

    return BidTables(spark, read_table)


def read_product_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the service-code-to-product lookup. Reject codes with multiple products, as joins would duplicate lines."""
    lookup_df = read_csv(spark, path, schemas.SCHEMAS["service_products"]).distinct()
    key_cols = [name for name in lookup_df.columns if name != "product"]
    duplicate_key = (
        lookup_df.groupBy(key_cols).count().where("count > 1").select(key_cols).first()
    )
    if duplicate_key:
        raise ValueError(
            f"{path} gives more than one product for {duplicate_key.asDict()}"
        )
    return lookup_df


def read_incentive_caps(spark: SparkSession, path: str) -> DataFrame:
    """Read the maximum incentive per product and revenue band. The ``band_nr`` column is not required."""
    fields = [
        field for field in schemas.SCHEMAS["incentive_caps"] if field.name != "band_nr"
    ]
    return read_csv(spark, path, StructType(fields))


def _read_settings_rows(
    spark: SparkSession, path: str, schema: StructType, max_rows: int
) -> list[Row]:
    rows = read_csv(spark, path, schema).take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"{path} has more than {max_rows} rows; if it is a settings file, raise max_rows"
        )
    if any(value is None for row in rows for value in row):
        raise ValueError(f"{path} has an empty value")
    return rows


def read_rollout_digits(
    spark: SparkSession, path: str, max_rows: int = MAX_SETTINGS_ROWS
) -> tuple[int, ...]:
    """Read the enabled rollout digits from up to ``max_rows`` rows of ``digit`` and ``on``."""
    rows = _read_settings_rows(spark, path, schemas.ROLLOUT_SCHEMA, max_rows)
    return tuple(sorted({row.digit for row in rows if row.on}))


def read_surcharge_breaks(
    spark: SparkSession, path: str, max_rows: int = MAX_SETTINGS_ROWS
) -> dict[str, dict[float, float]]:
    """Read surcharge incentives per break from up to ``max_rows`` rows of ``type``, ``breaks`` and ``incentive``."""
    breaks_by_type = defaultdict(dict)
    for row in _read_settings_rows(
        spark, path, schemas.SURCHARGE_BREAKS_SCHEMA, max_rows
    ):
        breaks_by_type[row.type][row.breaks] = row.incentive
    return dict(breaks_by_type)


def read_feature_types(
    spark: SparkSession, path: str, max_rows: int = MAX_SETTINGS_ROWS
) -> dict[str, str]:
    """Read the model's declared type for each feature from up to ``max_rows`` rows of ``feature`` and ``type``."""
    return {
        row.feature: row.type
        for row in _read_settings_rows(
            spark, path, schemas.FEATURE_TYPES_SCHEMA, max_rows
        )
    }
