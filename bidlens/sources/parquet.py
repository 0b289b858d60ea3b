"""Helpers for reading and writing Parquet."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from bidlens.scaling.joins import union_by_name
from bidlens.sources.files import Files
from bidlens.sources.schemas import resolve_schema, require_columns

# An out-of-range sentinel value for each data type, as a SQL literal.
_SENTINEL_DEFAULTS = {
    "string": "'\U0010ffff'",
    "int": f"{2**31 - 1}",
    "bigint": f"{2**63 - 1}L",
    "double": "1.7E308D",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-31 23:59:59.999998'",
}


def _find_suspect_files(
    spark: SparkSession, directory: str, schema: StructType
) -> Iterator[str]:
    """Find the files in a directory that may be missing a declared column, using a distributed scan.

    A missing column is read as its default, which is set here to an out-of-range sentinel. Filtering on
    sentinels reads only the footer of a valid file, because its statistics rule them out. Spark cannot
    push down predicates on ``timestamp_ntz``, so those columns are scanned separately.
    """
    partition_cols = spark.read.schema("_ int").parquet(directory).columns
    fields = [field for field in schema if field.name not in partition_cols]
    sentinels = {
        field.name: _SENTINEL_DEFAULTS[field.dataType.simpleString()]
        for field in fields
    }
    sentinel_fields = [
        StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": sentinels[f.name]})
        for f in fields
    ]
    df = spark.read.schema(StructType(sentinel_fields)).parquet(directory)

    ntz_cols = [
        name
        for name, dtype in df.dtypes
        if name in sentinels and dtype == "timestamp_ntz"
    ]
    col_groups = filter(
        None, [[name for name in sentinels if name not in ntz_cols], ntz_cols]
    )
    match_dfs = (
        df.where(" OR ".join(f"`{name}` = {sentinels[name]}" for name in cols))
        for cols in col_groups
    )
    paths_df = union_by_name(
        match_df.select("_metadata.file_path") for match_df in match_dfs
    ).distinct()
    return (row.file_path for row in paths_df.toLocalIterator())


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with a declared schema, failing fast on a missing path or a column missing from any file.

    Spark would otherwise fill the column with nulls. Optional columns absent from every file are omitted.
    """
    fs = Files(spark, path)
    if fs.is_file(path):
        schema = resolve_schema(fs.parquet_columns(fs.uri(path)), schema, path)
    else:
        schema = resolve_schema(
            spark.read.parquet(path, mergeSchema=True).columns, schema, path
        )
        for file_path in _find_suspect_files(spark, path, schema):
            require_columns(fs.parquet_columns(file_path), schema.names, file_path)
    df = spark.read.schema(schema).parquet(path)
    # Spark moves partition columns to the end.
    return df if df.columns == schema.names else df.select(schema.names)


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write compressed Parquet to a path that must not exist yet.

    Dictionary encoding is disabled for doubles: amounts and ratios have high cardinality, so it doubles
    the write time and saves no space.
    """
    encoding_options = {
        f"parquet.enable.dictionary#{name}": False
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    df.write.options(**encoding_options).parquet(
        path, partitionBy=partition_by, compression="zstd"
    )
