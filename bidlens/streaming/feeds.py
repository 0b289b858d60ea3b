"""Streaming file sources. A feed is a directory that continuously receives a source table's rows as Parquet."""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bidlens.sources.files import Files
from bidlens.sources.parquet import read_parquet
from bidlens.sources.schemas import SCHEMAS
from bidlens.sources.scratch import new_scratch_path
from bidlens.sources.tables import resolve_table_path


def read_feed(
    spark: SparkSession, path: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a directory as a stream with the table's declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay(
    spark: SparkSession, data_dir: str, table: str, batches: int = 3
) -> DataFrame:
    """Replay a stored table unchanged in roughly ``batches`` micro-batches, to backfill a job from history.

    The file source reads whole files, so a table with too few files is first split into more.
    """
    path = resolve_table_path(data_dir, table)
    df = read_parquet(spark, path, SCHEMAS[table])
    num_files = len(df._jdf.inputFiles())
    if num_files < max(batches, 2):
        path = new_scratch_path(spark, f"replay-{table}")
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
            path
        )
        num_files = len(Files(spark, path).names(path))
    return read_feed(
        spark, path, table, files_per_batch=max(round(num_files / batches), 1)
    )


def deduplicate_stream(
    stream_df: DataFrame, key: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate a stream on ``key`` (all columns by default), no matter how late duplicates arrive.

    Streaming deduplication has no map-side aggregation, so a producer stuck in a retry loop would overload
    one task. Exact duplicates are therefore dropped within each Arrow batch before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.Table.from_batches([batch])
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(key or stream_df.columns)
    )
