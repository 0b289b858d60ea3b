"""Static lookup tables for streaming joins, whose read cost scales with the micro-batch instead of the table."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, pmod

from bidlens.sources.parquet import write_parquet
from bidlens.sources.scratch import materialize, new_scratch_path

ROWS_PER_BUCKET = 200_000

_BUCKET = "lookup_bucket"


class BucketedLookup:
    """A copy of a table in the checkpoint directory, partitioned by the hash bucket of its join key."""

    def __init__(self, df: DataFrame, key: Sequence[str]):
        df = materialize(df, "lookup-rows")
        self._bucket = pmod(
            F.hash(*key), lit(max(math.ceil(df.count() / ROWS_PER_BUCKET), 1))
        )
        bucketed_df = df.withColumn(_BUCKET, self._bucket)
        path = new_scratch_path(df.sparkSession, "lookup")
        write_parquet(
            bucketed_df.hint("rebalance", _BUCKET), path, partition_by=_BUCKET
        )
        self._rows = df.sparkSession.read.schema(bucketed_df.schema).parquet(path)

    def around(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows in the buckets that a materialized batch's keys hash to. Other partitions are pruned."""
        bucket_ids = batch_df.agg(collect_set(self._bucket)).first()[0]
        return self._rows.where(
            f"{_BUCKET} IN ({', '.join(map(str, [-1, *bucket_ids]))})"
        ).drop(_BUCKET)
