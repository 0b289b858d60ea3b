"""Streaming jobs that process bid rows as they arrive in the source tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    current_timestamp,
    first,
    isnull,
    when,
)

from bidlens.operators.catalog import group_list_revenue, get_modelled_groups
from bidlens.scaling.joins import union_by_name
from bidlens.sources.schemas import BID
from bidlens.sources.store import TableStore
from bidlens.streaming.feeds import deduplicate_stream
from bidlens.streaming.jobs import UpsertJob


class ProductRevenue(UpsertJob):
    """Maintains weekly volume and list revenue per bid and product. Duplicate rows are counted once."""

    def __init__(self, groups_df: DataFrame, lookup_df: DataFrame, job_dir: str):
        key = [BID, "product"]
        # The state store compares rows bytewise; adding 0.0 normalizes -0.0 to 0.0.
        normalized_cols = {
            name: col(name) + 0.0
            for name, dtype in groups_df.dtypes
            if dtype == "double"
        }
        totals_df = (
            deduplicate_stream(
                get_modelled_groups(groups_df.withColumns(normalized_cols), lookup_df)
            )
            .groupBy(key)
            .agg(
                count("*").alias("line_count"),
                F.sum("bid_own_pjt_wvl_qy").alias("volume"),
                F.sum(group_list_revenue()).alias("list_rev"),
            )
        )
        super().__init__(totals_df, job_dir, key)


class BidReadiness(UpsertJob):
    """Consumes several named feeds and marks a bid ready once it has rows in all of them.

    The state records the timestamp of the micro-batch in which a bid first appeared in each feed. Batch
    timestamps are stable across restarts, so the state alone identifies the batch that completes a bid,
    and the job never has to read the ready list.
    """

    def __init__(self, feeds: Mapping[str, DataFrame], job_dir: str):
        batch_ts = current_timestamp()
        arrivals_df = union_by_name(
            df.select(BID, batch_ts.alias(name)) for name, df in feeds.items()
        )
        first_seen_cols = [first(name, ignorenulls=True).alias(name) for name in feeds]
        missing_sources = concat_ws(",", *[when(isnull(name), name) for name in feeds])
        status_df = (
            arrivals_df.groupBy(BID)
            .agg(count("*").alias("row_count"), *first_seen_cols)
            .withColumns(
                {"missing_sources": missing_sources, "is_ready": missing_sources == ""}
            )
            .withColumn(
                "became_ready", col("is_ready") & batch_ts.isin(*map(col, feeds))
            )
            .drop(*feeds)
        )
        super().__init__(status_df, job_dir, [BID])
        self._ready = TableStore(self._spark, f"{job_dir}/ready")

    def result(self) -> DataFrame:
        """Return each bid's running row count, missing feeds and readiness flag."""
        return super().result().drop("became_ready")

    def ready_list(self) -> DataFrame:
        """Return the bids that are ready for pricing. Each is appended once, by the batch that completes it."""
        return self._ready.read(self.TABLE)

    def _on_change(self, changed_df: DataFrame, label: str) -> None:
        self._ready.append_once(
            self.TABLE, changed_df.where("became_ready").select(BID), label
        )
