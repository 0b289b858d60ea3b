"""Streaming jobs over the pricing model's responses."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lag,
    lit,
    when,
    window,
)

from bidlens.operators import recommendations as recs
from bidlens.operators.limits import compute_group_ceilings
from bidlens.plans.publish import CELLS
from bidlens.rules import PROPOSED_CELL, ROLLOUT_DIGITS
from bidlens.scaling.joins import join_skewed
from bidlens.sources.lookups import BucketedLookup
from bidlens.sources.schemas import BID, GROUP_KEY
from bidlens.sources.scratch import materialize
from bidlens.sources.store import TableStore
from bidlens.streaming.feeds import deduplicate_stream
from bidlens.streaming.jobs import StreamJob, UpsertJob

# Redelivered responses are exact duplicates, so the ID is enough to deduplicate them.
RESPONSE_KEY = ["response_id"]


class CellPublisher(UpsertJob):
    """Keeps a stored copy of the cell table up to date. ``cells_df`` seeds it on the first run.

    The state holds each group's most recently scored response, so a late-arriving older one has no effect.
    Each micro-batch finds its cells in a bucketed lookup and upserts only those, without scanning the stored table.
    """

    def __init__(
        self,
        responses_df: DataFrame,
        cells_df: DataFrame,
        accessorials: DataFrame,
        job_dir: str,
        digits: tuple[int, ...] = ROLLOUT_DIGITS,
    ):
        super().__init__(
            recs.get_latest_responses(recs.filter_rollout_bids(responses_df, digits)),
            job_dir,
            GROUP_KEY,
        )
        self.cell_store = TableStore(self._spark, f"{job_dir}/cells")
        if self.cell_store.head() is None:
            self.cell_store.replace({CELLS: cells_df})
        proposed_df = recs.filter_rollout_bids(self.result(), digits).where(
            col(recs.CELL_TYPE) == PROPOSED_CELL
        )
        service_cells_df = join_skewed(
            proposed_df.select(recs.CELL_KEY),
            recs.get_surcharge_groups(accessorials),
            GROUP_KEY,
            "left_anti",
        )
        self._open_cells = BucketedLookup(service_cells_df, GROUP_KEY)

    def result(self) -> DataFrame:
        """Return the stored cell table."""
        return self.cell_store.read(CELLS)

    def _on_change(self, changed_df: DataFrame, label: str) -> None:
        self.cell_store.upsert(
            CELLS,
            recs.get_cell_updates(self._open_cells.around(changed_df), changed_df),
            recs.CELL_KEY,
        )


class DailyMonitor(UpsertJob):
    """Maintains total and incomplete response counts and incentive statistics per scoring date and product mode."""

    def __init__(self, responses_df: DataFrame, job_dir: str):
        key = ["scored_on", "product_mode"]
        is_incomplete = expr(
            " OR ".join(f"{name} IS NULL" for name in recs.CELL_VALUES)
        )
        metrics_df = (
            deduplicate_stream(
                responses_df.select(
                    *RESPONSE_KEY, "scored_at", "product_mode", *recs.CELL_VALUES
                ),
                RESPONSE_KEY,
            )
            .withColumn("scored_on", col("scored_at").cast("date"))
            .groupBy(key)
            .agg(
                count("*").alias("answers"),
                count_if(is_incomplete).alias("incomplete"),
                avg("incentive_freight").alias("mean_incentive"),
                F.min("incentive_freight").alias("min_incentive"),
                F.max("incentive_freight").alias("max_incentive"),
            )
        )
        super().__init__(metrics_df, job_dir, key)


class CeilingAlerts(StreamJob):
    """Appends one alert for each product response whose incentive exceeds its group's ceiling.

    Ceilings are loaded once, when the job is created. Responses are deduplicated in the state store and
    each micro-batch is committed exactly once, so the job never has to check the stored alerts.
    """

    def __init__(
        self,
        responses_df: DataFrame,
        cells_df: DataFrame,
        ceilings_df: DataFrame,
        job_dir: str,
    ):
        _, product_responses_df = recs.split_responses(responses_df)
        product_responses_df = product_responses_df.select(
            *RESPONSE_KEY, *GROUP_KEY, "scored_at", "incentive_freight"
        )
        super().__init__(
            deduplicate_stream(product_responses_df, RESPONSE_KEY), job_dir
        )
        self._ceilings = BucketedLookup(
            compute_group_ceilings(cells_df, ceilings_df), GROUP_KEY
        )

    def _apply(self, batch_df: DataFrame, label: str) -> None:
        responses_df = materialize(batch_df, "answers")
        joined_df = join_skewed(
            responses_df, self._ceilings.around(responses_df), GROUP_KEY, "inner"
        )
        self.store.append_once(
            self.TABLE, joined_df.where("incentive_freight > ceiling_incentive"), label
        )


class PricingSessions(UpsertJob):
    """Sessionizes each bid's responses. A session ends after more than ``gap`` of inactivity.

    A late response can merge two sessions, so sessions are computed on read. The stream only aggregates
    per bid and tumbling window of length ``gap``, which is too short to span two sessions. This also
    spreads a hot bid across many tasks.
    """

    def __init__(
        self,
        responses_df: DataFrame,
        job_dir: str,
        gap: timedelta = timedelta(minutes=30),
    ):
        self._gap = gap
        time_window = window(
            "scored_at", f"{gap // timedelta(microseconds=1)} microseconds"
        )
        windowed_df = (
            deduplicate_stream(
                responses_df.select(
                    *RESPONSE_KEY, BID, "scored_at", "incentive_freight"
                ),
                RESPONSE_KEY,
            )
            .groupBy(BID, time_window["start"].alias("slot"))
            .agg(
                F.min("scored_at").alias("first_at"),
                F.max("scored_at").alias("last_at"),
                count("*").alias("answers"),
                F.max("incentive_freight").alias("max_incentive"),
            )
        )
        super().__init__(windowed_df, job_dir, [BID, "slot"])

    def result(self) -> DataFrame:
        """Return one row per session, including open sessions.

        A bid has at most one row per time slot, so elapsed time bounds the size of its window partition.
        """
        bid_window = Window.partitionBy(BID).orderBy("slot")
        idle_time = col("first_at") - lag("last_at").over(bid_window)
        session_start = when(
            idle_time.isNull() | (idle_time > lit(self._gap)), col("first_at")
        )
        return (
            super()
            .result()
            .withColumn("opening", session_start)
            .withColumn("started_at", F.max("opening").over(bid_window))
            .groupBy(BID, "started_at")
            .agg(
                F.max("last_at").alias("ended_at"),
                F.sum("answers").alias("answers"),
                F.max("max_incentive").alias("max_incentive"),
            )
        )
