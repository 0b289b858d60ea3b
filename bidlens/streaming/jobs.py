"""Base classes for streaming jobs, covering query startup and the directory for checkpoints and results."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bidlens.session import temporary_settings
from bidlens.sources.store import TableStore

STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count requires a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Writes a stream to a stored table. A job recreated with the same directory resumes from its checkpoint."""

    TABLE = "current"

    def __init__(self, stream_df: DataFrame, job_dir: str):
        self._spark = stream_df.sparkSession
        self._stream = stream_df
        self._checkpoint = f"{job_dir}/checkpoint"
        self.store = TableStore(self._spark, f"{job_dir}/table")

    def start(
        self, interval: str | None = "1 minute", state_partitions: int | None = None
    ) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``. If it is None, process all available data and stop.

        ``state_partitions`` defaults to the session's shuffle partitions and cannot change after the first run.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        partition_config = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        writer = (
            self._stream.writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, batch_id: self._apply(batch_df, f"batch {batch_id}")
            )
            .option("checkpointLocation", self._checkpoint)
            .trigger(**trigger)
        )
        with temporary_settings(
            self._spark, {**STATE_STORE_CONFIG, **partition_config}
        ):
            return writer.start()

    def catch_up(self, state_partitions: int | None = None) -> DataFrame:
        """Process all available data, stop, and return the result."""
        query = self.start(None, state_partitions)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def result(self) -> DataFrame:
        """Return the stored table as of the last completed micro-batch."""
        return self.store.read(self.TABLE)

    @abstractmethod
    def _apply(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch. Must be idempotent, since a restart may replay the batch with the same label."""


class UpsertJob(StreamJob):
    """Maintains a streaming aggregate in the store. Each micro-batch upserts the full totals of its changed keys."""

    def __init__(self, aggregate_df: DataFrame, job_dir: str, key: Sequence[str]):
        super().__init__(aggregate_df, job_dir)
        self._key = key

    def _apply(self, batch_df: DataFrame, label: str) -> None:
        self._on_change(self.store.upsert(self.TABLE, batch_df, self._key), label)

    def _on_change(self, changed_df: DataFrame, label: str) -> None:
        """Hook called with the rows that a micro-batch has just upserted."""
