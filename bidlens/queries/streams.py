"""Queries that backfill a streaming job from the stored tables in micro-batches and return its result."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bidlens.plans.transform import TRANSFORM_INPUTS
from bidlens.session import run_concurrently
from bidlens.sources.scratch import new_scratch_path
from bidlens.sources.tables import read_parquet_tables
from bidlens.streaming.feeds import replay
from bidlens.streaming.intake import BidReadiness, ProductRevenue
from bidlens.streaming.jobs import StreamJob
from bidlens.streaming.responses import (
    CeilingAlerts,
    CellPublisher,
    DailyMonitor,
    PricingSessions,
)


def _run_backfill(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Backfill a job with one state partition per core, since streaming cannot coalesce small partitions."""
    return job.catch_up(state_partitions=spark.sparkContext.defaultParallelism)


def stream_publish_incentives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the incentive cells incrementally as model responses arrive."""
    tables = read_parquet_tables(spark, data_dir)
    responses = replay(spark, data_dir, "model_responses")
    job_dir = new_scratch_path(spark, "cell-publisher")
    return _run_backfill(
        spark,
        CellPublisher(responses, tables.incentive_cells, tables.accessorials, job_dir),
    )


def stream_daily_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate response counts, gaps and incentive levels per day and mode, deduplicating resent responses."""
    responses = replay(spark, data_dir, "model_responses")
    return _run_backfill(
        spark, DailyMonitor(responses, new_scratch_path(spark, "daily-monitor"))
    )


def stream_ceiling_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each response whose recommendation exceeds its group's ceiling."""
    tables = read_parquet_tables(spark, data_dir)
    responses = replay(spark, data_dir, "model_responses")
    job_dir = new_scratch_path(spark, "ceiling-alerts")
    return _run_backfill(
        spark,
        CeilingAlerts(
            responses, tables.incentive_cells, tables.ceiling_services, job_dir
        ),
    )


def stream_pricing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each bid's scoring calls to measure repricing frequency and duration."""
    responses = replay(spark, data_dir, "model_responses")
    return _run_backfill(
        spark, PricingSessions(responses, new_scratch_path(spark, "pricing-sessions"))
    )


def stream_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update weekly volume and list revenue per bid and product as service groups arrive."""
    tables = read_parquet_tables(spark, data_dir)
    groups = replay(spark, data_dir, "service_groups")
    job_dir = new_scratch_path(spark, "product-revenue")
    return _run_backfill(
        spark, ProductRevenue(groups, tables.service_products, job_dir)
    )


def stream_bid_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track whether all transform inputs have arrived for each bid, and list any that are missing."""
    streams = run_concurrently(
        spark, [partial(replay, spark, data_dir, name) for name in TRANSFORM_INPUTS]
    )
    feeds = dict(zip(TRANSFORM_INPUTS, streams, strict=True))
    return _run_backfill(
        spark, BidReadiness(feeds, new_scratch_path(spark, "bid-readiness"))
    )
