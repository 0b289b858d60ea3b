"""Queries that extract the source tables and transform them into headers and lines."""

from pyspark.sql import DataFrame, SparkSession

from bidlens.functions.labels import is_open
from bidlens.operators import limits, lines, prices, zones
from bidlens.plans import features, transform
from bidlens.plans.etl import run_etl
from bidlens.plans.extract import Snapshot
from bidlens.rules import Rules
from bidlens.sources.csv_files import read_product_lookup
from bidlens.sources.schemas import STATUS
from bidlens.sources.scratch import new_scratch_path
from bidlens.sources.store import create_scratch_store
from bidlens.sources.tables import read_parquet_tables


def run_bid_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL through the transform stage, resume with features and write-back, and return output row counts."""
    output_dir = new_scratch_path(spark, "etl")
    run_etl(spark, data_dir, output_dir, stop_after="transform")
    return run_etl(spark, data_dir, output_dir).summary()


def extract_bid_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot all bids and return row counts per table and bid."""
    snapshot = Snapshot(spark, new_scratch_path(spark, "snapshot"))
    snapshot.save(read_parquet_tables(spark, data_dir))
    return snapshot.contents()


def extract_requested_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot only the open proposals and report how many were found in each table."""
    tables = read_parquet_tables(spark, data_dir)
    proposals = tables.bids.where(is_open(STATUS))
    snapshot = Snapshot(spark, new_scratch_path(spark, "snapshot"))
    snapshot.save(tables, proposals)
    return snapshot.coverage(proposals)


def extract_zone_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone and weight distribution, excluding subtotal rows, with weights in pounds."""
    return zones.filter_zone_rows(read_parquet_tables(spark, data_dir).zone_weights)


def ceiling_incentives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored incentives and service codes of groups that have a ceiling."""
    tables = read_parquet_tables(spark, data_dir)
    return limits.ceiling_incentives(
        tables.incentive_cells, tables.ceiling_services, tables.service_groups
    )


def latest_target_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's latest target prices and whether they are also the latest in the bid and the portfolio."""
    return prices.compare_factor_scopes(
        read_parquet_tables(spark, data_dir).target_prices
    )


def top_price_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target price rows with each bid's highest (latest) price factor, before aggregation."""
    return prices.filter_to_max_factor(
        read_parquet_tables(spark, data_dir).target_prices
    )


def collapse_target_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective target prices used to build features, one row per group."""
    return prices.get_effective_prices(
        read_parquet_tables(spark, data_dir).target_prices
    )


def prior_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's account row count and its gross and net revenue over the full prior period."""
    return lines.aggregate_prior_revenue(
        read_parquet_tables(spark, data_dir).shipper_services
    )


def transform_bid_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the header table: status, dates, category, primary region and district, and lead account."""
    headers = transform.build_headers(read_parquet_tables(spark, data_dir))
    return create_scratch_store(spark, "transformed").save(transform.HEADERS, headers)


def transform_service_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the line table: volumes, prices, guidance, prior revenue, competitor and billing tier."""
    service_lines = transform.build_lines(read_parquet_tables(spark, data_dir))
    return create_scratch_store(spark, "transformed").save(
        transform.LINES, service_lines
    )


def service_lines_single_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the line table with one row per service group to avoid double-counting groups with multiple accounts."""
    return transform.build_lines(
        read_parquet_tables(spark, data_dir), Rules(line_per_account=False)
    )


def prepare_bid_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headers with dates parsed, stale proposals expired, and outcomes and reasons labelled."""
    return features.build_prepared_headers(read_parquet_tables(spark, data_dir))


def prepare_service_lines(
    spark: SparkSession, data_dir: str, *, lookup_csv: str | None = None
) -> DataFrame:
    """Classify lines by product and drop unreliable products.

    Uses the product lookup from ``lookup_csv`` if given, otherwise the one in ``data_dir``.
    """
    tables = read_parquet_tables(spark, data_dir)
    lookup = (
        read_product_lookup(spark, lookup_csv)
        if lookup_csv
        else tables.service_products
    )
    return lines.prepare_lines(transform.build_lines(tables), lookup)
