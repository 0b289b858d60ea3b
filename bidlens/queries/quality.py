"""Data quality queries for the source tables and features."""

from pyspark.sql import DataFrame, SparkSession

from bidlens.plans.extract import extracted_tables
from bidlens.plans.features import build_product_features, build_product_lines
from bidlens.plans.transform import write_validation
from bidlens.quality import completeness, features, keys, prices
from bidlens.sources.store import create_scratch_store
from bidlens.sources.tables import read_parquet_tables


def validate_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write extracted row counts per bid and table, and report bids with missing transform inputs."""
    return write_validation(
        extracted_tables(read_parquet_tables(spark, data_dir)),
        create_scratch_store(spark, "validation"),
    )


def bid_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the reason, if any, that each bid's model input is missing or incomplete."""
    return completeness.bid_attrition(read_parquet_tables(spark, data_dir))


def unmapped_service_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return service codes missing from the product lookup, with their revenue and a suggested product."""
    tables = read_parquet_tables(spark, data_dir)
    return completeness.unmapped_codes(tables.service_groups, tables.service_products)


def volume_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each group's weekly volume against its account and zone totals."""
    tables = read_parquet_tables(spark, data_dir)
    return completeness.reconcile_volumes(
        tables.service_groups, tables.shipper_services, tables.zone_weights
    )


def orphan_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source rows that reference a missing bid, service group or account."""
    return keys.count_orphan_rows(read_parquet_tables(spark, data_dir))


def repeated_keys_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each source table against its expected grain, distinguishing exact duplicates from conflicting rows."""
    return keys.report_duplicate_keys(read_parquet_tables(spark, data_dir))


def quarantine_target_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and quarantined target prices, and return the quarantined rows with their rejection reasons."""
    store = create_scratch_store(spark, "guidance")
    prices.quarantine_invalid_prices(
        read_parquet_tables(spark, data_dir).target_prices, store
    )
    return store.read(prices.REJECTED)


def keyed_price_reality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each keyed competitor price implies a discount within 20 percentage points of the estimate."""
    tables = read_parquet_tables(spark, data_dir)
    return prices.check_keyed_prices(tables.service_groups, tables.target_prices)


def product_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts and summary statistics for every numeric product feature, per product."""
    return features.profile_features(
        build_product_features(read_parquet_tables(spark, data_dir))
    )


def tier_fan_out_overstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each product's revenue overstatement caused by duplicating a service group per account row."""
    return features.measure_fan_out_overstatement(
        build_product_lines(
            read_parquet_tables(spark, data_dir), guidance=False, tiers=False
        )
    )
