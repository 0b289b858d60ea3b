"""Queries for accounts within a bid and customers across bids."""

from pyspark.sql import DataFrame, SparkSession

from bidlens.operators import accounts
from bidlens.reports import customers
from bidlens.sources.tables import read_parquet_tables


def _load_account_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.account_revenue(
        read_parquet_tables(spark, data_dir).shipper_services
    )


def account_list_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly list revenue per bid and account, with the account's rank within the bid."""
    return accounts.rank_accounts(_load_account_revenue(spark, data_dir))


def first_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five account rows, ordered by bid and then by descending revenue."""
    return accounts.first_accounts(_load_account_revenue(spark, data_dir))


def top_accounts_per_bid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest accounts per bid, with their share of the bid's list revenue."""
    return accounts.top_accounts(_load_account_revenue(spark, data_dir))


def lead_account_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bid's lead account by revenue and whether it differs from the default (lowest account number)."""
    return accounts.lead_candidates(_load_account_revenue(spark, data_dir))


def sales_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary sales region and district of every bid with shippers, including bids without a header."""
    return accounts.sales_territory(read_parquet_tables(spark, data_dir).shippers)


def shipper_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all shippers, ordered by bid ascending and account descending."""
    return accounts.sort_shippers(read_parquet_tables(spark, data_dir).shippers)


def account_bid_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's point-in-time bid history, as of each bid's initiation."""
    tables = read_parquet_tables(spark, data_dir)
    return customers.build_account_history(tables.bids, tables.shippers)


def frequent_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find broker-like accounts that appear in at least 0.1% of all shipper rows."""
    return customers.find_frequent_accounts(
        read_parquet_tables(spark, data_dir).shippers
    )


def customer_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group bids linked by shared accounts into customer families, so that related offers can be priced together."""
    return customers.find_customer_families(
        read_parquet_tables(spark, data_dir).shippers
    )


def rollout_spillover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bid's distance to the rollout group through shared accounts."""
    return customers.compute_rollout_distance(
        read_parquet_tables(spark, data_dir).shippers
    )
