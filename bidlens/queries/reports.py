"""Reporting queries for portfolio outcomes, markets and discounts."""

from pyspark.sql import DataFrame, SparkSession

from bidlens.operators.products import incentive_ratios
from bidlens.operators.recommendations import build_recommendations
from bidlens.plans.features import build_product_totals, build_prepared_headers
from bidlens.reports import discounts, market, outcomes
from bidlens.sources.tables import read_parquet_tables


def portfolio_proposal_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute proposal age as of the portfolio's latest status date, treating those over 90 days as lost."""
    return outcomes.compute_proposal_aging(read_parquet_tables(spark, data_dir).bids)


def win_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count won, lost and stale bids by category, region and district, with subtotals."""
    return outcomes.compute_win_rates(
        build_prepared_headers(read_parquet_tables(spark, data_dir))
    )


def win_rate_by_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win rate by target price relative to the competitor's estimated price."""
    tables = read_parquet_tables(spark, data_dir)
    return outcomes.compute_win_rate_by_price_index(
        tables.bids, tables.service_groups, tables.target_prices
    )


def rollout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rollout and control group win rates per customer category, with a z-score."""
    return outcomes.compute_rollout_lift(read_parquet_tables(spark, data_dir).bids)


def top_open_bids_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest open, unexpired proposals in each sales district."""
    tables = read_parquet_tables(spark, data_dir)
    return outcomes.get_largest_open_bids(
        build_prepared_headers(tables), tables.service_groups
    )


def competitor_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of list revenue contested by each competing carrier, by region and product."""
    tables = read_parquet_tables(spark, data_dir)
    return market.compute_competitor_shares(
        tables.service_groups, tables.shippers, tables.service_products
    )


def monthly_product_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute offered and won list revenue per product and month, with trailing and prior-year values."""
    tables = read_parquet_tables(spark, data_dir)
    return market.compute_monthly_trend(
        tables.bids, tables.service_groups, tables.service_products
    )


def approx_accounts_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts offered each product, per year and across all years."""
    tables = read_parquet_tables(spark, data_dir)
    return market.estimate_accounts_per_product(
        tables.bids,
        tables.service_groups,
        tables.shipper_services,
        tables.service_products,
    )


def approx_competitor_discount_quantiles(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Estimate competitor discount percentiles per product from keyed-in prices."""
    tables = read_parquet_tables(spark, data_dir)
    return market.estimate_competitor_discount_percentiles(
        tables.service_groups, tables.service_products
    )


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute parcel weight percentiles per delivery zone, weighted by piece count."""
    return market.compute_weight_percentiles(
        read_parquet_tables(spark, data_dir).zone_weights
    )


def margin_at_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bid's weekly revenue and costs at target prices, and count lines with a low target below cost."""
    tables = read_parquet_tables(spark, data_dir)
    return discounts.margin_at_target(tables.service_groups, tables.target_prices)


def publish_revenue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekly net revenue impact of publishing recommendations, for rollout and control groups."""
    tables = read_parquet_tables(spark, data_dir)
    recommendations = build_recommendations(tables.model_responses, tables.accessorials)
    return discounts.estimate_publishing_impact(
        tables.service_groups,
        tables.incentive_cells,
        recommendations,
        tables.service_products,
    )


def peer_discount_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each bid product's maximum target discount against its peers, flagging those above the peer p90."""
    tables = read_parquet_tables(spark, data_dir)
    return discounts.benchmark_against_peers(
        incentive_ratios(build_product_totals(tables)), tables.bids
    )


def review_incentive_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each band of the incentive cap table against won bids and propose a new cap."""
    tables = read_parquet_tables(spark, data_dir)
    return discounts.review_caps(
        incentive_ratios(build_product_totals(tables)),
        tables.bids,
        tables.incentive_caps,
    )


def discount_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of target discount on log revenue for each product."""
    return discounts.fit_discount_curves(
        incentive_ratios(build_product_totals(read_parquet_tables(spark, data_dir)))
    )
