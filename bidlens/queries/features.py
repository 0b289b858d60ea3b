"""Queries for the full pricing model input and its individual feature groups."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bidlens.operators import bids, master, products, totals, zones
from bidlens.plans import features
from bidlens.quality.features import measure_drift
from bidlens.rules import Rules
from bidlens.sources.schemas import BID_NUMBER, PRODUCT_KEY
from bidlens.sources.store import create_scratch_store
from bidlens.sources.tables import read_parquet_tables

_BID_OVERVIEW_COLUMNS = (
    "bid_list_rev_wkly",
    "bid_prior_incentive",
    "bid_product_concentration",
    "bid_major_competitor",
    "bid_request_reason_descr",
)

# Exported columns that are cast, added or undeclared, plus a few measures for context.
_EXPORT_OVERVIEW_COLUMNS = (
    "bidnumber",
    "product",
    "list_rev_wkly",
    "prior_incentive",
    "comp_fedex",
    "comp_3rdparty",
    "comp_ae_keyed_flag",
    "density_sum",
    "true_density",
    "billing_tier",
    "bidnumberproduct",
    "44_pct",
    "45_pct",
    "off_net_rev_wkly",
    "overall_incentive",
    "incentive_freight",
    "act_rev_wkly",
    "act_vol_wkly",
    "bid_list_rev_wkly",
    "bid_dom_gnd_centric_flag",
    "bid_dom_air_centric_flag",
    "bid_dom_gnd_resi_usps_centric_flag",
    "bid_imp_exp_centric_flag",
    "bid_comp_fedex",
    "bid_comp_3rdparty",
    "bid_statusdate",
    "bid_proposeddate",
    "bid_initiationdate",
    "bid_region",
    "bid_district",
    "bid_proposed_lag",
    "bid_proposalbid_flag",
    "bid_month_of_bid",
    "47_pct",
    "48_pct",
    "bid_crossware_flag",
    "bid_pld_flag",
)


# Columns affected by portfolio scope, plus others for context.
_PORTFOLIO_OVERVIEW_COLUMNS = """
    bidnumber product list_rev_wkly list_rev_freight_wkly marginal_cost_wkly total_volume_wkly comp_net_rev_wkly
    target_high_rev_wkly target_low_rev_wkly comp_keyed_rev_wkly comp_est_rev_wkly targethigh_inc targetlow_inc
    target_high_incentive prior_incentive pct_new_vol pct_rev_freight pct_rev_freight_centered comp_incentive
    major_competitor true_density billing_tier pct_product_rev mode_weight product_mode bid_list_rev_wkly
    bid_comp_net_rev_wkly bid_target_high_rev_wkly bid_target_low_rev_wkly bid_comp_est_rev_wkly bid_prior_incentive
    bid_product_concentration bid_major_competitor bid_comp_rev_keyed_flag bid_comp_rev_keyed_higher_flag
    bid_comp_rev_keyed_lower_flag bid_status bid_statusdate bid_proposeddate bid_region bid_leadaccount
    bid_proposed_lag bid_status_updated bid_win_flag bid_win_flag_updated bid_request_reason_descr bid_wks_since_init
""".split()


def select_master_overview(master_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the product columns, the main bid columns and ``extra_cols`` from a master table."""
    return master_df.select(
        *products.PRODUCT_COLUMNS,
        "0_0_5_lbs_pct",
        "2_pct",
        *master.PRODUCT_PLACEHOLDERS,
        *_BID_OVERVIEW_COLUMNS,
        *master.BID_PLACEHOLDERS,
        *extra_cols,
    )


def master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 126-column model input, one row per bid and product, and return its overview columns."""
    tables = read_parquet_tables(spark, data_dir)
    store = create_scratch_store(spark, "master")
    return select_master_overview(features.write_master(tables, store))


def master_table_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model input with computed weight and zone shares, and return them with a few overview columns."""
    tables = read_parquet_tables(spark, data_dir)
    store = create_scratch_store(spark, "master")
    return features.write_master(tables, store, with_zones=True).select(
        *PRODUCT_KEY,
        "list_rev_wkly",
        "total_volume_wkly",
        "prior_incentive",
        *zones.SHARE_COLUMNS,
        *_BID_OVERVIEW_COLUMNS,
    )


def export_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the master table cast to the model's schema, and return the columns where the two schemas differ."""
    tables = read_parquet_tables(spark, data_dir)
    store = create_scratch_store(spark, "model-input")
    model_input = features.write_master(
        tables, store, feature_types=master.MODEL_FEATURE_TYPES
    )
    return model_input.select(*_EXPORT_OVERVIEW_COLUMNS)


def master_table_single_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model input, counting each group once and using the highest-revenue account as the lead."""
    tables = read_parquet_tables(spark, data_dir)
    store = create_scratch_store(spark, "master")
    rules = Rules(line_per_account=False, lead_account_by="revenue")
    return select_master_overview(
        features.write_master(tables, store, rules), "bid_leadaccount"
    )


def master_table_portfolio_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model input using the latest price factor, status date and mean freight share across all bids."""
    tables = read_parquet_tables(spark, data_dir)
    store = create_scratch_store(spark, "master")
    return features.write_master(tables, store, Rules(scope="portfolio")).select(
        _PORTFOLIO_OVERVIEW_COLUMNS
    )


def feature_drift(
    spark: SparkSession, data_dir: str, *, recent_from: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Measure numeric feature drift between recently initiated bids and earlier bids, per product."""
    master_df = features.build_master(
        read_parquet_tables(spark, data_dir), with_zones=True
    )
    return measure_drift(master_df, "bid_initiationdate", recent_from)


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 39 product-level columns for every bid and product."""
    return features.build_product_features(read_parquet_tables(spark, data_dir))


def _load_product_totals(
    spark: SparkSession, data_dir: str, *, guidance: bool = True
) -> DataFrame:
    return features.build_product_totals(
        read_parquet_tables(spark, data_dir), guidance=guidance
    )


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly revenue, cost, volume, target and competitor totals per bid and product."""
    return _load_product_totals(spark, data_dir).select(*PRODUCT_KEY, *totals.MEASURES)


def product_incentive_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute target and prior incentives, new-volume share, and cost and freight ratios per bid and product."""
    ratios = products.incentive_ratios(
        totals.with_bid_sums(_load_product_totals(spark, data_dir))
    )
    return products.center_freight_share(ratios).select(
        *PRODUCT_KEY, *products.RATIO_COLUMNS
    )


def product_competitor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the major competitor, main competitor share and competitor discount per bid and product."""
    profile = products.competitor_features(_load_product_totals(spark, data_dir))
    return profile.select(*PRODUCT_KEY, *products.COMPETITOR_COLUMNS)


def product_density_and_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue-weighted package density and most frequent billing tier per bid and product."""
    lines = features.build_product_lines(
        read_parquet_tables(spark, data_dir), guidance=False
    )
    density_df = products.weighted_density(totals.aggregate_product_totals(lines))
    return density_df.select(*PRODUCT_KEY, *products.DENSITY_COLUMNS)


def product_mode_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's mode, its bid's revenue per mode, and its share of bid and mode revenue."""
    totals_df = totals.with_bid_sums(
        _load_product_totals(spark, data_dir, guidance=False)
    )
    return products.mode_shares(totals_df).select(*PRODUCT_KEY, *products.MODE_COLUMNS)


def portfolio_freight_centering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the freight share per bid and product, centred on the portfolio mean instead of the bid mean."""
    ratios = products.incentive_ratios(
        _load_product_totals(spark, data_dir, guidance=False)
    )
    return products.center_freight_share(
        ratios.select(*PRODUCT_KEY, "pct_rev_freight"), scope="portfolio"
    )


def zone_weight_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of pieces in each of 16 weight bands and 10 zones, per bid and product."""
    tables = read_parquet_tables(spark, data_dir)
    return zones.compute_zone_weight_profile(
        tables.zone_weights, tables.service_groups, tables.service_products
    )


def impute_zone_weight_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weight and zone shares per bid and product, imputing missing values with the portfolio means."""
    tables = read_parquet_tables(spark, data_dir)
    return zones.impute_column_means(
        zones.compute_zone_weight_profile(
            tables.zone_weights,
            tables.service_groups,
            tables.service_products,
            keep_empty=True,
        )
    )


def bid_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and all 53 bid-level columns for every bid with at least one product."""
    return features.build_bid_features(read_parquet_tables(spark, data_dir))


def _strip_bid_prefix(df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    return df.selectExpr(
        BID_NUMBER, *[f"{totals.BID_PREFIX}{name} AS {name}" for name in feature_names]
    )


def bid_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bid's totals, ratios, and new-volume and size categories."""
    totals_df = totals.aggregate_bid_totals(_load_product_totals(spark, data_dir))
    return _strip_bid_prefix(bids.size_and_growth(totals_df), bids.TOTAL_FEATURES)


def bid_mode_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bid's revenue mix by mode, its concentration, and whether a single mode dominates."""
    totals_df = totals.aggregate_bid_totals(
        _load_product_totals(spark, data_dir, guidance=False)
    )
    return _strip_bid_prefix(bids.mode_mix(totals_df), bids.MIX_FEATURES)


def bid_competitor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bid's major competitor and flags for keyed competitor prices that deviate from the estimate."""
    totals_df = totals.aggregate_bid_totals(_load_product_totals(spark, data_dir))
    return _strip_bid_prefix(
        bids.competitor_profile(totals_df), bids.COMPETITOR_FEATURES
    )


def impute_bid_prior_incentive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bid's prior incentive, imputing missing values with 0 for conversion bids."""
    features_df = features.build_bid_features(read_parquet_tables(spark, data_dir))
    imputed_df = master.impute_prior_incentive(
        features_df.withColumn("recorded", features_df.bid_prior_incentive), level="bid"
    )
    return imputed_df.selectExpr(
        BID_NUMBER,
        "bid_request_reason_descr",
        "bid_prior_incentive",
        "bid_prior_incentive IS DISTINCT FROM recorded AS was_imputed",
    )
