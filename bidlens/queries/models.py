"""Queries that train and apply models on the bid portfolio."""

from pyspark.sql import DataFrame, SparkSession

from bidlens.models import imitation, pricing, similarity, winning
from bidlens.operators.recommendations import build_recommendations
from bidlens.plans.features import build_bid_features, build_master
from bidlens.plans.publish import CELLS
from bidlens.plans.reprice import reprice_and_publish
from bidlens.sources.scratch import new_scratch_path
from bidlens.sources.store import create_scratch_store
from bidlens.sources.tables import read_parquet_tables


def win_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a win probability model on bids with known outcomes, and score every bid."""
    tables = read_parquet_tables(spark, data_dir)
    model_dir = new_scratch_path(spark, "win-model")
    bid_features = build_bid_features(tables)
    return winning.fit_predict_win_probability(
        bid_features, tables.service_groups, tables.target_prices, model_dir
    )


def incentive_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a surrogate of the external model on group prices, and predict the incentive for every group."""
    tables = read_parquet_tables(spark, data_dir)
    recommendations = build_recommendations(tables.model_responses, tables.accessorials)
    model_dir = new_scratch_path(spark, "incentive-model")
    return imitation.fit_predict_incentives(
        tables.service_groups, tables.target_prices, recommendations, model_dir
    )


def similar_won_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five won bids most similar to each open proposal by product mix and size."""
    tables = read_parquet_tables(spark, data_dir)
    return similarity.find_comparable_wins(
        tables.bids, tables.service_groups, tables.service_products
    )


def bid_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster bids into eight segments by product mix."""
    tables = read_parquet_tables(spark, data_dir)
    store = create_scratch_store(spark, "segments")
    return similarity.segment_bids(
        tables.service_groups, tables.service_products, store
    )


def optimal_incentives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the incentive and target range that maximise expected profit for each bid product, subject to its cap."""
    tables = read_parquet_tables(spark, data_dir)
    model_dir = new_scratch_path(spark, "pricing-model")
    demand_curves = pricing.fit_demand_curves(
        build_master(tables, with_zones=True), tables, model_dir
    )
    return pricing.optimise_incentives(demand_curves, tables.incentive_caps)


def reprice_and_publish_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run extraction, feature engineering, training and pricing, and return the cell table with updated prices."""
    tables = read_parquet_tables(spark, data_dir)
    return reprice_and_publish(tables, new_scratch_path(spark, "reprice")).read(CELLS)
