"""Queries for model recommendations, incentive caps and write-back."""

from pyspark.sql import DataFrame, SparkSession

from bidlens.operators import limits, products
from bidlens.operators import recommendations as recs
from bidlens.operators.budget import allocate_discount_budget
from bidlens.operators.totals import LIST_REVENUE
from bidlens.plans import publish
from bidlens.plans.features import build_product_totals
from bidlens.quality import writeback
from bidlens.rules import ROLLOUT_DIGITS
from bidlens.sources.csv_files import read_rollout_digits
from bidlens.sources.schemas import PRODUCT_KEY
from bidlens.sources.store import create_scratch_store
from bidlens.sources.tables import read_parquet_tables


def publish_incentives(
    spark: SparkSession, data_dir: str, *, rollout_csv: str | None = None
) -> DataFrame:
    """Write the cell table, applying the recommended incentives to the proposed cells of bids in the rollout."""
    rollout_digits = (
        read_rollout_digits(spark, rollout_csv) if rollout_csv else ROLLOUT_DIGITS
    )
    return publish.publish_to_store(
        read_parquet_tables(spark, data_dir),
        create_scratch_store(spark, "cells"),
        rollout_digits,
    )


def publish_cell_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell that publishing would update, with its before and after values."""
    tables = read_parquet_tables(spark, data_dir)
    return writeback.preview_cell_changes(
        tables.incentive_cells, tables.model_responses, tables.accessorials
    )


def answer_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the write-back publishes each model response, or why it is skipped."""
    tables = read_parquet_tables(spark, data_dir)
    return writeback.answer_dispositions(
        tables.model_responses, tables.accessorials, tables.incentive_cells
    )


def distinct_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct unrounded recommendations per group, and when each was last scored."""
    tables = read_parquet_tables(spark, data_dir)
    return writeback.get_competing_responses(
        tables.model_responses, tables.accessorials
    )


def final_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one rounded recommendation per bid and group, indicating where model responses conflicted."""
    tables = read_parquet_tables(spark, data_dir)
    return recs.review_recommendations(tables.model_responses, tables.accessorials)


def match_accessorial_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each surcharge on a rollout bid to the latest model response for its service codes."""
    tables = read_parquet_tables(spark, data_dir)
    return recs.match_accessorials(tables.model_responses, tables.accessorials).drop(
        "scored_at"
    )


def recommendation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the audit trail of each group's recommendation, with one version per change."""
    return publish.write_history(
        read_parquet_tables(spark, data_dir), create_scratch_store(spark, "history")
    )


def product_incentive_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the incentive cap for each bid and product by weekly revenue band."""
    tables = read_parquet_tables(spark, data_dir)
    revenue = build_product_totals(tables, guidance=False).select(
        *PRODUCT_KEY, LIST_REVENUE
    )
    return limits.add_incentive_cap(revenue, tables.incentive_caps)


def capped_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap each recommended incentive at the limit for its product and revenue band."""
    tables = read_parquet_tables(spark, data_dir)
    return limits.cap_recommendations(
        recs.build_recommendations(tables.model_responses, tables.accessorials),
        limits.map_groups_to_products(tables.service_groups, tables.service_products),
        product_incentive_caps(spark, data_dir),
    )


def accessorial_incentive_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each residential or ground surcharge the incentive of the highest tier its bid qualifies for."""
    tables = read_parquet_tables(spark, data_dir)
    metrics = limits.compute_surcharge_metrics(
        build_product_totals(tables, guidance=False)
    )
    return limits.assign_accessorial_tiers(tables.accessorials, metrics)


def discount_budget_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate a budget of 2% of freight revenue evenly across bid products, subject to their incentive caps."""
    tables = read_parquet_tables(spark, data_dir)
    ratios = products.incentive_ratios(build_product_totals(tables))
    return allocate_discount_budget(
        limits.add_incentive_cap(ratios, tables.incentive_caps)
    )
