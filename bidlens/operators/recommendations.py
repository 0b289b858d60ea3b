"""Transform pricing model responses into the values stored in the incentive cells."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, struct

from bidlens.functions.labels import ends_with_digit
from bidlens.functions.numbers import null_as_false, all_not_null, stored_incentive
from bidlens.rules import PROPOSED_CELL, ROLLOUT_DIGITS, SURCHARGE_MODE
from bidlens.scaling.joins import join_skewed, union_by_name
from bidlens.scaling.ordering import (
    max_before,
    next_value,
    scan_slices,
    range_partition_groups,
    sum_before,
)
from bidlens.sources.schemas import BID, GROUP, GROUP_KEY
from bidlens.sources.scratch import materialize

# Maps each of the three response values to the cell column that stores it.
CELL_VALUES = {
    "incentive_freight": "rcm_ncv_qy",
    "target_low": "ncv_min_qy",
    "target_high": "ncv_max_qy",
}
CELL_TYPE = "ncv_dtr_dat_typ_cd"
CELL_KEY = [*GROUP_KEY, CELL_TYPE]

# Responses arrive late and out of order; the most recently scored one takes precedence.
SCORING_ORDER = ["scored_at", "response_id"]

# The codes that identify a surcharge within its bid.
SURCHARGE_CODES = [
    "mvm_drc_cd",
    "svc_fea_typ_cd",
    "svm_typ_cd",
    "asy_svc_typ_cd",
    "pkg_cha_typ_cd",
    "pkg_acq_mth_typ_cd",
]


def filter_rollout_bids(
    df: DataFrame, rollout_digits: Iterable[int] = ROLLOUT_DIGITS
) -> DataFrame:
    """Keep rows for bids included in the recommendation rollout."""
    return df.where(ends_with_digit(BID, rollout_digits))


def split_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split responses into surcharge and product responses. A null mode is treated as a product."""
    is_surcharge = col("product_mode").eqNullSafe(SURCHARGE_MODE)
    return responses.where(is_surcharge), responses.where(~is_surcharge)


def _filter_complete_responses(responses: DataFrame) -> DataFrame:
    _, product_responses = split_responses(responses)
    return product_responses.where(all_not_null(GROUP, *CELL_VALUES))


def get_surcharge_groups(accessorials: DataFrame) -> DataFrame:
    """Return the distinct surcharge group keys. Product responses for these groups are never published."""
    return accessorials.select(GROUP_KEY).distinct()


def exclude_accessorial_groups(df: DataFrame, accessorials: DataFrame) -> DataFrame:
    """Drop groups that are surcharges in the same bid. Expects one row per group."""
    return df.join(get_surcharge_groups(accessorials), GROUP_KEY, "left_anti")


def _latest_response_expr() -> Column:
    return F.max(struct(*SCORING_ORDER, *CELL_VALUES)).alias("latest")


def _latest_value_columns() -> list[Column]:
    return [
        col("latest.response_id"),
        *[stored_incentive(f"latest.{name}").alias(name) for name in CELL_VALUES],
    ]


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest complete product response per group, rounded for storage. Supports streaming input."""
    return (
        _filter_complete_responses(responses)
        .groupBy(GROUP_KEY)
        .agg(_latest_response_expr())
        .select(*GROUP_KEY, *_latest_value_columns())
    )


def build_recommendations(responses: DataFrame, accessorials: DataFrame) -> DataFrame:
    """Return the current recommendation for each non-surcharge group."""
    return exclude_accessorial_groups(get_latest_responses(responses), accessorials)


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate complete product responses by group and unrounded values, keeping the most recent in ``latest``."""
    return (
        _filter_complete_responses(responses)
        .groupBy(*GROUP_KEY, *CELL_VALUES)
        .agg(_latest_response_expr())
    )


def review_recommendations(
    responses: DataFrame,
    accessorials: DataFrame,
    rollout_digits: Iterable[int] = ROLLOUT_DIGITS,
) -> DataFrame:
    """Return the ``build_recommendations`` rows with a distinct response count and a rollout flag."""
    groups = (
        deduplicate_responses(responses)
        .groupBy(GROUP_KEY)
        .agg(F.max("latest").alias("latest"), count("*").alias("distinct_answers"))
        .select(
            *GROUP_KEY,
            *_latest_value_columns(),
            "distinct_answers",
            ends_with_digit(BID, rollout_digits).alias("switched_on"),
        )
    )
    return exclude_accessorial_groups(groups, accessorials)


def to_proposed_cells(recommendations: DataFrame) -> DataFrame:
    """Convert recommendations to the cell table schema, as the values for each group's proposed cells."""
    value_exprs = [f"{name} AS {column}" for name, column in CELL_VALUES.items()]
    return recommendations.selectExpr(
        *GROUP_KEY, f"'{PROPOSED_CELL}' AS {CELL_TYPE}", *value_exprs
    )


def get_cell_updates(cells: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Return the cells that recommendations overwrite, with their new values. A group may have zero or more."""
    proposed_keys = cells.where(col(CELL_TYPE) == PROPOSED_CELL).select(GROUP_KEY)
    return join_skewed(
        proposed_keys, to_proposed_cells(recommendations), GROUP_KEY, "inner"
    )


def update_incentive_cells(
    cells: DataFrame,
    recommendations: DataFrame,
    rollout_digits: Iterable[int] = ROLLOUT_DIGITS,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the full cell table with recommendations applied to rollout bids. No cells are inserted.

    Only the few eligible cells go through the join; the rest are copied without a shuffle.
    ``extra_columns`` lists additional recommendation columns to include on the updated cells.
    """
    rollout_digits = tuple(rollout_digits)
    is_eligible = null_as_false(
        ends_with_digit(BID, rollout_digits) & (col(CELL_TYPE) == PROPOSED_CELL)
    )
    rollout_recommendations = filter_rollout_bids(
        recommendations, rollout_digits
    ).select(*GROUP_KEY, *CELL_VALUES, *extra_columns)
    updated_cells = (
        join_skewed(cells.where(is_eligible), rollout_recommendations, GROUP_KEY)
        .withColumns(
            {column: coalesce(name, column) for name, column in CELL_VALUES.items()}
        )
        .drop(*CELL_VALUES)
    )
    return union_by_name([cells.where(~is_eligible), updated_cells])


def match_accessorials(
    responses: DataFrame,
    accessorials: DataFrame,
    rollout_digits: Iterable[int] = ROLLOUT_DIGITS,
) -> DataFrame:
    """Match each surcharge in a rollout bid to its latest response with a null-safe join on the six codes.

    Surcharge responses have no group. They are aggregated to one row per join key first, because many
    responses and many groups within a bid can share the same codes.
    """
    join_keys = [BID, *SURCHARGE_CODES]
    surcharge_responses, _ = split_responses(
        filter_rollout_bids(responses, rollout_digits)
    )
    latest_responses = surcharge_responses.groupBy(join_keys).agg(
        count_distinct("response_id").alias("match_count"), _latest_response_expr()
    )
    matched = join_skewed(
        filter_rollout_bids(accessorials, rollout_digits),
        latest_responses,
        join_keys,
        "inner",
    )
    latest_columns = [f"latest.{name}" for name in (*SCORING_ORDER, *CELL_VALUES)]
    return matched.select(*accessorials.columns, "match_count", *latest_columns)


def build_recommendation_history(
    responses: DataFrame, accessorials: DataFrame
) -> DataFrame:
    """Build each group's SCD Type 2 recommendation history: one version per change, with its validity interval."""
    distinct_responses = (
        _filter_complete_responses(responses)
        .select(*GROUP_KEY, *SCORING_ORDER, *CELL_VALUES)
        .distinct()
    )
    eligible_responses = join_skewed(
        distinct_responses, get_surcharge_groups(accessorials), GROUP_KEY, "left_anti"
    )
    values = struct(*CELL_VALUES)

    partitioned = range_partition_groups(eligible_responses, GROUP_KEY, SCORING_ORDER)
    previous = max_before(struct(*SCORING_ORDER, values.alias("values")))
    with_previous = scan_slices(
        partitioned, GROUP_KEY, SCORING_ORDER, previous=previous
    )
    changes = materialize(
        with_previous.where(~values.eqNullSafe(col("previous.values"))).drop(
            "previous"
        ),
        "changes",
    )
    versions = scan_slices(
        changes,
        GROUP_KEY,
        SCORING_ORDER,
        earlier=sum_before(lit(1)),
        valid_to=next_value("scored_at"),
    )
    return versions.selectExpr(
        *GROUP_KEY,
        "int(earlier + 1) AS version",
        *CELL_VALUES,
        "scored_at AS valid_from",
        "valid_to",
    )
