"""Write-back audits: response dispositions, conflicting responses and pending cell changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from bidlens.functions.labels import ends_with_digit, first_match
from bidlens.functions.numbers import all_not_null
from bidlens.operators import recommendations as recs
from bidlens.rules import PROPOSED_CELL, ROLLOUT_DIGITS, SURCHARGE_MODE
from bidlens.scaling.joins import join_skewed, union_by_name
from bidlens.sources.schemas import BID, GROUP, GROUP_KEY


def answer_dispositions(
    responses: DataFrame,
    accessorials: DataFrame,
    cells: DataFrame,
    rollout_digits: Sequence[int] = ROLLOUT_DIGITS,
) -> DataFrame:
    """Assign each model response a ``disposition``: "published", or the first reason it is not written to a cell."""
    group_attributes = union_by_name(
        [
            recs.get_latest_responses(responses).selectExpr(
                *GROUP_KEY, "response_id AS latest_id"
            ),
            accessorials.selectExpr(*GROUP_KEY, "true AS is_surcharge"),
            cells.where(col(recs.CELL_TYPE) == PROPOSED_CELL).selectExpr(
                *GROUP_KEY, "true AS has_cell"
            ),
        ]
    )
    agg_exprs = [
        F.max(name).alias(name) for name in ("latest_id", "is_surcharge", "has_cell")
    ]
    group_summary = (
        recs.filter_rollout_bids(group_attributes, rollout_digits)
        .groupBy(GROUP_KEY)
        .agg(*agg_exprs)
    )
    skip_conditions = {
        "outside_rollout": ~ends_with_digit(BID, rollout_digits),
        "surcharge_answer": col("product_mode") == SURCHARGE_MODE,
        "incomplete": ~all_not_null(GROUP, *recs.CELL_VALUES),
        "surcharge_group": col("is_surcharge"),
        "superseded": col("response_id") != col("latest_id"),
        "no_proposed_cell": isnull("has_cell"),
    }
    distinct_responses = responses.select(
        "response_id", *GROUP_KEY, "product_mode", *recs.CELL_VALUES
    ).distinct()
    disposition = first_match(skip_conditions, "published").alias("disposition")
    return join_skewed(distinct_responses, group_summary, GROUP_KEY).select(
        "response_id", *GROUP_KEY, disposition
    )


def get_competing_responses(responses: DataFrame, accessorials: DataFrame) -> DataFrame:
    """Return the distinct sets of unrounded values per non-surcharge group, and when each was last scored."""
    distinct_responses = recs.deduplicate_responses(responses)
    eligible_responses = join_skewed(
        distinct_responses,
        recs.get_surcharge_groups(accessorials),
        GROUP_KEY,
        "left_anti",
    )
    return eligible_responses.selectExpr(
        *GROUP_KEY, *recs.CELL_VALUES, "latest.scored_at AS last_scored_at"
    )


def preview_cell_changes(
    cells: DataFrame,
    responses: DataFrame,
    accessorials: DataFrame,
    rollout_digits: Sequence[int] = ROLLOUT_DIGITS,
) -> DataFrame:
    """Return the cells that publishing would update, with their current and recommended values.

    The result serves as both a dry-run preview and an undo log.
    """
    recommendations = recs.build_recommendations(
        recs.filter_rollout_bids(responses, rollout_digits), accessorials
    )
    proposed_cells = recs.filter_rollout_bids(cells, rollout_digits).where(
        col(recs.CELL_TYPE) == PROPOSED_CELL
    )
    change_condition = " OR ".join(
        f"{column} IS DISTINCT FROM {name}" for name, column in recs.CELL_VALUES.items()
    )
    return (
        join_skewed(proposed_cells, recommendations, GROUP_KEY, "inner")
        .where(change_condition)
        .drop(recs.CELL_TYPE)
    )
