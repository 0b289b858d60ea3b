"""Allocate a budget for additional discounts across the portfolio."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit

from bidlens.functions.numbers import clamp, sum_where
from bidlens.operators.limits import CAP
from bidlens.operators.totals import FREIGHT_REVENUE
from bidlens.sources.schemas import PRODUCT_KEY
from bidlens.sources.scratch import materialize


def allocate_discount_budget(
    capped_products: DataFrame, budget_share: float = 0.02
) -> DataFrame:
    """Allocate a uniform ``extra_incentive`` to every product, limited by the headroom (``room``) under its cap.

    The budget is a share of the products' freight revenue. Any budget that capped products cannot use is
    redistributed to the others. The input needs the columns from ``incentive_ratios`` and ``add_incentive_cap``.
    """
    if budget_share < 0:
        raise ValueError("the budget cannot be negative")
    headroom = clamp(col(CAP) - col("targethigh_inc"), low=0.0)
    eligible = capped_products.select(
        *PRODUCT_KEY, FREIGHT_REVENUE, headroom.alias("room")
    )
    eligible = materialize(
        eligible.where(f"{FREIGHT_REVENUE} > 0 AND room IS NOT NULL"), "discount-room"
    )
    return eligible.withColumn(
        "extra_incentive",
        least("room", lit(_solve_uniform_incentive(eligible, budget_share))),
    )


def _solve_uniform_incentive(eligible: DataFrame, budget_share: float) -> float:
    """Return the uniform incentive that exhausts the budget, or infinity if every product reaches its cap.

    Each iteration caps the products whose headroom is at or below the current incentive and redistributes
    the remaining budget among the others. This is Newton's method on a piecewise linear function: it
    converges exactly after a few single-row aggregations, without sorting the products.
    """
    incentive, prev_capped_count = budget_share, 0
    revenue = col(FREIGHT_REVENUE)
    while True:
        is_capped = col("room") <= incentive
        totals = eligible.agg(
            count_if(is_capped).alias("filled"),
            sum_where(is_capped, revenue * col("room")).alias("filled_cost"),
            sum_where(~is_capped, revenue).alias("open_revenue"),
            F.sum(revenue).alias("revenue"),
        ).first()
        if not totals.open_revenue:
            return math.inf
        if totals.filled <= prev_capped_count:
            return incentive
        incentive = (
            budget_share * totals.revenue - totals.filled_cost
        ) / totals.open_revenue
        prev_capped_count = totals.filled
