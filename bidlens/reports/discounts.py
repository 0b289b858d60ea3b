"""Discount reports: margins, peer benchmarks, cap reviews and the revenue impact of publishing."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    covar_pop,
    ln,
    regr_intercept,
    regr_slope,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from bidlens.functions.labels import ends_with_digit, is_won
from bidlens.functions.numbers import above, below, clamp, all_not_null
from bidlens.operators.catalog import classify_groups
from bidlens.operators.limits import BAND_START, CAP, add_incentive_cap
from bidlens.operators.prices import LOW, NOMINAL, get_latest_group_prices
from bidlens.operators.recommendations import CELL_TYPE
from bidlens.operators.totals import LIST_REVENUE
from bidlens.rules import PROPOSED_CELL, ROLLOUT_DIGITS
from bidlens.scaling.joins import join_skewed, broadcast_if_small
from bidlens.scaling.quantiles import interpolated_quantiles
from bidlens.sources.schemas import BID, BID_NUMBER, GROUP_KEY, PRODUCT_KEY, STATUS
from bidlens.sources.scratch import materialize

# Discount at the low target price, which is the maximum a seller may offer.
MAX_DISCOUNT_COLUMN = "targetlow_inc"


def margin_at_target(groups: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each bid's weekly revenue and costs at nominal targets, and count lines with a low target below cost."""
    volume = col("bid_own_pjt_wvl_qy")
    groups_with_costs = groups.where(volume > 0).where(
        all_not_null("bid_mrg_cpp_a", "bid_fa_cpp_a")
    )
    latest_prices = get_latest_group_prices(prices).where(all_not_null(NOMINAL))
    revenue = F.sum(volume * col(NOMINAL))
    full_cost = F.sum(volume * col("bid_fa_cpp_a"))
    return (
        join_skewed(groups_with_costs, latest_prices, GROUP_KEY, "inner")
        .groupBy(BID)
        .agg(
            count("*").alias("line_count"),
            revenue.alias("target_rev"),
            F.sum(volume * col("bid_mrg_cpp_a")).alias("marginal_cost"),
            full_cost.alias("full_cost"),
            try_divide(full_cost, revenue).alias("operating_ratio"),
            count_if(col(LOW) < col("bid_mrg_cpp_a")).alias("lines_below_cost"),
        )
    )


def estimate_publishing_impact(
    groups: DataFrame,
    cells: DataFrame,
    recommendations: DataFrame,
    lookup: DataFrame,
    digits: Iterable[int] = ROLLOUT_DIGITS,
) -> DataFrame:
    """Estimate the recommendations' impact on weekly net freight revenue, by product and rollout status."""
    proposed_cells = cells.where(col(CELL_TYPE) == PROPOSED_CELL).where(
        all_not_null("rcm_ncv_qy")
    )
    current_incentives = proposed_cells.groupBy(GROUP_KEY).agg(
        F.max("rcm_ncv_qy").alias("stored")
    )
    freight_revenue = col("bid_own_pjt_wvl_qy") * col("own_prj_grs_rpp_a")
    priced_groups = classify_groups(groups.where(freight_revenue.isNotNull()), lookup)
    old_incentive = col("stored")
    new_incentive = col("incentive_freight")
    return (
        join_skewed(
            priced_groups,
            current_incentives.join(recommendations, GROUP_KEY),
            GROUP_KEY,
            "inner",
        )
        .groupBy("product", ends_with_digit(BID, digits).alias("switched_on"))
        .agg(
            count("*").alias("line_count"),
            F.sum(freight_revenue).alias("freight_rev"),
            F.sum(freight_revenue * (1 - old_incentive)).alias("net_rev_before"),
            F.sum(freight_revenue * (1 - new_incentive)).alias("net_rev_after"),
            count_if(new_incentive > old_incentive).alias("lines_raised"),
            count_if(new_incentive < old_incentive).alias("lines_lowered"),
        )
    )


def benchmark_against_peers(ratios: DataFrame, bids: DataFrame) -> DataFrame:
    """Compare each offer's maximum discount with those for the same product and customer category.

    ``is_generous`` flags offers above the peer 90th percentile. ``ratios`` is the output of ``incentive_ratios``.
    """
    peer_key = ["product", "category_code"]
    categories = bids.selectExpr(
        f"{BID} AS {BID_NUMBER}", "nvp_bid_cgy_typ_cd AS category_code"
    )
    offers = ratios.where(all_not_null(MAX_DISCOUNT_COLUMN)).join(
        categories, BID_NUMBER, "left"
    )
    offers = materialize(
        offers.select(*PRODUCT_KEY, "category_code", MAX_DISCOUNT_COLUMN), "offers"
    )
    peer_stats = interpolated_quantiles(
        offers, peer_key, MAX_DISCOUNT_COLUMN, {"peer_median": 0.5, "peer_p90": 0.9}
    )
    peer_stats = materialize(
        peer_stats.withColumnRenamed("value_count", "peer_count"), "peers"
    )
    offers_with_stats = join_skewed(offers, broadcast_if_small(peer_stats), peer_key)
    return offers_with_stats.withColumn(
        "is_generous", above(MAX_DISCOUNT_COLUMN, col("peer_p90"))
    )


def review_caps(ratios: DataFrame, bids: DataFrame, caps: DataFrame) -> DataFrame:
    """Evaluate each revenue band's cap against its won bids and propose caps that are non-decreasing in revenue.

    The proposed cap is the highest 75th percentile of won bids' maximum discounts in this or any lower band.
    """
    band_key = ["product", BAND_START]
    won_bids = bids.where(is_won(STATUS)).select(col(BID).alias(BID_NUMBER))
    ratios_with_caps = add_incentive_cap(
        ratios.join(won_bids, BID_NUMBER, "left_semi"), caps
    )
    won_discounts = materialize(
        ratios_with_caps.where(all_not_null(MAX_DISCOUNT_COLUMN)).select(
            *band_key, CAP, MAX_DISCOUNT_COLUMN
        ),
        "won-discounts",
    )
    quartiles = interpolated_quantiles(
        won_discounts, band_key, MAX_DISCOUNT_COLUMN, {"observed_p75": 0.75}
    )
    over_cap_counts = won_discounts.groupBy(band_key).agg(
        count_if(above(MAX_DISCOUNT_COLUMN, col(CAP))).alias("over_cap")
    )
    return caps.join(
        quartiles.join(over_cap_counts, band_key), band_key, "left"
    ).select(
        *band_key,
        CAP,
        zeroifnull("value_count").alias("won_count"),
        zeroifnull("over_cap").alias("over_cap"),
        "observed_p75",
        F.max("observed_p75")
        .over(Window.partitionBy("product").orderBy(BAND_START))
        .alias("proposed_cap"),
    )


def fit_discount_curves(ratios: DataFrame) -> DataFrame:
    """Fit a least-squares regression of maximum discount on log list revenue for each product.

    Discounts outside [0, 1] are excluded as invalid. The fit is null if revenue has no variance.
    """
    valid_ratios = ratios.where(
        (col(LIST_REVENUE) > 0)
        & ~below(MAX_DISCOUNT_COLUMN, 0.0)
        & ~above(MAX_DISCOUNT_COLUMN, 1.0)
    )
    points = valid_ratios.select(
        "product", ln(LIST_REVENUE).alias("x"), col(MAX_DISCOUNT_COLUMN).alias("y")
    )
    slope = regr_slope("y", "x")
    residual_var = var_pop("y") - slope * covar_pop("y", "x")
    fit = {
        "intercept": regr_intercept("y", "x"),
        "slope": slope,
        "rmse": sqrt(clamp(residual_var, low=0.0)),
    }
    has_variance = above(F.max("x"), F.min("x"))
    return points.groupBy("product").agg(
        count("*").alias("row_count"),
        *[when(has_variance, value).alias(name) for name, value in fit.items()],
    )
