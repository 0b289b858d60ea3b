"""Features per bid and product, derived row by row from the aggregates in ``totals``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, concat_ws, try_divide, when, zeroifnull

from bidlens.functions.labels import product_mode
from bidlens.functions.numbers import above, below, clamp, discount, flag
from bidlens.operators.totals import (
    FREIGHT_REVENUE,
    LIST_REVENUE,
    MEASURES,
    aggregate_product_totals,
    with_bid_sums,
)
from bidlens.rules import DEFAULT_RULES, Rules, Scope, validate_choice
from bidlens.sources.schemas import PRODUCT_KEY

RATIO_COLUMNS = (
    "targethigh_inc",
    "targetlow_inc",
    "prior_incentive",
    "pct_new_vol",
    "gross_or_ratio",
    "pct_rev_freight",
    "pct_rev_freight_centered",
    "target_high_incentive",
)
COMPETITOR_COLUMNS = (
    "pct_fedex",
    "comp_fedex",
    "comp_3rdparty",
    "comp_incentive",
    "comp_ae_keyed_flag",
    "comp_ae_keyed_incentive",
    "major_competitor",
)
DENSITY_COLUMNS = ("density_sum", "true_density", "billing_tier")
MODE_COLUMNS = (
    "mode_gnd_listrev",
    "mode_air_listrev",
    "mode_imp_exp_listrev",
    "pct_product_rev",
    "mode_weight",
    "product_mode",
    "bidnumberproduct",
)
PRODUCT_COLUMNS = (
    *PRODUCT_KEY,
    *MEASURES,
    *RATIO_COLUMNS,
    *COMPETITOR_COLUMNS,
    *DENSITY_COLUMNS,
    *MODE_COLUMNS,
)


def new_volume_share(volume_col: str, prior_volume_col: str) -> Column:
    """Return the share of volume that is new, floored at 0. The share is 0 if volume has dropped to zero."""
    dropped_to_zero = (col(volume_col) == 0) & (col(prior_volume_col) > 0)
    return when(dropped_to_zero, 0.0).otherwise(
        clamp(discount(prior_volume_col, volume_col), low=0.0)
    )


def ratio_exprs(prefix: str = "") -> dict[str, Column]:
    """Build the ratios common to products and bids from the aggregated measures named with ``prefix``."""
    ratios = {
        "prior_incentive": discount(
            f"{prefix}priornetrevenue_wkly", f"{prefix}priorgrossrevenue_wkly"
        ),
        "pct_new_vol": new_volume_share(
            f"{prefix}total_volume_wkly", f"{prefix}total_prior_volume_wkly"
        ),
        "gross_or_ratio": try_divide(
            f"{prefix}marginal_cost_wkly", prefix + LIST_REVENUE
        ),
        "pct_rev_freight": try_divide(prefix + FREIGHT_REVENUE, prefix + LIST_REVENUE),
    }
    return {prefix + name: ratio for name, ratio in ratios.items()}


def competitor_share_exprs(rules: Rules, prefix: str = "") -> dict[str, Column]:
    """Build the share of revenue bid against the main competitor, with high and low threshold flags."""
    share = try_divide(
        zeroifnull(f"{prefix}main_competitor_rev"), prefix + LIST_REVENUE
    )
    return {
        f"{prefix}pct_fedex": share,
        f"{prefix}comp_fedex": flag(above(share, rules.main_competitor_share)),
        f"{prefix}comp_3rdparty": flag(below(share, rules.third_party_share)),
    }


def incentive_ratios(totals: DataFrame) -> DataFrame:
    """Add the target and prior incentives, the share of new volume, and the cost and freight ratios."""
    target_high_incentive = discount("target_high_rev_wkly", FREIGHT_REVENUE)
    return totals.withColumns(
        {
            "targethigh_inc": target_high_incentive,
            # The model reads this value under two names.
            "target_high_incentive": target_high_incentive,
            "targetlow_inc": discount("target_low_rev_wkly", FREIGHT_REVENUE),
            **ratio_exprs(),
        }
    )


def competitor_features(totals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the main competitor's share and the competitor discount, both overall and for seller-entered prices."""
    is_keyed = above("comp_keyed_rev_wkly", 0.0)
    keyed_incentive = clamp(discount("comp_keyed_rev_wkly", FREIGHT_REVENUE), low=0.0)
    return totals.withColumns(
        {
            **competitor_share_exprs(rules),
            "comp_incentive": clamp(
                discount("comp_net_rev_wkly", FREIGHT_REVENUE), low=0.0
            ),
            "comp_ae_keyed_flag": flag(is_keyed),
            "comp_ae_keyed_incentive": when(is_keyed, keyed_incentive),
        }
    )


def weighted_density(totals: DataFrame) -> DataFrame:
    """Add mean package density weighted by list revenue. Lines with null density still count in the denominator."""
    return totals.withColumn("true_density", try_divide("density_sum", LIST_REVENUE))


def center_freight_share(ratios: DataFrame, scope: Scope = "bid") -> DataFrame:
    """Add the freight share centered on its unweighted mean across the products in the bid or portfolio.

    The bid-level mean comes from ``with_bid_sums``.
    """
    if validate_choice(Scope, scope) == "bid":
        mean = col("bid_mean_freight_share")
    else:
        mean = ratios.agg(avg("pct_rev_freight")).scalar()
    return ratios.withColumn("pct_rev_freight_centered", col("pct_rev_freight") - mean)


def mode_shares(summed: DataFrame) -> DataFrame:
    """Add the mode, bid revenue per mode and product revenue shares to the output of ``with_bid_sums``."""
    mode = product_mode("product")
    ground_revenue, air_revenue, imp_exp_revenue = (
        col(f"bid_{name}_rev") for name in ("dom_gnd", "dom_air", "imp_exp")
    )
    # The model uses import/export revenue as the denominator for hundredweight modes, so their weight can exceed 1.
    mode_revenue = (
        when(mode == "GND", ground_revenue)
        .when(mode == "AIR", air_revenue)
        .otherwise(imp_exp_revenue)
    )
    return summed.withColumns(
        {
            "mode_gnd_listrev": ground_revenue,
            "mode_air_listrev": air_revenue,
            "mode_imp_exp_listrev": imp_exp_revenue,
            "pct_product_rev": try_divide(LIST_REVENUE, "bid_list_rev_wkly"),
            "mode_weight": try_divide(LIST_REVENUE, mode_revenue),
            "product_mode": mode,
            "bidnumberproduct": concat_ws("_", *PRODUCT_KEY),
        }
    )


def compute_product_metrics(
    lines: DataFrame, rules: Rules = DEFAULT_RULES, max_factors: DataFrame | None = None
) -> DataFrame:
    """Compute the product features, retaining the aggregates that product and bid features are derived from."""
    return (
        aggregate_product_totals(lines, rules, max_factors)
        .transform(with_bid_sums)
        .transform(incentive_ratios)
        .transform(center_freight_share, rules.scope)
        .transform(competitor_features, rules)
        .transform(weighted_density)
        .transform(mode_shares)
    )


def compute_product_features(
    lines: DataFrame, rules: Rules = DEFAULT_RULES, max_factors: DataFrame | None = None
) -> DataFrame:
    """Compute all 39 product-level columns from classified lines, as accepted by ``aggregate_product_totals``."""
    return compute_product_metrics(lines, rules, max_factors).selectExpr(
        *PRODUCT_COLUMNS
    )
