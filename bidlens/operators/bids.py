"""Bid-level features, computed row by row from the aggregates in ``totals``. All are named ``bid_<feature>``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from bidlens.functions.labels import first_match
from bidlens.functions.numbers import above, below, flag, null_as_false
from bidlens.operators.products import competitor_share_exprs, ratio_exprs
from bidlens.operators.totals import (
    BID_PREFIX,
    MEASURES,
    PRODUCT_SETS,
    aggregate_bid_totals,
    top_label_by_amount,
)
from bidlens.rules import DEFAULT_RULES, Rules
from bidlens.sources.schemas import BID_NUMBER

TOTAL_FEATURES = (
    *MEASURES,
    "prior_incentive",
    "pct_new_vol",
    "product_reqreason_desc",
    "gross_or_ratio",
    "pct_rev_freight",
    "list_rev_wkly_lessthan200",
)
MIX_FEATURES = (
    *[f"{name}_pct_rev" for name in PRODUCT_SETS],
    "product_concentration",
    "dom_gnd_centric_flag",
    "dom_air_centric_flag",
    "dom_gnd_resi_usps_centric_flag",
    "imp_exp_centric_flag",
)
COMPETITOR_FEATURES = (
    "pct_fedex",
    "comp_fedex",
    "comp_3rdparty",
    "major_competitor",
    "comp_rev_keyed_flag",
    "comp_rev_keyed_higher_flag",
    "comp_rev_keyed_lower_flag",
)
BID_COLUMNS = tuple(
    BID_PREFIX + name for name in (*TOTAL_FEATURES, *MIX_FEATURES, *COMPETITOR_FEATURES)
)


def size_and_growth(sums: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the bid's ratios, its growth category based on the share of new volume, and the small-bid flag."""
    ratios = ratio_exprs(BID_PREFIX)
    growth_conditions = {
        "CONVERSION_Prod": above("bid_pct_new_vol", rules.conversion_new_volume),
        "RETENTION_Prod": ~above("bid_pct_new_vol", rules.retention_new_volume),
    }
    return sums.withColumns(ratios).withColumns(
        {
            "bid_product_reqreason_desc": first_match(
                growth_conditions, "PENETRATION_Prod"
            ),
            "bid_list_rev_wkly_lessthan200": flag(
                below("bid_list_rev_wkly", rules.small_bid_revenue)
            ),
        }
    )


def _revenue_share_expr(product_set: str) -> Column:
    """Return the set's share of bid revenue. An undefined share is 0 if any product is outside the set, else null."""
    return expr(
        f"nvl(try_divide(bid_{product_set}_rev, bid_list_rev_wkly), if(bid_only_{product_set}, NULL, 0))"
    )


def mode_mix(sums: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the bid's revenue shares by service type, product concentration (Herfindahl index), and centric flags."""
    centric_thresholds = {
        "dom_gnd": rules.ground_centric_share,
        "dom_air": rules.air_centric_share,
        "dom_gnd_resi_usps": rules.residential_centric_share,
        "imp_exp": rules.international_centric_share,
    }
    shares = {name: _revenue_share_expr(name) for name in PRODUCT_SETS}
    return sums.withColumns(
        {
            **{f"bid_{name}_pct_rev": share for name, share in shares.items()},
            **{
                f"bid_{name}_centric_flag": flag(above(shares[name], threshold))
                for name, threshold in centric_thresholds.items()
            },
            "bid_product_concentration": expr(
                "try_divide(bid_squared_rev, bid_list_rev_wkly * bid_list_rev_wkly)"
            ),
        }
    )


def competitor_profile(sums: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add competitor features, and flags for seller-entered prices that are missing or deviate from the estimate."""
    entered_rev = col("bid_comp_keyed_rev_wkly")
    estimated_rev = col("bid_comp_est_rev_wkly")
    is_blank = ~above(F.abs(entered_rev), 0.0) & above(estimated_rev, 1.0)
    return sums.withColumns(
        {
            **competitor_share_exprs(rules, BID_PREFIX),
            "bid_major_competitor": top_label_by_amount("bid_rivals"),
            "bid_comp_rev_keyed_flag": flag(
                entered_rev.isNotNull() & ~null_as_false(is_blank)
            ),
            "bid_comp_rev_keyed_higher_flag": flag(
                above(entered_rev, estimated_rev * rules.keyed_higher_factor)
            ),
            "bid_comp_rev_keyed_lower_flag": flag(
                below(entered_rev, estimated_rev * rules.keyed_lower_factor)
            ),
        }
    )


def add_bid_features(sums: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add all ``BID_COLUMNS`` to the output of ``aggregate_bid_totals`` or ``with_bid_sums``."""
    return (
        sums.transform(size_and_growth, rules)
        .transform(mode_mix, rules)
        .transform(competitor_profile, rules)
    )


def join_bid_headers(df: DataFrame, headers: DataFrame) -> DataFrame:
    """Left join the prepared header columns, prefixed with ``BID_PREFIX``. Bids without a header get nulls."""
    prefixed_cols = [
        name if name.lower() == BID_NUMBER else BID_PREFIX + name
        for name in headers.columns
    ]
    return df.join(headers.toDF(*prefixed_cols), BID_NUMBER, "left")


def compute_bid_features(
    totals: DataFrame, headers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the bid key and all 53 bid-level columns, computed from product totals and prepared headers."""
    return join_bid_headers(
        add_bid_features(aggregate_bid_totals(totals), rules).selectExpr(
            BID_NUMBER, *BID_COLUMNS
        ),
        headers,
    )
