"""Price guidance, versioned by an increasing price factor. Only the latest version is effective."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from bidlens.functions.numbers import all_not_null
from bidlens.rules import Scope, validate_choice
from bidlens.scaling.joins import join_skewed
from bidlens.sources.schemas import BID, GROUP_KEY

FACTOR = "trg_pse_fcr_nr"
ESTIMATE = "cpe_etm_rpp_a"
NOMINAL = "svc_grp_trg_pse_a"
LOW = "svc_trg_low_rng_a"
HIGH = "svc_trg_hi_rng_a"
PRICES = (ESTIMATE, NOMINAL, LOW, HIGH)


def get_max_factor_per_bid(
    prices: DataFrame, output_col: str = "top_factor"
) -> DataFrame:
    """Return each bid's maximum price factor, which identifies its latest guidance version."""
    return prices.groupBy(BID).agg(F.max(FACTOR).alias(output_col))


def filter_to_max_factor(prices: DataFrame, scope: Scope = "bid") -> DataFrame:
    """Keep the rows with the maximum factor in their bid or in the portfolio, depending on ``scope``.

    Groups missing from the latest version are dropped.
    """
    versioned_prices = prices.where(all_not_null(FACTOR))
    if validate_choice(Scope, scope) == "bid":
        return join_skewed(
            versioned_prices,
            get_max_factor_per_bid(versioned_prices, FACTOR),
            [BID, FACTOR],
            "left_semi",
        )
    return versioned_prices.where(
        col(FACTOR) == versioned_prices.agg(F.max(FACTOR)).scalar()
    )


def aggregate_target_prices(prices: DataFrame) -> DataFrame:
    """Return the maximum of each price column per group. The four values may come from different rows."""
    return prices.groupBy(GROUP_KEY).agg(*[F.max(name).alias(name) for name in PRICES])


def get_effective_prices(prices: DataFrame, scope: Scope = "bid") -> DataFrame:
    """Return each group's prices from the latest guidance version, as used by the features."""
    return aggregate_target_prices(filter_to_max_factor(prices, scope))


def get_latest_group_prices(prices: DataFrame) -> DataFrame:
    """Return each group's prices at its own maximum factor, so no group with guidance is dropped."""
    latest_price_exprs = [
        F.max(struct(FACTOR, name))[name].alias(name) for name in PRICES
    ]
    return (
        prices.where(all_not_null(FACTOR))
        .groupBy(GROUP_KEY)
        .agg(F.max(FACTOR).alias(FACTOR), *latest_price_exprs)
    )


def compare_factor_scopes(prices: DataFrame) -> DataFrame:
    """Return ``get_latest_group_prices`` with flags for the groups that bid or portfolio scope would keep."""
    latest_prices = join_skewed(
        get_latest_group_prices(prices),
        get_max_factor_per_bid(prices, "bid_top"),
        [BID],
    )
    return latest_prices.withColumns(
        {
            "at_bid_top": col(FACTOR) == col("bid_top"),
            "at_portfolio_top": col(FACTOR) == prices.agg(F.max(FACTOR)).scalar(),
        }
    ).drop("bid_top")


def aggregate_comparable_revenue(
    groups: DataFrame, prices: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sum weekly revenue per key at the nominal target, competitor and freight list prices.

    Only groups with a positive volume, target and estimate are included, so the sums cover the same
    pieces. The feature sums skip nulls independently, which makes ratios between them noisy.
    """
    guidance = get_latest_group_prices(prices).where(
        f"{NOMINAL} > 0 AND {ESTIMATE} > 0"
    )
    unit_price_columns = {
        "target_rev": NOMINAL,
        "rival_rev": ESTIMATE,
        "freight_rev": "own_prj_grs_rpp_a",
    }
    return (
        join_skewed(
            groups.where("bid_own_pjt_wvl_qy > 0"), guidance, GROUP_KEY, "inner"
        )
        .groupBy(*keys)
        .agg(
            *[
                expr(f"sum(bid_own_pjt_wvl_qy * {price}) AS {name}")
                for name, price in unit_price_columns.items()
            ]
        )
    )
