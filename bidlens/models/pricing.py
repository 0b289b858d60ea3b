"""Find the incentive that maximises each product's expected profit.

A larger discount increases the win probability and reduces the margin. The win model predicts the
probability from the gap to the competitor's price; the master table provides the margin. Expected profit
is unimodal, so its maximum is found by binary search over the discrete incentives that a cell can store.
"""

import logging
from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    exp,
    floor,
    greatest,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from bidlens.functions.labels import first_match
from bidlens.functions.numbers import (
    TOLERANCE,
    clamp,
    discount,
    null_as_false,
    all_not_null,
)
from bidlens.models import winning
from bidlens.operators.catalog import get_modelled_groups
from bidlens.operators.limits import CAP, add_incentive_cap
from bidlens.operators.prices import aggregate_comparable_revenue
from bidlens.operators.totals import FREIGHT_REVENUE, LIST_REVENUE
from bidlens.operators.zones import WEIGHT_BANDS
from bidlens.scaling.joins import join_skewed, broadcast_if_small, join_copartitioned
from bidlens.sources.schemas import BID, BID_NUMBER, PRODUCT_KEY
from bidlens.sources.scratch import materialize
from bidlens.sources.tables import BidTables

log = logging.getLogger(__name__)

# Cells store incentives in thousandths.
INCENTIVE_STEPS = 1000

HEAVY_POUNDS = 30
LONG_HAUL_ZONES = ("6_pct", "7_pct", "8_pct", "44_pct", "45_pct", "46_pct")

# A competitor price outside these multiples of the freight list price is treated as invalid data.
PLAUSIBLE_PRICE_RATIOS = (0.2, 1.5)


def _parcel_features() -> dict[str, Column]:
    heavy_bands = [name for name, bound in WEIGHT_BANDS.items() if bound > HEAVY_POUNDS]
    return {
        "heavy_share": clamp(reduce(add, map(col, heavy_bands)), 0.0, 1.0),
        "long_haul_share": clamp(reduce(add, map(col, LONG_HAUL_ZONES)), 0.0, 1.0),
    }


def _bid_ratio(numerator: str, denominator: str) -> Column:
    bid_window = Window.partitionBy(BID_NUMBER)
    return try_divide(
        F.sum(numerator).over(bid_window), F.sum(denominator).over(bid_window)
    )


def _pricing_columns() -> dict[str, Column]:
    """Return the competitor price and the break-even and target incentives as fractions of freight list revenue.

    Missing product-level values fall back to the bid-level value or the price entered by the seller.
    """
    price_ratios = [
        try_divide("rival_rev", "freight_rev"),
        _bid_ratio("rival_rev", "freight_rev"),
        1 - col("comp_ae_keyed_incentive"),
    ]
    margin = col(LIST_REVENUE) * (1 - coalesce("gross_or_ratio", "bid_gross_or_ratio"))
    return {
        "rival_price": coalesce(
            *[
                when(ratio.between(*PLAUSIBLE_PRICE_RATIOS), ratio)
                for ratio in price_ratios
            ]
        ),
        "break_even": when(col(FREIGHT_REVENUE) > 0, margin / col(FREIGHT_REVENUE)),
        "target_incentive": coalesce(
            discount("target_rev", "freight_rev"),
            (col("targetlow_inc") + col("targethigh_inc")) / 2,
            1 - _bid_ratio("target_rev", "freight_rev"),
        ),
    }


def _price_sensitivity(model: PipelineModel, feature_cols: list[str]) -> float | None:
    """Return the change in log-odds per unit of price gap, or None if that coefficient is not negative."""
    sensitivity = float(
        model.stages[-1].coefficients[feature_cols.index(winning.PRICE_GAP)]
    )
    if sensitivity < 0:
        return sensitivity
    log.warning(
        "the decided bids do not show that lower prices win more often; the target prices stand in"
    )
    return None


def fit_demand_curves(
    master: DataFrame, tables: BidTables, model_dir: str
) -> DataFrame:
    """Train the win model on the master table and return each product's log-odds as a function of incentive.

    The log-odds are ``odds_at_list + odds_slope * incentive``. Products are weighted by their share of the
    bid, so every labelled bid has equal weight. ``tables`` supplies the master table's source prices.
    """
    groups = get_modelled_groups(
        tables.service_groups.where("own_prj_grs_rpp_a > 0"), tables.service_products
    )
    comparable_revenue = aggregate_comparable_revenue(
        groups, tables.target_prices, [BID, "product"]
    ).withColumnRenamed(BID, BID_NUMBER)
    bid_features = winning.win_features(_bid_ratio("target_rev", "rival_rev"))
    parcel_features = _parcel_features()
    feature_cols = [*bid_features, *parcel_features]
    extra_exprs = {
        "weight": zeroifnull(clamp("pct_product_rev", 0.0, 1.0)),
        **_pricing_columns(),
    }
    examples = materialize(
        winning.with_outcome_label(
            join_copartitioned(
                master.withColumns(parcel_features), comparable_revenue, *PRODUCT_KEY
            )
        )
        .withColumns({**bid_features, **extra_exprs})
        .select(
            *PRODUCT_KEY,
            LIST_REVENUE,
            FREIGHT_REVENUE,
            "label",
            "split",
            *feature_cols,
            *extra_exprs,
        ),
        "pricing-examples",
    )

    model = winning.train_win_model(examples, feature_cols, model_dir)
    sensitivity = lit(_price_sensitivity(model, feature_cols)).cast("double")
    scored_at_parity = winning.score(
        examples.withColumn(winning.PRICE_GAP, lit(0.0)), model
    )

    # If the bid has no usable competitor price, impute the product's mean competitor price.
    mean_prices = materialize(
        examples.groupBy("product").agg(avg("rival_price").alias("usual")),
        "rival-prices",
    )
    competitor_price = coalesce("rival_price", "usual")
    return join_skewed(
        scored_at_parity, broadcast_if_small(mean_prices), ["product"]
    ).select(
        *PRODUCT_KEY,
        LIST_REVENUE,
        FREIGHT_REVENUE,
        "break_even",
        "target_incentive",
        (col("log_odds") + sensitivity * (1 / competitor_price - 1)).alias(
            "odds_at_list"
        ),
        (-sensitivity / competitor_price).alias("odds_slope"),
    )


def _win_probability(steps: Column) -> Column:
    return 1 / (
        1 + exp(-col("odds_at_list") - col("odds_slope") * steps / INCENTIVE_STEPS)
    )


def _expected_margin(steps: Column) -> Column:
    return _win_probability(steps) * (col("break_even") - steps / INCENTIVE_STEPS)


def _binary_search_max(predicate: Callable[[Column], Column], limit: Column) -> Column:
    """Return the largest integer from 0 to ``limit`` that satisfies a monotonic (true, then false) predicate."""
    strides = lit([2**power for power in reversed(range(INCENTIVE_STEPS.bit_length()))])

    def advance(acc: Column, stride: Column) -> Column:
        candidate = acc + stride
        return when((candidate <= limit) & predicate(candidate), candidate).otherwise(
            acc
        )

    return aggregate(strides, lit(0), advance)


def optimise_incentives(
    curves: DataFrame, caps: DataFrame, profit_share: float = 0.95
) -> DataFrame:
    """Choose each product's optimal incentive, bounded by its cap and break-even point.

    ``target_low`` to ``target_high`` is the seller's negotiation range: the incentives that retain at least
    ``profit_share`` of the maximum expected profit. Without a win curve, freight revenue or costs, profit
    cannot be maximised, so the incentive falls back to the target price, with the same bounds and no range.
    ``basis`` records the method used, or why the product is unpriced; the write-back skips unpriced products.
    """
    best_steps = col("best")
    max_steps = col("most")
    ceiling = greatest(least(CAP, "break_even", lit(1.0)), lit(0.0))
    is_modelled = all_not_null("break_even", "odds_at_list")
    target_steps = when(
        all_not_null("target_incentive"),
        least(
            F.round(clamp("target_incentive", 0.0, 1.0) * INCENTIVE_STEPS), max_steps
        ),
    )
    basis_conditions = {
        "win model": is_modelled,
        "target price": all_not_null("target_incentive"),
        "unpriced: no win curve and no target price": all_not_null("break_even"),
    }
    peak_steps = _binary_search_max(
        lambda steps: _expected_margin(steps) > _expected_margin(steps - 1), max_steps
    )
    min_margin = col("enough")
    steps_down = _binary_search_max(
        lambda steps: _expected_margin(best_steps - steps) >= min_margin, best_steps
    )
    steps_up = _binary_search_max(
        lambda steps: _expected_margin(best_steps + steps) >= min_margin,
        max_steps - best_steps,
    )
    return (
        add_incentive_cap(curves, caps)
        .withColumn("most", floor(ceiling * INCENTIVE_STEPS + TOLERANCE))
        .withColumn(
            "best", when(is_modelled, peak_steps).otherwise(target_steps.cast("int"))
        )
        .withColumn("enough", profit_share * _expected_margin(best_steps))
        .select(
            *PRODUCT_KEY,
            (best_steps / INCENTIVE_STEPS).alias("incentive_freight"),
            ((best_steps - steps_down) / INCENTIVE_STEPS).alias("target_low"),
            ((best_steps + steps_up) / INCENTIVE_STEPS).alias("target_high"),
            CAP,
            null_as_false((best_steps + 1) / INCENTIVE_STEPS > col(CAP)).alias(
                "at_cap"
            ),
            _win_probability(best_steps).alias("win_probability"),
            (_expected_margin(best_steps) * col(FREIGHT_REVENUE)).alias(
                "expected_profit_wkly"
            ),
            first_match(
                basis_conditions, "unpriced: no margin and no target price"
            ).alias("basis"),
        )
    )
