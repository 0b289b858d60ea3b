"""Bid outcome reports: win rates, open proposals and rollout lift."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    grouping,
    sqrt,
    try_divide,
    when,
)

from bidlens.functions.labels import (
    category_label,
    ends_with_digit,
    first_match,
    is_decided,
    is_lost,
    is_open,
    is_won,
    win_flag,
)
from bidlens.functions.numbers import TOLERANCE, clamp, round_for_comparison
from bidlens.operators import headers as header_steps
from bidlens.operators.catalog import group_list_revenue
from bidlens.operators.prices import aggregate_comparable_revenue
from bidlens.rules import DEFAULT_RULES, ROLLOUT_DIGITS, Rules
from bidlens.scaling.ordering import get_top_n_per_group
from bidlens.sources.schemas import BID, BID_NUMBER, STATUS

# The price index is reported in bands of this width; the two outer bands are open-ended.
INDEX_BAND_WIDTH = 5
LOWEST_INDEX_BAND = 70
HIGHEST_INDEX_BAND = 130


def compute_proposal_aging(bids: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute proposal age as of the portfolio's latest status date and mark stale proposals as lost."""
    return (
        bids.withColumnsRenamed(header_steps.HEADER_NAMES)
        .transform(header_steps.parse_bid_dates)
        .transform(header_steps.proposal_lag, scope="portfolio")
        .transform(header_steps.expire_stale_proposals, rules)
        .withColumn("win_flag_updated", win_flag("status_updated"))
        .select(
            BID_NUMBER,
            "status",
            "as_of",
            "proposed_lag",
            "status_updated",
            "win_flag_updated",
        )
    )


def compute_win_rates(headers: DataFrame) -> DataFrame:
    """Roll up prepared headers into win rates and won, lost and stale counts by category, region and district.

    ``level`` distinguishes subtotal rows from groups with a null region or district.
    """
    levels = ("category", "region", "district")
    level = first_match({name: grouping(name) == 0 for name in reversed(levels)}, "all")
    status = col("status_updated")
    won_count = count_if(is_won(status))
    lost_count = count_if(is_lost(status))
    report = headers.rollup(*levels).agg(
        level.alias("level"),
        count("*").alias("bid_count"),
        won_count.alias("won"),
        lost_count.alias("lost"),
        count_if(is_open("status") & is_lost(status)).alias("stale"),
        try_divide(won_count, won_count + lost_count).alias("win_rate"),
        avg(when(is_decided(status), col("wks_since_init"))).alias("mean_weeks"),
    )
    return report.select("level", *[name for name in report.columns if name != "level"])


def compute_win_rate_by_price_index(
    bids: DataFrame, groups: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute the win rate per price index band (target revenue as a percentage of competitor revenue)."""
    price_indexes = aggregate_comparable_revenue(groups, prices, [BID]).selectExpr(
        BID, "100 * target_rev / rival_rev AS price_index"
    )
    clamped_index = clamp(
        col("price_index") + TOLERANCE, LOWEST_INDEX_BAND, HIGHEST_INDEX_BAND
    )
    band = (floor(clamped_index / INDEX_BAND_WIDTH) * INDEX_BAND_WIDTH).cast("int")
    won_count = count_if(is_won(STATUS))
    return (
        price_indexes.join(bids.where(is_decided(STATUS)), BID)
        .groupBy(band.alias("index_band"))
        .agg(
            count("*").alias("bid_count"),
            won_count.alias("won"),
            (won_count / count("*")).alias("win_rate"),
            avg("price_index").alias("mean_index"),
        )
    )


def compute_rollout_lift(
    bids: DataFrame, digits: Iterable[int] = ROLLOUT_DIGITS
) -> DataFrame:
    """Compute the rollout's win rate lift over control, per category and overall, with a two-proportion z-score."""
    decided_bids = bids.where(is_decided(STATUS)).select(
        category_label("nvp_bid_cgy_typ_cd").alias("category"),
        ends_with_digit(BID, digits).alias("switched_on"),
        is_won(STATUS).alias("won"),
    )
    in_rollout = col("switched_on")
    won = col("won")
    counts = decided_bids.rollup("category").agg(
        count_if(in_rollout).alias("bids_on"),
        count_if(in_rollout & won).alias("won_on"),
        count_if(~in_rollout).alias("bids_off"),
        count_if(~in_rollout & won).alias("won_off"),
    )
    lift = try_divide("won_on", "bids_on") - try_divide("won_off", "bids_off")
    pooled_rate = expr("(won_on + won_off) / (bids_on + bids_off)")
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * expr("try_divide(1, bids_on) + try_divide(1, bids_off)")
    )
    return counts.fillna({"category": "All"}).withColumns(
        {"lift": lift, "z_score": try_divide(lift, sqrt(variance))}
    )


def get_largest_open_bids(
    headers: DataFrame, groups: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each district's ``top_n`` open, unexpired proposals by list revenue. Expects prepared headers."""
    revenue = groups.groupBy(col(BID).alias(BID_NUMBER)).agg(
        F.sum(group_list_revenue()).alias("list_rev")
    )
    open_bids = headers.where(is_open("status_updated")).join(
        revenue.where("list_rev IS NOT NULL"), BID_NUMBER
    )
    top_bids = get_top_n_per_group(
        open_bids,
        ["district"],
        [round_for_comparison("list_rev").desc(), BID_NUMBER],
        top_n,
    )
    return top_bids.select(
        BID_NUMBER, "district", "position", "leadaccount", "proposed_lag", "list_rev"
    )
