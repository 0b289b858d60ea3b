"""Incentive limits: ceilings per group, caps per revenue band, and tier thresholds for surcharges."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_agg,
    array_max,
    coalesce,
    col,
    isnull,
    least,
    lit,
    struct,
    when,
)

from bidlens.functions.numbers import (
    below,
    round_for_comparison,
    null_as_false,
    all_not_null,
    stored_incentive,
)
from bidlens.operators.bids import mode_mix
from bidlens.operators.catalog import GROUP_CODES, get_mapped_groups
from bidlens.operators.recommendations import CELL_VALUES, SCORING_ORDER
from bidlens.operators.totals import LIST_REVENUE, aggregate_bid_totals
from bidlens.rules import SURCHARGE_BREAKS
from bidlens.scaling.joins import join_skewed, broadcast_if_small, union_by_name
from bidlens.sources.schemas import BID, BID_NUMBER, GROUP_KEY

BAND_START = "min_list_rev_wkly"
CAP = "off_inc_cap"
SURCHARGE_TYPE = "asy_svc_typ_cd"


def ceiling_incentives(
    cells: DataFrame, ceilings: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return the distinct stored incentives and service codes of the groups that have a ceiling."""
    codes = groups.select(*GROUP_KEY, *GROUP_CODES).distinct()
    groups_with_ceiling = join_skewed(
        codes, ceilings.select(GROUP_KEY).distinct(), GROUP_KEY, "left_semi"
    )
    # Deduplicate both sides first, so duplicate rows cannot fan out in the join.
    return (
        cells.select(*GROUP_KEY, *CELL_VALUES.values())
        .distinct()
        .join(groups_with_ceiling, GROUP_KEY)
    )


def compute_group_ceilings(cells: DataFrame, ceilings: DataFrame) -> DataFrame:
    """Compute ``ceiling_incentive`` for each group with a ceiling: the highest maximum among its cells of any type."""
    max_incentives = (
        cells.where(all_not_null("ncv_max_qy"))
        .groupBy(GROUP_KEY)
        .agg(F.max("ncv_max_qy").alias("ceiling_incentive"))
    )
    return max_incentives.join(
        ceilings.select(GROUP_KEY).distinct(), GROUP_KEY, "left_semi"
    )


def add_incentive_cap(products: DataFrame, caps: DataFrame) -> DataFrame:
    """Add the lower bound and cap of each product's matching revenue band, or nulls if no band matches.

    Revenue on a shared boundary falls in the upper band. If bands overlap, the highest lower bound wins.
    """
    # Each product has only a few dozen bands, so collect them into one array to avoid join fan-out.
    bands = caps.groupBy("product").agg(
        array_agg(struct(BAND_START, "max_list_rev_wkly", CAP)).alias("_bands")
    )
    revenue = col("_revenue")
    matching_bands = F.filter(
        "_bands",
        lambda band: (band[BAND_START] <= revenue)
        & (revenue < band["max_list_rev_wkly"]),
    )
    return (
        join_skewed(products, broadcast_if_small(bands), ["product"])
        .withColumn("_revenue", round_for_comparison(LIST_REVENUE))
        .withColumn("_band", array_max(matching_bands))
        .select(*products.columns, f"_band.{BAND_START}", f"_band.{CAP}")
    )


def map_groups_to_products(groups: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return one ``product`` per mapped group, choosing the first alphabetically if there are several."""
    return (
        get_mapped_groups(groups, lookup)
        .groupBy(GROUP_KEY)
        .agg(F.min("product").alias("product"))
    )


def cap_recommendations(
    recommendations: DataFrame, group_products: DataFrame, product_caps: DataFrame
) -> DataFrame:
    """Limit each recommendation to the cap for its product and revenue band. Those without a cap are unchanged.

    ``group_products`` comes from ``map_groups_to_products`` and ``product_caps`` from ``add_incentive_cap``.
    """
    caps = product_caps.select(col(BID_NUMBER).alias(BID), "product", CAP)
    with_caps = join_skewed(
        recommendations.join(group_products, GROUP_KEY, "left"), caps, [BID, "product"]
    )
    return with_caps.select(
        *GROUP_KEY,
        "product",
        "incentive_freight",
        CAP,
        least("incentive_freight", CAP).alias("capped_incentive"),
        null_as_false(col("incentive_freight") > col(CAP)).alias("was_capped"),
    )


def compute_surcharge_metrics(totals: DataFrame) -> DataFrame:
    """Compute each bid's default ``metric`` from product totals: residential share for RES, ground revenue for GDL."""
    return mode_mix(aggregate_bid_totals(totals)).selectExpr(
        f"{BID_NUMBER} AS {BID}",
        f"stack(2, 'RES', bid_dom_gnd_resi_usps_pct_rev, 'GDL', bid_dom_gnd_rev) AS ({SURCHARGE_TYPE}, metric)",
    )


def assign_accessorial_tiers(
    accessorials: DataFrame,
    metrics: DataFrame,
    tier_breaks: Mapping[str, Mapping[float, float]] = SURCHARGE_BREAKS,
) -> DataFrame:
    """Assign each surcharge of a type in ``tier_breaks`` the highest tier its bid reaches, and that tier's incentive.

    ``metrics`` has one ``metric`` per bid and surcharge type, as returned by ``compute_surcharge_metrics``.
    """
    tier = lit(None).cast("struct<tier_break: double, incentive: double>")
    for surcharge_type, incentives in tier_breaks.items():
        for threshold, incentive in sorted(incentives.items()):
            meets_threshold = (col(SURCHARGE_TYPE) == surcharge_type) & ~below(
                "metric", threshold
            )
            tier_struct = struct(
                lit(float(threshold)).alias("tier_break"),
                lit(float(incentive)).alias("incentive"),
            )
            tier = when(meets_threshold, tier_struct).otherwise(tier)
    surcharges = accessorials.where(col(SURCHARGE_TYPE).isin(list(tier_breaks))).select(
        *GROUP_KEY, SURCHARGE_TYPE
    )
    with_metrics = join_skewed(surcharges.distinct(), metrics, [BID, SURCHARGE_TYPE])
    return with_metrics.withColumn("tier", tier).select(
        *surcharges.columns, "metric", "tier.*"
    )


def build_surcharge_recommendations(matched: DataFrame, tiers: DataFrame) -> DataFrame:
    """Return each surcharge group's last complete scoring response, falling back to its highest tier incentive.

    ``basis`` records which was used. ``matched`` comes from ``match_accessorials`` and ``tiers`` from
    ``assign_accessorial_tiers``.
    """
    response = struct(*SCORING_ORDER, *CELL_VALUES).alias("answer")
    complete_responses = matched.where(all_not_null(*CELL_VALUES)).select(
        *GROUP_KEY, response
    )
    return (
        union_by_name(
            [
                complete_responses,
                tiers.where(all_not_null("incentive")).select(*GROUP_KEY, "incentive"),
            ]
        )
        .groupBy(GROUP_KEY)
        .agg(F.max("answer").alias("answer"), F.max("incentive").alias("incentive"))
        .select(
            *GROUP_KEY,
            *[
                coalesce(stored_incentive(f"answer.{name}"), "incentive").alias(name)
                for name in CELL_VALUES
            ],
            when(isnull("answer"), "break").otherwise("answer").alias("basis"),
        )
    )
