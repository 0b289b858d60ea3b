"""Market reports by product, region and competitor."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    lit,
    map_from_arrays,
    months_between,
    percentile_approx,
    trunc,
    xxhash64,
    year,
    zeroifnull,
)

from bidlens.functions.dates import parse_date
from bidlens.functions.labels import competitor_label, is_won
from bidlens.functions.numbers import discount, all_not_null, sum_where
from bidlens.operators.accounts import sales_territory
from bidlens.operators.catalog import group_list_revenue, get_mapped_groups
from bidlens.operators.zones import filter_zone_rows
from bidlens.rules import DEFAULT_RULES, Rules
from bidlens.scaling.joins import join_skewed
from bidlens.scaling.quantiles import weighted_quantiles
from bidlens.sources.schemas import ACCOUNT, BID, GROUP_KEY, STATUS

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def compute_competitor_shares(
    groups: DataFrame,
    shippers: DataFrame,
    lookup: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the bid count, list revenue and revenue share contested by each carrier, per region and product."""
    bid_revenue = (
        get_mapped_groups(groups.where(group_list_revenue() > 0), lookup)
        .groupBy(BID, "product", "cpe_crr_nr")
        .agg(F.sum(group_list_revenue()).alias("list_rev"))
    )
    competitor = competitor_label("cpe_crr_nr", rules.main_competitor_codes).alias(
        "competitor"
    )
    carrier_totals = (
        join_skewed(bid_revenue, sales_territory(shippers), [BID])
        .groupBy("region", "product", "cpe_crr_nr", competitor)
        .agg(count("*").alias("bid_count"), F.sum("list_rev").alias("list_rev"))
    )
    market_revenue = F.sum("list_rev").over(Window.partitionBy("region", "product"))
    return carrier_totals.withColumn("revenue_share", col("list_rev") / market_revenue)


def _parse_initiation_dates(bids: DataFrame) -> DataFrame:
    return bids.select(
        BID, STATUS, parse_date("nvp_bid_ini_dt").alias("initiated")
    ).where("initiated IS NOT NULL")


def compute_monthly_trend(
    bids: DataFrame, groups: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Compute offered and won list revenue per product and initiation month, zero-filling missing months.

    Each row also includes the trailing 12-month total and the value for the same month of the prior year.
    """
    bid_revenue = (
        get_mapped_groups(groups, lookup)
        .groupBy(BID, "product")
        .agg(zeroifnull(F.sum(group_list_revenue())).alias("list_rev"))
    )
    monthly_totals = (
        bid_revenue.join(_parse_initiation_dates(bids), BID)
        .groupBy(
            "product",
            trunc(col("initiated").cast("date"), "month").alias("month_start"),
        )
        .agg(
            count("*").alias("bid_count"),
            F.sum("list_rev").alias("list_rev"),
            sum_where(is_won(STATUS), "list_rev").alias("won_list_rev"),
        )
    )
    # There is now one row per product and month, so the window partitions stay small.
    product_window = Window.partitionBy("product").orderBy("month_start")
    months_to_next = months_between(
        lead("month_start").over(product_window), "month_start"
    ).cast("int")
    metric_exprs = [
        f"if(later = 0, {name}, 0) AS {name}"
        for name in ("bid_count", "list_rev", "won_list_rev")
    ]
    gap_filled = (
        monthly_totals.withColumn("until_next", months_to_next)
        .selectExpr("*", "explode(sequence(0, nvl(until_next, 1) - 1)) AS later")
        .selectExpr(
            "product", "add_months(month_start, later) AS month_start", *metric_exprs
        )
    )
    return gap_filled.withColumns(
        {
            "trailing_list_rev": F.sum("list_rev").over(
                product_window.rowsBetween(-11, Window.currentRow)
            ),
            "year_earlier_list_rev": lag("list_rev", 12).over(product_window),
        }
    )


def estimate_accounts_per_product(
    bids: DataFrame, groups: DataFrame, shipper_services: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Estimate the number of distinct accounts offered each product, per year and overall (null ``bid_year``).

    The total merges the yearly HyperLogLog sketches, so account rows are read once and need no deduplication.
    """
    years = _parse_initiation_dates(bids).select(
        BID, year("initiated").alias("bid_year")
    )
    products = (
        get_mapped_groups(groups, lookup).select(*GROUP_KEY, "product").distinct()
    )
    offers = join_skewed(products, years, [BID], "inner")
    return (
        join_skewed(
            shipper_services.where(all_not_null(ACCOUNT)), offers, GROUP_KEY, "inner"
        )
        .groupBy("product", "bid_year")
        # Hash first because the sketch ignores empty strings, which count as valid accounts here.
        .agg(hll_sketch_agg(xxhash64(ACCOUNT), SKETCH_BITS).alias("accounts"))
        .groupingSets([["product", "bid_year"], ["product"]], "product", "bid_year")
        .agg(hll_sketch_estimate(hll_union_agg("accounts")).alias("account_estimate"))
    )


def _explode_percentiles(percentiles: Sequence[int], value_column: str) -> Column:
    return explode(map_from_arrays(lit(list(percentiles)), "quantiles")).alias(
        "percent", value_column
    )


def estimate_competitor_discount_percentiles(
    groups: DataFrame,
    lookup: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Estimate per-product percentiles of the discount implied by keyed-in competitor prices."""
    priced_groups = get_mapped_groups(
        groups.where("cpe_svc_rpp_a > 0 AND own_prj_grs_rpp_a > 0"), lookup
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(
        discount("cpe_svc_rpp_a", "own_prj_grs_rpp_a"), probabilities, QUANTILE_ACCURACY
    )
    return (
        priced_groups.groupBy("product")
        .agg(count("*").alias("line_count"), quantiles.alias("quantiles"))
        .select("*", _explode_percentiles(percentiles, "discount"))
        .select("product", "percent", "line_count", "discount")
    )


def compute_weight_percentiles(
    zone_weights: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 95)
) -> DataFrame:
    """Compute percentiles of parcel weight in pounds per delivery zone, weighted by piece count.

    Weights have low cardinality, so an exact histogram is as compact as a sketch.
    """
    parcels = filter_zone_rows(zone_weights).where("weight > 0 AND pkgbol > 0")
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        weighted_quantiles(parcels, ["del_zn_nr"], "weight", "pkgbol", probabilities)
        .select("*", _explode_percentiles(percentiles, "weight"))
        .selectExpr("del_zn_nr", "percent", "total_weight AS pieces", "weight")
    )
