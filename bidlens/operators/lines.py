"""The service line table: each group's volumes, prices, guidance, prior revenue and billing tier.

By the model's definition a group has one line per account row, and each line carries the group's
full volume. Those lines differ only in their tier, so they are built in *counted* form: one row per
group and tier, with the number of lines it represents in ``copies``. Features are computed directly
from that form; only ``build_service_lines`` explodes it into individual rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from bidlens.functions.labels import competitor_label, strip_whitespace
from bidlens.operators.catalog import classify_lines, drop_unreliable_products
from bidlens.operators.prices import (
    ESTIMATE,
    FACTOR,
    HIGH,
    LOW,
    NOMINAL,
    PRICES,
    get_latest_group_prices,
    get_effective_prices,
)
from bidlens.rules import DEFAULT_RULES, Rules
from bidlens.scaling.joins import join_skewed, repeat_rows
from bidlens.sources.schemas import BID, BID_NUMBER, GROUP, GROUP_KEY

# Output column to source column mapping, in output order. "pp" means per piece.
LINE_COLUMNS = {
    BID_NUMBER: BID,
    GROUP: GROUP,
    "mvm_drc_cd": "mvm_drc_cd",
    "svm_typ_cd": "svc_typ_cd",
    "pkg_cha_typ_cd": "pkg_cha_typ_cd",
    "svc_fea_typ_cd": "svc_fea_typ_cd",
    "true_density": "calc_cube_package_density",
    "competitor": "competitor",
    "cpe_crr_nr": "cpe_crr_nr",
    "volume": "bid_own_pjt_wvl_qy",
    "prior_volume": "bid_cus_prr_wvl_qy",
    "list_rev_pp": "nvp_bid_frt_grr_a",
    "list_rev_pp_freight": "own_prj_grs_rpp_a",
    "marginal_cost_pp": "bid_mrg_cpp_a",
    "fully_allocated_cost_pp": "bid_fa_cpp_a",
    "comp_keyed_rev_pp": "cpe_svc_rpp_a",
    "comp_est_rev_pp": ESTIMATE,
    "comp_net_rev_pp": "competitor_price",
    "priorgrossrevenue": "weekly_prior_gross",
    "priornetrevenue": "weekly_prior_net",
    "target_nominal_rev_pp": NOMINAL,
    "target_low_rev_pp": LOW,
    "target_high_rev_pp": HIGH,
    "billing_tier": "billing_tier",
}

_PRIOR_REVENUE = ("prior_gross", "prior_net")


def _account_agg_exprs() -> list[Column]:
    return [
        expr("count(*) AS account_rows"),
        expr("sum(shr_pjt_wvl_qy * shr_prr_grs_rvn_a) AS prior_gross"),
        expr("sum(shr_pjt_wvl_qy * shr_prr_net_rvn_a) AS prior_net"),
    ]


def aggregate_prior_revenue(shipper_services: DataFrame) -> DataFrame:
    """Count account rows and sum their prior-period gross and net revenue per group."""
    return shipper_services.groupBy(GROUP_KEY).agg(*_account_agg_exprs())


def _aggregate_prior_revenue_by_tier(shipper_services: DataFrame) -> DataFrame:
    return shipper_services.groupBy(*GROUP_KEY, expr("ra_tri_nr AS billing_tier")).agg(
        *_account_agg_exprs()
    )


def most_frequent_tier(count_col: str) -> Column:
    """Return an aggregate selecting the non-null tier with the highest count. Ties go to the smallest tier."""
    sort_key = struct((-col(count_col)).alias("rank"), "billing_tier")
    return F.min(when(col("billing_tier").isNotNull(), sort_key))["billing_tier"].alias(
        "billing_tier"
    )


def competitor_net_price() -> Column:
    """Return the seller-entered price, falling back to the estimate if it is 0 (not entered). Nulls are preserved."""
    keyed_price = col("cpe_svc_rpp_a")
    return when(keyed_price == 0, col(ESTIMATE)).otherwise(keyed_price)


def _aggregate_account_rows(
    shipper_services: DataFrame, rules: Rules, tiers: bool
) -> DataFrame:
    """Return one row per counted line, with its tier, its ``copies`` and the group's prior revenue."""
    if not tiers:
        facts = aggregate_prior_revenue(shipper_services).withColumn(
            "billing_tier", lit(None).cast("string")
        )
    elif rules.line_per_account:
        # Each window partition has one row per tier, regardless of the number of accounts in the group.
        group_totals = {
            name: F.sum(name).over(Window.partitionBy(GROUP_KEY))
            for name in _PRIOR_REVENUE
        }
        facts = _aggregate_prior_revenue_by_tier(shipper_services).withColumns(
            group_totals
        )
    else:
        sum_exprs = [F.sum(name).alias(name) for name in _PRIOR_REVENUE]
        tier_totals = _aggregate_prior_revenue_by_tier(shipper_services)
        facts = tier_totals.groupBy(GROUP_KEY).agg(
            most_frequent_tier("account_rows"), *sum_exprs
        )
    return facts.withColumn(
        "copies", expr("account_rows" if rules.line_per_account else "1L")
    )


def build_counted_lines(
    groups: DataFrame,
    shipper_services: DataFrame,
    target_prices: DataFrame | None,
    rules: Rules = DEFAULT_RULES,
    *,
    tiers: bool = True,
    keep_superseded: bool = False,
) -> DataFrame:
    """Build the line table in counted form. A group without account rows gets one line with a null tier.

    Pass ``target_prices=None`` or ``tiers=False`` to skip the guidance or tier shuffles and leave those
    columns null. ``keep_superseded`` avoids two more shuffles: each group gets its own latest guidance
    and price factor, and ``aggregate_product_totals`` later sets superseded amounts to null.
    """
    facts = _aggregate_account_rows(shipper_services, rules, tiers)
    if target_prices is None:
        facts = facts.withColumns(dict.fromkeys(PRICES, lit(None).cast("double")))
    else:
        prices = (
            get_latest_group_prices(target_prices)
            if keep_superseded
            else get_effective_prices(target_prices, rules.scope)
        )
        facts = facts.join(prices, GROUP_KEY, "full")
    derived_columns = {
        "competitor": competitor_label("cpe_crr_nr", rules.main_competitor_codes),
        "competitor_price": competitor_net_price(),
        **{
            f"weekly_{name}": col(name) / rules.prior_period_weeks
            for name in _PRIOR_REVENUE
        },
    }
    select_exprs = [f"{source} AS {name}" for name, source in LINE_COLUMNS.items()]
    lines = join_skewed(groups, facts, GROUP_KEY).withColumns(derived_columns)
    return lines.selectExpr(
        *select_exprs,
        "nvl(copies, 1) AS copies",
        *([FACTOR] if keep_superseded else []),
    )


def build_service_lines(
    groups: DataFrame,
    shipper_services: DataFrame,
    target_prices: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the exploded line table, with one row per service group and account row.

    If ``rules.line_per_account`` is false, each group has a single row with its most frequent tier.
    """
    counted_lines = build_counted_lines(groups, shipper_services, target_prices, rules)
    if not rules.line_per_account:
        return counted_lines.drop("copies")
    return repeat_rows(counted_lines, spread_by=[BID_NUMBER, GROUP]).drop("copy")


def prepare_lines(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Classify lines by product and drop unreliable products. Already classified input is returned unchanged."""
    if "product" in map(str.lower, lines.columns):
        return lines
    trimmed_lines = lines.withColumn("competitor", strip_whitespace("competitor"))
    return drop_unreliable_products(classify_lines(trimmed_lines, lookup))
