"""Feature aggregations: roll up lines to products, and products to bids.

Lines are pre-aggregated per product before any grouping by bid alone. A bid then has one row per
product regardless of its line count, so even a national contract does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from bidlens.functions.numbers import TOLERANCE
from bidlens.operators.catalog import drop_unmapped_products
from bidlens.operators.prices import FACTOR
from bidlens.rules import (
    DEFAULT_RULES,
    MAIN_COMPETITOR,
    MODES,
    RESIDENTIAL_PRODUCTS,
    Rules,
)
from bidlens.sources.schemas import BID_NUMBER, PRODUCT_KEY

LIST_REVENUE = "list_rev_wkly"
FREIGHT_REVENUE = "list_rev_freight_wkly"

# Weekly line-level measures, additive across products and bids.
MEASURES = {
    LIST_REVENUE: "volume * list_rev_pp",
    FREIGHT_REVENUE: "volume * list_rev_pp_freight",
    "marginal_cost_wkly": "volume * marginal_cost_pp",
    "total_volume_wkly": "volume",
    "total_prior_volume_wkly": "prior_volume",
    "comp_net_rev_wkly": "volume * comp_net_rev_pp",
    "target_high_rev_wkly": "volume * target_high_rev_pp",
    "target_low_rev_wkly": "volume * target_low_rev_pp",
    "priornetrevenue_wkly": "priornetrevenue",
    "priorgrossrevenue_wkly": "priorgrossrevenue",
    "comp_keyed_rev_wkly": "volume * comp_keyed_rev_pp",
    "comp_est_rev_wkly": "volume * comp_est_rev_pp",
}

# The sets of products whose revenue is summed per bid.
PRODUCT_SETS = {
    "dom_gnd": MODES["GND"],
    "dom_air": MODES["AIR"],
    "dom_gnd_resi_usps": RESIDENTIAL_PRODUCTS,
    "imp_exp": MODES["IE"],
    "air_cwt": MODES["AIR_CWT"],
    "gnd_cwt": MODES["GND_CWT"],
}

# Prefix for all bid-level columns.
BID_PREFIX = "bid_"


def _line_amount_exprs(rules: Rules) -> dict[str, str]:
    """Build SQL for the measures and list-revenue-weighted amounts. Revenue of exactly 0 is replaced first."""
    amounts = dict(MEASURES)
    for name in (LIST_REVENUE, FREIGHT_REVENUE):
        amounts[name] = (
            f"if({MEASURES[name]} = 0, double({float(rules.zero_revenue)}), {MEASURES[name]})"
        )
    revenue = amounts[LIST_REVENUE]
    return {
        **amounts,
        "density_sum": f"true_density * {revenue}",
        "main_competitor_rev": f"if(competitor = '{MAIN_COMPETITOR}', {revenue}, NULL)",
    }


def compute_weekly_measures(
    lines: DataFrame, rules: Rules = DEFAULT_RULES, extra_exprs: Sequence[str] = ()
) -> DataFrame:
    """Compute weekly amounts for each line mapped to a product, multiplied by ``copies`` if that column exists."""
    copies = "copies" if "copies" in lines.columns else "1L"
    return drop_unmapped_products(lines).selectExpr(
        *PRODUCT_KEY,
        "billing_tier",
        "competitor",
        *extra_exprs,
        f"{copies} AS copies",
        *[
            f"({amount}) * {copies} AS {name}"
            for name, amount in _line_amount_exprs(rules).items()
        ],
    )


def _amount_sum_exprs(rules: Rules) -> list[Column]:
    return [F.expr(f"sum({name}) AS {name}") for name in _line_amount_exprs(rules)]


def _collect_label_amounts(label_col: str, amount_col: str) -> str:
    """Build SQL that collects (label, amount) structs for a small group, skipping rows where either is null."""
    entry_sql = f"named_struct('label', {label_col}, 'amount', double({amount_col}))"
    return f"collect_list(if({label_col} IS NOT NULL AND {amount_col} IS NOT NULL, {entry_sql}, NULL))"


def top_label_by_amount(entries_col: str) -> Column:
    """Return the label with the largest total in a (label, amount) array, or null if empty. Ties go to the smallest."""
    total = f"aggregate({entries_col}, 0D, (so_far, c) -> so_far + if(c.label = name, c.amount, 0D))"
    totals = f"transform(array_distinct({entries_col}.label), name -> named_struct('name', name, 'total', {total}))"
    top_labels = f"transform(array({totals}), t -> filter(t, x -> x.total >= array_max(t.total) - {TOLERANCE}))[0]"
    return F.expr(
        f"if(size({entries_col}) = 1, {entries_col}[0].label, array_min({top_labels}.name))"
    )


def _nullify_superseded_amounts(
    partial_totals: DataFrame, max_factors: DataFrame
) -> DataFrame:
    """Set amounts to null if they derive from guidance below the bid's maximum price factor."""
    is_current = col(FACTOR) == col("top_factor")
    keep_conditions = dict.fromkeys(
        ("comp_est_rev_wkly", "target_high_rev_wkly", "target_low_rev_wkly"), is_current
    )
    keep_conditions["comp_net_rev_wkly"] = is_current | col("is_keyed")
    joined = partial_totals.join(
        max_factors.toDF(BID_NUMBER, "top_factor"), BID_NUMBER, "left"
    )
    return joined.withColumns(
        {
            name: when(condition, col(name))
            for name, condition in keep_conditions.items()
        }
    )


def aggregate_product_totals(
    lines: DataFrame, rules: Rules = DEFAULT_RULES, max_factors: DataFrame | None = None
) -> DataFrame:
    """Sum the weekly amounts per bid and product. A sum over only nulls is null, not 0.

    ``major_competitor`` is the top competitor by list revenue, and ``billing_tier`` is the top tier by line count.
    Lines that keep superseded guidance require per-bid ``max_factors``, which are applied after pre-aggregation.
    """
    sum_exprs = _amount_sum_exprs(rules)
    guidance_keys = (
        {}
        if max_factors is None
        else {FACTOR: FACTOR, "is_keyed": "comp_keyed_rev_pp != 0"}
    )
    partial_totals = (
        compute_weekly_measures(
            lines, rules, [f"{expr} AS {name}" for name, expr in guidance_keys.items()]
        )
        .groupBy(*PRODUCT_KEY, "billing_tier", "competitor", *guidance_keys)
        .agg(*sum_exprs, F.expr("sum(copies) AS copies"))
        # Every downstream grouping, window and join key starts with the bid, so they all reuse this shuffle.
        .repartition(BID_NUMBER)
    )
    competitor_revenues = F.expr(_collect_label_amounts("competitor", LIST_REVENUE))
    tier_counts = F.expr(_collect_label_amounts("billing_tier", "copies"))
    return (
        (
            partial_totals
            if max_factors is None
            else _nullify_superseded_amounts(partial_totals, max_factors)
        )
        .groupBy(PRODUCT_KEY)
        .agg(
            *sum_exprs, competitor_revenues.alias("rivals"), tier_counts.alias("tiers")
        )
        .withColumns(
            {
                "major_competitor": top_label_by_amount("rivals"),
                "billing_tier": top_label_by_amount("tiers"),
            }
        )
        .drop("rivals", "tiers")
    )


def _bid_agg_exprs() -> dict[str, str]:
    """Build SQL aggregates over a bid's product totals, usable in a ``groupBy`` or over a window."""
    agg_exprs = {name: f"sum({name})" for name in MEASURES}
    for name, products in PRODUCT_SETS.items():
        is_member = f"product IN ({', '.join(map(repr, products))})"
        agg_exprs[f"{name}_rev"] = f"sum(if({is_member}, {LIST_REVENUE}, 0))"
        agg_exprs[f"only_{name}"] = f"bool_and({is_member})"
    agg_exprs |= {
        "squared_rev": f"sum({LIST_REVENUE} * {LIST_REVENUE})",
        "mean_freight_share": f"avg(try_divide({FREIGHT_REVENUE}, {LIST_REVENUE}))",
        # A product whose revenue nets to zero has no competitor share to contribute.
        "main_competitor_rev": f"sum(if({LIST_REVENUE} != 0, nvl(main_competitor_rev, 0), NULL))",
        # To select the bid's major competitor, attribute each product's full revenue to that product's major competitor.
        "rivals": _collect_label_amounts("major_competitor", LIST_REVENUE),
    }
    return {BID_PREFIX + name: aggregate for name, aggregate in agg_exprs.items()}


def aggregate_bid_totals(totals: DataFrame) -> DataFrame:
    """Aggregate product totals to one row per bid."""
    agg_exprs = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in _bid_agg_exprs().items()
    ]
    return totals.groupBy(BID_NUMBER).agg(*agg_exprs)


def with_bid_sums(totals: DataFrame) -> DataFrame:
    """Add the ``aggregate_bid_totals`` columns to each product row. Spark prunes the unused ones."""
    window_exprs = [
        f"{aggregate} OVER (PARTITION BY {BID_NUMBER}) AS {name}"
        for name, aggregate in _bid_agg_exprs().items()
    ]
    return totals.selectExpr("*", *window_exprs)
