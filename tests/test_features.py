"""Test the master table against a worked example and its required invariants."""

import pytest

from bidlens.operators import bids, products, totals, zones
from bidlens.operators.lines import LINE_COLUMNS
from bidlens.plans import features, transform
from bidlens.queries.customers import lead_account_by_revenue
from bidlens.queries.features import master_table_single_tier
from bidlens.queries.statements import build_statement
from bidlens.rules import DEFAULT_RULES, Rules
from bidlens.sources.schemas import BID, GROUP
from tests.support import assert_matches_sql, assert_rows_equal, create_df, table

TEXT_COLUMNS = ("bidnumber", "product", "competitor", "billing_tier")
LINE_SCHEMA = ", ".join(
    f"{name} {'string' if name in TEXT_COLUMNS else 'double'}"
    for name in (*LINE_COLUMNS, "product")
)

EXAMPLE_LINES = {
    "product": ["GND_Com", "GND_Com", "1DA", "GND_CWT"],
    "competitor": ["FedEx", "Other", "FedEx", "Other"],
    "volume": [30, 10, 10, 1],
    "prior_volume": [10, 10, 20, 0],
    "list_rev_pp": [10, 10, 50, 100],
    "list_rev_pp_freight": [8, 8, 40, 100],
    "marginal_cost_pp": [5, 5, 20, 90],
    "comp_keyed_rev_pp": [6, 0, 0, 120],
    "comp_est_rev_pp": [5, 6, 30, 60],
    "comp_net_rev_pp": [6, 6, 30, 120],
    "target_low_rev_pp": [4, 4, 20, 70],
    "target_high_rev_pp": [6, 6, 32, 90],
    "priorgrossrevenue": [100, 100, None, 50],
    "priornetrevenue": [80, 70, None, 50],
    "true_density": [10, 6, 4, 12],
    "billing_tier": ["02", "01", "03", "01"],
}
EXPECTED_PER_PRODUCT = {
    "product": ["1DA", "GND_CWT", "GND_Com"],
    "list_rev_wkly": [500, 100, 400],
    "list_rev_freight_wkly": [400, 100, 320],
    "pct_fedex": [1, 0, 0.75],
    "true_density": [4, 12, 9],
    "targethigh_inc": [0.2, 0.1, 0.25],
    "targetlow_inc": [0.5, 0.3, 0.5],
    "prior_incentive": [0, 0, 0.25],
    "pct_new_vol": [0, 1, 0.5],
    "pct_rev_freight_centered": [-1 / 15, 2 / 15, -1 / 15],
    "comp_incentive": [0.25, 0, 0.25],
    "comp_ae_keyed_incentive": [None, 0, 0.4375],
    "major_competitor": ["FedEx", "Other", "FedEx"],
    "billing_tier": ["03", "01", "01"],
    "pct_product_rev": [0.5, 0.1, 0.4],
    "mode_weight": [1, None, 1],
    "bidnumberproduct": ["B1_1DA", "B1_GND_CWT", "B1_GND_Com"],
}
EXPECTED_PER_BID = {
    "bid_list_rev_wkly": 1000,
    "bid_pct_fedex": 0.8,
    "bid_gross_or_ratio": 0.49,
    "bid_pct_rev_freight": 0.82,
    "bid_prior_incentive": 0.2,
    "bid_pct_new_vol": 11 / 51,
    "bid_product_reqreason_desc": "PENETRATION_Prod",
    "bid_product_concentration": 0.42,
    "bid_major_competitor": "FedEx",
    "bid_dom_air_centric_flag": 0,
    "bid_comp_rev_keyed_flag": 1,
    "bid_comp_rev_keyed_higher_flag": 0,
    "bid_comp_rev_keyed_lower_flag": 1,
    "bid_proposed_lag": 121,
    "bid_status_updated": "R",
    "bid_win_flag": "Unclassified",
    "bid_win_flag_updated": "0",
    "bid_request_reason_descr": "CONVERSION",
    "bid_wks_since_init": 21,
    "bid_month_of_bid": 1,
}


def create_classified_lines(spark, rows):
    """Create a DataFrame of classified lines, defaulting to bid B1, product 1DA, competitor "Other" and volume 1."""
    defaults = {"bidnumber": "B1", "product": "1DA", "competitor": "Other", "volume": 1}
    return create_df(spark, LINE_SCHEMA, [defaults | row for row in rows])


def compute_bid_features(spark, rows, *columns, rules=DEFAULT_RULES):
    totals_df = totals.aggregate_bid_totals(
        totals.aggregate_product_totals(create_classified_lines(spark, rows), rules)
    )
    return bids.add_bid_features(totals_df, rules).select(*columns)


def test_zero_revenue_counts_as_one_cent_per_line_and_missing_amounts_stay_null(spark):
    totals_df = totals.aggregate_product_totals(
        create_classified_lines(
            spark, [{"list_rev_pp": 0}, {"list_rev_pp": 5, "volume": 0}]
        )
    )
    assert_rows_equal(
        totals_df.select("list_rev_wkly", "comp_keyed_rev_wkly"), [(0.02, None)]
    )


def test_bid_major_competitor_is_weighted_by_total_product_revenue(spark):
    rows = [
        {"competitor": "FedEx", "list_rev_pp": 51},
        {"list_rev_pp": 49},
        {"product": "2DA", "list_rev_pp": 90},
    ]
    assert_rows_equal(
        compute_bid_features(spark, rows, "bid_major_competitor"), [("FedEx",)]
    )


def test_competitors_are_ranked_separately_with_ties_broken_by_smallest_label(spark):
    revenues = {
        "1DA": [("FedEx", 40), ("X", 35), ("Y", 25)],
        "2DA": [("Y", 30.1), ("Y", 30.2), ("X", 60.3), (None, 99), ("x", 1)],
        "3DA": [(None, 500), ("Z", None)],
    }
    rows = [
        {
            "product": product,
            "competitor": label,
            "list_rev_pp": amount,
            "billing_tier": str(amount),
        }
        for product, lines in revenues.items()
        for label, amount in lines
    ]
    major_competitors_df = totals.aggregate_product_totals(
        create_classified_lines(spark, rows)
    ).select("product", "major_competitor")
    assert_rows_equal(
        major_competitors_df, [("1DA", "FedEx"), ("2DA", "X"), ("3DA", None)]
    )
    assert_rows_equal(
        compute_bid_features(spark, rows, "bid_major_competitor"), [("X",)]
    )


def test_volume_dropping_to_zero_is_classified_as_retention(spark):
    rows = [
        {"bidnumber": bid, "volume": 0, "prior_volume": prior}
        for bid, prior in (("gone", 5), ("none", 0))
    ]
    features_df = compute_bid_features(
        spark, rows, "bidnumber", "bid_pct_new_vol", "bid_product_reqreason_desc"
    )
    assert_rows_equal(
        features_df,
        [("gone", 0.0, "RETENTION_Prod"), ("none", None, "PENETRATION_Prod")],
    )


def test_zero_keyed_price_sets_keyed_flag_unless_estimate_exceeds_one(spark):
    cases = {"a": (0, 1, 1), "b": (0, 2, 0), "c": (0, None, 1), "d": (None, 1, 0)}
    rows = [
        {
            "bidnumber": bid,
            "comp_keyed_rev_pp": keyed_price,
            "comp_est_rev_pp": estimate,
        }
        for bid, (keyed_price, estimate, _) in cases.items()
    ]
    features_df = compute_bid_features(
        spark, rows, "bidnumber", "bid_comp_rev_keyed_flag"
    )
    assert_rows_equal(features_df, [(bid, case[-1]) for bid, case in cases.items()])


def test_thresholds_are_configurable_via_rules(spark):
    rows = [{"list_rev_pp": 150}, {"product": "GND_Com", "list_rev_pp": 100}]
    flag_columns = ("bid_dom_air_centric_flag", "bid_list_rev_wkly_lessthan200")
    assert_rows_equal(compute_bid_features(spark, rows, *flag_columns), [(0, 0)])
    custom_rules = Rules(air_centric_share=0.5, small_bid_revenue=300)
    assert_rows_equal(
        compute_bid_features(spark, rows, *flag_columns, rules=custom_rules), [(1, 1)]
    )


def test_freight_share_can_be_centred_on_portfolio_mean(spark):
    rows = [
        {"bidnumber": bid, "list_rev_pp": 10, "list_rev_pp_freight": price}
        for bid, price in (("a", 6), ("b", 8))
    ]
    features_df = products.compute_product_features(
        create_classified_lines(spark, rows), Rules(scope="portfolio")
    )
    assert_rows_equal(
        features_df.select("bidnumber", "pct_rev_freight_centered"),
        [("a", -0.1), ("b", 0.1)],
    )


def test_eight_ounces_is_inclusive_upper_bound_of_lightest_band(spark):
    parcels = [
        ("2", "OZ", "8", 1.0),
        ("2", "OZ", "9", 2.0),
        ("904", "LB", "heavy", 1.0),
        ("ALL", "LB", "1", 4.0),
    ]
    codes = {"mvm_drc_cd": "N", "svc_typ_cd": "S", "svc_fea_typ_cd": "F"}
    profile = zones.compute_zone_weight_profile(
        table(
            spark, "zone_weights", [("B1", "001", "00", *parcel) for parcel in parcels]
        ),
        table(spark, "service_groups", [{BID: "B1", GROUP: "001", **codes}] * 2),
        table(spark, "service_products", [("1DA", "S", "N", "F")]),
    ).first()
    nonzero_shares = {
        name: profile[name] for name in zones.SHARE_COLUMNS if profile[name] != 0
    }
    assert nonzero_shares == {
        "0_0_5_lbs_pct": 0.25,
        "0_5625_1_lbs_pct": 0.5,
        "2_pct": 0.75,
    }


def test_mean_imputation_fills_nulls_except_in_all_null_columns(spark):
    df = create_df(
        spark, "a double, b double", [(0.0, None), (1.0, None), (None, None)]
    )
    imputed_df = zones.impute_column_means(df, ["a", "b"]).drop("was_imputed")
    assert_rows_equal(imputed_df, [(0.0, None), (1.0, None), (0.5, None)])


def test_single_tier_master_does_not_double_count_groups(spark, awkward_dir):
    master_df = master_table_single_tier(spark, awkward_dir)
    expected_sql = f"""SELECT nvp_bid_nr AS bidnumber, product, sum(bid_own_pjt_wvl_qy) AS total_volume_wkly,
                      sum(if(revenue = 0, 0.01, revenue)) AS list_rev_wkly
               FROM ({build_statement("classified_groups")}) WHERE is_modelled GROUP BY ALL"""
    assert_matches_sql(
        master_df.select("bidnumber", "product", "total_volume_wkly", "list_rev_wkly"),
        expected_sql,
        awkward_dir,
    )
    lead_accounts = {
        row[0]: row[1] for row in lead_account_by_revenue(spark, awkward_dir).collect()
    }
    rows_with_lead = master_df.where("bid_leadaccount IS NOT NULL").collect()
    assert rows_with_lead and all(
        row.bid_leadaccount == lead_accounts[row.bidnumber] for row in rows_with_lead
    )
