"""Test incentive recommendations, limits and write-back on small, hand-checkable cases."""

from datetime import datetime

import pytest

from bidlens.operators import limits
from bidlens.operators import recommendations as recs
from bidlens.operators.budget import allocate_discount_budget
from bidlens.sources.schemas import BID, GROUP
from tests.support import make_response, assert_rows_equal, create_df, table


def test_updates_only_proposed_cells_of_rollout_bids(spark):
    responses = [
        make_response(1, 0.1, minute=9),
        make_response(2, 0.2345, minute=9),
        make_response(3, 0.3, minute=1),
        make_response(4, None, minute=20),
        make_response(5, 0.5, group="002"),
        make_response(6, 0.6, group="003"),
        make_response(7, 0.7, bid="B2"),
    ]
    accessorials_df = table(
        spark, "accessorials", [{BID: "B1", GROUP: "002"}, {BID: "B9", GROUP: "001"}]
    )
    unchanged_keys = [
        ("B1", "001", "C"),
        ("B1", "001", "P "),
        ("B1", "001", None),
        ("B1", "002", "P"),
        ("B2", "001", "P"),
    ]
    changed_keys = [("B1", "001", "P")] * 2
    cells_df = table(
        spark,
        "incentive_cells",
        [(*key, 0.9, None, 0.9) for key in unchanged_keys + changed_keys],
    )

    recommendations_df = recs.build_recommendations(
        table(spark, "model_responses", responses), accessorials_df
    )
    updated_df = recs.update_incentive_cells(cells_df, recommendations_df)
    expected = [(*key, 0.9, None, 0.9) for key in unchanged_keys] + [
        (*key, 0.235, 0.0, 1.0) for key in changed_keys
    ]
    assert_rows_equal(updated_df, expected)
    assert_rows_equal(
        recs.update_incentive_cells(updated_df, recommendations_df), expected
    )


def test_accessorial_response_matching_is_null_safe_and_scoped_to_bid(spark):
    codes = {"product_mode": "ACY", "asy_svc_typ_cd": "RES"}
    responses = [make_response(1, 0.1, group="") | codes] * 2 + [
        make_response(2, 0.2, group=None) | codes
    ]
    accessorial_keys = [
        ("B1", "007", "RES"),
        ("B1", "008", "GDL"),
        ("B11", "007", "RES"),
    ]
    accessorials = [
        {BID: bid, GROUP: group, "asy_svc_typ_cd": type_code}
        for bid, group, type_code in accessorial_keys
    ]
    matched_df = recs.match_accessorials(
        table(spark, "model_responses", responses),
        table(spark, "accessorials", accessorials),
    )
    assert_rows_equal(
        matched_df.select(BID, GROUP, "match_count", "incentive_freight"),
        [("B1", "007", 2, 0.2)],
    )


def test_long_history_is_versioned_across_partitions(spark, as_if_large):
    responses = [
        make_response(minute, 0.1 * (minute // 20 % 2), minute=minute)
        for minute in range(60)
    ]
    history_df = recs.build_recommendation_history(
        table(spark, "model_responses", responses * 2), table(spark, "accessorials", [])
    )
    v1_start, v2_start, v3_start = (
        datetime(2024, 1, 1, 0, minute) for minute in (0, 20, 40)
    )
    assert_rows_equal(
        history_df.select("version", "incentive_freight", "valid_from", "valid_to"),
        [
            (1, 0.0, v1_start, v2_start),
            (2, 0.1, v2_start, v3_start),
            (3, 0.0, v3_start, None),
        ],
    )


def test_revenue_on_boundary_uses_upper_band(spark):
    caps_df = table(
        spark,
        "incentive_caps",
        [(0, "1DA", 0.0, 50.0, 0.3), (1, "1DA", 50.0, 80.0, 0.4)],
    )
    cases = [
        ("1DA", 49.99, 0.3),
        ("1DA", 49.99999, 0.4),
        ("1DA", 80.0, None),
        ("1DA", None, None),
        ("2DA", 1.0, None),
    ]
    products_df = create_df(
        spark, "product string, list_rev_wkly double", [case[:2] for case in cases]
    )
    assert_rows_equal(
        limits.add_incentive_cap(products_df, caps_df).drop(limits.BAND_START), cases
    )


def test_accessorial_is_assigned_highest_qualifying_tier(spark):
    cases = {
        "low": (0.05, None),
        "edge": (0.3 - 1e-12, 0.25),
        "between": (0.2, 0.0),
        "unknown": (None, None),
    }
    accessorials_df = table(
        spark,
        "accessorials",
        [{BID: bid, GROUP: "1", "asy_svc_typ_cd": "RES"} for bid in cases],
    )
    metrics = [(bid, "RES", metric) for bid, (metric, _) in cases.items()]
    metrics = create_df(
        spark, f"{BID} string, asy_svc_typ_cd string, metric double", metrics
    )
    tiers_df = limits.assign_accessorial_tiers(
        accessorials_df, metrics, {"RES": {0.3: 0.25, 0.1: 0}}
    )
    assert_rows_equal(
        tiers_df.select(BID, "metric", "incentive"),
        [(bid, *case) for bid, case in cases.items()],
    )


@pytest.mark.parametrize(
    ("budget", "extras"),
    [(0.0, [0.0, 0.0, 0.0]), (0.04, [0.0, 0.05, 0.07]), (0.5, [0.0, 0.05, 0.3])],
)
def test_excess_budget_is_reallocated_from_capped_products(spark, budget, extras):
    schema = "bidnumber string, product string, list_rev_freight_wkly double, targethigh_inc double, off_inc_cap double"
    products_df = create_df(
        spark,
        schema,
        [("B1", name, 100.0, 0.2, cap) for name, cap in zip("abc", (0.1, 0.25, 0.5))],
    )
    allocated_df = allocate_discount_budget(products_df, budget)
    assert_rows_equal(
        allocated_df.select("product", "extra_incentive"),
        zip("abc", extras, strict=True),
    )
