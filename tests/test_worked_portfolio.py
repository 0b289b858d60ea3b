"""Tests that compare query results on a synthetic five-bid portfolio with hand-calculated rows."""

import math
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from bidlens.plans import features
from bidlens.queries.catalog import discover_queries
from bidlens.queries.features import feature_drift
from bidlens.rules import Rules
from bidlens.session import temporary_settings
from bidlens.sources.schemas import BID, GROUP
from bidlens.sources.tables import read_parquet_tables
from tests.support import make_response, assert_rows_equal, create_df, table


def make_service_group(bid, group_number, service, carrier, volume, *prices):
    """Build a service group row. `prices` are list, freight list, marginal cost, full cost and entered competitor price."""
    return (
        bid,
        group_number,
        "N",
        service,
        "F",
        None,
        carrier,
        None,
        volume,
        None,
        *prices,
    )


PORTFOLIO = {
    "service_products": [
        ("1DA", "A", "N", "F"),
        ("GND_Com", "G", "N", "F"),
        ("Unknown", "U", "N", "F"),
    ],
    "incentive_caps": [
        (0, "1DA", 0, 500, 0.3),
        (1, "1DA", 500, 1e9, 0.5),
        (0, "GND_Com", 0, 1e9, 0.4),
    ],
    "bids": [
        ("B1", "A", "2024-01-15", "2024-01-08", "2024-01-01", 1, "1", None),
        ("B2", "R", "2024-03-29", "2024-03-08", "2024-03-01", 1, "1", None),
        ("B3", "P", "2024-03-11", "2024-03-01", "2024-03-01", 2, "1", None),
        ("B4", "P", "2024-06-03", "2024-01-01", "2024-01-01", 2, "1", None),
    ],
    "shippers": [
        ("B1", "X", 1, 10),
        ("B1", "Y", 1, 10),
        ("B2", "X", 1, 10),
        ("B3", "Z", 2, 20),
    ]
    + [("B4", "Z", 2, 20)] * 2,
    "service_groups": [
        make_service_group("B1", "001", "A", 15, 10, 20, 10, 4, 5, 7),
        make_service_group("B1", "002", "G", 21, 20, 5, 5, 3, 4, 0),
        make_service_group("B2", "001", "A", 21, 40, 20, 10, 4, 5, 2),
        make_service_group("B3", "001", " a", None, 5, 10, 10, 1, 1, 0),
        make_service_group("B5", "001", "U", None, 1, 30, 10, 1, 1, 0),
    ],
    "shipper_services": [
        ("B1", "001", "X", "01", 4, 20, None, None),
        ("B1", "001", "Y", "02", 6, 20, None, None),
        ("B2", "001", "X", "01", 30, 20, None, None),
        ("B3", "001", "Z", "01", 5, 10, None, None),
        ("B4", "001", "W", "01", 1, 10, None, None),
        ("B4", "001", "Z", "01", None, 10, None, None),
    ],
    "target_prices": [
        ("B1", "001", "F", 9, 9, 9, 9, 1),
        ("B1", "001", "F", 8, 6, 5, 7, 2),
        ("B1", "001", "W", 7, 5, 6, None, 2),
        ("B1", "002", "F", 5, 4, 2, 4.5, 1),
        ("B2", "001", "F", 5, 6, 3, 7, 3),
    ],
    "zone_weights": [
        ("B1", "001", "0", zone, "LB", "1", n)
        for zone, n in (("2", 10), ("2", 0.5), ("ALL", 99))
    ],
    "ceiling_services": [("B1", "001"), ("B1", "001"), ("B2", "009")],
    "incentive_cells": [
        *[("B1", "001", "P", 0.2, 0.1, 0.3)] * 2,
        ("B1", "001", "C", 0.1, None, 0.3),
        ("B2", "001", "P", 0.5, 0.4, 0.6),
        ("B2", "009", "P", 0.1, 0.1, 0.1),
    ],
    "accessorials": [{BID: "B1", GROUP: "003", "asy_svc_typ_cd": "RES"}],
    "model_responses": [
        make_response(1, 0.25),
        *[make_response(2, 0.3505, minute=10)] * 2,
        make_response(3, 0.25, minute=5),
        make_response(4, 0.0625, group="002"),
        make_response(5, 0.45, bid="B2"),
        make_response(6, 0.1, group="003"),
        make_response(7, None, minute=20),
        make_response(8, 0.1235, group=None)
        | {"product_mode": "ACY", "asy_svc_typ_cd": "RES"},
    ],
}

NATIONAL = (2, 1, 1, 0, 0.5, 3)
MAJOR = (2, 0, 1, 1, 0, 22)
SLOPE = 0.3 / math.log(2)

EXPECTED = {
    "ceiling_incentives": [
        ("B1", "001", 0.2, 0.1, 0.3, "N", "A", "F"),
        ("B1", "001", 0.1, None, 0.3, "N", "A", "F"),
    ],
    "latest_target_prices": [
        ("B1", "001", 2, 8, 6, 6, 7, True, False),
        ("B1", "002", 1, 5, 4, 2, 4.5, False, False),
        ("B2", "001", 3, 5, 6, 3, 7, True, True),
    ],
    "first_accounts": [
        ("B1", "Y", 120),
        ("B1", "X", 80),
        ("B2", "X", 600),
        ("B3", "Z", 50),
        ("B4", "W", 10),
    ],
    "top_accounts_per_bid": [
        ("B1", 1, "Y", 120, 0.6),
        ("B1", 2, "X", 80, 0.4),
        ("B2", 1, "X", 600, 1),
        ("B3", 1, "Z", 50, 1),
        ("B4", 1, "W", 10, 1),
        ("B4", 2, "Z", None, None),
    ],
    "final_recommendations": [
        ("B1", "001", 2, 0.351, 0, 1, 2, True),
        ("B1", "002", 4, 0.063, 0, 1, 1, True),
        ("B2", "001", 5, 0.45, 0, 1, 1, False),
    ],
    "capped_recommendations": [
        ("B1", "001", "1DA", 0.351, 0.3, 0.3, True),
        ("B1", "002", "GND_Com", 0.063, 0.4, 0.063, False),
        ("B2", "001", "1DA", 0.45, 0.5, 0.45, False),
    ],
    "distinct_recommendations": [
        ("B1", "001", 0.25, 0, 1, datetime(2024, 1, 1, 0, 5)),
        ("B1", "001", 0.3505, 0, 1, datetime(2024, 1, 1, 0, 10)),
        ("B1", "002", 0.0625, 0, 1, datetime(2024, 1, 1)),
        ("B2", "001", 0.45, 0, 1, datetime(2024, 1, 1)),
    ],
    "answer_dispositions": [
        (1, "B1", "001", "superseded"),
        (2, "B1", "001", "published"),
        (3, "B1", "001", "superseded"),
        (4, "B1", "002", "no_proposed_cell"),
        (5, "B2", "001", "outside_rollout"),
        (6, "B1", "003", "surcharge_group"),
        (7, "B1", "001", "incomplete"),
        (8, "B1", None, "surcharge_answer"),
    ],
    "publish_cell_changes": [("B1", "001", 0.2, 0.1, 0.3, 2, 0.351, 0, 1)] * 2,
    "validate_extract": [
        ("B1", 1, 2, 2, 2, 2, 4, 2, 1, True),
        ("B2", 1, 1, 1, 1, 1, 1, 0, 0, True),
        ("B3", 1, 1, 1, 0, 1, 0, 0, 0, False),
        ("B4", 1, 2, 0, 0, 2, 0, 0, 0, False),
        ("B5", 0, 0, 1, 0, 0, 0, 0, 0, False),
    ],
    "bid_attrition": [
        ("B1", "complete", True),
        ("B2", "complete", True),
        ("B3", "no_mapped_product", False),
        ("B4", "no_service_groups", False),
        ("B5", "only_unreliable_products", False),
    ],
    "unmapped_service_codes": [("N", " a", "F", 1, 1, 50, "1DA")],
    "volume_reconciliation": [
        ("B1", "001", 10, 10, 10.5, "ok", "ok"),
        ("B1", "002", 20, None, None, "missing", "missing"),
        ("B2", "001", 40, 30, None, "mismatch", "missing"),
        ("B3", "001", 5, 5, None, "ok", "missing"),
        ("B4", "001", None, 1, None, "missing", "missing"),
        ("B5", "001", 1, None, None, "missing", "missing"),
    ],
    "orphan_rows_audit": [
        ("shippers", "bids", 6, 0, 0),
        ("service_groups", "bids", 5, 1, 1),
        ("shipper_services", "bids", 6, 0, 0),
        ("target_prices", "bids", 5, 0, 0),
        ("zone_weights", "bids", 3, 0, 0),
        ("ceiling_services", "bids", 3, 0, 0),
        ("incentive_cells", "bids", 5, 0, 0),
        ("accessorials", "bids", 1, 0, 0),
        ("shipper_services", "service_groups", 6, 2, 1),
        ("target_prices", "service_groups", 5, 0, 0),
        ("zone_weights", "service_groups", 3, 0, 0),
        ("ceiling_services", "service_groups", 3, 1, 1),
        ("incentive_cells", "service_groups", 5, 1, 1),
        ("accessorials", "service_groups", 1, 1, 1),
        ("shipper_services", "shippers", 6, 1, 1),
    ],
    "repeated_keys_audit": [
        ("shippers", 6, 5, 5, 0, 2),
        ("service_groups", 5, 5, 5, 0, 1),
        ("shipper_services", 6, 6, 6, 0, 1),
        ("target_prices", 5, 5, 5, 0, 1),
        ("zone_weights", 3, 3, 2, 1, 2),
        ("incentive_cells", 5, 4, 4, 0, 2),
    ],
    "keyed_price_reality_check": [
        ("B1", "001", 0.3, 0.2, True, 7),
        ("B2", "001", 0.8, 0.5, False, 5),
    ],
    "tier_fan_out_overstatement": [
        ("1DA", 2, 3, 1000, 1200, 1.2),
        ("GND_Com", 1, 1, 100, 100, 1),
    ],
    "win_rate_rollup": [
        ("district", "National", 1, 10, *NATIONAL),
        ("district", "Major", 2, 20, *MAJOR),
        ("region", "National", 1, None, *NATIONAL),
        ("region", "Major", 2, None, *MAJOR),
        ("category", "National", None, None, *NATIONAL),
        ("category", "Major", None, None, *MAJOR),
        ("all", None, None, None, 4, 1, 2, 1, 1 / 3, 28 / 3),
    ],
    "win_rate_by_price_gap": [(75, 1, 1, 1, 100 * 140 / 180), (120, 1, 0, 0, 120)],
    "rollout_comparison": [
        (category, 1, 1, 1, 0, 1, math.sqrt(2)) for category in ("National", "All")
    ],
    "top_open_bids_by_district": [("B3", 20, 1, "Z", 10, 50)],
    "competitor_share_by_region": [
        (1, "1DA", 15, "FedEx", 1, 200, 0.2),
        (1, "1DA", 21, "Other", 1, 800, 0.8),
        (1, "GND_Com", 21, "Other", 1, 100, 1),
        (None, "Unknown", None, "Other", 1, 30, 1),
    ],
    "monthly_product_trend": [
        ("1DA", date(2024, 1, 1), 1, 200, 200, 200, None),
        ("1DA", date(2024, 2, 1), 0, 0, 0, 200, None),
        ("1DA", date(2024, 3, 1), 1, 800, 0, 1000, None),
        ("GND_Com", date(2024, 1, 1), 1, 100, 100, 100, None),
    ],
    "margin_at_target": [
        ("B1", 2, 140, 100, 130, 130 / 140, 1),
        ("B2", 1, 240, 160, 200, 200 / 240, 1),
    ],
    "publish_revenue_impact": [
        ("1DA", True, 1, 100, 80, 64.9, 1, 0),
        ("1DA", False, 1, 400, 200, 220, 0, 1),
    ],
    "peer_discount_benchmark": [
        ("B1", "1DA", 1, 0.4, 2, 0.55, 0.67, False),
        ("B2", "1DA", 1, 0.7, 2, 0.55, 0.67, True),
    ],
    "review_incentive_caps": [
        ("1DA", 0, 0.3, 1, 1, 0.4, 0.4),
        ("1DA", 500, 0.5, 0, 0, None, 0.4),
        ("GND_Com", 0, 0.4, 0, 0, None, None),
    ],
    "discount_curve_fit": [("1DA", 2, 0.4 - SLOPE * math.log(400), SLOPE, 0)],
    "product_feature_profile": [
        ("1DA", "list_rev_wkly", 2, 0, 400, 800, 600, 200),
        ("1DA", "targetlow_inc", 2, 0, 0.4, 0.7, 0.55, 0.15),
        ("GND_Com", "list_rev_wkly", 1, 0, 100, 100, 100, 0),
        ("GND_Com", "targetlow_inc", 1, 1, None, None, None, None),
    ],
    "master_table_portfolio_scope": [
        ("B1", None, -1 / 6, 147),
        ("B1", None, 1 / 3, 147),
        ("B2", 0.7, -1 / 6, 87),
    ],
}

# For these queries, the expected values cover only part of the result.
RESULT_PROJECTIONS = {
    "discount_curve_fit": lambda df: df.selectExpr(
        "* EXCEPT (rmse)", "round(rmse, 7) AS rmse"
    ),
    "product_feature_profile": lambda df: df.where(
        "feature IN ('list_rev_wkly', 'targetlow_inc')"
    ),
    "master_table_portfolio_scope": lambda df: df.select(
        "bidnumber", "targetlow_inc", "pct_rev_freight_centered", "bid_proposed_lag"
    ),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("portfolio")
    for name, rows in PORTFOLIO.items():
        pq.write_table(table(spark, name, rows).toArrow(), path / f"{name}.parquet")
    return str(path)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, folder, name):
    result_df = discover_queries()[name](spark, folder)
    result_df = (
        RESULT_PROJECTIONS[name](result_df) if name in RESULT_PROJECTIONS else result_df
    )
    assert_rows_equal(result_df, create_df(spark, result_df.schema, EXPECTED[name]))


def test_feature_drift_between_january_and_march(spark, folder):
    drift_df = feature_drift(spark, folder, recent_from=datetime(2024, 3, 1))
    expected = [
        ("1DA", "targetlow_inc", 1, 1, 0, 0, 1.0),
        ("1DA", "pct_rev_freight", 1, 1, 0, 0, 0.0),
        ("GND_Com", "targetlow_inc", 0, 0, 1, 0, None),
        ("GND_Com", "pct_rev_freight", 1, 0, 0, 0, None),
    ]
    assert_rows_equal(
        drift_df.where("feature IN ('targetlow_inc', 'pct_rev_freight')"), expected
    )


def test_master_table_applies_date_formats_regardless_of_time_zone(spark, folder):
    # This status timestamp falls in New York's daylight saving time gap.
    header = ("B1", "A", "03/10/2024 02:30", "2024-03-01", "01.02.2024", 1, "1", None)
    tables = (
        read_parquet_tables(spark, folder)
        .using(bids=table(spark, "bids", [header]))
        .for_bids("B1")
    )
    with temporary_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        master_row = features.build_master(
            tables, Rules(date_formats=("MM/dd/yyyy HH:mm", "dd.MM.yyyy"))
        ).first()
    assert master_row.bid_statusdate == datetime(2024, 3, 10, 2, 30)
    assert (master_row.bid_proposed_lag, master_row.bid_month_of_bid) == (9, 2)
