"""Tests for bid header and service line transformations, using inputs small enough to verify by hand."""

from datetime import date, datetime

import pytest

from bidlens.operators import accounts, headers, lines, prices
from bidlens.plans import transform
from bidlens.rules import Rules
from bidlens.sources.schemas import ACCOUNT, BID, GROUP, SchemaError
from tests.support import assert_rows_equal, create_bid_tables, create_df, table

HEADER = (
    "bidnumber string, status string, statusdate string, proposeddate string, initiationdate string, "
    "category string, region int, district int, leadaccount string"
)


def share(account, tier=None, volume=1.0, price=1.0, bid="B1"):
    return (bid, "001", account, tier, volume, price, 26.0, 13.0)


def test_region_and_district_are_chosen_independently_with_ties_broken_by_lowest_value(
    spark,
):
    shippers = [
        ("B1", "a", 2, 9),
        ("B1", "b", 1, 7),
        ("B1", "c", None, 9),
        ("B1", "d", None, None),
    ]
    df = table(spark, "shippers", [*shippers, ("B2", "a", None, None)])
    assert_rows_equal(accounts.sales_territory(df), [("B1", 1, 9), ("B2", None, None)])


@pytest.mark.parametrize(("rule", "lead"), [("number", "A"), ("revenue", "B")])
def test_header_requires_shipper_and_account(spark, rule, lead):
    tables = create_bid_tables(
        spark,
        bids=[{BID: bid} for bid in ("B1", "B2", "B3")],
        shippers=[("B1", "A", 1, 1), ("B2", "A", 1, 1)],
        shipper_services=[
            share("A"),
            share("B", price=100.0),
            share(None, bid="B2"),
            share("A", bid="B3"),
        ],
    )
    headers_df = transform.build_headers(tables, Rules(lead_account_by=rule))
    assert_rows_equal(headers_df.select("bidnumber", "leadaccount"), [("B1", lead)])


def test_rules_reject_invalid_scope():
    with pytest.raises(ValueError, match="batch"):
        Rules(scope="batch")


def test_proposal_expires_after_ninety_days(spark):
    status_dates = {"B90": "2023-04-01", "B91": "2023-04-02", "Bnull": "9999-12-31"}
    rows = [
        {
            "bidnumber": bid,
            "status": "P",
            "proposeddate": "2023-01-01",
            "statusdate": status_date,
        }
        for bid, status_date in status_dates.items()
    ]
    columns = ("bidnumber", "proposed_lag", "status_updated", "win_flag_updated")
    bid_scope_df = headers.prepare_headers(create_df(spark, HEADER, rows)).select(
        *columns
    )
    assert_rows_equal(
        bid_scope_df,
        [
            ("B90", 90, "P", "Unclassified"),
            ("B91", 91, "R", "0"),
            ("Bnull", None, "P", "Unclassified"),
        ],
    )
    portfolio_scope_df = headers.prepare_headers(
        create_df(spark, HEADER, rows), Rules(scope="portfolio")
    ).select(*columns)
    assert_rows_equal(portfolio_scope_df, [(bid, 91, "R", "0") for bid in status_dates])


def test_request_reason_is_the_only_optional_column(spark):
    raw_df = create_df(spark, HEADER, [{"bidnumber": "B1"}])
    prepared_df = headers.prepare_headers(raw_df)
    assert_rows_equal(
        prepared_df.select("requestreason", "request_reason_descr"),
        [("1", "RETENTION")],
    )
    assert headers.prepare_headers(prepared_df) is prepared_df
    with pytest.raises(SchemaError, match="district"):
        headers.prepare_headers(raw_df.drop("district"))


def test_parses_typed_dates_and_configured_formats(spark):
    schema = "statusdate timestamp_ntz, proposeddate date, initiationdate string"
    rows = [
        (datetime(2023, 5, 6, 7, 8, 9), date(2023, 5, 1), "04/30/2023"),
        (None, date(9999, 12, 31), "never"),
    ]
    parsed_df = headers.parse_bid_dates(create_df(spark, schema, rows), ["MM/dd/yyyy"])
    expected = (
        datetime(2023, 5, 6, 7, 8, 9),
        datetime(2023, 5, 1),
        datetime(2023, 4, 30),
    )
    assert_rows_equal(parsed_df, [expected, (None, None, None)])


def test_effective_prices_use_latest_version_per_bid_or_portfolio(spark):
    target_prices_df = table(
        spark,
        "target_prices",
        [
            ("B1", "001", "F", 1.0, 1.0, 1.0, 1.0, 1),
            ("B2", "001", "F", 9.0, 2.0, None, None, 2),
            ("B2", "001", "W", 3.0, 8.0, 4.0, None, 2),
            ("B2", "002", "F", 5.0, 5.0, 5.0, 5.0, 1),
        ],
    )
    aggregated_row = ("B2", "001", 9.0, 8.0, 4.0, None)
    assert_rows_equal(
        prices.get_effective_prices(target_prices_df),
        [("B1", "001", 1.0, 1.0, 1.0, 1.0), aggregated_row],
    )
    assert_rows_equal(
        prices.get_effective_prices(target_prices_df, "portfolio"), [aggregated_row]
    )


def test_builds_one_line_per_account_row_unless_disabled(spark):
    tables = create_bid_tables(
        spark,
        service_groups=[{BID: "B1", GROUP: "001"}, {BID: "B1", GROUP: "002"}],
        shipper_services=[share("A", "02"), share("B", "02"), share("C", "01")],
    )
    columns = (GROUP, "billing_tier", "priorgrossrevenue")
    unmatched_row = ("002", None, None)
    per_account_df = transform.build_lines(tables).select(*columns)
    assert_rows_equal(
        per_account_df,
        [("001", "02", 6.0), ("001", "02", 6.0), ("001", "01", 6.0), unmatched_row],
    )
    per_group_df = transform.build_lines(tables, Rules(line_per_account=False)).select(
        *columns
    )
    assert_rows_equal(per_group_df, [("001", "02", 6.0), unmatched_row])


def test_estimate_replaces_zero_but_not_null_competitor_price(spark):
    entered_prices = {"001": 0.0, "002": None, "003": 7.0}
    tables = create_bid_tables(
        spark,
        service_groups=[
            {BID: "B1", GROUP: group, "cpe_svc_rpp_a": price}
            for group, price in entered_prices.items()
        ],
        target_prices=[
            ("B1", group, "F", 5.0, None, None, None, 1) for group in entered_prices
        ],
    )
    lines_df = transform.build_lines(tables).select(GROUP, "comp_net_rev_pp")
    assert_rows_equal(lines_df, [("001", 5.0), ("002", None), ("003", 7.0)])


def test_drops_unreliable_products_and_keeps_unmapped_lines(spark):
    lookup_df = table(
        spark,
        "service_products",
        [("1DA", "AIR", "N", "F"), ("Unknown", "ODD", "N", "F")],
    )
    schema = (
        "competitor string, svm_typ_cd string, mvm_drc_cd string, svc_fea_typ_cd string"
    )
    raw_df = create_df(
        spark,
        schema,
        [("FedEx\t", service, "N", "F") for service in ("AIR", "ODD", "air", None)],
    )
    prepared_df = lines.prepare_lines(raw_df, lookup_df)
    assert_rows_equal(
        prepared_df.select("competitor", "product"),
        [("FedEx", "1DA"), ("FedEx", None), ("FedEx", None)],
    )
    assert lines.prepare_lines(prepared_df, lookup_df) is prepared_df
    with pytest.raises(SchemaError, match="mvm_drc_cd"):
        lines.prepare_lines(raw_df, lookup_df.drop("mvm_drc_cd"))


def test_shippers_are_sorted_and_ranked_within_bid(spark, as_if_large):
    shippers = [
        ("B2", "A"),
        ("B1", None),
        ("B1", "A"),
        ("B1", "b"),
        ("B1", "b"),
        ("B1", "C"),
    ]
    sorted_df = accounts.sort_shippers(
        table(spark, "shippers", [(*row, 1, 1) for row in shippers])
    )
    actual = [(row[BID], row[ACCOUNT], row.position) for row in sorted_df.collect()]
    assert actual == [("B1", "b", 1)] * 2 + [
        ("B1", "C", 3),
        ("B1", "A", 4),
        ("B1", None, 5),
        ("B2", "A", 1),
    ]


def test_accounts_are_sorted_by_descending_revenue_within_bid(spark):
    rows = [
        share("A", price=None),
        share("C", price=5.0),
        share("B", price=5.0),
        share("D", bid="B0"),
    ]
    revenue_df = accounts.account_revenue(table(spark, "shipper_services", rows))
    assert [row[ACCOUNT] for row in accounts.sort_accounts(revenue_df).collect()] == [
        "D",
        "B",
        "C",
        "A",
    ]
