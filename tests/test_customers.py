"""Tests for cross-bid reports, with a skewed broker account spread over many partitions."""

from datetime import date, timedelta

import pytest

from bidlens.reports import customers
from bidlens.sources.schemas import ACCOUNT, BID, STATUS
from tests.support import assert_rows_equal, table

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_account_history_is_point_in_time_correct(spark):
    # Two bids start each day. Three days later, one is won and the other is lost.
    dates = [str(date(2024, 1, 1) + timedelta(days=day)) for day in range(43)]
    bids = [
        {
            BID: f"{status}{day}",
            STATUS: status,
            "nvp_bid_ini_dt": dates[day],
            "bid_sts_eff_dt": dates[day + 3],
        }
        for day in range(40)
        for status in "AR"
    ]
    shippers = [(bid[BID], "broker", 1, 1) for bid in bids] * 2
    history_df = customers.build_account_history(
        table(spark, "bids", bids), table(spark, "shippers", shippers)
    )
    expected = [
        (
            "broker",
            f"{status}{day}",
            2 * day,
            max(day - 3, 0),
            max(day - 3, 0),
            1 if day else None,
        )
        for day in range(40)
        for status in "AR"
    ]
    assert_rows_equal(history_df, expected)


@pytest.mark.parametrize("broker_rows", ["id < 20", "id >= 19980", "id % 1000 = 0"])
def test_finds_account_at_exact_threshold_regardless_of_partitioning(
    spark, broker_rows
):
    shippers_df = spark.range(20_000, numPartitions=4).selectExpr(
        f"if({broker_rows}, 'broker', string(id)) AS {ACCOUNT}"
    )
    assert_rows_equal(
        customers.find_frequent_accounts(shippers_df, min_share=0.001),
        [("broker", 20, 20_000)],
    )


def test_falls_back_to_exact_count_when_min_share_is_too_small_for_sketch(spark):
    shippers_df = spark.range(40_000).selectExpr(
        f"string(greatest(id, 1)) AS {ACCOUNT}"
    )
    assert_rows_equal(
        customers.find_frequent_accounts(shippers_df, min_share=0.00005),
        [("1", 2, 40_000)],
    )


def test_families_link_bids_transitively_and_ignore_null_accounts(spark):
    edges = [
        ("B3", "x"),
        ("B2", "x"),
        ("B2", "y"),
        ("B1", "y"),
        ("B1", None),
        ("B4", None),
        ("B5", "Y"),
    ]
    families_df = customers.find_customer_families(
        table(spark, "shippers", [(*edge, 1, 1) for edge in edges])
    )
    connected_rows = [(bid, "B1", 3, 2) for bid in ("B1", "B2", "B3")]
    assert_rows_equal(
        families_df, [*connected_rows, ("B4", "B4", 1, 0), ("B5", "B5", 1, 1)]
    )
