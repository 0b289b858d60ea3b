import pytest

from bidlens.cli import main
from bidlens.plans.changes import CHANGED_BIDS
from bidlens.plans.features import MASTER
from bidlens.plans.transform import build_headers, build_lines
from bidlens.queries.incentives import publish_cell_changes
from bidlens.sources.store import TableStore
from tests.support import assert_rows_equal


def test_master_accepts_bid_rules_and_feature_types_options(
    spark, tables, small_dir, tmp_path
):
    (tmp_path / "rules.toml").write_text(
        "small_bid_revenue = 1e12\nmain_competitor_codes = [-1]\n"
    )
    (tmp_path / "types.csv").write_text("Feature,Type\nBid_Comp_FedEx,str\n")
    bid = (
        tables.service_groups.groupBy("nvp_bid_nr")
        .count()
        .orderBy("count")
        .tail(1)[0]
        .nvp_bid_nr
    )
    options = [
        "--bid",
        bid,
        "--rules",
        f"{tmp_path}/rules.toml",
        "--feature-types",
        f"{tmp_path}/types.csv",
    ]
    main(["master", small_dir, f"{tmp_path}/master", *options])
    master_df = TableStore(spark, f"{tmp_path}/master").read(MASTER)
    flags_df = master_df.select(
        "bidnumber", "bid_list_rev_wkly_lessthan200", "bid_comp_fedex"
    )
    assert_rows_equal(flags_df.distinct(), [(bid, 1, "0")])


def test_changes_lists_bids_that_differ_between_snapshots(
    spark, tables, small_dir, tmp_path
):
    old_bid, new_bid = (row.nvp_bid_nr for row in tables.bids.take(2))
    for bid in (old_bid, new_bid):
        main(["extract", small_dir, f"{tmp_path}/{bid}", "--bid", bid])
    main(
        [
            "changes",
            f"{tmp_path}/{old_bid}",
            f"{tmp_path}/{new_bid}",
            f"{tmp_path}/changes",
        ]
    )
    changes_df = TableStore(spark, f"{tmp_path}/changes").read(CHANGED_BIDS)
    assert_rows_equal(
        changes_df.select("nvp_bid_nr", "change"),
        [(old_bid, "removed"), (new_bid, "new")],
    )


def test_query_writes_output(spark, tables, small_dir, tmp_path):
    main(
        [
            "query",
            "portfolio_proposal_aging",
            small_dir,
            "--output",
            f"{tmp_path}/aging",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/aging").count() == tables.bids.count()


@pytest.mark.parametrize(
    "arguments",
    [
        ["query", "unknown", "in"],
        ["master", "in", "out", "--update"],
        ["master", "in", "out", "--rules", "absent"],
    ],
)
def test_invalid_arguments_fail_fast(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
