"""Test the physical plan properties that the main queries need in order to scale."""

import re

import pytest
from pyspark.sql.functions import concat, explode, lit, sequence, sqrt

from bidlens.operators import recommendations as recs
from bidlens.operators.lines import build_counted_lines
from bidlens.plans import features
from bidlens.queries.features import (
    impute_zone_weight_shares,
    portfolio_freight_centering,
)
from bidlens.scaling.joins import repeat_rows
from bidlens.sources.schemas import BID, BID_NUMBER, GROUP
from bidlens.sources.scratch import materialize
from tests.support import get_final_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_master_plan_avoids_python_udfs_and_explode(tables):
    plan = get_final_plan(features.build_master(tables, with_zones=True))
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition|Generate", plan
    )
    assert "bid_note" not in plan
    assert len(re.findall(r"\bWindow \[", plan)) == 2
    assert all("mvm_drc_cd" in join for join in re.findall("BroadcastHashJoin.*", plan))


def test_master_plan_has_expected_shuffle_count_and_never_partitions_raw_prices_by_bid(
    tables,
):
    plan = get_final_plan(features.build_master(tables))
    shuffles = re.findall("Exchange hashpartitioning.*", plan)
    assert len(shuffles) == 11
    assert all("product" in keys for keys in shuffles if "trg_pse_fcr_nr" in keys)


def test_zone_share_join_does_not_reshuffle_features(tables):
    downstream_plan, _ = get_final_plan(
        features.build_master(tables, with_zones=True)
    ).split("Window [", 1)
    assert "Exchange" not in downstream_plan


def test_master_plan_uses_skew_join_for_hot_bid(spark, tables, tmp_path):
    def add_hot_bid(name):
        df = tables[name]
        copies_df = df.limit(1).withColumn(
            "copy", explode(sequence(lit(1), lit(df.count() * 5)))
        )
        # Vary the amounts so that compression of identical rows does not hide the skew.
        amounts = {
            column: sqrt("copy") + n
            for n, (column, data_type) in enumerate(df.dtypes)
            if data_type == "double"
        }
        hot_bid_df = copies_df.withColumns(
            {BID: lit("hot"), GROUP: lit("001"), **amounts}
        ).drop("copy")
        other_bids_df = df.withColumn("copy", explode(sequence(lit(0), lit(9))))
        return materialize(
            other_bids_df.withColumn(BID, concat(BID, "copy"))
            .drop("copy")
            .union(hot_bid_df)
            .repartition(8),
            name,
        )

    detail_tables = ("service_groups", "shipper_services", "target_prices")
    skewed_tables = tables.using(**{name: add_hot_bid(name) for name in detail_tables})
    plan = get_final_plan(features.build_master(skewed_tables))
    assert re.search(r"SortMergeJoin\(skew=true\) .*svc_grp_nr.*LeftOuter", plan)


def test_exploding_lines_adds_no_file_scans(tables):
    counted_lines_df = build_counted_lines(
        tables.service_groups, tables.shipper_services, tables.target_prices
    )
    plan = get_final_plan(
        repeat_rows(counted_lines_df, [BID_NUMBER, GROUP], run_length=2)
    )
    assert plan.count("FileScan") == get_final_plan(counted_lines_df).count("FileScan")


def test_incentive_update_shuffles_only_rollout_rows(tables):
    recommendations_df = recs.build_recommendations(
        tables.model_responses, tables.accessorials
    )
    plan = get_final_plan(
        recs.update_incentive_cells(tables.incentive_cells, recommendations_df)
    )
    filters = re.findall(r"\bFilter .*", plan)
    assert len(filters) == plan.count("FileScan") == 4
    assert all("substring(nvp_bid_nr" in condition for condition in filters)


@pytest.mark.parametrize(
    "query", [portfolio_freight_centering, impute_zone_weight_shares]
)
def test_portfolio_mean_reuses_shuffle_exchange(spark, small_dir, query):
    df = query(spark, small_dir)
    df.collect()
    plan_with_subquery = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(
        r"ReusedExchange .*hashpartitioning\(bidnumber", plan_with_subquery
    )
