"""Test model accuracy on held-out data, and compare searches and approximations with brute-force results."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from bidlens.functions.labels import ends_with_digit
from bidlens.models import imitation, pricing, similarity, training, winning
from bidlens.operators.recommendations import build_recommendations
from bidlens.plans.features import build_bid_features, build_master
from bidlens.queries import models, reports
from bidlens.queries.statements import build_statement
from bidlens.scaling.neighbours import EXACT
from bidlens.sources.schemas import BID
from bidlens.sources.scratch import materialize
from bidlens.sources.store import TableStore
from bidlens.sources.tables import read_parquet_tables
from tests.awkward import write_edge_case_tables
from tests.support import assert_rows_equal, create_df, create_duckdb_session, table


def run_duckdb_query(data_dir, sql):
    with create_duckdb_session(data_dir) as session:
        return session.sql(sql).fetchall()


def get_revenue_by_product(data_dir):
    """Return a pandas pivot table of positive revenue by bid and modelled product."""
    with create_duckdb_session(data_dir) as session:
        groups_pdf = (
            session.sql(build_statement("classified_groups"))
            .filter("is_modelled AND revenue > 0")
            .df()
        )
    return groups_pdf.pivot_table(
        "revenue", BID, "product", aggfunc="sum", fill_value=0.0
    )


@pytest.fixture(scope="module")
def price_driven_dir(tmp_path_factory):
    """Write edge-case tables where a decided bid is won unless its volume-weighted targets exceed competitor prices."""
    data_dir = str(tmp_path_factory.mktemp("price-driven"))
    write_edge_case_tables(data_dir, seed=2, bid_count=400)
    overpriced_bids_sql = f"""SELECT nvp_bid_nr FROM service_groups
                 JOIN ({build_statement("latest_target_prices")}) USING (nvp_bid_nr, svc_grp_nr)
                 WHERE bid_own_pjt_wvl_qy > 0 AND svc_grp_trg_pse_a > 0 AND cpe_etm_rpp_a > 0
                 GROUP BY ALL HAVING sum(bid_own_pjt_wvl_qy * (svc_grp_trg_pse_a - cpe_etm_rpp_a)) > 0"""
    status_expr = f"if(nvp_bid_sts_cd IN ('A', 'C', 'O', 'R'), if(nvp_bid_nr IN ({overpriced_bids_sql}), 'R', 'A'), nvp_bid_sts_cd)"
    with create_duckdb_session(data_dir) as session:
        session.sql(
            f"CREATE TABLE decided AS SELECT * REPLACE ({status_expr} AS nvp_bid_sts_cd) FROM bids"
        )
        session.table("decided").write_parquet(f"{data_dir}/bids.parquet")
    return data_dir


def test_win_model_ranks_held_out_bids_without_label_leakage(
    spark, medium_dir, tmp_path
):
    tables = read_parquet_tables(spark, medium_dir)
    bids_df = materialize(build_bid_features(tables), "bids")
    price_tables = (tables.service_groups, tables.target_prices)
    scored_pdf = (
        winning.fit_predict_win_probability(bids_df, *price_tables, str(tmp_path / "a"))
        .toPandas()
        .set_index("bidnumber")
    )

    assert (
        scored_pdf.win_probability.between(0, 1).all()
        and len(scored_pdf) == bids_df.count()
    )
    test, train = (scored_pdf[scored_pdf.split == name] for name in ("test", "train"))
    won_scores, lost_scores = (
        test.win_probability[test.label == label].to_numpy() for label in (1, 0)
    )
    auc = (won_scores[:, None] > lost_scores).mean()
    assert len(test) >= 150 and auc >= 0.7
    assert ((test.label - test.win_probability) ** 2).mean() < (
        (test.label - train.label.mean()) ** 2
    ).mean()
    assert training.load_metrics(spark, str(tmp_path / "a"))[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.01)

    masked_label = when(
        ends_with_digit("bidnumber", training.TEST_DIGITS), "0"
    ).otherwise(col("bid_win_flag"))
    rescored_df = winning.fit_predict_win_probability(
        bids_df.withColumn("bid_win_flag", masked_label),
        *price_tables,
        str(tmp_path / "b"),
    )
    assert_rows_equal(
        rescored_df.select("bidnumber", "win_probability"),
        scored_pdf.win_probability.items(),
    )


def test_win_model_without_labels_predicts_one_half(spark, tmp_path):
    unlabelled_df = create_df(
        spark,
        "label int, split string, weight double, size double",
        [(None, "unlabelled", 1.0, 3.0)],
    )
    model = winning.train_win_model(unlabelled_df, ["size"], str(tmp_path))
    assert_rows_equal(
        winning.score(unlabelled_df, model).select("win_probability"), [(0.5,)]
    )


def test_incentive_model_scores_every_edge_case_group(spark, awkward_dir):
    predictions_df = models.incentive_model(spark, awkward_dir)
    labels_sql = f"""SELECT DISTINCT nvp_bid_nr, svc_grp_nr, incentive_freight FROM service_groups
                 LEFT JOIN ({build_statement("final_recommendations")}) USING (nvp_bid_nr, svc_grp_nr)"""
    assert_rows_equal(
        predictions_df.drop("split", "predicted_incentive"),
        run_duckdb_query(awkward_dir, labels_sql),
    )
    assert predictions_df.toPandas().predicted_incentive.between(0, 1).all()


def test_incentive_model_halves_baseline_mae_without_label_leakage(
    spark, medium_dir, tmp_path
):
    predictions_df = models.incentive_model(spark, medium_dir)
    predictions_pdf = predictions_df.toPandas()
    test, train = (
        predictions_pdf[predictions_pdf.split == name] for name in ("test", "train")
    )
    assert len(test) >= 500 and predictions_pdf.predicted_incentive.between(0, 1).all()
    assert (test.label - test.predicted_incentive).abs().mean() <= (
        test.label - train.label.mean()
    ).abs().mean() / 2

    tables = read_parquet_tables(spark, medium_dir)
    train_labels_df = build_recommendations(
        tables.model_responses, tables.accessorials
    ).where(~ends_with_digit(BID, training.TEST_DIGITS))
    rescored_df = imitation.fit_predict_incentives(
        tables.service_groups, tables.target_prices, train_labels_df, str(tmp_path)
    )
    assert_rows_equal(
        rescored_df.drop("label", "split"), predictions_df.drop("label", "split")
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_similar_bids_match_brute_force_neighbours_within_tolerance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    revenue = get_revenue_by_product(data_dir)
    total_revenue = revenue.sum(axis=1)
    vectors = revenue.div(total_revenue, axis=0).assign(
        size=np.log10(total_revenue) / 4
    )
    status = vectors.index.map(
        dict(run_duckdb_query(data_dir, "SELECT nvp_bid_nr, nvp_bid_sts_cd FROM bids"))
    )
    proposals = vectors[status == "P"]
    wins = vectors[status.isin(["A", "C", "O"])]
    distances = np.linalg.norm(proposals.to_numpy()[:, None] - wins.to_numpy(), axis=2)

    tables = read_parquet_tables(spark, data_dir)
    exact_df = similarity.find_comparable_wins(
        tables.bids, tables.service_groups, tables.service_products, slack=EXACT
    )
    for result_df, tolerance in (
        (exact_df, EXACT),
        (models.similar_won_bids(spark, data_dir), similarity.COMPARATOR_SLACK),
    ):
        matches = result_df.collect()
        assert (
            len({(row[BID], row.won_bid_nr) for row in matches})
            == len(matches)
            == 5 * len(proposals)
        )
        for bid, rank, won_bid, distance in matches:
            distances_to_wins = distances[proposals.index.get_loc(bid)]
            assert distance == pytest.approx(
                distances_to_wins[wins.index.get_loc(won_bid)]
            )
            exact_distance = np.sort(distances_to_wins)[rank - 1]
            assert (
                exact_distance - 1e-7
                <= distance
                <= tolerance.factor * exact_distance + tolerance.margin + 1e-7
            )


@pytest.mark.parametrize(
    ("folder", "most_spread_left"), [("awkward_dir", 0.5), ("medium_dir", 0.35)]
)
def test_segments_are_compact_and_report_distance_to_centroid(
    spark, request, tmp_path, folder, most_spread_left
):
    data_dir = request.getfixturevalue(folder)
    tables = read_parquet_tables(spark, data_dir)
    store = TableStore(spark, str(tmp_path))
    segments_pdf = (
        similarity.segment_bids(tables.service_groups, tables.service_products, store)
        .toPandas()
        .set_index(BID)
    )
    revenue = get_revenue_by_product(data_dir)
    product_mix = revenue.div(revenue.sum(axis=1), axis=0).loc[segments_pdf.index]
    centroids = product_mix.groupby(segments_pdf.segment).mean()
    distances = np.linalg.norm(
        product_mix.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert len(segments_pdf) == len(revenue) and list(centroids.index) == list(range(8))
    assert segments_pdf.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(segments_pdf)), segments_pdf.segment]
    )
    assert (distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert (segments_pdf.distance**2).sum() <= most_spread_left * (
        (product_mix - product_mix.mean()) ** 2
    ).to_numpy().sum()
    stored_centroids = store.read(similarity.CENTRES).orderBy("segment").collect()
    assert np.array([row.centre for row in stored_centroids]) == pytest.approx(
        centroids.to_numpy()
    )


def test_pricing_falls_back_to_target_prices_without_decided_bids(tables, tmp_path):
    undecided_tables = tables.using(
        bids=tables.bids.withColumn("nvp_bid_sts_cd", lit("D"))
    )
    curves_df = pricing.fit_demand_curves(
        build_master(undecided_tables, with_zones=True), undecided_tables, str(tmp_path)
    )
    prices_pdf = pricing.optimise_incentives(
        curves_df, tables.incentive_caps
    ).toPandas()
    fallback_pdf = prices_pdf[prices_pdf.basis == "target price"]
    assert (
        len(fallback_pdf) > 0.9 * len(prices_pdf)
        and fallback_pdf.incentive_freight.between(
            0, fallback_pdf.off_inc_cap.fillna(1)
        ).all()
    )
    assert prices_pdf.drop(fallback_pdf.index).basis.str.startswith("unpriced: ").all()


def test_optimal_incentive_matches_exhaustive_grid_search(spark):
    curves = {
        "interior": (0.6, -2.0, 9.0, 0.9),
        "capped": (0.6, -2.0, 9.0, 0.2),
        "sure win": (0.6, 8.0, 9.0, 0.9),
        "loss": (-0.1, -2.0, 9.0, 0.9),
        "no cap": (0.4, -9.0, 30.0, None),
    }
    schema = (
        "bidnumber string, product string, list_rev_wkly double, list_rev_freight_wkly double, "
        "break_even double, odds_at_list double, odds_slope double, target_incentive double"
    )
    rows = [
        ("B1", name, 100.0, 80.0, *curve[:3], 0.5) for name, curve in curves.items()
    ]
    fallbacks = {
        "no target": None,
        "target": 0.3004,
        "target at a loss": 0.7,
        "target above list": -0.1,
    }
    rows += [
        ("B1", name, 100.0, 80.0, 0.6, None, None, target)
        for name, target in fallbacks.items()
    ]
    caps_df = table(
        spark,
        "incentive_caps",
        [(0, name, 0.0, 1e9, curve[3]) for name, curve in curves.items() if curve[3]],
    )
    results_by_product = {
        row.product: row
        for row in pricing.optimise_incentives(
            create_df(spark, schema, rows), caps_df
        ).collect()
    }

    for name, (break_even, intercept, slope, cap) in curves.items():
        candidates = np.arange(round((cap or 1) * 1000) + 1) / 1000
        candidates = candidates[candidates <= max(break_even, 0)]
        profits = (
            80
            * (break_even - candidates)
            / (1 + np.exp(-intercept - slope * candidates))
        )
        near_optimal = candidates[profits >= min(0.95 * profits.max(), profits.max())]
        row = results_by_product[name]
        assert (row.target_low, row.target_high) == (
            near_optimal[0],
            near_optimal[-1],
        ), name
        assert row.incentive_freight == candidates[profits.argmax()], name
        assert row.expected_profit_wkly == pytest.approx(profits.max())
        assert row.at_cap == (name == "capped")
    assert [results_by_product[name].incentive_freight for name in fallbacks] == [
        None,
        0.3,
        0.6,
        0.0,
    ]
    assert (
        results_by_product["no target"].basis
        == "unpriced: no win curve and no target price"
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_approx_account_counts_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_counts = {
        (product, year): count
        for product, year, count in run_duckdb_query(
            data_dir, build_statement("accounts_by_product")
        )
    }
    estimates = reports.approx_accounts_by_product(spark, data_dir).collect()
    assert len(estimates) == len(exact_counts)
    for product, year, estimate in estimates:
        assert estimate == pytest.approx(exact_counts[product, year], rel=0.03)


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_approx_discount_percentiles_are_within_one_percent_rank_error(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    discounts = {
        product: np.array(values)
        for product, values in run_duckdb_query(
            data_dir, build_statement("competitor_discounts")
        )
    }
    percentiles = defaultdict(list)
    for (
        product,
        percentile,
        count,
        value,
    ) in reports.approx_competitor_discount_quantiles(spark, data_dir).collect():
        percentiles[product].append(percentile)
        assert count == len(discounts[product]) and value in discounts[product]
        assert 100 * (discounts[product] < value).mean() <= percentile + 1
        assert 100 * (discounts[product] <= value).mean() >= percentile - 1
    assert percentiles == dict.fromkeys(discounts, [5, 25, 50, 75, 95])
