"""Test skew-safe primitives against brute-force references, using groups that span many partitions."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lead, rank, spark_partition_id, zeroifnull

from bidlens.scaling import graph, neighbours, ordering, paths, quantiles
from bidlens.scaling.joins import (
    join_skewed,
    broadcast_if_small,
    join_copartitioned,
    repeat_rows,
)
from bidlens.session import temporary_settings
from tests.support import assert_rows_equal, get_final_plan, create_df

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return a 600-row DataFrame with 300 rows on one hot key and 100 rows with a null key."""
    rng = random.Random(0)
    keys = ["hot"] * 300 + [None] * 100 + [f"k{rng.randrange(60)}" for _ in range(200)]
    rows = [(key, row_id, float(rng.randrange(40))) for row_id, key in enumerate(keys)]
    return create_df(spark, "key string, id int, value double", rows)


def get_max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_join_skewed_enables_aqe_skew_handling_unlike_plain_join(spark):
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha1(string(id)) AS load"
    )
    counts_df = df.groupBy("key").count()
    assert "skew=true" in get_final_plan(join_skewed(df, counts_df, ["key"]))
    assert "skew=true" not in get_final_plan(df.join(counts_df, "key", "left"))


def test_copartitioned_join_matches_composite_key_join(spark):
    pairs = [("a", "x"), ("a", "x"), ("a", "y"), ("a", None), (None, "x"), ("b", "x")]
    left_df = create_df(
        spark, "key string, member string", [*pairs, ("a", "z"), ("c", "x")]
    )
    right_df = create_df(
        spark,
        "key string, member string, fact int",
        [(*pair, i) for i, pair in enumerate(pairs)],
    )
    assert_rows_equal(
        join_copartitioned(left_df, right_df, "key", "member"),
        left_df.join(right_df, ["key", "member"], "left"),
    )


def test_only_small_tables_are_broadcast(spark):
    df, lookup_df = spark.range(10), spark.range(1000)
    assert "BroadcastHashJoin" in get_final_plan(
        df.join(broadcast_if_small(lookup_df), "id")
    )
    assert "BroadcastHashJoin" not in get_final_plan(
        df.join(broadcast_if_small(lookup_df, max_bytes=100), "id")
    )


def test_repeat_rows_distributes_copies_across_partitions(spark):
    repeated_df = repeat_rows(
        create_df(spark, "key string, copies long", [("a", 1001), ("b", 1)]),
        ["key"],
        run_length=10,
    )
    assert_rows_equal(
        repeated_df, [("b", 1)] + [("a", copy) for copy in range(1, 1002)]
    )
    assert get_max_partition_rows(repeated_df) < 300


def test_range_partitioning_splits_hot_key(skewed):
    sizes = (
        ordering.range_partition_groups(skewed, ["key"], ["id"])
        .groupBy(ordering.SLICE)
        .count()
        .collect()
    )
    assert max(row["count"] for row in sizes) < 100


def test_running_aggregates_match_window_functions(skewed):
    window = Window.partitionBy("key").orderBy("id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        zeroifnull(F.sum("value").over(preceding_window)),
        F.max("value").over(preceding_window),
        lead("id").over(window),
        F.sum("value").over(Window.partitionBy("key")),
    )
    aggregates = {
        "earlier": ordering.sum_before("value"),
        "highest": ordering.max_before("value"),
        "following": ordering.next_value("id"),
        "total": ordering.group_sum("value"),
    }
    assert_rows_equal(
        ordering.with_running_aggregates(skewed, ["key"], ["id"], **aggregates),
        expected_df,
    )


def test_tied_rows_have_same_rank(skewed):
    expected_df = skewed.select(
        "*", rank().over(Window.partitionBy("key").orderBy(desc("value")))
    )
    assert_rows_equal(ordering.with_rank(skewed, ["key"], [desc("value")]), expected_df)


def test_top_n_limits_before_shuffle_or_falls_back_to_partitioned_ranking(
    spark, skewed
):
    top_n_df = ordering.get_top_n_per_group(skewed, ["key"], ["value", "id"], 3)
    assert "Partial" in get_final_plan(top_n_df)
    with temporary_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}
    ):
        assert_rows_equal(
            ordering.get_top_n_per_group(skewed, ["key"], ["value", "id"], 3), top_n_df
        )


def test_quantiles_are_exact(skewed):
    groups = defaultdict(list)
    for row in skewed.collect():
        groups[row.key].append(row.value)
    probabilities = {"least": 0.0, "median": 0.5, "high": 0.9, "most": 1.0}
    expected = [
        (key, len(values), *np.quantile(values, list(probabilities.values())).tolist())
        for key, values in groups.items()
    ]
    assert_rows_equal(
        quantiles.interpolated_quantiles(skewed, ["key"], "value", probabilities),
        expected,
    )


def test_weighted_quantiles_use_weights_instead_of_row_counts(spark):
    df = create_df(
        spark,
        "key int, value int, weight double",
        [(1, 1, 0.5), (1, 2, 0.5), (1, 3, 9.0), (1, None, 5.0)],
    )
    assert_rows_equal(
        quantiles.weighted_quantiles(df, ["key"], "value", "weight", [0.1, 0.5]),
        [(1, 10.0, [2, 3])],
    )


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]
    star = [("hub", f"leaf{i}") for i in range(50)]
    edges_df = create_df(
        spark,
        "a string, b string",
        [*chain, *star, ("x", "y"), ("y", "x"), ("alone", "alone")],
    )
    vertices_by_component = defaultdict(list)
    for vertex, component in (
        graph.connected_components(edges_df).select("vertex", "component").collect()
    ):
        vertices_by_component[component].append(vertex)
    expected = [
        sorted({vertex for edge in subgraph for vertex in edge})
        for subgraph in (chain, star, [("x", "y")])
    ]
    assert sorted(map(sorted, vertices_by_component.values())) == expected


def nearest_sources_brute_force(edges, sources):
    hubs_by_vertex = defaultdict(list)
    vertices_by_hub = defaultdict(list)
    for vertex, hub in edges:
        hubs_by_vertex[vertex].append(hub)
        vertices_by_hub[hub].append(vertex)
    queue = [(source, 0, source) for source in sorted(sources)]
    visited = set(sources)
    for vertex, hops, source in queue:
        unvisited = {
            neighbour
            for hub in hubs_by_vertex[vertex]
            for neighbour in vertices_by_hub[hub]
        } - visited
        visited |= unvisited
        queue.extend((neighbour, hops + 1, source) for neighbour in unvisited)
    return queue


def assert_nearest_sources(spark, edges, sources):
    input_dfs = create_df(spark, "vertex string, hub string", edges), create_df(
        spark, "vertex string", zip(sources)
    )
    assert sorted(paths.find_nearest_sources(*input_dfs).collect()) == sorted(
        nearest_sources_brute_force(edges, sources)
    )


@pytest.mark.parametrize("breadth_first_hops", [1, 100])
def test_finds_nearest_source_with_ties_broken_by_smallest_id(
    spark, monkeypatch, breadth_first_hops
):
    monkeypatch.setattr(paths, "BREADTH_FIRST_HOPS", breadth_first_hops)
    rng = random.Random(2)
    edges = {(f"v{rng.randrange(60)}", f"v{rng.randrange(40)}") for _ in range(120)}
    assert_nearest_sources(
        spark, [*edges, ("x", "apart"), ("y", "apart")], ["v1", "v2", "v3", "alone"]
    )


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    iterations = []
    original_describe = paths._describe_nodes
    monkeypatch.setattr(
        paths,
        "_describe_nodes",
        lambda arcs, seed: iterations.append(seed) or original_describe(arcs, seed),
    )
    chain = ["s2", *(f"v{i}" for i in range(1, 60_000)), "s1"]
    chain_edges = [
        (vertex, f"hub{i + offset}")
        for i, vertex in enumerate(chain)
        for offset in (0, 1)
    ]
    leaf_edges = [(f"twig{i}", f"hub{i}") for i in range(0, 60_000, 7)]
    assert_nearest_sources(spark.newSession(), chain_edges + leaf_edges, ["s1", "s2"])
    assert len(iterations) <= 40


def test_cell_sizes_stay_bounded_with_multilevel_partitioning(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELLS_PER_CUTTING", 4)
    points_df = spark.range(3000).selectExpr(
        "string(id) AS id", "array(pow(0.99, id), double(id % 2)) AS vector"
    )
    partitioned_df, levels = neighbours.partition_space(
        points_df, cell_size=40, least=5
    )
    sizes = [row["count"] for row in partitioned_df.groupBy("cell").count().collect()]
    assert (
        sum(sizes) == 3000
        and 5 <= min(sizes)
        and max(sizes) <= 80
        and 3 <= len(levels) <= 5
    )


@pytest.mark.parametrize("point_count", [3, 600])
def test_nearest_neighbours_are_exact(spark, monkeypatch, point_count):
    monkeypatch.setattr(neighbours, "QUERIES_PER_TASK", 20)
    monkeypatch.setattr(neighbours, "CELLS_PER_CUTTING", 6)
    monkeypatch.setattr(neighbours, "DISTANCES_PER_BLOCK", 64)
    rng = np.random.default_rng(0)

    def generate_vectors(size):
        vectors = rng.random((size, 4)) * (rng.random((size, 4)) < 0.6)
        vectors[: size // 3] = [1, 0, 0, 0]
        return vectors

    queries = generate_vectors(150)
    points = generate_vectors(point_count)
    input_dfs = [
        create_df(
            spark,
            "id string, vector array<double>",
            [(str(n), list(vector)) for n, vector in enumerate(dataset)],
        )
        for dataset in (queries, points)
    ]
    matches = neighbours.find_nearest_neighbours(
        *input_dfs, count=5, cell_size=16
    ).collect()

    distances = np.linalg.norm(queries[:, None] - points, axis=2)
    assert (
        len({(row.id, row.neighbour) for row in matches})
        == len(matches)
        == 150 * min(5, point_count)
    )
    for row in matches:
        assert row.distance == pytest.approx(distances[int(row.id), int(row.neighbour)])
        assert row.distance == pytest.approx(
            np.sort(distances[int(row.id)])[row.position - 1], abs=1e-7
        )
