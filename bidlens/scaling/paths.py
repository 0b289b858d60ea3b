"""Multi-source shortest paths for graphs that may contain very long chains of low-degree nodes.

Breadth-first search (BFS) needs one iteration per hop, which suits the well-connected part of a graph because
it is covered in a few hops. The remainder is contracted instead: low-degree nodes are removed and replaced
by weighted shortcut arcs between their neighbours. A chain, tree or ladder loses a fixed fraction of its nodes
per iteration, so contraction takes a logarithmic number of iterations, and restoring the nodes takes as many again.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from bidlens.scaling.joins import join_skewed, union_by_name
from bidlens.sources.scratch import materialize

BREADTH_FIRST_HOPS = 10

# Contracting a node connects every pair of its neighbours, so only low-degree nodes are contracted.
MAX_BYPASSED_DEGREE = 4


def _next_level(links: DataFrame, levels: list[DataFrame], hops: int) -> DataFrame:
    """Return the next BFS level, traversing through hubs to avoid generating vertex pairs."""
    min_source = F.min("source").alias("source")
    hubs = (
        join_skewed(links, levels[-1], ["vertex"], "inner")
        .groupBy("hub")
        .agg(min_source)
    )
    neighbours = (
        join_skewed(links, hubs, ["hub"], "inner")
        .groupBy("vertex")
        .agg(lit(hops).alias("hops"), min_source)
    )
    # Any previously visited neighbour of the frontier must be in one of the last two levels.
    return neighbours.join(union_by_name(levels[-2:]), "vertex", "left_anti")


def _build_remaining_arcs(links: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Build the graph from the BFS frontier onwards. Vertices and hubs are both nodes, so a hop has ``length`` 2.

    Each row is an arc from ``via`` to ``node``. A row with a null ``via`` is the shortest known path from a ``source``.
    """
    remaining_links = join_skewed(
        links, union_by_name(levels[:-1]), ["vertex"], "left_anti"
    )
    bidirectional_expr = (
        "stack(2, 'v' || vertex, 'h' || hub, 'h' || hub, 'v' || vertex) AS (node, via)"
    )
    paths = levels[-1].selectExpr(
        "'v' || vertex AS node", "2L * hops AS length", "source"
    )
    return union_by_name(
        [remaining_links.selectExpr(bidirectional_expr, "1L AS length"), paths]
    )


def _shortest_path_expr(condition: str = "true") -> Column:
    return F.min(when(expr(condition), struct("length", "source"))).alias("best")


def _describe_nodes(arcs: DataFrame, seed: int) -> DataFrame:
    """Return each node's ``best`` known path and whether it is contractible. Contractible nodes are never adjacent."""
    min_neighbour_hash = F.min(when(isnotnull("via"), xxhash64(lit(seed), "via")))
    has_lowest_hash = coalesce(
        xxhash64(lit(seed), "node") < min_neighbour_hash, lit(True)
    )
    is_contractible = has_lowest_hash & (F.count("via") <= MAX_BYPASSED_DEGREE)
    return arcs.groupBy("node").agg(
        _shortest_path_expr("via IS NULL"), is_contractible.alias("may_bypass")
    )


def _eliminate_marked_nodes(marked_arcs: DataFrame, add_shortcuts: bool) -> DataFrame:
    """Remove the marked nodes from the graph after propagating their shortest paths to their neighbours."""
    removed_arcs = marked_arcs.where("leaves AND via IS NOT NULL")
    arcs_with_path = removed_arcs.where("best IS NOT NULL")
    propagated_paths = arcs_with_path.selectExpr(
        "via AS node", "best.length + length AS length", "best.source"
    )
    # Negative-length tombstones delete a removed node's reverse arcs and any path propagated to it, avoiding a join.
    tombstones = removed_arcs.selectExpr(
        "stack(2, via, node, node, NULL) AS (node, via)", "-1L AS length"
    )
    dfs = [
        marked_arcs.where("leaves IS NULL").drop("leaves", "best"),
        propagated_paths,
        tombstones,
    ]
    if add_shortcuts:
        adjacency_lists = removed_arcs.groupBy("node").agg(
            collect_list(struct("via", "length")).alias("arms")
        )
        neighbour_pairs = (
            adjacency_lists.withColumn("a", explode("arms"))
            .withColumn("b", explode("arms"))
            .where("a.via != b.via")
        )
        dfs.append(
            neighbour_pairs.selectExpr(
                "a.via AS node", "b.via AS via", "a.length + b.length AS length"
            )
        )
    return (
        union_by_name(dfs)
        .groupBy("node", "via")
        .agg(_shortest_path_expr())
        .select("node", "via", "best.*")
        .where("length >= 0")
    )


def _compute_shortest_paths(arcs: DataFrame) -> DataFrame:
    """Return the shortest path to each reachable ``node`` as ``best``.

    Each iteration either contracts low-degree nodes or settles the nodes nearest to a source, whichever removes more.
    """
    settled_batches, contracted_batches = [], []
    for seed in count():
        arcs = materialize(arcs, "arcs")
        nodes = _describe_nodes(arcs, seed)
        count_exprs = F.count("*").alias("all"), count_if("may_bypass").alias("thin")
        counts_by_length = nodes.groupBy(col("best.length")).agg(*count_exprs)
        min_length, frontier_size, num_contractible = counts_by_length.agg(
            F.min("length"), min_by("all", "length"), F.sum("thin")
        ).first()
        if min_length is None:
            break
        should_contract = num_contractible > frontier_size
        nodes_to_remove = nodes.where(
            "may_bypass" if should_contract else f"best.length = {min_length}"
        )
        marked_arcs = materialize(
            join_skewed(
                arcs,
                nodes_to_remove.selectExpr("node", "best", "true AS leaves"),
                ["node"],
            ),
            "arcs",
        )
        (contracted_batches if should_contract else settled_batches).append(
            marked_arcs.where("leaves")
        )
        arcs = _eliminate_marked_nodes(marked_arcs, should_contract)

    shortest_paths = union_by_name(
        [
            nodes.where("false"),
            *(batch_df.where("via IS NULL") for batch_df in settled_batches),
        ]
    ).select("node", "best")
    for batch_df in reversed(contracted_batches):
        candidate_paths = join_skewed(
            batch_df.drop("best"), shortest_paths.toDF("via", "onward"), ["via"]
        ).selectExpr(
            "node",
            "length + nvl(onward.length, 0) AS length",
            "nvl(onward.source, source) AS source",
        )
        shortest_paths = materialize(
            shortest_paths.union(
                candidate_paths.where("source IS NOT NULL")
                .groupBy("node")
                .agg(_shortest_path_expr())
            ),
            "paths",
        )
    return shortest_paths


def find_nearest_sources(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its distance in ``hops`` for each reachable ``vertex``.

    Ties go to the smallest source. ``links`` holds distinct (vertex, hub) pairs with string vertices, and two
    vertices are one hop apart if they share a hub.
    """
    links = links.toDF("vertex", "hub")
    shared_hubs = links.groupBy("hub").count().where("count > 1")
    links = materialize(join_skewed(links, shared_hubs, ["hub"], "left_semi"), "links")

    initial_level = sources.toDF("vertex").selectExpr(
        "vertex", "0 AS hops", "vertex AS source"
    )
    levels = [materialize(initial_level, "level")]
    for hops in range(1, BREADTH_FIRST_HOPS + 1):
        levels.append(materialize(_next_level(links, levels, hops), "level"))
        if levels[-1].isEmpty():
            return union_by_name(levels)

    remaining_paths = _compute_shortest_paths(
        _build_remaining_arcs(links, levels)
    ).where("startswith(node, 'v')")
    remaining_paths = remaining_paths.selectExpr(
        "substring(node, 2) AS vertex", "int(best.length div 2) AS hops", "best.source"
    )
    return union_by_name([*levels[:-1], remaining_paths])
