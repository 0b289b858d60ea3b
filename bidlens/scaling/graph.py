"""Connected components using iterative joins. Each iteration is materialized to scratch to truncate lineage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from bidlens.scaling.joins import join_skewed
from bidlens.sources.scratch import materialize


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, deduplicate the undirected edges between ``a`` and ``b``, and materialize the result."""
    undirected = edges.where("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(undirected.distinct(), "edges")


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``vertex`` to the ``component`` vertex it merges into, at most two hops away.

    Vertices are ranked by a seeded hash, and each selects its lowest-ranked neighbour. It then merges into
    that neighbour or that neighbour's selection, whichever ranks lower. A star contracts in one iteration,
    and a path shrinks by about half regardless of its vertex IDs.
    """

    def rank_key(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("rank"), col(column).alias("id")
        )

    adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (vertex, neighbour)")
    min_neighbours = adjacency.groupBy("vertex").agg(
        F.min(rank_key("neighbour"))["id"].alias("pick")
    )
    candidates = join_skewed(
        min_neighbours, min_neighbours.toDF("pick", "next_pick"), ["pick"]
    )
    return candidates.select(
        "vertex",
        least(rank_key("pick"), rank_key("next_pick"))["id"].alias("component"),
    )


def _relabel_vertices(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace each vertex in ``column`` with its merge target, leaving unmatched vertices unchanged."""
    joined = join_skewed(df, merges.toDF(column, "_target"), [column])
    return joined.withColumn(column, coalesce("_target", column)).drop("_target")


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each non-isolated ``vertex`` to a ``component``, identified by one of its member vertices.

    ``edges`` has two vertex columns. The graph is contracted until no edges remain, which takes a logarithmic
    number of iterations over shrinking tables. The merges are then resolved in reverse to label each vertex.
    """
    edges = _simplify_edges(edges.toDF("a", "b"))
    merge_history = []
    while not edges.isEmpty():
        merges = materialize(
            _find_merge_targets(edges, seed=len(merge_history)), "merges"
        )
        merge_history.append(merges)
        edges = _simplify_edges(
            _relabel_vertices(_relabel_vertices(edges, "a", merges), "b", merges)
        )

    components = (
        merge_history.pop() if merge_history else edges.toDF("vertex", "component")
    )
    for merges in reversed(merge_history):
        components = _relabel_vertices(merges, "component", components)
    return components


def get_hub_anchors(hub_edges: DataFrame) -> DataFrame:
    """Return each ``hub`` with its minimum vertex as ``anchor``. ``hub_edges`` contains (vertex, hub) pairs."""
    return (
        hub_edges.toDF("vertex", "hub")
        .groupBy("hub")
        .agg(F.min("vertex").alias("anchor"))
    )


def find_hub_components(hub_edges: DataFrame) -> DataFrame:
    """Find the ``connected_components`` of vertices that share hubs.

    Linking each vertex to its hubs' anchors gives the same components as linking all pairs within each hub.
    """
    anchor_edges = join_skewed(
        hub_edges.toDF("vertex", "hub"), get_hub_anchors(hub_edges), ["hub"], "inner"
    )
    return connected_components(anchor_edges.select("vertex", "anchor"))
