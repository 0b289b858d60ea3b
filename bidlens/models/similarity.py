"""Bid similarity search and clustering based on revenue mix across products."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    col,
    count,
    expr,
    lit,
    log10,
    sqrt,
    zip_with,
)

from bidlens.functions.labels import is_open, is_won
from bidlens.functions.numbers import sum_where
from bidlens.operators.catalog import (
    drop_unreliable_products,
    group_list_revenue,
    get_modelled_groups,
)
from bidlens.scaling.neighbours import DistanceTolerance, find_nearest_neighbours
from bidlens.session import run_concurrently
from bidlens.sources.schemas import BID, STATUS
from bidlens.sources.scratch import materialize
from bidlens.sources.store import TableStore

CENTRES = "centres"

# Default limit on the number of products in a lookup. Each product is a dimension of the mix vector.
MAX_PRODUCTS = 200

# A tenfold difference in revenue has the same weight as a 0.25 difference in one product's revenue share.
SIZE_WEIGHT = 0.25

# Approximate nearest neighbours are sufficient as comparators, and this tolerance prunes most of the search.
COMPARATOR_SLACK = DistanceTolerance(factor=1.2, margin=0.01)


def modelled_products(lookup: DataFrame, max_products: int = MAX_PRODUCTS) -> list[str]:
    """Return the sorted names of the products the pricing model covers, raising if they exceed ``max_products``."""
    rows = (
        drop_unreliable_products(lookup)
        .select("product")
        .dropna()
        .distinct()
        .take(max_products + 1)
    )
    if len(rows) > max_products:
        raise ValueError(
            f"the lookup has more than {max_products} products; if that is right, raise max_products"
        )
    return sorted(row.product for row in rows)


def product_mix(groups: DataFrame, lookup: DataFrame, products: list[str]) -> DataFrame:
    """Return each bid's positive list ``revenue`` and an array of its revenue ``shares`` by product."""
    revenue_groups = (
        get_modelled_groups(groups, lookup)
        .withColumn("amount", group_list_revenue())
        .where("amount > 0")
    )
    revenue = F.sum("amount")
    shares = [
        sum_where(col("product") == product, "amount") / revenue for product in products
    ]
    return revenue_groups.groupBy(BID).agg(
        revenue.alias("revenue"), array(*shares).cast("array<double>").alias("shares")
    )


def find_comparable_wins(
    bids: DataFrame,
    groups: DataFrame,
    lookup: DataFrame,
    k: int = 5,
    slack: DistanceTolerance = COMPARATOR_SLACK,
    max_products: int = MAX_PRODUCTS,
) -> DataFrame:
    """Find each open proposal's ``k`` nearest won bids by product mix and size, for use as price comparators."""
    vector = array_append("shares", SIZE_WEIGHT * log10("revenue"))
    open_or_won_bids = bids.where(is_open(STATUS) | is_won(STATUS))
    bid_vectors = product_mix(
        groups, lookup, modelled_products(lookup, max_products)
    ).join(open_or_won_bids, BID)
    bid_vectors = materialize(
        bid_vectors.select(col(BID).alias("id"), vector.alias("vector"), STATUS),
        "bid-vectors",
    )
    proposals, wins = (
        bid_vectors.where(predicate(STATUS)).drop(STATUS)
        for predicate in (is_open, is_won)
    )
    neighbours = find_nearest_neighbours(proposals, wins, k, slack=slack)
    return neighbours.selectExpr(
        f"id AS {BID}", "position", "neighbour AS won_bid_nr", "distance"
    )


def _assign_segments(
    mixes: DataFrame, num_segments: int, num_restarts: int
) -> DataFrame:
    """Assign segments using the lowest-cost model from several seeds, since k-means can reach a poor local optimum."""
    if mixes.isEmpty():
        return mixes.withColumn("segment", lit(0))
    points = mixes.withColumn("features", array_to_vector(col("shares")))
    estimators = [
        KMeans(k=num_segments, seed=seed, tol=1e-3, predictionCol="segment")
        for seed in range(num_restarts)
    ]
    models = run_concurrently(
        mixes.sparkSession, [partial(estimator.fit, points) for estimator in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")


def segment_bids(
    groups: DataFrame,
    lookup: DataFrame,
    store: TableStore,
    num_segments: int = 8,
    num_restarts: int = 3,
    max_products: int = MAX_PRODUCTS,
) -> DataFrame:
    """Cluster bids by product mix, save the centroids, and return each bid's segment and distance to its centroid."""
    products = modelled_products(lookup, max_products)
    mixes = materialize(product_mix(groups, lookup, products), "product-mix")
    clustered = _assign_segments(mixes, num_segments, num_restarts)
    means = [expr(f"avg(shares[{index}])") for index in range(len(products))]
    centroids = clustered.groupBy("segment").agg(
        count("*").alias("bid_count"),
        lit(products).cast("array<string>").alias("products"),
        array(*means).cast("array<double>").alias("centre"),
    )
    centroids = broadcast(
        store.save(CENTRES, centroids)
    )  # Safe to broadcast: one row per segment
    squared_diffs = zip_with(
        "shares", "centre", lambda share, mean: (share - mean) * (share - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return clustered.join(centroids, "segment").select(
        BID, "segment", distance.alias("distance")
    )
