"""Nearest-neighbour search between two DataFrames of vectors, without a cross join.

The space is partitioned into cells with k-d trees. Oversized cells are split recursively, so dense regions get
smaller cells and cell size stays bounded as the data grows. Each level's splits are stored in a DataFrame.
A query searches its own cell first. The distance found there becomes its search radius, and it then searches
only the other cells within that radius.
"""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, greatest, lit, pmod, size, xxhash64

from bidlens.scaling.joins import join_skewed
from bidlens.scaling.ordering import get_top_n_per_group
from bidlens.sources.scratch import materialize

# Maximum number of child cells per split, and number of points sampled per child cell.
CELLS_PER_CUTTING = 1024
SAMPLES_PER_CELL = 32

QUERIES_PER_TASK = 50_000
DISTANCES_PER_BLOCK = 2**21


@dataclass(frozen=True)
class DistanceTolerance:
    """Error bound: a neighbour may be ``factor`` times as far as the true one of the same rank, plus ``margin``."""

    factor: float = 1.0
    margin: float = 0.0


EXACT = DistanceTolerance()


@dataclass(frozen=True)
class _Cut:
    """A k-d tree node that splits one axis at a threshold. Each child is another node or a leaf cell ID."""

    axis: int
    threshold: float
    below: "_Cut | int"
    above: "_Cut | int"


def _build_kd_tree(sample: np.ndarray, cell_ids: range, least: int) -> _Cut | int:
    """Build a k-d tree by splitting the sample on its highest-variance axis, as close to the median as ties allow.

    Each side keeps at least ``least`` points, so that every cell has enough to bound a search.
    """
    for axis in np.argsort(-sample.std(axis=0)).tolist() if len(cell_ids) > 1 else ():
        values, counts_below = np.unique(np.sort(sample[:, axis]), return_index=True)
        median_index = int(np.argmin(np.abs(counts_below - len(sample) / 2)))
        if least <= counts_below[median_index] <= len(sample) - least:
            is_below = sample[:, axis] < values[median_index]
            split_index = min(
                max(round(len(cell_ids) * is_below.mean()), 1), len(cell_ids) - 1
            )
            below = (sample[is_below], cell_ids[:split_index])
            above = (sample[~is_below], cell_ids[split_index:])
            return _Cut(
                axis,
                float(values[median_index]),
                _build_kd_tree(*below, least),
                _build_kd_tree(*above, least),
            )
    return cell_ids[0]


def _find_cells_within_radius(
    tree: _Cut | int, vectors: np.ndarray, radii: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each cell ID with the indices of the vectors that are inside the cell or closer to it than their radius."""
    stack = [(tree, np.arange(len(vectors)), np.zeros_like(vectors))]
    while stack:
        node, indices, node_offsets = stack.pop()
        if isinstance(node, int):
            yield node, indices
            continue
        split_offset = vectors[indices, node.axis] - node.threshold
        for child, on_this_side in (
            (node.below, split_offset < 0),
            (node.above, split_offset >= 0),
        ):
            child_offsets = node_offsets.copy()
            child_offsets[~on_this_side, node.axis] = split_offset[~on_this_side]
            should_visit = on_this_side | (
                np.linalg.norm(child_offsets, axis=1) < radii[indices]
            )
            if should_visit.any():
                stack.append(
                    (child, indices[should_visit], child_offsets[should_visit])
                )


def _apply_per_cell(
    rows: DataFrame,
    cell_data: DataFrame,
    func: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Cogroup ``rows`` with each cell's small ``cell_data`` and apply ``func``. Large cells are salted across tasks."""
    salt_counts = rows.groupBy("cell").agg(
        ceil(F.count("*") / QUERIES_PER_TASK).alias("lanes")
    )
    rows = join_skewed(rows, salt_counts, ["cell"], "inner").withColumn(
        "lane", expr("pmod(xxhash64(id), lanes)")
    )
    cell_data = join_skewed(cell_data, salt_counts, ["cell"], "inner").selectExpr(
        "*", "explode(sequence(0, lanes - 1)) AS lane"
    )
    rows, cell_data = (
        df.toDF(*df.columns).drop("lanes").groupBy("cell", "lane")
        for df in (rows, cell_data)
    )
    return rows.cogroup(cell_data).applyInPandas(func, schema)


def _route_to_child_cells(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """Assign each row of a split cell to every child cell within ``radius`` of its ``vector``."""

    def route(group_pdf: pd.DataFrame, split_pdf: pd.DataFrame) -> pd.DataFrame:
        group_pdf = group_pdf.drop(columns="lane")
        if group_pdf.empty or split_pdf.empty:
            return group_pdf
        matches = _find_cells_within_radius(
            cloudpickle.loads(split_pdf.space[0]),
            np.stack(group_pdf.vector),
            group_pdf.radius.values,
        )
        child_cells, row_indices = zip(
            *(
                (f"{split_pdf.cell[0]}/{child_id}", indices)
                for child_id, indices in matches
            ),
            strict=True,
        )
        return group_pdf.iloc[np.concatenate(row_indices)].assign(
            cell=np.repeat(child_cells, list(map(len, row_indices)))
        )

    return materialize(_apply_per_cell(rows, cuts, route, rows.schema.toDDL()), "cells")


def _split_oversized_cells(
    points: DataFrame, cell_size: int, least: int, seed: int
) -> DataFrame:
    """Return a pickled k-d tree, in column ``space``, for each cell with more than twice ``cell_size`` points."""

    def split_cell(sample_pdf: pd.DataFrame) -> pd.DataFrame:
        tree = _build_kd_tree(
            np.stack(sample_pdf.sort_values("id").vector),
            range(sample_pdf.parts[0]),
            least,
        )
        return pd.DataFrame(
            [(sample_pdf.cell[0], cloudpickle.dumps(tree))]
            if isinstance(tree, _Cut)
            else []
        )

    oversized_cells = points.groupBy("cell").count().where(col("count") > 2 * cell_size)
    num_children = F.least(ceil(col("count") / cell_size), lit(CELLS_PER_CUTTING))
    # This sample size guarantees that some axis has enough points on both sides of a split.
    sample_size = greatest(
        num_children * SAMPLES_PER_CELL, 4 * least * (size("vector") + 1)
    )
    is_sampled = pmod(xxhash64(lit(seed), "id"), col("count")) < sample_size
    sample_df = (
        join_skewed(points, oversized_cells, ["cell"], "inner")
        .where(is_sampled)
        .withColumn("parts", num_children)
    )
    return materialize(
        sample_df.groupBy("cell").applyInPandas(
            split_cell, "cell string, space binary"
        ),
        "cuts",
    )


def _assign_root_cell(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("id", "vector", "'' AS cell", "0D AS radius")


def partition_space(
    points: DataFrame, cell_size: int, least: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their ``cell`` (``least`` to twice ``cell_size`` points each) and the splits per level."""
    points = materialize(_assign_root_cell(points), "points")
    level_splits = []
    while not (
        splits := _split_oversized_cells(
            points, cell_size, least, seed=len(level_splits)
        )
    ).isEmpty():
        points = _route_to_child_cells(points, splits)
        level_splits.append(splits)
    return points, level_splits


def _find_nearest_in_cell(
    queries: pd.DataFrame, points: pd.DataFrame, count: int
) -> Iterator[pd.DataFrame]:
    """Yield each query's nearest points within one cell, processing queries in blocks to bound memory use."""
    point_vectors = np.stack(points.vector)
    count = min(count, len(points))
    squared_norms = np.square(point_vectors).sum(axis=1)
    block_size = max(DISTANCES_PER_BLOCK // len(points), 1)
    for start in range(0, len(queries), block_size):
        block = queries.iloc[start : start + block_size]
        query_vectors = np.stack(block.vector)
        nearest_indices = np.argpartition(
            squared_norms - 2 * query_vectors @ point_vectors.T, count - 1, axis=1
        )[:, :count]
        yield pd.DataFrame(
            {
                "id": np.repeat(block.id.values, count),
                "neighbour": points.id.values[nearest_indices].ravel(),
                "distance": np.linalg.norm(
                    point_vectors[nearest_indices] - query_vectors[:, None], axis=2
                ).ravel(),
            }
        )


def _search_cells(queries: DataFrame, points: DataFrame, count: int) -> DataFrame:
    """Find each query's nearest points in every cell it was routed to."""

    def search(queries_pdf: pd.DataFrame, points_pdf: pd.DataFrame) -> pd.DataFrame:
        if queries_pdf.empty or points_pdf.empty:
            return pd.DataFrame()
        return pd.concat(_find_nearest_in_cell(queries_pdf, points_pdf, count))

    return _apply_per_cell(
        queries, points, search, "id string, neighbour string, distance double"
    )


def find_nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    count: int,
    cell_size: int = 500,
    slack: DistanceTolerance = EXACT,
) -> DataFrame:
    """Return each query's ``count`` nearest points as ``id``, ``neighbour``, ``distance`` and ``position``.

    Both inputs need a unique string ``id`` and a ``vector`` of doubles. Distance ties are broken arbitrarily.
    ``slack`` makes the search approximate: a query skips cells that could improve its result only by that tolerance.
    """
    # Keep at most ``count`` points per distinct vector: no query needs more, and no split can separate duplicates.
    points, level_splits = partition_space(
        get_top_n_per_group(points, ["vector"], ["id"], count), cell_size, count
    )
    own_cell_queries = reduce(
        _route_to_child_cells, level_splits, _assign_root_cell(queries)
    )
    own_cell_neighbours = materialize(
        _search_cells(own_cell_queries, points, count), "neighbours"
    )

    radii = own_cell_neighbours.groupBy("id").agg(
        ((F.max("distance") - slack.margin) / slack.factor).alias("radius")
    )
    radius_queries = own_cell_queries.selectExpr(
        "id", "vector", "cell AS home", "'' AS cell"
    ).join(radii.where("radius > 0"), "id")
    other_cell_queries = reduce(
        _route_to_child_cells, level_splits, radius_queries
    ).where("cell != home")
    candidates = own_cell_neighbours.unionByName(
        _search_cells(other_cell_queries, points, count)
    )
    return get_top_n_per_group(candidates, ["id"], ["distance", "neighbour"], count)


# Pickle this module's helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
