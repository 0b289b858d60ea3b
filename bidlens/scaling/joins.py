"""Skew-tolerant joins and row replication."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

MAX_BROADCAST_BYTES = 16 * 1024 * 1024

# Maximum number of copies of a row that a task generates in a single chunk.
COPIES_PER_CHUNK = 10_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. For a stored table, this is the size of its files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(
    lookup_df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the estimated size is at most ``max_bytes``; leave larger tables to a shuffle join."""
    return (
        broadcast(lookup_df)
        if estimate_size_bytes(lookup_df) <= max_bytes
        else lookup_df
    )


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a per-key ``lookup_df`` to a potentially skewed ``df`` using null-safe equality.

    Adaptive query execution splits a skewed partition across tasks only when both sides of the join come
    directly from a shuffle. With plain equality, a lookup that was just aggregated by the join keys
    would keep its partitioning and the hot key would stay in one task. Null-safe equality hashes
    differently, so each side gets its own shuffle and the join can always be split. For the
    same reason, combine lookups on the same keys first and join them once.
    """
    key_aliases = {key: f"_fact_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def join_copartitioned(
    df: DataFrame, lookup_df: DataFrame, key: str, subkey: str
) -> DataFrame:
    """Left-join on ``key`` and ``subkey``, partitioning both sides by ``key`` only. Each key should have few subkeys.

    This avoids an extra shuffle when the data is grouped by ``key`` before or after the join.
    """
    aliases = {name: f"_fact_{name}" for name in (key, subkey)}
    # An equality predicate would make Spark hash-partition by the subkey too.
    join_condition = expr(
        f"`{key}` = `{aliases[key]}` AND `{subkey}` >= `{aliases[subkey]}` AND `{subkey}` <= `{aliases[subkey]}`"
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, "left").drop(
        *aliases.values()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Grouping the result by a key replaces a multi-way outer join with a single pre-aggregated shuffle.
    """
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def repeat_rows(
    df: DataFrame, spread_by: Sequence[str], run_length: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``copies`` times, replacing that column with a 1-based ``copy`` index.

    Rows with more than ``run_length`` copies are split into chunks and rebalanced, so that no single task
    generates millions of copies. Other rows are not shuffled.
    """
    # Filters would be pushed down into the plan of ``df``, preventing the two branches from reusing its shuffles.
    unchunked_df = df.selectExpr(
        "*", f"explode(if(copies <= {run_length}, array(1L), NULL)) AS _first"
    )
    chunk_starts = (
        f"if(copies > {run_length}, sequence(1L, copies, {run_length}), NULL)"
    )
    chunked_df = df.selectExpr("*", f"explode({chunk_starts}) AS _first")
    return (
        unchunked_df.union(chunked_df.hint("rebalance", *spread_by, "_first"))
        .selectExpr(
            "*",
            f"explode(sequence(_first, least(_first + {run_length - 1}, copies))) AS copy",
        )
        .drop("_first", "copies")
    )
