"""Ranks and running aggregates within groups of any size.

A window function sorts an entire group in one task. This module first range-partitions the rows into slices
of roughly equal size, so a large group spans many slices. Window functions run within each slice, and a
second, small window over one summary row per slice propagates values across slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from bidlens.functions.numbers import ColumnOrName, as_column
from bidlens.scaling.joins import join_skewed
from bidlens.sources.scratch import materialize

SLICE = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate over an ordered group that can be computed slice by slice.

    ``scan`` evaluates it over a window, once on a slice's rows and once on the per-slice summaries produced by
    ``summarise``. ``combine`` merges the two results; the second is null if the group was not split.
    """

    value: Column
    scan: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def _add_offset(inside: Column, carried: Column) -> Column:
    return inside + zeroifnull(carried)


def sum_before(value: ColumnOrName) -> RunningAggregate:
    """Sum ``value`` over the strictly preceding rows, excluding ties. The value must not be null."""

    def scan(column: Column, window: WindowSpec) -> Column:
        cumulative_window = window.rangeBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        ties_window = window.rangeBetween(Window.currentRow, Window.currentRow)
        return F.sum(column).over(cumulative_window) - F.sum(column).over(ties_window)

    return RunningAggregate(as_column(value), scan, F.sum, _add_offset)


def group_sum(value: ColumnOrName) -> RunningAggregate:
    """Sum ``value`` over the entire group. The value must not be null."""
    value = as_column(value)

    def sum_other_rows(column: Column, window: WindowSpec) -> Column:
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(column).over(unbounded_window) - column

    return RunningAggregate(
        value,
        sum_other_rows,
        F.sum,
        lambda inside, carried: value + _add_offset(inside, carried),
    )


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Take the maximum over the preceding rows, or null if there are none. The ordering must have no ties."""

    def scan(column: Column, window: WindowSpec) -> Column:
        return F.max(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return RunningAggregate(as_column(value), scan, F.max, greatest)


def next_value(value: ColumnOrName) -> RunningAggregate:
    """Take the next row's value, or null on the last row. Values must be non-null and non-decreasing."""
    return RunningAggregate(
        as_column(value),
        lambda column, window: lead(column).over(window),
        F.min,
        coalesce,
    )


def range_partition_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition by ``keys`` and ``order`` and add the partition ID as ``SLICE``. Tied rows share a slice.

    Range boundaries are sampled, so the result is materialized to ensure every consumer sees the same slices.
    """
    sliced_df = df.repartitionByRange(*keys, *order).withColumn(
        SLICE, spark_partition_id()
    )
    return materialize(sliced_df, "slices")


def _compute_slice_offsets(
    sliced_df: DataFrame, keys: Sequence[str], columns: dict[str, RunningAggregate]
) -> DataFrame:
    """For each slice of a split group, compute the aggregates over the group's other slices.

    A group can span slices only if it is the first group in some slice. That leaves one group per slice to
    summarise and at most two result rows per slice, so both DataFrames are safe to broadcast.
    """
    boundary_keys = (
        sliced_df.groupBy(SLICE)
        .agg(F.min(struct(*keys)).alias("first"))
        .select("first.*")
    )
    summaries = (
        join_skewed(sliced_df, broadcast(boundary_keys), keys, "left_semi")
        .groupBy(*keys, SLICE)
        .agg(*[agg.summarise(agg.value).alias(name) for name, agg in columns.items()])
    )
    cross_slice_window = Window.partitionBy(*keys).orderBy(SLICE)
    offset_exprs = {
        name: agg.scan(col(name), cross_slice_window) for name, agg in columns.items()
    }
    return broadcast(summaries.withColumns(offset_exprs))


def scan_slices(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates to a sliced DataFrame. The result can be filtered and rescanned with the same slices."""
    offset_aggs = {f"_carried_{name}": agg for name, agg in columns.items()}
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(*order)
    scanned_df = sliced_df.withColumns(
        {name: agg.scan(agg.value, slice_window) for name, agg in columns.items()}
    )
    combined_exprs = {
        name: agg.combine(col(name), col(f"_carried_{name}"))
        for name, agg in columns.items()
    }
    return (
        join_skewed(
            scanned_df,
            _compute_slice_offsets(sliced_df, keys, offset_aggs),
            [*keys, SLICE],
        )
        .withColumns(combined_exprs)
        .drop(*offset_aggs)
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates, equivalent to a window partitioned by ``keys`` and ordered by ``order``."""
    return scan_slices(
        range_partition_groups(df, keys, order), keys, order, **columns
    ).drop(SLICE)


def with_rank(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add each row's 1-based rank within its group as ``position``."""
    ranked_df = with_running_aggregates(df, keys, order, position=sum_before(lit(1)))
    return ranked_df.withColumn("position", col("position") + 1)


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group with their ``position``. The ordering must have no ties.

    For a small ``count``, Spark keeps only each task's top rows before the shuffle, so no slicing is needed.
    """
    if count <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            "position", row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        ranked_df = with_rank(df, keys, order)
    return ranked_df.where(col("position") <= count).withColumn(
        "position", col("position").cast("int")
    )
