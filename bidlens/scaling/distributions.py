"""Exact Kolmogorov-Smirnov distances for multiple columns, within groups of any size.

The values of each group and column are range-partitioned into slices and shuffled once, as histograms.
Within a slice, the local and global CDF differences differ by a constant offset, so the maximum must be at
one of the slice's extrema. A small window over those points then accumulates the counts across slices.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    isnull,
    lead,
    posexplode,
    row_number,
    sort_array,
)

from bidlens.functions.numbers import TOLERANCE, above
from bidlens.scaling.joins import join_skewed, broadcast_if_small
from bidlens.sources.scratch import materialize

# Approximate number of values sorted at once. Slice boundaries are sampled, which does not affect the result.
VALUES_PER_SLICE = 1_000_000
SAMPLES_PER_SLICE = 50

# Approximate number of values a task buffers while building histograms.
VALUES_PER_BLOCK = 4_000_000

_KEY = ["key", "index"]
_PERIOD_FILTERS = {"earlier": "NOT is_recent", "recent": "is_recent"}


def _count_values_and_nulls(samples: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count non-null and null values in each period, per group and column."""
    return (
        samples.groupBy("key", "is_recent")
        .agg(count("*").alias("total"), F.array(*map(count, columns)).alias("counts"))
        .selectExpr("*", "posexplode(counts) AS (index, filled)")
        .groupBy(_KEY)
        .agg(
            *[
                expr(f"sum(if({cond}, filled, 0)) AS {period}_count")
                for period, cond in _PERIOD_FILTERS.items()
            ],
            *[
                expr(f"sum(if({cond}, total - filled, 0)) AS {period}_nulls")
                for period, cond in _PERIOD_FILTERS.items()
            ],
        )
    )


def _compute_slice_boundaries(
    samples: DataFrame, columns: Sequence[str]
) -> dict[tuple, list[float]]:
    """Return the slice lower bounds for each group and column that needs more than one slice."""
    subsample = samples.sample(min(1.0, SAMPLES_PER_SLICE / VALUES_PER_SLICE), seed=0)
    boundaries = (
        subsample.select("key", posexplode(F.array(*columns)).alias("index", "value"))
        .where("value IS NOT NULL")
        .withColumn(
            "position", row_number().over(Window.partitionBy(_KEY).orderBy("value"))
        )
        .where(col("position") % SAMPLES_PER_SLICE == 0)
        .groupBy(_KEY)
        .agg(sort_array(collect_set("value")))
    )
    return {(key, index): values for key, index, values in boundaries.collect()}


def _build_partial_histograms(samples: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the distinct ``values`` and their per-period counts for each row block and slice, without a shuffle."""
    boundaries = _compute_slice_boundaries(samples, columns)
    rows_per_block = VALUES_PER_BLOCK // len(columns)

    def build_block_histograms(block: pa.Table) -> Iterator[pa.RecordBatch]:
        indexed_keys = pa.table({"key": block["key"], "row": np.arange(len(block))})
        groups = indexed_keys.group_by("key", use_threads=False).aggregate(
            [("row", "list")]
        )
        for key, row_indices in zip(groups["key"], groups["row_list"], strict=True):
            group = block.take(row_indices.values)
            histograms = []
            for index, name in enumerate(columns):
                non_null = group.select([name, "is_recent"]).drop_null()
                values, inverse = np.unique(
                    non_null[name].to_numpy(), return_inverse=True
                )
                is_recent = non_null["is_recent"].to_numpy()
                counts = [
                    np.bincount(inverse[mask], minlength=len(values))
                    for mask in (~is_recent, is_recent)
                ]
                offsets = np.searchsorted(
                    values, boundaries.get((key.as_py(), index), [])
                )
                slices = zip(
                    *[
                        np.split(array, offsets)
                        for array in (values, *np.int32(counts))
                    ],
                    strict=True,
                )
                histograms += [
                    (index, slice_id, *hist)
                    for slice_id, hist in enumerate(slices)
                    if len(hist[0])
                ]
            if histograms:
                arrays = [
                    pa.repeat(key, len(histograms)),
                    *map(pa.array, zip(*histograms, strict=True)),
                ]
                yield pa.record_batch(
                    arrays, [*_KEY, "slice", "values", *_PERIOD_FILTERS]
                )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            block = [first_batch]
            while (
                sum(map(len, block)) < rows_per_block
                and (batch := next(batches, None)) is not None
            ):
                block.append(batch)
            yield from build_block_histograms(pa.Table.from_batches(block))

    array_fields = "values array<double>, earlier array<int>, recent array<int>"
    return samples.mapInArrow(
        process_partition,
        f"key {dict(samples.dtypes)['key']}, index long, slice long, {array_fields}",
    )


def _summarize_slices(partial_histograms: DataFrame) -> DataFrame:
    """Reduce each slice to counts for up to three segments, split at the extrema of its CDF difference."""

    def summarize_slice(histograms: pa.Table) -> pa.Table:
        def flatten_column(name: str) -> np.ndarray:
            return histograms[name].combine_chunks().flatten().to_numpy()

        values, inverse = np.unique(flatten_column("values"), return_inverse=True)
        earlier, recent = (
            np.bincount(inverse, flatten_column(period)).astype(np.int64).cumsum()
            for period in _PERIOD_FILTERS
        )
        cdf_diffs = (
            earlier / histograms["earlier_count"][0].as_py()
            - recent / histograms["recent_count"][0].as_py()
        )
        # Treat values within floating-point tolerance as ties and use the last one. NaN sorts after all numbers.
        steps = np.flatnonzero(~(values[1:] <= values[:-1] + TOLERANCE))
        extrema = (
            steps[[cdf_diffs[steps].argmin(), cdf_diffs[steps].argmax()]]
            if len(steps)
            else []
        )
        segment_ends = np.unique([*extrema, len(values) - 1])
        return pa.table(
            {
                **{
                    name: pa.repeat(histograms[name][0], len(segment_ends))
                    for name in _KEY
                },
                "lowest": values[[0, *(segment_ends[:-1] + 1)]],
                "highest": values[segment_ends],
                "earlier": np.diff(earlier[segment_ends], prepend=0),
                "recent": np.diff(recent[segment_ends], prepend=0),
            }
        )

    schema = f"key {dict(partial_histograms.dtypes)['key']}, index long, lowest double, highest double, earlier long, recent long"
    return partial_histograms.groupBy(*_KEY, "slice").applyInArrow(
        summarize_slice, schema
    )


def compare_distributions(samples: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each period's non-null and null counts and the KS ``distance``, per ``key`` and column ``index``.

    ``samples`` must contain ``key``, a non-null ``is_recent`` and the given double columns. It is scanned three
    times, so it should be materialized. The distance is null if either period has no values.
    """
    sample_sizes = materialize(
        _count_values_and_nulls(samples, columns), "sample-sizes"
    )
    nonzero_sizes = broadcast_if_small(
        sample_sizes.where("earlier_count > 0 AND recent_count > 0")
    )
    segments = _summarize_slices(
        join_skewed(
            _build_partial_histograms(samples, columns), nonzero_sizes, _KEY, "inner"
        )
    )

    group_window = Window.partitionBy(_KEY)
    ordered_window = group_window.orderBy("highest")
    earlier_cdf, recent_cdf = (
        F.sum(period).over(ordered_window) / F.sum(period).over(group_window)
        for period in _PERIOD_FILTERS
    )
    distances = (
        segments.withColumns(
            {
                "gap": F.abs(earlier_cdf - recent_cdf),
                "following": lead("lowest").over(ordered_window),
            }
        )
        .where(isnull("following") | above("following", col("highest")))
        .groupBy(_KEY)
        .agg(F.max("gap").alias("distance"))
    )
    return join_skewed(sample_sizes, distances, _KEY)
