"""Exact per-group quantiles that, unlike the built-in ``percentile``, do not load an entire group into one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, count, floor, when

from bidlens.functions.numbers import TOLERANCE
from bidlens.scaling.ordering import group_sum, sum_before, with_running_aggregates


def _compute_cumulative_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_agg: Column
) -> DataFrame:
    """Return each group's distinct non-null values with their inclusive cumulative weight and the group total."""
    weights_df = (
        df.where(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(weight_agg.alias("_mass"))
    )
    cumulative_df = with_running_aggregates(
        weights_df,
        keys,
        [value_col],
        _before=sum_before("_mass"),
        _total=group_sum("_mass"),
    )
    return cumulative_df.withColumn("_reached", col("_before") + col("_mass"))


def _value_at_cumulative_weight(value_col: str, threshold: Column) -> Column:
    return F.min(when(col("_reached") >= threshold, col(value_col)))


def interpolated_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return ``value_count`` and one column per named quantile of each group's non-null values.

    For n sorted values, quantile p is linearly interpolated at position 1 + p(n - 1).
    """

    def interpolate_quantile(fraction: float) -> Column:
        position = 1 + fraction * (col("_total") - 1)
        lower = _value_at_cumulative_weight(value_col, floor(position))
        upper = _value_at_cumulative_weight(value_col, ceil(position))
        return lower + F.max(position - floor(position)) * (upper - lower)

    return (
        _compute_cumulative_distribution(df, keys, value_col, count("*"))
        .groupBy(*keys)
        .agg(
            F.sum("_mass").alias("value_count"),
            *[
                interpolate_quantile(fraction).alias(name)
                for name, fraction in quantiles.items()
            ],
        )
    )


def weighted_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    fractions: Sequence[float],
) -> DataFrame:
    """Return ``total_weight`` and a ``quantiles`` array for each group. Weights must be positive.

    Each quantile is the smallest value whose cumulative weight reaches that fraction of the total.
    """
    quantile_exprs = [
        _value_at_cumulative_weight(value_col, (fraction - TOLERANCE) * col("_total"))
        for fraction in fractions
    ]
    return (
        _compute_cumulative_distribution(df, keys, value_col, F.sum(weight_col))
        .groupBy(*keys)
        .agg(
            F.sum("_mass").alias("total_weight"),
            array(*quantile_exprs).alias("quantiles"),
        )
    )
