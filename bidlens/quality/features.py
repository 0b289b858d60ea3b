"""Feature quality checks: null counts, summary statistics, drift and revenue overstatement from join fan-out."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    stddev_pop,
    try_divide,
)

from bidlens.operators.totals import LIST_REVENUE, compute_weekly_measures
from bidlens.rules import DEFAULT_RULES, Rules
from bidlens.scaling.distributions import compare_distributions
from bidlens.sources.scratch import materialize


def profile_features(features: DataFrame, group_col: str = "product") -> DataFrame:
    """Compute row count, null count, min, max, mean and stddev for each double column, grouped by ``group_col``."""
    numeric_cols = [name for name, dtype in features.dtypes if dtype == "double"]
    statistics = {
        "row_count": count("*"),
        "null_count": count_if(isnull("value")),
        "min_value": F.min("value"),
        "max_value": F.max("value"),
        "mean_value": avg("value"),
        "stddev_value": stddev_pop("value"),
    }
    return (
        features.select(
            group_col, posexplode(array(*numeric_cols)).alias("index", "value")
        )
        .groupBy(group_col, "index")
        .agg(*[statistic.alias(name) for name, statistic in statistics.items()])
        .select(
            group_col, get(lit(numeric_cols), "index").alias("feature"), *statistics
        )
    )


def measure_drift(
    features: DataFrame,
    date_col: str,
    recent_from: datetime,
    group_col: str = "product",
) -> DataFrame:
    """Measure drift between recent and earlier rows for each double column, grouped by ``group_col``.

    ``distance`` is the exact two-sample Kolmogorov-Smirnov statistic, or null if either sample is empty.
    Rows with a null date are excluded. The empirical CDFs are computed in slices rather than in one task per feature.
    """
    numeric_cols = [name for name, dtype in features.dtypes if dtype == "double"]
    is_recent = col(date_col) >= lit(recent_from.isoformat()).cast("timestamp_ntz")
    value_cols = {
        f"value_{index}": col(name) for index, name in enumerate(numeric_cols)
    }
    samples = features.where(isnotnull(date_col)).select(
        col(group_col).alias("key"),
        is_recent.alias("is_recent"),
        *[column.alias(name) for name, column in value_cols.items()],
    )
    drift = compare_distributions(
        materialize(samples, "feature-values"), list(value_cols)
    )
    labelled_drift = drift.withColumn("index", get(lit(numeric_cols), "index"))
    return labelled_drift.toDF(group_col, "feature", *labelled_drift.columns[2:])


def measure_fan_out_overstatement(
    counted_lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each product's revenue overstatement factor caused by duplicating a service group per account row.

    Expects classified lines counted without tiers, with one row per service group.
    """
    return (
        compute_weekly_measures(counted_lines, rules)
        .groupBy("product")
        .agg(
            count("*").alias("group_rows"),
            F.sum("copies").alias("line_rows"),
            F.sum(col(LIST_REVENUE) / col("copies")).alias("list_rev_once"),
            F.sum(LIST_REVENUE).alias("list_rev_repeated"),
        )
        .withColumn("overstatement", try_divide("list_rev_repeated", "list_rev_once"))
    )
