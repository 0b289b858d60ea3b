"""Test feature drift against a brute-force reference, and check its storage and shuffle volume."""

import math
import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from bidlens.quality.features import measure_drift
from bidlens.session import temporary_settings
from tests.support import assert_rows_equal, create_df, estimate_shuffled_rows

EARLIER = datetime(2024, 1, 1)
RECENT = datetime(2024, 7, 1)


def distance(earlier, recent):
    def ecdf(values, threshold):
        return sum(
            math.isnan(threshold) or value <= threshold + 1e-9 for value in values
        ) / len(values)

    if not earlier or not recent:
        return None
    return max(
        abs(ecdf(earlier, threshold) - ecdf(recent, threshold))
        for threshold in earlier + recent
    )


@pytest.mark.parametrize("slice_size", [2, 30, 1_000_000])
def test_drift_is_exact_for_any_slice_size(spark, monkeypatch, slice_size):
    monkeypatch.setattr("bidlens.scaling.distributions.VALUES_PER_SLICE", slice_size)
    monkeypatch.setattr("bidlens.scaling.distributions.SAMPLES_PER_SLICE", 2)
    monkeypatch.setattr("bidlens.scaling.distributions.VALUES_PER_BLOCK", 100)
    rng = random.Random(0)
    feature_names = ["spread", "noisy", "extreme", "one_sided"]
    rows = []
    for _ in range(300):
        day = rng.choice([EARLIER, EARLIER, RECENT, RECENT, None])
        noisy = rng.randrange(3) + 1e-12 * (day == RECENT)
        extreme = rng.choice([math.nan, math.inf, -math.inf, 0.0, -0.0, None])
        rows.append(
            (
                rng.choice(["A", "A", None]),
                day,
                rng.random(),
                noisy,
                extreme,
                1.0 if day == RECENT else None,
            )
        )
    rows.append(("empty", RECENT, None, None, None, None))

    expected = []
    for product in ("A", None, "empty"):
        for col_index, name in enumerate(feature_names, 2):
            samples = [
                [row[col_index] for row in rows if row[:2] == (product, day)]
                for day in (EARLIER, RECENT)
            ]
            non_null_samples = [
                [value for value in sample if value is not None] for sample in samples
            ]
            null_counts = [sample.count(None) for sample in samples]
            expected.append(
                (
                    product,
                    name,
                    *map(len, non_null_samples),
                    *null_counts,
                    distance(*non_null_samples),
                )
            )
    features_df = create_df(
        spark,
        f"product string, day timestamp_ntz, {' double, '.join(feature_names)} double",
        rows,
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        assert_rows_equal(measure_drift(features_df, "day", RECENT), expected)


def test_drift_does_not_write_or_shuffle_one_row_per_value(
    spark, monkeypatch, tmp_path
):
    day_expr = (
        f"if(id % 2 = 0, TIMESTAMP_NTZ '{EARLIER}', TIMESTAMP_NTZ '{RECENT}') AS day"
    )
    features_df = spark.range(2000).selectExpr(
        "'A' AS product", day_expr, *[f"sqrt(id + {n}) AS f{n}" for n in range(20)]
    )
    monkeypatch.setattr(
        "bidlens.sources.scratch._shared_folder", lambda _: str(tmp_path)
    )
    drift_df = measure_drift(features_df, "day", RECENT)
    assert_rows_equal(
        drift_df, [("A", f"f{n}", 1000, 1000, 0, 0, 0.001) for n in range(20)]
    )
    assert (
        0
        < sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        < 4000
    )
    assert 0 < estimate_shuffled_rows(drift_df) < 2000
