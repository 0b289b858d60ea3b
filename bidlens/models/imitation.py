"""Surrogate for the external pricing model that predicts its recommended incentive from each group's prices."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit, when

from bidlens.functions.numbers import clamp, discount
from bidlens.models import training
from bidlens.operators.prices import (
    ESTIMATE,
    HIGH,
    LOW,
    NOMINAL,
    get_latest_group_prices,
)
from bidlens.sources.schemas import BID, GROUP_KEY
from bidlens.sources.scratch import materialize

# Each feature is the discount on the freight list price implied by one of the group's other prices.
FEATURE_PRICES = {
    "nominal_discount": NOMINAL,
    "estimated_discount": ESTIMATE,
    "low_target_discount": LOW,
    "high_target_discount": HIGH,
    "keyed_discount": "keyed_price",
}

# A discount outside this range comes from a zero, negative or mistyped price.
PLAUSIBLE_DISCOUNTS = (-0.5, 0.95)


def price_features(groups: DataFrame, prices: DataFrame) -> DataFrame:
    """Build one feature row per group. Features are correlated, so nulls are imputed from the first valid one."""

    def avg_positive(price_col: str) -> Column:
        return avg(when(col(price_col) > 0, col(price_col)))

    def implied_discount(price_col: str) -> Column:
        value = discount(price_col, "freight_price")
        return when(value.between(*PLAUSIBLE_DISCOUNTS), value)

    return (
        groups.groupBy(GROUP_KEY)
        .agg(
            avg_positive("own_prj_grs_rpp_a").alias("freight_price"),
            avg_positive("cpe_svc_rpp_a").alias("keyed_price"),
        )
        .join(get_latest_group_prices(prices), GROUP_KEY, "left")
        .withColumns(
            {
                name: implied_discount(price_col)
                for name, price_col in FEATURE_PRICES.items()
            }
        )
        .select(
            *GROUP_KEY,
            *[coalesce(name, *FEATURE_PRICES).alias(name) for name in FEATURE_PRICES]
        )
    )


def predict(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted_incentive``, clamped to [0, 1]."""
    predictions = model.transform(features)
    return predictions.select(
        *features.columns, clamp("prediction", 0.0, 1.0).alias("predicted_incentive")
    )


def _evaluate(predictions: DataFrame) -> dict[str, float | None]:
    """Compute test-set mean absolute error for the model and a baseline that predicts the mean training label."""
    mean_label = predictions.where("split = 'train'").agg(avg("label")).scalar()
    metrics = (
        predictions.where("split = 'test'")
        .withColumn("guess", mean_label)
        .selectExpr(
            "count(*) AS test_rows",
            "avg(abs(label - predicted_incentive)) AS absolute_error",
            "avg(abs(label - guess)) AS baseline_absolute_error",
        )
    )
    return metrics.first().asDict()


def fit_predict_incentives(
    groups: DataFrame, prices: DataFrame, recommendations: DataFrame, model_dir: str
) -> DataFrame:
    """Train on the active recommendations, save the model, and score every group with the saved model."""
    labels = recommendations.selectExpr(*GROUP_KEY, "incentive_freight AS label")
    examples = training.with_split(
        price_features(groups, prices).join(labels, GROUP_KEY, "left"), BID
    )
    examples = materialize(examples, "incentive-examples")
    # The external model occasionally returns values outside [0, 1]; clamp them to avoid fitting those outliers.
    targets = examples.withColumns(
        {"target": clamp("label", 0.0, 1.0), "weight": lit(1.0)}
    )
    estimator = LinearRegression(
        labelCol="target", weightCol="weight", solver="normal", regParam=1e-4
    )
    predictions = predict(
        examples,
        training.fit_and_save(targets, list(FEATURE_PRICES), estimator, model_dir),
    )
    training.save_metrics(groups.sparkSession, model_dir, _evaluate(predictions))
    return predictions.select(*GROUP_KEY, "label", "split", "predicted_incentive")
