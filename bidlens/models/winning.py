"""Predict a bid's win probability with logistic regression on features available at pricing time."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lit, log10, try_divide

from bidlens.functions.numbers import clamp, flag
from bidlens.models import training
from bidlens.operators.prices import aggregate_comparable_revenue
from bidlens.sources.schemas import BID, BID_NUMBER
from bidlens.sources.scratch import materialize

# The amount by which the offer exceeds the competitor's estimated price, as a fraction of that price.
PRICE_GAP = "price_gap"


def win_features(price_ratio: Column) -> dict[str, Column]:
    """Build the model's feature expressions from bid features and the ratio of target to competitor revenue.

    No feature is derived from the status or status date, which avoids target leakage. Values are clamped
    so that an outlier, such as a mistyped price, cannot dominate the fit.
    """
    reason = col("bid_request_reason_descr")
    return {
        PRICE_GAP: clamp(price_ratio - 1, -0.5, 0.5),
        "is_retention": flag(reason == "RETENTION"),
        "is_conversion": flag(reason == "CONVERSION"),
        "new_volume": clamp("bid_pct_new_vol", 0.0, 1.0),
        "log_revenue": log10(clamp("bid_list_rev_wkly", 1.0, 1e7)),
        "main_competitor_share": clamp("bid_pct_fedex", 0.0, 1.0),
        "concentration": clamp("bid_product_concentration", 0.0, 1.0),
    }


def with_outcome_label(df: DataFrame) -> DataFrame:
    """Add the bid's recorded outcome as ``label`` (1 for won, 0 for lost) and its ``split``."""
    return training.with_split(
        df.withColumn("label", col("bid_win_flag").try_cast("int")), BID_NUMBER
    )


def score(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Apply the model, adding ``win_probability`` and ``log_odds``."""
    predictions = model.transform(examples)
    return predictions.select(
        *examples.columns,
        vector_to_array(col("probability"))[1].alias("win_probability"),
        vector_to_array(col("rawPrediction"))[1].alias("log_odds"),
    )


def train_win_model(
    examples: DataFrame, feature_cols: Sequence[str], model_dir: str
) -> PipelineModel:
    """Fit the model on labelled rows with a ``weight``, and save it along with its test metrics."""
    estimator = LogisticRegression(
        labelCol="target", weightCol="weight", regParam=0.005
    )
    model = training.fit_and_save(
        examples.withColumnRenamed("label", "target"),
        feature_cols,
        estimator,
        model_dir,
    )
    training.save_metrics(
        examples.sparkSession, model_dir, _evaluate(score(examples, model))
    )
    return model


def _evaluate(predictions: DataFrame) -> dict[str, float | None]:
    """Compute the test ROC AUC and mean squared error, plus the baseline error of predicting the training win rate."""
    test_df = predictions.where("split = 'test'")
    win_rate = predictions.where("split = 'train'").agg(avg("label")).scalar()
    metrics = (
        test_df.withColumn("guess", win_rate)
        .selectExpr(
            "count(*) AS test_rows",
            "count_if(label = 1) AS test_wins",
            "avg(pow(label - win_probability, 2)) AS squared_error",
            "avg(pow(label - guess, 2)) AS baseline_squared_error",
        )
        .first()
    )
    has_both_classes = 0 < metrics.test_wins < metrics.test_rows
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="win_probability")
    return {
        **metrics.asDict(),
        "area_under_roc": evaluator.evaluate(test_df) if has_both_classes else None,
    }


def fit_predict_win_probability(
    bid_features: DataFrame, groups: DataFrame, prices: DataFrame, model_dir: str
) -> DataFrame:
    """Train on bids with a known outcome, save the model, and score every bid with the saved model."""
    comparable_revenue = aggregate_comparable_revenue(
        groups, prices, [BID]
    ).withColumnRenamed(BID, BID_NUMBER)
    features = win_features(try_divide("target_rev", "rival_rev"))
    examples = with_outcome_label(
        bid_features.join(comparable_revenue, BID_NUMBER, "left")
    ).withColumns({**features, "weight": lit(1.0)})
    examples = materialize(
        examples.select(BID_NUMBER, "label", "split", "weight", *features),
        "win-examples",
    )
    model = train_win_model(examples, list(features), model_dir)
    return score(examples, model).select(
        BID_NUMBER, "label", "split", "win_probability"
    )
