"""Shared utilities for supervised models: train/test split, imputation, and model and metrics persistence."""

import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from bidlens.functions.labels import ends_with_digit, first_match
from bidlens.sources.files import Files

log = logging.getLogger(__name__)

# Bid numbers ending in these digits form the test set, so all rows of a bid are in the same split.
TEST_DIGITS = (8, 9)


def with_split(examples: DataFrame, bid_col: str) -> DataFrame:
    """Add ``split``: "unlabelled" where ``label`` is null, otherwise "test" or "train" based on the bid number."""
    split_conditions = {
        "unlabelled": isnull("label"),
        "test": ends_with_digit(bid_col, TEST_DIGITS),
    }
    return examples.withColumn("split", first_match(split_conditions, "train"))


def _neutral_examples(spark: SparkSession, feature_cols: Sequence[str]) -> DataFrame:
    """Return two placeholder rows with targets 0 and 1 and null features, so a model fitted on them predicts 0.5."""
    null_features = [f"double(NULL) AS {name}" for name in feature_cols]
    return spark.range(2).selectExpr(
        "double(id) AS target", "1D AS weight", *null_features
    )


def fit_and_save(
    examples: DataFrame,
    feature_cols: Sequence[str],
    estimator: Estimator,
    model_dir: str,
) -> PipelineModel:
    """Fit a pipeline on the train split only, save it, and return the reloaded model.

    ``model_dir`` must not already contain a model. The estimator reads the ``target`` (0 to 1) and
    ``weight`` columns. Null features are imputed with their training mean, or with 0 if the feature is
    null in every training row. The means are saved as part of the model.
    """
    train_df = examples.where("split = 'train' AND weight > 0")
    row_count, *means = train_df.selectExpr(
        "count(*)", *[f"zeroifnull(avg({name}))" for name in feature_cols]
    ).first()
    if not row_count:
        log.warning(
            "there are no labelled rows to train on, so the model in %s knows nothing",
            model_dir,
        )
        train_df = _neutral_examples(examples.sparkSession, feature_cols)
    input_cols = [f"{name}_filled" for name in feature_cols]
    impute_exprs = [
        f"nvl({name}, double('{mean!r}')) AS {name}_filled"
        for name, mean in zip(feature_cols, means, strict=True)
    ]
    stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join(impute_exprs)} FROM __THIS__"),
        VectorAssembler(inputCols=input_cols, outputCol="features"),
        estimator,
    ]
    Pipeline(stages=stages).fit(train_df).save(f"{model_dir}/pipeline")
    return load_model(model_dir)


def load_model(model_dir: str) -> PipelineModel:
    """Load the model saved by ``fit_and_save``."""
    return PipelineModel.load(f"{model_dir}/pipeline")


def save_metrics(
    spark: SparkSession, model_dir: str, metrics: Mapping[str, float | None]
) -> None:
    """Log a model's test metrics and save them as JSON in the model directory."""
    log.info("quality of %s: %s", model_dir, dict(metrics))
    Files(spark, model_dir).publish_text(
        f"{model_dir}/quality.json", json.dumps(dict(metrics))
    )


def load_metrics(spark: SparkSession, model_dir: str) -> dict[str, float | None]:
    """Load the metrics saved by ``save_metrics``."""
    return json.loads(Files(spark, model_dir).read_text(f"{model_dir}/quality.json"))
