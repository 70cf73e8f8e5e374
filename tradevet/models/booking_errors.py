"""Predict booking errors with a classifier trained on manual spot checks."""

from datetime import date
from typing import Any

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradevet.models import features
from tradevet.models.saving import save_model
from tradevet.operators.cleaning import with_amount
from tradevet.sources.scratch import materialise
from tradevet.sources.store import TableStore

SCORES = "error_scores"

_OFFICE_HOURS = (7, 18)


def _features() -> dict[str, Column]:
    raw_features = {
        "source": F.col("source_system"),
        "instrument": F.col("instrument_type"),
        "currency": F.col("notional_currency"),
        "hour": features.booking_hour(),
        "in_office_hours": features.booking_hour().between(*_OFFICE_HOURS),
        "size": features.log_bucket(F.col("amount"), 3.0),
    }
    return {name: features.category(value) for name, value in raw_features.items()}


def with_features(trades: DataFrame) -> DataFrame:
    """Add the model's feature columns to cleaned trades."""
    return with_amount(trades).withColumns(_features())


def get_latest_labels(spot_checks: DataFrame) -> DataFrame:
    """Return each checked trade's latest non-null ``is_error`` value as its ``label``."""
    latest_label = F.max_by("is_error", F.struct("checked_at", "check_id")).alias(
        "label"
    )
    return (
        spot_checks.dropna(subset=["trade_id", "is_error"])
        .groupBy("trade_id")
        .agg(latest_label)
    )


def fit(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression. Feature hashing needs no vocabulary and handles unseen values."""
    hasher = FeatureHasher(
        inputCols=list(_features()), outputCol="features", numFeatures=1 << 12
    )
    regression = LogisticRegression(
        labelCol="target", regParam=0.01, maxIter=25, tol=1e-4
    )
    return Pipeline(stages=[hasher, regression]).fit(_with_target(examples))


def score(
    model: PipelineModel | None, trades: DataFrame, fallback: float = 0.5
) -> DataFrame:
    """Add ``error_probability`` to the output of :func:`with_features`.

    Uses ``fallback`` as the probability if there is no model.
    """
    if model is None:
        return trades.withColumn("error_probability", F.lit(fallback))
    # Round off floating-point noise, which depends on the summation order during training.
    probability = F.round(vector_to_array(F.col("probability"))[1], 6).alias(
        "error_probability"
    )
    return model.transform(trades).select(*trades.columns, probability)


def train_and_score(
    trades: DataFrame, spot_checks: DataFrame, store: TableStore, test_from: date
) -> dict[str, Any]:
    """Train on the labelled trades before ``test_from``, save the model and score all trades.

    Returns evaluation metrics for the remaining labelled trades, and saves them with the scores.
    """
    labelled = with_features(trades.dropna(subset="trade_id")).join(
        get_latest_labels(spot_checks), "trade_id", "left"
    )
    split = features.split_by_date({"UNLABELLED": F.col("label").isNull()}, test_from)
    examples = materialise(
        labelled.select("trade_id", split.alias("split"), "label", *_features())
    )
    train = examples.filter(F.col("split") == "TRAIN")
    row_count, error_count = _count_labels(train)
    with store.commit() as commit:
        model = save_model(commit, fit(train) if 0 < error_count < row_count else None)
        scored = score(model, examples, fallback=(error_count + 1) / (row_count + 2))
        test = commit.replace(SCORES, scored.drop(*_features())).filter(
            F.col("split") == "TEST"
        )
        commit.progress["quality"] = {
            "train_rows": row_count,
            **_evaluate_test_set(test),
        }
    return store.progress["quality"]


def _with_target(examples: DataFrame) -> DataFrame:
    return examples.withColumn("target", F.col("label").cast("double"))


def _count_labels(examples: DataFrame) -> tuple[int, int]:
    return tuple(examples.agg(F.count("*"), F.count_if("label")).first())


def _evaluate_test_set(test: DataFrame) -> dict[str, Any]:
    row_count, error_count = _count_labels(test)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="error_probability", labelCol="target"
    )
    auc = (
        evaluator.evaluate(_with_target(test)) if 0 < error_count < row_count else None
    )
    return {"test_rows": row_count, "test_area_under_roc": auc}
