"""Suggest a permitted instrument type for trades rejected during cleaning."""

from datetime import date
from typing import Any

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradevet.domain import PERMITTED_INSTRUMENTS
from tradevet.models import features
from tradevet.models.saving import save_model
from tradevet.operators.cleaning import is_permitted_instrument, with_amount
from tradevet.sources.scratch import materialise
from tradevet.sources.store import TableStore

PREDICTIONS = "instrument_predictions"
SUGGESTIONS = "instrument_suggestions"

# Lower than any real feature value, so the tree can split missing values into their own branch.
_MISSING_SENTINEL = -1e9
_CURRENCIES = ("base_currency", "quote_currency")


def _numeric_features() -> dict[str, Column]:
    raw_features = {
        "tenor": features.tenor_days(),
        "settlement": features.settlement_days(),
        "size": features.signed_log(F.col("amount")),
        "single_currency": F.col("base_currency") == F.col("quote_currency"),
    }
    return {
        name: F.coalesce(v.cast("double"), F.lit(_MISSING_SENTINEL))
        for name, v in raw_features.items()
    }


def with_features(trades: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
    """Select the given columns and the model features. No feature depends on the instrument."""
    return with_amount(trades).select(
        *passthrough_cols,
        *[value.alias(name) for name, value in _numeric_features().items()],
        *[features.category(name).alias(name) for name in _CURRENCIES],
    )


def fit(examples: DataFrame) -> PipelineModel:
    """Fit a decision tree, which is interpretable and separates types by tenor and size ranges."""
    stages = [
        FeatureHasher(inputCols=list(_CURRENCIES), outputCol="pair", numFeatures=32),
        VectorAssembler(inputCols=[*_numeric_features(), "pair"], outputCol="features"),
        DecisionTreeClassifier(maxDepth=7, maxBins=64, minInstancesPerNode=5, seed=1),
    ]
    label = (
        F.array_position(F.lit(list(PERMITTED_INSTRUMENTS)), F.col("instrument_type"))
        - 1
    )
    label_metadata = {
        "ml_attr": {"type": "nominal", "vals": list(PERMITTED_INSTRUMENTS)}
    }
    labelled = examples.select(
        "*", label.cast("double").alias("label", metadata=label_metadata)
    )
    return Pipeline(stages=stages).fit(labelled)


def predict(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Add ``predicted_type`` and its ``confidence``; both are null without a model."""
    if model is None:
        predicted_type = F.lit(None).cast("string")
        confidence = F.lit(None).cast("double")
        return examples.withColumns(
            {"predicted_type": predicted_type, "confidence": confidence}
        )
    predicted_type = F.get(
        F.lit(list(PERMITTED_INSTRUMENTS)), F.col("prediction").cast("int")
    )
    return model.transform(examples).select(
        *examples.columns,
        predicted_type.alias("predicted_type"),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def train_and_suggest(
    latest_trades: DataFrame, store: TableStore, test_from: date
) -> dict[str, Any]:
    """Train on the valid trades before ``test_from`` and write suggestions for review.

    ``latest_trades`` holds each trade's preferred booking, regardless of instrument type; no trade
    is modified. Returns the accuracy on the remaining valid trades, and saves it with the
    suggestions.
    """
    split = features.split_by_date(
        {"REPAIR": ~is_permitted_instrument(F.col("instrument_type"))}, test_from
    )
    trades_with_id = latest_trades.dropna(subset="trade_id").withColumn("split", split)
    passthrough_cols = ("trade_id", "split", "instrument_type")
    examples = materialise(with_features(trades_with_id, *passthrough_cols))
    train = examples.filter(F.col("split") == "TRAIN")
    with store.commit() as commit:
        model = save_model(commit, None if train.isEmpty() else fit(train))
        scored = predict(model, examples).select(
            *passthrough_cols, "predicted_type", "confidence"
        )
        predictions = commit.replace(PREDICTIONS, scored)
        commit.replace(
            SUGGESTIONS, predictions.filter(F.col("split") == "REPAIR").drop("split")
        )
        is_correct = F.col("predicted_type") == F.col("instrument_type")
        metrics = predictions.filter(F.col("split") == "TEST").agg(
            F.count("*").alias("test_rows"),
            F.avg(is_correct.cast("int")).alias("test_accuracy"),
        )
        commit.progress["quality"] = metrics.first().asDict()
    return store.progress["quality"]
