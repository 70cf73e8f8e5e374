"""Persist fitted models alongside their output tables."""

import uuid

from pyspark.ml import PipelineModel

from tradevet.sources.store import Commit, TableStore

MODELS = "models"


def save_model(commit: Commit, model: PipelineModel | None) -> PipelineModel | None:
    """Save the model as the store's current model in this commit, and return the reloaded copy."""
    commit.progress["model"] = None
    if model is None:
        return None
    commit.progress["model"] = model_dir = f"{MODELS}/{uuid.uuid4().hex}"
    model.save(f"{commit.store.root}/{model_dir}")
    return PipelineModel.load(f"{commit.store.root}/{model_dir}")


def load_model(store: TableStore) -> PipelineModel | None:
    """Load the store's current model, or return None if there was no usable training data."""
    model_dir = store.progress.get("model")
    return PipelineModel.load(f"{store.root}/{model_dir}") if model_dir else None
