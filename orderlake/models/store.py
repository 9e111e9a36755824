"""Versioned storage of trained models in the warehouse, for scoring new orders later."""

from __future__ import annotations

from pyspark.ml import PipelineModel

from orderlake.sources.warehouse import Warehouse


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> str:
    """Save a new version of the named model and return its path. Earlier versions are retained."""
    journal = warehouse.journal(f"models/{name}")
    version = journal.begin_chapter()
    model_path = warehouse.path("models", name, version)
    model.save(model_path)
    journal.chapter(version).record("saved")
    return model_path


def load_model(warehouse: Warehouse, name: str) -> PipelineModel | None:
    """Load the latest fully saved version of a model, or return None if none exists."""
    journal = warehouse.journal(f"models/{name}")
    for version in range(journal.last_number(), 0, -1):
        if "saved" in journal.chapter(version):
            return PipelineModel.load(warehouse.path("models", name, version))
    return None
