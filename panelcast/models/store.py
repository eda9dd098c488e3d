"""Model persistence, with one directory per horizon."""

import gzip
import json
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from panelcast.models.networks import NetworkModel
from panelcast.models.training import Model
from panelcast.models.trees import TreeModel
from panelcast.sources.files import Folder, CommitLog

_PREFIX = "horizon="


@dataclass(frozen=True)
class SavedModel:
    """A model and the metadata recorded by its training job."""

    model: Model
    notes: Mapping


class ModelStore:
    """Stores each model as one compressed JSON file, including its inputs, settings and scaling.

    Writes are atomic, so a partially written model is never loaded.
    Saving a horizon again creates a new version and retains the previous file.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def save(self, name: str, model: Model, **notes) -> None:
        """Save one horizon's model."""
        kind = "trees" if isinstance(model, TreeModel) else "network"
        payload = json.dumps({"kind": kind, "model": model.to_json(), "notes": notes})
        self._journal(name).add(gzip.compress(payload.encode(), compresslevel=3))

    def save_all(self, models: Mapping[str, Model]) -> None:
        """Save the models for multiple horizons."""
        for name, model in models.items():
            self.save(name, model)

    def load(self) -> dict[str, SavedModel]:
        """Load the latest committed model and its metadata for each horizon."""
        saved_models = {}
        for folder in Folder(self._spark, self._path).names():
            name = unquote(folder.removeprefix(_PREFIX))
            if entry := self._journal(name).latest():
                payload = json.loads(gzip.decompress(entry))
                model_cls = TreeModel if payload["kind"] == "trees" else NetworkModel
                saved_models[name] = SavedModel(
                    model_cls.from_json(payload["model"]), payload["notes"]
                )
        return saved_models

    def models(self) -> dict[str, Model]:
        """Load the latest committed model for each horizon."""
        return {name: saved.model for name, saved in self.load().items()}

    def _journal(self, name: str) -> CommitLog:
        return CommitLog(
            self._spark, f"{self._path}/{_PREFIX}{quote(name, safe='')}", "json.gz"
        )
