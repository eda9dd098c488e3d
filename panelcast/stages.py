"""MLlib-compatible ``pyspark.ml`` stages for cleaning, features and per-horizon models.

A fitted ``PipelineModel`` containing these stages can be saved and loaded like any other.
"""

from abc import abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from typing import Self

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession

from panelcast.models import training
from panelcast.models.scoring import Predictor
from panelcast.models.store import ModelStore
from panelcast.models.training import (
    ModelSettings,
    Tuning,
    model_settings,
    train_horizons,
)
from panelcast.operators.cleaning import Cleaner, Cleaning, fit_cleaner
from panelcast.operators.features import Feature, add_features
from panelcast.roles import Roles
from panelcast.sources.scratch import materialize


class _PersistableStage(MLReadable, MLWritable):
    """A stage that persists its parameters in MLlib metadata and its data in a sibling folder."""

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader(cls)

    @abstractmethod
    def _store(self, spark: SparkSession, folder: str) -> dict:
        """Save the stage's data and return its JSON-serializable parameters."""

    @classmethod
    @abstractmethod
    def _restore(cls, spark: SparkSession, folder: str, params: dict) -> Self:
        """Rebuild the stage from the data and parameters produced by ``_store``."""


class _Writer(MLWriter):
    def __init__(self, stage: _PersistableStage):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        params = self._stage._store(self.sparkSession, f"{path}/data")
        DefaultParamsWriter.saveMetadata(
            self._stage, path, self.sparkSession, {"values": params}
        )


class _Reader(MLReader):
    def __init__(self, kind: type[_PersistableStage]):
        super().__init__()
        self._kind = kind

    def load(self, path: str) -> _PersistableStage:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        stage = self._kind._restore(
            self.sparkSession, f"{path}/data", metadata["values"]
        )
        return stage._resetUid(metadata["uid"])


class CleaningModel(Model, _PersistableStage):
    """Cleans a panel using the statistics computed during fitting."""

    def __init__(self, cleaner: Cleaner):
        super().__init__()
        self.cleaner = cleaner

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.cleaner.apply(dataset)

    def _store(self, spark: SparkSession, folder: str) -> dict:
        self.cleaner.save(spark, folder)
        return {}

    @classmethod
    def _restore(cls, spark: SparkSession, folder: str, params: dict) -> Self:
        return cls(Cleaner.load(spark, folder))


class CleaningStage(Estimator):
    """Fits cleaning statistics to produce a ``CleaningModel``."""

    def __init__(self, steps: Cleaning):
        super().__init__()
        self.steps = steps

    def _fit(self, dataset: DataFrame) -> CleaningModel:
        return CleaningModel(fit_cleaner(dataset, self.steps))


class FeatureStage(Transformer, _PersistableStage):
    """Adds feature columns to the input panel."""

    def __init__(self, features: Sequence[Feature], roles: Roles):
        super().__init__()
        self.features = features
        self.roles = roles

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return add_features(dataset, self.features, *self.roles.order)

    def _store(self, spark: SparkSession, folder: str) -> dict:
        return {
            "features": list(map(asdict, self.features)),
            "roles": asdict(self.roles),
        }

    @classmethod
    def _restore(cls, spark: SparkSession, folder: str, params: dict) -> Self:
        return cls(
            [Feature(**spec) for spec in params["features"]], Roles(**params["roles"])
        )


class HorizonModel(Model, _PersistableStage):
    """Adds a ``prediction`` from the model for each row's horizon, dropping rows with no model."""

    def __init__(self, models: Mapping[str, training.Model], horizon: str):
        super().__init__()
        self.predictor = Predictor(models)
        self.horizon = horizon

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.predictor.predict(dataset, self.horizon)

    def _store(self, spark: SparkSession, folder: str) -> dict:
        ModelStore(spark, folder).save_all(self.predictor.models)
        return {"horizon": self.horizon}

    @classmethod
    def _restore(cls, spark: SparkSession, folder: str, params: dict) -> Self:
        return cls(ModelStore(spark, folder).models(), params["horizon"])


class HorizonRegressor(Estimator):
    """Trains one model per horizon, using every column without an assigned role as a feature."""

    def __init__(
        self,
        roles: Roles,
        model: str | ModelSettings = "depthwise",
        tuning: Tuning | None = None,
        top_n: int | None = None,
    ):
        super().__init__()
        self.roles = roles
        self.settings = model_settings(model)
        self.tuning = tuning
        self.top_n = top_n

    def _fit(self, dataset: DataFrame) -> HorizonModel:
        train_df = materialize(self.roles.check(dataset))
        models = train_horizons(
            train_df, self.roles, self.settings, self.tuning, self.top_n
        )
        return HorizonModel(models, self.roles.horizon)
