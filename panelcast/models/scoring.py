"""Model scoring for batch and streaming DataFrames, without a shuffle."""

from collections.abc import Callable, Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.models.sets import as_matrix, batch_by_budget, model_input, set_name
from panelcast.models.training import Model
from panelcast.models.trees import TreeModel
from panelcast.roles import require_columns, require_numeric
from panelcast.session import ship_package
from panelcast.settings import BROADCAST_BYTES
from panelcast.sources.scratch import materialize

_EXPLANATION_SCHEMA = (
    "prediction double, base_value double, contributions array<double>"
)


class Predictor:
    """Scores any number of DataFrames or micro-batches with models keyed by name.

    If all models together fit within the broadcast limit, they are broadcast once. Otherwise they
    are processed in batches: each batch is broadcast, its rows are scored and materialised, and
    the broadcast is destroyed.
    """

    def __init__(self, models: Mapping[str, Model]):
        self.models = dict(models)
        self.inputs = list(
            dict.fromkeys(col for model in models.values() for col in model.inputs)
        )
        self._shared: Broadcast | None = None

    def predict(self, df: DataFrame, *by: str, output: str = "prediction") -> DataFrame:
        """Score each row with the model keyed by its ``by`` columns; drop rows with no model."""
        return self._apply(df, by, output, _make_prediction_udf)

    def explain(
        self, df: DataFrame, *by: str, output: str = "explanation"
    ) -> DataFrame:
        """Like ``predict``, but add a struct of ``prediction``, ``base_value``, ``contributions``.

        Tree models only. Contributions follow the order of ``inputs``; see ``TreeModel.explain``
        for the attribution method.
        """
        if not all(isinstance(model, TreeModel) for model in self.models.values()):
            raise ValueError("only the predictions of trees can be explained")
        return self._apply(df, by, output, _make_explanation_udf)

    def _apply(
        self, df: DataFrame, by: tuple[str, ...], output: str, make_udf: Callable
    ) -> DataFrame:
        require_columns(df, by)
        require_numeric(df, sorted(self.inputs))
        spark = df.sparkSession
        ship_package(spark)
        udf_args = [
            F.expr(set_name(*by)),
            *(F.expr(model_input(name)) for name in self.inputs),
        ]

        def score_rows(models: Mapping[str, Model], shared: Broadcast) -> DataFrame:
            matched_df = df.where(_has_model(models, by))
            return matched_df.withColumn(
                output, make_udf(shared, self.inputs)(*udf_args)
            )

        limit = BROADCAST_BYTES.get(spark)
        batches = batch_by_budget(
            self.models, lambda name: self.models[name].nbytes / limit
        )
        if len(batches) <= 1:
            self._shared = self._shared or spark.sparkContext.broadcast(self.models)
            return score_rows(self.models, self._shared)
        scored_dfs = []
        for names in batches:
            models = {name: self.models[name] for name in names}
            shared = spark.sparkContext.broadcast(models)
            scored_dfs.append(materialize(score_rows(models, shared)))
            shared.destroy()
        return reduce(DataFrame.union, scored_dfs)


def predict(
    df: DataFrame, models: Mapping[str, Model], *by: str, output: str = "prediction"
) -> DataFrame:
    """Score each row with the model keyed by its ``by`` columns, such as its horizon.

    Rows with no matching model are dropped; ``rows_without_model`` returns them.
    """
    return Predictor(models).predict(df, *by, output=output)


def rows_without_model(
    df: DataFrame, models: Mapping[str, Model], *by: str
) -> DataFrame:
    """Return the rows with no matching model, which ``predict`` drops."""
    return df.where(~F.coalesce(_has_model(models, by), F.lit(False)))


def _has_model(models: Mapping[str, Model], by: tuple[str, ...]) -> Column:
    return F.expr(set_name(*by)).isin(list(models))


def _make_prediction_udf(shared: Broadcast, inputs: list[str]) -> Callable[..., Column]:
    @F.arrow_udf("double")
    def score(names: pa.Array, *columns: pa.Array) -> pa.Array:
        features = as_matrix(columns)
        predictions = np.zeros(len(names))
        for model, rows, indexer in _group_rows_by_model(shared.value, inputs, names):
            predictions[rows] = model.predict(features[indexer])
        return pa.array(predictions)

    return score


def _make_explanation_udf(
    shared: Broadcast, inputs: list[str]
) -> Callable[..., Column]:
    @F.arrow_udf(_EXPLANATION_SCHEMA)
    def explain(names: pa.Array, *columns: pa.Array) -> pa.Array:
        features = as_matrix(columns)
        (predictions, base_values), contribs = np.zeros((2, len(names))), np.zeros(
            features.shape
        )
        for model, rows, indexer in _group_rows_by_model(shared.value, inputs, names):
            predictions[rows] = model.predict(features[indexer])
            base_values[rows], contribs[indexer] = model.explain(features[indexer])
        contrib_lists = pa.ListArray.from_arrays(
            np.arange(len(names) + 1) * len(inputs), contribs.ravel()
        )
        return pa.StructArray.from_arrays(
            [predictions, base_values, contrib_lists],
            ["prediction", "base_value", "contributions"],
        )

    return explain


def _group_rows_by_model(
    models: Mapping[str, Model], inputs: list[str], names: pa.Array
) -> Iterator[tuple]:
    """Yield each model in ``names``, its row indices, and an indexer for its feature submatrix."""
    encoded_names = names.dictionary_encode()
    model_codes = encoded_names.indices.fill_null(-1).to_numpy()
    for code, name in enumerate(encoded_names.dictionary.to_pylist()):
        if model := models.get(name):
            rows = np.flatnonzero(model_codes == code)
            yield model, rows, np.ix_(
                rows, [inputs.index(column) for column in model.inputs]
            )
