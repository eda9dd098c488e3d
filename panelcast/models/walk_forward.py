"""Walk-forward backtesting: simulate periodic retraining on historical data."""

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.scalar import quote
from panelcast.models.scoring import predict
from panelcast.models.sets import MAX_SETS, TrainingSets, set_name, with_set_constants
from panelcast.models.training import ModelSettings, fit_models
from panelcast.operators.inputs import filter_labelled
from panelcast.roles import Roles

# Number of periods whose models share training passes. Rows are replicated once per period.
PERIODS_PER_BATCH = 6


def walk_forward(
    panel: DataFrame,
    roles: Roles,
    inputs: Sequence[str],
    period_col: str,
    settings: ModelSettings,
) -> DataFrame:
    """Predict each period of each horizon with a model fitted on that horizon's earlier periods.

    Returns the labelled rows that have earlier training data, with ``train_rows`` and
    ``prediction`` added. The models are independent, so several periods are trained per batch.
    """
    spark = panel.sparkSession
    horizon_col = quote(roles.horizon)
    labelled_df = filter_labelled(panel, roles).where(
        f"{quote(period_col)} IS NOT NULL"
    )
    model_keys = labelled_df.selectExpr(
        horizon_col, f"{quote(period_col)} AS _predicted"
    ).distinct()
    model_keys = model_keys.coalesce(1).limit(MAX_SETS + 1).toArrow()
    if len(model_keys) > MAX_SETS:
        raise ValueError(f"more than {MAX_SETS} models to train; choose longer periods")

    periods = model_keys["_predicted"].unique()
    models = {}
    train_counts = {}
    for start in range(0, len(periods), PERIODS_PER_BATCH):
        batch_keys = model_keys.filter(
            pc.field("_predicted").isin(periods[start : start + PERIODS_PER_BATCH])
        )
        train_df = labelled_df.join(
            F.broadcast(spark.createDataFrame(batch_keys)), roles.horizon
        )
        train_df = train_df.where(f"{quote(period_col)} < _predicted")
        sets = TrainingSets.of(
            train_df, set_name(roles.horizon, "_predicted"), inputs, roles.target
        )
        models |= fit_models(sets, settings)
        train_counts |= {name: stats.rows for name, stats in sets.train.items()}
    scored_df = predict(labelled_df, models, roles.horizon, period_col)
    return with_set_constants(
        scored_df, set_name(roles.horizon, period_col), train_rows=train_counts
    )
