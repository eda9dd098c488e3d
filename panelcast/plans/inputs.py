"""Jobs that prepare model training and scoring inputs from the panels."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.concurrency import run_concurrently
from panelcast.forecasting import Recipe
from panelcast.functions.scalar import present
from panelcast.operators import inputs
from panelcast.operators.cleaning import GROUP_MEAN, Cleaner, narrow_numeric
from panelcast.operators.features import Feature
from panelcast.plans.cleaning import FUND_CLEANING_STEPS, fund_flag_exprs
from panelcast.sources.catalog import (
    FACTOR_ROLES,
    FACTOR_TRAIN,
    FACTORS,
    FUND_FEATURES,
    FUND_ROLES,
    PANEL_TEST,
    PANEL_TRAIN,
)
from panelcast.sources.records import records_to_dataframe
from panelcast.sources.scratch import resolve_output_folder
from panelcast.sources.table import Table

STANDARD_RECIPE = Recipe(
    FUND_ROLES,
    FUND_CLEANING_STEPS,
    features=(
        Feature("differencing", "spread", 1),
        Feature("rolling_mean", "spread", 2),
        Feature("grouped_rank", "spread", by=FUND_ROLES.groups),
        Feature("grouped_zscore", "spread", by=FUND_ROLES.groups),
        Feature("grouped_correlation_weighted", "spread", by=FUND_ROLES.groups),
    ),
)

LOOKBACK_COLUMNS = ("ret", "volume", "spread")
LOOKBACK_STEPS = 5


def prepare_model_inputs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean both fund panels, add the standard features and write usable rows partitioned by horizon.

    Unusable rows are dropped last because they still contribute to window and peer features.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    panel = PANEL_TRAIN.read(spark, data_dir)
    prepared, horizons = run_concurrently(
        spark,
        lambda: STANDARD_RECIPE.prepare(panel, PANEL_TEST.read(spark, data_dir)),
        lambda: inputs.trained_horizons(
            narrow_numeric(panel, FUND_ROLES.labels), FUND_ROLES
        ),
    )

    def write_split(origin: str, df: DataFrame) -> DataFrame:
        return (
            Table(spark, f"{out_dir}/{origin}")
            .replace(df, partition_by=["horizon"])
            .read()
        )

    def select_output(
        origin: str, df: DataFrame, cleaner: Cleaner, target_expr: str
    ) -> DataFrame:
        excluded_flags = [f"{name}_missing" for name in cleaner.filled_by(GROUP_MEAN)]
        return df.selectExpr(
            f"'{origin}' AS origin",
            "row_id",
            "horizon",
            *FUND_FEATURES,
            "volume_log",
            *fund_flag_exprs(df.drop(*excluded_flags).columns),
            *(feature.name for feature in STANDARD_RECIPE.features),
            f"CAST({target_expr} AS DOUBLE) AS target_value",
        )

    train, test = run_concurrently(
        spark,
        lambda: write_split(
            "train", inputs.filter_labelled(prepared.train, FUND_ROLES)
        ),
        lambda: write_split("test", horizons.attach(prepared.test, "semi")),
    )
    return select_output("train", train, prepared.train_cleaner, "target_value").union(
        select_output("test", test, prepared.test_cleaner, "NULL")
    )


def distinct_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the horizons in order of first appearance, with total and labelled row counts."""
    return inputs.summarise_horizons(PANEL_TRAIN.read(spark, data_dir), FUND_ROLES)


def horizon_training_set(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the factor panel as a feature matrix partitioned by horizon, plus the feature names."""
    out_dir = resolve_output_folder(spark, out_dir)
    panel = FACTOR_TRAIN.read(spark, data_dir, undeclared=True)
    feature_names = [
        {"position": i, "feature_name": n}
        for i, n in enumerate(FACTOR_ROLES.inputs(panel))
    ]
    Table(spark, f"{out_dir}/feature_names").replace(
        records_to_dataframe(
            spark, feature_names, "position int, feature_name string"
        ).coalesce(1)
    )
    matrix = inputs.build_feature_matrix(panel, FACTOR_ROLES)
    return (
        Table(spark, f"{out_dir}/matrix")
        .replace(matrix, partition_by=["lead_steps"])
        .read()
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the features of both fund panels using per-horizon training statistics."""
    columns = ["row_id", "horizon", *FUND_FEATURES]
    train = PANEL_TRAIN.read(spark, data_dir).selectExpr("'train' AS origin", *columns)
    test = PANEL_TEST.read(spark, data_dir).selectExpr("'test' AS origin", *columns)
    return inputs.HorizonScaler.fit(train, "horizon", FUND_FEATURES).apply(
        train.union(test)
    )


def sequence_reshape(
    spark: SparkSession, data_dir: str, seq_length: int = 5
) -> DataFrame:
    """Reshape each row's 40 factors into ``seq_length`` equal-sized steps (5 x 8 by default)."""
    sequences = inputs.reshape_to_steps(
        FACTOR_TRAIN.read(spark, data_dir), FACTORS, seq_length
    )
    return sequences.select("sample_key", "step_values")


def lookback_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sequences of return, volume and spread over a 5-row lookback window per series."""
    panel = PANEL_TRAIN.read(spark, data_dir)
    return inputs.look_back(
        panel, FUND_ROLES, LOOKBACK_COLUMNS, LOOKBACK_STEPS
    ).selectExpr(
        "row_id",
        "first_time AS first_date",
        "step_values",
        f"{present('target_value')} AS target_value",
    )


def contiguous_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each horizon's labelled rows to three contiguous, time-ordered folds."""
    labelled_df = inputs.filter_labelled(PANEL_TRAIN.read(spark, data_dir), FUND_ROLES)
    folds_df = inputs.assign_folds(
        labelled_df.select("horizon", *FUND_ROLES.order), FUND_ROLES
    )
    return folds_df.selectExpr(
        "horizon", "_row_pos AS row_pos", "row_id", "_fold AS fold"
    )
