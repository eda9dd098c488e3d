"""Panel cleaning jobs that run individual steps or the full pipeline."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from panelcast.concurrency import map_concurrently
from panelcast.functions.scalar import quote, text
from panelcast.operators import cleaning
from panelcast.operators.cleaning import Cleaner, Cleaning, clean, fit_cleaner
from panelcast.operators.outlier_bounds import compute_sigma_clip_bounds
from panelcast.roles import Roles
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


def build_cleaning_steps(roles: Roles, **overrides) -> Cleaning:
    """Configure outlier capping, imputation and anomaly flagging for all features of a panel."""
    options = {
        "cap_outliers": {"cols": roles.features},
        "handle_missing": True,
        "mark_anomalies": True,
    }
    return Cleaning.from_options(options | overrides, roles)


FUND_CLEANING_STEPS = build_cleaning_steps(
    FUND_ROLES, reduce_memory=True, log_smooth=["volume"]
)


def downcast_numeric(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the training panel with 32-bit numeric types, counting the values that overflow."""
    panel_df = PANEL_TRAIN.read(spark, data_dir)
    downcast_df = cleaning.narrow_numeric(
        panel_df, FUND_ROLES.labels, overflow_column="overflow_count"
    )
    table = Table(spark, f"{resolve_output_folder(spark, out_dir)}/narrowed").replace(
        downcast_df
    )
    return table.read().select(
        "row_id", *FUND_FEATURES, "target_value", "overflow_count"
    )


def log_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add log-transformed copies of the skewed fund features."""
    skewed_cols = ["volume", "spread", "ret"]
    return cleaning.add_log_columns(
        PANEL_TRAIN.read(spark, data_dir).select("row_id", *skewed_cols), skewed_cols
    )


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip returns and volumes at three standard deviations, and spreads at two."""
    steps = Cleaning(cap={"ret": 3, "volume": 3, "spread": 2})
    return clean(PANEL_TRAIN.read(spark, data_dir), steps).select("row_id", *steps.cap)


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the three incomplete fund features, choosing each strategy by missing rate."""
    impute_cols = ["spread", "consensus", "rating"]
    imputed_df = cleaning.fill_missing(
        PANEL_TRAIN.read(spark, data_dir), impute_cols, FUND_ROLES.groups
    )
    flag_exprs = _column_or_null_exprs(
        imputed_df.columns, [f"{name}_missing" for name in impute_cols], "INT"
    )
    return imputed_df.selectExpr("row_id", *impute_cols, *flag_exprs)


def mark_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag fund feature values more than three standard deviations from the mean."""
    flagged_df = cleaning.mark_anomalies(
        PANEL_TRAIN.read(spark, data_dir), FUND_FEATURES
    )
    return flagged_df.select("row_id", *(f"{name}_anomaly" for name in FUND_FEATURES))


def clean_train_and_test(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    steps: Cleaning = FUND_CLEANING_STEPS,
) -> DataFrame:
    """Clean the train and test fund panels, each with its own statistics, and write them.

    All five steps run by default. Columns that the steps do not produce are returned as null.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    sources = {"train": PANEL_TRAIN, "test": PANEL_TEST}

    def clean_and_write(origin: str) -> DataFrame:
        cleaned_df = clean(sources[origin].read(spark, data_dir), steps)
        stored_df = Table(spark, f"{out_dir}/{origin}").replace(cleaned_df).read()
        value_exprs = _column_or_null_exprs(
            stored_df.columns, [*FUND_FEATURES, "volume_log"], "DOUBLE"
        )
        flag_exprs = fund_flag_exprs(stored_df.columns)
        return stored_df.selectExpr(
            f"'{origin}' AS origin", "row_id", *value_exprs, *flag_exprs
        )

    train_df, test_df = map_concurrently(spark, clean_and_write, sources).values()
    return train_df.union(test_df)


def clean_test_with_train_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the test panel using only statistics fitted on the training panel."""
    cleaner = fit_cleaner(
        PANEL_TRAIN.read(spark, data_dir), build_cleaning_steps(FUND_ROLES)
    )
    cleaned_df = cleaner.apply(PANEL_TEST.read(spark, data_dir))
    return cleaned_df.selectExpr(
        "row_id", *FUND_FEATURES, *fund_flag_exprs(cleaned_df.columns)
    )


def clean_wide_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cap, impute and flag all factors, write the result, and list each row's flagged factors."""
    cleaned_df = clean(
        FACTOR_TRAIN.read(spark, data_dir), build_cleaning_steps(FACTOR_ROLES)
    )
    stored_df = (
        Table(spark, f"{resolve_output_folder(spark, out_dir)}/cleaned")
        .replace(cleaned_df)
        .read()
    )

    def flagged_factors_expr(flag: str) -> str:
        factor_names = [
            name for name in FACTORS if f"{name}_{flag}" in stored_df.columns
        ]
        name_exprs = (
            f"IF({quote(f'{name}_{flag}')} = 1, {text(name)}, NULL)"
            for name in factor_names
        )
        return f"concat_ws({', '.join([text(','), *name_exprs])}) AS {flag}_flags"

    return stored_df.selectExpr(
        "sample_key",
        *FACTORS,
        flagged_factors_expr("missing"),
        flagged_factors_expr("anomaly"),
    )


def fit_cleaning_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a cleaner for the factors, and return the saved rules."""
    path = f"{resolve_output_folder(spark, out_dir)}/cleaner"
    panel_df = FACTOR_TRAIN.read(spark, data_dir)
    fit_cleaner(panel_df, build_cleaning_steps(FACTOR_ROLES)).save(spark, path)
    rules = Cleaner.load(spark, path).rules
    return records_to_dataframe(
        spark,
        ({"feature_name": name, **asdict(rule)} for name, rule in rules.items()),
        "feature_name string, missing_rate double, lower_bound double, upper_bound double, "
        "fill_rule string, cleaned_mean double, cleaned_stddev double",
    )


def iterated_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run iterative three-sigma clipping on each fund feature until its bounds converge."""
    return compute_sigma_clip_bounds(PANEL_TRAIN.read(spark, data_dir), FUND_FEATURES)


def fund_flag_exprs(available_cols: Sequence[str]) -> list[str]:
    """Return expressions for each fund feature's missing and anomaly flags, null if absent."""
    flag_cols = [
        f"{name}_{flag}" for flag in ("missing", "anomaly") for name in FUND_FEATURES
    ]
    return _column_or_null_exprs(available_cols, flag_cols, "INT")


def _column_or_null_exprs(
    available_cols: Sequence[str], columns: Sequence[str], kind: str
) -> list[str]:
    """Return expressions that cast each column to ``kind``, using null for absent columns.

    The columns that cleaning adds depend on the data, but reports need a fixed schema.
    """
    return [
        f"CAST({name if name in available_cols else 'NULL'} AS {kind}) AS {name}"
        for name in columns
    ]
