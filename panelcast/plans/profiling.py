"""Jobs that validate and profile the panels before training."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import profiling
from panelcast.operators.validation import count_violations, find_violations
from panelcast.sources.catalog import (
    FACTOR_ROLES,
    FACTOR_TEST,
    FACTOR_TRAIN,
    FACTORS,
    FUND_ROLES,
    PANEL_TEST,
    PANEL_TRAIN,
)
from panelcast.sources.scratch import resolve_output_folder
from panelcast.sources.table import Table


def validate_panels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count key, role, overflow and overlap violations, and write the offending keys."""
    train = PANEL_TRAIN.read(spark, data_dir)
    test = PANEL_TEST.read(spark, data_dir)
    violations_table = Table(
        spark, f"{resolve_output_folder(spark, out_dir)}/offending_keys"
    )
    violations_table.replace(find_violations(train, test, FUND_ROLES))
    return count_violations(violations_table.read(), train, test)


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each factor's drift between the training and test panels."""
    train = FACTOR_TRAIN.read(spark, data_dir)
    test = FACTOR_TEST.read(spark, data_dir)
    return profiling.measure_drift(train, test, FACTORS)


def factor_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen factors by the stability of their rank correlation with the target, per horizon."""
    return profiling.screen_features(FACTOR_TRAIN.read(spark, data_dir), FACTOR_ROLES)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate factor quartiles and tail quantiles per horizon to guide log transforms and capping."""
    panel = FACTOR_TRAIN.read(spark, data_dir)
    return profiling.sketch_quantiles(
        panel, FACTORS, ["lead_steps"], (1, 25, 50, 75, 99)
    )


def approx_cross_section_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each return's percentile rank within its date, without sorting."""
    panel = PANEL_TRAIN.read(spark, data_dir).select("row_id", "obs_date", "ret")
    return profiling.add_sketched_percentile(panel, "ret", ["obs_date"]).drop("ret")


def approx_panel_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct key, series and cross-section counts per horizon for capacity planning."""
    return profiling.sketch_cardinality(PANEL_TRAIN.read(spark, data_dir), FUND_ROLES)
