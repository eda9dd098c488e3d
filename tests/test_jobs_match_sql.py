"""Check each job that has a SQL equivalent against its reference query on the sample tables."""

import pytest

from panelcast.plans import (
    backtests,
    backtests_sql,
    cleaning,
    cleaning_sql,
    features,
    features_sql,
    inputs,
    inputs_sql,
    maintenance,
    maintenance_sql,
    profiling,
    profiling_sql,
)
from panelcast.streaming import jobs as streams
from panelcast.streaming import jobs_sql as streams_sql
from tests.comparing import assert_matches_sql

JOBS = [
    (cleaning.downcast_numeric, cleaning_sql.DOWNCAST_PANEL_SQL),
    (cleaning.log_smooth, cleaning_sql.LOG_COLUMNS_SQL),
    (cleaning.cap_outliers, cleaning_sql.CAPPED_VALUES_SQL),
    (cleaning.impute_missing_values, cleaning_sql.IMPUTED_VALUES_SQL),
    (cleaning.mark_anomalies, cleaning_sql.ANOMALY_FLAGS_SQL),
    (cleaning.clean_train_and_test, cleaning_sql.CLEANED_PANELS_SQL),
    (
        cleaning.clean_test_with_train_statistics,
        cleaning_sql.TEST_CLEANED_WITH_TRAIN_STATS_SQL,
    ),
    (cleaning.clean_wide_panel, cleaning_sql.CLEANED_FACTORS_SQL),
    (cleaning.fit_cleaning_statistics, cleaning_sql.CLEANING_RULES_SQL),
    (cleaning.iterated_outlier_bounds, cleaning_sql.SIGMA_CLIP_BOUNDS_SQL),
    (features.sort_by_time, features_sql.ROW_POSITIONS_SQL),
    (features.differencing, features_sql.DIFFERENCES_SQL),
    (features.rolling_mean, features_sql.ROLLING_MEANS_SQL),
    (features.rolling_std, features_sql.ROLLING_DEVIATIONS_SQL),
    (features.rolling_max, features_sql.ROLLING_MAX_SQL),
    (features.rolling_min, features_sql.ROLLING_MIN_SQL),
    (features.positive_cumulative, features_sql.ROLLING_GAINS_SQL),
    (features.negative_cumulative, features_sql.ROLLING_LOSSES_SQL),
    (features.series_window_features, features_sql.SERIES_WINDOWS_SQL),
    (features.group_window_features, features_sql.GROUP_WINDOWS_SQL),
    (features.long_window_tick_features, features_sql.TICK_WINDOWS_SQL),
    (features.previous_days_features, features_sql.TRAILING_DAYS_SQL),
    (features.grouped_rank, features_sql.PEER_RANKS_SQL),
    (features.grouped_zscore, features_sql.PEER_ZSCORES_SQL),
    (features.grouped_correlation_weighted, features_sql.PEER_MEANS_SQL),
    (features.cross_section_features_by_level, features_sql.PEER_LEVELS_SQL),
    (features.chained_features, features_sql.VOLUME_GAIN_RANKS_SQL),
    (inputs.prepare_model_inputs, inputs_sql.MODEL_INPUTS_SQL),
    (inputs.distinct_horizons, inputs_sql.HORIZONS_SQL),
    (inputs.horizon_training_set, inputs_sql.FEATURE_MATRIX_SQL),
    (inputs.standard_scale, inputs_sql.SCALED_FEATURES_SQL),
    (inputs.sequence_reshape, inputs_sql.ROW_STEPS_SQL),
    (inputs.lookback_sequences, inputs_sql.LOOKBACK_STEPS_SQL),
    (inputs.contiguous_folds, inputs_sql.FOLDS_SQL),
    (profiling.validate_panels, profiling_sql.VIOLATION_COUNTS_SQL),
    (profiling.train_test_drift, profiling_sql.FACTOR_DRIFT_SQL),
    (profiling.factor_rank_correlation, profiling_sql.RANK_CORRELATIONS_SQL),
    (maintenance.build_panel_from_ticks, maintenance_sql.DAILY_PANEL_SQL),
    (maintenance.merge_panel_changes, maintenance_sql.MERGED_PANEL_SQL),
    (maintenance.attach_late_labels, maintenance_sql.LABELLED_PANEL_SQL),
    (
        maintenance.append_features_with_history,
        maintenance_sql.INCREMENTAL_FEATURES_SQL,
    ),
    (
        maintenance.refresh_features_after_changes,
        maintenance_sql.REFRESHED_FEATURES_SQL,
    ),
    (backtests.r2_score, backtests_sql.CONSENSUS_SCORES_SQL),
    (backtests.cross_validated_baseline, backtests_sql.GROUP_MEAN_SCORES_SQL),
    (streams.stream_anomaly_alerts, streams_sql.ALERTS_SQL),
    (streams.stream_rolling_features, streams_sql.TICK_FEATURES_SQL),
    (streams.stream_cross_section_features, streams_sql.PEER_FEATURES_SQL),
    (streams.stream_feature_statistics, streams_sql.FACTOR_STATISTICS_SQL),
    (streams.stream_merge_changes, streams_sql.PANEL_WITH_CHANGE_IDS_SQL),
    (streams.stream_r2_monitor, streams_sql.OUTCOME_SCORES_SQL),
]


@pytest.fixture(scope="module")
def runs(run_together, small_data):
    return run_together([job for job, _ in JOBS], small_data)


@pytest.mark.parametrize(("job", "sql"), JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_reference_sql(runs, small_data, job, sql):
    assert_matches_sql(runs[job].result(), sql, small_data)
