"""DuckDB reference queries for the expected results of the exact profiling jobs."""

from panelcast.plans.shared_sql import finite_sql, unpivot_sql, stddev
from panelcast.sources.catalog import FACTORS


def _checks_sql(split: str, other_split: str, **extra_checks: str) -> str:
    table = f"panel_{split}"
    conditions = {
        "all_rows": "true",
        "repeated_key": "nth > 1",
        "key_in_both": f"row_id IN (SELECT row_id FROM panel_{other_split})",
        "null_time": "obs_date IS NULL",
        "null_group": "market IS NULL OR sector IS NULL",
        "null_horizon": "horizon IS NULL",
        "integer_overflow": """volume NOT BETWEEN -2147483648 AND 2147483647
            OR rating NOT BETWEEN -2147483648 AND 2147483647""",
        "restated": f"""EXISTS (
            FROM {table} AS earlier
            WHERE earlier.series_id = own.series_id AND earlier.obs_date = own.obs_date
                AND earlier.horizon = own.horizon AND earlier.row_id < own.row_id)""",
        **extra_checks,
    }
    row_number_subquery = (
        f"(SELECT *, row_number() OVER (PARTITION BY row_id) AS nth FROM {table})"
    )
    return " UNION ALL ".join(
        f"SELECT '{split}' AS origin, '{name}' AS check_name, count(*) AS row_count "
        f"FROM {row_number_subquery} AS own WHERE {condition}"
        for name, condition in conditions.items()
    )


VIOLATION_COUNTS_SQL = (
    _checks_sql("train", "test", missing_target=f"{finite_sql('target_value')} IS NULL")
    + " UNION ALL "
    + _checks_sql(
        "test",
        "train",
        untrained_horizon="""horizon IS NOT NULL AND NOT EXISTS (
            FROM panel_train WHERE horizon = own.horizon AND isfinite(target_value))""",
        not_after_train="obs_date <= (SELECT max(obs_date) FROM panel_train)",
    )
)


def _column_stats_sql(split: str) -> str:
    return f"""(
    SELECT feature_name, avg((x IS NULL)::INTEGER) AS {split}_missing_rate,
        avg(x) AS {split}_mean, {stddev("x")} AS {split}_stddev,
        5 * (count(*) - count(x)) >= count(*) AS {split}_is_patchy
    FROM {unpivot_sql(f"factor_{split}", FACTORS)} GROUP BY feature_name
    )"""


FACTOR_DRIFT_SQL = f"""
SELECT feature_name, train_missing_rate, test_missing_rate, train_mean, test_mean,
    train_stddev, test_stddev, (test_mean - train_mean) / nullif(train_stddev, 0) AS mean_shift,
    train_is_patchy != test_is_patchy AS rule_differs
FROM {_column_stats_sql("train")} JOIN {_column_stats_sql("test")} USING (feature_name)
"""

_TIME_STEP_WINDOW = "PARTITION BY lead_steps, feature_name, time_idx"

RANK_CORRELATIONS_SQL = f"""
WITH long AS (SELECT * FROM {unpivot_sql("factor_train", FACTORS)} WHERE lead_steps IS NOT NULL),
ranked AS (
    SELECT lead_steps, feature_name, time_idx,
        rank() OVER ({_TIME_STEP_WINDOW} ORDER BY x) + count(*) OVER ({_TIME_STEP_WINDOW}, x) / 2 AS x_rank,
        rank() OVER ({_TIME_STEP_WINDOW} ORDER BY target_value)
            + count(*) OVER ({_TIME_STEP_WINDOW}, target_value) / 2 AS y_rank
    FROM long WHERE time_idx IS NOT NULL AND x IS NOT NULL AND isfinite(target_value)
),
steps AS (
    SELECT lead_steps, feature_name, time_idx, corr(x_rank, y_rank) AS correlation
    FROM ranked GROUP BY lead_steps, feature_name, time_idx
    HAVING min(x_rank) < max(x_rank) AND min(y_rank) < max(y_rank)
)
SELECT lead_steps, feature_name, count(correlation) AS time_steps,
    avg(correlation) AS mean_correlation, stddev_samp(correlation) AS stddev_correlation
FROM (SELECT DISTINCT lead_steps, feature_name FROM long)
LEFT JOIN steps USING (lead_steps, feature_name)
GROUP BY lead_steps, feature_name
"""
