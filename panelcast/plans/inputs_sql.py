"""DuckDB reference queries for the model input jobs."""

from panelcast.plans.cleaning_sql import CLEANED_TEST, CLEANED_TRAIN, FUND_FLAGS
from panelcast.plans.shared_sql import (
    SERIES_KEYS_NOT_NULL,
    SERIES_WINDOW,
    TIME_ORDER,
    among_peers,
    difference_sql,
    format_per_column,
    finite_sql,
    rolling_sql,
)
from panelcast.sources.catalog import FACTORS, FUND_FEATURES


def _features_sql(origin: str, cleaned_sql: str) -> str:
    return f"""
    SELECT '{origin}' AS origin, row_id, horizon, {", ".join(FUND_FEATURES)}, volume_log,
        {FUND_FLAGS}, {difference_sql("spread", 1)}, {rolling_sql("spread", "rolling_mean", 2)},
        {among_peers("spread", "rank zscore corr_weighted")}, target_value::DOUBLE AS target_value
    FROM {cleaned_sql}"""


MODEL_INPUTS_SQL = f"""
WITH train AS (
    SELECT * FROM ({_features_sql("train", CLEANED_TRAIN)})
    WHERE horizon IS NOT NULL AND target_value IS NOT NULL
)
SELECT * FROM train
UNION ALL
SELECT * FROM ({_features_sql("test", CLEANED_TEST)}) WHERE horizon IN (SELECT horizon FROM train)
"""

HORIZONS_SQL = f"""
SELECT horizon, (row_number() OVER (ORDER BY min(place)))::INTEGER AS appearance,
    count(*) AS row_count, count({finite_sql("target_value")}) AS labelled_rows
FROM (SELECT *, row_number() OVER ({TIME_ORDER}) AS place FROM panel_train)
WHERE horizon IS NOT NULL GROUP BY horizon
"""

FEATURE_MATRIX_SQL = f"""
SELECT sample_key, lead_steps, [{format_per_column("{x}", FACTORS)}] AS features, target_value
FROM factor_train WHERE lead_steps IS NOT NULL AND isfinite(target_value)
"""

_DEVIATION = "CASE WHEN min({x}) = max({x}) THEN 1 ELSE stddev_pop({x}) END AS sd_{c}"

SCALED_FEATURES_SQL = f"""
WITH moments AS (
    SELECT horizon, {format_per_column("avg({x}) AS mean_{c}, " + _DEVIATION, FUND_FEATURES)}
    FROM panel_train GROUP BY horizon
)
SELECT origin, row_id, horizon, {format_per_column("({x} - mean_{c}) / sd_{c} AS {c}", FUND_FEATURES)}
FROM (
    SELECT 'train' AS origin, * EXCLUDE (target_value) FROM panel_train
    UNION ALL SELECT 'test', * FROM panel_test
) JOIN moments USING (horizon)
"""

_STEPS = ", ".join(
    f"[{format_per_column('{x}', FACTORS[start : start + 8])}]"
    for start in range(0, 40, 8)
)

ROW_STEPS_SQL = f"SELECT sample_key, [{_STEPS}] AS step_values FROM factor_train"

LOOKBACK_STEPS_SQL = f"""
SELECT row_id, min(obs_date) OVER steps AS first_date,
    list([{format_per_column("{x}", ["ret", "volume", "spread"])}]) OVER steps AS step_values,
    {finite_sql("target_value")} AS target_value
FROM (SELECT DISTINCT * FROM panel_train WHERE {SERIES_KEYS_NOT_NULL} AND obs_date IS NOT NULL)
WINDOW steps AS ({SERIES_WINDOW} ROWS 4 PRECEDING)
QUALIFY count(*) OVER steps = 5
"""

FOLDED_ROWS = f"""(
SELECT *, row_number() OVER in_time - 1 AS row_pos, (ntile(3) OVER in_time - 1)::INTEGER AS fold
FROM panel_train WHERE horizon IS NOT NULL AND isfinite(target_value)
WINDOW in_time AS (PARTITION BY horizon {TIME_ORDER})
)"""

FOLDS_SQL = f"SELECT horizon, row_pos, row_id, fold FROM {FOLDED_ROWS}"
