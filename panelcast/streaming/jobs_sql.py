"""DuckDB reference queries that compute the streaming jobs' final results from the full tables."""

from panelcast.plans.features_sql import TICK_WINDOW
from panelcast.plans.maintenance_sql import CHANGED_PANEL_SQL, CURRENT_LABELS
from panelcast.plans.shared_sql import (
    among_peers,
    difference_sql,
    rolling_sql,
    metrics_sql,
    unpivot_sql,
    stddev,
)
from panelcast.sources.catalog import FACTORS, FUND_FEATURES

ALERTS_SQL = f"""
WITH normal AS (
    SELECT feature_name, avg(x) AS mid, {stddev("x")} AS sd
    FROM {unpivot_sql("panel_train", FUND_FEATURES)} GROUP BY feature_name
)
SELECT DISTINCT row_id, feature_name, x AS feature_value, (x - mid) / sd AS zscore
FROM {unpivot_sql("panel_test", FUND_FEATURES)} JOIN normal USING (feature_name)
WHERE sd > 0 AND abs(x - mid) > 3 * sd
"""

TICK_FEATURES_SQL = f"""
SELECT tick_id, {difference_sql("price", 1, TICK_WINDOW)},
    {rolling_sql("price", "rolling_mean rolling_std", 20, TICK_WINDOW)},
    {rolling_sql("signed_qty", "pos_cum neg_cum", 20, TICK_WINDOW)}
FROM (SELECT DISTINCT * FROM price_ticks WHERE tick_time IS NOT NULL)
"""

PEER_FEATURES_SQL = f"""
SELECT row_id, {among_peers("ret", "rank zscore corr_weighted")}
FROM (SELECT DISTINCT * FROM panel_test)
"""

FACTOR_STATISTICS_SQL = f"""
SELECT feature_name, count(*) AS row_count, count(*) - count(x) AS missing_count,
    avg(x) AS mean_value,
    avg(x) - 3 * {stddev("x")} AS lower_bound,
    avg(x) + 3 * {stddev("x")} AS upper_bound,
    CASE WHEN 5 * missing_count < row_count THEN 'group_mean' ELSE 'flag_zero' END AS fill_rule
FROM {unpivot_sql("factor_train", FACTORS)} GROUP BY feature_name
"""

PANEL_WITH_CHANGE_IDS_SQL = CHANGED_PANEL_SQL

OUTCOME_SCORES_SQL = f"""
SELECT horizon, {metrics_sql("late_value", "consensus")}
FROM (SELECT DISTINCT * FROM panel_train WHERE horizon IS NOT NULL AND isfinite(consensus))
JOIN {CURRENT_LABELS} USING (row_id)
GROUP BY horizon
"""
