"""DuckDB reference queries for the scoring jobs that do not need a trained model."""

from panelcast.plans.inputs_sql import FOLDED_ROWS
from panelcast.plans.shared_sql import mean, metrics_sql

CONSENSUS_SCORES_SQL = f"""
SELECT horizon, {metrics_sql("target_value", "consensus")}
FROM panel_train
WHERE horizon IS NOT NULL AND isfinite(consensus) AND isfinite(target_value)
GROUP BY horizon
"""

GROUP_MEAN_SCORES_SQL = f"""
WITH folded AS {FOLDED_ROWS},
others AS (
    SELECT horizon, market, sector, scored.fold, target_value
    FROM folded JOIN (VALUES (0), (1), (2)) AS scored(fold) ON scored.fold != folded.fold
),
own AS (
    SELECT horizon, market, sector, fold, {mean("target_value")} AS own FROM others GROUP BY ALL
),
fallback AS (SELECT horizon, fold, {mean("target_value")} AS fallback FROM others GROUP BY ALL)
SELECT horizon, fold, {metrics_sql("target_value", "coalesce(own.own, fallback.fallback)")}
FROM folded
JOIN fallback USING (horizon, fold)
LEFT JOIN own USING (horizon, market, sector, fold)
WHERE horizon IN (SELECT horizon FROM folded WHERE row_pos = 5)
GROUP BY horizon, fold
"""
