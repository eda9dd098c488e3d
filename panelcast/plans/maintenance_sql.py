"""DuckDB reference queries for the maintenance jobs, each written as a full recompute."""

from panelcast.plans.shared_sql import (
    SERIES_KEYS_NOT_NULL,
    SERIES_WINDOW,
    among_peers,
    difference_sql,
    finite_sql,
    rolling_sql,
)
from panelcast.sources.catalog import PANEL_TRAIN

_COLUMNS = ", ".join(PANEL_TRAIN.types)

DAILY_PANEL_SQL = """
WITH bars AS (
    SELECT series_id, make_timestamp(epoch_us(tick_time))::DATE AS obs_date,
        last(price ORDER BY tick_time, tick_id) AS price,
        sum(abs(coalesce(signed_qty, 0)))::BIGINT AS volume
    FROM (SELECT DISTINCT * FROM price_ticks WHERE tick_time IS NOT NULL AND isfinite(price))
    GROUP BY ALL
)
SELECT series_id, obs_date, horizon::BIGINT AS horizon, price, volume,
    lead(price, horizon) OVER (PARTITION BY series_id, horizon ORDER BY obs_date) - price
        AS target_value
FROM bars, (VALUES (1), (5), (20)) AS horizons(horizon)
"""

CHANGED_PANEL_SQL = f"""
WITH winners AS (
    SELECT * FROM panel_changes WHERE change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT DISTINCT {_COLUMNS}, NULL::BIGINT AS last_change_id
FROM panel_train WHERE row_id NOT IN (SELECT row_id FROM winners)
UNION ALL
SELECT {_COLUMNS}, change_id FROM winners WHERE change_type = 'upsert'
"""

MERGED_PANEL_SQL = f"SELECT {_COLUMNS} FROM ({CHANGED_PANEL_SQL})"

CURRENT_LABELS = """(
SELECT row_id, target_value AS late_value FROM late_labels WHERE isfinite(target_value)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY reported_at DESC, label_id DESC) = 1
)"""

LABELLED_PANEL_SQL = f"""
SELECT row_id, horizon, coalesce(late_value, original) AS target_value,
    CASE WHEN late_value IS NOT NULL THEN 'late'
         WHEN original IS NOT NULL THEN 'original' ELSE 'none' END AS label_source
FROM (SELECT DISTINCT row_id, horizon, {finite_sql("target_value")} AS original FROM panel_train)
LEFT JOIN {CURRENT_LABELS} USING (row_id)
"""

INCREMENTAL_FEATURES_SQL = f"""
SELECT * FROM (
    SELECT row_id, {difference_sql("price", 1, SERIES_WINDOW, SERIES_KEYS_NOT_NULL)},
        {rolling_sql("ret", "rolling_mean rolling_std", 20, SERIES_WINDOW, SERIES_KEYS_NOT_NULL)}
    FROM (
        SELECT * FROM panel_test
        UNION
        SELECT * EXCLUDE (target_value) FROM panel_train
        WHERE row_id NOT IN (SELECT row_id FROM panel_test)
    )
) WHERE row_id IN (SELECT row_id FROM panel_test)
"""

REFRESHED_FEATURES_SQL = f"""
SELECT row_id, {rolling_sql("ret", "rolling_mean", 5, SERIES_WINDOW, SERIES_KEYS_NOT_NULL)},
    {among_peers("ret", "zscore")}
FROM ({MERGED_PANEL_SQL})
"""
