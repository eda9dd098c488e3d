"""DuckDB reference queries for the feature jobs."""

from panelcast.plans.shared_sql import (
    SERIES_KEYS_NOT_NULL,
    SERIES_WINDOW,
    TIME_ORDER,
    among_peers,
    difference_sql,
    finite_sql,
    rolling_sql,
)

_ROLLING_STATS = "rolling_mean rolling_std rolling_max rolling_min"
_SIGNED_SUMS = "pos_cum neg_cum"
_FACTOR_ORDER = "ORDER BY time_idx NULLS LAST, sample_key"
_GROUP_WINDOW = f"PARTITION BY market, sector {TIME_ORDER}"
_GROUP_KEYS_NOT_NULL = "market IS NOT NULL AND sector IS NOT NULL"
TICK_WINDOW = "PARTITION BY series_id ORDER BY tick_time NULLS LAST, tick_id"


def _select_from_panel(*columns: str) -> str:
    return f"SELECT row_id, {', '.join(columns)} FROM panel_train"


ROW_POSITIONS_SQL = f"""
SELECT row_number() OVER ({TIME_ORDER}) - 1 AS row_pos, row_id, obs_date FROM panel_train
"""

DIFFERENCES_SQL = _select_from_panel(
    difference_sql("price", 1),
    difference_sql("price", 5),
    f"volume::DOUBLE - lead(volume::DOUBLE) OVER ({TIME_ORDER}) AS volume_diff_next",
)
ROLLING_MEANS_SQL = _select_from_panel(
    rolling_sql("ret", "rolling_mean", 3), rolling_sql("ret", "rolling_mean", 20)
)
ROLLING_DEVIATIONS_SQL = _select_from_panel(
    rolling_sql("ret", "rolling_std", 20), rolling_sql("price", "rolling_std", 5)
)
ROLLING_MIN_SQL = _select_from_panel(
    rolling_sql("ret", "rolling_min", 10), rolling_sql("volume", "rolling_min", 10)
)
ROLLING_GAINS_SQL = _select_from_panel(rolling_sql("ret", "pos_cum", 14))
ROLLING_LOSSES_SQL = _select_from_panel(rolling_sql("ret", "neg_cum", 14))

ROLLING_MAX_SQL = f"""
SELECT sample_key,
    {rolling_sql("f03", "rolling_max", 10, _FACTOR_ORDER)},
    {rolling_sql("f01", "rolling_max", 100, _FACTOR_ORDER)}
FROM factor_train
"""

SERIES_WINDOWS_SQL = _select_from_panel(
    difference_sql("price", 5, SERIES_WINDOW, SERIES_KEYS_NOT_NULL),
    rolling_sql(
        "ret",
        f"{_ROLLING_STATS} {_SIGNED_SUMS}",
        5,
        SERIES_WINDOW,
        SERIES_KEYS_NOT_NULL,
    ),
    difference_sql("price", 20, SERIES_WINDOW, SERIES_KEYS_NOT_NULL),
    rolling_sql(
        "ret",
        f"{_ROLLING_STATS} {_SIGNED_SUMS}",
        20,
        SERIES_WINDOW,
        SERIES_KEYS_NOT_NULL,
    ),
)

GROUP_WINDOWS_SQL = _select_from_panel(
    rolling_sql("ret", _ROLLING_STATS, 60, _GROUP_WINDOW, _GROUP_KEYS_NOT_NULL)
)

TICK_WINDOWS_SQL = f"""
SELECT tick_id,
    {rolling_sql("price", _ROLLING_STATS, 50, TICK_WINDOW)},
    {rolling_sql("signed_qty", _SIGNED_SUMS, 50, TICK_WINDOW)},
    {rolling_sql("price", _ROLLING_STATS, 500, TICK_WINDOW)},
    {rolling_sql("signed_qty", _SIGNED_SUMS, 500, TICK_WINDOW)}
FROM (SELECT DISTINCT * FROM price_ticks)
"""

TRAILING_DAYS_SQL = f"""
SELECT row_id,
    count(x) OVER days AS value_count,
    avg(x) OVER days AS ret_mean_14d,
    stddev_samp(x) OVER days AS ret_std_14d,
    max(x) OVER days AS ret_max_14d,
    min(x) OVER days AS ret_min_14d,
    sum(x * (x > 0)::INTEGER) OVER days AS ret_pos_cum_14d,
    sum(x * (x < 0)::INTEGER) OVER days AS ret_neg_cum_14d
FROM (
    SELECT *, CASE WHEN {SERIES_KEYS_NOT_NULL} AND obs_date IS NOT NULL THEN {finite_sql("ret")} END AS x
    FROM panel_train
)
WINDOW days AS (
    PARTITION BY series_id, horizon ORDER BY obs_date
    RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
"""

PEER_RANKS_SQL = _select_from_panel(
    among_peers("ret", "rank"), among_peers("rating", "rank")
)
PEER_ZSCORES_SQL = _select_from_panel(
    among_peers("ret", "zscore"), among_peers("price", "zscore")
)
PEER_MEANS_SQL = _select_from_panel(
    among_peers("ret", "corr_weighted"), among_peers("spread", "corr_weighted")
)
PEER_LEVELS_SQL = _select_from_panel(
    among_peers("ret", "rank zscore", ["obs_date"], "_all"),
    among_peers("ret", "rank zscore", ["market", "obs_date"], "_market"),
    among_peers("ret", "rank zscore", ["sector", "obs_date"], "_sector"),
)

VOLUME_GAIN_RANKS_SQL = f"""
WITH changes AS (
    SELECT *, {difference_sql("volume", 1, SERIES_WINDOW, SERIES_KEYS_NOT_NULL)}
    FROM (SELECT DISTINCT * FROM panel_train)
),
gains AS (SELECT *, {rolling_sql("volume_diff_1", "pos_cum", 5, SERIES_WINDOW)} FROM changes),
ranks AS (
    SELECT *, {among_peers("gain", "rank")}
    FROM (SELECT *, volume_diff_1_pos_cum_5 AS gain FROM gains)
),
smoothed AS (SELECT *, {rolling_sql("gain_rank", "rolling_mean", 3, SERIES_WINDOW)} FROM ranks)
SELECT row_id, volume_diff_1 AS volume_diff, gain AS volume_gain, gain_rank,
    gain_rank_rolling_mean_3 AS gain_rank_mean
FROM smoothed
"""
