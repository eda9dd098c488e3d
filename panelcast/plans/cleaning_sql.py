"""DuckDB reference queries for the cleaning jobs."""

from collections.abc import Sequence

from panelcast.plans.shared_sql import (
    format_per_column,
    finite_sql,
    unpivot_sql,
    stddev,
)
from panelcast.sources.catalog import FACTORS, FUND_FEATURES

_FUND_GROUPS = ("market", "sector")
_DOUBLES = ("price", "ret", "spread", "consensus", "target_value")
_INTEGERS = ("volume", "rating")
_FITS_FLOAT = "abs({x}) <= 3.4028234663852886e38"
_FITS_INTEGER = "{c} BETWEEN -2147483648 AND 2147483647"

FUND_FLAGS = f"{format_per_column('{c}_missing', FUND_FEATURES)}, {format_per_column('{c}_anomaly', FUND_FEATURES)}"


def _downcast_sql(source: str) -> str:
    float_casts = format_per_column(
        f"CASE WHEN {_FITS_FLOAT} THEN {{c}}::FLOAT END AS {{c}}", _DOUBLES
    )
    int_casts = format_per_column(
        f"CASE WHEN {_FITS_INTEGER} THEN {{c}}::INTEGER END AS {{c}}", _INTEGERS
    )
    float_overflows = format_per_column(
        f"coalesce(NOT ({_FITS_FLOAT}), false)::INTEGER", _DOUBLES, " + "
    )
    int_overflows = format_per_column(
        f"coalesce(NOT ({_FITS_INTEGER}), false)::INTEGER", _INTEGERS, " + "
    )
    overflow_count = f"{float_overflows} + {int_overflows} AS overflow_count"
    return f"(SELECT * REPLACE ({float_casts}, {int_casts}), {overflow_count} FROM {source})"


def _cleaning_sql(
    source: str,
    columns: Sequence[str],
    group_cols: Sequence[str],
    cap: bool = True,
    fit: str = "true",
) -> str:
    """Build a subquery that caps, imputes and flags values using statistics from rows matching ``fit``."""
    stddev_expr = stddev("{c}")
    raw_stats = (
        f"avg({{c}}) - 3 * {stddev_expr} AS low_{{c}}, avg({{c}}) + 3 * {stddev_expr} AS high_{{c}}, "
        "5 * (count(*) - count({c})) >= count(*) AS patchy_{c}"
    )
    clip_expr = "CASE WHEN {c} < low_{c} THEN low_{c} WHEN {c} > high_{c} THEN high_{c} ELSE {c} END"
    impute_expr = "coalesce({c}, CASE WHEN patchy_{c} THEN 0 ELSE mean_{c} END) AS {c}"
    missing_flag = "CASE WHEN patchy_{c} THEN ({c} IS NULL)::INTEGER END AS {c}_missing"
    anomaly_flag = "coalesce(sd_{c} > 0 AND abs({c} - mid_{c}) > 3 * sd_{c}, false)::INTEGER AS {c}_anomaly"
    return f"""(
    WITH present AS (SELECT * REPLACE ({format_per_column("{x} AS {c}", columns)}) FROM {source}),
    raw AS (SELECT {format_per_column(raw_stats, columns)} FROM present WHERE {fit}),
    capped AS (
        SELECT * REPLACE ({format_per_column((clip_expr if cap else "{c}") + " AS {c}", columns)}) FROM present, raw
    ),
    means AS (
        SELECT {", ".join(group_cols)}, {format_per_column("avg({c}) AS mean_{c}", columns)}
        FROM capped WHERE {fit} GROUP BY ALL
    ),
    filled AS (
        SELECT {format_per_column(missing_flag, columns)}, capped.* REPLACE ({format_per_column(impute_expr, columns)})
        FROM capped LEFT JOIN means USING ({", ".join(group_cols)})
    ),
    cleaned AS (
        SELECT {format_per_column("avg({c}) AS mid_{c}, " + stddev_expr + " AS sd_{c}", columns)}
        FROM filled WHERE {fit}
    )
    SELECT *, {format_per_column(anomaly_flag, columns)} FROM filled, cleaned
    )"""


def _full_cleaning_sql(source: str) -> str:
    log_expr = "CASE WHEN volume > -1 THEN ln(volume::DOUBLE + 1) END AS volume_log"
    return _cleaning_sql(
        f"(SELECT *, {log_expr} FROM {_downcast_sql(source)})",
        FUND_FEATURES,
        _FUND_GROUPS,
    )


_TEST = "(SELECT *, NULL::DOUBLE AS target_value FROM panel_test)"
CLEANED_TRAIN = _full_cleaning_sql("panel_train")
CLEANED_TEST = _full_cleaning_sql(_TEST)
_CLEANED_FACTORS = _cleaning_sql("factor_train", FACTORS, ["cohort"])

DOWNCAST_PANEL_SQL = f"""
SELECT row_id, {", ".join(FUND_FEATURES)}, target_value, overflow_count
FROM {_downcast_sql("panel_train")}
"""

LOG_COLUMNS_SQL = f"""
SELECT row_id, volume, spread, ret,
    {format_per_column("CASE WHEN {x} > -1 THEN ln({x} + 1) END AS {c}_log", ["volume", "spread", "ret"])}
FROM panel_train
"""


def _cap_sql(column: str, num_stddevs: int) -> str:
    x = finite_sql(column)
    mean = f"avg({x}) OVER ()"
    margin = f"{num_stddevs} * stddev_samp({x}) OVER ()"
    low = f"{mean} - {margin}"
    high = f"{mean} + {margin}"
    return (
        f"CASE WHEN {x} < {low} THEN {low} WHEN {x} > {high} THEN {high} ELSE {x} END"
    )


CAPPED_VALUES_SQL = f"""
SELECT row_id,
    {_cap_sql("ret", 3)} AS ret, {_cap_sql("volume", 3)} AS volume, {_cap_sql("spread", 2)} AS spread
FROM panel_train
"""

IMPUTED_VALUES_SQL = f"""
SELECT row_id, spread, consensus, rating, spread_missing, consensus_missing, rating_missing
FROM {_cleaning_sql("panel_train", ["spread", "consensus", "rating"], _FUND_GROUPS, cap=False)}
"""

_ANOMALY = """coalesce(
    min({x}) OVER () < max({x}) OVER ()
    AND abs({x} - avg({x}) OVER ()) > 3 * stddev_samp({x}) OVER (), false
)::INTEGER AS {c}_anomaly"""

ANOMALY_FLAGS_SQL = (
    f"SELECT row_id, {format_per_column(_ANOMALY, FUND_FEATURES)} FROM panel_train"
)

CLEANED_PANELS_SQL = " UNION ALL ".join(
    f"SELECT '{origin}' AS origin, row_id, {', '.join(FUND_FEATURES)}, volume_log, {FUND_FLAGS} "
    f"FROM {cleaned}"
    for origin, cleaned in (("train", CLEANED_TRAIN), ("test", CLEANED_TEST))
)

_TRAIN_TEST_UNION = f"(SELECT *, true AS is_train FROM panel_train UNION ALL SELECT *, false FROM {_TEST})"

TEST_CLEANED_WITH_TRAIN_STATS_SQL = f"""
SELECT row_id, {", ".join(FUND_FEATURES)}, {FUND_FLAGS}
FROM {_cleaning_sql(_TRAIN_TEST_UNION, FUND_FEATURES, _FUND_GROUPS, fit="is_train")}
WHERE NOT is_train
"""

CLEANED_FACTORS_SQL = f"""
SELECT sample_key, {", ".join(FACTORS)},
    concat_ws(',', {format_per_column("CASE WHEN {c}_missing = 1 THEN '{c}' END", FACTORS)}) AS missing_flags,
    concat_ws(',', {format_per_column("CASE WHEN {c}_anomaly = 1 THEN '{c}' END", FACTORS)}) AS anomaly_flags
FROM {_CLEANED_FACTORS}
"""

_RULE = """{{
    'feature_name': '{c}',
    'missing_rate': (SELECT avg(({x} IS NULL)::INTEGER) FROM factor_train),
    'lower_bound': low_{c},
    'upper_bound': high_{c},
    'fill_rule': CASE WHEN patchy_{c} THEN 'flag_zero' ELSE 'group_mean' END,
    'cleaned_mean': mid_{c},
    'cleaned_stddev': sd_{c}
}}"""

CLEANING_RULES_SQL = f"""
SELECT unnest([{format_per_column(_RULE, FACTORS)}], recursive := true)
FROM (SELECT * FROM {_CLEANED_FACTORS} LIMIT 1)
"""

SIGMA_CLIP_BOUNDS_SQL = f"""
WITH RECURSIVE finite_values AS (
    SELECT feature_name, x FROM {unpivot_sql("panel_train", FUND_FEATURES)}
),
steps AS (
    SELECT feature_name, 0 AS step, count(x) AS kept, count(x) AS total,
        min(x) AS low, max(x) AS high, avg(x) AS mid, {stddev("x")} AS sd
    FROM finite_values GROUP BY feature_name
    UNION ALL
    SELECT feature_name, step + 1, count(x), total, min(x), max(x), avg(x), {stddev("x")}
    FROM steps JOIN finite_values USING (feature_name)
    WHERE sd > 0 AND x BETWEEN low AND high AND abs(x - mid) <= 3 * sd
    GROUP BY feature_name, step, kept, total
    HAVING count(x) < kept
)
SELECT feature_name, step AS rounds, kept AS kept_values, total - kept AS dropped_values,
    mid - 3 * sd AS lower_bound, mid + 3 * sd AS upper_bound
FROM steps QUALIFY step = max(step) OVER (PARTITION BY feature_name)
"""
