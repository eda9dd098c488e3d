"""Reference implementations of the features, computed row by row in plain Python."""

import math
import statistics
from collections import defaultdict
from collections.abc import Iterable, Sequence

from panelcast import Feature

ROLLING = {
    "rolling_mean": statistics.fmean,
    "rolling_std": lambda values: statistics.stdev(values) if len(values) > 1 else None,
    "rolling_max": max,
    "rolling_min": min,
    "positive_cumulative": lambda values: math.fsum(v for v in values if v > 0),
    "negative_cumulative": lambda values: math.fsum(v for v in values if v < 0),
}


def finite_or_none(value: float | None) -> float | None:
    return float(value) if value is not None and math.isfinite(value) else None


def r_squared(targets: Sequence[float], predictions: Sequence[float]) -> float:
    mse = statistics.fmean((y - y_pred) ** 2 for y, y_pred in zip(targets, predictions))
    return 1 - mse / statistics.pvariance(targets)


def grouped(rows: Iterable[dict], columns: Sequence[str]) -> dict[tuple, list[dict]]:
    """Group rows by ``columns``, excluding rows with a null in any grouping column."""
    groups = defaultdict(list)
    for row in rows:
        key = tuple(row[name] for name in columns)
        if None not in key:
            groups[key].append(row)
    return groups


def sort_by_time(rows: Iterable[dict], time_col: str, key_col: str) -> list[dict]:
    """Return copies of the rows sorted by time and key, with null times last."""
    return sorted(
        map(dict, rows),
        key=lambda row: (row[time_col] is None, row[time_col] or 0, row[key_col]),
    )


def with_features(
    rows: Iterable[dict], features: Sequence[Feature], time_col: str, key_col: str
) -> list[dict]:
    rows = sort_by_time(rows, time_col, key_col)
    for feature in features:
        results = {}
        compute = (
            _compute_series_feature
            if feature.runs_along_time
            else _compute_cross_section_feature
        )
        partition_cols = (
            feature.by if feature.runs_along_time else [*feature.by, time_col]
        )
        for group_rows in grouped(rows, partition_cols).values():
            values = [finite_or_none(row[feature.source]) for row in group_rows]
            for index, row in enumerate(group_rows):
                if values[index] is not None:
                    results[id(row)] = compute(feature, values, index)
        for row in rows:
            row[feature.name] = results.get(id(row))
    return rows


def _compute_series_feature(
    feature: Feature, values: Sequence, place: int
) -> float | None:
    if feature.kind == "differencing":
        lag_index = place - feature.length
        has_lag_value = 0 <= lag_index < len(values) and values[lag_index] is not None
        return values[place] - values[lag_index] if has_lag_value else None
    window = values[max(place + 1 - feature.length, 0) : place + 1]
    is_full = len(window) == feature.length and None not in window
    return ROLLING[feature.kind](window) if is_full else None


def _compute_cross_section_feature(
    feature: Feature, values: Sequence, place: int
) -> float | None:
    current = values[place]
    non_null = [value for value in values if value is not None]
    if feature.kind == "grouped_rank":
        return (
            sum(value < current for value in non_null)
            + (non_null.count(current) + 1) / 2
        )
    if feature.kind == "grouped_correlation_weighted":
        return (
            (math.fsum(non_null) - current) / (len(values) - 1)
            if len(values) > 1
            else current
        )
    if min(non_null) == max(non_null):
        return None
    mean = statistics.fmean(non_null)
    sum_of_squares = math.fsum((value - mean) ** 2 for value in non_null)
    return (current - mean) / math.sqrt(sum_of_squares / (len(non_null) - 1))
