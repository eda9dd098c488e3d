"""Test calendar-day rolling windows and the correlation-weighted peer mean."""

import math
import random
import statistics

import pytest

from panelcast.operators.calendar_windows import add_rolling_stats
from panelcast.operators.peers import add_correlated_peer_mean
from panelcast.plans.features import peer_correlation_weighting
from panelcast.settings import CHUNK_ROWS
from panelcast.sources.catalog import PANEL_TRAIN
from tests.brute_force import ROLLING, finite_or_none, grouped
from tests.building import INF, NAN, make_date, make_df, stored_rows
from tests.comparing import assert_same_rows

SCHEMA = "id bigint, series bigint, g string, date date, x double"


def generate_time_series_rows(count):
    """Generate skewed rows: series 0 holds about a third of them, and series 1 is constant."""
    rng = random.Random(0)
    rows = []
    for row_id in range(count):
        series = rng.choice([0, 0, 0, 0, 1, 2, 3, 4, 5, 6, 7, None])
        value = 0.1 if series == 1 else rng.gauss(0, 3)
        rows.append(
            {
                "id": row_id,
                "series": series,
                "g": None if series == 6 else "alone" if series == 7 else "main",
                "date": (
                    None
                    if rng.random() < 0.03
                    else make_date(rng.choice([9, rng.randrange(25)]))
                ),
                "x": rng.choice([None, NAN, INF]) if rng.random() < 0.1 else value,
            }
        )
    return rows + rows[:20]


@pytest.mark.parametrize("chunk_rows", [1_000_000, 5])
def test_trailing_day_windows_match_brute_force(spark, set_limit, chunk_rows):
    set_limit(CHUNK_ROWS, chunk_rows)
    rows = generate_time_series_rows(400)
    rows_by_series_date = grouped(rows, ["series", "date"])
    expected = []
    for row in rows:
        window = [
            other["x"]
            for (series, date), group_rows in rows_by_series_date.items()
            if series == row["series"]
            and row["date"]
            and 1 <= (row["date"] - date).days <= 3
            for other in group_rows
            if finite_or_none(other["x"]) is not None
        ]
        stats = [
            aggregate(window) if window else None for aggregate in ROLLING.values()
        ]
        expected.append((*row.values(), len(window), *stats))
    result = add_rolling_stats(
        make_df(spark, SCHEMA, rows), "x", ["series"], "date", days=3
    )
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("chunk_rows", [1_000_000, 1])
def test_weighted_peer_mean_matches_pairwise_brute_force(spark, set_limit, chunk_rows):
    set_limit(CHUNK_ROWS, chunk_rows)
    rows, days = generate_time_series_rows(400), 6
    finite_groups = grouped(
        [row for row in rows if finite_or_none(row["x"]) is not None],
        ["series", "g", "date"],
    )
    daily_means = {
        key: statistics.fmean(row["x"] for row in group_rows)
        for key, group_rows in finite_groups.items()
    }

    def get_normalized_history(series, group, date):
        day_index = (date - make_date(0)).days
        history = [
            daily_means.get((series, group, make_date(day_index - lag)))
            for lag in range(1, days + 1)
        ]
        observed = [value for value in history if value is not None]
        if not observed or max(observed) - min(observed) < 1e-12:
            return [0.0] * days
        centered = [
            0.0 if value is None else value - statistics.fmean(observed)
            for value in history
        ]
        return [value / math.hypot(*centered) for value in centered]

    def compute_peer_stats(row_key):
        if row_key not in daily_means:
            return None, None, None
        peers = [
            key for key in daily_means if key[1:] == row_key[1:] and key != row_key
        ]
        if not peers:
            return 0, None, daily_means[row_key]
        correlations = [
            sum(
                a * b
                for a, b in zip(
                    get_normalized_history(*row_key), get_normalized_history(*p)
                )
            )
            for p in peers
        ]
        weighted_mean = statistics.fmean(
            [daily_means[peer] for peer in peers], [1 + r for r in correlations]
        )
        return len(peers), statistics.fmean(correlations), weighted_mean

    expected = [
        (*row.values(), *compute_peer_stats((row["series"], row["g"], row["date"])))
        for row in rows
    ]
    df = make_df(spark, SCHEMA, rows)
    result = add_correlated_peer_mean(df, "x", ["series"], ["g"], "date", days)
    assert_same_rows(result.collect(), expected)


def test_correlated_peer_gets_double_weight_and_anticorrelated_peer_gets_zero(spark):
    histories = {
        1: [1, 3, 2, 0],
        2: [2, 6, 4, 10],
        3: [-1, -3, -2, 99],
        4: [5, 5, 5, 40],
    }
    rows = [
        (10 * series + day_index, series, "g", make_date(day_index), float(value))
        for series, values in histories.items()
        for day_index, value in enumerate(values)
    ]
    result = add_correlated_peer_mean(
        make_df(spark, SCHEMA, rows), "x", ["series"], ["g"], "date", 3
    )
    assert result.where("id = 13").first().x_peer_weighted == pytest.approx(
        (2 * 10 + 40) / 3
    )


def test_peer_job_preserves_row_count(spark, medium_data):
    result = peer_correlation_weighting(spark, medium_data).collect()
    assert len(result) == len(stored_rows(medium_data, PANEL_TRAIN))
    correlations = [row.ret_peer_correlation for row in result if row.ret_peer_count]
    assert correlations and all(abs(value) <= 1 + 1e-9 for value in correlations)
