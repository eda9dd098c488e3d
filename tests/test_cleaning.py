"""Test the five cleaning steps individually and in combination."""

import math
import random
import statistics

import pytest

from panelcast import Cleaner, Cleaning, Roles, clean, fit_cleaner
from panelcast.operators import cleaning
from panelcast.operators.lookup import Lookup
from panelcast.operators.outlier_bounds import compute_sigma_clip_bounds
from panelcast.settings import BROADCAST_BYTES, CHUNK_ROWS
from tests.brute_force import finite_or_none
from tests.building import (
    INF,
    MESSY_SCHEMA,
    NAN,
    collect_column,
    make_df,
    make_messy_rows,
)
from tests.comparing import assert_same_rows, is_close

ALL_STEPS = Cleaning(
    narrow=True,
    spare=["id", "t"],
    log=["x"],
    cap={"x": 1.5, "level": 1},
    fill=["x", "level"],
    groups=["g"],
    mark=["x", "level"],
)


def values(spark, xs, groups=None):
    rows = zip(range(len(xs)), groups or "a" * len(xs), xs)
    return make_df(spark, "id bigint, g string, x double", rows)


def test_downcast_nulls_and_counts_overflowing_values(spark):
    rows = [
        (2**40, 2**31, 1e39),
        (2**41, -(2**31), 0.1),
        (2**42, None, INF),
        (2**43, 1, NAN),
    ]
    df = make_df(spark, "id bigint, n bigint, x double", rows)
    downcast_df = cleaning.narrow_numeric(df, spare=["id"], overflow_column="lost")
    assert [dtype for _, dtype in downcast_df.dtypes] == [
        "bigint",
        "int",
        "float",
        "int",
    ]
    assert collect_column(downcast_df, "n") == [None, -(2**31), None, 1]
    assert is_close(collect_column(downcast_df, "x"), [None, 0.1, None, None])
    assert collect_column(downcast_df, "lost") == [2, 0, 0, 0]


def test_log_is_null_at_or_below_minus_one(spark):
    result = cleaning.add_log_columns(values(spark, [0, 1, -1, -2, None, INF]), ["x"])
    assert is_close(
        collect_column(result, "x_log"), [0, math.log(2), None, None, None, None]
    )


def test_outlier_is_capped_and_flagged(spark):
    df = values(spark, [0] * 11 + [12, NAN])
    capped = collect_column(cleaning.cap_outliers(df, ["x"]), "x")
    assert is_close(capped, [0] * 11 + [11.392305, None], 1e-6)
    assert collect_column(cleaning.mark_anomalies(df, ["x"]), "x_anomaly") == [
        0
    ] * 11 + [1, 0]


@pytest.mark.parametrize("xs", [[5.0], [0.1] * 30 + [None], [None, None], []])
def test_columns_without_variance_are_not_capped_or_flagged(spark, xs):
    steps = Cleaning(cap={"x": 3}, fill=["x"], groups=["g"], mark=["x"])
    result = clean(values(spark, xs, "ab" * 20), steps)
    assert is_close(collect_column(result, "x"), [xs[0] or 0 for _ in xs])
    assert collect_column(result, "x_anomaly") == [0] * len(xs)


@pytest.mark.parametrize(
    ("groups", "xs", "filled", "flags"),
    [
        ("aaabbb", [1, None, 3, 10, 20, 30], [1, 2, 3, 10, 20, 30], None),
        ("aaabb", [1, None, 3, 10, 20], [1, 0, 3, 10, 20], [0, 1, 0, 0, 0]),
        ("aaaaab", [1, 2, 3, 4, 5, -INF], [1, 2, 3, 4, 5, None], None),
        ([*"aaaa", None, None], [1, 2, 3, 4, 5, None], [1, 2, 3, 4, 5, None], None),
    ],
    ids=["under a fifth", "exactly a fifth", "group without values", "null group"],
)
def test_missing_rate_determines_imputation_strategy(spark, groups, xs, filled, flags):
    result = cleaning.fill_missing(values(spark, xs, groups), ["x"], ["g"])
    assert collect_column(result, "x") == filled
    assert (
        collect_column(result, "x_missing") if "x_missing" in result.columns else None
    ) == flags


def test_imputes_global_mean_without_groups(spark):
    result = cleaning.fill_missing(
        values(spark, [1, 2, 3, 4, 10, None], "aaabbb"), ["x"]
    )
    assert result.columns == ["id", "g", "x"]
    assert collect_column(result, "x") == [1, 2, 3, 4, 10, 4]


def test_combined_fit_matches_sequential_steps(spark):
    df = make_df(spark, MESSY_SCHEMA, make_messy_rows(500))
    stepwise_df = cleaning.add_log_columns(
        cleaning.narrow_numeric(df, ["id", "t"]), ["x"]
    )
    stepwise_df = cleaning.cap_outliers(
        cleaning.cap_outliers(stepwise_df, ["x"], 1.5), ["level"], 1
    )
    stepwise_df = cleaning.fill_missing(stepwise_df, ["x", "level"], ["g"])
    cleaner = fit_cleaner(df, ALL_STEPS)
    cleaned_values = [row.x for row in stepwise_df.collect() if row.x is not None]
    assert cleaner.rules["x"].cleaned_mean == pytest.approx(
        statistics.fmean(cleaned_values)
    )
    assert cleaner.rules["x"].cleaned_stddev == pytest.approx(
        statistics.stdev(cleaned_values)
    )
    flagged_df = cleaning.mark_anomalies(stepwise_df, ["x", "level"])
    assert_same_rows(cleaner.apply(df).collect(), flagged_df.collect())


def test_moments_are_numerically_stable_with_large_offset(spark):
    xs = [1e9 + step / 1000 for step in range(50)]
    steps = Cleaning(fill=["x"], groups=["g"], mark=["x"])
    rule = fit_cleaner(values(spark, xs, "abcde" * 10), steps).rules["x"]
    assert rule.cleaned_stddev == pytest.approx(statistics.stdev(xs), rel=1e-4)


def test_reloaded_cleaner_matches_original_on_new_rows(spark, tmp_path):
    cleaner = fit_cleaner(make_df(spark, MESSY_SCHEMA, make_messy_rows(300)), ALL_STEPS)
    cleaner.save(spark, str(tmp_path))
    new_df = make_df(
        spark, MESSY_SCHEMA, [*make_messy_rows(50, seed=9), (1, 1, "unseen", None, 1)]
    )
    cleaned_rows = (
        Cleaner.load(spark, str(tmp_path)).apply(new_df, also_flag=["x"]).collect()
    )
    assert_same_rows(
        cleaned_rows, cleaner.apply(new_df, also_flag=["x"]).collect(), tolerance=0
    )
    assert [(row.x, row.x_missing) for row in cleaned_rows if row.g == "unseen"] == [
        (None, 1)
    ]


def test_lookup_over_size_limit_is_salted_instead_of_broadcast(spark, set_limit):
    df = make_df(spark, MESSY_SCHEMA, make_messy_rows(400, copies=200))
    counts_df = df.groupBy("g").count()
    broadcast = Lookup.compute(counts_df, ["g"])
    assert broadcast.is_small
    set_limit(BROADCAST_BYTES, 100)
    set_limit(CHUNK_ROWS, 20)
    salted = Lookup.compute(counts_df, ["g"])
    assert not salted.is_small
    for how in ("left", "inner", "semi"):
        assert_same_rows(
            salted.attach(df, how).collect(), broadcast.attach(df, how).collect()
        )


def test_options_enable_steps_and_exclude_key_columns_from_downcast():
    roles = Roles("id", "t", "h", "y", groups=["g"], features=["x"])
    assert Cleaning.from_options({}, roles).measured == []
    options = {
        "reduce_memory": True,
        "cap_outliers": {"cols": ["x"]},
        "mark_anomalies": False,
    }
    steps = Cleaning.from_options(options, roles)
    assert (steps.narrow, steps.cap, steps.mark) == (True, {"x": 3}, ())
    assert set(steps.spare) == {"id", "t", "g", "h"}
    with pytest.raises(ValueError, match="unknown cleaning options"):
        Cleaning.from_options({"cap_outlier": {}}, roles)


def reference_sigma_clipping(xs):
    remaining = finite_values = [x for x in xs if finite_or_none(x) is not None]
    for iteration in range(len(xs) + 1):
        if len(remaining) < 2:
            return (
                iteration,
                len(remaining),
                len(finite_values) - len(remaining),
                None,
                None,
            )
        mean, threshold = statistics.mean(remaining), 3 * statistics.stdev(remaining)
        inliers = [x for x in remaining if abs(x - mean) <= threshold]
        if len(inliers) == len(remaining):
            return (
                iteration,
                len(remaining),
                len(finite_values) - len(remaining),
                mean - threshold,
                mean + threshold,
            )
        remaining = inliers


def test_sigma_clip_bounds_match_iterative_reference(spark):
    rng, count = random.Random(0), 3000
    columns = {
        "heavy": [rng.paretovariate(0.7) * rng.choice([-1, 1]) for _ in range(count)],
        "far": [1e9 + rng.expovariate(1) for _ in range(count)],
        "spiked": [0.1] * (count - 3) + [1e12, -1e6, NAN],
        "single": [7.0] + [None] * (count - 1),
        "empty": [INF] * count,
    }
    df = make_df(
        spark, ", ".join(f"{name} double" for name in columns), zip(*columns.values())
    )
    expected = [(name, *reference_sigma_clipping(xs)) for name, xs in columns.items()]
    assert expected[0][1] > 10
    assert_same_rows(compute_sigma_clip_bounds(df, list(columns)).collect(), expected)
