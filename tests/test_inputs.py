"""Test column roles, scaling, sequence reshaping, fold assignment and evaluation metrics."""

import pytest

from panelcast import Roles
from panelcast.operators import inputs
from panelcast.operators.metrics import cross_validate_group_means, score_predictions
from tests.building import INF, NAN, collect_column, make_df
from tests.comparing import assert_same_rows

ROLES = Roles("id", "t", "h", "y", groups=["g"])
SCHEMA = "id bigint, t bigint, h bigint, g string, y double"


def test_columns_without_role_are_inputs_and_must_be_numeric(spark):
    df = make_df(spark, f"b int, {SCHEMA}, a decimal(9, 2)", [])
    assert ROLES.inputs(df) == ["b", "a"]
    with pytest.raises(ValueError, match=r"not numeric: \['note'\]"):
        inputs.build_feature_matrix(df.selectExpr("*", "'text' AS note"), ROLES)
    with pytest.raises(ValueError, match=r"unknown columns: \['h'\]"):
        ROLES.check(df.drop("h"))
    with pytest.raises(ValueError, match="another role"):
        Roles("id", "t", "h", "y", features=["y"])


def test_horizons_are_numbered_by_first_appearance(spark):
    rows = [
        (1, None, 7, "g", 1),
        (3, 5, 9, "g", NAN),
        (2, 5, 8, "g", 2),
        (4, 1, None, "g", 1),
    ]
    result = inputs.summarise_horizons(make_df(spark, SCHEMA, rows), ROLES)
    assert_same_rows(result.collect(), [(8, 1, 1, 1), (9, 2, 1, 0), (7, 3, 1, 1)])


def test_scaler_uses_population_stddev_and_handles_constant_columns(spark):
    schema = "id bigint, h bigint, x double, flat double, empty double"
    train_df = make_df(spark, schema, [(n, 1, float(n), 0.1, None) for n in (1, 2, 3)])
    test_df = make_df(
        spark, schema, [(4, 1, 3, 2.1, 1), (5, 1, INF, 0.1, 1), (6, 2, 1, 1, 1)]
    )
    scaled_df = inputs.HorizonScaler.fit(train_df, "h", ["x", "flat", "empty"]).apply(
        test_df
    )
    assert_same_rows(
        scaled_df.collect(),
        [(4, 1, 1.224745, 2.0, None), (5, 1, None, 0.0, None)],
        1e-6,
    )


def test_reshape_splits_row_into_equal_steps_or_raises(spark):
    df = make_df(
        spark, ", ".join(f"{name} double" for name in "abcdef"), [(1, 2, 3, NAN, 5, 6)]
    )
    steps = inputs.reshape_to_steps(df, "abcdef", 3).first().step_values
    assert steps == [[1, 2], [3, None], [5, 6]]
    with pytest.raises(ValueError, match="does not divide"):
        inputs.reshape_to_steps(df, "abcdef", 4)


def test_remainder_rows_are_assigned_to_earlier_folds(spark):
    rows = [(n, n, 1, "g", 0.0) for n in range(8)] + [
        (n, n, 2, "g", 0.0) for n in (8, 9)
    ]
    folds_df = inputs.assign_folds(make_df(spark, SCHEMA, rows), ROLES)
    assert collect_column(folds_df, "_fold") == [0, 0, 0, 1, 1, 1, 2, 2, 0, 1]


def test_r_squared_handles_typical_and_edge_cases(spark):
    cases = {
        "plain": [(1, 1), (2, 2), (3, 4), (NAN, 1), (1, None)],
        "worse than the mean": [(1, 3), (3, 1)],
        "single": [(1, 3)],
        "constant, hit": [(0.1, 0.1)] * 3,
        "constant, missed": [(0.1, 0.1), (0.1, 0.1), (0.1, 3.1)],
    }
    rows = [(name, *pair) for name, pairs in cases.items() for pair in pairs]
    df = make_df(spark, "name string, y double, p double", rows)
    scores_df = score_predictions(df, "y", "p", ["name"])
    expected = [
        (3, 1 / 3, 0.5),
        (2, 4.0, -3.0),
        (1, 4.0, None),
        (3, 0.0, 1.0),
        (3, 3.0, 0.0),
    ]
    assert_same_rows(
        scores_df.collect(),
        [(name, *metrics) for name, metrics in zip(cases, expected)],
    )


def test_group_mean_baseline_falls_back_and_skips_horizons_with_too_few_rows(spark):
    group_targets = zip(["a", "b", "a", None, "a", "c"], [1.0, 2.0, 3.0, 4.0, 5.0, 9.0])
    rows = [(n, n, 1, group, y) for n, (group, y) in enumerate(group_targets)]
    rows += [(n, n, 2, "a", 0.1) for n in range(10, 19)]
    rows += [(n, n, 3, "a", 1.0) for n in range(20, 25)]
    assert_same_rows(
        cross_validate_group_means(make_df(spark, SCHEMA, rows), ROLES).collect(),
        [
            (1, 0, 2, (3**2 + 3.25**2) / 2, 1 - (3**2 + 3.25**2) / 2 / 0.25),
            (1, 1, 2, 0.25**2 / 2, 1 - 0.25**2 / 2 / 0.25),
            (1, 2, 2, (3**2 + 6.5**2) / 2, 1 - (3**2 + 6.5**2) / 2 / 4),
            *((2, fold, 3, 0.0, 1.0) for fold in range(3)),
        ],
    )
