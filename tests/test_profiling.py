"""Tests for sketch error bounds, feature screening and data validation."""

from bisect import bisect_left, bisect_right

import pytest

from panelcast import Roles
from panelcast.operators.profiling import screen_features, sketch_cardinality
from panelcast.operators.validation import count_violations, find_violations
from panelcast.plans import profiling
from panelcast.settings import CHUNK_ROWS
from panelcast.sources.catalog import FACTOR_TRAIN, FACTORS, PANEL_TRAIN
from tests.brute_force import finite_or_none, grouped
from tests.building import NAN, make_df, stored_rows
from tests.comparing import assert_same_rows


def sorted_finite_values(rows, column):
    return sorted(
        row[column] for row in rows if finite_or_none(row[column]) is not None
    )


def test_approx_quantiles_are_observed_values_within_rank_error(spark, medium_data):
    rows_by_horizon = grouped(stored_rows(medium_data, FACTOR_TRAIN), ["lead_steps"])
    values_by_key = {
        (h, name): sorted_finite_values(rows, name)
        for (h,), rows in rows_by_horizon.items()
        for name in FACTORS
    }
    result = profiling.approx_feature_quantiles(spark, medium_data).collect()
    assert len(result) == 5 * sum(map(bool, values_by_key.values()))
    for horizon, name, percent, count, quantile in result:
        values = values_by_key[horizon, name]
        assert count == len(values) and quantile in values
        assert bisect_left(values, quantile) <= (percent / 100 + 0.001) * count + 1
        assert bisect_right(values, quantile) >= (percent / 100 - 0.001) * count - 1


def test_approx_percentiles_are_monotonic_and_within_tolerance(spark, medium_data):
    rows = stored_rows(medium_data, PANEL_TRAIN)
    result = profiling.approx_cross_section_rank(spark, medium_data).collect()
    percentiles = {row.row_id: row.ret_percentile for row in result}
    assert len(result) == len(rows)
    valid_rows = [
        row
        for row in rows
        if row["obs_date"] and finite_or_none(row["ret"]) is not None
    ]
    assert {key for key in percentiles if percentiles[key] is not None} == {
        row["row_id"] for row in valid_rows
    }
    for group in grouped(valid_rows, ["obs_date"]).values():
        returns = sorted_finite_values(group, "ret")
        previous = 0
        for row in sorted(group, key=lambda row: row["ret"]):
            percentile = percentiles[row["row_id"]]
            assert (
                max(previous, bisect_left(returns, row["ret"]) / len(returns) - 0.005)
                <= percentile
            )
            assert percentile <= min(
                bisect_right(returns, row["ret"]) / len(returns) + 0.005, 1
            )
            previous = percentile


def test_cardinality_job_counts_small_panels_exactly(spark, small_data):
    column_sets = (["row_id"], ["series_id"], ["market", "sector", "obs_date"])
    expected = [
        (horizon, len(rows), *(len(grouped(rows, columns)) for columns in column_sets))
        for (horizon,), rows in grouped(
            stored_rows(small_data, PANEL_TRAIN), ["horizon"]
        ).items()
    ]
    assert_same_rows(
        profiling.approx_panel_cardinality(spark, small_data).collect(), expected
    )


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    roles = Roles("id", "t", "h", "y", groups=["g"], ids=["s"])
    df = spark.range(200_000).selectExpr(
        "id", "id % 70000 AS s", "1 AS h", "id AS t", "NULL AS g"
    )
    estimates = sketch_cardinality(df, roles).first()
    assert estimates[2:] == pytest.approx((200_000, 70_000, 0), rel=0.03)
    assert (
        sketch_cardinality(df.union(df).repartition(3), roles).first()[2:]
        == estimates[2:]
    )


def test_screening_ranks_oversized_cross_sections_exactly(spark, set_limit):
    set_limit(CHUNK_ROWS, 5)
    roles = Roles("id", "t", "h", "y", features=["rising", "falling", "flat"])
    df = spark.range(120).selectExpr(
        "id",
        "id % 2 AS t",
        "1 AS h",
        "id AS y",
        "exp(id) AS rising",
        "-id AS falling",
        "1 AS flat",
    )
    assert_same_rows(
        screen_features(df, roles).collect(),
        [
            (1, "rising", 2, 1.0, 0.0),
            (1, "falling", 2, -1.0, 0.0),
            (1, "flat", 0, None, None),
        ],
    )


def test_validation_reports_violations_by_key(spark):
    roles = Roles("id", "t", "h", "y", groups=["g"], features=["n"], ids=["s"])
    schema = "id bigint, s bigint, t bigint, g string, h bigint, n bigint"
    train_rows = [(1, 1, 5, "", 1, 0, 1.0)] * 3 + [(2, 1, 5, "", 1, 2**31, 1.0)]
    train_df = make_df(
        spark, f"{schema}, y double", [*train_rows, (3, 1, None, None, 2, None, NAN)]
    )
    test_df = make_df(
        spark,
        schema,
        [(2, 1, 5, "", 1, 0), (4, 1, 6, "", 2, 0), (5, 1, 6, "", None, 0)],
    )
    violations_df = find_violations(train_df, test_df, roles)
    assert_same_rows(
        violations_df.collect(),
        [
            ("train", "repeated_key", 1, 2),
            *(
                ("train", name, 2, 1)
                for name in ("key_in_both", "integer_overflow", "restated")
            ),
            *(
                ("train", name, 3, 1)
                for name in ("null_time", "null_group", "missing_target")
            ),
            *(("test", name, 2, 1) for name in ("key_in_both", "not_after_train")),
            ("test", "untrained_horizon", 4, 1),
            ("test", "null_horizon", 5, 1),
        ],
    )
    counts = {
        row[:2]: row.row_count
        for row in count_violations(violations_df, train_df, test_df).collect()
    }
    assert (len(counts), counts["train", "all_rows"], counts["test", "restated"]) == (
        19,
        5,
        0,
    )
