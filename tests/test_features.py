"""Test time-series and cross-sectional features, with and without chunking."""

import random

import pytest

from panelcast import Feature, Table, add_features
from panelcast.operators import chunks, cross_section
from panelcast.operators.chunks import Splitter
from panelcast.operators.ordering import add_row_numbers, sort_rows
from panelcast.plans.features import features_from_specs, parse_specs
from panelcast.settings import CHUNK_ROWS
from panelcast.sources.catalog import FEATURE_SPECS, FUND_ROLES, PANEL_TRAIN
from tests import brute_force
from tests.building import (
    MESSY_SCHEMA,
    NAN,
    collect_column,
    make_date,
    append_source_file,
    make_df,
    make_timestamp,
    make_messy_rows,
    stored_rows,
)
from tests.comparing import assert_same_rows, is_close

WHOLE, CHUNKED = 1_000_000, 12


def along_time(by):
    windows = [Feature(kind, "x", 4, by) for kind in brute_force.ROLLING]
    lags = [Feature("differencing", "x", lag, by) for lag in (1, 5, 0, -3)]
    return [*windows, *lags, Feature("rolling_std", "x", 1, by)]


def among_peers(by):
    source_cols = ("x", "level")
    return [
        Feature(kind, column, by=by)
        for kind in cross_section.SUFFIXES
        for column in source_cols
    ]


def assert_matches_brute_force(
    spark, rows, features, schema=MESSY_SCHEMA, distinct=False
):
    result = add_features(make_df(spark, schema, rows), features, "t", "id", distinct)
    reference_rows = {row["id"]: row for row in rows}.values() if distinct else rows
    expected = brute_force.with_features(reference_rows, features, "t", "id")
    assert result.columns == list(expected[0])
    assert_same_rows(
        map(dict.values, result.toArrow().to_pylist()), map(dict.values, expected)
    )


def test_rolling_mean_is_null_until_window_is_full(spark):
    df = make_df(spark, "id bigint, value bigint", [(n, n) for n in range(1, 6)])
    result = add_features(df, [Feature("rolling_mean", "value", 3)], "id", "id")
    assert collect_column(result, "value_rolling_mean_3") == [None, None, 2.0, 3.0, 4.0]


@pytest.mark.parametrize("gap", [None, NAN])
def test_windows_containing_missing_value_are_null(spark, gap):
    df = make_df(spark, "id bigint, x double", enumerate([3, -1, 4, 2, gap, -5, -2, 9]))
    features = [
        Feature(kind, "x", 2) for kind in ["differencing", *brute_force.ROLLING]
    ]
    result = add_features(df, features, "id", "id")
    expected = {
        "x_diff_2": [None, None, 1, 3, None, -7, None, 14],
        "x_rolling_mean_2": [None, 1, 1.5, 3, None, None, -3.5, 3.5],
        "x_rolling_std_2": [
            None,
            2.828427,
            3.535534,
            1.414214,
            None,
            None,
            2.12132,
            7.778175,
        ],
        "x_rolling_max_2": [None, 3, 4, 4, None, None, -2, 9],
        "x_rolling_min_2": [None, -1, -1, 2, None, None, -5, -2],
        "x_pos_cum_2": [None, 3, 4, 6, None, None, 0, 9],
        "x_neg_cum_2": [None, -1, -1, 0, None, None, -7, -2],
    }
    actual = result.select("id", *expected).collect()
    assert_same_rows(actual, zip(range(8), *expected.values()), 1e-6)


def test_cross_section_handles_ties_nulls_singletons_constants_and_null_groups(spark):
    cases = [
        (1, "a", 1, 10.0, 1.0, -0.866025, 22.5),
        (2, "a", 1, 20.0, 2.5, -0.288675, 20.0),
        (3, "a", 1, 20.0, 2.5, -0.288675, 20.0),
        (4, "a", 1, None, None, None, None),
        (5, "a", 1, 50.0, 4.0, 1.443376, 12.5),
        (6, "a", 2, 7.0, 1.0, None, 7.0),
        (7, "b", 1, 5.0, 1.5, None, 5.0),
        (8, "b", 1, 5.0, 1.5, None, 5.0),
        (9, None, 1, 9.0, None, None, None),
    ]
    df = make_df(
        spark, "id bigint, g string, t bigint, x double", [case[:4] for case in cases]
    )
    features = [Feature(kind, "x", by=["g"]) for kind in cross_section.SUFFIXES]
    assert_same_rows(add_features(df, features, "t", "id").collect(), cases, 1e-6)


@pytest.mark.parametrize("chunk_rows", [WHOLE, CHUNKED])
@pytest.mark.parametrize("by", [[], ["g"]])
@pytest.mark.parametrize("features", [along_time, among_peers])
def test_features_match_brute_force(spark, set_limit, features, by, chunk_rows):
    set_limit(CHUNK_ROWS, chunk_rows)
    assert_matches_brute_force(spark, make_messy_rows(600), features(by))


def test_peer_mean_avoids_catastrophic_cancellation(spark):
    df = make_df(
        spark,
        "id bigint, t int, x double",
        [(1, 0, 1e13), (2, 0, 0.1234567), (3, 0, 0.2)],
    )
    result = add_features(df, [Feature("grouped_correlation_weighted", "x")], "t", "id")
    assert collect_column(result, "x_corr_weighted") == pytest.approx(
        [0.16172835, 5e12, 5e12], rel=1e-12
    )


@pytest.mark.parametrize("by", [[], ["g"]])
def test_windows_are_exact_when_sample_is_sorted_across_tasks(
    spark, set_limit, monkeypatch, by
):
    set_limit(CHUNK_ROWS, CHUNKED)
    monkeypatch.setattr(chunks, "SAMPLE_ROWS_PER_TASK", 17)
    assert_matches_brute_force(spark, make_messy_rows(400), along_time(by))


def test_splitter_respects_chunk_size_or_raises_for_huge_tables(spark):
    assert Splitter(spark.range(0), 10**12)._chunk_size([], 19) == CHUNK_ROWS.default
    with pytest.raises(ValueError, match="chunkRows of 9536744 or more"):
        Splitter(spark.range(0), 10**13).crowded([])


def test_chunks_from_sparse_sample_have_sufficient_overlap(spark):
    rows = make_messy_rows(4000, seed=1)
    assert (
        len(
            Splitter(make_df(spark, MESSY_SCHEMA, rows))
            .plan([], ["t", "id"], 5, 3)
            .spans[0]
        )
        > 3
    )
    assert_matches_brute_force(spark, rows, along_time([]))


@pytest.mark.parametrize("by", [[], ["g"]])
def test_long_windows_match_brute_force(spark, set_limit, by):
    set_limit(CHUNK_ROWS, CHUNKED)
    rows = make_messy_rows(2500, seed=2)
    for row in rows:
        if row["id"] % 20 and brute_force.finite_or_none(row["x"]) is None:
            row["x"] = 0.1
        if row["t"] == 2 and brute_force.finite_or_none(row["x"]) is not None:
            row["x"] = 1e7 + 0.1
    features = [
        Feature(kind, "x", n, by)
        for kind in brute_force.ROLLING
        for n in (60, 100, 130)
    ]
    oversized_window = Feature("rolling_mean", "x", 5000, ["level"])
    assert_matches_brute_force(spark, rows, [*features, oversized_window])


CHAINED_FEATURES = [
    Feature("differencing", "x", 1),
    Feature("positive_cumulative", "x_diff_1", 3),
    Feature("grouped_rank", "x_diff_1_pos_cum_3", by=["g"], alias="rank"),
    Feature("differencing", "rank", -2, ["g"]),
    Feature("rolling_mean", "rank", 2),
    Feature("grouped_zscore", "x", by=["g"]),
    Feature("grouped_zscore", "x"),
    Feature("rolling_max", "x_zscore", 2, alias="x"),
]


@pytest.mark.parametrize(
    ("chunk_rows", "copies", "distinct"),
    [
        (WHOLE, 5, False),
        (CHUNKED, 5, False),
        (CHUNKED, 5, True),
        (CHUNKED, 250, False),
        (CHUNKED, 250, True),
    ],
)
def test_chained_features_order_duplicates_consistently(
    spark, set_limit, chunk_rows, copies, distinct
):
    set_limit(CHUNK_ROWS, chunk_rows)
    rows = make_messy_rows(500, seed=3, copies=copies)
    # Integer values sum exactly, so Spark and the brute-force reference produce the same ties.
    rows = [
        row | {"x": row["x"] // 1} if brute_force.finite_or_none(row["x"]) else row
        for row in rows
    ]
    assert_matches_brute_force(spark, rows, CHAINED_FEATURES, distinct=distinct)


def test_chunk_boundaries_preserve_microseconds_and_code_point_order(spark, set_limit):
    set_limit(CHUNK_ROWS, 4)
    rng = random.Random(0)
    id_fragments = ["a", "B", "é", "￿", "😀", '"side":0', "\\", "'", "\n"]
    rows = [
        {
            "id": f"{a}{b}",
            "t": make_timestamp(rng.randrange(9) * 1e-6),
            "x": rng.random(),
        }
        for a in id_fragments
        for b in id_fragments
    ]
    features = [Feature("rolling_mean", "x", 3)]
    assert_matches_brute_force(
        spark, rows, features, "id string, t timestamp, x double"
    )


@pytest.mark.parametrize("copies", [0, 300])
def test_row_numbers_are_contiguous_across_chunks(spark, set_limit, copies):
    set_limit(CHUNK_ROWS, CHUNKED)
    rows = [row for row in make_messy_rows(600, copies=copies) if row["g"] is not None]
    df = make_df(spark, MESSY_SCHEMA, rows)
    sorted_rows = brute_force.sort_by_time(rows, "t", "id")
    global_positions = sort_rows(df, ["t", "id"]).select("row_pos", "id").collect()
    assert list(map(tuple, global_positions)) == [
        (position, row["id"]) for position, row in enumerate(sorted_rows)
    ]
    assert_same_rows(
        add_row_numbers(df, ["t", "id"], ["g"], size="n")
        .select("id", "row_pos", "n")
        .collect(),
        (
            (row["id"], position, len(group_rows))
            for group_rows in brute_force.grouped(sorted_rows, ["g"]).values()
            for position, row in enumerate(group_rows)
        ),
    )


def test_splits_only_skewed_groups_into_balanced_chunks(spark):
    df = spark.range(60_000).selectExpr("id", "IF(id % 3 = 0, -1, id % 1000) AS g")
    split_plan = Splitter(df).plan(["g"], ["id"], behind=2)
    chunk_sizes = split_plan.assign(df).groupBy("g", "_chunk").count().collect()
    assert len(split_plan.spans) == 1
    assert max(size["count"] for size in chunk_sizes) < 60_000 / 12
    assert sum(size["count"] for size in chunk_sizes) < 60_000 * 1.1


def test_handles_special_characters_in_column_names_and_empty_tables(spark):
    schema = "`row id` bigint, `a.b` double, `g``1` string"
    features = [
        Feature("rolling_mean", "a.b", 2, ["g`1"]),
        Feature("grouped_rank", "a.b"),
    ]
    df = make_df(spark, schema, [(1, 1.0, "x"), (2, 2.0, "x")])
    result = add_features(df, features, "row id", "row id")
    assert is_close(
        collect_column(result, "a.b_rolling_mean_2", by="row id"), [None, 1.5]
    )
    assert (
        add_features(make_df(spark, schema, []), features, "row id", "row id").count()
        == 0
    )


def test_rejects_invalid_features(spark):
    with pytest.raises(ValueError, match="unknown feature type"):
        Feature("rolling_median", "x", 3)
    with pytest.raises(ValueError, match="positive length"):
        Feature("rolling_mean", "x", 0)
    df = make_df(spark, MESSY_SCHEMA, [])
    with pytest.raises(ValueError, match="unknown columns"):
        add_features(
            df, [Feature("rolling_mean", "x_diff_1", 2), CHAINED_FEATURES[0]], "t", "id"
        )
    with pytest.raises(ValueError, match="not numeric"):
        add_features(df, [Feature("grouped_rank", "g")], "t", "id")


def test_options_override_or_inherit_panel_group_columns():
    rank_options = {"type": "grouped_rank", "col": "x"}
    assert Feature.from_options(rank_options, ["g"]).by == ("g",)
    assert Feature.from_options(rank_options | {"group_cols": []}, ["g"]).by == ()
    assert (
        Feature.from_options({"type": "differencing", "col": "x"}, ["g"])
        == CHAINED_FEATURES[0]
    )


def test_applies_specs_in_order_and_reports_invalid_specs(spark, small_data, tmp_path):
    result = features_from_specs(spark, small_data, str(tmp_path))
    applied, skipped = parse_specs(FEATURE_SPECS.read(spark, small_data), FUND_ROLES)
    rows, expected = stored_rows(small_data, PANEL_TRAIN), []
    for spec_id, feature in applied.items():
        rows = brute_force.with_features(rows, [feature], "obs_date", "row_id")
        expected += [
            (spec_id, row["row_id"], feature.name, row[feature.name]) for row in rows
        ]
    assert_same_rows(result.collect(), expected)
    assert Table(spark, f"{tmp_path}/features").read().columns == list(rows[0])
    assert dict(Table(spark, f"{tmp_path}/skipped_specs").read().collect()) == skipped


def test_skips_each_kind_of_invalid_spec(spark):
    specs = [
        (1, "grouped_rank", "ret_diff_1", None, None),
        (2, "differencing", "ret", None, ["country"]),
        (3, "grouped_rank", "ret_diff_1", -4, []),
        (4, "Rolling_Mean", "ret", 3, None),
        (5, None, "ret", 3, None),
        (6, "rolling_mean", "Ret", 3, None),
        (7, "rolling_mean", "target_value", 3, None),
        (8, "rolling_mean", "ret", None, None),
        (9, "grouped_zscore", "ret", None, ["market", None]),
        (10, "grouped_zscore", "ret", None, ["market", "market"]),
        (11, "differencing", None, 1, None),
    ]
    applied, skipped = parse_specs(
        make_df(spark, FEATURE_SPECS.schema, specs[::-1]), FUND_ROLES
    )
    assert [
        (spec_id, feature.name, feature.by) for spec_id, feature in applied.items()
    ] == [
        (2, "ret_diff_1", ()),
        (3, "ret_diff_1_rank", ()),
        (10, "ret_zscore", ("market",)),
    ]
    assert list(skipped) == [1, 4, 5, 6, 7, 8, 9, 11]


def test_returns_no_rows_without_valid_specs(spark, tmp_path):
    append_source_file(spark, tmp_path, FEATURE_SPECS, [{"spec_id": 1}])
    append_source_file(spark, tmp_path, PANEL_TRAIN, [{"row_id": 1}])
    assert features_from_specs(spark, str(tmp_path)).count() == 0


def test_duplicate_feature_name_returns_both_results_and_stores_last(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    specs = [
        (1, "grouped_rank", "ret", None, []),
        (2, "grouped_rank", "ret", None, ["market"]),
    ]
    append_source_file(spark, data_dir, FEATURE_SPECS, specs)
    rows = [
        {"row_id": n, "obs_date": make_date(0), "market": str(n), "ret": n}
        for n in (1, 2)
    ]
    append_source_file(spark, data_dir, PANEL_TRAIN, rows)
    result = features_from_specs(spark, str(data_dir), str(output_dir)).drop(
        "feature_name"
    )
    assert_same_rows(
        result.collect(), [(1, 1, 1.0), (1, 2, 2.0), (2, 1, 1.0), (2, 2, 1.0)]
    )
    assert collect_column(
        Table(spark, f"{output_dir}/features").read(), "ret_rank", by="row_id"
    ) == [1, 1]
