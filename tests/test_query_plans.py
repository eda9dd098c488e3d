"""Tests for the physical plan properties that determine whether jobs scale to large tables."""

import re

import pytest
from panelcast.operators.chunks import SharedSampleSplitter, Splitter
from panelcast.plans import cleaning, features
from panelcast.settings import TASK_VALUES
from panelcast.sources.catalog import PANEL_TRAIN
from tests.measuring import track_rows_read


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (cleaning.cap_outliers, 0),
        (cleaning.impute_missing_values, 0),
        (features.differencing, 1),
        (features.series_window_features, 1),
        (features.grouped_rank, 1),
        (features.sort_by_time, 1),
        (features.long_window_tick_features, 1),
        (features.chained_features, 3),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_python_udfs(
    spark, medium_data, capsys, job, shuffles
):
    plan = get_query_plan(job(spark, medium_data), capsys)
    assert len(re.findall(r"- Exchange ", plan)) == shuffles
    assert len(re.findall(r"FileScan parquet \[(row_id|tick_id)", plan)) == 1
    assert not re.search("SinglePartition|Python|Cartesian|NestedLoop", plan)


def test_window_job_prunes_unused_columns(spark, medium_data, capsys):
    plan = get_query_plan(features.rolling_mean(spark, medium_data), capsys)
    assert "ReadSchema: struct<row_id:bigint,obs_date:date,ret:double>" in plan


@pytest.mark.parametrize(
    ("job", "passes"),
    [
        (features.rolling_mean, 3),
        (features.grouped_rank, 3),
        (features.sort_by_time, 4),
    ],
)
def test_input_scan_count_including_planning(spark, medium_data, job, passes):
    """Expect a count, a narrow sample and the main scan. Sorting also counts rows per chunk."""
    row_count = PANEL_TRAIN.read(spark, medium_data).count()
    with track_rows_read(spark) as rows_read:
        job(spark, medium_data).write.format("noop").mode("append").save()
    assert sum(rows_read) == passes * row_count


def test_single_sample_detects_skewed_keys_for_all_groupings(spark, medium_data):
    splitter = Splitter(PANEL_TRAIN.read(spark, medium_data))
    with track_rows_read(spark) as rows_read:
        skewed_groups = splitter.crowded_in_each(
            [["row_id"], [], ["horizon"], ["market", "obs_date"]]
        )
    assert sum(rows_read) == splitter.row_count
    assert [len(groups.hashes) for groups in skewed_groups.values()] == [0, 1, 3, 0]
    skewed_df = (
        splitter.rows.where(skewed_groups[("horizon",)].test)
        .select("horizon")
        .distinct()
    )
    assert {row.horizon for row in skewed_df.collect()} == {1, 5, 20}


def test_sample_is_reused_for_skewed_series_and_large_cross_sections(
    spark, medium_data, set_limit
):
    panel_df = PANEL_TRAIN.read(spark, medium_data).select(
        "row_id", "horizon", "obs_date"
    )
    splitter = SharedSampleSplitter(
        panel_df, [["horizon"], ["obs_date"]], added_columns=3
    )
    set_limit(TASK_VALUES, 6 * splitter.row_count // 100)
    with track_rows_read(spark) as rows_read:
        assert len(splitter.crowded(["horizon"], reach=5).hashes) == 3
        assert not splitter.crowded(["obs_date"])
        partitioned_df = splitter.spread_whole(
            panel_df.selectExpr("*", "1 a", "2 b", "3 c"), ["obs_date"]
        )
    assert sum(rows_read) == splitter.row_count
    pdf = partitioned_df.toPandas()
    task_id = pdf._task[pdf.obs_date == pdf.obs_date.mode()[0]].iloc[0]
    assert pdf.obs_date[pdf._task == task_id].nunique() == 1
