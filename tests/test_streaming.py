"""Tests for streaming jobs with incremental, out-of-order and duplicate input, and restarts."""

import random
from itertools import pairwise
from pathlib import Path

import pytest

from panelcast import Table
from panelcast.sources.catalog import (
    FACTOR_TRAIN,
    LATE_LABELS,
    PANEL_CHANGES,
    PANEL_TEST,
    PANEL_TRAIN,
    PRICE_TICKS,
)
from panelcast.sources.files import CommitLog
from panelcast.streaming import jobs, jobs_sql
from panelcast.streaming.monitors import KEYS_PER_BUCKET
from tests.brute_force import finite_or_none, r_squared
from tests.building import append_source_file, make_timestamp, stored_rows
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.measuring import track_rows_read


def split_into_overlapping_batches(rows):
    """Randomly split rows into two batches, with some rows of the first repeated in the second."""
    rows = random.Random(0).sample(rows, len(rows))
    return rows[: len(rows) // 2], rows[len(rows) // 2 - len(rows) // 10 :]


def delete_last_checkpoint_commit(out_dir: Path):
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in out_dir.glob("*checkpoint/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


def run_batches_with_replay(
    spark, sample_dir, tmp_path, job, streaming_sources, static_sources=()
):
    """Run the job on two overlapping batches, then replay the second and return the result."""
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    for source in static_sources:
        append_source_file(spark, data_dir, source, stored_rows(sample_dir, source))
    for batch_index in range(2):
        for source in streaming_sources:
            append_source_file(
                spark,
                data_dir,
                source,
                split_into_overlapping_batches(stored_rows(sample_dir, source))[
                    batch_index
                ],
            )
        job(spark, str(data_dir), str(out_dir))
    delete_last_checkpoint_commit(out_dir)
    return job(spark, str(data_dir), str(out_dir))


@pytest.mark.parametrize(
    ("job", "sql", "streamed", "stored"),
    [
        (jobs.stream_anomaly_alerts, jobs_sql.ALERTS_SQL, [PANEL_TEST], [PANEL_TRAIN]),
        (jobs.stream_rolling_features, jobs_sql.TICK_FEATURES_SQL, [PRICE_TICKS], []),
        (
            jobs.stream_cross_section_features,
            jobs_sql.PEER_FEATURES_SQL,
            [PANEL_TEST],
            [],
        ),
        (
            jobs.stream_feature_statistics,
            jobs_sql.FACTOR_STATISTICS_SQL,
            [FACTOR_TRAIN],
            [],
        ),
        (
            jobs.stream_r2_monitor,
            jobs_sql.OUTCOME_SCORES_SQL,
            [PANEL_TRAIN, LATE_LABELS],
            [],
        ),
    ],
    ids=["alerts", "series", "peers", "statistics", "accuracy"],
)
def test_streaming_output_matches_batch_query(
    spark, small_data, tmp_path, job, sql, streamed, stored
):
    result_df = run_batches_with_replay(
        spark, small_data, tmp_path, job, streamed, stored
    )
    assert_matches_sql(result_df, sql, str(tmp_path / "data"))


def test_late_tick_rewrites_only_affected_rows(spark, tmp_path):
    def make_tick(tick_id, seconds):
        return (
            tick_id,
            1,
            seconds and make_timestamp(seconds),
            make_timestamp(0),
            tick_id % 7,
            tick_id % 5 - 2,
        )

    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    for ticks in (
        [make_tick(n, n) for n in range(1, 100)],
        [make_tick(500, 40.5), make_tick(501, None)] * 2,
    ):
        append_source_file(spark, data_dir, PRICE_TICKS, ticks)
        result_df = jobs.stream_rolling_features(spark, str(data_dir), str(out_dir))
    assert_matches_sql(result_df, jobs_sql.TICK_FEATURES_SQL, str(data_dir))
    assert (
        spark.read.parquet(str(max(out_dir.glob("features/write_id=*")))).count() == 20
    )
    assert [
        row.tick_id for row in Table(spark, f"{out_dir}/untimed").read().collect()
    ] == [501]


def test_tick_arriving_weeks_late_uses_full_lookback_window(spark, tmp_path):
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    daily_ticks = [
        (n, n % 2, make_timestamp(86_400 * n), make_timestamp(0), n % 7, n % 5 - 2)
        for n in range(90)
    ]
    for ticks in (
        daily_ticks[:60] + daily_ticks[61:-1],
        [daily_ticks[60], daily_ticks[-1], (99, 7, *daily_ticks[0][2:])],
    ):
        append_source_file(spark, data_dir, PRICE_TICKS, ticks)
        result_df = jobs.stream_rolling_features(spark, str(data_dir), str(out_dir))
    assert_matches_sql(result_df, jobs_sql.TICK_FEATURES_SQL, str(data_dir))


# (source, expressions) pairs, with one SQL expression per column over a sequential id.
TICK_INPUTS = [
    (
        PRICE_TICKS,
        ["id", "id % 3", *["timestamp_seconds(600 * id)"] * 2, "id % 7", "id % 5"],
    )
]
PANEL_AND_LABEL_INPUTS = [
    (
        PANEL_TRAIN,
        ["id", *["NULL"] * 4, "id % 3", *["NULL"] * 4, "id % 7", "NULL", "NULL"],
    ),
    (LATE_LABELS, ["id", "id", "timestamp_seconds(0)", "id % 8"]),
]


@pytest.mark.parametrize(
    ("job", "sql", "feeds"),
    [
        (jobs.stream_rolling_features, jobs_sql.TICK_FEATURES_SQL, TICK_INPUTS),
        (jobs.stream_r2_monitor, jobs_sql.OUTCOME_SCORES_SQL, PANEL_AND_LABEL_INPUTS),
    ],
    ids=["series", "accuracy"],
)
def test_small_batch_reads_stay_bounded_as_history_grows(
    spark, tmp_path, job, sql, feeds
):
    def run_batch_and_count_reads(keys_df):
        for source, exprs in feeds:
            cast_exprs = [
                f"CAST({expr} AS {dtype}) AS {name}"
                for expr, (name, dtype) in zip(exprs, source.types.items())
            ]
            keys_df.selectExpr(*cast_exprs).write.mode("append").parquet(
                f"{data_dir}/{source.name}.parquet"
            )
        with track_rows_read(spark) as rows_read:
            results.append(job(spark, data_dir, f"{tmp_path}/out"))
        return sum(rows_read)

    data_dir = f"{tmp_path}/data"
    results = []
    small_batch_reads = []
    # Seed the output so that all later rows are upserts, which are scanned twice on read.
    run_batch_and_count_reads(spark.range(-3, 0))
    for start, end in pairwise([0, 2 * KEYS_PER_BUCKET, 16 * KEYS_PER_BUCKET]):
        keys_df, small_batch_filter = (
            spark.range(start, end, 1, 1),
            f"id = {end - 50} OR id >= {end - 5}",
        )
        run_batch_and_count_reads(keys_df.where(f"NOT ({small_batch_filter})"))
        small_batch_reads.append(
            run_batch_and_count_reads(keys_df.where(small_batch_filter))
        )
    assert small_batch_reads[1] < 1.5 * small_batch_reads[0]
    assert_matches_sql(results[-1], sql, data_dir)


def test_merge_ignores_stale_upserts_and_deletes(spark, tmp_path):
    def make_change(change_id, change_type, seconds, row_id):
        metadata = {
            "change_id": change_id,
            "change_type": change_type,
            "changed_at": make_timestamp(seconds),
        }
        return metadata | {"row_id": row_id, "price": float(change_id)}

    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    append_source_file(
        spark,
        data_dir,
        PANEL_TRAIN,
        [{"row_id": row_id, "price": 0.0} for row_id in (1, 2, 3, 4, 4)],
    )
    initial_changes = [
        make_change(1, "delete", 9, 1),
        make_change(2, "upsert", 9, 2),
        make_change(3, "delete", 9, 3),
    ]
    late_changes = [
        make_change(5, "upsert", 1, 1),
        make_change(6, "delete", 1, 2),
        make_change(7, "upsert", 9, 3),
    ]
    for changes in (
        initial_changes,
        [*late_changes, make_change(8, "upsert", 0, 5), initial_changes[1]],
    ):
        append_source_file(
            spark, data_dir, PANEL_CHANGES, [*changes, make_change(4, "UPSERT", 99, 4)]
        )
        jobs.stream_merge_changes(spark, str(data_dir), str(out_dir))
    delete_last_checkpoint_commit(out_dir)
    result_df = jobs.stream_merge_changes(spark, str(data_dir), str(out_dir))
    assert_same_rows(
        result_df.select("row_id", "price", "last_change_id").collect(),
        [(2, 2.0, 2), (3, 7.0, 7), (4, 0.0, None), (5, 8.0, 8)],
    )
    assert [
        row.change_id for row in Table(spark, f"{out_dir}/quarantine").read().collect()
    ] == [4]


def test_each_row_is_scored_once_then_used_for_training(
    spark, small_data, tmp_path, monkeypatch
):
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    rows = stored_rows(small_data, PANEL_TRAIN)
    append_source_file(spark, data_dir, PANEL_TRAIN, rows[: len(rows) - 300])
    jobs.stream_model_updates(spark, str(data_dir), str(out_dir))

    # Simulate a crash after the second batch commits its predictions and one of its three networks.
    append_source_file(spark, data_dir, PANEL_TRAIN, rows[-400:])
    original_add = CommitLog.add
    allowed_commits = iter([True, True])
    with monkeypatch.context() as patch:
        patch.setattr(
            CommitLog,
            "add",
            lambda *args: next(allowed_commits, False) and original_add(*args),
        )
        jobs.stream_model_updates(spark, str(data_dir), str(out_dir))
    delete_last_checkpoint_commit(out_dir)
    scored_rows = jobs.stream_model_updates(
        spark, str(data_dir), str(out_dir)
    ).collect()

    labelled_rows = [
        row for row in rows if finite_or_none(row["target_value"]) is not None
    ]
    expected_ids = {
        row["row_id"] for row in labelled_rows if row["horizon"] is not None
    }
    assert sorted(row.row_id for row in scored_rows) == sorted(expected_ids)
    assert len(list(out_dir.glob("models/*/*.json.gz"))) == 6
    untrained_r2, trained_r2 = (
        r_squared(
            *zip(
                *[
                    (row.target_value, row.prediction)
                    for row in scored_rows
                    if predicate(row)
                ]
            )
        )
        for predicate in (
            lambda row: row.rows_learned == 0,
            lambda row: row.rows_learned > 500,
        )
    )
    assert untrained_r2 < 0.2 and trained_r2 > 0.45
