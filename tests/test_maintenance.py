"""Tests for table maintenance jobs: quarantined records, incremental writes and idempotency."""

import datetime

import pytest

from panelcast import Feature, Table, add_features, settings
from panelcast.operators.incremental import (
    compute_incremental_features,
    refresh_features,
)
from panelcast.plans import maintenance, maintenance_sql
from panelcast.sources.catalog import (
    LATE_LABELS,
    PANEL_CHANGES,
    PANEL_TRAIN,
    PRICE_TICKS,
)
from panelcast.sources.scratch import materialize
from panelcast.sources.table import DELETED_COL
from tests import brute_force
from tests.building import (
    INF,
    MESSY_SCHEMA,
    NAN,
    make_date,
    append_source_file,
    make_df,
    make_timestamp,
    make_messy_rows,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.measuring import track_rows_read


def read_latest_write(spark, table_dir):
    return spark.read.parquet(str(max(table_dir.glob("write_id=*"))))


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (maintenance.merge_panel_changes, maintenance_sql.MERGED_PANEL_SQL),
        (
            maintenance.append_features_with_history,
            maintenance_sql.INCREMENTAL_FEATURES_SQL,
        ),
    ],
    ids=["merge", "append"],
)
def test_job_is_idempotent(spark, small_data, tmp_path, job, sql):
    job(spark, small_data, str(tmp_path))
    assert_matches_sql(job(spark, small_data, str(tmp_path)), sql, small_data)


def test_applies_latest_valid_label_and_quarantines_invalid_labels(spark, tmp_path):
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    targets = enumerate([1.0, 2.0, NAN, None])
    append_source_file(
        spark,
        data_dir,
        PANEL_TRAIN,
        [{"row_id": key, "target_value": y} for key, y in targets],
    )
    labels = [
        (1, 0, 5, 10.0),
        (2, 0, 5, 11.0),
        (3, 0, 1, 12.0),
        (4, 0, 9, INF),
        (5, 77, 0, 1.0),
    ]
    append_source_file(
        spark,
        data_dir,
        LATE_LABELS,
        [(n, key, make_timestamp(t), y) for n, key, t, y in labels * 2],
    )
    for rewritten_count in (1, 0):
        result = maintenance.attach_late_labels(
            spark, str(data_dir), str(out_dir)
        ).drop("horizon")
        expected = [
            (0, 11.0, "late"),
            (1, 2.0, "original"),
            (2, None, "none"),
            (3, None, "none"),
        ]
        assert_same_rows(result.collect(), expected)
        assert read_latest_write(spark, out_dir / "panel").count() == rewritten_count
    invalid_df = (
        Table(spark, f"{out_dir}/unusable_labels").read().select("label_id", "problem")
    )
    assert_same_rows(invalid_df.collect(), [(4, "no_value"), (5, "unknown_row")])


def test_refresh_rewrites_only_rows_affected_by_moves_and_deletes(spark, tmp_path):
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    rows = [
        {
            "row_id": 100 * fund + n,
            "series_id": fund,
            "obs_date": make_date(n),
            "horizon": 1,
        }
        | {
            "market": "m",
            "sector": str(fund // 3),
            "ret": float((7 * n + fund**2) % 11),
        }
        for fund in range(9)
        for n in range(30)
    ]
    moved_row = rows[5] | {
        "obs_date": make_date(20),
        "sector": "1",
        "change_type": "upsert",
    }
    changes = [
        moved_row,
        {"row_id": 110, "change_type": "delete"},
        {"row_id": 1, "change_type": "x"},
    ]
    append_source_file(spark, data_dir, PANEL_TRAIN, rows)
    change_events = [
        change | {"change_id": n, "changed_at": make_timestamp(n)}
        for n, change in enumerate(changes)
    ]
    append_source_file(spark, data_dir, PANEL_CHANGES, change_events)
    for _ in range(2):
        result = maintenance.refresh_features_after_changes(
            spark, str(data_dir), str(out_dir)
        )
        assert_matches_sql(
            result, maintenance_sql.REFRESHED_FEATURES_SQL, str(data_dir)
        )
        rewritten_ids = [
            row.row_id
            for row in read_latest_write(spark, out_dir / "features").collect()
        ]
        assert len(rewritten_ids) < 25 and max(rewritten_ids) < 600


def test_refresh_scans_stored_and_affected_rows_twice_each(spark, set_limit):
    """Expect one scan each for pre-change rows, their groups, a narrow sample and the refresh."""
    set_limit(settings.TASK_VALUES, 2**17 // spark.sparkContext.defaultParallelism)
    features = [
        Feature("rolling_mean", "x", 3, ["series"]),
        Feature("grouped_zscore", "x"),
    ]
    panel_df = spark.range(40_000).selectExpr(
        "id", "id % 50 AS series", "id DIV 50 AS t", "sin(id) x"
    )
    stored_df = materialize(add_features(panel_df, features, "t", "id"))
    changes_df = materialize(
        panel_df.where("t = 7").selectExpr("*", f"id % 2 = 0 AS {DELETED_COL}")
    )
    with track_rows_read(spark) as rows_read:
        refresh_features(stored_df, changes_df, features, "t", "id").collect()
    assert sum(rows_read) // 40_000 == 4


@pytest.mark.parametrize(
    ("stored_rows", "changed_rows", "broadcast_bytes"),
    [(120, 40, 2**20), (120, 40, 0), (120, 0, 2**20), (0, 40, 2**20), (0, 0, 2**20)],
)
def test_refresh_handles_nulls_duplicates_and_empty_tables(
    spark, set_limit, tmp_path, stored_rows, changed_rows, broadcast_bytes
):
    set_limit(settings.BROADCAST_BYTES, broadcast_bytes)

    def make_row(n):
        return {
            "series_id": n % 4 or None,
            "horizon": 1 if n % 31 else None,
            "obs_date": make_date(n // 12) if n % 17 else None,
            "market": "m" if n % 19 else None,
            "sector": ["a", "a", "A", "", None][n % 5],
            "ret": float(n**2 % 13) if n % 23 else [None, NAN, INF][n % 3],
        }

    changes = [
        make_row(5 * n + 1)
        | {"row_id": 7 * n % 140, "change_id": n, "changed_at": make_timestamp(n % 3)}
        | {"change_type": "upsert" if n % 3 else "delete"}
        for n in range(changed_rows)
    ]
    rows = [make_row(n) | {"row_id": n} for n in range(stored_rows)]
    append_source_file(spark, tmp_path, PANEL_TRAIN, rows + rows[::7])
    append_source_file(spark, tmp_path, PANEL_CHANGES, changes + changes[::4])
    result = maintenance.refresh_features_after_changes(spark, str(tmp_path))
    assert_matches_sql(result, maintenance_sql.REFRESHED_FEATURES_SQL, str(tmp_path))


def test_incremental_features_update_forward_and_backward_windows(spark):
    lead = Feature("differencing", "x", -2, ["g"])
    features = [lead, Feature("rolling_max", lead.name, 3, ["g"])]
    rows = list({row["id"]: row for row in make_messy_rows(400)}.values())
    history, incoming = rows[12:], rows[:15]
    updates_df = compute_incremental_features(
        *(make_df(spark, MESSY_SCHEMA, batch) for batch in (history, incoming)),
        features,
        "t",
        "id",
    )
    feature_col = features[-1].name
    history_features = brute_force.with_features(history, features, "t", "id")
    upserted = {
        row["id"]: row[feature_col]
        for row in [*history_features, *updates_df.collect()]
    }
    recomputed = brute_force.with_features(rows, features, "t", "id")
    assert_same_rows(
        upserted.items(), [(row["id"], row[feature_col]) for row in recomputed]
    )


def test_ticks_are_grouped_by_utc_date_regardless_of_session_time_zone(spark, tmp_path):
    midnight = 24 * 3600
    ticks = [
        (1, midnight - 1, 5.0, -2),
        (2, midnight - 1, 6.0, None),
        (3, midnight, 8.0, 3),
    ]
    ticks += [(4, 5 * midnight, NAN, 1), (5, None, 1.0, 1), ticks[0]]
    rows = [
        (n, 1, t and make_timestamp(t), make_timestamp(0), *trade)
        for n, t, *trade in ticks
    ]
    append_source_file(spark, tmp_path, PRICE_TICKS, rows)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        panel_df = maintenance.build_panel_from_ticks(spark, str(tmp_path)).where(
            "horizon = 1"
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    first_day = datetime.date(2024, 7, 1)
    second_day = datetime.date(2024, 7, 2)
    assert_same_rows(
        panel_df.collect(),
        [(1, first_day, 1, 6.0, 2, 2.0), (1, second_day, 1, 8.0, 3, None)],
    )
