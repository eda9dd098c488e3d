"""End-to-end job tests on small synthetic datasets with hand-computed expected results."""

import math
from dataclasses import replace

import pytest

from panelcast import Table
from panelcast.concurrency import map_concurrently
from panelcast.models.store import ModelStore
from panelcast.plans import cleaning, feeds, inputs, profiling
from panelcast.sources.catalog import (
    FACTOR_TEST,
    FACTOR_TRAIN,
    FACTORS,
    LATE_LABELS,
    PANEL_CHANGES,
    PANEL_LINES,
    PANEL_TEST,
    PANEL_TRAIN,
)
from panelcast.streaming import jobs as streams
from tests.building import (
    INF,
    NAN,
    collect_column,
    make_date,
    append_source_file,
    make_timestamp,
)
from tests.comparing import assert_same_rows

# Fifteen zeros and one 16 have mean 1 and stddev 4, so the 16 is capped at 13. The capped values
# have stddev 3.25, so 13 still has a z-score of 3.75 and is flagged as an anomaly.
SPIKE = [0.0] * 15 + [16.0]
CAPPED = [0.0] * 15 + [13.0]
SPIKE_MASK = [0] * 15 + [1]


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that appends (source, rows) batches and runs a job on all data so far."""

    def run_job(job, *batches, **options):
        for source, rows in batches:
            append_source_file(spark, tmp_path / "data", source, rows)
        return job(spark, str(tmp_path / "data"), **options)

    return run_job


def columns_to_rows(**columns):
    """Convert column values to row dicts, repeating scalars in every row."""
    row_count = max(
        len(values) for values in columns.values() if isinstance(values, list | range)
    )
    expanded = (
        v if isinstance(v, list | range) else [v] * row_count for v in columns.values()
    )
    return [
        dict(zip(columns, values, strict=True))
        for values in zip(*expanded, strict=True)
    ]


def test_each_cleaning_step_can_be_disabled(spark, tmp_path):
    spread = [None, 15.0] + [0.0] * 14
    rating = [None] * 4 + [2] * 12
    features = {
        "price": 0.1,
        "ret": SPIKE,
        "volume": 0,
        "spread": spread,
        "rating": rating,
    }
    for source in (PANEL_TRAIN, PANEL_TEST):
        append_source_file(
            spark,
            tmp_path,
            source,
            columns_to_rows(row_id=range(16), market="m", sector="s", **features),
        )
    overrides = {"narrow": False, "log": (), "cap": {}, "fill": (), "mark": ()}

    def detect_applied_steps(disabled):
        steps = replace(
            cleaning.FUND_CLEANING_STEPS,
            **({disabled: overrides[disabled]} if disabled else {}),
        )
        cleaning.clean_train_and_test(
            spark, str(tmp_path), f"{tmp_path}/{disabled}", steps
        )
        applied_steps = []
        for origin in ("train", "test"):
            cleaned = (
                Table(spark, f"{tmp_path}/{disabled}/{origin}")
                .read()
                .toArrow()
                .sort_by("row_id")
            )
            first, *_, last = cleaned.to_pylist()
            step_checks = {
                "narrow": first["price"] != 0.1,
                "log": first.get("volume_log") == 0,
                "cap": last["ret"] == pytest.approx(13),
                "fill": first["spread"] is not None
                and first.get("rating_missing") == 1,
                "mark": last.get("ret_anomaly") == 1,
            }
            applied_steps.append(
                {step for step, applied in step_checks.items() if applied}
            )
        return applied_steps

    for disabled, applied_steps in map_concurrently(
        spark, detect_applied_steps, [None, *overrides]
    ).items():
        assert applied_steps == [set(overrides) - {disabled}] * 2


def test_prepare_model_inputs(spark, run, tmp_path):
    shared = {"market": "m", "sector": "s", "obs_date": make_date(0)}
    train = columns_to_rows(
        row_id=[3, 1, 2],
        spread=[5.0, 1.0, 3.0],
        target_value=[7.0, 6.0, NAN],
        horizon=1,
        **shared,
    )
    test = columns_to_rows(
        row_id=[8, 9], spread=[2.0, 4.0], horizon=[60, 1], rating=3, **shared
    )
    batches = (PANEL_TRAIN, train), (PANEL_TEST, test)
    result = run(inputs.prepare_model_inputs, *batches, out_dir=f"{tmp_path}/out")
    feature_cols = [feature.name for feature in inputs.STANDARD_RECIPE.features]
    assert_same_rows(
        result.select(
            "origin", "row_id", *feature_cols, "target_value", "rating_missing"
        ).collect(),
        [
            ("train", 1, None, None, 1.0, -1.0, 4.0, 6.0, 1),
            ("train", 3, 2.0, 4.0, 3.0, 1.0, 2.0, 7.0, 1),
            ("test", 9, 2.0, 3.0, 2.0, math.sqrt(0.5), 2.0, None, None),
        ],
    )
    assert collect_column(
        Table(spark, f"{tmp_path}/out/test").read(), "rating_missing", "row_id"
    ) == [0]
    assert [path.name for path in tmp_path.glob("out/train/*/horizon=*")] == [
        "horizon=1"
    ]


def test_clean_wide_panel(spark, run, tmp_path):
    rows = columns_to_rows(
        sample_key=list("abcdefghijklmnop"),
        cohort=["x"] * 3 + ["y"] * 12 + [None],
        f01=SPIKE,
        f02=[NAN, 1.0, 3.0] + [0.0, 9.0] * 6 + [None],
        f03=[INF] * 4 + [1.0] * 12,
        **dict.fromkeys(FACTORS[3:], 1.0),
    )
    result = run(
        cleaning.clean_wide_panel, (FACTOR_TRAIN, rows), out_dir=f"{tmp_path}/out"
    )
    actual = result.toArrow().sort_by("sample_key").to_pydict()
    assert actual["f01"] == pytest.approx(CAPPED)
    assert (
        actual["f02"] == [2, 1, 3] + [0, 9] * 6 + [None]
        and actual["f03"] == [0] * 4 + [1] * 12
    )
    assert actual["missing_flags"] == ["f03"] * 4 + [""] * 12
    assert actual["anomaly_flags"] == [""] * 15 + ["f01"]
    [table_dir] = (tmp_path / "out").iterdir()
    stored_df = Table(spark, str(table_dir)).read()
    assert [name for name in stored_df.columns if name.endswith("_missing")] == [
        "f03_missing"
    ]
    assert collect_column(stored_df, "f01_anomaly", "sample_key") == SPIKE_MASK


def test_drift_on_empty_and_small_tables(run):
    empty_result = run(
        profiling.train_test_drift, (FACTOR_TRAIN, []), (FACTOR_TEST, [])
    )
    assert_same_rows(
        empty_result.collect(), [(name, *[None] * 7, False) for name in FACTORS]
    )
    train = columns_to_rows(f01=[1.0, 3.0, 5.0], f02=2.0)
    test = columns_to_rows(f01=[7.0, NAN], f02=[2.0, 4.0])
    result = run(profiling.train_test_drift, (FACTOR_TRAIN, train), (FACTOR_TEST, test))
    assert_same_rows(
        sorted(result.collect())[:3],
        [
            ("f01", 0.0, 0.5, 3.0, 7.0, 2.0, None, 2.0, True),
            ("f02", 0.0, 0.0, 2.0, 3.0, 0.0, math.sqrt(2), None, False),
            ("f03", 1.0, 1.0, None, None, None, None, None, False),
        ],
    )


def test_lookback_sequences(run):
    dates = [make_date(offset) for offset in (9, 0, 1, 2, 3, 3)] + [None]
    returns = [6.0, 1.0, INF, 3.0, 4.0, 5.0, 7.0]
    rows = columns_to_rows(
        row_id=range(7), obs_date=dates, ret=returns, series_id=1, horizon=1, volume=2
    )
    steps = [[ret, 2.0, None] for ret in (1.0, None, 3.0, 4.0, 5.0, 6.0)]
    assert_same_rows(
        run(inputs.lookback_sequences, (PANEL_TRAIN, rows + rows[:2])).collect(),
        [(5, make_date(0), steps[:5], None), (0, make_date(1), steps[1:], None)],
    )


def test_anomaly_alerts(spark, run, tmp_path):
    train = columns_to_rows(row_id=range(3), ret=[1.0, 3.0, 5.0], price=4.0)
    test = columns_to_rows(
        row_id=[1, 2, 3, 3, 4], ret=[9.0, 10.0, -5.0, -5.0, INF], price=99.0
    )
    run(
        streams.stream_anomaly_alerts,
        (PANEL_TRAIN, train),
        (PANEL_TEST, test),
        out_dir=str(tmp_path),
    )
    alerts = Table(spark, f"{tmp_path}/alerts").read().collect()
    assert_same_rows(alerts, [(2, "ret", 10.0, 3.5), (3, "ret", -5.0, -4.0)])


def test_running_statistics(spark, run, tmp_path):
    for values in ([1.0, 3.0], [5.0, NAN]):
        batch = FACTOR_TRAIN, columns_to_rows(f01=values, f02=2.0)
        run(streams.stream_feature_statistics, batch, out_dir=str(tmp_path))
    assert_same_rows(
        sorted(Table(spark, f"{tmp_path}/statistics").read().collect())[:3],
        [
            ("f01", 4, 1, 3.0, -3.0, 9.0, "flag_zero"),
            ("f02", 4, 0, 2.0, 2.0, 2.0, "group_mean"),
            ("f03", 4, 4, None, None, None, "flag_zero"),
        ],
    )


def test_r2_monitor_updates_scores_after_label_revision(spark, run, tmp_path):
    keys = [1, 2, 10**12, 4, 5, -(10**12)]
    job = streams.stream_r2_monitor
    predictions = columns_to_rows(
        row_id=keys,
        horizon=[1, 1, 1, 5, 20, 20],
        consensus=[1.0, 2.0, 4.0, 1.0, 0.1, 0.1],
    )
    labels = [
        (n, keys[n], make_timestamp(5), y)
        for n, y in enumerate([1.0, 2.0, 1e15, 3.0, 0.1, 0.1])
    ]
    run(job, (PANEL_TRAIN, predictions), (LATE_LABELS, labels), out_dir=str(tmp_path))
    revisions = [
        (10, 10**12, make_timestamp(6), 3.0),
        (11, 1, make_timestamp(4), 50.0),
        (12, 2, make_timestamp(7), NAN),
    ]
    run(job, (LATE_LABELS, revisions), out_dir=str(tmp_path))
    assert_same_rows(
        Table(spark, f"{tmp_path}/scores").read().collect(),
        [(1, 3, 1 / 3, 0.5), (5, 1, 4.0, None), (20, 2, 0.0, 1.0)],
    )


@pytest.mark.usefixtures("side_by_side")
def test_feeds_merge_in_order_and_restart_skips_completed_stages(
    spark, run, tmp_path, monkeypatch
):
    def make_line(line_id, key, target):
        return (
            line_id,
            "old.tsv",
            "\t".join([str(key), *[""] * 4, "1", *[""] * 6, str(target)]),
        )

    def make_change(change_id, change_type, key):
        metadata = {
            "change_id": change_id,
            "change_type": change_type,
            "changed_at": make_timestamp(0),
        }
        return metadata | {"row_id": key, "horizon": 5, "target_value": 8.0}

    snapshot = columns_to_rows(
        row_id=[1, 1, 2, 3, 4], horizon=1, target_value=[1.0, 1.0, 2.0, None, 4.0]
    )
    labels = [
        (1, 3, make_timestamp(0), 2.0),
        (2, 2, make_timestamp(0), 9.0),
        (3, 1, make_timestamp(0), NAN),
    ]
    batches = [
        (PANEL_TRAIN, snapshot),
        (
            PANEL_LINES,
            [
                make_line(1, 1, 99),
                make_line(3, 5, 6),
                make_line(2, 5, 99),
                make_line(4, "x", 99),
            ],
        ),
        (
            PANEL_CHANGES,
            [
                make_change(1, "delete", 2),
                make_change(2, "upsert", 4),
                make_change(3, "review", 1),
            ],
        ),
        (LATE_LABELS, labels),
        (PANEL_TEST, columns_to_rows(row_id=[7, 7, 8, 9], horizon=[1, 1, 5, 60])),
    ]
    expected = [(7, 1, 3, 3.0, 3.0), (8, 5, 1, 8.0, 8.0)]
    out_dir = f"{tmp_path}/out"
    assert_same_rows(
        run(feeds.forecast_from_feeds, *batches, out_dir=out_dir).collect(), expected
    )
    stored_df = Table(spark, f"{out_dir}/panel").read().select("row_id", "target_value")
    assert sorted(stored_df.collect()) == [(1, 1.0), (3, 2.0), (4, 8.0), (5, 6.0)]
    for name, keys in {"line": [4], "change": [3], "label": [2, 3]}.items():
        quarantined_df = Table(spark, f"{out_dir}/set_aside/{name}s").read()
        assert collect_column(quarantined_df, f"{name}_id", f"{name}_id") == keys

    monkeypatch.delattr(feeds, "_combine_deliveries")
    monkeypatch.delattr(ModelStore, "save")
    assert_same_rows(
        run(feeds.forecast_from_feeds, out_dir=out_dir).collect(), expected
    )
