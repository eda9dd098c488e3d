"""Tests for model training jobs: row coverage, prediction accuracy and checkpoint recovery."""

import datetime
import itertools
import math
from collections import Counter
from statistics import pvariance

import numpy as np
import pytest

from panelcast import Table
from panelcast.models.store import ModelStore
from panelcast.plans import training
from panelcast.sources.catalog import (
    LATE_LABELS,
    PANEL_TEST,
    PANEL_TRAIN,
)
from tests.brute_force import finite_or_none, grouped, r_squared
from tests.building import NAN, append_source_file, make_timestamp, stored_rows
from tests.comparing import assert_same_rows

HOLDOUT_START = datetime.date(2024, 5, 1)


def group_labelled_rows_by_horizon(data_dir, source=PANEL_TRAIN):
    rows = [
        row
        for row in stored_rows(data_dir, source)
        if finite_or_none(row["target_value"]) is not None
    ]
    return {
        horizon: group
        for (horizon,), group in grouped(rows, [source.roles.horizon]).items()
    }


def held_out(rows):
    return [row for row in rows if row["obs_date"] and row["obs_date"] >= HOLDOUT_START]


def by(df, *columns):
    return grouped(df.toArrow().to_pylist(), columns)


def compute_r_squared(rows):
    return r_squared(
        [row["target_value"] for row in rows], [row["prediction"] for row in rows]
    )


def fail_on_nth_call(monkeypatch, target, method_name, n):
    """Patch a method to raise KeyboardInterrupt on its nth call, simulating an interrupted job."""
    original, calls = getattr(target, method_name), []

    def wrapper(*args, **kwargs):
        calls.append(None)
        if len(calls) == n:
            raise KeyboardInterrupt
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, wrapper)
    return calls


@pytest.mark.usefixtures("side_by_side")
def test_restart_trains_only_unsaved_horizons(spark, small_data, tmp_path, monkeypatch):
    save_calls = fail_on_nth_call(monkeypatch, ModelStore, "save", 2)
    with pytest.raises(KeyboardInterrupt):
        training.train_per_horizon(spark, small_data, str(tmp_path))
    (tmp_path / "models" / "horizon=20").mkdir()
    (tmp_path / "models" / "horizon=20" / "_draft-1").write_text("half written")
    result = training.train_per_horizon(spark, small_data, str(tmp_path)).collect()
    rows_by_horizon = group_labelled_rows_by_horizon(small_data)
    assert len(save_calls) == 4 and len(result) == 3
    for row in result:
        targets = [
            train_row["target_value"] for train_row in rows_by_horizon[row.horizon]
        ]
        assert row.train_rows == len(targets)
        assert row.target_variance == pytest.approx(pvariance(targets))
        assert 0 < row.train_mse < row.target_variance / 2
    with pytest.raises(ValueError, match="unknown model"):
        training.train_per_horizon(spark, small_data, model="forest")

    scoring_dir = tmp_path / "without training rows"
    test_rows = [
        {"row_id": key, "horizon": horizon} for key, horizon in enumerate([5, 60, None])
    ]
    append_source_file(spark, scoring_dir, PANEL_TEST, test_rows)
    assert (
        training.score_with_saved_models(spark, str(scoring_dir), str(tmp_path)).count()
        == 1
    )
    assert Table(spark, f"{tmp_path}/unscored").read().count() == 2


def test_resumed_network_training_matches_uninterrupted_run(
    spark, small_data, tmp_path, monkeypatch
):
    uninterrupted = training.recurrent_training_resume(spark, small_data).collect()
    save_calls = fail_on_nth_call(monkeypatch, ModelStore, "save", 11)
    with pytest.raises(KeyboardInterrupt):
        training.recurrent_training_resume(spark, small_data, str(tmp_path))
    resumed = training.recurrent_training_resume(
        spark, small_data, str(tmp_path)
    ).collect()
    assert_same_rows(resumed, uninterrupted)
    assert len(save_calls) == len(resumed) + 1 == 31
    losses = {(row.horizon, row.epoch): row.train_mse for row in resumed}
    assert all(losses[horizon, 10] < losses[horizon, 1] for horizon in (1, 5, 20))


@pytest.mark.usefixtures("side_by_side")
def test_only_horizons_with_late_labels_are_retrained(spark, tmp_path):
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    targets = [(1, 1.0), (1, 1.0), (5, 2.0), (5, None), (20, None)]
    rows = [
        {"row_id": n, "horizon": h, "target_value": y}
        for n, (h, y) in enumerate(targets)
    ]
    append_source_file(spark, data_dir, PANEL_TRAIN, rows + rows[:1])
    append_source_file(
        spark,
        data_dir,
        PANEL_TEST,
        [{"row_id": h, "horizon": h} for h in (1, 5, 5, 20, 60)],
    )
    labels = [
        (1, 3, make_timestamp(1), 4.0),
        (2, 3, make_timestamp(0), 9.0),
        (3, 0, make_timestamp(0), NAN),
    ]
    append_source_file(
        spark,
        data_dir,
        LATE_LABELS,
        [*labels, (4, 4, make_timestamp(0), 7.0), (5, 99, make_timestamp(0), 1.0)],
    )
    for _ in range(2):
        result = training.retrain_on_late_labels(
            spark, str(data_dir), str(out_dir)
        ).collect()
        assert_same_rows(
            result, [(1, 1, 2, 0, 1.0), (5, 5, 2, 1, 3.0), (20, 20, 1, 1, 7.0)]
        )
        model_counts = Counter(
            path.parent.name for path in out_dir.glob("models/*/*.json.gz")
        )
        assert model_counts == {"horizon=1": 1, "horizon=5": 2, "horizon=20": 1}
