"""Tests for tables, commit logs, scratch data and source schema validation."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from panelcast import Table
from panelcast.sources import table as table_module
from panelcast.sources.catalog import PANEL_TEST
from panelcast.sources.files import CommitLog
from panelcast.sources.scratch import materialize, scratch_scope, get_checkpoint_folder
from tests.building import make_df

SCHEMA = "id bigint, name string"


def read_sorted_rows(table):
    return sorted(map(tuple, table.read().collect()), key=lambda row: row[0])


def test_replace_is_atomic_and_retains_old_files(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    assert not table.exists()
    snapshot_df = table.replace(make_df(spark, SCHEMA, [(1, "old")])).read()
    table.replace(make_df(spark, SCHEMA, [(2, "new")]))
    assert read_sorted_rows(table) == [(2, "new")]
    assert snapshot_df.collect() == [(1, "old")]
    assert len(table.unused_folders()) == 1


def test_write_interrupted_before_commit_leaves_table_unchanged(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path), ["id"]).replace(
        make_df(spark, SCHEMA, [(1, "old")])
    )

    def interrupt_commit(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(CommitLog, "add", interrupt_commit)
        table.upsert(make_df(spark, SCHEMA, [(1, "lost"), (3, "lost")]))
    assert read_sorted_rows(table) == [(1, "old")]
    assert read_sorted_rows(table.upsert(make_df(spark, SCHEMA, [(2, "new")]))) == [
        (1, "old"),
        (2, "new"),
    ]


def test_latest_upsert_wins_and_auto_compaction_skips_large_folder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_FOLDERS", 3)
    table = Table(spark, str(tmp_path), ["id"])
    change_schema = f"{SCHEMA}, _deleted boolean"
    table.upsert(
        spark.range(20_000).selectExpr("id", "string(id) AS name", "id = 0 AS _deleted")
    )
    base_files = set(table.read().inputFiles())
    table.upsert(make_df(spark, change_schema, [(1, None, True), (3, "c", False)]))
    table.upsert(make_df(spark, change_schema, [(1, "back", False), (3, None, True)]))
    assert read_sorted_rows(table)[:3] == [(1, "back"), (2, "2"), (4, "4")]
    table.upsert(make_df(spark, "name string, id bigint", [(None, 2)]))
    assert read_sorted_rows(Table(spark, str(tmp_path)))[:3] == [
        (1, "back"),
        (2, None),
        (4, "4"),
    ]
    assert (
        base_files < set(table.read().inputFiles()) and len(table.unused_folders()) == 3
    )
    assert read_sorted_rows(table.compact())[:3] == [(1, "back"), (2, None), (4, "4")]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1


def test_appends_are_compacted_to_stay_within_max_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_FOLDERS", 2)
    table = Table(spark, str(tmp_path))
    for batch_id in range(5):
        table.append(make_df(spark, SCHEMA, [(batch_id, "a")]), batch_id)
    assert read_sorted_rows(table) == [
        (batch_id, "a") for batch_id in range(5)
    ] and table.has_batch(4)
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2


def test_append_is_idempotent_for_replayed_batch(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for batch_id, rows in [
        (0, []),
        (1, [(1, "a"), (None, "b")]),
        (1, [(1, "a")]),
        (2, [(1, "c")]),
    ]:
        table.append(make_df(spark, SCHEMA, rows), batch_id, partition_by=["id"])
        assert table.read().dtypes == [("id", "bigint"), ("name", "string")]
    assert sorted(row.name for row in table.read().collect()) == ["a", "b", "c"]
    assert len(list(tmp_path.glob("*/id=1"))) == 2


def test_commit_log_rejects_duplicate_version(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path), "txt")
    assert commit_log.latest() is None
    for version in range(1, 12):
        commit_log.add(str(version).encode())
        assert (len(commit_log), commit_log.latest()) == (
            version,
            str(version).encode(),
        )
    with pytest.raises(FileExistsError):
        commit_log.add(b"late", number=11)
    assert commit_log.latest() == b"11"


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        inner_file = get_first_input_file(materialize(spark.range(3)))
        assert (
            inner_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and inner_file.exists()
        )
    assert outer_file.exists() and not inner_file.exists()


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_source_rejects_missing_and_non_numeric_columns(spark, tmp_path):
    empty_df = make_df(spark, PANEL_TEST.schema, [])
    empty_df.drop("rating").write.parquet(f"{tmp_path}/absent/panel_test.parquet")
    empty_df.withColumn("ret", empty_df.market).write.parquet(
        f"{tmp_path}/text/panel_test.parquet"
    )
    with pytest.raises(ValueError, match=r"unknown columns: \['rating'\]"):
        PANEL_TEST.read(spark, f"{tmp_path}/absent")
    with pytest.raises(ValueError, match=r"not numeric: \['ret'\]"):
        PANEL_TEST.read(spark, f"{tmp_path}/text")
