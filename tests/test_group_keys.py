"""Test hashing of string group keys to reduce shuffle size. All rows are synthetic."""

import pytest

from panelcast import Feature, add_features
from panelcast.operators import group_keys
from panelcast.plans import features, features_sql
from panelcast.settings import CHUNK_ROWS
from panelcast.sources.catalog import PANEL_TRAIN
from tests.building import (
    INF,
    MESSY_SCHEMA,
    NAN,
    make_date,
    append_source_file,
    make_df,
    make_messy_rows,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.measuring import counting

JOBS = {
    features.chained_features: features_sql.VOLUME_GAIN_RANKS_SQL,
    features.cross_section_features_by_level: features_sql.PEER_LEVELS_SQL,
}
DIFF_RANK_FEATURES = [
    Feature("differencing", "x", 1, ["g"]),
    Feature("grouped_rank", "x_diff_1", by=["g"]),
]


def make_skewed_row(n):
    """Build row ``n`` of a panel with about half its rows in one sector and nulls in all non-key columns."""
    return {
        "row_id": n,
        "series_id": n % 12 if n % 89 else None,
        "horizon": 1 if n % 83 else None,
        "obs_date": make_date(n // 200) if n % 79 else None,
        "market": ["north", "north", "north", "big"][n % 4] if n % 37 else None,
        "sector": [*["big"] * 6, "Big", "big ", "", "é", None][n % 11],
        "ret": float(n**2 % 17) if n % 23 else [None, NAN, INF][n % 3],
        "volume": n**2 % 101 if n % 71 else None,
    }


@pytest.mark.parametrize("job", JOBS)
def test_long_group_keys_do_not_increase_shuffle_size(
    spark, medium_data, tmp_path, job
):
    panel_df = PANEL_TRAIN.read(spark, medium_data)
    shuffle_bytes = []
    for length in (8, 128):
        rekeyed_df = panel_df.selectExpr(
            "* EXCEPT (sector)", f"left(sha2(sector, 512), {length}) sector"
        )
        rekeyed_df.write.parquet(f"{tmp_path}/{length}/panel_train.parquet")
        with counting(spark, "shuffleWriteBytes") as bytes_per_stage:
            job(spark, f"{tmp_path}/{length}").write.format("noop").mode(
                "append"
            ).save()
        shuffle_bytes.append(sum(bytes_per_stage))
    assert shuffle_bytes[1] < 1.1 * shuffle_bytes[0]


@pytest.mark.parametrize(
    ("count", "chunk_rows"), [(600, 1_000_000), (600, 12), (0, 12)]
)
@pytest.mark.parametrize("job", JOBS)
def test_handles_nulls_duplicates_skew_and_empty_tables(
    spark, set_limit, tmp_path, job, count, chunk_rows
):
    set_limit(CHUNK_ROWS, chunk_rows)
    rows = [make_skewed_row(n) for n in range(count)]
    append_source_file(spark, tmp_path, PANEL_TRAIN, rows + rows[::9])
    assert_matches_sql(job(spark, str(tmp_path)), JOBS[job], str(tmp_path))


def test_hash_collisions_do_not_merge_groups(spark, monkeypatch):
    monkeypatch.setattr(group_keys, "_hashed", lambda column: f"length({column})")
    df = make_df(spark, MESSY_SCHEMA, make_messy_rows(200))
    actual = features.select_features(df, DIFF_RANK_FEATURES, "t", "id")
    expected = add_features(df, DIFF_RANK_FEATURES, "t", "id").select(*actual.columns)
    assert_same_rows(actual.collect(), expected.collect())


def test_hashes_only_default_collation_string_keys_and_returns_row_count(spark):
    df = make_df(spark, MESSY_SCHEMA, make_messy_rows(200))
    df = df.selectExpr(
        "level", "g", "g AS `a.b`", "g COLLATE UTF8_LCASE loose", "g AS note"
    )
    hashed_df, row_count = group_keys.hash_string_keys(
        df, ["level", "g", "a.b", "loose"]
    )
    assert [name for name, dtype in hashed_df.dtypes if dtype == "bigint"] == [
        "level",
        "g",
        "a.b",
    ]
    assert row_count == df.count()


def test_group_key_used_for_ordering_is_not_hashed(spark):
    df = make_df(spark, MESSY_SCHEMA, make_messy_rows(200))
    requested_features = [
        Feature("differencing", "x"),
        Feature("grouped_rank", "x", by=["g"]),
    ]
    actual = features.select_features(df, requested_features, "g", "id")
    expected = add_features(df, requested_features, "g", "id").select(*actual.columns)
    assert_same_rows(actual.collect(), expected.collect())
