"""Tests for operator shuffle volume and task counts. All test data is synthetic."""

import pytest
from pyspark.sql import functions as F

from panelcast import settings
from panelcast.operators import peers, validation
from panelcast.operators.features import Feature, add_features
from panelcast.plans import feeds
from tests.building import MESSY_SCHEMA, SIGNAL_ROLES, make_df, make_messy_rows
from tests.comparing import assert_same_rows
from tests.measuring import counting


def create_panel_df(spark, num_rows):
    feature_exprs = [
        f"rand({100 * seed}) AS {name}"
        for seed, name in enumerate(SIGNAL_ROLES.features)
    ]
    key_exprs = ["id", "id DIV 50 AS t", "string(id % 5) AS g", "id % 2 AS lead"]
    return spark.range(0, num_rows, 1, 4).selectExpr(
        *key_exprs, *feature_exprs, "0D AS y"
    )


def count_shuffles(df, capsys):
    df.explain()
    return capsys.readouterr().out.count("- Exchange ")


@pytest.mark.parametrize(("length", "lag"), [(1, 0), (3, -2), (40, -35)])
def test_cross_section_features_reuse_global_window_partitioning(
    spark, set_limit, capsys, length, lag
):
    rows = [
        row | {"t": row["id"] % 61 or None} for row in make_messy_rows(1000, copies=10)
    ]
    df = make_df(spark, MESSY_SCHEMA, rows).localCheckpoint()
    window_features = [
        Feature("rolling_max", "id", length),
        Feature("differencing", "x", lag, alias="step"),
    ]
    grouped_features = [
        Feature("grouped_rank", "step", by=["g"]),
        Feature("grouped_zscore", "x"),
    ]
    expected = add_features(
        add_features(df, window_features, "t", "id"), grouped_features, "t", "id"
    ).collect()
    set_limit(settings.CHUNK_ROWS, 30)
    result_df = add_features(df, window_features + grouped_features, "t", "id")
    assert (
        count_shuffles(result_df, capsys) == 1 and result_df.rdd.getNumPartitions() > 5
    )
    assert_same_rows(result_df.collect(), expected)


def test_combine_deliveries_shuffles_full_rows_once(spark, medium_data):
    with counting(spark, "shuffleWriteBytes") as baseline_bytes:
        feeds.PANEL_TRAIN.read(spark, medium_data).distinct().collect()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set(
        settings.TASK_VALUES.key, str(2**18 // spark.sparkContext.defaultParallelism)
    )
    try:
        with counting(spark, "shuffleWriteBytes") as shuffle_bytes:
            feeds._combine_deliveries(spark, medium_data)[0].collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset(settings.TASK_VALUES.key)
    assert sum(size > sum(baseline_bytes) / 2 for size in shuffle_bytes) == 1


def test_grouped_feature_partition_count_scales_with_input_size(spark, set_limit):
    set_limit(settings.TASK_VALUES, 9000)
    cores = spark.sparkContext.defaultParallelism
    features = [
        Feature("grouped_zscore", "a", by=by, alias=f"in_{len(by)}")
        for by in ([], ["g"])
    ]
    for tasks_per_core in (2, 4):
        result_df = add_features(
            create_panel_df(spark, 1000 * cores * tasks_per_core), features, "t", "id"
        )
        assert result_df.rdd.getNumPartitions() == cores * tasks_per_core


def test_correlated_peer_mean_shuffles_less_than_one_lookback_window_per_row(spark):
    df = spark.range(40_000).selectExpr(
        "id % 500 AS series",
        "date_from_unix_date(int(id DIV 500) - 40) AS date",
        "rand(1) AS x",
    )
    with counting(spark, "shuffleWriteBytes") as shuffle_bytes:
        result = peers.add_correlated_peer_mean(
            df, "x", ["series"], [], "date", 28
        ).toArrow()
    assert result["x_peer_count"].to_pylist() == [499] * 40_000
    assert sum(shuffle_bytes) < 28 * 8 * 40_000


def test_nested_groupings_share_one_shuffle_in_any_order(spark, capsys):
    df = create_panel_df(spark, 3000)
    groupings = (["g", "lead"], ["g"], [])
    features = [
        Feature("grouped_rank", "a", by=by, alias=f"in_{len(by)}") for by in groupings
    ]
    result_df = add_features(df, features, "t", "id")
    assert count_shuffles(result_df, capsys) == 1
    coarsest_first_df = add_features(df, features[::-1], "t", "id").select(
        *result_df.columns
    )
    assert_same_rows(result_df.collect(), coarsest_first_df.collect())


def test_validation_distributes_keys_and_aggregates_skewed_key(spark, set_limit):
    cores = spark.sparkContext.defaultParallelism
    test_df = create_panel_df(spark, 1000 * cores)
    train_df = test_df.union(
        create_panel_df(spark, 1).crossJoin(spark.range(5000).select())
    )
    expected = validation.find_violations(train_df, test_df, SIGNAL_ROLES).collect()
    set_limit(settings.TASK_VALUES, 5000)
    with counting(spark, "numCompleteTasks") as task_counts:
        actual = validation.find_violations(train_df, test_df, SIGNAL_ROLES).collect()
    assert (
        max(task_counts) >= 4 * cores and ("train", "repeated_key", 0, 5000) in actual
    )
    assert_same_rows(actual, expected)


def test_grouped_rank_partition_size_is_bounded(spark, set_limit):
    set_limit(settings.TASK_VALUES, 9000)
    df = create_panel_df(spark, 5000 * spark.sparkContext.defaultParallelism)
    ranked_df = add_features(df, [Feature("grouped_rank", "a", by=["g"])], "t", "id")
    result_pdf = ranked_df.selectExpr(
        "a_rank", "spark_partition_id() AS task"
    ).toPandas()
    assert (
        result_pdf.task.value_counts().max() < 1600 and result_pdf.a_rank.mean() == 5.5
    )


def test_large_cross_sections_get_separate_partitions(spark, set_limit, capsys):
    cores = spark.sparkContext.defaultParallelism
    df = create_panel_df(spark, 4000 * cores)
    df = df.withColumn("t", F.expr(f"IF(id % 11 = 0, t, nullif(id % {3 * cores}, 0))"))
    features = [
        Feature("grouped_rank", "a", by=by, alias=f"in_{len(by)}") for by in ([], ["g"])
    ]
    expected = add_features(df, features, "t", "id").collect()
    set_limit(settings.TASK_VALUES, 9000)
    result_df = add_features(df, features, "t", "id")
    assert count_shuffles(result_df, capsys) == 1
    result_pdf = result_df.selectExpr(
        "t", "in_0", "in_1", "spark_partition_id() AS task"
    ).toPandas()
    assert result_pdf[result_pdf.t < 3 * cores].groupby("task").t.nunique().max() == 1
    assert_same_rows(result_df.collect(), expected)
