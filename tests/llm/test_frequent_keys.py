"""Skew tests for prefix-sum operators, where one hot key accounts for a third of the rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelcast.llm import chat_format, mixing, prefix_sums, sharding
from tests.llm.corpus import create_jvm_dataframe, uses_python_worker

NUM_ROWS = 6_000


def shard(rows):
    return sharding.assign_shards(rows.select("doc_id"), sharding.build_uniform_tree(5))


def mix(rows):
    weights_df = create_jvm_dataframe(
        rows.sparkSession, [("a", 3.0), (None, 2.0)], "source string, weight double"
    )
    return mixing.plan_mix(
        rows.select("doc_id", "source", "words"), weights_df, F.col("words"), 1.3
    )


def format_turns(rows):
    # Build one synthetic conversation, using the skewed key as the turn number.
    turns_df = rows.selectExpr(
        "1 AS conv_id",
        "doc_id AS turn",
        "IF(source IS NULL, 'user', 'assistant') AS role",
        "repeat('ok ', words) AS text",
    )
    windows_df = chat_format.format_conversations(turns_df, budget=200, history=40)
    return windows_df.withColumn("loss_spans", F.to_json("loss_spans"))


@pytest.mark.parametrize(
    ("module", "operator"),
    [(sharding, shard), (mixing, mix), (chat_format, format_turns)],
)
def test_splits_hot_and_null_keys_without_changing_results(
    spark, monkeypatch, module, operator
):
    rows = spark.range(NUM_ROWS).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS doc_id",
        "IF(id % 10 > 0, 'a', NULL) AS source",
        "CAST(IF(id % 7 = 0, id % 5, 2) AS INT) AS words",
    )
    max_range_sizes = []

    def prefix_sum_spy(ranged_df, *args):
        max_range_sizes.append(
            ranged_df.groupBy("group", "range").count().agg(F.max("count")).first()[0]
        )
        return prefix_sums.with_amount_before(ranged_df, *args)

    monkeypatch.setattr(module, "with_amount_before", prefix_sum_spy)
    balanced_df = operator(rows)
    monkeypatch.setattr(
        module, "split_crowded_ranges", lambda ranged_df, *order_cols: ranged_df
    )
    assert Counter(balanced_df.collect()) == Counter(operator(rows).collect())
    assert max_range_sizes[0] < NUM_ROWS / 8 and max_range_sizes[1] > NUM_ROWS / 4
    assert not uses_python_worker(balanced_df)
