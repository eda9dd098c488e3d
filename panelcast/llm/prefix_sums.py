"""Distributed prefix sums within groups of any size.

Each group is split into ordered ranges. A small aggregation computes each range's offset (the total
of all preceding ranges), and a window function then runs over each range independently, so even a
heavily skewed group is summed across many tasks. The rows are shuffled once.

Both steps require non-null ``group``, ``range`` and ``amount`` columns. Wrap a nullable group key
in a struct.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators.chunks import CHUNK_COL, Splitter
from panelcast.operators.ordering import COPY_ID_COL, add_copy_id

RANGES_PER_PARTITION = 4


def hash_range(spark: SparkSession, key_hash: Column) -> Column:
    """Map a 64-bit hash to a range id, using enough leading bits to fill all shuffle partitions."""
    n_ranges = RANGES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return F.shiftright(key_hash, 64 - (n_ranges - 1).bit_length())


def split_crowded_ranges(df: DataFrame, *order_by: str) -> DataFrame:
    """Split ranges that are too large for one task into subranges along ``order_by``.

    Oversized ranges are caused by hot keys. They are detected from a narrow sample, which only
    affects load balancing. Rows that tie on the sort key are materialized with a copy id, which is
    used as a tiebreaker for the split.
    """
    keyed = df.withColumn("range_name", F.xxhash64("group", "range"))
    splitter = Splitter(keyed)
    plan = splitter.plan(["range_name"], order_by)
    if not plan:
        return df
    if plan.tied:
        keyed = add_copy_id(keyed)
        plan = Splitter(keyed, splitter.row_count).cut(
            plan.groups, [*order_by, COPY_ID_COL]
        )
    return (
        plan.assign(keyed)
        .withColumn("range", F.struct("range", CHUNK_COL))
        .select(*df.columns)
    )


def range_offsets(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute each range's ``offset`` in its group, the group ``total`` and any ``aggregates``."""
    range_totals = df.groupBy("group", "range").agg(
        F.sum("amount").alias("amount"), *aggregates
    )
    group_window = Window.partitionBy("group")
    return range_totals.withColumns(
        {
            "offset": F.sum("amount").over(group_window.orderBy("range"))
            - F.col("amount"),
            "total": F.sum("amount").over(group_window),
        }
    ).drop("amount")


def with_amount_before(
    df: DataFrame, offsets: DataFrame, *order_by: Column | str
) -> DataFrame:
    """Join ``offsets`` and add ``before``, the exclusive prefix sum of ``amount`` per group."""
    running_window = (
        Window.partitionBy("group", "range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sum = (
        F.col("offset") + F.sum("amount").over(running_window) - F.col("amount")
    )
    return df.join(offsets.hint("shuffle_hash"), ["group", "range"]).withColumn(
        "before", prefix_sum
    )
