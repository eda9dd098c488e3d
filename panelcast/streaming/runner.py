"""Helpers for building ``foreachBatch`` writers and running streaming queries."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from panelcast.functions.scalar import quote, quote_all
from panelcast.operators.incremental import value_range
from panelcast.sources.scratch import materialize, scratch_scope
from panelcast.sources.table import Table

MAX_LISTED_VALUES = 1024


def for_each_batch(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, int], object],
    mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with each micro-batch and its batch ID.

    Spark may replay a batch after a restart, so handlers pass the ID to their tables to make
    writes idempotent. Any data a handler materializes is cleaned up when it returns.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            handler(batch_df, batch_id)

    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(handle_batch)


def append_deduplicated(
    stream: DataFrame, key_cols: Sequence[str], table: Table, checkpoint: str
) -> DataStreamWriter:
    """Return a writer that appends only the first row for each key to a table."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(
            exclude_existing_keys(
                table, materialize(batch_df.dropDuplicates(key_cols)), key_cols
            ),
            batch_id,
        )

    return for_each_batch(stream, checkpoint, append_batch)


def exclude_existing_keys(
    table: Table, batch_df: DataFrame, key_cols: Sequence[str], where: str = "true"
) -> DataFrame:
    """Anti-join a materialized batch on ``key_cols`` against the table rows matching ``where``.

    This replaces a streaming ``dropDuplicates``, which would keep unbounded state and shuffle
    all duplicates of a row to a single task.
    """
    if not table.exists():
        return batch_df
    existing_df = filter_to_batch_range(
        batch_df, table.read().where(where), key_cols[0]
    )
    return batch_df.join(existing_df, list(key_cols), "left_anti").select(
        *quote_all(batch_df.columns)
    )


def filter_to_batch_range(
    batch_df: DataFrame, existing_df: DataFrame, column: str
) -> DataFrame:
    """Filter existing rows to the batch's range of ``column``, enabling Parquet data skipping."""
    return existing_df.where(
        F.col(quote(column)).between(*value_range(batch_df, column))
    )


def build_pushdown_filter(batch_df: DataFrame, column: str) -> Column:
    """Build a Parquet pushdown predicate that covers the batch's values of ``column``.

    Uses an IN list for up to ``MAX_LISTED_VALUES`` distinct values, and a min/max range otherwise.
    """
    values = (
        batch_df.select(quote(column)).distinct().limit(MAX_LISTED_VALUES + 1).collect()
    )
    if len(values) > MAX_LISTED_VALUES:
        return F.col(quote(column)).between(*value_range(batch_df, column))
    return F.col(quote(column)).isin([value for (value,) in values])


def run_until_caught_up(*writers: DataStreamWriter) -> None:
    """Run streaming queries concurrently until they have processed all available data."""
    queries = [writer.trigger(availableNow=True).start() for writer in writers]
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
