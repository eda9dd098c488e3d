"""Incrementally maintain feature tables from streams with late and duplicate rows.

The feature table also serves as the state. It retains the source columns, so the batch operators
can recompute the neighbouring and peer rows affected by a late row.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from panelcast.functions.scalar import quote, quote_all
from panelcast.operators.features import (
    Feature,
    add_features,
    get_required_columns,
    get_total_window_extent,
)
from panelcast.operators.incremental import (
    IS_NEW_COL,
    compute_incremental_features,
    refresh_features,
)
from panelcast.sources.scratch import materialize
from panelcast.sources.table import DELETED_COL, Table
from panelcast.streaming.runner import for_each_batch, filter_to_batch_range
from panelcast.streaming.tails import SeriesTails


def maintain_series_features(
    stream: DataFrame,
    features: Sequence[Feature],
    table: Table,
    tails_table: Table,
    null_time_table: Table,
    checkpoint: str,
    look_back: timedelta | float = timedelta(days=1),
) -> DataStreamWriter:
    """Upsert time series features for incoming rows and for the later rows they affect.

    Args:
        table: Feature table keyed by time and row key, preferably ``clustered``.
        tails_table: Keyed by the series columns. See ``SeriesTails`` for this and ``look_back``.
        null_time_table: Receives rows with a null time, which cannot be ordered in their series.
    """
    time_col, key_col = table.key
    columns = quote_all(get_required_columns(features, time_col, key_col))
    series_tails = SeriesTails(
        tails_table,
        time_col,
        key_col,
        sum(get_total_window_extent(features)),
        look_back,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df.dropDuplicates([key_col]))
        null_time_table.upsert(batch_df.where(f"{quote(time_col)} IS NULL"), batch_id)
        incoming_df = batch_df.where(f"{quote(time_col)} IS NOT NULL").select(*columns)
        if not table.exists():
            table.upsert(
                add_features(incoming_df, features, time_col, key_col), batch_id
            )
        elif not table.has_batch(batch_id):
            history_df = series_tails.history_for(
                incoming_df, table.read().select(*columns)
            )
            table.upsert(
                compute_incremental_features(
                    history_df, incoming_df, features, time_col, key_col
                ).drop(IS_NEW_COL),
                batch_id,
            )
        if not tails_table.has_batch(batch_id):
            series_tails.add(incoming_df, batch_id)

    return for_each_batch(stream, checkpoint, upsert_batch)


def maintain_peer_features(
    stream: DataFrame,
    features: Sequence[Feature],
    time_col: str,
    table: Table,
    checkpoint: str,
) -> DataStreamWriter:
    """Recompute and upsert features for every cross-section that receives new rows."""
    (key_col,) = table.key

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        if not table.exists():
            table.upsert(
                add_features(batch_df, features, time_col, key_col, distinct=True),
                batch_id,
            )
        elif not table.has_batch(batch_id):
            incoming_df = batch_df.dropDuplicates([key_col]).withColumn(
                DELETED_COL, F.lit(False)
            )
            existing_df = filter_to_batch_range(batch_df, table.read(), time_col)
            table.upsert(
                refresh_features(existing_df, incoming_df, features, time_col, key_col),
                batch_id,
            )

    projected_stream = stream.select(
        *quote_all(get_required_columns(features, time_col, key_col))
    )
    return for_each_batch(projected_stream, checkpoint, upsert_batch)
