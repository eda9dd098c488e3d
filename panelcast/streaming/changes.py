"""Apply a change data capture (CDC) stream to a stored panel."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from panelcast.operators.changes import IS_KNOWN_CHANGE, latest_changes
from panelcast.sources.table import Table
from panelcast.streaming.runner import append_deduplicated, for_each_batch

LAST_CHANGE_COL = "last_change_id"


def merge_changes(
    change_feed: DataFrame, panel: Table, checkpoint: str
) -> DataStreamWriter:
    """Upsert and delete rows of a stored panel that has a ``last_change_id`` column.

    The streaming state holds the latest change for every changed key, so an out-of-order change
    cannot overwrite a newer one or restore a deleted row.
    """
    (key_col,) = panel.key
    columns = [name for name in panel.read().columns if name != LAST_CHANGE_COL]
    latest_df = latest_changes(change_feed, key_col, columns).withColumnRenamed(
        "change_id", LAST_CHANGE_COL
    )
    return for_each_batch(latest_df, checkpoint, panel.upsert, mode="update")


def quarantine_changes(
    change_feed: DataFrame, quarantine: Table, checkpoint: str
) -> DataStreamWriter:
    """Append changes of an unknown type to the quarantine table, deduplicated by ``change_id``."""
    return append_deduplicated(
        change_feed.where(f"NOT {IS_KNOWN_CHANGE}"),
        ["change_id"],
        quarantine,
        checkpoint,
    )
