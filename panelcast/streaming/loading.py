"""Streaming ingestion of history files into a panel table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from panelcast.roles import Roles
from panelcast.sources.scratch import materialize
from panelcast.sources.table import Table
from panelcast.sources.text import parse_lines
from panelcast.streaming.runner import for_each_batch


def load_lines(
    lines: DataFrame,
    column_types: Mapping[str, str],
    roles: Roles,
    panel: Table,
    quarantine: Table,
    checkpoint: str,
) -> DataStreamWriter:
    """Append valid lines to the panel and all other lines to the quarantine table.

    The panel is partitioned by horizon and the quarantine table by status. Headers are quarantined
    too, so every line is accounted for. Columns of ``lines`` other than ``line_text``, such as the
    file name, are written to both tables. The checkpoint records which files have been loaded.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        valid_df = batch_df.where("status = 'ok'").drop("status", "line_text")
        rejected_df = batch_df.where("status != 'ok'").drop(*column_types)
        panel.append(valid_df, batch_id, partition_by=[roles.horizon])
        quarantine.append(rejected_df, batch_id, partition_by=["status"])

    return for_each_batch(
        parse_lines(lines, column_types, roles.key), checkpoint, write_batch
    )
