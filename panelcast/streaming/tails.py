"""Track the latest rows of each series so that streams can avoid scanning the full history."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.scalar import quote, quote_all
from panelcast.operators.incremental import value_range
from panelcast.operators.lookup import Lookup
from panelcast.operators.ordering import take_per_group
from panelcast.sources.scratch import materialize
from panelcast.sources.table import Table

_LOOKBACK_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class SeriesTails:
    """A state table with one row per series, holding its last ``length`` rows and start time.

    In-order rows need no other history. For late rows, stored history is read starting
    ``look_back`` before the earliest one, and the window expands only while a series has too few
    preceding rows. A batch's cost therefore depends on its size and lateness, not history length.
    """

    table: Table
    time: str
    key: str
    length: int
    look_back: timedelta | float

    def history_for(self, incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return each incoming series' history from ``length`` rows before its earliest new row."""
        series_cols = self.table.key
        time_col = quote(self.time)
        min_times_df = incoming_df.groupBy(*quote_all(series_cols)).agg(
            F.min(time_col).alias("_first")
        )
        affected_df = materialize(self.table.read().join(min_times_df, series_cols))
        is_late = F.expr(f"exists(last_rows, row -> row.{time_col} >= _first)")
        history_df = affected_df.where(~is_late).selectExpr("inline(last_rows)")
        late_series = Lookup(affected_df.where(is_late).drop("last_rows"), series_cols)
        if late_series.table.isEmpty():
            return history_df
        late_history_df = self._reaching_back(existing_df, late_series).select(
            *quote_all(existing_df.columns)
        )
        return history_df.unionByName(late_history_df)

    def add(self, incoming_df: DataFrame, batch_id: int) -> None:
        """Upsert the latest rows and start time of each series in the batch."""
        series_cols = self.table.key
        columns = quote_all(incoming_df.columns)
        candidates_df = incoming_df.withColumn("first_time", F.col(quote(self.time)))
        if self.table.exists():
            existing_df = self.table.read().join(
                incoming_df.select(*quote_all(series_cols)).distinct(), series_cols
            )
            candidates_df = candidates_df.unionByName(
                existing_df.selectExpr("inline(last_rows)", "first_time")
            )
        start_times_df = candidates_df.groupBy(*quote_all(series_cols)).agg(
            F.min("first_time").alias("first_time")
        )
        deduplicated_df = candidates_df.dropDuplicates([self.key])
        latest_df = take_per_group(
            deduplicated_df,
            series_cols,
            [self.time, self.key],
            max(self.length, 1),
            last=True,
        )
        tails_df = latest_df.groupBy(*quote_all(series_cols)).agg(
            F.collect_list(F.struct(*columns)).alias("last_rows")
        )
        self.table.upsert(tails_df.join(start_times_df, series_cols), batch_id)

    def _reaching_back(self, existing_df: DataFrame, late_series: Lookup) -> DataFrame:
        time_col = F.col(quote(self.time))
        look_back = self.look_back
        earliest_time = value_range(late_series.table, "_first")[0]
        while True:
            window_start = earliest_time - look_back
            history_df = materialize(
                late_series.attach(existing_df.where(time_col >= window_start), "inner")
            )
            preceding_counts_df = (
                history_df.where(time_col < F.col("_first"))
                .groupBy(*quote_all(late_series.keys))
                .count()
            )
            covered_series_df = preceding_counts_df.where(F.col("count") >= self.length)
            truncated_series_df = late_series.table.where(
                F.col("first_time") < window_start
            )
            if truncated_series_df.join(
                covered_series_df, late_series.keys, "left_anti"
            ).isEmpty():
                return history_df
            look_back *= _LOOKBACK_GROWTH_FACTOR
