"""Resample irregular trade ticks into a daily panel for forecasting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelcast.functions.scalar import array, aliased_columns, present, utc_date


def build_daily_bars(ticks_df: DataFrame) -> DataFrame:
    """Deduplicate ticks and return the last ``price`` and total ``volume`` per series and UTC day."""
    valid_df = ticks_df.where(
        f"tick_time IS NOT NULL AND {present('price')} IS NOT NULL"
    )
    bar_exprs = {
        "price": "max_by(price, struct(tick_time, tick_id))",
        "volume": "sum(abs(coalesce(signed_qty, 0)))",
    }
    return (
        valid_df.dropDuplicates(["tick_id"])
        .groupBy("series_id", *aliased_columns({"obs_date": utc_date("tick_time")}))
        .agg(*aliased_columns(bar_exprs))
    )


def align_targets(bars_df: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Return one row per bar and horizon, labelled with the price change ``horizon`` bars ahead.

    A series has at most one bar per day, so each window partition is bounded by the number of
    days, regardless of the tick count.
    """
    window_spec = "PARTITION BY series_id ORDER BY obs_date"
    targets_expr = array(
        f"struct({horizon}L AS horizon, lead(price, {horizon}) OVER ({window_spec}) - price AS target_value)"
        for horizon in horizons
    )
    return (
        bars_df.selectExpr("*", f"{targets_expr} AS _targets")
        .selectExpr("*", "inline(_targets)")
        .select("series_id", "obs_date", "horizon", "price", "volume", "target_value")
    )
