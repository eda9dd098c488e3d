"""Compute bin boundaries for each input feature from all rows of a training set.

Each task aggregates its values into ``ValueCounts``, which Spark merges per set and feature. One
scan is usually enough. A range of differing values that holds more than one bin's share is
rescanned separately, so even a tight cluster among extreme outliers is binned properly.
"""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.models.bins import InputBins, ValueCounts
from panelcast.models.blocks import group_by_set
from panelcast.models.sets import TrainingSets, as_matrix

# Number of ranges per bin that merged summaries retain when collected to the driver.
_RANGES_PER_BIN = 4

_SUMMARIES_SCHEMA = "name string, input bigint, part bigint, summary binary"

# (training set name, feature index, value range index)
_Key = tuple[str, int, int]


def find_bins(sets: TrainingSets, max_bins: int) -> dict[str, list[InputBins]]:
    """Compute up to ``max_bins`` value bins per set and feature, regardless of row layout."""
    train_df = sets.without_holdout().examples.select("name", *sets.value_columns)
    feature_keys = [(name, i) for name in sets.names for i in range(len(sets.inputs))]
    summaries, pending = {}, dict.fromkeys(feature_keys, [(-np.inf, np.inf)])
    while pending:
        for (name, i, _), summary in _summarise(
            train_df, pending, _RANGES_PER_BIN * max_bins
        ):
            summaries[name, i] = (
                summaries[name, i].refined(summary)
                if (name, i) in summaries
                else summary
            )
        pending = {
            key: ranges
            for key in pending
            if (ranges := summaries[key].crowded(max_bins))
        }
    return {
        name: [
            InputBins.of(feature, summaries[name, i], max_bins)
            for i, feature in enumerate(sets.inputs)
        ]
        for name in sets.names
    }


def _summarise(
    df: DataFrame,
    ranges: Mapping[tuple[str, int], list[tuple[float, float]]],
    summary_size: int,
) -> Iterator[tuple[_Key, ValueCounts]]:
    """Summarise each requested value range in a single scan."""

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[_Key, ValueCounts]]:
        for name, group in group_by_set(batches):
            for i, values in enumerate(as_matrix(group.columns).T):
                for range_idx, (low, high) in enumerate(ranges.get((name, i), ())):
                    in_range = (
                        values
                        if low == -np.inf
                        else values[(values >= low) & (values <= high)]
                    )
                    yield (name, i, range_idx), ValueCounts.of(in_range)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key, summary in _merge_summaries(summarise_batches(batches)).items():
            yield _as_row(key, summary)

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, summary in _merge_summaries(_from_batches(batches)).items():
            yield _as_row(key, summary.thinned(summary_size))

    partials_df = df.mapInArrow(summarise_partition, _SUMMARIES_SCHEMA).repartition(
        "name", "input", "part"
    )
    return map(
        _from_row, partials_df.mapInArrow(merge_partials, _SUMMARIES_SCHEMA).collect()
    )


def _merge_summaries(
    summaries: Iterable[tuple[_Key, ValueCounts]],
) -> dict[_Key, ValueCounts]:
    merged = {}
    for key, summary in summaries:
        merged[key] = merged[key].merged(summary) if key in merged else summary
    return merged


def _as_row(key: _Key, summary: ValueCounts) -> pa.RecordBatch:
    packed = np.concatenate(
        [[summary.gaps], summary.lows, summary.highs, summary.counts]
    )
    columns = [[value] for value in (*key, packed.tobytes())]
    return pa.record_batch(columns, ["name", "input", "part", "summary"])


def _from_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[_Key, ValueCounts]]:
    """Deserialise summaries one at a time, since the number per batch grows with the task count."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield _from_row(value.as_py() for value in row)


def _from_row(row: Iterable) -> tuple[_Key, ValueCounts]:
    *key, payload = row
    packed = np.frombuffer(payload)
    return tuple(key), ValueCounts(*packed[1:].reshape(3, -1), gaps=packed[0])
