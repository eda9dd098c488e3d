"""Tests for peak memory use in Python workers. All test data is synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa

from panelcast.models import binning
from panelcast.models.bins import ValueCounts


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_merge_summaries_uses_bounded_memory():
    summary_row = binning._as_row(("1", 0, 0), ValueCounts.of(np.arange(4000.0)))
    batches = pa.Table.from_batches([summary_row] * 200).combine_chunks().to_batches()
    merged, peak_bytes = measure_peak_memory(
        lambda: binning._merge_summaries(binning._from_batches(batches))
    )
    assert merged["1", 0, 0].counts.tolist() == [200] * 4000
    assert peak_bytes < 20 * summary_row.nbytes
