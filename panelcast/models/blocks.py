"""Shuffle the rows of named datasets into blocks, and assign the blocks to partitions.

Rows are encoded map-side, one batch at a time, and shuffled as packed records. A Python worker
therefore holds only one batch of rows or one encoded block, regardless of the table size.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row

# Maximum number of blocks that one task processes.
BLOCKS_PER_TASK = 16

# Number of values (rows times columns) that a task buffers before processing them.
BATCH_VALUES = 2**19

# Maps each dataset name to the partition ID of each of its blocks.
Placement = Mapping[str, np.ndarray]

# A block ID holds the dataset index in its high bits and the block number in this many low bits.
_NUMBER_BITS = 32


def place_blocks(block_counts: Mapping[str, int], cores: int) -> dict[str, np.ndarray]:
    """Distribute blocks evenly across as many partitions as there are cores, or a multiple of that.

    With one partition per core, each gets an equal share of every dataset. With more, a partition
    gets consecutive blocks, so that their results can be combined before the shuffle.
    """
    blocks = np.arange(sum(block_counts.values()))
    waves = math.ceil(len(blocks) / (cores * BLOCKS_PER_TASK))
    partition_ids = (
        blocks % cores if waves <= 1 else blocks * waves * cores // len(blocks)
    )
    return dict(
        zip(
            block_counts,
            np.split(partition_ids, np.cumsum([*block_counts.values()], dtype=int)),
        )
    )


def group_by_set(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, pa.Table]]:
    """Yield a partition's rows grouped by ``name``, buffering about ``BATCH_VALUES`` values at a time."""
    for table in _coalesce_batches(batches):
        names = table["name"].combine_chunks().dictionary_encode()
        codes = names.indices.to_numpy().astype(
            np.min_scalar_type(len(names.dictionary))
        )
        table = table.drop_columns("name").take(codes.argsort(kind="stable"))
        start = 0
        for name, count in zip(
            names.dictionary.to_pylist(), np.bincount(codes).tolist()
        ):
            yield name, table.slice(start, count)
            start += count


def shuffle_into_blocks(
    df: DataFrame,
    placement: Placement,
    encode_rows: Callable[[str, pa.Table], tuple[np.ndarray, np.ndarray]],
    build_block: Callable[[str, int, bytearray], Any],
) -> RDD:
    """Shuffle rows into blocks. Empty blocks are omitted.

    Args:
        encode_rows: Encodes a batch of a dataset. Returns each record's block number, and the records.
        build_block: Builds a block from its dataset name, block number and unordered records.
    """
    names = list(placement)
    base_block_ids = {
        name: set_index << _NUMBER_BITS for set_index, name in enumerate(names)
    }
    partition_count = 1 + max((int(ids.max()) for ids in placement.values()), default=0)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, table in group_by_set(batches):
            block_numbers, payloads = _pack_by_block(*encode_rows(name, table))
            columns = [
                placement[name][block_numbers],
                base_block_ids[name] + block_numbers,
                payloads,
            ]
            yield pa.record_batch(columns, ["task", "block", "records"])

    def build_partition_blocks(rows: Iterator[Row]) -> Iterator:
        for block_id, block_rows in groupby(rows, itemgetter(0)):
            set_index, block_number = divmod(block_id, 2**_NUMBER_BITS)
            yield build_block(names[set_index], block_number, _joined(block_rows))

    encoded_df = df.mapInArrow(
        encode_partition, "task bigint, block bigint, records binary"
    )
    shuffled_df = encoded_df.repartitionById(
        partition_count, encoded_df.task.cast("int")
    ).select("block", "records")
    return shuffled_df.sortWithinPartitions("block").rdd.mapPartitions(
        build_partition_blocks
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffered, value_count = [], 0
    for batch in batches:
        buffered.append(batch)
        value_count += batch.num_rows * batch.num_columns
        if value_count >= BATCH_VALUES:
            yield pa.Table.from_batches(buffered)
            buffered, value_count = [], 0
    if value_count:
        yield pa.Table.from_batches(buffered)


def _pack_by_block(
    block_numbers: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct block numbers, and each block's records packed into one binary value."""
    order = block_numbers.argsort()
    blocks, counts = np.unique(block_numbers, return_counts=True)
    offsets = np.append(0, counts.cumsum()) * records[:1].nbytes
    buffers = map(
        pa.py_buffer, (offsets.astype(np.int32), records.take(order, 0).tobytes())
    )
    return blocks.astype(int), pa.Array.from_buffers(
        pa.binary(), len(blocks), [None, *buffers]
    )


def _joined(rows: Iterable[Row]) -> bytearray:
    payload = bytearray()
    for _, records in rows:
        payload += records
    return payload
