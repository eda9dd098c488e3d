"""Split skewed groups into ordered chunks so that window functions can run in parallel.

A window sends all rows of a group to one task. That works for normal groups but does not scale
to the whole table, or to a series or date that holds a third of it. A small sample is used to
detect skewed groups and choose their split points. Sampling only affects load balancing: results
are exact for any choice of split points.
"""

import json
import math
import threading
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from panelcast.functions.scalar import (
    array,
    aliased_columns,
    quote_all,
    sort_key,
    to_exact_json,
    with_count_at_or_below,
    with_expressions,
)
from panelcast.settings import CHUNK_ROWS, TASK_VALUES
from panelcast.sources.records import json_constant

CHUNK_COL = "_chunk"
IS_OVERLAP_COL = "_borrowed"
TASK_COL = "_task"

# A group is skewed once it would fill this many chunks, which is one task's share of the rows.
CHUNKS_PER_TASK = 4
MIN_TASKS = 8
SAMPLES_PER_CHUNK = 32

# Target minimum ratio of a chunk's size to both its overlap and its sample size.
SPARSE_SAMPLE_FACTOR = 8

# Target number of rows per task when sorting the sample.
SAMPLE_ROWS_PER_TASK = 2**18

# Split points are embedded in the plan. Exceeding this raises instead of silently enlarging chunks.
MAX_CHUNKS = 2**20

# Caps the task count, so tasks get larger instead, unless the session has more shuffle partitions.
MAX_TASKS_PER_CORE = 1024

# Position of a split point relative to its group's rows, or to the rows that share its sort key.
_BEFORE, _AMONG, _AFTER = -1, 0, 1


def spread(rows: DataFrame, partition: Sequence[str], row_count: int) -> DataFrame:
    """Repartition a large table by the given columns, scaling the task count with its size.

    A later window, join or aggregation on those columns then avoids its own shuffle, which would
    use a fixed number of tasks that each grow with the table. Small tables are returned unchanged.
    """
    num_tasks = _task_count(rows, row_count)
    if num_tasks <= rows.sparkSession.sparkContext.defaultParallelism or not partition:
        return rows
    return rows.repartition(num_tasks, *quote_all(partition))


def _task_count(rows: DataFrame, row_count: int) -> int:
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(row_count * len(rows.columns) / TASK_VALUES.get(spark) / cores)
    max_tasks = max(
        MAX_TASKS_PER_CORE * cores, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return min(max(waves, 1) * cores, max_tasks)


class _ChunkBoundary(NamedTuple):
    """The sampled sort key that starts a chunk and the keys that bound its overlaps, as JSON."""

    position: int
    place: str
    earlier: str | None
    later: str | None
    is_crowded_tie: bool


@dataclass(frozen=True)
class SkewedGroups:
    """Groups that are too large for one task. Falsy if there are none."""

    partition: Sequence[str]
    hashes: Sequence[int] = ()

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def test(self) -> str:
        """A cheap SQL predicate matching all rows of these groups, with rare false positives."""
        if not self or not self.partition:
            return str(bool(self))
        return f"{_group_hash_expr(self.partition)} IN ({', '.join(f'{h}L' for h in self.hashes)})"


@dataclass
class Split:
    """The split points for a table's skewed groups. Falsy if no group is skewed.

    A row's zone is the number of split points at or before it. Each skewed group is bounded by a
    split point on either side, so its zones contain no rows from other groups. A chunk consists of
    one zone plus the zones where it overlaps adjacent chunks.

    Attributes:
        zones: For each zone, its primary chunk followed by the chunks that include it as overlap.
        spans: The range of chunk IDs for each skewed group.
        tied: Chunks that are too large for one task and whose rows all share one sort key.
        row_count: The total number of rows in the table.
        aligned: Whether rows that tie on the first order column share the same primary chunk.
    """

    groups: SkewedGroups
    order: Sequence[str]
    cuts: list[str] = field(default_factory=list)
    zones: list[list[int]] = field(default_factory=lambda: [[0]])
    spans: list[range] = field(default_factory=list)
    tied: list[int] = field(default_factory=list)
    row_count: int = 0
    aligned: bool = False

    def __bool__(self) -> bool:
        return bool(self.spans)

    @property
    def chunk_count(self) -> int:
        """The total number of chunks, including those between skewed groups."""
        return self.zones[-1][0] + 1

    @property
    def partition(self) -> list[str]:
        """The partition columns for a window over one chunk or one entire non-skewed group."""
        return [CHUNK_COL, *self.groups.partition] if self else [*self.groups.partition]

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add a ``_chunk`` ID. It depends only on the row, so task retries are deterministic.

        Where chunks overlap, the row is replicated to each extra chunk with ``_borrowed`` above 0.
        """
        key_expr = _place(self.groups.partition, self.order)
        key_type = rows.selectExpr(key_expr).dtypes[0][1]
        layout = json_constant(
            rows.sparkSession,
            f'{{"cuts": [{",".join(self.cuts)}], "zones": {json.dumps(self.zones)}}}',
            f"cuts array<{key_type}>, zones array<array<int>>",
        )
        row_key = F.expr(
            f"CAST(IF({self.groups.test}, {key_expr}, NULL) AS {key_type})"
        )
        df = rows.withColumns({"_place": row_key, "_layout": layout})
        df = with_count_at_or_below(
            df, "_zone", "_layout.cuts", len(self.cuts), "_place"
        )
        exprs = [f"0 AS {IS_OVERLAP_COL}", f"_zone AS {CHUNK_COL}"]
        if any(zone != [index] for index, zone in enumerate(self.zones)):
            exprs = [
                f"posexplode_outer(_layout.zones[_zone]) AS ({IS_OVERLAP_COL}, {CHUNK_COL})"
            ]
        return df.selectExpr(*quote_all(rows.columns), *exprs)

    def chunk_sizes(self, rows: DataFrame) -> Column:
        """Compute exact row counts for skewed groups and return a lookup of them by ``_chunk``.

        The struct holds the row counts of the group's preceding chunks (``before``), the current
        chunk (``chunk``) and the entire group (``whole``). It is null for non-skewed groups.
        """
        counts_df = self.assign(rows.where(self.groups.test)).groupBy(CHUNK_COL).count()
        counts = Counter(dict(counts_df.collect()))
        sizes = [None] * len(self.zones)
        for span in self.spans:
            offset = 0
            total = sum(counts[chunk] for chunk in span)
            for chunk in span:
                sizes[chunk] = {
                    "before": offset,
                    "chunk": counts[chunk],
                    "whole": total,
                }
                offset += counts[chunk]
        schema = "array<struct<before: bigint, chunk: bigint, whole: bigint>>"
        return json_constant(rows.sparkSession, json.dumps(sizes), schema)[
            F.col(CHUNK_COL)
        ]

    def add_group(
        self, marks: Sequence[_ChunkBoundary], behind: int, ahead: int
    ) -> None:
        """Split a group at its sampled boundaries. Groups must be added in ascending order.

        Positions index the group's distinct sampled sort keys. A chunk's overlap begins ``behind``
        positions before its start, which guarantees at least that many preceding rows.
        """
        starts = [-1]
        split_points = {-1: _split_point_json(marks[0].place, side=_BEFORE)}
        for boundary in marks:
            starts.append(boundary.position)
            split_points[boundary.position] = _split_point_json(
                boundary.place, tie_side=_BEFORE
            )
            for shift, key in ((-behind, boundary.earlier), (ahead, boundary.later)):
                if key:
                    split_points.setdefault(
                        boundary.position + shift,
                        _split_point_json(key, tie_side=_BEFORE),
                    )
            if boundary.is_crowded_tie:
                self.tied.append(self.chunk_count + len(starts) - 1)
                starts.append(boundary.position + 0.5)
                split_points[starts[-1]] = _split_point_json(
                    boundary.place, tie_side=_AFTER
                )

        chunks = range(self.chunk_count, self.chunk_count + len(starts))
        for position in sorted(split_points):
            first, primary, last = (
                max(bisect_right(starts, position + shift) - 1, 0)
                for shift in (-ahead, 0, behind)
            )
            self.cuts.append(split_points[position])
            self.zones.append(
                [
                    chunks[primary],
                    *chunks[first:primary],
                    *chunks[primary + 1 : last + 1],
                ]
            )
        self.cuts.append(_split_point_json(marks[0].place, side=_AFTER))
        self.zones.append([chunks.stop])
        self.spans.append(chunks)


class Splitter:
    """Plans splits for one table. Planning scans the table, so it should be cheap to compute."""

    def __init__(self, rows: DataFrame, row_count: int | None = None):
        self.rows = rows
        self.row_count = rows.count() if row_count is None else row_count

    def with_columns(self, expressions: Mapping[str, str]) -> "Splitter":
        """Return a splitter for the same rows with additional columns to split on."""
        return Splitter(with_expressions(self.rows, expressions), self.row_count)

    def crowded(self, partition: Sequence[str], reach: int = 0) -> SkewedGroups:
        """Find skewed groups worth splitting for windows that read ``reach`` surrounding rows."""
        return self.crowded_in_each([partition], reach)[tuple(partition)]

    def crowded_in_each(
        self, groupings: Iterable[Sequence[str]], reach: int = 0
    ) -> dict[tuple[str, ...], SkewedGroups]:
        """Find skewed groups as ``crowded`` does, for several groupings from a single sample."""
        sizes = {tuple(keys): self._chunk_size(keys, reach) for keys in groupings}
        candidates = [
            keys for keys in sizes if self.row_count > CHUNKS_PER_TASK * sizes[keys]
        ]
        hashes = {
            keys: [0] if keys in candidates and not keys else [] for keys in sizes
        }
        if to_sample := [keys for keys in candidates if keys]:
            for row in self._frequent(
                to_sample, min(sizes[keys] for keys in to_sample)
            ):
                hashes[to_sample[row.pos]].append(row.col)
        return {
            keys: SkewedGroups(keys, group_hashes)
            for keys, group_hashes in hashes.items()
        }

    def spread_whole(self, rows: DataFrame, partition: Sequence[str]) -> DataFrame:
        """Repartition a DataFrame that has this table's groups, without splitting any group.

        Hash partitioning could put several large groups in one task, so a group that fills half a
        task gets a dedicated ``_task`` ID. Windows also partitioned by it avoid another shuffle.
        """
        num_tasks = _task_count(rows, self.row_count)
        large_hashes = []
        if num_tasks > rows.sparkSession.sparkContext.defaultParallelism:
            large_hashes = sorted(
                row.col
                for row in self._frequent([partition], self._half_chunk(num_tasks))
            )
        if not large_hashes:
            return spread(
                rows.repartition(*quote_all(partition)), partition, self.row_count
            )
        hash_array = json_constant(
            rows.sparkSession, json.dumps(large_hashes), "array<bigint>"
        )
        df = rows.withColumns(
            {"_hash": F.expr(_group_hash_expr(partition)), "_large": hash_array}
        )
        df = with_count_at_or_below(df, "_below", "_large", len(large_hashes), "_hash")
        shared_task = f"{len(large_hashes)} + pmod(_hash, {num_tasks})"
        task = f"IF(get(_large, _below - 1) = _hash, _below - 1, {shared_task})"
        assigned_df = df.selectExpr(
            *quote_all(rows.columns), f"CAST({task} AS INT) AS {TASK_COL}"
        )
        return assigned_df.repartitionById(len(large_hashes) + num_tasks, TASK_COL)

    def reduce_groups(
        self, partition: Sequence[str], agg_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply a per-group aggregation while keeping tasks small.

        Non-skewed groups are repartitioned with ``spread`` first. Skewed ones combine map-side.
        """
        skewed = self.crowded(partition)
        agg_df = agg_fn(
            spread(self.rows.where(f"NOT {skewed.test}"), partition, self.row_count)
        )
        return agg_df.union(agg_fn(self.rows.where(skewed.test))) if skewed else agg_df

    def plan(
        self,
        partition: Sequence[str],
        order: Sequence[str],
        behind: int = 0,
        ahead: int = 0,
        distinct: bool = False,
        aligned: bool = False,
    ) -> Split:
        """Detect skewed groups and split them with ``cut``."""
        groups = self.crowded(partition, behind + ahead)
        return self.cut(groups, order, behind, ahead, distinct, aligned)

    def cut(
        self,
        groups: SkewedGroups,
        order: Sequence[str],
        behind: int = 0,
        ahead: int = 0,
        distinct: bool = False,
        aligned: bool = False,
    ) -> Split:
        """Split skewed groups into ranges of the ``order`` columns, nulls last.

        Args:
            behind: The number of preceding rows that each chunk needs as overlap.
            ahead: The number of following rows that each chunk needs as overlap.
            distinct: Count rows with the same sort key once, for a table that has not been
                deduplicated yet. The overlaps are large enough either way.
            aligned: Split only between values of the first order column, which must not be skewed.
        """
        split = Split(groups, order, row_count=self.row_count, aligned=aligned)
        if groups:
            samples = self._sample_marks(split, behind, ahead, distinct)
            for _, group_samples in groupby(samples, lambda row: row.group):
                if boundaries := _merge_boundaries(group_samples, behind, ahead):
                    split.add_group(boundaries, behind, ahead)
        return split

    def _frequent(self, groupings: Sequence[Sequence[str]], size: float) -> list[Row]:
        """Find groups that fill a task with ``size``-row chunks: grouping ``pos``, hash ``col``."""
        fraction = min(SAMPLES_PER_CHUNK / size, 1.0)
        hashes_df = self.rows.selectExpr(
            f"{array(map(_group_hash_expr, groupings))} AS hashes"
        )
        sample_df = hashes_df.sample(False, fraction, 1).selectExpr(
            "posexplode_outer(hashes)"
        )
        counts_df = sample_df.groupBy("pos", "col").count()
        return counts_df.where(
            f"count >= {CHUNKS_PER_TASK * size * fraction}"
        ).collect()

    def _half_chunk(self, num_tasks: int) -> float:
        """Return the chunk size for a group that fills half a task, given ``num_tasks`` tasks."""
        return self.row_count / num_tasks / 2 / CHUNKS_PER_TASK

    def _chunk_size(self, partition: Sequence[str], reach: int) -> int:
        """Return the rows per chunk. An ungrouped table is split even if that adds overlap."""
        spark = self.rows.sparkSession
        num_tasks = max(spark.sparkContext.defaultParallelism, MIN_TASKS)
        min_size = SPARSE_SAMPLE_FACTOR * _sample_size_per_chunk(reach)
        if not partition:
            min_size = max(
                min(min_size, self.row_count / MIN_TASKS),
                SPARSE_SAMPLE_FACTOR * _sample_size_per_chunk(0),
            )
        target_size = max(self.row_count / (num_tasks * CHUNKS_PER_TASK), min_size)
        size = math.ceil(max(min(target_size, CHUNK_ROWS.get(spark)), 2 * reach, 1))
        if self.row_count > size * MAX_CHUNKS:
            required = math.ceil(self.row_count / MAX_CHUNKS)
            raise ValueError(
                f"{self.row_count} rows need a {CHUNK_ROWS.key} of {required} or more"
            )
        return size

    def _sample_marks(
        self, split: Split, behind: int, ahead: int, distinct: bool
    ) -> list[Row]:
        """Sample the skewed groups and return their chunk boundaries in ascending order.

        Each task numbers one range partition of the sample. Sort keys at the edges of each range
        are also returned, because a boundary's overlap may extend into an adjacent range.
        """
        partition = split.groups.partition
        order = split.order
        size = self._chunk_size(partition, behind + ahead)
        sample_size = min(_sample_size_per_chunk(behind + ahead), size)
        if split.aligned:
            # Other windows will reuse these chunks, so limit them to the size of a small task.
            rows_per_task = self.row_count // _task_count(self.rows, self.row_count)
            size = min(size, max(rows_per_task, SPARSE_SAMPLE_FACTOR * sample_size))
        num_tasks = math.ceil(
            self.row_count * sample_size / size / SAMPLE_ROWS_PER_TASK
        )
        columns = quote_all(dict.fromkeys([*partition, *order]))
        sample_df = self.rows.where(split.groups.test).select(*columns)
        sample_df = sample_df.sample(False, sample_size / size, 1)
        tie_count = F.expr("1L AS _ties" if distinct else "count(*) AS _ties")
        key_exprs = {"_group": sort_key(partition), "_place": _place(partition, order)}
        keys_df = with_expressions(
            sample_df.groupBy(*columns).agg(tie_count), key_exprs
        )
        keys_df = keys_df.repartitionByRange(num_tasks, "_place")
        keys_df = keys_df.withColumn("_task", F.spark_partition_id())
        window = "OVER (PARTITION BY _task, _group ORDER BY _place)"
        boundary_exprs = {
            "task": "_task",
            "group": to_exact_json("_group"),
            "place": to_exact_json("_place"),
            "earlier": to_exact_json(f"lag(_place, {behind}) {window}"),
            "later": to_exact_json(f"lead(_place, {ahead}) {window}"),
            "position": f"row_number() {window} - 1",
            "is_crowded_tie": f"_ties >= {2 * sample_size}",
            "is_mark": f"sum(_ties) {window} % {sample_size} < _ties",
            "is_at_end": f"lead(_ties, {behind + 1}) {window} IS NULL",
        }
        if split.aligned:
            # Move each boundary back to before all rows that tie on the first order column.
            tie_window = "OVER (PARTITION BY _task, _group, _place.value0)"
            keys_df = with_expressions(keys_df, {"_is_due": boundary_exprs["is_mark"]})
            is_new_value = f"row_number() {window} > 1 AND NOT lag(_place.value0) {window} <=> _place.value0"
            keys_df = with_expressions(
                keys_df, {"_opens": f"{is_new_value} AND max(_is_due) {tie_window}"}
            )
            start_key = to_exact_json(
                f"IF(_opens, {_place(partition, order, 1)}, _place)"
            )
            boundary_exprs |= {
                "place": start_key,
                "is_mark": "_opens",
                "is_crowded_tie": "false",
            }
        boundaries_df = keys_df.select("_place", *aliased_columns(boundary_exprs))
        boundaries_df = boundaries_df.where(
            f"is_mark OR is_at_end OR position < {ahead}"
        )
        return boundaries_df.orderBy("_place").drop("_place").collect()


class SharedSampleSplitter(Splitter):
    """A splitter that detects skewed and large groups for all its groupings in one scan.

    Args:
        groupings: Every set of partition columns that the splitter will be used with.
        added_columns: The maximum number of extra columns in a DataFrame for ``spread_whole``.
    """

    def __init__(
        self,
        rows: DataFrame,
        groupings: Iterable[Sequence[str]],
        added_columns: int = 0,
        row_count: int | None = None,
    ):
        super().__init__(rows, row_count)
        self._partitions = list(
            dict.fromkeys(tuple(keys) for keys in groupings if keys)
        )
        self._widening = 1 + added_columns / len(rows.columns)
        self._sampling = threading.Lock()

    def _frequent(self, groupings: Sequence[Sequence[str]], size: float) -> list[Row]:
        with self._sampling:
            estimates = self._estimates
        return [
            Row(pos=pos, col=group_hash)
            for pos, keys in enumerate(groupings)
            for group_hash, estimated_rows in estimates[tuple(keys)].items()
            if estimated_rows >= CHUNKS_PER_TASK * size
        ]

    @cached_property
    def _estimates(self) -> dict[tuple[str, ...], dict[int, float]]:
        """Estimated row counts of the large groups, keyed by grouping and then by group hash."""
        # Tasks are sized by rows times columns, so treat extra columns as extra rows.
        num_tasks = _task_count(self.rows, math.ceil(self.row_count * self._widening))
        size = min(
            self._chunk_size(self._partitions[0], 0), self._half_chunk(num_tasks)
        )
        fraction = min(SAMPLES_PER_CHUNK / size, 1.0)
        estimates = {keys: {} for keys in self._partitions}
        for row in super()._frequent(self._partitions, size):
            estimates[self._partitions[row.pos]][row.col] = row["count"] / fraction
        return estimates


def _merge_boundaries(
    samples: Iterable[Row], behind: int, ahead: int
) -> list[_ChunkBoundary]:
    """Merge a group's boundaries, resolving positions and overlaps across range partitions."""
    keys_by_position, boundaries, offset = {}, [], 0
    for _, task_samples in groupby(samples, lambda row: row.task):
        for row in task_samples:
            keys_by_position[offset + row.position] = row.place
            if row.is_mark:
                boundaries.append((offset + row.position, row))
        offset += row.position + 1
    return [
        _ChunkBoundary(
            position,
            row.place,
            row.earlier or keys_by_position.get(position - behind),
            row.later or keys_by_position.get(position + ahead),
            row.is_crowded_tie,
        )
        for position, row in boundaries
    ]


def _sample_size_per_chunk(reach: int) -> int:
    """Return the number of rows to sample per chunk, of which ``reach`` span its overlap."""
    return max(SAMPLES_PER_CHUNK, SPARSE_SAMPLE_FACTOR * reach)


def _group_hash_expr(partition: Sequence[str]) -> str:
    return f"xxhash64({', '.join(quote_all(partition))})"


def _place(
    partition: Sequence[str], order: Sequence[str], prefix_len: float = math.inf
) -> str:
    """Build a flat struct that sorts rows and split points by group, then ``order``, nulls last.

    Order columns after the first ``prefix_len`` get a sentinel that sorts before all other values.
    """
    fields = [
        f"{name} AS group{index}" for index, name in enumerate(quote_all(partition))
    ]
    fields.append(f"{_AMONG} AS side")
    for index, name in enumerate(quote_all(order)):
        exprs = (
            (f"{name} IS NULL", name)
            if index < prefix_len
            else ("false", f"IF(false, {name}, NULL)")
        )
        fields += [f"{exprs[0]} AS null{index}", f"{exprs[1]} AS value{index}"]
    return f"struct({', '.join(fields)}, {_AMONG} AS tie_side)"


def _split_point_json(place: str, **sides: int) -> str:
    """Build a split point next to a JSON sort key, keeping values exactly as Spark wrote them."""
    for name, side in sides.items():
        place = place.replace(f'"{name}":{_AMONG}', f'"{name}":{side}')
    return place
