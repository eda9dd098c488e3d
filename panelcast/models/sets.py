"""Split labelled rows into named training sets and pack them into blocks of bounded size."""

import gc
import math
import pickle
import zlib
from collections.abc import Callable, Collection, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions import aggregates
from panelcast.functions.scalar import (
    aliased_columns,
    all_not_null,
    present,
    quote,
    with_expressions,
)
from panelcast.models.blocks import shuffle_into_blocks, place_blocks
from panelcast.roles import require_numeric
from panelcast.session import ship_package
from panelcast.settings import BLOCK_VALUES, limit_codegen_method_size
from panelcast.sources.records import records_to_dataframe

# One model is trained per set. Exceeding this limit usually means the horizon column is wrong.
MAX_SETS = 10_000

# Partial sums are tree-aggregated with this fan-in until they are small enough to collect.
MERGE_FAN_IN = 64
COLLECT_BYTES = 64 * 2**20

# Shared state up to this size is serialised in the task closure instead of being broadcast.
_INLINE_BYTES = 2**19

_REUSED_BYTES = 24 * 2**20

# Fields shuffled along with each row's encoded inputs.
_RECORD_FIELDS = {"digest": "i8", "label": "f8", "copies": "i4", "held_out": "?"}


def set_name(*columns: str) -> str:
    """Build a SQL expression that joins columns into a set name; null if any column is null."""
    return (
        "("
        + " || '/' || ".join(f"CAST({quote(name)} AS STRING)" for name in columns)
        + ")"
    )


def with_set_constants(
    rows: DataFrame, name: str, **constants: Mapping[str, int]
) -> DataFrame:
    """Add per-set integer columns, using the set name expression ``name`` as the join key."""
    records = [
        {"_set": key, **{column: values[key] for column, values in constants.items()}}
        for key in next(iter(constants.values()))
    ]
    schema = ", ".join(["_set string", *(f"{column} bigint" for column in constants)])
    constants_df = F.broadcast(records_to_dataframe(rows.sparkSession, records, schema))
    return rows.join(constants_df, F.expr(f"{name} = _set")).drop("_set")


@dataclass(frozen=True)
class TargetStats:
    """Row count, target mean and target population variance of a training or holdout split."""

    rows: int = 0
    mean: float | None = None
    variance: float | None = None

    def r_squared(self, mse: float) -> float | None:
        """Compute R-squared from the MSE on these targets, matching ``aggregates.r_squared``."""
        if self.rows < 2:
            return None
        return 1 - mse / self.variance if self.variance else float(mse == 0)


class Block(NamedTuple):
    """A block of rows from one set, with training rows ordered before holdout rows."""

    name: str
    number: int
    inputs: np.ndarray
    labels: np.ndarray
    train_rows: int


class Compressed:
    """A compressed value to send to tasks. Trees are mostly small integers and compress well."""

    def __init__(self, value: Any):
        self.content = zlib.compress(pickle.dumps(value), 1)

    @property
    def value(self) -> Any:
        """A newly deserialised copy of the value."""
        return pickle.loads(zlib.decompress(self.content))


@dataclass(frozen=True)
class TrainingSets:
    """Examples grouped into sets, such as one per horizon or one per horizon and holdout fold.

    Attributes:
        examples: ``name``, ``held_out``, ``label``, the inputs as ``x0``, ``x1`` and so on with
            NaN for missing values, and ``digest``, a hash of the label and inputs.
        train: Training split statistics, ordered by set name. Every set has training rows.
        holdout: Holdout split statistics for the same sets. A holdout split may be empty.
    """

    examples: DataFrame
    inputs: Sequence[str]
    train: Mapping[str, TargetStats]
    holdout: Mapping[str, TargetStats]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        name: str,
        inputs: Sequence[str],
        target: str,
        held_out: str = "false",
    ) -> "TrainingSets":
        """Build training sets from the rows that have a finite target.

        The SQL expressions ``name`` and ``held_out`` assign each row to a set and a split. Rows
        where either is null are dropped. The DataFrame is scanned several times, so materialise
        it first if it is expensive to compute.
        """
        require_numeric(rows, [*inputs, target])
        if not inputs:
            raise ValueError("a model needs at least one input column")
        ship_package(rows.sparkSession)
        limit_codegen_method_size(rows.sparkSession)
        input_exprs = {
            f"x{index}": model_input(column) for index, column in enumerate(inputs)
        }
        exprs = {
            "name": name,
            "held_out": held_out,
            "label": present(target),
            **input_exprs,
        }
        examples = rows.select(*aliased_columns(exprs)).where(
            all_not_null(["name", "held_out", "label"])
        )
        examples = with_expressions(
            examples, {"digest": f"xxhash64(label, {', '.join(input_exprs)})"}
        )
        split_stats = _summarise_targets(examples)
        names = sorted(name for name, is_held_out in split_stats if not is_held_out)
        train = {name: split_stats[name, False] for name in names}
        holdout = {name: split_stats.get((name, True), TargetStats()) for name in names}
        sets = cls(examples, list(inputs), train, holdout)
        return (
            sets if all(name in train for name, _ in split_stats) else sets.only(names)
        )

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that ``examples`` belongs to."""
        return self.examples.sparkSession

    @property
    def names(self) -> list[str]:
        """The names of the sets."""
        return list(self.train)

    @property
    def value_columns(self) -> list[str]:
        """The columns of ``examples`` that hold the inputs."""
        return [f"x{index}" for index in range(len(self.inputs))]

    @property
    def block_rows(self) -> int:
        """The number of rows in a full block, given the number of inputs."""
        return max(1, BLOCK_VALUES.get(self.spark) // (len(self.inputs) + 1))

    def rows(self, name: str) -> int:
        """Return a set's combined training and holdout row count."""
        return self.train[name].rows + self.holdout[name].rows

    def only(self, names: Collection[str]) -> "TrainingSets":
        """Filter to the named sets."""
        names = [name for name in self.train if name in names]
        return TrainingSets(
            self.examples.where(F.col("name").isin(names)),
            self.inputs,
            {name: self.train[name] for name in names},
            {name: self.holdout[name] for name in names},
        )

    def with_rows_on_both_sides(self, rows: int) -> "TrainingSets":
        """Filter to sets with at least ``rows`` rows in both the training and holdout splits."""
        min_rows = {
            name: min(self.train[name].rows, self.holdout[name].rows)
            for name in self.train
        }
        return self.only([name for name in self.train if min_rows[name] >= rows])

    def without_holdout(self) -> "TrainingSets":
        """Return the same sets with only their training rows."""
        empty_stats = dict.fromkeys(self.train, TargetStats())
        return TrainingSets(
            self.examples.where("NOT held_out"), self.inputs, self.train, empty_stats
        )

    def counted(self, **constants: Mapping[str, int]) -> DataFrame:
        """Return the examples with a ``copies`` count and the given per-set constants.

        Duplicate rows share a digest and would be shuffled to the same partition. If any set is
        large enough for that skew to overload a task, rows are deduplicated and counted first.
        """
        df = self.examples.withColumn("copies", F.lit(1))
        if max(map(self.rows, self.train), default=0) > self.block_rows:
            df = df.groupBy(*self.examples.columns).agg(F.count("*").alias("copies"))
        return with_set_constants(df, "name", **constants)

    def pack(
        self,
        block_counts: Mapping[str, int],
        encode: Callable[[str, np.ndarray], np.ndarray],
    ) -> RDD[Block]:
        """Encode each set's inputs row by row, hash-partition the rows into blocks and cache them.

        A block's rows and their order depend only on the set's content. A block lost with its
        executor is therefore recomputed exactly, and input partitioning does not affect models.

        Blocks are stored in an RDD because training makes hundreds of passes over them. This
        keeps them as NumPy arrays and avoids query planning on every pass.
        """
        block_rows = self.block_rows
        columns = self.value_columns
        counted_df = self.counted(
            blocks=block_counts,
            ways={
                name: block_counts[name] if self.rows(name) > block_rows else 1
                for name in self.train
            },
        )
        salted_df = counted_df.selectExpr(
            "*", "explode(sequence(0, least(copies, ways) - 1)) AS share"
        )
        block_exprs = {
            "number": "(pmod(digest, blocks) + share) % blocks",
            "copies": "CAST(copies DIV ways + IF(share < copies % ways, 1, 0) AS INT)",
        }

        def get_record_dtype(name: str) -> np.dtype:
            encoded = encode(name, np.zeros((1, len(columns))))
            return np.dtype(
                [*_RECORD_FIELDS.items(), ("inputs", encoded.dtype, encoded.shape[1:])]
            )

        def to_records(name: str, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            records = np.empty(len(rows), get_record_dtype(name))
            records["inputs"] = encode(name, as_matrix(rows.select(columns).columns))
            for field in _RECORD_FIELDS:
                records[field] = rows[field].to_numpy()
            return rows["number"].to_numpy(), records

        def build_block(name: str, block_number: int, buffer: bytearray) -> Block:
            records = np.frombuffer(buffer, get_record_dtype(name))
            order = np.lexsort([records["digest"], records["held_out"]])
            order = order.repeat(records["copies"][order])
            train_rows = int(records["copies"].sum(where=~records["held_out"]))
            return Block(
                name,
                block_number,
                records["inputs"][order],
                records["label"][order],
                train_rows,
            )

        placement = place_blocks(
            block_counts, self.spark.sparkContext.defaultParallelism
        )
        assigned_df = salted_df.select(
            *self.examples.columns, *aliased_columns(block_exprs)
        )
        return cached(
            shuffle_into_blocks(assigned_df, placement, to_records, build_block)
        )


def model_input(column: str) -> str:
    """Build a SQL expression that converts a column to double, with NaN for any missing value.

    Adding zero normalises -0.0 to 0.0, consistent with grouping.
    """
    return f"coalesce({present(column)} + 0D, double('nan'))"


def as_matrix(columns: Iterable[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Convert Arrow columns to a NumPy matrix of shape (rows, columns)."""
    return np.array([column.to_numpy(zero_copy_only=False) for column in columns]).T


def cached(items: RDD) -> RDD:
    """Cache an RDD with a batch size of 1, so two such RDDs can be zipped without reserialising.

    Items are already pickled. Storing them as is avoids JVM deserialisation on every pass.
    """
    unbatched_rdd = items._reserialize(BatchedSerializer(CPickleSerializer(), 1))
    return unbatched_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def sum_over_blocks(
    blocks: RDD,
    measure: Callable[[Any, Any], Iterable[tuple[Hashable, np.ndarray]]],
    shared: Any,
    result_bytes: int,
) -> dict[Hashable, np.ndarray]:
    """Run one training pass, summing the arrays yielded by ``measure(block, shared)`` by key.

    Args:
        shared: Model state sent to every task. Callers must bound its size.
        result_bytes: Average size of a task's partial sums.
    """

    def measure_blocks(
        items: Iterable, state: Any
    ) -> Iterable[tuple[Hashable, np.ndarray]]:
        return (pair for item in items for pair in measure(item, state))

    return sum_over_tasks(blocks, measure_blocks, shared, result_bytes)


def sum_over_tasks(
    blocks: RDD,
    measure: Callable[[Iterable, Any], Iterable[tuple[Hashable, np.ndarray]]],
    shared: Any,
    result_bytes: int,
) -> dict[Hashable, np.ndarray]:
    """Sum like ``sum_over_blocks``, but call ``measure`` once per partition with all its blocks."""
    use_broadcast = len(pickle.dumps(shared)) > _INLINE_BYTES
    payload = blocks.context.broadcast(shared) if use_broadcast else Compressed(shared)

    def sum_partition(partition_id: int, items: Iterable) -> Iterable:
        _freeze_worker_gc()
        totals = _sum_by_key(measure(items, payload.value))
        return (((key, partition_id), total) for key, total in totals.items())

    partials = blocks.mapPartitionsWithIndex(sum_partition)
    num_partials = blocks.getNumPartitions()
    while num_partials > 1 and (
        num_partials * result_bytes > COLLECT_BYTES or num_partials > MERGE_FAN_IN
    ):
        num_partials = math.ceil(num_partials / MERGE_FAN_IN)
        rekeyed = partials.map(
            lambda pair: ((pair[0][0], pair[0][1] // MERGE_FAN_IN), pair[1])
        )
        partials = rekeyed.reduceByKey(
            np.add, min(blocks.getNumPartitions(), 8 * num_partials)
        )
    collected = sorted(partials.collect(), key=lambda pair: pair[0][1])
    if use_broadcast:
        payload.destroy()
    return _sum_by_key((key, total) for (key, _), total in collected)


def batch_by_budget(
    items: Iterable, budget_fraction: Callable[[Any], float]
) -> list[list]:
    """Group consecutive items into batches whose budget fractions sum to at most 1."""
    batches, used = [], math.inf
    for item in items:
        if used + budget_fraction(item) > 1:
            batches.append([])
            used = 0.0
        batches[-1].append(item)
        used += budget_fraction(item)
    return batches


@cache
def _freeze_worker_gc() -> None:
    """Exclude a worker's loaded modules from the garbage collection that runs after each task.

    Scanning them takes several times as long as a pass over a small block. Also allocate and free
    a large buffer, so the C allocator reuses memory between passes instead of remapping it.
    """
    gc.freeze()
    np.empty(_REUSED_BYTES, np.uint8)


def _summarise_targets(examples: DataFrame) -> dict[tuple[str, bool], TargetStats]:
    agg_exprs = {
        "rows": "count(*)",
        "mean": aggregates.mean("label"),
        "variance": aggregates.population_variance("label"),
    }
    summary_df = examples.groupBy("name", "held_out").agg(*aliased_columns(agg_exprs))
    split_stats = summary_df.coalesce(1).take(2 * MAX_SETS + 1)
    if len({row.name for row in split_stats}) > MAX_SETS:
        raise ValueError(
            f"more than {MAX_SETS} models to train; check the horizon column"
        )
    if any(row.mean is None or row.variance is None for row in split_stats):
        raise ValueError("the targets are too large for their squares to be summed")
    return {
        (name, held_out): TargetStats(*stats) for name, held_out, *stats in split_stats
    }


def _sum_by_key(
    pairs: Iterable[tuple[Hashable, np.ndarray]],
) -> dict[Hashable, np.ndarray]:
    totals = {}
    for key, value in pairs:
        totals[key] = totals[key] + value if key in totals else value
    return totals
