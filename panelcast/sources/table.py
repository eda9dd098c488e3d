"""Parquet tables with atomic commits, so any job can be safely interrupted and rerun."""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.functions.scalar import quote_all
from panelcast.sources.files import Folder, CommitLog

DELETED_COL = "_deleted"
_WRITE_ID = "write_id"

# Maximum number of append or upsert folders before the most recent ones are compacted.
MAX_FOLDERS = 16

# Rows per Parquet page, which is the data skipping granularity of a clustered table.
_PAGE_ROWS = 2048


@dataclass(frozen=True)
class _Commit:
    """A table snapshot that lists its data folders, oldest first, with their sizes in bytes."""

    number: int = 0
    schema: dict = field(default_factory=dict)
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    rows: Mapping[str, int] = field(default_factory=dict)
    upserts: Mapping[str, int] = field(default_factory=dict)
    last_batch: int = -1

    def row_schema(self) -> StructType:
        return StructType.fromJson(self.schema).toNullable()

    def upsert_schema(self) -> StructType:
        return self.row_schema().add(DELETED_COL, "boolean")


class Table:
    """A Parquet table with a commit log that tracks its active data folders.

    Each write goes to a new subfolder and is committed atomically by one log entry. Readers always
    see a consistent snapshot, and nothing is overwritten or deleted. Upserts are merge-on-read:
    only the changed rows are written, and ``read`` merges them with the base data.

    Streaming writes pass their ``batch`` ID for idempotency, so replayed batches are skipped.

    The files of a ``clustered`` table are sorted by its key, so a filter on the first key column
    can skip most of them, including upsert files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        clustered: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.clustered = clustered
        self._journal = CommitLog(spark, f"{path}/_commits", "json")

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return len(self._journal) > 0

    def has_batch(self, batch: int) -> bool:
        """Return whether the given micro-batch has already been committed."""
        return batch <= self._current().last_batch

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        commit = self._current()
        if not commit.number:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        base_df = self._scan(commit.rows, commit.row_schema()).drop(_WRITE_ID)
        if not commit.upserts:
            return base_df
        changes_df = self._latest_changes(commit, list(commit.upserts))
        unchanged_df = base_df.join(changes_df, commit.key, "left_anti").select(
            *quote_all(base_df.columns)
        )
        return unchanged_df.union(
            changes_df.where(f"NOT {DELETED_COL}").drop(DELETED_COL)
        )

    def replace(
        self,
        rows: DataFrame,
        batch: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> "Table":
        """Replace the table's contents with ``rows``."""
        if commit := self._next_commit(rows, batch):
            commit = replace(
                commit, schema=rows.schema.jsonValue(), partition_by=partition_by
            )
            self._publish(replace(commit, rows=self._write(rows, commit), upserts={}))
        return self

    def append(
        self,
        rows: DataFrame,
        batch: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> "Table":
        """Append to a table that does not use upserts. The first write sets the partitioning."""
        if not self.exists():
            return self.replace(rows, batch, partition_by)
        if commit := self._next_commit(rows, batch):
            if commit.key:
                raise ValueError(f"{self.path} takes upserts, not appends")
            new_folders = self._write(rows.to(commit.row_schema()), commit)
            self._publish(replace(commit, rows={**commit.rows, **new_folders}))
            self._merge_small_writes()
        return self

    def upsert(self, rows: DataFrame, batch: int | None = None) -> "Table":
        """Insert or update rows by key. The input must have at most one row per key.

        Rows whose optional ``_deleted`` column is true are tombstones that delete their key.
        """
        if not self.key:
            raise ValueError(f"upserts need the key of {self.path}")
        if DELETED_COL not in rows.columns:
            rows = rows.withColumn(DELETED_COL, F.lit(False))
        if not self.exists():
            return self.replace(
                rows.where(f"NOT {DELETED_COL}").drop(DELETED_COL), batch
            )
        if commit := self._next_commit(rows, batch):
            new_folders = self._write(rows.to(commit.upsert_schema()), commit)
            self._publish(
                replace(commit, key=self.key, upserts={**commit.upserts, **new_folders})
            )
            self._merge_small_writes()
        return self

    def compact(self) -> "Table":
        """Rewrite the table as a single folder that any Parquet reader can open."""
        return self.replace(self.read(), partition_by=self._current().partition_by)

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned folders for a retention job to delete once reads finish."""
        commit = self._current()
        in_progress_prefix = f"{_WRITE_ID}={commit.number + 1:08d}"
        return [
            f"{self.path}/{name}"
            for name in Folder(self.spark, self.path).names()
            if _WRITE_ID < name < in_progress_prefix
            and name not in (*commit.rows, *commit.upserts)
        ]

    def _merge_small_writes(self) -> None:
        """Compact recent folders, adding an older one only if the newer data is at least as big."""
        commit = self._current()
        sizes = {**commit.rows, **commit.upserts}
        if len(sizes) <= MAX_FOLDERS:
            return
        to_keep = list(sizes)
        to_merge = [to_keep.pop(), to_keep.pop()]
        while to_keep and sizes[to_keep[-1]] <= sum(sizes[name] for name in to_merge):
            to_merge.append(to_keep.pop())
        commit = replace(commit, number=commit.number + 1)
        if not commit.upserts:
            merged = self._write(
                self._scan(to_merge, commit.row_schema()).drop(_WRITE_ID), commit
            )
            self._publish(
                replace(commit, rows={name: sizes[name] for name in to_keep} | merged)
            )
        elif to_merge[-1] in commit.upserts:
            merged = self._write(self._latest_changes(commit, to_merge), commit)
            retained_upserts = {
                name: sizes[name] for name in to_keep if name in commit.upserts
            }
            self._publish(replace(commit, upserts=retained_upserts | merged))
        else:
            self.compact()

    def _latest_changes(self, commit: _Commit, folders: Sequence[str]) -> DataFrame:
        changes_df = self._scan(folders, commit.upsert_schema())
        if len(folders) == 1:
            return changes_df.drop(_WRITE_ID)
        columns = commit.upsert_schema().names
        value_struct = F.struct(
            *quote_all(name for name in columns if name not in commit.key)
        )
        latest_df = changes_df.groupBy(*quote_all(commit.key)).agg(
            F.max_by(value_struct, _WRITE_ID).alias("_row")
        )
        return latest_df.select(*quote_all(commit.key), "_row.*").select(
            *quote_all(columns)
        )

    def _current(self) -> _Commit:
        entry = self._journal.latest()
        return _Commit(**json.loads(entry)) if entry else _Commit()

    def _next_commit(self, rows: DataFrame, batch: int | None) -> _Commit | None:
        commit = self._current()
        if batch is None:
            return replace(commit, number=commit.number + 1)
        if batch > commit.last_batch:
            return replace(commit, number=commit.number + 1, last_batch=batch)
        # Consume the replayed batch: Spark only commits streaming state for fully computed batches.
        rows.write.format("noop").mode("append").save()
        return None

    def _write(self, rows: DataFrame, commit: _Commit) -> dict[str, int]:
        name = f"{_WRITE_ID}={commit.number:08d}-{uuid.uuid4().hex[:12]}"
        if self.clustered:
            _write_sorted(rows, self.key, commit.partition_by, f"{self.path}/{name}")
        else:
            rows.write.partitionBy(list(commit.partition_by)).parquet(
                f"{self.path}/{name}"
            )
        return {name: Folder(self.spark, f"{self.path}/{name}").size()}

    def _publish(self, commit: _Commit) -> None:
        self._journal.add(json.dumps(asdict(commit)).encode(), commit.number)

    def _scan(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        schema = schema.add(_WRITE_ID, "string")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*(f"{self.path}/{name}" for name in folders))
        return df.select(*quote_all(schema.names))


def _write_sorted(
    rows: DataFrame, sort_by: Sequence[str], partition_by: Sequence[str], path: str
) -> None:
    """Write sorted Parquet files with small pages, so min/max statistics enable data skipping."""
    writer = rows.orderBy(*quote_all(sort_by)).write.option(
        "parquet.page.row.count.limit", _PAGE_ROWS
    )
    # Parquet stores no statistics for INT96, Spark's default output type for timestamps.
    conf = rows.sparkSession.conf
    conf_key = "spark.sql.parquet.outputTimestampType"
    previous_value = conf.get(conf_key)
    conf.set(conf_key, "TIMESTAMP_MICROS")
    try:
        writer.partitionBy(list(partition_by)).parquet(path)
    finally:
        conf.set(conf_key, previous_value)
