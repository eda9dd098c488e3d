"""Helpers for building small test DataFrames. All generated data is synthetic."""

import datetime
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelcast import Roles
from panelcast.sources.catalog import Source
from panelcast.sources.records import records_to_dataframe

NAN, INF = math.nan, math.inf

SIGNAL_ROLES = Roles(
    "id", "t", "lead", "y", groups=["g"], features=["a", "b", "noise", "patchy"]
)
SIGNAL_SCHEMA = (
    "id bigint, t bigint, g string, lead bigint, "
    "a double, b double, noise double, patchy double, y double"
)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries."""
    column_names = StructType.fromDDL(schema).names
    records = (
        row if isinstance(row, Mapping) else dict(zip(column_names, row))
        for row in rows
    )
    return records_to_dataframe(spark, records, schema)


def collect_column(df: DataFrame, column: str, by: str = "id") -> list:
    """Collect a column's values, sorted by the ``by`` column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[by])]


def make_date(days: int) -> datetime.date:
    """Return the date ``days`` days after 2024-01-01."""
    return datetime.date(2024, 1, 1) + datetime.timedelta(days=days)


def make_timestamp(seconds: float) -> datetime.datetime:
    """Return the timestamp ``seconds`` seconds after 2024-07-01 00:00 UTC."""
    return datetime.datetime(2024, 7, 1, tzinfo=datetime.UTC) + datetime.timedelta(
        seconds=seconds
    )


def make_messy_rows(num_rows: int, seed: int = 0, copies: int = 0) -> list[dict]:
    """Generate rows of ``id``, ``t``, ``g``, ``x`` and ``level`` that cover edge cases.

    The data is skewed: group ``big`` holds about half of the rows. It includes null times and
    groups, near-identical group names, null, NaN and infinite values, many ties in ``level``,
    and duplicate rows. ``copies`` adds that many extra duplicates of a single row.
    """
    rng = random.Random(seed)
    rows = [
        {
            "id": 5_000_000_000 + i,
            "t": None if rng.random() < 0.02 else rng.randrange(4),
            "g": rng.choice(
                ["big"] * 6 + ["Big", "big ", "", "it's ${g}\\", "é", None]
            ),
            "x": (
                rng.choice([None, NAN, INF, -INF])
                if rng.random() < 0.03
                else rng.gauss(0, 9)
            ),
            "level": rng.choice([1, 1, 1, 1, 2, 3, None]),
        }
        for i in range(num_rows)
    ]
    rows[0] |= {"t": 1, "g": "big", "x": 2.5}
    rows += rng.sample(rows, num_rows // 20) + [rows[0]] * copies
    rng.shuffle(rows)
    return rows


MESSY_SCHEMA = "id bigint, t bigint, g string, x double, level bigint"


def make_signal_rows(
    num_rows: int, seed: int = 0, leads: Sequence[int | None] = (1, 2)
) -> list[dict]:
    """Generate rows whose target depends on ``a`` and ``b``, negated for odd leads."""
    rng = random.Random(seed)
    rows = []
    for i in range(num_rows):
        a = rng.gauss(0, 1)
        b = rng.uniform(-2, 2)
        lead = leads[i % len(leads)]
        rows.append(
            {
                "id": seed * 1_000_000 + i,
                "t": seed * 1000 + i // 20,
                "g": rng.choice(["north", "south", None]),
                "lead": lead,
                "a": rng.choice([None, NAN, INF]) if rng.random() < 0.03 else a,
                "b": b,
                "noise": rng.gauss(0, 1),
                "patchy": None if rng.random() < 0.4 else rng.random(),
                "y": (-1) ** (lead or 0) * (2 * a + abs(b)) + rng.gauss(0, 0.2),
            }
        )
    return rows


def append_source_file(
    spark: SparkSession, data_dir: Path, source: Source, rows: Iterable[Mapping]
) -> None:
    """Append a Parquet file to a source's directory. Columns missing from a row are null."""
    source_dir = data_dir / f"{source.name}.parquet"
    source_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(source_dir.iterdir()))
    pq.write_table(
        make_df(spark, source.schema, rows).toArrow(),
        source_dir / f"{file_index}.parquet",
    )


def stored_rows(data_dir: str, source: Source) -> list[dict]:
    """Read a sample table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{source.name}.parquet").to_pylist()
