"""The input tables of the fund forecasting jobs, with their declared schemas and roles."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.scalar import quote
from panelcast.roles import Roles, require_columns

# Maximum input bytes per micro-batch when a stream has a backlog.
BYTES_PER_TRIGGER = 64 * 2**30

FUND_FEATURES = ("price", "ret", "volume", "spread", "consensus", "rating")
FACTORS = tuple(f"f{i:02d}" for i in range(1, 41))

FUND_ROLES = Roles(
    key="row_id",
    time="obs_date",
    horizon="horizon",
    target="target_value",
    groups=("market", "sector"),
    features=FUND_FEATURES,
    ids=("series_id",),
)
FACTOR_ROLES = Roles(
    key="sample_key",
    time="time_idx",
    horizon="lead_steps",
    target="target_value",
    groups=("cohort",),
    features=FACTORS,
)


@dataclass(frozen=True)
class Source:
    """A Parquet file or folder named ``<name>.parquet`` in a data folder."""

    name: str
    types: Mapping[str, str]
    roles: Roles | None = None

    @property
    def schema(self) -> str:
        """The declared schema as a DDL string."""
        return ", ".join(f"{quote(name)} {dtype}" for name, dtype in self.types.items())

    def with_horizon(self, column: str) -> "Source":
        """Return a copy of this source for files whose horizon column is named ``column``."""
        types = {
            column if n == self.roles.horizon else n: dtype
            for n, dtype in self.types.items()
        }
        return Source(self.name, types, replace(self.roles, horizon=column))

    def read(
        self, spark: SparkSession, data_dir: str, undeclared: bool = False
    ) -> DataFrame:
        """Read the table, raising an error for a missing column instead of reading it as nulls.

        Args:
            undeclared: Also keep columns that are not in the declared schema.
        """
        path = f"{data_dir}/{self.name}.parquet"
        raw_df = spark.read.parquet(path)
        require_columns(raw_df, self.types)
        if self.roles:
            self.roles.check(raw_df, needs_target=self.roles.target in self.types)
        return raw_df if undeclared else spark.read.schema(self.schema).parquet(path)

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a streaming file source."""
        # A file stream rejects a single file path, but accepts a glob pattern that matches it.
        glob_pattern = f"{data_dir}/{{{self.name}.parquet}}"
        reader = spark.readStream.schema(self.schema)
        return reader.option("maxBytesPerTrigger", BYTES_PER_TRIGGER).parquet(
            glob_pattern
        )


_FUND_COLUMNS = {
    "row_id": "bigint",
    "series_id": "bigint",
    "obs_date": "date",
    "market": "string",
    "sector": "string",
    "horizon": "bigint",
    "price": "double",
    "ret": "double",
    "volume": "bigint",
    "spread": "double",
    "consensus": "double",
    "rating": "bigint",
}
_FACTOR_COLUMNS = {
    "sample_key": "string",
    "time_idx": "bigint",
    "cohort": "string",
    "lead_steps": "bigint",
    **dict.fromkeys(FACTORS, "double"),
}

PANEL_TRAIN = Source(
    "panel_train", {**_FUND_COLUMNS, "target_value": "double"}, FUND_ROLES
)
PANEL_TEST = Source("panel_test", _FUND_COLUMNS, FUND_ROLES)
FACTOR_TRAIN = Source(
    "factor_train", {**_FACTOR_COLUMNS, "target_value": "double"}, FACTOR_ROLES
)
FACTOR_TEST = Source("factor_test", _FACTOR_COLUMNS, FACTOR_ROLES)
PANEL_CHANGES = Source(
    "panel_changes",
    {
        "change_id": "bigint",
        "change_type": "string",
        "changed_at": "timestamp",
        **PANEL_TRAIN.types,
        "reason": "string",
    },
)
PANEL_LINES = Source(
    "panel_lines", {"line_id": "bigint", "file_name": "string", "line_text": "string"}
)
LATE_LABELS = Source(
    "late_labels",
    {
        "label_id": "bigint",
        "row_id": "bigint",
        "reported_at": "timestamp",
        "target_value": "double",
    },
)
PRICE_TICKS = Source(
    "price_ticks",
    {
        "tick_id": "bigint",
        "series_id": "bigint",
        "tick_time": "timestamp",
        "received_at": "timestamp",
        "price": "double",
        "signed_qty": "bigint",
    },
)
FEATURE_SPECS = Source(
    "feature_specs",
    {
        "spec_id": "bigint",
        "feature_type": "string",
        "source_col": "string",
        "n_rows": "int",
        "group_cols": "array<string>",
    },
)
