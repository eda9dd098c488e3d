"""Column roles and schema validation for panels."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType


@dataclass(frozen=True)
class Roles:
    """The column roles of a panel.

    Attributes:
        key: The row identifier. Rows with the same key are treated as duplicates.
        time: Any sortable column. Ties are broken by the key.
        horizon: Selects the model. It is only an identifier; targets are never shifted by it.
        target: The numeric column to predict.
        groups: The grouping keys for group means and cross-sections.
        features: The columns that are imputed and checked for anomalies.
        ids: Additional identifiers, such as the series ID. Never used as model inputs.
    """

    key: str
    time: str
    horizon: str
    target: str
    groups: tuple[str, ...] = ()
    features: tuple[str, ...] = ()
    ids: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        for name in ("groups", "features", "ids"):
            if isinstance(getattr(self, name), str):
                raise ValueError(f"{name} must be a list of column names")
            object.__setattr__(self, name, tuple(getattr(self, name)))
        conflicts = sorted(set(self.features) & {*self.labels, self.target})
        if conflicts:
            raise ValueError(
                f"columns cannot be features and have another role: {conflicts}"
            )

    @property
    def order(self) -> tuple[str, str]:
        """The sort keys that order rows chronologically."""
        return (self.time, self.key)

    @property
    def series(self) -> tuple[str, ...]:
        """The key columns that identify a time series."""
        return (*self.ids, self.horizon)

    @property
    def labels(self) -> tuple[str, ...]:
        """The identifier columns of a row. Cleaning never modifies them."""
        return tuple(
            dict.fromkeys([self.key, *self.ids, self.time, *self.groups, self.horizon])
        )

    @property
    def for_training(self) -> tuple[str, ...]:
        """The role columns required for training and cross-validation."""
        return tuple(dict.fromkeys([*self.order, self.horizon, self.target]))

    def check(self, panel: DataFrame, needs_target: bool = True) -> DataFrame:
        """Validate that the panel has every role column and numeric features, then return it."""
        require_columns(panel, self.labels)
        require_numeric(
            panel, (*self.features, self.target) if needs_target else self.features
        )
        return panel

    def inputs(self, panel: DataFrame) -> list[str]:
        """Return the model inputs: all but the identifier and target columns, in schema order."""
        input_columns = [
            name for name in panel.columns if name not in (*self.labels, self.target)
        ]
        require_numeric(panel, input_columns)
        return input_columns


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of the columns is missing from the DataFrame."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")


def require_numeric(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` unless all the columns exist and are numeric or boolean."""
    columns = list(columns)
    require_columns(df, columns)
    numeric_types = NumericType | BooleanType
    non_numeric = [
        name
        for name in columns
        if not isinstance(df.schema[name].dataType, numeric_types)
    ]
    if non_numeric:
        raise ValueError(f"columns are not numeric: {non_numeric}")
