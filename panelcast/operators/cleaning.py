"""Clean numeric columns: downcast, log-transform, cap, impute and flag, always in that order.

``fit_cleaner`` computes the statistics for all five steps in at most two passes. The resulting
``Cleaner`` is a projection plus one lookup, and can be saved and applied to batch or streaming
DataFrames. Null, NaN and infinity are all treated as missing.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from panelcast.functions.scalar import (
    array,
    clip,
    finite_or_null,
    aliased_columns,
    all_not_null,
    number,
    present,
    quote,
    quote_all,
    with_expressions,
)
from panelcast.operators.lookup import Lookup
from panelcast.operators.statistics import Moments, compute_moments
from panelcast.roles import Roles, require_columns, require_numeric
from panelcast.settings import limit_codegen_method_size
from panelcast.sources.files import CommitLog
from panelcast.sources.scratch import materialize
from panelcast.sources.table import Table

DEFAULT_DEVIATIONS = 3.0
ANOMALY_DEVIATIONS = 3.0

# At or above this missing rate, a feature is flagged and zero-filled instead of mean-imputed.
FLAG_RATE = 0.2
GROUP_MEAN, FLAG_ZERO = "group_mean", "flag_zero"

INT32_RANGE = (-(2**31), 2**31 - 1)
FLOAT32_MAX = 3.4028234663852886e38

# Constant grouping key that treats the whole table as one group when there are no group columns.
_GLOBAL_GROUP_COL = "_whole_table"


@dataclass(frozen=True)
class Cleaning:
    """The columns that each cleaning step applies to. A step with no columns is disabled.

    Attributes:
        narrow: Whether to downcast doubles and longs to 32 bits, except for those in ``spare``.
        log: Columns that get a ``<name>_log`` column, computed before capping and imputation.
        cap: Columns to clip, each mapped to its number of standard deviations.
        fill: Columns to impute, using the means of ``groups`` when the missing rate is low.
        mark: Columns that get a ``<name>_anomaly`` flag.
    """

    narrow: bool = False
    spare: Sequence[str] = ()
    log: Sequence[str] = ()
    cap: Mapping[str, float] = field(default_factory=dict)
    fill: Sequence[str] = ()
    groups: Sequence[str] = ()
    mark: Sequence[str] = ()

    def __post_init__(self) -> None:
        if any(not num_stddevs >= 0 for num_stddevs in self.cap.values()):
            raise ValueError("the number of standard deviations cannot be negative")

    @classmethod
    def from_options(cls, options: Mapping, roles: Roles) -> "Cleaning":
        """Build the cleaning steps from configuration file options.

        ``reduce_memory``, ``handle_missing`` and ``mark_anomalies`` are booleans, ``log_smooth``
        lists columns, and ``cap_outliers`` has ``cols`` and optionally ``std``.
        """
        known = {
            "reduce_memory",
            "log_smooth",
            "cap_outliers",
            "handle_missing",
            "mark_anomalies",
        }
        if unknown := sorted(set(options) - known):
            raise ValueError(f"unknown cleaning options: {unknown}")
        cap_options = options.get("cap_outliers") or {"cols": ()}
        return cls(
            narrow=bool(options.get("reduce_memory")),
            spare=roles.labels,
            log=tuple(options.get("log_smooth") or ()),
            cap=dict.fromkeys(
                cap_options["cols"], cap_options.get("std", DEFAULT_DEVIATIONS)
            ),
            fill=roles.features if options.get("handle_missing") else (),
            groups=roles.groups,
            mark=roles.features if options.get("mark_anomalies") else (),
        )

    @property
    def measured(self) -> list[str]:
        """The columns that need statistics."""
        return list(dict.fromkeys([*self.cap, *self.fill, *self.mark]))


@dataclass(frozen=True)
class ColumnRule:
    """Fitted parameters for one column. The moments describe it after capping and imputation."""

    missing_rate: float | None
    lower_bound: float | None = None
    upper_bound: float | None = None
    fill_rule: str | None = None
    cleaned_mean: float | None = None
    cleaned_stddev: float | None = None

    def capped(self, value: str) -> str:
        """Return a SQL expression that clips ``value`` to the bounds, if there are any."""
        if self.lower_bound is None:
            return value
        return clip(value, self.lower_bound, self.upper_bound)

    def is_anomalous(self, value: str) -> str:
        """Return a SQL predicate for three-sigma outliers, always false for a constant column."""
        if not self.cleaned_stddev:
            return "false"
        threshold = number(ANOMALY_DEVIATIONS * self.cleaned_stddev)
        return f"abs({value} - {number(self.cleaned_mean)}) > {threshold}"


@dataclass(frozen=True)
class Cleaner:
    """Cleaning steps together with their fitted statistics.

    Attributes:
        fitted_rows: The row count of the table used for fitting, if computed. Not saved.
    """

    steps: Cleaning
    rules: Mapping[str, ColumnRule]
    group_means: Lookup | None = None
    fitted_rows: int | None = field(default=None, compare=False)

    def filled_by(self, fill_rule: str) -> list[str]:
        """Return the columns that are imputed with ``fill_rule``."""
        return [
            name for name in self.steps.fill if self.rules[name].fill_rule == fill_rule
        ]

    def apply(self, df: DataFrame, also_flag: Collection[str] = ()) -> DataFrame:
        """Clean a batch or streaming DataFrame. Each row is processed independently.

        Args:
            also_flag: Columns that get a ``<name>_missing`` flag even if they are mean-imputed,
                because a model expects it.
        """
        df = _apply_stateless_steps(df, self.steps)
        missing_flags = {
            f"{name}_missing": f"CAST({present(name)} IS NULL AS INT)"
            for name in self.steps.fill
            if self.rules[name].fill_rule == FLAG_ZERO or name in also_flag
        }
        df = with_expressions(df, {**self.capped_and_zero_filled(), **missing_flags})
        if self.group_means:
            df = self.group_means.attach(_with_group_keys(df, self.steps))
            impute_exprs = {
                name: f"coalesce({quote(name)}, _means.{quote(name)})"
                for name in self.filled_by(GROUP_MEAN)
            }
            df = with_expressions(df, impute_exprs).drop("_means", _GLOBAL_GROUP_COL)
        anomaly_flags = {
            f"{name}_anomaly": f"IF({self.rules[name].is_anomalous(present(name))}, 1, 0)"
            for name in self.steps.mark
        }
        return with_expressions(df, anomaly_flags)

    def capped_and_zero_filled(self) -> dict[str, str]:
        """Return SQL expressions for capping and zero-filling, without group-mean imputation."""
        exprs = {
            name: self.rules[name].capped(present(name))
            for name in (*self.steps.cap, *self.steps.fill)
        }
        for name in self.filled_by(FLAG_ZERO):
            exprs[name] = f"coalesce({exprs[name]}, 0D)"
        return exprs

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the cleaner for ``load``. Rules are written last and reference their group means."""
        commit_log = CommitLog(spark, f"{path}/rules", "json")
        means_dir = None
        if self.group_means:
            means_dir = f"group_means_{len(commit_log) + 1}"
            Table(spark, f"{path}/{means_dir}").replace(self.group_means.table)
        metadata = {
            "steps": asdict(self.steps),
            "rules": {name: asdict(rule) for name, rule in self.rules.items()},
            "group_means": means_dir,
        }
        commit_log.add(json.dumps(metadata, indent=2).encode())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Cleaner":
        """Load the cleaner most recently saved to ``path``."""
        entry = CommitLog(spark, f"{path}/rules", "json").latest()
        if entry is None:
            raise FileNotFoundError(f"no cleaning statistics have been saved to {path}")
        metadata = json.loads(entry)
        steps = Cleaning(**metadata["steps"])
        rules = {name: ColumnRule(**rule) for name, rule in metadata["rules"].items()}
        if metadata["group_means"] is None:
            return cls(steps, rules)
        means_df = Table(spark, f"{path}/{metadata['group_means']}").read()
        return cls(steps, rules, Lookup(means_df, _group_keys(steps)))


def fit_cleaner(df: DataFrame, steps: Cleaning) -> Cleaner:
    """Fit capping bounds, fill rules, group means and anomaly statistics on a DataFrame."""
    df = _apply_stateless_steps(df, steps)
    raw_moments = compute_moments(df, steps.measured)
    rules = {
        name: _build_initial_rule(name, moments, steps)
        for name, moments in raw_moments.items()
    }
    cleaner = Cleaner(steps, rules)
    mean_cols = cleaner.filled_by(GROUP_MEAN)
    refit_cols = [
        name for name in steps.mark if name in steps.cap or name in steps.fill
    ]
    df = with_expressions(df, cleaner.capped_and_zero_filled())

    group_means = None
    if mean_cols:
        keys = _group_keys(steps)
        stats_df = _summarise_groups(
            _with_group_keys(df, steps), keys, mean_cols, refit_cols
        )
        group_means = Lookup(stats_df.select(*quote_all(keys), "_means"), keys)
        cleaned_moments = _pool_group_moments(
            stats_df, {name: raw_moments[name] for name in refit_cols}, rules
        )
    else:
        cleaned_moments = compute_moments(df, refit_cols)
    for name, moments in cleaned_moments.items():
        rules[name] = replace(
            rules[name], cleaned_mean=moments.mean, cleaned_stddev=moments.stddev
        )
    return Cleaner(
        steps,
        rules,
        group_means,
        next((m.row_count for m in raw_moments.values()), None),
    )


def clean(df: DataFrame, steps: Cleaning) -> DataFrame:
    """Fit a cleaner on a DataFrame and apply it to the same data."""
    return fit_cleaner(df, steps).apply(df)


def narrow_numeric(
    df: DataFrame, spare: Collection[str] = (), overflow_column: str | None = None
) -> DataFrame:
    """Downcast doubles to floats and longs to integers, except for the columns in ``spare``.

    Out-of-range values become null instead of wrapping around. ``overflow_column``
    counts those values per row.
    """
    exprs, overflow_flags = {}, ["0"]
    for column in df.schema:
        name = quote(column.name)
        if column.name in spare or not isinstance(
            column.dataType, DoubleType | LongType
        ):
            continue
        if isinstance(column.dataType, DoubleType):
            target_type = "FLOAT"
            in_range = f"abs({name}) <= {number(FLOAT32_MAX)}"
        else:
            target_type, in_range = "INT", fits_int32(name)
        exprs[column.name] = f"CAST(IF({in_range}, {name}, NULL) AS {target_type})"
        overflow_flags.append(
            f"IF({finite_or_null(name)} IS NOT NULL AND NOT ({in_range}), 1, 0)"
        )
    if overflow_column:
        exprs[overflow_column] = " + ".join(overflow_flags)
    return with_expressions(df, exprs)


def fits_int32(value: str) -> str:
    """Return a SQL predicate that checks whether an integer is in the signed 32-bit range."""
    return f"({value} >= {INT32_RANGE[0]} AND {value} <= {INT32_RANGE[1]})"


def add_log_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<name>_log`` as ``log1p`` of each column. It is null for values of -1 and below."""
    require_numeric(df, columns)
    return with_expressions(
        df, {f"{name}_log": f"log1p({present(name)})" for name in columns}
    )


def cap_outliers(
    df: DataFrame, columns: Sequence[str], num_stddevs: float = DEFAULT_DEVIATIONS
) -> DataFrame:
    """Clip each column to within ``num_stddevs`` sample standard deviations of its mean."""
    return clean(df, Cleaning(cap=dict.fromkeys(columns, num_stddevs)))


def fill_missing(
    df: DataFrame, columns: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    """Impute with the group mean, or flag and zero-fill columns that are at least 20% missing.

    Mean imputation leaves a null where the group has no values or a group column is null.
    """
    return clean(df, Cleaning(fill=columns, groups=groups))


def mark_anomalies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<name>_anomaly``: 1 beyond three sample standard deviations from the mean, else 0."""
    return clean(df, Cleaning(mark=columns))


def _apply_stateless_steps(df: DataFrame, steps: Cleaning) -> DataFrame:
    """Apply the steps that need no statistics and validate the columns for the remaining steps."""
    limit_codegen_method_size(df.sparkSession)
    df = add_log_columns(
        narrow_numeric(df, steps.spare) if steps.narrow else df, steps.log
    )
    require_numeric(df, steps.measured)
    require_columns(df, steps.groups)
    return df


def _group_keys(steps: Cleaning) -> list[str]:
    return list(steps.groups) or [_GLOBAL_GROUP_COL]


def _with_group_keys(df: DataFrame, steps: Cleaning) -> DataFrame:
    return df if steps.groups else df.withColumn(_GLOBAL_GROUP_COL, F.lit(0))


def _build_initial_rule(name: str, raw_moments: Moments, steps: Cleaning) -> ColumnRule:
    """Build a column's initial rule from its statistics before capping and imputation."""
    bounds = raw_moments.bounds(steps.cap[name]) if name in steps.cap else None
    fill_rule = None
    if name in steps.fill:
        fill_rule = (
            FLAG_ZERO if (raw_moments.missing_rate or 0.0) >= FLAG_RATE else GROUP_MEAN
        )
    moments = (
        (raw_moments.mean, raw_moments.stddev) if name in steps.mark else (None, None)
    )
    return ColumnRule(
        raw_moments.missing_rate, *(bounds or (None, None)), fill_rule, *moments
    )


def _summarise_groups(
    df: DataFrame,
    keys: Sequence[str],
    mean_cols: Sequence[str],
    refit_cols: Sequence[str],
) -> DataFrame:
    """Compute each group's imputation ``_means`` and its post-imputation ``_moments``.

    Imputing the group mean increases the count but changes neither the mean nor the sum of
    squared deviations, so the moments can be derived without scanning the imputed table.
    """
    means = ", ".join(f"avg({name}) AS {name}" for name in quote_all(mean_cols))
    agg_exprs = {"_means": f"struct({means})"}
    moments = []
    for name in refit_cols:
        count = weight = f"count({quote(name)})"
        if name in mean_cols:
            weight = f"IF({all_not_null(keys)} AND {count} > 0, count(*), {count})"
        sum_squares = f"var_pop({quote(name)}) * {count}"
        moments.append(
            f"struct({weight} AS weight, avg({quote(name)}) AS mean, {sum_squares} AS squares)"
        )
    if moments:
        agg_exprs["_moments"] = array(moments)
    return materialize(df.groupBy(*quote_all(keys)).agg(*aliased_columns(agg_exprs)))


def _pool_group_moments(
    stats_df: DataFrame,
    raw_moments: Mapping[str, Moments],
    rules: Mapping[str, ColumnRule],
) -> dict[str, Moments]:
    """Pool the per-group moments, shifted by each column's raw mean for numerical stability."""
    if not raw_moments:
        return {}
    names = list(raw_moments)
    raw_mean = f"{array(number(moments.mean or 0.0) for moments in raw_moments.values())}[feature]"
    offset = f"(part.mean - {raw_mean})"
    sums = {
        "weight": "sum(part.weight)",
        "shift": f"sum(part.weight * {offset})",
        "squares": f"sum(part.squares + part.weight * {offset} * {offset})",
    }
    variance = "try_divide(greatest(squares - shift * shift / weight, 0), weight - 1)"
    pooled_df = (
        stats_df.selectExpr("posexplode(_moments) AS (feature, part)")
        .where("part.weight > 0")
        .groupBy("feature")
        .agg(*aliased_columns(sums))
        .selectExpr(
            "feature",
            finite_or_null(f"{raw_mean} + shift / weight"),
            finite_or_null(f"sqrt({variance})"),
        )
    )
    cleaned_moments = dict(raw_moments)
    for feature_index, mean, stddev in pooled_df.collect():
        name = names[feature_index]
        if (
            _is_constant_after_cleaning(raw_moments[name], rules[name])
            and stddev is not None
        ):
            mean, stddev = raw_moments[name].mean, 0.0
        cleaned_moments[name] = Moments(mean=mean, stddev=stddev)
    return cleaned_moments


def _is_constant_after_cleaning(raw_moments: Moments, rule: ColumnRule) -> bool:
    """Check whether the cleaned column is constant, which rounding in the pooled sums can hide."""
    has_equal_bounds = (
        rule.lower_bound is not None and rule.lower_bound == rule.upper_bound
    )
    return rule.fill_rule != FLAG_ZERO and (
        raw_moments.low == raw_moments.high or has_equal_bounds
    )
