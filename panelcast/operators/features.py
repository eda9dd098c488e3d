"""Add features to a panel with as few shuffles as their dependencies allow."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import groupby, pairwise

from pyspark.sql import DataFrame

from panelcast.concurrency import run_concurrently, map_concurrently
from panelcast.functions.scalar import quote, quote_all, with_expressions
from panelcast.operators import cross_section, rolling
from panelcast.operators.chunks import (
    CHUNK_COL,
    TASK_COL,
    SkewedGroups,
    SharedSampleSplitter,
    Split,
    Splitter,
)
from panelcast.operators.ordering import (
    COPY_ID_COL,
    WindowOrdering,
    apply_chunked_windows,
    add_copy_id,
)
from panelcast.roles import require_columns, require_numeric
from panelcast.sources.scratch import materialize

FEATURE_TYPES = (*rolling.SUFFIXES, *cross_section.SUFFIXES)


@dataclass(frozen=True)
class Feature:
    """Specification of a derived column.

    Attributes:
        kind: One of ``FEATURE_TYPES``.
        source: A numeric column, or the name of an earlier feature.
        length: The rolling window size in rows, or the differencing lag. The lag defaults to 1
            and looks ahead if negative.
        by: For time-series features, the partition columns; if empty, the whole table is one
            series. For cross-sectional features, the group columns; if empty, all rows with the
            same time form one cross-section.
        alias: Overrides the default output column name.
    """

    kind: str
    source: str
    length: int | None = None
    by: Sequence[str] = ()
    alias: str | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "by", tuple(dict.fromkeys(self.by)))
        if self.kind not in FEATURE_TYPES:
            raise ValueError(f"unknown feature type: {self.kind!r}")
        if self.kind == "differencing":
            object.__setattr__(
                self, "length", 1 if self.length is None else self.length
            )
        elif self.runs_along_time and (self.length is None or self.length < 1):
            raise ValueError(f"{self.kind} needs a positive length, not {self.length}")

    @classmethod
    def from_options(cls, options: Mapping, groups: Sequence[str]) -> "Feature":
        """Parse a feature from a configuration entry.

        ``type`` and ``col`` are required. Time-series features also accept ``partition_by`` and
        ``n`` (``order`` for differencing). Cross-sectional features accept ``group_cols`` to
        override the panel's groups. Other keys are rejected, since ignoring them would compute
        a different feature than intended.
        """
        kind = options.get("type")
        source = options.get("col")
        length_key = "order" if kind == "differencing" else "n"
        allowed_keys = (
            [length_key, "partition_by"] if kind in rolling.SUFFIXES else ["group_cols"]
        )
        if kind in FEATURE_TYPES and (
            unknown_keys := sorted(set(options) - {"type", "col", *allowed_keys})
        ):
            raise ValueError(f"{kind} takes {allowed_keys}, not {unknown_keys}")
        if kind in rolling.SUFFIXES:
            return cls(
                kind, source, options.get(length_key), options.get("partition_by") or ()
            )
        group_cols = options.get("group_cols")
        return cls(kind, source, by=groups if group_cols is None else group_cols)

    @property
    def runs_along_time(self) -> bool:
        """True for differencing and rolling windows, false for cross-sectional features."""
        return self.kind in rolling.SUFFIXES

    @property
    def name(self) -> str:
        """The output column name."""
        if self.alias:
            return self.alias
        if self.runs_along_time:
            return f"{self.source}_{rolling.SUFFIXES[self.kind]}_{self.length}"
        return f"{self.source}_{cross_section.SUFFIXES[self.kind]}"

    def scope(self, time_col: str) -> tuple[str, ...]:
        """Return the partition columns the feature is computed over."""
        return (
            self.by
            if self.runs_along_time
            else tuple(dict.fromkeys([*self.by, time_col]))
        )


def add_features(
    df: DataFrame,
    features: Sequence[Feature],
    time_col: str,
    key: str,
    distinct: bool = False,
    row_count: int | None = None,
) -> DataFrame:
    """Add features in list order. A feature may read an earlier one or overwrite its column.

    Series are ordered by ``time_col``, nulls last, and then by ``key``. The DataFrame is scanned
    more than once, so materialize it first if it is expensive to compute.

    Args:
        distinct: Deduplicate by key. Otherwise duplicates are kept, sort next to each other and
            all contribute to the results.
        row_count: The input row count, if known. Saves a scan and only affects load balancing.
    """
    validate_features(df, features, time_col, key)
    if not features:
        return df.dropDuplicates([key]) if distinct else df
    aliased_features = assign_unique_columns(features)
    stages = _plan_stages(aliased_features, time_col)
    df = _run_stages(
        _build_splitter(df, stages, time_col, row_count),
        stages,
        time_col,
        key,
        distinct,
    )
    output_exprs = {
        feature.name: quote(aliased.name)
        for feature, aliased in zip(features, aliased_features)
    }
    return with_expressions(df, output_exprs).drop(
        COPY_ID_COL, *(aliased.name for aliased in aliased_features)
    )


def validate_features(
    df: DataFrame, features: Sequence[Feature], time_col: str, key: str
) -> None:
    """Raise if a required input column is missing or a source column is not numeric."""
    require_columns(
        df, [time_col, key, *(name for feature in features for name in feature.by)]
    )
    require_numeric(df, get_source_columns(features))


def get_source_columns(features: Sequence[Feature]) -> list[str]:
    """Return the source columns read from the input table rather than from earlier features."""
    derived_cols, source_cols = set(), {}
    for feature in features:
        if feature.source not in derived_cols:
            source_cols[feature.source] = None
        derived_cols.add(feature.name)
    return list(source_cols)


def get_required_columns(
    features: Sequence[Feature], time_col: str, key: str
) -> list[str]:
    """Return all input columns required to compute the features."""
    partition_cols = [name for feature in features for name in feature.by]
    return list(
        dict.fromkeys([key, time_col, *partition_cols, *get_source_columns(features)])
    )


def assign_unique_columns(
    features: Iterable[Feature], prefix: str = "_feature_"
) -> list[Feature]:
    """Alias each distinct feature to a numbered column so reused names don't overwrite results."""
    alias_by_name = {}
    alias_by_spec = {}
    aliased_features = []
    for feature in features:
        spec = replace(
            feature,
            source=alias_by_name.get(feature.source, feature.source),
            alias=None,
        )
        alias_by_name[feature.name] = alias_by_spec.setdefault(
            spec, f"{prefix}{len(alias_by_spec)}"
        )
        aliased_features.append(replace(spec, alias=alias_by_name[feature.name]))
    return aliased_features


def get_total_window_extent(features: Iterable[Feature]) -> tuple[int, int]:
    """Return the maximum lookback and lookahead in rows for a series, including chained features."""
    extents, lookback, lookahead = {}, 0, 0
    for feature in features:
        extent = rolling.reach(feature.kind, feature.length)
        source_extent = extents.get(feature.source, (0, 0))
        extents[feature.name] = (
            extent[0] + source_extent[0],
            extent[1] + source_extent[1],
        )
        lookback = max(lookback, extents[feature.name][0])
        lookahead = max(lookahead, extents[feature.name][1])
    return lookback, lookahead


@dataclass
class _Stage:
    """Features that share one shuffle. Each layer may depend on earlier layers."""

    runs_along_time: bool
    scope: tuple[str, ...]
    layers: list[list[Feature]] = field(default_factory=list)

    @property
    def reach(self) -> tuple[int, int]:
        return get_total_window_extent(
            feature for layer in self.layers for feature in layer
        )

    @property
    def among_peers(self) -> cross_section.RequestedFeatures:
        return {
            feature.name: (feature.kind, feature.source) for feature in self.layers[0]
        }

    def reads_only(self, columns: Sequence[str]) -> bool:
        return all(feature.source in columns for feature in self.layers[0])

    def in_window(
        self, df: DataFrame, window: WindowOrdering, number_copies: bool
    ) -> DataFrame:
        if number_copies:
            # Duplicates get different results here, so later windows must use the same order.
            copy_id_expr = f"row_number() {window.over()} - rank() {window.over()}"
            df = with_expressions(df, {COPY_ID_COL: copy_id_expr})
        for layer in self.layers:
            features = {f.name: (f.kind, f.source, f.length) for f in layer}
            df = rolling.in_window(df, window, self.scope, features)
        return df


def _plan_stages(features: Sequence[Feature], time_col: str) -> list[_Stage]:
    """Group features into stages by scope, batching those whose dependencies are satisfied."""
    pending, stages = list(dict.fromkeys(features)), []
    while pending:
        stage = _Stage(pending[0].runs_along_time, pending[0].scope(time_col))
        while stage.runs_along_time or not stage.layers:
            pending_names = {feature.name for feature in pending}
            layer = [
                feature
                for feature in pending
                if feature.runs_along_time == stage.runs_along_time
                and feature.scope(time_col) == stage.scope
                and feature.source not in pending_names
            ]
            if not layer:
                break
            stage.layers.append(layer)
            pending = [feature for feature in pending if feature not in layer]
        stages.append(stage)
    return stages


def _can_share_chunks(stages: Sequence[_Stage]) -> bool:
    """Return whether a cross-sectional stage directly follows an unpartitioned window stage."""
    return any(
        not stage.scope and not next_stage.runs_along_time
        for stage, next_stage in pairwise(stages)
    )


def _build_splitter(
    df: DataFrame, stages: Sequence[_Stage], time_col: str, row_count: int | None
) -> Splitter:
    """Build a splitter that shares one sample across all groupings used to plan the stages."""
    groupings = [stage.scope for stage in stages]
    if _can_share_chunks(stages):
        groupings.append((time_col,))
    added_cols = [
        COPY_ID_COL,
        *(f.name for stage in stages for layer in stage.layers for f in layer),
    ]
    return SharedSampleSplitter(df, groupings, len(added_cols), row_count)


def _run_stages(
    splitter: Splitter,
    stages: Sequence[_Stage],
    time_col: str,
    key: str,
    distinct: bool,
) -> DataFrame:
    df = splitter.rows
    section_scopes = [stage.scope for stage in stages if not stage.runs_along_time]
    if _can_share_chunks(stages):
        # Whole-table chunks aligned to time boundaries also keep cross-sections intact.
        skewed_groups = splitter.crowded_in_each([*section_scopes, (time_col,)])
        splits = _plan_series_splits(
            splitter, stages, [time_col, key], aligned=not skewed_groups[(time_col,)]
        )
    else:
        splits, skewed_groups = run_concurrently(
            df.sparkSession,
            lambda: _plan_series_splits(splitter, stages, [time_col, key]),
            lambda: splitter.crowded_in_each(section_scopes),
        )
    # If duplicates are too numerous for one task, drop them or assign copy IDs before any window.
    has_skewed_duplicates = any(split.tied for split in splits.values())
    if has_skewed_duplicates and distinct:
        splits = _plan_series_splits(splitter, stages, [time_col, key], distinct=True)
    elif has_skewed_duplicates:
        df = add_copy_id(df)
        splitter = Splitter(df, splitter.row_count)
        splits = _plan_series_splits(splitter, stages, [time_col, key, COPY_ID_COL])
    deduplicate_in_first_window = (
        distinct and stages[0].runs_along_time and not has_skewed_duplicates
    )
    if distinct and not deduplicate_in_first_window:
        df = df.dropDuplicates([key])

    materialized_splitter = None if distinct else splitter
    prev_shuffle_keys = None
    for stage, shuffle_keys in zip(stages, _shared_shuffle_keys(stages, skewed_groups)):
        df = df if shuffle_keys else df.drop(CHUNK_COL)
        if shuffle_keys != prev_shuffle_keys:
            df = df.drop(TASK_COL)
            if shuffle_keys and CHUNK_COL not in df.columns:
                df = splitter.spread_whole(df, shuffle_keys)
        chunk_cols = [name for name in (CHUNK_COL, TASK_COL) if name in df.columns]
        prev_shuffle_keys = shuffle_keys
        tie_breakers = [COPY_ID_COL] if COPY_ID_COL in df.columns else []
        if stage.runs_along_time:
            deduplicate = deduplicate_in_first_window and stage is stages[0]
            window_fn = partial(
                stage.in_window, number_copies=not (distinct or tie_breakers)
            )
            df = apply_chunked_windows(
                df, splits[stage.scope], window_fn, tie_breakers, deduplicate
            )
        elif not skewed_groups[stage.scope]:
            df = cross_section.add_section_features(
                df, [*stage.scope, *chunk_cols], stage.among_peers
            )
        else:
            if not materialized_splitter or not stage.reads_only(
                materialized_splitter.rows.columns
            ):
                df = materialize(df)
                materialized_splitter = Splitter(df)
            df = cross_section.add_skewed_section_features(
                df,
                materialized_splitter,
                skewed_groups[stage.scope],
                stage.among_peers,
                [key, *tie_breakers],
            )
    return df.drop(CHUNK_COL, TASK_COL)


def _shared_shuffle_keys(
    stages: Sequence[_Stage], skewed_groups: Mapping[tuple[str, ...], SkewedGroups]
) -> Iterator[tuple[str, ...] | None]:
    """Yield the shuffle keys for each unskewed cross-sectional stage, and None for other stages.

    Consecutive unskewed stages share a shuffle when one's cross-sections contain the others'.
    """
    for is_split, stage_group in groupby(
        stages, lambda s: s.runs_along_time or bool(skewed_groups[s.scope])
    ):
        scopes = [stage.scope for stage in stage_group]
        for scope in scopes:
            yield (
                None
                if is_split
                else min((keys for keys in scopes if {*keys} <= {*scope}), key=len)
            )


def _plan_series_splits(
    splitter: Splitter,
    stages: Sequence[_Stage],
    order_cols: Sequence[str],
    distinct: bool = False,
    aligned: bool = False,
) -> dict[tuple[str, ...], Split]:
    """Plan one split per time-series scope from the input, since no feature changes its keys."""
    extents = {}
    for stage in stages:
        if stage.runs_along_time:
            extents[stage.scope] = tuple(
                map(max, stage.reach, extents.get(stage.scope, (0, 0)))
            )

    def plan_split(scope: tuple[str, ...]) -> Split:
        return splitter.plan(
            scope, order_cols, *extents[scope], distinct, aligned and not scope
        )

    return map_concurrently(splitter.rows.sparkSession, plan_split, extents)
