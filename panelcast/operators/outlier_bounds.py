"""Outlier bounds that are robust to extreme values, computed by iterative sigma clipping.

Heavy-tailed data needs dozens of iterations, and a scan for each would be wasteful. Instead, one
scan aggregates the values into narrow bins and clipping is simulated on the bin statistics. If no
bound ever falls inside a bin, the result is exact. Otherwise the next scan subdivides those bins.
"""

import json
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from panelcast.functions import aggregates
from panelcast.functions.scalar import aliased_columns, with_count_at_or_below
from panelcast.operators.cleaning import DEFAULT_DEVIATIONS
from panelcast.operators.statistics import unpivot_values
from panelcast.roles import require_numeric
from panelcast.sources.records import json_constant, records_to_dataframe

SUBDIVISIONS = 64

# The initial bins are log-spaced, each spanning about 4% of its values' magnitude.
_MAGNITUDES = 2.0 ** np.arange(-16, 48, 1 / 16)
_INITIAL_BIN_EDGES = np.concatenate([-_MAGNITUDES[::-1], [0.0], _MAGNITUDES])

_SCHEMA = (
    "feature_name string, rounds int, kept_values bigint, dropped_values bigint, "
    "lower_bound double, upper_bound double"
)


def compute_sigma_clip_bounds(
    df: DataFrame, columns: Sequence[str], num_stddevs: float = DEFAULT_DEVIATIONS
) -> DataFrame:
    """Sigma-clip each column at ``num_stddevs`` standard deviations until convergence.

    Returns one row per column with the number of iterations that dropped values, the kept and
    dropped counts, and the final bounds.
    """
    require_numeric(df, columns)
    edges = dict.fromkeys(columns, _INITIAL_BIN_EDGES)
    results = {}
    while edges:
        for name, bins in _summarise_bins(df, edges).items():
            results[name], needs_refinement = _simulate_clipping(bins, num_stddevs)
            if needs_refinement.any():
                edges[name] = _subdivide_bins(bins, needs_refinement)
            else:
                del edges[name]
    records = [{"feature_name": name, **results[name]} for name in columns]
    return records_to_dataframe(df.sparkSession, records, _SCHEMA)


def _summarise_bins(
    df: DataFrame, edges: Mapping[str, np.ndarray]
) -> dict[str, np.recarray]:
    """Compute the moments of each column's non-empty bins, in ascending bin order."""
    edges_json = json.dumps([column_edges.tolist() for column_edges in edges.values()])
    values_df = (
        unpivot_values(df, list(edges))
        .where("value IS NOT NULL")
        .withColumn(
            "edges", json_constant(df.sparkSession, edges_json, "array<array<double>>")
        )
    )
    max_edge_count = max(map(len, edges.values()))
    values_df = with_count_at_or_below(
        values_df, "place", "edges[feature]", max_edge_count, "value"
    )
    moment_exprs = {
        "rows": "count(*)",
        "centre": aggregates.mean("value"),
        "variance": aggregates.population_variance("value"),
        "low": "min(value)",
        "high": "max(value)",
    }
    summary = (
        values_df.groupBy("feature", "place")
        .agg(*aliased_columns(moment_exprs))
        .toArrow()
        .sort_by("place")
    )
    bins = np.rec.fromarrays(
        [column.to_numpy() for column in summary], names=summary.column_names
    )
    return {name: bins[bins.feature == index] for index, name in enumerate(edges)}


def _simulate_clipping(
    bins: np.recarray, num_stddevs: float
) -> tuple[dict, np.ndarray]:
    """Clip whole bins by their mean, returning the result and a mask of bins straddling a bound."""
    inlier_mask = np.ones(len(bins), bool)
    needs_refinement = np.zeros(len(bins), bool)
    iterations, lower, upper = 0, None, None
    while (count := int(bins.rows[inlier_mask].sum())) > 1:
        inliers = bins[inlier_mask]
        if inliers.low[0] == inliers.high[-1]:
            lower = upper = float(inliers.low[0])
            break
        mean = np.average(inliers.centre, weights=inliers.rows)
        sum_of_squares = inliers.rows @ (
            inliers.variance + (inliers.centre - mean) ** 2
        )
        threshold = num_stddevs * np.sqrt(sum_of_squares / (count - 1))
        lower = float(mean - threshold)
        upper = float(mean + threshold)
        min_side, max_side, mean_side = (
            np.sign(value - mean) * (np.abs(value - mean) > threshold)
            for value in (bins.low, bins.high, bins.centre)
        )
        needs_refinement |= inlier_mask & (min_side < max_side)
        outlier_mask = inlier_mask & (np.abs(mean_side) > 0)
        if not outlier_mask.any():
            break
        inlier_mask &= ~outlier_mask
        iterations += 1
    result = {
        "rounds": iterations,
        "kept_values": count,
        "dropped_values": int(bins.rows[~inlier_mask].sum()),
        "lower_bound": lower if count > 1 else None,
        "upper_bound": upper if count > 1 else None,
    }
    return result, needs_refinement


def _subdivide_bins(bins: np.recarray, needs_refinement: np.ndarray) -> np.ndarray:
    """Return finer bin edges, also splitting adjacent bins since refinement shifts the bounds."""
    refine_mask = (
        needs_refinement | np.roll(needs_refinement, 1) | np.roll(needs_refinement, -1)
    )
    refined_edges = np.linspace(
        bins.low[refine_mask], bins.high[refine_mask], SUBDIVISIONS + 1
    )
    return np.union1d(bins.low, refined_edges)
