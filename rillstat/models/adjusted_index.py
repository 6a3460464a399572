"""A monthly concentration index adjusted for changes in the set of sampled sites."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, collect_list, struct, unix_date

from rillstat.distributed.groups import (
    Columns,
    apply_per_group,
    prepend_key_schema,
    prepend_key_columns,
)
from rillstat.operators.cleaning import filter_positive_measurements
from rillstat.schemas import WATER_KEYS
from rillstat.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Mistyped years add many nearly empty months, so sites are processed in chunks spanning at most this many months.
_MAX_DENSE_MONTHS = 500
_RELATIVE_TOLERANCE = 1e-14


def site_adjusted_index(results: DataFrame) -> DataFrame:
    """Compute a monthly index by fitting site and month fixed effects to each site's monthly mean log value.

    Subtracting each site's mean eliminates the site effects and leaves one normal equation per
    month. Each task contributes partial sums for its sites, so the size of the linear system
    depends on the number of months and not on the number of sites.
    """
    per_site = (
        filter_positive_measurements(results)
        .groupBy(*WATER_KEYS, "site_id", unix_date("month_start").alias("month"))
        .agg(avg("log_value").alias("level"))
        .groupBy(*WATER_KEYS, "site_id")
        .agg(collect_list(struct("month", "level")).alias("cells"))
        .drop("site_id")
    )
    equation_schema = (
        "month int, other int, coefficient double, target double, n_sites bigint"
    )
    equations = (
        per_site.mapInArrow(
            _emit_partial_equations,
            prepend_key_schema(per_site, WATER_KEYS, equation_schema),
        )
        .groupBy(*WATER_KEYS, "month", "other")
        .agg(
            *(F.sum(name).alias(name) for name in ("coefficient", "target", "n_sites"))
        )
    )
    return apply_per_group(
        equations,
        WATER_KEYS,
        _solve_month_effects,
        "month_start date, n_sites bigint, month_index double",
    )


def _emit_partial_equations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = (
            batch.select(list(WATER_KEYS))
            .to_pandas()
            .groupby(list(WATER_KEYS), dropna=False)
            .indices
        )
        for row_indices in groups.values():
            sites = pa.table(batch.take(row_indices))
            for entries in _build_normal_equations(sites["cells"].combine_chunks()):
                yield from prepend_key_columns(sites, WATER_KEYS, entries).to_batches()


def _build_normal_equations(site_series: pa.ListArray) -> Iterator[Columns]:
    """Yield the non-zero entries of these sites' normal equations, with per-month totals on the diagonal entries."""
    site_idx = pc.list_parent_indices(site_series).to_numpy()
    site_months = site_series.flatten()
    log_mean = site_months.field("level").to_numpy()
    months, month_idx = np.unique(
        site_months.field("month").to_numpy(), return_inverse=True
    )
    if len(months) > _MAX_DENSE_MONTHS and len(site_series) > 1:
        yield from _build_normal_equations(site_series[: len(site_series) // 2])
        yield from _build_normal_equations(site_series[len(site_series) // 2 :])
        return
    n_months = np.bincount(site_idx)
    n_sites = np.bincount(month_idx)
    incidence = np.zeros((len(site_series), len(months)))
    incidence[site_idx, month_idx] = 1
    overlap = (incidence / n_months[:, None]).T @ incidence
    rhs = np.bincount(
        month_idx, log_mean - (np.bincount(site_idx, log_mean) / n_months)[site_idx]
    )
    row, column = np.nonzero(overlap)
    is_diagonal = row == column
    yield {
        "month": months[row],
        "other": months[column],
        "coefficient": n_sites[row] * is_diagonal - overlap[row, column],
        "target": rhs[row] * is_diagonal,
        "n_sites": n_sites[row] * is_diagonal,
    }


def _solve_month_effects(equations: pa.Table) -> Columns:
    months, row = np.unique(equations["month"].to_numpy(), return_inverse=True)
    column = np.searchsorted(months, equations["other"].to_numpy())
    coefficient = equations["coefficient"].to_numpy()
    rhs = np.bincount(row, equations["target"].to_numpy())
    # Effects of months connected by shared sites are identified only up to a constant. Pin the first
    # month of each connected component to zero for the solve, then centre the component.
    component = _label_connected_components(row, column, len(months))
    is_pinned = component == np.arange(len(months))
    diagonal = np.bincount(row, coefficient * (row == column)) + is_pinned
    effects = _conjugate_gradient(
        lambda x: np.bincount(row, coefficient * x[column]) + is_pinned * x,
        diagonal,
        rhs,
    )
    effects -= (
        np.bincount(component, effects)[component] / np.bincount(component)[component]
    )
    return {
        "month_start": pa.array(months, pa.date32()),
        "n_sites": np.bincount(row, equations["n_sites"].to_numpy()).astype(np.int64),
        "month_index": np.exp(effects),
    }


def _label_connected_components(
    row: np.ndarray, column: np.ndarray, n_months: int
) -> np.ndarray:
    """Label each month with the index of the first month in its connected component."""
    labels = np.arange(n_months)
    while (labels[row] != labels[column]).any():
        np.minimum.at(labels, row, labels[column])
        labels = labels[labels]
    return labels


def _conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` for a sparse, positive definite matrix, preconditioned by its ``diagonal``."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    initial_norm_sq = norm_sq = residual @ direction
    for _ in range(100 + 10 * len(rhs)):
        if norm_sq <= _RELATIVE_TOLERANCE**2 * initial_norm_sq:
            return solution
        product = matvec(direction)
        step = norm_sq / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        norm_sq, prev_norm_sq = residual @ (residual / diagonal), norm_sq
        direction = residual / diagonal + direction * norm_sq / prev_norm_sq
    raise ArithmeticError("The month effects did not converge")
