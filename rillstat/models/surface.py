"""Spatial interpolation of expected concentration between monitored sites.

A site's mean log value is modelled as an overall mean, plus a random effect for each nested grid
cell that contains it, plus site-level noise (Huang, Cressie and Gabrosek, J. Comput. Graph.
Stat. 11, 2002). Kriging under this model is exact after one bottom-up and one top-down pass, each
needing one aggregation or join per level. No pairwise site distances are computed.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from rillstat.distributed.joins import lookup_join, union_by_name
from rillstat.distributed.scratch import materialize, materialize_for_join
from rillstat.operators.cleaning import filter_positive_measurements
from rillstat.operators.sites import has_valid_coordinates
from rillstat.schemas import WATER_KEYS

# Ratio of a parent cell's width to that of its children.
_ZOOM_FACTOR = 4
# Upper bound on the fraction of between-site variance attributed to location.
_MAX_EXPLAINED_VARIANCE_RATIO = 0.95
_MIN_VARIANCE = 1e-12
_CELL_KEYS = [*WATER_KEYS, "row", "column"]


def estimate_concentration_grid(
    results: DataFrame,
    sites: DataFrame,
    cell_degrees: float = 0.05,
    n_levels: int = 3,
    confidence: float = 0.95,
) -> DataFrame:
    """Return one row per chemical, water type and finest cell, covering every coarsest cell that has a site.

    ``lat`` and ``lon`` are the cell's centre and ``n_sites`` is its site count. ``expected_value``
    is the predicted geometric mean and ``log_std_error`` is its standard error on the log scale.
    ``site_low`` and ``site_high`` bound the prediction interval for a new site at the given ``confidence``.
    Each chemical and water type needs at least two sites with valid coordinates to be included.
    """
    site_means = (
        filter_positive_measurements(results)
        .groupBy(*WATER_KEYS, "site_id")
        .agg(avg("log_value").alias("level"))
    )
    cell_index = [
        floor(col(axis) / cell_degrees).alias(name)
        for axis, name in (("lat", "row"), ("lon", "column"))
    ]
    cells = materialize(
        site_means.join(sites.filter(has_valid_coordinates()), "site_id")
        .groupBy(*WATER_KEYS, *cell_index)
        .agg(
            count("*").alias("n_sites"),
            avg("level").alias("mean"),
            var_pop("level").alias("scatter"),
        )
    )
    model = materialize_for_join(_estimate_variance_components(cells, n_levels))
    grid = _smooth_top_down(
        _aggregate_bottom_up(
            lookup_join(cells, model, WATER_KEYS, "inner"), model.columns, n_levels
        ),
        model.columns,
    )

    margin = NormalDist().inv_cdf((1 + confidence) / 2) * sqrt(
        col("doubt") + col("site_variance")
    )
    return grid.select(
        *WATER_KEYS,
        ((col("row") + 0.5) * cell_degrees).alias("lat"),
        ((col("column") + 0.5) * cell_degrees).alias("lon"),
        zeroifnull("n_sites").alias("n_sites"),
        exp("estimate").alias("expected_value"),
        sqrt("doubt").alias("log_std_error"),
        exp(col("estimate") - margin).alias("site_low"),
        exp(col("estimate") + margin).alias("site_high"),
    ).filter((F.abs("lat") < 90 + cell_degrees) & (F.abs("lon") < 180 + cell_degrees))


def _ancestor_cell(levels_up: int) -> list[Column]:
    return [
        floor(col(axis) / _ZOOM_FACTOR**levels_up).alias(axis)
        for axis in ("row", "column")
    ]


def _estimate_variance_components(cells: DataFrame, n_levels: int) -> DataFrame:
    """Estimate the ``overall`` mean, each grid level's ``variance_<level>`` and the ``site_variance`` per group.

    The covariance of two sites is the sum of the variances at and above the level of their lowest
    common ancestor cell. A cell's pairwise cross-products add up to its squared sum minus the
    squared sums of its children, so the covariances can be computed from sums alone.
    """
    n = col("n_sites")
    group_means = cells.groupBy(*WATER_KEYS).agg(
        (F.sum(n * col("mean")) / F.sum(n)).alias("overall")
    )
    centred = lookup_join(cells, group_means, WATER_KEYS).withColumn(
        "gap", col("mean") - col("overall")
    )
    group_totals = centred.groupBy(*WATER_KEYS, "overall").agg(
        expr("sum(n_sites * (gap * gap + scatter)) AS squares"), F.sum(n).alias("n_all")
    )
    cells_by_level = union_by_name(
        centred.select(
            *WATER_KEYS,
            *_ancestor_cell(level),
            lit(level).alias("level"),
            "n_sites",
            "gap",
        )
        for level in range(n_levels)
    )
    level_totals = (
        cells_by_level.groupBy(*_CELL_KEYS, "level")
        .agg(
            (F.sum(n * col("gap")) ** 2).alias("products"),
            (F.sum(n) ** 2).alias("pairs"),
        )
        .groupBy(*WATER_KEYS)
        .agg(
            *(
                F.sum(when(col("level") == level, col(name))).alias(f"{name}_{level}")
                for name in ("products", "pairs")
                for level in range(n_levels)
            )
        )
    )

    products = [
        col("squares"),
        *(col(f"products_{level}") for level in range(n_levels)),
    ]
    n_pairs = [col("n_all"), *(col(f"pairs_{level}") for level in range(n_levels))]
    total_variance = greatest(
        try_divide("squares", col("n_all") - 1), lit(_MIN_VARIANCE)
    )
    explained, variances = lit(0.0), []
    for level in reversed(range(n_levels)):
        covariance = try_divide(
            products[level + 1] - products[level], n_pairs[level + 1] - n_pairs[level]
        )
        next_explained = least(
            greatest(covariance, explained),
            total_variance * _MAX_EXPLAINED_VARIANCE_RATIO,
        )
        variances.append((next_explained - explained).alias(f"variance_{level}"))
        explained = next_explained
    return (
        lookup_join(group_totals, level_totals, WATER_KEYS)
        .filter("n_all > 1")
        .select(
            *WATER_KEYS,
            "overall",
            (total_variance / col("n_all")).alias("overall_doubt"),
            (total_variance - explained).alias("site_variance"),
            *variances,
        )
    )


def _aggregate_bottom_up(
    cells: DataFrame, model_cols: list[str], n_levels: int
) -> list[DataFrame]:
    """Compute each cell's ``mean`` and ``noise`` variance from its sites. Return one DataFrame per level, finest first."""
    level_stats = [cells.withColumn("noise", col("site_variance") / col("n_sites"))]
    for level in range(n_levels - 1):
        weight = 1 / (col("noise") + col(f"variance_{level}"))
        level_stats.append(
            level_stats[-1]
            .groupBy(*model_cols, *_ancestor_cell(1))
            .agg(
                F.sum("n_sites").alias("n_sites"),
                (F.sum(weight * col("mean")) / F.sum(weight)).alias("mean"),
                (1 / F.sum(weight)).alias("noise"),
            )
        )
    return level_stats


def _smooth_top_down(level_stats: list[DataFrame], model_cols: list[str]) -> DataFrame:
    """Compute each cell's ``estimate`` as a weighted average of its parent's estimate and its own mean, coarsest first."""
    grid = level_stats[-1].selectExpr(
        *model_cols, "row", "column", "overall AS estimate", "overall_doubt AS doubt"
    )
    for level in reversed(range(len(level_stats))):
        variance = col(f"variance_{level}")
        gain = zeroifnull(variance / (variance + col("noise")))
        cell_stats = level_stats[level].select(*_CELL_KEYS, "n_sites", "mean", "noise")
        grid = lookup_join(
            grid.drop("n_sites", "mean", "noise"), cell_stats, _CELL_KEYS
        ).withColumns(
            {
                "estimate": col("estimate")
                + zeroifnull(gain * (col("mean") - col("estimate"))),
                "doubt": (1 - gain) ** 2 * col("doubt") + (1 - gain) * variance,
            }
        )
        for axis in ("row", "column") if level else ():
            grid = grid.withColumn(
                axis,
                explode(
                    sequence(
                        col(axis) * _ZOOM_FACTOR, (col(axis) + 1) * _ZOOM_FACTOR - 1
                    )
                ),
            )
    return grid
