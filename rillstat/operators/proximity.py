"""Match groundwater readings to the nearest surface water that was sampled at about the same time.

Space and time are partitioned into tiles several times as wide as the search radius. A groundwater
reading is assigned to its own tile and a surface reading is replicated to every tile within the radius,
so few rows are shuffled more than once or twice. Dense tiles are first searched using smaller tiles,
which resolves the readings that have a nearby match.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count_if,
    explode,
    first,
    floor,
    isnotnull,
    lit,
    pmod,
    sequence,
    unix_date,
    xxhash64,
)
from pyspark.sql.group import GroupedData

from rillstat.distributed.joins import lookup_join, union_by_name
from rillstat.distributed.scratch import (
    broadcast_if_small,
    materialize,
    materialize_for_join,
)
from rillstat.functions.places import AXES, EARTH_RADIUS_M, to_cartesian
from rillstat.operators.cleaning import filter_measurements
from rillstat.operators.sites import has_valid_coordinates
from rillstat.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Approximate limit on the readings of either type that a task holds at once. Larger tiles are hashed into bands.
TILE_ROWS = 500_000

_READING = ["chemical", "site_id", "sample_date"]
_TILE = ["chemical", "tile"]
_REACHES_PER_TILE = 6
_LEAST_REACH_M = 100
_ROWS_PER_TASK = 500_000
_PAIRS_AT_ONCE = 250_000
# Within a tile the search expands in steps. Each step uses the full radius divided by one of these.
_NARROWINGS = (256, 64, 32, 16, 8, 4, 2, 1)
_BEST = "struct<distance_m: int, days: int, sample_date: date, site_id: string, value: double>"


def find_nearest_surface_water(
    results: DataFrame, sites: DataFrame, within_m: int = 10_000, within_days: int = 30
) -> DataFrame:
    """Match each daily groundwater mean to that of the nearest other surface-water site, or to nulls if none.

    Sites without valid coordinates are excluded. Distances are in whole metres. Ties are broken by the
    fewest days apart, then the earlier date, then the smallest site id.
    """
    daily_means = (
        filter_measurements(results)
        .groupBy(*_READING, "water_type")
        .agg(avg("value_std").alias("value"))
    )
    site_coords = materialize_for_join(
        sites.filter(has_valid_coordinates()).select("site_id", "lat", "lon")
    )
    readings = materialize(
        lookup_join(daily_means, site_coords, ["site_id"], "inner")
    ).withColumn("point", to_cartesian())
    ground, surface = (
        readings.filter(col("water_type") == water_type).select(
            *_READING, "value", "point.*", lit(0).alias("tile")
        )
        for water_type in ("groundwater", "surface_water")
    )
    candidates = _find_nearest_matches(ground, surface, within_m, within_days)
    nearest = candidates.groupBy(*_READING).agg(
        first("value").alias("ground_value"), F.min("best").alias("best")
    )
    return nearest.selectExpr(
        *(
            *_READING,
            "ground_value",
            "best.site_id AS surface_site_id",
            "best.sample_date AS surface_date",
        ),
        *("best.value AS surface_value", "best.distance_m"),
    )


def _find_nearest_matches(
    ground: DataFrame, surface: DataFrame, radius_m: int, within_days: int
) -> DataFrame:
    """Return each groundwater reading with its ``best`` match, or null, in each band of its tile."""
    ground, surface = _assign_subtiles(
        ground, radius_m, within_days, 0
    ), _assign_subtiles(surface, radius_m, within_days, 1)
    tile_counts = _count_readings_per_tile(ground, surface)
    dense_tiles = (
        tile_counts.filter(col("n_surface") > TILE_ROWS)
        .filter(col("n_ground") > TILE_ROWS / 2)
        .select(*_TILE)
    )
    if radius_m <= _LEAST_REACH_M or dense_tiles.isEmpty():
        return _search_tiles(ground, surface, tile_counts, radius_m, within_days)

    dense_tiles = broadcast_if_small(dense_tiles)
    dense_readings = (
        lookup_join(df, dense_tiles, _TILE, "left_semi") for df in (ground, surface)
    )
    matched = materialize(
        _find_nearest_matches(*dense_readings, radius_m // 4, within_days).filter(
            isnotnull("best")
        )
    )
    unmatched = materialize(ground.join(matched, _READING, "left_anti"))
    return matched.unionByName(
        _search_tiles(
            unmatched,
            surface,
            _count_readings_per_tile(unmatched, surface),
            radius_m,
            within_days,
        )
    )


def _assign_subtiles(
    df: DataFrame, radius_m: int, within_days: int, margin: int
) -> DataFrame:
    """Subdivide each ``tile`` and replicate each row to the subtiles within ``margin`` times the search radius."""
    # The extra metre covers the distances that round down to the radius.
    dimensions = [
        *((col(axis), radius_m + 1) for axis in AXES),
        (unix_date("sample_date"), within_days),
    ]
    for position, radius in dimensions:
        bounds = (
            floor((position + offset * radius) / (_REACHES_PER_TILE * radius + 1))
            for offset in (-margin, margin)
        )
        df = df.withColumn("cell", explode(sequence(*bounds))).withColumn(
            "tile", xxhash64("tile", "cell")
        )
    return df.drop("cell")


def _count_readings_per_tile(ground: DataFrame, surface: DataFrame) -> DataFrame:
    """Return ``n_ground`` and ``n_surface`` for every tile that has a groundwater reading."""
    sides = {"n_ground": ground, "n_surface": surface}
    tagged = union_by_name(
        df.select(*_TILE, lit(name).alias("side")) for name, df in sides.items()
    )
    counts = [count_if(col("side") == name).alias(name) for name in sides]
    return materialize(tagged.groupBy(*_TILE).agg(*counts).filter("n_ground > 0"))


def _search_tiles(
    ground: DataFrame,
    surface: DataFrame,
    tile_counts: DataFrame,
    radius_m: int,
    within_days: int,
) -> DataFrame:
    """Cogroup every groundwater band of a tile with each of its surface bands, and search each pair for matches."""
    n_rows = tile_counts.selectExpr("zeroifnull(sum(n_ground + n_surface))").first()[0]
    n_partitions = max(
        ground.sparkSession.sparkContext.defaultParallelism, n_rows // _ROWS_PER_TASK
    )
    band_counts = broadcast_if_small(
        tile_counts.withColumns(
            {n: ceil(col(n) / TILE_ROWS) for n in ("n_ground", "n_surface")}
        )
    )
    keys = [*_TILE, "ground_band", "surface_band"]

    def group_by_band(df: DataFrame, side: str, other_side: str) -> GroupedData:
        banded = lookup_join(df, band_counts, _TILE, "inner").select(
            *df.columns,
            pmod(xxhash64(*_READING), f"n_{side}").alias(f"{side}_band"),
            explode(sequence(lit(0), col(f"n_{other_side}") - 1)).alias(
                f"{other_side}_band"
            ),
        )
        # Re-alias the columns to avoid ambiguous references, since both sides derive from the same DataFrame.
        return (
            banded.toDF(*banded.columns).repartition(n_partitions, *keys).groupBy(*keys)
        )

    schema = (
        f"chemical string, site_id string, sample_date date, value double, best {_BEST}"
    )
    cogrouped = group_by_band(ground, "ground", "surface").cogroup(
        group_by_band(surface, "surface", "ground")
    )
    return cogrouped.applyInArrow(
        lambda left, right: _find_nearest_in_tile(left, right, radius_m, within_days),
        schema,
    )


def _find_nearest_in_tile(
    ground: pa.Table, surface: pa.Table, radius_m: int, within_days: int
) -> pa.Table:
    """Find each groundwater reading's nearest match, expanding the search radius only for unmatched readings."""
    encoded_ids = (
        pa.chunked_array([*ground["site_id"].chunks, *surface["site_id"].chunks])
        .combine_chunks()
        .dictionary_encode()
    )
    site_ranks = (
        pc.rank(encoded_ids.dictionary)
        .to_numpy()
        .astype(np.int64)[encoded_ids.indices.to_numpy()]
    )
    ground_cols, surface_cols = _to_numpy_arrays(
        ground, site_ranks[: len(ground)]
    ), _to_numpy_arrays(surface, site_ranks[len(ground) :])
    candidates = _prune_candidates(surface_cols)
    surface_cols = {name: values[candidates] for name, values in surface_cols.items()}

    match_idx, distance, days = np.full((3, len(ground)), -1)
    for divisor in _NARROWINGS:
        unmatched = np.flatnonzero(match_idx < 0)
        if not (len(unmatched) and len(candidates)):
            break
        for ground_idx, surface_idx in _iter_candidate_pairs(
            ground_cols, unmatched, surface_cols, radius_m // divisor, within_days
        ):
            chord = np.sqrt(
                sum(
                    (ground_cols[axis][ground_idx] - surface_cols[axis][surface_idx])
                    ** 2
                    for axis in AXES
                )
            )
            metres = np.floor(
                2
                * EARTH_RADIUS_M
                * np.arcsin(np.minimum(chord / (2 * EARTH_RADIUS_M), 1))
                + 0.5
            )
            eligible = (metres <= radius_m // divisor) & (
                ground_cols["site"][ground_idx] != surface_cols["site"][surface_idx]
            )
            ground_idx, surface_idx, metres = (
                ground_idx[eligible],
                surface_idx[eligible],
                metres[eligible],
            )
            days_apart = np.abs(
                ground_cols["day"][ground_idx] - surface_cols["day"][surface_idx]
            )
            order = np.lexsort(
                (
                    surface_cols["site"][surface_idx],
                    surface_cols["day"][surface_idx],
                    days_apart,
                    metres,
                    ground_idx,
                )
            )
            nearest = order[np.diff(ground_idx[order], prepend=-1) != 0]
            (
                match_idx[ground_idx[nearest]],
                distance[ground_idx[nearest]],
                days[ground_idx[nearest]],
            ) = (candidates[surface_idx[nearest]], metres[nearest], days_apart[nearest])

    matches = surface.select(["sample_date", "site_id", "value"]).take(
        pa.array(match_idx, mask=match_idx < 0)
    )
    fields = [
        distance.astype(np.int32),
        days.astype(np.int32),
        *(column.combine_chunks() for column in matches),
    ]
    best = pa.StructArray.from_arrays(
        fields,
        ["distance_m", "days", *matches.column_names],
        mask=pa.array(match_idx < 0),
    )
    return ground.select([*_READING, "value"]).append_column("best", best)


def _to_numpy_arrays(readings: pa.Table, sites: np.ndarray) -> dict[str, np.ndarray]:
    days = readings["sample_date"].cast(pa.int32()).to_numpy().astype(np.int64)
    return {
        "site": sites,
        "day": days,
        **{axis: readings[axis].to_numpy() for axis in AXES},
    }


def _prune_candidates(surface_cols: dict[str, np.ndarray]) -> np.ndarray:
    """Return the row indices of the first two sites per location and day.

    Only the first can be the best match, or the second if the first is the groundwater reading's own site.
    """
    order = np.lexsort([surface_cols[name] for name in ("site", "day", *AXES)])
    same_key = [
        surface_cols[name][order[2:]] == surface_cols[name][order[:-2]]
        for name in ("day", *AXES)
    ]
    return np.append(order[:2], order[2:][~np.all(same_key, axis=0)])


def _iter_candidate_pairs(
    ground_cols: dict[str, np.ndarray],
    unmatched: np.ndarray,
    surface_cols: dict[str, np.ndarray],
    radius_m: int,
    within_days: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs that are close in time and share a grid cell. A reading never spans batches."""
    # Dropping the most nearly vertical axis projects the tile onto a plane and never increases a distance.
    row_axis, column_axis = sorted(AXES, key=lambda axis: abs(ground_cols[axis][0]))[:2]
    radius = radius_m + 1
    first_day = surface_cols["day"].min()
    n_days = surface_cols["day"].max() - first_day + 1

    def cell_indices(axis: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each surface reading's cell, and the first of the two cells to probe for each unmatched reading."""
        surface_cells = np.floor(surface_cols[axis] / (2 * radius))
        probe_cells = np.floor((ground_cols[axis][unmatched] - radius) / (2 * radius))
        min_cell = min(surface_cells.min(), probe_cells.min())
        return (surface_cells - min_cell).astype(np.int64), (
            probe_cells - min_cell
        ).astype(np.int64)

    (row, first_row), (column, first_column) = cell_indices(row_axis), cell_indices(
        column_axis
    )
    width = max(column.max(), first_column.max() + 1) + 1
    surface_keys = (row * width + column) * n_days + surface_cols["day"] - first_day
    order = np.argsort(surface_keys)
    probe_keys = (
        (first_row * width + first_column)[:, None] + [0, 1, width, width + 1]
    ) * n_days
    day = ground_cols["day"][unmatched, None] - first_day
    starts, stops = (
        np.searchsorted(surface_keys[order], probe_keys + bound.clip(0, n_days))
        for bound in (day - within_days, day + within_days + 1)
    )
    n_pairs = (stops - starts).sum(axis=1)
    for batch in np.split(
        np.arange(len(unmatched)),
        np.flatnonzero(np.diff(n_pairs.cumsum() // _PAIRS_AT_ONCE)) + 1,
    ):
        counts = (stops[batch] - starts[batch]).ravel()
        ranks = np.arange(counts.sum()) + np.repeat(
            stops[batch].ravel() - counts.cumsum(), counts
        )
        yield np.repeat(unmatched[batch], n_pairs[batch]), order[ranks]
