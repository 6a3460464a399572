"""Tests for nearest surface water matching on synthetic sites against a brute-force search."""

from datetime import date, timedelta

import numpy as np
import pytest

from rillstat.functions.places import EARTH_RADIUS_M
from rillstat.operators import proximity
from tests.builders import make_reading, make_results_df, make_sites_df
from tests.comparison import assert_same_rows
from tests.effort import count_tasks_by_stage


@pytest.fixture(scope="module")
def region() -> tuple[list[dict], list[dict]]:
    rng = np.random.default_rng(3)
    coords = np.vstack(
        [
            rng.uniform(0, 1, (120, 2)),
            rng.normal(0.5, 0.01, (50, 2)),
            np.full((10, 2), 0.2),
        ]
    ) + (44, 7)
    sites = [
        {"site_id": f"s{i}", "lat": lat, "lon": lon}
        for i, (lat, lon) in enumerate(coords.tolist())
    ]
    readings = [
        make_reading(
            site["site_id"],
            date(2020, 1, 1) + timedelta(15 * int(step)),
            rng.random(),
            water_type=water_type,
        )
        for site in sites
        for water_type in ("groundwater", "surface_water")
        for step in rng.choice(20, 4, replace=False)
    ]
    return readings, sites


def brute_force_nearest_matches(readings: list[dict], sites: list[dict]) -> list[tuple]:
    lat, lon = (
        np.radians([site[axis] for site in sites])[:, None] for axis in ("lat", "lon")
    )
    haversine = (
        np.sin((lat - lat.T) / 2) ** 2
        + np.cos(lat) * np.cos(lat.T) * np.sin((lon - lon.T) / 2) ** 2
    )
    distances_m = (
        np.rint(2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(haversine))).astype(int).tolist()
    )
    groundwater, surface = (
        [
            (r["site_id"], r["sample_date"], r["value_std"])
            for r in readings
            if r["water_type"] == water_type
        ]
        for water_type in ("groundwater", "surface_water")
    )

    def find_nearest_match(site: str, day: date) -> tuple:
        candidates = [
            (distances_m[int(site[1:])][int(s[1:])], abs((d - day).days), d, s, v)
            for s, d, v in surface
            if s != site
        ]
        distance, _, d, s, v = min(
            (c for c in candidates if c[0] <= 10_000 and c[1] <= 30), default=[None] * 5
        )
        return s, d, v, distance

    return [
        (site, day, value, *find_nearest_match(site, day))
        for site, day, value in groundwater
    ]


@pytest.mark.parametrize("tile_rows", [500_000, 100])
def test_nearest_matches_are_independent_of_tile_row_limit(
    spark, region, monkeypatch, tile_rows
):
    monkeypatch.setattr(proximity, "TILE_ROWS", tile_rows)
    monkeypatch.setattr(proximity, "_LEAST_REACH_M", 2500)
    actual_df = proximity.find_nearest_surface_water(
        make_results_df(spark, region[0]), make_sites_df(spark, region[1])
    )
    assert_same_rows(actual_df.drop("chemical"), brute_force_nearest_matches(*region))


def test_sparse_readings_are_matched_in_one_iteration(spark, region):
    results_df = make_results_df(spark, region[0])
    sites_df = make_sites_df(spark, region[1])
    assert (
        len(
            count_tasks_by_stage(
                spark,
                lambda: proximity.find_nearest_surface_water(
                    results_df, sites_df
                ).collect(),
            )
        )
        <= 20
    )
