"""Tests for site colocation and connected components against brute-force reference implementations."""

from collections.abc import Iterable

import numpy as np
import pytest

from rillstat.distributed.components import connected_components
from rillstat.operators.colocation import EARTH_RADIUS_M, group_colocated_sites
from rillstat.queries.cleaning import sites_master
from rillstat.queries.places import colocated_site_groups
from tests.builders import make_sites_df
from tests.comparison import assert_same_rows

DEGREES_PER_METRE = 180 / (np.pi * EARTH_RADIUS_M)


def merge_groups(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def brute_force_groups(sites: list[dict]) -> list[tuple]:
    with_coords = [s for s in sites if s["lat"] is not None and s["lon"] is not None]
    valid_sites = [
        s
        for s in with_coords
        if abs(s["lat"]) <= 90 and abs(s["lon"]) <= 180 and (s["lat"] or s["lon"])
    ]
    lat, lon = (
        np.radians([site[axis] for site in valid_sites])[:, None]
        for axis in ("lat", "lon")
    )
    haversine = (
        np.sin((lat - lat.T) / 2) ** 2
        + np.cos(lat) * np.cos(lat.T) * np.sin((lon - lon.T) / 2) ** 2
    )
    edges = np.argwhere(
        2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(haversine.clip(max=1))) <= 100
    )
    groups = merge_groups(
        (s["site_id"] for s in sites),
        ((valid_sites[i]["site_id"], valid_sites[j]["site_id"]) for i, j in edges),
    )
    return [(site_id, min(group), len(group)) for site_id, group in groups.items()]


def test_site_groups_match_brute_force(spark, data_dir):
    sites = [row.asDict() for row in sites_master(spark, data_dir).collect()]
    assert_same_rows(colocated_site_groups(spark, data_dir), brute_force_groups(sites))


def test_grouping_handles_poles_antimeridian_chains_and_dense_clusters(spark):
    rng = np.random.default_rng(6)
    coords = [
        (90.0, 10.0),
        (89.9995, -170.0),
        (-16.5, 179.9996),
        (-16.5, -179.9997),
        (0.0, 0.0005),
        (5.0, 5.0),
        (5.0, 5.0),
    ]
    coords += [
        (0.0, 0.0),
        (0.0, 0.0),
        (91.0, 10.0),
        (10.0, 181.0),
        (None, 5.0),
        (5.0, None),
    ]
    coords += [(40 + 99.9 * step * DEGREES_PER_METRE, 7.0) for step in range(40)]
    coords += [(50 + 100.1 * step * DEGREES_PER_METRE, 7.0) for step in range(5)]
    coords += ((20, 20) + rng.uniform(0, 1500, (250, 2)) * DEGREES_PER_METRE).tolist()
    # Pairs of dense diagonal lines of sites, where at most one outlier is close enough to connect the two lines.
    for i, outlier_gap_m in enumerate([99.9, 100.1, 99.99, 100.01]):
        along = rng.uniform(0, 25, 301)
        across = np.array([0.0] * 150 + [101.0] * 150 + [outlier_gap_m])
        offsets = np.column_stack([along + across, along - across]) / np.sqrt(2)
        coords += ((0, 30 + i) + offsets * DEGREES_PER_METRE).tolist()
    site_numbers = rng.permutation(len(coords))
    sites = [
        {"site_id": f"s{number}", "lat": lat, "lon": lon}
        for number, (lat, lon) in zip(site_numbers, coords)
    ]
    assert_same_rows(
        group_colocated_sites(make_sites_df(spark, sites)), brute_force_groups(sites)
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_connected_components_on_path_star_and_random_graphs(spark):
    edges = (
        [(i, i + 1) for i in range(200)]
        + [(1999, i) for i in range(1000, 1500)]
        + [(7, 7), (3, 2)]
    )
    edges += np.random.default_rng(1).integers(3000, 3600, (400, 2)).tolist()
    groups = merge_groups({node for edge in edges for node in edge}, edges)
    actual_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert_same_rows(
        actual_df,
        [(node, min(group)) for node, group in groups.items() if node != min(group)],
    )
