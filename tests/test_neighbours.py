"""Tests comparing analog days and lake groups with brute-force pairwise searches."""

import math
from collections import Counter
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest

from limnoflow.operators.lake_groups import connected_components
from limnoflow.plans import evaluation
from tests.support import (
    make_buoy_rows,
    day,
    reference_density,
    collect_records,
    write_tables,
)


def is_mixed(profile):
    return int(
        abs(
            reference_density(profile[max(profile)])
            - reference_density(profile[min(profile)])
        )
        < 0.1
    )


def make_scattered_days(rng):
    """Generate random daily profiles, duplicates within and across lakes, and one outlier."""
    days = {}
    for lake in range(25):
        for day_number in rng.choice(30, 22, replace=False).tolist():
            surface_temp = rng.normal(15, 3)
            profile = {
                0: surface_temp,
                2: surface_temp - rng.random(),
                5: rng.normal(9, 2),
            }
            days[f"lake {lake}", day_number] = profile
    days |= {("hog", day_number): {0: 12.0, 5: 12.0} for day_number in range(200)}
    days |= {
        (f"ice {lake}", day_number): {0: 4.0}
        for lake in range(15)
        for day_number in range(9)
    }
    return days | {("hot spring", 1): {0: 45.0, 1: -2.0}}


def make_clustered_days(rng):
    """Generate 800 distinct daily profiles within 0.01 degrees of each other."""
    temperatures = iter(12.001 + rng.random((800, 2)) / 100)
    return {
        (f"lake {n // 40}", n % 40): dict(zip((0, 5), next(temperatures)))
        for n in range(800)
    }


@pytest.mark.parametrize(
    "days",
    [
        make_scattered_days(np.random.default_rng(2)),
        make_clustered_days(np.random.default_rng(3)),
        {("a", 1): {0: 45.0}, ("a", 4): {0: 5.0, 1: 20.0}, ("b", 9): {0: -2.0}},
    ],
    ids=["many candidates", "one dense spot", "fewer than five"],
)
def test_analog_days_match_brute_force_nearest_neighbours(spark, tmp_path, days):
    features = {
        (site, day(day_number)): (
            profile[min(profile)],
            np.mean(list(profile.values())),
            profile[max(profile)],
        )
        for (site, day_number), profile in days.items()
    }
    outcomes = {
        (site, day(day_number)): is_mixed(days[site, day_number + 3])
        for site, day_number in days
        if (site, day_number + 3) in days
    }
    data_dir = write_tables(tmp_path, buoy_readings=make_buoy_rows(days))
    rows = collect_records(
        evaluation.analog_days(spark, data_dir), "site_id", "position"
    )
    analogs_by_site = {
        site: list(group) for site, group in groupby(rows, lambda row: row["site_id"])
    }

    for site, latest_date in dict(sorted(features)).items():
        distances = {
            c: math.dist(features[site, latest_date], features[c])
            for c in outcomes
            if c[0] != site
        }
        analogs = analogs_by_site.get(site, [])
        assert len(
            {(row["analog_site"], row["analog_date"]) for row in analogs}
        ) == len(analogs)
        nearest_distances = sorted(distances.values())[:5]
        for position, (row, expected_distance) in enumerate(
            zip(analogs, nearest_distances, strict=True)
        ):
            analog_key = row["analog_site"], row["analog_date"]
            assert (row["position"], row["obs_date"]) == (position + 1, latest_date)
            assert row["mixed_later"] == outcomes[analog_key]
            assert row["distance"] == pytest.approx(distances[analog_key], abs=1e-9)
            assert row["distance"] == pytest.approx(expected_distance, abs=1e-9)


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for a, b in edges:
        merged = {labels[a], labels[b]}
        labels = {
            node: min(merged) if label in merged else label
            for node, label in labels.items()
        }
    return labels


def haversine_km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = np.radians(a), np.radians(b)
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
    )


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_lake_groups_match_brute_force_connected_components(
    request, session, tmp_path, monkeypatch
):
    monkeypatch.setattr("limnoflow.operators.lake_groups._LAKES_PER_BLOCK", 3)
    rng = np.random.default_rng(4)
    cluster_coords = [(rng.uniform(60, 61.5), rng.uniform(10, 13)) for _ in range(60)]
    chain_coords = [(0.0, 0.4 * step) for step in range(40)]
    boundary_coords = [(-40.0, 179.9), (-40.0, -180.0), (89.9, 0.0), (89.9, 180.0)]
    duplicate_coords = [(5.0, 5.0)] * 6
    invalid_coords = [(None, 1.0), (math.nan, 1.0), (90.1, 0.0), (-40.0, 180.1)]
    all_coords = (
        cluster_coords
        + chain_coords
        + boundary_coords
        + duplicate_coords
        + invalid_coords
    )
    site_ids = [f"lake {n:03}" for n in rng.permutation(len(all_coords))]
    coords_by_site = dict(zip(site_ids, all_coords, strict=True))

    mixed_flags = {}
    for site_id, coords in coords_by_site.items():
        noise = rng.choice([0.0, 0.15, 0.7]) if coords in cluster_coords else 0.0
        observed_days = [n for n in range(-90, 10, 5) if rng.random() >= noise]
        mixed_flags[site_id] = {
            n: (n > -30) != (rng.random() < noise) for n in observed_days
        }
    days = {
        (s, n): {0: 10.0 if m else 20.0, 5: 10.0}
        for s in mixed_flags
        for n, m in mixed_flags[s].items()
    }

    def has_edge(a, b):
        shared_days = mixed_flags[a].keys() & mixed_flags[b].keys()
        n_matching = sum(mixed_flags[a][n] == mixed_flags[b][n] for n in shared_days)
        is_near = haversine_km(coords_by_site[a], coords_by_site[b]) <= 50
        return (
            is_near
            and len(shared_days) >= 10
            and 5 * n_matching >= 4 * len(shared_days)
        )

    edges = [
        pair
        for pair in combinations(site_ids[: -len(invalid_coords)], 2)
        if has_edge(*pair)
    ]
    labels = reference_connected_components(
        [site_id for site_id in site_ids if mixed_flags[site_id]], edges
    )
    sizes = Counter(labels.values())
    degrees = Counter(site_id for pair in edges for site_id in pair)

    sites = [
        {"site_id": s, "latitude": c[0], "longitude": c[1]}
        for s, c in coords_by_site.items()
    ]
    data_dir = write_tables(
        tmp_path,
        lake_sites=[*sites, {"site_id": "no buoy"}],
        buoy_readings=make_buoy_rows(days | {("unlisted", 1): {0: 5.0}}),
    )
    actual = evaluation.lake_groups(
        request.getfixturevalue(session), data_dir
    ).collect()
    assert sorted(actual) == sorted(
        (s, g, sizes[g], degrees[s]) for s, g in labels.items()
    )


def test_connected_components_on_long_sorted_chain_and_random_graph(spark):
    random_edges = np.random.default_rng(1).integers(1000, 1300, (250, 2)).tolist()
    edges = [(max(pair), min(pair)) for pair in [*pairwise(range(200)), *random_edges]]
    edges = [(node, parent) for node, parent in edges if node != parent]
    actual = connected_components(
        spark.createDataFrame(edges, "node int, parent int")
    ).collect()
    labels = reference_connected_components(
        {node for pair in edges for node in pair}, edges
    )
    assert sorted(actual) == sorted(
        pair for pair in labels.items() if pair[0] != pair[1]
    )
