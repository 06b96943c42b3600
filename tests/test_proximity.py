"""Test proximity clustering and connected components against brute-force pairwise comparison."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable
from itertools import combinations, pairwise

from kerbline.functions.geo import EARTH_RADIUS_M, METRES_PER_DEGREE
from kerbline.operators.components import connected_components
from kerbline.operators.proximity import cluster_by_proximity
from kerbline.settings import LATITUDE_RANGE
from tests.builders import make_df

RADIUS_M = 500


def group_by_label(assignments: Iterable[tuple[int, int]]) -> set[frozenset[int]]:
    members_by_label: dict[int, set[int]] = {}
    for item, label in assignments:
        members_by_label.setdefault(label, set()).add(item)
    return set(map(frozenset, members_by_label.values()))


def brute_force_connected_components(
    vertices: Iterable[int], edges: Iterable[tuple[int, int]]
) -> set[frozenset[int]]:
    component_by_vertex = {vertex: frozenset([vertex]) for vertex in vertices}
    for a, b in edges:
        if b not in component_by_vertex[a]:
            merged = component_by_vertex[a] | component_by_vertex[b]
            component_by_vertex.update(dict.fromkeys(merged, merged))
    return set(component_by_vertex.values())


def make_point(
    line: str, north_m: float, east_m: float, latitude: float = -39.2
) -> tuple[str, float, float]:
    longitude_offset = east_m / METRES_PER_DEGREE / math.cos(math.radians(latitude))
    return line, latitude + north_m / METRES_PER_DEGREE, 145 + longitude_offset


def to_cartesian(latitude: float, longitude: float) -> tuple[float, float, float]:
    lat = math.radians(latitude)
    lon = math.radians(longitude)
    return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)


def check_clusters(
    spark, points: list[tuple[str, float, float]]
) -> set[frozenset[int]]:
    max_chord = 2 * math.sin(RADIUS_M / EARTH_RADIUS_M / 2)
    cartesian_points = [
        (i, line, to_cartesian(*coords)) for i, (line, *coords) in enumerate(points)
    ]
    edges = (
        (a[0], b[0])
        for a, b in combinations(cartesian_points, 2)
        if a[1] == b[1] and math.dist(a[2], b[2]) <= max_chord
    )
    schema = "id bigint, line string, latitude double, longitude double"
    points_df = make_df(spark, schema, [(i, *point) for i, point in enumerate(points)])
    clustered_df = cluster_by_proximity(points_df, RADIUS_M, LATITUDE_RANGE).select(
        "id", "cluster"
    )
    expected = brute_force_connected_components(range(len(points)), edges)
    assert group_by_label(clustered_df.collect()) == expected
    return expected


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = list(pairwise(rng.sample(range(300), 300)))
    edges += [(1000, leaf) for leaf in range(1001, 1100)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    assignments = connected_components(
        make_df(spark, "a bigint, b bigint", edges)
    ).collect()
    vertices = {vertex for edge in edges for vertex in edge}
    assert len(assignments) == len(vertices)
    assert group_by_label(assignments) == brute_force_connected_components(
        vertices, edges
    )


def test_clusters_random_points_at_state_latitude_bounds(spark):
    rng = random.Random(5)
    points = [
        make_point(
            rng.choice(("A", "a")), rng.uniform(0, 7000), rng.uniform(0, 7000), latitude
        )
        for latitude in (-39.3, -33.97)
        for _ in range(300)
    ]
    assert 50 < len(check_clusters(spark, points + points[:20])) < 400


def test_dense_grid_cells_merge_only_within_radius(spark):
    """Use two dense diagonal lines whose bounding boxes are much closer than their points."""
    points = []
    for line, inset_m in (("misses", 0), ("touches", 7)):
        offset = (RADIUS_M + 6) / math.sqrt(2)
        points += [make_point(line, 2 * step, 2 * step) for step in range(300)]
        points += [
            make_point(line, 2 * step + offset, 2 * step - offset)
            for step in range(300)
        ]
        adjusted_offset = offset - inset_m / math.sqrt(2)
        points.append(make_point(line, 222 + adjusted_offset, 222 - adjusted_offset))
    assert len(check_clusters(spark, points)) == 3


def test_empty_input_returns_no_clusters(spark):
    assert check_clusters(spark, []) == set()
