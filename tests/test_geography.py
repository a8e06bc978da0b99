"""Test nearest neighbours and networks against a brute-force pairwise distance matrix."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from peakrisk.functions.geo import EARTH_RADIUS_M
from peakrisk.operators.neighbours import nearest_neighbours
from peakrisk.operators.networks import with_network_id
from peakrisk.storage import materialize
from tests.builders import collect_rows

ONE_METRE_IN_DEGREES = np.degrees(1 / EARTH_RADIUS_M)


@pytest.fixture(scope="module")
def places() -> np.ndarray:
    rng = np.random.default_rng(0)

    def make_cluster(
        count: int, latitude: float, longitude: float, spread_m: float
    ) -> np.ndarray:
        return [latitude, longitude] + rng.uniform(
            -1, 1, (count, 2)
        ) * spread_m * ONE_METRE_IN_DEGREES

    def make_arc(count: int, radius_m: float, longitude: float) -> np.ndarray:
        angles = np.linspace(0.5, 1.0, count)
        return [0, longitude] + np.column_stack(
            [np.sin(angles), np.cos(angles)]
        ) * radius_m * ONE_METRE_IN_DEGREES

    point_groups = [
        make_cluster(300, -20, -45, 300_000),
        *(
            make_cluster(120, -20, -45, spread_m)
            for spread_m in (0, 0.1, 0.6, 3, 200, 5_000)
        ),
        np.column_stack([rng.uniform(89.7, 90, 40), rng.uniform(-180, 180, 40)]),
        np.column_stack([np.full(9, -90), np.linspace(-180, 180, 9)]),
        make_cluster(40, 5, 180, 40_000),
        # A chain spanning a third of the equator, with one gap just over the link distance threshold.
        np.column_stack(
            [
                np.full(700, 0.0),
                20
                + np.cumsum(np.where(np.arange(700) == 500, 20_000.6, 20_000.4))
                * ONE_METRE_IN_DEGREES,
            ]
        ),
        # Pairs of dense clusters separated by just over and just under the link distance threshold.
        *(
            arc
            for gap_m, longitude in ((20_002, -100), (19_999, -90))
            for arc in (
                make_arc(60, 3_000, longitude),
                make_arc(61, 3_000 + gap_m, longitude),
            )
        ),
    ]
    coordinates = np.concatenate(point_groups)
    coordinates[:, 1] = np.where(
        coordinates[:, 1] > 180, coordinates[:, 1] - 360, coordinates[:, 1]
    )
    return rng.permutation(coordinates)


@pytest.fixture(scope="module")
def points(spark, places):
    rows = [
        (point_id, *coordinates) for point_id, coordinates in enumerate(places.tolist())
    ]
    return materialize(
        spark.createDataFrame(rows, "id int, latitude double, longitude double")
    )


@pytest.fixture(scope="module")
def distances(places) -> np.ndarray:
    latitude, longitude = np.radians(places).T
    unit_vectors = np.column_stack(
        [
            np.cos(latitude) * np.cos(longitude),
            np.cos(latitude) * np.sin(longitude),
            np.sin(latitude),
        ]
    )
    return np.floor(
        2
        * EARTH_RADIUS_M
        * np.arcsin(
            np.minimum(
                np.linalg.norm(unit_vectors[:, None] - unit_vectors, axis=2) / 2, 1
            )
        )
        + 0.5
    )


@pytest.mark.parametrize(("count", "radius_m"), [(3, 50_000), (1, 20_000)])
def test_nearest_neighbours_match_brute_force(points, distances, count, radius_m):
    expected = []
    for point_id, row in enumerate(distances):
        neighbour_ids = [
            other_id
            for other_id in np.argsort(row, kind="stable")[: count + 1]
            if other_id != point_id and row[other_id] <= radius_m
        ]
        expected += [
            (point_id, rank, other_id, row[other_id])
            for rank, other_id in enumerate(neighbour_ids[:count], 1)
        ]
    assert (
        sorted(collect_rows(nearest_neighbours(points, "id", count, radius_m)))
        == expected
    )


@pytest.mark.parametrize("link_m", [20_000, 300])
def test_networks_match_brute_force_connected_components(points, distances, link_m):
    unvisited = np.ones(len(distances), bool)
    expected = []
    while unvisited.any():
        members = [np.argmax(unvisited)]
        unvisited[members[0]] = False
        for member in members:
            neighbour_ids = np.flatnonzero(unvisited & (distances[member] <= link_m))
            unvisited[neighbour_ids] = False
            members.extend(neighbour_ids)
        expected.append(sorted(members))
    networks_df = (
        with_network_id(points, link_m)
        .groupBy("network")
        .agg(F.sort_array(F.collect_list("id")).alias("members"))
    )
    assert (
        sorted(members for (members,) in collect_rows(networks_df, "members"))
        == expected
    )


def test_rejects_link_distance_too_short_for_grid(points):
    with pytest.raises(ValueError, match="too short"):
        with_network_id(points, 1)
