"""Tests for distances, radius searches and neighbour counts, checked against numerically integrated geodesics."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from firmatlas.functions.geodesy import NEAR_THRESHOLD_M, distance_m
from firmatlas.operators.circles import CircleIndex, filter_within_radius
from firmatlas.operators.neighbours import count_neighbours
from tests.brute_force import compute_geodesic_endpoint
from tests.support import LARGE_TABLE_CONF, as_dicts, assert_same_rows, configured

CENTRES = [(-23.4205, -51.9331), (0.0, 179.999), (89.99, 30.0), (-60.0, -180.0)]


def compute_distances(spark, point_pairs):
    df = spark.createDataFrame(np.array(point_pairs, dtype=float), ["a", "b", "c", "d"])
    return [row[0] for row in df.select(distance_m("a", "b", "c", "d")).collect()]


def test_distance_has_submillimetre_accuracy(spark):
    rng = random.Random(3)
    distances = [
        0,
        0.01,
        500,
        15_000,
        NEAR_THRESHOLD_M - 1,
        NEAR_THRESHOLD_M + 1,
        3e6,
        1e7,
        1.9e7,
        1.99e7,
        1.9969e7,
    ] * 8
    latitudes = [
        rng.choice([0, 90, rng.uniform(-90, 90), rng.uniform(-90, 90)])
        for _ in distances
    ]
    origins = [(latitude, rng.uniform(-180, 180)) for latitude in latitudes]
    point_pairs = [
        (
            *origin,
            *compute_geodesic_endpoint(
                *origin,
                rng.choice([0, 90, rng.uniform(0, 360)]),
                distance,
                steps=10 + int(distance / 15_000),
            ),
        )
        for origin, distance in zip(origins, distances)
    ]
    assert compute_distances(spark, point_pairs) == pytest.approx(
        distances, abs=2e-4, rel=0
    )


def test_distance_between_antipodal_points(spark):
    # Reference values: half a meridian, and the nearly antipodal example from Karney, "Algorithms for geodesics" (2013).
    expected = {
        (0, 0, 0, 180): 20003931.4586,
        (-23, -52, 23, 128): 20003931.4586,
        (90, 0, -90, 0): 20003931.4586,
    }
    expected[-30, 0, 29.9, 179.8] = 19989832.8276
    assert compute_distances(spark, list(expected)) == pytest.approx(
        list(expected.values()), abs=5e-4, rel=0
    )


def make_boundary_points(centre, radius_m):
    """Return (point, is_inside) pairs for points 1 cm inside and 1 cm outside a circle."""
    heading_offsets = product(range(0, 360, 30), (-0.01, 0.01))
    return [
        (
            compute_geodesic_endpoint(*centre, heading, radius_m + offset_m, 200),
            offset_m < 0,
        )
        for heading, offset_m in heading_offsets
    ]


def make_registry(make, points):
    return make(
        "registry",
        *({"id": n, "latitude": y, "longitude": x} for n, (y, x) in enumerate(points)),
    )


@pytest.mark.parametrize(
    ("centre", "radius_m"), list(zip(CENTRES, (15_000, 200_000, 5_000, 2_000_000)))
)
def test_radius_filter_and_circle_join_are_exact_at_boundary(
    spark, make, centre, radius_m
):
    points, is_inside = zip(*make_boundary_points(centre, radius_m))
    registry_df = make_registry(make, points)
    circle_df = spark.createDataFrame(
        np.array([[*centre, radius_m]]),
        ["centre_latitude", "centre_longitude", "radius_m"],
    )
    for result_df in (
        filter_within_radius(registry_df, *centre, radius_m),
        CircleIndex(circle_df).join(registry_df),
    ):
        assert {row.id for row in result_df.collect()} == set(np.flatnonzero(is_inside))


@pytest.mark.parametrize(
    "broadcast_bytes", [64 << 20, 0], ids=["broadcast", "shuffled"]
)
def test_circle_join_matches_brute_force(spark, make, monkeypatch, broadcast_bytes):
    monkeypatch.setattr("firmatlas.operators.joins.BROADCAST_BYTES", broadcast_bytes)
    circles = list(product(CENTRES, (1.0, 2_500.0, 200_000.0, 4_000_000.0)))
    points = [
        point for circle in circles for point, _ in make_boundary_points(*circle)
    ] + [(0.0, 180.0), (90.0, 0.0)]
    pairs = list(product(range(len(circles)), range(len(points))))
    distances = compute_distances(
        spark, [(*circles[c][0], *points[p]) for c, p in pairs]
    )
    circles_df = spark.createDataFrame(
        [(n, *centre, radius) for n, (centre, radius) in enumerate(circles)]
        + [(-1, None, 1.0, 1e7)],
        "circle int, centre_latitude double, centre_longitude double, radius_m double",
    )
    actual = (
        CircleIndex(circles_df)
        .join(make_registry(make, points))
        .select("circle", "id")
        .collect()
    )
    assert sorted(map(tuple, actual)) == [
        pair
        for pair, distance in zip(pairs, distances)
        if distance <= circles[pair[0]][1]
    ]


def test_neighbour_counts_in_dense_clusters_match_brute_force(spark, make):
    rng = random.Random(4)

    def sample_points(centre, radius_m, n):
        return [
            compute_geodesic_endpoint(
                *centre, rng.uniform(0, 360), radius_m * rng.random() ** 0.5, 2
            )
            for _ in range(n)
        ]

    hotspot = CENTRES[0]
    points = [
        *sample_points(hotspot, 1200, 150),
        *sample_points(hotspot, 3, 60),
        *[hotspot] * 20,
        *sample_points(CENTRES[1], 600, 20),
    ]
    points += [*sample_points((90.0, 0.0), 400, 10), (10.0, 10.0)]
    registry_df = make_registry(make, points).withColumn(
        "kind", F.when(F.col("id") % 7 == 0, "a").otherwise("b")
    )
    distances = np.reshape(
        compute_distances(spark, [(*p, *q) for p in points for q in points]),
        (len(points), -1),
    )
    kinds = np.arange(len(points)) % 7 == 0
    is_neighbour = (
        (distances <= 500)
        & (kinds[:, None] == kinds)
        & ~np.eye(len(points), dtype=bool)
    )
    expected = [
        {
            "id": n,
            "n_nearby": int(is_neighbour[n].sum()),
            "nearest_m": min(distances[n][is_neighbour[n]].tolist(), default=None),
        }
        for n in range(len(points))
    ]
    with configured(spark, LARGE_TABLE_CONF):
        assert_same_rows(
            as_dicts(count_neighbours(registry_df, "kind", 500, leaf_spots=12)),
            expected,
        )
