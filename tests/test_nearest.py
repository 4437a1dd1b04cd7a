"""Tests for the expanding-radius k-nearest-neighbour search over multiple places."""

import math
import random
from dataclasses import replace

import pytest

from firmatlas.operators import nearest
from firmatlas.operators.nearest import find_nearest_to_places
from firmatlas.operators.search import radius_search
from firmatlas.plans.searching import find_closest
from firmatlas.sources.warehouse import LOCATION_LAYOUT
from tests.support import (
    as_dicts,
    assert_same_rows,
    index_by_key,
    collect_with_scan_count,
)

PLACE_SCHEMA = "place string, latitude double, longitude double"


def test_nearest_rows_match_radius_search_for_each_place(spark, make):
    rng = random.Random(1)
    points = [
        (rng.gauss(-23.4, stddev), rng.gauss(-52, stddev))
        for stddev in (0.002, 0.3)
        for _ in range(40)
    ]
    # These points are a few metres inside or outside the initial search radius and all round to the same distance.
    points += [(0.009044 + step / 200_000, 10.0) for step in range(6, -7, -1)]
    points += [(5.0, 179.99), (5.0, -179.9), (None, -52.0)] + [(-23.9, -52.0)] * 30
    registry_df = make(
        "registry",
        *({"id": n, "latitude": y, "longitude": x} for n, (y, x) in enumerate(points)),
    )
    places = [
        ("town", -23.4, -52.0),
        ("town", -23.95, -52.0),
        (None, 0.0, 10.0),
        ("few", 5.0, 180.0),
    ]
    places += [("nothing near", 9.0, 9.0)]
    places_df = spark.createDataFrame(
        [*places, places[0], ("no point", None, -52.0)], PLACE_SCHEMA
    )
    expected = [
        {"place": place, "row_pos": position, **row}
        for place, *centre in places
        for position, row in enumerate(
            as_dicts(radius_search(registry_df, *centre, 15, limit=5)), 1
        )
    ]
    assert len(expected) == 17
    assert_same_rows(find_nearest_to_places(registry_df, places_df, 5, 15), expected)


def test_unbounded_search_in_dense_area_takes_one_iteration_and_scans_few_rows(
    spark, start, make, monkeypatch
):
    location_exprs = (
        "'PR' AS uf",
        "'MARINGA' AS cidade",
        "-23.5 + rand(1) / 5 AS latitude",
        "-52 + rand(2) / 5 AS longitude",
    )
    df = (
        spark.range(60_000)
        .selectExpr("id", *location_exprs)
        .unionByName(make("registry"), allowMissingColumns=True)
    )
    registry_df = (
        start()
        .warehouse.registry.publish(
            df, "load", layout=replace(LOCATION_LAYOUT, rows_per_page=100)
        )
        .rows
    )
    calls = []
    original_cutoff_values = nearest.cutoff_values
    monkeypatch.setattr(
        nearest,
        "cutoff_values",
        lambda *args: calls.append(args) or original_cutoff_values(*args),
    )

    places_df = spark.createDataFrame(
        [("a", -23.48, -51.98), ("b", -23.32, -51.82)], PLACE_SCHEMA
    )
    matches, rows_scanned = collect_with_scan_count(
        find_nearest_to_places(registry_df, places_df, 20, math.inf), "registry"
    )
    assert (len(matches), len(calls)) == (40, 1) and rows_scanned < 2_000


def test_find_closest_skips_approximate_points_and_reports_unmatched_cities(
    start, make
):
    point = {"latitude": -23.4, "longitude": -52.0}
    levels_and_codes = [("cidade", "4711"), ("exato", "5611"), (None, "4711")]
    rows = [
        {"geocoding_nivel": level, "cnae_principal": code}
        for level, code in levels_and_codes
    ]
    run = start(registry=[{"id": n, **point, **row} for n, row in enumerate(rows)])
    centres_df = make(
        "city_centres",
        {"cidade": "NEAR", **point},
        {"cidade": "FAR", **point, "latitude": -10.0},
    )
    outcome = find_closest(run, centres_df, 2, 1, "47")
    assert index_by_key(outcome.rows, "id", "place") == {2: "NEAR"}
    assert outcome.report == {"rows_found": 1, "cities_served": 1}
    assert [row["cidade"] for row in as_dicts(outcome.details)] == ["FAR"]


def test_empty_inputs_return_no_rows_and_invalid_arguments_raise(spark, make):
    places_df = spark.createDataFrame([], PLACE_SCHEMA)
    assert find_nearest_to_places(make("registry"), places_df, 3, 50).isEmpty()
    for count, max_km in [(0, 50), (3, -1), (3, math.nan)]:
        with pytest.raises(ValueError, match="at least one row"):
            find_nearest_to_places(make("registry"), places_df, count, max_km)
