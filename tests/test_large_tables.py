"""Tests that large-table plans (broadcast disabled) return the same rows and handle skewed cities and locations."""

import pytest
from pyspark.sql import functions as F

from firmatlas.operators.search import SavedSearches
from firmatlas.queries import (
    fills,
    fills_sql,
    geocoding,
    geocoding_sql,
    monthly_files,
    monthly_files_sql,
    searches,
)
from firmatlas.queries.searches_sql import SEARCH_CITY_THEN_RADIUS
from firmatlas.sources.scratch import pin
from tests.support import (
    LARGE_TABLE_CONF,
    SIZE_THRESHOLDS,
    assert_same_rows,
    configured,
    connect_duckdb,
    get_physical_plan,
)
from tests.test_distributed_building_blocks import SMALL_PARTITIONS_CONF
from tests.test_search_options import SEARCH_PARAMS

ROWS, TOWNS = 60_000, 200


@pytest.fixture(autouse=True)
def no_shortcuts(monkeypatch):
    for threshold in SIZE_THRESHOLDS:
        monkeypatch.setattr(threshold, 0)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (monthly_files.build_registry_local, monthly_files_sql.BUILD_REGISTRY_LOCAL),
        (fills.fill_cascade, fills_sql.FILL_CASCADE),
        (geocoding.geocode_row_mode, geocoding_sql.GEOCODE_ROW_MODE),
        (searches.search_city_then_radius, SEARCH_CITY_THEN_RADIUS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_main_job_matches_reference_sql(spark, small_tables, query, sql):
    with configured(spark, LARGE_TABLE_CONF), connect_duckdb(small_tables) as conn:
        assert_same_rows(query(spark, small_tables), conn.sql(sql))


@pytest.mark.parametrize("way", [SavedSearches.by_city, SavedSearches.by_radius])
def test_search_join_splits_skewed_city_and_location_partitions(spark, make, way):
    towns_df = spark.range(ROWS, numPartitions=8).withColumn(
        "town", F.expr(f"IF(id % 3 = 0, 0, id % {TOWNS})")
    )
    location_exprs = (
        "'TOWN ' || town AS cidade",
        "'PR' AS uf",
        "-23.4D + town / 10 AS latitude",
        "-52D AS longitude",
    )
    skewed_df = towns_df.selectExpr("id", "sha(string(id)) AS cnpj", *location_exprs)
    registry_df = pin(
        skewed_df.unionByName(make("registry").limit(0), allowMissingColumns=True)
    )
    search_rows = (
        SEARCH_PARAMS
        | {"search_id": n, "cidade": f"Town {n}", "latitude": -23.4 + n / 10}
        for n in range(TOWNS)
    )
    with configured(spark, SMALL_PARTITIONS_CONF):
        result_df = way(
            SavedSearches(make("saved_searches", *search_rows)), registry_df
        )
        assert sorted(
            row.id for row in result_df.collect() if row.search_id == 0
        ) == list(range(0, 30, 3))
        assert "skew=true" in get_physical_plan(result_df)
