"""Tests that table storage layouts reduce shuffles, rewritten rows and scanned rows."""

import re
from dataclasses import replace
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from firmatlas.functions.curve import CURVE_BITS, hilbert_index_sql
from firmatlas.operators import upsert
from firmatlas.operators.joins import prefilter_by_keys, with_keys_of
from firmatlas.operators.search import find_rows_near_places, radius_search
from firmatlas.plans import filling, loading, sql_access
from firmatlas.plans.loading import Purpose
from firmatlas.plans.runs import Run
from firmatlas.queries import loads_sql
from firmatlas.queries.loads import add_old_ids
from firmatlas.settings import Level
from firmatlas.sources.inputs import read_input, stream_input
from firmatlas.sources.layouts import Buckets, RangeLayout
from firmatlas.sources.warehouse import LOCATION_LAYOUT, Warehouse
from firmatlas.streaming.registry import upsert_registry
from tests.support import (
    assert_same_rows,
    index_by_key,
    configured,
    connect_duckdb,
    get_physical_plan,
    collect_with_scan_count,
    stopped_at,
    check_and_drop_new_ids,
    write_table,
)


@pytest.fixture
def bucketed(start) -> Run:
    """Return a run on a bucketed registry in which every third row has a null cnpj."""
    run = start(
        registry=[
            {"id": n, "cnpj": str(n) if n % 3 else None, "cidade": "SARANDI"}
            for n in range(900)
        ]
    )
    loading.prepare_registry(run, Purpose.LOADS)
    return run


def test_bucketed_load_matches_reference_sql_without_shuffling_target(
    spark, small_tables, tmp_path, monkeypatch
):
    run = Run(Warehouse(spark, tmp_path / "it's a warehouse", small_tables))
    plans = []
    original_write = Buckets.write
    loading.prepare_registry(run, Purpose.LOADS)
    monkeypatch.setattr(
        Buckets,
        "write",
        lambda *args: (plans.append(get_physical_plan(args[1])), original_write(*args)),
    )
    with configured(spark, {"spark.sql.shuffle.partitions": 20}):
        outcome = loading.load_rows(
            run, read_input(spark, small_tables, "staged_loads"), keep_coordinates=True
        )
    conn = connect_duckdb(small_tables)
    loaded_df = add_old_ids(outcome.rows, outcome.report["last_stored_id"])
    assert_same_rows(
        check_and_drop_new_ids(loaded_df, conn),
        conn.sql(loads_sql.LOADED_ROWS_KEEPING_POINTS),
    )

    # The plan tree lists the operators above the join, then the target (stored) side, then the source (incoming) side.
    plan_to_target_scan, source_plan = (
        plans[0].split("\n\n")[0].split("Scan parquet spark_catalog")
    )
    assert "FullOuter" in plan_to_target_scan and "Bucketed: true" in plans[0]
    assert (plan_to_target_scan.count("Exchange"), source_plan.count("Exchange")) == (
        0,
        1,
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_small_load_rewrites_one_bucket_atomically(bucketed, make, monkeypatch):
    table = bucketed.warehouse.registry
    staged_df = make("staged_loads", {"staged_id": 1, "cnpj": "7", "email": "new"})
    with stopped_at(monkeypatch, "first.load", skip=2):
        loading.load_rows(bucketed, staged_df)
    assert (
        table.version_number() == 1
        and table.read().where("email IS NOT NULL").isEmpty()
    )

    report = loading.load_rows(bucketed, staged_df).report
    assert (report["updated"], report["inserted"], report["last_stored_id"]) == (
        1,
        0,
        899,
    )
    assert 80 < table.find("first.load").counts["rows"] < 150
    assert index_by_key(table.read(), "id", "email") == dict.fromkeys(range(900)) | {
        7: "new"
    }


def test_large_load_rebuckets_table_and_later_upserts_still_match(
    bucketed, make, monkeypatch
):
    monkeypatch.setattr("firmatlas.sources.layouts.ROWS_PER_FILE", 150)
    table = bucketed.warehouse.registry
    staged_df = make(
        "staged_loads",
        *({"staged_id": n, "cnpj": str(n), "email": "new"} for n in range(600, 3_000)),
    )
    report = loading.load_rows(bucketed, staged_df).report
    assert (report["updated"], report["inserted"], table.current_layout().count) == (
        200,
        2_200,
        32,
    )

    updates_df = make(
        "staged_loads",
        *({"staged_id": n, "cnpj": str(n), "email": "newer"} for n in (7, 2_999)),
    )
    assert (
        loading.load_rows(Run(bucketed.warehouse, "second"), updates_df).report[
            "updated"
        ]
        == 2
    )
    assert table.find("second.load").counts["rows"] < 300
    assert index_by_key(table.read().groupBy("email").count(), "email", "count") == {
        None: 699,
        "new": 2_399,
        "newer": 2,
    }


def test_streaming_and_batch_jobs_preserve_bucketing_until_layout_is_changed(
    spark, bucketed, make, tmp_path
):
    warehouse = bucketed.warehouse
    centre = {"cidade": "SARANDI", "latitude": -23.4, "longitude": -52.0}
    filling.fill_points(bucketed, make("city_centres", centre), stages=[Level.CITY])
    write_table(
        tmp_path,
        "staged_loads",
        [{"staged_id": n, "cnpj": cnpj} for n, cnpj in enumerate(["7", "new", ""])],
    )
    upsert_registry(
        warehouse, stream_input(spark, tmp_path, "staged_loads")
    ).awaitTermination()
    registry_df = warehouse.registry.read()
    assert (
        isinstance(warehouse.registry.current_layout(), Buckets)
        and upsert.find_duplicate_cnpj(registry_df).isEmpty()
    )
    assert (registry_df.count(), registry_df.where("latitude IS NULL").count()) == (
        902,
        3,
    )

    assert_same_rows(
        loading.prepare_registry(Run(warehouse), Purpose.SEARCHES).rows, registry_df
    )
    assert warehouse.registry.current_layout() == LOCATION_LAYOUT


def test_bucket_count_scales_with_table_size():
    assert [
        Buckets.for_rows("id", row_count).count for row_count in (0, 60_000_000, 10**12)
    ] == [8, 64, 65_536]


@pytest.mark.parametrize(
    ("corner", "cell"), [(-180, 360 / 32), (-45, 360 / 2**CURVE_BITS)]
)
def test_hilbert_curve_visits_every_cell_in_adjacent_steps(spark, corner, cell):
    cells_df = spark.range(32 * 32).selectExpr("id div 32 AS x", "id % 32 AS y")
    coordinate_cols = {
        "longitude": corner + (F.col("x") + 0.5) * cell,
        "latitude": corner + (F.col("y") + 0.5) * cell,
    }
    ordered_cells = (
        cells_df.withColumns(coordinate_cols)
        .orderBy(F.expr(hilbert_index_sql()))
        .collect()
    )
    assert all(
        abs(prev.x - curr.x) + abs(prev.y - curr.y) == 1
        for prev, curr in pairwise(ordered_cells)
    )


def test_hilbert_index_clamps_out_of_range_coordinates_and_is_null_for_missing_ones(
    make,
):
    points_df = make(
        "registry",
        {"id": 1, "latitude": -1e300, "longitude": 1e300},
        {"id": 2, "latitude": 1.0},
    )
    assert index_by_key(
        points_df.withColumn("at", F.expr(hilbert_index_sql())), "id", "at"
    ) == {1: 4**CURVE_BITS - 1, 2: None}


def test_small_radius_search_scans_fewer_rows_with_hilbert_order_than_latitude_order(
    spark, start, make
):
    location_exprs = (
        "'PR' AS uf",
        "'MARINGA' AS cidade",
        "-23.5 + rand(1) / 5 AS latitude",
        "-52 + rand(2) / 5 AS longitude",
    )
    registry_df = (
        spark.range(60_000)
        .selectExpr("id", *location_exprs)
        .unionByName(make("registry"), allowMissingColumns=True)
    )
    warehouse = start().warehouse
    hilbert_layout = replace(LOCATION_LAYOUT, rows_per_page=100)
    places_df = spark.createDataFrame(
        [("a", -23.48, -51.98), ("b", -23.32, -51.82)],
        ["place", "latitude", "longitude"],
    )

    def run_searches(layout: RangeLayout) -> list[tuple[list[dict], int]]:
        stored_df = warehouse.registry.publish(registry_df, "load", layout=layout).rows
        sql_result_df = sql_access.run_sql(
            warehouse, "SELECT * FROM radius_search(-23.4, -51.9, 0.5)"
        )
        searches = (
            radius_search(stored_df, -23.4, -51.9, 0.5),
            sql_result_df,
            find_rows_near_places(stored_df, places_df, 0.5),
        )
        return [collect_with_scan_count(search, "registry") for search in searches]

    latitude_layout = replace(hilbert_layout, order=("uf", "cidade", "latitude", "id"))
    for (actual, scan_count), (expected, baseline_scan_count) in zip(
        run_searches(hilbert_layout), run_searches(latitude_layout)
    ):
        assert_same_rows(actual, expected)
        assert 50 < len(actual) < scan_count < baseline_scan_count / 3


def test_load_preserves_location_order_within_buckets_for_data_skipping(
    spark, start, make
):
    coordinate_exprs = (
        "-23.5 + rand(1) / 5 AS latitude",
        "-52 + rand(2) / 5 AS longitude",
    )
    registry_df = spark.range(80_000).selectExpr(
        "id",
        "string(id) AS cnpj",
        "'PR' AS uf",
        "'MARINGA' AS cidade",
        *coordinate_exprs,
    )
    run = start()
    registry_df = registry_df.unionByName(make("registry"), allowMissingColumns=True)
    table = run.warehouse.registry
    table.layout = replace(LOCATION_LAYOUT, rows_per_page=100, rows_per_group=2_000)
    table.publish(registry_df, "fill", layout=table.buckets_for(80_000))
    new_location = {
        "uf": "PR",
        "cidade": "MARINGA",
        "latitude": "-23.4",
        "longitude": "-51.9",
    }
    loading.load_rows(
        run,
        make(
            "staged_loads",
            *({"staged_id": n, "cnpj": str(n), **new_location} for n in range(100)),
        ),
    )
    assert table.find("first.load").counts["rows"] == 80_000

    actual, scan_count = collect_with_scan_count(
        radius_search(table.read(), -23.4, -51.9, 0.5), "registry"
    )
    nearby_df = radius_search(registry_df, -23.4, -51.9, 0.5)
    assert {row["id"] for row in actual} == {
        *range(100),
        *index_by_key(nearby_df, "id", "cnpj"),
    }
    assert len(actual) < scan_count < 8_000
    actual, scan_count = collect_with_scan_count(
        table.read().where("cnpj = '41234'"), "registry"
    )
    assert len(actual) == 1 and scan_count <= 2_000


def test_bloom_filters_skip_most_cache_row_groups_for_scattered_keys(
    spark, start, make, monkeypatch
):
    cache = start().warehouse.cache
    key_expr = "sha1(string(id)) || '\\'é' AS cache_key"
    entries_df = (
        spark.range(60_000)
        .selectExpr(key_expr)
        .unionByName(make("geocode_cache"), allowMissingColumns=True)
    )
    keys_df = spark.range(59_995, 60_300).selectExpr(key_expr)

    def run_lookup(*bloom_filter_cols: str) -> tuple[list[dict], int]:
        cache.publish(
            entries_df,
            "fill",
            layout=replace(
                cache.layout, probed=bloom_filter_cols, rows_per_group=1_000
            ),
        )
        return collect_with_scan_count(
            with_keys_of(cache.read(), keys_df, "cache_key"), "geocode_cache"
        )

    (expected, baseline_scan_count), (actual, scan_count) = run_lookup(), run_lookup(
        *cache.layout.probed
    )
    assert len(actual) == 5 and scan_count <= 6_000 and baseline_scan_count > 55_000
    assert_same_rows(actual, expected)
    monkeypatch.setattr("firmatlas.operators.joins.MAX_PUSHED_KEYS", 10)
    assert_same_rows(with_keys_of(cache.read(), keys_df, "cache_key"), actual)


def test_broadcast_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch
):
    df = spark.range(50_000)
    keys_df = spark.range(0, 50_000, 50)
    candidates_df = prefilter_by_keys(df, keys_df, "id")
    assert keys_df.exceptAll(candidates_df).isEmpty() and candidates_df.count() < 1_010
    assert not re.findall(
        "SortMergeJoin|ShuffledHashJoin", get_physical_plan(candidates_df)
    )
    monkeypatch.setattr("firmatlas.operators.joins._FILTER_WORDS", 2)
    assert prefilter_by_keys(df, keys_df, "id").count() == 50_000
