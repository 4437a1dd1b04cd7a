"""Test the SQL interface to the radius search."""

import re
from dataclasses import replace

import pytest

from firmatlas.operators.search import radius_search
from firmatlas.plans.sql_access import register_radius_search, run_sql
from firmatlas.queries import searches, searches_sql
from firmatlas.sources.warehouse import Warehouse
from tests.geocoding_rows import row
from tests.support import assert_same_rows, get_physical_plan, collect_with_scan_count


def test_sample_calls_match_reference_sql(spark, tables, duck):
    assert_same_rows(
        searches.radius_search_sql(spark, tables),
        duck.sql(searches_sql.RADIUS_SEARCH_CALLS),
    )


@pytest.mark.parametrize(
    "circle", [(-23.4205, -51.9331, 15), (-20.0, -50.0, 450), (20.0, 179.0, 15_000)]
)
def test_sql_function_matches_python_search(spark, small_tables, circle):
    warehouse = Warehouse.trial(spark, small_tables)
    actual = (
        run_sql(warehouse, f"SELECT * FROM radius_search{circle}").toArrow().to_pylist()
    )
    assert actual
    assert_same_rows(actual, radius_search(warehouse.registry.read(), *circle))


def test_sql_function_pushes_down_bounding_box_and_ranks_per_bucket(
    spark, small_tables
):
    def get_plan(limit: str) -> str:
        return get_physical_plan(
            searches.radius_search_sql(
                spark, small_tables, f"FROM radius_search(-23, -52, 1, {limit})"
            )
        )

    (pushed_filters,) = re.findall("PushedFilters: .*", get_plan("1000"))
    for column in ("latitude", "longitude"):
        assert (
            f"GreaterThanOrEqual({column}," in pushed_filters
            and f"LessThanOrEqual({column}," in pushed_filters
        )
    assert not re.findall(
        "Join|Python|SinglePartition|lambdafunction", get_plan("1000")
    )
    assert re.search(
        r"lane_pos#\d+ <= 5000", get_plan("5000")
    ) and "Exchange" not in get_plan("NULL")


def test_sql_function_handles_arguments_nulls_wildcards_and_new_table_versions(
    spark, start, make, tmp_path
):
    codes = ["4711", "4A11", "5\\1", "", None]
    geocoded_rows = [row(n, -23.4, cnae_principal=code) for n, code in enumerate(codes)]
    warehouse = start(registry=[*geocoded_rows, row(5)]).warehouse
    register_radius_search(Warehouse.trial(spark), "near")
    register_radius_search(warehouse, "near")

    def query_ids(source: str) -> list[int]:
        return sorted(
            record.id for record in spark.sql(f"SELECT id FROM {source}").collect()
        )

    expected = {
        "NULL": [0, 1, 2, 3, 4],
        "''": [0, 1, 2, 3],
        "'4a'": [1],
        "'%1_'": [0, 1],
        r"r'5\'": [2],
    }
    assert {
        literal: query_ids(f"near(-23.4, -52, 1, activity => {literal})")
        for literal in expected
    } == expected
    assert (
        query_ids("near(NULL, -52, 1)")
        == query_ids("near(-23.4, NULL, 1)")
        == query_ids("near(-23.4, -52, NULL)")
        == []
    )
    assert query_ids(
        "near(-23.4, -52, 0, 3) JOIN range(1, 9) USING (id) WHERE id != 1"
    ) == [2]

    Warehouse(spark, tmp_path / "warehouse").registry.publish(
        make("registry", row(9, -23.4)), "load"
    )
    assert query_ids("near(-23.4, -52, 1)") == [9]
    with pytest.raises(ValueError, match="name"):
        register_radius_search(warehouse, "near; DROP")


def test_sql_function_with_descriptions_matches_python_search(start):
    activities = [
        ("4711", "Comércio de pão"),
        ("5611", "Bar 47"),
        ("1091", "PÃO e bolos"),
        (None, None),
    ]
    rows = [
        row(n, -23.4, cnae_principal=code, descricao_cnae=text)
        for n, (code, text) in enumerate(activities)
    ]
    warehouse = start(registry=rows).warehouse
    for term, expected in {
        "47": [0, 1],
        "pão": [0, 2],
        "b_l%s": [2],
        "": [0, 1, 2, 3],
    }.items():
        actual = run_sql(
            warehouse,
            f"FROM radius_search(-23.4, -52, 1, activity => '{term}', in_descriptions => true)",
        )
        assert sorted(record.id for record in actual.collect()) == expected
        assert_same_rows(
            actual,
            radius_search(warehouse.registry.read(), -23.4, -52, 1, activity=term),
        )


def test_establishment_lookup_normalises_cnpj_and_skips_other_row_groups(
    spark, start, make
):
    # Scatter the synthetic CNPJs so that min/max statistics cannot prune any row group.
    df = spark.range(20_000).selectExpr(
        "id", "lpad(string(id * 7919 % 20000), 14, '0') AS cnpj"
    )
    warehouse = start().warehouse
    layout = replace(warehouse.registry.layout, rows_per_group=500)
    warehouse.registry.publish(
        df.unionByName(make("registry"), allowMissingColumns=True),
        "fill",
        layout=layout,
    )
    cases = {
        "'00.000.000/0079-19'": [1],
        "7919": [1],
        "'n/a'": [],
        "NULL": [],
        "'000000000079190'": [],
    }
    for literal, expected in cases.items():
        actual, scan_count = collect_with_scan_count(
            run_sql(warehouse, f"SELECT id FROM establishment({literal})"), "registry"
        )
        assert [record["id"] for record in actual] == expected and scan_count <= 500
