"""Tests for registry lookups by CNPJ in both table layouts. All CNPJs are synthetic."""

from dataclasses import replace

import pytest

from firmatlas.errors import InputError
from firmatlas.plans import loading, lookups
from firmatlas.plans.loading import Purpose
from firmatlas.plans.runs import Run
from firmatlas.queries import loads, loads_sql
from firmatlas.sources import warehouse
from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    index_by_key,
    configured,
    covers_query,
    get_physical_plan,
    collect_with_scan_count,
)


@covers_query(loads.match_cnpj_list)
def test_match_cnpj_list_matches_sql(result, duck):
    assert {row["outcome"] for row in result} == {"found", "unknown", "unreadable"}
    assert_same_rows(result, duck.sql(loads_sql.MATCH_CNPJ_LIST))


@covers_query(loads.preview_bucketed_load)
def test_bucketed_preview_matches_full_table_change_report(result, duck):
    assert_same_rows(result, duck.sql(loads_sql.LOAD_CHANGE_REPORT))


@pytest.mark.parametrize("purpose", [None, Purpose.LOADS])
def test_match_list_handles_formatting_duplicates_and_invalid_entries(
    spark, start, purpose
):
    cnpj_by_id = {
        1: "00000001000191",
        2: "00000001000191",
        3: "12345678000100",
        4: None,
        5: "",
    }
    run = start(
        registry=[{"id": row_id, "cnpj": cnpj} for row_id, cnpj in cnpj_by_id.items()]
    )
    if purpose:
        loading.prepare_registry(run, purpose)
    raw_cnpjs = [
        "1000191",
        "1000191",
        " 12.345.678/0001-00",
        "7",
        "n/a",
        "",
        None,
        "123456780001000",
    ]
    outcome = lookups.match_list(
        run,
        spark.createDataFrame([(text, 0) for text in raw_cnpjs], "tax string, id int"),
        "tax",
    )
    assert index_by_key(outcome.rows, "typed", "n_listed", "outcome", "id") == {
        "1000191": (2, "found", 2),
        " 12.345.678/0001-00": (1, "found", 3),
        "7": (1, "unknown", None),
        "n/a": (1, "unreadable", None),
        "": (2, "unreadable", None),
        "123456780001000": (1, "unreadable", None),
    }
    assert (
        outcome.report == {"found": 2, "unknown": 1, "unreadable": 3}
        and outcome.details.count() == 4
    )

    numeric_df = spark.range(1000191, 1000193).toDF("cnpj")
    matched_df = lookups.match_list(Run(run.warehouse), numeric_df).rows
    assert index_by_key(matched_df, "typed", "id") == {"1000191": 2, "1000192": None}
    assert lookups.match_list(
        Run(run.warehouse), numeric_df.where("cnpj < 0")
    ).rows.isEmpty()
    with pytest.raises(InputError, match="whole numbers"):
        lookups.match_list(run, numeric_df.selectExpr("double(cnpj) AS cnpj"))


def test_fetch_avoids_table_shuffle_for_many_keys_and_prunes_scan_for_few(
    spark, start, make, monkeypatch
):
    table = start().warehouse.registry
    original_pin = warehouse.pin
    calls = []
    table.layout = replace(table.layout, rows_per_group=500)
    df = spark.range(40_000).selectExpr("id", "sha1(string(id)) AS cnpj")
    table.publish(
        df.unionByName(make("registry"), allowMissingColumns=True),
        "fill",
        layout=table.buckets_for(0),
    )

    def spy_pin(fetched_df):
        calls.append(
            (
                get_physical_plan(fetched_df),
                collect_with_scan_count(fetched_df, "registry")[1],
            )
        )
        return original_pin(fetched_df)

    monkeypatch.setattr(warehouse, "pin", spy_pin)
    with configured(spark, {**LARGE_TABLE_CONF, "spark.sql.shuffle.partitions": 20}):
        for keys_df in (df.where("id % 8 = 0"), df.where("id IN (5, 30000)")):
            assert_same_rows(
                table.fetch(keys_df.union(keys_df)).select("id", "cnpj"), keys_df
            )
    (plan, _), (_, rows_scanned) = calls
    table_plan, keys_plan = plan.split("\n\n")[0].split("Scan parquet spark_catalog")
    assert "LeftSemi" in table_plan and (
        table_plan.count("Exchange"),
        keys_plan.count("Exchange"),
    ) == (0, 1)
    assert 2 <= rows_scanned <= 1_000
