"""Tests for the combined load and geocode stream: in any arrival order, a row only gets hits for its own address."""

import random

from firmatlas.operators.upsert import get_max_id
from firmatlas.queries import streams_sql
from firmatlas.queries.loads import add_old_ids
from firmatlas.sources.inputs import stream_input
from firmatlas.sources.warehouse import Warehouse
from firmatlas.streaming import placing
from firmatlas.streaming.loading import load_and_geocode
from tests.geocoding_rows import key, make_reply, row
from tests.support import (
    assert_same_rows,
    index_by_key,
    connect_duckdb,
    get_physical_plan,
    read_rows,
    stopped_at,
    check_and_drop_new_ids,
    write_table,
)

INPUT_TABLES = ("staged_loads", "geocode_replies")


def staged(staged_id: int, cnpj: str, cep: str, latitude: str = "") -> dict:
    return row(None, staged_id=staged_id, cnpj=cnpj, cep=cep) | {
        "latitude": latitude,
        "longitude": latitude and "-52",
    }


def test_out_of_order_overlapping_batches_match_reference_sql_after_restart(
    spark, small_tables, tmp_path, monkeypatch
):
    for name in INPUT_TABLES:
        rows = read_rows(small_tables, name)
        random.Random(4).shuffle(rows)
        write_table(tmp_path, name, rows[: len(rows) * 2 // 3], 0)
        write_table(tmp_path, name, rows[len(rows) // 3 :], 1)
    warehouse = Warehouse(spark, tmp_path / "warehouse", small_tables)
    conn = connect_duckdb(small_tables)
    max_id = get_max_id(warehouse.registry.read())
    streams = [stream_input(spark, tmp_path, name, 1) for name in INPUT_TABLES]
    # Fail the job after the second batch's rows are committed to the registry, but before their hits are recorded.
    with stopped_at(monkeypatch, "batch-1", skip=3):
        load_and_geocode(warehouse, *streams).awaitTermination()
    assert "batch-1" in warehouse.registry.versions.latest().label
    load_and_geocode(warehouse, *streams).awaitTermination()

    hits_df = placing.get_current_hits(warehouse).select("id", "pos")
    actual_df = add_old_ids(warehouse.registry.read(), max_id).join(
        hits_df, "id", "left"
    )
    assert_same_rows(
        check_and_drop_new_ids(actual_df, conn),
        conn.sql(streams_sql.LOADED_AND_GEOCODED_ROWS),
    )


def test_pending_keys_are_dropped_when_row_changes_address_or_gets_coordinates(
    spark, start, tmp_path, monkeypatch
):
    warehouse = start(
        registry=[
            row(n, cnpj=f"c{n}", cep=str(n), geocoding_nivel="cep") for n in (1, 2, 3)
        ]
    ).warehouse
    original_with_keys_of = placing.with_keys_of
    scans = []

    def spy_with_keys_of(*args):
        result_df = original_with_keys_of(*args)
        scans.extend(
            scan
            for scan in get_physical_plan(result_df).split("\n\n")
            if "needed:boolean" in scan
        )
        return result_df

    def process_batch(part: int, *rows_per_table: list[dict]) -> tuple[dict, set[str]]:
        for name, rows in zip(INPUT_TABLES, rows_per_table):
            write_table(tmp_path, name, rows, part)
        load_and_geocode(
            warehouse, *(stream_input(spark, tmp_path, name) for name in INPUT_TABLES)
        ).awaitTermination()
        open_requests = index_by_key(
            warehouse.table(placing.OPEN_REQUESTS).read(), "cache_key", "provider"
        )
        points = index_by_key(
            warehouse.registry.read(), "id", "latitude", "geocoding_nivel"
        )
        return points, {
            postcode for postcode in "123456" if key(postcode) in open_requests
        }

    monkeypatch.setattr(placing, "with_keys_of", spy_with_keys_of)
    pending = (None, "cep")
    first_result = process_batch(
        0,
        [staged(5, "c3", "4")],
        [make_reply(1, key("1"), -23.2), make_reply(2, key("6"), -23.6)],
    )
    assert first_result == ({1: (-23.2, "exato"), 2: pending, 3: pending}, {"2", "4"})

    updates = [
        staged(6, "c1", "5"),
        staged(7, "c2", "2", "-23,5"),
        staged(8, "c3", "6"),
        staged(4, "c3", "3"),
    ]
    second_result = process_batch(
        1, updates, [make_reply(3, key("2"), -23.3), make_reply(4, key("3"), -23.3)]
    )
    assert second_result == (
        {1: pending, 2: (-23.5, "cep"), 3: (-23.6, "exato")},
        {"5"},
    )

    checkpoint = (warehouse.folder / "streams" / "load-and-geocode").path
    operators_df = (
        spark.read.format("state-metadata")
        .load(checkpoint)
        .where("operatorName LIKE 'transformWithState%'")
    )
    state_df = spark.read.load(
        checkpoint,
        "statestore",
        stateVarName="waits_for",
        operatorId=operators_df.first().operatorId,
    )
    assert sorted(entry.key.merge_key for entry in state_df.collect()) == [
        "cnpj c1",
        "cnpj c3",
    ]
    assert placing.watch_list(warehouse).read().count() == 4
    assert scans and all("PushedFilters: [In(cache_key" in scan for scan in scans)


def test_only_staged_rows_enter_keyed_state_and_values_round_trip(
    spark, start, tmp_path
):
    warehouse = start(
        registry=[row(n, cnpj=f"c{n}", cep=str(n)) for n in range(1, 21)]
    ).warehouse
    # Synthetic company name covering the kinds of characters that JSON must escape.
    values = {
        "razao_social": ' "a"\\\n\0é😀 ',
        "latitude": "-23.300000000000004",
        "longitude": "-1e-7",
    }
    write_table(
        tmp_path, "staged_loads", [staged(1, "c1", "30"), staged(2, "c2", "2") | values]
    )
    write_table(tmp_path, "geocode_replies", [make_reply(1, key("3"), -23.2)])
    load_and_geocode(
        warehouse, *(stream_input(spark, tmp_path, name) for name in INPUT_TABLES)
    ).awaitTermination()

    stored = index_by_key(warehouse.registry.read(), "id", *values)
    assert (stored[2], stored[3]) == (
        (values["razao_social"], -23.300000000000004, -1e-7),
        (None, -23.2, -52),
    )
    checkpoint = (warehouse.folder / "streams" / "load-and-geocode").path
    operators_df = (
        spark.read.format("state-metadata")
        .load(checkpoint)
        .where("operatorName LIKE 'transformWithState%'")
    )
    state_df = spark.read.load(
        checkpoint,
        "statestore",
        stateVarName="waits_for",
        operatorId=operators_df.first().operatorId,
    )
    assert [entry.key.merge_key for entry in state_df.collect()] == ["cnpj c1"]
