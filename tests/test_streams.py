"""Test that streaming output is independent of arrival order, batch boundaries, duplicates and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from firmatlas.operators.upsert import get_max_id
from firmatlas.plans import filling
from firmatlas.queries import loads_sql, streams_sql
from firmatlas.queries.loads import add_old_ids
from firmatlas.settings import Level
from firmatlas.sources.inputs import read_input, stream_input
from firmatlas.sources.warehouse import Warehouse
from firmatlas.streaming import placing, registry, replies
from tests.geocoding_rows import entry, key, make_reply, row
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    index_by_key,
    connect_duckdb,
    read_rows,
    stopped_at,
    check_and_drop_new_ids,
    write_table,
)

CITY_CENTRE = {"cidade": "SARANDI", "latitude": -9.0, "longitude": -52.0}


@pytest.fixture
def feed(spark, small_tables, tmp_path, monkeypatch):
    """Stream a table as two shuffled, overlapping files, crashing the job in the second batch and restarting it."""

    def run_stream(name, job) -> Warehouse:
        rows = read_rows(small_tables, name)
        random.Random(9).shuffle(rows)
        third = len(rows) // 3
        write_table(tmp_path / "input", name, rows[: 2 * third], 0)
        write_table(tmp_path / "input", name, rows[third:], 1)
        warehouse = Warehouse(spark, tmp_path / "warehouse", small_tables)
        stream = stream_input(spark, tmp_path / "input", name, files_per_batch=1)
        with stopped_at(monkeypatch, "batch-1"):
            job(warehouse, stream).awaitTermination()
        job(warehouse, stream).awaitTermination()
        return warehouse

    return run_stream


def test_registry_upsert(spark, feed, small_tables):
    warehouse = feed("staged_loads", registry.upsert_registry)
    duck = connect_duckdb(small_tables)
    table = add_old_ids(
        warehouse.registry.read(),
        get_max_id(read_input(spark, small_tables, "registry")),
    )
    assert_same_rows(
        check_and_drop_new_ids(table, duck), duck.sql(loads_sql.LOADED_ROWS)
    )


def test_monthly_files(feed, small_tables):
    states = registry.establishment_states(
        feed("establishments", registry.follow_monthly_files)
    )
    assert_same_rows(
        states.read(),
        connect_duckdb(small_tables).sql(streams_sql.STREAM_MONTHLY_FILES),
    )


def test_search_alerts(spark, feed, small_tables):
    searches = read_input(spark, small_tables, "saved_searches")
    alerts = registry.search_alerts(
        feed("staged_loads", lambda *args: registry.alert_searches(*args, searches))
    )
    assert_same_rows(
        alerts.read(),
        connect_duckdb(small_tables).sql(streams_sql.STREAM_SEARCH_ALERTS),
    )


def test_geocoder_health(feed, small_tables):
    hourly_metrics = replies.geocoder_health(
        feed("geocode_replies", replies.watch_geocoder)
    )
    assert_same_rows(
        hourly_metrics.read(),
        connect_duckdb(small_tables).sql(streams_sql.STREAM_GEOCODER_HEALTH),
    )


def test_apply_replies(feed, small_tables):
    hits = placing.get_current_hits(feed("geocode_replies", replies.apply_replies))
    assert_same_rows(
        hits, connect_duckdb(small_tables).sql(streams_sql.STREAM_APPLY_REPLIES)
    )


def test_cache_hits_need_no_reply_and_rows_loaded_later_are_geocoded(
    spark, start, make, tmp_path
):
    warehouse = start(
        registry=[row(1, cep="1")], geocode_cache=[entry(key("1"), -23.3)]
    ).warehouse
    (tmp_path / "input" / "geocode_replies.parquet").mkdir(parents=True)

    def run_and_get_latitudes():
        replies.apply_replies(
            warehouse, stream_input(spark, tmp_path / "input", "geocode_replies")
        ).awaitTermination()
        return index_by_key(warehouse.registry.read(), "id", "latitude")

    assert run_and_get_latitudes() == {1: -23.3}
    warehouse.registry.amend(make("registry", row(1, cep="1"), row(2, cep="2")), "load")
    write_table(tmp_path / "input", "geocode_replies", [make_reply(1, key("2"), -23.2)])
    assert run_and_get_latitudes() == {1: -23.3, 2: -23.2}
    state = spark.read.format("statestore").load(
        (warehouse.folder / "streams" / "apply-replies").path
    )
    assert "body" not in state.schema.simpleString()


def test_rows_are_ingested_and_geocoded_with_one_write_per_table(
    spark, start, tmp_path
):
    rows = [row(n, cep=str(n)) for n in (1, 2, 3)]
    warehouse = start(registry=rows, geocode_cache=[entry(key("1"), -23.3)]).warehouse
    write_table(tmp_path / "input", "geocode_replies", [make_reply(1, key("2"), -23.2)])
    replies.apply_replies(
        warehouse, stream_input(spark, tmp_path / "input", "geocode_replies")
    ).awaitTermination()
    assert index_by_key(warehouse.registry.read(), "id", "latitude") == {
        1: -23.3,
        2: -23.2,
        3: None,
    }
    state_tables = (
        placing.placements(warehouse),
        placing.watch_list(warehouse),
        warehouse.table(placing.OPEN_REQUESTS),
    )
    assert [
        table.version_number() for table in (warehouse.registry, *state_tables)
    ] == [1, 1, 1, 1]


@pytest.mark.parametrize("writes", [2, 3])
def test_load_between_first_batch_crash_and_restart_is_preserved(
    spark, start, make, tmp_path, monkeypatch, writes
):
    warehouse = start(registry=[row(n, cep="1") for n in (1, 2, 3)]).warehouse
    write_table(
        tmp_path / "input",
        "geocode_replies",
        [make_reply(1, key("1"), -23.2), make_reply(2, key("2"), -23.3)],
    )
    stream = stream_input(spark, tmp_path / "input", "geocode_replies")
    with stopped_at(monkeypatch, "batch-0", skip=writes):
        replies.apply_replies(warehouse, stream).awaitTermination()
    warehouse.registry.amend(
        make("registry", row(1, -23.5, cep="1"), row(2, cep="2")), "load"
    )
    replies.apply_replies(warehouse, stream).awaitTermination()
    assert index_by_key(warehouse.registry.read(), "id", "latitude") == {
        1: -23.5,
        2: -23.3,
        3: -23.2,
    }
    assert index_by_key(placing.get_current_hits(warehouse), "id", "reply_id") == {
        2: 2,
        3: 1,
    }


def test_replaying_merged_but_uncommitted_batch_is_idempotent(
    spark, start, tmp_path, monkeypatch
):
    warehouse = start().warehouse
    write_table(tmp_path / "input", "staged_loads", [{"staged_id": 1, "cnpj": ""}])
    stream = stream_input(spark, tmp_path / "input", "staged_loads")
    amend = warehouse.registry.amend

    def amend_and_crash(*args):
        amend(*args)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(warehouse.registry, "amend", amend_and_crash)
        registry.upsert_registry(warehouse, stream).awaitTermination()
    registry.upsert_registry(warehouse, stream).awaitTermination()
    assert warehouse.registry.read().count() == 1


def test_late_and_duplicate_staged_rows_do_not_clear_newer_coordinates(
    spark, start, make, tmp_path
):
    run = start()

    def ingest(part, *staged_ids):
        rows = [
            {"staged_id": staged_id, "cnpj": "1", "cidade": "SARANDI"}
            for staged_id in staged_ids
        ]
        write_table(tmp_path / "input", "staged_loads", rows, part)
        stream = stream_input(spark, tmp_path / "input", "staged_loads")
        registry.upsert_registry(run.warehouse, stream).awaitTermination()

    ingest(0, 2)
    filling.fill_points(run, make("city_centres", CITY_CENTRE), stages=[Level.CITY])
    ingest(1, 1, 2)
    assert index_by_key(run.warehouse.registry.read(), "cnpj", "latitude") == {
        "1": -9.0
    }


def test_late_replies_refine_or_retract_coordinates(spark, start, tmp_path):
    warehouse = start(
        registry=[row(n, bairro="a", cep=str(n)) for n in (1, 2, 3)],
        geocode_cache=[entry(key("3"), -23.3)],
    ).warehouse

    def ingest_and_get_points(part, *reply_rows):
        write_table(tmp_path / "input", "geocode_replies", reply_rows, part)
        replies.apply_replies(
            warehouse, stream_input(spark, tmp_path / "input", "geocode_replies")
        ).awaitTermination()
        return index_by_key(
            warehouse.registry.read(), "id", "latitude", "geocoding_nivel"
        )

    first_batch = [make_reply(n, key(str(n)), -23.2) for n in (1, 2, 3)]
    assert ingest_and_get_points(0, *first_batch) == {
        1: (-23.2, "exato"),
        2: (-23.2, "exato"),
        3: (-23.3, "exato"),
    }
    better_hit = make_reply(4, key("1", district="a"), -23.4, minute=9)
    earlier_miss = make_reply(5, key("2"), minute=-9)
    updated_points = ingest_and_get_points(1, better_hit, earlier_miss, first_batch[0])
    assert updated_points == {1: (-23.4, "exato"), 2: (None, None), 3: (-23.3, "exato")}
    hits = index_by_key(placing.placements(warehouse).read(), "id", "pos", "reply_id")
    assert hits == {1: (1, 4), 2: (None, None), 3: (2, None)}


def test_geocoding_miss_does_not_clear_coordinates_set_by_another_job(
    spark, start, make, tmp_path
):
    run = start(registry=[row(1, bairro="a", cep="1")])

    def ingest(part, miss):
        write_table(tmp_path / "input", "geocode_replies", [miss], part)
        stream = stream_input(spark, tmp_path / "input", "geocode_replies")
        replies.apply_replies(run.warehouse, stream).awaitTermination()

    ingest(0, make_reply(1, key("1", district="a")))
    filling.fill_points(run, make("city_centres", CITY_CENTRE), stages=[Level.CITY])
    ingest(1, make_reply(2, key("1")))
    assert index_by_key(run.warehouse.registry.read(), "id", "latitude") == {1: -9.0}


def test_late_hit_for_previous_address_does_not_overwrite_loaded_coordinates(
    spark, start, make, tmp_path
):
    warehouse = start(registry=[row(1, cep="1"), row(2, cep="1")]).warehouse

    def ingest(part, reply):
        write_table(tmp_path / "input", "geocode_replies", [reply], part)
        replies.apply_replies(
            warehouse, stream_input(spark, tmp_path / "input", "geocode_replies")
        ).awaitTermination()

    ingest(0, make_reply(1, key("9")))
    warehouse.registry.amend(
        make("registry", row(1, -23.5, cep="2"), row(2, cep="3")), "load"
    )
    ingest(1, make_reply(2, key("1"), -23.2))
    assert index_by_key(warehouse.registry.read(), "id", "latitude") == {
        1: -23.5,
        2: None,
    }
    assert index_by_key(
        placing.watch_list(warehouse).read(), "cache_key", "id"
    ).keys() >= {key("3")}
    assert (
        placing.watch_list(warehouse)
        .read()
        .where(f"id = 1 OR cache_key = '{key('1')}'")
        .isEmpty()
    )


def test_batches_clean_up_scratch_data_and_keep_latest_row_per_key(
    spark, start, tmp_path, scratch_tables
):
    warehouse = start().warehouse

    def ingest(part, *staged):
        rows = [
            {"staged_id": staged_id, "cnpj": cnpj, "email": f"load {staged_id}"}
            for staged_id, cnpj in staged
        ]
        write_table(tmp_path / "input", "staged_loads", rows, part)
        registry.upsert_registry(
            warehouse, stream_input(spark, tmp_path / "input", "staged_loads")
        ).awaitTermination()
        return scratch_tables()

    assert ingest(0, (1, "a"), (5, "b"), (9, "c")) == ingest(
        1, (6, "a"), (5, "b"), (7, "c")
    )
    assert index_by_key(warehouse.registry.read(), "cnpj", "email") == {
        "a": "load 6",
        "b": "load 5",
        "c": "load 9",
    }
