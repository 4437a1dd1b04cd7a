"""Check that every query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

from importlib import import_module

import pytest

from firmatlas.queries import (
    geocoding_sql,
    loads,
    loads_sql,
    markets,
    markets_sql,
    queues,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows, covers_query, check_and_drop_new_ids

QUERY_MODULES = (
    "monthly_files",
    "loads",
    "fills",
    "queues",
    "geocoding",
    "searches",
    "reports",
    "markets",
    "streams",
)


def case(query, sql):
    return pytest.param(sql, id=query.__name__, marks=covers_query(query))


def discover_query_statements():
    for name in QUERY_MODULES:
        query_module, sql_module = (
            import_module(f"firmatlas.queries.{name}{suffix}")
            for suffix in ("", "_sql")
        )
        for constant, sql in vars(sql_module).items():
            query = getattr(query_module, constant.lower(), None)
            if (
                constant.isupper()
                and constant[0] != "_"
                and getattr(query, "__module__", None) == query_module.__name__
            ):
                yield case(query, sql)


@pytest.mark.parametrize(
    "sql",
    [
        *discover_query_statements(),
        case(markets.approx_frequent_postcodes, markets_sql.FREQUENT_POSTCODES),
        case(queues.postcode_sample_answers, geocoding_sql.POSTCODE_SAMPLE_ANSWERS),
    ],
)
def test_query_matches_sql(result, duck, sql):
    assert result
    assert_same_rows(result, duck.sql(sql))


@pytest.mark.parametrize(
    "sql",
    [
        case(loads.load_registry_upsert, loads_sql.LOADED_ROWS),
        case(loads.upsert_keep_coordinates, loads_sql.LOADED_ROWS_KEEPING_POINTS),
        case(loads.upsert_bucketed_registry, loads_sql.LOADED_ROWS),
        case(loads.sync_registry_month, loads_sql.SYNCED_ROWS),
        case(streams.stream_registry_upsert, loads_sql.LOADED_ROWS),
        case(streams.stream_load_and_geocode, streams_sql.LOADED_AND_GEOCODED_ROWS),
    ],
)
def test_loaded_table_matches_sql_except_for_new_ids(result, duck, sql):
    assert_same_rows(check_and_drop_new_ids(result, duck), duck.sql(sql))
