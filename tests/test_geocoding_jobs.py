"""Tests for fill and geocoding jobs: options, metadata, restarts and reports. Addresses, replies and API key are fake."""

import io
import urllib.error
from datetime import timedelta
from functools import partial
from itertools import count, pairwise
from types import SimpleNamespace
from urllib.parse import parse_qsl, urlsplit

import pyarrow as pa
import pytest

from firmatlas.operators import queues, requests
from firmatlas.operators.queues import Sampling
from firmatlas.plans import (
    address_lookups,
    asking,
    caching,
    filling,
    geocoding,
    lots,
    repairing,
    requesting,
)
from firmatlas.plans.runs import Run
from firmatlas.settings import Level, Provider
from firmatlas.sources import geocoder
from firmatlas.sources.geocoder import Geocoder, http_get
from firmatlas.sources.tables import Table
from tests.geocoding_rows import entry, key, make_reply, row
from tests.support import index_by_key, stopped_at


def get_open_request_keys(run):
    return sorted(
        request.cache_key
        for request in run.warehouse.table(requesting.REQUEST_TABLE).read().collect()
    )


@pytest.fixture
def centres(make):
    return make(
        "city_centres",
        *(
            {"cidade": city, "latitude": -9.0, "longitude": -52.0}
            for city in ("SARANDI", "X")
        ),
    )


ADDRESS = {"logradouro": "rua a", "numero": "1", "cep": "1", "bairro": "b"}
FALLBACK_CHAIN_ROWS = [
    row(1, -23.0, **ADDRESS),
    row(2, **ADDRESS),
    row(3, cep="1", bairro="B "),
    row(4, bairro="b"),
    row(5),
]


def test_fill_stages_use_previous_stage_output_across_restart(
    start, centres, monkeypatch
):
    run = start(registry=[*FALLBACK_CHAIN_ROWS, row(6, cidade="X")])
    with stopped_at(monkeypatch, "bairro"):
        filling.fill_points(run, centres)
    assert run.warehouse.registry.version_number() == 0

    outcome = filling.fill_points(Run(run.warehouse, run.name), centres)
    assert index_by_key(
        outcome.rows, "id", "latitude", "geocoding_nivel", "geocoding_atualizado_em"
    ) == {
        1: (-23.0, "legado", run.time),
        2: (-23.0, "mesmo_endereco", run.time),
        3: (-23.0, "cep", run.time),
        4: (-23.0, "bairro", run.time),
        5: (-9.0, "cidade", run.time),
        6: (None, None, None),
    }
    assert outcome.report == {
        "rows_filled": {"mesmo_endereco": 1, "cep": 1, "bairro": 1, "cidade": 1}
    }
    assert len((run.folder / "fill-2-cep").names()) == 1


def test_fill_checkpoints_omit_company_names_and_share_weighted_sources(start, centres):
    rows = [*FALLBACK_CHAIN_ROWS, row(6, -23.0, **ADDRESS)]
    run = start(
        registry=[{**record, "razao_social": f"firm {record['id']}"} for record in rows]
    )
    outcome = filling.fill_points(run, centres)
    assert index_by_key(outcome.rows, "id", "razao_social") == {
        n: f"firm {n}" for n in range(1, 7)
    }
    steps = {
        name: Table(run.folder / name).read()
        for name in run.folder.names()
        if name.startswith("fill-")
    }
    assert len(steps) == 5 and not any(
        "razao_social" in step.columns for step in steps.values()
    )
    assert index_by_key(steps["fill-sources"], "cep", "weight") == {"1": 2}


def test_fill_can_be_restricted_to_cities_and_stages(start, centres):
    run = start(registry=[*FALLBACK_CHAIN_ROWS, row(6, cidade="X")])
    outcome = filling.fill_points(
        run, centres, cities=["X"], stages=[Level.CITY], mark_legacy=False
    )
    assert index_by_key(
        outcome.rows.dropna(subset="geocoding_nivel"), "id", "geocoding_nivel"
    ) == {6: "cidade"}


def test_queues_apply_limit_and_exclude_attempted_entries(spark, make):
    registry = make("registry", *(row(n, cep=cep) for n, cep in enumerate("1122233")))
    attempted_df = make("registry", row(2), row(3))
    queue = queues.build_row_queue(
        registry, Sampling.POPULAR_POSTCODE, limit=2, tried=attempted_df
    )
    assert index_by_key(queue, "queue_pos", "id", "n_pending") == {1: (0, 2), 2: (5, 2)}
    ignored_df = spark.sql("SELECT 'SARANDI' AS cidade, '1' AS cep_norm")
    assert index_by_key(
        queues.build_postcode_queue(registry, limit=1, ignored=ignored_df),
        "queue_pos",
        "cep_norm",
    ) == {1: "2"}


def test_row_mode_with_alternate_provider_and_row_limit(start):
    run = start(
        registry=[row(n, bairro=district, cep="1") for n, district in enumerate("abc")],
        geocode_cache=[
            entry(key("1", "google"), -23.2),
            entry(key("1", "google", "a")),
            entry(key("1", district="b"), -23.3),
        ],
    )
    outcome = geocoding.geocode_rows(run, provider=Provider.GOOGLE, limit=2)
    assert index_by_key(outcome.rows, "id", "latitude", "geocoding_origem") == {
        0: (-23.2, "google"),
        1: (-23.2, "google"),
        2: (None, None),
    }
    assert (outcome.report["rows_processed"], outcome.report["attempts"]) == (2, 4)
    assert get_open_request_keys(run) == [key("1", "google", "b")]


def test_postcode_mode_caches_replies_and_requests_only_uncached_keys(
    start, make, centres
):
    run = start(
        registry=[
            row(1, cep="111112"),
            row(2, cep="11111-2", uf="RS"),
            row(3, cep="222223"),
        ]
    )
    replies = make(
        "geocode_replies",
        make_reply(1, key("11111-2"), -23.2),
        make_reply(2, key("22222-3"), status=500),
    )
    outcome = geocoding.geocode_postcodes(run, centres, replies)
    assert index_by_key(outcome.rows, "id", "latitude") == {1: -23.2, 2: -23.2, 3: -9.0}
    assert (
        outcome.report["postcodes_tried"],
        outcome.report["postcodes_resolved"],
    ) == (2, 1)
    assert index_by_key(run.warehouse.cache.read(), "cache_key", "reply_id") == {
        key("11111-2"): 1,
        key("22222-3"): 2,
    }
    assert get_open_request_keys(run) == [key("222223")]

    rerun_outcome = geocoding.geocode_postcodes(
        Run(run.warehouse, run.name), centres, replies
    )
    assert rerun_outcome.report == outcome.report
    assert (
        run.warehouse.registry.version_number(),
        run.warehouse.cache.version_number(),
    ) == (1, 1)


def test_address_lookups_apply_limit_and_deduplicate_requests(start, make):
    districts = dict(enumerate("abba"))
    run = start(
        registry=[row(n, bairro=district) for n, district in districts.items()],
        geocode_cache=[entry("A, SARANDI, PR, BRASIL", 5.0)],
    )
    staged_df = make(
        "staged_loads",
        *(
            {**row(n, bairro=district), "staged_id": n}
            for n, district in districts.items()
        ),
    )
    for outcome, id_column in [
        (address_lookups.geocode_by_address(run, limit=3), "id"),
        (
            address_lookups.geocode_staged(Run(run.warehouse), staged_df, limit=3),
            "staged_id",
        ),
    ]:
        assert index_by_key(outcome.rows, id_column, "latitude") == {
            0: 5.0,
            1: None,
            2: None,
            3: None,
        }
        assert outcome.report == {"attempts": 3, "found": 1, "unanswered_requests": 1}
    assert get_open_request_keys(run) == ["B, SARANDI, PR, BRASIL"]


def test_batches_respect_row_limit_and_completed_batches_survive_restart(
    start, monkeypatch
):
    run = start(
        registry=[row(n, cep=cep) for n, cep in enumerate("11111223")],
        geocode_cache=[entry(key("1"), -23.2)],
    )
    with stopped_at(monkeypatch, "exato", skip=1):
        lots.geocode_in_batches(run, row_limit=3, lot_size=2)
    outcome = lots.geocode_in_batches(
        Run(run.warehouse, run.name), row_limit=3, lot_size=2
    )
    assert outcome.report["lots"] == [
        {"tried": 2, "hits": 1, "spread": 0},
        {"tried": 1, "hits": 1, "spread": 3},
    ]
    assert index_by_key(outcome.details, "id", "tried_lot") == {0: 1, 5: 1, 1: 2}
    assert key("2") in get_open_request_keys(run)
    steps = [name for name in run.folder.names() if name.startswith("lots-change")]
    assert [Table(run.folder / step).read().count() for step in steps] == [
        2,
        0,
        0,
        1,
        3,
        0,
    ]


def test_batches_drain_queue_without_limits(start):
    run = start(registry=[row(n, cep=str(n)) for n in range(11)])
    outcome = lots.geocode_in_batches(
        run, row_limit=0, lot_size=1, spread=False, first_fills=()
    )
    assert (outcome.report["lots_run"], outcome.details.count()) == (11, 11)


def test_fallback_provider_gets_only_unresolved_rows_and_requests_of_both_providers_stay_open(
    start,
):
    run = start(
        registry=[row(n, cep=str(n)) for n in (1, 2, 3)],
        geocode_cache=[
            entry(key("1"), -23.2),
            entry(key("1", "google"), -23.3),
            entry(key("2", "google"), -23.4),
        ],
    )
    outcome = lots.geocode_with_fallback_provider(run, lot_size=1)
    points = index_by_key(outcome.rows, "id", "latitude", "geocoding_origem")
    assert points == {1: (-23.2, "nominatim"), 2: (-23.4, "google"), 3: (None, None)}
    assert index_by_key(outcome.details, "id", "tried_lot") == {2: 1, 3: 2}
    requested = [*((n, "nominatim") for n in "123"), *((n, "google") for n in "23")]
    address_keys = [
        key(n, provider, district="?").replace("?, ", "") for n, provider in requested
    ]
    assert get_open_request_keys(run) == sorted(
        [*address_keys, key("2"), key("3"), key("3", "google")]
    )


def test_repair_fixes_swapped_coordinates_and_uses_them_to_refill_outliers(start, make):
    swapped_row = {
        **row(1, **ADDRESS),
        "latitude": -52.0,
        "longitude": -23.3,
        "geocoding_nivel": "exato",
    }
    run = start(
        registry=[
            swapped_row,
            row(2, -30.0, **ADDRESS),
            row(3, cidade="X", uf="SP", geocoding_nivel="cep"),
        ]
    )
    centres = make(
        "city_centres",
        {"cidade": "SARANDI", "uf": "PR", "latitude": -23.4, "longitude": -52.0},
    )
    outcome = repairing.repair_points(run, centres)
    assert index_by_key(
        outcome.rows, "id", "latitude", "geocoding_nivel", "geocoding_atualizado_em"
    ) == {
        1: (-23.3, "exato", run.time),
        2: (-23.3, "mesmo_endereco", run.time),
        3: (None, None, run.time),
    }
    assert index_by_key(outcome.details, "id", "latitude") == {
        1: -52.0,
        2: -30.0,
        3: None,
    }
    assert (outcome.report["swapped"], outcome.report["cleared"]) == (1, 2)


def test_upgrade_geocodes_copies_or_keeps_approximate_points_and_is_idempotent(start):
    approximate_rows = [
        row(n, -23.5, geocoding_nivel="CEP", **ADDRESS) for n in (1, 2, 3)
    ]
    approximate_rows[1]["bairro"], approximate_rows[2]["numero"] = "c", "2"
    cache_entries = [
        entry(f"RUA A, {n}, B, SARANDI, PR, 1, BRASIL", latitude)
        for n, latitude in ((1, -23.2), (2, 5.0))
    ]
    run = start(registry=approximate_rows, geocode_cache=cache_entries)
    outcome = repairing.upgrade_points(run)
    expected = {
        1: (-23.2, "exato", run.time),
        2: (-23.2, "mesmo_endereco", run.time),
        3: (-23.5, "CEP", None),
    }
    assert outcome.report == {
        "candidates": {"cep": {"copied": 1, "geocoded": 1, "kept": 1}},
        "unanswered_requests": 0,
    }
    for df in (outcome.rows, repairing.upgrade_points(Run(run.warehouse)).rows):
        assert (
            index_by_key(
                df, "id", "latitude", "geocoding_nivel", "geocoding_atualizado_em"
            )
            == expected
        )


def test_errors_are_cached_as_misses_unless_retry_is_enabled(start, make):
    replies = make(
        "geocode_replies",
        make_reply(1, "A", status=429),
        make_reply(2, "A", -23.2, minute=1),
        make_reply(3, "B"),
        make_reply(4, "B", status=500),
    )
    warehouse = start().warehouse
    for _ in range(2):
        assert index_by_key(
            caching.refresh_cache(Run(warehouse), replies), "cache_key", "reply_id"
        ) == {"A": 1, "B": 3}
    all_replies = replies.union(make("geocode_replies", make_reply(5, "C", status=500)))
    retried_df = caching.refresh_cache(Run(warehouse), all_replies, retry_errors=True)
    assert index_by_key(retried_df, "cache_key", "reply_id") == {"A": 2, "B": 3}


def test_fallback_requests_are_deferred_to_later_rounds_and_not_repeated_on_restart(
    start, make, monkeypatch
):
    run = start(registry=[row(1, bairro="a", cep="1"), row(2, bairro="b", cep="2")])
    keys_by_round = []

    def fetch_replies(requests_df):
        keys_by_round.append({request.cache_key for request in requests_df.collect()})
        return make("geocode_replies", make_reply(1, key("1", district="a"), -23.2))

    with stopped_at(monkeypatch, "ask-2"):
        asking.request_in_rounds(run, fetch_replies)
    outcome = asking.request_in_rounds(Run(run.warehouse, run.name), fetch_replies)
    assert (
        [len(keys) for keys in keys_by_round] == outcome.report["keys_asked"] == [2, 1]
    )
    assert keys_by_round[1] == {key("2")}
    assert run.warehouse.cache.read().count() == 3


def test_live_calls_respect_rate_limit_and_are_not_repeated_on_restart(
    spark, start, monkeypatch
):
    keys = [key(n) for n in range(5)] + [
        "RUA Ç, BRASIL",
        key("for the other service", "google"),
    ]
    requests_df = requests.with_request_details(
        spark.createDataFrame([(text,) for text in keys], "cache_key string")
    )
    service = Geocoder(
        "https://geocoder.example/",
        pause_seconds=0.05,
        transport=lambda url, _: (200, url),
    )
    run = start()
    with stopped_at(monkeypatch, "send", skip=1):
        asking.send_requests(run, requests_df, service, calls_per_lot=3)
    outcome = asking.send_requests(run, requests_df, service)
    calls = sorted(outcome.rows.collect(), key=lambda call: call.received_at)
    assert outcome.report == {"calls": 3}
    assert sorted(call.cache_key for call in calls) == sorted(keys[:-1])
    assert sorted(call.reply_id for call in calls) == [1, 2, 3, 4, 5, 6]
    assert all(
        b.received_at - a.received_at >= timedelta(seconds=0.05)
        for a, b in zip(calls, calls[1:])
    )
    params_by_key = {
        call.cache_key: dict(parse_qsl(urlsplit(call.body).query)) for call in calls
    }
    assert params_by_key["RUA Ç, BRASIL"] == {
        "q": "rua ç, brasil",
        "format": "json",
        "countrycodes": "br",
        "limit": "1",
    }
    assert params_by_key[key(0)]["viewbox"] == "-52.25,-23.15,-51.65,-23.65"

    google_service = Geocoder(
        service.url, Provider.GOOGLE, 0, api_key="made-up", transport=service.transport
    )
    call = (
        asking.send_requests(run, requests_df, google_service)
        .rows.where("reply_id = 7")
        .first()
    )
    assert call.reply_form == "status"
    assert "address=for+the+other+service" in call.body and call.body.endswith(
        "key=made-up"
    )


def test_batch_size_grows_for_fast_service_to_reduce_writes(spark, start, monkeypatch):
    monkeypatch.setattr(asking, "monotonic", count().__next__, raising=False)
    requests_df = requests.with_request_details(
        spark.range(6_000).selectExpr("'RUA ' || id AS cache_key")
    )
    run = start()
    service = Geocoder(
        "https://geocoder.example/", pause_seconds=0, transport=lambda *_: (200, "[]")
    )
    reply_ids = index_by_key(
        asking.send_requests(run, requests_df, service).rows, "cache_key", "reply_id"
    )
    assert reply_ids == {
        cache_key: reply_id
        for reply_id, cache_key in enumerate(
            sorted(f"RUA {n}" for n in range(6_000)), 1
        )
    }
    assert requesting.get_replies_table(run.warehouse).version_number() == 3


def test_batch_size_shrinks_when_service_slows_down(monkeypatch):
    durations, batch_sizes = [], []
    monkeypatch.setattr(asking, "monotonic", partial(sum, durations))
    for (first, last), seconds in zip(
        asking._iter_batch_ranges(10**6, None), [1_100, 1, 1, 10, 320, 3_500, 1]
    ):
        batch_sizes.append(last - first + 1)
        durations.append(seconds)
    assert batch_sizes == [1_000, 1_000, 4_000, 16_000, 32_000, 2_000, 1_000]


def test_parallel_workers_share_rate_limit_regardless_of_start_time(monkeypatch):
    call_times = []
    for worker_id, start_time in enumerate([0.0, 0.0, 0.3, 7.9]):
        clock = [start_time]
        monkeypatch.setattr(
            geocoder,
            "time",
            SimpleNamespace(sleep=clock.append, time=partial(sum, clock)),
        )
        batch = pa.RecordBatch.from_pylist([{"parameters": [], "lane": worker_id}] * 5)
        list(
            geocoder._send_requests(
                [batch],
                "",
                {},
                None,
                2,
                lambda *_: (call_times.append(geocoder.time.time()), ""),
                4,
            )
        )
    assert min(
        later - earlier for earlier, later in pairwise(sorted(call_times))
    ) == pytest.approx(2)


def test_throttled_calls_back_off_exponentially_until_success(monkeypatch):
    statuses = iter([200, 429, 429, 200, 200])
    delays = []
    monkeypatch.setattr(geocoder, "time", SimpleNamespace(sleep=delays.append))
    batch = pa.RecordBatch.from_pylist([{"parameters": []}] * 5)
    list(
        geocoder._send_requests(
            [batch],
            "https://geocoder.example/",
            {},
            None,
            1.5,
            lambda *_: (next(statuses), ""),
        )
    )
    assert delays == [1.5, 1.5, 3, 6, 1.5]


@pytest.mark.parametrize(
    ("failure", "recorded"),
    [
        (
            urllib.error.HTTPError(
                "https://geocoder.example/", 429, "", {}, io.BytesIO(b"later")
            ),
            (429, "later"),
        ),
        (urllib.error.URLError("no route"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_returns_failures_as_replies(monkeypatch, failure, recorded):
    def failing_urlopen(*_, **__):
        raise failure

    monkeypatch.setattr("urllib.request.urlopen", failing_urlopen)
    assert http_get("https://geocoder.example/", {}) == recorded


def test_retry_request_stays_open_until_newer_reply_is_recorded(start, make):
    run = start(geocode_cache=[entry(key("1")), entry(key("2"))])
    warehouse = run.warehouse

    def replan_and_get_open_keys() -> set[str]:
        requesting.plan_row_requests(Run(warehouse))
        return set(
            index_by_key(
                warehouse.table(requesting.REQUEST_TABLE).read(),
                "cache_key",
                "provider",
            )
        )

    requesting.plan_retries(
        run,
        make(
            "geocode_replies", *(make_reply(n, key(str(n)), status=503) for n in (1, 2))
        ),
    )
    assert replan_and_get_open_keys() == {key("1"), key("2")}
    requesting.get_replies_table(warehouse).append(
        make("geocode_replies", make_reply(3, key("1"), minute=1)), "send"
    )
    assert replan_and_get_open_keys() == {key("2")}
