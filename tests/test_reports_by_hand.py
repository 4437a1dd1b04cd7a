"""Test reports on small synthetic datasets against manually calculated results."""

from datetime import date

import pytest

from firmatlas.operators import (
    cache,
    file_checks,
    history,
    point_checks,
    prospects,
    requests,
    streets,
    upsert,
    views,
)
from firmatlas.operators.records import MonthlyFiles
from firmatlas.operators.search import SavedSearches
from firmatlas.queries import loads
from firmatlas.sources.scratch import pin
from tests.geocoding_rows import entry, key, row
from tests.support import as_dicts, index_by_key, write_table
from tests.test_monthly_jobs import CNPJ_1, CNPJ_2, record, site
from tests.test_search_options import SEARCH_PARAMS

# The length of a thousandth of a degree of latitude at 23.4 degrees south, in metres.
STEP_M = 110.75


def sites(make, *fields: dict):
    return make(
        "establishments",
        *(
            site(str(n), "x", number=n, **overrides)
            for n, overrides in enumerate(fields, 1)
        ),
    )


def test_cohorts_look_back_one_calendar_year_and_skip_invalid_dates(make):
    openings = [
        ("20200229", "02"),
        ("20200301", "08"),
        ("20210101", "02"),
        ("20230101", "08"),
        ("20210229", "02"),
    ]
    fields = [
        {"data_inicio_atividade": day, "situacao_cadastral": status}
        for day, status in openings
    ]
    cohorts = history.build_opening_cohorts(sites(make, *fields))
    assert index_by_key(
        cohorts,
        "opening_year",
        "n_opened",
        "active_share",
        "n_year_before",
        "n_active_so_far",
    ) == {
        2020: (2, 0.5, 0, 1),
        2021: (1, 1.0, 2, 2),
        2023: (1, 0.0, 0, 2),
    }


def test_related_activities_are_symmetric_and_counted_once_per_establishment(make):
    codes = [("a", "b, b,a"), ("b", "a,c"), ("a", ""), ("", "")]
    snapshot = sites(
        make,
        *(
            {"cnae_principal": main, "cnae_secundaria": secondary}
            for main, secondary in codes
        ),
    )
    related = prospects.rank_related_activities(snapshot)
    assert index_by_key(
        related.selectExpr("codigo || related AS pair", "*"),
        "pair",
        "n_both",
        "lift",
        "rank_no",
    ) == {
        "ab": (2, 1.0, 1),
        "ac": (1, 1.0, 2),
        "ba": (2, 1.0, 1),
        "bc": (1, 1.5, 2),
        "ca": (1, 1.0, 1),
        "cb": (1, 1.5, 2),
    }


def test_registry_rows_are_stale_if_inactive_or_absent_in_snapshot(make):
    snapshot = sites(
        make, {}, {"situacao_cadastral": "08", "data_situacao_cadastral": "20250102"}
    )
    registry = make(
        "registry",
        *(row(n, cnpj=cnpj) for n, cnpj in enumerate([CNPJ_1, CNPJ_2, "9", None])),
    )
    stale = index_by_key(
        history.find_stale_rows(registry, snapshot), "id", "reason", "since"
    )
    assert stale == {1: ("inactive", date(2025, 1, 2)), 2: ("absent", None)}


def test_load_preview_reports_changed_columns_and_cleared_coordinates(make):
    registry = make("registry", row(1, -23.0, cnpj="1", email="old"), row(2, cnpj="2"))
    incoming = [
        {"cnpj": "1", "email": "new", "cep": "7"},
        {"cnpj": "2", "email": ""},
        {"cnpj": "3"},
    ]
    staged = make(
        "staged_loads",
        *({**row(n, **fields), "staged_id": n} for n, fields in enumerate(incoming)),
    )
    assert index_by_key(
        upsert.preview_load(registry, staged),
        "cnpj",
        "action",
        "changed_columns",
        "erases_point",
    ) == {
        "1": ("update", "cep,email", True),
        "2": ("same", "", False),
        "3": ("insert", "", False),
    }


def test_audit_reports_all_problems_per_row(make):
    swapped = {**row(3, geocoding_nivel="CEP"), "latitude": -52.0, "longitude": -23.4}
    rows = [
        row(1, -23.4, geocoding_nivel="exato"),
        row(2, -23.7),
        swapped,
        row(4, longitude=1.0, geocoding_nivel="?"),
    ]
    issues = point_checks.audit_points(
        make("registry", *rows), make("city_centres", row(0, -23.4))
    )
    assert {(issue["id"], issue["problem"]) for issue in as_dicts(issues)} == {
        *((2, problem) for problem in ("point_without_level", "outside_box")),
        *((3, problem) for problem in ("outside_box", "far_from_centre", "swapped")),
        *(
            (4, problem)
            for problem in ("half_point", "level_without_point", "unknown_level")
        ),
    }


def test_providers_agree_within_100_metres(make):
    cases = {
        "agree": (-23.0, -23.0009),
        "disagree": (-23.0, -23.001),
        "google_only": (None, -23.0),
    }
    entries = [
        entry(key(verdict, provider), latitude)
        for verdict, latitudes in cases.items()
        for provider, latitude in zip(("nominatim", "google"), latitudes)
    ]
    comparison = cache.compare_providers(
        make("geocode_cache", *entries, entry(key("asked of one only")))
    )
    assert index_by_key(comparison, "cache_key", "verdict") == {
        key(verdict): verdict for verdict in cases
    }


def test_funnel_counts_each_record_under_its_first_drop_reason(make):
    snapshot = make(
        "establishments",
        site("1", "kept", n_fields=31),
        site("1", "repeated", number=2),
        site("2", "short", number=3, n_fields=29, uf="SP"),
        site("3", "other state", number=4, uf="SP", municipio="8"),
        site("4", "other city", number=5, municipio="8", situacao_cadastral="08"),
        site("5", "inactive", number=6, situacao_cadastral="2"),
        site("1", "repeated", "b"),
        site("5", "kept", "b", 2),
    )
    cities = make(
        "municipalities",
        record(codigo="7", nome="Sarandi"),
        record(number=2, codigo="8", nome="Other"),
    )
    columns = (
        f"n_{metric}"
        for metric in "records short other_state other_city inactive repeated kept long".split()
    )
    assert index_by_key(
        file_checks.build_funnel(snapshot, cities), "src_file", *columns
    ) == {
        "a": (6, 1, 1, 1, 1, 1, 1, 1),
        "b": (2, 0, 0, 0, 0, 1, 1, 0),
    }


def test_duplicates_conflict_only_if_first_records_of_first_and_last_files_differ(make):
    snapshot = make(
        "establishments",
        *(
            site("1", "x"),
            site("1", "other", "b"),
            site("1", " x", "c", 2),
            site("1", "other", "c", 3),
        ),
        *(site("2", "x", number=4), site("2", "X", "b", 5)),
        *(
            site("3", "x", number=6),
            site("3", "closed", "b", 6, situacao_cadastral="08"),
        ),
    )
    columns = ("n_records", "n_files", "last_file", "last_line", "differs")
    assert index_by_key(
        file_checks.find_duplicate_records(snapshot), "cnpj", *columns
    ) == {
        CNPJ_1: (4, 3, "c", 2, False),
        CNPJ_2: (2, 2, "b", 5, True),
    }


def test_unmatched_key_is_repairable_if_only_zero_padding_or_punctuation_differs(make):
    files = MonthlyFiles(
        make(
            "companies",
            record(cnpj_basico="001"),
            record(cnpj_basico="2", snapshot="2025-12"),
        ),
        sites(
            make,
            {"cnae_principal": "47-1"},
            {"cnae_principal": "47-1", "municipio": ""},
        ),
        make("activities", record(codigo="0471")),
        make("municipalities", record(codigo=" 7")),
    )
    assert index_by_key(
        file_checks.find_unmatched_keys(files),
        "ref_key",
        "kind",
        "n_records",
        "repairable",
    ) == {
        "1": ("company", 1, True),
        "2": ("company", 1, False),
        "47-1": ("activity", 2, True),
    }


def test_fill_errors_use_leave_one_out_validation(make):
    geocoded = make(
        "registry",
        *(
            row(n, -23.4 - n / 1000, cep="1", geocoding_nivel="exato")
            for n in (0, 2, 4)
        ),
    )
    errors = point_checks.compute_fill_errors(
        geocoded, make("city_centres", row(0, -23.4))
    )
    assert index_by_key(
        point_checks.summarise_errors(errors),
        "method",
        "n_rows",
        "mean_m",
        "median_m",
        "p90_m",
    ) == {
        "cep": pytest.approx((3, 2 * STEP_M, 3 * STEP_M, 3 * STEP_M), abs=0.05),
        "cidade": pytest.approx((3, 2 * STEP_M, 2 * STEP_M, 4 * STEP_M), abs=0.05),
    }


def test_house_number_interpolation_needs_three_precise_points_and_does_not_extrapolate(
    make,
):
    houses = [
        ("10", -23.1),
        ("20", -23.2),
        ("40", -23.4),
        (" 30", None),
        ("41", None),
        ("30A", None),
    ]
    rows = [
        row(n, latitude, logradouro="rua  a", numero=number)
        for n, (number, latitude) in enumerate(houses)
    ]
    rows += [row(6, -9.0, logradouro="RUA A", numero="50", geocoding_nivel="cep")]
    rows += [
        row(7 + n, latitude, logradouro="RUA B", numero=str(n))
        for n, latitude in enumerate([-23.0, None, -23.2])
    ]
    actual = index_by_key(
        streets.interpolate_house_numbers(make("registry", *rows)),
        "id",
        "latitude",
        "n_sources",
    )
    assert actual == {3: pytest.approx((-23.3, 3))}


def test_leads_are_new_contactable_and_in_a_nearby_postal_code(make):
    current = {"snapshot": "2026-02", "cep": "1", "email": " Shop@Example.test"}
    snapshots = make(
        "establishments",
        site("1", "lead", **current),
        *(
            site("2", "closed before", situacao_cadastral="08"),
            site("2", "reopened", number=2, **current),
        ),
        site("3", "unreachable", number=3, **current | {"email": "", "telefone1": "5"}),
        site("4", "far", number=4, **current | {"cep": "2"}),
    )
    registry = make(
        "registry",
        row(1, -23.401, cep="1"),
        row(2, -23.403, cep="1"),
        row(3, -23.41, cep="2"),
    )
    (lead,) = as_dicts(
        prospects.find_new_leads(
            snapshots, registry, "2026-02", -23.4, -52.0, radius_km=1
        )
    )
    assert (lead["cnpj"], lead["email"]) == (CNPJ_1, "shop@example.test")
    assert 1000 * lead["distance_km"] == pytest.approx(2 * STEP_M, abs=0.05)


def test_search_metrics_pagination_legend_and_viewport(make):
    registry = make(
        "registry",
        row(1, -23.41, razao_social="b", email="e", cnae_principal="1"),
        row(2, -23.42, razao_social="a", email="e", cnae_principal="2", telefone="t"),
        row(3, -23.43, razao_social="Z", email="e", cnae_principal="2"),
        row(4, -23.44, razao_social="A", cnae_principal="3"),
    )
    options = {
        "contato": "email",
        "sort_column": "razao_social",
        "sort_desc": True,
        "pagina": 2,
    }
    search_rows = [
        SEARCH_PARAMS | options | {"search_id": 1},
        SEARCH_PARAMS | {"search_id": 2, "cnae": "9"},
    ]
    searches = SavedSearches(make("saved_searches", *search_rows))
    results = pin(searches.results(registry))
    metrics = index_by_key(
        searches.key_figures(results),
        "search_id",
        "n_rows",
        "n_email",
        "n_phone",
        "mean_km",
    )
    assert metrics == {1: (4, 3, 1, 2.8), 2: (0, 0, 0, 0.0)}

    view_df = views.build_search_views(results, searches.valid)
    page = views.get_requested_pages(view_df, page_size=2)
    assert index_by_key(page, "id", "row_pos", "distancia_km", "view_rows") == {
        3: (3, 3.32, 3)
    }
    assert index_by_key(
        views.build_map_legends(view_df), "activity", "rank_no", "n_rows"
    ) == {"2": (1, 2), "1": (2, 1)}
    viewports = views.compute_map_viewports(
        views.build_map_markers(view_df), searches.valid
    )
    assert index_by_key(
        viewports, "search_id", "n_markers", "south", "north", "max_zoom"
    ) == {
        1: (3, -23.43, -23.41, 15),
        2: (0, -23.4, -23.4, 12),
    }


def test_call_budget_deduplicates_requests_and_excludes_cached_ones(make):
    pending = make(
        "registry", *(row(n, cep=postcode) for n, postcode in enumerate("1123"))
    )
    budgets = requests.estimate_call_budgets(
        pending, make("geocode_cache", entry("SARANDI, PR, 3, BRASIL"))
    )
    by_address = index_by_key(
        budgets, "mode", "fewest_calls", "most_calls", "most_hours"
    )["address"]
    assert by_address == pytest.approx((2, 2, 2.2 / 3600))


def test_geocoded_load_clears_coordinates_only_on_cache_miss(spark, tmp_path):
    write_table(tmp_path, "registry", [row(n, -23.0, cnpj=str(n)) for n in (1, 2)])
    write_table(
        tmp_path,
        "staged_loads",
        [row(n, cnpj=str(n), cep=str(n), staged_id=n) for n in (1, 2)],
    )
    write_table(tmp_path, "geocode_cache", [entry("SARANDI, PR, 1, BRASIL", -23.3)])
    write_table(tmp_path, "geocode_replies", [])
    assert index_by_key(
        loads.load_geocoded_rows(spark, str(tmp_path)), "cnpj", "latitude"
    ) == {"1": -23.3, "2": None}
