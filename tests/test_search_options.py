"""Test the search, view and ML options that the predefined queries leave at their defaults."""

from pathlib import Path

import pytest

from firmatlas.errors import InputError
from firmatlas.functions.matching import ActivityMatch, Contact
from firmatlas.operators import catalogue, search, streets, territories, views
from firmatlas.plans import exporting, learning, searching
from firmatlas.plans.runs import Run
from firmatlas.sources.scratch import pin
from tests.support import LARGE_TABLE_CONF, index_by_key, configured

LOCATION = {"cidade": "SARANDI", "uf": "PR", "latitude": -23.4, "longitude": -52.0}
SEARCH_PARAMS = {**LOCATION, "cidade": "Sarandi", "raio_km": 5.0, "limite": 10}


def ids(df):
    return [row.id for row in df.collect()]


@pytest.mark.parametrize(
    ("activity", "match", "found"),
    [
        ("47 - anything", ActivityMatch.ANY, [1, 2]),
        ("4_", ActivityMatch.CODE, [1]),
        ("COMÉRCIO", ActivityMatch.ANY, [1]),
        ("comércio", ActivityMatch.FOLDED, [1, 2]),
        (" ", ActivityMatch.ANY, [1, 2, 3]),
    ],
)
def test_radius_search_by_activity(make, activity, match, found):
    registry = make(
        "registry",
        {**LOCATION, "id": 1, "cnae_principal": "4711", "descricao_cnae": "Comércio"},
        {
            **LOCATION,
            "id": 2,
            "cnae_principal": "1047",
            "descricao_cnae": "Comercio 47",
        },
        {**LOCATION, "id": 3},
    )
    assert (
        ids(search.radius_search(registry, -23.4, -52, 1, None, activity, match))
        == found
    )


def test_contact_filter_modes(make):
    registry = make(
        "registry",
        *(
            {"id": n, "email": " " * (n % 2), "telefone": "1" * (n // 2)}
            for n in range(4)
        )
    )
    actual = [ids(search.filter_contacts(registry, contact=mode)) for mode in Contact]
    assert actual == [[0, 1, 2, 3], [1, 3], [2, 3], [3]]


def test_directory_supports_sort_column_direction_and_collation(make):
    names = ["f", "Z", None, "é", "a"]
    registry = make(
        "registry",
        *(
            {"id": n, "cidade": name, "latitude": 10.0 - n}
            for n, name in enumerate(names)
        )
    )
    descending_df = catalogue.build_directory(
        registry, "cidade", descending=True, page_size=2
    )
    assert index_by_key(descending_df, "cidade", "page_no") == {
        "é": 1,
        "f": 1,
        "a": 2,
        "Z": 2,
        None: 3,
    }
    assert ids(
        catalogue.build_directory(registry, "cidade", collation="pt").orderBy("row_pos")
    ) == [2, 4, 3, 0, 1]
    assert ids(catalogue.build_directory(registry, "latitude").orderBy("row_pos")) == [
        4,
        3,
        2,
        1,
        0,
    ]


def test_markers_are_limited_to_first_geocoded_rows_of_view(make):
    rows = [
        {**LOCATION, "id": n, "razao_social": name} for n, name in enumerate("Zéaf")
    ]
    results = make("registry", *rows, {"id": 4}).selectExpr(
        "*", "1L AS search_id", "0D AS distancia_km"
    )
    view = views.build_search_views(
        results,
        make("saved_searches", {"search_id": 1, "sort_column": "razao_social"}),
        "pt",
    )
    assert index_by_key(
        views.build_map_markers(view, max_markers=2), "id", "draw_pos", "repeats"
    ) == {2: (1, 2), 1: (2, 2)}


def test_limit_applies_before_city_filter_and_empty_radius_search_falls_back_to_city(
    make,
):
    rows = [
        {**LOCATION, "id": 1, "cidade": "OTHER"},
        {**LOCATION, "id": 2, "latitude": -23.41, "email": "a@b.example"},
    ]
    registry = make("registry", *rows, {**LOCATION, "id": 3, "latitude": -23.42})
    cases = [{"limite": 2}, {"limite": 1}, {"latitude": None}, {"cidade": "nowhere"}]
    searches_df = make(
        "saved_searches",
        *({**SEARCH_PARAMS, "search_id": n, **case} for n, case in enumerate(cases))
    )
    searches = search.SavedSearches(searches_df)
    results = pin(searches.results(registry))
    actual = sorted((row.search_id, row.id, row.found_by) for row in results.collect())
    assert actual == [
        (0, 2, "raio"),
        (1, 2, "cidade"),
        (2, 2, "cidade"),
        (2, 3, "cidade"),
    ]
    metrics = index_by_key(
        searches.key_figures(results), "search_id", "n_rows", "n_email", "mean_km"
    )
    assert metrics == {0: (1, 1, 1.1), 1: (1, 1, 0), 2: (2, 1, 0), 3: (0, 0, 0)}
    viewports = views.compute_map_viewports(
        views.build_map_markers(views.build_search_views(results, searches.valid)),
        searches.valid,
    )
    assert index_by_key(
        viewports, "search_id", "n_markers", "south", "east", "max_zoom"
    )[3] == (0, -23.4, -52.0, 12)


def test_city_search_looks_up_centre_or_requests_geocoding(start, make):
    run = start(
        registry=[{**LOCATION, "id": 1, "latitude": -23.41}, {**LOCATION, "id": 2}]
    )
    centres = make("city_centres", LOCATION)
    result = searching.search_city(run, centres, " Sarandí", "PR")
    assert index_by_key(result.rows, "row_pos", "id", "distancia_km") == {
        1: (2, 0),
        2: (1, 1.11),
    }
    assert (
        result.report["centre"],
        result.report["source"],
        result.report["n_rows"],
    ) == ([-23.4, -52], "table", 2)

    result = searching.search_city(
        Run(run.warehouse), make("city_centres"), "Sarandi", "PR"
    )
    assert index_by_key(result.rows, "row_pos", "id", "found_by") == {
        1: (1, "cidade"),
        2: (2, "cidade"),
    }
    assert (
        run.warehouse.table("geocode_requests").read().first().cache_key
        == "SARANDI, PR, BRASIL"
    )
    with pytest.raises(InputError, match="no positive radius"):
        searching.search_city(run, centres, "Sarandi", "PR", radius_km=0)


def test_search_csv_export_matches_expected_bytes(spark, start, make, tmp_path):
    run = start(
        registry=[
            {**LOCATION, "id": 1, "cnpj": ' "a;é\r\nb '},
            {**LOCATION, "id": 2, "latitude": -23.41},
        ]
    )
    searches = make(
        "saved_searches",
        {**SEARCH_PARAMS, "search_id": -7},
        {**SEARCH_PARAMS, "search_id": 8, "cidade": "nowhere"},
    )
    result = exporting.export_searches(run, searches, tmp_path / "the sheets")
    (file,) = Path(result.report["folder"]).glob("*.csv")
    header, *lines = file.read_bytes().decode().split("\n")
    assert (file.name, header[:19]) == (
        "search_-7.csv",
        "\N{BYTE ORDER MARK}cnpj;razao_social;",
    )
    assert lines == [
        '"a é  b;;;;;SARANDI;PR;;;;;;;-23.4;-52;;;0',
        ";;;;;SARANDI;PR;;;;;;;-23.41;-52;;;1.11",
    ]
    assert index_by_key(result.rows, "line_no", "search_id") == {1: -7, 2: -7}


def test_invalid_searches_are_rejected_with_a_reason(start, make):
    cases = [{"cidade": "\t"}, {"raio_km": None}, {"limite": 0}]
    searches = make(
        "saved_searches",
        *({**SEARCH_PARAMS, "search_id": n, **case} for n, case in enumerate(cases))
    )
    result = exporting.run_saved_searches(
        start(registry=[{**LOCATION, "id": 1}]), searches
    )
    reasons = index_by_key(result.details, "search_id", "reason")
    assert reasons == {0: "no city", 1: "no positive radius", 2: "no positive limit"}
    assert result.report == {"result_rows": 0, "invalid_searches": 3}


def test_similar_streets_match_within_edit_distance_one(make):
    address = {"cidade": "X", "uf": "PR", "cep": "1", "numero": "1"}
    edits = {
        "rúa  abcde": 0,
        "XRUA ABCDE": 1,
        "RUA ABCDEX": 1,
        "RUA ABCD": 1,
        "RUA AXCDE": 1,
        "UA ABCDE": 1,
    }
    non_matches = ["RUA BACDE", "RUA ABCXX", "UA ABCDEX", "RUA ABC"]
    names = [*edits, *non_matches]
    source = {
        **address,
        "id": 99,
        "logradouro": "RUA ABCDE",
        "latitude": 1.0,
        "longitude": 2.0,
    }
    registry = make(
        "registry",
        source,
        *({**address, "id": n, "logradouro": street} for n, street in enumerate(names))
    )
    assert index_by_key(
        streets.match_similar_addresses(registry), "id", "edits"
    ) == dict(enumerate(edits.values()))


@pytest.mark.parametrize(("distinct", "expected"), [(0, 0), (5, 5), (14, 12)])
def test_territories_when_most_rows_share_one_point(spark, make, distinct, expected):
    points = [(-23.4 + 0.0013 * n * n, -52 + 0.01 * (n % 3)) for n in range(distinct)]
    skewed_points = points + points[:1] * 60
    df = make(
        "registry",
        *(
            {"id": n, "latitude": y, "longitude": x}
            for n, (y, x) in enumerate(skewed_points)
        )
    )
    centres = territories.fit_centres(df)
    assigned_territories = (
        territories.assign_nearest_centres(df, centres).select("territory").distinct()
    )
    assert len(set(centres)) == assigned_territories.count() == expected
    if distinct < 12:
        assert set(centres) == set(points)
    else:
        with configured(spark, LARGE_TABLE_CONF):
            assert territories.fit_centres(df.repartition(7)) == centres


def test_division_model_is_saved_and_evaluated(start):
    codes = {"Padaria": "1000000", "PADARIA ": "1000000", "Oficína": "4500000"}
    samples = [(name, code) for name, code in codes.items() for _ in range(20)] + [
        ("oficina", None),
        (None, "45"),
    ]
    rows = [
        {"id": n, "razao_social": name, "cnae_principal": code}
        for n, (name, code) in enumerate(samples)
    ]
    run = start(registry=rows)
    result = learning.train_division_model(run)
    assert result.report == {"held_out": 12, "accuracy": 1, "baseline_accuracy": 2 / 3}
    assert index_by_key(result.rows.where("division IS NULL"), "id", "predicted") == {
        60: "45",
        61: "10",
    }
    assert "OFICINA" in index_by_key(
        run.warehouse.table("division_model").read(), "word", "scores"
    )
