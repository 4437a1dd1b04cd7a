"""Check queries with no SQL equivalent against Python reference implementations or their documented bounds."""

import math
import re
from collections import Counter, defaultdict
from itertools import product
from urllib.parse import quote

import numpy as np
import pytest

from firmatlas.operators.records import MonthlyFiles
from firmatlas.queries import (
    fills_sql,
    geocoding,
    geocoding_sql,
    loads,
    loads_sql,
    markets,
    monthly_files,
    monthly_files_sql,
    queues_sql,
    reports,
    reports_sql,
    sql_terms,
)
from firmatlas.sources.schemas import FIELDS_BY_KIND
from tests import brute_force
from tests.support import (
    to_arrow_table,
    as_dicts,
    assert_same_rows,
    index_by_key,
    covers_query,
    read_rows,
    replace_table,
    check_and_drop_new_ids,
)


@covers_query(monthly_files.check_delivery)
def test_check_delivery(result, tables):
    files = [
        {
            "file_path": file["file_path"],
            "folder": file["file_path"].rpartition("/")[0],
            "kind": brute_force.get_file_kind(file["file_path"]),
            "readable": brute_force.read_first_member(file["content"]) is not None,
        }
        for file in read_rows(tables, "zip_archives")
    ]
    latest_month = max(
        file["folder"] for file in files if re.fullmatch(r"\d{4}-\d\d", file["folder"])
    )
    readable_kinds = {
        (file["folder"], file["kind"]) for file in files if file["readable"]
    }
    for file in files:
        file["is_latest"] = file["folder"] == latest_month
        file["missing_kinds"] = ",".join(
            kind
            for kind in brute_force.FIELD_COUNTS_BY_KIND
            if (file["folder"], kind) not in readable_kinds
        )
    assert_same_rows(result, files)


@covers_query(monthly_files.land_archives)
def test_land_archives(result, tables):
    assert_same_rows(result, brute_force.landed(read_rows(tables, "zip_archives")))


def _stage_built_rows(duck, build_sql=monthly_files_sql.BUILD_REGISTRY_BY_FILE):
    duck.execute(
        "CREATE OR REPLACE TABLE staged_loads AS "
        f"SELECT *, row_number() OVER () AS staged_id, '' AS latitude, '' AS longitude FROM ({build_sql})"
    )


def _unpack_latest_delivery(tables, duck):
    files = read_rows(tables, "zip_archives")
    delivery_files = [
        file for file in files if re.fullmatch(r"\d{4}-\d\d/[^/]*", file["file_path"])
    ]
    month = max(file["file_path"][:7] for file in delivery_files)
    records = brute_force.landed(
        [file for file in delivery_files if file["file_path"].startswith(month)]
    )
    for table_name, (kind, fields) in zip(MonthlyFiles._fields, FIELDS_BY_KIND.items()):
        rows = [
            dict(
                zip(fields, record["fields"]),
                snapshot=month,
                n_fields=len(record["fields"]),
            )
            | {"src_file": record["file_path"][8:], "src_line": record["src_line"]}
            for record in records
            if record["kind"] == kind
        ]
        replace_table(duck, table_name, to_arrow_table(table_name, rows))


def _geocode_staged_rows(duck):
    duck.execute(
        "CREATE OR REPLACE TABLE staged_loads AS "
        "SELECT s.* REPLACE (g.latitude::VARCHAR AS latitude, g.longitude::VARCHAR AS longitude), outcome "
        f"FROM staged_loads AS s JOIN ({geocoding_sql.GEOCODE_STAGED_ROWS}) AS g USING (staged_id)"
    )


@covers_query(loads.monthly_load_from_archives)
def test_monthly_load_from_archives(result, tables, duck):
    _unpack_latest_delivery(tables, duck)
    _stage_built_rows(duck)
    assert_same_rows(
        check_and_drop_new_ids(result, duck), duck.sql(loads_sql.LOADED_ROWS)
    )


@covers_query(loads.offline_load_run)
def test_offline_load_run(result, tables, duck):
    _unpack_latest_delivery(tables, duck)
    _stage_built_rows(duck, monthly_files_sql.BUILD_REGISTRY_LOCAL)
    _geocode_staged_rows(duck)
    expected_sql = f"SELECT l.*, outcome FROM ({loads_sql.LOADED_ROWS}) AS l LEFT JOIN staged_loads USING (cnpj)"
    assert_same_rows(check_and_drop_new_ids(result, duck), duck.sql(expected_sql))


@covers_query(loads.load_geocoded_rows)
def test_load_geocoded_rows(result, duck):
    _geocode_staged_rows(duck)
    assert_same_rows(
        check_and_drop_new_ids(result, duck), duck.sql(loads_sql.LOADED_ROWS)
    )


def _update_points(duck, points_sql: str):
    """Replace the registry's geocoding columns with the values returned by `points_sql`, joined on id."""
    duck.execute(
        f"CREATE OR REPLACE TABLE registry AS SELECT * FROM (SELECT * EXCLUDE ({sql_terms.GEOCODING_COLUMNS_SQL}) FROM registry) "
        f"JOIN (SELECT id, {sql_terms.GEOCODING_COLUMNS_SQL} FROM ({points_sql})) USING (id)"
    )


@covers_query(loads.monthly_refresh)
def test_monthly_refresh(result, duck):
    _stage_built_rows(duck)
    duck.execute(
        "CREATE OR REPLACE TABLE registry AS SELECT *, row_number() OVER () AS id, "
        f"NULL::TIMESTAMPTZ AS geocoding_atualizado_em FROM ({loads_sql.LOADED_ROWS})"
    )
    _update_points(duck, geocoding_sql.GEOCODE_ROW_MODE)
    _update_points(duck, fills_sql.FILL_CITY_CENTRE)
    expected = duck.sql(
        f"SELECT old_id, cnpj, razao_social, cidade, uf, {sql_terms.GEOCODING_COLUMNS_SQL}, "
        "coalesce(cnpj IN (SELECT cnpj FROM staged_loads), false) AS loaded FROM registry"
    )
    assert_same_rows(result, expected)


@covers_query(geocoding.geocode_lots_with_propagation)
def test_geocode_lots_with_propagation(result, duck):
    _update_points(duck, fills_sql.LEGACY_BACKFILL)
    _update_points(duck, fills_sql.FILL_SAME_ADDRESS)
    duck.execute("CREATE TABLE tried (id BIGINT, tried_lot INTEGER)")
    pending_sql = queues_sql.SAMPLE_POPULAR_POSTCODES.replace(
        "FROM registry", "FROM registry ANTI JOIN tried USING (id)"
    )
    for batch_number in range(1, 11):
        [(attempted_count,)] = duck.sql("SELECT count(*) FROM tried").fetchall()
        duck.execute(
            f"INSERT INTO tried SELECT id, {batch_number} FROM ({pending_sql}) WHERE queue_pos <= {min(100, 500 - attempted_count)}"
        )
        if duck.sql("SELECT count(*) FROM tried").fetchall() == [(attempted_count,)]:
            break
        hits_sql = f"""
            SELECT id, arg_min(latitude, pos), arg_min(longitude, pos) FROM ({queues_sql.ROW_REQUEST_CANDIDATES})
            JOIN tried USING (id) JOIN ({queues_sql.STORED_CACHE}) USING (cache_key)
            WHERE tried_lot = {batch_number} AND cache_state = 'hit' GROUP BY id"""
        _update_points(
            duck, fills_sql.apply_points_sql("registry", hits_sql, "exato", "nominatim")
        )
        _update_points(duck, fills_sql.FILL_POSTCODE_MEAN)
        _update_points(duck, fills_sql.FILL_DISTRICT_MEAN)
    expected = duck.sql(
        f"SELECT id, {sql_terms.GEOCODING_COLUMNS_SQL}, tried_lot FROM registry LEFT JOIN tried USING (id)"
    )
    assert_same_rows(result, expected)


@covers_query(geocoding.geocode_request_rounds)
def test_geocode_request_rounds(result, tables, duck):
    candidates_sql = queues_sql.ROW_REQUEST_CANDIDATES
    keys_relation = duck.sql(
        f"SELECT list(cache_key ORDER BY pos) FROM ({candidates_sql}) GROUP BY id"
    )
    keys_per_row = [keys for (keys,) in keys_relation.fetchall()]
    is_hit_by_key = index_by_key(
        duck.sql(geocoding_sql.REFRESH_GEOCODE_CACHE), "cache_key", "is_hit"
    )
    cached_keys = {entry["cache_key"] for entry in read_rows(tables, "geocode_cache")}

    def get_next_request_key(keys):
        first_hit_or_uncached = next(
            (key for key in keys if key not in cached_keys or is_hit_by_key.get(key)),
            None,
        )
        return None if first_hit_or_uncached in cached_keys else first_hit_or_uncached

    expected, round_number = [], 0
    while request_counts := Counter(
        filter(None, map(get_next_request_key, keys_per_row))
    ):
        round_number += 1
        cached_keys |= set(request_counts)
        expected += [
            {
                "cache_key": key,
                "round_no": round_number,
                "n_rows": n,
                "is_hit": is_hit_by_key.get(key, False),
            }
            for key, n in request_counts.items()
        ]
    assert round_number > 1
    assert_same_rows(result, expected)


@covers_query(geocoding.import_cache_files)
def test_import_cache_files(result, tables):
    entries, file_counts = {}, Counter()
    for file in sorted(
        read_rows(tables, "cache_files"),
        key=lambda file: (file["saved_at"], file["file_id"]),
    ):
        for key, value in brute_force.parse_json_object(file["content"]).items():
            fields = ("latitude", "longitude", "display_name", "location_type")
            is_hit = isinstance(value, dict) and all(
                type(value.get(name)) in (int, float) for name in fields[:2]
            )
            place = {name: value.get(name) if is_hit else None for name in fields}
            file_counts[key] += 1
            lineage = {"file_id": file["file_id"], "n_files": file_counts[key]}
            entries[key] = {"cache_key": key, "is_hit": is_hit, **place, **lineage}
    assert_same_rows(result, entries.values())


@covers_query(reports.company_detail_cards)
def test_company_detail_cards(result, tables):
    labels = {
        "exato": "Exato",
        "mesmo_endereco": "Mesmo endereço",
        "cep": "Aproximado por CEP",
        "bairro": "Aproximado por bairro",
        "cidade": "Centro da cidade",
        "temporario": "Localização aproximada",
        "legado": "Geocodificado",
    }

    def build_expected_card(row):
        digits = re.sub("[^0-9]", "", row["cnpj"]).zfill(14) if row["cnpj"] else ""
        parts = [
            row[name]
            for name in ("logradouro", "numero", "bairro", "cidade", "uf", "cep")
        ]
        address = ", ".join(filter(None, parts))
        point = row["latitude"], row["longitude"]
        search_path = "search/" + quote(address, safe="!*'()")
        url_suffix = (
            search_path
            if None in point
            else "?q=" + ",".join(map(brute_force.plain, point))
        )
        return {
            "id": row["id"],
            "title": row["nome_fantasia"] or row["razao_social"] or "Empresa sem nome",
            "cnpj_text": (
                "{}{}.{}{}{}.{}{}{}/{}{}{}{}-{}{}".format(*digits)
                if len(digits) == 14
                else digits
            ),
            "address": address,
            "precision_label": labels.get(
                (row["geocoding_nivel"] or "").lower(), "Sem classificação"
            ),
            "map_link": f"https://maps.example/{url_suffix}",
        }

    assert_same_rows(result, map(build_expected_card, read_rows(tables, "registry")))


@covers_query(markets.linked_company_groups)
def test_linked_company_groups(result, tables):
    companies = set()
    companies_by_contact = defaultdict(set)
    for row in read_rows(tables, "registry"):
        if re.fullmatch("[0-9]{14}", row["cnpj"] or ""):
            companies.add(company := row["cnpj"][:8])
            if "@" in (email := (row["email"] or "").strip().lower()):
                companies_by_contact[email].add(company)
            if len(
                phone := re.sub("[^0-9]", "", row["telefone"] or "")
            ) >= 10 and phone.strip("0"):
                companies_by_contact[phone].add(company)
    edges = [
        pair
        for group in companies_by_contact.values()
        if len(group) <= 20
        for pair in product(group, group)
    ]
    expected = [
        {"company": company, "group_id": min(group), "group_size": len(group)}
        for company, group in brute_force.components(companies, edges).items()
    ]
    assert_same_rows(result, expected)


def _fetch_precise_points(duck, where="true"):
    return duck.sql(
        f"SELECT id, latitude, longitude FROM registry WHERE {sql_terms.IS_PRECISE} AND {where}"
    ).fetchall()


@covers_query(reports.business_clusters)
def test_business_clusters(result, duck):
    ids_by_cell = defaultdict(list)
    for row_id, latitude, longitude in _fetch_precise_points(duck):
        ids_by_cell[math.floor(latitude * 200), math.floor(longitude * 200)].append(
            row_id
        )
    dense_cells = {cell for cell, ids in ids_by_cell.items() if len(ids) >= 3}
    offsets = list(product((-1, 0, 1), repeat=2))
    edges = [
        ((y, x), neighbour)
        for y, x in dense_cells
        for dy, dx in offsets
        if (neighbour := (y + dy, x + dx)) in dense_cells
    ]
    clusters = brute_force.components(dense_cells, edges)
    expected = []
    for cell, ids in ids_by_cell.items():
        member_ids = [
            row_id
            for member_cell in clusters.get(cell, ())
            for row_id in ids_by_cell[member_cell]
        ]
        cluster_stats = (
            (min(member_ids), len(member_ids), len(clusters[cell]))
            if member_ids
            else (None, None, None)
        )
        expected += [
            dict(
                zip(("id", "cluster_id", "n_rows", "n_cells"), (row_id, *cluster_stats))
            )
            for row_id in ids
        ]
    assert_same_rows(result, expected)


@covers_query(reports.approx_distinct_by_city)
def test_approx_distinct_counts_are_within_five_percent(result, duck):
    estimates = {(row["cidade"], row["uf"]): row for row in result}
    for exact in as_dicts(duck.sql(reports_sql.EXACT_DISTINCT_BY_CITY)):
        estimate = estimates.pop((exact["cidade"], exact["uf"]))
        assert estimate["n_rows"] == exact["n_rows"]
        for column in ("spots", "postcodes", "companies"):
            assert abs(estimate[column] - exact[column]) <= (
                max(2, 0.05 * exact[column]) if exact[column] else 0
            )
    assert not estimates


@covers_query(reports.approx_radius_quantiles)
def test_approx_radius_quantiles_are_within_half_percent_rank_error(result, duck):
    estimates = index_by_key(result, "cidade", "n_rows", "p50_km", "p90_km", "p99_km")
    distances = index_by_key(
        duck.sql(reports_sql.SORTED_DISTANCES_BY_CITY), "cidade", "km"
    )
    assert estimates.keys() == distances.keys()
    for city, (n, *radii) in estimates.items():
        assert n == len(distances[city])
        for quantile, radius in zip((0.5, 0.9, 0.99), radii):
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = min(math.ceil((quantile + 0.005) * n), n)
            assert (
                distances[city][min_rank - 1] - 1e-6
                <= radius
                <= distances[city][max_rank - 1] + 1e-6
            )


@covers_query(markets.sales_territories)
def test_territories_are_compact_and_rows_are_assigned_to_nearest_centre(result, duck):
    assignments = index_by_key(
        result, "id", "territory", "centre_latitude", "centre_longitude"
    )
    rows = _fetch_precise_points(duck, sql_terms.IN_REGION)
    assert assignments.keys() == {row[0] for row in rows}
    territories = sorted(set(assignments.values()))
    assert [territory for territory, *_ in territories] == list(range(12))

    points, centres = (
        np.array(values)[:, 1:] * (111, 102) for values in (rows, territories)
    )
    labels = np.array([assignments[row[0]][0] for row in rows])
    squared_distances = ((points[:, None] - centres) ** 2).sum(axis=2)
    assert squared_distances[np.arange(len(rows)), labels] == pytest.approx(
        squared_distances.min(axis=1)
    )

    def compute_inertia(clusters):
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    longitude_bands = np.array_split(points[points[:, 1].argsort()], 4)
    inertia = squared_distances.min(axis=1).sum()
    assert inertia <= 1.02 * compute_inertia(
        points[labels == label] for label in range(12)
    )
    assert inertia <= compute_inertia(
        cell
        for band in longitude_bands
        for cell in np.array_split(band[band[:, 0].argsort()], 3)
    )


@covers_query(markets.predict_activity_division)
def test_division_predictions_beat_majority_class_baseline(result, tables):
    divisions = {
        row["id"]: (
            row["cnae_principal"][:2]
            if re.fullmatch("[0-9]{7}", row["cnae_principal"] or "")
            else None
        )
        for row in read_rows(tables, "registry")
    }
    train_label_counts = Counter(
        divisions.pop(row_id)
        for row_id in list(divisions)
        if divisions[row_id] and row_id % 5
    )
    assert index_by_key(result, "id", "division") == divisions
    assert {row["predicted"] for row in result} <= train_label_counts.keys()

    held_out = [row for row in result if row["division"]]
    accuracy = np.mean([row["division"] == row["predicted"] for row in held_out])
    baseline = np.mean(
        [row["division"] == train_label_counts.most_common(1)[0][0] for row in held_out]
    )
    assert accuracy >= baseline + 0.2
