"""DuckDB SQL equivalents of the ``reports`` queries, with exact baselines for validating the approximate ones."""

from firmatlas.queries.fills_sql import REGISTRY_WITH_CENTRE
from firmatlas.queries.sql_terms import (
    IS_APPROXIMATE,
    HAS_COORDINATES,
    IS_PRECISE,
    digits,
    filled,
    fold_case_and_accents,
    with_distance_sql,
    normalize_whitespace,
)

_ROUNDED_POINT = "(round(latitude, 5), round(longitude, 5))"

REGISTRY_SORTED_PAGES = """
    SELECT id, razao_social, row_number() OVER (ORDER BY coalesce(razao_social, ''), id) AS row_pos,
        (row_pos + 49) // 50 AS page_no
    FROM registry"""

ACTIVITY_CATALOGUE = f"""
    SELECT cnae_principal AS codigo, last(coalesce(descricao_cnae, '') ORDER BY id) AS descricao,
        codigo || ' - ' || descricao AS option_text, row_number() OVER (ORDER BY codigo) AS list_pos
    FROM registry WHERE {filled('cnae_principal')} GROUP BY 1"""

TOP_ACTIVITIES_BY_CITY = """
    SELECT cidade, uf, row_number() OVER (PARTITION BY cidade, uf ORDER BY n_rows DESC, first_id)::INTEGER AS rank_no,
        activity, label, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY cidade, uf) AS share
    FROM (
        SELECT coalesce(cidade, '') AS cidade, coalesce(uf, '') AS uf,
            coalesce(nullif(cnae_principal, ''), 'SEM_CNAE') AS activity, count(*) AS n_rows, min(id) AS first_id,
            first(coalesce(nullif(descricao_cnae, ''), nullif(cnae_principal, ''), 'Sem CNAE') ORDER BY id) AS label
        FROM registry GROUP BY 1, 2, 3)
    QUALIFY rank_no <= 10"""

COVERAGE_REPORT = f"""
    SELECT grain, area_uf AS uf, area_city AS cidade, count(*) AS n_rows,
        avg({filled('email')}::INTEGER) AS email_share, avg({filled('telefone')}::INTEGER) AS phone_share,
        avg({HAS_COORDINATES}::INTEGER) AS located_share, avg({IS_PRECISE}::INTEGER) AS precise_share
    FROM (SELECT *, unnest(['city', 'state', 'all']) AS grain, unnest([{fold_case_and_accents('uf')}, {fold_case_and_accents('uf')}, '']) AS area_uf,
        unnest([{fold_case_and_accents('cidade')}, '', '']) AS area_city FROM registry)
    GROUP BY 1, 2, 3"""

SHARED_SPOTS = f"""
    SELECT min(id) AS first_id, round(latitude, 5) AS latitude, round(longitude, 5) AS longitude, count(*) AS n_rows,
        count(*) FILTER ({IS_APPROXIMATE}) AS n_approximate,
        count(DISTINCT ({normalize_whitespace('logradouro')}, {normalize_whitespace('numero')})) AS n_addresses
    FROM registry WHERE {HAS_COORDINATES} GROUP BY 2, 3 HAVING count(*) > 1"""

CITY_MAP_FRAMES = f"""
    SELECT coalesce(cidade, '') AS cidade, coalesce(uf, '') AS uf, count(*) AS n_points,
        count(*) FILTER ({IS_APPROXIMATE}) AS n_approximate, count(DISTINCT {_ROUNDED_POINT}) AS n_spots,
        min(latitude) AS south, max(latitude) AS north, min(longitude) AS west, max(longitude) AS east,
        min(latitude) FILTER ({IS_PRECISE}) AS precise_south, max(latitude) FILTER ({IS_PRECISE}) AS precise_north,
        min(longitude) FILTER ({IS_PRECISE}) AS precise_west, max(longitude) FILTER ({IS_PRECISE}) AS precise_east,
        if(bool_or({IS_PRECISE}), 15, 12) AS max_zoom
    FROM registry WHERE {HAS_COORDINATES} GROUP BY 1, 2"""

DENSITY_GRID = f"""
    SELECT cells_per_degree, cell_y, cell_x, count(*) AS n_rows, count(*) FILTER ({IS_PRECISE}) AS n_precise,
        first(cnae_principal ORDER BY alike DESC, cnae_principal) FILTER ({filled('cnae_principal')}) AS top_activity
    FROM (
        SELECT *, floor(latitude * cells_per_degree)::INTEGER AS cell_y,
            floor(longitude * cells_per_degree)::INTEGER AS cell_x,
            count(*) OVER (PARTITION BY cells_per_degree, cell_y, cell_x, cnae_principal) AS alike
        FROM (SELECT *, unnest([1, 10, 100]) AS cells_per_degree FROM registry WHERE {HAS_COORDINATES}))
    GROUP BY 1, 2, 3"""

EXACT_DISTINCT_BY_CITY = f"""
    SELECT {fold_case_and_accents('cidade')} AS cidade, {fold_case_and_accents('uf')} AS uf, count(*) AS n_rows,
        count(DISTINCT {_ROUNDED_POINT}) FILTER ({HAS_COORDINATES}) AS spots, count(DISTINCT nullif({digits('cep')}, '')) AS postcodes,
        count(DISTINCT cnpj[:8]) FILTER (regexp_full_match(cnpj, '[0-9]{{14}}')) AS companies
    FROM registry GROUP BY 1, 2"""

SORTED_DISTANCES_BY_CITY = f"""
    SELECT cidade, list(metres / 1000 ORDER BY metres) AS km
    FROM ({with_distance_sql(REGISTRY_WITH_CENTRE)}) WHERE {IS_PRECISE} GROUP BY cidade"""
