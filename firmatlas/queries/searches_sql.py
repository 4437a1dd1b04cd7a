"""DuckDB SQL equivalents of the ``searches`` queries.

These compute distances by brute force against every search, so they are only suitable for small tables.
"""

from firmatlas.queries.geocoding_sql import REFRESH_GEOCODE_CACHE
from firmatlas.queries.loads_sql import PREPARE_REGISTRY_TABLE
from firmatlas.queries.sql_terms import (
    TEXT_COLUMNS_SQL,
    IS_APPROXIMATE,
    TARGET_CITIES_SQL,
    HAS_COORDINATES,
    GEOCODING_COLUMNS_SQL,
    IS_PRECISE,
    expand_template,
    filled,
    fold_case_and_accents,
    with_distance_sql,
    strip,
)

_DISTANCE_KM = "floor(metres / 10 + 0.5) / 100"
_ACTIVITY_TERM = strip(f"split_part({strip('cnae')}, ' - ', 1)")
_TEXT_FILTER_COLUMNS = (
    "razao_social",
    "nome_fantasia",
    "cnae_principal",
    "descricao_cnae",
    "cidade",
    "bairro",
)

_VALID_SEARCHES = f"""
    SELECT * EXCLUDE (cidade, uf, latitude, longitude), {fold_case_and_accents('cidade')} AS typed_city, uf AS typed_state,
        latitude AS centre_latitude, longitude AS centre_longitude, {_ACTIVITY_TERM} AS term
    FROM saved_searches WHERE {strip('cidade')} <> '' AND raio_km > 0 AND limite > 0"""

CODE_MATCHES = "(term = '' OR cnae_principal ILIKE term || '%')"
ACTIVITY_MATCHES = f"({CODE_MATCHES} OR descricao_cnae ILIKE '%' || term || '%')"


def in_circles(table: str, predicate: str) -> str:
    """Build SQL that joins rows of ``table`` matching ``predicate`` to each search whose radius contains them."""
    pairs_sql = f"SELECT * FROM {table} JOIN ({_VALID_SEARCHES}) ON abs(latitude - centre_latitude) * 110 <= raio_km AND {predicate}"
    return (
        f"SELECT * FROM ({with_distance_sql(pairs_sql)}) WHERE metres <= raio_km * 1000"
    )


def _contains_text_sql(text: str) -> str:
    return f"list_bool_or([contains(cnpj, lower({text})), {expand_template(f'contains(lower(#), lower({text}))', _TEXT_FILTER_COLUMNS)}])"


RADIUS_SEARCH = f"""
    SELECT id, {TEXT_COLUMNS_SQL}, latitude, longitude, {_DISTANCE_KM} AS distancia_km
    FROM ({with_distance_sql('FROM registry', other='-23.4205, -51.9331')})
    WHERE metres <= 15000 ORDER BY distancia_km, id LIMIT 1000"""


def _radius_search_call_sql(
    call_no: int, centre: str, radius_km: int, limit: int | str, predicate: str
) -> str:
    return f"""(
        SELECT {call_no} AS call_no, id, {TEXT_COLUMNS_SQL}, latitude, longitude, {_DISTANCE_KM} AS distancia_km
        FROM ({with_distance_sql(f'FROM registry WHERE {predicate}', other=centre)})
        WHERE metres <= {radius_km} * 1000 ORDER BY distancia_km, id LIMIT {limit})"""


RADIUS_SEARCH_CALLS = " UNION ALL ".join(
    [
        _radius_search_call_sql(1, "-23.4205, -51.9331", 15, 1000, "true"),
        _radius_search_call_sql(
            2, "-23.4205, -51.9331", 15, 500, "cnae_principal LIKE '47%'"
        ),
        _radius_search_call_sql(
            3, "-23.4436, -51.876", 200, 5000, "cnae_principal IS NOT NULL"
        ),
        _radius_search_call_sql(
            4, "-23.485, -51.7917", 50, "ALL", "cnae_principal LIKE '4_1%'"
        ),
    ]
)

_NEAR_TOWN_CENTRES = f"""
    FROM ({PREPARE_REGISTRY_TABLE}), (
        SELECT cidade AS place, latitude AS centre_latitude, longitude AS centre_longitude
        FROM city_centres WHERE list_contains({TARGET_CITIES_SQL}, cidade))"""

TOWN_CENTRE_BUSINESSES = f"""
    SELECT place, id, {TEXT_COLUMNS_SQL}, latitude, longitude, {_DISTANCE_KM} AS distancia_km
    FROM ({with_distance_sql(_NEAR_TOWN_CENTRES)}) WHERE metres <= 1000"""

_SHOPS_AND_CENTRES = f"""
    FROM (
        FROM ({PREPARE_REGISTRY_TABLE})
        WHERE {IS_PRECISE} AND (cnae_principal LIKE '47%' OR descricao_cnae LIKE '%47%'))
    JOIN (SELECT cidade AS place, latitude AS centre_latitude, longitude AS centre_longitude FROM city_centres)
        ON abs(latitude - centre_latitude) * 110 <= 200"""

CLOSEST_ESTABLISHMENTS = f"""
    SELECT place, row_number() OVER (PARTITION BY place ORDER BY {_DISTANCE_KM}, id) AS row_pos,
        id, {TEXT_COLUMNS_SQL}, latitude, longitude, {_DISTANCE_KM} AS distancia_km
    FROM ({with_distance_sql(_SHOPS_AND_CENTRES)}) WHERE metres <= 200000 QUALIFY row_pos <= 10"""

CONTACT_TEXT_FILTER = f"""
    SELECT id, {TEXT_COLUMNS_SQL} FROM registry
    WHERE {filled('email')} AND {filled('telefone')} AND {_contains_text_sql("'Comércio'")}"""

_RADIUS_RESULTS = f"""
    SELECT *, {_DISTANCE_KM} AS distancia_km,
        row_number() OVER (PARTITION BY search_id ORDER BY distancia_km, id) AS row_pos
    FROM ({in_circles('registry', ACTIVITY_MATCHES)}) QUALIFY row_pos <= limite"""

RADIUS_SEARCH_BATCH = (
    f"SELECT search_id, id, cnpj, distancia_km, row_pos FROM ({_RADIUS_RESULTS})"
)

RADIUS_MARKET_SIZE = f"""
    SELECT search_id, count(id) AS n_rows, count(*) FILTER ({filled('email')}) AS n_email,
        count(*) FILTER ({filled('telefone')}) AS n_phone, count(*) FILTER ({IS_PRECISE}) AS n_precise
    FROM (SELECT search_id FROM ({_VALID_SEARCHES}) WHERE centre_latitude + centre_longitude IS NOT NULL)
    LEFT JOIN ({in_circles('registry', CODE_MATCHES)}) USING (search_id) GROUP BY search_id"""

CITY_SEARCH = f"""
    SELECT search_id, id, {TEXT_COLUMNS_SQL}, {GEOCODING_COLUMNS_SQL}
    FROM registry JOIN ({_VALID_SEARCHES}) ON cidade = typed_city AND uf = typed_state
    WHERE term = '' OR if(regexp_full_match(term, '[0-9]+'),
        starts_with(cnae_principal, term), descricao_cnae ILIKE '%' || {fold_case_and_accents('term')} || '%')
    QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY id) <= limite"""

SEARCH_CITY_THEN_RADIUS = f"""
    WITH by_city AS ({CITY_SEARCH}),
    by_radius AS (
        SELECT search_id, id, {TEXT_COLUMNS_SQL}, {GEOCODING_COLUMNS_SQL}, distancia_km FROM ({_RADIUS_RESULTS})
        WHERE search_id IN (SELECT search_id FROM by_city WHERE {HAS_COORDINATES})
            AND {fold_case_and_accents('cidade')} = typed_city AND upper({strip('uf')}) = upper({strip('typed_state')}))
    SELECT *, 'raio' AS found_by FROM by_radius
    UNION ALL SELECT *, NULL, 'cidade' FROM by_city WHERE search_id NOT IN (SELECT search_id FROM by_radius)"""

SEARCH_KPIS = f"""
    SELECT search_id, count(id) AS n_rows, count(*) FILTER ({filled('email')}) AS n_email,
        count(*) FILTER ({filled('telefone')}) AS n_phone,
        ((sum(round(coalesce(distancia_km, 0) * 100)::BIGINT) + 5 * count(*)) // (10 * count(*))) / 10 AS mean_km
    FROM ({_VALID_SEARCHES}) LEFT JOIN ({SEARCH_CITY_THEN_RADIUS}) USING (search_id) GROUP BY search_id"""

_SORTABLE_COLUMNS = ("cnpj", *_TEXT_FILTER_COLUMNS[:-1])

_SEARCH_VIEWS = f"""
    SELECT *, row_number() OVER (
        PARTITION BY search_id
        ORDER BY if(sort_desc, sort_key, NULL) DESC, if(sort_desc, NULL, sort_key), id) AS row_pos
    FROM (
        SELECT *, coalesce({expand_template("if(sort_column = '#', coalesce(#, ''), NULL)", _SORTABLE_COLUMNS)},
            printf('%012.2f', distancia_km)) AS sort_key
        FROM ({SEARCH_CITY_THEN_RADIUS}) JOIN ({_VALID_SEARCHES}) USING (search_id)
        WHERE (coalesce(contato, '') NOT IN ('email', 'ambos') OR {filled('email')})
            AND (coalesce(contato, '') NOT IN ('telefone', 'ambos') OR {filled('telefone')})
            AND (NOT {filled('texto')} OR {_contains_text_sql('texto')}))"""

SEARCH_RESULT_PAGES = f"""
    SELECT search_id, row_pos, id, cnpj, distancia_km, count(*) OVER (PARTITION BY search_id) AS view_rows
    FROM ({_SEARCH_VIEWS}) QUALIFY (row_pos + 49) // 50 = if(pagina > 1, pagina, 1)"""


def _top_activities_sql(source_sql: str, top_n: int, max_label_length: int) -> str:
    return f"""
        SELECT search_id,
            row_number() OVER (PARTITION BY search_id ORDER BY n_rows DESC, first_pos)::INTEGER AS rank_no,
            activity, label, if(length(label) > {max_label_length}, label[:{max_label_length}] || '...', label) AS short_label, n_rows
        FROM (
            SELECT search_id, coalesce(nullif(cnae_principal, ''), 'SEM_CNAE') AS activity, count(*) AS n_rows,
                min(row_pos) AS first_pos,
                first(coalesce(nullif(descricao_cnae, ''), nullif(cnae_principal, ''), 'Sem CNAE') ORDER BY row_pos)
                    AS label
            FROM ({source_sql}) GROUP BY 1, 2)
        QUALIFY rank_no <= {top_n}"""


SEARCH_TOP_ACTIVITIES = _top_activities_sql(_SEARCH_VIEWS, 10, 38)

_MAP_ROWS = f"""
    SELECT * FROM ({_SEARCH_VIEWS}) WHERE {HAS_COORDINATES}
    QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY row_pos) <= 3000"""

SEARCH_MAP_LEGEND = _top_activities_sql(_MAP_ROWS, 5, 20)

_POINT_TEXT = expand_template(
    r"regexp_replace(#::VARCHAR::DECIMAL(38, 30)::VARCHAR, '\.?0*$', '')",
    ("latitude", "longitude"),
)

SEARCH_MAP_LAYER = f"""
    WITH markers AS (
        SELECT *, {IS_APPROXIMATE} AS is_approximate,
            count(*) OVER (PARTITION BY search_id, round(latitude, 5), round(longitude, 5))::INTEGER AS repeats,
            count(*) OVER activity AS activity_rows, min(row_pos) OVER activity AS activity_pos,
            coalesce(nullif(cnpj, ''), nullif(razao_social, ''), concat_ws(',', {_POINT_TEXT})) AS seed_text
        FROM ({_MAP_ROWS}) WINDOW activity AS (PARTITION BY search_id, coalesce(cnae_principal, ''))),
    hashed AS (
        SELECT *, list_reduce(
            flatten([if(c < 65536, [c], [55296 + (c - 65536) // 1024, 56320 + c % 1024])
                FOR c IN [unicode(letter)::BIGINT FOR letter IN regexp_extract_all(seed_text, '(?s).')]]),
            lambda total, unit: (31 * total + unit) % 4294967296) AS unsigned
        FROM markers),
    spread AS (
        SELECT *, if(unsigned < 2147483648, unsigned, 4294967296 - unsigned) AS seed,
            if(is_approximate OR repeats > 1,
                if(is_approximate, 0.0009, 0.00045) + 0.00016 * (seed % 13) + 0.000025 * least(repeats, 80), 0) AS reach
        FROM hashed)
    SELECT search_id, id,
        row_number() OVER (PARTITION BY search_id ORDER BY is_approximate DESC, row_pos)::INTEGER AS draw_pos,
        repeats, is_approximate,
        least(dense_rank() OVER (PARTITION BY search_id ORDER BY activity_rows DESC, activity_pos) - 1, 9)::INTEGER
            AS colour_slot,
        latitude + reach * sin(radians(seed % 360)) AS shown_latitude,
        longitude + reach * cos(radians(seed % 360)) AS shown_longitude
    FROM spread"""

SEARCH_MAP_FRAMES = f"""
    SELECT search_id, count(id) AS n_markers, count(*) FILTER (is_approximate) AS n_approximate,
        count(DISTINCT (round(y, 5), round(x, 5))) FILTER (id IS NOT NULL) AS n_spots, min(y) AS south, max(y) AS north,
        min(x) AS west, max(x) AS east, if(n_approximate < n_markers, 15, 12) AS max_zoom
    FROM (SELECT *, coalesce(shown_latitude, centre_latitude + 0 * centre_longitude) AS y,
            coalesce(shown_longitude, centre_longitude + 0 * centre_latitude) AS x
        FROM ({_VALID_SEARCHES}) LEFT JOIN ({SEARCH_MAP_LAYER}) USING (search_id))
    GROUP BY search_id"""


def _search_centre_ctes(searches_sql: str) -> str:
    """Build CTEs that resolve each search's centre (``centres``) and run the search with it (``results``)."""
    results_sql = SEARCH_CITY_THEN_RADIUS.replace("FROM saved_searches", "FROM centred")
    return f"""
        centres AS (
            SELECT s.*, CASE WHEN is_hit THEN 'cache' WHEN t.cidade IS NULL THEN 'none' ELSE 'table' END AS source,
                {expand_template('if(is_hit, c.#, t.#) AS found_#', ('latitude', 'longitude'))},
                s.latitude + s.longitude IS NULL AND source <> 'none' AS filled
            FROM (SELECT *, {strip('cidade')} || ', ' || {strip('uf')} || ', Brasil' AS request_text FROM ({searches_sql})
                WHERE {strip('cidade')} <> '' AND raio_km > 0 AND limite > 0) AS s
            LEFT JOIN ({REFRESH_GEOCODE_CACHE}) AS c ON cache_key = upper(request_text)
            LEFT JOIN city_centres AS t ON t.cidade = {fold_case_and_accents('s.cidade')} AND t.uf = upper({strip('s.uf')})),
        centred AS (
            SELECT search_id, cidade, uf, raio_km, limite, cnae,
                {expand_template('if(filled, found_#, #) AS #', ('latitude', 'longitude'))}
            FROM centres),
        results AS ({results_sql})"""


RESOLVE_SEARCH_CENTRES = f"""
    WITH {_search_centre_ctes('FROM saved_searches')}
    SELECT search_id, request_text, source, found_latitude, found_longitude, filled, count(id) AS n_rows, found_by
    FROM centres LEFT JOIN results USING (search_id) GROUP BY ALL"""

_DEFAULT_SEARCH_FORM = """
    SELECT 0 AS search_id, 'Maringá' AS cidade, 'PR' AS uf, 15 AS raio_km, 500 AS limite, '47' AS cnae,
        NULL::DOUBLE AS latitude, NULL::DOUBLE AS longitude"""

SEARCH_FROM_FORM = f"""
    WITH {_search_centre_ctes(_DEFAULT_SEARCH_FORM)}
    SELECT id, row_number() OVER (ORDER BY distancia_km, id) AS row_pos, {TEXT_COLUMNS_SQL}, {GEOCODING_COLUMNS_SQL}, distancia_km, found_by
    FROM results"""

_CSV_CELL_TEMPLATE = strip(r"regexp_replace(#, '[;\r\n]', ' ', 'g')") + " AS #"

EXPORT_SEARCH_CSV = f"""
    SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY distancia_km, id) AS line_no, {expand_template(_CSV_CELL_TEMPLATE)},
        latitude, longitude, {expand_template(_CSV_CELL_TEMPLATE, ('geocoding_nivel', 'geocoding_origem'))}, distancia_km
    FROM ({SEARCH_CITY_THEN_RADIUS})"""

ACTIVITY_MATCH_FOLDED = f"""
    SELECT term, codigo, count(*) AS n_rows, count(DISTINCT nullif(city, '')) AS n_cities
    FROM (SELECT DISTINCT {fold_case_and_accents(_ACTIVITY_TERM)} AS term FROM saved_searches WHERE term <> '')
    JOIN (SELECT {fold_case_and_accents('cnae_principal')} AS codigo, {fold_case_and_accents('descricao_cnae')} AS description, {fold_case_and_accents('cidade')} AS city
        FROM registry) ON starts_with(codigo, term) OR contains(description, term)
    GROUP BY 1, 2"""
