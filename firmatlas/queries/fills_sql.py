"""DuckDB SQL equivalents of the ``fills`` queries.

They join each pending row to all of its source rows, so they are only suitable for small tables.
"""

from firmatlas.queries.sql_terms import (
    IN_REGION,
    HAS_COORDINATES,
    GEOCODING_COLUMNS_SQL,
    IS_PRECISE,
    IN_TARGET_CITY,
    IS_PENDING,
    digits,
    filled,
    fold_case_and_accents,
    with_distance_sql,
    normalize_whitespace,
    strip,
    upper_trim,
)


def apply_points_sql(
    table: str, points_sql: str, level: str, origin: str = "banco"
) -> str:
    """Build a query that updates the table's rows with the coordinates from ``points_sql`` (id, y, x)."""
    return f"""
        SELECT t.* REPLACE (coalesce(p.y, t.latitude) AS latitude, coalesce(p.x, t.longitude) AS longitude,
            if(p.id IS NULL, geocoding_nivel, '{level}') AS geocoding_nivel,
            if(p.id IS NULL, geocoding_origem, '{origin}') AS geocoding_origem)
        FROM {table} AS t LEFT JOIN ({points_sql}) AS p(id, y, x) ON p.id = t.id"""


def _fill_from_sources_sql(
    table: str, level: str, agg_func: str, join_condition: str, min_sources: int
) -> str:
    points_sql = f"""
        SELECT w.id, {agg_func}(s.latitude), {agg_func}(s.longitude)
        FROM (SELECT * FROM {table} WHERE {IS_PENDING}) AS w
        JOIN (SELECT * FROM {table} WHERE {HAS_COORDINATES}) AS s ON s.cidade = w.cidade AND s.uf = w.uf AND {join_condition}
        GROUP BY w.id HAVING count(*) >= {min_sources}"""
    return apply_points_sql(table, points_sql, level)


_SAME_POSTCODE_CONDITION = f"{digits('s.cep')} = {digits('w.cep')}"


def fill_same_address_sql(table: str) -> str:
    """Build a query that fills the table's pending rows from located rows at the same address."""
    join_condition = f"""{_SAME_POSTCODE_CONDITION} AND {filled('w.logradouro')} AND {filled('w.numero')}
        AND {upper_trim('s.logradouro')} = {upper_trim('w.logradouro')} AND {upper_trim('s.numero')} = {upper_trim('w.numero')}"""
    return _fill_from_sources_sql(table, "mesmo_endereco", "min", join_condition, 1)


def fill_postcode_mean_sql(table: str) -> str:
    """Build a query that fills the table's pending rows with their postal code's mean coordinates."""
    return _fill_from_sources_sql(
        table,
        "cep",
        "avg",
        f"{_SAME_POSTCODE_CONDITION} AND {digits('w.cep')} <> ''",
        2,
    )


def fill_district_mean_sql(table: str) -> str:
    """Build a query that fills the table's pending rows with their district's mean coordinates."""
    join_condition = (
        f"{filled('w.bairro')} AND {upper_trim('s.bairro')} = {upper_trim('w.bairro')}"
    )
    return _fill_from_sources_sql(table, "bairro", "avg", join_condition, 3)


def fill_city_centre_sql(table: str) -> str:
    """Build a query that fills the table's pending rows with their city centre."""
    points_sql = f"""
        SELECT id, c.latitude, c.longitude
        FROM (SELECT * FROM {table} WHERE {IS_PENDING}) JOIN city_centres AS c USING (cidade)"""
    return apply_points_sql(table, points_sql, "cidade")


BACKFILLED = f"""
    SELECT * EXCLUDE (old) REPLACE (
        if(old, 'legado', geocoding_nivel) AS geocoding_nivel,
        if(old, 'anterior', geocoding_origem) AS geocoding_origem,
        coalesce(geocoding_atualizado_em, if(old, TIMESTAMPTZ '2026-06-15 00:00:00+00', NULL))
            AS geocoding_atualizado_em)
    FROM (SELECT *, {HAS_COORDINATES} AND geocoding_nivel IS NULL AS old FROM registry)"""

LEGACY_BACKFILL = (
    f"SELECT id, {GEOCODING_COLUMNS_SQL}, geocoding_atualizado_em FROM ({BACKFILLED})"
)


def _single_stage_fill_sql(fill_sql: str) -> str:
    return f"""
        SELECT id, {GEOCODING_COLUMNS_SQL}, {HAS_COORDINATES} AND id IN (SELECT id FROM registry WHERE NOT {HAS_COORDINATES}) AS filled
        FROM ({fill_sql})"""


FILL_SAME_ADDRESS = _single_stage_fill_sql(fill_same_address_sql("registry"))

FILL_POSTCODE_MEAN = _single_stage_fill_sql(fill_postcode_mean_sql("registry"))

FILL_DISTRICT_MEAN = _single_stage_fill_sql(fill_district_mean_sql("registry"))

FILL_CITY_CENTRE = _single_stage_fill_sql(fill_city_centre_sql("registry"))

FILL_CASCADE = f"""
    WITH marked AS ({BACKFILLED}), by_address AS ({fill_same_address_sql('marked')}),
        by_postcode AS ({fill_postcode_mean_sql('by_address')}), by_district AS ({fill_district_mean_sql('by_postcode')})
    SELECT id, {GEOCODING_COLUMNS_SQL} FROM ({fill_city_centre_sql('by_district')})"""

_GEOCODING_LEVEL = f"if({HAS_COORDINATES}, coalesce(nullif(lower(geocoding_nivel), ''), 'desconhecido'), 'pendente')"

FILL_PROGRESS_REPORT = f"""
    WITH earlier AS (SELECT id, cidade, {_GEOCODING_LEVEL} AS nivel, {HAS_COORDINATES} AS had_point FROM registry WHERE {IN_TARGET_CITY}),
    counted AS (
        SELECT cidade, nivel, false AS is_after, false AS is_filled FROM earlier
        UNION ALL SELECT cidade, {_GEOCODING_LEVEL}, true, NOT had_point FROM earlier JOIN ({FILL_CASCADE}) USING (id))
    SELECT cidade, nivel, count(*) FILTER (NOT is_after) AS n_before, count(*) FILTER (is_after) AS n_after,
        count(*) FILTER (is_filled) AS n_filled
    FROM counted GROUP BY 1, 2"""

FILL_ACCURACY_HOLDOUT = f"""
    WITH known AS (
        SELECT id, cidade, latitude, longitude, {digits('cep')} AS cep, {upper_trim('bairro')} AS bairro
        FROM registry WHERE {IN_TARGET_CITY} AND {HAS_COORDINATES} AND uf = 'PR' AND geocoding_nivel = 'exato'),
    estimates(id, method, centre_latitude, centre_longitude) AS (
        SELECT k.id, 'cep', avg(o.latitude), avg(o.longitude) FROM known AS k JOIN known AS o USING (cidade, cep)
        WHERE o.id <> k.id AND cep <> '' GROUP BY k.id HAVING count(*) >= 2
        UNION ALL
        SELECT k.id, 'bairro', avg(o.latitude), avg(o.longitude) FROM known AS k JOIN known AS o USING (cidade, bairro)
        WHERE o.id <> k.id AND bairro <> '' GROUP BY k.id HAVING count(*) >= 3
        UNION ALL SELECT id, 'cidade', c.latitude, c.longitude FROM known JOIN city_centres AS c USING (cidade)),
    errors AS (
        SELECT cidade, method, list(if(metres < 0.001, 0, metres) ORDER BY metres) AS sorted
        FROM ({with_distance_sql('SELECT * FROM estimates JOIN known USING (id)')}) GROUP BY 1, 2)
    SELECT cidade, method, len(sorted) AS n_rows, list_avg(sorted) AS mean_m,
        sorted[ceil(0.5 * n_rows)::BIGINT] AS median_m, sorted[ceil(0.9 * n_rows)::BIGINT] AS p90_m
    FROM errors"""

# DuckDB's levenshtein operates on bytes rather than characters, so test for a single edit at every position instead.
FILL_SIMILAR_ADDRESS = f"""
    WITH tidy AS (
        SELECT * FROM (
            SELECT * REPLACE ({digits('cep')} AS cep, {normalize_whitespace('numero')} AS numero),
                {normalize_whitespace(fold_case_and_accents('logradouro'))} AS street
            FROM registry)
        WHERE cep <> '' AND numero <> '' AND length(street) >= 8)
    SELECT w.id, s.id AS source_id, (w.street <> s.street)::INTEGER AS edits, s.latitude, s.longitude
    FROM (SELECT * FROM tidy WHERE NOT {HAS_COORDINATES}) AS w
    JOIN (SELECT * FROM tidy WHERE {IS_PRECISE}) AS s USING (cidade, uf, cep, numero)
    WHERE list_bool_or([
        left(w.street, i) = left(s.street, i)
            AND list_has_any([w.street[i + 1:], w.street[i + 2:]], [s.street[i + 1:], s.street[i + 2:]])
        FOR i IN range(length(w.street) + 1)])
    QUALIFY row_number() OVER (PARTITION BY w.id ORDER BY edits, s.id) = 1"""

FIT_STREET_POSITIONS = f"""
    WITH numbered AS (
        SELECT *, {normalize_whitespace('logradouro')} AS street, try_cast({strip('numero')} AS INTEGER) AS house
        FROM registry WHERE regexp_full_match({strip('numero')}, '[0-9]{{1,6}}') AND street <> ''),
    lines AS (
        SELECT cidade, uf, street, count(*) AS n_sources, min(house) AS lowest, max(house) AS highest,
            regr_intercept(latitude, house) AS y, regr_slope(latitude, house) AS dy,
            regr_intercept(longitude, house) AS x, regr_slope(longitude, house) AS dx
        FROM numbered WHERE {IS_PRECISE} GROUP BY 1, 2, 3 HAVING count(DISTINCT house) >= 3)
    SELECT id, y + dy * house AS latitude, x + dx * house AS longitude, n_sources
    FROM (SELECT * FROM numbered WHERE NOT {HAS_COORDINATES}) JOIN lines USING (cidade, uf, street)
    WHERE house BETWEEN lowest AND highest"""

REGISTRY_WITH_CENTRE = """
    SELECT r.*, c.latitude AS centre_latitude, c.longitude AS centre_longitude
    FROM registry AS r JOIN city_centres AS c USING (cidade, uf)"""

COORDINATE_AUDIT = f"""
    WITH far AS (SELECT * EXCLUDE (metres) FROM ({with_distance_sql(REGISTRY_WITH_CENTRE)}) WHERE metres > 50000)
    SELECT id, 'half_point' AS problem FROM registry WHERE (latitude IS NULL) <> (longitude IS NULL)
    UNION ALL SELECT id, 'level_without_point' FROM registry WHERE NOT {HAS_COORDINATES} AND {filled('geocoding_nivel')}
    UNION ALL SELECT id, 'point_without_level' FROM registry WHERE {HAS_COORDINATES} AND NOT {filled('geocoding_nivel')}
    UNION ALL SELECT id, 'unknown_level' FROM registry
        WHERE lower(geocoding_nivel) NOT IN ('', 'exato', 'mesmo_endereco', 'cep', 'bairro', 'cidade', 'legado')
    UNION ALL SELECT id, 'outside_box' FROM registry WHERE {HAS_COORDINATES} AND {IN_TARGET_CITY} AND uf = 'PR' AND NOT {IN_REGION}
    UNION ALL SELECT id, 'far_from_centre' FROM far
    UNION ALL SELECT id, 'swapped'
        FROM ({with_distance_sql('SELECT * FROM far WHERE abs(longitude) <= 90', 'longitude, latitude')})
        WHERE metres <= 50000"""
