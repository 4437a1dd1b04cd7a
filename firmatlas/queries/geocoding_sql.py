"""DuckDB SQL equivalents of the ``geocoding`` queries and of other queries that read geocoder responses."""

from firmatlas.queries.fills_sql import (
    BACKFILLED,
    COORDINATE_AUDIT,
    FILL_CASCADE,
    fill_city_centre_sql,
    fill_district_mean_sql,
    fill_postcode_mean_sql,
    fill_same_address_sql,
    apply_points_sql,
)
from firmatlas.queries.loads_sql import PREPARE_REGISTRY_TABLE
from firmatlas.queries.queues_sql import (
    ADDRESS_KEY,
    PENDING_SEQUENTIAL_LOTS,
    SAMPLE_BY_POSTCODE,
    STORED_CACHE,
    postcode_candidates,
    row_candidates,
)
from firmatlas.queries.sql_terms import (
    IS_APPROXIMATE,
    IN_REGION,
    HAS_COORDINATES,
    GEOCODING_COLUMNS_SQL,
    IS_PRECISE,
    IN_TARGET_CITY,
    IS_PENDING,
    parse_coordinate,
    parse_decimal,
    digits,
    expand_template,
    filled,
    with_distance_sql,
    upper_trim,
)

_GEOCODER_CALLS = """
    SELECT DISTINCT *, coalesce(http_status >= 400, true) AS failed, if(json_valid(body), body, NULL)::JSON AS document
    FROM geocode_replies"""

PARSE_LIST_REPLIES = f"""
    WITH calls AS (
        SELECT *, failed OR json_type(document) IS DISTINCT FROM 'ARRAY' AS broken
        FROM ({_GEOCODER_CALLS}) WHERE reply_form IN ('list', 'first')),
    places AS (
        SELECT *, {parse_decimal("(item ->> 'lat')")} AS latitude, {parse_decimal("(item ->> 'lon')")} AS longitude
        FROM (SELECT reply_id, reply_form, unnest(document -> '$[*]') AS item,
            generate_subscripts(document -> '$[*]', 1) AS pos FROM calls WHERE NOT broken)),
    taken AS (
        SELECT reply_id, latitude, longitude,
            if(reply_form = 'list', coalesce(item ->> 'display_name', ''), NULL) AS display_name
        FROM places WHERE if(reply_form = 'list', {IN_REGION}, pos = 1 AND {HAS_COORDINATES})
        QUALIFY pos = min(pos) OVER (PARTITION BY reply_id))
    SELECT reply_id, cache_key,
        CASE WHEN broken THEN 'error' WHEN {HAS_COORDINATES} THEN 'hit'
            WHEN reply_form = 'first' AND json_array_length(document) > 0 THEN 'error' ELSE 'miss' END AS outcome,
        latitude, longitude, display_name
    FROM calls LEFT JOIN taken USING (reply_id)"""


def _number(value: str) -> str:
    return f"if(json_type({value}) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), try_cast({value} AS DOUBLE), NULL)"


PARSE_STATUS_REPLIES = f"""
    WITH calls AS (
        SELECT *, coalesce(document ->> 'status', '') AS status,
            CASE WHEN failed THEN 'http' WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'json'
                WHEN status NOT IN ('OK', 'ZERO_RESULTS')
                THEN coalesce(nullif(document ->> 'error_message', ''), nullif(status, ''), 'erro desconhecido')
            END AS error_text
        FROM ({_GEOCODER_CALLS}) WHERE reply_form = 'status'),
    taken AS (
        SELECT reply_id, {_number("item -> '$.geometry.location.lat'")} AS latitude,
            {_number("item -> '$.geometry.location.lng'")} AS longitude,
            coalesce(item ->> 'formatted_address', '') AS display_name,
            coalesce(item ->> '$.geometry.location_type', '') AS location_type
        FROM (SELECT reply_id, unnest(document -> '$.results[*]') AS item,
                generate_subscripts(document -> '$.results[*]', 1) AS pos
            FROM calls WHERE error_text IS NULL AND status = 'OK')
        WHERE {IN_REGION} QUALIFY pos = min(pos) OVER (PARTITION BY reply_id))
    SELECT reply_id, cache_key,
        CASE WHEN error_text IS NOT NULL THEN 'error' WHEN {HAS_COORDINATES} THEN 'hit' ELSE 'miss' END AS outcome,
        latitude, longitude, display_name, location_type, error_text
    FROM calls LEFT JOIN taken USING (reply_id)"""

READ_REPLIES = f"""
    SELECT * FROM (({PARSE_LIST_REPLIES}) UNION ALL BY NAME ({PARSE_STATUS_REPLIES}))
    JOIN (SELECT DISTINCT reply_id, received_at, reply_form, http_status FROM geocode_replies) USING (reply_id)"""

REFRESH_GEOCODE_CACHE = f"""
    SELECT cache_key, {HAS_COORDINATES} AS is_hit, latitude, longitude, display_name, location_type, reply_id
    FROM ({STORED_CACHE} UNION ALL BY NAME {READ_REPLIES})
    QUALIFY row_number() OVER (PARTITION BY cache_key ORDER BY received_at NULLS FIRST, reply_id) = 1"""

RETRY_FAILED_REQUESTS = f"""
    SELECT cache_key, count(*) AS n_errors, min(received_at) AS first_at, max(received_at) AS last_at,
        last(http_status ORDER BY received_at, reply_id) AS last_http_status,
        cache_key IN (SELECT cache_key FROM geocode_cache) AS cached_as_miss
    FROM ({READ_REPLIES}) WHERE cache_key NOT IN (SELECT cache_key FROM ({STORED_CACHE}) WHERE {HAS_COORDINATES})
    GROUP BY cache_key HAVING bool_and(outcome = 'error')"""

_PROVIDER_PAIRS = f"""
    SELECT n.*, g.latitude AS centre_latitude, g.longitude AS centre_longitude
    FROM ({STORED_CACHE}) AS n JOIN ({STORED_CACHE}) AS g ON g.cache_key = n.cache_key[:-12] || 'GOOGLE"}}'
    WHERE ends_with(n.cache_key, '"PROVIDER": "NOMINATIM"}}')"""

PROVIDER_AGREEMENT = f"""
    SELECT cache_key, metres AS gap_m,
        CASE WHEN metres <= 100 THEN 'agree' WHEN metres > 100 THEN 'disagree' WHEN {HAS_COORDINATES} THEN 'nominatim_only'
            WHEN centre_latitude + centre_longitude IS NOT NULL THEN 'google_only' ELSE 'neither' END AS verdict
    FROM ({with_distance_sql(_PROVIDER_PAIRS)})"""

_LOOKUP_OUTCOME = (
    "CASE c.is_hit WHEN true THEN 'found' WHEN false THEN 'miss' ELSE 'unanswered' END"
)

GEOCODE_STAGED_ROWS = f"""
    SELECT staged_id, if(c.is_hit, c.latitude, {parse_coordinate('s.latitude')}) AS latitude,
        if(c.is_hit, c.longitude, {parse_coordinate('s.longitude')}) AS longitude,
        if(s.cache_key IS NULL, 'given', {_LOOKUP_OUTCOME}) AS outcome
    FROM (SELECT DISTINCT *, if({filled('latitude')} AND {filled('longitude')}, NULL, {ADDRESS_KEY}) AS cache_key
        FROM staged_loads) AS s
    LEFT JOIN ({REFRESH_GEOCODE_CACHE}) AS c ON c.cache_key = s.cache_key"""

GEOCODE_PENDING_BY_ADDRESS = f"""
    SELECT id, if(c.is_hit, c.latitude, r.latitude) AS latitude, if(c.is_hit, c.longitude, r.longitude) AS longitude,
        geocoding_nivel, geocoding_origem, if(r.cache_key IS NULL, NULL, {_LOOKUP_OUTCOME}) AS outcome
    FROM (SELECT *, if({IS_PENDING}, {ADDRESS_KEY}, NULL) AS cache_key FROM ({PREPARE_REGISTRY_TABLE})) AS r
    LEFT JOIN ({REFRESH_GEOCODE_CACHE}) AS c ON c.cache_key = r.cache_key"""


def first_hits_sql(key_columns: str, candidates_sql: str) -> str:
    """Build SQL selecting the first candidate with a hit in the refreshed cache for each ``key_columns`` group."""
    return f"""
        SELECT {key_columns}, pos, latitude, longitude, reply_id
        FROM ({candidates_sql}) JOIN ({REFRESH_GEOCODE_CACHE}) USING (cache_key)
        WHERE is_hit QUALIFY pos = min(pos) OVER (PARTITION BY {key_columns})"""


GEOCODE_ROW_MODE = f"""
    WITH marked AS ({BACKFILLED}), by_address AS ({fill_same_address_sql('marked')}),
        candidates AS ({row_candidates('by_address')}), hits AS ({first_hits_sql('id', 'FROM candidates')})
    SELECT id, {GEOCODING_COLUMNS_SQL}, coalesce(pos, last_pos, 0) AS attempts
    FROM ({apply_points_sql('by_address', 'SELECT id, latitude, longitude FROM hits', 'exato', 'nominatim')})
    LEFT JOIN (SELECT id, pos FROM hits) USING (id)
    LEFT JOIN (SELECT id, max(pos) AS last_pos FROM candidates GROUP BY id) USING (id)"""

_PAID_CANDIDATES = row_candidates("by_postcode").replace('"nominatim"', '"google"')

GEOCODE_SECOND_PROVIDER = f"""
    WITH free AS MATERIALIZED (
        SELECT * FROM (SELECT * EXCLUDE ({GEOCODING_COLUMNS_SQL}) FROM registry) JOIN ({GEOCODE_ROW_MODE}) USING (id)),
    again AS MATERIALIZED ({fill_same_address_sql('free')}), by_postcode AS MATERIALIZED ({fill_postcode_mean_sql('again')}),
    paid AS ({first_hits_sql('id', _PAID_CANDIDATES)})
    SELECT id, {GEOCODING_COLUMNS_SQL}, lot AS tried_lot
    FROM ({apply_points_sql('by_postcode', 'SELECT id, latitude, longitude FROM paid', 'exato', 'google')})
    LEFT JOIN ({PENDING_SEQUENTIAL_LOTS.replace('FROM registry', 'FROM by_postcode')}) USING (id)"""

UPGRADE_APPROXIMATE_POINTS = f"""
    WITH rough AS (
        SELECT * EXCLUDE (latitude, longitude), {ADDRESS_KEY} AS cache_key FROM registry
        WHERE {HAS_COORDINATES} AND {IS_APPROXIMATE} AND {IN_TARGET_CITY} AND {filled('logradouro')} AND {filled('numero')}),
    found AS (
        SELECT id, latitude, longitude FROM rough JOIN ({REFRESH_GEOCODE_CACHE}) USING (cache_key) WHERE {IN_REGION}),
    geocoded AS ({apply_points_sql('registry', 'FROM found', 'exato', 'nominatim')}),
    copied AS (
        SELECT w.id, min(latitude), min(longitude)
        FROM rough AS w JOIN (FROM geocoded WHERE {IS_PRECISE} AND {IN_REGION}) AS s
            ON s.cidade = w.cidade AND s.uf = w.uf AND {digits('s.cep')} = {digits('w.cep')}
            AND {upper_trim('s.logradouro')} = {upper_trim('w.logradouro')} AND {upper_trim('s.numero')} = {upper_trim('w.numero')}
        WHERE w.id NOT IN (SELECT id FROM found) GROUP BY w.id)
    SELECT id, {GEOCODING_COLUMNS_SQL},
        CASE WHEN id IN (SELECT id FROM found) THEN 'geocoded' WHEN id IN (SELECT id FROM copied) THEN 'copied'
            WHEN id IN (SELECT id FROM rough) THEN 'kept' END AS outcome
    FROM ({apply_points_sql('geocoded', 'FROM copied', 'mesmo_endereco')})"""

REPAIR_REGISTRY_POINTS = f"""
    WITH actions AS MATERIALIZED (
        SELECT id, CASE WHEN bool_or(problem = 'swapped') THEN 'swapped'
            WHEN bool_or(problem IN ('far_from_centre', 'half_point', 'level_without_point')) THEN 'cleared'
            ELSE 'none' END AS action
        FROM registry LEFT JOIN ({COORDINATE_AUDIT}) USING (id) GROUP BY id),
    mended AS MATERIALIZED (
        SELECT * EXCLUDE (action) REPLACE (
            CASE action WHEN 'none' THEN r.latitude WHEN 'swapped' THEN r.longitude END AS latitude,
            CASE action WHEN 'none' THEN r.longitude WHEN 'swapped' THEN r.latitude END AS longitude,
            {expand_template("if(action = 'cleared', NULL, #) AS #", ('geocoding_nivel', 'geocoding_origem'))})
        FROM registry AS r JOIN actions USING (id))
    SELECT * FROM ({FILL_CASCADE.replace('FROM registry', 'FROM mended')}) JOIN actions USING (id)"""

_POSTCODE_HITS_BY_ROW = f"""
    SELECT id, h.latitude, h.longitude FROM (SELECT *, {digits('cep')} AS cep_norm FROM by_address WHERE NOT {HAS_COORDINATES})
    JOIN ({first_hits_sql('cidade, cep_norm', postcode_candidates('by_address'))}) AS h USING (cidade, cep_norm)"""

GEOCODE_POSTCODE_MODE = f"""
    WITH marked AS ({BACKFILLED}), by_address AS ({fill_same_address_sql('marked')}),
        by_lookup AS ({apply_points_sql('by_address', _POSTCODE_HITS_BY_ROW, 'cep', 'nominatim_cep')}),
        by_district AS ({fill_district_mean_sql('by_lookup')})
    SELECT id, {GEOCODING_COLUMNS_SQL} FROM ({fill_city_centre_sql('by_district')})"""

_REFINED_POINTS = f"""
    SELECT id, c.latitude, c.longitude
    FROM rough JOIN (SELECT * FROM ({STORED_CACHE}) WHERE {HAS_COORDINATES}) AS c USING (cache_key)"""

REFINE_VIEW_POINTS = f"""
    WITH rough AS (
        SELECT *, if({HAS_COORDINATES}, 'shared', 'missing') AS reason, {ADDRESS_KEY} AS cache_key FROM registry
        QUALIFY NOT {HAS_COORDINATES} OR count(*) OVER (PARTITION BY cidade, uf, round(latitude, 5), round(longitude, 5)) > 1)
    SELECT id, {GEOCODING_COLUMNS_SQL}, reason, id IN (SELECT id FROM ({_REFINED_POINTS})) AS refined
    FROM ({apply_points_sql('rough', _REFINED_POINTS, 'temporario', 'nominatim_frontend')})"""

POSTCODE_SAMPLE_ANSWERS = f"""
    SELECT id, pos, cache_key, CASE is_hit WHEN true THEN 'hit' WHEN false THEN 'miss' ELSE 'absent' END AS cache_state,
        if(is_hit, latitude, NULL) AS latitude, if(is_hit, longitude, NULL) AS longitude
    FROM ({row_candidates('registry')}) SEMI JOIN ({SAMPLE_BY_POSTCODE}) USING (id)
    LEFT JOIN ({REFRESH_GEOCODE_CACHE}) USING (cache_key)"""
