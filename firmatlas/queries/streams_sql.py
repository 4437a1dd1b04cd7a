"""DuckDB batch queries that compute the same final tables as ``streams``."""

from firmatlas.queries.geocoding_sql import READ_REPLIES, first_hits_sql
from firmatlas.queries.loads_sql import LOADED_ROWS
from firmatlas.queries.markets_sql import ESTABLISHMENT_RECORDS, STATE_COLUMNS
from firmatlas.queries.queues_sql import row_candidates
from firmatlas.queries.searches_sql import ACTIVITY_MATCHES, in_circles
from firmatlas.queries.sql_terms import (
    TEXT_COLUMNS_SQL,
    parse_coordinate,
    expand_template,
    filled,
)

STREAM_MONTHLY_FILES = f"""
    SELECT cnpj, min(snapshot) OVER (PARTITION BY cnpj) AS first_snapshot, snapshot AS last_snapshot, {STATE_COLUMNS}
    FROM ({ESTABLISHMENT_RECORDS})
    QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY snapshot DESC, src_file DESC, src_line) = 1"""

STREAM_APPLY_REPLIES = first_hits_sql("id", row_candidates("registry"))

# New rows get arbitrary ids, so ``id`` is omitted from the result.
LOADED_AND_GEOCODED_ROWS = f"""
    WITH loaded AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM ({LOADED_ROWS}))
    SELECT old_id, {TEXT_COLUMNS_SQL}, {expand_template('if(pos IS NULL, loaded.#, hit.#) AS #', ('latitude', 'longitude'))},
        if(pos IS NULL, geocoding_nivel, 'exato') AS geocoding_nivel,
        if(pos IS NULL, geocoding_origem, 'nominatim') AS geocoding_origem, pos
    FROM loaded LEFT JOIN ({first_hits_sql('id', row_candidates('loaded'))}) AS hit USING (id)"""

STREAM_GEOCODER_HEALTH = f"""
    SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, reply_form, count(*) AS n_replies,
        count(*) FILTER (outcome = 'hit') AS n_hits, count(*) FILTER (outcome = 'miss') AS n_misses,
        count(*) FILTER (outcome = 'error') AS n_errors, count(*) FILTER (http_status = 429) AS n_throttled
    FROM ({READ_REPLIES}) GROUP BY 1, 2"""

STREAM_SEARCH_ALERTS = f"""
    WITH arrivals AS (
        SELECT * FROM (
            SELECT DISTINCT staged_id, cnpj, cnae_principal, descricao_cnae,
                {parse_coordinate('latitude')} AS latitude, {parse_coordinate('longitude')} AS longitude
            FROM staged_loads ANTI JOIN registry USING (cnpj) WHERE {filled('cnpj')})
        WHERE abs(latitude) <= 90 AND abs(longitude) <= 180)
    SELECT search_id, cnpj, staged_id, metres / 1000 AS distance_km FROM ({in_circles('arrivals', ACTIVITY_MATCHES)})
    QUALIFY staged_id = min(staged_id) OVER (PARTITION BY search_id, cnpj)"""
