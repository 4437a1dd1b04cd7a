"""DuckDB SQL equivalents of the ``loads`` queries. New rows get arbitrary IDs, so the loaded tables omit ``id``."""

from firmatlas.queries.markets_sql import STALE_REGISTRY_ROWS
from firmatlas.queries.monthly_files_sql import (
    BUILD_REGISTRY_BY_FILE,
    BUILD_REGISTRY_NATIONAL,
)
from firmatlas.queries.sql_terms import (
    TEXT_COLUMNS_SQL,
    GEOCODING_COLUMNS_SQL,
    TEXT_COLUMN_NAMES,
    parse_coordinate,
    digits,
    expand_template,
    filled,
    fold_case_and_accents,
    zero_pad_digits,
)

PREPARE_REGISTRY_TABLE = """
    SELECT * FROM registry QUALIFY cnpj IS NULL OR id = max(id) OVER (PARTITION BY cnpj)"""

EXPORT_REGISTRY_CSV = f"""SELECT {expand_template("coalesce(#, '') AS #")}, latitude, longitude FROM registry"""

_STAGED_ROWS = f"""
    SELECT * FROM (
        SELECT DISTINCT staged_id, {expand_template("nullif(#, '') AS #")},
            {parse_coordinate('latitude')} AS latitude, {parse_coordinate('longitude')} AS longitude
        FROM staged_loads)
    QUALIFY cnpj IS NULL OR staged_id = max(staged_id) OVER (PARTITION BY cnpj)"""

_STAGED_HAS_POINT = "(s.latitude IS NOT NULL AND s.longitude IS NOT NULL)"


def _upsert_sql(point_update_condition: str) -> str:
    point_columns = expand_template(
        f"if(r.id IS NULL OR {point_update_condition}, s.#, r.#) AS #",
        ("latitude", "longitude"),
    )
    return f"""
        SELECT old_id, {TEXT_COLUMNS_SQL}, {GEOCODING_COLUMNS_SQL} FROM (
            SELECT r.id AS old_id, {expand_template('if(s.staged_id IS NULL, r.#, s.#) AS #')}, {point_columns},
                geocoding_nivel, geocoding_origem
            FROM ({PREPARE_REGISTRY_TABLE}) AS r FULL JOIN ({_STAGED_ROWS}) AS s ON s.cnpj = r.cnpj)"""


LOADED_ROWS = _upsert_sql("s.staged_id IS NOT NULL")

LOADED_ROWS_KEEPING_POINTS = _upsert_sql(_STAGED_HAS_POINT)

LOAD_CHANGE_REPORT = f"""
    SELECT cnpj, staged_id, old_id,
        CASE WHEN old_id IS NULL THEN 'insert' WHEN differing = '' THEN 'same' ELSE 'update' END AS action,
        if(old_id IS NULL, '', differing) AS changed_columns, erases_point
    FROM (
        SELECT s.cnpj, s.staged_id, r.id AS old_id,
            concat_ws(',', {expand_template("if(s.# IS DISTINCT FROM r.#, '#', NULL)", TEXT_COLUMN_NAMES)}) AS differing,
            r.latitude IS NOT NULL AND r.longitude IS NOT NULL AND NOT {_STAGED_HAS_POINT} AS erases_point
        FROM ({_STAGED_ROWS}) AS s LEFT JOIN ({PREPARE_REGISTRY_TABLE}) AS r ON r.cnpj = s.cnpj WHERE s.cnpj IS NOT NULL)"""

MATCH_CNPJ_LIST = f"""
    WITH entries AS (
        SELECT *, if(length({digits('typed')}) BETWEEN 1 AND 14, {zero_pad_digits('typed', 14)}, NULL) AS cnpj
        FROM (SELECT coalesce(cnpj, '') AS typed, count(*) AS n_listed FROM staged_loads GROUP BY typed))
    SELECT typed, n_listed,
        CASE WHEN e.cnpj IS NULL THEN 'unreadable' WHEN id IS NULL THEN 'unknown' ELSE 'found' END AS outcome,
        e.cnpj, id, {expand_template('#', TEXT_COLUMN_NAMES[1:])}, {GEOCODING_COLUMNS_SQL}
    FROM entries AS e LEFT JOIN ({PREPARE_REGISTRY_TABLE}) AS r ON r.cnpj = e.cnpj"""


def _normalized_address_sql(alias: str, *columns: str) -> str:
    return f"[{expand_template(fold_case_and_accents(f'{alias}.#'), columns)}, {digits(f'{alias}.cep')}]"


_ADDRESS_COLUMNS = ("cidade", "uf", "bairro", "logradouro", "numero")

SYNCED_ROWS = f"""
    WITH built AS ({BUILD_REGISTRY_BY_FILE}), stale AS ({STALE_REGISTRY_ROWS})
    SELECT old_id, {TEXT_COLUMNS_SQL}, {expand_template("if(action = 'moved', NULL, #) AS #", tuple(GEOCODING_COLUMNS_SQL.split(", ")))}, action FROM (
        SELECT r.id AS old_id, {expand_template("if(b.cnpj IS NULL, r.#, nullif(b.#, '')) AS #")}, {GEOCODING_COLUMNS_SQL},
            CASE WHEN r.id IS NULL THEN 'inserted'
                WHEN b.cnpj IS NULL THEN if(reason = 'inactive', 'retired', 'untouched')
                WHEN {_normalized_address_sql('r', *_ADDRESS_COLUMNS)} <> {_normalized_address_sql('b', *_ADDRESS_COLUMNS)} THEN 'moved'
                WHEN list_bool_or([{expand_template("r.# IS DISTINCT FROM nullif(b.#, '')")}]) THEN 'updated'
                ELSE 'same' END AS action
        FROM ({PREPARE_REGISTRY_TABLE}) AS r FULL JOIN built AS b ON b.cnpj = r.cnpj
        LEFT JOIN stale AS s ON s.id = r.id)"""

_MATCH_COLUMNS = ("razao_social", "logradouro", "numero")
_LATEST_NON_BLANK_TEMPLATE = (
    f"coalesce(arg_max(#, id) FILTER ({filled('#')}) OVER alike, #) AS #"
)

REPAIR_REGISTRY_KEYS = f"""
    WITH built AS ({BUILD_REGISTRY_NATIONAL}), links AS (
        SELECT id, any_value(b.cnpj) AS linked
        FROM registry AS r JOIN built AS b ON {_normalized_address_sql('r', *_MATCH_COLUMNS)} = {_normalized_address_sql('b', *_MATCH_COLUMNS)}
        WHERE {digits('r.cnpj')} = '' AND {fold_case_and_accents('r.razao_social')} <> '' GROUP BY id HAVING count(*) = 1
    ), mended AS (
        SELECT * REPLACE (if({digits('cnpj')} = '', linked, {zero_pad_digits('cnpj', 14)}) AS cnpj),
            CASE WHEN linked IS NOT NULL THEN 'linked' WHEN {digits('cnpj')} = '' THEN 'unresolved'
                WHEN cnpj = {zero_pad_digits('cnpj', 14)} THEN 'stored' ELSE 'cleaned' END AS key_source
        FROM registry LEFT JOIN links USING (id))
    SELECT id, {expand_template('#', TEXT_COLUMN_NAMES[:-2])}, {expand_template(_LATEST_NON_BLANK_TEMPLATE, TEXT_COLUMN_NAMES[-2:])}, {GEOCODING_COLUMNS_SQL}, key_source,
        count(*) OVER alike AS n_merged
    FROM mended WINDOW alike AS (PARTITION BY cnpj, if(cnpj IS NULL, id, 0)) QUALIFY id = max(id) OVER alike"""
