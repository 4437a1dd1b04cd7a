"""DuckDB SQL equivalents of the ``queues`` queries."""

from firmatlas.queries.sql_terms import (
    TARGET_CITIES_SQL,
    HAS_COORDINATES,
    IN_TARGET_CITY,
    IS_PENDING,
    digits,
    expand_template,
    filled,
    normalize_whitespace,
    strip,
    upper_trim,
)

_QUEUE_COLUMNS = "id, cnpj, cidade, uf, bairro, logradouro, numero, cep"
_CITY_ORDER = f"list_position({TARGET_CITIES_SQL}, cidade)"
_ADDRESS_COLUMNS = ("logradouro", "numero", "bairro", "cidade", "uf", "cep")

PENDING_SEQUENTIAL_LOTS = f"""
    SELECT {_QUEUE_COLUMNS}, row_number() OVER (ORDER BY {_CITY_ORDER}, bairro, logradouro, numero, id) AS queue_pos,
        (queue_pos + 99) // 100 AS lot
    FROM registry WHERE {IS_PENDING}"""


def _sample_by_area_sql(
    area_alias: str, area_expr: str, predicate: str, crowded_first: bool
) -> str:
    count_column, count_order = (
        (", n_pending", "n_pending DESC, ") if crowded_first else ("", "")
    )
    return f"""
        SELECT {_QUEUE_COLUMNS}, {area_alias}{count_column}, row_number() OVER (ORDER BY {count_order}{_CITY_ORDER}, {area_alias}) AS queue_pos
        FROM (
            SELECT *, {area_expr} AS {area_alias}, count(*) OVER (PARTITION BY cidade, {area_alias}) AS n_pending
            FROM registry WHERE {IS_PENDING} AND {predicate}
            QUALIFY row_number() OVER (
                PARTITION BY cidade, {area_alias} ORDER BY {filled('logradouro')} AND {filled('numero')} DESC, id) = 1)"""


SAMPLE_BY_POSTCODE = _sample_by_area_sql(
    "cep_norm", digits("cep"), "cep_norm <> ''", crowded_first=False
)

SAMPLE_POPULAR_POSTCODES = _sample_by_area_sql(
    "cep_norm", digits("cep"), "cep_norm <> ''", crowded_first=True
)

SAMPLE_BY_DISTRICT = _sample_by_area_sql(
    "bairro_norm", upper_trim("bairro"), filled("bairro"), crowded_first=False
)

SAMPLE_POPULAR_DISTRICTS = _sample_by_area_sql(
    "bairro_norm", upper_trim("bairro"), filled("bairro"), crowded_first=True
)


def pending_postcodes_sql(table: str) -> str:
    """Build SQL that selects the postcodes with no geocoded rows in ``table``."""
    return f"""
        SELECT cidade, {digits('cep')} AS cep_norm, min(id) AS first_id,
            {expand_template('first(# ORDER BY id) AS #', ('uf', 'logradouro', 'bairro'))}, count(*) AS n_pending,
            row_number() OVER (ORDER BY min(id)) AS queue_pos
        FROM {table} WHERE {IN_TARGET_CITY} AND cep_norm <> '' GROUP BY 1, 2 HAVING NOT bool_or({HAS_COORDINATES})"""


PENDING_POSTCODES = pending_postcodes_sql("registry")


def _free_text_request_sql(text: str) -> str:
    return f"""{{'text': {text}, 'members': '"q": ' || to_json({text})}}"""


def _street(street: str, postcode: str) -> str:
    return f"""{{
        'text': concat_ws(', ', {street}, nullif(cidade, ''), nullif(uf, ''), {postcode}, 'Brasil'),
        'members': '"city": ' || to_json(cidade) || ', "country": "Brasil", "postalcode": '
            || coalesce('"' || {postcode} || '"', 'null')
            || ', "state": ' || to_json(uf) || ', "street": ' || to_json({street})}}"""


def _request_candidates_sql(
    key_columns: str, source_sql: str, *candidates: tuple[str, str]
) -> str:
    cache_key = normalize_whitespace(
        """'{"consulta": {' || request.members || '}, "provider": "nominatim"}'"""
    )
    case_exprs = ", ".join(
        f"CASE WHEN {condition} THEN {request} END" for condition, request in candidates
    )
    return f"""
        SELECT {key_columns}, pos::INTEGER AS pos, request.text AS address_text, {cache_key} AS cache_key
        FROM (SELECT {key_columns}, unnest(requests) AS request, generate_subscripts(requests, 1) AS pos
            FROM (SELECT {key_columns}, [r FOR r IN [{case_exprs}] IF r IS NOT NULL] AS requests FROM ({source_sql})))"""


def row_candidates(table: str) -> str:
    """Build SQL that generates candidate requests for the pending rows in ``table``."""
    normalized_columns = expand_template(
        normalize_whitespace("#") + " AS #", _ADDRESS_COLUMNS[:-1]
    )
    normalized_sql = f"SELECT id, {normalized_columns}, {digits('cep')} AS cep FROM {table} WHERE {IS_PENDING}"
    address_parts = expand_template("nullif(#, '')", _ADDRESS_COLUMNS)
    return _request_candidates_sql(
        "id",
        normalized_sql,
        (
            "logradouro <> '' AND numero <> ''",
            _street("numero || ' ' || logradouro", "nullif(cep, '')"),
        ),
        ("logradouro <> ''", _street("logradouro", "nullif(cep, '')")),
        ("true", _free_text_request_sql(f"concat_ws(', ', {address_parts}, 'Brasil')")),
        (
            "cep <> ''",
            _free_text_request_sql("concat_ws(', ', cep, cidade, uf, 'Brasil')"),
        ),
    )


def postcode_candidates(table: str) -> str:
    """Build SQL that generates candidate requests for the pending postcodes in ``table``."""
    return _request_candidates_sql(
        "cidade, cep_norm",
        f"SELECT * REPLACE (coalesce(uf, '') AS uf) FROM ({pending_postcodes_sql(table)})",
        (filled("logradouro"), _street("logradouro", "cep_norm")),
        (
            "true",
            _free_text_request_sql(
                "concat_ws(', ', cep_norm[:5] || '-' || cep_norm[6:], cidade, uf, 'Brasil')"
            ),
        ),
        (
            "true",
            _free_text_request_sql("concat_ws(', ', cep_norm, cidade, uf, 'Brasil')"),
        ),
    )


STORED_CACHE = "SELECT cache_key, place.* FROM geocode_cache"

_CACHE_STATES = f"SELECT cache_key, if({HAS_COORDINATES}, 'hit', 'miss') AS known FROM ({STORED_CACHE})"

ROW_REQUEST_CANDIDATES = f"""
    SELECT id, pos, address_text, cache_key, coalesce(known, 'absent') AS cache_state
    FROM ({row_candidates('registry')}) LEFT JOIN ({_CACHE_STATES}) USING (cache_key)"""

PLAN_POSTCODE_REQUESTS = f"""
    SELECT cidade, cep_norm, pos, cache_key, coalesce(known, 'absent') AS cache_state,
        known IS NULL AND NOT bool_or(cache_state = 'hit') OVER (PARTITION BY cidade, cep_norm ORDER BY pos) AS to_ask
    FROM ({postcode_candidates('registry')}) LEFT JOIN ({_CACHE_STATES}) USING (cache_key)"""

_ADDRESS_PARTS = expand_template(
    f"if({filled('#')}, {strip('#')}, NULL)", _ADDRESS_COLUMNS
)

ADDRESS_KEY = "upper(" + strip(f"concat_ws(', ', {_ADDRESS_PARTS}, 'Brasil')") + ")"

PLAN_ADDRESS_REQUESTS = f"""
    SELECT cache_key, first(id ORDER BY cidade, id) AS first_id, count(*) AS n_rows,
        row_number() OVER (ORDER BY min(cidade), first_id) AS queue_pos, (queue_pos + 999) // 1000 AS run_no
    FROM (SELECT *, {ADDRESS_KEY} AS cache_key FROM registry WHERE {IS_PENDING}) ANTI JOIN geocode_cache USING (cache_key)
    GROUP BY cache_key"""

GEOCODE_CALL_BUDGET = f"""
    WITH open_requests(cidade, mode, owner, pos, cache_key) AS (
        SELECT cidade, 'address', id::VARCHAR, 1, cache_key
        FROM ({PLAN_ADDRESS_REQUESTS}) JOIN registry ON id = first_id
        UNION ALL SELECT cidade, 'postcodes', cep_norm, pos, cache_key FROM ({PLAN_POSTCODE_REQUESTS}) WHERE to_ask
        UNION ALL SELECT cidade, 'rows', id::VARCHAR, pos, cache_key
        FROM ({ROW_REQUEST_CANDIDATES}) JOIN registry USING (id)
        QUALIFY cache_state = 'absent' AND NOT bool_or(cache_state = 'hit') OVER (PARTITION BY id ORDER BY pos))
    SELECT cidade, mode, count(DISTINCT cache_key) FILTER (is_first) AS fewest_calls,
        count(DISTINCT cache_key) AS most_calls, most_calls * 1.1::DOUBLE / 3600 AS most_hours
    FROM (SELECT *, pos = min(pos) OVER (PARTITION BY cidade, mode, owner) AS is_first FROM open_requests)
    GROUP BY 1, 2"""
