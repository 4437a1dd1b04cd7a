"""DuckDB SQL equivalents of the ``markets`` queries."""

from firmatlas.queries.monthly_files_sql import ACTIVITY_DIMENSION
from firmatlas.queries.sql_terms import (
    IS_ACTIVE,
    CNPJ,
    IS_LATEST_SNAPSHOT,
    PHONE,
    IS_PRECISE,
    digits,
    filled,
    with_distance_sql,
    zero_pad_digits,
    normalize_whitespace,
    strip,
)

ESTABLISHMENT_RECORDS = (
    f"SELECT * FROM (SELECT *, {CNPJ} AS cnpj FROM establishments) WHERE n_fields >= 30"
)

STATE_COLUMNS = f"""{strip('situacao_cadastral')} AS situacao_cadastral, {strip('cnae_principal')} AS cnae_principal,
    {strip('municipio')} AS municipio, {digits('cep')} AS cep"""

_QUALIFY_FIRST_RECORD = "QUALIFY row_number() OVER (PARTITION BY snapshot, cnpj ORDER BY src_file, src_line) = 1"
_ACTIVE_SITES = f"{ESTABLISHMENT_RECORDS} AND {IS_LATEST_SNAPSHOT} AND {IS_ACTIVE} {_QUALIFY_FIRST_RECORD}"
_RANKED_SNAPSHOTS = "SELECT snapshot, row_number() OVER (ORDER BY snapshot DESC) AS age FROM establishments GROUP BY snapshot"

SNAPSHOT_CHANGES = f"""
    WITH sites AS (
        SELECT age, cnpj, {IS_ACTIVE} AS active, {strip('municipio')} AS town, {strip('cnae_principal')} AS activity,
            [town, {digits('cep')}, {normalize_whitespace('logradouro')}, {normalize_whitespace('numero')}] AS address,
            [lower({strip('email')}), {digits('ddd1')}, {digits('telefone1')}] AS contact
        FROM ({ESTABLISHMENT_RECORDS} {_QUALIFY_FIRST_RECORD}) JOIN ({_RANKED_SNAPSHOTS}) USING (snapshot))
    SELECT * FROM (
        SELECT cnpj, unnest([if(a.age IS NULL, 'new', NULL), if(b.age IS NULL, 'gone', NULL),
                if(a.active AND NOT b.active, 'closed', NULL), if(b.active AND NOT a.active, 'reopened', NULL),
                if(a.address <> b.address, 'moved', NULL), if(a.activity <> b.activity, 'activity', NULL),
                if(a.contact <> b.contact, 'contact', NULL)]) AS change_kind,
            coalesce(b.town, a.town) AS municipio
        FROM (FROM sites WHERE age = 2) AS a FULL JOIN (FROM sites WHERE age = 1) AS b USING (cnpj))
    WHERE change_kind IS NOT NULL"""

ESTABLISHMENT_HISTORY = f"""
    WITH monthly AS (SELECT cnpj, snapshot, age, {STATE_COLUMNS} FROM ({ESTABLISHMENT_RECORDS} {_QUALIFY_FIRST_RECORD}) JOIN ({_RANKED_SNAPSHOTS}) USING (snapshot)),
    starts AS (
        SELECT *, [situacao_cadastral, cnae_principal, municipio, cep] AS state,
            (lag(age) OVER site = age + 1 AND lag(state) OVER site = state) IS NOT TRUE AS is_start
        FROM monthly WINDOW site AS (PARTITION BY cnpj ORDER BY snapshot))
    SELECT cnpj, valid_from, max(snapshot) AS valid_to, situacao_cadastral, cnae_principal, municipio, cep,
        min(age) = 1 AS is_current
    FROM (SELECT *, max(snapshot) FILTER (is_start) OVER (PARTITION BY cnpj ORDER BY snapshot) AS valid_from
        FROM starts)
    GROUP BY ALL"""

STALE_REGISTRY_ROWS = f"""
    SELECT id, cnpj, if(snapshot IS NULL, 'absent', 'inactive') AS reason, situacao,
        if(regexp_full_match(written, '[0-9]{{8}}') AND written >= '0001', try_strptime(written, '%Y%m%d')::DATE, NULL)
            AS since
    FROM registry ANTI JOIN ({_ACTIVE_SITES}) USING (cnpj)
    LEFT JOIN (
        SELECT snapshot, cnpj, {strip('situacao_cadastral')} AS situacao, {strip('data_situacao_cadastral')} AS written
        FROM ({ESTABLISHMENT_RECORDS} AND {IS_LATEST_SNAPSHOT} {_QUALIFY_FIRST_RECORD})) USING (cnpj)
    WHERE {filled('cnpj')}"""

_LEADS = f"""
    SELECT * FROM (
        SELECT cnpj, lower({strip('email')}) AS email, {PHONE} AS telefone, {digits('cep')} AS cep
        FROM ({_ACTIVE_SITES}) WHERE cnpj NOT IN (SELECT cnpj FROM ({ESTABLISHMENT_RECORDS} AND NOT {IS_LATEST_SNAPSHOT})))
    JOIN (SELECT {digits('cep')} AS cep, avg(latitude) AS latitude, avg(longitude) AS longitude
        FROM registry WHERE {IS_PRECISE} GROUP BY 1) USING (cep)
    WHERE cep <> '' AND email || telefone <> ''"""

NEW_LEADS_NEARBY = f"""
    SELECT cnpj, email, telefone, latitude, longitude, metres / 1000 AS distance_km
    FROM ({with_distance_sql(_LEADS, other='-23.4205, -51.9331')}) WHERE metres <= 15000"""

SECONDARY_ACTIVITY_REACH = f"""
    WITH sites AS (SELECT cnpj, {strip('cnae_principal')} AS main_code, cnae_secundaria FROM ({_ACTIVE_SITES})),
    uses AS (
        SELECT cnpj, main_code, main_code AS codigo FROM sites
        UNION SELECT cnpj, main_code, {strip('piece')}
        FROM (SELECT *, unnest(string_split(cnae_secundaria, ',')) AS piece FROM sites))
    SELECT codigo, descricao, count(*) FILTER (codigo = main_code) AS n_primary,
        count(*) FILTER (codigo <> main_code) AS n_secondary
    FROM uses LEFT JOIN (SELECT * FROM ({ACTIVITY_DIMENSION}) WHERE {IS_LATEST_SNAPSHOT}) USING (codigo)
    WHERE codigo <> '' GROUP BY 1, 2"""

RELATED_ACTIVITIES = f"""
    WITH uses AS (
        SELECT DISTINCT cnpj, {strip('piece')} AS codigo
        FROM (SELECT cnpj, unnest([cnae_principal] || string_split(coalesce(cnae_secundaria, ''), ',')) AS piece
            FROM ({_ACTIVE_SITES}))
        WHERE codigo <> ''),
    counted AS (SELECT *, count(*) OVER (PARTITION BY codigo) AS n FROM uses)
    SELECT a.codigo, b.codigo AS related, count(*) AS n_both, a.n AS n_codigo, b.n AS n_related, n_both / a.n AS share,
        n_both * (SELECT count(DISTINCT cnpj) FROM uses) / (a.n * b.n) AS lift,
        row_number() OVER (PARTITION BY a.codigo ORDER BY n_both DESC, b.codigo)::INTEGER AS rank_no
    FROM counted AS a JOIN counted AS b ON a.cnpj = b.cnpj AND a.codigo <> b.codigo GROUP BY 1, 2, 4, 5"""

OPENING_COHORTS = f"""
    WITH sites AS (
        SELECT {strip('municipio')} AS municipio, {strip('cnae_principal')} AS code, {IS_ACTIVE} AS active,
            {strip('data_inicio_atividade')} AS opened
        FROM ({ESTABLISHMENT_RECORDS} AND {IS_LATEST_SNAPSHOT} {_QUALIFY_FIRST_RECORD})),
    cohorts AS (
        SELECT municipio, if(regexp_full_match(code, '[0-9]{{7}}'), code[:2], '') AS division,
            year(try_strptime(opened, '%Y%m%d'))::INTEGER AS opening_year, count(*) AS n_opened,
            count(*) FILTER (active) AS n_active
        FROM sites WHERE regexp_full_match(opened, '[0-9]{{8}}') AND opening_year > 0 GROUP BY ALL)
    SELECT c.*, c.n_active / c.n_opened AS active_share,
        sum(if(e.opening_year = c.opening_year - 1, e.n_opened, 0))::BIGINT AS n_year_before,
        sum(e.n_active)::BIGINT AS n_active_so_far
    FROM cohorts AS c JOIN cohorts AS e USING (municipio, division) WHERE e.opening_year <= c.opening_year
    GROUP BY ALL"""

COMPANY_FOOTPRINT = f"""
    SELECT company, razao_social, count(*) AS n_sites, count(DISTINCT nullif({strip('municipio')}, '')) AS n_cities,
        count(DISTINCT nullif(upper({strip('uf')}), '')) AS n_states,
        min(cnpj) FILTER ({strip('matriz_filial')} = '1') AS head_cnpj
    FROM (SELECT *, {zero_pad_digits('cnpj_basico', 8)} AS company FROM ({_ACTIVE_SITES}))
    LEFT JOIN (
        SELECT {zero_pad_digits('cnpj_basico', 8)} AS company,
            last({strip('razao_social')} ORDER BY src_file, src_line) AS razao_social
        FROM companies WHERE n_fields >= 7 AND {IS_LATEST_SNAPSHOT} GROUP BY 1) USING (company)
    GROUP BY 1, 2"""

FREQUENT_POSTCODES = f"""
    SELECT cep, count(*) AS n_estimate FROM (SELECT {digits('cep')} AS cep FROM ({ESTABLISHMENT_RECORDS})) WHERE cep <> ''
    GROUP BY cep QUALIFY count(*) * 1000 >= sum(count(*)) OVER ()"""

_COMPETITOR_PAIRS = """
    SELECT a.id, a.latitude, a.longitude, b.latitude AS centre_latitude, b.longitude AS centre_longitude
    FROM rivals AS a JOIN rivals AS b USING (cnae_principal)
    WHERE a.id <> b.id AND abs(a.latitude - b.latitude) < 0.005"""

NEARBY_COMPETITORS = f"""
    WITH rivals AS (SELECT * FROM registry WHERE {IS_PRECISE} AND {filled('cnae_principal')})
    SELECT id, count(metres) AS n_nearby, min(metres) AS nearest_m
    FROM rivals LEFT JOIN (SELECT id, metres FROM ({with_distance_sql(_COMPETITOR_PAIRS)}) WHERE metres <= 500) USING (id)
    GROUP BY id"""
