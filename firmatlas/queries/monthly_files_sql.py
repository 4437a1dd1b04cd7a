"""DuckDB SQL equivalents of the ``monthly_files`` queries."""

from firmatlas.queries.sql_terms import (
    IS_ACTIVE,
    TEXT_COLUMNS_SQL,
    TARGET_CITIES_SQL,
    CNPJ,
    IS_LATEST_SNAPSHOT,
    PHONE,
    digits,
    expand_template,
    strip,
)

ACTIVITY_DIMENSION = f"""
    SELECT snapshot, {strip('codigo')} AS codigo,
        last({strip('descricao')} ORDER BY src_file, src_line) AS descricao, count(*) AS n_records
    FROM activities WHERE n_fields >= 2 GROUP BY 1, 2"""

MUNICIPALITY_DIMENSION = f"""
    SELECT snapshot, {strip('codigo')} AS codigo, last(upper({strip('nome')}) ORDER BY src_file, src_line) AS nome,
        bool_or(list_contains({TARGET_CITIES_SQL}, upper({strip('nome')}))) AS is_target
    FROM municipalities WHERE n_fields >= 2 GROUP BY 1, 2"""


def _build_registry_sql(predicate: str, dedup_order: str) -> str:
    return f"""
        WITH names AS (
            SELECT {strip('cnpj_basico')} AS company, last({strip('razao_social')} ORDER BY src_file, src_line) AS name
            FROM companies WHERE n_fields >= 7 AND {IS_LATEST_SNAPSHOT} GROUP BY 1)
        SELECT {CNPJ} AS cnpj, coalesce(names.name, '') AS razao_social, {strip('nome_fantasia')} AS nome_fantasia,
            {strip('cnae_principal')} AS cnae_principal, coalesce(a.descricao, '') AS descricao_cnae,
            coalesce(m.nome, '') AS cidade, upper({strip('uf')}) AS uf, {strip('bairro')} AS bairro,
            concat_ws(' ', nullif({strip('tipo_logradouro')}, ''), nullif({strip('logradouro')}, '')) AS logradouro,
            {strip('numero')} AS numero, {digits('cep')} AS cep, {PHONE} AS telefone,
            lower({strip('email')}) AS email, src_file, src_line
        FROM (SELECT * FROM establishments WHERE n_fields >= 30 AND {IS_LATEST_SNAPSHOT} AND {IS_ACTIVE}) AS e
        LEFT JOIN names ON names.company = {strip('e.cnpj_basico')}
        LEFT JOIN ({ACTIVITY_DIMENSION}) AS a ON a.snapshot = e.snapshot AND a.codigo = {strip('e.cnae_principal')}
        LEFT JOIN ({MUNICIPALITY_DIMENSION}) AS m ON m.snapshot = e.snapshot AND m.codigo = {strip('e.municipio')}
        WHERE {predicate}
        QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY {dedup_order}) = 1"""


_REGIONAL_FILTER = f"m.is_target AND upper({strip('e.uf')}) = 'PR'"

BUILD_REGISTRY_LOCAL = f"SELECT {TEXT_COLUMNS_SQL} FROM ({_build_registry_sql(_REGIONAL_FILTER, 'src_file, src_line')})"

BUILD_REGISTRY_BY_FILE = _build_registry_sql(
    _REGIONAL_FILTER, "src_file DESC, src_line"
)

BUILD_REGISTRY_NATIONAL = f"""SELECT {expand_template("nullif(#, '') AS #")} FROM ({_build_registry_sql('true', 'src_file, src_line')})"""

_FUNNEL_OUTCOMES = (
    "short",
    "other_state",
    "other_city",
    "inactive",
    "repeated",
    "kept",
)

BUILD_FUNNEL_REPORT = f"""
    WITH tested AS (
        SELECT e.*, {CNPJ} AS cnpj,
            CASE WHEN n_fields < 30 THEN 'short' WHEN upper({strip('uf')}) <> 'PR' THEN 'other_state'
                WHEN m.is_target IS NOT TRUE THEN 'other_city' WHEN NOT {IS_ACTIVE} THEN 'inactive' END AS failed
        FROM establishments AS e
        LEFT JOIN ({MUNICIPALITY_DIMENSION}) AS m ON m.snapshot = e.snapshot AND m.codigo = {strip('e.municipio')}),
    fated AS (
        SELECT *, coalesce(failed, if(row_number() OVER repeats = 1, 'kept', 'repeated')) AS fate FROM tested
        WINDOW repeats AS (PARTITION BY snapshot, cnpj, failed ORDER BY src_file, src_line))
    SELECT snapshot, src_file, count(*) AS n_records, {expand_template("count(*) FILTER (fate = '#') AS n_#", _FUNNEL_OUTCOMES)},
        count(*) FILTER (n_fields > 30) AS n_long
    FROM fated GROUP BY 1, 2"""

_COMPARED_COLUMNS = (
    "nome_fantasia",
    "cnae_principal",
    "logradouro",
    "numero",
    "bairro",
    "municipio",
)

REPEATED_CNPJ_CONFLICTS = f"""
    SELECT snapshot, cnpj, count(*) AS n_records, count(DISTINCT src_file) AS n_files,
        min(src_file) AS first_file, first(src_line ORDER BY src_file, src_line) AS first_line,
        max(src_file) AS last_file, first(src_line ORDER BY src_file DESC, src_line) AS last_line,
        first(content ORDER BY src_file, src_line) <> first(content ORDER BY src_file DESC, src_line) AS differs
    FROM (SELECT *, {CNPJ} AS cnpj, [{expand_template(strip('#'), _COMPARED_COLUMNS)}, {digits('cep')}] AS content
        FROM establishments WHERE n_fields >= 30 AND {IS_ACTIVE})
    GROUP BY 1, 2 HAVING count(*) > 1"""

UNMATCHED_REFERENCES = f"""
    WITH used AS (
        SELECT snapshot, unnest(['company', 'activity', 'municipality']) AS kind,
            unnest([{strip('cnpj_basico')}, {strip('cnae_principal')}, {strip('municipio')}]) AS ref_key
        FROM establishments WHERE n_fields >= 30),
    listed(snapshot, kind, ref_key) AS (
        SELECT snapshot, 'company', {strip('cnpj_basico')} FROM companies WHERE n_fields >= 7
        UNION SELECT snapshot, 'activity', {strip('codigo')} FROM activities WHERE n_fields >= 2
        UNION SELECT snapshot, 'municipality', {strip('codigo')} FROM municipalities WHERE n_fields >= 2),
    unmatched AS (
        SELECT snapshot, kind, ref_key, count(*) AS n_records
        FROM used ANTI JOIN listed USING (snapshot, kind, ref_key) WHERE ref_key <> '' GROUP BY ALL)
    SELECT u.*, {digits('u.ref_key')} <> '' AND EXISTS (
        SELECT 1 FROM listed AS l WHERE l.snapshot = u.snapshot AND l.kind = u.kind AND {digits('l.ref_key')} <> ''
            AND ltrim({digits('l.ref_key')}, '0') = ltrim({digits('u.ref_key')}, '0')) AS repairable
    FROM unmatched AS u"""
