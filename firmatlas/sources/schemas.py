"""Explicit schemas for the input and stored tables. Schema inference is never used."""

# Fields of the monthly files, in positional order.
COMPANY_FIELDS = (
    "cnpj_basico",
    "razao_social",
    "natureza_juridica",
    "qualificacao_responsavel",
    "capital_social",
    "porte",
    "ente_federativo",
)
ESTABLISHMENT_FIELDS = (
    "cnpj_basico",
    "cnpj_ordem",
    "cnpj_dv",
    "matriz_filial",
    "nome_fantasia",
    "situacao_cadastral",
    "data_situacao_cadastral",
    "motivo_situacao_cadastral",
    "nome_cidade_exterior",
    "pais",
    "data_inicio_atividade",
    "cnae_principal",
    "cnae_secundaria",
    "tipo_logradouro",
    "logradouro",
    "numero",
    "complemento",
    "bairro",
    "cep",
    "uf",
    "municipio",
    "ddd1",
    "telefone1",
    "ddd2",
    "telefone2",
    "ddd_fax",
    "fax",
    "email",
    "situacao_especial",
    "data_situacao_especial",
)
ACTIVITY_FIELDS = ("codigo", "descricao")
MUNICIPALITY_FIELDS = ("codigo", "nome")

# Kinds of monthly file, in the order they are matched against a file name.
FIELDS_BY_KIND = {
    "empresa": COMPANY_FIELDS,
    "estabelecimento": ESTABLISHMENT_FIELDS,
    "cnae": ACTIVITY_FIELDS,
    "municipio": MUNICIPALITY_FIELDS,
}

# Registry table columns that follow the id, in schema order.
TEXT_COLUMNS = (
    "cnpj",
    "razao_social",
    "nome_fantasia",
    "cnae_principal",
    "descricao_cnae",
    "cidade",
    "uf",
    "bairro",
    "logradouro",
    "numero",
    "cep",
    "telefone",
    "email",
)
POINT_COLUMNS = ("latitude", "longitude")
PRECISION_COLUMNS = ("geocoding_nivel", "geocoding_origem")
GEOCODED_AT_COLUMN = "geocoding_atualizado_em"

GEOCODING_COLUMNS = (*POINT_COLUMNS, *PRECISION_COLUMNS, GEOCODED_AT_COLUMN)
REGISTRY_COLUMNS = ("id", *TEXT_COLUMNS, *GEOCODING_COLUMNS)

PLACE_TYPE = "struct<latitude: double, longitude: double, display_name: string, location_type: string>"


def string_schema(*column_names: str) -> str:
    """Build a DDL schema that declares each column as a string."""
    return ", ".join(f"{name} string" for name in column_names)


_POINT_SCHEMA = "latitude double, longitude double"
_PROVENANCE_SCHEMA = "snapshot string, src_file string, src_line bigint, n_fields int"

SCHEMAS = {
    "establishments": f"{string_schema(*ESTABLISHMENT_FIELDS)}, {_PROVENANCE_SCHEMA}",
    "companies": f"{string_schema(*COMPANY_FIELDS)}, {_PROVENANCE_SCHEMA}",
    "activities": f"{string_schema(*ACTIVITY_FIELDS)}, {_PROVENANCE_SCHEMA}",
    "municipalities": f"{string_schema(*MUNICIPALITY_FIELDS)}, {_PROVENANCE_SCHEMA}",
    "zip_archives": "file_path string, modified_at timestamp, content binary",
    "registry": (
        f"id bigint, {string_schema(*TEXT_COLUMNS)}, {_POINT_SCHEMA}, {string_schema(*PRECISION_COLUMNS)}, {GEOCODED_AT_COLUMN} timestamp"
    ),
    "staged_loads": f"staged_id bigint, staged_at timestamp, {string_schema(*TEXT_COLUMNS, *POINT_COLUMNS)}",
    # reply_id identifies the response that produced an entry. Imported caches lack the column, so it reads as null.
    "geocode_cache": f"cache_key string, place {PLACE_TYPE}, reply_id bigint",
    "cache_files": "file_id bigint, saved_at timestamp, content string",
    "geocode_replies": (
        "reply_id bigint, received_at timestamp, cache_key string, reply_form string, http_status int, body string"
    ),
    "city_centres": f"cidade string, {_POINT_SCHEMA}, uf string",
    "saved_searches": (
        f"search_id bigint, cidade string, uf string, {_POINT_SCHEMA}, raio_km double, limite int, cnae string, "
        "contato string, texto string, sort_column string, sort_desc boolean, pagina int"
    ),
}
