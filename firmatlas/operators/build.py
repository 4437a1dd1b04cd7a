"""Build clean registry rows from one month's records: filter, deduplicate by cnpj and enrich from lookup tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.identifiers import assemble_cnpj, phone_number
from firmatlas.functions.text import (
    digits,
    join_non_empty,
    or_empty,
    or_null,
    strip,
    strip_upper,
)
from firmatlas.operators.joins import lookup
from firmatlas.operators.ranking import keep_first, keep_last
from firmatlas.operators.records import (
    MonthlyFiles,
    build_activity_lookup,
    filter_complete_records,
    file_order,
    has_status,
    get_legal_names,
    build_municipality_lookup,
)
from firmatlas.settings import REGIONAL_FILTER, Selection
from firmatlas.sources.schemas import TEXT_COLUMNS, string_schema

# A site has the registry's text columns except the two added by enrichment, plus its company key, source file and line.
_SITE_TEXT_COLUMNS = [
    name for name in TEXT_COLUMNS if name not in ("razao_social", "descricao_cnae")
]
SITE_SCHEMA = (
    f"{string_schema(*_SITE_TEXT_COLUMNS, 'company', 'src_file')}, src_line bigint"
)


def select_sites(
    establishments: DataFrame,
    municipalities: DataFrame,
    build_filter: Selection = REGIONAL_FILTER,
) -> DataFrame:
    """Clean the complete records that match the filter and add their city name. May contain duplicate cnpj values."""
    records = filter_complete_records(establishments).where(
        has_status(build_filter.status)
    )
    if build_filter.state:
        records = records.where(strip_upper("uf") == build_filter.state)
    records = records.withColumn("codigo", strip("municipio"))

    city_lookup = build_municipality_lookup(municipalities, build_filter.cities or ())
    if build_filter.cities is None:
        records = lookup(records, city_lookup.select("codigo", "nome"), "codigo")
    else:
        records = lookup(
            records,
            city_lookup.where("is_target").select("codigo", "nome"),
            "codigo",
            "inner",
        )

    return records.select(
        assemble_cnpj().alias("cnpj"),
        strip("cnpj_basico").alias("company"),
        *(
            strip(name).alias(name)
            for name in ("nome_fantasia", "cnae_principal", "bairro", "numero")
        ),
        or_empty("nome").alias("cidade"),
        strip_upper("uf").alias("uf"),
        join_non_empty(" ", strip("tipo_logradouro"), strip("logradouro")).alias(
            "logradouro"
        ),
        digits("cep").alias("cep"),
        phone_number().alias("telefone"),
        F.lower(strip("email")).alias("email"),
        "src_file",
        "src_line",
    )


def first_record_wins(sites: DataFrame) -> DataFrame:
    """Deduplicate sites by cnpj, keeping the first record in file order."""
    return keep_first(sites, ["cnpj"], file_order())


def deduplicate_sites(sites: DataFrame) -> DataFrame:
    """Deduplicate sites by cnpj, keeping its first record in the last file, so later files override earlier ones."""
    return keep_last(sites, ["cnpj"], F.struct("src_file", -F.col("src_line")))


def enrich_sites(
    sites: DataFrame, monthly_files: MonthlyFiles, company_keys: DataFrame | None = None
) -> DataFrame:
    """Add the company's legal name and the activity description, defaulting to '' when the lookup has no match.

    ``company_keys`` lists the sites' companies. For a small selection it avoids shuffling the national company table.
    """
    legal_names = get_legal_names(
        monthly_files.companies, strip("cnpj_basico"), company_keys
    )
    activities = build_activity_lookup(monthly_files.activities).select(
        F.col("codigo").alias("cnae_principal"), "descricao"
    )
    enriched = lookup(
        lookup(sites, legal_names, "company"), activities, "cnae_principal"
    )
    enriched_cols = {
        "razao_social": or_empty("razao_social"),
        "descricao_cnae": or_empty("descricao"),
    }
    return enriched.withColumns(enriched_cols).select(
        *TEXT_COLUMNS, "src_file", "src_line"
    )


def empty_as_null(df: DataFrame) -> DataFrame:
    """Convert '' to null in text columns. Source files and staged rows use '' where the registry stores null."""
    return df.withColumns({name: or_null(name) for name in TEXT_COLUMNS})
