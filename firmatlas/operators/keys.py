"""Repair the CNPJ keys of registry rows, so that a load matches existing establishments instead of duplicating them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.text import (
    digits,
    fold,
    has_text,
    join_non_empty,
    strip,
    zero_pad,
)
from firmatlas.operators.joins import lookup
from firmatlas.operators.records import get_first_per_cnpj, has_status, get_legal_names

_CONTACT_COLUMNS = ("telefone", "email")


def _identity_key() -> Column:
    """Build a match key that does not rely on the CNPJ: normalized legal name, street, number and postal code."""
    return F.array_append(
        F.transform(F.array("razao_social", "logradouro", "numero"), fold),
        digits("cep"),
    )


def find_rows_without_cnpj(registry: DataFrame) -> DataFrame:
    """Return the ``id`` and ``identity`` of the rows whose CNPJ contains no digits."""
    return registry.where(digits("cnpj") == "").select(
        "id", _identity_key().alias("identity")
    )


def link_rows(
    rows_without_cnpj: DataFrame, establishments: DataFrame, companies: DataFrame
) -> DataFrame:
    """Match the output of ``find_rows_without_cnpj`` against one snapshot's active establishments.

    Returns ``n_matches`` for each row, with the CNPJ in ``linked`` if the match is unique. Only establishments that
    share a postal code with an input row are joined to their legal names and normalized. Matches are aggregated before
    the final join, so establishments with the same name and address cannot cause fan-out.
    """
    active_establishments = get_first_per_cnpj(
        establishments.where(has_status()),
        company=strip("cnpj_basico"),
        logradouro=join_non_empty(" ", strip("tipo_logradouro"), strip("logradouro")),
        numero=strip("numero"),
        cep=digits("cep"),
    )
    candidates = lookup(
        active_establishments,
        rows_without_cnpj.select(F.element_at("identity", -1).alias("cep")).distinct(),
        "cep",
        "semi",
    )
    with_names = lookup(
        candidates, get_legal_names(companies, strip("cnpj_basico")), "company", "inner"
    )
    matches = with_names.groupBy(_identity_key().alias("identity")).agg(
        F.count("*").alias("n"), F.max("cnpj").alias("cnpj")
    )
    match_count_sql = "IF(identity[0] = '', 0, coalesce(n, 0))"
    joined = lookup(rows_without_cnpj, matches, "identity")
    return joined.selectExpr(
        "id",
        f"{match_count_sql} AS n_matches",
        f"IF({match_count_sql} = 1, cnpj, NULL) AS linked",
    )


def mend_keys(registry: DataFrame, links: DataFrame) -> DataFrame:
    """Repair each row's CNPJ and add its ``key_source``: 'stored', 'cleaned', 'linked' or 'unresolved'."""
    cleaned_cnpj = F.when(digits("cnpj") != "", zero_pad(digits("cnpj"), 14))
    key_source_sql = """CASE WHEN cleaned = cnpj THEN 'stored' WHEN cleaned IS NOT NULL THEN 'cleaned'
        WHEN linked IS NOT NULL THEN 'linked' ELSE 'unresolved' END"""
    joined = registry.join(links, "id", "left").withColumn("cleaned", cleaned_cnpj)
    repaired = joined.withColumns(
        {"key_source": F.expr(key_source_sql), "cnpj": F.coalesce("cleaned", "linked")}
    )
    return repaired.select(*registry.columns, "key_source")


def shared_keys(repaired: DataFrame) -> DataFrame:
    """Return each duplicated CNPJ with its row count (``n_merged``), highest id and latest non-empty contacts."""
    latest_contacts = (
        F.max_by(name, F.when(has_text(name), F.col("id"))).alias(f"newest_{name}")
        for name in _CONTACT_COLUMNS
    )
    by_cnpj = repaired.where("cnpj IS NOT NULL").groupBy("cnpj")
    return by_cnpj.agg(
        F.max("id").alias("replaced_by"),
        F.count("*").alias("n_merged"),
        *latest_contacts,
    ).where("n_merged > 1")


def merge_duplicates(
    repaired: DataFrame, duplicate_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate rows by CNPJ.

    Returns the surviving rows, with ``n_merged`` and missing contacts backfilled from their duplicates, and the
    superseded rows, with ``replaced_by``.
    """
    joined = lookup(repaired, duplicate_keys, "cnpj")
    merged_contacts = {
        name: F.coalesce(f"newest_{name}", name) for name in _CONTACT_COLUMNS
    }
    survivors = (
        joined.where("replaced_by IS NULL OR replaced_by = id")
        .withColumns(merged_contacts)
        .fillna({"n_merged": 1})
    )
    superseded = joined.where("replaced_by != id")
    return survivors.select(*repaired.columns, "n_merged"), superseded.select(
        *repaired.columns, "replaced_by"
    )
