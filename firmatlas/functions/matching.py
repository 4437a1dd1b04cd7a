"""Filter predicates for search form input."""

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmatlas.functions.text import (
    ColumnOrName,
    as_column,
    fold,
    has_text,
    or_empty,
    strip,
)

# Columns that the free-text filter searches case-insensitively. It also searches cnpj, without normalizing it.
SEARCHABLE_COLUMNS = (
    "razao_social",
    "nome_fantasia",
    "cnae_principal",
    "descricao_cnae",
    "cidade",
    "bairro",
)


class Contact(StrEnum):
    """The contact fields that a row is required to have."""

    ANY = "todos"
    EMAIL = "email"
    PHONE = "telefone"
    BOTH = "ambos"


class ActivityMatch(StrEnum):
    """The matching mode for an activity search term."""

    ANY = "any"
    CODE = "code"
    FOLDED = "folded"


def activity_term(typed: ColumnOrName) -> Column:
    """Extract the activity search term: the code of a 'code - text' option, otherwise the whole input."""
    return strip(F.substring_index(strip(typed), " - ", 1))


def build_wildcard_pattern(term: ColumnOrName) -> Column:
    """Convert a term with LIKE wildcards ('%' and '_') into a pattern struct for matching lower-cased text.

    Spark recompiles a non-literal regex for every row, so the literal prefix is stored separately in ``head`` and
    ``regex`` is only set if the term contains a wildcard. The regex uses atomic groups to prevent backtracking.
    """
    term = F.lower(term)
    prefix = F.regexp_extract(term, "^[^%_]*", 0)
    escaped = F.regexp_replace(term, r"[\p{Punct}&&[^%_]]", r"\\$0")
    regex = F.concat(
        F.lit("(?s)(?>"),
        F.regexp_replace(F.translate(escaped, "_", "."), "%", ")(?>.*?"),
        F.lit(")"),
    )
    return F.struct(prefix.alias("head"), F.when(prefix != term, regex).alias("regex"))


def starts_like(lowered: ColumnOrName, pattern: ColumnOrName) -> Column:
    """Check whether lower-cased text starts with a pattern from ``build_wildcard_pattern``."""
    lowered = as_column(lowered)
    pattern = as_column(pattern)
    regex = pattern["regex"]
    return lowered.startswith(pattern["head"]) & (
        regex.isNull() | F.rlike(lowered, F.concat(F.lit("^"), regex))
    )


def contains_like(lowered: ColumnOrName, pattern: ColumnOrName) -> Column:
    """Check whether lower-cased text contains a pattern from ``build_wildcard_pattern``."""
    lowered = as_column(lowered)
    pattern = as_column(pattern)
    regex = pattern["regex"]
    return lowered.contains(pattern["head"]) & (
        regex.isNull() | F.rlike(lowered, regex)
    )


def matches_activity(
    typed: str, match_mode: ActivityMatch = ActivityMatch.ANY
) -> Column:
    """Check whether the row matches the activity input. Empty input matches every row.

    ``CODE`` matches a prefix of the activity code, and ``ANY`` also matches a substring of the description.
    ``FOLDED`` works like ``ANY``, but ignores accents and does not support wildcards. All modes are case-insensitive.
    """
    term = activity_term(F.lit(typed))
    if ActivityMatch(match_mode) is ActivityMatch.FOLDED:
        return fold("cnae_principal").startswith(fold(term)) | fold(
            "descricao_cnae"
        ).contains(fold(term))
    pattern = build_wildcard_pattern(term)
    is_match = starts_like(F.lower("cnae_principal"), pattern)
    if match_mode == ActivityMatch.ANY:
        is_match |= contains_like(F.lower("descricao_cnae"), pattern)
    return (term == "") | is_match


def has_contact(mode: Column) -> Column:
    """Check whether the row has the contact fields required by ``mode``. A null or unknown mode matches every row."""
    mode = or_empty(mode)
    email_condition = has_text("email") | ~mode.isin(Contact.EMAIL, Contact.BOTH)
    phone_condition = has_text("telefone") | ~mode.isin(Contact.PHONE, Contact.BOTH)
    return email_condition & phone_condition


def matches_search_text(text: Column) -> Column:
    """Check whether the search text is empty or is a literal substring of any searchable column."""
    term = F.lower(or_empty(text))
    is_match = (term == "") | F.contains("cnpj", term)
    for column_name in SEARCHABLE_COLUMNS:
        is_match |= F.lower(column_name).contains(term)
    return is_match
