"""Normalization and formatting of tax IDs (CNPJ) and phone numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmatlas.functions.text import ColumnOrName, as_column, digits, has_text, zero_pad


def normalize_cnpj_base(base: ColumnOrName = "cnpj_basico") -> Column:
    """Return the CNPJ base (company ID) with formatting removed and leading zeros restored."""
    return zero_pad(digits(base), 8)


def assemble_cnpj(
    base: ColumnOrName = "cnpj_basico",
    site: ColumnOrName = "cnpj_ordem",
    check: ColumnOrName = "cnpj_dv",
) -> Column:
    """Build an establishment's CNPJ from its base, branch number and check digits, zero-padded to 8, 4 and 2 digits."""
    return F.concat(
        normalize_cnpj_base(base), zero_pad(digits(site), 4), zero_pad(digits(check), 2)
    )


def company_of(cnpj: ColumnOrName = "cnpj") -> Column:
    """Extract the 8-digit company ID from a stored CNPJ, or return null unless the CNPJ is exactly 14 digits."""
    return F.when(as_column(cnpj).rlike(r"\A[0-9]{14}\z"), F.substring(cnpj, 1, 8))


def masked_cnpj(cnpj: ColumnOrName = "cnpj") -> Column:
    """Format a CNPJ as 00.000.000/0000-00. Values with more than 14 digits are returned as plain digits."""
    formatted = F.regexp_replace(
        zero_pad(digits(cnpj), 14), "^(..)(...)(...)(....)(..)$", "$1.$2.$3/$4-$5"
    )
    return F.when(has_text(cnpj), formatted).otherwise("")


def phone_number(
    area: ColumnOrName = "ddd1", number: ColumnOrName = "telefone1"
) -> Column:
    """'(44) 32221111', or '' unless both parts have digits."""
    area, number = digits(area), digits(number)
    return F.when(
        F.least(area, number) != "", F.concat(F.lit("("), area, F.lit(") "), number)
    ).otherwise("")
