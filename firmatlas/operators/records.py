"""Filter and deduplicate records from the monthly files, and build lookup tables from them."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.identifiers import assemble_cnpj
from firmatlas.functions.text import strip, strip_upper
from firmatlas.operators.joins import lookup
from firmatlas.operators.ranking import keep_first
from firmatlas.settings import ACTIVE_STATUS, TARGET_CITIES
from firmatlas.sources.schemas import (
    ACTIVITY_FIELDS,
    COMPANY_FIELDS,
    ESTABLISHMENT_FIELDS,
    MUNICIPALITY_FIELDS,
)


class MonthlyFiles(NamedTuple):
    """One DataFrame for each of the four monthly file types."""

    companies: DataFrame
    establishments: DataFrame
    activities: DataFrame
    municipalities: DataFrame

    def of_month(self, month: str | None) -> "MonthlyFiles":
        """Filter every DataFrame to one monthly snapshot."""
        return MonthlyFiles(*(of_month(records, month) for records in self))


def file_order() -> Column:
    """Return a sort key that orders records by source file and line number."""
    return F.struct("src_file", "src_line")


def is_short(fields: Sequence[str] = ESTABLISHMENT_FIELDS) -> Column:
    """Check whether a record has fewer fields than its schema requires."""
    return F.col("n_fields") < len(fields)


def filter_complete_records(
    records: DataFrame, fields: Sequence[str] = ESTABLISHMENT_FIELDS
) -> DataFrame:
    """Drop records with too few fields. Records with extra fields are kept."""
    return records.where(~is_short(fields))


def has_status(status: str = ACTIVE_STATUS) -> Column:
    """Check whether an establishment has the given registration status."""
    return strip("situacao_cadastral") == status


def get_latest_month(records: DataFrame) -> str | None:
    """Return the latest snapshot month. Filtering on it as a literal lets scans prune the other months."""
    return records.agg(F.max("snapshot")).first()[0]


def of_month(records: DataFrame, month: str | None) -> DataFrame:
    """Filter records to one monthly snapshot. The result is empty if ``month`` is ``None``."""
    return records.where(F.col("snapshot") == month)


def get_first_per_cnpj(
    establishments: DataFrame, *extra_keys: str, **columns: Column
) -> DataFrame:
    """Deduplicate by ``cnpj`` and ``extra_keys``, selecting ``columns`` from the first complete record of each key."""
    aliased = [column.alias(name) for name, column in columns.items()]
    records = filter_complete_records(establishments).select(
        *extra_keys, assemble_cnpj().alias("cnpj"), *aliased, file_order().alias("_at")
    )
    return keep_first(records, ["cnpj", *extra_keys], "_at").drop("_at")


def build_activity_lookup(activities: DataFrame) -> DataFrame:
    """Return one description per month and activity code, taken from the code's last record."""
    return (
        filter_complete_records(activities, ACTIVITY_FIELDS)
        .groupBy("snapshot", strip("codigo").alias("codigo"))
        .agg(
            F.max_by(strip("descricao"), file_order()).alias("descricao"),
            F.count("*").alias("n_records"),
        )
    )


def build_municipality_lookup(
    municipalities: DataFrame, cities: Sequence[str] = TARGET_CITIES
) -> DataFrame:
    """Return one name per month and municipality code, taken from the code's last record.

    ``is_target`` is true if any of the code's names is in ``cities``.
    """
    name = strip_upper("nome")
    return (
        filter_complete_records(municipalities, MUNICIPALITY_FIELDS)
        .groupBy("snapshot", strip("codigo").alias("codigo"))
        .agg(
            F.max_by(name, file_order()).alias("nome"),
            F.bool_or(name.isin(*cities)).alias("is_target"),
        )
    )


def get_legal_names(
    companies: DataFrame, company_key: Column, wanted: DataFrame | None = None
) -> DataFrame:
    """Return each ``company`` with the ``razao_social`` of its last record, for one month.

    If ``wanted`` is given, only the companies it lists are returned.
    """
    records = filter_complete_records(companies, COMPANY_FIELDS).withColumn(
        "company", company_key
    )
    if wanted is not None:
        records = lookup(
            records, wanted.select("company").distinct(), "company", "left_semi"
        )
    return records.groupBy("company").agg(
        strip(F.max_by("razao_social", file_order())).alias("razao_social")
    )
