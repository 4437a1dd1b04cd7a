"""Match a user-supplied list of CNPJs, such as a customer list, against the registry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.text import digits, zero_pad
from firmatlas.sources.schemas import POINT_COLUMNS, PRECISION_COLUMNS, TEXT_COLUMNS

CNPJ_DIGITS = 14

# Possible match outcomes for an entry.
FOUND, UNKNOWN, UNREADABLE = OUTCOMES = "found", "unknown", "unreadable"

_DETAIL_COLUMNS = ("id", *TEXT_COLUMNS[1:], *POINT_COLUMNS, *PRECISION_COLUMNS)


def list_entries(df: DataFrame, column: str = "cnpj") -> DataFrame:
    """Return each distinct raw value (``typed``) with its row count (``n_listed``) and normalized ``cnpj``.

    Formatting is stripped and leading zeros dropped by spreadsheets are restored, so the column may hold integers. An
    entry with no digits or too many gets a null ``cnpj``. Null inputs are treated as empty strings.
    """
    by_raw_value = df.groupBy(
        F.coalesce(F.col(column).cast("string"), F.lit("")).alias("typed")
    )
    entry_digits = digits("typed")
    cnpj = F.when(
        F.length(entry_digits).between(1, CNPJ_DIGITS),
        zero_pad(entry_digits, CNPJ_DIGITS),
    )
    return by_raw_value.agg(F.count("*").alias("n_listed")).withColumn("cnpj", cnpj)


def match_entries(entries: DataFrame, registry: DataFrame) -> DataFrame:
    """Join the output of ``list_entries`` to the registry row with the highest id per CNPJ, and add the ``outcome``."""
    latest_rows = (
        registry.where("cnpj IS NOT NULL")
        .groupBy("cnpj")
        .agg(F.max_by(F.struct(*_DETAIL_COLUMNS), "id").alias("row"))
    )
    valid_entries = entries.where("cnpj IS NOT NULL").join(latest_rows, "cnpj", "left")
    all_entries = valid_entries.unionByName(
        entries.where("cnpj IS NULL"), allowMissingColumns=True
    )
    outcome = (
        F.when(F.col("cnpj").isNull(), UNREADABLE)
        .when(F.col("row").isNull(), UNKNOWN)
        .otherwise(FOUND)
    )
    return all_entries.select(
        "typed", "n_listed", outcome.alias("outcome"), "cnpj", "row.*"
    )
