"""Queries over the monthly source files: ingestion, dimension tables, registry builds and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from firmatlas.operators import deliveries, file_checks, records
from firmatlas.plans import building, landing
from firmatlas.plans.building import read_monthly_files
from firmatlas.plans.runs import Run
from firmatlas.sources.inputs import read_input
from firmatlas.sources.schemas import TEXT_COLUMNS


def check_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each downloaded file's type, whether it is readable, and whether its folder is the latest and complete."""
    return deliveries.build_delivery_report(read_input(spark, data_dir, "zip_archives"))


def land_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the records from all readable archives, with their source file and line number."""
    result = landing.land_archives(
        Run.trial(spark), read_input(spark, data_dir, "zip_archives")
    )
    return result.rows.select("file_path", "src_line", "kind", "fields", "is_short")


def activity_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's activity codes and descriptions."""
    return records.build_activity_lookup(read_input(spark, data_dir, "activities"))


def municipality_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's municipality codes and names, with the target cities flagged."""
    return building.validate_municipalities(
        read_input(spark, data_dir, "municipalities")
    )


def build_registry_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month's active establishments in the target cities, keeping the first record per CNPJ."""
    return building.build_local(
        Run.trial(spark), read_monthly_files(spark, data_dir)
    ).rows.select(*TEXT_COLUMNS)


def build_registry_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the same establishments as ``build_registry_local``, file by file.

    The last file takes precedence for duplicates, and each row identifies its source record.
    """
    return building.build_by_file(
        Run.trial(spark), read_monthly_files(spark, data_dir)
    ).rows


def build_registry_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest month's active establishments nationwide and return the stored rows."""
    return building.build_national(
        Run.trial(spark), read_monthly_files(spark, data_dir)
    ).rows


def build_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records a build keeps and drops, by month, file and reason."""
    return building.validate_files(
        Run.trial(spark), read_monthly_files(spark, data_dir)
    ).rows


def repeated_cnpj_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find establishments duplicated within a month's files and report whether the build mode affects their result."""
    return file_checks.find_duplicate_records(
        read_input(spark, data_dir, "establishments")
    )


def unmatched_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find establishments' company, activity and municipality foreign keys missing from that month's lookup tables."""
    return file_checks.find_unmatched_keys(read_monthly_files(spark, data_dir))
