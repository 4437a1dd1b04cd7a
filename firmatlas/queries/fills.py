"""Queries that impute coordinates for pending rows without a geocoder and evaluate their accuracy."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.operators import point_checks, streets
from firmatlas.plans import filling
from firmatlas.plans.runs import Run
from firmatlas.settings import Level
from firmatlas.sources.inputs import read_input
from firmatlas.sources.schemas import (
    POINT_COLUMNS,
    PRECISION_COLUMNS,
    GEOCODED_AT_COLUMN,
)

FILL_OUTPUT_COLUMNS = ("id", *POINT_COLUMNS, *PRECISION_COLUMNS)

# Fixed run timestamp that keeps the one query that outputs timestamps deterministic.
BACKFILL_TIME = datetime(2026, 6, 15, tzinfo=UTC)


def _run_fill_stage(spark: SparkSession, data_dir: str, level: Level) -> DataFrame:
    run = Run.trial(spark, data_dir)
    result = filling.fill_points(
        run,
        read_input(spark, data_dir, "city_centres"),
        stages=[level],
        mark_legacy=False,
    )
    return result.rows.select(
        *FILL_OUTPUT_COLUMNS,
        F.col(GEOCODED_AT_COLUMN).eqNullSafe(run.time).alias("filled")
    )


def legacy_backfill(
    spark: SparkSession, data_dir: str, run_time: datetime = BACKFILL_TIME
) -> DataFrame:
    """Return the registry's coordinates after marking those that predate geocoding levels as legacy."""
    return filling.fill_points(
        Run.trial(spark, data_dir, run_time), stages=()
    ).rows.select(*FILL_OUTPUT_COLUMNS, GEOCODED_AT_COLUMN)


def fill_same_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry's coordinates after filling pending rows from located rows at the same address."""
    return _run_fill_stage(spark, data_dir, Level.SAME_ADDRESS)


def fill_postcode_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry's coordinates after filling pending rows with their postal code's mean coordinates."""
    return _run_fill_stage(spark, data_dir, Level.POSTCODE)


def fill_district_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry's coordinates after filling pending rows with their district's mean coordinates."""
    return _run_fill_stage(spark, data_dir, Level.DISTRICT)


def fill_city_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry's coordinates after filling pending rows with their city centre."""
    return _run_fill_stage(spark, data_dir, Level.CITY)


def fill_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry's coordinates after all four fill stages, from same address to city centre."""
    result = filling.fill_points(
        Run.trial(spark, data_dir), read_input(spark, data_dir, "city_centres")
    )
    return result.rows.select(*FILL_OUTPUT_COLUMNS)


def fill_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per target city and geocoding level, before and after the fill cascade."""
    return filling.preview_cascade(
        read_input(spark, data_dir, "registry"),
        read_input(spark, data_dir, "city_centres"),
    )


def fill_accuracy_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each fill method's distance error on held-out rows with exact coordinates."""
    registry_df, centres_df = (
        read_input(spark, data_dir, name) for name in ("registry", "city_centres")
    )
    return point_checks.summarise_errors(
        point_checks.compute_fill_errors(registry_df, centres_df)
    )


def fill_similar_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose coordinates for pending rows whose street matches a precise row's up to accents, spacing or one edit."""
    return streets.match_similar_addresses(read_input(spark, data_dir, "registry"))


def fit_street_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate coordinates for pending rows whose house number lies between known ones on the same street."""
    return streets.interpolate_house_numbers(read_input(spark, data_dir, "registry"))


def coordinate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the registry rows with a suspect point or geocoding level, one output row per failed check."""
    registry_df, centres_df = (
        read_input(spark, data_dir, name) for name in ("registry", "city_centres")
    )
    return point_checks.audit_points(registry_df, centres_df)
