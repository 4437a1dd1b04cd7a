"""Queries for geocoder response parsing, the geocode cache and the geocoding jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.operators import cache
from firmatlas.operators.replies import parse_replies
from firmatlas.plans import (
    address_lookups,
    asking,
    caching,
    geocoding,
    lots,
    repairing,
    requesting,
)
from firmatlas.plans.runs import Outcome, Run
from firmatlas.queries.fills import FILL_OUTPUT_COLUMNS
from firmatlas.settings import ReplyFormat
from firmatlas.sources.inputs import read_input
from firmatlas.sources.schemas import POINT_COLUMNS


def _replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "geocode_replies")


def _select_points_with_detail(result: Outcome, detail_column: str) -> DataFrame:
    return result.rows.select(*FILL_OUTPUT_COLUMNS).join(
        result.details.select("id", detail_column), "id", "left"
    )


def parse_list_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse responses containing a list of places and classify each as a hit, miss or error."""
    replies = parse_replies(
        _replies(spark, data_dir).where(
            F.col("reply_form").isin(ReplyFormat.LIST, ReplyFormat.FIRST)
        )
    )
    return (
        replies.select("reply_id", "cache_key", "outcome", "place.*")
        .drop("location_type")
        .distinct()
    )


def parse_status_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse responses containing a status and nested results and classify each as a hit, miss or error."""
    replies = parse_replies(
        _replies(spark, data_dir).where(F.col("reply_form") == ReplyFormat.STATUS)
    )
    return replies.select(
        "reply_id", "cache_key", "outcome", "place.*", "error_text"
    ).distinct()


def refresh_geocode_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the recorded responses to the geocode cache and return its entries."""
    entries = caching.refresh_cache(
        Run.trial(spark, data_dir), _replies(spark, data_dir)
    )
    return entries.select(
        "cache_key", cache.is_hit().alias("is_hit"), "place.*", "reply_id"
    )


def import_cache_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge per-machine JSON cache files into a single cache."""
    entries = caching.import_cache_files(
        Run.trial(spark), read_input(spark, data_dir, "cache_files")
    ).rows
    return entries.select(
        "cache_key", cache.is_hit().alias("is_hit"), "place.*", "file_id", "n_files"
    )


def retry_failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List requests that failed on every attempt and would otherwise stay cached as misses permanently."""
    retries = requesting.plan_retries(
        Run.trial(spark, data_dir), read_input(spark, data_dir, "geocode_replies")
    ).rows
    return retries.select(
        "cache_key",
        "n_errors",
        "first_at",
        "last_at",
        "last_http_status",
        "cached_as_miss",
    )


def provider_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two providers' results for requests sent to both."""
    return cache.compare_providers(read_input(spark, data_dir, "geocode_cache"))


def geocode_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode staged rows with missing coordinates by full address and return the coordinates of all staged rows."""
    staged = read_input(spark, data_dir, "staged_loads")
    result = address_lookups.geocode_staged(
        Run.trial(spark, data_dir), staged, _replies(spark, data_dir)
    )
    return result.rows.select("staged_id", *POINT_COLUMNS, "outcome")


def geocode_pending_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registry coordinates after geocoding pending rows by full address."""
    result = address_lookups.geocode_by_address(
        Run.trial(spark, data_dir), _replies(spark, data_dir)
    )
    return _select_points_with_detail(result, "outcome")


def geocode_row_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registry coordinates after assigning each pending row the first hit among its candidate requests."""
    result = geocoding.geocode_rows(
        Run.trial(spark, data_dir), _replies(spark, data_dir)
    )
    return _select_points_with_detail(result, "attempts").fillna({"attempts": 0})


def geocode_postcode_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registry coordinates after one lookup per pending postal code, with district and city fallbacks."""
    centres = read_input(spark, data_dir, "city_centres")
    result = geocoding.geocode_postcodes(
        Run.trial(spark, data_dir), centres, _replies(spark, data_dir)
    )
    return result.rows.select(*FILL_OUTPUT_COLUMNS)


def geocode_lots_with_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registry coordinates after geocoding the postal codes with the most rows in a limited number of batches."""
    points = _select_points_with_detail(
        lots.geocode_in_batches(Run.trial(spark, data_dir), max_lots=10), "tried_lot"
    )
    return points.withColumn("tried_lot", F.col("tried_lot").cast("int"))


def geocode_second_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registry coordinates after batch geocoding with a paid fallback provider.

    The paid provider only receives rows still pending after the free provider and two imputation steps.
    """
    result = lots.geocode_with_fallback_provider(
        Run.trial(spark, data_dir), _replies(spark, data_dir)
    )
    return _select_points_with_detail(result, "tried_lot")


def upgrade_approximate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registry coordinates after upgrading postal code, district and city points to precise ones where possible."""
    return _select_points_with_detail(
        repairing.upgrade_points(Run.trial(spark, data_dir), _replies(spark, data_dir)),
        "outcome",
    )


def repair_registry_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registry coordinates after fixing swapped values, clearing unreliable ones and imputing missing ones."""
    result = repairing.repair_points(
        Run.trial(spark, data_dir), read_input(spark, data_dir, "city_centres")
    )
    return _select_points_with_detail(result, "action").fillna({"action": "none"})


def geocode_request_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cache keys requested in each round, replaying the recorded responses.

    Less specific requests are only sent after the more specific ones miss.
    """
    result = asking.request_in_rounds(
        Run.trial(spark, data_dir), lambda _: _replies(spark, data_dir)
    )
    return result.rows.select("cache_key", "round_no", "n_rows", "is_hit")


def refine_view_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return display coordinates for rows whose stored point is missing or shared with another row in the same city."""
    return address_lookups.refine_view(Run.trial(spark, data_dir)).rows
