"""Queries that select and prioritize pending geocoding requests."""

from pyspark.sql import DataFrame, SparkSession

from firmatlas.functions.numbers import block_number
from firmatlas.operators import queues, requests
from firmatlas.operators.queues import Sampling
from firmatlas.plans import caching, requesting
from firmatlas.plans.lots import LOT_SIZE
from firmatlas.plans.runs import Run
from firmatlas.sources.inputs import read_input


def _queue(
    spark: SparkSession,
    data_dir: str,
    sampling: Sampling,
    limit: int | None,
    attempted_df: DataFrame | None,
) -> DataFrame:
    return queues.build_row_queue(
        read_input(spark, data_dir, "registry"),
        sampling,
        limit=limit,
        tried=attempted_df,
    )


def pending_sequential_lots(
    spark: SparkSession,
    data_dir: str,
    limit: int | None = None,
    attempted_df: DataFrame | None = None,
) -> DataFrame:
    """Return pending rows ordered by address and assigned to fixed-size batches."""
    queue_df = _queue(spark, data_dir, Sampling.SEQUENTIAL, limit, attempted_df)
    return queue_df.withColumn("lot", block_number("queue_pos", LOT_SIZE))


def sample_by_postcode(
    spark: SparkSession,
    data_dir: str,
    limit: int | None = None,
    attempted_df: DataFrame | None = None,
) -> DataFrame:
    """Sample one pending row per postcode, ordered by city and postcode."""
    return _queue(spark, data_dir, Sampling.POSTCODE, limit, attempted_df).drop(
        "n_pending"
    )


def sample_popular_postcodes(
    spark: SparkSession,
    data_dir: str,
    limit: int | None = None,
    attempted_df: DataFrame | None = None,
) -> DataFrame:
    """Sample one pending row per postcode, ordered by pending row count descending."""
    return _queue(spark, data_dir, Sampling.POPULAR_POSTCODE, limit, attempted_df)


def sample_by_district(
    spark: SparkSession,
    data_dir: str,
    limit: int | None = None,
    attempted_df: DataFrame | None = None,
) -> DataFrame:
    """Sample one pending row per district, ordered by city and district."""
    return _queue(spark, data_dir, Sampling.DISTRICT, limit, attempted_df).drop(
        "n_pending"
    )


def sample_popular_districts(
    spark: SparkSession,
    data_dir: str,
    limit: int | None = None,
    attempted_df: DataFrame | None = None,
) -> DataFrame:
    """Sample one pending row per district, ordered by pending row count descending."""
    return _queue(spark, data_dir, Sampling.POPULAR_DISTRICT, limit, attempted_df)


def pending_postcodes(
    spark: SparkSession,
    data_dir: str,
    limit: int | None = None,
    ignored_df: DataFrame | None = None,
) -> DataFrame:
    """Return postcodes that have no geocoded rows yet, each with a sample address."""
    return queues.build_postcode_queue(
        read_input(spark, data_dir, "registry"), limit=limit, ignored=ignored_df
    )


def row_request_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending row's candidate requests, from most to least precise, with their cache state."""
    return requesting.plan_row_requests(Run.trial(spark, data_dir)).rows


def plan_postcode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending postcode's candidate requests, flagging those that still need to be sent."""
    return requesting.plan_postcode_requests(Run.trial(spark, data_dir)).rows


def plan_address_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct uncached full addresses of pending rows, batched into geocoder runs."""
    requests_df = requesting.plan_address_requests(Run.trial(spark, data_dir)).rows
    return requests_df.select("cache_key", "first_id", "n_rows", "queue_pos", "run_no")


def geocode_call_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the remaining geocoder calls and hours per geocoding mode and target city."""
    return requests.estimate_call_budgets(
        read_input(spark, data_dir, "registry"),
        read_input(spark, data_dir, "geocode_cache"),
    )


def postcode_sample_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored cache, then look up the candidate requests of each pending postcode's sample row."""
    run = Run.trial(spark, data_dir)
    caching.refresh_cache(run, read_input(spark, data_dir, "geocode_replies"))
    return requesting.lookup_row_candidates(
        run.warehouse,
        queues.select_pending_rows(run.warehouse.registry.read(), Sampling.POSTCODE),
    )
