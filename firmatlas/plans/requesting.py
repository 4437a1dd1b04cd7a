"""Plan geocoding requests and write them to ``geocode_requests``, one row per cache key with its request details."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.addresses import request_text
from firmatlas.operators import queues, requests
from firmatlas.operators.cache import find_failed_requests, is_hit
from firmatlas.operators.joins import with_keys_of
from firmatlas.plans.runs import Outcome, Run
from firmatlas.settings import TARGET_CITIES, Provider
from firmatlas.sources.schemas import SCHEMAS
from firmatlas.sources.scratch import pin
from firmatlas.sources.tables import Table
from firmatlas.sources.warehouse import Warehouse

REQUEST_TABLE = "geocode_requests"

_REQUEST_COLUMNS = (
    "cache_key",
    "provider",
    "reply_form",
    "request",
    "address_text",
    "queue_pos",
    "last_at",
)


class PublishedRequests(NamedTuple):
    """The requests published by one job and their row count."""

    rows: DataFrame
    size: int


def get_replies_table(warehouse: Warehouse) -> Table:
    """Return the table that logs every geocoder call made from this warehouse."""
    return warehouse.table("geocode_replies", schema=SCHEMAS["geocode_replies"])


def _filter_open_requests(existing_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the requests that are still open, i.e. whose key is not in the cache.

    A retry may already be cached as a miss, so it stays open until there is a cache hit or a newer reply.
    """
    cache_df = warehouse.cache.read()
    if "last_at" not in existing_df.columns:
        return existing_df.join(cache_df, "cache_key", "anti")
    latest_replies_df = (
        get_replies_table(warehouse)
        .read()
        .groupBy("cache_key")
        .agg(F.max("received_at").alias("replied_at"))
    )
    retries_df = existing_df.where("last_at IS NOT NULL").join(
        cache_df.where(is_hit()), "cache_key", "anti"
    )
    open_retries_df = (
        retries_df.join(latest_replies_df, "cache_key", "left")
        .where("(replied_at > last_at) IS NOT TRUE")
        .drop("replied_at")
    )
    return (
        existing_df.where("last_at IS NULL")
        .join(cache_df, "cache_key", "anti")
        .unionByName(open_retries_df)
    )


def publish_requests(
    run: Run, job: str, build_uncached: Callable[[], DataFrame]
) -> PublishedRequests:
    """Publish one request per distinct cache key in the rows returned by ``build_uncached``."""
    return publish_keys(
        run, job, lambda: build_uncached().select("cache_key").distinct()
    )


def publish_keys(
    run: Run, job: str, build_keys: Callable[[], DataFrame]
) -> PublishedRequests:
    """Publish requests from rows that are unique on ``cache_key``, keeping any additional columns.

    Requests from earlier jobs stay in the table until they are answered.
    """
    table = run.warehouse.table(REQUEST_TABLE)

    def build_open_requests() -> DataFrame:
        new_df = requests.with_request_details(build_keys()).withColumn(
            "is_new", F.lit(True)
        )
        if not table.version_number():
            return new_df
        existing_df, new_df = table.read(), pin(new_df)
        existing_df = existing_df.select(
            [name for name in existing_df.columns if name in _REQUEST_COLUMNS]
        )
        still_open_df = _filter_open_requests(
            existing_df.join(new_df, "cache_key", "anti"), run.warehouse
        )
        return new_df.unionByName(still_open_df, allowMissingColumns=True)

    result = run.publish(
        table, f"{job}-requests", build_open_requests, {"new": F.count("is_new")}
    )
    return PublishedRequests(
        result.rows.where("is_new").drop("is_new"), result.counts["new"]
    )


def plan_row_requests(
    run: Run,
    cities: Sequence[str] = TARGET_CITIES,
    provider: Provider = Provider.NOMINATIM,
) -> Outcome:
    """Publish a request for every uncached candidate of the pending rows. The result lists all candidates."""

    def build_candidate_states() -> DataFrame:
        candidates_df = requests.row_candidates(
            queues.select_pending_rows(run.warehouse.registry.read(), cities=cities),
            provider,
        )
        projected_df = candidates_df.select(
            "id", "pos", request_text("request").alias("address_text"), "cache_key"
        )
        return requests.lookup_cache(projected_df, run.warehouse.cache.read()).select(
            *projected_df.columns, "cache_state"
        )

    candidates_df = run.save("row-candidates", build_candidate_states).rows
    published = publish_requests(
        run, "row", lambda: candidates_df.where("cache_state = 'absent'")
    )
    return run.finish(
        "plan row requests", candidates_df, published.rows, requests=published.size
    )


def lookup_row_candidates(
    warehouse: Warehouse, df: DataFrame, provider: Provider = Provider.NOMINATIM
) -> DataFrame:
    """Return each row's candidates with their cache state and point. Small inputs scan only part of the cache."""
    candidates_df = pin(
        requests.row_candidates(df, provider).select("id", "pos", "cache_key")
    )
    lookup_df = requests.lookup_cache(
        candidates_df, with_keys_of(warehouse.cache.read(), candidates_df, "cache_key")
    )
    return lookup_df.select(*candidates_df.columns, "cache_state", "point.*")


def plan_postcode_requests(
    run: Run,
    cities: Sequence[str] = TARGET_CITIES,
    provider: Provider = Provider.NOMINATIM,
) -> Outcome:
    """Request each unlocated postal code's candidates up to its first cache hit. The result lists all candidates."""
    key_columns = ["cidade", "cep_norm"]

    def build_candidate_states() -> DataFrame:
        postcodes_df = queues.find_unlocated_postcodes(
            run.warehouse.registry.read(), cities
        )
        candidates_df = requests.postcode_candidates(postcodes_df, provider)
        states_df = requests.with_candidate_states(
            candidates_df, key_columns, run.warehouse.cache.read()
        )
        return states_df.select(
            *key_columns, "pos", "cache_key", "cache_state", "to_ask"
        )

    candidates_df = run.save("postcode-candidates", build_candidate_states).rows
    published = publish_requests(run, "postcode", lambda: candidates_df.where("to_ask"))
    return run.finish(
        "plan postal code requests",
        candidates_df,
        published.rows,
        requests=published.size,
    )


def plan_address_requests(run: Run, cities: Sequence[str] = TARGET_CITIES) -> Outcome:
    """Publish requests for the uncached full addresses of pending rows, with their queue position and assigned run."""
    registry = run.warehouse.registry
    cache = run.warehouse.cache
    published = publish_keys(
        run,
        "address",
        lambda: requests.build_address_queue(registry.read(), cache.read(), cities),
    )
    return run.finish("plan address requests", published.rows, requests=published.size)


def plan_retries(run: Run, replies_df: DataFrame) -> Outcome:
    """Publish retries for the requests that failed on every attempt."""
    published = publish_keys(
        run,
        "retry",
        lambda: find_failed_requests(replies_df, run.warehouse.cache.read()),
    )
    return run.finish("plan retries", published.rows, requests=published.size)
