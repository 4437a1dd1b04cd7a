"""Streaming jobs that consume staged rows and monthly records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firmatlas.functions.points import in_box
from firmatlas.functions.text import has_text
from firmatlas.operators import history, upsert
from firmatlas.operators.joins import lookup, with_keys_of
from firmatlas.operators.ranking import keep_last
from firmatlas.operators.search import SavedSearches
from firmatlas.plans.loading import last_stored_id, last_id_metrics, prepare_registry
from firmatlas.plans.runs import Run
from firmatlas.settings import BoundingBox
from firmatlas.sources.layouts import Buckets
from firmatlas.sources.schemas import string_schema
from firmatlas.sources.scratch import pin
from firmatlas.sources.tables import Table
from firmatlas.sources.warehouse import Warehouse
from firmatlas.streaming.batches import (
    upsert_batch_once,
    materialize_stream,
    start_stream,
)

_GLOBAL_BBOX = BoundingBox(south=-90, north=90, west=-180, east=180)


def _prune_applied_log(applied_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the log entries that could supersede a batch row. Ids increase over time, so the scan skips most data."""
    min_id_row = (
        batch_df.select("staged_id").orderBy(F.asc_nulls_first("staged_id")).first()
    )
    return (
        applied_df
        if min_id_row is None or min_id_row[0] is None
        else applied_df.where(F.col("staged_id") >= min_id_row[0])
    )


def _get_unapplied_records(batch_df: DataFrame, applied_df: DataFrame) -> DataFrame:
    """Return the batch's latest row per ``merge_key``, unless that row or a newer one has already been applied."""
    merge_key = upsert.staged_merge_key()
    latest_df = keep_last(
        batch_df.withColumn("merge_key", merge_key), ["merge_key"], "staged_id"
    )
    matched_log_df = lookup(
        _prune_applied_log(applied_df, batch_df),
        batch_df.select(merge_key.alias("merge_key")).distinct(),
        "merge_key",
        "semi",
    )
    last_applied_df = matched_log_df.groupBy("merge_key").agg(
        F.max("staged_id").alias("last_applied")
    )
    return latest_df.join(last_applied_df, "merge_key", "left").where(
        "last_applied IS NULL OR staged_id > last_applied"
    )


def upsert_registry(
    warehouse: Warehouse, staged: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of staged rows into the registry. The highest ``staged_id`` per cnpj wins, in any arrival order.

    The narrow ``applied_loads`` table logs what has been merged, so stale and duplicate rows have no effect. Each batch
    reads the matching registry rows and rewrites only their files or buckets.
    """
    job_name = "registry-upsert"
    prepare_registry(Run(warehouse, job_name))
    applied_log = warehouse.table(
        "applied_loads", schema="merge_key string, staged_id bigint"
    )

    def apply_updates(updates_df: DataFrame, label: str) -> None:
        registry = warehouse.registry
        last_id = last_stored_id(registry)
        if isinstance(registry.current_layout(), Buckets):
            incoming_df = pin(
                upsert.get_inserted_rows(
                    upsert.plan_upsert(registry.read().limit(0), updates_df), last_id
                )
            )
            registry.merge(
                incoming_df, upsert.merge_in_place, label, last_id_metrics(last_id)
            )
        else:
            matched_df = pin(
                with_keys_of(
                    registry.read(), updates_df.where(has_text("cnpj")), "cnpj"
                )
            )
            upserted_df = upsert.apply_upsert(
                matched_df, pin(upsert.plan_upsert(matched_df, updates_df)), last_id
            )
            registry.amend(pin(upserted_df), label, last_id_metrics(last_id))

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if not applied_log.find(label):
            updates_df = pin(_get_unapplied_records(batch_df, applied_log.read()))
            if not warehouse.registry.find(label):
                apply_updates(updates_df, label)
            applied_log.append(updates_df.select("merge_key", "staged_id"), label)

    return start_stream(warehouse, job_name, staged, process_batch, every)


def establishment_states(warehouse: Warehouse) -> Table:
    """Return the table maintained by ``follow_monthly_files``."""
    schema = string_schema(
        "cnpj", "first_snapshot", "last_snapshot", *history.STATE_COLUMNS
    )
    return warehouse.table("establishment_states", "cnpj", schema=schema)


def follow_monthly_files(
    warehouse: Warehouse, establishments: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each establishment's latest known state from monthly records that may arrive out of order."""
    states_df = history.get_latest_states(establishments)
    return materialize_stream(
        warehouse, "monthly-files", establishment_states(warehouse), states_df, every
    )


def search_alerts(warehouse: Warehouse) -> Table:
    """Return the table maintained by ``alert_searches``."""
    schema = "search_id bigint, cnpj string, staged_id bigint, distance_km double"
    return warehouse.table("search_alerts", "search_id", "cnpj", schema=schema)


def alert_searches(
    warehouse: Warehouse,
    staged: DataFrame,
    searches: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Record one alert per saved search and cnpj for staged establishments within its radius and not in the registry."""
    geolocated_df = upsert.parse_coordinates(staged.where(has_text("cnpj"))).where(
        in_box(_GLOBAL_BBOX)
    )
    # Most staged rows are for existing establishments. Filtering them out first keeps them out of the state store.
    unregistered_df = geolocated_df.join(
        warehouse.registry.read().select("cnpj"), "cnpj", "left_anti"
    )
    initial_version = warehouse.registry.version_number()
    matches_df = (
        SavedSearches(searches)
        .in_circles(unregistered_df)
        .groupBy("search_id", "cnpj")
        .agg(
            F.min("staged_id").alias("staged_id"),
            (F.min_by("distance_m", "staged_id") / 1000).alias("distance_km"),
        )
    )

    def exclude_registered(batch_df: DataFrame) -> DataFrame:
        if warehouse.registry.version_number() == initial_version:
            return batch_df
        registered_df = with_keys_of(
            warehouse.registry.read().select("cnpj"), batch_df, "cnpj"
        )
        return batch_df.join(registered_df, "cnpj", "left_anti")

    def write_alerts(batch_df: DataFrame, label: str) -> None:
        upsert_batch_once(
            search_alerts(warehouse), label, lambda: exclude_registered(batch_df)
        )

    return start_stream(warehouse, "search-alerts", matches_df, write_alerts, every)
