"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from firmatlas.operators.deliveries import filter_delivery_files
from firmatlas.operators.upsert import get_max_id
from firmatlas.queries.loads import add_old_ids
from firmatlas.sources.archives import arrivals
from firmatlas.sources.inputs import read_input, stream_input
from firmatlas.sources.warehouse import Warehouse
from firmatlas.streaming import deliveries, loading, placing, registry, replies


def stream_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of staged rows into the registry and return the updated registry."""
    warehouse = Warehouse.trial(spark, data_dir)
    max_existing_id = get_max_id(warehouse.registry.read())
    registry.upsert_registry(
        warehouse, stream_input(spark, data_dir, "staged_loads")
    ).awaitTermination()
    return add_old_ids(warehouse.registry.read(), max_existing_id)


def stream_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all monthly records and return the latest state of each establishment."""
    warehouse = Warehouse.trial(spark)
    registry.follow_monthly_files(
        warehouse, stream_input(spark, data_dir, "establishments")
    ).awaitTermination()
    return registry.establishment_states(warehouse).read()


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged rows and return one alert per saved search and new establishment within its radius."""
    warehouse = Warehouse.trial(spark, data_dir)
    staged_df = stream_input(spark, data_dir, "staged_loads")
    searches_df = read_input(spark, data_dir, "saved_searches")
    registry.alert_searches(warehouse, staged_df, searches_df).awaitTermination()
    return registry.search_alerts(warehouse).read()


def stream_apply_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all geocoder replies and return the most precise hit for each pending row."""
    warehouse = Warehouse.trial(spark, data_dir)
    replies.apply_replies(
        warehouse, stream_input(spark, data_dir, "geocode_replies")
    ).awaitTermination()
    return placing.get_current_hits(warehouse)


def stream_geocoder_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all geocoder replies and return hourly hit, miss and error counts."""
    warehouse = Warehouse.trial(spark)
    replies.watch_geocoder(
        warehouse, stream_input(spark, data_dir, "geocode_replies")
    ).awaitTermination()
    return replies.geocoder_health(warehouse).read()


def stream_load_and_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staged rows and geocoder replies and return the registry; ``pos`` identifies a geocoded row's hit."""
    warehouse = Warehouse.trial(spark, data_dir)
    max_existing_id = get_max_id(warehouse.registry.read())
    input_streams = (
        stream_input(spark, data_dir, name)
        for name in ("staged_loads", "geocode_replies")
    )
    loading.load_and_geocode(warehouse, *input_streams).awaitTermination()
    hits_df = placing.get_current_hits(warehouse).select("id", "pos")
    return add_old_ids(warehouse.registry.read(), max_existing_id).join(
        hits_df, "id", "left"
    )


def stream_delivery_intake(
    spark: SparkSession,
    data_dir: str,
    month: str | None = None,
    kind: str | None = None,
) -> DataFrame:
    """Stream all archives and return each delivery's file and record counts by kind, and whether it is ready to load."""
    warehouse = Warehouse.trial(spark)
    archives_df = filter_delivery_files(
        stream_input(spark, data_dir, "zip_archives"), month, kind
    )
    deliveries.ingest_deliveries(warehouse, arrivals(archives_df)).awaitTermination()
    return deliveries.get_delivery_states_table(warehouse).read()
