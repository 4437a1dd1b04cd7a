"""Queries that run registry loads and return the resulting table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.operators import upsert
from firmatlas.operators.joins import lookup
from firmatlas.plans import (
    address_lookups,
    exporting,
    loading,
    lookups,
    monthly,
    upkeep,
)
from firmatlas.plans.building import read_monthly_files
from firmatlas.plans.runs import Run
from firmatlas.sources.inputs import read_input
from firmatlas.sources.schemas import (
    POINT_COLUMNS,
    PRECISION_COLUMNS,
    GEOCODED_AT_COLUMN,
    TEXT_COLUMNS,
)


def add_old_ids(registry: DataFrame, last_stored_id: int) -> DataFrame:
    """Add ``old_id``, which equals ``id`` for rows that existed before the load and is null for new rows."""
    old_id = F.when(F.col("id") <= last_stored_id, F.col("id"))
    return registry.select(
        "id", old_id.alias("old_id"), *TEXT_COLUMNS, *POINT_COLUMNS, *PRECISION_COLUMNS
    )


def monthly_load_from_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the latest delivery of archives, build its rows and merge them into the registry."""
    result = monthly.load_delivery(
        Run.trial(spark, data_dir), read_input(spark, data_dir, "zip_archives")
    )
    return add_old_ids(result.rows, result.report["last_stored_id"])


def offline_load_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode by address, load and export the latest archives, keeping the first record per CNPJ; return the registry."""
    run = Run.trial(spark, data_dir)
    archives, replies = (
        read_input(spark, data_dir, name)
        for name in ("zip_archives", "geocode_replies")
    )
    csv_path = (run.warehouse.folder / "exports" / "built").path
    result = monthly.load_delivery(
        run,
        archives,
        geocode=True,
        csv_path=csv_path,
        first_record_wins=True,
        replies=replies,
    )
    registry = add_old_ids(result.rows, result.report["last_stored_id"])
    return lookup(registry, result.details.select("cnpj", "outcome"), "cnpj").select(
        *registry.columns, "outcome"
    )


def monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled build, load and geocode pipeline and return the registry. ``loaded`` flags this month's rows."""
    centres, replies = (
        read_input(spark, data_dir, name)
        for name in ("city_centres", "geocode_replies")
    )
    result = monthly.refresh(
        Run.trial(spark, data_dir),
        read_monthly_files(spark, data_dir),
        centres,
        replies,
    )
    loaded_keys = result.details.select("cnpj", F.lit(True).alias("loaded"))
    registry = lookup(
        add_old_ids(result.rows, result.report["last_stored_id"]), loaded_keys, "cnpj"
    ).fillna({"loaded": False})
    return registry.select(
        "old_id",
        "cnpj",
        "razao_social",
        "cidade",
        "uf",
        *POINT_COLUMNS,
        *PRECISION_COLUMNS,
        "loaded"
    )


def load_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged rows into the registry, overwriting stored coordinates as well."""
    result = loading.load_rows(
        Run.trial(spark, data_dir), read_input(spark, data_dir, "staged_loads")
    )
    return add_old_ids(result.rows, result.report["last_stored_id"])


def upsert_bucketed_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows as ``load_registry_upsert``, with the registry bucketed by CNPJ to avoid shuffling it."""
    run = Run.trial(spark, data_dir)
    loading.prepare_registry(run, loading.Purpose.LOADS)
    result = loading.load_rows(run, read_input(spark, data_dir, "staged_loads"))
    return add_old_ids(result.rows, result.report["last_stored_id"])


def sync_registry_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the registry with the latest month and return current and retired rows, each with the ``action`` taken."""
    result = upkeep.sync_month(
        Run.trial(spark, data_dir), read_monthly_files(spark, data_dir)
    )
    retired = result.details.where("action = 'retired'").select(result.rows.columns)
    all_rows = add_old_ids(result.rows.union(retired), result.report["last_stored_id"])
    return all_rows.join(result.details.select("id", "action"), "id", "left").fillna(
        {"action": "untouched"}
    )


def repair_registry_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the registry's CNPJ keys and merge duplicates, reporting each key's source and merged row count."""
    source_dfs = (
        read_input(spark, data_dir, name) for name in ("establishments", "companies")
    )
    result = upkeep.repair_keys(Run.trial(spark, data_dir), *source_dfs)
    registry = result.rows.drop(GEOCODED_AT_COLUMN).join(
        result.details.select("id", "key_source", "n_merged"), "id", "left"
    )
    return registry.fillna({"key_source": "stored", "n_merged": 1})


def upsert_keep_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged rows, keeping stored coordinates unless the staged row has both latitude and longitude."""
    staged = read_input(spark, data_dir, "staged_loads")
    result = loading.load_rows(
        Run.trial(spark, data_dir), staged, keep_coordinates=True
    )
    return add_old_ids(result.rows, result.report["last_stored_id"])


def load_geocoded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode staged rows with missing coordinates by address, then upsert all staged rows into the registry."""
    run = Run.trial(spark, data_dir)
    staged, replies = (
        read_input(spark, data_dir, name)
        for name in ("staged_loads", "geocode_replies")
    )
    result = loading.load_rows(
        run, address_lookups.geocode_staged(run, staged, replies).rows
    )
    return add_old_ids(result.rows, result.report["last_stored_id"])


def load_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the rows a load would insert or update and the coordinates it would clear."""
    return upsert.preview_load(
        read_input(spark, data_dir, "registry"),
        read_input(spark, data_dir, "staged_loads"),
    )


def preview_bucketed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows as ``load_change_report``, fetching only the staged CNPJs from a bucketed registry."""
    run = Run.trial(spark, data_dir)
    loading.prepare_registry(run, loading.Purpose.LOADS)
    return lookups.preview_load(run, read_input(spark, data_dir, "staged_loads")).rows


def match_cnpj_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each staged CNPJ in a bucketed registry, regardless of its input formatting."""
    run = Run.trial(spark, data_dir)
    loading.prepare_registry(run, loading.Purpose.LOADS)
    return lookups.match_list(run, read_input(spark, data_dir, "staged_loads")).rows


def prepare_registry_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the registry by CNPJ and store it in a layout optimized for searches."""
    return loading.prepare_registry(Run.trial(spark, data_dir)).rows


def export_registry_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the registry as sorted, compressed CSV and read it back."""
    return exporting.export_rows(
        Run.trial(spark), read_input(spark, data_dir, "registry")
    ).rows
