"""Scheduled monthly pipelines that update the registry from delivered files."""

from pyspark.sql import DataFrame

from firmatlas.errors import InputError
from firmatlas.operators.deliveries import get_latest_delivery
from firmatlas.operators.records import MonthlyFiles
from firmatlas.operators.upsert import to_staged_rows, parse_coordinates
from firmatlas.plans.address_lookups import geocode_staged
from firmatlas.plans.building import (
    build_by_file,
    build_local,
    load_built_rows,
    resolve_run_month,
)
from firmatlas.plans.exporting import export_rows
from firmatlas.plans.geocoding import geocode_rows
from firmatlas.plans.landing import land_delivery
from firmatlas.plans.loading import load_rows
from firmatlas.plans.runs import Outcome, Run
from firmatlas.settings import REGIONAL_FILTER, Provider, Selection


def load_delivery(
    run: Run,
    archives: DataFrame,
    month: str | None = None,
    build_filter: Selection = REGIONAL_FILTER,
    keep_coordinates: bool = False,
    geocode: bool = False,
    csv_path: str | None = None,
    first_record_wins: bool = False,
    replies: DataFrame | None = None,
) -> Outcome:
    """Land a delivery (the latest by default), build its rows and upsert them into the registry.

    For duplicate records the last file takes precedence, unless ``first_record_wins`` is set. Built rows have no
    coordinates unless ``geocode`` is set, which looks up their addresses in the cache and ``replies``. With ``csv_path``
    they are also exported. ``details`` holds the built rows, with an ``outcome`` column if they were geocoded.
    """
    built_rows = load_built_rows(run, month)
    if built_rows is None:
        delivery_month = (
            resolve_run_month(run, month) or month or get_latest_delivery(archives)
        )
        if delivery_month is None:
            raise InputError("no folder is named like a month")
        build_fn = build_local if first_record_wins else build_by_file
        built_rows = build_fn(
            run,
            land_delivery(run, archives, delivery_month),
            delivery_month,
            build_filter,
        ).rows
    staged = to_staged_rows(built_rows)
    geocode_result = (
        geocode_staged(run, staged, replies)
        if geocode
        else Outcome(parse_coordinates(staged), {})
    )
    load_result = load_rows(run, geocode_result.rows, keep_coordinates)
    export_report = (
        run.remember(
            "export", lambda: export_rows(run, geocode_result.rows, csv_path).report
        )
        if csv_path
        else {}
    )
    return run.finish(
        "load delivery",
        load_result.rows,
        geocode_result.rows,
        **geocode_result.report,
        **load_result.report,
        **export_report
    )


def refresh(
    run: Run,
    files: MonthlyFiles,
    centres: DataFrame,
    replies: DataFrame | None = None,
    month: str | None = None,
    build_filter: Selection = REGIONAL_FILTER,
    provider: Provider = Provider.NOMINATIM,
) -> Outcome:
    """Build a month's rows, upsert them into the registry and geocode pending rows, falling back to the city centre.

    The registry is published after loading and again after geocoding. ``details`` holds the built rows.
    """
    if build_filter.cities is None:
        raise ValueError("geocoding needs a list of cities")
    built_rows = load_built_rows(run, month)
    if built_rows is None:
        built_rows = build_by_file(run, files, month, build_filter).rows
    load_result = load_rows(run, to_staged_rows(built_rows))
    geocode_result = geocode_rows(
        run, replies, build_filter.cities, provider, centres=centres
    )
    return run.finish(
        "monthly refresh",
        geocode_result.rows,
        built_rows,
        **load_result.report,
        **geocode_result.report
    )
