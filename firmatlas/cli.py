"""Command-line interface. Each job prints its report as a single line of JSON."""

import argparse
import inspect
import json
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from firmatlas import queries
from firmatlas.errors import FirmatlasError
from firmatlas.functions.matching import ActivityMatch, Contact
from firmatlas.operators.queues import Sampling
from firmatlas.operators.records import MonthlyFiles
from firmatlas.operators.search import DEFAULT_LIMIT, radius_search
from firmatlas.operators.views import PAGE_SIZE, SORTABLE_TEXT_COLUMNS
from firmatlas.plans import (
    address_lookups,
    asking,
    building,
    caching,
    exporting,
    filling,
    geocoding,
    landing,
    loading,
    lookups,
    lots,
    monthly,
    repairing,
    requesting,
    searching,
    sql_access,
    upkeep,
)
from firmatlas.plans.runs import Outcome, Run, log
from firmatlas.session import build_session
from firmatlas.settings import (
    ACTIVE_STATUS,
    REGION_CENTRE,
    SECONDS_PER_CALL,
    TARGET_CITIES,
    TARGET_STATE,
    Level,
    Provider,
    Selection,
)
from firmatlas.sources.archives import read_archive_files
from firmatlas.sources.cache_files import list_cache_files
from firmatlas.sources.geocoder import Geocoder
from firmatlas.sources.inputs import input_location, read_input, stream_input
from firmatlas.sources.intake import FILES_PER_BATCH
from firmatlas.sources.schemas import FIELDS_BY_KIND
from firmatlas.sources.task_files import list_files_df
from firmatlas.sources.warehouse import Warehouse
from firmatlas.streaming import registry as registry_streams
from firmatlas.streaming import replies as reply_streams
from firmatlas.streaming.deliveries import watch_folder
from firmatlas.streaming.loading import load_and_geocode
from firmatlas.streaming.placing import OPEN_REQUESTS

API_KEY_ENV_VAR = "GEOCODER_API_KEY"

_OPTIONS = {
    "--month": {"help": "YYYY-MM; by default the newest"},
    "--cities": {
        "nargs": "+",
        "default": TARGET_CITIES,
        "type": str.upper,
        "metavar": "CITY",
    },
    "--state": {"default": TARGET_STATE, "type": str.upper},
    "--status": {"default": ACTIVE_STATUS, "help": "the registration status to keep"},
    "--files-per-lot": {
        "default": FILES_PER_BATCH,
        "type": int,
        "help": "files taken in between two safe points",
    },
    "--zip-folder": {
        "help": "read YYYY-MM/*.zip from this folder instead of the table zip_archives"
    },
    "--keep-coordinates": {
        "action": "store_true",
        "help": "keep stored points unless the new row brings one",
    },
    "--geocode": {
        "action": "store_true",
        "help": "look addresses up in the cache before loading",
    },
    "--csv": {"help": "the folder to export to"},
    "--plain": {"action": "store_true", "help": "do not compress"},
    "--stages": {
        "nargs": "*",
        "type": Level,
        "choices": filling.CASCADE,
        "help": "the fills to run",
    },
    "--provider": {
        "default": Provider.NOMINATIM,
        "type": Provider,
        "choices": list(Provider),
    },
    "--sampling": {
        "type": Sampling,
        "choices": list(Sampling),
        "help": "which pending rows to try first",
    },
    "--limit": {
        "type": int,
        "help": "the most rows, postal codes or calls to try; 0 for all",
    },
    "--max-lots": {
        "type": int,
        "help": "the most lots to run; by default there is no such limit",
    },
    "--lot-size": {"default": lots.LOT_SIZE, "type": int},
    "--no-spread": {
        "action": "store_true",
        "help": "do not fill by postal code and district after each lot",
    },
    "--first-record-wins": {
        "action": "store_true",
        "help": "of repeated records keep the first, not the last file's",
    },
    "--city": {
        "required": True,
        "help": "as it would be typed; case and accents do not matter",
    },
    "--within": {
        "default": searching.FORM_RADIUS_KM,
        "type": float,
        "help": "kilometres around the city's centre",
    },
    "--rows": {
        "default": searching.FORM_LIMIT,
        "type": int,
        "help": "the most rows to find",
    },
    "--url": {
        "required": True,
        "help": f"the service's search address; a key is read from ${API_KEY_ENV_VAR}",
    },
    "--pause": {
        "default": SECONDS_PER_CALL,
        "type": float,
        "help": "seconds between calls",
    },
    "--retry": {"action": "store_true", "help": "ask again for what only ever failed"},
    "--centre": {
        "default": REGION_CENTRE,
        "nargs": 2,
        "type": float,
        "metavar": ("LATITUDE", "LONGITUDE"),
    },
    "--km": {"required": True, "type": float, "help": "the radius"},
    "--activity": {
        "help": "the start of an activity code, or words of its description"
    },
    "--match": {
        "default": ActivityMatch.ANY,
        "type": ActivityMatch,
        "choices": list(ActivityMatch),
    },
    "--nearest": {
        "default": DEFAULT_LIMIT,
        "type": int,
        "help": "how many rows to keep",
    },
    "--for": {
        "dest": "purpose",
        "type": loading.Purpose,
        "choices": list(loading.Purpose),
        "help": "the layout's aim",
    },
    "--folder": {
        "required": True,
        "help": "the folder that holds the deliveries, each in a folder named YYYY-MM",
    },
    "--kind": {"choices": list(FIELDS_BY_KIND), "help": "take only files of this kind"},
    "--files": {
        "help": "a JSON cache file or a folder of them, instead of the table cache_files"
    },
    "--json": {"help": "the folder to export the cache file to"},
    "--for-stream": {
        "action": "store_true",
        "help": "send what a geocoding stream waits for",
    },
    "--list": {
        "required": True,
        "help": "a Parquet table, or a .txt file with one cnpj on each line",
    },
    "--column": {"default": "cnpj", "help": "the table's column that holds the cnpj"},
    "--statement": {
        "required": True,
        "help": "such as: SELECT * FROM radius_search(-23.42, -51.93, 2)",
    },
    "--contact": {"default": Contact.ANY, "type": Contact, "choices": list(Contact)},
    "--text": {"default": "", "help": "show only rows that mention this"},
    "--sort": {
        "default": "distancia_km",
        "choices": [*SORTABLE_TEXT_COLUMNS, "distancia_km"],
    },
    "--descending": {"action": "store_true"},
    "--page": {"default": 1, "type": int, "help": f"which {PAGE_SIZE} rows to show"},
    "--every": {
        "help": "keep running and look for new files at this interval, such as '5 minutes'"
    },
}
_FILTER_OPTIONS = ("--month", "--cities", "--state", "--status")
_DISPLAY_OPTIONS = ("--contact", "--text", "--sort", "--descending", "--page")


def job(*options: str) -> Callable:
    """Register a ``Jobs`` method as a CLI subcommand with the given options."""

    def decorator(method: Callable) -> Callable:
        method.options = options
        return method

    return decorator


class Jobs:
    """CLI jobs bound to an input directory and a warehouse."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.args = spark, args
        self.warehouse = Warehouse(spark, args.warehouse, args.input)
        self.run = Run(self.warehouse, args.run)

    @job("--for")
    def prepare(self) -> Outcome:
        """Create, migrate or clean up the registry, and optimize its layout for searches or loads."""
        return loading.prepare_registry(self.run, self.args.purpose)

    @job(*_FILTER_OPTIONS)
    def sync(self) -> Outcome:
        """Apply a month's changes, preserving coordinates for unchanged addresses and retiring closed establishments."""
        return upkeep.sync_month(
            self.run, self._files(), self.args.month, self._selection()
        )

    @job()
    def repair_keys(self) -> Outcome:
        """Repair masked, unpadded and missing CNPJs, and merge the resulting duplicates."""
        return upkeep.repair_keys(
            self.run, self._input("establishments"), self._input("companies")
        )

    @job("--folder")
    def profile_files(self) -> Outcome:
        """Ingest uncompressed files of any size and profile their fields into the field_profile table."""
        return landing.profile_plain_files(
            self.run, list_files_df(self.spark, self.args.folder)
        )

    @job(
        *_FILTER_OPTIONS,
        "--zip-folder",
        "--first-record-wins",
        "--keep-coordinates",
        "--geocode",
        "--csv",
    )
    def load_delivery(self) -> Outcome:
        """Extract a month's archives, build its rows and upsert them into the registry."""
        args = self.args
        archives_df = (
            read_archive_files(self.spark, args.zip_folder)
            if args.zip_folder
            else self._input("zip_archives")
        )
        options = args.keep_coordinates, args.geocode, args.csv, args.first_record_wins
        return monthly.load_delivery(
            self.run,
            archives_df,
            args.month,
            self._selection(),
            *options,
            self._replies(),
        )

    @job(*_FILTER_OPTIONS, "--provider")
    def refresh(self) -> Outcome:
        """Build a month from the record tables, load it and geocode rows without coordinates."""
        centres_df = self._input("city_centres")
        args = self.args
        return monthly.refresh(
            self.run,
            self._files(),
            centres_df,
            self._replies(),
            args.month,
            self._selection(),
            args.provider,
        )

    @job(*_FILTER_OPTIONS)
    def build(self) -> Outcome:
        """Build a month's rows from all its files at once, keeping the first of any duplicate records."""
        return building.build_local(
            self.run, self._files(), self.args.month, self._selection()
        )

    @job(*_FILTER_OPTIONS, "--files-per-lot")
    def build_by_file(self) -> Outcome:
        """Build a month's rows from the files received so far; for duplicates, the last file takes precedence."""
        args = self.args
        return building.build_by_file(
            self.run, self._files(), args.month, self._selection(), args.files_per_lot
        )

    @job("--month")
    def build_national(self) -> Outcome:
        """Build a month's active establishments for the whole country."""
        return building.build_national(self.run, self._files(), self.args.month)

    @job("--keep-coordinates", "--geocode")
    def load_staged(self) -> Outcome:
        """Upsert the staged rows into the registry."""
        staged_df = self._input("staged_loads")
        if self.args.geocode:
            staged_df = address_lookups.geocode_staged(
                self.run, staged_df, self._replies()
            ).rows
        return loading.load_rows(self.run, staged_df, self.args.keep_coordinates)

    @job("--cities", "--stages")
    def fill(self) -> Outcome:
        """Backfill coordinates for pending rows by address, postal code, district or city."""
        stages = self._stages(filling.CASCADE)
        centres_df = self._input("city_centres") if Level.CITY in stages else None
        return filling.fill_points(self.run, centres_df, self.args.cities, stages)

    @job("--cities", "--provider", "--limit", "--stages")
    def geocode_postcodes(self) -> Outcome:
        """Geocode with one request per postal code, the cheapest way to cover every row."""
        args = self.args
        centres_df = self._input("city_centres")
        initial_fills = self._stages(geocoding.INITIAL_FILLS)
        return geocoding.geocode_postcodes(
            self.run,
            centres_df,
            self._replies(),
            args.cities,
            args.provider,
            args.limit,
            initial_fills,
        )

    @job("--cities", "--provider", "--sampling", "--limit", "--stages")
    def geocode_rows(self) -> Outcome:
        """Geocode each row, falling back from the most to the least specific request."""
        args = self.args
        initial_fills = self._stages(geocoding.INITIAL_FILLS)
        sampling = args.sampling or Sampling.SEQUENTIAL
        centres_df = (
            self._input("city_centres") if Level.CITY in initial_fills else None
        )
        return geocoding.geocode_rows(
            self.run,
            self._replies(),
            args.cities,
            args.provider,
            sampling,
            args.limit,
            initial_fills,
            centres_df,
        )

    @job(
        "--cities",
        "--provider",
        "--sampling",
        "--limit",
        "--max-lots",
        "--lot-size",
        "--no-spread",
        "--stages",
    )
    def geocode_lots(self) -> Outcome:
        """Geocode rows in batches, propagating coordinates by postal code and district after each batch."""
        args = self.args
        initial_fills = self._stages(geocoding.INITIAL_FILLS)
        sampling = args.sampling or Sampling.POPULAR_POSTCODE
        batch_limits = (
            lots.ROW_BUDGET if args.limit is None else args.limit,
            args.max_lots,
            args.lot_size,
        )
        centres_df = (
            self._input("city_centres") if Level.CITY in initial_fills else None
        )
        caching.refresh_cache(self.run, self._replies())
        return lots.geocode_in_batches(
            self.run,
            args.cities,
            args.provider,
            sampling,
            *batch_limits,
            not args.no_spread,
            initial_fills,
            centres_df,
        )

    @job("--cities")
    def upgrade_points(self) -> Outcome:
        """Replace postal code, district and city-level coordinates with precise ones where possible."""
        return repairing.upgrade_points(self.run, self._replies(), self.args.cities)

    @job("--cities")
    def repair_points(self) -> Outcome:
        """Fix swapped coordinates, clear unreliable ones and backfill the missing values."""
        return repairing.repair_points(
            self.run, self._input("city_centres"), self.args.cities
        )

    @job("--cities", "--limit")
    def geocode_addresses(self) -> Outcome:
        """Geocode pending rows by their full address."""
        return address_lookups.geocode_by_address(
            self.run, self._replies(), self.args.cities, self.args.limit
        )

    @job("--url", "--provider", "--pause", "--limit", "--retry", "--for-stream")
    def ask(self) -> Outcome:
        """Send pending requests to a geocoding service, record the responses and add them to the cache."""
        args = self.args
        geocoder = Geocoder(
            args.url, args.provider, args.pause, api_key=os.environ.get(API_KEY_ENV_VAR)
        )
        if args.retry:
            requesting.plan_retries(self.run, self._replies())
        requests_df = self.warehouse.table(
            OPEN_REQUESTS if args.for_stream else requesting.REQUEST_TABLE
        ).read()
        result = asking.send_requests(
            self.run, requests_df, geocoder, args.limit, again=args.retry
        )
        caching.refresh_cache(Run(self.warehouse), result.rows, retry_errors=args.retry)
        return result

    @job("--files")
    def import_cache(self) -> Outcome:
        """Import per-machine JSON cache files into the cache."""
        return caching.import_cache_files(self.run, self._cache_files())

    @job("--files", "--json")
    def exchange_cache(self) -> Outcome:
        """Import per-machine JSON cache files, then export the merged cache as a single file in the same format."""
        return caching.sync_cache_files(self.run, self._cache_files(), self.args.json)

    @job()
    def search(self) -> Outcome:
        """Run all saved searches and write the results to the search_results table."""
        return exporting.run_saved_searches(self.run, self._input("saved_searches"))

    @job()
    def find_centres(self) -> Outcome:
        """Resolve the city entered in each saved search to its centre and write the centred_searches table."""
        searches_df = self._input("saved_searches")
        centres_df = self._input("city_centres")
        return searching.resolve_centres(
            self.run, searches_df, centres_df, self._replies()
        )

    @job(
        "--city",
        "--state",
        "--within",
        "--rows",
        "--activity",
        *_DISPLAY_OPTIONS,
        "--csv",
    )
    def find(self) -> Outcome:
        """Search around a city's centre, show one page of results and optionally export all of them."""
        args = self.args
        search_params = args.city, args.state, args.within, args.rows, args.activity
        result = searching.search_city(
            self.run, self._input("city_centres"), *search_params, self._replies()
        )
        view = searching.ViewSettings(
            args.contact, args.text, args.sort, args.descending, args.page
        )
        view.of(result.rows).orderBy("row_pos").show(PAGE_SIZE, truncate=40)
        if args.csv:
            result.report.update(
                exporting.export_results(
                    self.run, searching.to_saved_search_results(result.rows), args.csv
                ).report
            )
        return result

    @job("--statement", "--rows")
    def sql(self) -> None:
        """Run SQL against the registry view and the radius_search and establishment table functions; show the result."""
        sql_access.run_sql(self.warehouse, self.args.statement).show(
            self.args.rows, truncate=40
        )

    @job("--centre", "--km", "--activity", "--match", "--nearest", "--csv")
    def nearby(self) -> Outcome | None:
        """Show or export the stored establishments nearest to a point."""
        args = self.args
        registry_df = self.warehouse.registry.read()
        nearest_df = radius_search(
            registry_df, *args.centre, args.km, args.nearest, args.activity, args.match
        )
        if args.csv:
            return exporting.export_rows(self.run, nearest_df, args.csv, compress=False)
        return nearest_df.show(args.nearest, truncate=40)

    @job("--km", "--nearest", "--activity")
    def closest(self) -> Outcome:
        """Store the establishments nearest to each city's centre; --details shows cities with no matches."""
        args = self.args
        centres_df = self._input("city_centres")
        return searching.find_closest(
            self.run, centres_df, args.nearest, args.km, args.activity
        )

    @job("--list", "--column")
    def match_list(self) -> Outcome:
        """Look up a list of CNPJs in the registry and store the results; --details shows unmatched entries."""
        path = self.args.list
        column = self.args.column
        reader = self.spark.read
        cnpj_df = (
            reader.text(path).toDF(column)
            if path.endswith(".txt")
            else reader.parquet(path)
        )
        return lookups.match_list(self.run, cnpj_df, column)

    @job()
    def preview_load(self) -> Outcome:
        """Report what loading the staged rows would change; --details shows rows that would lose their coordinates."""
        return lookups.preview_load(self.run, self._input("staged_loads"))

    @job("--csv", "--plain")
    def export(self) -> Outcome:
        """Export the registry as CSV sorted by CNPJ."""
        return exporting.export_rows(
            self.run, self.warehouse.registry.read(), self.args.csv, not self.args.plain
        )

    @job("--csv")
    def export_searches(self) -> Outcome:
        """Export each saved search's results as a spreadsheet file."""
        return exporting.export_searches(
            self.run, self._input("saved_searches"), self.args.csv
        )

    @job("--every")
    def stream_staged(self) -> None:
        """Upsert staged rows into the registry as they arrive."""
        self._follow(registry_streams.upsert_registry, "staged_loads")

    @job("--every")
    def stream_records(self) -> None:
        """Maintain each establishment's latest state as monthly records arrive."""
        self._follow(registry_streams.follow_monthly_files, "establishments")

    @job("--every")
    def stream_alerts(self) -> None:
        """Emit alerts for new establishments that match saved searches as staged rows arrive."""
        self._follow(
            registry_streams.alert_searches,
            "staged_loads",
            self._input("saved_searches"),
        )

    @job("--cities", "--provider", "--every")
    def stream_replies(self) -> None:
        """Assign coordinates to pending rows as geocoder responses arrive."""
        self._follow(
            reply_streams.apply_replies,
            "geocode_replies",
            self.args.cities,
            self.args.provider,
        )

    @job("--every")
    def stream_health(self) -> None:
        """Count hits, misses and errors per hour as geocoder responses arrive."""
        self._follow(reply_streams.watch_geocoder, "geocode_replies")

    @job("--cities", "--provider", "--every")
    def stream_both(self) -> None:
        """Upsert staged rows and assign coordinates from geocoder responses, streaming both inputs."""
        responses_df = stream_input(self.spark, self.args.input, "geocode_replies")
        self._follow(
            load_and_geocode,
            "staged_loads",
            responses_df,
            self.args.cities,
            self.args.provider,
        )

    @job("--folder", "--month", "--kind", "--every")
    def stream_deliveries(self) -> None:
        """Ingest archives as they arrive in a directory and keep the deliveries table up to date."""
        args = self.args
        watch_folder(
            self.warehouse, args.folder, args.month, args.kind, args.every
        ).awaitTermination()

    def _cache_files(self) -> DataFrame:
        return (
            list_cache_files(self.spark, self.args.files)
            if self.args.files
            else self._input("cache_files")
        )

    def _input(self, name: str) -> DataFrame:
        return read_input(self.spark, self.args.input, name)

    def _files(self) -> MonthlyFiles:
        return building.read_monthly_files(self.spark, self.args.input)

    def _selection(self) -> Selection:
        return Selection(self.args.state, tuple(self.args.cities), self.args.status)

    def _stages(self, default: Sequence[Level]) -> Sequence[Level]:
        return default if self.args.stages is None else self.args.stages

    def _replies(self) -> DataFrame:
        """Return the geocoder responses stored in the warehouse, unioned with any in the input directory."""
        stored_df = requesting.get_replies_table(self.warehouse).read()
        input_exists = input_location(
            self.spark, self.args.input, "geocode_replies"
        ).exists()
        return (
            stored_df.unionByName(self._input("geocode_replies"))
            if input_exists
            else stored_df
        )

    def _follow(self, start_query: Callable, source: str, *query_args) -> None:
        stream_df = stream_input(self.spark, self.args.input, source)
        start_query(
            self.warehouse, stream_df, *query_args, every=self.args.every
        ).awaitTermination()


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in ``firmatlas.queries`` that take ``spark`` and ``data_dir``, keyed by name."""
    modules = (
        import_module(f"{queries.__name__}.{module.name}")
        for module in pkgutil.iter_modules(queries.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="firmatlas", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, description: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument(
            "--input", required=True, help="the folder of input tables"
        )
        return subparser

    query_parser = add_command(
        "query", "Show or save the result of a ready-made query."
    )
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--output", help="write the result as Parquet to this new folder"
    )
    for name, method in vars(Jobs).items():
        if hasattr(method, "options"):
            job_parser = add_command(name.replace("_", "-"), method.__doc__)
            job_parser.add_argument(
                "--warehouse", required=True, help="the folder of stored tables"
            )
            job_parser.add_argument(
                "--run", help="a name for this run; use it again to go on after a stop"
            )
            job_parser.add_argument(
                "--details",
                action="store_true",
                help="also show the first rows of the job's details",
            )
            for option in method.options:
                job_parser.add_argument(option, **_OPTIONS[option])
            job_parser.set_defaults(method=method)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session()
    try:
        if args.command != "query":
            jobs = Jobs(spark, args)
            log.info("starting %s as run %s", args.command, jobs.run.name)
            result = args.method(jobs)
            if args.details and result and result.details is not None:
                result.details.show(truncate=40)
            print(
                json.dumps({"run": jobs.run.name, **(result.report if result else {})})
            )
        elif args.output:
            discover_queries()[args.name](spark, args.input).write.parquet(args.output)
        else:
            discover_queries()[args.name](spark, args.input).show(truncate=40)
    except FirmatlasError as error:
        log.error("%s", error)
        return 1
    return 0
