"""Jobs that publish saved search results as a table and write CSV exports.

Each export is written to a new version folder under the given path and supersedes the previous one only once complete.
"""

from pyspark.sql import DataFrame, SparkSession

from firmatlas.errors import WarehouseError
from firmatlas.operators.search import SavedSearches
from firmatlas.plans.runs import Outcome, Run
from firmatlas.sources import csv_files
from firmatlas.sources.folders import Location
from firmatlas.sources.versions import VersionStore


def get_latest_export(spark: SparkSession, path: str) -> Location:
    """Return the folder of the latest complete export under ``path``."""
    if version := VersionStore(Location(spark, str(path))).latest():
        return version.folder
    raise WarehouseError(f"there is no export in {path}")


def exports(run: Run, path: str | None, default_name: str) -> VersionStore:
    """Return the export version store at ``path``, defaulting to ``exports/<default_name>`` in the warehouse."""
    return VersionStore(
        Location(run.warehouse.spark, str(path))
        if path
        else run.warehouse.folder / "exports" / default_name
    )


def export_rows(
    run: Run, rows: DataFrame, path: str | None = None, compress: bool = True
) -> Outcome:
    """Export registry rows as CSV sorted by cnpj. The result's rows are read back from the files."""
    version = exports(run, path, "registry").add(
        run.label("export"),
        lambda folder: csv_files.write_registry_csv(rows, folder, compress),
    )
    return run.finish(
        "export rows",
        csv_files.read_registry_csv(version.folder),
        folder=version.folder.path,
    )


def export_searches(run: Run, searches: DataFrame, path: str | None = None) -> Outcome:
    """Export one spreadsheet file per saved search. The result's rows are read back from the files."""
    return export_results(
        run, SavedSearches(searches).results(run.warehouse.registry.read()), path
    )


def export_results(run: Run, results: DataFrame, path: str | None = None) -> Outcome:
    """Export precomputed search results in the same format as ``export_searches``."""
    version = exports(run, path, "searches").add(
        run.label("export"),
        lambda folder: csv_files.write_search_sheets(results, folder),
    )
    return run.finish(
        "export searches",
        csv_files.read_search_sheets(version.folder),
        folder=version.folder.path,
    )


def run_saved_searches(run: Run, searches: DataFrame) -> Outcome:
    """Publish the results of all saved searches, clustered by search, and list invalid searches with the reason."""
    warehouse = run.warehouse
    saved_searches = SavedSearches(searches)
    invalid = run.publish(
        warehouse.table("invalid_searches"), "search", lambda: saved_searches.invalid
    )
    results = run.publish(
        warehouse.table("search_results"),
        "search",
        lambda: saved_searches.results(warehouse.registry.read()).sortWithinPartitions(
            "search_id", "distancia_km", "id"
        ),
    )
    return run.finish(
        "answer searches",
        results.rows,
        invalid.rows,
        result_rows=results.counts["rows"],
        invalid_searches=invalid.counts["rows"],
    )
