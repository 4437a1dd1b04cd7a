"""Build clean registry rows from one month's records."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.errors import InputError
from firmatlas.operators import build, file_checks, history
from firmatlas.operators.records import (
    MonthlyFiles,
    is_short,
    build_municipality_lookup,
    get_latest_month,
    of_month,
)
from firmatlas.plans.runs import Outcome, Run
from firmatlas.settings import (
    NATIONAL_FILTER,
    REGIONAL_FILTER,
    TARGET_CITIES,
    Selection,
)
from firmatlas.sources.inputs import read_input
from firmatlas.sources.intake import FILES_PER_BATCH, IngestionStore
from firmatlas.sources.schemas import TEXT_COLUMNS

BUILT_TABLE = "built_rows"


def read_monthly_files(spark: SparkSession, data_dir: str) -> MonthlyFiles:
    """Read the four record tables from an input directory."""
    return MonthlyFiles(
        *(read_input(spark, data_dir, name) for name in MonthlyFiles._fields)
    )


def _require_non_empty(
    month: str | None, required_tables: dict[str, DataFrame]
) -> None:
    """Raise ``InputError`` if any required table is empty. All tables are checked in a single Spark job."""
    samples = (df.select(F.lit(name)).limit(1) for name, df in required_tables.items())
    non_empty = {name for (name,) in reduce(DataFrame.union, samples).collect()}
    if missing := [name for name in required_tables if name not in non_empty]:
        raise InputError(
            f"month {month} has no {' and no '.join(missing)}"
            if month
            else "there are no records"
        )


def _get_target_city_checks(
    municipalities: DataFrame, cities: Sequence[str] | None
) -> dict[str, DataFrame]:
    return (
        {}
        if cities is None
        else {
            "target city": build_municipality_lookup(municipalities, cities).where(
                "is_target"
            )
        }
    )


def validate_municipalities(
    municipalities: DataFrame, cities: Sequence[str] = TARGET_CITIES
) -> DataFrame:
    """Return the municipality lookup for all months. Raise if the latest month contains none of the target cities."""
    month = get_latest_month(municipalities)
    _require_non_empty(
        month, _get_target_city_checks(of_month(municipalities, month), cities)
    )
    return build_municipality_lookup(municipalities, cities)


def resolve_run_month(run: Run, requested_month: str | None) -> str | None:
    """Return the month saved by an earlier attempt of the run, if any. Raise if a different month is requested."""
    saved_month = run.recall("month")
    if saved_month and requested_month not in (None, saved_month):
        raise InputError(
            f"run {run.name} was started for month {saved_month}, not {requested_month}"
        )
    return saved_month


def load_built_rows(run: Run, month: str | None) -> DataFrame | None:
    """Return the built rows published by an earlier attempt of the run, or None if there is no completed build."""
    previous_write = resolve_run_month(run, month) and run.warehouse.table(
        BUILT_TABLE
    ).find(run.label("build"))
    return previous_write.rows if previous_write else None


def _validate_month(
    run: Run, files: MonthlyFiles, month: str | None, selection: Selection
) -> tuple[str, MonthlyFiles]:
    """Return the month to build (the latest by default) and its records, after checking that the required data exists."""

    def select_month() -> str:
        build_month = month or get_latest_month(files.establishments)
        records = files.of_month(build_month)
        _require_non_empty(
            build_month,
            records._asdict()
            | _get_target_city_checks(records.municipalities, selection.cities),
        )
        return build_month

    build_month = resolve_run_month(run, month) or run.remember("month", select_month)
    return build_month, files.of_month(build_month)


def build_local(
    run: Run,
    files: MonthlyFiles,
    month: str | None = None,
    selection: Selection = REGIONAL_FILTER,
) -> Outcome:
    """Build the selected establishments from all of a month's files at once, keeping the first of duplicate records."""
    month, records = _validate_month(run, files, month, selection)
    selected = build.select_sites(
        records.establishments, records.municipalities, selection
    )
    sites = run.save("sites", lambda: build.first_record_wins(selected)).rows
    built = run.publish(
        run.warehouse.table(BUILT_TABLE),
        "build",
        lambda: build.enrich_sites(sites, records, sites),
    )
    return run.finish("build", built.rows, month=month, rows_kept=built.counts["rows"])


def build_by_file(
    run: Run,
    files: MonthlyFiles,
    month: str | None = None,
    selection: Selection = REGIONAL_FILTER,
    files_per_lot: int = FILES_PER_BATCH,
) -> Outcome:
    """Build the selected establishments incrementally as files arrive, keeping the last file's record for duplicates.

    Each call ingests the files that this run has not processed yet and publishes the rows of all files so far. The
    ``rows_kept_per_file`` table, also returned as the job's details, counts each file's rows before deduplication
    across files.
    """
    month, records = _validate_month(run, files, month, selection)

    def select_sites(establishments: DataFrame) -> DataFrame:
        return build.select_sites(establishments, records.municipalities, selection)

    store = IngestionStore(
        run.folder / "files", ["src_file"], build.SITE_SCHEMA, "src_file string"
    )
    for _, establishments in store.next_lots(records.establishments, files_per_lot):
        store.add(
            select_sites(establishments),
            lambda _, batch=establishments: batch.select("src_file").distinct(),
        )

    sites = store.rows()
    enriched = build.enrich_sites(build.deduplicate_sites(sites), records, sites)
    built = run.warehouse.table(BUILT_TABLE).publish(enriched, run.label("build"))
    row_counts = sites.groupBy("src_file").agg(
        F.count_distinct("cnpj").alias("rows_kept")
    )
    file_stats = store.ledger().join(row_counts, "src_file", "left").fillna(0)
    published_stats = run.warehouse.table("rows_kept_per_file").publish(
        file_stats, run.label("build")
    )
    return run.finish(
        "build by file",
        built.rows,
        published_stats.rows,
        month=month,
        rows_kept=built.counts["rows"],
    )


def build_national(run: Run, files: MonthlyFiles, month: str | None = None) -> Outcome:
    """Build all active establishments nationwide and publish them to the ``national/<month>`` table."""
    month, records = _validate_month(run, files, month, NATIONAL_FILTER)
    sites = build.first_record_wins(
        build.select_sites(
            records.establishments, records.municipalities, NATIONAL_FILTER
        )
    )
    enriched = build.empty_as_null(build.enrich_sites(sites, records)).select(
        *TEXT_COLUMNS
    )
    built = run.publish(
        run.warehouse.table(f"national/{month}"), "build", lambda: enriched
    )
    return run.finish(
        "national build", built.rows, month=month, rows_kept=built.counts["rows"]
    )


def validate_files(run: Run, files: MonthlyFiles) -> Outcome:
    """Report a funnel of all establishment records, and write short records to ``quarantine`` with their file and line."""
    quarantined = run.publish(
        run.warehouse.table("quarantine"),
        "validate",
        lambda: files.establishments.where(is_short()),
    )
    funnel = file_checks.build_funnel(files.establishments, files.municipalities)
    return run.finish(
        "validate files",
        funnel,
        quarantined.rows,
        short_records=quarantined.counts["rows"],
    )


def record_history(run: Run, establishments: DataFrame) -> Outcome:
    """Publish one row per period in which an establishment's state was unchanged to ``establishment_history``."""
    table = run.warehouse.table("establishment_history")
    periods = run.publish(
        table, "history", lambda: history.build_state_periods(establishments)
    )
    return run.finish("record history", periods.rows, periods=periods.counts["rows"])
