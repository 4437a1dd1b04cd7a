"""Extract downloaded archives into a landing table of records.

An archive is identified by its ``edition``: path, modification time and size or checksum. A corrected file is therefore
ingested again, and only the editions currently present are read. Each is decompressed once, into an uncommitted batch.
"""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.errors import InputError
from firmatlas.operators import deliveries, file_checks
from firmatlas.operators.joins import lookup
from firmatlas.operators.records import MonthlyFiles
from firmatlas.plans.runs import Outcome, Run
from firmatlas.sources.archives import kind_from_file_name, folder_name
from firmatlas.sources.folders import Location
from firmatlas.sources.intake import FILES_PER_BATCH, IngestionStore
from firmatlas.sources.plain_files import read_plain_files
from firmatlas.sources.versions import VersionStore
from firmatlas.sources.warehouse import Warehouse

_PARTITION_COLUMNS = ["folder", "kind"]


def landed(warehouse: Warehouse) -> IngestionStore:
    """Return the store of all landed records, partitioned by folder and kind, with its ledger of valid editions."""
    row_schema = f"lot string, {deliveries.LANDED_SCHEMA}"
    ledger_schema = "file_path string, edition string, lot string"
    return IngestionStore(
        warehouse.folder / "landed",
        ["file_path", "edition"],
        row_schema,
        ledger_schema,
        _PARTITION_COLUMNS,
    )


def _land_new_files(
    store: IngestionStore,
    archives: DataFrame,
    files: DataFrame,
    files_per_lot: int,
    check: Callable[[DataFrame], None] | None,
) -> DataFrame:
    """Ingest the listed files that are not in the ledger yet, and return the records of all readable listed files."""

    def build_ledger_entries(
        batch_files: DataFrame, written_records: DataFrame
    ) -> DataFrame:
        unreadable = written_records.where("src_line IS NULL").select("file_path")
        if check:
            check(unreadable)
        return batch_files.join(unreadable, "file_path", "left_anti").select(
            "file_path", "edition", "lot"
        )

    for batch_filter, batch_files in store.next_lots(files, files_per_lot):
        batch_id = F.lit(uuid.uuid4().hex)
        records = deliveries.unpack_records(
            archives.where(batch_filter).join(batch_files, "file_path", "left_semi")
        )
        store.add(
            records.withColumn("lot", batch_id),
            partial(build_ledger_entries, batch_files.withColumn("lot", batch_id)),
        )
    current_editions = store.ledger().join(files, store.key, "left_semi")
    return lookup(
        store.rows(), current_editions, ["file_path", "lot"], "left_semi"
    ).drop("lot")


def land_archives(
    run: Run, archives: DataFrame, files_per_lot: int = FILES_PER_BATCH
) -> Outcome:
    """Return the records of every readable archive of the four file kinds, extracting only those not yet landed.

    Unreadable archives are listed in the ``unreadable_archives`` table and retried on the next call.
    """
    store = landed(run.warehouse)
    files = deliveries.list_archives(archives)
    records = _land_new_files(store, archives, files, files_per_lot, check=None)
    unreadable = run.warehouse.table("unreadable_archives").publish(
        store.without_done(files), run.label("land")
    )
    return run.finish(
        "land archives",
        records,
        unreadable.rows,
        unreadable_archives=unreadable.counts["rows"],
    )


def land_delivery(
    run: Run, archives: DataFrame, month: str, files_per_lot: int = FILES_PER_BATCH
) -> MonthlyFiles:
    """Land one month's archives and return their records. Fail if a file kind is missing or an archive is unreadable."""
    delivery = archives.where(
        F.col("file_path").startswith(f"{month}/") & (folder_name() == month)
    )
    files = deliveries.list_archives(delivery)
    if missing_kinds := files.agg(deliveries.missing_kinds(F.lit(True))).first()[0]:
        raise InputError(f"delivery {month} has no file of kind {missing_kinds}")

    def fail_on_unreadable(unreadable: DataFrame) -> None:
        if first_path := unreadable.agg(F.min("file_path")).first()[0]:
            raise InputError(f"archive {first_path} is unreadable")

    records = _land_new_files(
        landed(run.warehouse), delivery, files, files_per_lot, fail_on_unreadable
    )
    return deliveries.split_landed_records(records.where(F.col("folder") == month))


def profile_plain_files(run: Run, files: DataFrame) -> Outcome:
    """Ingest already extracted files of any size and publish the ``field_profile`` of their records.

    ``files`` needs ``uri``, ``length`` and ``file_path`` columns; files whose name matches no kind are skipped. The
    records are written to a new version under ``unpacked``, partitioned by folder and kind like landed records, and
    returned as ``details``.
    """
    warehouse = run.warehouse
    label = run.label("unpacked")

    def write_records(folder: Location) -> None:
        metadata_columns = (
            "file_path",
            folder_name().alias("folder"),
            kind_from_file_name().alias("kind"),
        )
        records = read_plain_files(
            files.select("uri", "length", *metadata_columns).where("kind IS NOT NULL")
        )
        records.withColumn("is_short", deliveries.is_short_record()).write.parquet(
            folder.path, partitionBy=_PARTITION_COLUMNS
        )

    versions = VersionStore(warehouse.folder / "unpacked")
    version = versions.latest(label) or versions.add(label, write_records)
    # Partition values cannot be empty strings, so an empty folder name is read back as null.
    records = (
        warehouse.spark.read.schema(deliveries.LANDED_SCHEMA)
        .parquet(version.folder.path)
        .fillna({"folder": ""})
    )
    table = warehouse.table("field_profile")
    metrics = {"records": F.expr("sum(IF(field_no = 1, n_values, 0))")}
    profile = run.publish(
        table, "profile", lambda: file_checks.field_profile(records), metrics
    )
    return run.finish(
        "profile files", profile.rows, records, records=profile.counts["records"]
    )
