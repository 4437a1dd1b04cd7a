"""Inspect and unpack deliveries: folders named YYYY-MM that hold one month's archives."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmatlas.operators.joins import lookup
from firmatlas.operators.records import MonthlyFiles
from firmatlas.sources.archives import (
    edition,
    archive_kind,
    file_name,
    folder_name,
    probe_archives,
    unpack_archives,
)
from firmatlas.sources.schemas import FIELDS_BY_KIND
from firmatlas.sources.scratch import pin

LANDED_SCHEMA = "file_path string, src_line bigint, fields array<string>, is_short boolean, folder string, kind string"


def delivery() -> Column:
    """Return the file's folder name if it matches YYYY-MM, otherwise null."""
    folder = folder_name()
    return F.when(folder.rlike(r"\A[0-9]{4}-[0-9]{2}\z"), folder)


def get_latest_delivery(archives: DataFrame) -> str | None:
    """Return the name of the latest YYYY-MM folder, or None if there is none."""
    return archives.agg(F.max(delivery())).first()[0]


def inspect_archives(archives: DataFrame) -> DataFrame:
    """Return each file's folder, kind and whether it is readable. The result is checkpointed, as unpacking is slow."""
    probed = probe_archives(archives)
    return pin(
        probed.select(
            "file_path",
            folder_name().alias("folder"),
            archive_kind().alias("kind"),
            "readable",
        )
    )


def list_archives(archives: DataFrame) -> DataFrame:
    """List the files of the four known kinds with their ``edition``, without unpacking them."""
    files = archives.select(
        "file_path", edition(archives).alias("edition"), archive_kind().alias("kind")
    )
    return pin(files.where("kind IS NOT NULL"))


def missing_kinds(is_usable: Column) -> Column:
    """Return an aggregate expression for the comma-separated kinds that have no usable file."""
    missing = [
        F.when(F.count_if(is_usable & (F.col("kind") == kind)) == 0, kind)
        for kind in FIELDS_BY_KIND
    ]
    return F.concat_ws(",", *missing)


def build_delivery_report(archives: DataFrame) -> DataFrame:
    """Report each inspected file with its folder's missing kinds and whether that folder is the latest delivery."""
    files = inspect_archives(archives)
    folders = files.groupBy("folder").agg(
        missing_kinds(F.col("readable")).alias("missing_kinds")
    )
    is_latest = F.col("folder").eqNullSafe(get_latest_delivery(files))
    return lookup(files, folders, "folder").select(
        *files.columns, is_latest.alias("is_latest"), "missing_kinds"
    )


def unpack_records(archives: DataFrame) -> DataFrame:
    """Unpack archives of the four known kinds into records with ``folder``, ``kind`` and an ``is_short`` flag."""
    records = unpack_archives(archives).withColumns(
        {"folder": folder_name(), "kind": archive_kind()}
    )
    return records.withColumn("is_short", is_short_record())


def is_short_record() -> Column:
    """Return whether the record has fewer ``fields`` than expected for its ``kind``."""
    field_counts = F.create_map(
        *(
            F.lit(item)
            for kind, fields in FIELDS_BY_KIND.items()
            for item in (kind, len(fields))
        )
    )
    return F.array_size("fields") < field_counts[F.col("kind")]


def filter_delivery_files(
    archives: DataFrame, month: str | None = None, kind: str | None = None
) -> DataFrame:
    """Return the files in delivery folders, optionally filtered by month and kind."""
    delivery_files = archives.where(
        delivery() == month if month else delivery().isNotNull()
    )
    return delivery_files.where(archive_kind() == kind) if kind else delivery_files


def compute_readiness(files: DataFrame) -> DataFrame:
    """Aggregate per-file counts by folder and kind, with zeros for the kinds missing from a folder.

    A folder ``is_ready`` if it has a file of every kind and all are readable. The latest ready folder ``is_current``.
    """
    counts = files.groupBy("folder", "kind").agg(
        F.count("*").alias("n_files"),
        F.count_if(~F.col("readable")).alias("n_unreadable"),
        *(F.sum(name).alias(name) for name in ("n_records", "n_short")),
    )
    expected = (
        files.select("folder")
        .distinct()
        .withColumn("kind", F.explode(F.lit(list(FIELDS_BY_KIND))))
    )
    is_ready = F.expr("bool_and(n_files > 0 AND n_unreadable = 0)").over(
        Window.partitionBy("folder")
    )
    readiness = pin(
        expected.join(counts, ["folder", "kind"], "left")
        .fillna(0)
        .withColumn("is_ready", is_ready)
    )
    current_folder = readiness.where("is_ready").agg(F.max("folder")).first()[0]
    return readiness.withColumn(
        "is_current", F.col("folder").eqNullSafe(current_folder)
    )


def split_landed_records(landed: DataFrame) -> MonthlyFiles:
    """Split landed records into the four tables, naming fields by position and using the folder as the snapshot."""

    def extract_table(kind: str, fields: tuple[str, ...]) -> DataFrame:
        field_exprs = [
            f"get(fields, {position}) AS {name}" for position, name in enumerate(fields)
        ]
        records = landed.where(F.col("kind") == kind).withColumn(
            "src_file", file_name()
        )
        return records.selectExpr(
            *field_exprs,
            "folder AS snapshot",
            "src_file",
            "src_line",
            "size(fields) AS n_fields",
        )

    return MonthlyFiles(
        *(extract_table(kind, fields) for kind, fields in FIELDS_BY_KIND.items())
    )
