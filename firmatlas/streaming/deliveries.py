"""Ingest monthly archives as they arrive and track which deliveries are ready to load."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firmatlas.operators import deliveries
from firmatlas.operators.joins import lookup
from firmatlas.operators.ranking import keep_last
from firmatlas.plans.landing import landed
from firmatlas.sources import delivery_source
from firmatlas.sources.archives import parse_records
from firmatlas.sources.folders import Location
from firmatlas.sources.schemas import string_schema
from firmatlas.sources.scratch import pin
from firmatlas.sources.tables import Table
from firmatlas.sources.warehouse import Warehouse
from firmatlas.streaming.batches import upsert_batch_once, start_stream

_JOB_NAME = "delivery-intake"
_FILE_KEY_COLUMNS = ("folder", "kind", "file_path", "edition")


def delivered_files(warehouse: Warehouse) -> Table:
    """Return the table of each archive's latest version, with its ``readable`` flag and, if readable, record counts."""
    schema = f"{string_schema(*_FILE_KEY_COLUMNS)}, readable boolean, n_records bigint, n_short bigint"
    return warehouse.table("delivered_files", "file_path", schema=schema)


def get_delivery_states_table(warehouse: Warehouse) -> Table:
    """Return the table maintained by ``ingest_deliveries``. See ``deliveries.compute_readiness`` for its contents."""
    count_fields = ", ".join(
        f"n_{name} bigint" for name in ("files", "unreadable", "records", "short")
    )
    schema = f"folder string, kind string, {count_fields}, is_ready boolean, is_current boolean"
    return warehouse.table("deliveries", schema=schema)


def watch_folder(
    warehouse: Warehouse,
    path: str,
    month: str | None = None,
    kind: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Run ``ingest_deliveries`` on a download directory. With ``month`` or ``kind``, only matching archives are read."""
    spark = warehouse.spark
    delivery_source.register(spark)
    options = {
        "listings": (warehouse.folder / "streams" / _JOB_NAME / "listings").absolute,
        "month": month,
        "kind": kind,
    }
    reader = spark.readStream.format(delivery_source.FORMAT).options(
        **{k: v for k, v in options.items() if v}
    )
    return ingest_deliveries(
        warehouse, reader.load(Location(spark, str(path)).absolute), every
    )


def ingest_deliveries(
    warehouse: Warehouse, arrivals_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Ingest a stream of ``archives.arrivals``, once per file version, and keep the ``deliveries`` table up to date.

    Records go to the landing table, so the monthly load does not need to extract them again. A corrected file replaces
    its previous version. Unreadable files are listed in ``unreadable_archives``, and all of their records are ignored.
    """
    landing_table = landed(warehouse)
    files_table = delivered_files(warehouse)

    def ingest_batch(batch_df: DataFrame, label: str) -> None:
        file_stats_df = batch_df.groupBy(*_FILE_KEY_COLUMNS).agg(
            F.bool_and("readable").alias("readable"),
            F.expr("IF(bool_and(readable), count(src_line), 0)").alias("n_records"),
            F.expr("IF(bool_and(readable), count_if(is_short), 0)").alias("n_short"),
        )
        latest_files_df = pin(
            keep_last(
                file_stats_df,
                ["file_path"],
                F.substring_index("edition", "/", 1).cast("bigint"),
            )
        )
        lot_id = F.lit(uuid.uuid4().hex).alias("lot")
        new_files_df = pin(
            landing_table.without_done(latest_files_df.where("readable")).select(
                *landing_table.key, lot_id
            )
        )
        if not new_files_df.isEmpty():
            records_df = batch_df.where("src_line IS NOT NULL").drop("readable")
            landing_table.add(
                lookup(records_df, new_files_df, landing_table.key, "inner").drop(
                    "edition"
                ),
                lambda _: new_files_df,
            )
        upsert_batch_once(files_table, label, lambda: latest_files_df)
        warehouse.table("unreadable_archives").publish(
            files_table.read().where("NOT readable").select(*_FILE_KEY_COLUMNS), label
        )
        get_delivery_states_table(warehouse).publish(
            deliveries.compute_readiness(files_table.read()), label
        )

    parsed_df = parse_records(arrivals_df).withColumn(
        "is_short", deliveries.is_short_record()
    )
    return start_stream(warehouse, _JOB_NAME, parsed_df, ingest_batch, every)
