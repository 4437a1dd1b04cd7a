"""Exactly-once writes of streaming micro-batches to warehouse tables.

Streaming aggregations use Spark's state store and emit only the keys updated in each batch. No watermark is set because
late records must never be dropped. State is therefore stored in RocksDB, unless the session config overrides that.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from firmatlas.session import STREAM_SETTINGS
from firmatlas.sources.scratch import pin, temporary_scratch
from firmatlas.sources.tables import Table
from firmatlas.sources.warehouse import Warehouse


def start_stream(
    warehouse: Warehouse,
    name: str,
    changes_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and a label that is stable across retries.

    ``every`` is the trigger interval, such as '5 minutes'. Without it, the query processes available input and stops.
    Data checkpointed by ``process_batch`` is deleted after each batch, so long-running streams do not fill shared storage.
    """
    checkpoint_dir = warehouse.folder / "streams" / name

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids restart with a new checkpoint, so the label includes the checkpoint's query id.
        query_id = (checkpoint_dir / "metadata").read_json()["id"]
        with temporary_scratch(warehouse.spark):
            # A stateful stream's batch must be fully evaluated exactly once, regardless of how it is used downstream.
            process_batch(
                pin(batch_df, warehouse.spark), f"{name}.{query_id}.batch-{batch_id}"
            )

    for setting, value in STREAM_SETTINGS.items():
        warehouse.spark.conf.set(setting, warehouse.spark.conf.get(setting, value))
    writer = changes_df.writeStream.outputMode("update").foreachBatch(handle_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=checkpoint_dir.path)


def upsert_batch_once(
    table: Table, label: str, build_changes: Callable[[], DataFrame]
) -> None:
    """Upsert the changes into the table, unless a previous attempt already committed this batch."""
    if not table.find(label):
        table.amend(pin(build_changes()), label)


def materialize_stream(
    warehouse: Warehouse,
    name: str,
    table: Table,
    changes_df: DataFrame,
    every: str | None,
) -> StreamingQuery:
    """Keep the table in sync with a streaming aggregation."""

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        if not table.find(label):
            table.amend(batch_df, label)

    return start_stream(warehouse, name, changes_df, upsert_batch, every)
