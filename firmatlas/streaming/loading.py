"""Load a stream of staged rows and geocode them from a stream of geocoder replies in a single query.

Each establishment has keyed state: the latest applied staged row and its pending request keys. A newer row makes those
keys obsolete, so they are removed from the watch list and are no longer requested.

This state costs several JVM-Python round trips per establishment, so only staged rows go through it. The pending keys
of existing registry rows are stored in a table instead, and are looked up when a load replaces the row.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import (
    StatefulProcessor,
    StatefulProcessorHandle,
    StreamingQuery,
)

from firmatlas.functions.text import has_text
from firmatlas.operators import requests, upsert
from firmatlas.operators.cache import CACHE_COLUMNS
from firmatlas.operators.joins import with_keys_of
from firmatlas.plans.loading import last_stored_id, prepare_registry
from firmatlas.settings import TARGET_CITIES, Provider
from firmatlas.sources.schemas import POINT_COLUMNS, TEXT_COLUMNS, string_schema
from firmatlas.sources.scratch import pin
from firmatlas.sources.warehouse import Warehouse
from firmatlas.streaming.batches import start_stream
from firmatlas.streaming.placing import IncrementalGeocoder

_JOB_NAME = "load-and-geocode"
_STAGED_SCHEMA = f"staged_id bigint, {string_schema(*TEXT_COLUMNS)}, latitude double, longitude double"
_PENDING_KEYS_SCHEMA = "cnpj string, waits_for array<string>"
_OutputRow = Row("staged", "left")


class _LatestRecordProcessor(StatefulProcessor):
    """Emit a staged row if it is the latest for its key, with the request keys it makes obsolete in ``left``.

    Spark builds one Arrow batch per key with overhead for each column, so ``staged`` holds all values as a JSON string.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._applied = handle.getValueState("applied", "staged_id bigint")
        self._waits_for = handle.getValueState("waits_for", "cache_keys array<string>")

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues
    ) -> Iterator[Row]:
        latest_row = max(rows, key=lambda row: row.staged_id)
        last_applied = self._applied.get()
        if last_applied is None or latest_row.staged_id > last_applied[0]:
            previous_keys = set(*(last_applied and self._waits_for.get()) or ())
            current_keys = set(latest_row.waits_for)
            self._applied.update((latest_row.staged_id,))
            if current_keys != previous_keys:
                (
                    self._waits_for.update((sorted(current_keys),))
                    if current_keys
                    else self._waits_for.clear()
                )
            yield _OutputRow(latest_row.staged, sorted(previous_keys - current_keys))


def load_and_geocode(
    warehouse: Warehouse,
    staged: DataFrame,
    replies: DataFrame,
    cities: Sequence[str] = TARGET_CITIES,
    provider: Provider = Provider.NOMINATIM,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert staged rows into the registry and geocode pending rows. Either stream may lead, lag or contain duplicates.

    The highest ``staged_id`` wins per cnpj, and the earliest reply wins per key. A row only holds a hit for its current
    address, and replies never overwrite loaded coordinates. A batch's rows and coordinates are committed together.
    """
    geocoder = IncrementalGeocoder(warehouse, _JOB_NAME, cities, provider)
    registry = warehouse.registry
    pending_keys_table = warehouse.table(
        "waiting_notices", "cnpj", schema=_PENDING_KEYS_SCHEMA
    )
    prepare_registry(geocoder.run)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        parsed_df = batch_df.where("staged IS NOT NULL").withColumn(
            "staged", F.from_json("staged", _STAGED_SCHEMA)
        )
        updates_df = pin(parsed_df.select("staged.*", "left"))

        def get_matched_rows() -> DataFrame:
            return with_keys_of(
                registry.read(), updates_df.where(has_text("cnpj")), "cnpj"
            )

        def apply_updates(existing_df: DataFrame) -> DataFrame:
            return upsert.apply_upsert(
                existing_df,
                pin(upsert.plan_upsert(existing_df, updates_df)),
                last_stored_id(registry),
            )

        geocoded_df = geocoder.place(
            label,
            batch_df.where("staged IS NULL").select(*CACHE_COLUMNS),
            get_matched_rows,
            apply_updates,
        )
        obsolete_entries_df = None
        if not geocoder.is_taking_in(label):
            pending_keys_df = with_keys_of(
                pending_keys_table.read(), updates_df, "cnpj"
            )
            obsolete_keys_df = (
                updates_df.select("cnpj", "left")
                .union(pending_keys_df)
                .select("cnpj", F.explode("left").alias("cache_key"))
            )
            obsolete_entries_df = pin(
                obsolete_keys_df.join(geocoded_df.select("cnpj", "id"), "cnpj")
            )
        elif not pending_keys_table.find(label):
            pending_df = geocoded_df.where(has_text("cnpj") & F.col("keys").isNotNull())
            pending_keys_table.publish(
                pending_df.selectExpr("cnpj", "keys.cache_key AS waits_for"), label
            )
        geocoder.watch(label, geocoded_df, obsolete_entries_df)

    grouped = _with_merge_and_request_keys(staged, geocoder).groupBy("merge_key")
    latest_df = grouped.transformWithState(
        _LatestRecordProcessor(), "staged string, left array<string>", "Update", "None"
    )
    changes_df = latest_df.unionByName(
        geocoder.answers(replies), allowMissingColumns=True
    )
    return start_stream(warehouse, _JOB_NAME, changes_df, process_batch, every)


def _with_merge_and_request_keys(
    staged: DataFrame, geocoder: IncrementalGeocoder
) -> DataFrame:
    """Return staged rows with their ``merge_key`` and the request keys that would be pending once they are loaded."""
    keyed_df = staged.select(
        upsert.staged_merge_key().alias("merge_key"),
        "staged_id",
        *TEXT_COLUMNS,
        *POINT_COLUMNS,
    )
    parsed_df = upsert.parse_coordinates(
        keyed_df.mapInArrow(_keep_latest_per_key, keyed_df.schema)
    )
    serialized_df = parsed_df.withColumns(
        {
            "staged": F.to_json(F.struct(*parsed_df.columns[1:])),
            "is_waiting": geocoder.is_waiting,
        }
    )
    pending_keys_expr = "IF(is_waiting, cache_keys, array()) AS waits_for"
    return requests.with_cache_keys(serialized_df, geocoder.provider).selectExpr(
        "merge_key", "staged_id", "staged", pending_keys_expr
    )


def _keep_latest_per_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by merge key to limit skew, since stateful operators have no partial aggregation."""
    for batch in batches:
        sorted_batch = batch.sort_by([("staged_id", "descending")])
        yield sorted_batch.take(
            np.unique(
                sorted_batch["merge_key"].dictionary_encode().indices, return_index=True
            )[1]
        )
