"""Streaming jobs that consume geocoder replies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from firmatlas.operators.replies import count_hourly_outcomes
from firmatlas.settings import TARGET_CITIES, Provider
from firmatlas.sources.tables import Table
from firmatlas.sources.warehouse import Warehouse
from firmatlas.streaming.batches import materialize_stream, start_stream
from firmatlas.streaming.placing import IncrementalGeocoder

_JOB_NAME = "apply-replies"


def geocoder_health(warehouse: Warehouse) -> Table:
    """Return the table maintained by ``watch_geocoder``."""
    count_fields = ", ".join(
        f"n_{name} bigint"
        for name in ("replies", "hits", "misses", "errors", "throttled")
    )
    schema = f"hour_start timestamp, reply_form string, {count_fields}"
    return warehouse.table("geocoder_health", "hour_start", "reply_form", schema=schema)


def watch_geocoder(
    warehouse: Warehouse, replies: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly counts of hits, misses and errors. Late replies are counted in their event-time hour."""
    return materialize_stream(
        warehouse,
        "geocoder-health",
        geocoder_health(warehouse),
        count_hourly_outcomes(replies),
        every,
    )


def apply_replies(
    warehouse: Warehouse,
    replies: DataFrame,
    cities: Sequence[str] = TARGET_CITIES,
    provider: Provider = Provider.NOMINATIM,
    every: str | None = None,
) -> StreamingQuery:
    """Geocode pending rows as replies arrive.

    A full refresh applies cached results at the start and whenever another job has modified the registry. A more
    precise hit replaces a less precise one. The earliest reply per key wins, so a late-arriving reply can also revert a
    hit; the row then falls back to its next best hit or becomes pending again. Entries that were already cached when
    the job first started are never overwritten.
    """
    geocoder = IncrementalGeocoder(warehouse, _JOB_NAME, cities, provider)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        geocoder.watch(label, geocoder.place(label, batch_df))

    return start_stream(
        warehouse, _JOB_NAME, geocoder.answers(replies), process_batch, every
    )
