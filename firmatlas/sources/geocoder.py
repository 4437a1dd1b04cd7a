"""Rate-limited geocoding client that runs in Spark tasks. Responses are stored raw and parsed later."""

import http.client
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from http import HTTPStatus

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.addresses import REQUEST_FIELDS
from firmatlas.settings import (
    REGION_BOX,
    SECONDS_PER_CALL,
    BoundingBox,
    Provider,
    ReplyFormat,
)
from firmatlas.sources.schemas import SCHEMAS

TIMEOUT_SECONDS = 30
# Exponential backoff: each consecutive throttled request doubles the delay, up to this multiple of the base delay.
MAX_BACKOFF_FACTOR = 64

# Takes a URL and headers and returns the HTTP status and body, both None if no response was received.
Transport = Callable[[str, Mapping[str, str]], tuple[int | None, str | None]]

_CALL_SCHEMA = pa.schema(
    {
        "reply_id": pa.int64(),
        "received_at": pa.timestamp("us", "UTC"),
        "cache_key": pa.string(),
        "reply_form": pa.string(),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)


def http_get(url: str, headers: Mapping[str, str]) -> tuple[int | None, str | None]:
    """Send a GET request (the default transport). Failures are returned for recording and do not fail the task."""
    try:
        try:
            request = urllib.request.Request(url, headers=dict(headers))
            response = urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode("utf-8", "replace")
    except (OSError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class Geocoder:
    """Client for the geocoding service at ``url``, limited to one request every ``pause_seconds``.

    ``lanes`` sets the number of parallel tasks, which helps when latency is high. Each task has its own wall-clock time
    slots, so requests stay ``pause_seconds`` apart, subject to clock skew between executors. A throttled task backs
    off. Keep speculative execution disabled, since a second attempt would send duplicate requests.
    """

    url: str
    provider: Provider = Provider.NOMINATIM
    pause_seconds: float = SECONDS_PER_CALL
    lanes: int = 1
    user_agent: str = "firmatlas"
    api_key: str | None = field(default=None, repr=False)
    box: BoundingBox = REGION_BOX
    transport: Transport = http_get

    def __post_init__(self):
        if self.provider == Provider.GOOGLE and not self.api_key:
            raise ValueError("this provider needs an API key")

    def ask(self, requests: DataFrame) -> DataFrame:
        """Return one response per request, keyed by ``reply_id``. Every evaluation of the result resends them all."""
        calls_df = requests.select(
            "reply_id",
            "cache_key",
            "reply_form",
            self._parameters().alias("parameters"),
        )
        send_partition = partial(
            _send_requests,
            url=self.url,
            headers={"User-Agent": self.user_agent},
            api_key=self.api_key,
            pause_seconds=self.pause_seconds,
            transport=self.transport,
            lanes=self.lanes,
        )
        partitioned_df = calls_df.repartition(self.lanes, "reply_id").withColumn(
            "lane", F.spark_partition_id()
        )
        return partitioned_df.mapInArrow(send_partition, SCHEMAS["geocode_replies"])

    def _parameters(self) -> Column:
        """Build a map column of each request's query parameters. Null values are omitted when it is sent."""
        box = self.box
        if self.provider == Provider.GOOGLE:
            parameters = {
                "address": F.col("address_text"),
                "region": "br",
                "components": "country:BR",
                "bounds": f"{box.south},{box.west}|{box.north},{box.east}",
            }
        else:
            is_regional = F.col("reply_form") == ReplyFormat.LIST
            parameters = {
                **{name: F.col(f"request.{name}") for name in REQUEST_FIELDS},
                "format": "json",
                "countrycodes": "br",
                "limit": F.when(is_regional, "5").otherwise("1"),
                "viewbox": F.when(
                    is_regional, f"{box.west},{box.north},{box.east},{box.south}"
                ),
                "bounded": F.when(is_regional, "1"),
            }
        return F.create_map(
            *(F.lit(item) for pair in parameters.items() for item in pair)
        )


def _send_requests(
    batches: Iterator[pa.RecordBatch],
    url: str,
    headers: Mapping[str, str],
    api_key: str | None,
    pause_seconds: float,
    transport: Transport,
    lanes: int = 1,
) -> Iterator[pa.RecordBatch]:
    backoff, cycle_seconds = 1, pause_seconds * lanes
    for batch in batches:
        calls = batch.to_pylist()
        for call in calls:
            # Sleep before each request, not after, so the rate limit holds across consecutive tasks and retries.
            delay = pause_seconds + (backoff - 1) * cycle_seconds
            if cycle_seconds > pause_seconds:
                delay += (
                    call["lane"] * pause_seconds - time.time() - delay
                ) % cycle_seconds
            time.sleep(delay)
            # Add the API key here so that it never appears in a query plan or event log.
            query = [
                (name, value)
                for name, value in [*call["parameters"], ("key", api_key)]
                if value
            ]
            call["http_status"], call["body"] = transport(
                f"{url}?{urllib.parse.urlencode(query)}", headers
            )
            call["received_at"] = datetime.now(UTC)
            backoff = (
                min(2 * backoff, MAX_BACKOFF_FACTOR)
                if call["http_status"] == HTTPStatus.TOO_MANY_REQUESTS
                else 1
            )
        yield pa.RecordBatch.from_pylist(calls, _CALL_SCHEMA)
