"""Parse and aggregate recorded geocoder replies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.json_text import (
    array_items,
    parse_object_fields,
    parse_strict_json,
)
from firmatlas.functions.numbers import parse_decimal
from firmatlas.functions.points import in_box
from firmatlas.functions.text import first_non_empty, or_empty
from firmatlas.operators.ranking import keep_first
from firmatlas.settings import REGION_BOX, BoundingBox, ReplyFormat
from firmatlas.sources.schemas import PLACE_TYPE

UNKNOWN_ERROR = "erro desconhecido"
TOO_MANY_REQUESTS = 429

# Schemas for the JSON fields read from the two reply layouts: a plain list and a status envelope.
_LIST_ITEM_SCHEMA = "lat string, lon string, display_name string"
_ENVELOPE_SCHEMA = "struct<status: string, error_message: string, results: string>"
_RESULT_SCHEMA = "formatted_address string, geometry struct<location: struct<lat: double, lng: double>, location_type: string>"


def reply_order() -> Column:
    """Return a sort key that orders replies by arrival time, then id."""
    return F.struct("received_at", "reply_id")


def get_earliest_replies(replies: DataFrame) -> DataFrame:
    """Return the earliest reply for each ``cache_key``."""
    return keep_first(replies, ["cache_key"], reply_order())


def _parse_list_item(item: Column) -> Column:
    display_name = F.when(
        F.col("reply_form") == ReplyFormat.LIST, or_empty(item["display_name"])
    )
    return F.struct(
        parse_decimal(item["lat"]),
        parse_decimal(item["lon"]),
        display_name,
        F.lit(None),
    ).cast(PLACE_TYPE)


def _parse_result(result: Column) -> Column:
    geometry = result["geometry"]
    text_fields = map(
        or_empty, (result["formatted_address"], geometry["location_type"])
    )
    return F.struct(
        geometry["location"]["lat"], geometry["location"]["lng"], *text_fields
    ).cast(PLACE_TYPE)


def parse_replies(replies: DataFrame, bbox: BoundingBox = REGION_BOX) -> DataFrame:
    """Replace each reply's body with ``outcome`` ('hit', 'miss' or 'error'), ``place`` for hits and ``error_text``."""
    reply_format = F.col("reply_form")
    items = F.col("_items")
    places = F.col("_places")
    has_envelope = reply_format == ReplyFormat.STATUS
    is_first_only = reply_format == ReplyFormat.FIRST
    status = F.col("_envelope.status")

    def parse_items(schema: str) -> Column:
        return F.transform(items, lambda item: parse_object_fields(item, schema))

    first_place = F.get(places, 0)
    first_in_bbox = F.get(
        F.filter(
            places, lambda place: in_box(bbox, place["latitude"], place["longitude"])
        ),
        0,
    )
    has_error_status = has_envelope & ~or_empty(status).isin("OK", "ZERO_RESULTS")
    lacks_coordinates = (
        is_first_only
        & first_place.isNotNull()
        & (first_place["latitude"].isNull() | first_place["longitude"].isNull())
    )
    # Parsed as a string, a JSON array is indistinguishable from a string containing one, so check the type separately.
    has_results = (status == "OK") & parse_object_fields(
        "body", "results array<string>"
    )["results"].isNotNull()
    error_text = (
        F.when(F.expr("http_status IS NULL OR http_status >= 400"), "http")
        .when(F.col("_envelope").isNull() & items.isNull(), "json")
        .when(
            has_error_status,
            first_non_empty("_envelope.error_message", status, default=UNKNOWN_ERROR),
        )
        .when(lacks_coordinates, "place")
    )
    return (
        replies.withColumn(
            "_envelope",
            F.when(has_envelope, parse_strict_json("body", _ENVELOPE_SCHEMA)),
        )
        .withColumn(
            "_array",
            F.when(~has_envelope, F.col("body")).when(
                has_results, F.col("_envelope.results")
            ),
        )
        .withColumn("_items", array_items("_array"))
        .withColumn(
            "_places",
            F.when(
                has_envelope, F.transform(parse_items(_RESULT_SCHEMA), _parse_result)
            ).otherwise(F.transform(parse_items(_LIST_ITEM_SCHEMA), _parse_list_item)),
        )
        .withColumn("error_text", error_text)
        .withColumn(
            "place",
            F.when(
                F.col("error_text").isNull(),
                F.when(is_first_only, first_place).otherwise(first_in_bbox),
            ),
        )
        .withColumn(
            "outcome",
            F.expr("IF(error_text IS NULL, IF(place IS NULL, 'miss', 'hit'), 'error')"),
        )
        .drop("body", "_envelope", "_array", "_items", "_places")
    )


def count_hourly_outcomes(replies: DataFrame) -> DataFrame:
    """Count hits, misses, errors and throttled calls per UTC hour and reply format, in batch or streaming mode."""
    outcome = F.col("outcome")
    return (
        parse_replies(replies)
        .select("reply_id", "received_at", "reply_form", "http_status", "outcome")
        .dropDuplicates(["reply_id"])
        .groupBy(F.window("received_at", "1 hour"), "reply_form")
        .agg(
            F.count("*").alias("n_replies"),
            F.count_if(outcome == "hit").alias("n_hits"),
            F.count_if(outcome == "miss").alias("n_misses"),
            F.count_if(outcome == "error").alias("n_errors"),
            F.count_if(F.col("http_status") == TOO_MANY_REQUESTS).alias("n_throttled"),
        )
        .select(F.col("window.start").alias("hour_start"), "*")
        .drop("window")
    )
