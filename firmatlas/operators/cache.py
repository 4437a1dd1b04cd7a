"""The geocode cache, with one entry per key. An entry with both coordinates is a hit; any other is a cached miss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.geodesy import distance_m
from firmatlas.functions.json_text import parse_object_fields, parse_object_members
from firmatlas.operators.replies import get_earliest_replies, parse_replies, reply_order
from firmatlas.settings import Provider
from firmatlas.sources.schemas import PLACE_TYPE

CACHE_COLUMNS = ("cache_key", "place", "reply_id")

# Two providers agree if their points are at most this far apart.
AGREEMENT_THRESHOLD_M = 100


def is_hit() -> Column:
    """Return whether the entry has both coordinates."""
    return F.expr("place.latitude IS NOT NULL AND place.longitude IS NOT NULL")


def get_cached_points(cache: DataFrame) -> DataFrame:
    """Return each ``cache_key`` with its ``point``, which is null for a cached miss."""
    return cache.select(
        "cache_key",
        F.when(is_hit(), F.struct("place.latitude", "place.longitude")).alias("point"),
    )


def build_new_entries(cache: DataFrame, replies: DataFrame) -> DataFrame:
    """Build an entry for each uncached key from its earliest reply. An error counts as a miss."""
    uncached_replies = get_earliest_replies(replies).join(
        cache, "cache_key", "left_anti"
    )
    return parse_replies(uncached_replies).select(*CACHE_COLUMNS)


def build_retry_entries(cache: DataFrame, replies: DataFrame) -> DataFrame:
    """Like ``build_new_entries``, but errors are ignored and a later hit replaces a cached miss."""
    valid_replies = parse_replies(replies).where("outcome != 'error'")
    best_replies = valid_replies.groupBy("cache_key").agg(
        F.min_by(
            F.struct("place", "reply_id"), F.struct(~is_hit(), reply_order())
        ).alias("answer")
    )
    existing = cache.select("cache_key", is_hit().alias("was_hit"))
    candidates = best_replies.join(existing, "cache_key", "left").select(
        "cache_key", "answer.*", "was_hit"
    )
    return candidates.where(
        F.col("was_hit").isNull() | (is_hit() & ~F.col("was_hit"))
    ).select(*CACHE_COLUMNS)


def parse_cache_files(cache_files: DataFrame) -> DataFrame:
    """Parse JSON cache files, keeping each key's entry from the latest saved file. Invalid files count as empty."""
    return parse_cache_members(
        cache_files.select(
            "file_id", "saved_at", F.posexplode(parse_object_members("content"))
        )
    )


def parse_cache_members(members: DataFrame) -> DataFrame:
    """Return one entry per ``key``, parsed from the JSON ``value`` with the highest ``pos`` in the latest saved file."""
    place = parse_object_fields("newest.value", PLACE_TYPE)
    return (
        members.groupBy(F.col("key").alias("cache_key"))
        .agg(
            F.max(F.struct("saved_at", "file_id", "pos", "value")).alias("newest"),
            F.count_distinct("file_id").alias("n_files"),
        )
        .select("cache_key", place.alias("place"), "newest.file_id", "n_files")
        .withColumn("place", F.when(is_hit(), F.col("place")))
    )


def find_failed_requests(replies: DataFrame, cache: DataFrame) -> DataFrame:
    """Return the keys whose replies were all errors and that have no cached point."""
    reply_stats = (
        parse_replies(replies)
        .select("reply_id", "cache_key", "received_at", "http_status", "outcome")
        .distinct()
        .groupBy("cache_key")
        .agg(
            F.bool_and(F.col("outcome") == "error").alias("only_errors"),
            F.count("*").alias("n_errors"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            F.max_by("http_status", reply_order()).alias("last_http_status"),
        )
    )
    return (
        reply_stats.join(
            cache.select("cache_key", is_hit().alias("cached_hit")), "cache_key", "left"
        )
        .where("only_errors AND cached_hit IS NOT TRUE")
        .withColumn("cached_as_miss", F.col("cached_hit").isNotNull())
        .drop("only_errors", "cached_hit")
    )


def compare_providers(cache: DataFrame) -> DataFrame:
    """For each request cached for both providers, return the distance between their points and whether they agree."""

    def get_provider_points(provider: Provider) -> DataFrame:
        key_suffix = f'"PROVIDER": "{provider.upper()}"}}'
        entries = get_cached_points(cache).where(
            F.col("cache_key").endswith(key_suffix)
        )
        request = F.left("cache_key", F.length("cache_key") - len(key_suffix))
        return entries.select(
            request.alias("request"), "cache_key", F.col("point").alias(provider)
        )

    pairs = get_provider_points(Provider.NOMINATIM).join(
        get_provider_points(Provider.GOOGLE).drop("cache_key"), "request"
    )
    gap = F.col("gap_m")
    verdict = (
        F.when(gap <= AGREEMENT_THRESHOLD_M, "agree")
        .when(gap.isNotNull(), "disagree")
        .when(F.col("nominatim").isNotNull(), "nominatim_only")
        .when(F.col("google").isNotNull(), "google_only")
        .otherwise("neither")
    )
    distance = distance_m(
        "nominatim.latitude",
        "nominatim.longitude",
        "google.latitude",
        "google.longitude",
    )
    return pairs.select(
        "cache_key", distance.alias("gap_m"), "nominatim", "google"
    ).select("cache_key", gap, verdict.alias("verdict"))
