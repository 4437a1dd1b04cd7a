"""Build geocoder requests for rows and postal codes, and look them up in the cache.

An *owner* is the row or postal code to geocode. It has up to four *candidate* requests, numbered by ``pos`` from most
to least precise.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmatlas.functions.addresses import (
    ADDRESS_COLUMNS,
    COUNTRY,
    build_address_key,
    build_free_text_request,
    build_request_key,
    request_text,
    build_structured_request,
    parse_request_key,
)
from firmatlas.functions.numbers import block_number
from firmatlas.functions.points import in_cities, is_pending
from firmatlas.functions.text import (
    digits,
    has_text,
    join_non_empty,
    or_empty,
    or_null,
    squeeze,
)
from firmatlas.operators.cache import get_cached_points
from firmatlas.operators.joins import lookup
from firmatlas.operators.queues import select_pending_rows, find_unlocated_postcodes
from firmatlas.operators.ranking import add_global_row_number
from firmatlas.settings import SECONDS_PER_CALL, TARGET_CITIES, Provider, ReplyFormat
from firmatlas.sources.schemas import POINT_COLUMNS

MAX_CANDIDATES = 4
REQUESTS_PER_RUN = 1000


def _explode_candidates(
    owners: DataFrame, requests: Sequence[Column], provider: Provider, squeezed: bool
) -> DataFrame:
    exploded = owners.select(
        "*", F.posexplode(F.array_compact(F.array(*requests))).alias("pos", "request")
    )
    cache_key = build_request_key("request", Provider(provider), squeezed)
    return exploded.withColumns({"pos": F.col("pos") + 1, "cache_key": cache_key})


def row_candidates(
    rows: DataFrame, provider: Provider = Provider.NOMINATIM
) -> DataFrame:
    """Explode each row into its candidates: number and street, street only, free-text address, postal code."""
    return _explode_candidates(*_build_row_requests(rows), provider, squeezed=True)


def with_cache_keys(
    rows: DataFrame, provider: Provider = Provider.NOMINATIM
) -> DataFrame:
    """Add the keys that ``row_candidates`` would produce as a ``cache_keys`` array, without exploding the rows."""
    normalized, requests = _build_row_requests(rows)
    cache_keys = F.transform(
        F.array_compact(F.array(*requests)),
        lambda request: build_request_key(request, Provider(provider), True),
    )
    return normalized.withColumn("cache_keys", cache_keys)


def _build_row_requests(rows: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Return the rows with normalized addresses, and the request expressions, which are null where not applicable."""
    normalized = rows.withColumns(
        {name: (digits if name == "cep" else squeeze)(name) for name in ADDRESS_COLUMNS}
    )
    street, number, _, city, state, postcode = map(F.col, ADDRESS_COLUMNS)
    country = F.lit(COUNTRY)
    has_street = street != ""
    locality_fields = (city, state, or_null(postcode))
    requests = [
        F.when(
            has_street & (number != ""),
            build_structured_request(
                F.concat_ws(" ", number, street), *locality_fields
            ),
        ),
        F.when(has_street, build_structured_request(street, *locality_fields)),
        build_free_text_request(join_non_empty(", ", *ADDRESS_COLUMNS, country)),
        F.when(
            postcode != "",
            build_free_text_request(F.concat_ws(", ", postcode, city, state, country)),
        ),
    ]
    return normalized, requests


def postcode_candidates(
    postcodes: DataFrame, provider: Provider = Provider.NOMINATIM
) -> DataFrame:
    """Explode each unlocated postal code into its candidates: sample street, hyphenated code, digits-only code."""
    postcode = F.col("cep_norm")
    city = F.col("cidade")
    state = or_empty("uf")
    hyphenated = F.regexp_replace(postcode, "^.{1,5}", "$0-")
    requests = [
        F.when(
            has_text("logradouro"),
            build_structured_request(F.col("logradouro"), city, state, postcode),
        ),
        *(
            build_free_text_request(
                F.concat_ws(", ", code, city, state, F.lit(COUNTRY))
            )
            for code in (hyphenated, postcode)
        ),
    ]
    return _explode_candidates(postcodes, requests, provider, squeezed=False)


def lookup_cache(rows: DataFrame, cache: DataFrame) -> DataFrame:
    """Join to the cache on ``cache_key``, adding ``cache_state`` ('hit', 'miss' or 'absent') and ``point`` for hits."""
    entries = get_cached_points(cache).withColumn(
        "cache_state", F.expr("IF(point IS NULL, 'miss', 'hit')")
    )
    return lookup(rows, entries, "cache_key").withColumn(
        "cache_state", F.coalesce("cache_state", F.lit("absent"))
    )


def with_candidate_states(
    candidates: DataFrame, owner_keys: Sequence[str], cache: DataFrame
) -> DataFrame:
    """Add ``cache_state`` and ``to_ask``, which flags uncached candidates that have no more precise hit."""
    hit_so_far = F.expr("bool_or(cache_state = 'hit')").over(
        Window.partitionBy(*owner_keys).orderBy("pos")
    )
    return lookup_cache(candidates, cache).withColumn(
        "to_ask", (F.col("cache_state") == "absent") & ~hit_so_far
    )


def get_first_hits(
    candidates: DataFrame, owner_keys: Sequence[str], cache: DataFrame
) -> DataFrame:
    """Return the ``point`` of each owner's first cache hit.

    ``attempts`` is the position of that hit, or of the last candidate if there is none. ``cached`` is a bitmask of the
    positions present in the cache.
    """
    hit_pos = "IF(point IS NULL, NULL, pos)"
    first_point = ", ".join(
        f"min_by(point.{name}, {hit_pos}) AS {name}" for name in POINT_COLUMNS
    )
    return (
        lookup_cache(candidates.select(*owner_keys, "pos", "cache_key"), cache)
        .groupBy(*owner_keys)
        .agg(
            F.expr(f"IF(count(point) = 0, NULL, struct({first_point}))").alias("point"),
            F.expr(f"coalesce(min({hit_pos}), max(pos))").alias("attempts"),
            F.expr("bit_or(IF(cache_state = 'absent', 0, shiftleft(1, pos)))").alias(
                "cached"
            ),
        )
    )


def needs_request() -> Column:
    """Check whether a candidate is uncached and has no more precise hit. Requires the ``get_first_hits`` columns."""
    return F.expr("getbit(cached, pos) = 0 AND pos <= attempts")


def with_request_details(keys: DataFrame) -> DataFrame:
    """Decode each ``cache_key`` into its provider, expected reply format, request and address text."""
    parsed = keys.withColumn("_asked", parse_request_key("cache_key"))
    provider = F.col("_asked.provider")
    request = F.coalesce(
        "_asked.consulta", build_free_text_request(F.lower("cache_key"))
    )
    reply_format = F.when(provider.isNull(), ReplyFormat.FIRST).when(
        provider == Provider.GOOGLE, ReplyFormat.STATUS
    )
    detail_columns = {
        "provider": F.coalesce(provider, F.lit(Provider.NOMINATIM)),
        "reply_form": reply_format.otherwise(ReplyFormat.LIST),
        "request": request,
        "address_text": request_text(request),
    }
    return parsed.withColumns(detail_columns).drop("_asked")


def build_address_queue(
    registry: DataFrame,
    cache: DataFrame,
    cities: Sequence[str] = TARGET_CITIES,
    run_size: int = REQUESTS_PER_RUN,
) -> DataFrame:
    """Queue the distinct uncached addresses of pending rows in ``cities``, by city then id, batched into runs."""
    addresses = (
        registry.where(is_pending() & in_cities(cities))
        .groupBy(build_address_key().alias("cache_key"))
        .agg(
            F.min(F.struct("cidade", "id")).alias("first"), F.count("*").alias("n_rows")
        )
        .join(cache, "cache_key", "left_anti")
        .selectExpr("cache_key", "first.cidade", "first.id AS first_id", "n_rows")
    )
    queue = add_global_row_number(addresses, ["cidade", "first_id"], "queue_pos").drop(
        "cidade"
    )
    return queue.withColumn("run_no", block_number("queue_pos", run_size))


def estimate_call_budgets(
    registry: DataFrame,
    cache: DataFrame,
    cities: Sequence[str] = TARGET_CITIES,
    provider: Provider = Provider.NOMINATIM,
    seconds_per_call: float = SECONDS_PER_CALL,
) -> DataFrame:
    """Estimate the remaining geocoder calls per city and mode, if every first request hits and if no request does.

    A call takes about a second, so the estimate shows whether a run will take half an hour or two days.
    """
    pending = select_pending_rows(registry, cities=cities).withColumn(
        "owner", F.col("id").cast("string")
    )
    postcodes = find_unlocated_postcodes(registry, cities).withColumn(
        "owner", F.col("cep_norm")
    )
    candidates_by_mode = {
        "address": pending.withColumns(
            {"pos": F.lit(1), "cache_key": build_address_key()}
        ),
        "rows": row_candidates(pending, provider),
        "postcodes": postcode_candidates(postcodes, provider),
    }
    owner_keys = ["owner", "cidade", "mode"]
    candidates = (
        df.withColumn("mode", F.lit(mode)).select(*owner_keys, "pos", "cache_key")
        for mode, df in candidates_by_mode.items()
    )
    return (
        with_candidate_states(reduce(DataFrame.union, candidates), owner_keys, cache)
        .where("to_ask")
        .withColumn(
            "is_first",
            F.row_number().over(Window.partitionBy(owner_keys).orderBy("pos")) == 1,
        )
        .groupBy("cache_key", "cidade", "mode")
        .agg(F.bool_or("is_first").alias("is_first"))
        .groupBy("cidade", "mode")
        .agg(
            F.count_if("is_first").alias("fewest_calls"),
            F.count("*").alias("most_calls"),
        )
        .withColumn("most_hours", F.col("most_calls") * (seconds_per_call / 3600))
    )
