"""Geocoding jobs that try several candidate requests per row or postal code, from most to least precise.

These jobs never block on the network. They use the cache and the replies recorded so far, and publish the requests
that are still unanswered; ``asking`` sends those, and the next run picks up the replies.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.text import digits
from firmatlas.operators import fills, queues, requests
from firmatlas.operators.joins import broadcast_if_small, lookup, with_keys_of
from firmatlas.operators.queues import Sampling
from firmatlas.plans.caching import refresh_cache
from firmatlas.plans.filling import run_fills
from firmatlas.plans.requesting import PublishedRequests, publish_requests
from firmatlas.plans.runs import Outcome, Run
from firmatlas.plans.worklist import Worklist
from firmatlas.settings import TARGET_CITIES, Level, GeocodingOrigin, Provider
from firmatlas.sources.scratch import pin

# Default fill stages to run before the geocoder lookup.
INITIAL_FILLS = (Level.SAME_ADDRESS,)

_POSTCODE_KEYS = ["cidade", "cep_norm"]
# Per-row size estimate, large enough for all candidate cache keys of a very long address.
_BYTES_PER_ATTEMPTED_ROW = 16 << 10


def geocode_from_cache(
    run: Run,
    pending: DataFrame,
    selected: DataFrame,
    cache: DataFrame,
    provider: Provider,
    limit: int | None,
) -> DataFrame:
    """Return ``pending`` with the first cache hit and the ``attempts`` count applied to the ``selected`` rows.

    ``limit`` is an upper bound on the number of selected rows.
    """

    def maybe_broadcast(df: DataFrame) -> DataFrame:
        return broadcast_if_small(df, limit * _BYTES_PER_ATTEMPTED_ROW) if limit else df

    candidates = requests.row_candidates(selected, provider)
    if limit:
        # Broadcast the few candidates and their hits to avoid shuffling the cache and the pending rows.
        candidates = pin(candidates.select("id", "pos", "cache_key"))
        cache = maybe_broadcast(with_keys_of(cache, candidates, "cache_key"))
    with_hits = pending.join(
        maybe_broadcast(requests.get_first_hits(candidates, ["id"], cache)),
        "id",
        "left",
    )
    return fills.place(with_hits, Level.EXACT, provider, run.time)


def publish_uncached_requests(
    worklist: Worklist, attempted: DataFrame, provider: Provider
) -> PublishedRequests:
    """Publish each attempted row's uncached requests that are more precise than its hit, or all if it has no hit."""
    return publish_requests(
        worklist.run,
        worklist.job,
        lambda: requests.row_candidates(attempted, provider).where(
            requests.needs_request()
        ),
    )


def geocode_rows(
    run: Run,
    replies: DataFrame | None = None,
    cities: Sequence[str] = TARGET_CITIES,
    provider: Provider = Provider.NOMINATIM,
    sampling: Sampling = Sampling.SEQUENTIAL,
    limit: int | None = None,
    first_fills: Collection[Level] = INITIAL_FILLS,
    centres: DataFrame | None = None,
) -> Outcome:
    """Try each pending row's candidate requests from most to least precise and store the first hit.

    ``sampling`` and ``limit`` control which rows are attempted. With ``centres``, rows without a hit fall back to their
    city centre. ``details`` holds the attempted rows with their ``attempts`` count.
    """
    cache = refresh_cache(run, replies)
    worklist = Worklist(run, "row-mode", run.registry_before("row-mode"), cities)
    run_fills(worklist, first_fills, centres)

    def geocode_selected(pending: DataFrame) -> DataFrame:
        selected = queues.select_pending_rows(pending, sampling, cities, limit)
        return geocode_from_cache(run, pending, selected, cache, provider, limit)

    step = worklist.advance(
        Level.EXACT,
        geocode_selected,
        processed=F.count("attempts"),
        attempts=F.sum("attempts"),
    )
    attempted = step.rows.where("attempts IS NOT NULL")
    published_requests = publish_uncached_requests(worklist, attempted, provider)
    if centres is not None:
        worklist.fill_centres(centres)
    return run.finish(
        "geocode rows",
        worklist.publish(),
        attempted,
        rows_processed=step.counts["processed"],
        attempts=step.counts["attempts"],
        rows_filled=worklist.placed,
        unanswered_requests=published_requests.size,
    )


def geocode_postcodes(
    run: Run,
    centres: DataFrame,
    replies: DataFrame | None = None,
    cities: Sequence[str] = TARGET_CITIES,
    provider: Provider = Provider.NOMINATIM,
    limit: int | None = None,
    first_fills: Collection[Level] = INITIAL_FILLS,
) -> Outcome:
    """Geocode each unlocated postal code once and assign its point to all its rows.

    The remaining rows fall back to the district and city fills.
    """
    cache = refresh_cache(run, replies)
    worklist = Worklist(
        run, "postcode-mode", run.registry_before("postcode-mode"), cities
    )
    run_fills(worklist, first_fills, centres)

    def lookup_postcodes() -> DataFrame:
        rows = worklist.pending.unionByName(
            worklist.located(), allowMissingColumns=True
        )
        unlocated = queues.find_unlocated_postcodes(rows, cities, limit)
        hits = requests.get_first_hits(
            requests.postcode_candidates(unlocated, provider), _POSTCODE_KEYS, cache
        )
        return unlocated.join(hits, _POSTCODE_KEYS)

    postcodes = run.save("postcodes", lookup_postcodes, {"resolved": F.count("point")})
    published_requests = publish_requests(
        run,
        worklist.job,
        lambda: requests.postcode_candidates(postcodes.rows, provider).where(
            requests.needs_request()
        ),
    )

    def assign_postcode_points(pending: DataFrame) -> DataFrame:
        joined = lookup(
            pending.withColumn("cep_norm", digits("cep")),
            postcodes.rows.select(*_POSTCODE_KEYS, "point"),
            _POSTCODE_KEYS,
        )
        return fills.place(
            joined.drop("cep_norm"),
            Level.POSTCODE,
            GeocodingOrigin.POSTCODE_LOOKUP,
            run.time,
        )

    worklist.advance(Level.POSTCODE, assign_postcode_points)
    run_fills(worklist, (Level.DISTRICT, Level.CITY), centres)
    return run.finish(
        "geocode postal codes",
        worklist.publish(),
        postcodes.rows,
        postcodes_tried=postcodes.counts["rows"],
        postcodes_resolved=postcodes.counts["resolved"],
        rows_filled=worklist.placed,
        unanswered_requests=published_requests.size,
    )
