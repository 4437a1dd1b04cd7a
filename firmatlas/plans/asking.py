"""Send geocoding requests while minimising the number of API calls."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from time import monotonic

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.operators import queues, requests
from firmatlas.operators.cache import CACHE_COLUMNS, is_hit
from firmatlas.operators.joins import lookup
from firmatlas.operators.ranking import add_global_row_number
from firmatlas.operators.replies import get_earliest_replies, parse_replies
from firmatlas.plans.caching import add_cache_entries
from firmatlas.plans.requesting import publish_keys, get_replies_table
from firmatlas.plans.runs import Outcome, Run
from firmatlas.settings import TARGET_CITIES, Provider
from firmatlas.sources.geocoder import Geocoder
from firmatlas.sources.inputs import create_empty_df
from firmatlas.sources.schemas import SCHEMAS
from firmatlas.sources.scratch import checkpoint_with_metrics

# Replies are committed per batch, so an interruption loses at most one batch. A batch is this many calls, or about this
# many seconds of calls if the service is faster: each commit costs a Spark job and a table version, whatever its size.
CALLS_PER_BATCH = 1000
SECONDS_PER_BATCH = 20

_MAX_BATCH_GROWTH = 4


def send_requests(
    run: Run,
    request_table: DataFrame,
    geocoder: Geocoder,
    limit: int | None = None,
    again: bool = False,
    calls_per_lot: int | None = None,
) -> Outcome:
    """Call the geocoder for each of its requests that has no recorded reply yet, making at most ``limit`` calls.

    Rerunning after an interruption resumes with the remaining requests. Set ``again`` to retry earlier failures by
    ignoring replies recorded before this run. The result's rows contain all recorded replies.

    The batch size adapts to the service's throughput. ``calls_per_lot`` sets a fixed size instead, which caps the
    number of calls repeated after an interruption.
    """
    replies_table = get_replies_table(run.warehouse)
    replies = replies_table.read()
    last_id = replies.agg(F.max("reply_id")).first()[0] or 0
    if again:
        replies = replies.where(
            F.col("reply_id") > run.remember("last-reply-before", lambda: last_id)
        )
    provider_requests = request_table.where(F.col("provider") == geocoder.provider)
    pending = provider_requests.join(
        replies.select("cache_key").distinct(), "cache_key", "left_anti"
    )
    order = (
        [F.asc_nulls_last("queue_pos"), "cache_key"]
        if "queue_pos" in pending.columns
        else ["cache_key"]
    )
    queue = add_global_row_number(pending, order, "turn").withColumn(
        "reply_id", F.col("turn") + last_id
    )
    # Checkpointing materialises ``turn`` as a plain column, so each batch can be read without scanning the others.
    queue, counts = checkpoint_with_metrics(
        queue.where(F.col("turn") <= limit) if limit else queue
    )
    for start, end in _iter_batch_ranges(counts["rows"], calls_per_lot):
        batch = queue.where(F.col("turn").between(start, end))
        replies_table.append(geocoder.ask(batch), run.label("send"))
    return run.finish("send requests", replies_table.read(), calls=counts["rows"])


def _iter_batch_ranges(calls: int, fixed_size: int | None) -> Iterator[tuple[int, int]]:
    """Yield each batch's inclusive ``turn`` range. Unless fixed, the size adapts to the previous batch's duration."""
    offset = 0
    batch_size = CALLS_PER_BATCH if fixed_size is None else fixed_size
    if batch_size < 1:
        raise ValueError(f"a lot must have at least 1 call, not {batch_size}")
    while offset < calls:
        start_time = monotonic()
        yield offset + 1, offset + batch_size
        offset += batch_size
        if fixed_size is None:
            elapsed_seconds = max(
                monotonic() - start_time, SECONDS_PER_BATCH / _MAX_BATCH_GROWTH
            )
            batch_size = max(
                int(batch_size * SECONDS_PER_BATCH / elapsed_seconds), CALLS_PER_BATCH
            )


def _get_next_requests(candidates: DataFrame, answers: DataFrame) -> DataFrame:
    """Select each row's first unanswered key, unless an earlier candidate was a hit, and count the rows per key."""
    return (
        lookup(candidates, answers.select("cache_key", "is_hit"), "cache_key")
        .where("is_hit IS NOT FALSE")
        .groupBy("id")
        .agg(F.expr("min_by(IF(is_hit, NULL, cache_key), pos)").alias("cache_key"))
        .dropna()
        .groupBy("cache_key")
        .agg(F.count("*").alias("n_rows"))
    )


def _fetch_round_entries(
    asked: DataFrame, answer: Callable[[DataFrame], DataFrame], round_no: int
) -> DataFrame:
    replies = lookup(answer(asked), asked.select("cache_key"), "cache_key", "left_semi")
    entries = asked.join(
        parse_replies(get_earliest_replies(replies)), "cache_key", "left"
    )
    return entries.select(
        *CACHE_COLUMNS,
        F.lit(round_no).alias("round_no"),
        "n_rows",
        is_hit().alias("is_hit"),
    )


def request_in_rounds(
    run: Run,
    answer: Callable[[DataFrame], DataFrame],
    cities: Sequence[str] = TARGET_CITIES,
    provider: Provider = Provider.NOMINATIM,
) -> Outcome:
    """Send each pending row's most specific request first, falling back to a coarser one only if all earlier ones missed.

    ``answer`` takes a request table and returns replies, either prerecorded or from ``send_requests``. A key that gets
    no reply is cached as a miss. The result has one row per requested key.
    """
    warehouse = run.warehouse

    def get_unresolved_candidates() -> DataFrame:
        candidates = requests.row_candidates(
            queues.select_pending_rows(warehouse.registry.read(), cities=cities),
            provider,
        )
        states = requests.with_candidate_states(
            candidates, ["id"], warehouse.cache.read()
        )
        return states.where("to_ask").select("id", "pos", "cache_key")

    candidates = run.save("open-candidates", get_unresolved_candidates).rows
    answers = create_empty_df(
        warehouse.spark,
        f"{SCHEMAS['geocode_cache']}, round_no int, n_rows bigint, is_hit boolean",
    )
    keys_per_round = []
    for round_no in range(1, requests.MAX_CANDIDATES + 1):
        round_requests = publish_keys(
            run, f"ask-{round_no}", partial(_get_next_requests, candidates, answers)
        )
        if not round_requests.size:
            break
        new_entries = run.save(
            f"answers-{round_no}",
            partial(_fetch_round_entries, round_requests.rows, answer, round_no),
        ).rows
        add_cache_entries(run, f"answers-{round_no}", new_entries)
        answers = answers.unionByName(new_entries)
        keys_per_round.append(round_requests.size)
    return run.finish("ask in rounds", answers, keys_asked=keys_per_round)
