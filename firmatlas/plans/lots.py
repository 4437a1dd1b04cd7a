"""Batched geocoding, for a limited request budget or a paid fallback provider."""

import math
from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.numbers import block_number
from firmatlas.functions.points import is_located
from firmatlas.operators import fills, queues
from firmatlas.operators.queues import Sampling
from firmatlas.plans.filling import run_fills
from firmatlas.plans.geocoding import (
    INITIAL_FILLS,
    geocode_rows,
    publish_uncached_requests,
    geocode_from_cache,
)
from firmatlas.plans.runs import Outcome, Run
from firmatlas.plans.worklist import FILLS, MEAN_FILLS, WORKING_COLUMNS, Worklist
from firmatlas.settings import TARGET_CITIES, Level, Provider
from firmatlas.sources.schemas import GEOCODING_COLUMNS
from firmatlas.sources.tables import WriteResult

# Default row limit and batch size for a budgeted run.
ROW_BUDGET, LOT_SIZE = 500, 100

_ATTEMPT_SCHEMA = "struct<tried_lot: bigint, attempts: int, cached: int>"


class _BatchGeocodingState:
    """A one-time snapshot of the pending rows' addresses, plus the changes made by each step."""

    def __init__(self, worklist: Worklist):
        self._work = worklist
        self._queue = worklist.run.save("lots-queue", lambda: worklist.pending).rows
        self._steps: list[WriteResult] = []

    def save(
        self, step: str, compute_changes: Callable[[], DataFrame]
    ) -> dict[str, int]:
        """Checkpoint the rows that a step attempted or located, and return their counts."""
        metrics = {
            "placed": F.count_if(is_located()),
            "last_lot": F.max("trial.tried_lot"),
        }
        name = f"lots-change-{len(self._steps) + 1}-{step}"
        self._steps.append(
            self._work.run.save(
                name,
                lambda: compute_changes().select(*WORKING_COLUMNS, "trial"),
                metrics,
            )
        )
        return self._steps[-1].counts

    def spread(self, level: Level) -> int:
        """Run the fill for ``level`` using all points known so far, and return the number of rows filled."""

        def fill_unlocated() -> DataFrame:
            newly_located = (
                self.changes().where(is_located()).withColumn("weight", F.lit(1))
            )
            sources = self._work.located(level).unionByName(
                newly_located, allowMissingColumns=True
            )
            rows = FILLS[level](
                self.without(is_located()), sources, self._work.run.time
            )
            return rows.where(is_located()).withColumn(
                "trial", F.lit(None).cast(_ATTEMPT_SCHEMA)
            )

        return self.save(level, fill_unlocated)["placed"]

    def changes(self) -> DataFrame:
        """Return the changes from all steps. A row may appear twice: as a failed attempt, then as a fill."""
        paths = [step.version.folder.path for step in self._steps]
        return self._queue.sparkSession.read.schema(self._steps[0].schema).parquet(
            *paths
        )

    def without(self, condition: Column) -> DataFrame:
        """Return the queued rows that have no change matching ``condition``."""
        return (
            self._queue.join(self.changes().where(condition), "id", "left_anti")
            if self._steps
            else self._queue
        )

    def applied_to(self, pending: DataFrame) -> DataFrame:
        """Return ``pending`` updated with the points found by all steps."""
        points = (
            self.changes()
            .where(is_located())
            .select("id", F.struct(*GEOCODING_COLUMNS).alias("point"))
        )
        column_updates = {name: F.col(f"point.{name}") for name in GEOCODING_COLUMNS}
        return fills.apply_points(pending.join(points, "id", "left"), column_updates)


def geocode_in_batches(
    run: Run,
    cities: Sequence[str] = TARGET_CITIES,
    provider: Provider = Provider.NOMINATIM,
    sampling: Sampling = Sampling.POPULAR_POSTCODE,
    row_limit: int | None = ROW_BUDGET,
    max_lots: int | None = None,
    lot_size: int = LOT_SIZE,
    spread: bool = True,
    first_fills: Collection[Level] = INITIAL_FILLS,
    centres: DataFrame | None = None,
) -> Outcome:
    """Geocode pending rows in batches until a limit is reached or no rows remain.

    With ``spread``, each batch's points are propagated by postal code and district. This removes whole areas from the
    queue, so the next batch covers other areas. Sequential batches without ``spread`` are independent and all run in
    one step. Uncached keys count as misses and are requested at the end. ``details`` holds the attempted rows with
    their batch number in ``tried_lot``.
    """
    cache = run.warehouse.cache.read()
    worklist = Worklist(run, "lots", run.registry_before("lots"), cities)
    run_fills(worklist, first_fills, centres)
    initial_fill_counts = dict(worklist.placed)
    if spread:
        worklist.condense_sources()
    state = _BatchGeocodingState(worklist)
    independent = Sampling(sampling) is Sampling.SEQUENTIAL and not spread

    def geocode_next_batch(batches_run: int, size: int | None) -> DataFrame:
        remaining = state.without(F.lit(True))
        if independent:
            selected = queues.build_row_queue(remaining, sampling, cities, size)
            batch_number = block_number("queue_pos", lot_size)
        else:
            selected = queues.select_pending_rows(remaining, sampling, cities, size)
            batch_number = F.lit(batches_run + 1)
        pending = selected.unionByName(remaining.limit(0), allowMissingColumns=True)
        attempted = geocode_from_cache(run, pending, selected, cache, provider, size)
        return attempted.withColumn(
            "trial", F.struct(batch_number, "attempts", "cached").cast(_ATTEMPT_SCHEMA)
        )

    batch_reports, batches_run, budget = (
        [],
        0,
        min(row_limit or math.inf, (max_lots or math.inf) * lot_size),
    )
    while (
        budget
        and batches_run < (max_lots or math.inf)
        and not (independent and batches_run)
    ):
        size = budget if independent else min(lot_size, budget)
        counts = state.save(
            Level.EXACT,
            partial(
                geocode_next_batch, batches_run, None if size == math.inf else size
            ),
        )
        if not counts["rows"]:
            break
        batches_run, budget = counts["last_lot"], budget - counts["rows"]
        # If the mean fills matched no rows last time, they can only match now if this batch added a point.
        should_propagate = spread and (
            counts["placed"] or not batch_reports or batch_reports[-1]["spread"]
        )
        propagated_count = sum(map(state.spread, MEAN_FILLS)) if should_propagate else 0
        batch_reports.append(
            {
                "tried": counts["rows"],
                "hits": counts["placed"],
                "spread": propagated_count,
            }
        )

    worklist.advance("found", state.applied_to)
    attempted = (
        state.changes().where("trial IS NOT NULL").select(*WORKING_COLUMNS, "trial.*")
    )
    published_requests = publish_uncached_requests(worklist, attempted, provider)
    report = {
        "rows_filled": initial_fill_counts,
        "lots_run": batches_run,
        "lots": batch_reports,
        "unanswered_requests": published_requests.size,
    }
    return run.finish("geocode in lots", worklist.publish(), attempted, **report)


def geocode_with_fallback_provider(
    run: Run,
    replies: DataFrame | None = None,
    cities: Sequence[str] = TARGET_CITIES,
    free_provider: Provider = Provider.NOMINATIM,
    paid_provider: Provider = Provider.GOOGLE,
    intermediate_fills: Collection[Level] = (Level.SAME_ADDRESS, Level.POSTCODE),
    lot_size: int = LOT_SIZE,
) -> Outcome:
    """Geocode all pending rows with the free provider, run the fills, then use the paid provider for the rest.

    ``details`` holds the rows attempted with the paid provider, with their batch number in ``tried_lot``.
    """
    free_result = geocode_rows(run, replies, cities, free_provider)
    paid_result = geocode_in_batches(
        run,
        cities,
        paid_provider,
        Sampling.SEQUENTIAL,
        None,
        lot_size=lot_size,
        spread=False,
        first_fills=intermediate_fills,
    )
    return run.finish(
        "geocode twice",
        paid_result.rows,
        paid_result.details,
        free=free_result.report,
        paid=paid_result.report,
    )
