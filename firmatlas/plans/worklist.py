"""Shared logic for jobs that assign coordinates to pending rows in multiple steps."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.points import in_cities, is_located, is_pending
from firmatlas.operators import fills
from firmatlas.operators.queues import QUEUE_COLUMNS
from firmatlas.plans.runs import Run
from firmatlas.settings import Level
from firmatlas.sources.schemas import GEOCODING_COLUMNS
from firmatlas.sources.tables import WriteResult

FILLS = {
    Level.SAME_ADDRESS: fills.fill_same_address,
    Level.POSTCODE: fills.fill_postcode_mean,
    Level.DISTRICT: fills.fill_district_mean,
}
MEAN_FILLS = (Level.POSTCODE, Level.DISTRICT)

# The only columns a step needs: the row's identifiers, address and geocoding result.
WORKING_COLUMNS = (*QUEUE_COLUMNS, *GEOCODING_COLUMNS)


class Worklist:
    """Track the pending rows of the given cities through a sequence of geocoding steps.

    Each step reads the ``WORKING_COLUMNS`` of the rows that are still pending and checkpoints them, located or not.
    The output therefore shrinks from step to step, and a restart skips completed steps. Name, activity and contact
    columns stay in the registry until the coordinates are joined back at the end.
    """

    def __init__(self, run: Run, job: str, registry: DataFrame, cities: Sequence[str]):
        self.run = run
        self.job = job
        self.placed: dict[str, int] = {}
        in_scope = in_cities(cities)
        self._untouched = registry.where(~(in_scope & is_pending()))
        self._sources = registry.where(in_scope & is_located()).withColumn(
            "weight", F.lit(1)
        )
        self._condensed: DataFrame | None = None
        self._steps: list[WriteResult] = []
        self._exhausted: set[Level] = set()
        self._whole_pending = registry.where(in_scope & is_pending())
        self.pending = self._whole_pending.select(*WORKING_COLUMNS)

    def advance(
        self, step: str, transform: Callable[[DataFrame], DataFrame], **counts: Column
    ) -> WriteResult:
        """Apply ``transform`` to the pending rows and save its output. It must return every row and may add columns."""
        counts["placed"] = F.count_if(is_located())
        result = self.run.save(
            f"{self.job}-{len(self._steps) + 1}-{step}",
            lambda: transform(self.pending),
            counts,
        )
        self._steps.append(result)
        self.placed[str(step)] = self.placed.get(step, 0) + result.counts["placed"]
        if result.counts["placed"]:
            self._exhausted.clear()
        self.pending = result.rows.where(is_pending())
        return result

    def fill(self, level: Level) -> int:
        """Fill coordinates from located rows, including those of earlier steps, and return the number of rows filled.

        A fill is idempotent, so it is not repeated until another step has located a row.
        """
        if level in self._exhausted:
            return 0
        result = self.advance(
            level,
            lambda pending_df: FILLS[level](
                pending_df, self.located(level), self.run.time
            ),
        )
        self._exhausted.add(level)
        return result.counts["placed"]

    def fill_centres(self, centres_df: DataFrame) -> None:
        """Fill the remaining pending rows with the coordinates of their city centre."""
        self.advance(
            Level.CITY,
            lambda pending_df: fills.fill_city_centre(
                pending_df, centres_df, self.run.time
            ),
        )

    def condense_sources(self) -> None:
        """Pre-aggregate the initially located rows so that the mean fills share a single scan of them."""
        self._condensed = self.run.save(
            f"{self.job}-sources", lambda: fills.preaggregate_points(self._sources)
        ).rows

    def located(self, fill_level: Level | None = None) -> DataFrame:
        """Return the cities' rows that have coordinates so far. For a mean fill, they may be pre-aggregated."""
        sources_df = (
            self._condensed
            if fill_level in MEAN_FILLS and self._condensed is not None
            else self._sources
        )
        if not self._steps:
            return sources_df
        return sources_df.unionByName(
            self._placed().withColumn("weight", F.lit(1)), allowMissingColumns=True
        )

    def worked(self) -> DataFrame:
        """Return the current state of the initially pending rows, including any columns added by the steps."""
        return self._placed().unionByName(self.pending) if self._steps else self.pending

    def table(self, mark_legacy: bool = True) -> DataFrame:
        """Return the full updated registry, optionally marking points without a geocoding level as legacy."""
        untouched_df = (
            fills.mark_legacy_points(self._untouched, self.run.time)
            if mark_legacy
            else self._untouched
        )
        points_df = self.worked().select("id", *GEOCODING_COLUMNS)
        return untouched_df.unionByName(
            self._whole_pending.drop(*GEOCODING_COLUMNS).join(points_df, "id")
        )

    def publish(
        self, extra_changed_df: DataFrame | None = None, mark_legacy: bool = True
    ) -> DataFrame:
        """Publish ``table`` as the registry and read it back.

        ``extra_changed_df`` lists any other rows that the job updated or deleted.
        """
        changed_dfs = [self.worked().where(is_located())]
        changed_dfs += [self._untouched.where(fills.is_legacy())] if mark_legacy else []
        changed_dfs += [] if extra_changed_df is None else [extra_changed_df]
        changed_ids_df = reduce(
            DataFrame.union, (df.select("id") for df in changed_dfs)
        )
        return self.run.update_registry(
            self.job, lambda: self.table(mark_legacy), changed_ids_df
        )

    def _placed(self) -> DataFrame:
        steps_to_read = [
            step for step in self._steps if step.counts["placed"]
        ] or self._steps[-1:]
        paths = [step.version.folder.path for step in steps_to_read]
        return (
            self.run.warehouse.spark.read.schema(self._steps[-1].schema)
            .parquet(*paths)
            .where(is_located())
        )
