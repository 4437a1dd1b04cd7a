"""Incrementally assign pending rows their best geocoder hit as both the replies and the rows change.

A row's coordinates are always recomputed from its current address and the cache. The watch list only identifies the
rows that a reply affects. It is stored by cache key, so a batch reads only the entries for its own keys.
"""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.points import in_cities, is_pending
from firmatlas.operators import fills, requests
from firmatlas.operators.cache import CACHE_COLUMNS, is_hit
from firmatlas.operators.joins import lookup, with_keys_of
from firmatlas.operators.replies import get_earliest_replies, parse_replies
from firmatlas.plans.loading import last_stored_id, last_id_metrics
from firmatlas.plans.runs import Run
from firmatlas.settings import Level, Provider
from firmatlas.sources.inputs import create_empty_df
from firmatlas.sources.schemas import (
    GEOCODING_COLUMNS,
    POINT_COLUMNS,
    PRECISION_COLUMNS,
    REGISTRY_COLUMNS,
    GEOCODED_AT_COLUMN,
    string_schema,
)
from firmatlas.sources.scratch import pin
from firmatlas.sources.tables import Table, WriteResult
from firmatlas.sources.warehouse import Warehouse
from firmatlas.streaming.batches import upsert_batch_once

OPEN_REQUESTS = "open_requests"

_HIT_COLUMNS = ("id", "pos", *POINT_COLUMNS, "reply_id")
_INITIAL_STATE_SCHEMA = "cache_key string"


def placements(warehouse: Warehouse) -> Table:
    """Return the table of each row's best hit and the ``former`` values it replaced. A null ``pos`` means reverted."""
    point_fields = "latitude double, longitude double"
    former_type = f"struct<{point_fields}, {string_schema(*PRECISION_COLUMNS)}, {GEOCODED_AT_COLUMN} timestamp>"
    return warehouse.table(
        "placements",
        "id",
        schema=f"id bigint, pos int, {point_fields}, reply_id bigint, former {former_type}",
    )


def get_current_hits(warehouse: Warehouse) -> DataFrame:
    """Return the hits in ``placements`` that have not been reverted."""
    return placements(warehouse).read().where("pos IS NOT NULL").select(*_HIT_COLUMNS)


def watch_list(warehouse: Warehouse) -> Table:
    """Return the table of request keys that rows depend on. A key is ``needed`` if its reply could improve the row."""
    return warehouse.table(
        "watch_list",
        "cache_key",
        "id",
        schema="cache_key string, id bigint, needed boolean",
    )


def deciding_answers(replies: DataFrame) -> DataFrame:
    """Return the earliest reply so far for each key in a stream. State holds the parsed fields, not the raw body."""
    return get_earliest_replies(
        parse_replies(replies).select(*CACHE_COLUMNS, "received_at")
    ).select(*CACHE_COLUMNS)


class IncrementalGeocoder:
    """The steps of a streaming job, named ``job_name``, that geocodes the pending rows of the given cities.

    Steps are idempotent: each persists its planned changes first and then writes every table at most once, so it can be
    retried after a failure at any point. The ``open_requests`` table holds the distinct keys that some row still needs.

    The first batch runs a full refresh, as does the next batch after another job modifies the registry or the cache.
    Rows geocoded by that job are no longer watched, and rows whose address it changed drop their old keys. The batch's
    own changes are applied in the same pass, so no row is geocoded twice and no table is written twice.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        job_name: str,
        cities: Sequence[str],
        provider: Provider,
    ):
        self.warehouse = warehouse
        self.provider = provider
        self.run = Run(warehouse, job_name)
        self.is_waiting = is_pending() & in_cities(cities)
        self._first_cache = self.run.remember(
            "first-cache", warehouse.cache.version_number
        )
        self._known_versions, self._take_in = self._versions(), self._take_in_step()

    def answers(self, replies: DataFrame) -> DataFrame:
        """Return the ``deciding_answers`` stream. If a full refresh is due, it triggers a batch even without replies."""
        spark = self.warehouse.spark
        trigger_table = Table(self.run.folder / "starts")
        # A new file triggers a batch even when it has no rows.
        self.run.publish(
            trigger_table,
            self._take_in,
            lambda: create_empty_df(spark, _INITIAL_STATE_SCHEMA),
        )
        trigger_df = spark.readStream.schema(_INITIAL_STATE_SCHEMA).parquet(
            trigger_table.versions.folder.path, recursiveFileLookup=True
        )
        return trigger_df.unionByName(
            deciding_answers(replies), allowMissingColumns=True
        )

    def place(
        self,
        label: str,
        replies_df: DataFrame,
        get_matched_rows: Callable[[], DataFrame] | None = None,
        load: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Cache a batch's replies, then geocode the registry rows they affect and those from ``get_matched_rows``.

        Previous hits on these rows are reverted, ``load`` is applied, and each row is assigned its best hit.
        """
        registry = self.warehouse.registry
        if self._versions() != self._known_versions:
            self._take_in = self._take_in_step()
        new_replies_df = self._record(label, replies_df)

        def compute_updates() -> DataFrame:
            affected_df = (
                self._woken(new_replies_df)
                if self.run.recall(self._take_in)
                else self._all_concerned()
            )
            # Rows are clustered by city, so without a shuffle a few tasks would compute all the keys.
            affected_df = (
                affected_df.union(get_matched_rows()).repartition("id").distinct()
                if get_matched_rows
                else affected_df.repartition("id")
            )
            return self._decided(pin(affected_df), load)

        if not registry.find(label):
            changed_df = self.run.publish(
                self._saved(label), f"{label}.{self._take_in}", compute_updates
            ).rows.where("differs")
            registry.amend(
                changed_df.select(*REGISTRY_COLUMNS),
                label,
                last_id_metrics(last_stored_id(registry)),
            )
        geocoded_df = WriteResult(self._saved(label).versions.latest()).rows
        point_columns = {
            name: F.when(F.col("pos").isNotNull(), F.col(name))
            for name in POINT_COLUMNS
        }
        hits_df = (
            geocoded_df.where("pos IS NOT NULL OR had_hit")
            .withColumns(point_columns)
            .select(*_HIT_COLUMNS, "former")
        )
        upsert_batch_once(placements(self.warehouse), label, lambda: hits_df)
        self._known_versions = self._versions()
        return geocoded_df

    def is_taking_in(self, label: str) -> bool:
        """Return whether the batch ran a full refresh that ``watch`` has not yet completed."""
        return not self.run.recall(self._step_of(label))

    def watch(
        self, label: str, rows: DataFrame, obsolete_entries_df: DataFrame | None = None
    ) -> None:
        """Sync the watch list and the open requests with the geocoded rows, and delete obsolete entries."""
        watch_table = watch_list(self.warehouse)
        requests_table = self._open_requests
        entries_df = _explode_request_keys(rows)
        if self.is_taking_in(label):
            if not requests_table.find(label):
                requests_table.publish(
                    _build_needed_requests(
                        (
                            watch_table.find(label)
                            or watch_table.publish(entries_df, label)
                        ).rows
                    ),
                    label,
                )
            self.run.remember(self._step_of(label), lambda: label)
        if not watch_table.find(label):
            watch_table.amend(entries_df, label, removed=obsolete_entries_df)
        if not requests_table.find(label):
            keys_df = entries_df.select("cache_key")
            keys_df = pin(
                (
                    keys_df
                    if obsolete_entries_df is None
                    else keys_df.union(obsolete_entries_df.select("cache_key"))
                ).distinct()
            )
            requests_table.amend(
                pin(
                    _build_needed_requests(
                        with_keys_of(watch_table.read(), keys_df, "cache_key")
                    )
                ),
                label,
                removed=keys_df,
            )

    def _record(self, label: str, replies_df: DataFrame) -> DataFrame:
        """Cache and return the replies, excluding keys that were already cached when the job first started."""
        cache = self.warehouse.cache
        preexisting_df = with_keys_of(
            cache.read(as_of=self._first_cache), replies_df, "cache_key"
        )
        new_replies_df = pin(replies_df.join(preexisting_df, "cache_key", "anti"))
        if not cache.find(label):
            cache.amend(new_replies_df, label)
        return new_replies_df

    def _woken(self, replies_df: DataFrame) -> DataFrame:
        affected_ids_df = pin(
            with_keys_of(
                watch_list(self.warehouse).read(), replies_df, "cache_key"
            ).select("id")
        )
        return with_keys_of(self.warehouse.registry.read(), affected_ids_df, "id")

    def _all_concerned(self) -> DataFrame:
        registry = self.warehouse.registry
        geocoded_df = with_keys_of(
            registry.read(), get_current_hits(self.warehouse), "id"
        )
        return (
            registry.read()
            .where(self.is_waiting)
            .union(geocoded_df.where(~self.is_waiting))
        )

    def _take_in_step(self) -> str:
        """Return a step name identifying other jobs' latest writes. The run records it after the full refresh."""
        return f"take-in-{self._last_foreign(self.warehouse.registry)}-{self._last_foreign(self.warehouse.cache)}"

    def _saved(self, label: str) -> Table:
        """Return the table of a batch's planned changes, recomputed if another job writes before the registry commit."""
        return Table(self.run.folder / label)

    def _step_of(self, label: str) -> str:
        return self._saved(label).versions.latest().label.rpartition(".")[2]

    @property
    def _open_requests(self) -> Table:
        return self.warehouse.table(OPEN_REQUESTS, "cache_key")

    def _versions(self) -> tuple[int, int]:
        return (
            self.warehouse.registry.version_number(),
            self.warehouse.cache.version_number(),
        )

    def _last_foreign(self, table: Table) -> int:
        """Return the number of the latest version written by another job."""
        label_prefix = self.run.label("")
        return next(
            (
                version.number
                for version in table.versions.newest_first()
                if not version.label.startswith(label_prefix)
            ),
            0,
        )

    def _decided(
        self, stored: DataFrame, load: Callable[[DataFrame], DataFrame] | None
    ) -> DataFrame:
        """Return the updated rows with their hit, their request ``keys`` and a ``differs`` flag marking changed rows."""
        row_values = F.struct(
            *(name for name in REGISTRY_COLUMNS if name != GEOCODED_AT_COLUMN)
        )
        previous_hits_df = with_keys_of(
            placements(self.warehouse).read().where("pos IS NOT NULL"), stored, "id"
        )
        baseline_df = stored.join(
            previous_hits_df.select(
                "id", F.struct(*POINT_COLUMNS).alias("given"), "former"
            ),
            "id",
            "left",
        )
        is_exact_from_provider = (F.col("geocoding_nivel") == Level.EXACT) & (
            F.col("geocoding_origem") == self.provider
        )
        matches_previous_hit = (
            F.struct(*POINT_COLUMNS) == F.col("given")
        ) & is_exact_from_provider
        original_values = F.when(matches_previous_hit, F.col("former")).otherwise(
            F.struct(*GEOCODING_COLUMNS)
        )
        restored_columns = {name: original_values[name] for name in GEOCODING_COLUMNS}
        baseline_df = pin(
            baseline_df.withColumns(
                {
                    "stored": row_values,
                    "had_hit": F.col("given").isNotNull(),
                    **restored_columns,
                }
            )
        )

        loaded_df = (
            pin(load(baseline_df.select(*REGISTRY_COLUMNS)))
            if load
            else baseline_df.select(*REGISTRY_COLUMNS)
        )
        with_hits_df = loaded_df.join(
            self._best_hits(loaded_df.where(self.is_waiting)), "id", "left"
        )
        with_hits_df = with_hits_df.withColumn("former", F.struct(*GEOCODING_COLUMNS))
        geocoded_df = fills.place(
            with_hits_df, Level.EXACT, self.provider, datetime.now(UTC)
        )
        comparison_df = geocoded_df.join(
            baseline_df.select("id", "stored", "had_hit"), "id", "left"
        )
        return comparison_df.withColumn(
            "differs", ~row_values.eqNullSafe(F.col("stored"))
        ).drop("stored")

    def _best_hits(self, pending_df: DataFrame) -> DataFrame:
        candidates_df = pin(
            requests.row_candidates(pending_df, self.provider).select(
                "id", "pos", "cache_key"
            )
        )
        cache_entries_df = with_keys_of(
            self.warehouse.cache.read(), candidates_df, "cache_key"
        ).withColumn("is_hit", is_hit())
        hit_pos = F.when(F.col("is_hit"), F.col("pos"))
        # The lookup spreads a row's keys across partitions, so partial aggregation would add a sort and reduce little.
        best_hits_df = (
            lookup(candidates_df, cache_entries_df, "cache_key")
            .repartition("id")
            .groupBy("id")
            .agg(
                F.min(hit_pos).alias("pos"),
                F.min_by(F.struct("place.latitude", "place.longitude"), hit_pos).alias(
                    "point"
                ),
                F.min_by("reply_id", hit_pos).alias("reply_id"),
                F.collect_list(F.struct("cache_key", "pos", "is_hit")).alias("keys"),
            )
        )
        needed_expr = "one.is_hit IS NULL AND (pos IS NULL OR one.pos < pos) AS needed"
        return best_hits_df.withColumn(
            "keys",
            F.expr(
                f"transform(keys, one -> struct(one.cache_key AS cache_key, {needed_expr}))"
            ),
        )


def _explode_request_keys(rows: DataFrame) -> DataFrame:
    return rows.select("id", F.inline("keys")).select("cache_key", "id", "needed")


def _build_needed_requests(entries_df: DataFrame) -> DataFrame:
    return requests.with_request_details(
        entries_df.where("needed").select("cache_key").distinct()
    )
