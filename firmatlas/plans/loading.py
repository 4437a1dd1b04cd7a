"""Create the registry table and upsert rows into it."""

from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.errors import WarehouseError
from firmatlas.operators import upsert
from firmatlas.plans.runs import Outcome, Run
from firmatlas.sources.layouts import Buckets, Layout
from firmatlas.sources.tables import MetricColumns, Table, Validator, WriteResult


class Purpose(StrEnum):
    """The workload that the registry's storage layout is optimized for."""

    SEARCHES = "searches"
    """Clustered by city and location, so searches scan little data."""
    LOADS = "loads"
    """Bucketed by cnpj, so a load of any size shuffles only the incoming rows."""


def verify_unique_cnpj(registry: DataFrame) -> None:
    """Raise ``WarehouseError`` if a non-null cnpj is duplicated."""
    if duplicate := upsert.find_duplicate_cnpj(registry).first():
        raise WarehouseError(f"cnpj {duplicate.cnpj!r} is stored more than once")


def last_id_metrics(last_id: int) -> MetricColumns:
    """Return write metrics for the insert count and the maximum id, so the next write need not scan for it."""
    return {
        "last_id": F.greatest(F.max("id"), F.lit(last_id)),
        "inserted": F.count_if(F.col("id") > last_id),
    }


def last_stored_id(registry: Table) -> int:
    """Return the id high-water mark, after which new rows are numbered."""
    latest_version = registry.versions.latest()
    return (
        latest_version and WriteResult(latest_version).counts.get("last_id")
    ) or upsert.get_max_id(registry.read())


def prepare_registry(run: Run, target_layout: Purpose | None = None) -> Outcome:
    """Create or migrate the registry: add missing columns, deduplicate by cnpj and apply ``target_layout``.

    Without ``target_layout`` the current layout is kept, initially ``SEARCHES``. The bucket count scales with the table
    size and small files left by repeated writes are merged, so this also serves as the compaction job.
    """
    table = run.warehouse.registry
    snapshot = run.registry_before("prepare")

    def resolve_layout() -> Layout:
        is_bucketed = (
            Purpose(target_layout) is Purpose.LOADS
            if target_layout
            else isinstance(table.current_layout(), Buckets)
        )
        return table.buckets_for(snapshot.count()) if is_bucketed else table.layout

    def write(label: str, validator: Validator) -> WriteResult:
        return table.publish(
            upsert.deduplicate_by_cnpj(snapshot)[0],
            label,
            last_id_metrics(0),
            validator,
            resolve_layout(),
        )

    write_result = run.write_registry("prepare", write, verify_unique_cnpj)
    return run.finish(
        "prepare registry",
        table.read(as_of=write_result.version.number),
        rows_stored=write_result.counts["rows"],
    )


def load_rows(run: Run, staged: DataFrame, keep_coordinates: bool = False) -> Outcome:
    """Deduplicate the registry and upsert the staged rows by cnpj.

    Rows with an id up to the reported ``last_stored_id`` already existed; the others were inserted.
    """
    table = run.warehouse.registry
    registry = run.registry_before("load")
    last_id = run.remember("last-stored-id", lambda: last_stored_id(table))
    if run.remember(
        "load-in-place", lambda: isinstance(table.current_layout(), Buckets)
    ):
        return _load_in_place(run, staged, last_id, keep_coordinates)

    metrics = {
        "updated": F.expr("count_if(old_id IS NOT NULL AND staged IS NOT NULL)"),
        "inserted": F.expr("count_if(old_id IS NULL)"),
        "duplicates_removed": F.expr("sum(greatest(n_stored - 1, 0))"),
    }
    plan = run.save("load-plan", lambda: upsert.plan_upsert(registry, staged), metrics)

    def apply_plan() -> DataFrame:
        return upsert.apply_upsert(registry, plan.rows, last_id, keep_coordinates)

    counts = {name: plan.counts[name] for name in metrics}
    loaded_count = counts["updated"] + counts["inserted"]
    rows = run.update_registry(
        "load", apply_plan, upsert.get_affected_ids(registry, plan.rows, last_id)
    )
    return run.finish(
        "load",
        rows,
        plan.rows,
        rows_loaded=loaded_count,
        **counts,
        last_stored_id=last_id,
    )


def _load_in_place(
    run: Run, staged: DataFrame, last_id: int, keep_coordinates: bool
) -> Outcome:
    """Upsert into a bucketed registry, which is already unique by cnpj. Planning does not read the stored rows."""
    table = run.warehouse.registry
    plan = run.save(
        "load-plan", lambda: upsert.plan_upsert(table.read().limit(0), staged)
    )
    incoming = run.save(
        "load-rows", lambda: upsert.get_inserted_rows(plan.rows, last_id)
    ).rows
    merge_fn = partial(upsert.merge_in_place, keep_coordinates=keep_coordinates)

    def write(label: str, validator: Validator) -> WriteResult:
        return table.merge(
            incoming, merge_fn, label, last_id_metrics(last_id), validator
        )

    write_result = run.write_registry("load", write)
    loaded_count = plan.counts["rows"]
    inserted_count = write_result.counts["inserted"]
    counts = {
        "rows_loaded": loaded_count,
        "updated": loaded_count - inserted_count,
        "inserted": inserted_count,
        "duplicates_removed": 0,
    }
    return run.finish(
        "load",
        table.read(as_of=write_result.version.number),
        plan.rows,
        **counts,
        last_stored_id=last_id,
    )
