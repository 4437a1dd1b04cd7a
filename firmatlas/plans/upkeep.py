"""Registry maintenance jobs. Unlike a load, these can also delete rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.operators import keys, syncing, upsert
from firmatlas.operators.records import MonthlyFiles, get_latest_month, of_month
from firmatlas.plans.building import build_by_file, load_built_rows
from firmatlas.plans.loading import last_stored_id, verify_unique_cnpj
from firmatlas.plans.runs import Outcome, Run
from firmatlas.settings import REGIONAL_FILTER, Selection
from firmatlas.sources.schemas import REGISTRY_COLUMNS, SCHEMAS
from firmatlas.sources.tables import Table
from firmatlas.sources.warehouse import Warehouse


def retired_rows(warehouse: Warehouse) -> Table:
    """Return the archive table of rows deleted from the registry, each with the ``month`` that listed it as closed."""
    return warehouse.table(
        "retired_rows", "cnpj", "month", schema=f"{SCHEMAS['registry']}, month string"
    )


def registry_changes(warehouse: Warehouse) -> Table:
    """Return the change log of rows inserted, updated, moved or retired per ``month``, for syncing downstream copies."""
    schema = f"{SCHEMAS['registry']}, action string, month string"
    return warehouse.table("registry_changes", "cnpj", "month", schema=schema)


def key_quarantine(warehouse: Warehouse) -> Table:
    """Return the table of merged duplicates, with their original values and the surviving id in ``replaced_by``."""
    return warehouse.table(
        "key_quarantine", "id", schema=f"{SCHEMAS['registry']}, replaced_by bigint"
    )


def sync_month(
    run: Run,
    files: MonthlyFiles,
    month: str | None = None,
    build_filter: Selection = REGIONAL_FILTER,
) -> Outcome:
    """Incrementally sync the registry with a monthly snapshot, by default the latest.

    Unlike a load, this keeps the coordinates of unchanged addresses, clears the coordinates and geocoding level of
    moved establishments, and retires closed ones. The archive and change log are written before the registry, so no
    row is ever lost. The result's ``details`` holds the rows of ``syncing.plan_monthly_sync``; all others are untouched.
    """
    built_df = load_built_rows(run, month)
    if built_df is None:
        built_df = build_by_file(run, files, month, build_filter).rows
    month = run.recall("month")
    warehouse = run.warehouse
    registry_df, duplicates_df = upsert.deduplicate_by_cnpj(run.registry_before("sync"))

    def get_max_used_id() -> int:
        return max(
            last_stored_id(warehouse.registry),
            upsert.get_max_id(retired_rows(warehouse).read()),
        )

    last_id = run.remember("last-stored-id", get_max_used_id)
    establishments_df = of_month(files.establishments, month)
    metrics = {
        action: F.count_if(F.col("action") == action) for action in syncing.ACTIONS
    }
    metrics["points_kept"] = F.expr(
        "count_if(had_point AND action IN ('updated', 'same'))"
    )
    metrics["points_cleared"] = F.expr("count_if(had_point AND action = 'moved')")
    actions = run.save(
        "sync",
        lambda: syncing.plan_monthly_sync(
            registry_df, built_df, establishments_df, last_id
        ),
        metrics,
    )

    changes_df = actions.rows.where("action != 'same'").select(
        *REGISTRY_COLUMNS, "action", F.lit(month).alias("month")
    )
    run.amend(
        retired_rows(warehouse),
        "sync",
        changes_df.where("action = 'retired'").drop("action"),
    )
    run.amend(registry_changes(warehouse), "sync", changes_df)

    def build_registry() -> DataFrame:
        upserts_df = changes_df.where("action != 'retired'").select(*REGISTRY_COLUMNS)
        return registry_df.join(changes_df, "id", "anti").union(upserts_df)

    published_df = run.update_registry(
        "sync",
        build_registry,
        changes_df.select("id").union(duplicates_df.select("id")),
    )
    report = {name: actions.counts[name] for name in metrics}
    untouched_count = published_df.count() - actions.counts["rows"] + report["retired"]
    return run.finish(
        "sync",
        published_df,
        actions.rows,
        month=month,
        **report,
        untouched=untouched_count,
        last_stored_id=last_id,
    )


def repair_keys(
    run: Run, establishments_df: DataFrame, companies_df: DataFrame
) -> Outcome:
    """Normalize punctuated and unpadded CNPJs, look up missing ones in the latest month, and merge any duplicates.

    Merged rows go to ``key_quarantine``, and ``unresolved_keys`` lists the rows still without a CNPJ with their match
    count. The result's ``details`` holds the surviving rows that needed a repair or merge, with ``key_source`` and
    ``n_merged``.
    """
    registry_df = run.registry_before("repair-keys")
    warehouse = run.warehouse

    def build_links() -> DataFrame:
        month = get_latest_month(establishments_df)
        missing_cnpj_df = run.save(
            "keyless", lambda: keys.find_rows_without_cnpj(registry_df)
        ).rows
        return keys.link_rows(
            missing_cnpj_df,
            of_month(establishments_df, month),
            of_month(companies_df, month),
        )

    links_df = run.save("key-links", build_links).rows
    repaired_df = keys.mend_keys(registry_df, links_df)
    survivors_df, duplicates_df = keys.merge_duplicates(
        repaired_df, run.save("shared-keys", lambda: keys.shared_keys(repaired_df)).rows
    )
    metrics = {
        source: F.count_if(F.col("key_source") == source)
        for source in ("cleaned", "linked", "unresolved")
    }
    changed = run.save(
        "mended-rows",
        lambda: survivors_df.where("key_source != 'stored' OR n_merged > 1"),
        metrics,
    )
    removed = run.save(
        "merged-rows",
        lambda: registry_df.join(duplicates_df.select("id", "replaced_by"), "id"),
    )

    run.amend(key_quarantine(warehouse), "repair-keys", removed.rows)
    unresolved_df = changed.rows.join(links_df.where("linked IS NULL"), "id").select(
        *REGISTRY_COLUMNS, "n_matches"
    )
    run.publish(
        warehouse.table("unresolved_keys"), "repair-keys", lambda: unresolved_df
    )
    affected_ids_df = changed.rows.select("id").union(removed.rows.select("id"))
    new_registry_df = registry_df.join(affected_ids_df, "id", "anti").union(
        changed.rows.select(*REGISTRY_COLUMNS)
    )
    published_df = run.update_registry(
        "repair-keys",
        lambda: new_registry_df,
        affected_ids_df,
        verify=lambda _: verify_unique_cnpj(new_registry_df),
    )
    report = {source: changed.counts[source] for source in metrics}
    return run.finish(
        "repair keys",
        published_df,
        changed.rows,
        **report,
        removed=removed.counts["rows"],
    )
