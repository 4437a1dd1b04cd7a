"""Jobs that look up registry rows by cnpj. Their cost scales with the number of keys rather than the table size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.errors import InputError
from firmatlas.operators import lists, upsert
from firmatlas.plans.runs import Outcome, Run

# Floating-point types are excluded: casting them to string adds an exponent or fraction, corrupting the cnpj digits.
_KEY_TYPES = ("string", "int", "bigint")


def match_list(run: Run, cnpj_list: DataFrame, column: str = "cnpj") -> Outcome:
    """Match each listed cnpj against the registry and publish ``matched_list``. ``details`` holds unmatched entries."""
    if dict(cnpj_list.dtypes).get(column) not in _KEY_TYPES:
        raise InputError(
            f"the list needs a column {column!r} of texts or whole numbers"
        )
    entries = run.save(
        "list-entries", lambda: lists.list_entries(cnpj_list, column)
    ).rows

    def match_entries() -> DataFrame:
        return lists.match_entries(entries, run.warehouse.registry.fetch(entries))

    metrics = {
        outcome: F.count_if(F.col("outcome") == outcome) for outcome in lists.OUTCOMES
    }
    write_result = run.publish(
        run.warehouse.table("matched_list"), "match-list", match_entries, metrics
    )
    unmatched = write_result.rows.where(F.col("outcome") != lists.FOUND).select(
        "typed", "n_listed", "outcome"
    )
    return run.finish(
        "match list",
        write_result.rows,
        unmatched,
        **{name: write_result.counts[name] for name in metrics},
    )


def preview_load(run: Run, staged: DataFrame) -> Outcome:
    """Dry-run a load of the staged rows. ``details`` holds the rows that would lose their coordinates."""

    def compute_changes() -> DataFrame:
        return upsert.preview_load(run.warehouse.registry.fetch(staged), staged)

    metrics = {
        action: F.count_if(F.col("action") == action)
        for action in ("insert", "update", "same")
    }
    metrics["points_erased"] = F.count_if("erases_point")
    write_result = run.save("load-preview", compute_changes, metrics)
    counts = {name: write_result.counts[name] for name in metrics}
    return run.finish(
        "preview load",
        write_result.rows,
        write_result.rows.where("erases_point"),
        **counts,
    )
