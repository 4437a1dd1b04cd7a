"""Repair and upgrade existing coordinates. All other geocoding jobs process only pending rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.addresses import build_address_key
from firmatlas.functions.points import (
    in_box,
    in_cities,
    is_approximate,
    is_located,
    is_precise,
    normalized_precision_level,
)
from firmatlas.functions.text import has_text
from firmatlas.operators import fills, point_checks, requests
from firmatlas.plans.caching import refresh_cache
from firmatlas.plans.filling import CASCADE, run_fills
from firmatlas.plans.requesting import publish_requests
from firmatlas.plans.runs import Outcome, Run
from firmatlas.plans.worklist import Worklist
from firmatlas.settings import REGION_BOX, TARGET_CITIES, BoundingBox, Level, Provider


def repair_points(
    run: Run, centres: DataFrame, cities: Sequence[str] = TARGET_CITIES
) -> Outcome:
    """Fix swapped coordinates, clear unreliable points, and run the fill cascade on the repaired data.

    The ``point_quarantine`` table, also returned as ``details``, keeps the old values with their issues and ``action``.
    """
    registry = run.registry_before("repair")
    metrics = {
        action: F.count_if(F.col("action") == action)
        for action in ("swapped", "cleared")
    }
    quarantine = run.warehouse.table("point_quarantine")
    repairs = run.publish(
        quarantine,
        "repair",
        lambda: point_checks.plan_repairs(registry, centres),
        metrics,
    )
    worklist = Worklist(
        run,
        "repair",
        point_checks.apply_repairs(registry, repairs.rows, run.time),
        cities,
    )
    run_fills(worklist, CASCADE, centres)
    report = {action: repairs.counts[action] for action in metrics}
    return run.finish(
        "repair points",
        worklist.publish(repairs.rows),
        repairs.rows,
        **report,
        rows_filled=worklist.placed
    )


def upgrade_points(
    run: Run,
    replies: DataFrame | None = None,
    cities: Sequence[str] = TARGET_CITIES,
    box: BoundingBox = REGION_BOX,
) -> Outcome:
    """Replace approximate points with precise points inside ``box`` for rows that have a street and number.

    Use the geocoder's point for the full address ('geocoded'), falling back to that of precise rows at the same address
    ('copied'). ``details`` holds the candidate rows with their ``outcome``, which is 'kept' if neither is available.
    """
    cache = refresh_cache(run, replies)
    registry = run.registry_before("upgrade")
    is_candidate = (
        is_located()
        & is_approximate()
        & in_cities(cities)
        & has_text("logradouro")
        & has_text("numero")
    )

    def geocode_candidates() -> DataFrame:
        keyed = registry.where(is_candidate).withColumns(
            {
                "cache_key": build_address_key(),
                "former_level": normalized_precision_level(),
            }
        )
        point_in_box = F.when(
            in_box(box, "point.latitude", "point.longitude"), F.col("point")
        )
        with_hits = requests.lookup_cache(keyed, cache).withColumn(
            "point", point_in_box
        )
        return fills.place(with_hits, Level.EXACT, Provider.NOMINATIM, run.time)

    def resolve_candidates() -> DataFrame:
        candidates = run.save("upgrade-lookup", geocode_candidates).rows
        geocoded = candidates.where(is_precise())
        precise = registry.where(is_precise() & in_box(box) & in_cities(cities))
        sources = precise.unionByName(geocoded.select(registry.columns))
        fallback_rows = fills.fill_same_address(
            candidates.where(is_approximate()), sources, run.time
        )
        outcome = F.when(is_precise(), "copied").otherwise("kept")
        return geocoded.withColumn("outcome", F.lit("geocoded")).unionByName(
            fallback_rows.withColumn("outcome", outcome)
        )

    def build_updated_registry() -> DataFrame:
        return registry.where(~is_candidate).unionByName(
            resolved.select(registry.columns)
        )

    resolved = run.save("upgrade", resolve_candidates).rows
    published_requests = publish_requests(
        run,
        "upgrade",
        lambda: resolved.where("outcome = 'kept' AND cache_state = 'absent'"),
    )
    updated_registry = run.update_registry(
        "upgrade", build_updated_registry, resolved.where("outcome != 'kept'")
    )
    outcome_counts: dict[str, dict[str, int]] = {}
    for level, outcome, count in sorted(
        resolved.groupBy("former_level", "outcome").count().collect()
    ):
        outcome_counts.setdefault(level, {})[outcome] = count
    return run.finish(
        "upgrade points",
        updated_registry,
        resolved,
        candidates=outcome_counts,
        unanswered_requests=published_requests.size,
    )
