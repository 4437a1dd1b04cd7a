"""Impute coordinates for pending rows without calling a geocoder."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.points import in_cities, is_pending, normalized_precision_level
from firmatlas.functions.text import first_non_empty
from firmatlas.plans.runs import Outcome, Run
from firmatlas.plans.worklist import MEAN_FILLS, Worklist
from firmatlas.settings import TARGET_CITIES, Level

# Fill stages from most to least precise. Each stage can use the points assigned by earlier ones.
CASCADE = (Level.SAME_ADDRESS, Level.POSTCODE, Level.DISTRICT, Level.CITY)

# Progress report labels for rows without coordinates and for points without a precision level.
PENDING, UNKNOWN = "pendente", "desconhecido"


def run_fills(
    worklist: Worklist, stages: Collection[Level], centres: DataFrame | None
) -> None:
    """Apply the selected fill stages in ``CASCADE`` order."""
    if unknown_stages := set(stages) - set(CASCADE):
        raise ValueError(f"there is no fill for {', '.join(sorted(unknown_stages))}")
    if Level.CITY in stages and centres is None:
        raise ValueError("the city stage needs the city centres")
    if set(MEAN_FILLS) <= set(stages):
        worklist.condense_sources()
    for level in sorted(set(stages), key=CASCADE.index):
        if level == Level.CITY:
            worklist.fill_centres(centres)
        else:
            worklist.fill(level)


def fill_points(
    run: Run,
    centres: DataFrame | None = None,
    cities: Sequence[str] = TARGET_CITIES,
    stages: Collection[Level] = CASCADE,
    mark_legacy: bool = True,
) -> Outcome:
    """Run the selected ``stages`` of the fill cascade on the registry. ``details`` holds the initially pending rows."""
    worklist = Worklist(run, "fill", run.registry_before("fill"), cities)
    run_fills(worklist, stages, centres)
    return run.finish(
        "fill",
        worklist.publish(mark_legacy=mark_legacy),
        worklist.worked(),
        rows_filled=worklist.placed,
    )


def preview_cascade(
    registry: DataFrame, centres: DataFrame, cities: Sequence[str] = TARGET_CITIES
) -> DataFrame:
    """Count rows per city and precision level before and after a dry run of the cascade. No table is modified."""
    level = F.when(is_pending(), PENDING).otherwise(
        first_non_empty(normalized_precision_level(), default=UNKNOWN)
    )
    rows = registry.where(in_cities(cities)).withColumn("before", level)
    worklist = Worklist(Run.trial(registry.sparkSession), "preview", rows, cities)
    run_fills(worklist, CASCADE, centres)

    transitions = (
        worklist.table().groupBy("cidade", "before", level.alias("after")).count()
    )
    filled_expr = f"IF(before = '{PENDING}', count, 0L)"
    unpivoted = transitions.selectExpr(
        "cidade",
        f"stack(2, before, count, 0L, 0L, after, 0L, count, {filled_expr}) AS (nivel, n_before, n_after, n_filled)",
    )
    return unpivoted.groupBy("cidade", "nivel").agg(
        *(F.sum(name).alias(name) for name in unpivoted.columns[2:])
    )
