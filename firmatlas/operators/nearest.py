"""Batch k-nearest-neighbour search whose cost scales with the rows found rather than the maximum radius.

A large radius in a city matches millions of rows, while a small one in a rural area matches none. The search therefore
starts with a small radius and expands it only for places with too few matches. Each iteration only counts coordinates,
and a table clustered along the space-filling curve is only read within the bounding boxes of the pending searches.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.points import is_located
from firmatlas.operators.circles import CircleIndex
from firmatlas.operators.ranking import cutoff_values, top_n_per_group
from firmatlas.operators.search import CUTOFF_M, HUNDREDTHS_KM
from firmatlas.sources.schemas import POINT_COLUMNS, TEXT_COLUMNS
from firmatlas.sources.scratch import checkpoint_with_metrics

INITIAL_RADIUS_M = 1_000.0
RADIUS_GROWTH_FACTOR = 4

# Upper bound on the distance between any two points on Earth.
_MAX_EARTH_DISTANCE_M = 20_004_000.0
_OUTPUT_COLUMNS = ("id", *TEXT_COLUMNS, *POINT_COLUMNS)


def find_nearest_to_places(
    registry: DataFrame, places: DataFrame, count: int, max_km: float
) -> DataFrame:
    """Return the ``count`` nearest rows within ``max_km`` of each ``place``, with their rank in ``row_pos``.

    Rows are ranked by ``distancia_km`` and then id, as in ``radius_search``. Places without coordinates return no rows,
    and duplicate places are searched once. Places with the same name but different coordinates are searched separately.
    """
    if count < 1 or not max_km >= 0:
        raise ValueError(
            "a search keeps at least one row, and its radius cannot be negative"
        )
    max_radius_m = min(max_km * 1000.0, _MAX_EARTH_DISTANCE_M)
    sites = (
        places.where(is_located())
        .select(F.struct("place", *POINT_COLUMNS).alias("site"))
        .distinct()
    )
    cutoffs = reduce(
        DataFrame.union,
        _expand_search_radius(
            registry.select(*POINT_COLUMNS), sites, count, max_radius_m
        ),
    )
    candidates = _join_within_radius(
        registry, cutoffs, F.least(F.expr(CUTOFF_M), F.lit(max_radius_m))
    ).select("site", "rank_by", *_OUTPUT_COLUMNS)
    ranked = top_n_per_group(
        candidates, ["site"], ["rank_by", "id"], str(count), "row_pos"
    )
    return ranked.selectExpr(
        "site.place", "row_pos", *_OUTPUT_COLUMNS, "rank_by / 100 AS distancia_km"
    )


def _expand_search_radius(
    points: DataFrame, sites: DataFrame, count: int, max_radius_m: float
) -> Iterator[DataFrame]:
    """Yield, per iteration, the distance ``cutoff`` of the sites that reached ``count`` matches or the maximum radius."""
    pending, metrics = checkpoint_with_metrics(sites)
    n_pending = metrics["rows"]
    radius_m = INITIAL_RADIUS_M
    while True:
        is_last = radius_m >= max_radius_m
        matches = _join_within_radius(
            points, pending, F.lit(min(radius_m, max_radius_m))
        ).withColumn("wanted", F.lit(count))
        cutoffs = cutoff_values(matches, ["site"], "rank_by", "wanted")
        resolved, metrics = checkpoint_with_metrics(
            cutoffs.where((F.col("n_within") >= count) | is_last).select(
                "site", "cutoff"
            )
        )
        yield resolved
        n_pending -= metrics["rows"]
        if is_last or not n_pending:
            return
        pending = pending.join(resolved, "site", "anti")
        radius_m = radius_m * RADIUS_GROWTH_FACTOR


def _join_within_radius(
    rows: DataFrame, sites: DataFrame, radius_m: Column
) -> DataFrame:
    centre_columns = (
        F.col("site")[name].alias(f"centre_{name}") for name in POINT_COLUMNS
    )
    circle_index = CircleIndex(
        sites.select("site", *centre_columns, radius_m.alias("radius_m"))
    )
    return circle_index.join(rows).withColumn("rank_by", F.expr(HUNDREDTHS_KM))
