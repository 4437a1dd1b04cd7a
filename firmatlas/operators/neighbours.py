"""Fixed-radius neighbour search for all rows at once, avoiding an all-pairs comparison in dense areas.

Rows with the same coordinates are collapsed into one weighted point (a ``spot``), and points are indexed into a
hierarchy of 3D grid cubes. Based on its bounding boxes, each pair of cubes is pruned if none of their points are
neighbours, counted by summing weights if all are, compared point by point if both cubes are small enough, or otherwise
split into child cubes. In dense areas, points are therefore only compared near the boundary and centre of each circle.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.geodesy import (
    AXES,
    NEAR_THRESHOLD_M,
    MIN_CURVATURE_RADIUS_M,
    near_distance_m,
    ecef_columns,
)
from firmatlas.operators.joins import lookup
from firmatlas.sources.schemas import POINT_COLUMNS
from firmatlas.sources.scratch import pin, checkpoint_with_metrics

# Two cubes are compared point by point only if neither holds more than this many points.
MAX_LEAF_POINTS = 256

_ROOT_SIDE_IN_RADII = 3
_SPLIT_FACTOR = 3
# Points that still share a cube of this size are identical within floating-point precision.
_MIN_SIDE_M = 1e-8


def count_neighbours(
    df: DataFrame, group_column: str, radius_m: float, leaf_spots: int = MAX_LEAF_POINTS
) -> DataFrame:
    """For each geocoded row, count the other rows of its group within the radius.

    Returns the ``id``, the count as ``n_nearby`` and the distance to the nearest of them as ``nearest_m``.
    """
    if not 0 < radius_m <= NEAR_THRESHOLD_M:
        raise ValueError(
            f"the radius must be above 0 and at most {NEAR_THRESHOLD_M} metres"
        )
    point_keys = [group_column, *POINT_COLUMNS]
    points = pin(
        df.groupBy(point_keys)
        .agg(F.min("id").alias("spot"), F.count("*").alias("weight"))
        .withColumns(ecef_columns(*POINT_COLUMNS))
    )
    cube_points, pairs = _resolve_cube_pairs(
        points.withColumnRenamed(group_column, "kin"), radius_m, leaf_spots
    )
    partial_counts = _compared(cube_points, pairs, radius_m).unionByName(
        _sum_enclosed_weights(cube_points, pairs), allowMissingColumns=True
    )
    totals = partial_counts.groupBy("spot").agg(
        F.sum("n").alias("n"), F.min("apart_m").alias("apart_m")
    )
    point_stats = points.join(totals, "spot").selectExpr(
        *point_keys, "n - 1 AS n_nearby", "IF(weight > 1, 0, apart_m) AS nearest_m"
    )
    return lookup(df, point_stats, point_keys, "inner").select(
        "id", "n_nearby", "nearest_m"
    )


def _cube_id(parent: Column, indices: list[Column]) -> Column:
    # Include the parent in the hash so that rounding can never assign a child cube to two parents.
    return F.xxhash64(parent, *indices)


def _assign_cubes(points: DataFrame, level: int, side_m: float) -> DataFrame:
    """Add 64-bit ids for each point's ``cube`` at this level and its ``parent``. Groups never share cubes."""
    parent = F.col("cube") if level else F.xxhash64("kin")
    cube = _cube_id(parent, [F.floor(F.col(axis) / side_m) for axis in AXES])
    return points.select(
        "kin", "spot", "weight", *AXES, parent.alias("parent"), cube.alias("cube")
    )


def _boxes(cube_points: DataFrame) -> DataFrame:
    """Aggregate each cube into a ``box`` struct with its id, point count, total weight and bounding box."""
    bounds = [
        agg_fn(axis).alias(f"{axis}_{suffix}")
        for axis in AXES
        for suffix, agg_fn in (("low", F.min), ("high", F.max))
    ]
    box = F.struct(
        "cube", F.count("*").alias("spots"), F.sum("weight").alias("weight"), *bounds
    )
    return cube_points.groupBy("kin", "parent", "cube").agg(box.alias("box"))


def _vector_norm(template: str) -> Column:
    """Return the Euclidean norm of a vector whose components are the SQL template with '#' replaced by each axis."""
    return F.expr(
        "sqrt("
        + " + ".join(f"pow({template.replace('#', axis)}, 2)" for axis in AXES)
        + ")"
    )


def _build_root_pairs(boxes: DataFrame, radius_m: float, side_m: float) -> DataFrame:
    """Pair each root cube ``a`` with every cube ``b`` that may lie within the radius of its points."""
    query_cubes = boxes.select("kin", F.col("box").alias("a"))
    for axis in AXES:
        low = F.col(f"a.{axis}_low") - radius_m
        high = F.col(f"a.{axis}_high") + radius_m
        query_cubes = query_cubes.withColumn(
            axis, F.explode(F.sequence(F.floor(low / side_m), F.floor(high / side_m)))
        )
    query_cubes = query_cubes.select(
        "a", _cube_id(F.xxhash64("kin"), [F.col(axis) for axis in AXES]).alias("cube")
    )
    target_cubes = boxes.select("cube", F.col("box").alias("b")).hint("merge")
    return query_cubes.join(target_cubes, "cube").select(
        "a", "b", F.lit(float(radius_m)).alias("lonely_m")
    )


def _safe_chord_radius_m(radius_m: float) -> float:
    """Return a conservative radius for box distances, which are chords and slightly shorter than surface distances."""
    return radius_m - radius_m**3 / (23 * MIN_CURVATURE_RADIUS_M**2) - 1e-6


def _classify_cube_pairs(
    pairs: DataFrame, radius_m: float, leaf_spots: float
) -> DataFrame:
    """Prune the pairs beyond the radius and assign the rest an ``action``: 'add', 'compare' or 'split'."""
    min_distance = _vector_norm("greatest(a.#_low - b.#_high, b.#_low - a.#_high, 0)")
    max_distance = _vector_norm("greatest(a.#_high - b.#_low, b.#_high - a.#_low)")
    # Upper bound on the nearest-neighbour distance of any point in cube a. A cube beyond it cannot hold that neighbour.
    nearest_bound = F.least(
        "lonely_m", F.when(F.col("a.weight") > 1, _vector_norm("a.#_high - a.#_low"))
    )
    action = (
        F.when(
            (max_distance <= _safe_chord_radius_m(radius_m))
            & (min_distance > F.col("lonely_m")),
            "add",
        )
        .when(F.greatest("a.spots", "b.spots") <= leaf_spots, "compare")
        .otherwise("split")
    )
    return (
        pairs.where(min_distance <= radius_m)
        .withColumn("lonely_m", nearest_bound)
        .select(F.col("a.cube").alias("cube"), "b", "lonely_m", action.alias("action"))
    )


def _resolve_cube_pairs(
    points: DataFrame, radius_m: float, leaf_spots: int
) -> tuple[DataFrame, DataFrame]:
    """Split cubes until every pair can be added or compared. Returns the cube assignments and pairs of all levels."""
    side_m = radius_m * _ROOT_SIDE_IN_RADII
    points_by_level = [_assign_cubes(points, 0, side_m)]
    candidates = _build_root_pairs(_boxes(points_by_level[0]), radius_m, side_m)
    pairs_by_level = []
    for level in count(1):
        leaf_limit = leaf_spots if side_m > _MIN_SIDE_M else float("inf")
        metric_exprs = {"open": F.expr("count_if(action = 'split')")}
        pairs, metrics = checkpoint_with_metrics(
            _classify_cube_pairs(candidates, radius_m, leaf_limit), metric_exprs
        )
        pairs_by_level.append(pairs)
        if not metrics["open"]:
            return reduce(DataFrame.union, points_by_level), reduce(
                DataFrame.union, pairs_by_level
            )

        side_m /= _SPLIT_FACTOR
        pairs_to_split = pairs.where("action = 'split'").selectExpr(
            "cube AS parent_a", "b.cube AS parent_b", "lonely_m"
        )
        cubes_to_split = pairs_to_split.select(
            F.explode(F.array("parent_a", "parent_b")).alias("cube")
        ).distinct()
        points_by_level.append(
            pin(
                _assign_cubes(
                    lookup(points_by_level[-1], cubes_to_split, "cube", "left_semi"),
                    level,
                    side_m,
                )
            )
        )
        boxes = _boxes(points_by_level[-1])
        candidates = pairs_to_split
        for alias in "ab":
            candidates = candidates.join(
                boxes.selectExpr(f"parent AS parent_{alias}", f"box AS {alias}"),
                f"parent_{alias}",
            )


def _sum_enclosed_weights(cube_points: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each point, sum the weights of the cubes that lie entirely within its radius."""
    weights = (
        pairs.where("action = 'add'").groupBy("cube").agg(F.sum("b.weight").alias("n"))
    )
    return lookup(cube_points, weights, "cube", "inner").select("spot", "n")


def _compared(cube_points: DataFrame, pairs: DataFrame, radius_m: float) -> DataFrame:
    """For each point, return the weights of the points within the radius in nearby leaf cubes, including itself.

    A cube that only partly overlaps another cube's search area is often entirely inside or outside the radius of an
    individual point, so its bounding box is checked per point first.
    """
    min_distance = _vector_norm("greatest(# - b.#_high, b.#_low - #, 0)")
    max_distance = _vector_norm("greatest(b.#_high - #, # - b.#_low)")
    is_inside = (max_distance <= _safe_chord_radius_m(radius_m)) & (
        min_distance > F.col("lonely_m")
    )
    candidates = lookup(
        cube_points, pairs.where("action = 'compare'"), "cube", "inner"
    ).where(min_distance <= radius_m)
    other_points = cube_points.selectExpr(
        "cube", *(f"{name} AS other_{name}" for name in ("spot", "weight", *AXES))
    )
    distance = near_distance_m("", "other_")
    return (
        lookup(
            candidates.where(~is_inside).select("b.cube", "spot", *AXES),
            other_points,
            "cube",
            "inner",
        )
        .where(distance <= radius_m)
        .select(
            "spot",
            F.col("other_weight").alias("n"),
            F.when(F.expr("spot != other_spot"), distance).alias("apart_m"),
        )
        .unionByName(
            candidates.where(is_inside).selectExpr("spot", "b.weight AS n"),
            allowMissingColumns=True,
        )
    )
