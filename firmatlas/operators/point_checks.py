"""Data quality checks for stored coordinates, and accuracy metrics for the fill methods that impute them."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.geodesy import distance_m
from firmatlas.functions.points import (
    in_box,
    in_cities,
    is_located,
    is_pending,
    is_precise,
    normalized_precision_level,
)
from firmatlas.functions.text import digits, has_text, trim_upper
from firmatlas.operators.fills import MIN_DISTRICT_SOURCES, MIN_POSTCODE_SOURCES
from firmatlas.operators.joins import lookup, with_size_stats
from firmatlas.operators.ranking import add_global_row_number
from firmatlas.settings import (
    REGION_BOX,
    TARGET_CITIES,
    TARGET_STATE,
    BoundingBox,
    Level,
)
from firmatlas.sources.schemas import (
    GEOCODING_COLUMNS,
    POINT_COLUMNS,
    PRECISION_COLUMNS,
    GEOCODED_AT_COLUMN,
)
from firmatlas.sources.scratch import pin

MAX_CENTRE_DISTANCE_M = 50_000

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

_CENTRE_COLUMNS = ("centre_latitude", "centre_longitude")


def _rename_centre_columns(centres: DataFrame) -> DataFrame:
    return centres.withColumnsRenamed(dict(zip(POINT_COLUMNS, _CENTRE_COLUMNS)))


def audit_points(
    registry: DataFrame,
    centres: DataFrame,
    cities: Sequence[str] = TARGET_CITIES,
    state: str = TARGET_STATE,
    box: BoundingBox = REGION_BOX,
) -> DataFrame:
    """Return one row per registry id and ``problem`` found in its coordinates or precision level."""
    return _flag_problems(registry, centres, cities, state, box).select(
        "id", F.explode("problems").alias("problem")
    )


def plan_repairs(registry: DataFrame, centres: DataFrame) -> DataFrame:
    """Return the rows to repair, with their ``action`` ('swapped' or 'cleared'), ``problems`` and current values."""
    is_unusable = F.arrays_overlap(
        "problems", F.lit(["far_from_centre", "half_point", "level_without_point"])
    )
    action = F.when(F.array_contains("problems", "swapped"), "swapped").when(
        is_unusable, "cleared"
    )
    flagged = _flag_problems(registry, centres, TARGET_CITIES, TARGET_STATE, REGION_BOX)
    return flagged.select(
        "id", "uf", *GEOCODING_COLUMNS, "problems", action.alias("action")
    ).dropna(subset="action")


def apply_repairs(
    registry: DataFrame, repairs: DataFrame, repaired_at: datetime
) -> DataFrame:
    """Swap latitude and longitude in 'swapped' rows, and null out the coordinates, level and origin in 'cleared' rows."""
    is_unchanged = F.col("action").isNull()
    is_swapped = F.col("action") == "swapped"
    updates = {
        "latitude": F.when(is_unchanged, F.col("latitude")).when(
            is_swapped, F.col("longitude")
        ),
        "longitude": F.when(is_unchanged, F.col("longitude")).when(
            is_swapped, F.col("latitude")
        ),
        **{
            name: F.when(is_unchanged | is_swapped, F.col(name))
            for name in PRECISION_COLUMNS
        },
        GEOCODED_AT_COLUMN: F.when(is_unchanged, F.col(GEOCODED_AT_COLUMN)).otherwise(
            F.lit(repaired_at)
        ),
    }
    return (
        registry.join(repairs.select("id", "action"), "id", "left")
        .withColumns(updates)
        .select(registry.columns)
    )


def _flag_problems(
    registry: DataFrame,
    centres: DataFrame,
    cities: Sequence[str],
    state: str,
    box: BoundingBox,
) -> DataFrame:
    def is_far_from_centre(latitude: str, longitude: str) -> Column:
        return (
            distance_m(
                latitude,
                longitude,
                *_CENTRE_COLUMNS,
                exact_up_to_m=MAX_CENTRE_DISTANCE_M,
            )
            > MAX_CENTRE_DISTANCE_M
        )

    has_level = has_text("geocoding_nivel")
    is_far = F.col("far")
    valid_levels = [level for level in Level if level is not Level.TEMPORARY]
    problem_conditions = {
        "half_point": F.expr("(latitude IS NULL) != (longitude IS NULL)"),
        "level_without_point": is_pending() & has_level,
        "point_without_level": is_located() & ~has_level,
        "unknown_level": has_level & ~normalized_precision_level().isin(valid_levels),
        "outside_box": is_located()
        & in_cities(cities)
        & (F.col("uf") == state)
        & ~in_box(box),
        "far_from_centre": is_far,
        "swapped": is_far
        & F.col("longitude").between(-90, 90)
        & ~is_far_from_centre("longitude", "latitude"),
    }
    problems = F.array(
        *(
            F.when(condition, problem)
            for problem, condition in problem_conditions.items()
        )
    )
    with_centres = lookup(
        registry, _rename_centre_columns(centres), ["cidade", "uf"]
    ).withColumn("far", is_far_from_centre("latitude", "longitude"))
    # Pass the array through explode so the distances are computed once, however often downstream filters reference it.
    return with_centres.withColumn("found", F.explode(F.array(problems))).withColumn(
        "problems", F.array_compact("found")
    )


def compute_fill_errors(
    registry: DataFrame,
    centres: DataFrame,
    cities: Sequence[str] = TARGET_CITIES,
    state: str = TARGET_STATE,
) -> DataFrame:
    """Compute the leave-one-out error of each fill ``method`` for every row with exact coordinates.

    The mean of the other rows is derived by subtracting the row's coordinates from its area's sum, which avoids a
    pairwise self-join.
    """
    is_ground_truth = (
        in_cities(cities)
        & (F.col("uf") == state)
        & (F.col("geocoding_nivel") == Level.EXACT)
    )
    ground_truth = registry.where(is_located() & is_ground_truth)

    def build_area_struct(method: Level, area_key: Column, min_sources: int) -> Column:
        return F.struct(
            F.lit(method).alias("method"),
            area_key.alias("area"),
            F.lit(min_sources).alias("at_least"),
        )

    areas = F.array(
        build_area_struct(Level.POSTCODE, digits("cep"), MIN_POSTCODE_SOURCES),
        build_area_struct(Level.DISTRICT, trim_upper("bairro"), MIN_DISTRICT_SOURCES),
    )
    area_points = ground_truth.select("cidade", *POINT_COLUMNS, F.inline(areas)).where(
        "area != ''"
    )
    group_keys = ["cidade", "method", "area"]
    area_totals = area_points.groupBy(group_keys).agg(
        (F.count("*") - 1).alias("others"),
        *(F.sum(name).alias(f"total_{name}") for name in POINT_COLUMNS),
    )
    area_estimates = (
        lookup(area_points, with_size_stats(area_totals), group_keys, "inner")
        .where("others >= at_least")
        .withColumns(
            {
                f"centre_{name}": F.expr(f"(total_{name} - {name}) / others")
                for name in POINT_COLUMNS
            }
        )
    )
    city_estimates = lookup(
        ground_truth, _rename_centre_columns(centres).drop("uf"), "cidade", "inner"
    ).withColumn("method", F.lit(Level.CITY))

    columns = ["cidade", "method", *POINT_COLUMNS, *_CENTRE_COLUMNS]
    estimates = area_estimates.select(columns).union(city_estimates.select(columns))
    errors = estimates.select(
        "cidade",
        "method",
        distance_m(*POINT_COLUMNS, *_CENTRE_COLUMNS).alias("error_m"),
    )
    return errors.withColumn("error_m", F.expr("IF(error_m < 0.001, 0, error_m)"))


def summarise_errors(errors: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile of ``error_m`` per city and method.

    There are few groups and each is very large, so ranks come from one distributed sort instead of a window per group.
    """
    group_keys = ["cidade", "method"]
    ranked = add_global_row_number(pin(errors), [*group_keys, "error_m"], "pos")
    group_stats = ranked.groupBy(group_keys).agg(
        F.min("pos").alias("first_pos"),
        F.count("*").alias("n_rows"),
        F.avg("error_m").alias("mean_m"),
    )
    return (
        lookup(ranked, with_size_stats(group_stats), group_keys, "inner")
        .groupBy(*group_keys, "n_rows", "mean_m")
        .agg(
            F.expr(
                "max(IF(pos - first_pos = (n_rows - 1) div 2, error_m, NULL))"
            ).alias("median_m"),
            F.expr(
                "max(IF(pos - first_pos = (9 * n_rows - 1) div 10, error_m, NULL))"
            ).alias("p90_m"),
        )
    )


def estimate_covering_radii(registry: DataFrame, centres: DataFrame) -> DataFrame:
    """Estimate the radii around each city's centre that contain 50, 90 and 99 percent of its precisely geocoded rows."""
    precise_rows = lookup(
        registry.where(is_precise()),
        _rename_centre_columns(centres),
        ["cidade", "uf"],
        "inner",
    )
    return (
        precise_rows.select(
            "cidade", (distance_m(*POINT_COLUMNS, *_CENTRE_COLUMNS) / 1000).alias("km")
        )
        .groupBy("cidade")
        .agg(
            F.count("*").alias("n_rows"),
            F.percentile_approx("km", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("km"),
        )
        .selectExpr(
            "cidade", "n_rows", "km[0] AS p50_km", "km[1] AS p90_km", "km[2] AS p99_km"
        )
    )
