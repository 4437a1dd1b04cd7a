"""Predicates and grid keys for the coordinates of registry rows. The predicates never return null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmatlas.functions.text import ColumnOrName, as_column, or_empty
from firmatlas.settings import APPROXIMATE_LEVELS, BoundingBox

# Points that are equal when rounded to five decimal places (about a metre) count as the same location.
SPOTS_PER_DEGREE = 100_000


def is_located() -> Column:
    """Check whether both coordinates are non-null."""
    return F.expr("latitude IS NOT NULL AND longitude IS NOT NULL")


def is_pending() -> Column:
    """Check whether either coordinate is null, meaning the row still needs geocoding."""
    return F.expr("latitude IS NULL OR longitude IS NULL")


def normalized_precision_level() -> Column:
    """Return the geocoding precision level in lower case, or '' if it is null."""
    return F.lower(or_empty("geocoding_nivel"))


def is_approximate() -> Column:
    """Check whether the precision level indicates an area rather than an address."""
    return normalized_precision_level().isin(*APPROXIMATE_LEVELS)


def is_precise() -> Column:
    """Check whether the row has coordinates that are not approximate."""
    return is_located() & ~is_approximate()


def in_cities(cities: Sequence[str]) -> Column:
    """Check whether the city exactly matches one of ``cities``, regardless of state."""
    city = F.col("cidade")
    return city.isNotNull() & city.isin(*cities)


def in_box(
    box: BoundingBox,
    latitude: ColumnOrName = "latitude",
    longitude: ColumnOrName = "longitude",
) -> Column:
    """Check whether the coordinates are non-null and within the bounding box, boundary included."""
    latitude = as_column(latitude)
    longitude = as_column(longitude)
    is_inside = latitude.between(box.south, box.north) & longitude.between(
        box.west, box.east
    )
    return latitude.isNotNull() & longitude.isNotNull() & is_inside


def spot_columns(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> dict[str, Column]:
    """The point's spot as two whole numbers, ``spot_y`` and ``spot_x``; these group faster than rounded doubles."""

    def quantize(degrees: Column) -> Column:
        return (degrees * SPOTS_PER_DEGREE + F.signum(degrees) * 0.5).try_cast("bigint")

    return {
        "spot_y": quantize(as_column(latitude)),
        "spot_x": quantize(as_column(longitude)),
    }


def cell_columns(cells_per_degree: int | Column) -> dict[str, Column]:
    """Return the point's cell indices on a square map grid, as ``cell_y`` and ``cell_x``."""
    return {
        "cell_y": F.floor(F.col("latitude") * cells_per_degree).cast("int"),
        "cell_x": F.floor(F.col("longitude") * cells_per_degree).cast("int"),
    }
