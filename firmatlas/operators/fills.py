"""Impute coordinates for pending rows from data already in the table, without calling a geocoder.

Each fill aggregates the located rows to one point per join key before joining, so hot keys cause no join fan-out.
Every fill takes the pending rows and returns them, with coordinates set where a match was found.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.points import is_located
from firmatlas.functions.text import digits, has_text, trim_upper
from firmatlas.operators.joins import lookup, with_size_stats
from firmatlas.settings import Level, GeocodingOrigin
from firmatlas.sources.schemas import POINT_COLUMNS, GEOCODED_AT_COLUMN

# Minimum number of located rows required for a reliable mean.
MIN_POSTCODE_SOURCES = 2
MIN_DISTRICT_SOURCES = 3


def _update_where(
    df: DataFrame, condition: Column, updates: Mapping[str, Column]
) -> DataFrame:
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )


def is_legacy() -> Column:
    """Return whether the row's point was stored before precision levels were introduced."""
    return is_located() & F.col("geocoding_nivel").isNull()


def mark_legacy_points(df: DataFrame, at: datetime) -> DataFrame:
    """Set the geocoding level and origin of legacy points, preserving any existing timestamp."""
    metadata = {
        "geocoding_nivel": F.lit(Level.LEGACY),
        "geocoding_origem": F.lit(GeocodingOrigin.EARLIER),
        GEOCODED_AT_COLUMN: F.coalesce(GEOCODED_AT_COLUMN, F.lit(at)),
    }
    return _update_where(df, is_legacy(), metadata)


def apply_points(
    df: DataFrame, metadata: Mapping[str, Column] | None = None
) -> DataFrame:
    """Set the coordinates and ``metadata`` columns where the ``point`` struct is not null, then drop ``point``."""
    coordinates = {name: F.col(f"point.{name}") for name in POINT_COLUMNS}
    return _update_where(
        df, F.col("point").isNotNull(), {**coordinates, **(metadata or {})}
    ).drop("point")


def place(df: DataFrame, level: Level, origin: str, at: datetime) -> DataFrame:
    """Like ``apply_points``, but also record the geocoding level, origin and timestamp."""
    metadata = {
        "geocoding_nivel": F.lit(level),
        "geocoding_origem": F.lit(origin),
        GEOCODED_AT_COLUMN: F.lit(at),
    }
    return apply_points(df, metadata)


def _postcode() -> dict[str, Column]:
    return {"_postcode": digits("cep")}


def _district() -> dict[str, Column]:
    return {"_district": trim_upper("bairro")}


def _mean_point(located: DataFrame, min_count: int) -> Column:
    """Aggregate to the mean point, or null below ``min_count`` rows. A pre-aggregated row counts ``weight`` times."""
    weight = F.col("weight") if "weight" in located.columns else F.lit(1)
    total_weight = F.sum(weight)
    means = [
        (F.sum(F.col(name) * weight) / total_weight).alias(name)
        for name in POINT_COLUMNS
    ]
    return F.when(total_weight >= min_count, F.struct(*means))


def _lookup_from_located(
    pending: DataFrame,
    is_eligible: Column,
    located: DataFrame,
    key_exprs: dict[str, Column],
    point_agg: Column,
) -> DataFrame:
    join_keys = ["cidade", "uf", *key_exprs]
    points = (
        located.withColumns(key_exprs)
        .groupBy(join_keys)
        .agg(point_agg.alias("point"))
        .where("point IS NOT NULL")
    )
    keyed_pending = pending.withColumns(
        {name: F.when(is_eligible, key) for name, key in key_exprs.items()}
    )
    return lookup(keyed_pending, with_size_stats(points), join_keys).drop(*key_exprs)


def fill_same_address(
    pending: DataFrame, located: DataFrame, at: datetime
) -> DataFrame:
    """Fill with the minimum latitude and longitude of the located rows with the same postal code, street and number."""
    key_exprs = {
        **_postcode(),
        "_street": trim_upper("logradouro"),
        "_number": trim_upper("numero"),
    }
    min_coordinates = F.struct(*(F.min(name).alias(name) for name in POINT_COLUMNS))
    joined = _lookup_from_located(
        pending,
        has_text("logradouro") & has_text("numero"),
        located,
        key_exprs,
        min_coordinates,
    )
    return place(joined, Level.SAME_ADDRESS, GeocodingOrigin.TABLE, at)


def fill_postcode_mean(
    pending: DataFrame, located: DataFrame, at: datetime
) -> DataFrame:
    """Fill with the mean point of the located rows with the same postal code."""
    mean = _mean_point(located, MIN_POSTCODE_SOURCES)
    joined = _lookup_from_located(
        pending, digits("cep") != "", located, _postcode(), mean
    )
    return place(joined, Level.POSTCODE, GeocodingOrigin.TABLE, at)


def fill_district_mean(
    pending: DataFrame, located: DataFrame, at: datetime
) -> DataFrame:
    """Fill with the mean point of the located rows in the same district."""
    mean = _mean_point(located, MIN_DISTRICT_SOURCES)
    joined = _lookup_from_located(
        pending, has_text("bairro"), located, _district(), mean
    )
    return place(joined, Level.DISTRICT, GeocodingOrigin.TABLE, at)


def fill_city_centre(pending: DataFrame, centres: DataFrame, at: datetime) -> DataFrame:
    """Fill with the city centre, joining on city name regardless of state."""
    points = centres.select("cidade", F.struct(*POINT_COLUMNS).alias("point"))
    return place(
        lookup(pending, points, "cidade"), Level.CITY, GeocodingOrigin.TABLE, at
    )


def preaggregate_points(located: DataFrame) -> DataFrame:
    """Aggregate to one weighted point per postal code and district, without changing the result of either mean fill."""
    return located.groupBy(
        "cidade", "uf", digits("cep").alias("cep"), trim_upper("bairro").alias("bairro")
    ).agg(
        *(F.avg(name).alias(name) for name in POINT_COLUMNS),
        F.count("*").alias("weight"),
    )
