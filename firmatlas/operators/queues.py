"""Select and order pending rows and postal codes for geocoding."""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.points import in_cities, is_located, is_pending
from firmatlas.functions.text import digits, has_text, or_null, trim_upper
from firmatlas.operators.ranking import add_global_row_number
from firmatlas.settings import TARGET_CITIES

QUEUE_COLUMNS = ("id", "cnpj", "cidade", "uf", "bairro", "logradouro", "numero", "cep")


class Sampling(StrEnum):
    """How pending rows are sampled: all rows in address order, or one row per postal code or district.

    The ``POPULAR_*`` strategies put the areas with the most pending rows first.
    """

    SEQUENTIAL = "sequencial"
    POSTCODE = "cep"
    POPULAR_POSTCODE = "cep_popular"
    DISTRICT = "bairro"
    POPULAR_DISTRICT = "bairro_popular"

    @property
    def area(self) -> str:
        """The name of the column to group by when sampling one row per area."""
        return (
            "cep_norm"
            if self in (Sampling.POSTCODE, Sampling.POPULAR_POSTCODE)
            else "bairro_norm"
        )

    def order(self, cities: Sequence[str]) -> list[Column]:
        """Return the sort expressions for the queue."""
        city_rank = F.array_position(F.lit(list(cities)), F.col("cidade"))
        if self is Sampling.SEQUENTIAL:
            return [
                city_rank,
                *map(F.asc_nulls_last, ("bairro", "logradouro", "numero", "id")),
            ]
        sort_by_count = self in (Sampling.POPULAR_POSTCODE, Sampling.POPULAR_DISTRICT)
        return [
            *([F.desc("n_pending")] if sort_by_count else []),
            city_rank,
            F.col(self.area),
        ]


def select_pending_rows(
    registry: DataFrame,
    strategy: Sampling = Sampling.SEQUENTIAL,
    cities: Sequence[str] = TARGET_CITIES,
    limit: int | None = None,
    tried: DataFrame | None = None,
) -> DataFrame:
    """Sample the pending rows in ``cities``, excluding ids in ``tried`` and keeping the first ``limit`` if given.

    Area strategies pick each area's oldest row with a street and number, falling back to its oldest row.
    """
    strategy = Sampling(strategy)
    pending = registry.where(is_pending() & in_cities(cities)).select(*QUEUE_COLUMNS)
    if tried is not None:
        pending = pending.join(tried.select("id"), "id", "left_anti")
    if strategy is not Sampling.SEQUENTIAL:
        district = F.when(has_text("bairro"), trim_upper("bairro"))
        area_key = or_null(digits("cep")) if strategy.area == "cep_norm" else district
        sort_key = F.struct(~(has_text("logradouro") & has_text("numero")), "id")
        pending = (
            pending.withColumn(strategy.area, area_key)
            .dropna(subset=strategy.area)
            .groupBy("cidade", strategy.area)
            .agg(
                F.min_by(F.struct(*QUEUE_COLUMNS), sort_key).alias("row"),
                F.count("*").alias("n_pending"),
            )
            .select("row.*", strategy.area, "n_pending")
        )
    return pending.orderBy(strategy.order(cities)).limit(limit) if limit else pending


def build_row_queue(
    registry: DataFrame,
    strategy: Sampling = Sampling.SEQUENTIAL,
    cities: Sequence[str] = TARGET_CITIES,
    limit: int | None = None,
    tried: DataFrame | None = None,
) -> DataFrame:
    """Return the result of ``select_pending_rows`` with each row's queue position in ``queue_pos``."""
    pending = select_pending_rows(registry, strategy, cities, limit, tried)
    return add_global_row_number(pending, Sampling(strategy).order(cities), "queue_pos")


def find_unlocated_postcodes(
    registry: DataFrame,
    cities: Sequence[str] = TARGET_CITIES,
    limit: int | None = None,
    ignored: DataFrame | None = None,
) -> DataFrame:
    """Return the postal codes in ``cities`` that have no geocoded row, each with the address of its oldest row.

    ``ignored`` lists codes to exclude by ``cidade`` and ``cep_norm``; ``limit`` keeps the codes with the oldest rows.
    """
    sample_address = F.struct(
        F.col("id").alias("first_id"), "uf", "logradouro", "bairro"
    )
    postcodes = (
        registry.where(in_cities(cities))
        .groupBy("cidade", digits("cep").alias("cep_norm"))
        .agg(
            F.min_by(sample_address, "id").alias("row"),
            F.count("*").alias("n_pending"),
            F.bool_or(is_located()).alias("placed"),
        )
        .where("cep_norm != '' AND NOT placed")
        .select("cidade", "cep_norm", "row.*", "n_pending")
    )
    if ignored is not None:
        postcodes = postcodes.join(ignored, ["cidade", "cep_norm"], "left_anti")
    return postcodes.orderBy("first_id").limit(limit) if limit else postcodes


def build_postcode_queue(
    registry: DataFrame,
    cities: Sequence[str] = TARGET_CITIES,
    limit: int | None = None,
    ignored: DataFrame | None = None,
) -> DataFrame:
    """Return the result of ``find_unlocated_postcodes`` with each code's queue position in ``queue_pos``."""
    return add_global_row_number(
        find_unlocated_postcodes(registry, cities, limit, ignored),
        ["first_id"],
        "queue_pos",
    )
