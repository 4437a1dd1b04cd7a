"""Suggest coordinates for pending rows from precisely geocoded rows on the same street. Results are not persisted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.points import is_pending, is_precise
from firmatlas.functions.text import digits, fold, squeeze, strip
from firmatlas.operators.joins import lookup, with_size_stats
from firmatlas.sources.schemas import POINT_COLUMNS
from firmatlas.sources.scratch import pin

# For shorter names, a single edit too often matches a different street.
MIN_STREET_LENGTH = 8
MIN_HOUSE_NUMBERS = 3

_HOUSE_KEYS = ["cidade", "uf", "cep", "numero"]
_ADDRESS_KEYS = [*_HOUSE_KEYS, "street"]
_SOURCE_COLUMNS = ["source_id", *POINT_COLUMNS]

# Generate every variant of the street name with one wildcard inserted or substituted. Two names share a variant if and
# only if their edit distance is at most 1. The house hash and the variant hash together form a 128-bit join key.
_WILDCARD_HASHES_SQL = f"""
    explode(flatten(transform(sequence(0, length(street)), i -> array(
        xxhash64(i, left(street, i), substring(street, i + 1), {", ".join(_HOUSE_KEYS)}),
        xxhash64(i, left(street, i), substring(street, i + 2), {", ".join(_HOUSE_KEYS)})
    )))) AS spelling
"""


def _oldest_source_aggs() -> list[Column]:
    """Return aggregate expressions for the smallest ``source_id`` and its coordinates."""
    return [F.min_by(name, "source_id").alias(name) for name in _SOURCE_COLUMNS]


def _match_within_one_edit(addresses: DataFrame) -> DataFrame:
    """Match each ``address_id`` that has no exact match to the oldest source whose street is one edit away."""
    # Only generate variants for house keys that have both geocoded and unmatched addresses.
    houses = addresses.groupBy(_HOUSE_KEYS).agg(
        F.expr("count(source_id) BETWEEN 1 AND count(*) - 1").alias("mixed")
    )
    candidates = lookup(
        addresses, with_size_stats(houses.where("mixed")), _HOUSE_KEYS, "left_semi"
    )
    candidates = candidates.withColumn("house", F.xxhash64(*_HOUSE_KEYS))
    source_variants = candidates.where("source_id IS NOT NULL").selectExpr(
        "house", _WILDCARD_HASHES_SQL, *_SOURCE_COLUMNS
    )
    unmatched_variants = candidates.where("source_id IS NULL").selectExpr(
        "house", _WILDCARD_HASHES_SQL, "address_id"
    )
    # The optimizer underestimates the row count after the explode, so force a sort-merge join to prevent a broadcast.
    oldest_sources = (
        source_variants.groupBy("spelling", "house")
        .agg(*_oldest_source_aggs())
        .hint("merge")
    )
    return (
        unmatched_variants.join(oldest_sources, ["spelling", "house"])
        .groupBy("address_id")
        .agg(*_oldest_source_aggs())
    )


def match_similar_addresses(registry: DataFrame) -> DataFrame:
    """Match pending rows to a precise row with the same postal code and house number and a street within one edit.

    This avoids pairwise street comparisons. Each distinct address is expanded into its single-wildcard variants, the
    sources are reduced to the oldest per variant, and the two sides are equi-joined. The cost stays linear even under
    heavy skew, such as a third of the table sharing one postal code and house number.
    """
    normalised = (
        registry.withColumns(
            {
                "cep": digits("cep"),
                "numero": squeeze("numero"),
                "street": squeeze(fold("logradouro")),
            }
        )
        .dropna(subset=["cidade", "uf"])
        .where(f"cep != '' AND numero != '' AND length(street) >= {MIN_STREET_LENGTH}")
    )
    addresses = pin(
        normalised.where(is_precise() | is_pending())
        .withColumn("source_id", F.when(is_precise(), F.col("id")))
        .groupBy(_ADDRESS_KEYS)
        .agg(
            F.min(F.when(is_pending(), F.col("id"))).alias("address_id"),
            *_oldest_source_aggs(),
        )
    )
    pending = addresses.where("address_id IS NOT NULL")
    exact = pending.where("source_id IS NOT NULL").withColumn("edits", F.lit(0))
    fuzzy = (
        pending.drop(*_SOURCE_COLUMNS)
        .join(_match_within_one_edit(addresses), "address_id")
        .withColumn("edits", F.lit(1))
    )
    matches = lookup(
        normalised.where(is_pending()).select("id", *_ADDRESS_KEYS),
        exact.unionByName(fuzzy),
        _ADDRESS_KEYS,
        "inner",
    )
    return matches.select("id", "source_id", "edits", *POINT_COLUMNS)


def interpolate_house_numbers(registry: DataFrame) -> DataFrame:
    """Estimate coordinates for pending rows by linear regression on the house numbers of their street's precise rows.

    Only house numbers within the street's known range are estimated, because extrapolation is unreliable.
    """
    street_keys = ["cidade", "uf", "street"]
    house_number = F.when(
        strip("numero").rlike(r"\A[0-9]{1,6}\z"), strip("numero").try_cast("double")
    )
    addresses = registry.withColumns(
        {"street": squeeze("logradouro"), "number": house_number}
    )
    addresses = addresses.where("street != '' AND number IS NOT NULL")
    regressions = (
        addresses.where(is_precise())
        .groupBy(street_keys)
        .agg(
            F.count("*").alias("n_sources"),
            F.count_distinct("number").alias("n_numbers"),
            F.min("number").alias("lowest"),
            F.max("number").alias("highest"),
            F.avg("number").alias("middle"),
            *(F.avg(name).alias(f"mean_{name}") for name in POINT_COLUMNS),
            *(
                F.regr_slope(name, "number").alias(f"slope_{name}")
                for name in POINT_COLUMNS
            ),
        )
        .where(F.col("n_numbers") >= MIN_HOUSE_NUMBERS)
    )
    prediction_exprs = [
        f"mean_{name} + slope_{name} * (number - middle) AS {name}"
        for name in POINT_COLUMNS
    ]
    return (
        lookup(
            addresses.where(is_pending()),
            with_size_stats(regressions),
            street_keys,
            "inner",
        )
        .where("number BETWEEN lowest AND highest")
        .selectExpr("id", *prediction_exprs, "n_sources")
    )
