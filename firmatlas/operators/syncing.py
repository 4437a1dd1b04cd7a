"""Detect monthly registry changes, including the address changes and retirements that a plain upsert misses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.points import is_located
from firmatlas.functions.text import digits, fold
from firmatlas.operators.build import empty_as_null
from firmatlas.operators.history import find_stale_rows
from firmatlas.operators.joins import lookup
from firmatlas.operators.upsert import with_new_ids
from firmatlas.sources.schemas import GEOCODING_COLUMNS, REGISTRY_COLUMNS, TEXT_COLUMNS

ACTIONS = ("inserted", "updated", "moved", "same", "retired")

_ADDRESS_TEXT_COLUMNS = ("cidade", "uf", "bairro", "logradouro", "numero")


def plan_monthly_sync(
    registry: DataFrame, built: DataFrame, establishments: DataFrame, last_id: int
) -> DataFrame:
    """Return the target state of each row covered by the monthly data, with its ``action`` and ``had_point`` flag.

    The registry must be unique by cnpj. A built row is 'inserted' if its cnpj is new. Otherwise its text columns
    overwrite the stored values: it is 'moved', and its geocoding is cleared, if the normalised address differs; else it
    is 'updated' or 'same'. A stored row is 'retired' if the monthly records list its establishment as not active.
    """
    incoming = empty_as_null(built).select(*TEXT_COLUMNS)
    matched = lookup(
        registry,
        incoming.select("cnpj", F.struct(*TEXT_COLUMNS).alias("built")),
        "cnpj",
        "inner",
    )
    action = (
        F.when(F.struct(*TEXT_COLUMNS) == F.col("built"), "same")
        .when(_has_address_changed(), "moved")
        .otherwise("updated")
    )
    existing = matched.withColumns(
        {"action": action, "had_point": is_located()}
    ).withColumns(
        {name: F.col("built")[name] for name in TEXT_COLUMNS}
        | {
            name: F.when(F.col("action") != "moved", F.col(name))
            for name in GEOCODING_COLUMNS
        }
    )
    inserted = with_new_ids(
        lookup(incoming, registry.select("cnpj").dropna(), "cnpj", "anti"),
        last_id,
        "cnpj",
    )
    retired = registry.join(
        find_stale_rows(registry, establishments).where("reason = 'inactive'"),
        "id",
        "semi",
    )
    return (
        existing.select(*REGISTRY_COLUMNS, "action", "had_point")
        .unionByName(
            retired.withColumns({"action": F.lit("retired"), "had_point": is_located()})
        )
        .unionByName(
            inserted.selectExpr("*", "'inserted' AS action", "false AS had_point"),
            allowMissingColumns=True,
        )
    )


def _has_address_changed() -> Column:
    """Check whether the stored and built addresses differ after normalisation.

    Text is only normalised where the raw values differ, and ``fold`` appears once in the query plan for all columns.
    """

    def values_differ(pair: Column) -> Column:
        return ~pair[0].eqNullSafe(pair[1]) & (
            F.size(F.array_distinct(F.transform(pair, fold))) > 1
        )

    pairs = F.array(*(F.array(name, f"built.{name}") for name in _ADDRESS_TEXT_COLUMNS))
    return (digits("cep") != digits("built.cep")) | F.exists(pairs, values_differ)
