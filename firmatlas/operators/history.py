"""Change detection and history for establishments across monthly snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmatlas.functions.identifiers import assemble_cnpj
from firmatlas.functions.numbers import compact_date
from firmatlas.functions.text import digits, has_text, squeeze, strip
from firmatlas.operators.joins import lookup
from firmatlas.operators.records import (
    filter_complete_records,
    file_order,
    get_first_per_cnpj,
    has_status,
)

STATE_COLUMNS = ("situacao_cadastral", "cnae_principal", "municipio", "cep")


def _tracked_state() -> Column:
    """Return a struct of the attributes tracked for changes: status, activity and location."""
    return F.struct(
        *(
            (digits if name == "cep" else strip)(name).alias(name)
            for name in STATE_COLUMNS
        )
    )


def _list_months(establishments: DataFrame) -> list[str]:
    """Return the sorted snapshot months. Safe to collect, as there is at most one per calendar month."""
    return sorted(
        row.snapshot for row in establishments.select("snapshot").distinct().collect()
    )


def detect_monthly_changes(establishments: DataFrame) -> DataFrame:
    """Return one row per CNPJ and change type between the two latest snapshots.

    If there is only one snapshot, every establishment is reported as new.
    """
    *_, previous_month, latest_month = [None, None, *_list_months(establishments)]
    attributes = F.struct(
        has_status().alias("active"),
        strip("municipio").alias("municipio"),
        strip("cnae_principal").alias("activity"),
        # Addresses and contacts are only compared, so shuffle their hashes instead of the full values.
        F.xxhash64(digits("cep"), squeeze("logradouro"), squeeze("numero")).alias(
            "address"
        ),
        F.xxhash64(F.lower(strip("email")), digits("ddd1"), digits("telefone1")).alias(
            "contact"
        ),
    )
    snapshot = F.col("snapshot")
    comparison = (
        filter_complete_records(establishments)
        .where(snapshot.isin(previous_month, latest_month))
        .select(
            assemble_cnpj().alias("cnpj"),
            snapshot,
            attributes.alias("facts"),
            file_order().alias("at"),
        )
        .groupBy("cnpj")
        .agg(
            F.min_by("facts", F.when(snapshot == previous_month, F.col("at"))).alias(
                "old"
            ),
            F.min_by("facts", F.when(snapshot == latest_month, F.col("at"))).alias(
                "new"
            ),
        )
    )
    change_conditions = {
        "new": "old IS NULL",
        "gone": "new IS NULL",
        "closed": "old.active AND NOT new.active",
        "reopened": "new.active AND NOT old.active",
        "moved": "old.municipio != new.municipio OR old.address != new.address",
        "activity": "old.activity != new.activity",
        "contact": "old.contact != new.contact",
    }
    change_kinds = F.array(
        *(
            F.when(F.expr(condition), kind)
            for kind, condition in change_conditions.items()
        )
    )
    return comparison.select(
        "cnpj",
        F.explode(change_kinds).alias("change_kind"),
        F.coalesce("new.municipio", "old.municipio").alias("municipio"),
    ).where("change_kind IS NOT NULL")


def build_state_periods(establishments: DataFrame) -> DataFrame:
    """Build SCD Type 2 periods per establishment from consecutive months with the same status, activity and location."""
    months = _list_months(establishments)
    monthly_states = get_first_per_cnpj(
        establishments, "snapshot", state=_tracked_state()
    )
    month_number = F.array_position(
        F.lit(months).cast("array<string>"), F.col("snapshot")
    )
    # Gaps and islands: the month number minus the row number is constant within a run of consecutive months. Records
    # are already deduplicated, so each window partition holds at most one row per month.
    run_id = month_number - F.row_number().over(
        Window.partitionBy("cnpj", "state").orderBy("snapshot")
    )
    return (
        monthly_states.withColumn("run", run_id)
        .groupBy("cnpj", "state", "run")
        .agg(F.min("snapshot").alias("valid_from"), F.max("snapshot").alias("valid_to"))
        .select("cnpj", "valid_from", "valid_to", "state.*")
        .withColumn("is_current", F.col("valid_to") == max(months, default=""))
    )


def get_latest_states(establishments: DataFrame) -> DataFrame:
    """Return each establishment's latest state, with the first and last snapshots it appears in.

    This is a single order-independent aggregation, so it works on both streaming and batch DataFrames.
    """
    recency = F.struct("snapshot", "src_file", (-F.col("src_line")).alias("line"))
    versioned_state = F.struct(recency.alias("at"), _tracked_state().alias("state"))
    return (
        filter_complete_records(establishments)
        .select(
            assemble_cnpj().alias("cnpj"), "snapshot", versioned_state.alias("seen")
        )
        .groupBy("cnpj")
        .agg(F.min("snapshot").alias("first_snapshot"), F.max("seen").alias("seen"))
        .selectExpr(
            "cnpj",
            "first_snapshot",
            "seen.at.snapshot AS last_snapshot",
            "seen.state.*",
        )
    )


def build_opening_cohorts(establishments: DataFrame) -> DataFrame:
    """Count one snapshot's opened and active establishments per municipality, activity division and opening year.

    The window functions run on aggregated counts, so each window partition holds at most one row per year.
    """
    deduplicated = get_first_per_cnpj(
        establishments,
        municipio=strip("municipio"),
        division=F.regexp_extract(
            strip("cnae_principal"), r"\A([0-9]{2})[0-9]{5}\z", 1
        ),
        opening_year=F.year(compact_date(strip("data_inicio_atividade"))),
        active=has_status(),
    )
    cohorts = (
        deduplicated.dropna(subset="opening_year")
        .groupBy("municipio", "division", "opening_year")
        .agg(F.count("*").alias("n_opened"), F.count_if("active").alias("n_active"))
    )
    year_window = Window.partitionBy("municipio", "division").orderBy("opening_year")
    return cohorts.select(
        "*",
        (F.col("n_active") / F.col("n_opened")).alias("active_share"),
        F.coalesce(
            F.sum("n_opened").over(year_window.rangeBetween(-1, -1)), F.lit(0)
        ).alias("n_year_before"),
        F.sum("n_active").over(year_window).alias("n_active_so_far"),
    )


def find_stale_rows(registry: DataFrame, establishments: DataFrame) -> DataFrame:
    """Return the registry rows that have no active establishment in the given snapshot, with the reason."""
    statuses = (
        filter_complete_records(establishments)
        .groupBy(assemble_cnpj().alias("cnpj"))
        .agg(
            F.bool_or(has_status()).alias("active"),
            F.min_by(
                F.struct("situacao_cadastral", "data_situacao_cadastral"), file_order()
            ).alias("first"),
        )
    )
    is_in_snapshot = F.col("active").isNotNull()
    return (
        lookup(registry.where(has_text("cnpj")), statuses, "cnpj")
        .where("active IS NOT TRUE")
        .select(
            "id",
            "cnpj",
            F.when(is_in_snapshot, "inactive").otherwise("absent").alias("reason"),
            F.when(is_in_snapshot, strip("first.situacao_cadastral")).alias("situacao"),
            compact_date(strip("first.data_situacao_cadastral")).alias("since"),
        )
    )
