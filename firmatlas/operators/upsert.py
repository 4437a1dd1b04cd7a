"""Merging new rows into the registry by cnpj.

A load is first planned on narrow columns and then applied. The wide registry is thus read once, and shuffled only if
the plan is too large to broadcast. A registry that lies in buckets by cnpj is not shuffled at all.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmatlas.functions.numbers import typed_coordinate
from firmatlas.functions.points import is_located
from firmatlas.operators.build import empty_as_null
from firmatlas.operators.joins import lookup
from firmatlas.sources.layouts import MERGE_KEY
from firmatlas.sources.schemas import POINT_COLUMNS, TEXT_COLUMNS
from firmatlas.sources.scratch import pin

# New ids are handed out in this many interleaved sequences, each numbered by its own task.
ID_SEQUENCES = 4096

_UPDATE_COLUMNS = TEXT_COLUMNS[1:]


def find_duplicate_cnpj(registry: DataFrame) -> DataFrame:
    """Each non-null cnpj that several rows have, with the greatest of their ids as ``old_id``."""
    rows = (
        registry.where("cnpj IS NOT NULL")
        .groupBy("cnpj")
        .agg(F.max("id").alias("old_id"), F.count("*").alias("n"))
    )
    return rows.where("n > 1").drop("n")


def _drop_superseded_rows(registry: DataFrame, winners: DataFrame) -> DataFrame:
    return lookup(registry, winners, "cnpj").where("old_id IS NULL OR old_id = id")


def deduplicate_by_cnpj(registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that stay and those that go. Of rows that share a cnpj the greatest id stays; all without one do."""
    winners = pin(find_duplicate_cnpj(registry))
    dropped = lookup(registry, winners, "cnpj", "inner").where("old_id != id")
    return _drop_superseded_rows(registry, winners).select(
        registry.columns
    ), dropped.select(registry.columns)


def get_max_id(registry: DataFrame) -> int:
    """The id after which new rows are numbered."""
    return registry.agg(F.max("id")).first()[0] or 0


def parse_coordinates(staged: DataFrame) -> DataFrame:
    """Staged rows with their coordinates as numbers, whether they came as text or not."""
    types = dict(staged.dtypes)
    point = [
        typed_coordinate(name) if types[name] == "string" else F.col(name)
        for name in POINT_COLUMNS
    ]
    # Coming out of a generator, the numbers are read once instead of again in every comparison of a later filter.
    others = [name for name in staged.columns if name not in POINT_COLUMNS]
    return staged.select(
        *others, F.inline(F.array(F.struct(*point))).alias(*POINT_COLUMNS)
    )


def to_staged_rows(built: DataFrame) -> DataFrame:
    """Built rows in the form of staged rows, without coordinates. Each cnpj has one row, so any id will do."""
    nothing = F.lit(None).cast("string")
    return built.withColumns(
        {"staged_id": F.xxhash64("cnpj"), **dict.fromkeys(POINT_COLUMNS, nothing)}
    )


def staged_merge_key() -> Column:
    """What a staged row replaces earlier ones by: its cnpj or, without one, only its own ``staged_id``."""
    return F.expr("IF(cnpj != '', 'cnpj ' || cnpj, 'row ' || staged_id)")


def plan_upsert(registry: DataFrame, staged: DataFrame) -> DataFrame:
    """What a load has to do, from a single aggregation.

    There is one row per cnpj that is staged or stored more than once, and one per staged row without cnpj. ``old_id``
    is the stored row that stays, out of ``n_stored``; ``staged`` holds the newest staged values, if any.
    """
    incoming = parse_coordinates(empty_as_null(staged)).select(
        "cnpj",
        F.when(F.col("cnpj").isNull(), F.col("staged_id")).alias("lone_id"),
        F.struct("staged_id", *_UPDATE_COLUMNS, *POINT_COLUMNS).alias("staged"),
    )
    stored = registry.where("cnpj IS NOT NULL").select("cnpj", "id")
    return (
        incoming.unionByName(stored, allowMissingColumns=True)
        .groupBy("cnpj", "lone_id")
        .agg(
            F.max("id").alias("old_id"),
            F.count("id").alias("n_stored"),
            F.max_by("staged", "staged.staged_id").alias("staged"),
        )
        .where("n_stored > 1 OR staged IS NOT NULL")
        .drop("lone_id")
    )


def _staged_has_point() -> Column:
    return F.expr("staged.latitude IS NOT NULL AND staged.longitude IS NOT NULL")


def apply_upsert(
    registry: DataFrame, plan: DataFrame, last_id: int, keep_coordinates: bool = False
) -> DataFrame:
    """The registry after a planned load.

    A staged row overwrites the texts and the point of its stored row, even with nulls; ``keep_coordinates`` spares the
    stored point unless the staged row brings a whole one. Precision level and origin always stay. Other staged rows get
    ids above ``last_id`` that depend on the data alone, so a repeated run hands out the same ones.
    """
    kept = _drop_superseded_rows(
        registry, plan.where("old_id IS NOT NULL")
    ).withColumns(_build_update_columns(keep_coordinates))
    return kept.select(registry.columns).unionByName(
        get_inserted_rows(plan, last_id), allowMissingColumns=True
    )


def _build_update_columns(keep_coordinates: bool) -> dict[str, Column]:
    """The texts and the point of a row beside its ``staged`` values, if it has any. A row without id is a new one."""
    matched = F.col("staged").isNotNull()
    moves = _staged_has_point() | F.col("id").isNull() if keep_coordinates else matched
    return {
        name: F.when(
            moves if name in POINT_COLUMNS else matched, F.col(f"staged.{name}")
        ).otherwise(F.col(name))
        for name in (*_UPDATE_COLUMNS, *POINT_COLUMNS)
    }


def with_new_ids(rows: DataFrame, last_id: int, *unique: str) -> DataFrame:
    """Give each row an ``id`` above ``last_id`` that depends on nothing but the ``unique`` columns of all the rows."""
    sequence = F.pmod(F.xxhash64(*unique), F.lit(ID_SEQUENCES))
    turn = (
        F.row_number()
        .over(Window.partitionBy(sequence).orderBy(*unique))
        .cast("bigint")
        - 1
    )
    return rows.withColumn("id", turn * ID_SEQUENCES + sequence + (last_id + 1))


def get_inserted_rows(plan: DataFrame, last_id: int) -> DataFrame:
    """The planned rows that the registry lacks, with their ids."""
    new = plan.where("old_id IS NULL").select("cnpj", "staged.*")
    return with_new_ids(new, last_id, "cnpj", "staged_id").drop("staged_id")


def get_affected_ids(registry: DataFrame, plan: DataFrame, last_id: int) -> DataFrame:
    """The ``id`` of every row that ``apply_load`` removes, overwrites or adds."""
    return (
        lookup(registry, plan, "cnpj", "left_semi")
        .select("id")
        .union(get_inserted_rows(plan, last_id).select("id"))
    )


def merge_in_place(
    stored: DataFrame, incoming: DataFrame, keep_coordinates: bool = False
) -> DataFrame:
    """What ``apply_load`` gives, by a single join on a ``merge_key`` that is unique on both sides.

    Each incoming row brings the id that it gets if it turns out to be new, so nothing has to be numbered afterwards
    and every row stays in the task that read its bucket.
    """
    staged = incoming.select(
        MERGE_KEY, F.struct("id", *TEXT_COLUMNS, *POINT_COLUMNS).alias("staged")
    )
    keys = {name: F.coalesce(name, f"staged.{name}") for name in ("id", "cnpj")}
    merged = stored.join(staged, MERGE_KEY, "full").withColumns(
        _build_update_columns(keep_coordinates) | keys
    )
    return merged.select(stored.columns)


def upsert(
    registry: DataFrame, staged: DataFrame, keep_coordinates: bool = False
) -> DataFrame:
    """Plan and apply a load in one call."""
    return apply_upsert(
        registry,
        pin(plan_upsert(registry, staged)),
        get_max_id(registry),
        keep_coordinates,
    )


def preview_load(registry: DataFrame, staged: DataFrame) -> DataFrame:
    """Per staged cnpj: whether a load would insert or change it, in which columns, and if it would erase a point."""
    planned = plan_upsert(registry, staged).where(
        "cnpj IS NOT NULL AND staged IS NOT NULL"
    )
    stored = registry.select(
        F.col("id").alias("old_id"), *_UPDATE_COLUMNS, *POINT_COLUMNS
    )
    is_new = F.col("old_id").isNull()
    differing = [
        F.when(F.expr(f"staged.{name} IS DISTINCT FROM {name}"), name)
        for name in _UPDATE_COLUMNS
    ]
    return (
        lookup(planned, stored, "old_id")
        .withColumn(
            "changed_columns",
            F.when(is_new, "").otherwise(F.concat_ws(",", *differing)),
        )
        .select(
            "cnpj",
            "staged.staged_id",
            "old_id",
            F.when(is_new, "insert")
            .when(F.col("changed_columns") != "", "update")
            .otherwise("same")
            .alias("action"),
            "changed_columns",
            (is_located() & ~_staged_has_point()).alias("erases_point"),
        )
    )
