"""Deduplication, top-N and row numbering that avoid sorting a whole group or table in a single task."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmatlas.functions.text import ColumnOrName
from firmatlas.sources.scratch import pin

# Number of salt buckets a group is spread over before a single task ranks the top rows from each.
NUM_SALTS = 256


def _non_key_struct(rows: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*(name for name in rows.columns if name not in keys))


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the smallest ``order_by``. Aggregates map-side before shuffling."""
    return (
        rows.groupBy(*keys)
        .agg(F.min_by(_non_key_struct(rows, keys), order_by).alias("_row"))
        .select(*keys, "_row.*")
    )


def keep_last(
    rows: DataFrame, keys: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the largest ``order_by``."""
    return (
        rows.groupBy(*keys)
        .agg(F.max_by(_non_key_struct(rows, keys), order_by).alias("_row"))
        .select(*keys, "_row.*")
    )


def add_global_row_number(
    rows: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. ``order_by`` must have no ties.

    Rows are range-partitioned, numbered within each partition and offset by the sizes of the preceding partitions.
    The sorted rows are materialized because range boundaries are sampled and would change if the sort were recomputed.
    Only one row per partition is collected to the driver.
    """
    sorted_rows = pin(
        rows.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_rows.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, first_serial, row_count in partition_stats:
        offsets[partition_id] = next_row_number - first_serial
        next_row_number += row_count
    offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[F.col("_range")]
    return sorted_rows.withColumn(output_col, F.col("_serial") + offset).drop(
        "_range", "_serial"
    )


def value_bucket(value: str) -> Column:
    """Map a number to an order-preserving bucket. Buckets are narrowest near zero and few even for 64-bit values."""
    # The bucket is non-nullable, so the optimizer does not evaluate the value again for a null check.
    return F.expr(f"coalesce(floor(4 * sqrt(sqrt(greatest({value}, 0)))), 0)").alias(
        "band"
    )


def cutoff_values(
    rows: DataFrame, group: Sequence[str], value: str, limit: str, weight: str = "1"
) -> DataFrame:
    """Compute a per-group ``cutoff``: an upper bound on the numeric ``value`` in the group's first ``limit`` rows.

    Only a histogram of the value is built, so this costs one scan and a negligible shuffle. Filtering on the cutoff
    retains all of the first rows and leaves little to sort. A pre-aggregated row may represent ``weight`` rows of one
    ``value_bucket`` if it carries their maximum value. ``n_within`` is the number of rows up to the cutoff.
    """
    preceding_count = F.sum("n").over(
        Window.partitionBy(*group).orderBy("band")
    ) - F.col("n")
    return (
        rows.groupBy(*group, value_bucket(value))
        .agg(
            F.expr(f"sum({weight})").alias("n"),
            F.max(value).alias("greatest"),
            F.max(limit).alias(limit),
        )
        .repartition(group[0])
        .withColumn("needed", preceding_count < F.col(limit))
        .where("needed")
        .groupBy(*group)
        .agg(F.max("greatest").alias("cutoff"), F.sum("n").alias("n_within"))
    )


def top_n_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    limit: str,
    rank_col: str,
) -> DataFrame:
    """Return each group's top N rows, ranked from 1 in ``rank_col``, where N is read from the ``limit`` column.

    The last ``order_by`` column must be unique. Groups are salted and limited per salt first, so the final ranking
    task sees a bounded number of rows regardless of skew. The result is partitioned by the first group column, which
    downstream windows and aggregations can reuse.
    """

    def rank_and_limit(candidates: DataFrame, *salt: Column) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*salt, *group).orderBy(*order_by))
        return candidates.withColumn(rank_col, rank.cast("bigint")).where(
            f"{rank_col} <= {limit}"
        )

    return rank_and_limit(
        rank_and_limit(
            rows, F.pmod(F.xxhash64(order_by[-1]), F.lit(NUM_SALTS))
        ).repartition(group[0])
    )
