"""Join helpers that handle data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.sources.scratch import pin

# The size limit for explicit broadcasts, and Spark's default auto-broadcast threshold.
BROADCAST_BYTES = 64 << 20
_OBVIOUSLY_SMALL_BYTES = 10 << 20

# Maximum number of keys to push down into a scan filter.
MAX_PUSHED_KEYS = 4_000

# Maximum number of 64-bit words in a Bloom filter. That is 16 MB as a table, effective for up to about 20 million keys.
_FILTER_WORDS = 1 << 20

# The salts used by a group are tracked in a 64-bit bitmask.
_NUM_SALTS = 64


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` in a way that tolerates skewed join keys.

    Spark broadcasts ``lookup_df`` if it measures it as small. Otherwise both sides are shuffled, and adaptive query
    execution (AQE) splits skewed partitions and joins the splits in parallel. That requires both sides to come
    directly from a shuffle, which is not the case when ``lookup_df`` was just grouped by the join key. Adding the key's
    hash to the join keys forces a separate shuffle, and lets the sort compare a number before long strings.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if any(dict(df.dtypes)[key] != dict(lookup_df.dtypes)[key] for key in keys):
        raise TypeError(
            f"{keys} must have the same types on both sides, or equal values would hash differently"
        )
    key_hash = F.xxhash64(*keys).alias("_key_hash")
    return (
        df.select("*", key_hash)
        .join(lookup_df.select("*", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def salt_count(column: str) -> Column:
    """Aggregate the salts used by a group into the bitmask that ``salted_lookup`` requires.

    Salts are derived from ``column``, which should distinguish the rows within a group.
    """
    return F.expr(f"bit_or(shiftleft(1L, {_salt(column)}))").alias("salts")


def salted_lookup(
    df: DataFrame, aggregates: DataFrame, on: str, column: str
) -> DataFrame:
    """Inner join rows to their group's aggregates on a salted key. ``aggregates`` must include ``salt_count(column)``.

    A large group is spread over 64 partitions up front, each of which AQE can still split as in ``lookup``. Aggregates
    are replicated only for the salts that their group uses, so there are never more replicas than rows.
    """
    used_salts = F.expr(
        f"filter(sequence(0, {_NUM_SALTS - 1}), salt -> getbit(salts, salt) = 1)"
    )
    replicated = aggregates.withColumn("_salt", F.explode(used_salts)).drop("salts")
    return lookup(
        df.withColumn("_salt", F.expr(_salt(column))),
        replicated,
        [on, "_salt"],
        "inner",
    ).drop("_salt")


def _salt(column: str) -> str:
    return f"int(pmod(xxhash64('salt', `{column}`), {_NUM_SALTS}))"


def with_keys_of(
    table: DataFrame, keys: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return the rows of a stored table whose key appears in ``keys``, which should also be materialized.

    A join scans the whole table, so a small key set is pushed down as a filter instead. This lets Parquet statistics
    and Bloom filters skip the row groups with no matching key. Larger key sets fall back to a semi join.
    """
    first_column, *other_columns = key_columns = (
        [on] if isinstance(on, str) else list(on)
    )
    distinct_keys = keys.select(key_columns).dropna().distinct()
    literal_formatters = {
        "string": lambda text: f"string(x'{text.encode().hex()}')",
        "bigint": "{}L".format,
    }
    if format_literal := literal_formatters.get(dict(table.dtypes)[first_column]):
        key_rows = keys.select(first_column).dropna().take(MAX_PUSHED_KEYS + 1)
        if len(key_rows) <= MAX_PUSHED_KEYS:
            filtered = table.where(
                f"{first_column} IN ({', '.join({format_literal(key) for (key,) in key_rows})})"
                if key_rows
                else "false"
            )
            return (
                filtered.join(distinct_keys, key_columns, "semi").select(table.columns)
                if other_columns
                else filtered
            )
    return lookup(table, distinct_keys, key_columns, "semi").select(table.columns)


def prefilter_by_keys(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Filter ``df`` to the rows whose key appears in ``keys``, plus some false positives, without shuffling it.

    Use this before joining wide rows to a small subset of their keys. The keys are hashed into a Bloom filter of
    bounded size, which is broadcast. Too many keys saturate the filter, in which case all rows pass through to the join.
    """
    hash_sql = f"xxhash64(`{on}`)"
    word_index = F.expr(f"pmod({hash_sql}, {_FILTER_WORDS})").alias("_word")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {offset}) & 63))"
            for offset in (40, 46, 52)
        )
    )
    bloom_filter = keys.groupBy(word_index).agg(F.bit_or(bitmask).alias("_bits"))
    candidates = df.select("*", word_index).join(F.broadcast(bloom_filter), "_word")
    return candidates.where(F.col("_bits").bitwiseAND(bitmask) == bitmask).drop(
        "_word", "_bits"
    )


def with_size_stats(df: DataFrame) -> DataFrame:
    """Give the planner accurate size statistics for an aggregate before it is joined.

    The planner estimates an aggregate to be as large as its input. AQE corrects that only after shuffling the other
    side too, so joining to a few thousand averages would shuffle every row that looks them up. Once materialized with
    ``pin``, the aggregate is broadcast if it is small and shuffled otherwise.
    """
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return df if estimated_bytes <= _OBVIOUSLY_SMALL_BYTES else pin(df)


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if ``size_bytes``, a measured size or upper bound, is small enough; else a sort-merge join."""
    return F.broadcast(df) if size_bytes <= BROADCAST_BYTES else df.hint("merge")
