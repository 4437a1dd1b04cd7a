"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every suffix of every
benchmark item is then looked up by binary search, one word at a time, up to the window length; suffixes with a common
prefix share that part of the search. Hits are extended to their full length by prefix doubling, so a long match costs
little more per word than a short one. The corpus is scanned once per benchmark block and is never shuffled for the
search. Words are compared by value, not by hash.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.llm.arrays import sizes_to_offsets, changes, merge_spans, concat_ranges
from firmatlas.llm.frames import (
    add_arrow_columns,
    join_results,
    document_key,
    as_string_column,
)
from firmatlas.llm.words import ALPHANUMERIC, TokenizedTexts, as_bytes, tokenize
from firmatlas.sources.scratch import pin

WINDOW_WORDS = 10

# Approximate amount of benchmark text sent to the tasks per pass.
BLOCK_BYTES = 16 << 20

_MATCHES_SCHEMA = (
    "array<struct<start: int, length: int, item_id: string, item_start: int>>"
)
_SEARCH_RESULT_SCHEMA = f"n_words bigint, matches {_MATCHES_SCHEMA}"


class _BenchmarkIndex(NamedTuple):
    """Index of one benchmark block: words as 1-based ``vocabulary`` ids, and their suffix array in ``suffixes``."""

    ids: pa.Array
    vocabulary: pa.Array
    symbols: np.ndarray
    bounds: np.ndarray
    suffixes: np.ndarray


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Add ``matches``: maximal exact matches of at least ``window`` words of an item, or of an entire shorter item.

    Each match has ``start`` and ``length`` in document words, ``item_id`` as a string, and ``item_start``. Also adds
    ``n_words``, ``n_hit`` (words covered by a match), ``item_ids`` (sorted) and ``contaminated``. Words are runs of
    digits, letters and non-ASCII characters, with A-Z lowercased.

    Null and empty texts have no words and never match. Items that share an id count as one; an item with a null id
    contributes to ``n_hit`` but is omitted from ``item_ids``. Each document row is evaluated independently, and texts
    and items are never truncated. Empty input returns no rows, and an empty benchmark produces no matches.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    search_fns = (
        partial(_search_shard, items, window)
        for items in _iter_benchmark_blocks(benchmark_df)
    )
    result_df = add_arrow_columns(
        docs_df, [as_string_column()], next(search_fns), _SEARCH_RESULT_SCHEMA
    )
    keyed_df = docs_df.select(document_key().alias("key"), "text")
    extra_match_dfs = [
        add_arrow_columns(
            keyed_df, [as_string_column()], search_fn, _SEARCH_RESULT_SCHEMA
        ).transform(_materialize_matches)
        for search_fn in search_fns
    ]
    if extra_match_dfs:
        extra_matches_df = pin(
            reduce(DataFrame.union, extra_match_dfs)
            .groupBy("key")
            .agg(F.collect_set("match").alias("matches"))
        )
        result_df = join_results(
            result_df, document_key(), extra_matches_df, _concat_matches
        )
    result_df = result_df.withColumn("matches", F.sort_array("matches"))
    return result_df.withColumns(
        {
            "n_hit": _count_covered_words(F.col("matches")),
            "item_ids": F.sort_array(
                F.array_compact(F.array_distinct("matches.item_id"))
            ),
            "contaminated": F.size("matches") > 0,
        }
    )


def remove_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the documents that ``find_contamination`` does not flag, with all columns unchanged."""
    wrapped_df = docs_df.select("doc_id", "text", F.struct("*").alias("row"))
    return (
        find_contamination(wrapped_df, benchmark_df, window)
        .where(~F.col("contaminated"))
        .select("row.*")
    )


def _materialize_matches(found: DataFrame) -> DataFrame:
    return pin(found.select("key", F.explode("matches").alias("match")))


def _concat_matches(more: Column) -> dict[str, Column]:
    return {
        "matches": F.concat(
            "matches", F.coalesce(more["matches"], F.array().cast(_MATCHES_SCHEMA))
        )
    }


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start."""

    def merge_match(acc: Column, match: Column) -> Column:
        stop = F.greatest(acc["stop"], match["start"] + match["length"])
        word_count = acc["words"] + stop - F.greatest(acc["stop"], match["start"])
        return F.struct(word_count.alias("words"), stop.alias("stop"))

    initial = F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(0).alias("stop"))
    return F.aggregate(matches, initial, merge_match)["words"]


def _iter_benchmark_blocks(benchmark_df: DataFrame) -> Iterator[_BenchmarkIndex]:
    """Hash-partition the benchmark into blocks of about ``BLOCK_BYTES`` and yield their indexes (at least one)."""
    items_df = benchmark_df.select(F.col("item_id").cast("string"), as_string_column())
    num_blocks = (
        1 + (items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    )
    for block_id in range(num_blocks):
        block = (
            items_df.where(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
            )
            .distinct()
            .toArrow()
        )
        yield _build_benchmark_index(
            block["item_id"].combine_chunks(), block["text"].combine_chunks()
        )


def _build_benchmark_index(ids: pa.Array, texts: pa.Array) -> _BenchmarkIndex:
    words = _tokenize(texts)
    encoded = words.spelled().dictionary_encode()
    symbols = encoded.indices.to_numpy() + 1
    return _BenchmarkIndex(
        ids,
        encoded.dictionary,
        symbols,
        words.bounds,
        build_suffix_array(np.append(symbols, 0))[1:],
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return tokenize([text.lower() for text in as_bytes(texts)], ALPHANUMERIC)


def _search_shard(items: _BenchmarkIndex, window: int, texts: pa.Array) -> tuple:
    """Search one shard for matches. Symbol 0 encodes both document terminators and out-of-vocabulary words."""
    words = _tokenize(texts)
    word_ids = (
        pc.index_in(words.spelled(), items.vocabulary).fill_null(-1).to_numpy() + 1
    )
    shard = np.insert(word_ids, words.bounds[1:], 0).astype(
        np.min_scalar_type(len(items.vocabulary))
    )
    position, length, item, suffix = _find_longest_matches(shard, items, window)

    # Drop redundant matches that are only a suffix of the previous match.
    order = np.lexsort([position, item])
    order = order[changes(item[order], (position + length)[order])]
    order = order[np.argsort(position[order], kind="stable")]
    position = position[order]
    length = length[order]
    item = item[order]
    suffix = suffix[order]

    text_starts = words.bounds + np.arange(len(words.bounds))
    offsets = np.searchsorted(position, text_starts)
    start = position - np.repeat(text_starts[:-1], np.diff(offsets))
    fields = [start, length, items.ids.take(item), suffix - items.bounds[item]]
    matches = pa.StructArray.from_arrays(
        fields, ["start", "length", "item_id", "item_start"]
    )
    return words.counts, pa.ListArray.from_arrays(offsets, matches)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return positions sorted by suffix, comparing each suffix up to its first 0. The last symbol must be 0.

    Uses prefix doubling, re-sorting only the suffixes that are still tied (Larsson and Sadakane, 2007).
    """
    order = np.argsort(symbols, kind="stable")
    is_group_start = changes(symbols[order]) | (symbols[order] == 0)
    slots = np.arange(len(symbols))
    ranks = np.empty(len(symbols), np.int64)
    for level in count():
        ranks[order[slots]] = np.maximum.accumulate(slots * is_group_start)
        slots = slots[~(is_group_start & np.roll(is_group_start, -1))]
        if not len(slots):
            return order
        tied = order[slots]
        keys = ranks[tied] * len(symbols) + ranks[tied + (1 << level)]
        key_order = np.argsort(keys)
        order[slots], is_group_start = tied[key_order], changes(keys[key_order])


def _find_longest_matches(
    shard: np.ndarray, items: _BenchmarkIndex, window: int
) -> tuple[np.ndarray, ...]:
    """Return the position, length, item and item suffix of each item's longest match at each of its window hits."""
    sizes = np.diff(items.bounds)
    min_lengths = np.minimum(sizes, window)
    position, item = np.hstack(
        [
            np.empty((2, 0), np.int64),
            *_find_window_occurrences(shard, items, min_lengths),
        ]
    )
    if not len(position):
        return position, position, item, item

    # Every match lies within a merged span of window hits. Concatenate the spans and the matched items into one text,
    # terminating each span with 0 and each item with -1.
    starts, stops = merge_spans(position, position + min_lengths[item])
    matched_items, matched_idx = np.unique(item, return_inverse=True)
    span_positions = concat_ranges(starts, stops - starts + 1)
    suffixes = concat_ranges(items.bounds[matched_items], sizes[matched_items])
    offsets = sizes_to_offsets(sizes[matched_items])
    suffix_item = np.repeat(np.arange(len(matched_items)), sizes[matched_items])
    text = np.concatenate(
        [shard[span_positions], np.insert(items.symbols[suffixes], offsets[1:], -1)],
        dtype=np.int64,
    )
    text[np.searchsorted(span_positions, stops)] = 0
    hit_pos = np.searchsorted(span_positions, position)
    item_pos = len(span_positions) + np.arange(len(suffixes)) + suffix_item
    ranks = _prefix_doubling_ranks(text, int(sizes[matched_items].max()))

    # Among an item's sorted suffixes, the longest common prefix with a hit is at its predecessor or successor.
    keys = suffix_item * len(text) + ranks[-1][item_pos]
    order = np.argsort(keys)
    insert_at = np.searchsorted(
        keys[order], matched_idx * len(text) + ranks[-1][hit_pos]
    )
    predecessor = order[np.maximum(insert_at - 1, offsets[matched_idx])]
    successor = order[np.minimum(insert_at, offsets[matched_idx + 1] - 1)]
    lcp = [
        _common_prefix_lengths(ranks, hit_pos, item_pos[neighbour])
        for neighbour in (predecessor, successor)
    ]
    return (
        position,
        np.maximum(*lcp),
        item,
        suffixes[np.where(lcp[0] >= lcp[1], predecessor, successor)],
    )


def _prefix_doubling_ranks(text: np.ndarray, max_length: int) -> list[np.ndarray]:
    """Rank the substrings of length 1, 2, 4, ... at each position, until the length exceeds ``max_length``."""
    ranks = [np.unique(text, return_inverse=True)[1].astype(np.int32)]
    for level in range(max_length.bit_length()):
        shifted_ranks = ranks[-1].take(np.arange(len(text)) + (1 << level), mode="clip")
        ranks.append(
            np.unique(
                ranks[-1] * np.int64(len(text)) + shifted_ranks, return_inverse=True
            )[1].astype(np.int32)
        )
    return ranks


def _common_prefix_lengths(
    ranks: list[np.ndarray], position: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of the suffixes at each pair of positions."""
    length = np.zeros(len(position), np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        length[rank[position + length] == rank[other + length]] += 1 << level
    return length


def _find_window_occurrences(
    shard: np.ndarray, items: _BenchmarkIndex, min_lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield 2 x N arrays of distinct (position, item) pairs where ``min_lengths[item]`` consecutive words match."""
    order = build_suffix_array(shard)
    suffixes = items.suffixes
    item = np.searchsorted(items.bounds, suffixes, "right") - 1
    in_bounds = suffixes + min_lengths[item] <= items.bounds[item + 1]
    suffixes = suffixes[in_bounds]
    item = item[in_bounds]
    low = np.zeros_like(suffixes)
    high = np.full_like(suffixes, len(order))
    depth = 0
    while len(suffixes):
        targets = items.symbols[suffixes + depth]
        is_group_start = changes(low, targets)
        lower_bound = _first_at_least(
            shard[depth:],
            order,
            low[is_group_start],
            high[is_group_start],
            targets[is_group_start],
        )
        upper_bound = _first_at_least(
            shard[depth:],
            order,
            lower_bound,
            high[is_group_start],
            targets[is_group_start] + 1,
        )
        group_idx = np.cumsum(is_group_start) - 1
        low = lower_bound[group_idx]
        high = upper_bound[group_idx]
        depth += 1
        has_match = low < high

        # Deduplicate repeated windows within an item by keeping one suffix per suffix array range.
        hits = np.flatnonzero(has_match & (min_lengths[item] == depth))
        hits = hits[
            np.unique(item[hits] * len(shard) + low[hits], return_index=True)[1]
        ]
        counts = high[hits] - low[hits]
        yield np.stack(
            [order[concat_ranges(low[hits], counts)], np.repeat(item[hits], counts)]
        )
        active = has_match & (min_lengths[item] > depth)
        suffixes = suffixes[active]
        item = item[active]
        low = low[active]
        high = high[active]


def _first_at_least(
    symbols: np.ndarray,
    order: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    wanted: np.ndarray,
) -> np.ndarray:
    """Run a vectorized lower-bound binary search over multiple ranges of the suffix array."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) >> 1
        below = symbols[order[middle]] < wanted[active]
        low[active], high[active] = np.where(below, middle + 1, low[active]), np.where(
            below, high[active], middle
        )
        active = active[low[active] < high[active]]
    return low
