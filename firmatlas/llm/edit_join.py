"""Exact edit-distance similarity join that finds near-duplicates across connected components.

Two filters prune pairs without false negatives. An edit changes a text's length by at most one. It also removes at most
three trigrams and adds at most three, so it flips at most six bits in a sketch of the trigram counts.

Texts of similar length are compared in tiles of bounded size, first using only their sketches. This is quadratic in the
number of texts of a given length, but costs only a few machine words per pair. Full texts are fetched only for the
remaining candidates, which are verified by edit distance.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from firmatlas.llm.arrays import (
    pack_binary_array,
    sizes_to_offsets,
    unpack_binary_array,
)
from firmatlas.llm.frames import add_arrow_columns, as_string_column
from firmatlas.llm.words import as_strings
from firmatlas.operators.joins import lookup, with_size_stats

# Maximum edit distance between near-duplicates, as a percentage of the longer text's length.
MAX_EDIT_PERCENT = 10

# Approximate block sizes, in sketches or in texts and characters. Each tile compares two blocks.
SKETCHES_PER_BLOCK = 65_536
TEXTS_PER_BLOCK = 1_024
CHARS_PER_BLOCK = 4 << 20

_SKETCH_BITS = 512
_BITS_PER_EDIT = 6
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PAIRS_PER_BATCH = 2_048
_CELLS_PER_BATCH = 1 << 16
_MAX_STRIDE = 4_096


def add_sketches(docs_df: DataFrame) -> DataFrame:
    """Add a ``sketch`` of each ``text`` by hashing its trigrams into bins and reducing each bin count to one bit."""
    return add_arrow_columns(
        docs_df,
        [as_string_column()],
        lambda texts: [_compute_sketches(as_strings(texts))],
        "sketch binary",
    )


def find_candidate_nodes(sketches_df: DataFrame, max_edits: int) -> DataFrame:
    """Return each ``node`` that may have a near-duplicate in another ``component``, based on ``n_chars`` and ``sketch``.

    Both nodes of a candidate pair share a ``region``. A node can belong to several regions.
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        tile, root = tile.sort_by("node"), np.arange(len(tile))
        for indices, others, _ in _iter_candidate_pairs(tile, max_edits):
            root = _union_components(root, indices, others)
        return pa.table(
            {"node": tile["node"], "region": tile["node"].take(root)}
        ).filter(np.bincount(root)[root] > 1)

    # Each pool is a length bucket that overlaps the start of the next bucket.
    bucket_width = 2 * max_edits + 1
    pools_expr = f"array_distinct(array(n_chars div {bucket_width}, greatest(n_chars - {max_edits}, 0) div {bucket_width}))"
    tiles = _group_into_tiles(
        sketches_df.withColumn("pool", F.explode(F.expr(pools_expr))),
        F.count("*") / SKETCHES_PER_BLOCK,
    )
    return tiles.applyInArrow(search_tile, "node bigint, region bigint").distinct()


def find_component_links(candidates_df: DataFrame, max_edits: int) -> DataFrame:
    """Return (``node``, ``other``) edges sufficient to connect all components that are linked by near-duplicates.

    The input is the materialized output of ``find_candidate_nodes`` joined with sketches and ``text``. The most likely
    pairs in each tile are verified first, and a pair is skipped only if it is already connected.
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        return pa.table(
            list(
                np.array(list(_find_tile_links(tile, max_edits)), np.int64)
                .reshape(-1, 2)
                .T
            ),
            ["node", "other"],
        )

    num_blocks = F.greatest(
        F.count("*") / TEXTS_PER_BLOCK, F.sum("n_chars") / CHARS_PER_BLOCK
    )
    # Small regions share a pool of about half a block, so only texts in large regions are replicated across tiles.
    num_pools = max(candidates_df.agg(F.ceil(2 * num_blocks)).first()[0], 1)
    tiles = _group_into_tiles(
        candidates_df.withColumn(
            "pool", F.pmod(F.xxhash64("region"), F.lit(num_pools))
        ),
        num_blocks,
    )
    return tiles.applyInArrow(search_tile, "node bigint, other bigint")


class PackedTexts:
    """Texts concatenated into one buffer for vectorized pairwise comparison."""

    def __init__(self, texts: list[str]):
        self.sizes = np.array([len(text) for text in texts], np.int64)
        self._starts = sizes_to_offsets(self.sizes)
        self._codes = _codes("".join(texts) + "\0" * _MAX_STRIDE)

    def within_edits(
        self, indices: np.ndarray, others: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return a mask of pairs within their edit distance ``thresholds``, using furthest-reaching diagonals."""
        size = self.sizes[indices, None]
        other_size = self.sizes[others, None]
        max_threshold = int(thresholds.max())
        start = self._starts[indices]
        other_start = self._starts[others]
        target_shift = other_size - size
        furthest = np.full((len(indices), 2 * max_threshold + 3), -2)
        is_match = np.zeros(len(indices), bool)
        furthest[:, max_threshold + 1] = -1
        for edits in range(max_threshold + 1):
            shifts = np.arange(-edits, edits + 1)
            band = furthest[:, max_threshold - edits : max_threshold + edits + 3]
            active = (
                (abs(shifts - target_shift) <= thresholds[:, None] - edits)
                & (-size <= shifts)
                & (shifts <= other_size)
            )
            active[is_match] = False
            pair, diagonal = np.nonzero(active)
            shift = diagonal - edits
            end = np.minimum(size, other_size - shifts)[active]
            pos = np.minimum(
                np.maximum(np.maximum(band[:, 1:-1], band[:, 2:]) + 1, band[:, :-2])[
                    active
                ],
                end,
            )
            pos += self._agreeing(
                start[pair] + pos, other_start[pair] + pos + shift, end - pos
            )
            band[:, 1:-1][active] = pos
            is_match[pair[(pos == end) & (shift == target_shift[pair, 0])]] = True
        return is_match

    def _agreeing(
        self, here: np.ndarray, other_pos: np.ndarray, max_length: np.ndarray
    ) -> np.ndarray:
        """Return the common prefix length at each pair of buffer positions, capped at ``max_length``."""
        length = (self._codes[here] == self._codes[other_pos]).astype(np.int64)
        active = np.flatnonzero(length & (max_length > 1))
        stride = 1
        while len(active):
            stride = min(
                4 * stride, _MAX_STRIDE, 16 * _CELLS_PER_BATCH // len(active) + 1
            )
            windows = sliding_window_view(self._codes, stride)
            mismatches = (
                windows[here[active] + length[active]]
                != windows[other_pos[active] + length[active]]
            )
            has_mismatch = mismatches.any(axis=1)
            length[active] += np.where(has_mismatch, mismatches.argmax(axis=1), stride)
            active = active[~has_mismatch & (length[active] < max_length[active])]
        return np.minimum(length, max_length)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _compute_sketches(texts: list[str]) -> pa.Array:
    codes = _codes("\0\0".join(["", *texts, ""]))
    hashes = (
        (codes[:-2] * _HASH_MULTIPLIER + codes[1:-1]) * _HASH_MULTIPLIER + codes[2:]
    ) * _HASH_MULTIPLIER
    bins = np.repeat(
        np.arange(len(texts)) * _SKETCH_BITS, [len(text) + 2 for text in texts]
    )
    bins += (
        (hashes ^ hashes >> 15) * _HASH_MULTIPLIER // np.uint32(2**32 // _SKETCH_BITS)
    )
    # Use popcount parity: the count's lowest bit would cancel out for a text whose content appears twice.
    bits = np.bitwise_count(np.bincount(bins, minlength=len(texts) * _SKETCH_BITS)) & 1
    return pack_binary_array(
        np.packbits(bits), np.arange(len(texts) + 1) * (_SKETCH_BITS // 8)
    )


def _edit_thresholds(sizes: np.ndarray, max_edits: int) -> np.ndarray:
    """Return the edit distance threshold for each text length. A pair uses the threshold of its longer text."""
    return np.minimum(sizes * MAX_EDIT_PERCENT // 100, max_edits)


def _group_into_tiles(rows: DataFrame, num_blocks: Column) -> GroupedData:
    """Group rows so that any two in a ``pool`` share a tile. ``num_blocks`` is an aggregate evaluated per pool."""
    aggregates = F.ceil(num_blocks).alias("blocks"), F.expr(
        "min(component) != max(component) AS is_mixed"
    )
    mixed_pools_df = with_size_stats(
        rows.groupBy("pool").agg(*aggregates).where("is_mixed").drop("is_mixed")
    )
    blocked_df = lookup(rows, mixed_pools_df, "pool", "inner").withColumn(
        "block", F.expr("pmod(xxhash64(pool, node), blocks)")
    )
    replicated_df = blocked_df.withColumn(
        "met", F.expr("explode(sequence(0, blocks - 1))")
    )
    tiled_df = replicated_df.selectExpr(
        *rows.columns,
        "block",
        "least(block, met) AS low",
        "greatest(block, met) AS high",
    )
    # Tiles are compute-heavy for their size, so set the partition count to stop AQE from coalescing partitions.
    tile_key = ("pool", "low", "high")
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tiled_df.repartition(num_partitions, *tile_key).groupBy(*tile_key)


def _union_components(
    root: np.ndarray, indices: np.ndarray, others: np.ndarray
) -> np.ndarray:
    """Union the given pairs and return each row's root, the lowest row index in its component."""
    while (disjoint := root[indices] != root[others]).any():
        indices = root[indices[disjoint]]
        others = root[others[disjoint]]
        np.minimum.at(root, np.maximum(indices, others), np.minimum(indices, others))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
    return root


def _iter_candidate_pairs(tile: pa.Table, max_edits: int) -> Iterator[np.ndarray]:
    """Yield batches of (row, other row, Hamming distance) for cross-component pairs that pass both filters."""
    sizes, component, block = (
        tile[name].to_numpy() for name in ("n_chars", "component", "block")
    )
    sketch_words = (
        unpack_binary_array(tile["sketch"], np.uint64)[0].reshape(len(tile), -1).T
    )
    thresholds = _edit_thresholds(sizes, max_edits)
    size_order = np.argsort(sizes)
    low, high = (tile[name][0].as_py() for name in ("low", "high"))
    left = size_order[block[size_order] == low]
    right = size_order[block[size_order] == high]
    component_ids, counts = np.unique(component, return_counts=True)
    # Members of the largest component do not need to be compared with each other.
    in_largest = component == component_ids[counts.argmax()]
    for rows, columns in (left[~in_largest[left]], right), (
        left[in_largest[left]],
        right[~in_largest[right]],
    ):
        column_sizes = sizes[columns]
        column_words = sketch_words.take(columns, axis=1)
        batch_size = _CELLS_PER_BATCH // (len(columns) + 1) + 1
        for start in range(0, len(rows), batch_size):
            batch = rows[start : start + batch_size]
            min_size = sizes[batch[0]] - (max_edits if low != high else 0)
            column_start, column_stop = column_sizes.searchsorted(
                [min_size, sizes[batch[-1]] + max_edits + 1]
            )
            hamming = np.zeros((len(batch), column_stop - column_start), np.uint16)
            for row_word, column_word in zip(
                sketch_words[:, batch], column_words[:, column_start:column_stop]
            ):
                hamming += np.bitwise_count(row_word[:, None] ^ column_word)
            max_threshold = int(
                _edit_thresholds(sizes[batch[-1]] + max_edits, max_edits)
            )
            row, column = np.nonzero(
                hamming <= min(_BITS_PER_EDIT * max_threshold, _SKETCH_BITS)
            )
            indices = batch[row]
            others = columns[column_start + column]
            distances = hamming[row, column]
            pair_thresholds = np.maximum(thresholds[indices], thresholds[others])
            size_diff = sizes[others] - sizes[indices]
            is_candidate = (
                (component[indices] != component[others])
                & (abs(size_diff) <= pair_thresholds)
                & (distances <= _BITS_PER_EDIT * pair_thresholds)
            )
            if low == high:
                is_candidate &= (size_diff > 0) | (
                    (size_diff == 0) & (indices < others)
                )
            yield np.stack(
                [indices[is_candidate], others[is_candidate], distances[is_candidate]],
                dtype=np.int32,
            )


def _find_tile_links(tile: pa.Table, max_edits: int) -> Iterator[tuple[int, int]]:
    candidates = np.hstack(
        [np.empty((3, 0), np.int32), *_iter_candidate_pairs(tile, max_edits)]
    )
    pairs = candidates[:2, np.argsort(candidates[2], kind="stable")]
    texts = PackedTexts(tile["text"].to_pylist())
    component = tile["component"].to_numpy().copy()
    thresholds = _edit_thresholds(texts.sizes, max_edits)
    while pairs.size:
        batch = pairs[:, :_PAIRS_PER_BATCH]
        pairs = pairs[:, _PAIRS_PER_BATCH:]
        matches = batch[:, texts.within_edits(*batch, thresholds[batch].max(axis=0))]
        for pair in matches.T:
            left, right = component[pair]
            if left != right:
                component[component == right] = left
                yield left, right
        if matches.size:
            pairs = pairs[:, component[pairs[0]] != component[pairs[1]]]
