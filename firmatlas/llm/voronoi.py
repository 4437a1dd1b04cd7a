"""Exact set similarity self-join using Jaccard distance as a metric (based on Jacox and Samet, 2008).

Each round selects pivots in every region and assigns each member to the Voronoi cell of its nearest pivot. By the
triangle inequality, a member can only have matches in another cell if it lies in a window along the boundary, in which
case it is replicated to that cell. Cells become the next round's regions until they are small or stop shrinking. Their
members are then compared in tiles of bounded size. A large region stops shrinking when most of its members are far
apart. In such a region, each member is sent only to the tiles that could contain a match.

The triangle inequality also lets members close to a pivot be linked without pairwise comparison, which avoids quadratic
cost on large clusters of near-duplicates.

A region is either a self-join of all its members (side 0) or a join between sides 1 and 2. Each matching pair is joined
in exactly one region.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.llm.arrays import changes, unpack_binary_array, segment_sums
from firmatlas.llm.workspace import Workspace
from firmatlas.operators.joins import lookup, salted_lookup, salt_count

PIVOTS = 32

# Approximate member and element limits per block, whichever is reached first. A task holds one or two blocks.
BLOCK_MEMBERS = 256
BLOCK_ELEMENTS = 500_000

# With up to this many blocks on a side, comparing all block pairs is cheaper than finding the candidate pairs.
DENSE_BLOCKS = 8

_PARTITIONS_PER_BLOCK = 4
_COLUMN_BATCH_SIZE = 4_096
_FLOAT_TOLERANCE = 1e-9
_MEMBER_SCHEMA = "region long, side int, node long, weight long, size long, reach long, typical double, elements binary"
_MEMBER_COLUMNS = [column.split()[0] for column in _MEMBER_SCHEMA.split(",")]


@dataclass(frozen=True)
class VoronoiJoin:
    """Link sets whose Jaccard similarity is at least ``percent``.

    Without ``count_links``, members that match a pivot are not compared with each other, since the pivot already
    connects them. With it, this applies only within half the distance threshold, where every pair is sure to match.
    """

    percent: int
    count_links: bool

    def links(
        self, members: DataFrame, signatures: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Return (``node``, ``other``) edges that connect all matching nodes.

        Summing ``links`` per node gives the total weight of its matches.

        Each member has an initial ``region``, a ``node`` ID, a ``weight``, sorted 64-bit ``elements`` and their count
        (``size``), a ``reach`` (the size of its largest possible match) and a ``typical`` score (higher makes a better
        pivot). ``signatures`` has ``node`` and ``mark`` columns; any two matching nodes must share a ``mark``.
        """
        regions, _ = _add_region_stats(
            members.withColumns({"side": F.lit(0), "parent_load": F.lit(float("inf"))}),
            workspace,
        )
        edge_dfs = []
        while True:
            cells = workspace.table(self._split(regions))
            regions, region_counts = _add_region_stats(cells, workspace)
            small_regions = regions.where("NOT crowded AND NOT stalled")
            edge_dfs += [
                _build_pivot_edges(cells),
                self._compared(_replicate_to_all_blocks(small_regions)),
            ]
            if region_counts["stalled"]:
                edge_dfs.append(
                    self._compared(
                        _replicate_to_matching_blocks(
                            regions.where("stalled"), signatures, workspace
                        )
                    )
                )
            if not region_counts["crowded"]:
                return reduce(DataFrame.unionByName, edge_dfs)
            regions = regions.where("crowded")

    def _split(self, regions: DataFrame) -> DataFrame:
        """Partition members into cells. All blocks in a region get the same candidates, so they select the same pivots."""
        member_struct = F.struct(*_MEMBER_COLUMNS, "load", "blocks")
        buckets = regions.where("blocks > 1").groupBy(
            "region", F.pmod(F.xxhash64("node"), F.lit(PIVOTS))
        )
        candidates = buckets.agg(
            F.max_by(member_struct, F.struct("typical", "node")).alias("best")
        ).select("best.*")
        all_block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        with_candidates = regions.withColumn("candidate", F.lit(False)).unionByName(
            candidates.select(
                "*", all_block_ids.alias("block"), F.lit(True).alias("candidate")
            ),
            allowMissingColumns=True,
        )

        def split_block(block: pa.Table) -> pa.Table:
            return self._split_block(block)

        schema = f"{_MEMBER_SCHEMA}, parent_load double, part int, pivot bigint"
        cells = with_candidates.groupBy("region", "block").applyInArrow(
            split_block, schema
        )
        return cells.withColumn("region", F.xxhash64("region", "part")).drop("part")

    def _split_block(self, block: pa.Table) -> pa.Table:
        is_candidate = block["candidate"].to_numpy()
        members = block.filter(~is_candidate) if is_candidate.any() else block
        pivot_nodes, pivots = self._pivots(
            block.filter(is_candidate) if is_candidate.any() else block
        )
        elements, bounds = unpack_binary_array(members["elements"], "<u8")
        overlaps = np.array(
            [_count_pivot_overlaps(elements, bounds, pivot) for pivot in pivots]
        )
        union_sizes = (
            np.add.outer([len(pivot) for pivot in pivots], np.diff(bounds)) - overlaps
        )

        rows, sides, parts, linked_pivots = [], [], [], []
        for part, side, mask, pivot in self._parts(
            overlaps, union_sizes, members["side"].to_numpy()
        ):
            indices = np.flatnonzero(mask).tolist()
            rows += indices
            sides += [side] * len(indices)
            parts += [part] * len(indices)
            linked_pivots += [None if pivot is None else pivot_nodes[pivot]] * len(
                indices
            )
        # Members are hash-partitioned into blocks, so a block may contain only pivot candidates.
        assigned = members.select([*_MEMBER_COLUMNS, "load"]).take(
            pa.array(rows, pa.int64())
        )
        assigned = assigned.rename_columns({"load": "parent_load"})
        assigned = assigned.set_column(
            _MEMBER_COLUMNS.index("side"), "side", pa.array(sides, pa.int32())
        )
        assigned = assigned.append_column("part", pa.array(parts, pa.int32()))
        return assigned.append_column("pivot", pa.array(linked_pivots, pa.int64()))

    @property
    def _radius(self) -> float:
        return 1 - self.percent / 100

    @property
    def _cell_radius(self) -> float:
        """Maximum cell radius, chosen so that a cell's window excludes sets that are disjoint from its pivot."""
        return (1 - self._radius) * 2 / 3

    def _pivots(self, candidates: pa.Table) -> tuple[list[int], list[np.ndarray]]:
        """Greedily select the candidates with the highest ``typical`` scores that lie outside each other's cells."""
        elements, bounds = unpack_binary_array(candidates["elements"], "<u8")
        nodes = candidates["node"].to_numpy()
        sizes = np.diff(bounds)
        remaining = np.lexsort([nodes, -candidates["typical"].to_numpy()])
        pivot_nodes, pivots = [], []
        while len(remaining) and len(pivot_nodes) < PIVOTS:
            pivot_nodes.append(int(nodes[remaining[0]]))
            pivots.append(elements[bounds[remaining[0]] : bounds[remaining[0] + 1]])
            overlaps = _count_pivot_overlaps(elements, bounds, pivots[-1])
            remaining = remaining[
                (1 - overlaps / (sizes + len(pivots[-1]) - overlaps))[remaining]
                > self._cell_radius
            ]
        return pivot_nodes, pivots

    def _parts(
        self, overlaps: np.ndarray, union_sizes: np.ndarray, sides: np.ndarray
    ) -> Iterator[tuple]:
        """Yield subregions as (part, side, member mask, linking pivot index or None), based on the pivot overlaps.

        Cell 0 holds members that are far from every pivot; cell n belongs to pivot n - 1.
        """
        distances = 1 - overlaps / union_sizes
        window = self._radius + _FLOAT_TOLERANCE
        min_distances = distances.min(axis=0)
        assigned_cells = np.where(
            min_distances <= self._cell_radius, distances.argmin(axis=0) + 1, 0
        )
        in_pivot_window = distances <= np.minimum(
            min_distances + 2 * window, self._cell_radius + window
        )
        near_pivot = (
            200 * overlaps
            >= (self.percent + (100 if self.count_links else self.percent))
            * union_sizes
        )
        for cell, in_window in enumerate(
            [min_distances >= self._cell_radius - window, *in_pivot_window]
        ):
            in_cell = assigned_cells == cell
            if sides.any():
                yield cell, 1, in_cell & (sides == 1), None
                yield cell, 2, in_window & (sides == 2), None
                continue
            is_core = in_cell & near_pivot[cell - 1] & (cell > 0)
            is_outer = in_cell & ~is_core
            is_replica = in_window & (assigned_cells < cell)
            yield 3 * cell, 0, is_outer, None
            yield 3 * cell + 1, 1, is_core, cell - 1
            yield 3 * cell + 1, 2, (is_outer | is_replica) & (cell > 0), None
            yield 3 * cell + 2, 1, is_outer & (cell > 0), None
            yield 3 * cell + 2, 2, is_replica, None

    def _compared(self, replicated_members: DataFrame) -> DataFrame:
        """Group members into tiles by their (``block``, ``other_block``) pair and compare them within each tile."""
        side = F.col("side")
        own_block = F.col("block")
        other_block = F.col("other_block")
        is_left = (side == 1) | ((side == 0) & (own_block < other_block))
        tile_id = F.when(is_left, F.shiftleft(own_block, 32) + other_block).otherwise(
            F.shiftleft(other_block, 32) + own_block
        )
        new_side = (
            F.when(is_left, 1)
            .when((side == 0) & (own_block == other_block), 0)
            .otherwise(2)
        )
        tiles = replicated_members.select(
            "region",
            tile_id.alias("tile"),
            new_side.alias("side"),
            "node",
            "weight",
            "elements",
        )

        def compare_tile(tile: pa.Table) -> pa.Table:
            return self._compare_tile(tile)

        return tiles.groupBy("region", "tile").applyInArrow(
            compare_tile, "node bigint, other bigint, links bigint"
        )

    def _compare_tile(self, tile: pa.Table) -> pa.Table:
        elements, bounds = unpack_binary_array(tile["elements"], "<u8")
        sides, nodes, weights = (
            tile[name].to_numpy() for name in ("side", "node", "weight")
        )
        sizes = np.diff(bounds)
        overlaps = _compute_overlap_matrix(elements, bounds)
        adjacency = 100 * overlaps >= self.percent * (
            np.add.outer(sizes, sizes) - overlaps
        )
        adjacency &= (
            np.not_equal.outer(sides, sides)
            if sides[0]
            else np.not_equal.outer(nodes, nodes)
        )
        roots = _find_component_roots(adjacency)
        has_match = adjacency.any(axis=1)
        return pa.table(
            {"node": nodes, "other": nodes[roots], "links": adjacency @ weights}
        ).filter(has_match)


def _block_fraction() -> Column:
    return F.least(
        F.greatest(F.col("size") / BLOCK_ELEMENTS, F.lit(1 / BLOCK_MEMBERS)), F.lit(0.5)
    )


def _add_region_stats(
    members: DataFrame, workspace: Workspace
) -> tuple[DataFrame, dict[str, int]]:
    """Return the members that could match within their region, with region statistics, and counts of large regions.

    ``load`` is a region's size in blocks. A large region is ``crowded`` if it is still shrinking and therefore worth
    splitting again. Otherwise it is ``stalled``.
    """
    block_fraction = _block_fraction()

    def aggregate_side_stats(excluded_side: int) -> Column:
        def mask_excluded(value: Column) -> Column:
            return F.when(F.col("side") != excluded_side, value)

        num_blocks = F.ceil(F.sum(mask_excluded(block_fraction)))
        min_size = F.min(mask_excluded(F.col("size")))
        return F.struct(
            num_blocks.alias("blocks"),
            min_size.alias("size"),
            F.max(mask_excluded(F.col("reach"))).alias("reach"),
        )

    load = F.sum(block_fraction)
    regions = members.groupBy("region").agg(
        load.alias("load"),
        ((load > 2) & (load < 0.9 * F.max("parent_load"))).alias("crowded"),
        F.count("*").alias("members"),
        aggregate_side_stats(excluded_side=2).alias("first"),
        aggregate_side_stats(excluded_side=1).alias("second"),
        salt_count("node"),
    )
    candidate_regions = regions.where(
        "members > 1 AND first.size <= second.reach AND second.size <= first.reach"
    )
    is_stalled = ~F.col("crowded") & (
        F.least("first.blocks", "second.blocks") > DENSE_BLOCKS
    )
    count_exprs = {state: F.count_if(state) for state in ("crowded", "stalled")}
    regions, region_counts = workspace.measured_table(
        candidate_regions.withColumn("stalled", is_stalled), **count_exprs
    )

    own_stats = F.expr("IF(side = 2, second, first)")
    other_stats = F.expr("IF(side = 2, first, second)")
    size_filter = (F.col("size") <= other_stats["reach"]) & (
        other_stats["size"] <= F.col("reach")
    )
    members_with_stats = (
        salted_lookup(members, regions, "region", "node")
        .where(size_filter)
        .select(
            *_MEMBER_COLUMNS,
            "load",
            *count_exprs,
            F.ceil("load").alias("blocks"),
            F.pmod(F.xxhash64("node", "region"), F.ceil("load")).alias("block"),
            own_stats["blocks"].alias("own_blocks"),
            other_stats["blocks"].alias("other_blocks"),
        )
    )
    return members_with_stats, region_counts


def _replicate_to_all_blocks(regions: DataFrame) -> DataFrame:
    """Replicate each member once per block on the other side of the join."""
    assigned = regions.withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("own_blocks"))
    )
    return assigned.withColumn(
        "other_block", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1))
    )


def _replicate_to_matching_blocks(
    regions: DataFrame, signatures: DataFrame, workspace: Workspace
) -> DataFrame:
    """Replicate each member once per block on the other side of the join that contains one of its signatures.

    Members with the same minimum signature are colocated in one block to reduce the number of block pairs. Large groups
    are salted into ``lanes`` that each fill a fraction of a block. The set elements are only joined back once the block
    pairs are known.
    """
    member_keys = ["region", "side", "node"]
    signature_keys = ["region", "side", "mark"]
    min_signatures = signatures.groupBy("node").agg(F.min("mark").alias("mark"))
    keyed_members = workspace.table(
        regions.select(*member_keys, "size", "own_blocks").join(min_signatures, "node")
    )
    salt_counts = keyed_members.groupBy(signature_keys).agg(
        F.ceil(_PARTITIONS_PER_BLOCK * F.sum(_block_fraction())).alias("lanes")
    )
    block_id = F.pmod(
        F.xxhash64("mark", F.pmod(F.xxhash64("node"), F.col("lanes"))),
        F.col("own_blocks"),
    )
    block_signatures = workspace.table(
        lookup(keyed_members, salt_counts, signature_keys, "inner")
        .select(*member_keys, block_id.alias("block"))
        .join(signatures, "node")
    )

    other_side_blocks = block_signatures.selectExpr(
        "region", "IF(side = 0, 0, 3 - side) AS side", "mark", "block AS other_block"
    ).distinct()
    block_pairs = (
        lookup(block_signatures, other_side_blocks, signature_keys, "inner")
        .select(*member_keys, "block", "other_block")
        .distinct()
    )
    return regions.drop("block").join(block_pairs, member_keys)


def _build_pivot_edges(cells: DataFrame) -> DataFrame:
    core_members = cells.where("pivot IS NOT NULL").select(
        "region", "node", "pivot", "weight"
    )
    totals = core_members.groupBy("region").agg(
        F.sum("weight").alias("total"), salt_count("node")
    )
    with_totals = salted_lookup(core_members, totals, "region", "node")
    return with_totals.selectExpr("node", "pivot AS other", "total - weight AS links")


def _count_pivot_overlaps(
    elements: np.ndarray, bounds: np.ndarray, pivot: np.ndarray
) -> np.ndarray:
    """Return the size of each set's intersection with ``pivot``, which must be sorted."""
    return segment_sums(
        pivot.take(pivot.searchsorted(elements), mode="clip") == elements, bounds
    )


def _compute_overlap_matrix(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return pairwise intersection sizes. Only off-diagonal entries are meaningful.

    Multiplies the incidence matrix by its transpose, one batch of columns at a time.
    """
    num_sets = len(bounds) - 1
    order = np.argsort(elements)
    is_run_start = changes(elements[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    rows = np.repeat(np.arange(num_sets), np.diff(bounds))[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    overlaps = np.zeros((num_sets, num_sets), np.int64)
    batch_starts = np.flatnonzero(changes(columns // _COLUMN_BATCH_SIZE))
    for start, stop in zip(batch_starts, [*batch_starts[1:], len(columns)]):
        incidence = np.zeros(
            (num_sets, columns[stop - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:stop], columns[start:stop] - columns[start]] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of an adjacency matrix with the smallest row index in its connected component."""
    roots = np.arange(len(adjacency))
    while (
        (min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)) < roots
    ).any():
        np.minimum.at(min_roots, roots, min_roots)
        roots = min_roots[min_roots]
    return roots
