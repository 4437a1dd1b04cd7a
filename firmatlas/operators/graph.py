"""Connected components of a graph with 64-bit integer node ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.operators.joins import lookup
from firmatlas.sources.scratch import pin

# Limits the number of edges a task buffers in memory at a time.
EDGES_PER_CHUNK = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, the smallest node id it is connected to.

    ``edges`` has the columns ``node`` and ``other``. Large-star and small-star steps (Kiveris et al., 2014) alternate
    until every component is a star centred on its smallest node; the number of iterations is logarithmic in path
    length rather than linear. After each iteration every task also contracts the edges in its own partition, much like
    a map-side partial aggregation.
    """
    links = pin(_contract_within_partitions(edges))
    while not _is_star_forest(links):
        links = pin(_contract_within_partitions(_small_star(_large_star(links))))
    roots = links.select(F.col("other").alias("node"), "other").distinct()
    return links.unionByName(roots).withColumnRenamed("other", "component")


def _both_ways(links: DataFrame) -> DataFrame:
    return links.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _is_star_forest(links: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has degree one. Links always point to the smaller node."""
    degrees = (
        _both_ways(links)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("least"))
    )
    return degrees.where("least < node AND degree > 1").isEmpty()


def _get_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _get_min_neighbours(links).withColumnRenamed("node", "other")
    return (
        lookup(links, min_neighbours, "other")
        .select("node", F.coalesce("least", "other").alias("other"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    pairs = lookup(links, _get_min_neighbours(links), "node", "inner")
    return pairs.select(
        source_node.alias("node"), F.col("least").alias("other")
    ).distinct()


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    rebalanced = edges.select(
        F.col("node").cast("bigint"), F.col("other").cast("bigint")
    ).hint("rebalance")
    return rebalanced.mapInArrow(_contract_batches, "node bigint, other bigint")


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk, n_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        n_edges += batch.num_rows
        if n_edges >= EDGES_PER_CHUNK:
            yield _contract_to_stars(pa.Table.from_batches(chunk))
            chunk, n_edges = [], 0
    if chunk:
        yield _contract_to_stars(pa.Table.from_batches(chunk))


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    """Replace the edges with one link from each node to the smallest node in its component, using union-find."""
    nodes, endpoints = np.unique(
        np.concatenate([edges["node"], edges["other"]]), return_inverse=True
    )
    left, right = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while (unmerged := parent[left] != parent[right]).any():
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    non_root = parent != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[non_root], "other": nodes[parent[non_root]]})
