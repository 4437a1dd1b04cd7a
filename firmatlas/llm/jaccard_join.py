"""Cluster documents by the exact Jaccard similarity of their word shingle sets.

Links are found with a metric-space join (see ``voronoi``). Unrelated texts are all at distance 1 from each other, so
pivots cannot separate them and the join does not start from a single region. Three lossless steps prepare its input:

1. Prune texts that have more unshared shingles than the similarity threshold allows.
2. Deduplicate identical sets into a single node.
3. Apply prefix filtering: matching sets share one of their rarest shingles. The connected components over those
   shingles form the initial regions.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmatlas.llm.arrays import changes, concat_ranges
from firmatlas.llm.census import (
    HashedSpans,
    also_elsewhere,
    estimate_bucket_count,
    census,
)
from firmatlas.llm.frames import (
    add_arrow_columns,
    join_results,
    document_key,
    as_string_column,
)
from firmatlas.llm.voronoi import VoronoiJoin
from firmatlas.llm.words import as_bytes, tokenize, hash_ngrams
from firmatlas.llm.workspace import Workspace
from firmatlas.operators.graph import connected_components
from firmatlas.operators.joins import salted_lookup, salt_count

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75

# Probing this multiple of the allowed fraction of unshared shingles is enough to show that a text has no match.
_PROBE_FACTOR = 1.6


def jaccard_components(
    docs: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    width: int = SHINGLE_WORDS,
    count_links: bool = False,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the row's connected component.

    Two documents are linked if their Jaccard similarity is at least ``percent``. A shingle is a 64-bit hash of ``width``
    consecutive words, split on ASCII whitespace with A-Z lowercased; a shorter text forms a single shingle. With
    ``count_links``, also add ``n_links``, the number of other rows linked to each row, at the cost of more comparisons.

    Texts that are null or contain no words have no shingles and no links. Other duplicate rows are linked to each other.
    ``component_id`` is null only if every id in the component is null. Texts are never truncated. Empty input gives
    empty output.
    """
    columns = ["n_shingles", "component_id", *["n_links"] * count_links]
    return join_results(
        docs,
        document_key(),
        _compute_components(docs, percent, width, count_links).select("key", *columns),
    )


def deduplicate_by_jaccard(
    docs: DataFrame, percent: int = SIMILARITY_PERCENT, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep one row with the smallest id from each component of ``jaccard_components``, with all columns unchanged."""
    representatives = _compute_components(
        docs, percent, width, count_links=False
    ).where("is_first")
    keyed_rows = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    unique_rows = keyed_rows.join(representatives.where("repeats = 1"), "key", "semi")
    deduplicated_rows = keyed_rows.join(
        representatives.where("repeats > 1"), "key", "semi"
    ).dropDuplicates(["key"])
    return unique_rows.union(deduplicated_rows).select("row.*")


def _compute_components(
    docs: DataFrame, percent: int, width: int, count_links: bool
) -> DataFrame:
    """Return a materialized table of component assignments, with one row per document key."""
    if not 0 < percent <= 100 or width < 1:
        raise ValueError(
            "the similarity is a percentage above 0, and a shingle has at least one word"
        )
    with Workspace(docs.sparkSession) as workspace:
        shingle_sets = workspace.table(
            _compute_document_shingles(docs, percent, width, workspace)
        )
        nodes = workspace.table(_deduplicate_sets(shingle_sets))
        candidates = nodes.where("elements IS NOT NULL")
        prefix_links = workspace.table(
            _link_by_rarest_shingles(candidates, percent, workspace)
        )
        members = workspace.table(_assign_initial_regions(candidates, prefix_links))
        marks = prefix_links.selectExpr("node", "other AS mark")
        links = workspace.table(
            VoronoiJoin(percent, count_links).links(members, marks, workspace)
        )

        assignments = nodes.drop("elements").join(
            connected_components(links), "node", "left"
        )
        assignments = assignments.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        assignments = workspace.table(
            assignments.withColumn("component", F.coalesce("component", "node"))
        )
        min_aggs = F.min("doc_id").alias("component_id"), F.min("key").alias("first")
        representatives = assignments.groupBy("component").agg(
            *min_aggs, salt_count("node")
        )
        set_results = salted_lookup(
            assignments.drop("key"), representatives, "component", "node"
        ).withColumnRenamed("key_salts", "salts")
        key_counts = shingle_sets.groupBy("key", "digest").agg(
            F.count("*").alias("repeats")
        )
        results = salted_lookup(key_counts, set_results, "digest", "key").selectExpr(
            "key",
            "size AS n_shingles",
            "component_id",
            "IF(size > 0, weight - 1 + coalesce(links, 0), 0) AS n_links",
            "key = first AS is_first",
            "repeats",
        )
        return workspace.result(results)


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = tokenize([text.lower() for text in as_bytes(texts)])
    word_hashes = words.hashes()
    ngram_hashes = hash_ngrams(word_hashes, width)
    shingle_sets = []
    for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
        if count >= width:
            shingles = np.sort(ngram_hashes[start : start + count - width + 1])
            shingle_sets.append(shingles[changes(shingles)])
        else:
            shingle_sets.append(hash_ngrams(word_hashes[start : start + count], count))
    return shingle_sets


def _select_probe_shingles(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Sample the shingles to probe. Sampling is by hash value, so a shingle is probed in all texts or in none."""
    max_hash = min(int(_PROBE_FACTOR * (1 - percent / 100) * 2**64), 2**64 - 1)
    return shingles[: shingles.searchsorted(np.uint64(max_hash), "right")]


def _build_probe_spans(percent: int, width: int, batch: pa.RecordBatch) -> HashedSpans:
    probe_sets = [
        _select_probe_shingles(shingles, percent)
        for shingles in _build_shingle_sets(batch["text"], width)
    ]
    sizes = np.array([len(probes) for probes in probe_sets])
    return HashedSpans(
        np.repeat(np.arange(len(sizes)), sizes),
        concat_ranges(0, sizes),
        1,
        (np.concatenate(probe_sets),),
    )


def _compute_set_signatures(
    percent: int, width: int, texts: pa.Array, found_elsewhere: pa.Array
) -> tuple:
    shingle_sets = _build_shingle_sets(texts, width)
    unshared_counts = [
        len(_select_probe_shingles(shingles, percent)) - n_shared
        for shingles, n_shared in zip(shingle_sets, found_elsewhere.to_pylist())
    ]
    candidate_mask = [
        len(shingles) and 100 * n_unshared <= (100 - percent) * len(shingles)
        for shingles, n_unshared in zip(shingle_sets, unshared_counts)
    ]
    return (
        [len(shingles) for shingles in shingle_sets],
        [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in shingle_sets
        ],
        [
            shingles.tobytes() if is_candidate else None
            for shingles, is_candidate in zip(shingle_sets, candidate_mask)
        ],
    )


def _compute_document_shingles(
    docs: DataFrame, percent: int, width: int, workspace: Workspace
) -> DataFrame:
    """Compute each row's set ``size``, ``digest`` and ``elements`` (null if only exact duplicates can match it)."""
    keyed_docs = docs.select(
        as_string_column().alias("text"), document_key().alias("key"), "doc_id"
    )
    keyed_by_text = keyed_docs.selectExpr(
        "text", "struct(key.version AS place, 0L AS version) AS key"
    )
    shared_spans = census(
        keyed_by_text,
        partial(_build_probe_spans, percent, width),
        also_elsewhere,
        estimate_bucket_count(docs),
        bits=64,
    )
    total_length_sql = "aggregate(zip_with(starts, stops, (start, stop) -> stop - start), 0, (sum, size) -> sum + size)"
    shared_counts = workspace.table(
        shared_spans.selectExpr("key.place", f"{total_length_sql} AS found")
    )

    docs_with_counts = join_results(keyed_docs, F.col("key.version"), shared_counts)
    inputs = [F.col("text"), F.coalesce("found", F.lit(0))]
    schema = "size bigint, digest binary, elements binary"
    shingle_sets = add_arrow_columns(
        docs_with_counts,
        inputs,
        partial(_compute_set_signatures, percent, width),
        schema,
    )
    digest = F.coalesce("digest", F.unhex(F.md5(F.col("key").cast("string"))))
    return shingle_sets.select(
        "doc_id", "key", "size", digest.alias("digest"), "elements"
    )


def _deduplicate_sets(shingle_sets: DataFrame) -> DataFrame:
    min_aggs = (F.min(name).alias(name) for name in ("doc_id", "key", "size"))
    elements = F.first("elements", ignorenulls=True).alias("elements")
    count_aggs = F.count("*").alias("weight"), salt_count("key").alias("key_salts")
    distinct_sets = shingle_sets.groupBy("digest").agg(*min_aggs, *count_aggs, elements)
    return distinct_sets.withColumn("node", F.monotonically_increasing_id())


def _link_by_rarest_shingles(
    nodes: DataFrame, percent: int, workspace: Workspace
) -> DataFrame:
    """Link each candidate ``node`` to the smallest node (``other``) containing each of its rarest shingles.

    This is prefix filtering, with shingles ordered by the number of sets containing them. If two sets match, their first
    common shingle falls within the prefix of both, whose length is set by the allowed fraction of unshared shingles.
    Both are therefore linked to the smallest node containing that shingle.
    """

    def unpack_shingles(elements: pa.Array) -> list:
        return [[np.frombuffer(packed, np.int64) for packed in as_bytes(elements)]]

    shingle_arrays = add_arrow_columns(
        nodes, [F.col("elements")], unpack_shingles, "shingles array<bigint>"
    )
    postings = shingle_arrays.select("node", F.explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("sets"), F.min("node").alias("other")
    )
    shingle_groups = (
        postings.join(workspace.table(shingle_stats.where("sets > 1")), "shingle")
        .groupBy("node", "sets", "other")
        .count()
    )

    size = F.col("size")
    node_window = Window.partitionBy("node")
    shared_count = F.sum("count").over(node_window)
    suffix_count = F.sum("count").over(
        node_window.orderBy(F.desc("sets"), F.desc("other"))
    )
    links = shingle_groups.join(nodes.select("node", "size"), "node").select(
        "node",
        "other",
        (100 * suffix_count >= percent * size).alias("is_rare"),
        (F.floor(shared_count * (100 + percent) / percent) - size).alias("reach"),
        (F.sum(F.col("sets") * F.col("count")).over(node_window) / F.sqrt(size)).alias(
            "typical"
        ),
    )
    return links.where("is_rare").distinct()


def _assign_initial_regions(nodes: DataFrame, prefix_links: DataFrame) -> DataFrame:
    """Return the candidate nodes with their initial ``region``, as input for the Voronoi join."""
    regions = connected_components(prefix_links).withColumnRenamed(
        "component", "region"
    )
    node_stats = prefix_links.select("node", "reach", "typical").distinct()
    return (
        nodes.select("node", "weight", "size", "elements")
        .join(node_stats, "node")
        .join(regions, "node")
    )
