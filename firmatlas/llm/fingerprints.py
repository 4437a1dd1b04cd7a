"""Fingerprints whose Hamming distance tracks edit distance, using the CGK embedding (Chakraborty, Goldenberg and Koucký).

At each step, a random walk emits its current character, and a random bit keyed on the character and step decides whether
it advances. All texts share these bits. An insertion or deletion misaligns two walks, but they drift until they realign
and then emit the same output again. As a result, k edits change at most about k squared steps.

A fingerprint samples a few bits at random steps of several walks. Texts that match on a whole LSH band become candidate
pairs and are verified by edit distance (based on Zhang and Zhang, 2017). This links most near-duplicates cheaply.
The exact search in ``edit_join`` then finds the remaining links.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.llm.arrays import sizes_to_offsets, unpack_binary_array, mix64
from firmatlas.llm.edit_join import (
    MAX_EDIT_PERCENT,
    add_sketches,
    find_component_links,
    find_candidate_nodes,
)
from firmatlas.llm.frames import add_arrow_columns, join_results, as_string_column
from firmatlas.llm.words import as_strings
from firmatlas.llm.workspace import Workspace
from firmatlas.operators.graph import connected_components
from firmatlas.operators.joins import prefilter_by_keys, lookup

# A fingerprint has one hex digit per sample, ordered by walk.
NUM_WALKS = 8
SAMPLES_PER_WALK = 32
SAMPLES_PER_BAND = 16

# Maximum edit distance between near-duplicates, further capped at ``MAX_EDIT_PERCENT`` of the longer text.
MAX_EDITS = 20

_FINGERPRINT_DIGITS = NUM_WALKS * SAMPLES_PER_WALK
_TAPE_SIZE = 1 << 16
_BLOCK_CHARS = 128
# Walks are vectorized across the texts in a slice, so larger slices need fewer loop iterations.
_SLICE_BYTES = 8 << 20


def add_fingerprints(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Add a ``fingerprint`` of the full ``text`` in a single pass, without a shuffle.

    The fingerprint depends only on the text and seed, so duplicate rows get the same value. Null is treated as empty
    text, whose digits are all 0. Samples are uniform over a text of any length. Empty input gives empty output.
    """
    walks = RandomWalks(seed)

    def compute_fingerprints(texts: pa.Array) -> list:
        return [walks.fingerprints(as_strings(texts))]

    return add_arrow_columns(
        docs,
        [as_string_column()],
        compute_fingerprints,
        "fingerprint string",
        _SLICE_BYTES,
    )


def add_similarity(rows: DataFrame, **column_pairs: tuple[str, str]) -> DataFrame:
    """Add a similarity column, from 0 to 1, for each named pair of fingerprint columns.

    Similarity is the fraction of matching walk steps, corrected for the 1 in 16 digits that match by chance. Unrelated
    prose scores close to its letter frequency. The result is null if either fingerprint is null.
    """

    def compute_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        left_digits, right_digits = (
            unpack_binary_array(column.fill_null(" " * _FINGERPRINT_DIGITS), np.uint8)[
                0
            ]
            for column in (left, right)
        )
        hamming_distance = np.count_nonzero(
            (left_digits != right_digits).reshape(-1, _FINGERPRINT_DIGITS), axis=1
        )
        null_mask = np.array(left.is_null()) | np.array(right.is_null())
        return pa.array(
            np.maximum(1 - hamming_distance / (_FINGERPRINT_DIGITS * 15 / 16), 0),
            mask=null_mask,
        )

    def compare_pairs(*columns: pa.Array) -> list:
        return list(map(compute_similarity, columns[0::2], columns[1::2]))

    inputs = [as_string_column(name) for pair in column_pairs.values() for name in pair]
    return add_arrow_columns(
        rows,
        inputs,
        compare_pairs,
        ", ".join(f"{name} double" for name in column_pairs),
    )


def text_digest() -> Column:
    """Return the MD5 digest that identifies a text in ``add_text_signatures`` and ``build_edit_clusters``."""
    return F.unhex(F.md5(_text()))


def add_text_signatures(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Add the ``fingerprint``, ``digest`` and ``n_chars`` columns that ``build_edit_clusters`` uses to find candidates."""
    signature_columns = {
        "digest": text_digest(),
        "n_chars": F.length(_text()).cast("bigint"),
    }
    return add_fingerprints(docs, seed).withColumns(signature_columns)


def cluster_by_edit_distance(
    docs: DataFrame, max_edits: int = MAX_EDITS, seed: int = 0
) -> DataFrame:
    """Add each row's ``class_id``, as defined by ``build_edit_clusters``."""
    with Workspace(docs.sparkSession) as workspace:
        signatures = workspace.table(
            add_text_signatures(docs.select("doc_id", "text"), seed).drop("text")
        )
        clusters = workspace.result(
            _compute_clusters(signatures, docs, max_edits, workspace)
        )
    return join_results(docs, text_digest(), clusters)


def build_edit_clusters(
    signatures: DataFrame, docs: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Return a materialized table of ``digest`` and ``class_id``, given documents and their materialized signatures.

    A cluster is a connected component of near-duplicates, identified by its smallest ``doc_id`` (null only if all are).
    Each text is verified against the first text in each of its LSH buckets, so a bucket of any size costs one comparison
    per member. An exact search between the resulting components follows, so there are no false positives or negatives.
    Null is treated as empty text, identical texts and duplicate rows share a cluster, and empty input has no clusters.
    """
    with Workspace(docs.sparkSession) as workspace:
        return workspace.result(
            _compute_clusters(signatures, docs, max_edits, workspace)
        )


class RandomWalks:
    """Random bits and sample steps shared by all texts. Each task regenerates them from the seed."""

    def __init__(self, seed: int):
        self.seed = seed

    def fingerprints(self, texts: list[str]) -> list[str]:
        """Return a hex fingerprint per text, with a 4-bit hash of the character and step number for each sample."""
        steps, code_points = self.samples(texts)
        hashes = mix64(
            (steps.view(np.uint64) << np.uint64(21) | code_points) ^ self._keys
        ) >> np.uint64(60)
        digits = hashes.astype(np.uint8).reshape(len(texts), -1) * np.array(
            [[bool(text)] for text in texts]
        )
        return [row.tobytes().hex() for row in digits[:, 0::2] << 4 | digits[:, 1::2]]

    def samples(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the sampled steps and the code points emitted at them, both indexed by (text, walk, sample)."""
        last_indices = np.array([max(len(text) - 1, 0) for text in texts], np.int64)
        bounds = sizes_to_offsets(last_indices // _BLOCK_CHARS + 1)
        padded = "".join(
            map(str.ljust, texts, (np.diff(bounds) * _BLOCK_CHARS).tolist())
        )
        code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
        exit_steps = self._walk(code_points.reshape(-1, _BLOCK_CHARS), bounds)
        steps = []
        emitted = []
        for walk, keys in enumerate(self._keys):
            block_offsets = sizes_to_offsets(exit_steps[:, -1, walk])
            last_block = bounds[1:] - 1
            walk_lengths = (
                block_offsets[last_block]
                + exit_steps[last_block, last_indices % _BLOCK_CHARS, walk]
                - block_offsets[bounds[:-1]]
            )
            steps.append(_reservoir_sample_steps(keys, walk_lengths))
            target_steps = block_offsets[bounds[:-1], None] + steps[-1]
            blocks = block_offsets.searchsorted(target_steps, "right") - 1
            positions = blocks * _BLOCK_CHARS
            steps_in_block = target_steps - block_offsets[blocks]
            for stride in (
                _BLOCK_CHARS >> shift for shift in range(1, _BLOCK_CHARS.bit_length())
            ):
                positions += stride * (
                    exit_steps.take((positions + (stride - 1)) * NUM_WALKS + walk)
                    <= steps_in_block
                )
            emitted.append(code_points[positions])
        return np.stack(steps, axis=1), np.stack(emitted, axis=1)

    def _walk(self, code_points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the step count from the block start until each character is passed, indexed by (block, character, walk)."""
        longest_first = np.argsort(-np.diff(bounds))
        starts = bounds[longest_first]
        sizes = np.diff(bounds)[longest_first]
        exit_steps = np.empty((*code_points.shape, NUM_WALKS), np.uint16)
        step = np.zeros(len(starts) * NUM_WALKS, np.uint16)
        get_wait_steps = self._waits.take
        packed_dtype = f"V{NUM_WALKS * exit_steps.itemsize}"
        for block_index in range(sizes.max(initial=0)):
            blocks = starts[sizes > block_index] + block_index
            rows = self.offsets.take(
                code_points[blocks].T.astype(np.uint16), axis=0
            ).reshape(_BLOCK_CHARS, -1)
            step = entry_step = step[: rows.shape[1]]
            for row in rows:
                row += step
                step = np.add(get_wait_steps(row), step, row)
            exit_steps.view(packed_dtype)[blocks, :, 0] = (
                (rows - entry_step).view(packed_dtype).T
            )
        return exit_steps

    @cached_property
    def _keys(self) -> np.ndarray:
        return self._drawn(0, _FINGERPRINT_DIGITS).reshape(NUM_WALKS, -1)

    @cached_property
    def coins(self) -> np.ndarray:
        """Circular tape of random bits. A walk advances if the bit at its step plus its character's offset is set."""
        return self._drawn(1, _TAPE_SIZE) >> np.uint64(63) > 0

    @cached_property
    def offsets(self) -> np.ndarray:
        """Tape offset for each character and walk, indexed by the low 16 bits of the code point."""
        return self._drawn(2, NUM_WALKS << 16).astype(np.uint16).reshape(-1, NUM_WALKS)

    @cached_property
    def _waits(self) -> np.ndarray:
        """Number of steps from each tape position up to and including the next set bit."""
        positions = np.arange(_TAPE_SIZE)
        set_positions = np.flatnonzero(np.tile(self.coins, 2))
        return (
            set_positions[set_positions.searchsorted(positions)] - positions + 1
        ).astype(np.uint16)

    def _drawn(self, stream_id: int, count: int) -> np.ndarray:
        start = mix64(np.array([(3 * self.seed + stream_id + 1) % 2**64], np.uint64))
        return mix64(start + np.arange(count, dtype=np.uint64))


def _reservoir_sample_steps(keys: np.ndarray, walk_lengths: np.ndarray) -> np.ndarray:
    """Select one step per walk length and key, using reservoir sampling with a reservoir of size 1.

    Sampling is uniform and consistent: a longer walk selects the same step unless it picks one of its additional steps.
    """
    selected_steps = [np.zeros(len(keys), np.int64)]
    while selected_steps[-1].min() < walk_lengths.max(initial=0):
        uniform = (
            (mix64(keys + np.uint64(len(selected_steps))) >> np.uint64(11)) + 1
        ) / 2.0**53
        selected_steps.append(
            np.minimum((selected_steps[-1] + 1) / uniform, 2.0**60).astype(np.int64)
        )
    return np.column_stack(
        [
            steps[np.maximum(steps.searchsorted(walk_lengths) - 1, 0)]
            for steps in np.transpose(selected_steps)
        ]
    )


def _text() -> Column:
    return F.coalesce(as_string_column(), F.lit(""))


def _compute_clusters(
    signatures: DataFrame, docs: DataFrame, max_edits: int, workspace: Workspace
) -> DataFrame:
    if max_edits < 0:
        raise ValueError("the number of edits cannot be negative")
    band_starts = range(1, _FINGERPRINT_DIGITS, SAMPLES_PER_BAND)
    bands = F.array(
        *(
            F.xxhash64(
                F.lit(start), F.substring("fingerprint", start, SAMPLES_PER_BAND)
            )
            for start in band_starts
        )
    )
    distinct_texts = signatures.groupBy("digest", "n_chars", bands.alias("bands")).agg(
        F.expr("min(bigint(doc_id)) AS doc_id")
    )
    nodes = workspace.table(
        distinct_texts.withColumn("node", F.monotonically_increasing_id())
    )
    candidates = workspace.table(_find_candidate_pairs(nodes, max_edits, workspace))
    candidate_nodes = candidates.select(
        F.explode(F.array("node", "other")).alias("node")
    ).distinct()
    links = workspace.table(
        _verified(
            candidates,
            workspace.table(_fetch_node_texts(candidate_nodes, nodes, docs, workspace)),
        )
    )
    lsh_components = connected_components(links)
    missed_links = workspace.table(
        _find_missed_links(_placed(nodes, lsh_components), docs, max_edits, workspace)
    )

    assignments = _placed(
        nodes,
        connected_components(
            missed_links.union(lsh_components.select("node", "component"))
        ),
    )
    assignments = workspace.table(assignments.select("digest", "doc_id", "component"))
    cluster_ids = assignments.groupBy("component").agg(
        F.min("doc_id").alias("class_id")
    )
    return lookup(assignments, cluster_ids, "component", "inner").select(
        "digest", "class_id"
    )


def _placed(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _find_missed_links(
    placed: DataFrame, docs: DataFrame, max_edits: int, workspace: Workspace
) -> DataFrame:
    """Find links that LSH missed: near-duplicates that share no band or are too far from their bucket's first text."""
    sketches = (
        add_sketches(docs.select(_text().alias("text"), text_digest().alias("digest")))
        .drop("text")
        .distinct()
    )
    node_sketches = workspace.table(
        placed.join(sketches, "digest").select("node", "component", "n_chars", "sketch")
    )
    regions = workspace.table(find_candidate_nodes(node_sketches, max_edits))
    texts = _fetch_node_texts(regions, placed, docs, workspace).hint("merge")
    return find_component_links(
        workspace.table(texts.join(regions.join(node_sketches, "node"), "node")),
        max_edits,
    )


def _find_candidate_pairs(
    nodes: DataFrame, max_edits: int, workspace: Workspace
) -> DataFrame:
    """Pair each ``node`` with the first node (``other``) in each of its buckets, with the ``allowed`` edit distance."""
    members = nodes.select(
        "node", "doc_id", "n_chars", F.explode("bands").alias("bucket")
    )
    shared_buckets = workspace.table(
        members.groupBy("bucket").count().where("count > 1")
    )
    members = workspace.table(
        lookup(
            prefilter_by_keys(members, shared_buckets, "bucket"),
            shared_buckets,
            "bucket",
            "semi",
        )
    )
    sort_key = F.coalesce("doc_id", F.lit(2**63 - 1))
    first_node_aggs = (
        F.min_by(name, sort_key).alias(alias)
        for name, alias in (("node", "other"), ("n_chars", "other_chars"))
    )
    allowed = F.least(
        F.lit(max_edits),
        F.expr(f"greatest(n_chars, other_chars) * {MAX_EDIT_PERCENT} div 100"),
    )
    pairs = lookup(
        members, members.groupBy("bucket").agg(*first_node_aggs), "bucket", "inner"
    ).withColumn("allowed", allowed)
    candidates = pairs.where("node != other AND abs(n_chars - other_chars) <= allowed")
    return candidates.select("node", "other", "allowed").distinct()


def _fetch_node_texts(
    node_ids: DataFrame, nodes: DataFrame, docs: DataFrame, workspace: Workspace
) -> DataFrame:
    """Look up the ``text`` of each ``node`` in ``node_ids``."""
    node_digests = workspace.table(
        nodes.join(node_ids, "node", "semi").select("digest", "node")
    )
    texts = docs.select(_text().alias("text"), text_digest().alias("digest"))
    return (
        prefilter_by_keys(texts, node_digests, "digest")
        .join(node_digests, "digest")
        .select("node", "text")
        .distinct()
    )


def _verified(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    def verify_pairs(left: pa.Array, right: pa.Array, allowed: pa.Array) -> list:
        return [
            list(
                map(
                    within_edits,
                    as_strings(left),
                    as_strings(right),
                    allowed.to_pylist(),
                )
            )
        ]

    # Force sort-merge joins: near-duplicates compress so well that file size is no guide to broadcast size.
    other_texts = texts.selectExpr("node AS other", "text AS other_text").hint("merge")
    pairs = lookup(
        candidates.join(texts.hint("merge"), "node"), other_texts, "other", "inner"
    )
    inputs = [F.col(name) for name in ("text", "other_text", "allowed")]
    return (
        add_arrow_columns(pairs, inputs, verify_pairs, "is_near boolean")
        .where("is_near")
        .select("node", "other")
    )


def within_edits(one: str, other: str, allowed: int) -> bool:
    """Return whether the Levenshtein distance between two texts is at most ``allowed`` (based on Ukkonen, 1985).

    Only the furthest point on each diagonal of the DP matrix is kept, so long matching runs cost just slice comparisons.
    """
    target_diagonal = len(other) - len(one)
    furthest = {0: -1}
    for edits in range(allowed + 1):
        get_previous = furthest.get
        remaining_edits = allowed - edits
        furthest = {}
        for diagonal in range(
            max(-edits, target_diagonal - remaining_edits, -len(one)),
            min(edits, target_diagonal + remaining_edits, len(other)) + 1,
        ):
            end = min(len(one), len(other) - diagonal)
            pos = min(
                max(
                    get_previous(diagonal, -2) + 1,
                    get_previous(diagonal + 1, -2) + 1,
                    get_previous(diagonal - 1, -2),
                ),
                end,
            )
            stride = 1
            while stride and pos < end:
                stop = min(pos + stride, end)
                is_match = one[pos:stop] == other[pos + diagonal : stop + diagonal]
                pos, stride = (stop, 4 * stride) if is_match else (pos, stride // 4)
            furthest[diagonal] = pos
        if furthest.get(target_diagonal) == len(one):
            return True
    return False
