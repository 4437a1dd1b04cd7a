import random
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from firmatlas.llm import edit_join, fingerprints
from firmatlas.llm.fingerprints import (
    NUM_WALKS,
    RandomWalks,
    add_fingerprints,
    add_similarity,
    cluster_by_edit_distance,
    within_edits,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    sort_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import as_dicts, index_by_key

SHARED_WALKS = RandomWalks(0)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def reference_walk_positions(text: str, walk: int) -> list[int]:
    """Return the text position at each step of a random walk, computed without vectorization."""
    positions, position = [], 0
    while position < len(text):
        random_bit = SHARED_WALKS.coins[
            (
                len(positions)
                + SHARED_WALKS.offsets.item(ord(text[position]) % 2**16, walk)
            )
            % len(SHARED_WALKS.coins)
        ]
        positions.append(position)
        position += bool(random_bit)
    return positions


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "é", text[position] + "é"])
            + text[position + 1 :]
        )
    return text


def test_batched_walks_match_single_text_walks():
    rng = random.Random(1)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        random_text(rng, size) for size in (20, 22, 300, 7_000)
    ]
    for text, steps, code_points in zip(texts, *SHARED_WALKS.samples(texts)):
        for walk in range(NUM_WALKS) if text else ():
            positions = reference_walk_positions(text, walk)
            assert code_points[walk].tolist() == [
                ord(text[positions[step]]) for step in steps[walk]
            ]
    assert steps.max() > 0.97 * len(positions)
    assert SHARED_WALKS.fingerprints(texts) == [
        SHARED_WALKS.fingerprints([text])[0] for text in texts
    ]


def test_similarity_estimates_fraction_of_matching_steps(spark):
    rng = random.Random(2)
    text = random_text(rng, 500)
    half, third = len(text) // 2, len(text) // 3
    variants = [
        text,
        apply_random_edits(rng, text, 5),
        text[:half],
        text[:-third] + random_text(rng, 500)[:third],
        random_text(rng, 500),
    ]

    def compute_match_rate(variant: str, walk: int) -> float:
        left, right = (
            [source[position] for position in reference_walk_positions(source, walk)]
            for source in (text, variant)
        )
        return sum(map(str.__eq__, left, right)) / max(len(left), len(right))

    base_fingerprint, *variant_fingerprints = SHARED_WALKS.fingerprints(
        [text, *variants]
    )
    pairs_df = spark.createDataFrame(
        [
            (base_fingerprint, fingerprint)
            for fingerprint in [*variant_fingerprints, None]
        ],
        "one string, other string",
    )
    *similarities, null_similarity = (
        row.near for row in add_similarity(pairs_df, near=("one", "other")).collect()
    )
    expected = [
        np.mean([compute_match_rate(variant, walk) for walk in range(NUM_WALKS)])
        for variant in variants
    ]
    assert similarities == pytest.approx(expected, abs=0.1)
    assert (similarities[0], null_similarity) == (1, None)
    assert similarities[1] > similarities[3] > similarities[2] > 0.3 > similarities[4]


@given(st.text("ab😀", max_size=14), st.text("ab😀", max_size=14), st.integers(0, 8))
def test_within_edits_matches_reference_edit_distance(left, right, max_edits):
    assert within_edits(left, right, max_edits) == (
        edit_distance(left, right) <= max_edits
    )


def test_clusters_near_duplicates_but_not_texts_with_only_a_shared_prefix(spark):
    rng = random.Random(3)
    originals = [random_text(rng, 400) for _ in range(40)]
    texts = originals + [
        apply_random_edits(rng, text, rng.randint(1, 6)) for text in originals * 3
    ]
    shared_prefix_texts = [text[:-30] + "z" * 30 for text in originals]
    cluster_ids = index_by_key(
        cluster_by_edit_distance(
            documents(spark, enumerate(texts + shared_prefix_texts))
        ),
        "doc_id",
        "class_id",
    )
    assert all(cluster_ids[doc_id] % 40 == doc_id % 40 for doc_id in range(len(texts)))
    assert (
        sum(cluster_ids[doc_id] == doc_id % 40 for doc_id in range(40, len(texts)))
        >= 0.95 * 120
    )
    assert all(
        cluster_ids[doc_id] == doc_id for doc_id in range(len(texts), len(cluster_ids))
    )


@given(st.lists(st.text("a\0😀", max_size=14), min_size=1, max_size=4))
def test_batched_within_edits_matches_reference_edit_distance(texts):
    cases = list(product(range(len(texts)), range(len(texts)), (0, 1, 2, 5, 9)))
    expected = [
        edit_distance(texts[i], texts[j]) <= max_edits for i, j, max_edits in cases
    ]
    assert (
        edit_join.PackedTexts(texts).within_edits(*np.transpose(cases)).tolist()
        == expected
    )


@pytest.mark.parametrize("block", [None, 7])
def test_clusters_match_brute_force(spark, monkeypatch, block):
    for name in ("SKETCHES_PER_BLOCK", "TEXTS_PER_BLOCK") if block else ():
        monkeypatch.setattr(edit_join, name, block)
    rng = random.Random(6)
    prefix = random_text(rng, 300)
    # The first text shares most LSH bands with the next two, but only those two are near-duplicates of each other.
    texts = [
        prefix + "x" * 30,
        prefix + "y" * 30,
        prefix + "y" * 29 + "z",
        "abcdefghi",
        "abcdefghij",
    ]
    for size in (12, 40, 80, 120, 200, 245, 600) * 2:
        text, max_edits = random_text(rng, size)[:size], min(size // 10, 20)
        texts += [
            text,
            "é" * max_edits + text,
            *(
                apply_random_edits(rng, text, max_edits + delta)
                for delta in (-1, 0, 0, 1, 3)
            ),
        ]
    expected = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(texts), 2):
        if within_edits(left, right, min(max(len(left), len(right)) // 10, 20)):
            min_id, max_id = sorted((expected[i], expected[j]))
            expected = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in expected
            ]
    assert expected[:5] == [0, 1, 1, 3, 3]
    assert index_by_key(
        cluster_by_edit_distance(documents(spark, enumerate(texts))),
        "doc_id",
        "class_id",
    ) == dict(enumerate(expected))


def test_large_near_duplicate_cluster_needs_few_comparisons_per_document(
    spark, monkeypatch
):
    original_verify = fingerprints._verified
    candidate_counts = []

    def verify_spy(candidates_df, texts_df):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, texts_df)

    monkeypatch.setattr(fingerprints, "_verified", verify_spy)
    rng = random.Random(4)
    original = random_text(rng, 200)
    texts = [original] * 500 + [
        apply_random_edits(rng, original, 1) for _ in range(1_500)
    ]
    assert {
        row["class_id"]
        for row in as_dicts(
            cluster_by_edit_distance(documents(spark, enumerate(texts)))
        )
    } == {0}
    assert candidate_counts[0] < 3 * len(texts)


def test_handles_edge_case_rows(spark):
    long_text = random_text(random.Random(5), 60_000)
    cases = [
        (1, None, 1),
        (2, "", 1),
        (3, "ab", 3),
        (3, "ab", 3),
        (None, "ab", 3),
        (3, "ac", 3),
        (4, "ad", 4),
    ]
    cases += [
        (None, "no id", None),
        (5, long_text, 5),
        (6, f"{long_text}!", 5),
        (7, EDGE_CASE_TEXTS[5], 7),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases]),
        "fingerprint",
        "digest",
        "class_id",
    )
    rows = as_dicts(add_fingerprints(cluster_by_edit_distance(docs_df)))
    assert sort_rows(
        (row["doc_id"], row["text"], row["class_id"]) for row in rows
    ) == sort_rows(cases)
    assert {row["fingerprint"] for row in rows if not row["text"]} == {"0" * 256}
    assert_conflicting_columns_preserved(rows)


def test_fingerprints_are_deterministic_per_seed(spark):
    docs_df = documents(spark, [(1, "the same text")])
    assert (
        len({add_fingerprints(docs_df, seed).first().fingerprint for seed in (0, 0, 1)})
        == 2
    )


def test_empty_input_returns_no_rows(spark):
    assert as_dicts(cluster_by_edit_distance(documents(spark, []))) == []
