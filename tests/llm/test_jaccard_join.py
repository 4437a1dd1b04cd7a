import random

import pytest

from firmatlas.llm.jaccard_join import jaccard_components, deduplicate_by_jaccard
from firmatlas.llm.voronoi import VoronoiJoin
from tests.llm.corpus import (
    ascii_lower,
    assert_conflicting_columns_preserved,
    documents,
    sort_rows,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import as_dicts, index_by_key


def brute_force_clusters(
    texts: list[str], threshold_percent: int, shingle_size: int
) -> dict[int, tuple]:
    token_lists = [words(ascii_lower(text)) for text in texts]
    shingle_sets = [
        {
            tuple(tokens[start : start + shingle_size])
            for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for tokens in token_lists
    ]
    neighbors = [
        [
            doc_id
            for doc_id, b in enumerate(shingle_sets)
            if a and 100 * len(a & b) >= threshold_percent * len(a | b)
        ]
        for a in shingle_sets
    ]
    component_ids = {}
    for root in range(len(texts)):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root
                stack += neighbors[doc_id]
    return {
        doc_id: (
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            max(len(neighbors[doc_id]) - 1, 0),
        )
        for doc_id in range(len(texts))
    }


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split()
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def make_near_duplicate_corpus() -> list[str]:
    """Build a corpus with a chain spanning many Voronoi cells, loose and tight clusters, a shared footer and random overlaps."""
    rng = random.Random(5)
    source_tokens = random_text(rng, 500).split()
    footer = random_text(rng, 40)
    texts = [
        " ".join(source_tokens[start : start + rng.randint(35, 60)])
        for start in rng.choices(range(440), k=150)
    ]
    for cluster_size, max_edits in ((60, 4), (30, 1), (2, 1), (2, 2), (3, 2)):
        original = random_text(rng, 90)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, max_edits))
            for _ in range(cluster_size)
        ]
    texts += [f"{random_text(rng, rng.randint(0, 15))} {footer}" for _ in range(30)]
    texts += [random_text(rng, rng.randint(1, 40), vocabulary=2) for _ in range(40)] + [
        random_text(rng, 50) for _ in range(20)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("percent", "width", "count_links", "dense_blocks"),
    [(75, 5, False, 8), (75, 5, True, 8), (90, 2, True, 8), (75, 5, True, 0)],
)
def test_components_and_link_counts_match_brute_force(
    spark, monkeypatch, tiny_buffers, percent, width, count_links, dense_blocks
):
    monkeypatch.setattr("firmatlas.llm.voronoi.DENSE_BLOCKS", dense_blocks)
    monkeypatch.setattr("firmatlas.llm.voronoi.BLOCK_MEMBERS", 12)
    monkeypatch.setattr("firmatlas.llm.voronoi.PIVOTS", 12)
    texts = make_near_duplicate_corpus()
    components_df = jaccard_components(
        documents(spark, enumerate(texts)), percent, width, count_links
    )
    columns = ("n_shingles", "component_id", "n_links")[: 2 + count_links]
    expected = {
        doc_id: values[: len(columns)]
        for doc_id, values in brute_force_clusters(texts, percent, width).items()
    }
    assert index_by_key(components_df, "doc_id", *columns) == expected


def test_large_near_duplicate_cluster_links_via_pivot_without_pairwise_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(VoronoiJoin, "_compare_tile", None)
    rng = random.Random(6)
    original = random_text(rng, 150)
    texts = [original] * 500 + [
        apply_random_edits(rng, original, rng.randint(1, 3)) for _ in range(1_500)
    ]
    assert index_by_key(
        deduplicate_by_jaccard(documents(spark, enumerate(texts))), "doc_id", "text"
    ) == {0: original}


def test_long_chain_that_pivots_cannot_split_avoids_all_pairs_block_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr("firmatlas.llm.voronoi.BLOCK_MEMBERS", 20)
    monkeypatch.setattr("firmatlas.llm.voronoi.PIVOTS", 4)
    original_compare = VoronoiJoin._compared
    row_counts = []

    def compare_spy(join, candidates_df):
        row_counts.append(candidates_df.count())
        return original_compare(join, candidates_df)

    monkeypatch.setattr(VoronoiJoin, "_compared", compare_spy)
    source_tokens = random_text(random.Random(8), 10_100).split()
    num_docs = 2_000
    texts = [
        " ".join(source_tokens[5 * doc_id : 5 * doc_id + 50])
        for doc_id in range(num_docs)
    ]
    components_df = jaccard_components(
        documents(spark, enumerate(texts)), count_links=True
    )
    assert index_by_key(components_df, "doc_id", "component_id", "n_links") == {
        doc_id: (0, 1 + (0 < doc_id < num_docs - 1)) for doc_id in range(num_docs)
    }
    assert sum(row_counts) < 10 * num_docs


def test_handles_block_with_pivots_but_no_members(spark, monkeypatch):
    # Each text fills half a block, so each group of three is allocated two blocks, and often all three land in the same one.
    monkeypatch.setattr("firmatlas.llm.voronoi.BLOCK_ELEMENTS", 100)
    rng = random.Random(9)
    texts = [
        f"{body} {suffix}"
        for body in (random_text(rng, 60) for _ in range(30))
        for suffix in "abc"
    ]
    components_df = jaccard_components(documents(spark, enumerate(texts)))
    assert index_by_key(components_df, "doc_id", "component_id") == {
        doc_id: doc_id - doc_id % 3 for doc_id in range(len(texts))
    }


LONG_TEXT = random_text(random.Random(7), 100_000)

# (doc_id, text, n_shingles, component_id). Documents 8 and 9 have a Jaccard similarity of exactly 75%.
EDGE_CASES = [
    (1, None, 0, 1),
    (2, None, 0, 2),
    (3, " \n", 0, 3),
    (4, "Two Words", 1, 4),
    (4, "Two Words", 1, 4),
    (5, "two\twords", 1, 4),
    (None, "TWO words", 1, 4),
    (None, "no id at all", 1, None),
    (6, "É", 1, 6),
    (7, "é", 1, 7),
    (7, "two words", 1, 4),
    (8, "a b c d e f g h", 4, 8),
    (9, "a b c d e f g", 3, 8),
    (10, LONG_TEXT, 99_996, 10),
    (11, f"{LONG_TEXT} end", 99_997, 10),
]


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [case[:2] for case in EDGE_CASES]), "component_id"
    )
    rows = as_dicts(jaccard_components(docs_df))
    actual = [
        (row["doc_id"], row["text"], row["n_shingles"], row["component_id"])
        for row in rows
    ]
    assert sort_rows(actual) == sort_rows(EDGE_CASES)
    assert_conflicting_columns_preserved(rows)


def test_deduplicate_keeps_one_row_per_component(spark):
    rows = as_dicts(
        deduplicate_by_jaccard(
            with_conflicting_columns(
                documents(spark, [case[:2] for case in EDGE_CASES])
            )
        )
    )
    assert sort_rows(row["doc_id"] for row in rows) == sort_rows(
        {case[3] for case in EDGE_CASES}
    )
    assert_conflicting_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert as_dicts(jaccard_components(documents(spark, []))) == []
