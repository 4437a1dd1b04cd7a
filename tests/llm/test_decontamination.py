import random
import re
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from firmatlas.llm import decontamination
from firmatlas.llm.decontamination import (
    find_contamination,
    remove_contaminated,
    build_suffix_array,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import as_dicts, index_by_key

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def assert_matches_brute_force(rows: list[dict], items: list[tuple]) -> None:
    item_ids_by_ngram = {}
    for item_id, text in items:
        tokens = tokenize_words(text)
        for start in range(max(len(tokens) - 9, bool(tokens))):
            item_ids_by_ngram.setdefault(tokens[start : start + 10], set()).update(
                [] if item_id is None else [str(item_id)]
            )
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for row in rows:
        tokens = tokenize_words(row["text"])
        matches = [
            (start, n)
            for n in ngram_sizes
            for start in range(len(tokens) - n + 1)
            if tokens[start : start + n] in item_ids_by_ngram
        ]
        assert (row["n_words"], row["contaminated"]) == (len(tokens), bool(matches))
        assert row["n_hit"] == len(
            {start + offset for start, n in matches for offset in range(n)}
        )
        assert row["item_ids"] == sorted(
            {
                item_id
                for start, n in matches
                for item_id in item_ids_by_ngram[tokens[start : start + n]]
            }
        )


@given(st.lists(st.integers(0, 3), max_size=80))
def test_suffix_array_sorts_suffixes_up_to_first_zero(symbols):
    symbols = [*symbols, 0]
    suffix_array = build_suffix_array(np.array(symbols, np.uint8)).tolist()
    suffixes = [symbols[start : symbols.index(0, start)] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(symbols))) and suffixes == sorted(
        suffixes
    )


@pytest.mark.parametrize("block_bytes", [1_000, 1 << 20])
def test_contamination_matches_brute_force_ngram_search(
    spark, monkeypatch, tiny_buffers, block_bytes
):
    monkeypatch.setattr("firmatlas.llm.decontamination.BLOCK_BYTES", block_bytes)
    rng = random.Random(0)
    items = [
        (
            item_id,
            random_text(rng, rng.choice([4, 9, 10, 11, 40]), rng.choice([2, 3, 50])),
        )
        for item_id in range(40)
    ]

    def random_fragment() -> str:
        tokens = rng.choice(items)[1].upper().split()
        excerpt = tokens[rng.choice([0, 0, 1, 5]) :][: rng.choice([9, 10, 11, 99])]
        return rng.choice(
            [random_text(rng, 30, rng.choice([2, 500])), ", ".join(excerpt)]
        )

    docs_df = documents(
        spark,
        (
            (doc_id, " ".join(random_fragment() for _ in range(rng.randint(1, 4))))
            for doc_id in range(200)
        ),
    )
    rows = as_dicts(
        find_contamination(docs_df, spark.createDataFrame(items, ITEM_SCHEMA))
    )
    assert len(rows) == 200
    assert_matches_brute_force(rows, items)
    for row in rows:
        for start, length, item_id, item_start in map(dict.values, row["matches"]):
            excerpt = tokenize_words(items[int(item_id)][1])[
                item_start : item_start + length
            ]
            assert (
                len(excerpt) == length
                and excerpt == tokenize_words(row["text"])[start : start + length]
            )


def test_matches_are_maximal_and_do_not_span_documents(spark):
    benchmark_df = spark.createDataFrame([(7, "a b c d e f"), (8, "f g")], ITEM_SCHEMA)
    docs_df = documents(
        spark, [(1, "x B c d e; f g"), (2, "a b"), (3, "c d")], 1
    ).sortWithinPartitions("doc_id")
    assert index_by_key(
        find_contamination(docs_df, benchmark_df, window=3), "doc_id", "matches"
    ) == {
        1: [
            {"start": 1, "length": 5, "item_id": "7", "item_start": 1},
            {"start": 5, "length": 2, "item_id": "8", "item_start": 0},
        ],
        2: [],
        3: [],
    }


@pytest.mark.parametrize(
    "items",
    [[], [(1, None), (2, "?!"), (None, "X"), (3, "z " * 30), (3, "漢字"), (3, "漢字")]],
)
def test_handles_edge_case_rows(spark, items):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "z " * 20_000,
        random_text(random.Random(1), 100_000) + " x",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "matches", "contaminated"
    )
    benchmark_df = with_conflicting_columns(
        spark.createDataFrame(items, ITEM_SCHEMA), "doc_id"
    )
    rows = as_dicts(find_contamination(docs_df, benchmark_df))
    assert len(rows) == len(texts)
    assert_matches_brute_force(rows, items)
    assert_conflicting_columns_preserved(rows)

    clean_rows = as_dicts(remove_contaminated(docs_df, benchmark_df))
    assert (
        len(clean_rows) == sum(not row["contaminated"] for row in rows)
        and clean_rows[0]["contaminated"] == "mine"
    )
    assert as_dicts(find_contamination(docs_df.limit(0), benchmark_df)) == []


def find_shard_matches(
    texts: list[str], items: list[str], window: int
) -> list[list[dict]]:
    benchmark_index = decontamination._build_benchmark_index(
        pa.array(range(len(items)), pa.int64()), pa.array(items, pa.string())
    )
    return decontamination._search_shard(
        benchmark_index, window, pa.array(texts, pa.string())
    )[1].to_pylist()


short_text_lists = st.lists(
    st.text("aabc", max_size=25).map(" ".join), min_size=1, max_size=4
)


@given(short_text_lists, short_text_lists, st.integers(1, 5))
def test_longest_matches_agree_with_brute_force_suffix_comparison(texts, items, window):
    for text, matches in zip(texts, find_shard_matches(texts, items, window)):
        tokens, expected = text.split(), {}
        for item_id, item_tokens in enumerate(map(str.split, items)):
            for start in range(len(tokens) if item_tokens else 0):
                length = max(
                    len(commonprefix([tokens[start:], item_tokens[item_start:]]))
                    for item_start in range(len(item_tokens))
                )
                if length >= min(window, len(item_tokens)):
                    expected.setdefault(
                        (item_id, start + length), (start, length, item_id)
                    )
        assert sorted(tuple(match.values())[:3] for match in matches) == sorted(
            expected.values()
        )
        for start, length, item_id, item_start in map(dict.values, matches):
            assert (
                items[item_id].split()[item_start : item_start + length]
                == tokens[start : start + length]
            )
        assert find_shard_matches([text], items, window) == [matches]


@pytest.mark.parametrize("distinct_words", [1, 7, 100_000])
def test_search_count_does_not_grow_with_match_length(monkeypatch, distinct_words):
    item = " ".join(f"w{i % distinct_words}" for i in range(100_000))
    search_calls = []
    original_search = decontamination._first_at_least

    def search_spy(*args):
        search_calls.append(len(args[-1]))
        assert len(search_calls) <= 20
        return original_search(*args)

    monkeypatch.setattr(decontamination, "_first_at_least", search_spy)
    assert find_shard_matches([f"as in {item} said"], [item], 10) == [
        [{"start": 2, "length": 100_000, "item_id": 0, "item_start": 0}]
    ]
