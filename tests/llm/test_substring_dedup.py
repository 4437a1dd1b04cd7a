import math
import random

import numpy as np
import pytest

from firmatlas.llm.arrays import changes, mix64
from firmatlas.llm.census import FAN_OUT
from firmatlas.llm.substring_dedup import compute_anchors, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    sort_rows,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import as_dicts, index_by_key, configured


def brute_force_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    tokenized = [
        (doc_id, math.inf if doc_id is None else doc_id, words(text))
        for doc_id, text in rows
    ]
    first_seen = {}
    for _, sort_key, doc_words in sorted(tokenized, key=lambda row: row[1]):
        for start in range(len(doc_words) - window_size + 1):
            first_seen.setdefault(
                tuple(doc_words[start : start + window_size]), sort_key
            )
    results = []
    for doc_id, sort_key, doc_words in tokenized:
        duplicate_starts = [
            start
            for start in range(len(doc_words) - window_size + 1)
            if first_seen[tuple(doc_words[start : start + window_size])] < sort_key
        ]
        removed = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        results.append(
            (
                doc_id,
                len(doc_words),
                len(removed),
                [word for pos, word in enumerate(doc_words) if pos not in removed],
            )
        )
    return sort_rows(results)


def summarize_rows(rows: list[dict]) -> list[tuple]:
    return sort_rows(
        (row["doc_id"], row["n_words"], row["n_removed"], words(row["text"]))
        for row in rows
    )


@pytest.mark.parametrize(("alphabet", "window"), [(2, 13), (3, 7), (50, 2), (5, 1)])
def test_equal_windows_have_equal_anchors_regardless_of_context(alphabet, window):
    symbols = mix64(
        np.random.default_rng(0).integers(1, alphabet + 1, 50_000).astype(np.uint64)
    )
    window_starts = np.arange(len(symbols) - window + 1)
    contents = [symbols[start : start + window].tobytes() for start in window_starts]
    assert len(
        set(zip(contents, compute_anchors(symbols, window_starts, window)))
    ) == len(set(contents))


def test_anchors_are_far_fewer_than_windows():
    assert (
        changes(
            compute_anchors(
                mix64(np.arange(10_012, dtype=np.uint64)), np.arange(10_000), 13
            )
        ).mean()
        < 0.33
    )


@pytest.mark.parametrize(("window", "fan_out"), [(3, FAN_OUT), (13, FAN_OUT), (13, 2)])
def test_removed_words_match_brute_force_dedup(
    spark, monkeypatch, tiny_buffers, window, fan_out
):
    monkeypatch.setattr("firmatlas.llm.census.FAN_OUT", fan_out)
    rng = random.Random(window)
    source_words = f"{random_text(rng, 300)} {random_text(rng, 100, vocabulary=2)} {'same ' * 40}".split()

    def random_passage() -> str:
        start = rng.randrange(len(source_words))
        return rng.choice(
            [
                random_text(rng, rng.randint(1, 20)),
                " ".join(source_words[start : start + rng.choice([12, 13, 14, 60])]),
            ]
        )

    rows = [
        (n, "\n".join(random_passage() for _ in range(rng.randint(1, 4))))
        for n in rng.sample(range(-99, 999), 150)
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        cleaned = as_dicts(remove_repeated_passages(documents(spark, rows), window))
    assert summarize_rows(cleaned) == brute_force_dedup(rows, window)


def test_preserves_whitespace_and_reports_removed_spans(spark):
    docs = documents(
        spark, [(1, "a b c"), (2, " x\n\na\tb c y  z a b c"), (3, "a b c"), (4, None)]
    )
    assert index_by_key(
        remove_repeated_passages(docs, 3), "doc_id", "text", "removed_spans"
    ) == {
        1: ("a b c", []),
        2: (" x\n\ny  z ", [{"start": 1, "stop": 4}, {"start": 6, "stop": 9}]),
        3: ("", [{"start": 0, "stop": 3}]),
        4: (None, []),
    }


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    text_a = random_text(rng, 20)
    text_b = random_text(rng, 20)
    long_text = random_text(rng, 60_000)
    rows = [
        (5, text_a),
        (5, text_a),
        (5, f"{text_a} {text_a}"),
        (None, text_a),
        (None, text_b),
        (None, text_b),
        (6, text_a.upper()),
    ]
    rows += [
        (7, long_text),
        (8, f"{text_a} {long_text} end"),
        (9, "z " * 50_000),
        (10, "z " * 13),
        *((11, x) for x in EDGE_CASE_TEXTS),
    ]
    cleaned = as_dicts(
        remove_repeated_passages(
            with_conflicting_columns(documents(spark, rows), "removed_spans", "n_words")
        )
    )
    assert summarize_rows(cleaned) == brute_force_dedup(rows, 13)
    assert_conflicting_columns_preserved(cleaned)
    assert as_dicts(remove_repeated_passages(documents(spark, []))) == []
