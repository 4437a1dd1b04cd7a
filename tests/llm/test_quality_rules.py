import random
import re
import string
from collections import Counter

from firmatlas.llm.quality_rules import QualityThresholds, apply_quality_rules
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    sort_rows,
    with_conflicting_columns,
    words,
)
from tests.support import as_dicts, index_by_key

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
)
BOILERPLATE_LINE = "Posted 2021 by the team, all rights reserved, see our terms of use"


def random_sentence(seed: int, num_words: int = 12) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(num_words)
    )


def test_computes_metrics_for_typical_and_edge_case_texts(spark):
    repeated_phrase = "a b c d e - a b c d e "
    cases = [
        (None, 0, 0, 0, 0, 0, True, False),
        ("", 0, 0, 0, 0, 0, True, False),
        (" \n \n", 0, 0, 0, 0, 0, True, False),
        ("é😀 <b> #\nx\nx \nx\n\n", 5, 10, 3, 1, 0, True, False),
        (random_sentence(1, 9), 9, 54, 0, 0, 0, True, False),
        (random_sentence(2, 10), 10, 60, 0, 0, 0, False, True),
        (random_sentence(2, 10), 10, 60, 0, 0, 0, False, True),
        (repeated_phrase + random_sentence(3, 39), 50, 245, 0, 0, 10, False, True),
        (repeated_phrase + random_sentence(4, 38), 49, 239, 0, 0, 10, True, False),
        ("z z z z z", 5, 5, 0, 0, 0, True, False),
        ("z z z z z z", 6, 6, 0, 0, 6, True, False),
        ("z\n" * 300_000, 300_000, 300_000, 0, 299_999, 300_000, True, False),
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, case[0]) for case in cases]), "kept", "lines", "host"
    )
    rows = as_dicts(apply_quality_rules(docs))
    assert sort_rows(
        tuple(row[name] for name in ("text", *METRIC_COLUMNS)) for row in rows
    ) == sort_rows(cases)
    assert_conflicting_columns_preserved(rows)
    assert as_dicts(apply_quality_rules(documents(spark, []))) == []


def test_removes_per_host_boilerplate_and_rejects_documents_left_too_short(spark):
    variant = "  POSTED 1999 by the team,\tall rights reserved, see our terms of use"
    rows = [
        (n, f"{random_sentence(n)}\n\n{BOILERPLATE_LINE}", "en", None) for n in range(3)
    ] + [(3, f"Hi\n{variant}", "en", None)]
    rows += [
        (n, f"{BOILERPLATE_LINE}\n{random_sentence(n)}", "en", "small host")
        for n in range(4, 7)
    ]
    rows += [(n, random_sentence(99), "en", "copying host") for n in range(7, 20)]
    actual = index_by_key(
        apply_quality_rules(documents(spark, rows)),
        "doc_id",
        "text",
        "removed_lines",
        "kept",
    )
    expected = {n: (text, [], True) for n, text, _, _ in rows}
    expected |= {n: (f"{random_sentence(n)}\n", [2], True) for n in range(3)} | {
        3: ("Hi", [1], False)
    }
    assert actual == expected


def test_boilerplate_threshold_scales_with_host_size_up_to_ceiling(spark):
    def make_host_rows(
        host: str, num_docs: int, num_with_boilerplate: int
    ) -> list[tuple]:
        return [
            (
                n,
                random_sentence(n)
                + f"\n{BOILERPLATE_LINE}" * (n < num_with_boilerplate),
                "en",
                host,
            )
            for n in range(num_docs)
        ]

    rows = (
        make_host_rows("at share", 50, 5)
        + make_host_rows("over share", 50, 6)
        + make_host_rows("at ceiling", 200, 8)
        + make_host_rows("over", 200, 9)
    )
    result_df = apply_quality_rules(
        documents(spark, rows),
        limits=QualityThresholds(line_percent=10, line_ceiling=8),
    )
    modified_counts_df = (
        result_df.where("size(removed_lines) > 0").groupBy("source").count()
    )
    assert index_by_key(modified_counts_df, "source", "count") == {
        "over share": 6,
        "over": 9,
    }


def reference_quality_filter(
    rows: list[tuple[str, str | None]], thresholds: QualityThresholds
) -> list[tuple[str, bool]]:
    """Return the cleaned text and whether it passes the filter for each (text, host) row."""

    def normalize_line(line: str) -> tuple[str, ...]:
        return tuple(words(re.sub("[0-9]", "0", line.lower())))

    def evaluate_document(text: str, host: str | None) -> tuple[str, bool]:
        host_docs = [
            set(map(normalize_line, other_text.split("\n")))
            for other_text, other_host in set(rows)
            if other_host == host
        ]
        max_doc_freq = max(
            thresholds.line_allowance,
            min(
                len(host_docs) * thresholds.line_percent / 100, thresholds.line_ceiling
            ),
        )
        doc_freq = Counter(line for lines in host_docs for line in lines if line)
        cleaned_text = "\n".join(
            line
            for line in text.split("\n")
            if doc_freq[normalize_line(line)] <= max_doc_freq
        )
        original_words = words(text)
        windows = [
            original_words[start : start + 5]
            for start in range(len(original_words) - 4)
        ]
        repeated_positions = {
            start + offset
            for start, window in enumerate(windows)
            if windows.count(window) > 1
            for offset in range(5)
        }
        has_enough_words = len(words(cleaned_text)) >= max(
            thresholds.min_words,
            thresholds.min_left_percent * len(original_words) / 100,
        )
        return cleaned_text, has_enough_words and 100 * len(
            repeated_positions
        ) <= thresholds.max_repeat_percent * len(original_words)

    return [evaluate_document(*row) for row in rows]


def test_cleaned_text_and_kept_flag_match_reference_filter(spark, tiny_buffers):
    rng = random.Random(0)
    thresholds = QualityThresholds(line_allowance=2, line_percent=10, line_ceiling=9)

    def random_line() -> str:
        common_line = (
            f"{random_sentence(int(rng.expovariate(0.15)), 7)} é{rng.randrange(10)}"
        )
        return rng.choice(
            [
                common_line,
                f" {common_line.upper()}\r",
                random_sentence(rng.getrandbits(30), rng.randint(1, 9)),
                " ",
            ]
        )

    hosts = rng.choices(["large", "medium", None], [12, 5, 1], k=200)
    rows = [
        ("\n".join(random_line() for _ in range(rng.randint(1, 9))), host)
        for host in hosts
    ]
    rows += rows[:20] * 3
    docs = documents(
        spark, ((n, text, None, host) for n, (text, host) in enumerate(rows))
    )
    actual = sorted(
        as_dicts(apply_quality_rules(docs, limits=thresholds)),
        key=lambda row: row["doc_id"],
    )
    assert [(row["text"], row["kept"]) for row in actual] == reference_quality_filter(
        rows, thresholds
    )
    assert (
        len(
            {
                (row["kept"], row["base_failed"])
                for row in actual
                if row["removed_lines"]
            }
        )
        == 3
    )
