"""Evaluate document quality using simple text metrics and per-host boilerplate detection.

A line is boilerplate if it appears in too many documents from the same host. Texts are scanned once, and only a hash
and a word count per line are shuffled. Grouping by both host and line avoids a hot key even if one host accounts for
a third of the corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.llm.arrays import (
    HASH_MULTIPLIERS,
    changes,
    mix64,
    concat_ranges,
    segment_sums,
)
from firmatlas.llm.frames import (
    add_arrow_columns,
    join_results,
    as_string_column,
    remove_lines_by_index,
)
from firmatlas.llm.words import (
    TokenizedTexts,
    as_bytes,
    as_strings,
    tokenize,
    hash_ngrams,
)
from firmatlas.llm.workspace import Workspace
from firmatlas.operators.joins import lookup

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_SCHEMA = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
_LINES_SCHEMA = "lines array<struct<number: int, fingerprint: bigint, words: int>>"
_DIGITS_TO_ZERO_TABLE = bytes.maketrans(b"123456789", b"000000000")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the base document checks, boilerplate detection and the minimum remaining content."""

    min_words: int = 10
    max_repeat_percent: int = 20
    # A line may appear in line_percent of a host's documents, with a floor of line_allowance and a cap of line_ceiling.
    line_allowance: int = 3
    line_percent: float = 1.0
    line_ceiling: int = 200
    min_left_percent: int = 20


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and add the pass/fail flag ``kept`` with its supporting metrics.

    The metrics computed on the input text are ``n_words`` (split on ASCII whitespace), ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier one) and ``n_repeat_words`` (words in repeated 5-grams).
    ``base_failed`` is set if the text is too short or too repetitive. Lines are compared after lowercasing, mapping
    digits to 0 and collapsing whitespace; ``removed_lines`` lists the zero-based numbers of the lines removed. A
    document is also rejected if ``n_words_left`` is below the minimum word count or the minimum percentage of its words.

    Identical texts from a host count as one document, so copies and duplicate rows do not turn each other into
    boilerplate. Null hosts form a separate group. Null text stays null; like empty text, it has no words and is
    rejected. Texts are never truncated. Empty input yields empty output.
    """
    key = F.struct(
        F.xxhash64(F.col(host).cast("string")).alias("host"),
        F.unhex(F.md5(as_string_column())).alias("digest"),
    )
    texts = docs.select(key.alias("key"), as_string_column().alias("text"))
    with Workspace(docs.sparkSession) as workspace:
        metrics = add_arrow_columns(
            texts,
            [F.col("text")],
            _compute_text_metrics,
            f"{_METRICS_SCHEMA}, {_LINES_SCHEMA}",
        ).drop("text")
        deduplicated = workspace.table(metrics.dropDuplicates(["key"]))
        results = workspace.result(_evaluate_rules(deduplicated, limits))

    def build_output_columns(result: Column) -> dict[str, Column]:
        result_columns = {name: result[name] for name in results.columns[1:]}
        return {
            "text": remove_lines_by_index(as_string_column(), result["removed_lines"]),
            **result_columns,
        }

    return join_results(docs, key, results, build_output_columns)


def _evaluate_rules(documents: DataFrame, limits: QualityThresholds) -> DataFrame:
    lines = documents.select("key", "key.host", F.inline("lines"))
    boilerplate = lookup(
        lines, _find_frequent_lines(documents, limits), ["host", "fingerprint"], "semi"
    )
    removed_by_doc = boilerplate.groupBy("key").agg(
        F.collect_list("number").alias("numbers"), F.sum("words").alias("lost")
    )
    word_count = F.col("n_words")
    remaining_words = word_count - F.coalesce("lost", F.lit(0))
    base_failed = (word_count < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * word_count
    )
    too_few_remaining = (remaining_words < limits.min_words) | (
        100 * remaining_words < limits.min_left_percent * word_count
    )
    return documents.join(removed_by_doc, "key", "left").select(
        "key",
        *_COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~too_few_remaining).alias("kept"),
        remaining_words.alias("n_words_left"),
        F.coalesce(F.sort_array("numbers"), F.array().cast("array<int>")).alias(
            "removed_lines"
        ),
    )


def _find_frequent_lines(documents: DataFrame, limits: QualityThresholds) -> DataFrame:
    occurrences = documents.select(
        "key.host",
        F.explode(F.array_distinct("lines.fingerprint")).alias("fingerprint"),
    )
    repeated_lines = (
        occurrences.groupBy("host", "fingerprint")
        .count()
        .where(F.col("count") > limits.line_allowance)
    )
    max_doc_frequency = F.least(
        F.count("*") * limits.line_percent / 100, F.lit(limits.line_ceiling)
    )
    host_thresholds = documents.groupBy("key.host").agg(max_doc_frequency.alias("most"))
    return (
        lookup(repeated_lines, host_thresholds, "host", "inner")
        .where("count > most")
        .select("host", "fingerprint")
    )


def _compute_text_metrics(texts: pa.Array) -> tuple:
    encoded_texts = as_bytes(texts)
    words = tokenize(encoded_texts)
    # UTF-8 continuation bytes only occur inside words, so subtracting them converts byte counts to character counts.
    continuation_counts = np.diff(
        np.searchsorted(np.flatnonzero(words.data >> 6 == 2), words.text_starts)
    )
    return (
        words.counts,
        segment_sums(words.stops - words.starts, words.bounds) - continuation_counts,
        [len(text) - len(text.translate(None, SYMBOLS)) for text in encoded_texts],
        [_count_duplicate_lines(text) for text in encoded_texts],
        _count_repeated_words(words),
        _compute_line_fingerprints(
            [
                text.lower().encode().translate(_DIGITS_TO_ZERO_TABLE)
                for text in as_strings(texts)
            ]
        ),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    row_indices, ngram_starts = words.windows(REPEAT_WINDOW)
    ngram_keys = hash_ngrams(words.hashes(), REPEAT_WINDOW)[
        ngram_starts
    ] + row_indices.view(np.uint64)
    order = np.argsort(ngram_keys)
    is_group_start = changes(ngram_keys[order])
    repeated_starts = ngram_starts[
        order[~(is_group_start & np.roll(is_group_start, -1))]
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return segment_sums(is_repeated, words.bounds)


def _compute_line_fingerprints(texts: Sequence[bytes]) -> pa.ListArray:
    """For each text, return the line number, fingerprint and word count of every non-blank line."""
    words = tokenize(texts)
    newline_offsets = np.flatnonzero(words.data == ord("\n"))
    line_starts = np.union1d(
        np.searchsorted(words.starts, newline_offsets), words.bounds
    )
    line_starts, word_counts = line_starts[:-1], np.diff(line_starts)
    positional_hashes = mix64(
        words.hashes()
        + concat_ranges(0, word_counts).view(np.uint64) * HASH_MULTIPLIERS[0]
    )
    list_offsets = np.searchsorted(line_starts, words.bounds)
    newlines_before_text = np.repeat(
        np.searchsorted(newline_offsets, words.text_starts[:-1]), np.diff(list_offsets)
    )
    line_numbers = (
        np.searchsorted(newline_offsets, words.starts[line_starts])
        - newlines_before_text
    )
    fields = [
        line_numbers,
        np.add.reduceat(positional_hashes, line_starts).view(np.int64),
        word_counts,
    ]
    return pa.ListArray.from_arrays(
        list_offsets,
        pa.StructArray.from_arrays(fields, ["number", "fingerprint", "words"]),
    )
