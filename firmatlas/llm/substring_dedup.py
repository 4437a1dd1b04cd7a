"""Deduplicate passages across documents using recompression (Jeż, 2016), keeping the earliest document's copy.

Recompression rewrites a text in rounds: each run of a repeated symbol collapses into one symbol, then each pair of a
"left" and a "right" symbol is merged. Symbol IDs and left/right assignments are content hashes, so they are consistent
across tasks without a shared dictionary.

Within a passage, the result of a round is independent of context, except for the symbol at either end. Identical
windows therefore keep identical interior symbols, and each window can be represented by the longest one, its anchor.
There are several times fewer anchors than windows. One shuffle finds the anchors shared between documents, and a second
verifies the candidate windows around them.
"""

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.llm.arrays import (
    HASH_MULTIPLIERS,
    changes,
    merge_spans,
    mix64,
    concat_ranges,
    segment_sums,
)
from firmatlas.llm.census import (
    HashedSpans,
    also_earlier,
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
from firmatlas.llm.words import TokenizedTexts, as_bytes, tokenize, hash_ngrams
from firmatlas.llm.workspace import Workspace

WINDOW_WORDS = 13

_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start: int, stop: int>>"


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and not normalized. Windows are compared by 128-bit hash, always against the
    original input. ``text`` keeps the whitespace after each remaining word. Adds ``n_words``, ``n_removed`` and
    ``removed_spans`` (half-open ranges of zero-based word indices).

    Null text stays null and has no words; text shorter than the window is unchanged. Duplicates within a text, or
    between rows with the same ID, are ignored. Null IDs sort last. An empty input produces an empty result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    keyed_docs = docs.select(
        as_string_column().alias("text"), document_key().alias("key")
    )
    num_buckets = estimate_bucket_count(docs)
    with Workspace(docs.sparkSession) as workspace:
        candidate_spans = workspace.table(
            census(
                keyed_docs,
                partial(_hash_anchors, window),
                also_elsewhere,
                num_buckets,
                bits=64,
            )
        )
        candidate_docs = keyed_docs.join(candidate_spans, "key").select(
            "text", "key", "starts", "stops"
        )
        duplicates = workspace.result(
            census(
                candidate_docs,
                partial(_hash_windows, window),
                also_earlier,
                num_buckets,
                bits=128,
            )
        )

    def build_span_columns(duplicate_windows: Column) -> dict[str, Column]:
        return {"removed_spans": duplicate_windows}

    annotated_docs = join_results(docs, document_key(), duplicates, build_span_columns)
    return add_arrow_columns(
        annotated_docs,
        [as_string_column(), F.col("removed_spans")],
        partial(_remove_windows, window),
        _RESULT_SCHEMA,
    )


def compute_anchors(symbols: np.ndarray, first: np.ndarray, window: int) -> np.ndarray:
    """Return an anchor for the window at each ``first`` index: a hash of its longest interior symbol in any round."""
    anchors = np.zeros(len(first), np.uint64)
    active = np.arange(len(first))
    last = first + window - 1
    lengths = np.ones(len(symbols), np.uint64)
    for round_number in count(1):
        if not len(active):
            return anchors
        # A run's ID depends only on its symbol, so it is the same however far the run extends outside a window.
        is_start = changes(symbols)
        run_ids = np.cumsum(is_start) - 1
        symbols = symbols[is_start]
        lengths = lengths[is_start]
        first = run_ids[first]
        last = run_ids[last]

        # Every interior symbol eventually becomes part of one at either end of the interior, so check only those two.
        priorities = np.minimum(lengths, np.uint64(15)) << np.uint64(
            60
        ) | symbols >> np.uint64(4)
        anchors[active] = np.maximum(
            anchors[active], np.maximum(priorities[first], priorities[last])
        )

        # Drop an end symbol from the interior if it could pair with a symbol outside it.
        is_left = mix64(symbols + np.uint64(round_number)).view(np.int64) < 0
        first = first + ~is_left[first]
        last = last - is_left[last]
        remaining = np.flatnonzero(first <= last)

        pair_starts = np.flatnonzero(is_left[:-1] & ~is_left[1:])
        symbols[pair_starts] = mix64(
            symbols[pair_starts] * HASH_MULTIPLIERS[0] + symbols[pair_starts + 1]
        )
        lengths[pair_starts] += lengths[pair_starts + 1]
        is_start = np.ones(len(symbols), bool)
        is_start[pair_starts + 1] = False
        merged_ids = np.cumsum(is_start) - 1
        symbols = symbols[is_start]
        lengths = lengths[is_start]
        active = active[remaining]
        first = merged_ids[first[remaining]]
        last = merged_ids[last[remaining]]


def _hash_anchors(window: int, batch: pa.RecordBatch) -> HashedSpans:
    words = tokenize(as_bytes(batch["text"]))
    rows, window_starts = words.windows(window)
    anchors = compute_anchors(words.hashes(), window_starts, window)
    run_starts = np.flatnonzero(changes(rows, anchors))
    run_lengths = np.diff(run_starts, append=len(anchors))
    return HashedSpans(
        rows[run_starts],
        window_starts[run_starts] - words.bounds[rows[run_starts]],
        run_lengths,
        (anchors[run_starts],),
    )


def _to_batch_positions(
    words: TokenizedTexts, starts: pa.ListArray, stops: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten per-text spans into row indices and batch-relative start and stop word indices."""
    rows = np.repeat(np.arange(len(starts)), starts.value_lengths().fill_null(0))
    return (
        rows,
        words.bounds[rows] + starts.flatten().to_numpy(),
        words.bounds[rows] + stops.flatten().to_numpy(),
    )


def _hash_windows(window: int, batch: pa.RecordBatch) -> HashedSpans:
    words = tokenize(as_bytes(batch["text"]))
    rows, starts, stops = _to_batch_positions(words, batch["starts"], batch["stops"])
    rows = np.repeat(rows, stops - starts)
    window_starts = concat_ranges(starts, stops - starts)
    hashes = tuple(
        hash_ngrams(words.hashes(seed), window, multiplier)[window_starts]
        for seed, multiplier in enumerate(HASH_MULTIPLIERS)
    )
    return HashedSpans(rows, window_starts - words.bounds[rows], 1, hashes)


def _remove_windows(window: int, texts: pa.Array, windows: pa.StructArray) -> tuple:
    contents = as_bytes(texts)
    words = tokenize(contents)
    rows, starts, stops = _to_batch_positions(words, *windows.flatten())
    # Pad each text by one position so that spans from adjacent texts are not merged.
    padded_bounds = words.bounds + np.arange(len(words.bounds))
    starts, stops = merge_spans(starts + rows, stops + rows + window - 1)
    span_bounds = np.searchsorted(starts, padded_bounds)
    rows = np.repeat(np.arange(len(texts)), np.diff(span_bounds))
    word_starts = np.append(words.starts, len(words.data))
    byte_starts, byte_stops = (
        word_starts[positions - rows] - words.text_starts[rows]
        for positions in (starts, stops)
    )
    for row in np.unique(rows):
        row_spans = slice(span_bounds[row], span_bounds[row + 1])
        contents[row] = b"".join(
            contents[row][a:b]
            for a, b in zip(
                [0, *byte_stops[row_spans]], [*byte_starts[row_spans], None]
            )
        )
    deduplicated = pa.array(
        contents, pa.binary(), mask=texts.is_null().to_numpy(zero_copy_only=False)
    ).view(pa.string())
    spans = pa.StructArray.from_arrays(
        [starts - padded_bounds[rows], stops - padded_bounds[rows]], ["start", "stop"]
    )
    return (
        deduplicated,
        words.counts,
        segment_sums(stops - starts, span_bounds),
        pa.ListArray.from_arrays(span_bounds, spans),
    )
