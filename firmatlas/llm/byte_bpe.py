"""Byte-level BPE encoding and decoding, using an in-process DuckDB database in each task.

Each task pre-tokenizes its texts into words and encodes the uncached ones with a single recursive query. Token IDs
match those produced by tiktoken for the same ranks and pattern.
"""

import base64
import heapq
from collections.abc import Mapping, Sequence
from itertools import chain, count, filterfalse
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.llm.arrays import (
    pack_binary_array,
    sizes_to_offsets,
    unpack_binary_array,
    concat_ranges,
)
from firmatlas.llm.frames import add_arrow_columns, as_string_column
from firmatlas.llm.words import as_bytes, as_strings

# The pre-tokenization pattern of the public 50k vocabularies, which splits text into words before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A task clears its cache of encoded words once it exceeds this many entries.
REMEMBERED_WORDS = 500_000

# The query rescans all of a word's tokens for each merge, so longer words use an equivalent heap-based algorithm.
LONG_WORD_BYTES = 256

# Each row is a token covering bytes [start, stop) of its word, plus the ID of the next token. Each iteration merges
# the leftmost lowest-ranked pair of every word into one row. A word is done when it has no mergeable pair left.
ENCODE_WORDS_SQL = """
WITH RECURSIVE tokens(word, start, stop, id, next_id, done) AS (
    SELECT word, start, start + 1, id, next_id, false FROM word_bytes
    UNION ALL
    SELECT word,
           CASE WHEN start = middle THEN pair_start ELSE start END,
           stop,
           CASE WHEN start = middle THEN merged ELSE id END,
           CASE WHEN stop = pair_start THEN merged ELSE next_id END,
           merged IS NULL
    FROM tokens
    LEFT JOIN (
        SELECT word,
               min(rank) AS merged,
               (min((rank::BIGINT << 32) + start) & 4294967295)::INTEGER AS pair_start,
               (min((rank::BIGINT << 32) + stop) & 4294967295)::INTEGER AS middle
        FROM tokens JOIN merges USING (id, next_id)
        WHERE NOT done
        GROUP BY word
    ) USING (word)
    WHERE NOT done AND start IS DISTINCT FROM pair_start
)
SELECT word, id FROM tokens WHERE done ORDER BY word, start
"""

# Relies on single-threaded aggregation preserving the subquery's sort order. Sorting per text is three times slower.
DECODE_IDS_SQL = """
SELECT row, CASE WHEN count(hex) = count(*) THEN unhex(string_agg(hex, '')) END AS content
FROM (SELECT row, hex FROM ids LEFT JOIN vocabulary USING (id) ORDER BY position)
GROUP BY row
"""


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file. Ranks also serve as token IDs."""
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode(
    docs_df: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize each document, adding ``token_ids`` (little-endian uint32 values packed as binary) and ``n_tokens``.

    Special tokens are not supported. Null or empty text produces no tokens. Rows are encoded independently, with no
    length limit. An empty DataFrame produces an empty result.
    """
    return add_arrow_columns(
        docs_df,
        [as_string_column()],
        BpeCodec(ranks, pattern).encode,
        "token_ids binary, n_tokens bigint",
    )


def decode(df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column: empty for null input, and null if any ID is unknown."""
    codec = BpeCodec(ranks, SPLIT_PATTERN)
    return add_arrow_columns(
        df,
        [F.col("token_ids").cast("binary")],
        lambda ids: [codec.decode(ids)],
        "decoded binary",
    )


def round_trip(
    docs_df: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Compute ``decode(encode(docs_df))`` using one Python worker per task instead of two."""
    codec = BpeCodec(ranks, pattern)

    def encode_and_decode(texts: pa.Array) -> tuple:
        ids, token_counts = codec.encode(texts)
        return ids, token_counts, codec.decode(ids)

    return add_arrow_columns(
        docs_df,
        [as_string_column()],
        encode_and_decode,
        "token_ids binary, n_tokens bigint, decoded binary",
    )


class BpeCodec:
    """A per-task BPE encoder and decoder with its own DuckDB connection and cache of encoded words."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary has a token for every byte")
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._merges = _build_merge_table(ranks)
        self._database = None
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the packed token IDs and the token count of each text."""
        if len(self._numbers) > REMEMBERED_WORDS:
            self._forget()
        words_per_text = [
            pa.array(self._pattern.findall(text), pa.string())
            for text in as_strings(texts)
        ]
        dict_encoded = pa.concat_arrays(words_per_text).dictionary_encode()
        distinct_words = as_bytes(dict_encoded.dictionary)
        self._learn(list(filterfalse(self._numbers.__contains__, distinct_words)))

        cache_indices = np.fromiter(
            map(self._numbers.__getitem__, distinct_words), np.int64
        )[dict_encoded.indices.to_numpy()]
        token_counts = self._bounds[cache_indices + 1] - self._bounds[cache_indices]
        offsets = sizes_to_offsets(token_counts)[
            sizes_to_offsets(np.array([len(words) for words in words_per_text]))
        ]
        return pack_binary_array(
            self._ids[concat_ranges(self._bounds[cache_indices], token_counts)], offsets
        ), np.diff(offsets)

    def decode(self, packed_ids: pa.Array) -> list[bytes | None]:
        """Decode each row's packed token IDs to bytes."""
        ids, offsets = unpack_binary_array(packed_ids, "<i4")
        row_indices = np.repeat(
            np.arange(len(packed_ids), dtype=np.int32), np.diff(offsets)
        )
        decoded = self._query(
            DECODE_IDS_SQL,
            ids={
                "row": row_indices,
                "position": np.arange(len(ids), dtype=np.int32),
                "id": ids,
            },
        )
        content_by_row = dict(
            zip(decoded["row"].to_pylist(), decoded["content"].to_pylist())
        )
        return [content_by_row.get(row, b"") for row in range(len(packed_ids))]

    def _forget(self) -> None:
        self._numbers: dict[bytes, int] = {}
        self._ids, self._bounds = np.empty(0, "<u4"), np.zeros(1, np.int64)

    def _learn(self, words: Sequence[bytes]) -> None:
        """Encode new words and add them to the cache. Words that are already vocabulary tokens skip merging."""
        self._numbers.update(zip(words, count(len(self._numbers))))
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        skip_sql = np.fromiter(
            map(self._ranks.__contains__, words), bool, len(words)
        ) | (sizes > LONG_WORD_BYTES)
        ids = self._byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        next_ids = np.roll(ids, -1)
        next_ids[np.cumsum(sizes[sizes > 0]) - 1] = -1
        word_indices = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        columns = {
            "word": word_indices,
            "start": concat_ranges(0, sizes).astype(np.int32),
            "id": ids,
            "next_id": next_ids,
        }
        sql_encoded = self._query(
            ENCODE_WORDS_SQL,
            word_bytes={
                name: data[~skip_sql[word_indices]] for name, data in columns.items()
            },
        )

        python_encoded = [
            _encode_word(words[index], self._ranks)
            for index in np.flatnonzero(skip_sql)
        ]
        word_indices = np.append(
            sql_encoded["word"],
            np.repeat(
                np.flatnonzero(skip_sql), [len(tokens) for tokens in python_encoded]
            ),
        )
        ids = np.append(
            sql_encoded["id"],
            np.fromiter(chain.from_iterable(python_encoded), np.int32),
        )
        self._ids = np.append(
            self._ids, ids[np.argsort(word_indices, kind="stable")].astype("<u4")
        )
        self._bounds = np.append(
            self._bounds,
            self._bounds[-1]
            + np.cumsum(np.bincount(word_indices, minlength=len(words))),
        )

    def _query(self, sql: str, **tables: Mapping[str, np.ndarray]) -> pa.Table:
        if self._database is None:
            self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
            ids = pa.array(self._ranks.values(), pa.int32())
            hex_tokens = [token.hex() for token in self._ranks]
            self._database.from_arrow(pa.table({"id": ids, "hex": hex_tokens})).create(
                "vocabulary"
            )
            self._database.from_arrow(self._merges).create("merges")
        for name, columns in tables.items():
            self._database.register(name, pa.table(columns))
        return self._database.sql(sql).to_arrow_table()


def _build_merge_table(ranks: Mapping[bytes, int]) -> pa.Table:
    """Build a table of all token pairs whose concatenation is also a token."""
    merges = [
        (ranks[token[:split]], ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    return pa.table(
        list(np.array(merges, np.int32).reshape(-1, 3).T), ["id", "next_id", "rank"]
    )


def _encode_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one word into token IDs with O(n log n) heap-based merging."""
    if word in ranks:
        return [ranks[word]]
    stop_by_start = {start: start + 1 for start in range(len(word))}
    start_by_stop = {stop: start for start, stop in stop_by_start.items()}
    merge_heap = sorted(
        (ranks[word[i : i + 2]], i, i + 2)
        for i in range(len(word) - 1)
        if word[i : i + 2] in ranks
    )
    while merge_heap:
        _, start, stop = heapq.heappop(merge_heap)
        middle = stop_by_start.get(start)
        if stop_by_start.get(middle) == stop:
            del stop_by_start[middle], start_by_stop[middle]
            stop_by_start[start], start_by_stop[stop] = stop, start
            for left, right in (
                (start_by_stop.get(start), stop),
                (start, stop_by_start.get(stop)),
            ):
                if left is not None and right is not None and word[left:right] in ranks:
                    heapq.heappush(merge_heap, (ranks[word[left:right]], left, right))
    return [ranks[word[start:stop]] for start, stop in stop_by_start.items()]
