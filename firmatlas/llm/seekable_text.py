"""Store texts as independent Zstandard frames with cumulative offsets to support random access.

A unit is a word with its leading ASCII whitespace, or the trailing whitespace of a text. Frames end on unit
boundaries. Concatenating any list of frames produces a valid Zstandard stream.
"""

import hashlib
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame

from firmatlas.llm.frames import add_arrow_columns, as_string_column
from firmatlas.llm.words import as_bytes, tokenize

FRAME_BYTES = 4_096

_COMPRESSION_LEVEL = 1
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def pack_frames(docs: DataFrame, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Compress ``text`` into ``frames`` and add the cumulative ``units`` and ``chars`` counts at the end of each frame.

    Each frame holds about ``frame_bytes`` of uncompressed text, but a unit longer than a frame is never split. Null or
    empty text produces no frames. Rows are compressed independently, so duplicate rows get identical frames and an
    empty input produces an empty result.
    """
    if frame_bytes < 1:
        raise ValueError("a frame holds at least one byte")

    def compress_batch(texts: pa.Array) -> Iterator:
        encoded_texts = as_bytes(texts)
        compress = create_compressor().compress
        results = []
        for text, offsets in zip(encoded_texts, unit_byte_offsets(encoded_texts)):
            unit_bounds = sorted(
                {
                    *offsets.searchsorted(range(0, len(text), frame_bytes)).tolist(),
                    len(offsets) - 1,
                }
            )
            chunks = [
                text[start:stop]
                for start, stop in pairwise(offsets[unit_bounds].tolist())
            ]
            results.append(
                (
                    list(map(compress, chunks)),
                    unit_bounds[1:],
                    list(accumulate(map(count_chars, chunks))),
                )
            )
        return zip(*results)

    return add_arrow_columns(
        docs,
        [as_string_column()],
        compress_batch,
        "frames array<binary>, units array<bigint>, chars array<bigint>",
    )


def add_decompressed_texts(df: DataFrame, **frame_columns: Column) -> DataFrame:
    """Decompress each frame column into a string column named after its keyword.

    A null or empty frame list produces an empty string.
    """

    def decompress_batch(*columns: pa.Array) -> list:
        return [
            [
                b"".join(chunks).decode(errors="replace")
                for chunks in _decompress_frame_lists(column)
            ]
            for column in columns
        ]

    return add_arrow_columns(
        df,
        list(frame_columns.values()),
        decompress_batch,
        ", ".join(f"{name} string" for name in frame_columns),
    )


def add_digests(df: DataFrame, **frame_columns: Column) -> DataFrame:
    """Like ``add_decompressed_texts``, but add each text's SHA-256 digest in lowercase hex.

    Frames are decompressed one at a time.
    """

    def hash_chunks(chunks: Iterator[bytes]) -> str:
        hasher = hashlib.sha256()
        for chunk in chunks:
            hasher.update(chunk)
        return hasher.hexdigest()

    def hash_batch(*columns: pa.Array) -> list:
        return [
            list(map(hash_chunks, _decompress_frame_lists(column)))
            for column in columns
        ]

    return add_arrow_columns(
        df,
        list(frame_columns.values()),
        hash_batch,
        ", ".join(f"{name} string" for name in frame_columns),
    )


def create_compressor() -> zstandard.ZstdCompressor:
    """Create a compressor. Compressors cannot be pickled, so each task must create its own."""
    return zstandard.ZstdCompressor(_COMPRESSION_LEVEL)


def unit_byte_offsets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Yield the byte offsets of each text's unit boundaries, from 0 to the length of the text."""
    words = tokenize(texts)
    for text, start, (first, last) in zip(
        texts, words.text_starts.tolist(), pairwise(words.bounds.tolist())
    ):
        offsets = (
            np.concatenate([[start], words.stops[first:last], [start + len(text)]])
            - start
        )
        yield offsets[:-1] if offsets[-2] == len(text) else offsets


def count_chars(text: bytes) -> int:
    """Count the code points in UTF-8 encoded text."""
    return len(text if text.isascii() else text.translate(None, _CONTINUATION_BYTES))


def _decompress_frame_lists(frame_lists: pa.Array) -> Iterator[Iterator[bytes]]:
    decompress = zstandard.ZstdDecompressor().decompress
    return (map(decompress, frames or ()) for frames in frame_lists.to_pylist())
