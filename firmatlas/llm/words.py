"""Vectorized word tokenization using offsets into a shared buffer, with word and n-gram hashing."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from firmatlas.llm.arrays import (
    HASH_MULTIPLIERS,
    pack_binary_array,
    sizes_to_offsets,
    mix64,
    concat_ranges,
)

# Lookup tables that flag the bytes belonging to words. Both include all non-ASCII characters.
NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating nulls as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def as_strings(texts: pa.Array) -> list[str]:
    """Convert texts to Python strings, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


class TokenizedTexts(NamedTuple):
    """Word offsets for a batch of texts.

    Word ``i`` is ``data[starts[i]:stops[i]]``. Text ``t`` contains words ``bounds[t]`` to ``bounds[t + 1]``, exclusive.
    """

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def spelled(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(np.column_stack([self.starts, self.stops]), len(self.data))
        return pack_binary_array(self.data, offsets).take(
            2 * np.arange(len(self.starts))
        )

    def packed(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Pack ``sizes`` bytes (at most eight) from each start offset into a little-endian uint64."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return uint64_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(sizes, 8)]

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each full word. Collisions are independent across seeds."""
        sizes = self.stops - self.starts
        hashes = self._block_hashes(self.starts, sizes, seed)
        long_words = np.flatnonzero(sizes > 8)
        tail_block_counts = (sizes[long_words] - 1) // 8
        block_offsets = 8 * concat_ranges(1, tail_block_counts)
        remaining_bytes = (
            np.repeat(sizes[long_words], tail_block_counts) - block_offsets
        )
        tail_hashes = self._block_hashes(
            np.repeat(self.starts[long_words], tail_block_counts) + block_offsets,
            remaining_bytes,
            seed,
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, sizes_to_offsets(tail_block_counts)[:-1]
        )
        return hashes

    def _block_hashes(
        self, starts: np.ndarray, remaining_bytes: np.ndarray, seed: int
    ) -> np.ndarray:
        """Hash 8-byte blocks. Content is mixed before ``remaining_bytes`` is added so the two cannot cancel out."""
        salt = mix64(np.array([seed + 1], np.uint64))
        return mix64(
            mix64(self.packed(starts, remaining_bytes) ^ salt)
            + remaining_bytes.view(np.uint64) * HASH_MULTIPLIERS[0]
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of ``width`` words within a single text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )


def tokenize(texts: Sequence[bytes], char_class: bytes = NOT_SPACE) -> TokenizedTexts:
    """Split texts into maximal runs of bytes in ``char_class``. Each text is followed by one space in the buffer."""
    data = b" ".join([*texts, b" " * 8])
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data.translate(char_class), bool), prepend=False)
    )
    starts = boundaries[0::2].copy()
    stops = boundaries[1::2].copy()
    text_starts = sizes_to_offsets(
        np.array([len(text) + 1 for text in texts], np.int64)
    )
    return TokenizedTexts(
        np.frombuffer(data, np.uint8),
        starts,
        stops,
        np.searchsorted(starts, text_starts),
        text_starts,
    )


def hash_ngrams(
    word_hashes: np.ndarray, width: int, multiplier: np.uint64 = HASH_MULTIPLIERS[0]
) -> np.ndarray:
    """Return a 64-bit hash of every complete n-gram of ``width`` consecutive words."""
    num_ngrams = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:num_ngrams].copy()
    for offset in range(1, width):
        hashes *= multiplier
        hashes += word_hashes[offset : offset + num_ngrams]
    return mix64(hashes)
