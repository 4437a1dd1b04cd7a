"""Count WordPiece tokens in a single pass over the text (LinMaxMatch; Song et al., 2021).

WordPiece uses greedy longest-match-first tokenization. A vocabulary trie finds the matches without backtracking: when
a byte has no edge, the node's failure link gives the next state and its pop count gives the number of completed tokens.
"""

from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from firmatlas.llm.arrays import segment_sums
from firmatlas.llm.frames import add_arrow_columns, as_string_column
from firmatlas.llm.words import as_bytes, tokenize

# Prefix for pieces that continue a word.
CONTINUATION_PREFIX = "##"

# Each task clears its cache of per-word token counts once it exceeds this many entries.
REMEMBERED_WORDS = 500_000

_WORD_START, _WORD_INSIDE, _DEAD_END = 0, 1, -1
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


def read_word_pieces(path: str | Path) -> list[str]:
    """Load a WordPiece vocabulary from a ``vocab.txt`` (one piece per line) or a SentencePiece ``.model``.

    SentencePiece pieces are converted to WordPiece notation: those with the space marker start a word and the rest
    continue one. Single characters can do both.
    """
    if Path(path).suffix != ".model":
        return [piece for piece in Path(path).read_text("utf-8").split("\n") if piece]
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    regular_ids = (
        i
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    )
    pieces = [model.id_to_piece(piece_id) for piece_id in regular_ids]
    prefixes = {piece[1:] for piece in pieces if piece.startswith(_SPACE_MARKER)}
    continuations = {piece for piece in pieces if not piece.startswith(_SPACE_MARKER)}
    vocab = (
        prefixes
        | {piece for piece in continuations if len(piece) == 1}
        | {CONTINUATION_PREFIX + piece for piece in continuations}
    )
    return sorted(piece for piece in vocab if piece and _SPACE_MARKER not in piece)


def count_tokens(docs: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` (words that cannot be tokenized, counted as one token each).

    Words are split on ASCII whitespace, with no normalization or length limit. Null or empty text has no words. Rows
    are processed independently, and an empty input produces an empty result.
    """
    trie = WordPieceTrie(pieces)
    cache: dict[bytes, int] = {}

    def count_batch(texts: pa.Array) -> tuple:
        words = tokenize(as_bytes(texts))
        encoded = words.spelled().dictionary_encode()
        distinct_words = as_bytes(encoded.dictionary)
        if len(cache) > REMEMBERED_WORDS:
            cache.clear()
        cache.update(
            (word, trie.count(word)) for word in set(distinct_words).difference(cache)
        )
        token_counts = np.fromiter(map(cache.__getitem__, distinct_words), np.int64)[
            encoded.indices.to_numpy()
        ]
        return (
            words.counts,
            segment_sums(np.maximum(token_counts, 1), words.bounds),
            segment_sums(token_counts == 0, words.bounds),
        )

    return add_arrow_columns(
        docs,
        [as_string_column()],
        count_batch,
        "n_words bigint, n_tokens bigint, n_unknown bigint",
    )


class WordPieceTrie:
    """A trie over UTF-8 bytes with separate roots for word-initial and continuation pieces."""

    def __init__(self, pieces: Iterable[str]):
        self._edges: list[dict[int, int]] = [{}, {}]
        terminal_nodes = {self._add(piece) for piece in pieces}
        self._failure = [_DEAD_END] * len(self._edges)
        self._pops = [0] * len(self._edges)
        level = [_WORD_START, _WORD_INSIDE]
        while level:
            edges = [
                (parent, byte, node)
                for parent in level
                for byte, node in self._edges[parent].items()
            ]
            for parent, byte, node in edges:
                self._failure[node], self._pops[node] = (
                    (_WORD_INSIDE, 1)
                    if node in terminal_nodes
                    else self._fail(parent, byte)
                )
            level = [node for _, _, node in edges]

    def count(self, word: bytes) -> int:
        """Return the number of tokens in the word, or 0 if greedy matching fails."""
        edges = self._edges
        failure = self._failure
        pops = self._pops
        node, total = _WORD_START, 0
        for byte in word:
            while byte not in edges[node]:
                node, total = failure[node], total + pops[node]
                if node == _DEAD_END:
                    return 0
            node = edges[node][byte]
        while node != _WORD_INSIDE:
            node, total = failure[node], total + pops[node]
            if node == _DEAD_END:
                return 0
        return total

    def _add(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node, text = (
            (_WORD_INSIDE, piece.removeprefix(CONTINUATION_PREFIX))
            if is_continuation
            else (_WORD_START, piece)
        )
        for byte in text.encode():
            node = self._edges[node].setdefault(byte, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _fail(self, parent: int, byte: int) -> tuple[int, int]:
        """Compute the failure link and pop count of a non-terminal node."""
        node = self._failure[parent]
        pops = self._pops[parent]
        while node != _DEAD_END and byte not in self._edges[node]:
            node, pops = self._failure[node], pops + self._pops[node]
        return (_DEAD_END, 0) if node == _DEAD_END else (self._edges[node][byte], pops)
