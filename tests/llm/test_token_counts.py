import random

from hypothesis import given
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from firmatlas.llm.queries import PIECES_FILE, word_piece_counts
from firmatlas.llm.token_counts import WordPieceTrie, count_tokens, read_word_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
    words,
)
from tests.support import as_dicts, assert_same_rows, read_rows

word_strategy = st.text("abé", min_size=1, max_size=4)


def count_tokens_greedily(word: str, pieces: set[str]) -> int:
    count = 0
    while word:
        match_len = max(
            (
                n
                for n in range(1, len(word) + 1)
                if "##" * bool(count) + word[:n] in pieces
            ),
            default=0,
        )
        if not match_len:
            return 0
        word, count = word[match_len:], count + 1
    return count


@given(
    st.sets(word_strategy),
    st.sets(word_strategy),
    st.lists(st.text("abé", min_size=1, max_size=12), min_size=5),
)
def test_trie_counts_match_greedy_reference(
    initial_pieces, continuation_pieces, input_words
):
    pieces = initial_pieces | {f"##{piece}" for piece in continuation_pieces}
    trie = WordPieceTrie(pieces)
    for word in input_words:
        assert trie.count(word.encode()) == count_tokens_greedily(word, pieces)


def test_counts_very_long_word_without_truncation():
    assert (
        WordPieceTrie(["a", "##a", "##" + "a" * 50 + "b"]).count(b"a" * 300_000)
        == 300_000
    )


def test_counts_match_tokenizers_library(
    spark, tokenizers_folder, tiny_buffers, monkeypatch
):
    monkeypatch.setattr("firmatlas.llm.token_counts.REMEMBERED_WORDS", 100)
    pieces = read_word_pieces(tokenizers_folder / "piece_bpe_32k.model")
    model = WordPiece(
        {piece: n for n, piece in enumerate([*pieces, "[UNK]"])},
        max_input_chars_per_word=10_000,
    )
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choices("etaoinshré.  \n\U000e0041", k=rng.choice([5, 300, 20_000]))
        )
        for _ in range(20)
    ]
    docs = documents(
        spark,
        [(None, text) for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *texts]],
        2,
    )
    rows = as_dicts(count_tokens(with_conflicting_columns(docs, "n_tokens"), pieces))
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) + 20
    for row in rows:
        tokens = [
            token.value for word in words(row["text"]) for token in model.tokenize(word)
        ]
        expected = len(words(row["text"])), len(tokens), tokens.count("[UNK]")
        assert (row["n_words"], row["n_tokens"], row["n_unknown"]) == expected
    assert_conflicting_columns_preserved(rows)
    assert as_dicts(count_tokens(docs.limit(0), ["a"])) == []


def test_word_piece_counts_query_matches_greedy_reference_on_sample_data(
    spark, small_tables, tokenizers_folder
):
    pieces = set(read_word_pieces(tokenizers_folder / PIECES_FILE))

    def build_expected_row(doc: dict) -> dict:
        counts = [count_tokens_greedily(word, pieces) for word in words(doc["text"])]
        n_tokens = sum(count or 1 for count in counts)
        n_unknown = counts.count(0)
        return {
            "doc_id": doc["doc_id"],
            "n_words": len(counts),
            "n_tokens": n_tokens,
            "n_unknown": n_unknown,
        }

    assert_same_rows(
        word_piece_counts(spark, small_tables),
        list(map(build_expected_row, read_rows(small_tables, "documents"))),
    )
