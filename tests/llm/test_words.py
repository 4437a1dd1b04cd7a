import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from firmatlas.llm.arrays import pack_binary_array, unpack_binary_array, merge_spans
from firmatlas.llm.words import as_bytes, tokenize
from tests.llm.corpus import words

texts = st.lists(st.none() | st.text("ab \n\0é", max_size=60), max_size=8)


@given(texts)
def test_tokenize_matches_regex_and_hashes_match_only_for_equal_words(input_texts):
    tokens = tokenize(as_bytes(pa.array(input_texts, pa.string())))
    expected = [word.encode() for text in input_texts for word in words(text)]
    assert tokens.spelled().to_pylist() == expected
    assert tokens.counts.tolist() == [len(words(text)) for text in input_texts]
    hashes = tokens.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_long_words_differing_in_byte_position_or_block_order_do_not_collide():
    long_words = [b"a" * pos + b"b" + b"a" * (99 - pos) for pos in range(100)]
    assert len(set(tokenize(long_words).hashes())) == 100


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 5))))
def test_merge_spans_preserves_coverage_and_leaves_no_adjacent_spans(spans):
    starts, sizes = np.array(spans, np.int64).reshape(-1, 2).T
    merged = merge_spans(starts, starts + sizes)
    covered = sorted(
        {position for start, size in spans for position in range(start, start + size)}
    )
    assert [position for span in zip(*merged) for position in range(*span)] == covered
    assert (merged[0][1:] > merged[1][:-1]).all()


def test_binary_array_round_trips_after_slicing():
    packed = pack_binary_array(np.arange(6, dtype="<u4"), np.array([0, 2, 2, 6]))
    values, offsets = unpack_binary_array(packed[1:], "<u4")
    assert (values.tolist(), offsets.tolist()) == ([2, 3, 4, 5], [0, 0, 4])


def test_length_difference_does_not_cancel_byte_difference_in_hash():
    # These words are crafted so that their bytes differ by exactly what one extra byte of length adds to the hash.
    tokens = tokenize([b"\x13U\x0ef{Yt", b"Zo)I\x0e\x12\x1cA"])
    assert len({*tokens.hashes(), *tokens.hashes(seed=1)}) == 4
