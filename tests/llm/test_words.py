"""Tests for word tokenization and shingling over a single buffer."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.llm.arrays import CHUNK_BYTES, split_into_chunks
from tallyline.llm.words import WHITE_SPACE, Words
from tests.llm.corpus import to_binary_array, ascii_lower, shingle_set

TEXTS = st.lists(
    st.text("aAbÄ😀\x00\N{NO-BREAK SPACE} \t\n\v", max_size=40), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_words_and_shingles_map_one_to_one_to_hashes(texts, shingle_size):
    words = Words(to_binary_array(texts), WHITE_SPACE)
    tokens = [
        word
        for text in texts
        for word in re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    ]
    hashes = words.hashes()
    assert len(hashes) == len(tokens)
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))

    row_indices, shingles = words.shingles(hashes, shingle_size)
    expected = [shingle_set(text, shingle_size) for text in texts]
    assert [
        len(set(shingles[row_indices == row])) for row in range(len(texts))
    ] == list(map(len, expected))
    assert len(set(shingles)) == len(frozenset().union(*expected))


def test_long_word_hashing_and_equality_depend_on_every_byte_and_block_order():
    tokens = ["a" * n + "b" + "a" * (40 - n) for n in range(41)] + [
        "12345678abcdefgh",
        "abcdefgh12345678",
    ]
    words = Words(to_binary_array(tokens), WHITE_SPACE)
    indices = np.arange(len(tokens))
    assert len(set(words.hashes())) == len(tokens)
    assert words.equal(indices, words, indices).all()
    assert not words.equal(indices[1:], words, indices[:-1]).any()


def test_chunks_cover_all_rows_and_respect_size_limits():
    texts = to_binary_array(
        ["x" * 100_000] * 20 + ["y" * 3 * CHUNK_BYTES] + [""] * 9000
    )
    chunks = [
        texts[chunk_slice].to_pylist() for chunk_slice in split_into_chunks(texts)
    ]
    assert sum(chunks, []) == texts.to_pylist()
    assert all(
        sum(map(len, chunk[1:])) <= CHUNK_BYTES and len(chunk) < 3000
        for chunk in chunks
    )
