"""Test the vectorised text helpers against plain Python."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from statecourse.llm.batches import pack_binary, iter_slices, unpack_binary
from statecourse.llm.words import (
    unique_per_segment,
    normalize_text,
    hash_words,
    split_words,
)

TEXTS_STRATEGY = st.lists(
    st.text("ab \n\x00é\xa0", max_size=40), min_size=1, max_size=6
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    expected = [re.findall(r"[^\x20\x09-\x0d]+", text) for text in texts]
    sliced = pa.array(["skipped", *texts]).slice(1)
    words, offsets = split_words(sliced)
    assert [
        words[start:end].to_pylist() for start, end in pairwise(offsets)
    ] == expected
    hashes, _ = hash_words(sliced)
    assert (
        len(set(zip(words.to_pylist(), hashes, strict=True)))
        == len(set(hashes))
        == len(set(words.to_pylist()))
    )


@given(TEXTS_STRATEGY, st.integers(1, 60), st.integers(1, 4))
@settings(deadline=None)
def test_slices_respect_size_limits_without_splitting_texts(texts, max_bytes, max_rows):
    batches = list(iter_slices(pa.array(texts), max_bytes, max_rows))
    assert [
        data.decode()
        for batch in batches
        for data in pack_binary(*unpack_binary(batch)).to_pylist()
    ] == texts
    assert all(
        len(batch) == 1
        or (len(batch) <= max_rows and len(unpack_binary(batch)[0]) <= max_bytes)
        for batch in batches
    )


def test_unique_per_segment_does_not_deduplicate_across_segments():
    values, offsets = unique_per_segment(
        np.array([3, 1, 3, 3, 3]), np.array([0, 0, 3, 3, 5, 5])
    )
    assert (values.tolist(), offsets.tolist()) == ([1, 3, 3], [0, 0, 2, 2, 3, 3])


def test_normalize_text_keeps_letters_and_digits_of_any_script():
    assert normalize_text(pa.array(["«Été»—N°5, 日本!", ""])).to_pylist() == [
        " été  n 5  日本 ",
        "",
    ]
