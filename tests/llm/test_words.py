"""Tests for text slicing, word tokenization and character n-grams."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tillbook.llm import words
from tillbook.llm.words import (
    character_ngrams,
    expand_ranges,
    split_words,
    iter_text_slices,
)


def test_split_words_returns_lowercase_alphanumeric_tokens():
    tokens = split_words(pa.array([" Été, 2x|l'eau\t", "", "?!", "ÉTÉ"]))
    assert tokens.vocabulary.take(tokens.ids).to_pylist() == [
        "été",
        "2x",
        "l",
        "eau",
        "été",
    ]
    assert tokens.rows.tolist() == [0, 0, 0, 0, 3]


def test_slices_cover_all_rows_once_and_treat_null_as_empty(monkeypatch):
    monkeypatch.setattr(words, "SLICE_BYTES", 8)
    texts = ["abc", None, "x" * 50, "abcdef", "", "abcdef"]
    slices = list(iter_text_slices(pa.array(texts)))
    assert len(slices) > 1
    assert [text for _, chunk in slices for text in chunk.to_pylist()] == [
        t or "" for t in texts
    ]
    assert all(len(texts[row_slice]) == len(chunk) for row_slice, chunk in slices)


@pytest.mark.parametrize("lengths", [(1, 2, 3), (3, 5, 7)])
@given(vocabulary=st.lists(st.text("abé語", max_size=7), unique=True))
def test_ngram_hashes_are_consistent_and_do_not_collide(lengths, vocabulary):
    expected = [
        (index, ngram)
        for n in lengths
        for index, word in enumerate(vocabulary)
        for start in range(len(word) + 3 - n)
        if (ngram := f" {word} "[start : start + n]).strip()
    ]
    word_indices, hashes = character_ngrams(pa.array(vocabulary, pa.string()), lengths)
    assert word_indices.tolist() == [index for index, _ in expected]
    ngrams = [ngram for _, ngram in expected]
    assert len(Counter(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


def test_ranges_are_expanded_in_order():
    assert expand_ranges(np.array([5, 0, 2]), np.array([2, 0, 3])).tolist() == [
        5,
        6,
        2,
        3,
        4,
    ]
