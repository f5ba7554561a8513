"""Test vectorized text operations against pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelftally.llm import ragged
from shelftally.llm.texts import Words, letter_mask, gram_hashes, lower_code_points
from tests.llm.corpora import tokenize_words

hypothesis_settings = settings(
    max_examples=100, deadline=None, database=None, derandomize=True
)
text_batch_strategy = st.lists(
    st.text(max_size=30) | st.text("aAé _\n0", max_size=40), min_size=2, max_size=8
)


@hypothesis_settings
@given(text_batch_strategy)
def test_word_tokenization_and_bigram_hashes(texts):
    words = Words.of(pa.array(texts)[1:])
    expected = [tokenize_words(text) for text in texts[1:]]
    assert (
        ragged.to_lists(
            words.spellings().cast(pa.large_string()), words.offsets
        ).to_pylist()
        == expected
    )
    bigrams = [
        tuple(doc_words[start : start + 2])
        for doc_words in expected
        for start in range(len(doc_words) - 1)
    ]
    hashes, _ = gram_hashes(words.hashes(), words.offsets, 2)
    assert (
        len(set(zip(bigrams, hashes, strict=True)))
        == len(set(bigrams))
        == len(set(hashes))
    )


def test_long_word_hashes_are_untruncated_and_order_sensitive():
    text = " ".join(
        [
            "x" * 999 + "a",
            "x" * 999 + "b",
            "x" * 8 + "a" * 8 + "b" * 8,
            "x" * 8 + "b" * 8 + "a" * 8,
        ]
    )
    assert len(set(Words.of(pa.array([text])).hashes())) == 4


@hypothesis_settings
@given(text_batch_strategy)
def test_letter_mask_matches_isalpha(texts):
    code_points, offsets = lower_code_points(pa.array(texts), " ")
    assert np.diff(offsets).tolist() == [len(text) + 2 for text in texts]
    assert letter_mask(code_points).tolist() == [
        chr(code_point).isalpha() for code_point in code_points
    ]


def test_batch_slices_respect_limit_except_for_oversized_items():
    batches = ragged.batch_slices(np.array([2, 3, 9, 0, 1, 4, 1]), 5)
    assert [(batch.start, batch.stop) for batch in batches] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]
