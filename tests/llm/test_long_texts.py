"""Tests that chunking long texts limits memory usage without changing results."""

import random
import tracemalloc
from functools import partial
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seqgrid.llm import language, quality, tokens
from tests.llm.corpora import generate_text

RANDOM_PROBABILITIES = np.random.default_rng(0).dirichlet(
    np.ones(1 << language._BUCKET_BITS), 3
)
MODEL = language.LanguageModel(
    ["aa", "bb", "cc"], np.log(RANDOM_PROBABILITIES).astype(np.float32)
)
TEXT_PROCESSORS = {
    "words": partial(tokens.words_of, fold=tokens.fold_alphanumeric),
    "languages": partial(
        language._infer_languages, model=MODEL, penalty=3, iterations=8
    ),
    "quality features": quality._vectorize_texts,
}


@pytest.mark.parametrize("reader", TEXT_PROCESSORS)
@settings(deadline=None, max_examples=100)
@given(
    st.lists(st.text("abBß7.語 \n\xa0", max_size=60), min_size=1, max_size=4),
    st.integers(1, 12),
)
def test_results_are_independent_of_chunk_size(reader, texts, chunk_size):
    expected = TEXT_PROCESSORS[reader](texts)
    with patch.object(tokens, "_PIECE_CHARS", chunk_size):
        np.testing.assert_equal(TEXT_PROCESSORS[reader](texts), expected)


@pytest.mark.parametrize("reader", TEXT_PROCESSORS)
def test_peak_memory_per_character_is_bounded(reader):
    text = f"{generate_text(random.Random(0), 10_000)}\n" * 40
    tracemalloc.start()
    try:
        TEXT_PROCESSORS[reader]([text])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 30 * len(text)
