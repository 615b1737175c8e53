"""Tests for vectorized tokenization and hashing against reference implementations."""

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    map_text_batches,
    slice_by_size,
)
from tallyhouse.llm.words import hash_spans, tokenize_texts
from tests.llm.brute_force import split_lowercase_words


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("aZÉ \t\n\r\x0b\x08\x0e ", max_size=12), min_size=1, max_size=6)
)
def test_tokenize_returns_lowercase_words_and_end_marker(texts):
    data, bounds, text_bounds = tokenize_texts(pa.array(["cut off", *texts])[1:])
    expected = [
        [*(f"{word} ".encode() for word in split_lowercase_words(text)), b"\n"]
        for text in texts
    ]
    assert (
        to_list_array(to_binary_array(data, bounds), text_bounds).to_pylist()
        == expected
    )


def test_hash_spans_matches_xxhash_for_all_lengths():
    data = np.random.default_rng(1).integers(0, 256, 100, dtype=np.uint8)
    starts, stops = np.triu_indices(len(data) + 1)
    expected = [
        xxhash.xxh64_intdigest(data[a:b].tobytes(), 42) for a, b in zip(starts, stops)
    ]
    assert hash_spans(data, starts, stops).tolist() == expected


def test_slice_by_size_splits_after_oversized_item():
    assert slice_by_size(np.array([4, 4, 4, 50, 1, 1]), 10) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert slice_by_size(np.array([], int), 10) == []


def test_map_text_batches_preserves_row_alignment_across_slices(spark):
    texts_df = spark.range(100).selectExpr("nullif(repeat('x', int(id)), 'x') AS text")
    result_df = texts_df.select(
        "text", map_text_batches("text", lambda: lambda texts: texts, "string", 1000)
    )
    assert all((text or "") == mapped_text for text, mapped_text in result_df.collect())
