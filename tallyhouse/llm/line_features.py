"""Line-level features for the quality classifier. All features are vocabulary-independent."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    to_byte_buffer,
    offsets_to_segment_ids,
    find_run_offsets,
    segment_sums,
)
from tallyhouse.llm.words import hash_ngrams, hash_spans, is_space, find_spans

# Character classes whose ratios are used as features. Any other ASCII character is a symbol.
_CHAR_CLASSES = {
    "small": string.ascii_lowercase,
    "capital": string.ascii_uppercase,
    "digit": string.digits,
    "stop": ".,;:",
    "cry": "!?",
    "bracket": "'\"()-",
}
_SMALL, _CAPITAL, _, _STOP, _CRY, _, _SYMBOL, _UNCOUNTED = range(len(_CHAR_CLASSES) + 2)

FEATURE_NAMES = (
    *(f"{char_class}_share" for char_class in (*_CHAR_CLASSES, "symbol")),
    *("short_word_share", "stutter_share", "repeated_run_share", "bare_symbol_share"),
    *("log_words", "log_word_length", "starts_with_capital", "ends_with_stop"),
)
_NGRAM_WORDS = 4

# Smoothing term added to each line's word count, so that one repeated word in a short line
# doesn't produce a high repetition ratio.
_PLAIN_WORDS = 4


class LineFeatures(NamedTuple):
    """Per-line features for a batch of texts, excluding lines with no words."""

    features: np.ndarray
    lengths: np.ndarray
    """Number of code points in each line's words."""
    text_bounds: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Split texts on line feeds and compute the features in `FEATURE_NAMES` for each line."""
    data, text_offsets = to_byte_buffer(texts)
    byte_classes = _build_byte_class_table()[data]
    starts, ends = find_spans(~is_space(data), text_offsets)
    line_breaks = np.union1d(np.flatnonzero(data == ord("\n")), text_offsets)
    line_offsets = np.unique(np.searchsorted(starts, line_breaks))
    line_starts = starts[line_offsets[:-1]]
    n_words = np.diff(line_offsets)

    line_ids = offsets_to_segment_ids(np.append(line_starts, len(data)))
    bin_ids = line_ids * (_UNCOUNTED + 1) + byte_classes[len(data) - len(line_ids) :]
    counts = np.bincount(bin_ids, minlength=len(line_starts) * (_UNCOUNTED + 1))
    counts = counts.reshape(-1, _UNCOUNTED + 1)[:, :_UNCOUNTED]
    lengths = counts.sum(axis=1).clip(1)

    # Salt each hash with the text index so that words don't match across texts.
    text_ids = offsets_to_segment_ids(np.searchsorted(starts, text_offsets))
    hashes = hash_spans(data, starts, ends) + text_ids.astype(np.uint64)
    repeats_previous = np.ones(len(hashes), bool)
    repeats_previous[find_run_offsets(hashes)[:-1]] = False
    word_masks = (
        ends - starts <= 3,
        repeats_previous,
        _mark_repeated_ngram_starts(hashes),
        (ends - starts == 1) & (byte_classes[starts] == _SYMBOL),
    )
    features = np.column_stack(
        [
            np.sqrt(counts / lengths[:, None]),
            *(
                segment_sums(mask, line_offsets) / (n_words + _PLAIN_WORDS)
                for mask in word_masks
            ),
            np.log(n_words),
            np.log(lengths / n_words),
            byte_classes[line_starts] == _CAPITAL,
            np.isin(byte_classes[ends[line_offsets[1:] - 1] - 1], [_STOP, _CRY]),
        ]
    )
    return LineFeatures(features, lengths, np.searchsorted(line_starts, text_offsets))


def _build_byte_class_table() -> np.ndarray:
    """Build a lookup table from byte value to character class.

    A non-ASCII character counts once, at its leading byte, as a lowercase letter.
    """
    table = np.full(256, _SYMBOL, np.uint8)
    for class_id, characters in enumerate(_CHAR_CLASSES.values()):
        table[list(characters.encode())] = class_id
    table[0x80:0xC0], table[0xC0:] = _UNCOUNTED, _SMALL
    table[is_space(np.arange(256, dtype=np.uint8))] = _UNCOUNTED
    return table


def _mark_repeated_ngram_starts(hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the words that start a 4-gram occurring more than once in their text."""
    ngrams = hash_ngrams(hashes, _NGRAM_WORDS)
    _, inverse, counts = np.unique(ngrams, return_inverse=True, return_counts=True)
    return np.append(counts[inverse] > 1, np.zeros(len(hashes) - len(ngrams), bool))
