"""Vectorized word tokenization and hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tallyhouse.llm.arrays import to_byte_buffer

SPACE, END = ord(" "), ord("\n")

# The seed of Spark's `xxhash64`, and the five primes of the XXH64 specification.
SEED = 42
_P1 = np.uint64(0x9E3779B185EBCA87)
_P2 = np.uint64(0xC2B2AE3D27D4EB4F)
_P3 = np.uint64(0x165667B19E3779F9)
_P4 = np.uint64(0x85EBCA77C2B2AE63)
_P5 = np.uint64(0x27D4EB2F165667C5)
_STRIPE_BYTES = 32


class Tokens(NamedTuple):
    """Tokens in a contiguous buffer. Each word ends with a space, and each text with an `END` token."""

    data: np.ndarray
    bounds: np.ndarray
    """The start offset of each token in `data`, followed by the end offset of the last one."""
    text_bounds: np.ndarray
    """The index of each text's first token, followed by the total token count."""


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == SPACE) | (data - np.uint8(9) < 5)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase A to Z, leaving all other bytes unchanged."""
    return data + (data - np.uint8(ord("A")) < 26) * np.uint8(32)


def tokenize_texts(texts: pa.Array) -> Tokens:
    """Split texts on ASCII whitespace and lowercase A to Z."""
    data, offsets = to_byte_buffer(texts)
    padded = np.insert(lower_ascii(data), np.repeat(offsets[1:], 2), SPACE)
    text_ends = offsets[1:] + 2 * np.arange(len(texts)) + 1
    space_mask = is_space(padded)
    np.putmask(padded, space_mask, SPACE)
    keep_mask = ~space_mask
    keep_mask[1:] |= ~space_mask[:-1]
    padded[text_ends], keep_mask[text_ends] = END, True
    data = padded[keep_mask]
    token_ends = np.flatnonzero((data == SPACE) | (data == END))
    end_token_indices = np.flatnonzero(data[token_ends] == END)
    return Tokens(
        data, np.append(0, token_ends + 1), np.append(0, end_token_indices + 1)
    )


def find_spans(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop offsets of runs of True in `mask`, split at `boundaries`."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[boundaries] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def hash_word(word: str) -> int:
    """Return the XXH64 of a single word, matching `hash_spans`."""
    return xxhash.xxh64_intdigest(word.encode(), SEED)


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return the XXH64 of each byte span, equal to Spark's `xxhash64` but unsigned.

    Most spans are under 32 bytes and take a vectorized path. The rest use the `xxhash` library.
    """
    padded = data.tobytes() + bytes(8)
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    lengths = np.minimum(stops - starts, _STRIPE_BYTES).astype(np.uint8)
    order = np.argsort(lengths, kind="stable")
    *short_buckets, long_indices = np.split(
        order, np.searchsorted(lengths[order], np.arange(1, _STRIPE_BYTES + 1))
    )
    hashes = np.empty(len(starts), np.uint64)
    for length, indices in enumerate(short_buckets):
        hashes[indices] = _hash_short(uint64_view, starts[indices], length)
    long_spans = zip(starts[long_indices].tolist(), stops[long_indices].tolist())
    hashes[long_indices] = [
        xxhash.xxh64_intdigest(padded[start:stop], SEED) for start, stop in long_spans
    ]
    return hashes


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Combine each window of `ngram_size` consecutive hashes into one order-sensitive hash."""
    count = max(0, len(hashes) - ngram_size + 1)
    combined = hashes[:count]
    for offset in range(1, ngram_size):
        combined = combined * _P1 + hashes[offset : offset + count]
    return combined


def _hash_short(uint64_view: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    state = np.full(len(starts), _P5 + np.uint64(SEED + length))
    for offset in range(0, length - 7, 8):
        state = _rotate_left(
            state ^ _rotate_left(uint64_view[starts + offset] * _P2, 31) * _P1, 27
        )
        state = state * _P1 + _P4
    tail = uint64_view[starts + length // 8 * 8]
    if length & 4:
        state = _rotate_left(state ^ (tail & 0xFFFFFFFF) * _P1, 23) * _P2 + _P3
        tail >>= 32
    for _ in range(length & 3):
        state = _rotate_left(state ^ (tail & 0xFF) * _P5, 11) * _P1
        tail >>= 8
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)
