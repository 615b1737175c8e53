"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

The first level stores the low-order bits of every value. A continuation bitmap flags the values
that have more bits, which are stored in the next level in the same order. A flag's rank, computed
in constant time from a small directory, is therefore the value's index in the next level. Small
values take few bits, and any value can be accessed without decoding the others.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets

_WORDS_PER_RANK_BLOCK = 8
_FLAGS_PER_RANK_BLOCK = 64 * _WORDS_PER_RANK_BLOCK
_BITS_PER_FLAG = 1 + 64 / _FLAGS_PER_RANK_BLOCK


class Level(NamedTuple):
    """One chunk of bits per value that reaches this level. The last level has no bitmap."""

    width: int
    chunks: np.ndarray
    """Bit-packed chunks, `width` bits per value in little-endian order, plus 8 padding bytes."""
    marks: np.ndarray
    """Continuation bitmap in 64-bit words: one flag per value, set if the value has more bits."""
    ranks: np.ndarray
    """Rank directory: the number of flags set before every eighth word."""

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        """Return this level's chunks at the given indices."""
        word_view = np.ndarray(len(self.chunks) - 7, "<i8", self.chunks, strides=1)
        bit_offsets = indices * self.width
        return word_view[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self.width) - 1

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the continuation flags set before each index."""
        block, bit_offset = np.divmod(indices, _FLAGS_PER_RANK_BLOCK)
        words = self.marks.reshape(-1, _WORDS_PER_RANK_BLOCK)[block]
        prefix_bits = np.clip(
            bit_offset[:, None] - 64 * np.arange(_WORDS_PER_RANK_BLOCK), 0, 64
        )
        prefix_masks = np.array([(1 << n) - 1 for n in range(65)], np.uint64)
        popcounts = np.bitwise_count(words & prefix_masks[prefix_bits]).sum(
            axis=1, dtype=np.int64
        )
        return self.ranks[block] + popcounts


def optimal_bit_widths(values: np.ndarray) -> list[int]:
    """Return the per-level bit widths that minimize the encoded size."""
    n_bits = max(1, int(values.max(initial=0)).bit_length())
    count_at_bit = [
        len(values),
        *(np.count_nonzero(values >= 1 << b) for b in range(1, n_bits)),
    ]
    best = {}
    for low in reversed(range(n_bits)):
        candidates = [(count_at_bit[low] * (n_bits - low), [n_bits - low])]
        for high, (size, widths) in best.items():
            level_size = count_at_bit[low] * (high - low + _BITS_PER_FLAG)
            candidates.append((level_size + size, [high - low, *widths]))
        best[low] = min(candidates)
    return best[0][1]


def encode(values: np.ndarray) -> list[Level]:
    """Encode unsigned 32-bit integers as a list of levels."""
    *lower_widths, top_width = optimal_bit_widths(values)
    levels = []
    for width in lower_widths:
        has_more = values >= 1 << width
        flags = np.zeros(
            (len(values) // _FLAGS_PER_RANK_BLOCK + 1) * _WORDS_PER_RANK_BLOCK, "<u8"
        )
        flags.view(np.uint8)[: (len(values) + 7) // 8] = np.packbits(
            has_more, bitorder="little"
        )
        ranks = lengths_to_offsets(np.bitwise_count(flags))[:-1:_WORDS_PER_RANK_BLOCK]
        levels.append(Level(width, _pack_bits(values, width), flags, ranks))
        values = values.compress(has_more) >> width
    return [
        *levels,
        Level(
            top_width,
            _pack_bits(values, top_width),
            np.empty(0, "<u8"),
            np.empty(0, np.int64),
        ),
    ]


def decode_at(levels: Sequence[Level], indices: np.ndarray) -> np.ndarray:
    """Decode the values at arbitrary indices, reading only a few bytes per level for each."""
    values = levels[0].chunks_at(indices)
    pending = np.arange(len(indices))
    shift = 0
    for level, next_level in zip(levels, levels[1:]):
        has_more = (
            level.marks.view(np.uint8)[indices >> 3] >> (indices & 7) & 1
        ).astype(bool)
        indices = level.rank(indices[has_more])
        pending = pending[has_more]
        shift += level.width
        values[pending] |= next_level.chunks_at(indices) << shift
    return values.astype("<u4")


def decode_range(levels: Sequence[Level], start: int, stop: int) -> np.ndarray:
    """Decode a range of values. It is contiguous in every level, so each needs one rank query."""
    level, *upper_levels = levels
    values = level.chunks_at(np.arange(start, stop)).astype("<u4")
    if upper_levels:
        flags = level.marks.view(np.uint8)[start // 8 : stop // 8 + 1]
        flags = np.unpackbits(flags, bitorder="little").view(bool)[start % 8 :][
            : stop - start
        ]
        pending = np.flatnonzero(flags)
        offset = level.rank(np.array([start])).item()
        values[pending] |= (
            decode_range(upper_levels, offset, offset + len(pending)) << level.width
        )
    return values


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack the low `width` bits of each value. Eight values fill exactly `width` bytes."""
    packed = np.zeros((len(values) + 7) // 8 * width + 8, np.uint8)
    for slot in range(8):
        first_byte, shift = divmod(slot * width, 8)
        chunks = (values[slot::8] & (1 << width) - 1).astype(np.uint64) << shift
        for byte in range((shift + width + 7) // 8):
            packed[first_byte + byte :: width][: len(chunks)] |= chunks.astype(np.uint8)
            chunks >>= 8
    return packed
