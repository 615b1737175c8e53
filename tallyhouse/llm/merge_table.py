"""Vectorized byte-pair encoding (BPE) by greedy matching, with a fallback to iterative merging.

A token sequence is the encoding of a word if and only if BPE reproduces each token, and each
adjacent pair, from their own base symbols. This can be checked without merging (Berglund and van
der Merwe, 2023). The encoder therefore proposes the longest matching tokens, validates all
adjacent pairs, and runs iterative merging only on words that contain an invalid pair.
"""

from collections.abc import Mapping, Sequence
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyhouse.llm.arrays import (
    to_list_array,
    offsets_to_segment_ids,
    find_run_offsets,
)

_NONE = -1
_NO_MERGE_RANK = np.iinfo(np.int32).max


class MergeTable:
    """A vocabulary's merge rules, indexed by rank, and a trie of the tokens they can produce.

    Words are passed as a flat array of base symbol ids, with offsets marking word boundaries.
    """

    def __init__(self, vocabulary: Mapping[str, int], merges: Sequence[Sequence[str]]):
        self._size = max(vocabulary.values()) + 1
        rules = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        self._left, self._right, self._merged = (
            np.array(rules, np.int64).reshape(-1, 3).T.copy()
        )
        self._pairs = pd.Index(self._left * self._size + self._right)
        ranks = np.arange(len(rules))
        self._built_at = np.full(self._size, _NONE)
        self._built_at[self._merged] = ranks
        parts_ready = (
            np.maximum(self._built_at[self._left], self._built_at[self._right]) < ranks
        )
        if not (parts_ready & (self._built_at[self._merged] == ranks)).all():
            raise ValueError(
                "Each token must come from one merge, after those of its parts"
            )
        self._build_trie(rules, self._stay_apart(self._left, self._right, ranks))

    def encode(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return the token ids of each word."""
        word_ids = offsets_to_segment_ids(offsets)
        token_at, segment_ids = self.propose(symbols, offsets)
        starts = np.flatnonzero(token_at != _NONE)
        pairs = np.flatnonzero(word_ids[starts[:-1]] == word_ids[starts[1:]])
        is_valid = self.compatible(token_at[starts[pairs]], token_at[starts[pairs + 1]])
        word_failed = np.zeros(len(offsets) - 1, bool)
        word_failed[word_ids[starts[pairs[~is_valid]]]] = True

        needs_merge = word_failed[word_ids]
        token_at[needs_merge] = self.merge(
            symbols[needs_merge], segment_ids[needs_merge]
        )
        starts = np.flatnonzero(token_at != _NONE)
        return to_list_array(
            token_at[starts].astype(np.int32), np.searchsorted(starts, offsets)
        )

    def propose(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize by greedy longest match, returning the token starting at each position, or -1.

        Also return segment ids, split at boundaries that no token spans. Segments can be merged
        independently, so even a very long word needs few iterations.
        """
        word_end = np.repeat(offsets[1:], np.diff(offsets))
        longest = symbols.copy()
        match_length = np.ones(len(symbols), np.int64)
        pos, node = np.arange(len(symbols)), symbols
        for length in count(2):
            in_bounds = pos + length <= word_end[pos]
            pos, node = pos[in_bounds], node[in_bounds]
            if not len(pos):
                break
            edge = self._edges.get_indexer(
                node * self._size + symbols[pos + length - 1]
            )
            pos = pos[edge != _NONE]
            edge = edge[edge != _NONE]
            node = self._size + edge
            token = self._token_after_edge[edge]
            matched = pos[token != _NONE]
            longest[matched], match_length[matched] = token[token != _NONE], length

        token_at = np.full(len(symbols), _NONE)
        pos = offsets[:-1][np.diff(offsets) > 0]
        while len(pos):
            token_at[pos] = longest[pos]
            next_pos = pos + match_length[pos]
            pos = next_pos[next_pos < word_end[pos]]
        indices = np.arange(len(symbols))
        is_segment_end = np.maximum.accumulate(indices + match_length) == indices + 1
        return token_at, np.cumsum(is_segment_end) - is_segment_end

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check, for each token pair, whether BPE on its symbols yields exactly that pair."""
        return self._stay_apart(left, right, np.full(len(left), _NO_MERGE_RANK))

    def merge(self, symbols: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Merge each word's lowest-rank pair until none remain. Token layout matches `propose`."""
        token_at, tokens, pos = (
            np.full(len(symbols), _NONE),
            symbols.copy(),
            np.arange(len(symbols)),
        )
        rank, stale = np.full(len(symbols), _NO_MERGE_RANK), np.ones(len(symbols), bool)
        while len(tokens):
            pairs = np.flatnonzero(
                (stale[:-1] | stale[1:]) & (word_ids[:-1] == word_ids[1:])
            )
            rank[pairs] = self._rank(tokens[pairs], tokens[pairs + 1])
            offsets = find_run_offsets(word_ids)
            min_rank = np.repeat(
                np.minimum.reduceat(rank, offsets[:-1]), np.diff(offsets)
            )
            active = min_rank != _NO_MERGE_RANK
            token_at[pos[~active]] = tokens[~active]

            selected = _drop_overlapping_pairs(
                np.flatnonzero(active & (rank == min_rank))
            )
            tokens[selected], rank[selected] = (
                self._merged[rank[selected]],
                _NO_MERGE_RANK,
            )
            stale[:], stale[selected], active[selected + 1] = False, True, False
            keep = np.flatnonzero(active)
            tokens, word_ids, pos, rank, stale = (
                a[keep] for a in (tokens, word_ids, pos, rank, stale)
            )
        return token_at

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rank = self._pairs.get_indexer(left * self._size + right)
        return np.where(rank == _NONE, _NO_MERGE_RANK, rank)

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check that no merge with a rank below `rank_limit` crosses each pair's boundary.

        Undo the merges that built the two tokens in reverse order. This visits every pair that was
        ever adjacent at the boundary, along with the rank of the merge that replaced it.
        """
        is_valid = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        while len(pairs):
            crosses_boundary = self._rank(left, right) < rank_limit
            is_valid[pairs[crosses_boundary]] = False
            latest = np.maximum(self._built_at[left], self._built_at[right])
            active = ~crosses_boundary & (latest != _NONE)
            pairs = pairs[active]
            left = left[active]
            right = right[active]
            latest = latest[active]
            # Merges of equal rank are applied left to right.
            undo_right = self._built_at[right] == latest
            rank_limit = latest + undo_right
            left = np.where(undo_right, left, self._right[latest])
            right = np.where(undo_right, self._left[latest], right)
        return is_valid

    def _build_trie(
        self, rules: list[tuple[int, int, int]], reachable: np.ndarray
    ) -> None:
        """Build the token trie. A symbol's node is its id, and edge e leads to node `size + e`."""
        symbols = {
            token: (token,)
            for token in np.flatnonzero(self._built_at == _NONE).tolist()
        }
        edges, token_after_edge = {}, {}
        for (left, right, merged), is_reachable in zip(rules, reachable):
            if is_reachable and left in symbols and right in symbols:
                node, *suffix = symbols[merged] = symbols[left] + symbols[right]
                for symbol in suffix:
                    node = self._size + edges.setdefault(
                        node * self._size + symbol, len(edges)
                    )
                token_after_edge[node - self._size] = merged
        self._edges = pd.Index(list(edges), dtype=np.int64)
        self._token_after_edge = np.full(len(edges), _NONE)
        self._token_after_edge[list(token_after_edge)] = list(token_after_edge.values())


def _drop_overlapping_pairs(pairs: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (e.g. `a a a`), leftmost first."""
    indices = np.arange(len(pairs))
    offsets = find_run_offsets(pairs - indices)
    return pairs[(indices - np.repeat(offsets[:-1], np.diff(offsets))) % 2 == 0]
