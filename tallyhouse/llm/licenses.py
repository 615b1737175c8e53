"""Fuzzy matching of license texts and notices in documents.

Each template's three-word shingles are hashed and winnowed (Schleimer, Wilkerson and Aiken, 2003),
and the fingerprints are stored in an inverted index. Every document shingle is looked up in the
index. Where enough hits agree on a template's start position, the template and document are aligned
word by word. The index size depends only on the templates, and it is shipped with each task, so
documents are never shuffled.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.alignment import MAX_TEMPLATE_WORDS, align_in_band
from tallyhouse.llm.arrays import (
    to_byte_buffer,
    to_list_array,
    map_text_batches,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    slice_by_size,
)
from tallyhouse.llm.license_templates import Template, common_templates
from tallyhouse.llm.words import (
    hash_ngrams,
    hash_spans,
    hash_word,
    lower_ascii,
    find_spans,
)

SHINGLE_WORDS = 3
WINDOW = 4
MAX_BAND = 256
MAX_INDEX_WORDS = 5_000_000

# Fraction of a template's fingerprints that must agree on a position, per unit of `min_coverage`.
_SUPPORT_PER_COVERAGE = 0.25
_PLACES_PER_BAND = 8
_CELLS_PER_BATCH = 1 << 18
_WORD_NORMALIZATIONS = {"licence": "license", "licenced": "licensed", "https": "http"}
_MATCH_SCHEMA = (
    "struct<license: string, coverage: double, span_start: bigint, span_end: bigint>"
)


def license_matches(
    text: Column | str,
    templates: Sequence[Template] | None = None,
    min_coverage: float = 0.8,
) -> Column:
    """Return an array of the license matches in each full text, ordered by position.

    Each match has `license`, `coverage` (the fraction of template words matched), and `span_start`
    and `span_end` (0-based code point offsets, end exclusive). When matches mostly overlap, the one
    with the highest score * coverage is kept, with ties broken by template order. Null or empty
    text has no matches. Words are runs of ASCII letters and digits.
    """
    index = TemplateIndex(
        common_templates() if templates is None else templates, min_coverage
    )
    return map_text_batches(text, lambda: index.scan, f"array<{_MATCH_SCHEMA}>")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Explode `license_matches` into one row per match, with its `doc_id`.

    A document with no matches gets one row with null match fields. Duplicate rows and rows with
    null ids are scanned normally. Other columns are ignored.
    """
    matches = docs.select(
        "doc_id", license_matches("text", templates, min_coverage).alias("found")
    )
    return matches.select("doc_id", F.inline_outer("found"))


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct indices of each sliding window's minimum hash, taking the rightmost on ties."""
    windows = sliding_window_view(hashes, window)
    return np.unique(
        np.arange(len(windows)) + window - 1 - windows[:, ::-1].argmin(axis=1)
    )


class _Words(NamedTuple):
    hashes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    text_bounds: np.ndarray


class _Pattern(NamedTuple):
    hashes: np.ndarray
    phrase: np.ndarray
    fingerprints: np.ndarray
    offsets: np.ndarray
    band: int


class TemplateIndex:
    """Tokenized templates with an inverted index from fingerprints to templates."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        self._licenses = pa.array(
            [template.license for template in templates], pa.string()
        )
        self._patterns = list(_compile_patterns(templates))
        self._min_coverage = min_coverage
        if (
            not 0
            < sum(len(pattern.hashes) for pattern in self._patterns)
            <= MAX_INDEX_WORDS
        ):
            raise ValueError(
                f"The templates must have between 1 and {MAX_INDEX_WORDS} words"
            )
        fingerprints = [pattern.fingerprints for pattern in self._patterns]
        keys, self._key_of_posting = np.unique(
            np.concatenate(fingerprints), return_inverse=True
        )
        self._keys = pd.Index(keys)
        self._template_of_posting = np.arange(len(templates)).repeat(
            [*map(len, fingerprints)]
        )
        support_ratio = _SUPPORT_PER_COVERAGE * min_coverage
        self._support = np.ceil(
            support_ratio * np.bincount(self._template_of_posting)
        ).clip(1)

    def scan(self, texts: pa.Array) -> pa.ListArray:
        """Return the license matches in each text."""
        words = _extract_words(texts)
        alignments = [np.empty((5, 0), np.int64)]
        for template_idx, positions, text_idx in self._candidates(words):
            alignments.append(self._align(template_idx, words, positions, text_idx))
        template_idx, score, n_matched, first_word, last_word = np.hstack(alignments)
        coverage = (
            n_matched / np.array([len(p.hashes) for p in self._patterns])[template_idx]
        )
        selected = _suppress_overlaps(
            np.lexsort((first_word, template_idx, -score * coverage)),
            first_word,
            last_word,
        )

        data, offsets = to_byte_buffer(texts)
        continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
        text_idx = (
            np.searchsorted(words.text_bounds, first_word[selected], side="right") - 1
        )
        text_start, start, end = (
            byte_offset - np.searchsorted(continuation_bytes, byte_offset)
            for byte_offset in (
                offsets[text_idx],
                words.starts[first_word[selected]],
                words.stops[last_word[selected]],
            )
        )
        matches = pa.StructArray.from_arrays(
            [
                self._licenses.take(template_idx[selected]),
                coverage[selected],
                start - text_start,
                end - text_start,
            ],
            ["license", "coverage", "span_start", "span_end"],
        )
        return to_list_array(
            matches, np.searchsorted(text_idx, np.arange(len(texts) + 1))
        )

    def _candidates(
        self, words: _Words
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (template index, start positions, text indices) where enough fingerprint hits agree."""
        key_idx = self._keys.get_indexer(hash_ngrams(words.hashes, SHINGLE_WORDS))
        hits = np.flatnonzero(key_idx >= 0)
        hits = hits[np.argsort(key_idx[hits], kind="stable")]
        hit_offsets = np.searchsorted(key_idx[hits], np.arange(len(self._keys) + 1))
        n_hits = np.diff(hit_offsets)
        n_matched_fingerprints = np.bincount(
            self._template_of_posting, n_hits[self._key_of_posting] > 0
        )

        for template_idx in np.flatnonzero(n_matched_fingerprints >= self._support):
            pattern = self._patterns[template_idx]
            keys = self._keys.get_indexer(pattern.fingerprints)
            template_hits = hits[concat_ranges(hit_offsets[keys], n_hits[keys])]
            text_idx = (
                np.searchsorted(words.text_bounds, template_hits, side="right") - 1
            )
            positions = (
                template_hits
                - pattern.offsets.repeat(n_hits[keys])
                + MAX_TEMPLATE_WORDS
            )
            votes = np.sort(text_idx << 32 | positions)
            candidates = np.unique(votes)
            low, high = np.searchsorted(
                votes, [candidates - pattern.band, candidates + pattern.band + 1]
            )
            candidates = candidates[high - low >= self._support[template_idx]]
            # Deduplicate nearby starts: each inserted or deleted word shifts them by one, which a wide band covers.
            candidates = candidates[
                find_run_offsets(
                    candidates // max(1, pattern.band // _PLACES_PER_BAND)
                )[:-1]
            ]
            for batch in slice_by_size(
                np.full(len(candidates), pattern.band), _CELLS_PER_BATCH
            ):
                yield template_idx, (
                    candidates[batch] & 0xFFFFFFFF
                ) - MAX_TEMPLATE_WORDS, candidates[batch] >> 32

    def _align(
        self,
        template_idx: int,
        words: _Words,
        positions: np.ndarray,
        text_idx: np.ndarray,
    ) -> np.ndarray:
        hashes, phrase_ids, _, _, band = self._patterns[template_idx]
        text_bounds = words.text_bounds[text_idx], words.text_bounds[text_idx + 1]
        alignment = align_in_band(
            hashes, phrase_ids, words.hashes, positions, text_bounds, band
        )
        meets_coverage = alignment.n_matched / len(hashes) >= self._min_coverage
        is_match = meets_coverage & (
            alignment.n_required == np.count_nonzero(phrase_ids)
        )
        template_indices = np.full(len(positions), template_idx)
        columns = [
            template_indices,
            alignment.score,
            alignment.n_matched,
            alignment.first,
            alignment.last,
        ]
        return np.array(columns)[:, is_match]


def _compile_patterns(templates: Sequence[Template]) -> Iterator[_Pattern]:
    parts_by_template = [re.split("[{}]", template.text) for template in templates]
    words = _extract_words(
        pa.array([part for parts in parts_by_template for part in parts], pa.string())
    )
    first_part = 0
    for template, parts in zip(templates, parts_by_template):
        part_offsets = words.text_bounds[first_part : first_part + len(parts) + 1]
        hashes = words.hashes[part_offsets[0] : part_offsets[-1]]
        part_ids = offsets_to_segment_ids(part_offsets)
        first_part += len(parts)
        if not SHINGLE_WORDS <= len(hashes) <= MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"{template.license} needs {SHINGLE_WORDS} to {MAX_TEMPLATE_WORDS} words"
            )
        shingles = hash_ngrams(hashes, SHINGLE_WORDS)
        # Use smaller windows for short notices, or one changed word could invalidate every fingerprint.
        offsets = winnow(shingles, min(WINDOW, 1 + len(shingles) // 8))
        band = min(MAX_BAND, 2 + len(hashes) // 4)
        yield _Pattern(
            hashes, part_ids % 2 * part_ids, shingles[offsets], offsets, band
        )


def _extract_words(texts: pa.Array) -> _Words:
    data, offsets = to_byte_buffer(texts)
    data = lower_ascii(data)
    is_alnum = (data - np.uint8(ord("a")) < 26) | (data - np.uint8(ord("0")) < 10)
    starts, stops = find_spans(is_alnum, offsets)
    hashes = hash_spans(data, starts, stops)
    for variant, canonical in _WORD_NORMALIZATIONS.items():
        hashes[hashes == hash_word(variant)] = hash_word(canonical)
    return _Words(hashes, starts, stops, np.searchsorted(starts, offsets))


def _suppress_overlaps(
    ranked_matches: np.ndarray, first_word: np.ndarray, last_word: np.ndarray
) -> np.ndarray:
    """Keep, in the order of the text, the matches of which better ones take less than half."""
    covered = np.zeros(last_word.max(initial=0) + 1, bool)
    selected = []
    for match in ranked_matches.tolist():
        span = covered[first_word[match] : last_word[match] + 1]
        if 2 * np.count_nonzero(span) < len(span):
            span[:] = True
            selected.append(match)
    return np.array(sorted(selected, key=first_word.__getitem__), np.int64)
