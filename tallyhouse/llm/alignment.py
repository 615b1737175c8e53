"""Banded local alignment (Smith and Waterman, 1981) of one template at many candidate positions."""

from typing import NamedTuple

import numpy as np

MAX_TEMPLATE_WORDS = 30_000

# Each cell packs four fields into one integer, so taking the maximum score also keeps its metadata.
# From most to least significant: score, required words matched, total words matched, start offset.
_FIELD = 1 << 15
_MATCHED = _FIELD
_REQUIRED = _FIELD**2
_SCORE = _FIELD**3
_MATCH = 2 * _SCORE
_MISMATCH = _SCORE
_GAP = _SCORE


class Alignments(NamedTuple):
    """The best alignment for each candidate. `first` and `last` are indices into `words`."""

    score: np.ndarray
    n_required: np.ndarray
    n_matched: np.ndarray
    first: np.ndarray
    last: np.ndarray


def align_in_band(
    template: np.ndarray,
    phrase_ids: np.ndarray,
    words: np.ndarray,
    places: np.ndarray,
    limits: tuple[np.ndarray, np.ndarray],
    band: int,
) -> Alignments:
    """Align the template against the words around each candidate start position in `places`.

    A match scores 2; a substitution, deletion or insertion costs 1.

    Args:
        phrase_ids: the ID of each template word's required phrase, or 0 for none. Insertions are
            not allowed within a required phrase.
        limits: the start and stop offsets in `words` of each candidate's text.
        band: the maximum drift from the candidate position in either direction, in words.
    """
    diagonals = np.arange(2 * band + 1)
    rows = np.arange(len(places))
    origin = (places - band)[:, None]
    start = limits[0][:, None]
    stop = limits[1][:, None]
    cells = np.full((len(places), len(diagonals)), -_SCORE)
    best = np.zeros(len(places), np.int64)
    best_end = np.zeros(len(places), np.int64)
    no_insertion_after = np.append(
        (phrase_ids[:-1] > 0) & (phrase_ids[:-1] == phrase_ids[1:]), True
    )
    for step, word in enumerate(template):
        indices = origin + step + diagonals
        is_match = (
            (words.take(indices, mode="clip") == word)
            & (indices >= start)
            & (indices < stop)
        )
        match_score = _MATCH + _MATCHED + (_REQUIRED if phrase_ids[step] else 0)
        deletion_scores = cells[:, 1:] - _GAP
        cells = np.maximum(cells, step + diagonals) + np.where(
            is_match, match_score, -_MISMATCH
        )

        best_diag = cells.argmax(axis=1)
        improved = cells[rows, best_diag] > best
        best[improved], best_end[improved] = (
            cells[rows, best_diag][improved],
            step + best_diag[improved],
        )

        cells[:, :-1] = np.maximum(cells[:, :-1], deletion_scores)
        if not no_insertion_after[step]:
            cells = (
                np.maximum.accumulate(cells + _GAP * diagonals, axis=1)
                - _GAP * diagonals
            )
    return Alignments(
        score=best // _SCORE,
        n_required=best // _REQUIRED % _FIELD,
        n_matched=best // _MATCHED % _FIELD,
        first=origin[:, 0] + best % _FIELD,
        last=origin[:, 0] + best_end,
    )
