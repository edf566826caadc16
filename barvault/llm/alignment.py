"""Local alignment of two word sequences (Smith and Waterman, 1981)."""

import numpy as np

MATCH_SCORE = 2
MISMATCH_SCORE = -1
GAP_SCORE = -1

# Each matrix cell is packed as `score * _UNIT + start`, where `start` is the alignment's start
# position in the passage.
_UNIT = 1 << 32


def max_alignment_length(item_length: np.ndarray, min_score: np.ndarray) -> np.ndarray:
    """Return the longest passage span, in words, of an alignment scoring at least `min_score`."""
    return item_length + (MATCH_SCORE * item_length - min_score) // -GAP_SCORE


def find_best_alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return `(score, start, end)` for the best local alignment of `item` in `passage`.

    Positions refer to `passage`. Ties are broken by earliest end, then by shortest length. Only one
    matrix row is kept in memory. Gaps along a row are computed as a running maximum, so each row
    takes only a few vectorized operations.
    """
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = initial_row * (GAP_SCORE * _UNIT)
    row, best = initial_row, (0, 0, 0)
    for word in item:
        diagonal = row[:-1] + np.where(
            passage == word, MATCH_SCORE * _UNIT, MISMATCH_SCORE * _UNIT
        )
        row = np.maximum(row + GAP_SCORE * _UNIT, initial_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        end = int((row // _UNIT).argmax())
        score, start = divmod(int(row[end]), _UNIT)
        best = max(best, (score, start, end), key=preference)
    return best


def preference(alignment: tuple[int, int, int]) -> tuple[int, int, int]:
    """Return the sort key that `find_best_alignment` uses to rank alignments."""
    score, start, end = alignment
    return score, -end, start
