"""Group benchmark items that share a passage, such as questions about the same reading text.

An item's alignment score is bounded by the best alignment with the shared passage, the *core*, plus
the gains from word pairs that include an item-specific word. The first term is the same for the
whole family, and the second is looked up in an index of those pairs. A text that quotes the core is
therefore aligned with it once, and only members that could still score high enough are checked.

The grouping affects only the cost of a search, not its results.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from barvault.llm.alignment import MATCH_SCORE, find_best_alignment
from barvault.llm.batches import concat_ranges, run_starts
from barvault.llm.seeds import SMALL_GROUP_MAX_ITEMS, GAINS, pair_hashes
from barvault.llm.tokens import mix64

_PHRASE_WORDS = 4


class ItemFamily:
    """A group of `members`, delimited in `words` by `bounds`, sharing a phrase at their `anchors`.

    `core` is the longest common passage around the anchors, and `n_own` counts each member's words
    outside it. `pairs` holds the sorted hashes of word pairs that include such a word, with their
    score gains in `gains` and their indices into `members` in `owners`.
    """

    def __init__(
        self,
        words: np.ndarray,
        bounds: np.ndarray,
        members: np.ndarray,
        anchors: np.ndarray,
    ):
        starts = bounds[members]
        ends = bounds[members + 1]
        core_starts = anchors - _common_run_length(
            words, anchors - 1, -1, (anchors - starts).min()
        )
        core_ends = anchors + _common_run_length(
            words, anchors, 1, (ends - anchors).min()
        )
        n_before = core_starts - starts
        n_after = ends - core_ends
        self.members = members
        self.n_own = n_before + n_after
        self.core = words[core_starts[0] : core_ends[0]]

        counts = np.concatenate([n_before, n_after])
        pairs = []
        for distance in (1, 2):
            pos = concat_ranges(np.concatenate([starts, core_ends - distance]), counts)
            pairs.append(
                pair_hashes(words[np.column_stack([pos, pos + distance]).ravel()], 1)[
                    ::2
                ]
            )
        member_indices = np.repeat(np.tile(np.arange(len(members)), 2), counts)
        order = np.argsort(pairs := np.concatenate(pairs))
        self.pairs = pairs[order]
        self.owners = np.tile(member_indices, 2)[order]
        self.gains = np.repeat([GAINS[1], GAINS[2]], len(member_indices))[order]

    def score_bounds(self, passage: np.ndarray) -> np.ndarray:
        """Return an upper bound on each member's alignment score against `passage`."""
        pairs, gains = distinct_pairs(passage, np.arange(len(passage)))
        starts = np.searchsorted(self.pairs, pairs)
        counts = np.searchsorted(self.pairs, pairs, side="right") - starts
        hits = concat_ranges(starts, counts)
        gains = np.minimum(self.gains[hits], np.repeat(gains, counts))
        member_gains = np.bincount(self.owners[hits], gains, len(self.members))
        return (
            max(find_best_alignment(self.core, passage)[0], MATCH_SCORE) + member_gains
        )


def find_families(words: np.ndarray, bounds: np.ndarray) -> Iterator[ItemFamily]:
    """Yield disjoint families larger than `SMALL_GROUP_MAX_ITEMS` from concatenated item `words`.

    All phrases in a shared passage have the same frequency, so each item is keyed by the minimum
    hash among its shared phrases with the modal frequency.
    """
    n_phrases = np.maximum(np.diff(bounds) - _PHRASE_WORDS + 1, 0)
    pos, item = concat_ranges(bounds[:-1], n_phrases), np.repeat(
        np.arange(len(n_phrases)), n_phrases
    )
    phrase = pair_hashes(mix64(pair_hashes(words, 1)), 2)[pos]
    frequency = _occurrence_counts(phrase)
    pos, item, phrase, frequency = (
        x[frequency > SMALL_GROUP_MAX_ITEMS] for x in (pos, item, phrase, frequency)
    )
    order = np.lexsort(
        [phrase, -_occurrence_counts(item * len(words) + frequency), item]
    )
    selected = order[run_starts(item[order])]
    selected = selected[np.argsort(phrase[selected], kind="stable")]
    for start, stop in pairwise([*run_starts(phrase[selected]), len(selected)]):
        if stop - start > SMALL_GROUP_MAX_ITEMS:
            yield ItemFamily(
                words, bounds, item[selected[start:stop]], pos[selected[start:stop]]
            )


def distinct_pairs(
    words: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of the word pairs at `starts` and their maximum gains."""
    bigrams, skipgrams = (
        pair_hashes(words, dist)[starts[starts + dist < len(words)]] for dist in (1, 2)
    )
    pairs, first_indices = np.unique(
        np.concatenate([bigrams, skipgrams]), return_index=True
    )
    return pairs, np.where(first_indices < len(bigrams), GAINS[1], GAINS[2])


def _occurrence_counts(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]


def _common_run_length(
    words: np.ndarray, starts: np.ndarray, step: int, limit: int
) -> int:
    """Count the consecutive steps, up to `limit`, for which the words from all `starts` match."""
    for n_steps in range(limit):
        current_words = words[starts + n_steps * step]
        if (current_words != current_words[0]).any():
            return n_steps
    return limit
