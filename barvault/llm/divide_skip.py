"""T-occurrence search over the posting lists of one block of sets.

The algorithms, MergeSkip and DivideSkip, are from Li, Lu and Lu, "Efficient Merging and Filtering
Algorithms for Approximate String Searches" (2008).
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush

import numpy as np

# Cost of a binary search relative to a heap operation, taken from the paper.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each token to a sorted posting list of set IDs. A set's ID is its input position."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self._n_sets = len(sets)
        set_ids = np.repeat(np.arange(len(sets)), [len(tokens) for tokens in sets])
        self._tokens, token_ids = np.unique(np.concatenate(sets), return_inverse=True)
        # Store the posting lists contiguously so that one call can probe many of them.
        self._postings = np.sort(token_ids * len(sets) + set_ids)
        self._bounds = np.searchsorted(
            self._postings, np.arange(len(self._tokens) + 1) * len(sets)
        )
        self._owners = (self._postings % len(sets)).tolist()

    def search(
        self, query: np.ndarray, set_ids: np.ndarray, min_overlap: np.ndarray
    ) -> np.ndarray:
        """Filter the sorted `set_ids` to sets sharing at least `min_overlap[id]` `query` tokens.

        A set that occurs in T lists still occurs in at least T - L once the L longest are excluded.
        Only the short lists are merged, and the long ones are probed for the remaining candidates.
        """
        positions = np.searchsorted(self._tokens, query)
        token_ids = positions[self._tokens.take(positions, mode="clip") == query]
        threshold = int(min_overlap[set_ids].min())
        if len(token_ids) < threshold:
            return set_ids[:0]
        lengths = self._bounds[token_ids + 1] - self._bounds[token_ids]
        n_long = min(
            int(threshold / (_PROBE_COST * math.log2(lengths.max()) + 1)), threshold - 1
        )
        short, long = np.split(
            token_ids[np.argsort(lengths)], [len(token_ids) - n_long]
        )
        merged = list(self._merge_skip(short, threshold - n_long, set_ids.tolist()))
        candidates, counts = np.array(merged, dtype=np.int64).reshape(-1, 2).T
        probes = np.sort(long)[:, None] * self._n_sets + candidates
        hits = (
            self._postings.take(np.searchsorted(self._postings, probes), mode="clip")
            == probes
        )
        return candidates[counts + hits.sum(axis=0) >= min_overlap[candidates]]

    def _merge_skip(
        self, token_ids: np.ndarray, threshold: int, set_ids: list[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield (set ID, count) for each of `set_ids` in at least `threshold` posting lists."""
        postings, heap, cursor = self._owners, [], 0
        starts = self._bounds[token_ids].tolist()
        ends = self._bounds[token_ids + 1].tolist()
        popped = [(None, start, end) for start, end in zip(starts, ends, strict=True)]
        while cursor < len(set_ids):
            target = set_ids[cursor]
            while heap and heap[0][0] < target:
                popped.append(heappop(heap))
            for _, pos, end in popped:
                pos = bisect_left(postings, target, pos, end)
                if pos < end:
                    heappush(heap, (postings[pos], pos, end))
            if len(heap) < threshold:
                return
            popped = []
            while heap and heap[0][0] == target:
                popped.append(heappop(heap))
            if len(popped) >= threshold:
                yield target, len(popped)
                cursor += 1
            else:
                # Skip to the threshold-th smallest list head: no lower ID can be in enough lists.
                popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
                cursor = bisect_left(set_ids, heap[0][0], cursor)
