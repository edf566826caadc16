"""Inverted seed index that finds candidate passages to align with benchmark items.

Candidates are pruned by three upper bounds on the score, each tighter and costlier than the last:

1. The gains of a text's shared seeds are summed once, regardless of which items contain them. These
   seeds are joined only to items whose seed threshold (`need`) the sum meets, so a quoted template
   costs O(texts + items).
2. An item's seeds must meet its threshold within a window of its maximum alignment length.
3. All of the item's word pairs, seeds or not, must reach the required score within that passage.

Items that share a long passage form a family (see `item_families`). A copy of a member either
scores highly against the family's core, which is filtered once for all members, or contains many
seeds specific to that member.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from barvault.llm.alignment import MATCH_SCORE, max_alignment_length
from barvault.llm.batches import flat, list_lengths, offsets, concat_ranges, run_starts
from barvault.llm.item_families import ItemFamily, distinct_pairs, find_families
from barvault.llm.seeds import SMALL_GROUP_MAX_ITEMS, FILTER_SLOTS, GAINS, pair_hashes
from barvault.llm.tokens import TokenizedTexts, mix64

_HITS_AT_ONCE = 1 << 20
_PASSAGE_SLOTS = 1 << 20
# Round passage bounds outward to multiples of this many words so items can share a passage lookup.
_PASSAGE_GRID = 64
# Radix for packing two integers below this value into one composite sort key.
_KEY = 1 << 31
_NEAR, _FAR = GAINS[1], GAINS[2]
# With a lower threshold, nearly every text would match a family's core.
_MIN_CORE_SCORE = 3 * MATCH_SCORE

# Parallel arrays holding the seed, item and gain of each posting.
_Postings = tuple[np.ndarray, np.ndarray, np.ndarray]


class SeedIndex:
    """Inverted index over one block of `select_item_seeds` output.

    Each seed maps to a posting list of items, sorted by ascending seed threshold. Family cores are
    indexed as synthetic items, numbered after the real ones.
    """

    def __init__(self, items: pa.Table):
        self.ids = items["item_id"].combine_chunks()
        self.required, self._need = (
            items[name].to_numpy().copy() for name in ("required", "need")
        )
        self.lengths = list_lengths(items["words"]).astype(np.int64)
        self._words, self._bounds = flat(items["words"]).view(np.uint64), offsets(
            self.lengths
        )
        self._stretch = max_alignment_length(self.lengths, self.required)
        self._distances = [
            distance for distance in GAINS if distance or (self.lengths == 1).any()
        ]
        families = find_families(self._words, self._bounds)
        self._families = [family for family in families if self._is_worthwhile(family)]

        seeds = np.concatenate([flat(items["near"]), flat(items["far"])])
        counts = np.concatenate(
            [list_lengths(items["near"]), list_lengths(items["far"])]
        )
        is_far, item_idx = np.divmod(
            np.repeat(np.arange(len(counts)), counts), max(len(items), 1)
        )
        postings = seeds, item_idx, np.where(is_far, _FAR, _NEAR)
        seeds, item_idx, gains = (
            self._split_families(postings) if self._families else postings
        )
        order = np.lexsort([self._need[item_idx], seeds])
        seed_starts = run_starts(seeds[order])
        self._seeds = seeds[order[seed_starts]]
        self._first_posting = seed_starts
        self._n_postings = np.diff(seed_starts, append=len(order))
        self._owners = item_idx[order].astype(np.int32)
        self._gains = gains[order].astype(np.int8)
        is_core_seed = np.maximum.reduceat(self._owners, seed_starts) >= len(self.ids)
        self._is_shared = (self._n_postings > SMALL_GROUP_MAX_ITEMS) | is_core_seed
        self._best_gain = np.maximum.reduceat(self._gains, seed_starts)
        self._widest = np.maximum.reduceat(self._stretch[self._owners], seed_starts)

    def words_of(self, item: int) -> np.ndarray:
        """Return an item's word hashes."""
        return self._words[self._bounds[item] : self._bounds[item + 1]]

    def passages(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text, item, start, end) word ranges that fully cover every copy of an item."""
        positions, seed, gain = self._hits(words)
        shared_gain = self._shared_gain(words, positions, seed, gain)
        for hits in self._item_hits(
            positions, seed, gain, shared_gain[words.text_of(positions)]
        ):
            candidates = self._stretches(words, *hits, shared_gain)
            for text, item, start, end in self._promising(words, *candidates):
                for resolved_item in self._items_behind(item, words.hashes[start:end]):
                    yield text, resolved_item, start, end

    def _core_score(self, family: ItemFamily) -> int:
        """Return the minimum core score at which a copy of a member is detected via the core.

        This is the greater of the core score that every copy is guaranteed to reach and the score
        that leaves members with half of their seed threshold.
        """
        guaranteed_score = (
            self.required[family.members] - MATCH_SCORE * family.n_own
        ).min()
        return max(
            guaranteed_score, MATCH_SCORE + 1 + self._need[family.members].min() // 2
        )

    def _is_worthwhile(self, family: ItemFamily) -> bool:
        """Return whether the family's core is long and selective enough to index.

        A core too short to count as a copy is a template, which has no seeds anyway.
        """
        is_long_enough = (
            MATCH_SCORE * len(family.core) >= self.required[family.members].min()
        )
        return is_long_enough and self._core_score(family) >= _MIN_CORE_SCORE

    def _split_families(self, postings: _Postings) -> _Postings:
        """Add cores as items, keeping member postings only for copies that a core could miss."""
        seeds, item_idx, _ = postings
        keys = np.sort(seeds ^ mix64(item_idx).view(np.int64))
        scores = np.array([self._core_score(family) for family in self._families])
        is_standalone = ~np.isin(
            item_idx, np.concatenate([fam.members for fam in self._families])
        )
        parts = [
            tuple(column[is_standalone] for column in postings),
            *self._add_cores(scores),
        ]
        for family, score in zip(self._families, scores, strict=True):
            core_may_miss = (
                score + MATCH_SCORE * family.n_own > self.required[family.members]
            )
            self._need[family.members[core_may_miss]] -= score - 1 - MATCH_SCORE
            members = family.members[family.owners]
            member_keys = family.pairs ^ mix64(members).view(np.int64)
            is_seed = (
                keys.take(np.searchsorted(keys, member_keys), mode="clip")
                == member_keys
            )
            keep_mask = is_seed & core_may_miss[family.owners]
            parts.append(
                (family.pairs[keep_mask], members[keep_mask], family.gains[keep_mask])
            )
        return tuple(np.concatenate(column) for column in zip(*parts, strict=True))

    def _add_cores(self, scores: np.ndarray) -> list[_Postings]:
        """Append the family cores as synthetic items and return their postings.

        Positions with the benchmark's most frequent words are skipped, up to half a core's score.
        """
        vocabulary, counts = np.unique(self._words, return_counts=True)
        cores = [family.core for family in self._families]
        postings = []
        n_skipped = (scores - MATCH_SCORE) // (2 * MATCH_SCORE)
        for core_idx, core in enumerate(cores):
            frequency = counts[np.searchsorted(vocabulary, core)]
            by_frequency_desc = np.argsort(
                -frequency[:-1] * frequency[1:], kind="stable"
            )
            pairs, gains = distinct_pairs(
                core, by_frequency_desc[n_skipped[core_idx] :]
            )
            postings.append(
                (pairs, np.full(len(pairs), len(self.ids) + core_idx), gains)
            )
        max_lengths = [self._stretch[family.members].max() for family in self._families]
        self.required = np.append(self.required, scores)
        self.lengths = np.append(self.lengths, [len(core) for core in cores])
        self._need = np.append(self._need, scores - MATCH_SCORE * (1 + n_skipped))
        self._stretch = np.append(self._stretch, max_lengths)
        self._words, self._bounds = np.concatenate([self._words, *cores]), offsets(
            self.lengths
        )
        return postings

    def _items_behind(self, item: int, passage: np.ndarray) -> Iterable[int]:
        """Return the item itself, or expand a core to the members that `passage` could match."""
        if item < len(self.ids):
            return [item]
        family = self._families[item - len(self.ids)]
        return family.members[
            family.score_bounds(passage) >= self.required[family.members]
        ]

    def _hits(self, words: TokenizedTexts) -> list[np.ndarray]:
        """Return the position, seed index and maximum gain of every seed hit in `words`."""
        mask = min(1 << (64 * len(self._seeds)).bit_length(), FILTER_SLOTS) - 1
        seed_filter = np.zeros(mask + 1, dtype=bool)
        hits = []
        seed_filter[self._seeds & mask] = True
        for distance in self._distances:
            pairs = pair_hashes(words.hashes, distance)
            positions = np.flatnonzero(seed_filter[pairs & mask])
            seed = np.searchsorted(self._seeds, pairs[positions])
            is_hit = self._seeds.take(seed, mode="clip") == pairs[positions]
            positions, seed = positions[is_hit], seed[is_hit]
            hits.append(
                (positions, seed, np.minimum(self._best_gain[seed], GAINS[distance]))
            )
        return [np.concatenate(column) for column in zip(*hits, strict=True)]

    def _shared_gain(
        self,
        words: TokenizedTexts,
        positions: np.ndarray,
        seed: np.ndarray,
        gain: np.ndarray,
    ) -> np.ndarray:
        """Return a per-text upper bound on the score that shared seeds add to any alignment."""
        shared = np.flatnonzero(self._is_shared[seed])
        shared = shared[np.argsort(positions[shared])]
        positions, text = positions[shared], words.text_of(positions[shared])
        ends = np.minimum(
            positions + self._widest[seed[shared]], words.bounds[text + 1]
        )
        max_gain = np.zeros(len(words.counts), dtype=np.int64)
        np.maximum.at(max_gain, text, _sum_window_gains(positions, gain[shared], ends))
        return max_gain

    def _item_hits(
        self,
        positions: np.ndarray,
        seed: np.ndarray,
        gain: np.ndarray,
        shared_gain: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Join hits to postings and yield sorted (item, position, gain) batches.

        An item's hits are never split across batches.
        """
        gain_bound = np.where(self._is_shared[seed], shared_gain, _KEY - 1)
        hit_order = np.argsort(keys := seed * _KEY + gain_bound)
        keys = keys[hit_order]
        hit_seeds = seed[hit_order[run_starts(keys // _KEY)]]
        postings = concat_ranges(
            self._first_posting[hit_seeds], self._n_postings[hit_seeds]
        )
        base_keys = np.repeat(hit_seeds, self._n_postings[hit_seeds]) * _KEY
        first_hit = np.searchsorted(
            keys, base_keys + self._need[self._owners[postings]]
        )
        n_hits = np.searchsorted(keys, base_keys + _KEY) - first_hit

        joined = np.flatnonzero(n_hits)
        joined = joined[np.argsort(self._owners[postings[joined]])]
        item_starts = run_starts(self._owners[postings[joined]])
        splits = item_starts[
            run_starts(offsets(n_hits[joined])[item_starts] // _HITS_AT_ONCE)
        ]
        for start, stop in pairwise([*splits, len(joined)]):
            batch = joined[start:stop]
            posting = np.repeat(postings[batch], n_hits[batch])
            hit = hit_order[concat_ranges(first_hit[batch], n_hits[batch])]
            position_keys = (
                self._owners[posting].astype(np.int64) * _KEY + positions[hit]
            )
            packed = np.sort(
                position_keys << 2 | np.minimum(self._gains[posting], gain[hit])
            )
            yield *np.divmod(packed >> 2, _KEY), packed & 3

    def _stretches(
        self,
        words: TokenizedTexts,
        item: np.ndarray,
        positions: np.ndarray,
        gain: np.ndarray,
        shared_gain: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return (text, item, start, end) for passages whose seeds meet an item's threshold."""
        text = words.text_of(positions)
        threshold = self._need[item]
        max_len = self._stretch[item]
        ends = np.minimum(positions + max_len, words.bounds[text + 1])
        unjoined_gain = np.where(shared_gain[text] < threshold, shared_gain[text], 0)
        keep_mask = (
            _sum_window_gains(item * _KEY + positions, gain, item * _KEY + ends)
            + unjoined_gain
            >= threshold
        )
        text = text[keep_mask]
        item = item[keep_mask]
        starts = (positions - max_len)[keep_mask]
        ends = ends[keep_mask]
        starts = np.maximum(starts - starts % _PASSAGE_GRID, words.bounds[text])
        ends = np.minimum(ends + -ends % _PASSAGE_GRID, words.bounds[text + 1])
        is_new_passage = np.ones(len(item), dtype=bool)
        is_new_passage[1:] = (item[1:] != item[:-1]) | (starts[1:] >= ends[:-1])
        first_idx = np.flatnonzero(is_new_passage)
        return (
            text[first_idx],
            item[first_idx],
            starts[first_idx],
            np.maximum.reduceat(ends, first_idx),
        )

    def _promising(
        self,
        words: TokenizedTexts,
        text: np.ndarray,
        item: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield the passages in which an item's word pairs could reach its required score."""
        gains = np.zeros(_PASSAGE_SLOTS, dtype=np.int8)
        mask = _PASSAGE_SLOTS - 1
        order = np.argsort(keys := starts * _KEY + ends)
        for group_start, group_stop in pairwise([*run_starts(keys[order]), len(order)]):
            passage_idx = order[group_start]
            items = item[order[group_start:group_stop]]
            passage = words.hashes[starts[passage_idx] : ends[passage_idx]]
            near, far = (pair_hashes(passage, distance) & mask for distance in (1, 2))
            gains[far], gains[near] = _FAR, _NEAR
            item_words = self._words[
                concat_ranges(self._bounds[items], self.lengths[items])
            ]
            near_gains, far_gains = (
                gains[pair_hashes(item_words, distance) & mask] for distance in (1, 2)
            )
            gains[far] = gains[near] = 0
            prefix_sums = offsets(np.maximum(near_gains, np.minimum(far_gains, _FAR)))
            score_bounds = MATCH_SCORE + np.diff(
                prefix_sums[offsets(self.lengths[items])]
            )
            for candidate_item in items[score_bounds >= self.required[items]]:
                yield text[passage_idx], candidate_item, starts[passage_idx], ends[
                    passage_idx
                ]


def _sum_window_gains(
    positions: np.ndarray, gains: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Sum the gains in each window [position, end), counting only the maximum gain per position.

    `positions` must be sorted.
    """
    first_idx = run_starts(positions)
    prefix_sums = offsets(np.maximum.reduceat(gains, first_idx))
    start_sums = np.repeat(prefix_sums[:-1], np.diff(first_idx, append=len(positions)))
    return prefix_sums[np.searchsorted(positions[first_idx], ends)] - start_sums
