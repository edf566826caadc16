"""Vectorized tokenization and n-gram hashing for batches of texts, using flat arrays."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barvault.llm.batches import offsets, concat_ranges

WHITESPACE = b" \t\n\v\f\r"

# Odd multipliers, one for each of two independent rolling hashes.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that each input bit affects all 64 output bits."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


class TokenizedTexts:
    """A batch of texts split into words, indexed across the whole batch. Null texts have no words.

    Word i is `data[starts[i]:ends[i]]`. Text t is `data[offsets[t]:offsets[t + 1] - 1]` and has
    `counts[t]` words, starting at word index `bounds[t]`. `separators` must include a space.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE):
        encoded = texts.cast(pa.binary()).fill_null(b"")
        self.data = b" ".join([*encoded.to_pylist(), b" " * 8])
        self.offsets = offsets(pc.binary_length(encoded).to_numpy() + 1)
        word_byte_table = bytes(byte not in separators for byte in range(256))
        is_word_byte = np.frombuffer(self.data.translate(word_byte_table), dtype=bool)
        word_boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = word_boundaries[0::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, computed over all its bytes in 8-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_block(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            remaining_bytes = end - start
            value = mix64(
                blocks[start] & _BYTE_PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(value + remaining_bytes.astype(np.uint64))

        hashes = hash_block(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        n_extra_blocks = (self.ends[long_words] - self.starts[long_words] - 1) // 8
        indices = np.repeat(long_words, n_extra_blocks)
        np.add.at(
            hashes,
            indices,
            hash_block(
                self.starts[indices] + 8 * concat_ranges(1, n_extra_blocks),
                self.ends[indices],
            ),
        )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each `width`-word window within a text, and counts per text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], window_counts), window_counts

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def fingerprints(
        self, window_starts: np.ndarray, width: np.ndarray | int, lane: int = 0
    ) -> np.ndarray:
        """Return a 64-bit hash of the `width` words at each start. Lanes 0 and 1 give 128 bits."""
        base = _HASH_BASES[lane]
        n_words = len(self.starts)
        powers = np.cumprod(np.full(n_words, base, dtype=np.uint64))
        inverses = np.cumprod(np.full(n_words, pow(base, -1, 1 << 64), dtype=np.uint64))
        prefix_sums = np.zeros(n_words + 1, dtype=np.uint64)
        np.cumsum(
            (mix64(self.hashes) if lane else self.hashes) * powers, out=prefix_sums[1:]
        )
        return mix64(
            (prefix_sums[window_starts + width] - prefix_sums[window_starts])
            * inverses[window_starts]
        ).view(np.int64)
