"""Parity sketches of shingle sets.

Each shingle flips one bit of a sketch, at the position (address) given by its hash. Shingles common
to two sets cancel out, so the Hamming distance between their sketches is at most the size of their
symmetric difference, which is small for similar sets. This property is used in two ways:

* Blocking: when sketches are split into more blocks than the maximum symmetric difference, at most
  that many blocks differ and the rest match. The full sketch of 2**64 bits is sparse, and a block's
  key is the XOR of its set bit positions.
* Filtering: when folded to a few bits per shingle, sketches are small enough to compare directly.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import xxhash

from tastemesh.llm.batches import run_starts

# Maximum set size of each band. A pair is matched in the band of its smaller set.
_BAND_UPPER_BOUNDS = [int(8 * 1.5**band) for band in range(50)]
# Using more blocks than can differ lets each set drop its most frequent ones.
_BLOCKS_PER_DIFFERENCE = 1.5
_SPARE_BLOCKS = 8
_BITS_PER_SHINGLE = 8
_MAX_FOLDED_BITS = 1 << 17
# The first multiplier of the SplitMix64 finaliser.
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def split_words(text: bytes | None) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return (text or b"").lower().split()


@dataclass(frozen=True)
class Resemblance:
    """Jaccard similarity threshold over sets of ``width``-word shingles.

    Two texts match if their similarity is at least ``percent`` percent. A text with fewer than
    ``width`` words is a single shingle, and a text with no words never matches.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent between 1 and 100")

    def shingles(self, words: list[bytes]) -> set[tuple[bytes, ...]]:
        return set(
            zip(*(words[shift:] for shift in range(min(self.width, len(words)))))
        )

    def links(self, left: bytes, right: bytes) -> bool:
        """Return whether two texts match, using exact Jaccard similarity on unhashed shingles."""
        left_set, right_set = (
            self.shingles(split_words(text)) for text in (left, right)
        )
        overlap = len(left_set & right_set)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left_set) + len(right_set) - overlap
        )

    def admits(
        self, distance: np.ndarray, size: int, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Check if sets of these sizes can match when at least ``distance`` shingles differ."""
        min_difference = np.maximum(distance, np.abs(other_sizes - size))
        return min_difference * (100 + self.percent) <= (100 - self.percent) * (
            size + other_sizes
        )

    def addresses(self, words: list[bytes]) -> np.ndarray:
        """Return the sorted positions of the sketch's set bits. ``words`` must not be empty."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        width = min(self.width, len(words))
        hashes = np.zeros(len(words) - width + 1, np.uint64)
        for shift in range(width):
            hashes = (
                hashes ^ word_hashes[shift : shift + len(hashes)]
            ) * _HASH_MULTIPLIER
            hashes ^= hashes >> 29
        hashes.sort()
        return hashes[run_starts(hashes)]

    def block_keys(
        self, bit_positions: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, int]]:
        """Yield ``band, keys, surplus`` for each size band in which the set could have a match.

        This supports prefix filtering: under any global key order, two matching sets still share a
        key after each drops its last ``surplus`` keys. Empty blocks sort last and are represented
        by a single key per band.
        """
        size = len(bit_positions)
        min_match_size = -(-size * self.percent // 100)
        first_band, last_band = (
            bisect_left(_BAND_UPPER_BOUNDS, count) for count in (min_match_size, size)
        )
        for band in range(first_band, last_band + 1):
            upper_bound = _BAND_UPPER_BOUNDS[band]
            num_blocks = (
                math.ceil(_BLOCKS_PER_DIFFERENCE * self._most_different(upper_bound))
                + _SPARE_BLOCKS
            )
            keys = np.bitwise_xor.reduceat(
                bit_positions, run_starts((bit_positions >> 32) * num_blocks >> 32)
            )
            surplus = len(keys) - self._most_different(min(size, upper_bound)) - 1
            if surplus < 0:
                keys, surplus = np.append(keys, np.uint64(0)), 0
            yield band, ((keys + band) * _HASH_MULTIPLIER).view(np.int64), surplus

    def _most_different(self, smaller_size: int) -> int:
        return smaller_size * (100 - self.percent) // self.percent


def folded_sketch(bit_positions: np.ndarray) -> bytes:
    """Fold the sketch into a bit array whose length is a power of two."""
    num_bits = min(
        1 << (_BITS_PER_SHINGLE * len(bit_positions) + 32).bit_length(),
        _MAX_FOLDED_BITS,
    )
    flip_counts = np.bincount(
        (bit_positions % num_bits).astype(np.int64), minlength=num_bits
    )
    return np.packbits(flip_counts & 1).tobytes()


def stack_sketches(sketches: list[bytes], byte_count: int) -> np.ndarray:
    """XOR-fold each sketch to ``byte_count`` bytes and stack them as rows of 64-bit words."""
    reshaped = (
        np.frombuffer(sketch, np.uint64).reshape(-1, byte_count // 8)
        for sketch in sketches
    )
    return np.array([np.bitwise_xor.reduce(sketch) for sketch in reshaped])
